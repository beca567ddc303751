"""Updates to the members table, and member address history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import ntz_epoch_seconds
from lendwright.functions.text import within_max_length
from lendwright.operators.constraints import check_foreign_key
from lendwright.operators.joins import flag_known_keys, join_skewed
from lendwright.operators.mutations import rows_to_insert, update_where
from lendwright.operators.ordered import accumulate, first_per_group
from lendwright.schema import ADDRESS_CHANGES, LOAN_INTAKE, MEMBERS
from lendwright.session import materialize
from lendwright.sources.library import (
    Library,
    commit_and_report,
    read_table,
    open_working_copy,
)
from lendwright.sources.warehouse import Changes, Warehouse

REJECTED_ADDRESS_CHANGES = "refused_address_changes"
ADDRESS_HISTORY = "member_address_history"


def refused_address_changes(library: Library, changes: DataFrame) -> DataFrame:
    """Return rejected address changes, with a `reason` of unknown_member or too_long."""
    reason = F.when(~F.col("known"), "unknown_member").when(
        ~_is_valid_address_length(), "too_long"
    )
    flagged = flag_known_keys(
        changes, "member_id", library.keys(MEMBERS.name), "known", like=changes
    )
    return flagged.select(*changes.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def latest_address_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change of valid length per member id, with ties to the higher change id."""
    latest_first = [F.desc("changed_at"), F.desc("change_id")]
    return first_per_group(
        changes.filter(_is_valid_address_length()), ["member_id"], latest_first
    )


def update_member_addresses(library: Library, changes: DataFrame) -> Changes:
    """Apply each member's latest valid address change, and quarantine invalid changes.

    A null address clears the stored one. `change_id` identifies the change applied to each row.
    """
    rejected = refused_address_changes(library, changes)
    address = F.nvl2("change_id", "new_address", "member_address")
    members = (
        library.members.join(latest_address_changes(changes), "member_id", "left")
        .withColumn("member_address", address)
        .select(*MEMBERS.columns, "change_id")
    )
    return Changes(replace={MEMBERS.name: members, REJECTED_ADDRESS_CHANGES: rejected})


def set_member_address(
    library: Library, member_id: str, address: str | None
) -> Changes:
    """Update one member's address. Raise `ConstraintError` if the address is too long."""
    is_target_member = F.col("member_id") == member_id
    members = update_where(
        library, MEMBERS, is_target_member, {"member_address": address}
    )
    return Changes(replace={MEMBERS.name: members})


def register_unknown_borrowers(library: Library, loans: DataFrame) -> Changes:
    """Insert an id-only placeholder member for each unknown borrower, so their loans can load."""
    fk_violations = check_foreign_key(
        loans, "issued_member_id", library.keys(MEMBERS.name)
    )
    placeholders = fk_violations.select(
        F.col("missing_value").alias("member_id")
    ).filter(within_max_length("member_id", MEMBERS.field("member_id").max_length))
    new_members = rows_to_insert(library, MEMBERS, materialize(placeholders))
    return Changes(append={MEMBERS.name: new_members})


def member_address_history(library: Library, changes: DataFrame) -> DataFrame:
    """Build each member's SCD Type 2 address history, with a validity period per version.

    The stored address is version 1. A change that repeats the previous address adds no version.
    """
    valid_changes = changes.filter(_is_valid_address_length())
    deduped = first_per_group(
        valid_changes, ["member_id", "changed_at"], [F.desc("change_id")]
    )
    stored_addresses = library.members.select("member_id", "member_address")
    event_time = ntz_epoch_seconds(F.col("changed_at"))

    with_previous = accumulate(
        materialize(join_skewed(deduped, stored_addresses, "member_id", like=changes)),
        ["member_id"],
        event_time,
        {"previous": (F.max, F.struct("changed_at", "new_address"))},
    )
    previous_address = F.nvl2("previous", "previous.new_address", "member_address")
    updates = with_previous.filter(
        ~F.col("new_address").eqNullSafe(previous_address)
    ).select(
        "member_id",
        F.col("new_address").alias("member_address"),
        "changed_at",
    )
    numbered = accumulate(
        materialize(updates), ["member_id"], event_time, {"earlier": (F.sum, F.lit(1))}
    )
    later_versions = materialize(
        numbered.select(
            "member_id",
            (F.coalesce("earlier", F.lit(0)) + 2).cast("int").alias("version_no"),
            "member_address",
            F.col("changed_at").alias("valid_from"),
        )
    )

    initial_versions = stored_addresses.withColumn("version_no", F.lit(1))
    end_times = later_versions.select(
        "member_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    versions = later_versions.unionByName(initial_versions, allowMissingColumns=True)
    return versions.join(end_times, ["member_id", "version_no"], "left")


def _is_valid_address_length() -> Column:
    return within_max_length("new_address", MEMBERS.field("member_address").max_length)


def run_update_member_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the address change feed and return the members table."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    feed = read_table(spark, data_dir, ADDRESS_CHANGES)
    changes = update_member_addresses(Library.of(warehouse), feed)
    return commit_and_report(warehouse, changes, MEMBERS)


def run_set_member_address(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    member_id: str = "C101",
    address: str | None = "726 New st",
) -> DataFrame:
    """Update one member's address and return the members table."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(set_member_address(Library.of(warehouse), member_id, address))
    return warehouse.read(MEMBERS.name)


def run_register_unknown_borrowers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert placeholders for unknown borrowers in offline loans and return the members table."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    offline_loans = read_table(spark, data_dir, LOAN_INTAKE)
    warehouse.commit(register_unknown_borrowers(Library.of(warehouse), offline_loans))
    return warehouse.read(MEMBERS.name)


def run_member_address_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each member's address history with validity periods."""
    changes = read_table(spark, data_dir, ADDRESS_CHANGES)
    history = member_address_history(Library.open(spark, data_dir), changes)
    return Warehouse(spark, out_dir).save(ADDRESS_HISTORY, history, overwrite=True)
