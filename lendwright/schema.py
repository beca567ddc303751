"""Schemas, length limits, and primary and foreign keys of the six stored tables and their feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. Parquet has no string length limits, so jobs enforce `max_length`."""

    name: str
    data_type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of `parent`. Enforced on load only if `declared`."""

    column: str
    parent: str
    declared: bool = True


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def declared_keys(self) -> list[ForeignKey]:
        return [
            foreign_key for foreign_key in self.foreign_keys if foreign_key.declared
        ]

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise ValueError(f"{self.name} has no column {name!r}")


def _text_field(name: str, max_length: int | None = None) -> Field:
    return Field(name, StringType(), max_length)


BRANCH = TableSpec(
    "branch",
    (
        _text_field("branch_id", 10),
        _text_field("manager_id", 10),
        _text_field("branch_address", 30),
        _text_field("contact_no", 15),
    ),
    key="branch_id",
    foreign_keys=(ForeignKey("manager_id", "employees", declared=False),),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        _text_field("emp_id", 10),
        _text_field("emp_name", 30),
        _text_field("position", 30),
        Field("salary", MONEY),
        _text_field("branch_id", 10),
    ),
    key="emp_id",
    foreign_keys=(ForeignKey("branch_id", "branch"),),
)

MEMBERS = TableSpec(
    "members",
    (
        _text_field("member_id", 10),
        _text_field("member_name", 30),
        _text_field("member_address", 30),
        Field("reg_date", DateType()),
    ),
    key="member_id",
)

BOOKS = TableSpec(
    "books",
    (
        _text_field("isbn", 50),
        _text_field("book_title", 80),
        _text_field("category", 30),
        Field("rental_price", MONEY),
        _text_field("status", 10),
        _text_field("author", 30),
        _text_field("publisher", 30),
    ),
    key="isbn",
)

LOANS = TableSpec(
    "issued_status",
    (
        _text_field("issued_id", 10),
        _text_field("issued_member_id", 30),
        _text_field("issued_book_name", 80),
        Field("issued_date", DateType()),
        _text_field("issued_book_isbn", 50),
        _text_field("issued_emp_id", 10),
    ),
    key="issued_id",
    foreign_keys=(
        ForeignKey("issued_member_id", "members"),
        ForeignKey("issued_book_isbn", "books"),
        ForeignKey("issued_emp_id", "employees"),
    ),
)

RETURNS = TableSpec(
    "return_status",
    (
        _text_field("return_id", 10),
        _text_field("issued_id", 10),
        _text_field("return_book_name", 50),
        Field("return_date", DateType()),
        _text_field("return_book_isbn", 50),
        _text_field("book_quality", 10),
    ),
    foreign_keys=(
        ForeignKey("return_book_isbn", "books"),
        ForeignKey("issued_id", "issued_status", declared=False),
    ),
)

# Parents come before the tables that declare a foreign key to them.
STORED_TABLES = {
    spec.name: spec for spec in (BRANCH, EMPLOYEES, MEMBERS, BOOKS, LOANS, RETURNS)
}

DESK_REQUESTS = TableSpec(
    "desk_requests",
    (
        Field("seq", LongType()),
        Field("requested_at", TimestampNTZType()),
        _text_field("kind"),
        _text_field("issued_id"),
        _text_field("member_id"),
        _text_field("isbn"),
        _text_field("emp_id"),
        _text_field("return_id"),
        _text_field("book_quality"),
    ),
    key="seq",
)

# Desk requests as uploaded: in numbered batches, out of order, and with duplicates.
DESK_DELIVERIES = TableSpec(
    "desk_deliveries",
    (
        Field("delivery_id", LongType()),
        Field("batch_no", IntegerType()),
        *DESK_REQUESTS.fields,
    ),
    key="delivery_id",
)

BOOK_INTAKE = TableSpec(
    "book_intake",
    (Field("intake_id", LongType()), *(_text_field(name) for name in BOOKS.columns)),
    key="intake_id",
)

LOAN_INTAKE = TableSpec(
    "loan_intake",
    (
        Field("intake_id", LongType()),
        *(_text_field(name) for name in LOANS.columns if name != "issued_book_name"),
    ),
    key="intake_id",
)

ADDRESS_CHANGES = TableSpec(
    "address_changes",
    (
        Field("change_id", LongType()),
        _text_field("member_id"),
        _text_field("new_address"),
        Field("changed_at", TimestampNTZType()),
    ),
)

DELETE_REQUESTS = TableSpec(
    "delete_requests",
    (
        Field("request_id", LongType()),
        _text_field("table_name"),
        _text_field("key_value"),
    ),
    key="request_id",
)

IMPORT_LINES = TableSpec(
    "import_lines",
    (
        Field("line_id", LongType()),
        _text_field("table_name"),
        _text_field("file_name"),
        Field("line_no", IntegerType()),
        _text_field("line"),
    ),
    key="line_id",
)

FEEDS = (
    DESK_REQUESTS,
    DESK_DELIVERIES,
    BOOK_INTAKE,
    LOAN_INTAKE,
    ADDRESS_CHANGES,
    DELETE_REQUESTS,
    IMPORT_LINES,
)
TABLES = STORED_TABLES | {spec.name: spec for spec in FEEDS}
