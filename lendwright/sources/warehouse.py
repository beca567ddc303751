"""Versioned Parquet tables with atomic multi-table commits.

A desk request touches three tables, and Spark can neither overwrite a table that it is reading
nor write several tables atomically. Jobs therefore write plain Parquet to new folders and then
publish a small versioned JSON manifest listing each table's folders. If a job fails before
publishing, readers see none of its changes. An append writes only the appended rows.

Files are never overwritten or deleted; `unused_folders` lists the folders that can be expired.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwright.operators.joins import union_all
from lendwright.schema import STORED_TABLES
from lendwright.session import run_in_parallel, make_scratch_path
from lendwright.sources.files import Folder

VERSIONS_DIR = "_versions"

# Columns with this prefix are written to a table's data files but excluded from its schema.
ANNOTATION_PREFIX = "_note_"


class TableExistsError(ValueError):
    """Raised when creating a table that already exists."""


@dataclass(frozen=True)
class Changes:
    """A set of warehouse changes to commit atomically.

    `marks` are small JSON metadata values, such as the last request applied. They are committed
    with the data, so a job's recorded progress is always consistent with the tables. `restart`
    clears all earlier marks and drops the tables that were committed together with a mark.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    drop: tuple[str, ...] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)
    create: Mapping[str, StructType] = field(default_factory=dict)
    restart: bool = False

    def __or__(self, other: Changes) -> Changes:
        """Merge two change sets, which must write to different tables."""
        if conflicts := {*self.replace, *self.append} & {*other.replace, *other.append}:
            raise ValueError(f"both sets of changes write {sorted(conflicts)}")
        return Changes(
            {**self.replace, **other.replace},
            {**self.append, **other.append},
            self.drop + other.drop,
            {**self.marks, **other.marks},
            {**self.create, **other.create},
            self.restart or other.restart,
        )


class Warehouse:
    """The tables stored under `root`, at the given version (by default the latest).

    If `root` is omitted, a new warehouse is created in the session's shared scratch folder. Only
    one writer is supported at a time: committing from a stale version raises `FileExistsError`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, root or make_scratch_path(spark, "warehouse"))
        self.root = self._folder.path
        self.version = self._latest_version() if version is None else version
        self._tables: dict[str, dict] = {}
        self.marks: dict[str, Any] = {}
        self._staged: dict[str, tuple[DataFrame, str]] = {}
        if self.version:
            manifest = json.loads(self._folder.read_text(_version_file(self.version)))
            self._tables = manifest["tables"]
            self.marks = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return list(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, or an empty list if the table does not exist."""
        return list(self._tables[name]["folders"]) if name in self else []

    def schema(self, name: str) -> StructType:
        if name not in self:
            raise KeyError(f"no table {name!r} in {self.root}")
        return StructType.fromJson(self._tables[name]["schema"])

    def read(self, name: str, **metadata_columns: Column) -> DataFrame:
        """Read a table as of this version. Later commits do not affect the result.

        `metadata_columns` adds string columns derived from Spark's per-file `_metadata` column.
        """
        schema = self.schema(name)
        folders = self.folders(name)
        if not folders:
            placeholders = dict.fromkeys(metadata_columns, F.lit(""))
            return (
                self.spark.createDataFrame([], schema)
                .limit(0)
                .withColumns(placeholders)
            )
        # Folders from different sources may be partitioned differently, so read each source separately.
        paths_by_source = defaultdict(list)
        for folder in folders:
            parent, _, leaf = folder.rpartition("/")
            paths_by_source[parent, "=" in leaf].append(folder)
        source_dfs = []
        for (parent, is_partitioned), paths in paths_by_source.items():
            options = {"basePath": parent} if is_partitioned else {}
            source_dfs.append(self.spark.read.load(paths, "parquet", schema, **options))
        df = union_all(
            source_df.withColumns(metadata_columns) for source_df in source_dfs
        )
        return df.select(*schema.names, *metadata_columns)

    def read_with_notes(
        self, name: str, annotation_types: Mapping[str, str]
    ) -> DataFrame:
        """Read a job-written table, including annotation columns with the given names and types."""
        schema = self.schema(name)
        for annotation, data_type in annotation_types.items():
            schema.add(ANNOTATION_PREFIX + annotation, data_type)
        return self.spark.read.load(self.folders(name), "parquet", schema)

    def create_tables(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty tables."""
        self.commit(Changes(create=schemas))

    def drop_tables(self, *names: str) -> None:
        """Drop the given tables if they exist. They remain available in earlier versions."""
        if any(name in self for name in names):
            self.commit(Changes(drop=names))

    def save(self, name: str, df: DataFrame, overwrite: bool = False) -> DataFrame:
        """Save a snapshot of `df` as a table and return the saved rows."""
        if not overwrite:
            self._require_free([name])
        self.commit(Changes(replace={name: df}))
        return self.read(name)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by repeated appends into a single folder."""
        self.save(name, self.read(name), overwrite=True)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` ahead of the commit, so that other changes can be derived from it.

        Committing the returned DataFrame to that table publishes the files without rewriting them.
        """
        folder = self.new_folder(name)
        df.write.parquet(folder)
        self._staged[name] = self.spark.read.schema(df.schema).parquet(folder), folder
        return self._staged[name][0]

    def rewind(self, version: int, tables: Iterable[str], marks: Iterable[str]) -> None:
        """Roll back the given tables and marks to `version`. The next commit publishes this."""
        snapshot = Warehouse(self.spark, self.root, version)
        self._tables = _restore_entries(snapshot._tables, set(tables), self._tables)
        self.marks = _restore_entries(snapshot.marks, set(marks), self.marks)

    def commit(self, changes: Changes) -> None:
        """Apply drops, creates, replaces and appends, in that order, and publish a new version.

        An append creates the table if it is missing and may add columns, which are null in older
        rows. The six `STORED_TABLES` are the exception: they only ever have their declared columns.
        """
        self._require_free(name for name in changes.create if name not in changes.drop)
        tables = {
            name: entry
            for name, entry in self._tables.items()
            if name not in changes.drop
            and not (changes.restart and entry.get("marked"))
        }
        tables |= {
            name: _make_manifest_entry(schema, [])
            for name, schema in changes.create.items()
        }
        writes = {}
        for name, df in {**changes.replace, **changes.append}.items():
            staged_df, folder = self._staged.pop(name, (None, None))
            if staged_df is not df:
                writes[folder := self.new_folder(name)] = df
            schema, folders = _get_table_schema(name, df.schema), [folder]
            if name in changes.append and name in tables:
                schema = _merge_schemas(
                    StructType.fromJson(tables[name]["schema"]), schema
                )
                folders = [*tables[name]["folders"], folder]
            is_marked = bool(changes.marks or tables.get(name, {}).get("marked"))
            tables[name] = _make_manifest_entry(schema, folders) | {"marked": is_marked}
        run_in_parallel(
            self.spark, lambda path: writes[path].write.parquet(path), writes
        )
        self._publish(
            tables, {**({} if changes.restart else self.marks), **changes.marks}
        )

    def link(
        self, tables: Mapping[str, tuple[StructType, list[str]]], **marks: object
    ) -> None:
        """Register existing Parquet folders as tables without copying them."""
        linked = {
            name: _make_manifest_entry(schema, folders)
            for name, (schema, folders) in tables.items()
        }
        self._publish({**self._tables, **linked}, {**self.marks, **marks})

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new data folder of the given table."""
        return f"{self.root}/{name}/v{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def unused_folders(self, name: str) -> list[str]:
        """List a table's superseded or orphaned folders, which this version does not reference."""
        manifest_json = json.dumps([self._tables, self.marks])
        return [
            f"{self.root}/{name}/{folder}"
            for folder in self._folder.names(name)
            if folder not in manifest_json and folder < f"v{self.version + 1:010d}"
        ]

    def _require_free(self, names: Iterable[str]) -> None:
        if existing := [name for name in names if name in self]:
            raise TableExistsError(f"{self.root} already holds {', '.join(existing)}")

    def _latest_version(self) -> int:
        files = [
            name for name in self._folder.names(VERSIONS_DIR) if name.endswith(".json")
        ]
        return int(files[-1].removesuffix(".json")) if files else 0

    def _publish(self, tables: dict[str, dict], marks: dict[str, Any]) -> None:
        manifest_json = json.dumps({"tables": tables, "marks": marks})
        self._folder.create_text(_version_file(self.version + 1), manifest_json)
        self.version, self._tables, self.marks = self.version + 1, tables, marks


def _version_file(version: int) -> str:
    return f"{VERSIONS_DIR}/{version:010d}.json"


def _make_manifest_entry(schema: StructType, folders: list[str]) -> dict:
    return {"schema": schema.jsonValue(), "folders": folders}


def _restore_entries(snapshot: dict, names: set[str], current: dict) -> dict:
    unchanged = {name: value for name, value in current.items() if name not in names}
    return unchanged | {
        name: value for name, value in snapshot.items() if name in names
    }


def _get_table_schema(name: str, file_schema: StructType) -> StructType:
    if name not in STORED_TABLES:
        return StructType(
            [
                column
                for column in file_schema
                if not column.name.startswith(ANNOTATION_PREFIX)
            ]
        )
    return StructType([file_schema[column] for column in STORED_TABLES[name].columns])


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    types = {column.name: column.dataType.simpleString() for column in existing}
    for column in incoming:
        new_type = column.dataType.simpleString()
        if types.get(column.name, new_type) != new_type:
            raise TypeError(
                f"{column.name} is {types[column.name]}, but the new rows have {new_type}"
            )
    return StructType(
        [*existing, *(column for column in incoming if column.name not in types)]
    )
