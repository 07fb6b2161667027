"""Versioned output tables with atomic commits.

Every write is a regular Spark write to a new ``part=...`` directory, followed by a small commit file that
lists the parts of the new version. A job that fails before committing leaves the table unchanged. Files are
never overwritten or deleted, so earlier versions stay readable. Concurrent writers are not supported.

A retention job may delete any commit except the latest, and any directory that is neither listed in a remaining
commit nor an ancestor or descendant of a listed directory.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercast.functions.names import quote_identifier
from ledgercast.operators.bounded import semi_join_with_pruning
from ledgercast.sources.csv_files import CSV_OPTIONS, KEEP_EMPTY_STRING_OPTIONS
from ledgercast.sources.storage import Folder

# A keyed table is compacted into a single part once it has this many parts.
MAX_KEYED_PARTS = 64
# Tiered compaction: this many parts of one level merge into one of the next, which limits write amplification.
APPENDS_PER_MERGE = 32
_NEVER_MERGED = -1
_PART, _SLICE = "part", "key_slice"


class BatchId(NamedTuple):
    """Idempotency key of a write. A batch is skipped unless its number exceeds the last one from its source."""

    source: str
    number: int = 0


class VersionedTable:
    """A versioned table of Parquet or CSV files.

    With a ``key``, the rows written for a key replace all existing rows for that key, so write cost scales with
    the change rather than the table. ``partition_by`` lists non-null string partition columns, and ``sort_by``
    sets the sort order within each file. For skewed keys, ``slice_by`` is a SQL expression that splits a key's
    rows into smaller groups. ``index`` names a leading column that has an empty header in the CSV files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        slice_by: str | None = None,
        as_csv: bool = False,
        index: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._slice_by = slice_by
        self._as_csv, self._index = as_csv, index
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._version = self._highest_commit()

    @property
    def version(self) -> int:
        """The latest version number, starting at 1, or 0 before the first write."""
        while self._commits.has(_commit_file_name(self._version + 1)):
            self._version += 1
        if not self._commits.has(_commit_file_name(self._version)):
            self._version = self._highest_commit()
        return self._version

    def exists(self) -> bool:
        return self.version > 0

    def has_applied(self, batch: BatchId | None) -> bool:
        return (
            bool(batch)
            and self.exists()
            and self._commit()["batches"].get(batch.source, -1) >= batch.number
        )

    def notes(self) -> dict:
        """Return the custom metadata stored with the latest commit."""
        return self._commit()["notes"] if self.exists() else {}

    def folders(self, version: int | None = None) -> list[str]:
        """Return the data directories of a version, for non-Spark readers."""
        return [self._folder(part) for part in self._commit(version)["parts"]]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest."""
        commit = self._commit(version)
        base_part, *delta_parts = commit["parts"]
        df = self._scan(commit, commit["parts"])
        return (self._current(df, base_part) if self.key and delta_parts else df).drop(
            _PART
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, whose columns must be a subset of the key.

        Rows are filtered before versions are resolved, so a small batch shuffles only the matching rows.
        Version resolution uses a window partitioned by key, so this suits tables with few rows per key.
        """
        commit = self._commit()
        df = semi_join_with_pruning(self._scan(commit, commit["parts"]), keys_df)
        if len(commit["parts"]) > 1:
            is_current = F.col(_PART) == F.max(_PART).over(
                Window.partitionBy(*self.key)
            )
            df = (
                df.withColumn("is_current", is_current)
                .filter("is_current")
                .drop("is_current")
            )
        return df.drop(_PART)

    def read_last_write(self) -> DataFrame:
        """Read only the rows from the most recent write."""
        commit = self._commit()
        return self._scan(commit, commit["parts"][-1:]).drop(_PART)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df`` unless ``batch`` was already applied. Earlier appends are compacted as they accumulate."""
        if self.has_applied(batch):
            return
        prev_commit = self._previous()
        parts = prev_commit["parts"]
        levels = prev_commit.get("levels") or [0] * len(prev_commit["parts"])
        while (
            len(parts) >= APPENDS_PER_MERGE and levels[-APPENDS_PER_MERGE] == levels[-1]
        ):
            merged_part = self._write_part(
                self._scan(prev_commit, parts[-APPENDS_PER_MERGE:]).drop(_PART)
            )
            parts[-APPENDS_PER_MERGE:], levels[-APPENDS_PER_MERGE:] = [merged_part], [
                levels[-1] + 1
            ]
        self._publish(df, [*parts, self._write_part(df)], batch, levels=[*levels, 0])

    def upsert(self, df: DataFrame, batch: BatchId | None = None, **notes) -> None:
        """Upsert ``df``, replacing all existing rows with the same keys, unless ``batch`` was already applied."""
        if not self.key:
            raise ValueError(f"{self.root} has no key to upsert by")
        if self.has_applied(batch):
            return
        if self.exists() and len(self.folders()) >= MAX_KEYED_PARTS:
            self.compact()
        self._publish(
            df, [*self._previous()["parts"], self._write_part(df)], batch, notes=notes
        )

    def replace(self, df: DataFrame, **notes) -> int:
        """Overwrite the table with ``df`` and return the new version number."""
        return self._publish(
            df, [self._write_part(df)], notes=notes, levels=[_NEVER_MERGED]
        )

    def replace_partitions(self, df: DataFrame, **notes) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_part = self._write_part(df)
        parts = (
            leaf
            for part in (*self._previous()["parts"], new_part)
            for leaf in self._partitions_of(part)
        )
        latest_by_partition = {part.partition("/")[2]: part for part in parts}
        return self._publish(
            df, list(latest_by_partition.values()) or [new_part], notes=notes
        )

    def compact(self) -> None:
        """Rewrite the current rows into a single part to speed up reads."""
        self.replace(self.read(), **self.notes())

    def _current(self, df: DataFrame, base_part: str) -> DataFrame:
        """Drop rows superseded by the same key in a later part."""
        if self._slice_by:
            df, join_keys = df.withColumn(_SLICE, F.expr(self._slice_by)), [
                *self.key,
                _SLICE,
            ]
            latest_part = F.max(_PART).over(Window.partitionBy(*self.key))
            key_parts_df = (
                df.groupBy(*join_keys)
                .agg(F.max(_PART).alias(_PART))
                .withColumn(_PART, latest_part)
            )
        else:
            # Only keys from the delta parts are needed, so the large base part is scanned just once.
            join_keys, key_parts_df = self.key, df.select(*self.key, _PART).distinct()
        is_superseded = " AND ".join(
            [
                *(f"old.{key} <=> new.{key}" for key in join_keys),
                f"old.{_PART} < new.{_PART}",
            ]
        )
        delta_keys_df = key_parts_df.filter(F.col(_PART) > base_part).alias("new")
        return (
            df.alias("old")
            .join(delta_keys_df, F.expr(is_superseded), "left_anti")
            .drop(_SLICE)
        )

    def _partitions_of(self, part: str) -> list[str]:
        """Return the leaf partition directories under ``part``, or ``part`` itself if it is a leaf."""
        if part.count("/") == len(self._partition_by):
            return [part]
        names = Folder(self.spark, self._folder(part)).names()
        return [
            leaf for name in names for leaf in self._partitions_of(f"{part}/{name}")
        ]

    def _write_part(self, df: DataFrame) -> str:
        part = f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        out = (
            df.sortWithinPartitions(*self._partition_by, *self._sort_by)
            if self._sort_by
            else df
        )
        writer = (
            out.withColumnRenamed(self._index, "").write.option("emptyValue", "")
            if self._index
            else out.write
        )
        writer = (
            writer.format("csv").options(**CSV_OPTIONS)
            if self._as_csv
            else writer.format("parquet")
        )
        writer.save(self._folder(part), partitionBy=self._partition_by or None)
        return part

    def _publish(
        self,
        df: DataFrame,
        parts: list[str],
        batch: BatchId | None = None,
        **extra_fields,
    ) -> int:
        version = self.version + 1
        batches = self._previous()["batches"] | (
            {batch.source: batch.number} if batch else {}
        )
        commit = {
            "parts": parts,
            "batches": batches,
            "schema": df.schema.jsonValue(),
            "notes": {},
        } | extra_fields
        self._commits.create_text(_commit_file_name(version), json.dumps(commit))
        return version

    def _previous(self) -> dict:
        return self._commit() if self.exists() else {"parts": [], "batches": {}}

    def _highest_commit(self) -> int:
        return max(
            (int(name.partition(".")[0]) for name in self._commits.names()), default=0
        )

    def _scan(self, commit: dict, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"]).add(_PART, "string")
        reader = (
            self.spark.read.format("parquet")
            .option("basePath", self.root)
            .schema(schema)
        )
        if self._as_csv:
            reader = reader.format("csv").options(
                **CSV_OPTIONS, **KEEP_EMPTY_STRING_OPTIONS
            )
        df = reader.load([self._folder(part) for part in parts])
        # Spark stores an empty partition value as null, so restore the empty string.
        partition_exprs = {
            name: f"ifnull({name}, '') AS {name}" for name in self._partition_by
        }
        return df.selectExpr(
            *(
                partition_exprs.get(name, quote_identifier(name))
                for name in schema.names
            )
        )

    def _commit(self, version: int | None = None) -> dict:
        version = self.version if version is None else version
        if not self._commits.has(_commit_file_name(version)):
            raise LookupError(f"{self.root} has no version {version}")
        return json.loads(self._commits.read_text(_commit_file_name(version)))

    def _folder(self, part: str) -> str:
        return f"{self.root}/{_PART}={part}"


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
