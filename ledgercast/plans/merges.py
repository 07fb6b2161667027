"""Incremental upserts for redelivered reports, re-exported forecasts and late-arriving report lines.

Each merge computes the changed rows and writes only those, in a single commit. Merges are atomic and
idempotent: an interrupted merge changes nothing, and a repeated merge is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.missing import null_if_missing, totals
from ledgercast.functions.names import PATH_SEGMENTS
from ledgercast.operators.cleaning import clean_lines
from ledgercast.operators.deliveries import extreme_slices, join_slices, sheet_slice
from ledgercast.operators.forecasts import when_target, filter_valid_forecasts
from ledgercast.operators.panel import build_monthly_panel
from ledgercast.operators.series import with_labels, with_year_ago_lags
from ledgercast.schema import (
    DELIVERY_KEY,
    MEASURES,
    PANEL_KEY,
    REPORT_COLUMNS,
    REVENUE,
    SERIES_KEY,
    TARGETS,
    TREND_MEASURES,
)
from ledgercast.sources.storage import checkpoint_to_shared_dir
from ledgercast.sources.stored_table import BatchId, VersionedTable


class LatestReportsTable:
    """The clean lines of each report's latest delivery, regardless of merge order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark,
            folder,
            key=["file_path"],
            partition_by=["content"],
            slice_by=sheet_slice(),
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert a batch of complete deliveries. A newer delivery fully replaces the stored one.

        Each delivery writes a marker row to ``receipts``, so it replaces the previous one even with no clean lines.
        """
        latest_df = extreme_slices(lines)
        if self._table.exists():
            stored_df = self._content("receipts").select(
                "file_path", F.col("uploaded_at").alias("stored_at")
            )
            is_newer = F.ifnull(F.col("uploaded_at") > F.col("stored_at"), F.lit(True))
            latest_df = (
                latest_df.join(stored_df, "file_path", "left")
                .filter(is_newer)
                .drop("stored_at")
            )
        latest_df = checkpoint_to_shared_dir(latest_df)
        if self._table.exists() and latest_df.isEmpty():
            return
        content_type = F.when(F.col("reason").isNull(), "lines").otherwise("quarantine")
        cleaned_df = clean_lines(join_slices(lines, latest_df)).withColumn(
            "content", content_type
        )
        markers_df = latest_df.select(
            *DELIVERY_KEY, F.lit("receipts").alias("content")
        ).distinct()
        self._table.upsert(cleaned_df.unionByName(markers_df, allowMissingColumns=True))

    def lines(self) -> DataFrame:
        columns = (
            "file_path",
            "sheet_row",
            "uploaded_at",
            *PATH_SEGMENTS,
            "file_date",
            *REPORT_COLUMNS,
        )
        return self._content("lines").selectExpr(*columns)

    def quarantine(self) -> DataFrame:
        """Return the latest deliveries' lines that have an invalid path or period, with the ``reason``."""
        return self._content("quarantine").selectExpr(
            *DELIVERY_KEY, "sheet_row", "reason", *REPORT_COLUMNS
        )

    def _content(self, content_type: str) -> DataFrame:
        return self._table.read().filter(F.col("content") == content_type)


class LatestForecastsTable:
    """The latest exported forecast of each target, with one row per series, origin, model family and horizon."""

    KEY = (*SERIES_KEY, "origin_date", "model_type", "window_prediction")

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, key=self.KEY)

    def merge(self, exports: DataFrame) -> None:
        """Upsert long-format forecast exports. Export time is tracked per target, since exports may omit targets."""
        export_times = {
            name: when_target(name, F.col("exported_at")) for name in TARGETS
        }
        updates_df = (
            filter_valid_forecasts(exports)
            .groupBy(*self.KEY)
            .agg(
                *(
                    F.max_by(null_if_missing("forecast"), ts).alias(name)
                    for name, ts in export_times.items()
                ),
                *(F.max(ts).alias(f"{name}_at") for name, ts in export_times.items()),
            )
        )
        if self._table.exists():
            is_newer = {
                name: f"coalesce(new.{name}_at > old.{name}_at, new.{name}_at IS NOT NULL)"
                for name in TARGETS
            }
            latest_value_exprs = (
                f"if({condition}, new.{column}, old.{column}) AS {column}"
                for name, condition in is_newer.items()
                for column in (name, f"{name}_at")
            )
            new_df = checkpoint_to_shared_dir(updates_df).alias("new")
            joined_df = new_df.join(
                self._table.lookup(new_df.select(*self.KEY)).alias("old"),
                list(self.KEY),
                "left",
            )
            updates_df = joined_df.filter(" OR ".join(is_newer.values())).selectExpr(
                *self.KEY, *latest_value_exprs
            )
        self._table.upsert(updates_df)

    def read(self) -> DataFrame:
        last_exported_at = F.greatest(*(f"{name}_at" for name in TARGETS)).alias(
            "last_exported_at"
        )
        return self._table.read().select(*self.KEY, *TARGETS, last_exported_at)


class FeatureTable:
    """The panel with year-ago lags and one target's labels, maintained incrementally to match a full rebuild."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: str = REVENUE,
        measures: Sequence[str] = MEASURES,
    ):
        self._table = VersionedTable(spark, folder, key=SERIES_KEY)
        self._target, self._measures = target, measures

    def merge(self, lines: DataFrame, batch: BatchId) -> None:
        """Merge a batch of report lines for any months, without rereading earlier lines.

        A late-arriving month shifts the lags and labels of neighbouring rows, so each affected series is
        recomputed from its stored aggregates. All other series are unchanged.
        """
        if self._table.has_applied(batch):
            return
        merge_no = self._merges_done() + 1
        panel = build_monthly_panel(lines, self._measures).withColumns(
            {"first_merge": F.lit(merge_no), "last_merge": F.lit(merge_no)}
        )
        if self._table.exists():
            panel = checkpoint_to_shared_dir(panel)
            affected_df = self._table.lookup(panel.select(*SERIES_KEY))
            panel = (
                panel.unionByName(affected_df.selectExpr(*panel.columns))
                .groupBy(*PANEL_KEY)
                .agg(
                    *totals(self._measures),
                    F.min("first_merge").alias("first_merge"),
                    F.max("last_merge").alias("last_merge"),
                )
            )
        lag_columns = [
            name
            for name in dict.fromkeys((*TREND_MEASURES, self._target))
            if name in self._measures
        ]
        self._table.upsert(
            with_year_ago_lags(with_labels(panel, self._target), lag_columns),
            batch,
            merges_done=merge_no,
        )

    def read(self) -> DataFrame:
        """Return the table with ``row_state``: whether the latest merge inserted, updated or kept a row's own sums."""
        latest_merge = self._merges_done()
        state = F.when(F.col("first_merge") == latest_merge, "inserted").when(
            F.col("last_merge") == latest_merge, "updated"
        )
        return (
            self._table.read()
            .withColumn("row_state", state.otherwise("kept"))
            .drop("first_merge", "last_merge")
        )

    def _merges_done(self) -> int:
        return self._table.notes().get("merges_done", 0)
