"""Materialized views maintained by streaming queries. Late and out-of-order rows are always accepted.

Most views are streaming aggregations in update mode, so rows are pre-aggregated map-side and only updated groups
are written. Results that can't be expressed as a single aggregation are derived incrementally from the stored
aggregates, recomputing only the groups affected by each batch.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgercast.analytics.reconciliation import FIRST_COMPARED_DAY
from ledgercast.functions.dates import month_index, period_month_start, to_utc_date
from ledgercast.functions.errors import HALF_CENT
from ledgercast.functions.missing import null_if_missing, total, totals
from ledgercast.operators.bounded import semi_join_with_pruning
from ledgercast.operators.cleaning import (
    is_total_line,
    filter_valid_report_paths,
    with_path_columns,
    with_report_month,
)
from ledgercast.operators.forecasts import (
    filter_valid_forecasts,
    get_target_value,
    with_target_month,
)
from ledgercast.operators.panel import filter_panel_lines, is_reported_since
from ledgercast.schema import DELIVERY_KEY, PANEL_KEY, REVENUE, SERIES_KEY, TARGETS
from ledgercast.sources.storage import RollingTable, checkpoint_to_shared_dir
from ledgercast.sources.stored_table import BatchId, VersionedTable
from ledgercast.streaming import sinks

LATE_AFTER_MONTHS = 2


class StreamingAggregateTable(ABC):
    """A table that materializes a streaming aggregation grouped by ``SUM_KEY``."""

    SUM_KEY: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self._sums = VersionedTable(spark, f"{folder}/sums", key=self.SUM_KEY)
        self._checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def summarize(self, *streams: DataFrame) -> DataFrame:
        """Aggregate the input streams by ``SUM_KEY``."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        return sinks.start_foreach_batch(
            self.summarize(*streams), self._apply, self._checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._sums.read()

    def _apply(self, updates_df: DataFrame, batch: BatchId) -> None:
        sinks.upsert_changes(self._sums, updates_df, batch)


class DerivedView(StreamingAggregateTable):
    """A materialized view keyed by ``VIEW_KEY`` and derived from the stored aggregates."""

    VIEW_KEY: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._view = VersionedTable(spark, f"{folder}/view", key=self.VIEW_KEY)

    @abstractmethod
    def derive(self, updates_df: DataFrame) -> DataFrame:
        """Recompute the view rows affected by the updated aggregates in ``updates_df``."""

    def read(self) -> DataFrame:
        return self._view.read()

    def _apply(self, updates_df: DataFrame, batch: BatchId) -> None:
        super()._apply(updates_df, batch)
        self._view.upsert(self.derive(self._sums.read_last_write()), batch)


class LivePanel(StreamingAggregateTable):
    """The monthly panel of the four targets, including late adjustments to closed months."""

    SUM_KEY = PANEL_KEY

    def summarize(self, actuals: DataFrame) -> DataFrame:
        return (
            filter_panel_lines(actuals)
            .groupBy(*PANEL_KEY)
            .agg(
                F.count("*").alias("n_lines"),
                F.max("loaded_at").alias("last_loaded_at"),
                *totals(TARGETS),
            )
        )


class IngestCounts(StreamingAggregateTable):
    """Counts of raw, total, invalid-period, clean and late lines per UTC upload day and country."""

    SUM_KEY = ("upload_day", "country")

    def summarize(self, lines: DataFrame) -> DataFrame:
        month = F.col("month_start")
        is_detail = ~is_total_line()
        is_late = (
            month_index(F.col("upload_day")) - month_index(month) >= LATE_AFTER_MONTHS
        )
        return (
            with_report_month(with_path_columns(lines))
            .fillna("unknown", ["country"])
            .withColumn("upload_day", to_utc_date(F.col("uploaded_at")))
            .groupBy(*self.SUM_KEY)
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if(~is_detail).alias("total_rows"),
                F.count_if(is_detail & month.isNull()).alias("bad_period_rows"),
                F.count_if(is_detail & month.isNotNull()).alias("clean_rows"),
                F.count_if(is_detail & is_late).alias("late_rows"),
            )
        )


class LatestDeliveryTotals(DerivedView):
    """Monthly totals over each report's latest delivery. A correction retracts the delivery it supersedes."""

    VIEW_KEY = ("country", "report_type", "month_start")
    SUM_KEY = (*DELIVERY_KEY, *VIEW_KEY)

    def summarize(self, lines: DataFrame) -> DataFrame:
        # Group excluded lines under a null month rather than dropping them, so their delivery is still recorded.
        month = F.when(
            ~is_total_line(), period_month_start(F.col("fiscal_year_period"))
        )
        with_month_df = filter_valid_report_paths(lines).withColumn(
            "month_start", month
        )
        return with_month_df.groupBy(*self.SUM_KEY).agg(
            F.count("*").alias("n_lines"), *totals(TARGETS)
        )

    def derive(self, updates_df: DataFrame) -> DataFrame:
        """Recompute totals only for months covered by the current or an earlier delivery of an updated file."""
        file_sums_df = self._sums.lookup(updates_df.select("file_path"))
        affected_months_df = checkpoint_to_shared_dir(
            file_sums_df.select(*self.VIEW_KEY).dropna().distinct()
        )
        month_sums_df = checkpoint_to_shared_dir(self._sums.lookup(affected_months_df))
        deliveries_by_file = self._sums.lookup(
            month_sums_df.select("file_path")
        ).groupBy("file_path")
        return (
            month_sums_df.join(
                deliveries_by_file.agg(F.max("uploaded_at").alias("newest")),
                "file_path",
            )
            .withColumn("is_current", F.col("uploaded_at") == F.col("newest"))
            .groupBy(*self.VIEW_KEY)
            .agg(
                F.count_if("is_current").alias("n_files"),
                F.expr("sum(if(is_current, n_lines, 0)) AS n_lines"),
                *(total(name, where="is_current").alias(name) for name in TARGETS),
            )
        )

    def read(self) -> DataFrame:
        return super().read().filter(F.col("n_lines") > 0)


class PlanAttainment(DerivedView):
    """Monthly revenue per customer compared with a static budget."""

    SUM_KEY = PANEL_KEY
    VIEW_KEY = ("country", "ship_to_party", "month_start")

    def __init__(self, spark: SparkSession, folder: str, budget: DataFrame):
        super().__init__(spark, folder)
        self._budget = checkpoint_to_shared_dir(self._revenue(budget, "le0"))

    @staticmethod
    def _revenue(lines: DataFrame, output_col: str) -> DataFrame:
        in_scope_df = filter_panel_lines(
            lines.filter(is_reported_since(FIRST_COMPARED_DAY))
        )
        return in_scope_df.groupBy(*PANEL_KEY).agg(total(REVENUE).alias(output_col))

    def summarize(self, actuals: DataFrame) -> DataFrame:
        return self._revenue(actuals, "actuals")

    def derive(self, updates_df: DataFrame) -> DataFrame:
        affected_keys_df = updates_df.select(*self.VIEW_KEY)
        budget_df = semi_join_with_pruning(self._budget, affected_keys_df)
        actuals, le0 = F.sum("actuals"), F.sum("le0")
        return (
            self._sums.lookup(affected_keys_df)
            .join(budget_df, list(PANEL_KEY), "full")
            .groupBy(*self.VIEW_KEY)
            .agg(
                actuals.alias("actuals"),
                le0.alias("le0"),
                F.when(F.abs(le0) > HALF_CENT, F.try_divide(actuals, le0)).alias(
                    "attainment"
                ),
                total("actuals", where="le0 IS NULL").alias("unplanned_revenue"),
            )
        )


class ForecastErrors:
    """The error of each current forecast, updated as actuals arrive and newer exports supersede older ones.

    Each stored row covers one series and month. It holds the actuals, plus the latest export and error of each
    forecast (one per model, target and horizon). Each micro-batch is aggregated to the same grain and merged into
    the matching rows, so the query is stateless and needs no watermark.
    """

    KEY = (*SERIES_KEY, "target_month")
    _FORECAST = ("origin_date", "window_prediction", "model_type", "feature_forecasted")

    def __init__(self, spark: SparkSession, folder: str):
        self._months = VersionedTable(spark, f"{folder}/months", key=self.KEY)
        self._checkpoint = f"{folder}/months-checkpoint"

    def start(
        self,
        exports: DataFrame,
        actuals: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        sales = filter_panel_lines(actuals).select(
            *SERIES_KEY, F.col("month_start").alias("target_month"), *TARGETS
        )
        union_df = with_target_month(filter_valid_forecasts(exports)).unionByName(
            sales, allowMissingColumns=True
        )
        input_df = union_df.select(
            *self.KEY, *self._FORECAST, "exported_at", "forecast", *TARGETS
        )
        staging_table = RollingTable(self._months.spark, "arrived-months")

        def upsert_batch(batch_df: DataFrame, batch: BatchId) -> None:
            if not self._months.has_applied(batch):
                self._months.upsert(
                    self._merged(staging_table.write(self._summarized(batch_df))), batch
                )

        return sinks.start_foreach_batch(
            input_df, upsert_batch, self._checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return forecast errors, excluding forecasts that have no actuals yet or were retracted by a blank export."""
        return (
            self._months.read()
            .select(*self.KEY, *TARGETS, F.inline(F.arrays_zip("forecasts", "errors")))
            .filter(F.col("errors").isNotNull())
            .select("*", "forecasts.*")
            .withColumns(
                {"actual": get_target_value(), "forecast_error": F.round("errors", 4)}
            )
            .select(
                *(
                    *SERIES_KEY,
                    "origin_date",
                    "model_type",
                    "feature_forecasted",
                    "window_prediction",
                    "target_month",
                ),
                *("forecast", "actual", "forecast_error"),
            )
        )

    def _summarized(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch to the table's schema, without the ``errors`` column.

        Actuals are identified by a null ``origin_date``. Months without actuals have null targets.
        """
        is_actual = F.col("origin_date").isNull()
        latest_forecast = F.max_by(null_if_missing("forecast"), "exported_at").alias(
            "forecast"
        )
        forecast_struct = F.struct(*self._FORECAST, "exported_at", "forecast")
        return (
            batch_df.dropna(subset=self.KEY)
            .groupBy(*self.KEY, *self._FORECAST)
            .agg(
                F.max("exported_at").alias("exported_at"),
                latest_forecast,
                *totals(TARGETS),
            )
            .repartition(*self.KEY)
            .groupBy(*self.KEY)
            .agg(
                *(
                    F.max(F.when(is_actual, F.col(name))).alias(name)
                    for name in TARGETS
                ),
                F.collect_list(F.when(~is_actual, forecast_struct)).alias("forecasts"),
            )
        )

    def _merged(self, monthly_df: DataFrame) -> DataFrame:
        """Merge with existing rows for the same keys, keep each forecast's latest export, and compute the errors."""
        if self._months.exists():
            existing_df = self._months.lookup(monthly_df.select(*self.KEY))
            coalesce_args = (
                "concat(old.forecasts, new.forecasts), old.forecasts, new.forecasts"
            )
            is_superseded = " AND ".join(
                f"own.{key} <=> get(forecasts, at + 1).{key}"
                for key in self._FORECAST[::-1]
            )
            monthly_df = (
                monthly_df.alias("new")
                .join(existing_df.alias("old").hint("merge"), list(self.KEY), "left")
                .selectExpr(
                    *self.KEY,
                    *(
                        f"coalesce(old.{name} + new.{name}, old.{name}, new.{name}) AS {name}"
                        for name in TARGETS
                    ),
                    f"sort_array(coalesce({coalesce_args})) AS forecasts",
                )
                .withColumn(
                    "forecasts",
                    F.expr(f"filter(forecasts, (own, at) -> NOT ({is_superseded}))"),
                )
            )
        when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in TARGETS)
        error_expr = f"own.forecast - CASE own.feature_forecasted {when_clauses} END"
        return monthly_df.withColumn(
            "errors", F.expr(f"transform(forecasts, own -> {error_expr})")
        )
