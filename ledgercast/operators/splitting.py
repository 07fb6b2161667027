"""Per-horizon selection of labelled panel rows and their deterministic train/test split."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.operators.panel import RUN_DATE, is_before_cutoff
from ledgercast.operators.series import with_remaining_row_count
from ledgercast.schema import HORIZONS, PANEL_KEY, SERIES_KEY

TEST_FRACTION = 0.2
SEED = 123
_NUM_HASH_BUCKETS = 1 << 30


def with_split_hash(panel: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``draw``, a 64-bit hash of the seed and the row's key.

    Unlike ``rand()``, it is deterministic across row orderings, partitionings and task retries.
    """
    return panel.selectExpr("*", f"xxhash64({seed}L, {', '.join(PANEL_KEY)}) AS draw")


def is_test_row(horizon: int | str, test_fraction: float = TEST_FRACTION) -> Column:
    """Return whether a row's ``draw`` puts it in the test set at ``horizon`` (a number or a column name)."""
    return F.expr(
        f"pmod(xxhash64(draw, {horizon}), {_NUM_HASH_BUCKETS}) < {round(test_fraction * _NUM_HASH_BUCKETS)}"
    )


def split_labelled_rows(
    panel: DataFrame,
    run_date: date = RUN_DATE,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Explode each training row into one row per horizon at which it has a label, with an ``is_test`` flag."""
    labelled_df = with_remaining_row_count(panel).filter(
        is_before_cutoff(run_date) & (F.col("rows_ahead") > 0)
    )
    horizons = F.sequence(F.lit(1), F.least("rows_ahead", F.lit(max(HORIZONS))))
    exploded_df = with_split_hash(labelled_df, seed).withColumn(
        "horizon", F.explode(horizons)
    )
    return exploded_df.select(
        *PANEL_KEY, "horizon", is_test_row("horizon", test_fraction).alias("is_test")
    )


def count_labelled_rows(panel: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Count the labelled training rows and series per country and horizon.

    All but the last h rows of a series have a label at horizon h, and its training rows come first,
    so two counts per series are enough and no sort is needed.
    """
    series_counts_df = panel.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_months"),
        F.count_if(is_before_cutoff(run_date)).alias("n_before_cutoff"),
    )
    labelled_count = F.expr("greatest(least(n_before_cutoff, n_months - horizon), 0)")
    return (
        series_counts_df.withColumn("horizon", F.explode(F.lit(list(HORIZONS))))
        .groupBy("country", "horizon")
        .agg(
            F.sum(labelled_count).alias("n_rows"),
            F.count_if(labelled_count > 0).alias("n_series"),
        )
        .withColumn("is_trainable", F.col("n_rows") > 0)
    )
