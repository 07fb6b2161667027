"""Size guards for driver-side collects, broadcasts and under-partitioned inputs."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgercast.functions.names import sql_in_condition

# Tables and model sets are named by country. More distinct values than this means the column holds the wrong data.
MAX_COUNTRIES = 1_000
MAX_FILTER_VALUES = 5_000
MAX_BROADCAST_ROWS = 500_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise ``ValueError`` rather than truncate if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def collect_countries(df: DataFrame) -> list[str]:
    """Return the sorted distinct values of ``country``."""
    rows = collect_bounded(df.select("country").distinct(), MAX_COUNTRIES, "countries")
    return sorted(country for (country,) in rows)


def semi_join_with_pruning(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df`` on all of the latter's columns, shuffling as little of ``df`` as possible.

    The min/max range of each key column, such as a batch's months, is pushed down to the scan as a filter. The
    remaining rows use a broadcast join if ``keys_df`` is small, and a regular join otherwise.
    """
    join_keys = keys_df.columns
    range_exprs = (
        f"array(string(min({name})), string(max({name})))" for name in join_keys
    )
    n_keys, *ranges = keys_df.selectExpr("count(*)", *range_exprs).first()
    for (name, dtype), (low, high) in zip(keys_df.dtypes, ranges):
        df = df.filter(
            F.col(name).between(F.lit(low).cast(dtype), F.lit(high).cast(dtype))
        )
    lookup_df = (
        F.broadcast(keys_df) if n_keys <= MAX_BROADCAST_ROWS else keys_df.distinct()
    )
    return df.join(lookup_df, join_keys, "left_semi")


def filter_by_key_values(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter on one string key column.

    A short key list becomes an ``IN`` filter, which enables file skipping. Longer ones use ``semi_join_with_pruning``.
    """
    (column,) = keys_df.columns
    values = [value for (value,) in keys_df.limit(MAX_FILTER_VALUES + 1).collect()]
    return (
        df.filter(sql_in_condition(column, values))
        if len(values) <= MAX_FILTER_VALUES
        else semi_join_with_pruning(df, keys_df)
    )


def repartition_if_needed(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition before expensive per-row work if the input is streaming or has fewer files than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_column)
        if df.isStreaming or 0 < len(df.inputFiles()) < parallelism
        else df
    )
