"""Shared DataFrame helpers for materialization, partition sizing and skew-resistant joins."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercast.llm.arrays import CHUNK_BYTES
from ledgercast.sources.storage import make_work_path

MAX_BROADCAST_BYTES = 16 << 20
ROWS_PER_SLICE = 10_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Inside a lambda it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each enclosed action as soon as that action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = make_work_path(spark, label)
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures it.

    Several copies of each text batch are held in memory at once, all outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)


def map_text_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with a capped batch size, for rows that contain full document text."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def compute_num_partitions(df: DataFrame, size: Column, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed to hold the sum of ``size``, at least one."""
    return max(1, math.ceil((df.select(F.sum(size)).first()[0] or 0) / partition_size))


def fits_broadcast(df: DataFrame, allowance: int = 1) -> bool:
    """Check that a materialized DataFrame fits in ``allowance * MAX_BROADCAST_BYTES``, both on disk and as JSON."""
    max_bytes = allowance * MAX_BROADCAST_BYTES
    json_bytes = F.octet_length(F.to_json(F.struct("*")))
    return (
        estimate_size_bytes(df) <= max_bytes
        and compute_num_partitions(df, json_bytes, max_bytes) == 1
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough. Intended for joins without key skew."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    spread_by: str,
    how: str = "inner",
    allowance: int = 1,
) -> DataFrame:
    """Join a materialized lookup table to ``df``, broadcasting it if it fits and using ``salted_join`` otherwise."""
    if fits_broadcast(lookup_df, allowance):
        return df.join(F.broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with few rows per key to ``df``, whose join keys may be arbitrarily skewed.

    Keys are counted first to find the hot ones. Their rows in ``df`` are salted with a hash of the ``spread_by``
    column, and only their rows in ``lookup_df`` are replicated, once per salt value.
    """
    n_salts = F.ceil(F.count("*") / ROWS_PER_SLICE).alias("n_slices")
    hot_keys = broadcast_if_small(
        materialize(df.groupBy(*on).agg(n_salts).filter("n_slices > 1"), "popular-keys")
    )
    df, lookup_df = (
        side.join(hot_keys, on, "left").fillna(1, ["n_slices"])
        for side in (df, lookup_df)
    )
    salted_df = df.withColumn(
        "key_slice", F.pmod(F.xxhash64(spread_by), "n_slices")
    ).drop("n_slices")
    replicated_df = lookup_df.withColumn(
        "key_slice", F.expr("explode(sequence(0, n_slices - 1))")
    ).drop("n_slices")
    return salted_df.join(replicated_df, [*on, "key_slice"], how).drop("key_slice")


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column DataFrame ``excluded_keys``."""
    keyed_df = docs.select(F.struct("*").alias("document"), key.alias("key"))
    keys_df = broadcast_if_small(materialize(excluded_keys.toDF("key"), "unwanted"))
    return keyed_df.join(keys_df, "key", "left_anti").select("document.*")
