"""Write a corpus as shuffled shards using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second permutes each bucket
with Spark's ``shuffle`` function (Fisher-Yates) and writes it. The concatenated buckets form a uniformly random
permutation of all rows, and the shards are equal-sized contiguous ranges of it. Only built-in functions are used,
and the rows cross the network once.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.frames import eager_shuffle_cleanup, text_or_empty

N_SHARDS = 16
BUCKET_BYTES = 16 << 20
# Estimated memory overhead per row, excluding its text.
_ROW_BYTES = 256


def assign_shards(
    docs: DataFrame,
    n_shards: int = N_SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it (zero-based, no gaps), replacing any such columns.

    Shard row counts differ by at most one. The order depends on the rows, ``seed`` and ``bucket_bytes`` but not on
    the input partitioning, so task retries are deterministic. Duplicate texts with different ids are distributed
    like any other rows. Rows with the same id and text, including nulls, share a bucket but get distinct slots.
    """
    n_rows, n_bytes = docs.select(
        F.count("*"), F.sum(F.octet_length(text_or_empty()) + _ROW_BYTES)
    ).first()
    n_buckets = max(1, math.ceil((n_bytes or 0) / bucket_bytes))
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucketed = docs.select(
        F.pmod(row_hash, n_buckets).cast("int").alias("bucket"),
        F.struct(row_hash.alias("draw"), F.struct("*").alias("row")).alias("entry"),
    )

    # Each bucket gets one extra row holding its global offset: the total row count of the preceding buckets.
    rows_before = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("bucket").count().select("bucket", rows_before.alias("start"))
    )
    # collect_list order is nondeterministic, so sort by hash to make the seeded shuffle reproducible.
    sorted_entries = F.array_sort(
        F.collect_list("entry"),
        lambda left, right: (left.draw > right.draw).cast("int")
        - (left.draw < right.draw).cast("int"),
    )
    # Spark adds the partition id, which here is the bucket id, to the seed.
    shuffled_entries = F.shuffle("entries", seed % (1 << 31) << 32)
    sharded = (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.max("start").alias("start"), sorted_entries.alias("entries"))
        .select("start", shuffled_entries.alias("entries"))
        .select("start", F.posexplode_outer("entries").alias("place", "entry"))
        .selectExpr("entry.row", "start + place AS rank")
        .withColumn("shard", F.expr(f"int(rank * {n_shards} DIV {max(n_rows, 1)})"))
        .withColumn(
            "slot",
            F.expr(f"rank - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}"),
        )
    )
    input_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    )
    return sharded.select(*input_cols, "shard", "slot")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int = N_SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the ``assign_shards`` output to a new directory, partitioned by shard in slot order, and read it back."""
    sharded = assign_shards(docs, n_shards, seed, bucket_bytes)
    with eager_shuffle_cleanup(docs.sparkSession):
        sharded.sortWithinPartitions("shard", "slot").write.parquet(
            output_dir, partitionBy="shard", compression="zstd"
        )
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)
