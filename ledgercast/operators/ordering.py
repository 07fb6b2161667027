"""Distributed row numbering for groups of any size. ``row_number()`` would process a whole group in one task."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgercast.operators.bounded import MAX_BROADCAST_ROWS
from ledgercast.sources.storage import checkpoint_to_shared_dir
from ledgercast.sources.tables import create_local_dataframe


def sort_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``order``, so output files are globally ordered."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def with_row_number(
    df: DataFrame,
    column_name: str,
    order: Sequence[str],
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Number the rows of each ``within`` group by ``order``. The result is sorted the same way.

    After one range sort, a row's number is its position among its group's rows in the partition plus the group's
    row count in earlier partitions. This needs one count per partition and group, which is broadcast unless there
    are too many groups. The ``within`` columns must not be null.
    """
    sort_key = [*within, *order]
    join_keys = [*within, "_slice"]
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable before counting.
    indexed_df = checkpoint_to_shared_dir(
        sort_by_range(df, sort_key).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    counts_df = indexed_df.groupBy(*join_keys).agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    counts = counts_df.limit(MAX_BROADCAST_ROWS + 1).collect()
    if len(counts) <= MAX_BROADCAST_ROWS:
        schema = f"{counts_df.select(*join_keys).schema.toDDL()}, _offset bigint"
        joined_df = indexed_df.join(
            F.broadcast(
                create_local_dataframe(
                    df.sparkSession, list(_compute_partition_offsets(counts)), schema
                )
            ),
            join_keys,
        )
    else:
        preceding_count = F.sum("_rows").over(
            Window.partitionBy(*within).orderBy("_slice")
        ) - F.col("_rows")
        joined_df = sort_by_range(
            indexed_df.join(
                counts_df.withColumn("_offset", preceding_count - F.col("_first")),
                join_keys,
            ),
            sort_key,
        )
    return joined_df.selectExpr(
        *df.columns, f"_place + _offset + {start} AS {column_name}"
    )


def _compute_partition_offsets(partition_counts: list[Row]) -> Iterator[tuple]:
    preceding_counts = Counter()
    for *group, partition_id, n_rows, first_row_id in sorted(partition_counts):
        yield *group, partition_id, preceding_counts[*group] - first_row_id
        preceding_counts[*group] += n_rows
