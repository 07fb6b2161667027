import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgercast.llm import queries
from ledgercast.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    uses_python_workers,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    counts = [sizes[shard] for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def get_sharded_doc_order(docs, **options):
    sharded_df = assign_shards(docs, bucket_bytes=100_000, **options).select(
        "shard", "slot", "doc_id"
    )
    return [doc_id for _, _, doc_id in sorted(sharded_df.collect())]


def test_shuffled_shards_writes_each_document_once(spark, given_tables, given_rows):
    result = queries.shuffled_shards(spark, given_tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in given_rows
    ]
    assert sort_rows(row[:4] for row in result) == sort_rows(expected)
    assert_shards_balanced_and_contiguous(result, 16)


def test_order_is_random_and_depends_on_seed_not_partitioning(spark):
    docs = make_documents_df(
        spark, ((doc_id, "one text for all") for doc_id in range(4_000))
    )
    order = get_sharded_doc_order(docs)
    assert order == get_sharded_doc_order(
        docs.repartition(7, F.rand()).sortWithinPartitions(F.rand())
    )
    for other_order in (
        range(4_000),
        get_sharded_doc_order(docs, seed=1),
        np.roll(order, 1),
    ):
        assert abs(np.corrcoef(order, other_order)[0, 1]) < 0.06


def test_duplicate_texts_are_distributed_evenly_across_buckets(spark):
    sharded_df = assign_shards(
        make_documents_df(spark, ((doc_id, "copy") for doc_id in range(4_000))),
        bucket_bytes=100_000,
    )
    sizes = [
        row["count"]
        for row in sharded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 11 and max(sizes) < 450 and not uses_python_workers(sharded_df)


def test_writes_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = make_documents_df(spark, edge_case_rows())
    written_df = write_shards(
        docs, str(tmp_path / "shards"), n_shards=4, bucket_bytes=100_000
    )
    assert sorted(written_df.columns) == sorted(docs.columns)
    assert sort_rows(written_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()
    )
    assert_shards_balanced_and_contiguous(written_df.collect(), 4)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_fewer_documents_than_shards(spark, tmp_path):
    assert_shards_balanced_and_contiguous(
        assign_shards(
            make_documents_df(spark, [(1, "a"), (2, None), (3, "")])
        ).collect(),
        16,
    )
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "none")).collect()
        == []
    )
