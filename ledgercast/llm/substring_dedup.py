"""Remove long repeated byte substrings from a corpus, using one suffix array per shard.

The corpus is too large for a single suffix array, so texts are sharded by content. Every window of ``min_bytes``
has an *anchor* (a minimizer): the smallest hash among its shorter substrings. Identical windows share an anchor,
and adjacent windows usually do, so a text splits into a few *segments* with one anchor each:

1. Split the texts into segments, keeping only each segment's position, anchor and digest.
2. Drop segments whose anchor occurs once, as they contain no repeats. Deduplicate the rest, keeping a copy count.
3. Shard by anchor and concatenate each shard's segments. Identical windows are adjacent in the shard's suffix array.
4. Split skewed anchors with too many segments for one shard, such as those at the edges of a common passage:
   their segments are processed recursively as separate texts, with longer anchors.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import (
    GOLDEN,
    Ragged,
    to_list_arrays,
    chunks,
    ranges,
    run_offsets,
    to_ragged_bytes,
)
from ledgercast.llm.frames import (
    lookup_join,
    map_text_batches,
    compute_num_partitions,
    row_key,
    salted_join,
    materialize,
    text_or_empty,
)
from ledgercast.llm.suffix_arrays import build_plcp_array, build_suffix_array

MIN_BYTES = 400
SHARD_BYTES = 1 << 20
_SPANS_DDL = "array<struct<start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_NARROWING = 8
_CACHE_BYTES = 1 << 16


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs at another position in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans as byte
    offsets, end exclusive) and ``kept``, the remaining bytes. ``kept`` is binary because a span boundary may fall
    inside a multibyte character. All occurrences are removed, including overlapping ones, and matches never cross
    document boundaries. Rows count separately regardless of id, so all text in a duplicate row counts as repeated.
    A task needs about 80 times ``shard_bytes`` of memory.
    """
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    spans = _find_repeated_spans(
        texts.withColumn("copies", F.lit(1)),
        min_bytes,
        max(1, min_bytes * 4 // 5),
        shard_bytes,
    )
    texts_with_spans = texts.join(spans, "key", "left").select(
        "key.doc_id", "data", "spans"
    )
    return map_text_batches(
        texts_with_spans,
        _remove_spans,
        f"doc_id long, n_bytes long, removed {_SPANS_DDL}, kept binary",
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, choices: int, shard_bytes: int
) -> DataFrame:
    """Find spans covering the repeated windows of ``data`` per ``key``. A window has ``choices`` candidate anchors."""
    key_type = texts.schema["key"].dataType.simpleString()
    segment_fn = partial(_segment_batches, min_bytes=min_bytes, choices=choices)
    schema = f"key {key_type}, copies int, start long, length long, anchor long, digest binary, periodic boolean"
    segments = materialize(map_text_batches(texts, segment_fn, schema), "segments")
    n_occurrences = F.sum(F.col("copies") + F.col("periodic").cast("int")).alias("uses")
    repeated_anchors = (
        segments.groupBy("anchor").agg(n_occurrences).filter("uses > 1").drop("uses")
    )
    candidates = materialize(
        salted_join(segments, repeated_anchors, ["anchor"], "key"), "suspect-segments"
    )
    deduped = _deduplicate_segments(texts, candidates)

    skew_flags = deduped.groupBy("anchor").agg(
        (F.sum("length") > shard_bytes).alias("crowded")
    )
    skewed_anchors = materialize(
        skew_flags.filter(F.col("crowded") & F.lit(choices > 1)), "crowded-anchors"
    )
    deduped = lookup_join(deduped, skewed_anchors, ["anchor"], "digest", "left")
    matches = _search_shards(deduped.filter("crowded IS NULL"), min_bytes, shard_bytes)
    if not skewed_anchors.isEmpty():
        overflow = materialize(
            deduped.filter("crowded").selectExpr("digest AS key", "data", "copies"),
            "crowded-segments",
        )
        matches = matches.union(
            _find_repeated_spans(
                overflow, min_bytes, max(1, choices // _NARROWING), shard_bytes
            )
        )

    joined = salted_join(
        candidates.selectExpr("key", "start AS shift", "digest"),
        matches.distinct(),
        ["digest"],
        "key",
    )
    span = F.struct(
        *((F.col(name) + F.col("shift")).alias(name) for name in ("start", "end"))
    )
    spans = (
        joined.select("key", "shift", F.inline("spans"))
        .groupBy("key")
        .agg(F.collect_set(span).alias("spans"))
    )
    return materialize(spans, "repeated-spans")


def _deduplicate_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its bytes and its copy count, capped at two."""
    segments_by_key = (
        segments.groupBy("digest", "anchor", "length")
        .agg(
            F.expr("int(least(sum(copies), 2)) AS copies"),
            F.min(F.struct("key", "start")).alias("place"),
        )
        .groupBy("place.key")
        .agg(
            F.collect_list(
                F.struct("digest", "anchor", "copies", "place.start", "length")
            ).alias("parts")
        )
    )
    schema = (
        "digest binary, anchor long, copies int, start long, length long, data binary"
    )
    return materialize(
        map_text_batches(
            texts.join(segments_by_key, "key").select("data", "parts"),
            _attach_segment_bytes,
            schema,
        ),
        "segment-bytes",
    )


def _search_shards(segments: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    shard_id = F.pmod(
        F.xxhash64("anchor"),
        compute_num_partitions(segments, F.col("length"), shard_bytes),
    )
    shards = segments.select(
        shard_id.alias("shard"), "digest", "data", "copies"
    ).groupBy("shard")
    matches = shards.applyInArrow(
        lambda table: _search_shard(table, min_bytes),
        f"digest binary, spans {_SPANS_DDL}",
    )
    return materialize(matches, "segment-spans")


def _segment_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = [
            _split_into_segments(batch[rows], min_bytes, choices)
            for rows in chunks(batch["data"], _CACHE_BYTES)
        ]
        if segments:
            yield pa.concat_batches(segments)


def _split_into_segments(
    batch: pa.RecordBatch, min_bytes: int, choices: int
) -> pa.RecordBatch:
    """Split texts into runs of windows sharing an anchor. Runs are capped, as periodic text makes them unbounded."""
    texts = to_ragged_bytes(batch["data"])
    hashes = (
        _sliding_reduce(
            texts.values.astype(np.uint64), min_bytes - choices + 1, _hash_pair
        )
        * GOLDEN
    )
    anchors = _sliding_reduce(hashes, choices, np.minimum)

    start_limits = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
    boundaries = np.unique(
        np.concatenate([run_offsets(anchors), texts.offsets, start_limits])
    )
    row_indices = texts.offsets.searchsorted(boundaries[:-1], "right") - 1
    n_segments = np.where(
        boundaries[:-1] < start_limits[row_indices],
        -(-np.diff(boundaries) // choices),
        0,
    )
    starts = np.repeat(boundaries[:-1], n_segments) + choices * ranges(
        np.zeros_like(n_segments), n_segments
    )
    ends = (
        np.minimum(starts + choices, np.repeat(boundaries[1:], n_segments))
        + min_bytes
        - 1
    )
    row_indices = np.repeat(row_indices, n_segments)

    segments = _slice_bytes(texts, starts, ends)
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "copies": batch["copies"].take(row_indices),
            "start": starts - texts.offsets[row_indices],
            "length": ends - starts,
            "anchor": anchors[starts].view(np.int64),
            "digest": pa.array(map(xxhash.xxh3_128_digest, segments), pa.binary()),
            "periodic": pa.array(
                [_may_have_internal_repeat(segment, min_bytes) for segment in segments],
                pa.bool_(),
            ),
        }
    )


def _slice_bytes(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    data = texts.values.tobytes()
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _may_have_internal_repeat(segment: bytes, min_bytes: int) -> bool:
    """Check whether the substring shared by all windows occurs twice, which is required for two of them to match."""
    overlap = segment[len(segment) - min_bytes : min_bytes]
    return segment.find(overlap) != segment.rfind(overlap)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * GOLDEN
    hashes ^= hashes >> np.uint64(29)
    hashes += right
    return hashes


def _attach_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["data"]):
            texts = to_ragged_bytes(batch["data"][rows])
            segment_lists = batch["parts"][rows]
            segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
            starts = (
                np.repeat(texts.offsets[:-1], segment_lists.value_lengths())
                + segments["start"].to_numpy()
            )
            segment_bytes = _slice_bytes(
                texts, starts, starts + segments["length"].to_numpy()
            )
            yield segments.append_column("data", pa.array(segment_bytes, pa.binary()))


def _search_shard(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of repeated windows in each segment, omitting segments without repeats."""
    texts = segments["data"].to_pylist()
    shard = Ragged.of_lengths(
        np.frombuffer(b"\xff".join([*texts, b""]), np.uint8),
        [len(text) + 1 for text in texts],
    )
    suffix_array = build_suffix_array(shard.values)
    group_ids = (build_plcp_array(shard.values, suffix_array) < min_bytes)[
        suffix_array
    ].cumsum()

    # Weight each suffix by its segment's copy count, or by zero if its window extends past the end of the segment.
    copies = segments["copies"].to_numpy().astype(np.int8)
    run_lengths = np.column_stack(
        [shard.lengths - min_bytes, np.full(len(texts), min_bytes)]
    )
    weights = np.repeat(
        np.column_stack([copies, np.zeros_like(copies)]).ravel(), run_lengths.ravel()
    )[suffix_array]
    is_repeated = np.zeros(len(suffix_array), bool)
    is_repeated[suffix_array] = (weights > 0) & (np.bincount(group_ids, weights) > 1)[
        group_ids
    ]

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    row_indices = shard.offsets.searchsorted(starts, "right") - 1
    segment_starts = shard.offsets[row_indices]
    list_offsets = run_offsets(row_indices)
    spans = pa.StructArray.from_arrays(
        [starts - segment_starts, ends - segment_starts + min_bytes - 1],
        ["start", "end"],
    )
    return pa.table(
        {"digest": segments["digest"].take(row_indices[list_offsets[:-1]])}
        | to_list_arrays(list_offsets, {"spans": spans})
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["data"]):
            texts = batch["data"][rows].to_pylist()
            removed_spans = [
                _merged(spans or []) for spans in batch["spans"][rows].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array(removed_spans, _SPANS_ARROW_TYPE),
                    "kept": pa.array(
                        map(_bytes_outside_spans, texts, removed_spans), pa.binary()
                    ),
                }
            )


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
