"""Group documents by signature into *neighbourhoods*: candidate groups such that every similar pair shares one.

Documents are hash-partitioned into blocks. Each block sends one lookup request per distinct signature and gets back
its document frequency and its *leader*, the smallest id among the documents that have it. Even a heavily skewed
signature therefore costs one entry per block, and document pairs are never materialized. A document is assigned to
the neighbourhoods of the leaders of its rarest signatures, or to none if those signatures are unique to it.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import (
    Ragged,
    to_list_arrays,
    flatten_list_array,
    run_offsets,
)
from ledgercast.llm.frames import compute_num_partitions, text_or_empty
from ledgercast.llm.partenum import Signatures, Similarity

_MESSAGE_SCHEMA = "block int, bucket int, fingerprint array<int>, n_holders array<int>, leader array<long>"
_RESULT_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, leaders array<long>, text string"
)
_LOW_32_BITS_MASK = 0xFFFFFFFF
_MAX_DOC_FREQUENCY = np.iinfo(np.int32).max
# Estimated per-row overhead in bytes, excluding the text.
ROW_BYTES = 64


def with_leaders(
    docs: DataFrame,
    similarity: Similarity,
    signature_fn: Callable[[Ragged], Signatures],
    block_bytes: int,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the shingle set's ``digest``, ``leaders`` and ``text`` for each row.

    ``text`` is null for rows without leaders.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_blocks = compute_num_partitions(
        texts_df, F.octet_length("text") + ROW_BYTES, block_bytes
    )
    n_blocks = max(n_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    counter = _SignatureCounter(similarity, signature_fn, n_buckets=n_blocks)

    block_id = F.pmod(F.xxhash64("doc_id", "text"), n_blocks).cast("int")
    blocks = texts_df.withColumn("block", block_id).groupBy("block")
    requests = blocks.applyInArrow(
        lambda rows: counter.questions(rows), _MESSAGE_SCHEMA
    )
    responses = (
        requests.groupBy("bucket")
        .applyInArrow(_find_shared_signatures, _MESSAGE_SCHEMA)
        .groupBy("block")
    )
    return blocks.cogroup(responses).applyInArrow(
        lambda rows, response_rows: counter.choices(rows, response_rows), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SignatureCounter:
    """Counts signatures per block and selects each document's leaders.

    A signature is shuffled as its bucket plus a 32-bit fingerprint. A collision only adds a false-positive candidate.
    """

    similarity: Similarity
    sign: Callable[[Ragged], Signatures]
    n_buckets: int

    def _signatures(self, block: pa.Table, shingle_sets: Ragged) -> Signatures:
        """Compute a block's signatures, skipping rows with a null id because no link could reference them."""
        has_id = block["doc_id"].is_valid().to_numpy()
        return self.sign(
            Ragged.of_lengths(
                shingle_sets.values[has_id.repeat(shingle_sets.lengths)],
                shingle_sets.lengths * has_id,
            )
        )

    def _addresses(self, signatures: Signatures) -> np.ndarray:
        keys = signatures.keys.view(np.int64)
        return (
            (keys >> 32 & _LOW_32_BITS_MASK) * self.n_buckets & ~_LOW_32_BITS_MASK
        ) | keys & _LOW_32_BITS_MASK

    def questions(self, block: pa.Table) -> pa.Table:
        signatures = self._signatures(
            block, self.similarity.shingle_sets(block["text"])
        )
        keys = self._addresses(signatures).ravel()
        doc_ids = np.repeat(
            block["doc_id"].fill_null(0).to_numpy()[signatures.row_owners],
            signatures.keys.shape[1],
        )
        doc_freqs, leaders, unique_indices = _aggregate_by_key(
            keys, np.ones_like(doc_ids), doc_ids
        )
        # Keep entries in document order within each bucket so that the leader ids compress well.
        indices = (
            np.sort(keys[unique_indices] & ~_LOW_32_BITS_MASK | unique_indices)
            & _LOW_32_BITS_MASK
        )
        buckets = keys[indices] >> 32
        blocks = np.full_like(buckets, block["block"][0].as_py())
        return _pack_messages(
            blocks, buckets, keys[indices], doc_freqs[indices], leaders[indices]
        )

    def choices(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets = self.similarity.shingle_sets(block["text"])
        signatures = self._signatures(block, shingle_sets)
        keys = self._addresses(signatures)
        shared_keys = _repeat_per_entry(responses, "bucket") << 32 | flatten_list_array(
            responses["fingerprint"]
        ).view(np.uint32)
        indices = (
            pc.index_in(keys.ravel("F"), pa.array(shared_keys)).fill_null(-1).to_numpy()
        )
        indices = indices.reshape(keys.shape, order="F")
        doc_freqs = np.append(flatten_list_array(responses["n_holders"]), 1)[indices]
        rows, columns = (
            signatures.needed(doc_freqs << 32 | keys & _LOW_32_BITS_MASK)
            & (indices >= 0)
        ).nonzero()

        leaders = flatten_list_array(responses["leader"])[indices[rows, columns]]
        offsets = signatures.row_owners[rows].searchsorted(np.arange(len(block) + 1))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": shingle_sets.lengths,
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets.rows()), pa.binary()
                ),
                "leaders": pa.array(
                    map(np.unique, Ragged(leaders, offsets).rows()),
                    pa.list_(pa.int64()),
                ),
                "text": pc.if_else(np.diff(offsets) > 0, block["text"], None),
            }
        )


def _find_shared_signatures(requests: pa.Table) -> pa.Table:
    """Aggregate a bucket's entries across all blocks and return those whose signature occurs in multiple documents."""
    fingerprints = flatten_list_array(requests["fingerprint"])
    doc_freqs, leaders, _ = _aggregate_by_key(
        fingerprints,
        flatten_list_array(requests["n_holders"]),
        flatten_list_array(requests["leader"]),
    )
    columns = (
        _repeat_per_entry(requests, "block"),
        _repeat_per_entry(requests, "bucket"),
        fingerprints,
        doc_freqs,
        leaders,
    )
    shared_indices = np.flatnonzero(doc_freqs > 1)
    return _pack_messages(*(column[shared_indices] for column in columns))


def _aggregate_by_key(
    keys: np.ndarray, doc_freqs: np.ndarray, leaders: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the total document frequency and minimum leader of each entry's key, plus one index per distinct key."""
    sort_order = keys.argsort()
    group_offsets = run_offsets(keys[sort_order])
    group_ids = np.empty(len(keys), np.intp)
    group_ids[sort_order] = Ragged(sort_order, group_offsets).owners
    unique_indices = sort_order[group_offsets[:-1]]
    min_leaders = leaders[unique_indices]
    np.minimum.at(min_leaders, group_ids, leaders)
    return (
        np.bincount(group_ids, doc_freqs).astype(np.int64)[group_ids],
        min_leaders[group_ids],
        unique_indices,
    )


def _pack_messages(
    blocks: np.ndarray,
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    doc_freqs: np.ndarray,
    leaders: np.ndarray,
) -> pa.Table:
    """Pack each run of consecutive entries with the same block and bucket into one row."""
    offsets = run_offsets(blocks << 32 | buckets)
    key_columns = {
        "block": blocks[offsets[:-1]].astype(np.int32),
        "bucket": buckets[offsets[:-1]].astype(np.int32),
    }
    doc_freqs = np.minimum(doc_freqs, _MAX_DOC_FREQUENCY).astype(np.int32)
    value_columns = {
        "fingerprint": fingerprints.astype(np.int32),
        "n_holders": doc_freqs,
        "leader": leaders,
    }
    return pa.table(key_columns | to_list_arrays(offsets, value_columns))


def _repeat_per_entry(messages: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        messages[column].to_numpy().astype(np.int64),
        pc.list_value_length(messages["leader"]).to_numpy(),
    )
