"""N-gram counting for Kneser-Ney smoothing, without pruning or sampling.

Tasks pre-aggregate the n-grams of their texts, and Spark shuffles the partial counts by table shard. Each shard's
task merges them, writes the shard file, and emits the input for the next lower order: one continuation count for
each n-gram's suffix, and the n-gram's count towards its context totals. Each order therefore costs one shuffle.
The corpus is counted in several passes (*waves*) over disjoint sets of words to reduce peak shuffle space.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgercast.llm.arrays import (
    GOLDEN,
    Ragged,
    to_list_arrays,
    chunks,
    flatten_list_array,
    mix_hash64,
    run_offsets,
    sort_hashes,
    hash_words,
)
from ledgercast.llm.frames import (
    map_text_batches,
    compute_num_partitions,
    materialize,
    text_or_empty,
)
from ledgercast.llm.hash_arrays import ShardedHashTable

SHARD_BYTES = 4 << 20
# End-of-text token, also used to pad the context at the start of a text.
BOUNDARY_TOKEN = np.uint64(1)
# Counts at or above this value share one bin in the count-of-counts statistics.
LARGE_COUNT = 5
_MAX_WAVE_BITS = 2
# Tables keyed by a single word have one eighth as many shards as those keyed by longer n-grams.
_WORD_SHARD_BITS = 3
_CONTEXT_WIDTH = 4


class TableId(NamedTuple):
    """Identifies a count table by kind and n-gram order.

    ``words`` holds raw word counts, and ``grams`` the Kneser-Ney counts of an order. ``contexts`` holds, for each
    n-gram prefix, the total count of its n-grams and how many of them have a count of 1, 2 and 3+. ``tally`` is not
    written as a table; it holds the number of n-grams and the sum of their counts per count bin.
    """

    kind: str
    order: int

    @property
    def n_words(self) -> int:
        return {"grams": self.order, "contexts": self.order - 1}.get(self.kind, 1)

    @property
    def width(self) -> int:
        return _CONTEXT_WIDTH if self.kind == "contexts" else 1


WORDS = TableId("words", 0)
UNIGRAMS = TableId("grams", 1)


@dataclass
class CountTables:
    """The storage location and n-gram key scheme of a model's count tables."""

    folder: str
    order: int
    shard_bits: int
    n_tokens: int = 0
    _opened: dict[TableId, ShardedHashTable] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def wave_bits(self) -> int:
        return min(self.arrays(WORDS).shard_bits, _MAX_WAVE_BITS)

    def arrays(self, table: TableId) -> ShardedHashTable:
        if table not in self._opened:
            is_single_word = table.n_words == 1
            shard_bits = max(self.shard_bits - _WORD_SHARD_BITS * is_single_word, 0)
            folder = f"{self.folder}/{table.kind}-{table.order}"
            self._opened[table] = ShardedHashTable(
                folder,
                shard_bits,
                table.width,
                stored_bits=64 if is_single_word else 32,
            )
        return self._opened[table]

    def find(
        self,
        table: TableId,
        words: Sequence[np.ndarray],
        pivot_counts: np.ndarray | None = None,
    ) -> np.ndarray:
        if not self.n_tokens:
            return np.zeros((table.width, len(words[0])), np.int64)
        return self.arrays(table).find(self.keys(table, words, pivot_counts))

    def keys(
        self,
        table: TableId,
        words: Sequence[np.ndarray],
        pivot_counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Hash n-grams into a key range determined by their *pivot*, the last word of the context.

        The range grows with the pivot's frequency. N-grams with a rare pivot are co-located in one shard, where
        their lower-order contributions are aggregated before the shuffle. Those with a frequent word or word pair
        spread over as many shards as they need, which avoids skew. The pivot's leading bits (its wave) are preserved.
        """
        if len(words) == 1:
            return words[0]
        pivots = words[-1 if table.kind == "contexts" else -2]
        if pivot_counts is None:
            (pivot_counts,) = self.find(WORDS, [pivots])
        shift_bits = np.maximum(
            self.n_tokens.bit_length() - np.frexp(pivot_counts)[1] - 2, self.wave_bits
        )
        offsets = reduce(
            lambda acc, word: mix_hash64(acc * GOLDEN + word), words
        ) >> shift_bits.astype(np.uint64)
        low_bits_mask = np.uint64((1 << 64 - self.wave_bits) - 1)
        return pivots & ~low_bits_mask | (pivots + offsets) & low_bits_mask


def token_stream(texts: pa.Array) -> Ragged:
    """Return each text's word hashes followed by the boundary token."""
    words = hash_words(texts)
    return Ragged.of_lengths(
        np.insert(words.values, words.offsets[1:], BOUNDARY_TOKEN), words.lengths + 1
    )


def ngram_columns(tokens: Ragged, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one array per n-gram position."""
    words = [tokens.values]
    for _ in range(order - 1):
        words.insert(0, np.roll(words[0], 1))
        words[0][tokens.offsets[:-1]] = BOUNDARY_TOKEN
    return words


def count_ngrams(
    docs: DataFrame, folder: str, order: int, shard_bytes: int
) -> tuple[CountTables, np.ndarray]:
    """Write all count tables to ``folder``, with roughly one shard per ``shard_bytes`` of text.

    Also returns the count-of-counts statistics, indexed by order (0 for raw word counts), count bin, and metric
    (number of n-grams or sum of counts).
    """
    texts_df = docs.select("text")
    n_shards = compute_num_partitions(
        texts_df, F.octet_length(text_or_empty()) + 1, shard_bytes
    )
    counter = _NgramCounter(CountTables(folder, order, (n_shards - 1).bit_length()))
    results = [
        counter.merged(
            map_text_batches(texts_df, counter.word_sums, counter.layout),
            UNIGRAMS.order,
        )
    ]

    counter = _NgramCounter(
        replace(
            counter.tables,
            n_tokens=int(_sum_count_statistics(results, order)[0, :, 1].sum()),
        )
    )
    for wave in range(1 << counter.tables.wave_bits):
        results.append(
            counter.merged(
                map_text_batches(
                    texts_df, partial(counter.gram_sums, wave=wave), counter.layout
                ),
                order,
            )
        )
    results.append(
        counter.merged(
            reduce(DataFrame.union, results).where("kind = 'grams'"), UNIGRAMS.order
        )
    )
    return counter.tables, _sum_count_statistics(results, order)


def _sum_count_statistics(results: list[DataFrame], order: int) -> np.ndarray:
    count_bins = F.inline(F.arrays_zip("word_0", "count_0", "count_1"))
    stats_df = (
        reduce(DataFrame.union, results)
        .where("kind = 'tally'")
        .select("order", count_bins)
    )
    count_stats = np.zeros((order + 1, LARGE_COUNT + 1, 2), np.int64)
    for table_order, count_bin, *sums in (
        stats_df.groupBy("order", "word_0").sum("count_0", "count_1").collect()
    ):
        count_stats[table_order, count_bin] = sums
    return count_stats


class _NgramCounter:
    """Executor-side counting steps. Each row holds one task's partial counts for one table shard, as arrays."""

    def __init__(self, tables: CountTables):
        self.tables = tables
        self._words = [f"word_{i}" for i in range(tables.order)]
        self._counts = [f"count_{i}" for i in range(_CONTEXT_WIDTH)]
        key_fields = {"kind": pa.string(), "order": pa.int32(), "shard": pa.int32()}
        self._schema = pa.schema(
            key_fields | dict.fromkeys(self._words + self._counts, pa.list_(pa.int64()))
        )
        self.layout = from_arrow_schema(self._schema)

    def merged(self, counts_df: DataFrame, order: int) -> DataFrame:
        """Merge the partial counts of ``order`` and of all lower-order tables derived from them.

        The result holds only count statistics and, for a wave, its partial unigram counts.
        """
        for _ in range(order):
            shards = counts_df.groupBy("kind", "order", "shard")
            counts_df = shards.applyInArrow(
                lambda rows: self._merge(rows, unigrams_whole=order == 1), self.layout
            )
        return materialize(counts_df, "ngram-sums")

    def word_sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in self._streams(batches):
            yield self._dealt(
                WORDS, [tokens.values], np.ones((1, len(tokens.values)), np.int64)
            )

    def gram_sums(
        self, batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        table = TableId("grams", self.tables.order)
        for tokens in self._streams(batches):
            words = ngram_columns(tokens, table.order)
            wave_indices = np.flatnonzero(
                words[-2] >> np.uint64(64 - self.tables.wave_bits) == wave
            )
            yield self._dealt(
                table,
                [column[wave_indices] for column in words],
                np.ones((1, len(wave_indices)), np.int64),
            )

    @staticmethod
    def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[Ragged]:
        return (
            token_stream(batch["text"][rows])
            for batch in batches
            for rows in chunks(batch["text"])
        )

    def _merge(self, rows: pa.Table, unigrams_whole: bool) -> pa.Table:
        table = TableId(rows["kind"][0].as_py(), rows["order"][0].as_py())
        shard = rows["shard"][0].as_py()
        if table.kind == "tally":
            return rows
        words = [
            flatten_list_array(rows[name]).view(np.uint64)
            for name in self._words[: table.n_words]
        ]
        counts = np.array(
            [flatten_list_array(rows[name]) for name in self._counts[: table.width]]
        )
        if table == UNIGRAMS and not unigrams_whole:
            return pa.Table.from_batches([self._dealt(table, words, counts)])
        keys, words, counts = self._summed(table, words, counts)
        self.tables.arrays(table).write(shard, keys, counts)
        return pa.Table.from_batches(
            self._contributions(table, shard, words, counts[0]), self._schema
        )

    def _contributions(
        self, table: TableId, shard: int, words: list[np.ndarray], counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        if table.kind == "contexts":
            return
        count_bins = np.minimum(counts, LARGE_COUNT)
        count_stats = np.array(
            [np.bincount(count_bins), np.bincount(count_bins, counts)], np.int64
        )
        n_bins = count_stats.shape[1]
        yield self._rows(
            TableId("tally", table.order),
            np.full(n_bins, shard),
            [np.arange(n_bins)],
            count_stats,
        )
        if table.order > 1:
            yield self._dealt(
                TableId("grams", table.order - 1),
                words[1:],
                np.ones((1, len(counts)), np.int64),
            )
            context_counts = np.array([counts, counts == 1, counts == 2, counts > 2])
            yield self._dealt(
                TableId("contexts", table.order), words[:-1], context_counts
            )

    def _summed(
        self, table: TableId, words: list[np.ndarray], counts: np.ndarray
    ) -> tuple:
        """Return the keys, words and summed counts of the distinct n-grams, sorted by key."""
        keys, sort_order = sort_hashes(self.tables.keys(table, words))
        offsets = run_offsets(keys)
        unique_indices = sort_order[offsets[:-1]]
        sums = np.diff(
            counts.take(sort_order, axis=1)
            .cumsum(axis=1)
            .take(offsets[1:] - 1, axis=1),
            axis=1,
            prepend=0,
        )
        return keys[offsets[:-1]], [column[unique_indices] for column in words], sums

    def _dealt(
        self, table: TableId, words: list[np.ndarray], counts: np.ndarray
    ) -> pa.RecordBatch:
        keys, words, counts = self._summed(table, words, counts)
        return self._rows(
            table, self.tables.arrays(table).shards_of(keys), words, counts
        )

    def _rows(
        self,
        table: TableId,
        shards: np.ndarray,
        words: list[np.ndarray],
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        offsets = run_offsets(shards)
        values = dict(
            zip(self._words, (column.view(np.int64) for column in words))
        ) | dict(zip(self._counts, counts))
        list_arrays = to_list_arrays(offsets, values)
        n_rows = len(offsets) - 1
        value_columns = (
            list_arrays.get(name, pa.nulls(n_rows, pa.list_(pa.int64())))
            for name in self._words + self._counts
        )
        key_columns = (
            [table.kind] * n_rows,
            [table.order] * n_rows,
            shards[offsets[:-1]],
        )
        return pa.record_batch([*key_columns, *value_columns], self._schema)
