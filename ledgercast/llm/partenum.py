"""Shingling and signature generation, such that any two similar sets share at least one signature.

Implements PartEnum (Arasu, Ganti and Kaushik, 2006). Sets of similar size that meet a Jaccard threshold differ in a
bounded number of shingles. The shingle domain is split into enough *partitions* that at least one contains few of
those differences, and each partition is split into *parts*. Every subset that omits one part per allowed difference
is hashed into a signature, and the subset that omits the differing parts is identical in both sets.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgercast.llm.arrays import GOLDEN, Ragged, mix_hash64, ranges, hash_words

# Inclusive upper bound on the set size in each size band.
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(54)).astype(np.int64))


class Signatures(NamedTuple):
    """Signatures for a batch of sets, with one row of ``keys`` per partition.

    A *probe* is one set in one size band and covers a contiguous range of those rows. A similar set differs from
    the probe's set in at most ``tolerances`` shingles. One difference can invalidate any signature of a partition,
    but invalidating all of them takes ``n_omitted`` more.
    """

    keys: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    tolerances: np.ndarray
    n_omitted: int

    @property
    def row_owners(self) -> np.ndarray:
        return np.repeat(self.owners, np.diff(self.offsets))

    def needed(self, ranks: np.ndarray) -> np.ndarray:
        """Return a prefix-filter mask: each probe's lowest-ranked signatures, just more than its tolerance can invalidate.

        Under a global ranking, the first signature that two similar sets share is selected in both. Ranking rare
        signatures first excludes those of empty parts and boilerplate, which would produce false-positive candidates.
        """
        rank_bounds = np.column_stack(
            [ranks.min(axis=1), *[ranks.max(axis=1)] * self.n_omitted]
        )
        cutoffs = [
            np.partition(rank_bounds[start:end], tolerance, axis=None)[tolerance]
            for (start, end), tolerance in zip(
                pairwise(self.offsets.tolist()), self.tolerances.tolist()
            )
        ]
        return (
            ranks
            <= np.repeat(np.array(cutoffs, ranks.dtype), np.diff(self.offsets))[:, None]
        )


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``n_words``-word shingles have a Jaccard index of at least ``percent``.

    Each partition has ``n_parts`` parts, of which each signature omits ``n_omitted``.
    """

    percent: int = 80
    n_words: int = 5
    n_parts: int = 3
    n_omitted: int = 1

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.n_words > 0
            and 0 <= self.n_omitted < self.n_parts
        ):
            raise ValueError(f"{self} is not a usable similarity")

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return each text's distinct 64-bit shingle hashes in ascending order.

        A text with at least one but fewer than ``n_words`` words yields a single shingle.
        """
        words = hash_words(texts)
        padded = np.insert(words.values, np.repeat(words.offsets[1:], self.n_words), 0)
        hashes = padded.copy()
        for shift in range(1, self.n_words):
            hashes *= GOLDEN
            hashes[:-shift] += padded[shift:]
        counts = np.minimum(
            words.lengths, np.maximum(words.lengths - self.n_words + 1, 1)
        )
        starts = words.offsets[:-1] + self.n_words * np.arange(len(counts))
        shingles = Ragged.of_lengths(mix_hash64(hashes[ranges(starts, counts)]), counts)
        for row in shingles.rows():
            row.sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Ragged(
            shingles.values[unique_indices],
            unique_indices.searchsorted(shingles.offsets),
        )

    def partition_signatures(self, sets: Ragged) -> Signatures:
        """Compute the PartEnum signatures.

        A pair is matched in the size band of its smaller set, so the larger set gets signatures in that band too.
        """
        sizes = sets.lengths
        min_band = _BAND_UPPER_BOUNDS.searchsorted(self._least_overlap(sizes))
        max_band = _BAND_UPPER_BOUNDS.searchsorted(sizes)
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_indices = np.repeat(np.arange(len(sizes)), n_bands)
        upper_bounds = _BAND_UPPER_BOUNDS[ranges(min_band, n_bands)]
        # Using more than the minimum number of partitions lets the prefix filter drop the most frequent signatures.
        n_partitions = (self._most_differences(upper_bounds) * 9 // 8 + 4) // (
            self.n_omitted + 1
        ) + 1
        offsets = np.append(0, n_partitions.cumsum())

        shingles = sets.values[ranges(sets.offsets[set_indices], sizes[set_indices])]
        part_counts, part_offsets = (
            np.repeat(n * self.n_parts, sizes[set_indices])
            for n in (n_partitions, offsets[:-1])
        )
        part_hashes = np.zeros(offsets[-1] * self.n_parts, np.uint64)
        np.add.at(
            part_hashes,
            part_offsets
            + ((shingles >> np.uint64(33)).view(np.int64) * part_counts >> 31),
            shingles,
        )

        partition_seeds = mix_hash64(
            ranges(upper_bounds << 32, n_partitions).view(np.uint64)
        )
        subsets = combinations(
            part_hashes.reshape(-1, self.n_parts).T, self.n_parts - self.n_omitted
        )
        keys = np.array(
            [
                mix_hash64(sum(subset, partition_seeds + np.uint64(i)))
                for i, subset in enumerate(subsets)
            ]
        ).T
        tolerances = self._most_differences(
            np.minimum(sizes[set_indices], upper_bounds)
        )
        return Signatures(keys, offsets, set_indices, tolerances, self.n_omitted)

    def shingle_signatures(self, sets: Ragged) -> Signatures:
        """Use each shingle as its own partition. This is more expensive, but far more robust to boilerplate."""
        set_indices = np.flatnonzero(sets.lengths)
        sizes = sets.lengths[set_indices]
        offsets = np.append(0, sizes.cumsum())
        return Signatures(
            sets.values[:, None],
            offsets,
            set_indices,
            sizes - self._least_overlap(sizes),
            0,
        )

    def reached(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.percent * (size_sums - overlaps)

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)

    def _most_differences(self, smaller_sizes: np.ndarray) -> np.ndarray:
        return smaller_sizes * (100 - self.percent) // self.percent
