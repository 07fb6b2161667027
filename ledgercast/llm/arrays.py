"""Vectorised NumPy and Arrow helpers used within tasks: byte views, word hashing, ragged arrays and list columns."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, row_bytes: int = 0
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each to bound a task's memory usage."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets((row_sizes.cumsum() - row_sizes) // chunk_bytes).tolist()
        )
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches with a ``text`` column into tables of about ``target_bytes``, each made of small chunks."""
    buffered = []
    for chunk in (
        batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
    ):
        buffered.append(chunk)
        if sum(part.nbytes for part in buffered) >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def to_ragged_bytes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert strings to a ragged byte array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, including the end offset, with zero padding."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def hash_words(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return a 64-bit hash of each word, lowercasing only A-Z. Words are split on spaces and ASCII codes 9 to 13."""
    data, offsets = to_ragged_bytes(texts)
    in_word = np.concatenate(
        [[False], (data != 32) & (data - np.uint8(9) > 4), [False]]
    )
    continues_word = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    lengths = np.flatnonzero(in_word[:-1] & ~continues_word) - starts

    blocks = sliding_uint64_view(data.tobytes().lower())
    hashes = (
        mix_hash64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN
    )
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_blocks)
    tail_offsets = 8 * ranges(np.ones_like(long_words), n_tail_blocks)
    tail_blocks = (
        blocks[starts[word_idx] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix_hash64(mix_hash64(tail_blocks) + tail_offsets.view(np.uint64)),
    )
    return Ragged(hashes, starts.searchsorted(offsets))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes in ascending order, along with their original indices.

    A plain sort is several times faster than ``argsort``, so each index is packed into the low bits of its hash.
    A second pass fixes the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    sorted_hashes = hashes.take(indices, mode="clip")
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = sorted_hashes.argsort(kind="stable")
        return sorted_hashes[exact_order], indices[exact_order]
    return sorted_hashes, indices


def unique_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the inverse indices, like ``np.unique`` with ``return_inverse``."""
    sorted_hashes, indices = sort_hashes(hashes)
    runs = Ragged(sorted_hashes, run_offsets(sorted_hashes))
    inverse = np.empty_like(indices)
    inverse[indices] = runs.owners
    return sorted_hashes[runs.offsets[:-1]], inverse


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_arrays(
    offsets: np.ndarray, columns: Mapping[str, np.ndarray]
) -> dict[str, pa.ListArray]:
    """Build list columns with one list per run. Lists take far fewer shuffle bytes than one row per value."""
    return {
        name: pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        for name, values in columns.items()
    }


def flatten_list_array(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, preserving order."""
    return pc.list_flatten(lists).to_numpy()
