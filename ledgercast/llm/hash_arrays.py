"""A read-only map from 64-bit hashes to counts, stored as sorted arrays in memory-mapped files.

A key's leading bits select its shard, the next bits select a slot in that shard's directory, and only the bits after
those are stored. Counts have low cardinality, so they are dictionary-encoded. Mapped pages live in the OS page cache,
so they are shared by all tasks on a machine and do not add to a task's private memory.
"""

import os
import uuid
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ledgercast.llm.arrays import unique_hashes, mix_hash64, run_offsets

MAX_MAPPED_SHARDS = 4_096
_SLOT_BITS = 4


class _Shard(NamedTuple):
    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


@dataclass
class ShardedHashTable:
    """A hash table in ``folder`` (a URI or absolute path) with ``2 ** shard_bits`` shards and ``width`` counts per key.

    Lookups are exact when ``stored_bits`` is 64. With 32, the false positive rate is about 1 in 200 million.
    """

    folder: str
    shard_bits: int
    width: int
    stored_bits: int
    _mapped: dict[int, _Shard | None] = field(default_factory=dict, repr=False)

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        return _extract_bits(keys, 0, self.shard_bits).astype(np.int32)

    def write(self, shard_id: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard from ascending keys and their counts, one column per key. Idempotent across task retries."""
        slot_bits = max(len(keys).bit_length() - _SLOT_BITS, 0)
        slots, remainders = self._split(keys, slot_bits)
        count_hashes = np.zeros(len(keys), np.uint64)
        for row in counts:
            count_hashes = mix_hash64(count_hashes + row.view(np.uint64))
        distinct_hashes, codes = unique_hashes(count_hashes)
        distinct_counts = np.empty((self.width, len(distinct_hashes)), np.int64)
        distinct_counts[:, codes] = counts
        directory = slots.searchsorted(np.arange((1 << slot_bits) + 1)).astype(
            np.uint32
        )
        shard = _Shard(
            directory,
            remainders,
            codes.astype(np.min_scalar_type(len(distinct_hashes))),
            distinct_counts.ravel(),
        )
        batch = pa.record_batch(
            [pa.LargeListArray.from_arrays([0, len(array)], array) for array in shard],
            shard._fields,
        )

        filesystem, path = self._locate(shard_id)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        filesystem.create_dir(os.path.dirname(path))
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, path)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of counts per key, with zeros for missing keys. Each key is read once, in file order."""
        distinct_keys, inverse = unique_hashes(keys)
        shard_ids = self.shards_of(distinct_keys)
        counts = np.zeros((self.width, len(distinct_keys)), np.int64)
        for start, end in pairwise(run_offsets(shard_ids).tolist()):
            if shard := self._shard(int(shard_ids[start])):
                counts[:, start:end] = self._search(shard, distinct_keys[start:end])
        return counts.take(inverse, axis=1)

    def _search(self, shard: _Shard, keys: np.ndarray) -> np.ndarray:
        """Look up all keys with a vectorised binary search, each within its own slot."""
        slots, remainders = self._split(
            keys, (len(shard.directory) - 1).bit_length() - 1
        )
        index, end = (
            shard.directory.take(slots + offset).astype(np.intp) for offset in (0, 1)
        )
        for power in reversed(range(int((end - index).max()).bit_length())):
            probe = index + (1 << power)
            index += (
                (probe < end)
                & (shard.remainders.take(probe, mode="clip") <= remainders)
            ) << power
        found = (index < end) & (
            shard.remainders.take(index, mode="clip") == remainders
        )
        return (
            shard.counts.reshape(self.width, -1).take(
                shard.codes.take(index, mode="clip"), axis=1
            )
            * found
        )

    def _split(self, keys: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
        remainders = _extract_bits(keys, self.shard_bits + slot_bits, self.stored_bits)
        return _extract_bits(keys, self.shard_bits, slot_bits).astype(
            np.intp
        ), remainders.astype(f"u{self.stored_bits // 8}")

    def _shard(self, shard_id: int) -> _Shard | None:
        if shard_id not in self._mapped:
            if len(self._mapped) == MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            self._mapped[shard_id] = self._open(shard_id)
        return self._mapped[shard_id]

    def _open(self, shard_id: int) -> _Shard | None:
        """Memory-map a shard, which requires a mounted file system. Return None for an empty shard, which has no file."""
        _, path = self._locate(shard_id)
        if not os.path.isdir(os.path.dirname(path)):
            raise FileNotFoundError(
                f"{self.folder} cannot be reached from this machine"
            )
        if not os.path.exists(path):
            return None
        with pa.memory_map(path) as source:
            return _Shard(
                *(
                    column.values.to_numpy()
                    for column in pa.ipc.open_file(source).get_batch(0).columns
                )
            )

    def _locate(self, shard_id: int) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(f"{self.folder}/{shard_id:06d}.arrow")


def _extract_bits(keys: np.ndarray, offset: int, n_bits: int) -> np.ndarray:
    """Extract ``n_bits`` bits from each key, skipping its ``offset`` most significant bits."""
    return keys << np.uint64(offset) >> np.uint64(64 - n_bits)
