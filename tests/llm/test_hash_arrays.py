"""Tests for hash sorting and lookup, using a plain sort as the reference."""

import numpy as np
import pytest

from ledgercast.llm.arrays import unique_hashes, mix_hash64, sort_hashes
from ledgercast.llm.hash_arrays import ShardedHashTable


@pytest.mark.parametrize("n_hashes", [0, 1, 1_024, 5_000])
@pytest.mark.parametrize("n_neighbours", [1, 50])
def test_sorts_hashes_that_differ_only_in_low_bits(n_hashes, n_neighbours):
    rng = np.random.default_rng(0)
    base_values, low_bits = (
        rng.integers(upper_bound, size=n_hashes, dtype=np.uint64)
        for upper_bound in (300, n_neighbours)
    )
    hashes = mix_hash64(base_values) ^ low_bits
    sorted_hashes, indices = sort_hashes(hashes)
    assert list(zip(sorted_hashes.tolist(), indices.tolist())) == sorted(
        zip(hashes.tolist(), range(n_hashes))
    )
    for actual, expected in zip(
        unique_hashes(hashes), np.unique(hashes, return_inverse=True)
    ):
        np.testing.assert_array_equal(actual, expected)


def test_writes_and_looks_up_counts_without_np_unique(tmp_path, monkeypatch):
    keys = np.sort(mix_hash64(np.arange(1_000, dtype=np.uint64)))
    counts = np.arange(2_000).reshape(2, -1) % 7
    table = ShardedHashTable(str(tmp_path), shard_bits=0, width=2, stored_bits=64)
    query_indices = np.arange(3_000) * 7 % 1_000
    monkeypatch.delattr(np, "unique")
    table.write(0, keys[:900], counts[:, :900])
    assert (
        table.find(keys[query_indices]).tolist()
        == (counts[:, query_indices] * (query_indices < 900)).tolist()
    )
