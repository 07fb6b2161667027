import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm import queries, substring_dedup
from ledgercast.llm.substring_dedup import remove_repeated_substrings
from ledgercast.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tests.llm.corpora import make_documents_df, sort_rows, edge_case_rows, random_words


def brute_force_substring_dedup(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[start : start + width])
        for _, data in texts
        for start in range(len(data) - width + 1)
    )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if window_counts[hash(data[start : start + width])] > 1:
                removal_mask[start : start + width] = b"\1" * width
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], deduped


def assert_matches_brute_force(spark, rows, width, **options):
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), width, **options
    ).collect()
    actual = (
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in result
    )
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, width))


@settings(max_examples=400, deadline=None)
@given(
    st.binary(max_size=200)
    | st.lists(st.sampled_from([b"a", b"b", b"ab", b"\0", b"abaab" * 5])).map(b"".join)
)
def test_suffix_and_plcp_arrays_match_naive_sort(data):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [data[start:] for start in suffix_array]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert build_plcp_array(text, suffix_array)[suffix_array].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion():
    previous, data = b"a", b"ab"
    while len(data) < 5_000:
        previous, data = data, data + previous
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_repeated_substrings_query_matches_brute_force(spark, given_tables, given_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_substring_dedup(given_rows, 400)
    ]
    assert sort_rows(
        queries.repeated_substrings(spark, given_tables).collect()
    ) == sort_rows(expected)


def test_edge_case_rows_and_matches_at_length_threshold(spark):
    long, short, split = (random.Random(seed).randbytes(200).hex() for seed in range(3))
    texts = [
        f"x{long}y",
        f"z{long}",
        f"x{short[1:]}y",
        f"z{short[1:]}q",
        split,
        split[:200],
        split[200:],
    ]
    assert_matches_brute_force(spark, [*edge_case_rows(), *enumerate(texts)], 400)


@pytest.mark.parametrize("width", [1, 13])
def test_dense_repeats_in_many_shards(spark, width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("aé", k=rng.randrange(60))) + chr(0x400 + i)
        for i in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), width, shard_bytes=300)


def test_common_passage_boundaries_are_split_across_bounded_shards(
    spark, no_broadcast, monkeypatch
):
    original_search = substring_dedup._search_shard

    def search_with_size_check(segments, min_bytes):
        assert sum(map(len, segments["data"].to_pylist())) < 15_000
        return original_search(segments, min_bytes)

    monkeypatch.setattr(substring_dedup, "_search_shard", search_with_size_check)
    rng = random.Random(4)
    passage = random_words(rng, 30)
    texts = [
        " ".join([*random_words(rng, 20, 40), *passage, *random_words(rng, 20, 40)])
        for _ in range(600)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[:1] * 300)), 100, shard_bytes=3_000
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
