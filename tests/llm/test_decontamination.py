import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgercast.llm import queries
from ledgercast.llm.decontamination import drop_contaminated, find_contamination
from ledgercast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    edge_case_texts,
    random_words,
    uses_python_workers,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items, window_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - window_size + 1, 1)):
                item_ids_by_ngram[tuple(words[start : start + window_size])].add(
                    item_id
                )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def test_benchmark_overlap_matches_brute_force(spark, given_tables, given_rows):
    items = queries.read_benchmark(spark, given_tables).collect()
    expected = [
        (
            doc_id,
            n,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n, positions, ids in brute_force_contamination(given_rows, items)
    ]
    result = queries.benchmark_overlap(spark, given_tables)
    assert sort_rows(result.collect()) == sort_rows(expected)
    assert any(row[-1] for row in expected) and not uses_python_workers(result)


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 1), (4, 6)])
def test_finds_all_windows_with_frequent_hash_ties(spark, no_broadcast, window, gram):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(70), 2)))
        for doc_id in range(150)
    ]
    items = [
        (item_id, " ".join(random_words(rng, rng.randrange(6, 16), 2)))
        for item_id in range(14)
    ]
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window, gram
    )
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_contamination(rows, items, window)
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text_suffix = " ".join(edge_case_texts()[-1].split()[-11:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE, two"),
        (3, "a"),
        (None, "far"),
        (10, "ab " * 30),
        (9, long_text_suffix),
        (4, "çödé"),
    ]
    docs = make_documents_df(spark, edge_case_rows())
    expected = list(brute_force_contamination(edge_case_rows(), items))
    assert sort_rows(
        find_contamination(docs, make_benchmark_df(spark, items)).collect()
    ) == sort_rows(expected)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    uncontaminated_rows = (
        row
        for row, (_, _, positions, _) in zip(edge_case_rows(), expected)
        if not positions
    )
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        uncontaminated_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    result = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert sort_rows(result.collect()) == [(1, 2, [], [])]
