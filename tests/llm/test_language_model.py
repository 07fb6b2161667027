import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgercast.llm import queries
from ledgercast.llm.arrays import hash_words
from ledgercast.llm.hash_arrays import ShardedHashTable
from ledgercast.llm.language_model import KneserNeyModel
from tests.llm.corpora import make_documents_df, sort_rows, edge_case_rows, random_words


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney. ``None`` is the document boundary token."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        for lower_order in range(order - 1, 0, -1):
            self.counts[lower_order] = Counter(
                ngram[1:] for ngram in self.counts[lower_order + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def grams(self, text):
        tokens = [
            *[None] * (self.order - 1),
            *(text or "").encode().lower().split(),
            None,
        ]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        mass = (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed.get(context, 0) * backoff_prob
        )
        return mass / self.totals[context] if self.totals[context] else backoff_prob

    def score(self, text):
        ngrams = self.grams(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        baseline = sum(
            math.log10((self.words[ngram[-1]] + 1) / smoothed_total) for ngram in ngrams
        )
        n_known = sum(ngram[-1] in self.words for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            baseline,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def assert_same_scores(actual, expected):
    actual, expected = sort_rows(actual), sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


@given(
    st.lists(
        st.text("aAbé\0 \t\n\x1c", max_size=40)
        | st.text("ab", min_size=7, max_size=26)
        | st.none()
    )
)
def test_hashes_match_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    words = [(text or "").encode().lower().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(
        zip(hashes.values.tolist(), (word for doc_words in words for word in doc_words))
    )
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


def test_sharded_hash_table_round_trip(tmp_path):
    rng = np.random.default_rng(0)
    table = ShardedHashTable(str(tmp_path), shard_bits=2, width=2, stored_bits=32)
    keys = np.sort(rng.integers(2**63, size=5_000, dtype=np.uint64))
    counts = rng.integers(1, 2**40, (2, 5_000))
    for shard in (0, 1):
        table.write(
            shard,
            keys[table.shards_of(keys) == shard],
            counts[:, table.shards_of(keys) == shard],
        )
    query_indices = rng.integers(5_000, size=20_000)
    np.testing.assert_array_equal(
        table.find(keys[query_indices]), counts[:, query_indices]
    )
    assert not table.find(rng.integers(2**64, size=20_000, dtype=np.uint64)).any()


def test_missing_table_raises_file_not_found(tmp_path):
    with pytest.raises(FileNotFoundError):
        ShardedHashTable(str(tmp_path / "elsewhere"), 0, 1, 64).find(
            np.ones(1, np.uint64)
        )


def test_scores_match_reference_model(spark, given_tables, given_rows):
    reference = ReferenceKneserNeyModel(
        [
            text
            for doc_id, text in given_rows
            if zlib.crc32(str(doc_id).encode()) % 7 != 2
        ],
        3,
    )
    result = queries.language_model_scores(spark, given_tables).collect()
    scores = (
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in result
    )
    assert_same_scores(
        scores, ((doc_id, *reference.score(text)) for doc_id, text in given_rows)
    )
    assert {row.train_tokens for row in result} == {reference.words.total()}


@pytest.mark.parametrize("order", [2, 4])
def test_scores_edge_case_rows_across_multiple_shards_and_waves(spark, tmp_path, order):
    rng = random.Random(order)
    rows = [
        *edge_case_rows(),
        *((doc_id, " ".join(random_words(rng, 200, 12))) for doc_id in range(60)),
    ]
    KneserNeyModel.train(
        make_documents_df(spark, rows[:-20]),
        str(tmp_path / "a model"),
        order,
        shard_bytes=16_000,
    )
    model = KneserNeyModel.load(spark, str(tmp_path / "a model"))
    reference = ReferenceKneserNeyModel([t for _, t in rows[:-20]], order)
    assert model.tables.wave_bits == 2
    scores = model.score(make_documents_df(spark, rows)).drop("perplexity").collect()
    assert_same_scores(
        scores, ((doc_id, *reference.score(text)) for doc_id, text in rows)
    )
    for context in ((b"w1",) * (order - 1), (None,) * (order - 1)):
        assert sum(
            reference.probability((*context, word))
            for word in (*reference.words, "unknown")
        ) == pytest.approx(1)


def test_frequent_bigram_does_not_skew_shards(spark, tmp_path):
    rows = [
        (doc_id, " ".join(f"of the x{doc_id}y{i}" for i in range(100)))
        for doc_id in range(300)
    ]
    KneserNeyModel.train(
        make_documents_df(spark, rows), str(tmp_path), shard_bytes=8_000
    )
    shard_sizes = [file.stat().st_size for file in (tmp_path / "grams-3").iterdir()]
    assert max(shard_sizes) < 4 * sum(shard_sizes) / len(shard_sizes)


def test_loads_model_from_hadoop_filesystem(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "a b a b c"), (2, "b c d")])
    local_model = KneserNeyModel.train(docs, str(tmp_path / "remote-model"))
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    remote_model = KneserNeyModel.load(spark, "viewfs://models/all/remote-model")
    assert sort_rows(remote_model.score(docs).collect()) == sort_rows(
        local_model.score(docs).collect()
    )


def test_handles_empty_input(spark, tmp_path):
    model = KneserNeyModel.train(make_documents_df(spark, []), str(tmp_path))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert model.score(make_documents_df(spark, [(1, "new")])).collect() == [
        (1, 2, 0, 0.0, 0.0, 1.0)
    ]
