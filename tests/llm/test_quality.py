import random
import re
from collections import Counter

from ledgercast.llm import quality, queries
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_words,
    uses_python_workers,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORDS = random_words(random.Random(0), 100)
# Synthetic low-quality texts, each designed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "repeated_windows": " ".join(WORDS + WORDS[:30]),
    "symbols": "# ".join(WORDS),
    "repeated_lines": "\nsame old line\n".join(WORDS),
    "short_words": " ".join(random.Random(1).choices("abcdefghijklmnop", k=100)),
    "long_words": " ".join(word * 4 for word in WORDS),
    "few_letters": " ".join(word[1:] for word in WORDS),
    "shouting": " ".join(f"ÄH{word.upper()}" for word in WORDS),
    "too_many_words": " ".join(random_words(random.Random(2), 100_001)),
    "bullet_lines": "\n".join(f"• {word} is one item" for word in WORDS),
    "cut_off_lines": "...\n".join(WORDS),
    "under_fifty_words": " ".join(WORDS[:20]),
}


def reference_quality_metrics(doc_id, text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark, given_tables, given_rows):
    result = queries.quality_verdicts(spark, given_tables).collect()
    assert sort_rows(row[:6] for row in result) == sort_rows(
        reference_quality_metrics(*row) for row in given_rows
    )
    for row in result:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_keeps_high_quality_and_drops_most_low_quality_documents(spark, given_tables):
    labels = spark.read.parquet(f"{given_tables}/labels.parquet")
    rows = (
        queries.quality_verdicts(spark, given_tables).join(labels, "doc_id").collect()
    )
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if row.quality == label and not row.base_failed]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) > 0.97 * len(high_quality_kept) and sum(
        low_quality_kept
    ) < 0.3 * len(low_quality_kept)


def test_metrics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\r\n"], k=rng.randrange(80)))
        for _ in range(200)
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    metrics_df = quality.compute_quality_metrics(make_documents_df(spark, rows))
    assert sort_rows(metrics_df.select(*METRIC_COLUMNS).collect()) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert not uses_python_workers(metrics_df)


def test_each_rule_sets_its_own_failure_bit(spark):
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(
            spark, enumerate([" ".join(WORDS), *LOW_QUALITY_TEXTS.values()])
        )
    )
    assert [row.failure_bits for row in sorted(metrics_df.collect())] == [
        0,
        *(quality.RULE_BITS[name] for name in LOW_QUALITY_TEXTS),
    ]


def test_policy_filters_and_ablations_match_failure_bits(spark):
    docs = make_documents_df(
        spark, [*edge_case_rows(), *enumerate(LOW_QUALITY_TEXTS.values())]
    )
    metrics_df = quality.compute_quality_metrics(docs)
    metric_rows = metrics_df.collect()
    ablations = {
        (row.policy_version, row.rule): row
        for row in quality.compute_rule_ablations(metrics_df).collect()
    }

    def get_passing_rows(rules):
        return [
            row
            for row in metric_rows
            if not any(row.failure_bits & quality.RULE_BITS[name] for name in rules)
        ]

    for policy in quality.POLICIES:
        filtered_df = quality.filter_by_quality(docs, policy)
        assert filtered_df.columns == docs.columns
        assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
            row[:1] for row in get_passing_rows(policy.rules)
        )
        for rule in quality.RULES:
            ablation = ablations[policy.version, rule]
            assert (ablation.enforced, ablation.docs_failing) == (
                rule in policy.rules,
                len(metric_rows) - len(get_passing_rows([rule])),
            )
            assert ablation.docs_kept_with == len(
                get_passing_rows({*policy.rules, rule})
            )
            assert ablation.words_kept_without == sum(
                row.n_words for row in get_passing_rows({*policy.rules} - {rule})
            )


def test_handles_empty_input(spark):
    metrics_df = quality.compute_quality_metrics(make_documents_df(spark, []))
    assert (
        metrics_df.collect()
        == quality.compute_rule_ablations(metrics_df).collect()
        == []
    )
