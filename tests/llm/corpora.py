"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.sources.tables import create_local_dataframe

# Column names that the operators use internally, included to test for name collisions.
CLASHING_NAMES = """key data words shard slot bucket entry row document digest leaders node root start length spans
    score kept n_words block draw rank features secrets mark a.b""".split()


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        f"e{rng.randrange(10**9)}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short, repetitive, very long and non-ASCII texts, including some duplicates."""
    long_text = " ".join(random_words(random.Random(1), 60_000))
    unicode_text = (
        "Ünï ÇÖDÉ İstanbul ſ K     日本語のテキスト 🙂🙂 é ́ ΣΑΣ \x1c \x85 \x00 nul"
    )
    short_texts = [
        "",
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "One TWO",
        "one\ttwo ",
        "1 2 3 4 5",
        "!!! ???",
    ]
    return [
        None,
        None,
        *short_texts,
        unicode_text,
        unicode_text * 20,
        "a" * 3_000,
        "ab " * 700,
        "same line\n" * 60,
        long_text,
    ]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for ``edge_case_texts``, plus rows with null, negative, very large or duplicate IDs."""
    first_text, second_text = (
        " ".join(random_words(random.Random(seed), 120)) for seed in (2, 3)
    )
    id_edge_cases = [
        (None, first_text),
        (None, None),
        (-7, second_text),
        (2**62, "far"),
        (900, first_text),
        (900, first_text),
        (900, "other"),
    ]
    return [*enumerate(edge_case_texts(), 1_000), *id_edge_cases]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns that must not affect any operator."""
    docs = create_local_dataframe(spark, list(rows), "doc_id long, text string")
    return docs.withColumns(
        dict.fromkeys(CLASHING_NAMES, F.create_map(F.lit("extra"), F.lit(1)))
    ).repartition(3)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(
        node in get_executed_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
