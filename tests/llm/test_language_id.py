import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgercast.llm import queries
from ledgercast.llm.language_id import fit_language_identifier, extract_text_features
from ledgercast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    edge_case_texts,
)

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk en et der og ik øj",
    "no": "sk en et der og ik kj",
    "sv": "sk en et der och ik än",
    "es": "la de que os ar ción",
    "pt": "la de que os ar ção",
    "xx": "жи ло ка ми ст",
}


def generate_text(rng, language):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2))
        for _ in range(rng.randrange(20, 60))
    )


def test_identifies_language_of_held_out_documents(spark, given_tables):
    predictions = queries.predicted_languages(spark, given_tables)
    rows = (
        predictions.join(queries.read_documents(spark, given_tables), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 200 < len(rows) < 300
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_distinguishes_languages_within_a_family(spark):
    rng = random.Random(0)
    languages = [*SYLLABLES] * 40 + ["da"] * 300
    examples = [(generate_text(rng, language), language) for language in languages] + [
        (None, "fr"),
        ("abc", None),
    ]
    model = fit_language_identifier(
        create_local_dataframe(spark, examples, "text string, lang string"),
        rows_per_language=60,
    )
    languages_by_family = {
        family: classifier.classes for family, classifier in model.members.items()
    }
    assert languages_by_family == {
        "germanic": ("da", "no", "sv"),
        "romance": ("es", "pt"),
        "other": ("xx",),
    }
    held_out_df = make_documents_df(
        spark, enumerate(generate_text(rng, language) for language in languages[:240])
    )
    assert (
        sum(
            row.lang_pred == languages[row.doc_id]
            for row in model.identify(held_out_df).collect()
        )
        >= 232
    )


def test_features_are_independent_of_batching():
    unbatched_features = np.concatenate(
        [
            extract_text_features(pa.array([text], pa.string()))
            for text in edge_case_texts()
        ]
    )
    np.testing.assert_array_equal(
        extract_text_features(pa.array(edge_case_texts())), unbatched_features
    )


def test_only_texts_without_letters_are_undetermined(spark):
    docs = make_documents_df(spark, edge_case_rows()).withColumn("lang", F.lit("en"))
    expected = [
        (
            (doc_id, "en", 1.0)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(
        fit_language_identifier(docs).identify(docs).collect()
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, []).withColumn("lang", F.lit("en"))
    model = fit_language_identifier(empty_df)
    assert model.identify(empty_df).collect() == []
    assert sort_rows(
        model.identify(make_documents_df(spark, [(1, "word")])).collect()
    ) == [(1, "und", 0.0)]
