"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs on hashed byte n-grams. The SVM for two related languages is trained only on
that pair, so its weights focus on the features that distinguish them.
"""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.arrays import chunks, to_ragged_bytes
from ledgercast.llm.frames import materialize
from ledgercast.operators.bounded import collect_bounded

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 200
# ISO 639-1 codes by language family. Unlisted languages are grouped into one additional family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_LETTER_PATTERN = r"\p{L}"
_LETTER_OR_SPACE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)],
    np.uint32,
)
# Maps the SVM's target margin of 1 to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A linear classifier with one weight column per pair of classes. A positive margin favours the pair's first."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict the class with the most votes. Also return its lowest pairwise confidence, which breaks ties."""
        votes = np.zeros((len(self.classes), len(features)))
        min_confidence = np.ones((len(self.classes), len(features)))
        pair_probs = 0.5 + 0.5 * np.tanh(
            _CONFIDENCE_SLOPE / 2 * (features @ self.weights).T.astype(float)
        )
        for pair, prob in zip(combinations(range(len(self.classes)), 2), pair_probs):
            for class_idx, confidence in zip(pair, (prob, 1 - prob)):
                votes[class_idx] += confidence > 0.5
                min_confidence[class_idx] = np.minimum(
                    min_confidence[class_idx], confidence
                )
        predicted_idx = (2 * votes + min_confidence).argmax(axis=0)
        return (
            np.array(self.classes, object)[predicted_idx],
            min_confidence[predicted_idx, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier plus one language classifier per family. Each pairwise model takes 16 kB."""

    families: OneVsOneClassifier
    members: dict[str, OneVsOneClassifier]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred`` and confidence ``score`` (0 to 1), based only on its full text.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """

        def identify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in _feature_chunks(batch["text"]):
                    languages, scores = self._predict(batch["text"][row_slice])
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "lang_pred": languages,
                            "score": scores,
                        }
                    )

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInArrow(
            identify_batches, "doc_id long, lang_pred string, score double"
        )

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.members:
            features = extract_text_features(texts)
            has_letter = (
                pc.match_substring_regex(texts, _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            families, family_scores = self.families.play(features)
            for family, classifier in self.members.items():
                mask = has_letter & (families == family)
                languages[mask], language_scores = classifier.play(features[mask])
                scores[mask] = family_scores[mask] * language_scores
        return languages, scores


def fit_language_identifier(
    labelled_df: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using a hash-based sample of up to ``rows_per_language`` distinct texts each.

    Rows with a null language or no letters are excluded.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select("lang", "text")
    examples = _sample_training_examples(valid_df, rows_per_language)
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    example_counts = dict(
        collect_bounded(examples.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    languages_by_family = {}
    for language in sorted(example_counts):
        languages_by_family.setdefault(
            family_by_language.get(language, "other"), []
        ).append(language)

    def fit_binary_svm(
        positive_langs: list[str], negative_langs: list[str]
    ) -> np.ndarray:
        is_positive = F.col("lang").isin(positive_langs)
        n_positive, n_negative = (
            sum(example_counts[language] for language in langs)
            for langs in (positive_langs, negative_langs)
        )
        train_df = examples.filter(
            F.col("lang").isin(positive_langs + negative_langs)
        ).select(
            is_positive.cast("double").alias("label"),
            F.when(is_positive, 1 / n_positive)
            .otherwise(1 / n_negative)
            .alias("weight"),
            array_to_vector("features").alias("features"),
        )
        svm = LinearSVC(
            maxIter=25,
            regParam=0.01,
            fitIntercept=False,
            standardization=False,
            weightCol="weight",
        )
        return svm.fit(train_df).coefficients.toArray()

    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in langs}
            for langs in languages_by_family.values()
        ),
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        task = inheritable_thread_target(labelled_df.sparkSession)(fit_binary_svm)
        futures_by_classifier = [
            [pool.submit(task, *pair) for pair in combinations(class_map.values(), 2)]
            for class_map in class_maps
        ]
    weights = (
        np.array([future.result() for future in futures], np.float32)
        .reshape(-1, _N_FEATURES)
        .T
        for futures in futures_by_classifier
    )
    family_classifier, *language_classifiers = map(
        OneVsOneClassifier, map(tuple, class_maps), weights
    )
    return LanguageIdentifier(
        family_classifier, dict(zip(languages_by_family, language_classifiers))
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a unit-norm vector per text: the square roots of the relative frequencies of its hashed byte n-grams."""
    space = pa.scalar(" ", texts.type)
    padded = to_ragged_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space)
    )
    symbols = _LETTER_OR_SPACE_TABLE[padded.values]
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, padded.lengths
    )
    # Collapse each run of spaces to its first, which belongs to the preceding word and therefore to that word's text.
    keep_mask = (symbols != 32) | np.append(False, symbols[:-1] != 32)[: len(symbols)]
    symbols = symbols[keep_mask]
    row_offsets = row_offsets[keep_mask]

    counts = np.zeros(len(texts) * _N_FEATURES, np.float32)
    ngrams = symbols
    starts_word = np.append(True, symbols[:-1] == 32)[: len(symbols)]
    for _ in range(_MAX_NGRAM_LENGTH):
        buckets = ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _FEATURE_BITS)
        counts += np.bincount(row_offsets | buckets, minlength=len(counts))
        ngrams = (
            np.where(starts_word, np.uint32(32), np.roll(ngrams, 1)) << np.uint32(8)
            | symbols
        )
    counts = counts.reshape(len(texts), _N_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _feature_chunks(texts: pa.Array) -> Iterator[slice]:
    return chunks(texts, 1 << 18, row_bytes=_N_FEATURES // 16)


def _sample_training_examples(valid_df: DataFrame, rows_per_language: int) -> DataFrame:
    """Featurize each language's texts with the smallest hashes. A loose pre-filter limits how many rows are ranked."""
    hashed_df = valid_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    )
    distinct_counts = hashed_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    threshold = F.lit(0.0)
    for language, count in collect_bounded(distinct_counts, MAX_LANGUAGES, "languages"):
        threshold += F.when(
            F.col("lang") == language, (1.25 * rows_per_language + 30) / count
        ).otherwise(0.0)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = (
        hashed_df.filter(F.col("draw") < threshold).distinct().withColumn("rank", rank)
    )

    @F.arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        vectors = (
            vector
            for row_slice in _feature_chunks(texts)
            for vector in extract_text_features(texts[row_slice])
        )
        return pa.array(vectors, pa.list_(pa.float32()))

    sample_df = ranked_df.filter(F.col("rank") <= rows_per_language)
    return materialize(
        sample_df.select("lang", featurize("text").alias("features")),
        "language-examples",
    )
