"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for scoring texts by perplexity.

Spark writes the n-gram counts to sorted hash arrays in a shared folder. Scoring tasks memory-map those files and
interpolate on the fly, so scoring needs no shuffle and the model is never collected or broadcast.
A text is tokenized into its words, with A-Z lowercased, followed by one end token.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import PurePosixPath
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.arrays import chunks
from ledgercast.llm.frames import map_text_batches
from ledgercast.llm.ngram_counts import (
    SHARD_BYTES,
    WORDS,
    CountTables,
    TableId,
    count_ngrams,
    ngram_columns,
    token_stream,
)
from ledgercast.sources.storage import Folder

NGRAM_ORDER = 3
# Discounts for counts of 0, 1, 2 and 3+, used when an order has too little data to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: the stored count tables and the count-of-counts statistics for each order."""

    tables: CountTables
    tallies: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = NGRAM_ORDER,
        shard_bytes: int = SHARD_BYTES,
    ) -> "KneserNeyModel":
        """Count all n-grams in ``docs`` and save the model to a new ``folder`` accessible to all executors."""
        if order < 2:
            raise ValueError("Kneser-Ney smoothing needs an order of at least 2")
        model_dir = Folder(docs.sparkSession, folder)
        if model_dir.names():
            raise FileExistsError(f"{folder} is not empty")
        tables, count_stats = count_ngrams(docs, model_dir.uri, order, shard_bytes)
        layout = {
            "order": order,
            "shard_bits": tables.shard_bits,
            "n_tokens": tables.n_tokens,
        }
        model_dir.create_text(
            _METADATA_FILE,
            json.dumps({"layout": layout, "tallies": count_stats.tolist()}),
        )
        return cls(tables, count_stats)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        model_dir = Folder(spark, folder)
        metadata = json.loads(model_dir.read_text(_METADATA_FILE))
        return cls(
            CountTables(model_dir.uri, **metadata["layout"]),
            np.array(metadata["tallies"]),
        )

    @property
    def n_tokens(self) -> int:
        return self.tables.n_tokens

    @property
    def vocabulary_size(self) -> int:
        return int(self.tallies[0, :, 0].sum())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``log10_prob`` and ``perplexity`` per row.

        ``unigram_log10_prob`` is a unigram baseline with add-one smoothing. All out-of-vocabulary words share one
        extra vocabulary entry. A null text is scored as just the end token. A model trained on an empty corpus
        assigns probability 1.
        """
        # Files in HDFS or an object store cannot be memory-mapped, so Spark downloads them once per executor.
        if is_remote := not self.tables.folder.startswith("file:"):
            docs.sparkSession.sparkContext.addFile(self.tables.folder, recursive=True)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = self._fetched() if is_remote else self
            for batch in batches:
                for rows in chunks(batch["text"]):
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][rows]}
                        | model._text_sums(batch["text"][rows])
                    )

        schema = "doc_id long, n_tokens long, n_known long, unigram_log10_prob double, log10_prob double"
        scored_df = map_text_batches(
            docs.select(F.col("doc_id").cast("long"), "text"), score_batches, schema
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10, -F.col("log10_prob") / F.col("n_tokens"))
        )

    def discounts(self, order: int) -> np.ndarray:
        """Estimate the discounts for counts of 0, 1, 2 and 3+ from the frequencies of counts 1 to 4."""
        frequencies = self.tallies[order, 1:5, 0]
        counts = np.arange(1, 4)
        if frequencies.all():
            scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
            estimates = (
                counts - (counts + 1) * scale * frequencies[1:] / frequencies[:-1]
            )
            if (estimates > 0).all():
                return np.append(0.0, estimates)
        return np.array(FALLBACK_DISCOUNTS)

    def _fetched(self) -> "KneserNeyModel":
        local_path = SparkFiles.get(PurePosixPath(unquote(self.tables.folder)).name)
        return replace(self, tables=replace(self.tables, folder=local_path))

    def _text_sums(self, texts: pa.Array) -> dict[str, np.ndarray]:
        tokens = token_stream(texts)
        (word_counts,) = self.tables.find(WORDS, [tokens.values])
        token_scores = {
            "n_known": np.minimum(word_counts, 1),
            "unigram_log10_prob": np.log10(
                (word_counts + 1) / (self.n_tokens + self.vocabulary_size + 1)
            ),
            "log10_prob": np.log10(
                self._probabilities(
                    ngram_columns(tokens, self.tables.order), np.roll(word_counts, 1)
                )
            ),
        }
        doc_scores = {
            name: np.add.reduceat(values, tokens.offsets[:-1])
            for name, values in token_scores.items()
        }
        return {"n_tokens": tokens.lengths} | doc_scores

    def _probabilities(
        self, words: list[np.ndarray], pivot_counts: np.ndarray
    ) -> np.ndarray:
        """Interpolate upwards from the uniform distribution, weighting each lower order by the discounted mass."""
        probabilities = np.full(len(words[0]), 1 / (self.vocabulary_size + 1))
        for order in range(1, self.tables.order + 1):
            (counts,) = self.tables.find(
                TableId("grams", order), words[-order:], pivot_counts
            )
            if order > 1:
                total, *successor_counts = self.tables.find(
                    TableId("contexts", order), words[-order:-1], pivot_counts
                )
            else:
                n_grams, count_sums = self.tallies[order].T
                total, *successor_counts = (
                    count_sums.sum(),
                    n_grams[1],
                    n_grams[2],
                    n_grams[3:].sum(),
                )
            discounts = self.discounts(order)
            backoff_mass = sum(
                discount * count
                for discount, count in zip(discounts[1:], successor_counts)
            )
            smoothed_counts = (
                counts
                - discounts.take(counts, mode="clip")
                + backoff_mass * probabilities
            )
            np.divide(smoothed_counts, total, out=probabilities, where=total > 0)
        return probabilities
