"""Report queries that run each corpus operator with its default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm import quality
from ledgercast.llm.decontamination import find_contamination
from ledgercast.llm.frames import estimate_size_bytes, materialize, text_or_empty
from ledgercast.llm.jaccard_join import cluster_near_duplicates
from ledgercast.llm.language_id import fit_language_identifier
from ledgercast.llm.language_model import KneserNeyModel
from ledgercast.llm.packing import pack_documents
from ledgercast.llm.sharding import write_shards
from ledgercast.llm.substring_dedup import remove_repeated_substrings
from ledgercast.llm.tokenizing import load_tokenizer_definition
from ledgercast.sources.storage import make_work_path
from ledgercast.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning by id if it is too small for Spark to split across all cores."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores, "doc_id")
        if estimate_size_bytes(docs) < n_cores * _MIN_SPLIT_BYTES
        else docs
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report each document's removed bytes and a digest of the remainder."""
    n_bytes = F.col("n_bytes")
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes,
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_held_out(4)
    predictions = fit_language_identifier(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 10-grams and a digest of the matching item ids."""
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed 4,096-token sequences and a checksum of its token ids."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack the documents with the default tokenizer and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, load_tokenizer_definition(docs.sparkSession, TOKENIZER_FILE), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics and its filter results under the minimal and standard policies."""
    metrics = materialize(
        quality.compute_quality_metrics(read_documents(spark, data_dir)), "rule-ledger"
    )
    return quality.with_verdicts(metrics, quality.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.MINIMAL_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality policy and rule, count the documents and words retained with and without that rule."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(read_documents(spark, data_dir))
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 16 shuffled shards balanced by row count, and return a manifest of the written rows."""
    text_bytes = text_or_empty().cast("binary")
    return write_shards(
        read_documents(spark, data_dir), make_work_path(spark, "shards")
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out a seventh from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_held_out(7)
    model = KneserNeyModel.train(
        docs.filter(~is_held_out), make_work_path(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_prob").alias("base_score"),
        F.col("log10_prob").alias("score"),
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking texts with at least 80% Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def _is_held_out(n_buckets: int) -> Column:
    """Flag a deterministic ``1 / n_buckets`` holdout split by hashing ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_buckets).eqNullSafe(2)
