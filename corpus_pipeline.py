"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.decontamination import drop_contaminated
from ledgercast.llm.frames import materialize
from ledgercast.llm.jaccard_join import drop_near_duplicates
from ledgercast.llm.quality import filter_by_quality
from ledgercast.llm.queries import pack_with_checksums, read_benchmark, read_documents
from ledgercast.llm.secret_scan import redact_secrets


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if the column is present."""
    length_cols = {
        "n_chars": F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return redact_secrets(docs).withColumns(length_cols)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4,096-token sequences, returning one row per chunk with its IDs."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate Parquet tables to the shared directory."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
