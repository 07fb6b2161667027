"""Fingerprints that let a job detect input it has already processed."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.names import quote_identifier


def compute_digest(*parts: object) -> str:
    """Return a short, deterministic hash of the given plain values."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:15]


def fingerprint_dataframe(df: DataFrame) -> str:
    """Return an order-independent fingerprint of all rows. Requires one scan and no shuffle of the data."""
    columns = [quote_identifier(name) for name in sorted(df.columns)]
    # xxhash64 skips nulls, so include a null mask to capture their positions.
    row_hash = f"xxhash64({', '.join(columns)}, array({', '.join(f'isnull({name})' for name in columns)}))"
    return compute_digest(
        *df.selectExpr("count(*)", f"sum(CAST({row_hash} AS DECIMAL(38, 0)))").first()
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint the names, sizes and modification times of the files at ``path`` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return fingerprint_dataframe(files_df.drop("content"))
