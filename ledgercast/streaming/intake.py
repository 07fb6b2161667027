"""Streaming ingestion jobs: load workbooks into the clean tables and deduplicate report lines."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgercast.analytics.audits import line_digest
from ledgercast.operators.columns import nan_to_null
from ledgercast.plans.clean_load import CleanTables
from ledgercast.schema import LEDGER_SCHEMA
from ledgercast.sources.stored_table import BatchId
from ledgercast.streaming import sinks


class WorkbookIngestJob:
    """Cleans incoming workbooks and appends each exactly once to the table for its report type."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = CleanTables(spark, f"{folder}/tables")
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, workbooks: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return sinks.start_foreach_batch(
            workbooks, self._load, self._checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.tables.lines()

    def _load(self, workbooks: DataFrame, batch: BatchId) -> None:
        parallelism = workbooks.sparkSession.sparkContext.defaultParallelism
        if workbooks.rdd.getNumPartitions() < parallelism:
            workbooks = workbooks.repartition(parallelism, "file_path")
        self.tables.append(workbooks, batch)


class LineDeduplicationJob:
    """Deduplicates report lines without a watermark, so duplicates are dropped no matter how late they arrive.

    The state store holds a 32-byte digest per line rather than the full line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._output = f"{folder}/lines"
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, actuals: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        lines = nan_to_null(actuals.drop("loaded_at")).withColumn(
            "digest", line_digest()
        )
        deduped = (
            lines.mapInArrow(_deduplicate_within_batches, lines.schema)
            .dropDuplicates(["digest"])
            .drop("digest")
        )
        writer = deduped.writeStream.format("parquet").option("path", self._output)
        return sinks.start(self._spark, writer, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        return self._spark.read.schema(f"country string, {LEDGER_SCHEMA}").parquet(
            self._output
        )


def _deduplicate_within_batches(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow record batch by digest.

    Streaming deduplication has no map-side step, so all duplicates of a line would otherwise be shuffled to one task.
    """
    for record_batch in record_batches:
        yield record_batch.take(
            pc.index_in(record_batch["digest"].unique(), record_batch["digest"])
        )
