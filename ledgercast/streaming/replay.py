"""Replay static tables through a streaming job, for backfills or to test checkpoint recovery."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgercast.sources.storage import Folder, make_work_path

NUM_INPUT_BATCHES = 3


class StreamingJob(Protocol):
    def start(self, *streams: DataFrame) -> StreamingQuery: ...

    def read(self) -> DataFrame: ...


class _ReplaySource:
    """A file source that hash-partitions a table's unmodified rows into batches staged next to a landing directory."""

    def __init__(self, df: DataFrame, num_batches: int):
        spark = df.sparkSession
        root = make_work_path(spark, "feed")
        batched_df = df.withColumn("arrival", F.pmod(F.expr("hash(*)"), num_batches))
        batched_df.write.option("parquet.enable.dictionary", False).parquet(
            f"{root}/waiting", partitionBy="arrival"
        )
        self._folder = Folder(spark, root)
        self._waiting = Folder(spark, f"{root}/waiting").names()
        if not self._waiting:
            df.write.parquet(f"{root}/landed")
        file_counts = [
            len(Folder(spark, f"{root}/waiting/{name}").names())
            for name in self._waiting
        ]
        files_per_batch = max(file_counts, default=1)
        self._reader = spark.readStream.format("parquet").schema(df.schema)
        self._reader.options(
            path=f"{root}/landed",
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
        )

    def land(self, count: int) -> DataFrame:
        """Move the next ``count`` staged batches to the landing directory and return a stream that reads it."""
        next_batches, self._waiting = self._waiting[:count], self._waiting[count:]
        for name in next_batches:
            self._folder.move(f"waiting/{name}", f"landed/{name}")
        return self._reader.load()


def replay(
    job: StreamingJob, *tables: DataFrame, num_batches: int = NUM_INPUT_BATCHES
) -> DataFrame:
    """Stream all rows of ``tables`` through ``job`` in multiple batches and return the job's output.

    The job is stopped and restarted before the last batch, which also exercises checkpoint recovery.
    """
    sources = [_ReplaySource(table, num_batches) for table in tables]
    for count in (num_batches - 1, 1):
        job.start(*(source.land(count) for source in sources)).awaitTermination()
    return job.read()
