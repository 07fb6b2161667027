"""Clean raw report workbooks, add their path metadata, and load them into one table per report type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.names import CLEAN_TABLE_PREFIX, clean_table_name
from ledgercast.operators.bounded import filter_by_key_values
from ledgercast.operators.cleaning import (
    BAD_PATH,
    UNREADABLE,
    clean_lines,
    with_path_columns,
)
from ledgercast.operators.ordering import with_row_number
from ledgercast.schema import LEDGER_COLUMNS, REPORT_COLUMNS
from ledgercast.sources.stored_table import BatchId, VersionedTable
from ledgercast.sources.workbooks import decode_workbooks

_METADATA_COLUMNS = (
    "file_path",
    "sheet_row",
    "table_name",
    "file_name",
    "report_type",
    "country",
    "file_date",
)
CLEAN_COLUMNS = (*_METADATA_COLUMNS, *REPORT_COLUMNS)
LOADED = "loaded"
_FILE_LOG, _QUARANTINE = "file_log", "quarantine"


class CleanTables:
    """The ``pl_data_<report type>`` tables, their quarantine, and the log of processed files.

    All are partitions of one versioned table. A load decodes each workbook once and commits its lines and its
    log entry atomically, so a file is never partially loaded or loaded without being logged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = VersionedTable(spark, folder, partition_by=["table_name"])

    def exists(self) -> bool:
        return self._store.exists()

    def append(self, workbooks: DataFrame, batch: BatchId | None = None) -> None:
        """Clean and append the given workbooks as a single run."""
        has_valid_path = F.col("country").isNotNull()
        # Skip decoding files with an invalid path, but keep them so that they get a log entry.
        content = F.when(has_valid_path, F.col("workbook")).otherwise(b"")
        to_decode_df = with_path_columns(workbooks).withColumn("workbook", content)
        is_log_entry = F.col("sheet_row").isNull()
        file_reason = F.when(~has_valid_path, BAD_PATH).when(
            F.col("problem").isNotNull(), UNREADABLE
        )
        target_table = (
            F.when(is_log_entry, _FILE_LOG)
            .when(F.col("reason").isNotNull(), _QUARANTINE)
            .otherwise(clean_table_name(F.col("report_type")))
        )
        routed_df = clean_lines(decode_workbooks(to_decode_df)).withColumns(
            {
                "table_name": target_table,
                "reason": F.when(is_log_entry, file_reason).otherwise(F.col("reason")),
                "problem": F.when(has_valid_path, F.col("problem")),
                "run_no": F.lit(self._store.version + 1),
            }
        )
        self._store.append(
            routed_df.selectExpr(
                *CLEAN_COLUMNS, "uploaded_at", "run_no", "reason", "problem"
            ),
            batch,
        )

    def compact(self) -> None:
        """Compact the output of many small loads, such as streaming micro-batches, into a few large files."""
        self._store.compact()

    def lines(self, report_type: str | None = None, first_run: int = 1) -> DataFrame:
        """Return the clean lines loaded in ``first_run`` or later, for one report type or for all by default."""
        table_name = F.col("table_name")
        if report_type is None:
            table_filter = table_name.startswith(CLEAN_TABLE_PREFIX)
        else:
            table_filter = table_name == clean_table_name(F.lit(report_type))
        return (
            self._store.read()
            .filter(table_filter & (F.col("run_no") >= first_run))
            .selectExpr(*CLEAN_COLUMNS)
        )

    def as_ledger(self, report_type: str) -> DataFrame:
        """Return a clean table in the ledger schema, for jobs that read actuals and plans."""
        lines = self.lines(report_type).withColumnRenamed(
            "company_code", "company_name"
        )
        return lines.selectExpr("country", *LEDGER_COLUMNS)

    def files(self) -> DataFrame:
        """Return every processed file with its run number and ``load_status``."""
        file_log_df = self._store.read().filter(F.col("table_name") == _FILE_LOG)
        return file_log_df.select(
            "file_path",
            "run_no",
            F.ifnull("reason", F.lit(LOADED)).alias("load_status"),
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines and files with their reasons. Whole files have a null ``sheet_row``."""
        rejected_df = self._store.read().filter(
            F.col("table_name").isin(_FILE_LOG, _QUARANTINE) & F.isnotnull("reason")
        )
        detail = F.when(F.col("sheet_row").isNull(), F.col("problem")).otherwise(
            F.col("fiscal_year_period")
        )
        return rejected_df.select(
            "file_path", "sheet_row", "reason", detail.alias("detail")
        )


def index_file_paths(workbooks: DataFrame) -> DataFrame:
    """Return each file path with its zero-based index in code-point order."""
    return with_row_number(
        workbooks.select("file_path"), "file_position", order=["file_path"], start=0
    )


def load_reports(
    workbooks: DataFrame,
    tables: CleanTables,
    path_contains: str | None = None,
    start: int = 0,
    end: int | None = None,
) -> None:
    """Incrementally load workbooks, skipping those processed by an earlier run.

    ``path_contains`` filters the file list, and ``start`` and ``end`` (exclusive) slice the filtered list.
    """
    if path_contains:
        workbooks = workbooks.filter(F.col("file_path").contains(path_contains))
    pending_paths_df = all_paths_df = workbooks.select("file_path")
    if start or end is not None:
        position = F.col("file_position")
        in_slice = (
            position >= start if end is None else position.between(start, end - 1)
        )
        pending_paths_df = (
            index_file_paths(all_paths_df).filter(in_slice).select("file_path")
        )
    if tables.exists():
        pending_paths_df = pending_paths_df.join(
            tables.files(), "file_path", "left_anti"
        )
    to_load_df = (
        workbooks
        if pending_paths_df is all_paths_df
        else filter_by_key_values(workbooks, pending_paths_df)
    )
    if not (tables.exists() and to_load_df.isEmpty()):
        tables.append(to_load_df)


def get_load_progress(workbooks: DataFrame, tables: CleanTables) -> DataFrame:
    """Return each file's position and loaded line count, plus its run number and status if it was processed."""
    line_counts_df = (
        tables.lines().groupBy("file_path").agg(F.count("*").alias("n_lines"))
    )
    return (
        index_file_paths(workbooks)
        .join(tables.files(), "file_path", "left")
        .join(line_counts_df, "file_path", "left")
        .fillna(0, ["n_lines"])
    )
