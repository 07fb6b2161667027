"""Ingestion queries that load raw workbooks and CSV exports into clean tables and run data quality checks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.analytics import audits, codes
from ledgercast.functions.missing import totals
from ledgercast.plans.clean_load import CleanTables, get_load_progress, load_reports
from ledgercast.plans.consolidation import consolidate
from ledgercast.plans.conversion import convert_reports
from ledgercast.plans.datasets import DatasetCatalog, dataset_summary, reports_as_of
from ledgercast.plans.preparation import prepare_panels
from ledgercast.schema import CODE_COLUMNS, MEASURES, REPORT_COLUMNS
from ledgercast.sources import consolidated_csv
from ledgercast.sources.storage import make_work_path
from ledgercast.sources.tables import read_table, table_fingerprint
from ledgercast.sources.workbooks import scan_headers, scan_lines, unreadable_files

PREVIEW_RECORDS = 3


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``Data`` sheet of every workbook as typed rows, without cleaning."""
    return scan_lines(read_table(spark, data_dir, "report_workbooks")).drop(
        "uploaded_at"
    )


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that are not valid workbooks or lack the ``Data`` sheet, each with its error."""
    return unreadable_files(read_table(spark, data_dir, "report_workbooks"))


def normalize_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the header captions of all workbooks to normalized column names to show schema drift."""
    return audits.detect_header_drift(
        scan_headers(read_table(spark, data_dir, "report_workbooks"))
    )


def report_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the raw files by country and report type, identifying duplicates."""
    return audits.build_file_catalog(read_table(spark, data_dir, "report_workbooks"))


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all workbooks into one clean table per report type, and return the loaded lines."""
    tables = CleanTables(spark, make_work_path(spark, "clean"))
    load_reports(read_table(spark, data_dir, "report_workbooks"), tables)
    return tables.lines()


def quarantined_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all workbooks, and return the quarantined files and lines with their rejection reasons."""
    tables = CleanTables(spark, make_work_path(spark, "clean"))
    load_reports(read_table(spark, data_dir, "report_workbooks"), tables)
    return tables.quarantine()


def clean_reports_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks in two partial runs and a final catch-up run, and return each file's load progress."""
    workbooks = read_table(spark, data_dir, "report_workbooks")
    tables = CleanTables(spark, make_work_path(spark, "clean"))
    load_reports(workbooks, tables, end=21)
    load_reports(workbooks, tables, start=21, end=40)
    load_reports(workbooks, tables)
    return get_load_progress(workbooks, tables)


def consolidate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each country and report type as CSV sorted by period, and return the exported lines."""
    workbooks = read_table(spark, data_dir, "report_workbooks")
    return consolidate(workbooks, make_work_path(spark, "consolidated")).lines()


def transform_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the US and Brazil workbooks to Parquet without total lines, and return the converted lines."""
    converted = convert_reports(
        read_table(spark, data_dir, "report_workbooks"),
        make_work_path(spark, "converted"),
    )
    return converted.lines().selectExpr(
        "country", "file_path", "sheet_row", "output_name", *REPORT_COLUMNS
    )


def register_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the 2020-01-01 and current report snapshots as dataset versions, and summarize both."""
    lines = read_table(spark, data_dir, "report_lines")
    catalog = DatasetCatalog(spark, make_work_path(spark, "datasets"))
    dataset_name = "clean_reports"
    snapshot_times = datetime(2020, 1, 1, tzinfo=UTC), None
    versions = [
        catalog.register(dataset_name, reports_as_of(lines, as_of))
        for as_of in snapshot_times
    ]
    earlier_summary_df, current_summary_df = (
        dataset_summary(catalog.get(dataset_name, version)).select(
            F.lit(version).alias("dataset_version"), "*"
        )
        for version in versions
    )
    return earlier_summary_df.unionByName(current_summary_df)


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest deliveries of the actuals into the stored training panel."""
    lines = read_table(spark, data_dir, "report_lines")
    input_id = table_fingerprint(spark, data_dir, "report_lines")
    return prepare_panels(
        lines, make_work_path(spark, "prepared"), input_id=input_id
    ).panel()


def workbooks_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion end to end: convert all workbooks, register them as a dataset, and build the training panel."""
    folder = make_work_path(spark, "intake")
    converted = convert_reports(
        read_table(spark, data_dir, "report_workbooks"),
        f"{folder}/converted",
        countries=None,
    )
    catalog = DatasetCatalog(spark, f"{folder}/datasets")
    dataset_name = "converted_reports"
    version = catalog.register(dataset_name, converted.distinct_lines())
    return prepare_panels(
        catalog.get(dataset_name),
        f"{folder}/prepared",
        input_id=f"{dataset_name}/{version}",
    ).panel()


def scan_consolidated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the consolidated CSV exports, returning valid records and writing malformed ones to a quarantine folder."""
    lines = read_table(spark, data_dir, "csv_lines")
    return consolidated_csv.quarantine_and_parse_records(
        lines, quarantine_folder=make_work_path(spark, "csv-quarantine")
    )


def malformed_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of the consolidated exports with their location and raw text."""
    return consolidated_csv.get_malformed_records(
        read_table(spark, data_dir, "csv_lines")
    )


def preview_consolidated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three valid records of each consolidated export."""
    return consolidated_csv.get_first_records(
        read_table(spark, data_dir, "csv_lines"), PREVIEW_RECORDS
    )


def csv_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly panel per report type directly from the consolidated exports."""
    return (
        consolidated_csv.parse_panel_records(read_table(spark, data_dir, "csv_lines"))
        .groupBy("country", "report_type", *CODE_COLUMNS, "month_start")
        .agg(F.count("*").alias("n_lines"), *totals(MEASURES))
    )


def fiscal_period_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fiscal period string to its parsed month, showing where the two repair rules disagree."""
    return audits.audit_period_repairs(read_table(spark, data_dir, "report_lines"))


def report_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered report against its own total lines."""
    return audits.validate_total_lines(read_table(spark, data_dir, "report_lines"))


def repeated_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report files that were loaded more than once, and the excess revenue from the duplicates."""
    return audits.audit_duplicate_loads(read_table(spark, data_dir, "pl_actuals"))


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each restated report against its previous delivery, per customer and product."""
    return audits.find_restatements(read_table(spark, data_dir, "report_lines"))


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that differ only in leading zeros, whitespace or case, and therefore split a series."""
    return codes.find_spelling_variants(read_table(spark, data_dir, "pl_actuals"))
