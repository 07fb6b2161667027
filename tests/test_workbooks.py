"""Tests for workbook parsing and ingestion jobs, checked against a pure-Python reference implementation."""

import csv
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgercast.operators import bounded
from ledgercast.plans.clean_load import CleanTables, load_reports
from ledgercast.plans.consolidation import consolidate
from ledgercast.queries import ingest, reports, reports_sql, streams
from ledgercast.schema import MEASURES, REPORT_TEXT_COLUMNS
from ledgercast.sources.consolidated_csv import (
    parse_valid_records,
    get_malformed_records,
    read_csv_lines,
)
from ledgercast.sources.storage import Folder
from ledgercast.sources.tables import read_table
from tests.awkward import NEW_YEAR, make_dataframe, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.workbooks import (
    COLUMN_LETTERS,
    read_reference_files,
    read_reference_lines,
    build_workbook,
)


def assert_rows_equal(actual_df, expected: list[dict]):
    assert expected
    columns = actual_df.columns
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        tuple(row[name] for name in columns) for row in expected
    )


def expected_detail_lines(data_dir: str) -> list[dict]:
    return [
        line
        for line in read_reference_lines(data_dir)
        if line["company_code"] != "Result"
    ]


def expected_enriched_lines(data_dir: str, year_pattern: str) -> list[dict]:
    """Return detail lines from valid paths, with ``month`` and ``year`` parsed from the period (``None`` if invalid)."""
    lines = []
    for line in expected_detail_lines(data_dir):
        if len(segments := line["file_path"].split("/")) == 3:
            period_match = re.fullmatch(
                rf"([0-9]+)\.({year_pattern})", line["fiscal_year_period"] or ""
            )
            month, year = (
                (int(period_match[1]), period_match[2])
                if period_match and 1 <= int(period_match[1]) <= 12
                else (None, None)
            )
            filled_values = {
                name: line[name] or "0" for name in REPORT_TEXT_COLUMNS
            } | {name: line[name] or 0.0 for name in MEASURES}
            metadata = dict(
                zip(("country", "report_type", "file_name"), segments),
                month=month,
                year=year,
                raw=line,
            )
            lines.append(line | filled_values | metadata)
    return lines


def expected_clean_lines(data_dir: str) -> list[dict]:
    return [
        line
        | {"table_name": f"pl_data_{line['report_type'].lower()}"}
        | {"file_date": f"{line['year']:0<4}{line['month']:02d}01"}
        for line in expected_enriched_lines(data_dir, "[1-9][0-9]{0,3}")
        if line["month"]
    ]


def expected_file_statuses(data_dir: str) -> dict[str, str]:
    return {
        path: (
            "bad_path"
            if path.count("/") != 2
            else "unreadable" if rows is None else "loaded"
        )
        for path, rows in sorted(read_reference_files(data_dir).items())
    }


def make_workbooks_df(spark, content_by_path: dict[str, bytes]):
    rows = [
        {"file_path": path, "uploaded_at": NEW_YEAR, "workbook": content}
        for path, content in content_by_path.items()
    ]
    return make_dataframe(spark, "report_workbooks", rows)


def test_scan_workbooks_matches_reference(spark, any_tables):
    assert_rows_equal(
        ingest.scan_workbooks(spark, any_tables), read_reference_lines(any_tables)
    )


def test_unreadable_files_are_listed_with_error_messages(spark, awkward_tables):
    error_by_path = dict(ingest.unreadable_workbooks(spark, awkward_tables).collect())
    assert error_by_path.keys() == {
        path
        for path, rows in read_reference_files(awkward_tables).items()
        if rows is None
    }
    assert error_by_path["US/LE0/no sheet"] == "no sheet named Data"


def test_header_normalization_reports_schema_drift(spark, any_tables):
    renames = {
        "fiscal_year/period": "fiscal_year_period",
        "supplies_&_packaging": "supplies_and_packaging",
    }
    renames["supplies_-_indirect"] = "supplies_indirect"
    paths_by_header = {}
    for path, rows in read_reference_files(any_tables).items():
        header_row = (rows or {}).get(16, {})
        for position, column in enumerate(
            COLUMN_LETTERS[
                6 : max(map(COLUMN_LETTERS.index, header_row), default=0) + 1
            ],
            start=1,
        ):
            paths_by_header.setdefault(
                (position, str(header_row.get(column, "")).removesuffix(".0")), []
            ).append(path)
    expected = []
    for (position, raw_header), paths in sorted(paths_by_header.items()):
        name = (
            "company_code_id" if position == 3 else raw_header.lower().replace(" ", "_")
        )
        expected.append(
            (position, raw_header, renames.get(name, name), len(paths), min(paths))
        )
    assert (
        collect_sorted_rows(ingest.normalize_report_headers(spark, any_tables))
        == expected
    )


@pytest.mark.parametrize("query", [ingest.clean_reports, streams.stream_clean_reports])
def test_clean_reports_match_reference(spark, query, any_tables):
    assert_rows_equal(query(spark, any_tables), expected_clean_lines(any_tables))


def test_quarantine_contains_all_rejected_files_and_lines(spark, awkward_tables):
    rejected_files = [
        (path, None, status)
        for path, status in expected_file_statuses(awkward_tables).items()
        if status != "loaded"
    ]
    lines = expected_enriched_lines(awkward_tables, "[1-9][0-9]{0,3}")
    rejected_lines = [
        (line["file_path"], line["sheet_row"], "bad_period")
        for line in lines
        if not line["month"]
    ]
    quarantine_df = ingest.quarantined_reports(spark, awkward_tables)
    assert Counter(
        collect_sorted_rows(quarantine_df, "file_path", "sheet_row", "reason")
    ) == Counter(rejected_files + rejected_lines)


def test_resumable_load_processes_files_in_batches(spark, any_tables):
    line_counts = Counter(
        line["file_path"] for line in expected_clean_lines(any_tables)
    )
    assert collect_sorted_rows(ingest.clean_reports_resume(spark, any_tables)) == [
        (
            path,
            position,
            1 if position <= 20 else 2 if position <= 39 else 3,
            status,
            line_counts[path],
        )
        for position, (path, status) in enumerate(
            expected_file_statuses(any_tables).items()
        )
    ]


def test_load_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    content = build_workbook({17: [1.202, "Mill"]})
    workbooks_df = make_workbooks_df(
        spark, dict.fromkeys(["US/LE2/a", "US/LE0/b", "CAN/le0/c"], content)
    )
    tables = CleanTables(spark, str(tmp_path))
    load_reports(workbooks_df, tables, path_contains="US/LE2")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_text", lambda *_: 1 / 0)
        load_reports(workbooks_df, tables)
    assert collect_sorted_rows(tables.lines(), "file_path") == [("US/LE2/a",)]

    monkeypatch.setattr(bounded, "MAX_FILTER_VALUES", 1)
    reopened_tables = CleanTables(spark, str(tmp_path))
    load_reports(workbooks_df, reopened_tables)
    load_reports(workbooks_df, reopened_tables)
    assert collect_sorted_rows(
        reopened_tables.lines("LE0"), "file_name", "file_date"
    ) == [("b", "20200101"), ("c", "20200101")]
    assert collect_sorted_rows(reopened_tables.files(), "file_path", "run_no") == [
        ("CAN/le0/c", 2),
        ("US/LE0/b", 2),
        ("US/LE2/a", 1),
    ]


def test_consolidated_lines_match_reference(spark, any_tables):
    def sort_key(line: dict) -> tuple:
        year = int(line["year"])
        return (
            year * 10 if year < 2016 else year,
            line["month"],
            line["file_path"],
            line["sheet_row"],
        )

    lines = sorted(
        (
            line
            for line in expected_enriched_lines(any_tables, "[0-9]{1,4}")
            if line["month"]
        ),
        key=sort_key,
    )
    positions = Counter()
    for line in lines:
        positions[line["country"], line["report_type"]] += 1
        line["line_position"] = positions[line["country"], line["report_type"]]
    assert_rows_equal(ingest.consolidate_reports(spark, any_tables), lines)


def test_multi_file_export_is_ordered_and_overwritten_on_rerun(
    spark, awkward_tables, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    workbooks_df = read_table(spark, awkward_tables, "report_workbooks")
    consolidate(workbooks_df, str(tmp_path))
    exports, quarantine = consolidate(workbooks_df, str(tmp_path))
    (partition_dir,) = (
        folder
        for folder in exports.folders()
        if folder.endswith("/country=MEX/report_type=LE0")
    )
    files = sorted(Path(partition_dir).glob("*.csv"))
    records = (
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines(keepends=True))
    )
    positions = [int(record[""]) for record in records]
    assert len(files) > 1
    assert positions == list(
        range(1, exports.read().filter(F.col("country") == "MEX").count() + 1)
    )
    assert collect_sorted_rows(quarantine.read().select("reason").distinct()) == [
        ("bad_period",),
        ("unreadable",),
    ]


def test_consolidating_one_country_preserves_other_partitions(
    spark, small_tables, tmp_path
):
    workbooks_df = read_table(spark, small_tables, "report_workbooks")
    for country in ("US", "MEX", "US"):
        consolidated = consolidate(
            workbooks_df.filter(F.col("file_path").startswith(f"{country}/")),
            str(tmp_path),
        )
    expected_df = ingest.consolidate_reports(spark, small_tables).filter(
        "country IN ('US', 'MEX')"
    )
    assert collect_sorted_rows(expected_df.select("country").distinct()) == [
        ("MEX",),
        ("US",),
    ]
    assert_same_rows(consolidated.lines(), expected_df)
    for partition_dir in consolidated.exports.folders():
        lines_df = read_csv_lines(spark, partition_dir)
        assert (
            get_malformed_records(lines_df).isEmpty()
            and not parse_valid_records(lines_df).isEmpty()
        )


def test_transformed_reports_match_reference(spark, any_tables):
    expected = []
    for line in expected_detail_lines(any_tables):
        file_name = line["file_path"].split("/")[-1]
        for country in ("US", "Brazil"):
            if country in file_name:
                stem = (
                    file_name
                    if file_name.startswith(country)
                    else file_name[: file_name.index(country) - 1]
                )
                expected.append(
                    line
                    | {"country": country, "output_name": f"{country}/{stem}.parquet"}
                )
    assert_rows_equal(ingest.transform_reports(spark, any_tables), expected)


def test_workbooks_to_panel_aggregates_actuals_by_series_and_month(spark, any_tables):
    expected = Counter()
    for line in expected_clean_lines(any_tables):
        codes = line["raw"]["ship_to_party"], line["raw"]["material"]
        if line["report_type"] == "Actuals" and None not in codes:
            expected[line["country"], *codes, line["file_date"]] += line["new_cogs"]
    panel_rows = ingest.workbooks_to_panel(spark, any_tables).collect()
    assert {
        (*row[:3], f"{row.month_start:%Y%m%d}"): row.new_cogs for row in panel_rows
    } == pytest.approx(dict(expected))


def test_workbook_actual_vs_plan_matches_sql(spark, any_tables, tmp_path):
    lines = expected_clean_lines(any_tables)
    actuals = [line for line in lines if line["table_name"] == "pl_data_actuals"]
    budget = [
        line | {"report_type": "LE0"}
        for line in lines
        if line["table_name"] == "pl_data_le0"
    ]
    data_dir = write_tables(tmp_path, pl_actuals=actuals, pl_plans=budget)
    expected = run_sql(data_dir, reports_sql.ALL_ACTUALS_VS_BUDGET)
    assert len(set(expected["country"].to_pylist())) == len(
        {line["country"] for line in actuals + budget}
    )
    assert_same_rows(reports.workbook_actual_vs_plan(spark, any_tables), expected)
