"""Tests for versioned tables, shared storage, and file readers."""

import csv
import io
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from ledgercast.schema import REPORT_TEXT_COLUMNS
from ledgercast.sources import stored_table
from ledgercast.sources.consolidated_csv import (
    parse_valid_records,
    get_malformed_records,
    read_csv_lines,
    quarantine_and_parse_records,
)
from ledgercast.sources.csv_files import read_csv
from ledgercast.sources.storage import Folder, get_shared_root, make_work_path
from ledgercast.sources.stored_table import BatchId, VersionedTable
from ledgercast.sources.tables import read_source, create_local_dataframe
from tests.awkward import make_dataframe
from tests.compare import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "code string, amount int")


def test_upsert_replaces_all_rows_for_key_and_keeps_old_versions(
    spark, tmp_path, pairs
):
    table = VersionedTable(spark, str(tmp_path), key=["code"])
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(pairs(("a", 5), (None, 6), ("c", 7)))
    table.upsert(pairs())
    table.upsert(pairs(("c", 8)))
    assert collect_sorted_rows(table.read()) == [
        (None, 6),
        ("a", 5),
        ("b", 3),
        ("c", 8),
    ]
    assert collect_sorted_rows(table.read(1)) == [
        (None, 4),
        ("a", 1),
        ("a", 2),
        ("b", 3),
    ]
    assert collect_sorted_rows(table.read_last_write()) == [("c", 8)]
    assert collect_sorted_rows(
        table.lookup(pairs(("a", 0), ("a", 0), ("b", 0), ("x", 0)).select("code"))
    ) == [("a", 5), ("b", 3)]


def test_batch_upsert_is_idempotent_across_compaction(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_KEYED_PARTS", 2)
    for amount, batch_no in enumerate([0, 0, 1, 2, 1, 0]):
        VersionedTable(spark, str(tmp_path), key=["code"]).upsert(
            pairs((str(batch_no), amount)), BatchId("feed", batch_no)
        )
    table = VersionedTable(spark, str(tmp_path), key=["code"])
    assert collect_sorted_rows(table.read()) == [("0", 0), ("1", 2), ("2", 3)]
    assert len(table.folders()) == 2


def test_table_remains_usable_after_oldest_commits_are_deleted(spark, tmp_path, pairs):
    stale_table = VersionedTable(spark, str(tmp_path))
    for amount in (1, 2, 3):
        VersionedTable(spark, str(tmp_path)).replace(pairs(("a", amount)))
    for commit in sorted((tmp_path / "_commits").glob("*.json"))[:2]:
        commit.unlink()
    for table in (VersionedTable(spark, str(tmp_path)), stale_table):
        assert (table.version, collect_sorted_rows(table.read())) == (3, [("a", 3)])
    with pytest.raises(LookupError):
        table.read(1)
    assert table.replace(pairs()) == 4


def test_append_compaction_does_not_drop_or_duplicate_rows(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(stored_table, "APPENDS_PER_MERGE", 3)
    table = VersionedTable(spark, str(tmp_path), partition_by=["code"])
    for batch_no in (*range(11), 4):
        table.append(pairs(("a", batch_no)), BatchId("feed", batch_no))
    assert collect_sorted_rows(table.read(), "amount") == [
        (batch_no,) for batch_no in range(11)
    ]
    assert (
        table.version,
        len(table.folders()),
        collect_sorted_rows(table.read_last_write()),
    ) == (11, 3, [("a", 10)])


@pytest.mark.parametrize("as_csv", [False, True])
def test_special_strings_round_trip_in_data_and_partition_columns(
    spark, tmp_path, as_csv
):
    values = [
        "",
        " ",
        "007",
        "1.0",
        "null",
        'a,"b"',
        '"',
        "\\",
        'a\\"',
        "#",
        "a/b=c%2F+é",
        "😀",
    ]
    values += ["x\ny", "x\r\ny", "x\r", "\t"]
    rows = [(value, value, 0.1) for value in values] + [("n", None, None)]
    table = VersionedTable(
        spark, str(tmp_path), partition_by=["country"], as_csv=as_csv
    )
    table.replace(
        create_local_dataframe(
            spark, rows, "country string, name string, amount double"
        )
    )
    assert collect_sorted_rows(table.read()) == sorted(rows)
    for subset in (rows[::2], []):
        table.replace_partitions(
            create_local_dataframe(
                spark, subset, "country string, name string, amount double"
            )
        )
        assert collect_sorted_rows(table.read()) == sorted(rows)


def test_marker_files_are_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("marker", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("marker", "second")
    assert (folder.names(), folder.read_text("marker")) == (["marker"], "first é")


def test_checkpoint_dir_is_used_for_work_paths_and_required_on_clusters(spark):
    assert make_work_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_read_csv_maps_columns_by_position_and_drops_index(spark, tmp_path):
    (tmp_path / "indexed.csv").write_text(",Customer,Tons\n0,007,1.5\n1,,\n")
    path = str(tmp_path / "indexed.csv")
    assert collect_sorted_rows(read_csv(spark, path, "code string, tons double")) == [
        (None, None),
        ("007", 1.5),
    ]
    with pytest.raises(ValueError, match="3 columns instead of 1"):
        read_csv(spark, path, "code string")
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        read_csv(spark, path, "code string, tons int").collect()


def test_read_source_maps_columns_by_name_or_position_and_validates_column_count(
    spark, tmp_path
):
    row_by_schema = {
        "code string, code_kind string, list_name string": (
            "007",
            "customer",
            "standard",
        ),
        "a string, b string, c string": ("standard", "customer", "007"),
    }
    for index, (schema, row) in enumerate(row_by_schema.items()):
        create_local_dataframe(spark, [row], schema).write.parquet(
            f"{tmp_path}/{index}"
        )
        source_df = read_source(spark, f"{tmp_path}/{index}", "category_lists")
        assert collect_sorted_rows(source_df) == [("standard", "customer", "007")]
    with pytest.raises(ValueError, match="3 columns instead of 52"):
        read_source(spark, f"{tmp_path}/0", "pl_actuals")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    for path in ("US/Actuals/a b.csv", "b.csv"):
        Path(tmp_path, path).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, path).write_text(
            "".join(f"{line_no if line_no % 7 else ''}\n" for line_no in range(1, 2001))
        )
    lines_df = read_csv_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df.groupBy("file_path").count()) == [
        ("US/Actuals/a b.csv", 2000),
        ("b.csv", 2000),
    ]
    assert (
        lines_df.filter("line_text <> if(line_no % 7 = 0, '', string(line_no))").count()
        == 0
    )


def make_csv_lines_df(spark, lines: list[str]):
    rows = [
        {"file_path": "f", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines)
    ]
    return make_dataframe(spark, "csv_lines", rows)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_csv_text_fields_round_trip(spark, rng):
    alphabet = 'a0 ,""\\\'#\té'
    records = [
        [
            "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
            for _ in REPORT_TEXT_COLUMNS
        ]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [1, 2020, 1, *record, *[1.5] * 41] for record in records
    )
    parsed_df = parse_valid_records(
        make_csv_lines_df(spark, buffer.getvalue().splitlines())
    )
    expected = [
        (line_no, *(field or None for field in record))
        for line_no, record in enumerate(records)
    ]
    assert collect_sorted_rows(parsed_df, "line_no", *REPORT_TEXT_COLUMNS) == expected


def test_csv_numeric_fields_are_parsed_strictly(spark, tmp_path):
    valid_values = {
        "1": 1.0,
        "-.5": -0.5,
        "+2.": 2.0,
        '"1e-3"': 0.001,
        "NaN": None,
        "nan": None,
        "": None,
        '""': None,
    }
    # These malformed values are synthetic test data.
    malformed_values = ["1d", "0x10", "Infinity", "1 ", '"1,204.50"', ".", '"1']
    lines = [
        f"1,2020,1{',' * 49}{value}" for value in (*valid_values, *malformed_values)
    ]
    lines += [f"1,{year},1{',' * 49}" for year in ("2020.0", "99999999999")]
    lines_df = make_csv_lines_df(spark, lines)
    assert collect_sorted_rows(
        quarantine_and_parse_records(lines_df, str(tmp_path)),
        "line_no",
        "group_net_income",
    ) == list(enumerate(valid_values.values()))
    quarantine_df = VersionedTable(spark, str(tmp_path)).read()
    assert (
        collect_sorted_rows(quarantine_df, "line_no", "line_text")
        == list(enumerate(lines))[len(valid_values) :]
    )
    assert (
        get_malformed_records(make_csv_lines_df(spark, ["", ",year,month,x"])).count()
        == 0
    )
