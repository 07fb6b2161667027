"""Tests for publishing to the reporting database. JDBC calls are mocked, so no database is started."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from ledgercast.plans import publishing
from ledgercast.queries import reports
from ledgercast.schema import FORECAST_COLUMNS, FORECAST_ORIGIN_KEY, MEASURES
from ledgercast.sources.database import PASSWORD_ENV_VAR, FolderDatabase, open_database
from ledgercast.sources.tables import (
    read_table,
    read_tables,
    create_local_dataframe,
    table_path,
)
from tests.awkward import make_dataframe
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def jdbc_database(spark, set_conf, monkeypatch):
    # The URL and credentials are dummy test values.
    set_conf("spark.ledgercast.jdbc.url", "jdbc:sqlserver://reports.invalid")
    set_conf("spark.ledgercast.jdbc.user", "loader")
    set_conf("spark.ledgercast.jdbc.connections", "3")
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    return open_database(spark)


def test_publishes_one_table_per_country_with_50_captioned_columns(
    spark, small_tables, tmp_path
):
    database = FolderDatabase(spark, str(tmp_path))
    publishing.publish_ledger(
        *read_tables(spark, small_tables, "pl_actuals", "pl_components"), database
    )
    assert database.tables() == [
        f"dbo.pl_data_{name}_actuals" for name in ("brazil", "can", "mex", "us")
    ]
    columns = database.read("dbo.pl_data_us_actuals").columns
    assert (len(columns), columns[10], columns[22]) == (
        50,
        "3P Sales Qty Total MT",
        "Supplies & Packaging",
    )


def test_conflicting_or_missing_captions_fall_back_to_measure_name(
    spark, awkward_tables
):
    assert publishing.get_measure_captions(
        read_table(spark, awkward_tables, "pl_components")
    ) == ["A.b `c`", *MEASURES[1:]]


def test_rejects_table_with_wrong_column_count(spark, tmp_path):
    database = FolderDatabase(spark, str(tmp_path))
    database.append(spark.range(1), "dbo.pl_data_us_actuals")
    with pytest.raises(ValueError, match="1 columns instead of 50"):
        publishing.read_ledger(database)


def test_external_predictions_are_appended_unchanged(spark, tmp_path):
    record = "US,01/12/2019,007, k1,carlo,pbt,1.5" + "," * 11
    (tmp_path / "in.csv").write_text(
        "\n".join([",".join((*FORECAST_ORIGIN_KEY, *FORECAST_COLUMNS)), record])
    )
    database = FolderDatabase(spark, f"{tmp_path}/database")
    publishing.load_external_predictions(spark, f"{tmp_path}/in.csv", database)
    predictions_df = publishing.load_external_predictions(
        spark, f"{tmp_path}/in.csv", database
    )
    assert (
        collect_sorted_rows(predictions_df)
        == [("US", "01/12/2019", "007", " k1", "carlo", "pbt", 1.5, *[None] * 11)] * 2
    )


def test_duplicate_forecast_paths_are_read_once(spark, small_tables):
    path = table_path(small_tables, "forecast_long")
    assert (
        publishing.read_forecast_files(spark, path, path).count()
        == spark.read.parquet(path).count()
    )


def test_jdbc_appends_are_batched_and_use_configured_connection(
    spark, small_tables, jdbc_database, monkeypatch
):
    write_calls = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, url, table, **kwargs: write_calls.update({table: (url, kwargs)}),
    )
    publishing.load_forecast_tables(
        read_table(spark, small_tables, "forecast_long"), jdbc_database
    )
    properties = {
        "user": "loader",
        "password": "made-up",
        "batchsize": "10000",
        "numPartitions": "3",
    }
    assert len(write_calls) == 4
    url, options = write_calls["dbo.pl_data_mex_predicted"]
    assert url == "jdbc:sqlserver://reports.invalid"
    assert options == {"mode": "append", "properties": properties}


def test_jdbc_partition_predicates_cover_all_rows(spark, jdbc_database, monkeypatch):
    read_calls = []

    def fake_jdbc_read(_, url, table, properties, predicates=None):
        read_calls.append((table, predicates))
        return create_local_dataframe(
            spark, [("20200101",), ("it's",)], "`File Date` string"
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    jdbc_database.read("actuals", slice_by=0)
    assert read_calls[-1] == (
        "actuals",
        [
            "\"File Date\" = '20200101'",
            "\"File Date\" = 'it''s'",
            '"File Date" IS NULL',
        ],
    )


def test_jdbc_reads_and_writes_use_configured_schema(
    spark, small_tables, jdbc_database, set_conf, monkeypatch
):
    tables, queried_tables = {}, []

    def fake_jdbc_read(_, url, table, properties, predicates=None):
        queried_tables.append(table)
        if "INFORMATION_SCHEMA" in table:
            return create_local_dataframe(
                spark, [name.split(".") for name in tables], "owner string, name string"
            )
        return tables.get(table) or create_local_dataframe(spark, [], "slice string")

    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, url, table, **_: tables.update({table: writer._df}),
    )
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    set_conf("spark.ledgercast.schema.reporting", "finance")
    assert_same_rows(
        reports.publish_and_reconcile(spark, small_tables),
        reports.actual_vs_plan(spark, small_tables),
    )
    assert {
        "clean.d_component",
        "finance.pl_data_brazil_le0",
        "finance.pl_data_us_actuals",
    } <= tables.keys()
    assert (
        "finance.pl_data_can_le0" in queried_tables
        and "finance.pl_data_brazil_le0" not in queried_tables
    )


def test_publish_round_trip_preserves_country_spelling(spark, tmp_path):
    countries = ["Côte d'Ivoire", "MEX", "us"]
    database = FolderDatabase(spark, str(tmp_path))
    actuals = make_dataframe(
        spark, "pl_actuals", [{"country": country} for country in countries]
    )
    publishing.publish_ledger(
        actuals, make_dataframe(spark, "pl_components", []), database
    )
    assert collect_sorted_rows(publishing.read_ledger(database), "country") == [
        (country,) for country in countries
    ]


def test_append_routed_rejects_unsafe_table_names(spark, jdbc_database):
    # The table name is a dummy SQL injection payload.
    df = create_local_dataframe(
        spark, [("dbo.pl_data_x; DROP TABLE y", 1)], "table_name string, amount int"
    )
    with pytest.raises(ValueError, match="not usable as table names"):
        jdbc_database.append_routed(df)


def test_open_database_raises_when_not_configured(spark):
    with pytest.raises(ValueError, match="jdbc.url"):
        open_database(spark)
