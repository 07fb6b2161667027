"""Unit tests for individual operators, using inputs small enough to verify by hand."""

import math
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgercast.analytics.reconciliation import reconcile
from ledgercast.functions import dates
from ledgercast.functions.countries import country_slug
from ledgercast.ml.inputs import InputLayout
from ledgercast.operators import bounded, ordering, series
from ledgercast.operators.indicators import (
    Encoding,
    fit_encoding,
    with_dummies,
    with_one_hot_columns,
)
from ledgercast.operators.panel import (
    is_before_cutoff,
    build_monthly_panel,
    get_panel_keys,
    build_nullable_panel,
)
from ledgercast.operators.scaling import RangeScaler
from ledgercast.operators.splitting import split_labelled_rows
from ledgercast.queries import features, features_sql
from ledgercast.schema import PANEL_KEY
from ledgercast.sources.tables import read_table, create_local_dataframe
from tests.awkward import make_dataframe
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

BASE_LINE = {
    "country": "US",
    "ship_to_party": "c",
    "material": "m",
    "file_date": "20190101",
}


def make_actuals_df(spark, *overrides: dict):
    return make_dataframe(
        spark, "pl_actuals", [BASE_LINE | override for override in overrides]
    )


def evaluate(spark, column_fn, values: list[str]) -> list:
    return list(
        spark.range(1).select(*(column_fn(F.lit(value)) for value in values)).first()
    )


def test_fiscal_period_parsing_restores_dropped_zeros(spark):
    periods = [
        "1.202",
        "001.2020",
        "10.2016",
        "2.2",
        "3.2015",
        "3.0201",
        "13.2019",
        "2020",
        "1.2020 ",
    ]
    months = (
        [date(2020, 1, 1)] * 2
        + [date(2016, 10, 1), date(2000, 2, 1), date(2015, 3, 1)]
        + [None] * 4
    )
    assert evaluate(spark, dates.period_month_start, periods) == months
    assert (
        evaluate(spark, dates.period_year_multiplied, periods)
        == [2020, 2020, 2016, 20, 20150, 2010] + [None] * 3
    )


def test_add_days_parses_and_formats_date_strings(spark):
    assert evaluate(
        spark, lambda day: dates.add_days(day, 365), ["2020-01-01", "soon"]
    ) == ["2020-12-31", None]
    day_before = evaluate(
        spark,
        lambda day: dates.add_days(day, -1, "yyyyMMdd", "dd/MM/yyyy"),
        ["20200301"],
    )
    assert day_before == ["29/02/2020"]


def test_training_cutoff_is_relative_to_run_date(spark):
    panel = get_panel_keys(make_actuals_df(spark, {"file_date": "20181201"}, {}))
    assert collect_sorted_rows(
        panel.filter(is_before_cutoff(date(2018, 1, 1))), "month_start"
    ) == [(date(2018, 12, 1),)]


def test_missing_values_sum_to_zero_or_stay_null(spark):
    actuals = make_actuals_df(
        spark,
        {"labor": math.nan},
        {"file_date": "20190131"},
        {"material": None, "labor": 1.0},
    )
    assert collect_sorted_rows(build_monthly_panel(actuals), "labor") == [(0.0,)]
    assert collect_sorted_rows(build_nullable_panel(actuals), "labor") == [(None,)]


def test_labels_use_row_offsets_unless_calendar_gaps_are_filled(spark):
    panel = build_monthly_panel(
        make_actuals_df(spark, {"labor": 1.0}, {"file_date": "20190301", "labor": 3.0}),
        ["labor"],
    )
    filled_df = series.fill_calendar_gaps(panel, ["labor"])
    assert collect_sorted_rows(
        series.with_labels(panel, "labor"), "labor", "target_1_month"
    ) == [(1.0, 3.0), (3.0, None)]
    labelled_df = series.with_labels(filled_df, "labor")
    assert collect_sorted_rows(labelled_df, "labor", "target_1_month") == [
        (0.0, 3.0),
        (1.0, 0.0),
        (3.0, None),
    ]


def test_plan_row_with_null_code_joins_to_dash_and_also_appears_unmatched(spark):
    actuals = make_actuals_df(
        spark,
        {"material": "-", "new_cogs": 1.0},
        {"material": "sold", "new_cogs": 2.0},
        {"new_cogs": None},
    )
    plan_costs = {None: 10.0, "-": 20.0, "m": 30.0}
    plan_df = make_actuals_df(
        spark,
        *(
            {"material": material, "new_cogs": cost}
            for material, cost in plan_costs.items()
        ),
    )
    assert collect_sorted_rows(
        reconcile(actuals, plan_df), "material", "actuals", "le0"
    ) == [
        (None, None, 10.0),
        ("-", 1.0, 10.0),
        ("-", 1.0, 20.0),
        ("m", None, 30.0),
        ("sold", 2.0, None),
    ]


def test_deserialized_encoding_applies_training_categories_to_new_rows(spark):
    training_df = get_panel_keys(
        make_actuals_df(
            spark,
            {},
            {"material": "n", "file_date": "20190201"},
            {"material": "unlisted"},
        )
    )
    layout_json = InputLayout(
        fit_encoding(training_df, Encoding(materials=("m", "n", "unsold")))
    ).to_json()
    encoding = InputLayout.from_json(layout_json).encoding
    assert encoding.indicators == (
        "c_commercial_name_n",
        "c_commercial_name_other",
        "c_month_02",
    )
    new_lines = {"material": "n", "file_date": "20210201"}, {
        "material": "unsold",
        "file_date": "20210301",
    }
    scoring_df = get_panel_keys(make_actuals_df(spark, *new_lines))
    assert collect_sorted_rows(
        with_one_hot_columns(scoring_df, encoding), *encoding.indicators
    ) == [(0, 0, 0), (1, 0, 1)]
    assert collect_sorted_rows(with_dummies(scoring_df, encoding), "product_dummy") == [
        (None,),
        ("c_commercial_name_n",),
    ]


def test_input_matrix_one_hot_columns_match_dummy_names(spark, awkward_tables):
    matrix = {
        tuple(row[:4]): row.asDict()
        for row in features.model_input_matrix(spark, awkward_tables).collect()
    }
    for expected in run_sql(awkward_tables, features_sql.FEATURE_TABLE).to_pylist():
        row = matrix[tuple(expected[name] for name in PANEL_KEY)]
        active_columns = {
            name for name, value in row.items() if name.startswith("c_") and value
        }
        assert active_columns == {
            expected["product_dummy"],
            expected["customer_dummy"],
            expected["month_dummy"],
        } - {None}
        assert row["ratio_labor"] == pytest.approx(expected["ratio_labor"])


def test_deserialized_scaler_scales_new_rows_without_clipping(spark):
    df = create_local_dataframe(
        spark, [(1.0, 7.0), (3.0, 7.0), (5.0, 9.0)], "a double, b double"
    )
    scaler = RangeScaler.from_json(
        RangeScaler.fit(df.filter("a < 5"), ["a", "b"]).to_json()
    )
    assert collect_sorted_rows(scaler.transform(df)) == [
        (0.0, 0.0),
        (1.0, 0.0),
        (2.0, 2.0),
    ]
    assert (
        collect_sorted_rows(
            RangeScaler.fit(df.filter("false"), ["a", "b"]).transform(df)
        )
        == [(None, None)] * 3
    )


def test_split_holds_out_20_percent_per_group_regardless_of_partitioning(
    spark, given_tables
):
    split_df = features.train_test_split(spark, given_tables)
    repartitioned_df = read_table(spark, given_tables, "pl_actuals").repartition(
        7, "labor"
    )
    assert_same_rows(split_df, split_labelled_rows(get_panel_keys(repartitioned_df)))
    counts_sql = f"SELECT country, horizon, n_rows AS count FROM ({features_sql.LABELLED_ROW_COUNTS}) WHERE n_rows > 0"
    assert_same_rows(
        split_df.groupBy("country", "horizon").count(),
        run_sql(given_tables, counts_sql),
    )
    for group_col in ("horizon", "country", F.year("month_start")):
        for *_, n_rows, n_test in (
            split_df.groupBy("horizon", group_col)
            .agg(F.count("*"), F.count_if("is_test"))
            .collect()
        ):
            assert abs(n_test - 0.2 * n_rows) <= 2 * math.sqrt(n_rows)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_with_row_number_matches_window_function_without_partition_skew(
    spark, set_conf, monkeypatch, broadcast_limit
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(ordering, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.range(5000).selectExpr(
        "if(id % 5 = 0, string(id % 40), '3 hot') AS country", "xxhash64(id) AS rank"
    )
    numbered_df = ordering.with_row_number(
        df, "position", order=["rank"], within=["country"]
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("country").orderBy("rank"))
        .cast("bigint")
    )
    assert_same_rows(numbered_df, df.withColumn("position", row_number))
    assert (
        max(
            count
            for _, count in numbered_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 1500
    )


@pytest.mark.parametrize("filter_limit, broadcast_limit", [(9, 9), (1, 9), (1, 1)])
def test_filter_by_key_values_returns_same_rows_for_every_strategy(
    spark, monkeypatch, filter_limit, broadcast_limit
):
    monkeypatch.setattr(bounded, "MAX_FILTER_VALUES", filter_limit)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", broadcast_limit)
    paths = create_local_dataframe(spark, [("a",), ("b'\\",), ("${c}",)], "path string")
    assert collect_sorted_rows(
        bounded.filter_by_key_values(paths, paths.filter("path <> 'a'"))
    ) == [("${c}",), ("b'\\",)]


def test_semi_join_pushes_key_range_down_to_scan(spark, small_tables, capsys):
    exports = read_table(spark, small_tables, "forecast_long")
    keys_df = create_local_dataframe(spark, [(3,), (5,), (5,)], "window_prediction int")
    matched_df = bounded.semi_join_with_pruning(exports, keys_df)
    matched_df.explain("formatted")
    assert "LessThanOrEqual(window_prediction,5)" in capsys.readouterr().out
    assert matched_df.count() == exports.filter("window_prediction IN (3, 5)").count()
    assert bounded.semi_join_with_pruning(exports, keys_df.limit(0)).count() == 0


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(bounded.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        bounded.collect_bounded(spark.range(3), 2, "rows")


def test_country_slug_is_unique_per_spelling():
    assert country_slug("US") == "us"
    assert len({country_slug(country) for country in ("US", "us", "U.S.", "")}) == 4
