"""Full-year outlook at each monthly close: year-to-date actuals plus forecasts, falling back to the budget."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.dates import month_index
from ledgercast.operators.columns import unpivot_column_groups
from ledgercast.operators.forecasts import filter_valid_forecasts, get_latest_forecasts
from ledgercast.operators.panel import (
    filter_panel_lines,
    build_monthly_panel,
    sum_measures,
)
from ledgercast.schema import MODEL_FAMILIES, PANEL_KEY, SERIES_KEY, TARGETS

_CLOSE_KEYS = ("country", "closed_month", "model_type", "measure_name")
_YEAR_KEYS = ("country", "measure_name", "year")


def compute_outlook_by_close(
    actuals: DataFrame, budget: DataFrame, exports: DataFrame
) -> DataFrame:
    """Compute the full-year outlook per country, month with actuals, model family and measure.

    For each remaining month of the year, a series uses the family's latest forecast as of the close, or the budget
    if there is none. ``le0_year`` is the full-year budget.
    """
    year = F.year("month_start").alias("year")
    ytd_amount = F.sum("amount").over(
        Window.partitionBy(*_YEAR_KEYS).orderBy("month_start")
    )
    closes_df = (
        _explode_model_families(
            _aggregate_by_country(actuals)
            .withColumn("year", year)
            .withColumn("actuals_ytd", ytd_amount)
        )
        .withColumnRenamed("month_start", "closed_month")
        .drop("amount")
    )
    yearly_budget_df = (
        _aggregate_by_country(budget)
        .groupBy("country", "measure_name", year)
        .agg(F.sum("amount").alias("le0_year"))
    )
    zero_filled_cols = {
        name: F.ifnull(name, F.lit(0))
        for name in ("n_forecasts", "forecast_rest", "plan_rest", "le0_year")
    }
    return (
        closes_df.join(
            _sum_remaining_estimates(budget, exports), list(_CLOSE_KEYS), "left"
        )
        .join(yearly_budget_df, list(_YEAR_KEYS), "left")
        .withColumns(zero_filled_cols)
        .withColumn("outlook", F.expr("actuals_ytd + forecast_rest + plan_rest"))
        .select(
            *_CLOSE_KEYS,
            "n_forecasts",
            "actuals_ytd",
            "forecast_rest",
            "plan_rest",
            "outlook",
            "le0_year",
        )
    )


def _sum_remaining_estimates(budget: DataFrame, exports: DataFrame) -> DataFrame:
    """Sum the estimates in effect at each close, without joining closes to forecasts.

    The budget is treated as a month's earliest estimate. Each estimate is valid from its origin until the next one
    supersedes it, and is exploded into the closes in that interval within its target year (at most eleven).
    """
    forecasts_df = get_latest_forecasts(
        filter_valid_forecasts(exports).filter(
            F.col("model_type").isin(*MODEL_FAMILIES)
        )
    ).selectExpr(
        *(
            *SERIES_KEY,
            "target_month AS month_start",
            "feature_forecasted AS measure_name",
        ),
        *("forecast AS amount", "model_type", "origin_date"),
    )
    monthly_budget_df = _explode_model_families(
        _unpivot_measures(build_monthly_panel(budget, TARGETS), PANEL_KEY)
    )
    origin_window = Window.partitionBy(
        *PANEL_KEY, "model_type", "measure_name"
    ).orderBy("origin_date")
    origin_month_offset = month_index(F.col("origin_date")) - F.year("month_start") * 12
    return (
        forecasts_df.unionByName(monthly_budget_df, allowMissingColumns=True)
        .withColumn("first", F.greatest(origin_month_offset, F.lit(1)))
        .withColumn(
            "last",
            F.least(
                F.lead(origin_month_offset).over(origin_window), F.month("month_start")
            )
            - 1,
        )
        .withColumn(
            "close",
            F.expr("explode(if(first <= last, sequence(first, last), array()))"),
        )
        .withColumn("closed_month", F.expr("make_date(year(month_start), close, 1)"))
        .groupBy(*_CLOSE_KEYS)
        .agg(
            F.count("origin_date").alias("n_forecasts"),
            F.expr(
                "sum(amount) FILTER (WHERE origin_date IS NOT NULL) AS forecast_rest"
            ),
            F.expr("sum(amount) FILTER (WHERE origin_date IS NULL) AS plan_rest"),
        )
    )


def _aggregate_by_country(lines: DataFrame) -> DataFrame:
    keys = ("country", "month_start")
    return _unpivot_measures(
        sum_measures(filter_panel_lines(lines), TARGETS, keys), keys
    )


def _unpivot_measures(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return unpivot_column_groups(
        df, keys, "measure_name", ["amount"], {name: [name] for name in TARGETS}
    )


def _explode_model_families(df: DataFrame) -> DataFrame:
    return df.withColumn("model_type", F.explode(F.lit(list(MODEL_FAMILIES))))
