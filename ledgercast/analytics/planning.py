"""Variance and coverage reports that compare plans with each other and with actuals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.analytics.comparison import (
    by_measure,
    side_by_side,
    source_column,
    tagged,
)
from ledgercast.analytics.reconciliation import FIRST_COMPARED_DAY
from ledgercast.functions.missing import total
from ledgercast.operators.panel import (
    filter_panel_lines,
    is_reported_since,
    sum_measures,
)
from ledgercast.schema import ACTUALS, BUDGET, PANEL_KEY, PLAN_ROUNDS, REVENUE, TONS

# Tons are reported to two decimals, so a smaller sum means the lines net to zero.
_ZERO_TONS_TOLERANCE = 0.005


def _union_actuals_and_budget(
    actuals: DataFrame, budget: DataFrame, since: date
) -> DataFrame:
    actuals, budget = (
        filter_panel_lines(lines.filter(is_reported_since(since)))
        for lines in (actuals, budget)
    )
    return (
        tagged(actuals, ACTUALS)
        .unionByName(tagged(budget, BUDGET))
        .withColumn("report_year", F.year("month_start"))
    )


def compute_ytd_variance(
    actuals: DataFrame, budget: DataFrame, since: date = FIRST_COMPARED_DAY
) -> DataFrame:
    """Compare each customer's monthly actuals with the budget, including calendar year-to-date totals and variance."""
    keys = ["country", "ship_to_party", "report_year", "month_start"]
    monthly_df = by_measure(
        _union_actuals_and_budget(actuals, budget, since), keys, [ACTUALS, BUDGET]
    ).fillna(0.0)
    ytd_window = Window.partitionBy(
        "country", "ship_to_party", "report_year", "measure_name"
    ).orderBy("month_start")
    ytd_df = monthly_df.withColumns(
        {
            f"{source}_ytd": F.sum(source).over(ytd_window)
            for source in ("actuals", "le0")
        }
    )
    ytd_df = ytd_df.withColumn("variance_ytd", F.col("actuals_ytd") - F.col("le0_ytd"))
    amount_cols = ("actuals", "le0", "actuals_ytd", "le0_ytd", "variance_ytd")
    return ytd_df.select(
        "country",
        "ship_to_party",
        "measure_name",
        "month_start",
        *(F.round(name, 2).alias(name) for name in amount_cols),
    )


def find_largest_variances(
    actuals: DataFrame,
    budget: DataFrame,
    measure: str = "operating_income",
    top_n: int = 10,
    since: date = FIRST_COMPARED_DAY,
) -> DataFrame:
    """Find the top customers by absolute budget variance per country and year, each with its top product by variance."""
    customer_keys = ["country", "report_year", "ship_to_party"]
    sources = [ACTUALS, BUDGET]
    products_df = side_by_side(
        _union_actuals_and_budget(actuals, budget, since),
        [*customer_keys, "material"],
        sources,
        [measure],
    )
    actual, planned = (
        F.ifnull(source_column(source, measure), F.lit(0.0)) for source in sources
    )
    variance = F.round(actual - planned, 2)
    customers_df = products_df.groupBy(*customer_keys).agg(
        F.round(F.sum(actual), 2).alias("actuals"),
        F.round(F.sum(planned), 2).alias("le0"),
        F.round(F.sum(actual) - F.sum(planned), 2).alias("plan_variance"),
        F.min(F.struct(-F.abs(variance), "material", variance.alias("variance"))).alias(
            "main"
        ),
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a country's rows.
    rank_window = Window.partitionBy("country", "report_year").orderBy(
        F.abs("plan_variance").desc(), "ship_to_party"
    )
    ranked_df = customers_df.withColumn(
        "variance_rank", F.row_number().over(rank_window)
    ).filter(F.col("variance_rank") <= top_n)
    return ranked_df.selectExpr(
        "country",
        "report_year",
        "variance_rank",
        "ship_to_party",
        "actuals",
        "le0",
        "plan_variance",
        "main.material AS main_material",
        "main.variance AS material_variance",
    )


def compare_plan_rounds(plans: DataFrame) -> DataFrame:
    """Pivot the three plan rounds per series, month and measure, adding the latest estimate and its drift from LE0."""
    rounds_df = by_measure(
        tagged(filter_panel_lines(plans), F.col("report_type")), PANEL_KEY, PLAN_ROUNDS
    )
    rounds_newest_first = {name: F.col(name.lower()) for name in reversed(PLAN_ROUNDS)}
    latest_value = F.coalesce(*rounds_newest_first.values())
    return rounds_df.withColumns(
        {
            "latest_round": F.coalesce(
                *(
                    F.when(value.isNotNull(), name)
                    for name, value in rounds_newest_first.items()
                )
            ),
            "latest_value": latest_value,
            "drift": F.round(latest_value - F.col("le0"), 2),
        }
    )


def compute_plan_coverage(actuals: DataFrame, plans: DataFrame) -> DataFrame:
    """Count the series that were both planned and sold, only planned, or only sold, per plan round and month.

    Series are grouped by coverage pattern: whether they have actuals and which plans include them. Each month
    has only a few patterns, which avoids replicating the actuals for every plan.
    """
    month_keys = ["country", "month_start"]
    lines = filter_panel_lines(plans.unionByName(actuals, allowMissingColumns=True))
    is_actual = F.col("report_type").isNull()
    panel_key_window = Window.partitionBy(*PANEL_KEY)
    patterns_df = (
        sum_measures(lines, [REVENUE], keys=[*PANEL_KEY, "report_type"])
        .withColumns(
            {
                "sold": F.bool_or(is_actual).over(panel_key_window),
                "planned_in": F.sort_array(
                    F.collect_list("report_type").over(panel_key_window)
                ),
            }
        )
        .groupBy(*month_keys, "report_type", "sold", "planned_in")
        .agg(F.count("*").alias("pairs"), F.sum(REVENUE).alias("revenue"))
    )
    sales = F.collect_list(
        F.when(is_actual, F.struct("planned_in", "pairs", "revenue"))
    )
    unplanned_sql = (
        "filter(first(sales), sale -> NOT array_contains(sale.planned_in, report_type))"
    )
    return (
        patterns_df.withColumn("sales", sales.over(Window.partitionBy(*month_keys)))
        .filter(~is_actual)
        .groupBy("country", "report_type", "month_start")
        .agg(
            F.expr("sum(if(sold, pairs, 0)) AS n_both"),
            F.expr("sum(if(sold, 0, pairs)) AS n_plan_only"),
            F.expr(
                f"aggregate({unplanned_sql}, 0L, (n, sale) -> n + sale.pairs) AS n_actual_only"
            ),
            total("revenue", where="NOT sold").alias("unsold_plan_revenue"),
            F.expr(
                f"aggregate({unplanned_sql}, 0D, (amount, sale) -> amount + sale.revenue) AS unplanned_revenue"
            ),
        )
    )


def compute_price_volume_bridge(
    actuals: DataFrame, budget: DataFrame, since: date = FIRST_COMPARED_DAY
) -> DataFrame:
    """Decompose the third-party revenue variance to budget into four additive effects per country and month.

    For series with both actual and planned tons, the volume effect is the difference in tons at the planned price
    and the price effect is the remainder. Other series are unplanned (no planned tons) or unsold (planned tons only).
    """
    sources = [ACTUALS, BUDGET]
    wide_df = side_by_side(
        _union_actuals_and_budget(actuals, budget, since),
        PANEL_KEY,
        sources,
        [TONS, REVENUE],
    ).fillna(0.0)
    tons, planned_tons, revenue, planned_revenue = (
        F.col(source_column(source, measure))
        for measure in (TONS, REVENUE)
        for source in sources
    )
    is_planned = F.abs(planned_tons) > _ZERO_TONS_TOLERANCE
    is_sold = F.abs(tons) > _ZERO_TONS_TOLERANCE
    variance = revenue - planned_revenue
    volume_effect = (tons - planned_tons) * F.try_divide(planned_revenue, planned_tons)
    effects = {
        "volume_effect": F.when(is_planned & is_sold, volume_effect),
        "price_effect": F.when(is_planned & is_sold, variance - volume_effect),
        "unplanned_effect": F.when(~is_planned, variance),
        "unsold_effect": F.when(is_planned & ~is_sold, variance),
    }
    return wide_df.groupBy("country", "month_start").agg(
        F.sum(revenue).alias("actuals"),
        F.sum(planned_revenue).alias("le0"),
        *(F.sum(effect.otherwise(0.0)).alias(name) for name, effect in effects.items()),
    )
