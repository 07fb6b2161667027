"""Approximate aggregations using mergeable sketches, where exact results would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.schema import CODE_COLUMNS

# 2**14 registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14
_DISTINCT_COUNT_COLUMNS = {
    "n_customers": ["ship_to_party"],
    "n_materials": ["material"],
    "n_series": CODE_COLUMNS,
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def count_active_series(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers, products and series per country by month, by year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    sketch_aggs = (
        F.hll_sketch_agg(F.xxhash64(*cols), _LOG2_REGISTERS).alias(name)
        for name, cols in _DISTINCT_COUNT_COLUMNS.items()
    )
    monthly_df = lines.groupBy("country", "month_start").agg(
        F.count("*").alias("n_lines"), *sketch_aggs
    )
    date_str = F.col("month_start").cast("string")
    return (
        monthly_df.withColumn(
            "time_span",
            F.explode(
                F.array(date_str.substr(1, 7), date_str.substr(1, 4), F.lit("all"))
            ),
        )
        .groupBy("country", "time_span")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def compute_error_quantiles(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the absolute forecast error per model family, target and horizon."""
    keys = ["model_type", "feature_forecasted", "window_prediction"]
    abs_error = F.abs(F.col("forecast") - F.col("actual"))
    quantiles_df = forecasts_with_actuals.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"),
        F.percentile_approx(abs_error, list(_QUANTILES.values()), _RANK_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return quantiles_df.select(*keys, "n_pairs", *quantile_cols)
