"""Missing-value handling for the panel: drop sparse columns and impute quantities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.operators.bounded import MAX_COUNTRIES, collect_bounded
from ledgercast.schema import LABEL_COLUMNS, MEASURES, PANEL_KEY

MAX_MISSING_PERCENT = 30
# Measures for which a missing value means zero.
ZERO_FILL_MEASURES = ("sales_qty_total_mt", "n3p_net_revenue", "p3_freight_usd")


def compute_null_fractions(
    panel_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    labels: Sequence[str] = LABEL_COLUMNS,
) -> DataFrame:
    """Compute the null fraction per country and column, and flag the columns to keep. Labels are always kept."""
    columns = [*measures, *labels]
    null_counts_df = panel_df.groupBy("country").agg(
        F.count("*").alias("n_rows"),
        *(F.expr(f"count(*) - count({name}) AS {name}") for name in columns),
    )
    is_within_threshold = (
        F.col("n_missing") * 100 <= F.col("n_rows") * MAX_MISSING_PERCENT
    )
    return null_counts_df.unpivot(
        ["country", "n_rows"], columns, "column_name", "n_missing"
    ).select(
        "country",
        "column_name",
        "n_rows",
        "n_missing",
        (F.col("n_missing") / F.col("n_rows")).alias("missing_share"),
        (is_within_threshold | F.col("column_name").isin(*labels)).alias("is_kept"),
    )


def drop_sparse_columns(
    panel_df: DataFrame, null_fractions_df: DataFrame
) -> dict[str, DataFrame]:
    """Return each country's panel with only its keys and the columns ``compute_null_fractions`` keeps, labels last."""
    retained_columns_df = (
        null_fractions_df.filter("is_kept")
        .groupBy("country")
        .agg(F.collect_set("column_name"))
    )
    ordered_columns = sorted(panel_df.columns, key=lambda name: name in LABEL_COLUMNS)
    return {
        country: panel_df.filter(F.col("country") == country).selectExpr(
            *PANEL_KEY, *(name for name in ordered_columns if name in retained_columns)
        )
        for country, retained_columns in collect_bounded(
            retained_columns_df, MAX_COUNTRIES, "countries"
        )
    }


def fill_quantities(panel_df: DataFrame) -> DataFrame:
    """Fill nulls in ``ZERO_FILL_MEASURES`` with 0, then fill a null third-party quantity with the total quantity."""
    third_party_qty = F.col("p3_sales_qty_total_mt")
    return panel_df.fillna(0.0, list(ZERO_FILL_MEASURES)).withColumns(
        {
            "used_fallback": third_party_qty.isNull(),
            "p3_sales_qty_total_mt": F.coalesce(
                third_party_qty, F.col("sales_qty_total_mt")
            ),
        }
    )
