"""Yearly profit-and-loss statement in long format, by product family, with country and group subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.operators.columns import nan_to_null, unpivot_column_groups
from ledgercast.operators.panel import with_report_date
from ledgercast.schema import MEASURES

ALL = "All"


def build_yearly_statement(actuals: DataFrame, components: DataFrame) -> DataFrame:
    """Aggregate each non-empty statement line per year at the ``product``, ``country`` and ``group`` levels.

    The data is aggregated in wide format first, so the unpivot and subtotals process only a few rows.
    """
    keys = ["report_year", "country", "bpc_product"]
    product_totals_df = (
        with_report_date(nan_to_null(actuals))
        .withColumn("report_year", F.year("report_date"))
        .fillna("0", ["bpc_product"])
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {agg_func}_{name}")
                for name in MEASURES
                for agg_func in ("count", "sum")
            )
        )
    )
    cols_by_position = {
        position: [f"count_{name}", f"sum_{name}"]
        for position, name in enumerate(MEASURES, start=1)
    }
    long_df = unpivot_column_groups(
        product_totals_df,
        keys,
        "line_position",
        ["n_values", "amount"],
        cols_by_position,
    ).filter(F.col("n_values") > 0)
    level = F.element_at(
        F.lit(["product", "country", "group"]), F.bit_count(F.grouping_id()) + 1
    )
    totals_df = long_df.groupingSets(
        [["line_position", *keys[:depth]] for depth in (3, 2, 1)],
        "line_position",
        *keys,
    ).agg(
        level.alias("total_level"),
        F.sum("n_values").alias("n_values"),
        F.sum("amount").alias("amount"),
    )
    # Deduplication leaves at most one caption per measure, so the lookup table is small enough to broadcast.
    captions_df = components.filter(
        F.col("line_position").between(1, len(MEASURES))
    ).dropDuplicates(["line_position"])
    return (
        totals_df.withColumn("line_position", F.col("line_position").cast("bigint"))
        .fillna(ALL, ["country", "bpc_product"])
        .join(F.broadcast(captions_df), "line_position", "left")
        .select(
            "total_level",
            *keys,
            "line_position",
            "component",
            "statement_section",
            "n_values",
            "amount",
        )
    )
