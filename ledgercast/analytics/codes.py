"""Customer and product codes: which matter enough to get an indicator, and which are misspelt."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.missing import total
from ledgercast.operators.columns import unpivot_column_groups
from ledgercast.operators.indicators import get_code_list_name
from ledgercast.operators.panel import RUN_DATE, is_before_cutoff
from ledgercast.schema import REVENUE

_CODE_KINDS = {"customer": ["ship_to_party"], "material": ["material"]}
# The frequent-items sketch errs by less than 3 / (items tracked) of all lines: here a tenth of the threshold.
_SKETCH_CAPACITY_FACTOR = 30


def find_top_codes_by_revenue(
    lines: DataFrame,
    category_lists: DataFrame,
    materials: int = 10,
    customers: int = 4,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Each country's top products and customers by revenue in the training months, and if they are listed."""
    coded = unpivot_column_groups(
        lines.filter(is_before_cutoff(run_date)),
        ["country", REVENUE],
        "code_kind",
        ["code"],
        _CODE_KINDS,
    )
    revenues = coded.groupBy("country", "code_kind", "code").agg(
        F.round(total(REVENUE), 2).alias("revenue")
    )
    ranking = Window.partitionBy("country", "code_kind").orderBy(
        F.desc("revenue"), "code"
    )
    rank = F.col("code_rank")
    # Only a constant limit on the rank is applied before the shuffle, hence the first condition.
    leaders = revenues.withColumn("code_rank", F.row_number().over(ranking)).filter(
        (rank <= max(materials, customers))
        & (
            rank
            <= F.when(F.col("code_kind") == "material", materials).otherwise(customers)
        )
    )
    listed = category_lists.distinct().withColumn("listed", F.lit(True))
    return (
        leaders.withColumn("list_name", get_code_list_name())
        .join(listed, ["list_name", "code_kind", "code"], "left")
        .select(
            "country",
            "code_kind",
            "code_rank",
            "code",
            "revenue",
            F.isnotnull("listed").alias("is_listed"),
        )
    )


def find_frequent_codes(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """The codes on at least ``share`` of a country's lines, and none on less than half of that.

    Tasks exchange one fixed-size sketch per country and kind of code, however many codes there are.
    """
    candidates = math.ceil(2 / share)
    tracked = math.ceil(_SKETCH_CAPACITY_FACTOR / share)
    coded = unpivot_column_groups(
        lines, ["country"], "code_kind", ["code"], _CODE_KINDS
    ).filter(F.col("code").isNotNull())
    sketched = coded.groupBy("country", "code_kind").agg(
        F.count("*").alias("n_lines"),
        F.expr(f"approx_top_k(code, {candidates}, {tracked}) AS top"),
    )
    return sketched.select(
        "country",
        "code_kind",
        F.inline("top").alias("code", "estimated_lines"),
        "n_lines",
    ).filter(F.col("estimated_lines") >= F.col("n_lines") * (0.75 * share))


def find_spelling_variants(lines: DataFrame) -> DataFrame:
    """The codes that equal a more common one but for case, outer blanks and leading zeros.

    The panel compares codes exactly, so each variant takes its lines and revenue out of the ``usual_code``'s
    series. Ties for the usual spelling go to the smaller code.
    """
    alike = ["country", "code_kind", "plain"]
    spellings = (
        unpivot_column_groups(
            lines, ["country", REVENUE], "code_kind", ["code"], _CODE_KINDS
        )
        .filter(F.col("code").isNotNull())
        .groupBy("country", "code_kind", "code")
        .agg(F.count("*").alias("n_lines"), total(REVENUE).alias("revenue"))
        .withColumn("plain", F.ltrim(F.upper(F.trim("code")), F.lit("0")))
    )
    usual = F.first("code").over(
        Window.partitionBy(*alike).orderBy(F.desc("n_lines"), "code")
    )
    variants = spellings.select(
        "country", "code_kind", "code", usual.alias("usual_code"), "n_lines", "revenue"
    )
    return variants.filter(F.col("code") != F.col("usual_code"))
