"""Reconciliation of actuals against the budget by country, date, customer, product and component."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.countries import by_country
from ledgercast.functions.missing import sum_or_null
from ledgercast.operators.columns import unpivot_column_groups
from ledgercast.operators.panel import has_codes, is_reported_since, with_report_date
from ledgercast.schema import CODE_COLUMNS, TARGET_CAPTIONS, TARGETS

# Countries reconciled by default, mapped to their display names.
COUNTRY_NAMES = {"CAN": "Canada", "MEX": "Mexico", "US": "USA"}
FIRST_COMPARED_DAY = date(2018, 1, 1)
BLANK_CODE = "-"

_RECONCILIATION_KEYS = ("country", "report_date", *CODE_COLUMNS)


def reconcile(
    actuals: DataFrame,
    budget: DataFrame,
    since: date | None = FIRST_COMPARED_DAY,
    countries: Collection[str] | None = tuple(COUNTRY_NAMES),
) -> DataFrame:
    """Match each actual to its plan values, and append the unmatched plan values.

    An actual matches every plan value with the same codes, treating null codes as ``-``. A plan value counts
    as matched only if an actual has identical, non-null codes, so a plan value with a null code can appear
    twice. Missing amounts produce no rows. Pass None for ``since`` or ``countries`` to disable the date or
    country filter.

    No join is needed. A single aggregation puts the actual and plan values for a key on one row, and a window
    then shares plan values between keys that differ only in null versus ``-`` (at most four).
    """
    in_scope = F.lit(True) if since is None else is_reported_since(since)
    if countries is not None:
        in_scope &= F.col("country").isin(*countries)
    combined_df = _prepare_reconciliation_input(
        actuals.filter(in_scope), is_actual=True
    ).unionByName(
        _prepare_reconciliation_input(budget.filter(in_scope), is_actual=False)
    )
    wide_df = combined_df.groupBy(*_RECONCILIATION_KEYS).agg(
        *(sum_or_null(name, "is_actual").alias(f"actual_{name}") for name in TARGETS),
        *(sum_or_null(name, "NOT is_actual").alias(f"plan_{name}") for name in TARGETS),
    )
    match_window = Window.partitionBy(
        "country",
        "report_date",
        *(F.ifnull(code, F.lit(BLANK_CODE)) for code in CODE_COLUMNS),
    )
    wide_df = wide_df.withColumn(
        "alike",
        F.collect_list(F.struct(*(f"plan_{name}" for name in TARGETS))).over(
            match_window
        ),
    )
    component_exprs = {
        caption: [f"actual_{name}", f"plan_{name}", f"array_compact(alike.plan_{name})"]
        for name, caption in TARGET_CAPTIONS.items()
    }
    long_df = unpivot_column_groups(
        wide_df,
        _RECONCILIATION_KEYS,
        "component",
        ["actual", "plan", "matches"],
        component_exprs,
    )

    def build_pair(actual, plan):
        return F.struct(actual.alias("actuals"), plan.alias("le0"))

    actual = F.col("actual")
    plan = F.col("plan")
    null_amount = F.lit(None).cast("double")
    matches = F.when(F.size("matches") > 0, F.col("matches")).otherwise(
        F.array(null_amount)
    )
    actual_pairs = F.when(
        actual.isNotNull(),
        F.transform(matches, lambda match: build_pair(actual, match)),
    )
    unmatched_plan_pairs = F.when(
        plan.isNotNull() & ~(actual.isNotNull() & has_codes()),
        F.array(build_pair(null_amount, plan)),
    )
    return long_df.select(
        by_country(COUNTRY_NAMES, F.lit, F.col("country")).alias("country"),
        "report_date",
        *CODE_COLUMNS,
        "component",
        F.inline(
            F.concat(
                actual_pairs.otherwise(F.array()),
                unmatched_plan_pairs.otherwise(F.array()),
            )
        ),
    )


def _prepare_reconciliation_input(lines: DataFrame, is_actual: bool) -> DataFrame:
    return with_report_date(lines).select(
        *_RECONCILIATION_KEYS, *TARGETS, F.lit(is_actual).alias("is_actual")
    )
