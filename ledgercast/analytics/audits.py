"""Data quality audits for delivered and loaded data: duplicates, header drift, periods, totals and restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.dates import period_year_multiplied, format_year_month
from ledgercast.functions.errors import HALF_CENT
from ledgercast.functions.missing import sum_or_null, zero_if_missing
from ledgercast.functions.names import (
    PATH_SEGMENTS,
    caption_to_column_name,
    clean_table_name,
)
from ledgercast.operators.cleaning import (
    drop_total_lines,
    is_total_line,
    with_path_columns,
    with_report_month,
)
from ledgercast.operators.columns import unpivot_column_groups
from ledgercast.operators.deliveries import delivery_slices, join_slices
from ledgercast.schema import (
    CODE_COLUMNS,
    DELIVERY_KEY,
    LEDGER_TEXT_COLUMNS,
    MEASURES,
    REVENUE,
    TARGETS,
)
from ledgercast.sources.storage import checkpoint_to_shared_dir

_SALT_BUCKETS_PER_HASH = 1024


def build_file_catalog(workbooks: DataFrame) -> DataFrame:
    """List each file with its storage location and, for duplicates, the earliest identical upload in ``copy_of``.

    Files are compared by SHA-256, so their contents are read once and never shuffled. Each hash is salted to
    avoid skew: the earliest upload is found per salt bucket, then across buckets, and joined back.
    """
    files_df = checkpoint_to_shared_dir(
        workbooks.select(
            *DELIVERY_KEY,
            F.length("workbook").cast("bigint").alias("size_bytes"),
            F.sha2("workbook", 256).alias("digest"),
            F.pmod(F.hash("file_path"), _SALT_BUCKETS_PER_HASH).alias("slice"),
        )
    )
    first_uploads_df = (
        files_df.groupBy("digest", "slice")
        .agg(F.min(F.struct("uploaded_at", "file_path")).alias("original"))
        .withColumn("original", F.min("original").over(Window.partitionBy("digest")))
    )
    return with_path_columns(
        files_df.join(first_uploads_df, ["digest", "slice"])
    ).select(
        "file_path",
        *PATH_SEGMENTS,
        clean_table_name(F.col("report_type")).alias("table_name"),
        "size_bytes",
        F.nullif("original.file_path", "file_path").alias("copy_of"),
    )


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """List the distinct header captions at each position, with their column names and workbook counts."""
    position = F.col("column_position")
    caption = F.col("caption")
    caption_counts_df = headers.groupBy(position, caption).agg(
        F.count("*").alias("n_files"), F.min("file_path").alias("first_path")
    )
    column_name = caption_to_column_name(caption, position).alias("column_name")
    return caption_counts_df.select(
        position, caption, column_name, "n_files", "first_path"
    )


def audit_period_repairs(lines: DataFrame) -> DataFrame:
    """Parse each distinct fiscal period and check whether zero-padding and multiplication give the same year."""
    periods_df = (
        lines.fillna("0", ["fiscal_year_period"])
        .groupBy("fiscal_year_period")
        .agg(F.count("*").alias("n_lines"))
    )
    month = F.col("month_start")
    multiplied_year = F.when(
        month.isNotNull(), period_year_multiplied(F.col("fiscal_year_period"))
    )
    return with_report_month(periods_df).withColumns(
        {
            "year_month": format_year_month(month),
            "multiplied_year": multiplied_year,
            "repairs_agree": multiplied_year == F.year(month),
        }
    )


def validate_total_lines(lines: DataFrame) -> DataFrame:
    """Check that each delivery's total lines equal the sum of its detail lines for every measure."""
    balances_sql = ", ".join(
        f"sum(sign * coalesce(nanvl({name}, 0D), 0D))" for name in MEASURES
    )
    deliveries_df = (
        lines.withColumn("sign", F.when(is_total_line(), -1.0).otherwise(1.0))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count_if(F.col("sign") > 0).alias("n_detail_lines"),
            F.count_if(F.col("sign") < 0).alias("n_total_lines"),
            F.expr(f"array({balances_sql}) AS balances"),
        )
    )
    mismatch_names_or_null = F.zip_with(
        "balances",
        F.lit(list(MEASURES)),
        lambda balance, name: F.when(F.abs(balance) > HALF_CENT, name),
    )
    mismatches = F.col("off")
    has_total = F.col("n_total_lines") > 0
    return deliveries_df.withColumn(
        "off", F.when(has_total, F.array_compact(mismatch_names_or_null))
    ).select(
        *DELIVERY_KEY,
        "n_detail_lines",
        "n_total_lines",
        F.array_size(mismatches).alias("n_measures_off"),
        F.get(mismatches, 0).alias("first_measure_off"),
        F.when(~has_total, "no_total")
        .when(F.size(mismatches) == 0, "ok")
        .otherwise("mismatch")
        .alias("check_status"),
    )


def line_digest() -> Column:
    """Return the SHA-256 hash of a loaded line, excluding its load timestamp.

    The 32-byte hash is shuffled or stored in place of 51 columns. NaN is treated as null, and adding 0
    normalizes -0.0 to 0.0.
    """
    measures_sql = ", ".join(f"nanvl({name}, NULL) + 0D" for name in MEASURES)
    return F.expr(
        f"unhex(sha2(to_json(struct(array(country, {', '.join(LEDGER_TEXT_COLUMNS)}), array({measures_sql}))), 256))"
    )


def audit_duplicate_loads(actuals: DataFrame) -> DataFrame:
    """Report each file's load count and the excess revenue caused by duplicate lines."""
    file_keys = ["country", "file_name"]
    load_stats_df = actuals.groupBy(*file_keys).agg(
        F.count_distinct("loaded_at").alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("n_rows"),
    )
    duplicate_stats_df = (
        actuals.groupBy(*file_keys, line_digest())
        .agg(((F.count("*") - 1) * F.first(zero_if_missing(REVENUE))).alias("excess"))
        .groupBy(*file_keys)
        .agg(
            F.count("*").alias("n_distinct_lines"),
            F.sum("excess").alias("excess_revenue"),
        )
    )
    return load_stats_df.join(duplicate_stats_df, file_keys)


def find_restatements(lines: DataFrame) -> DataFrame:
    """Find the values that each corrected delivery added, removed or changed relative to the previous delivery."""
    previous_uploaded_at = F.lag("uploaded_at").over(
        Window.partitionBy("file_path").orderBy("uploaded_at")
    )
    slices_df = delivery_slices(lines)
    corrections_df = (
        slices_df.select(*DELIVERY_KEY)
        .distinct()
        .select(
            "file_path",
            F.col("uploaded_at").alias("corrected_at"),
            previous_uploaded_at.alias("previous_uploaded_at"),
        )
        .filter(F.col("previous_uploaded_at").isNotNull())
        .withColumn(
            "uploaded_at", F.explode(F.array("corrected_at", "previous_uploaded_at"))
        )
    )
    details_df = (
        drop_total_lines(lines)
        .fillna("0", list(CODE_COLUMNS))
        .fillna(0.0, list(TARGETS))
    )
    keys = ["file_path", "corrected_at", *CODE_COLUMNS, "previous_uploaded_at"]
    sums_df = (
        join_slices(
            details_df, slices_df.join(corrections_df, list(DELIVERY_KEY)), "inner"
        )
        .groupBy(*keys)
        .agg(
            *(
                sum_or_null(name, "uploaded_at < corrected_at").alias(f"old_{name}")
                for name in TARGETS
            ),
            *(
                sum_or_null(name, "uploaded_at = corrected_at").alias(f"new_{name}")
                for name in TARGETS
            ),
        )
    )
    measure_cols = {name: [f"old_{name}", f"new_{name}"] for name in TARGETS}
    old, new = F.col("old_value"), F.col("new_value")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.abs(new - old) > HALF_CENT, "changed")
    )
    return (
        unpivot_column_groups(
            sums_df, keys, "measure_name", ["old_value", "new_value"], measure_cols
        )
        .filter(change_kind.isNotNull())
        .select(
            "file_path",
            F.col("corrected_at").alias("uploaded_at"),
            *CODE_COLUMNS,
            "measure_name",
            "previous_uploaded_at",
            change_kind.alias("change_kind"),
            old,
            new,
        )
    )
