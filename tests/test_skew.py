"""Data skew tests: rows stay distributed across tasks when one file, content or key dominates the input."""

import pytest
from pyspark.sql import functions as F

from ledgercast.analytics.audits import build_file_catalog
from ledgercast.ml import training_set
from ledgercast.ml.residuals import Residuals
from ledgercast.ml.settings import TrainingSettings
from ledgercast.operators.indicators import CodeLists
from ledgercast.schema import MEASURES
from tests.awkward import make_dataframe


@pytest.fixture(autouse=True)
def as_on_large_data(set_conf):
    """Disable automatic broadcast joins and adaptive execution so that the operator itself must handle the skew."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")


def get_partition_sizes(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_file_catalog_avoids_skew_when_all_files_are_duplicates(spark):
    files = spark.range(8_000).selectExpr(
        "string(id) AS file_path",
        "timestamp_seconds(-id) AS uploaded_at",
        "binary('same') AS workbook",
    )
    sizes = get_partition_sizes(build_file_catalog(files).filter("copy_of = '7999'"))
    assert sum(sizes) == 7_999 and max(sizes) < 1_600


def test_training_set_avoids_skew_when_one_customer_has_all_rows(spark, monkeypatch):
    monkeypatch.setattr(training_set, "ROWS_PER_SHARD", 100)
    panel = spark.range(10_000).selectExpr(
        "'US' AS country",
        "'only' AS ship_to_party",
        "string(id DIV 10) AS material",
        "make_date(2019, id % 10 + 1, 1) AS month_start",
        *(f"1D AS {name}" for name in MEASURES),
    )
    code_lists = CodeLists(make_dataframe(spark, "category_lists", []))
    training_data = training_set.build_training_set(
        panel, code_lists, TrainingSettings(horizons=(1,))
    )
    residuals_df = Residuals(training_data, list(training_data.sizes), depth=3).rows
    sizes = [
        count
        for _, count in residuals_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(sizes) == 9_000 and max(sizes) < 1.5 * 9_000 / min(
        spark.sparkContext.defaultParallelism, 30
    )
