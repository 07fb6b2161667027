"""SparkSession helpers with defaults tuned for the jobs. The jobs also run without these defaults."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Outputs have few partitions (e.g. by country or report type), so concurrent writers avoid a sort on write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Panel rows compress well and are expensive to score, so keep even small shuffles spread across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every column expression dominates planning on 50-column tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Create a session on the same cluster with the configuration of ``spark`` plus ``conf_overrides``."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | conf_overrides).items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def build_session(
    master: str | None = None, conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgercast").config(
        map=DEFAULT_SPARK_CONF | (conf_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
