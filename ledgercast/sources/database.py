"""Access to the reporting database: JDBC if the session is configured for it, otherwise a folder of Parquet tables.

All table names are schema-qualified, as ``schema.table``.
"""

import os
import re
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators.bounded import collect_bounded
from ledgercast.sources.storage import Folder, make_work_path

JDBC_CONF_PREFIX = "spark.ledgercast.jdbc."
SCHEMA_CONF_PREFIX = "spark.ledgercast.schema."
PASSWORD_ENV_VAR = "LEDGERCAST_JDBC_PASSWORD"
INSERT_BATCH_SIZE = 10_000
DEFAULT_CONNECTIONS = 16
MAX_READ_PARTITIONS = 100_000
MAX_TABLES = 100_000
_TABLE_NAME_COLUMN = "table_name"
_LIST_TABLES_QUERY = (
    "(SELECT TABLE_SCHEMA, TABLE_NAME FROM INFORMATION_SCHEMA.TABLES) listed"
)


class Schemas(NamedTuple):
    """Database schema names: ``clean`` for clean report lines and dimensions, ``reporting`` for reporting tables."""

    clean: str = "clean"
    reporting: str = "dbo"

    @classmethod
    def configured(cls, spark: SparkSession) -> "Schemas":
        """Read and validate the schema names from ``spark.ledgercast.schema.clean`` and ``.reporting``."""
        schemas = cls(
            *(
                spark.conf.get(SCHEMA_CONF_PREFIX + field, default)
                for field, default in cls._field_defaults.items()
            )
        )
        if not all(re.fullmatch(r"\w+", name) for name in schemas):
            raise ValueError(f"not usable as schema names: {', '.join(schemas)}")
        return schemas


class Database(Protocol):
    spark: SparkSession
    schemas: Schemas

    def tables(self) -> list[str]:
        """Return the names of all tables."""

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if it does not exist. No index column is added."""

    def append_routed(self, df: DataFrame) -> None:
        """Append each row to the table named in its ``table_name`` column, evaluating ``df`` only once."""

    def read(self, table: str, slice_by: int | None = None) -> DataFrame:
        """Read a full table. ``slice_by`` is the index of the column whose values partition the read."""


class FolderDatabase:
    """Database that stores each table as a Parquet folder under a common root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.schemas = Schemas.configured(spark)

    def tables(self) -> list[str]:
        return [
            name.removeprefix(f"{_TABLE_NAME_COLUMN}=")
            for name in Folder(self.spark, self.root).names()
        ]

    def append(self, df: DataFrame, table: str) -> None:
        df.write.parquet(f"{self.root}/{_TABLE_NAME_COLUMN}={table}", mode="append")

    def append_routed(self, df: DataFrame) -> None:
        df.write.parquet(self.root, mode="append", partitionBy=_TABLE_NAME_COLUMN)

    def read(self, table: str, slice_by: int | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{_TABLE_NAME_COLUMN}={table}")


class JdbcDatabase:
    """JDBC database that writes in batches of 10,000 rows over a limited number of connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str],
        max_connections: int,
    ):
        self.spark = spark
        self.url = url
        self.connections = max_connections
        self.schemas = Schemas.configured(spark)
        self._properties = properties

    def tables(self) -> list[str]:
        tables_df = self.spark.read.jdbc(
            self.url, _LIST_TABLES_QUERY, properties=self._properties
        )
        return sorted(
            f"{schema}.{table}"
            for schema, table in collect_bounded(tables_df, MAX_TABLES, "tables")
        )

    def append(self, df: DataFrame, table: str) -> None:
        write_options = {
            "batchsize": str(INSERT_BATCH_SIZE),
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(
            self.url, table, mode="append", properties=self._properties | write_options
        )

    def append_routed(self, df: DataFrame) -> None:
        staging_db = FolderDatabase(self.spark, make_work_path(self.spark, "routed"))
        staging_db.append_routed(df)
        tables = staging_db.tables()
        # Guard against SQL injection: these names come from the data and are interpolated into SQL unescaped.
        if invalid_names := [
            table for table in tables if not re.fullmatch(r"\w+\.\w+", table)
        ]:
            raise ValueError(f"not usable as table names: {', '.join(invalid_names)}")
        for table in tables:
            self.append(staging_db.read(table), table)

    def read(self, table: str, slice_by: int | None = None) -> DataFrame:
        table_df = self.spark.read.jdbc(self.url, table, properties=self._properties)
        if slice_by is None:
            return table_df
        column = self._identifier(table_df.columns[slice_by])
        distinct_query = (
            f"(SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL) slices"
        )
        values_df = self.spark.read.jdbc(
            self.url, distinct_query, properties=self._properties
        )
        value_predicates = [
            f"{column} = {self._literal(value)}"
            for (value,) in collect_bounded(
                values_df, MAX_READ_PARTITIONS, f"distinct values of {column}"
            )
        ]
        predicates = [*value_predicates, f"{column} IS NULL"]
        partitioned_df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties
        )
        return partitioned_df.coalesce(self.connections)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _identifier(self, name: str) -> str:
        return self._dialect().quoteIdentifier(name)

    def _literal(self, value: object) -> str:
        return self._dialect().compileValue(str(value))


def open_database(spark: SparkSession, folder: str | None = None) -> Database:
    """Open the JDBC database at ``spark.ledgercast.jdbc.url``, or the tables in ``folder`` if no URL is set.

    ``spark.ledgercast.jdbc.user``, ``.driver`` and ``.connections`` configure the connection. The password
    is read from the ``LEDGERCAST_JDBC_PASSWORD`` environment variable to keep it out of the job configuration.
    """

    def get_jdbc_conf(name: str) -> str | None:
        return spark.conf.get(JDBC_CONF_PREFIX + name, None)

    if not get_jdbc_conf("url"):
        if folder is None:
            raise ValueError(f"name a database folder or set {JDBC_CONF_PREFIX}url")
        return FolderDatabase(spark, folder)
    raw_properties = {
        "user": get_jdbc_conf("user"),
        "driver": get_jdbc_conf("driver"),
        "password": os.environ.get(PASSWORD_ENV_VAR),
    }
    properties = {name: value for name, value in raw_properties.items() if value}
    return JdbcDatabase(
        spark,
        get_jdbc_conf("url"),
        properties,
        int(get_jdbc_conf("connections") or DEFAULT_CONNECTIONS),
    )
