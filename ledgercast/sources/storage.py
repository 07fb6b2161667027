"""Shared storage: work directories for a run, and small-file access on any Hadoop-compatible file system."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


class Folder:
    """A directory on local disk, HDFS or an object store, used for listings and small marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._path_type(self._path, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme that non-Hadoop libraries require."""
        return self._files.makeQualified(self._path).toUri().toString()

    @property
    def absolute_path(self) -> str:
        """The absolute path without scheme and host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists. Both names are relative to this directory."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"cannot create {target.toString()}")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or checkpoint_dir
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="ledgercast-")
    if checkpoint_dir is None or urlparse(root).path not in checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, allowing column pruning and predicate pushdown."""
    return _write_and_read(
        df.sparkSession, df, make_work_path(df.sparkSession, prefix), partition_by
    )


class RollingTable:
    """A repeatedly rewritten intermediate result in its own work directory. Only the latest version is retained."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._root = make_work_path(spark, prefix)
        self._version = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next version, then delete the previous one. ``df`` may depend on the previous version."""
        self._version += 1
        materialized_df = _write_and_read(
            self._spark, df, f"{self._root}/{self._version}"
        )
        previous_dir = Folder(self._spark, f"{self._root}/{self._version - 1}")
        previous_dir._files.delete(previous_dir._path, True)
        return materialized_df


def _write_and_read(
    spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def relative_file_path(spark: SparkSession, base_dir: str) -> Column:
    """Return each row's source file path relative to ``base_dir``. Requires a file-based source."""
    uri = F.col("_metadata.file_path")
    # File URIs encode spaces as %20 and leave '+' unescaped, whereas url_decode decodes '+' as a space.
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"\A[\w.+-]+:(//[^/]*)?", ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    return F.substr(
        path, F.lit(len(Folder(spark, base_dir).absolute_path.rstrip("/")) + 2)
    )
