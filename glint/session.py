"""Where jobs keep the tables, checkpoints and versions they write.

Every job writes below the shared folder named by ``spark.checkpoint.dir``,
so that executors on any machine can read what another task wrote.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        # Without a checkpoint folder, fall back to the warehouse folder, where
        # the session keeps its managed tables.
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


class Workspace:
    """Named output tables of one run of a job below the shared folder.

    Each run has a folder of its own, so results of earlier runs stay readable.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.job = job
        self.root = f"{(root or shared_root(spark))}/glint/{job}/{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        *,
        partition_by: list[str] | None = None,
        mode: str = "overwrite",
    ) -> DataFrame:
        """Write ``df`` as Parquet, replacing any earlier version, and read it back."""
        path = self.path(name)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def checkpoint_dir(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")

    def fresh(self, name: str) -> str:
        """A path that no earlier run used, for outputs that must not be overwritten."""
        return self.path(f"{name}/{uuid.uuid4().hex}")


_VERSION_SCHEMA = "version bigint, path string, committed_at timestamp, note string"


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files below ``path``, or None if there is no such folder yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish_version(
    spark: SparkSession, table_root: str, df: DataFrame, note: str = "", partition_by: list[str] | None = None
) -> tuple[int, DataFrame]:
    """Write ``df`` as a new version of a table and publish it only when complete.

    The data goes to a new folder first; one row appended to the table's
    version log then makes it current. Readers take the highest logged version,
    so a failed write never becomes visible.
    """
    current = current_version(spark, table_root)
    version = 0 if current is None else current[0] + 1
    data_path = f"{table_root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data_path)
    log_row = spark.createDataFrame(
        [(version, data_path, _dt.datetime.now(_dt.timezone.utc), note)], _VERSION_SCHEMA
    )
    log_row.coalesce(1).write.mode("append").parquet(f"{table_root}/_versions")
    # The schema is given, as a table without rows may have no files to tell it.
    return version, spark.read.schema(df.schema).parquet(data_path).select(df.columns)


def current_version(spark: SparkSession, table_root: str) -> tuple[int, str] | None:
    """(version, path) of the newest published version, or None for a new table."""
    log = read_if_written(spark, f"{table_root}/_versions", _VERSION_SCHEMA)
    if log is None:
        return None
    row = log.orderBy(F.col("version").desc()).select("version", "path").first()
    return None if row is None else (int(row["version"]), row["path"])


def current_note(spark: SparkSession, table_root: str) -> str | None:
    """What the newest published version was published with as its note."""
    log = read_if_written(spark, f"{table_root}/_versions", _VERSION_SCHEMA)
    row = None if log is None else log.orderBy(F.col("version").desc()).select("note").first()
    return None if row is None else row["note"]


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    found = current_version(spark, table_root)
    if found is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return spark.read.parquet(found[1])
