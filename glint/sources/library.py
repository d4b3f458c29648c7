"""Folder-per-class image libraries read straight from storage.

``read_library`` lists a folder tree with Spark's binaryFile source and gives
the same columns as a stored listing (path, modification_time, length,
content), so ingest, embedding and the file stream work on real folders.
``decode_image_files`` decodes JPEG, PNG and other formats the JVM can read
with Spark's image source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as the file system spells it in listed paths (with its scheme), ending in '/'."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return str(path.getFileSystem(conf).makeQualified(path).toString()).rstrip("/") + "/"


def _as_listing(df: DataFrame) -> DataFrame:
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def read_library(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """Every file below ``folder``: path, modification_time, length, content.

    Without ``with_content`` only the listing is read; the bytes stay on disk.
    Note that the binaryFile source leaves out empty files.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    out = _as_listing(df)
    return out if with_content else out.drop("content")


def stream_library(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """New files below ``folder`` as a stream, oldest first."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").schema(LISTING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _as_listing(reader.load(folder))


def decode_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, width, height, n_channels, pixels (interleaved R,G,B or grey), error for image files.

    Spark's image source stores colour pixels as B,G,R; they are swapped to
    R,G,B here. Files it cannot decode keep their row with error undecodable.
    """
    df = spark.read.format("image").option("dropInvalid", "false").option("recursiveFileLookup", "true").load(folder)
    img = F.col("image")
    ok = img["width"] > 0
    n = img["nChannels"]
    data = img["data"]
    # Reorder B,G,R(,A) byte triples into R,G,B; grey images pass unchanged.
    hexed = F.hex(data)
    rgb = F.unhex(F.regexp_replace(hexed, "(..)(..)(..)", "$3$2$1"))
    pixels = F.when(n == 3, rgb).when(n == 1, data)
    return df.select(
        img["origin"].alias("path"),
        F.when(ok, img["width"]).alias("width"),
        F.when(ok, img["height"]).alias("height"),
        F.when(ok, n).alias("n_channels"),
        F.when(ok, pixels).alias("pixels"),
        F.when(~ok, F.lit("undecodable")).when(~n.isin(1, 3), F.lit("unsupported_channels")).alias("error"),
    )
