"""One gallery from the image dump and the folder library, with each picture once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions import pnm
from glint.operators import images as im
from glint.session import Workspace
from glint.sources.tables import read_table


def distinct_pictures(images: DataFrame, files: DataFrame) -> DataFrame:
    """``image_md5, n_images, n_files, labels, image_id, path`` of each picture in ``images`` or ``files``.

    Both have ``image_md5`` and ``label``, one with ``image_id`` and one with
    ``path``. ``labels`` are all labels that the picture has anywhere. The
    smallest id, or else the smallest path, tells where its bytes are taken from.
    A placeholder shared by very many images is one row per task before it moves.
    """
    columns = ["image_md5", F.col("label").cast("long").alias("label")]
    both = images.select(*columns, "image_id").unionByName(files.select(*columns, "path"), allowMissingColumns=True)
    return both.groupBy("image_md5").agg(
        F.count("image_id").alias("n_images"), F.count("path").alias("n_files"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.min("image_id").alias("image_id"), F.min("path").alias("path"),
    )


def gallery_with_bytes(pictures: DataFrame, images: DataFrame, files: DataFrame) -> DataFrame:
    """``pictures`` with one copy of the bytes (``image``) and their pixel vector (``embedding``, NULL for sizes that have none).

    Checksums were compared before, so bytes are only read from the chosen
    rows, and they stay where they are as long as Spark can send the keys to them.
    """
    dumped = images.select("image_id", "image").join(pictures.where("image_id is not null"), "image_id")
    filed = files.select("path", F.col("content").alias("image")).join(pictures.where("image_id is null"), "path")
    one_each = im.one_copy_per_id(dumped).unionByName(filed)
    return one_each.withColumn("embedding", pnm.grey_grid("image")["pixels"])


def merge_picture_sources(spark: SparkSession, root: str) -> DataFrame:
    """Write the gallery table, and a report of pictures that the sources label differently."""
    ws = Workspace(spark, "merge_picture_sources")
    images, files, names = (read_table(spark, root, name) for name in ("images", "image_files", "label_names"))
    valid = im.ingest(images, names).where("reason is null")
    kept = im.library_images(im.library_entries(files, names))
    pictures = ws.write(distinct_pictures(valid, kept), "pictures")
    ws.write(pictures.where(F.size("labels") > 1).select("image_md5", "labels", "n_images", "n_files"), "conflicting_labels")
    gallery = ws.write(gallery_with_bytes(pictures, images, files), "gallery")
    return gallery.select("image_md5", "n_images", "n_files", "labels", "embedding")
