"""Image tables: decoding, re-encoding, pixel grids, ingest, numbering, sampling.

Header checks, byte counts and checksums are column expressions; only pixel
arithmetic (the grey grid of the pixel encoder) runs in an Arrow UDF. Image
bytes never reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glint.functions import filters as flt
from glint.functions import pnm
from glint.functions import vectors as vf

PIXEL_ENCODER = "grey8-64"
PIXEL_DIMENSION = 64
SPLITS = ("train", "validation", "test")
LIBRARY_ROOT = "/mnt/media/photo_library/"


def normalized_split(col: str = "split"):
    return F.lower(F.trim(F.col(col)))


def md5_or_null(col: str):
    return F.when(F.col(col).isNotNull(), F.md5(F.col(col)))


def decoded(images: DataFrame, image_col: str = "image") -> DataFrame:
    """Images with width, height, channels, header_len and decode error columns."""
    fields = pnm.header_fields(image_col)
    out = images
    for name in ("width", "height", "channels", "header_len", "error"):
        out = out.withColumn(f"_{name}" if name == "error" else name, fields[name])
    return out.withColumnRenamed("_error", "decode_error")


def decode_report(images: DataFrame) -> DataFrame:
    """image_id, width, height, n_channels, pixels_md5, error per distinct image.

    Results are computed per stored row and then deduplicated, so repeated
    records never move image bytes through a shuffle.
    """
    d = decoded(images)
    return d.select(
        "image_id",
        "width",
        "height",
        F.col("channels").alias("n_channels"),
        F.when(F.col("decode_error").isNull(), F.md5(pnm.pixel_bytes("image", F.col("header_len")))).alias(
            "pixels_md5"
        ),
        F.col("decode_error").alias("error"),
    ).distinct()


def decoded_pixels(images: DataFrame) -> DataFrame:
    """Decodable stored rows as image_id, width, height, channels, pixels (binary), image."""
    d = decoded(images).where(F.col("decode_error").isNull())
    return d.select(
        "image_id", "width", "height", "channels", pnm.pixel_bytes("image", F.col("header_len")).alias("pixels"),
        "image",
    )


def reencode(images: DataFrame) -> DataFrame:
    """image_id, n_bytes, image_md5, same_as_stored of every decodable image written back as PGM/PPM."""
    d = decoded_pixels(images)
    raw = pnm.encode_pnm("width", "height", "channels", "pixels")
    return d.select(
        "image_id",
        F.length(raw).cast("bigint").alias("n_bytes"),
        F.md5(raw).alias("image_md5"),
        (raw == F.col("image")).alias("same_as_stored"),
    ).distinct()


def grey_grids(images: DataFrame, grid: int = 8, center: float = 128.0, spread: float = 256.0) -> DataFrame:
    """image_id, pixels (grid² floats), error for every decodable distinct image."""
    d = decoded(images).where(F.col("decode_error").isNull()).select("image_id", "image")
    g = d.select("image_id", pnm.grey_grid("image", grid, center, spread).alias("g"))
    return g.select("image_id", F.col("g.pixels").alias("pixels"), F.col("g.error").alias("error")).distinct()


def embed_pixels(images: DataFrame, key: str = "image_id") -> DataFrame:
    """Pixel-encoder outcome per distinct image: item_key, embedding, norm, error.

    ``error`` is a decode error or not_divisible; embedded rows have it NULL.
    """
    d = images.select(F.col(key).alias("item_key"), "image")
    g = d.select("item_key", pnm.grey_grid("image").alias("g"))
    return g.select(
        "item_key",
        F.col("g.pixels").alias("embedding"),
        F.when(F.col("g.error").isNull(), vf.norm("g.pixels")).alias("norm"),
        F.col("g.error").alias("error"),
    ).distinct()


def ingest(images: DataFrame, label_names: DataFrame) -> DataFrame:
    """One row per image_id with its checks: label, class_name, split_norm, n_bytes, image_md5, reason.

    ``reason`` is the first of undecodable, bad_label, bad_split, or NULL.
    Checks run per stored row; the small results are then deduplicated.
    """
    names = label_names.select("label", "class_name")
    split = normalized_split()
    reason = (
        F.when(F.col("decode_error").isNotNull(), "undecodable")
        .when(F.col("class_name").isNull(), "bad_label")
        .when(~F.coalesce(split.isin(*SPLITS), F.lit(False)), "bad_split")
    )
    d = decoded(images).join(names, "label", "left")
    return d.select(
        "image_id", "label", "class_name", split.alias("split_norm"),
        F.length("image").cast("bigint").alias("n_bytes"), md5_or_null("image").alias("image_md5"),
        reason.alias("reason"),
    ).distinct()


def one_copy_per_id(images: DataFrame, key: str = "image_id") -> DataFrame:
    """Stored rows with repeats removed: rows of ids stored once pass through as they are.

    The repeated ids are found from the keys alone and kept, so Spark knows
    their size and sends them to the images only if they are small enough.
    """
    repeated = images.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    repeated = repeated.select(key, F.lit(True).alias("_repeated")).persist()
    repeated.count()
    tagged = images.join(repeated, key, "left")
    single = tagged.where(F.col("_repeated").isNull()).drop("_repeated")
    copies = tagged.where(F.col("_repeated").isNotNull()).drop("_repeated").dropDuplicates([key])
    return single.unionByName(copies)


def dense_index(ids: DataFrame, key: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """key, row_index: dense 0-based positions in ascending key order.

    Keys are cut into value ranges (quantile splits, any monotone cut works),
    ranges are counted, and each row's index is its range's offset plus its
    rank inside the range. Only one count per range reaches the driver; the
    numbering does not depend on partitioning or input order.
    """
    distinct = ids.select(key).where(F.col(key).isNotNull()).distinct()
    n = distinct.count()
    n_buckets = max(1, math.ceil(n / rows_per_bucket))
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = distinct.select(F.col(key).cast("double").alias("_k")).approxQuantile("_k", probs, 0.001)
        splits = [-math.inf] + sorted(set(cuts)) + [math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="_k", outputCol="_bucket").transform(
            distinct.withColumn("_k", F.col(key).cast("double"))
        )
        bucketed = bucketed.withColumn("_bucket", F.col("_bucket").cast("int")).drop("_k")
    else:
        bucketed = distinct.withColumn("_bucket", F.lit(0))
    counts = sorted((int(r["_bucket"]), int(r["n"])) for r in bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = {}, 0
    for b, c in counts:
        offsets[b] = acc
        acc += c
    offsets = ids.sparkSession.createDataFrame(list(offsets.items()), "_bucket int, _offset bigint")
    w = Window.partitionBy("_bucket").orderBy(key)
    ranked = bucketed.select(key, "_bucket", F.row_number().over(w).alias("_rank"))
    return ranked.join(offsets, "_bucket").select(key, (F.col("_offset") + F.col("_rank") - 1).cast("bigint").alias("row_index"))


def draw_positions(spark, n: int, n_rows: int, seed: int = 0) -> DataFrame:
    """draw, position = h(seed ':' draw) mod n_rows, h = first eight hex digits of md5 as an integer."""
    if n_rows <= 0:
        raise ValueError("cannot draw from an empty table")
    draws = spark.range(n).select(F.col("id").alias("draw"))
    h = F.conv(F.substring(F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("draw").cast("string"))), 1, 8), 16, 10)
    return draws.withColumn("position", F.pmod(h.cast("bigint"), F.lit(n_rows)).cast("bigint"))


def sample_with_replacement(images: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """draw, position, image_id of n seeded draws over the dense image index."""
    index = dense_index(images, "image_id")
    n_rows = index.count()
    draws = draw_positions(images.sparkSession, n, n_rows, seed)
    return draws.join(index.withColumnRenamed("row_index", "position"), "position", "left").select(
        "draw", "position", "image_id"
    )


def read_split(images: DataFrame, split: str = "train") -> DataFrame:
    if split not in SPLITS:
        raise ValueError(f"unknown split {split}")
    rows = images.where(normalized_split() == split)
    return rows.select(
        "image_id", "dataset", F.lit(split).alias("split"), "label", "format", md5_or_null("image").alias("image_md5"),
        "ingested_at",
    ).distinct()


def filter_images(images: DataFrame, filter_json: str) -> DataFrame:
    """image_id, label, split (normalized) of images passing a JSON filter; raises FilterError."""
    clauses = flt.parse_filter(filter_json, flt.IMAGE_COLUMNS)
    base = images.select("image_id", "label", normalized_split().alias("split"))
    cond = flt.predicate(clauses, {"image_id": F.col("image_id"), "label": F.col("label"), "split": F.col("split")})
    return base.where(cond).distinct()


def fetch_by_ids(images: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Image records for wanted ids (each once, however often wanted)."""
    ids = wanted.select(F.col(key).alias("image_id"))
    return images.join(ids, "image_id", "left_semi").select(
        "image_id", "label", "split", md5_or_null("image").alias("image_md5")
    ).distinct()


def decode_outcomes(images: DataFrame) -> DataFrame:
    """dataset, outcome, format_agrees, n_images."""
    d = decoded(images)
    outcome = F.coalesce(F.col("decode_error"), F.lit("ok"))
    fmt = F.upper(F.col("format"))
    agrees = F.coalesce(
        (outcome == "ok")
        & (((F.col("channels") == 1) & (fmt == "PGM")) | ((F.col("channels") == 3) & (fmt == "PPM"))),
        F.lit(False),
    )
    return (
        d.select("image_id", "dataset", outcome.alias("outcome"), agrees.alias("format_agrees"))
        .distinct()
        .groupBy("dataset", "outcome", "format_agrees")
        .agg(F.count(F.lit(1)).alias("n_images"))
    )


# ---- folder-per-class image libraries -------------------------------------------------


def library_entries(files: DataFrame, label_names: DataFrame, root: str = LIBRARY_ROOT) -> DataFrame:
    """Each listed file with its class folder, label, decode fields and a skip reason.

    The class folder is the first path segment below ``root``; trimmed, it
    matches a label's folder name ignoring case. Reasons, first that applies:
    not_in_class_folder, unknown_class, not_image, undecodable.
    """
    root = root.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(root), F.substring(F.col("path"), len(root) + 1, 1 << 30))
    folder = F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1))
    name = F.substring_index(F.col("path"), "/", -1)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    names = label_names.select(
        F.lower(F.trim("folder_name")).alias("_folder_key"), F.col("label"), F.col("class_name")
    )
    with_cols = (
        files.withColumn("_folder", folder)
        .withColumn("_name", name)
        .withColumn("_ext", ext)
        .withColumn("_folder_key", F.lower(F.trim(F.col("_folder"))))
    )
    joined = with_cols.join(names, "_folder_key", "left")
    fields = pnm.header_fields("content")
    for c in ("width", "height", "channels", "header_len"):
        joined = joined.withColumn(c, fields[c])
    joined = joined.withColumn("decode_error", fields["error"])
    reason = (
        F.when(F.col("_folder").isNull(), "not_in_class_folder")
        .when(F.col("label").isNull(), "unknown_class")
        .when(F.col("_name").startswith(".") | ~F.col("_ext").isin("pgm", "ppm"), "not_image")
        .when(F.col("decode_error").isNotNull(), "undecodable")
    )
    return joined.withColumn("reason", reason)


def library_images(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("reason").isNull()).select(
        "path", "label", "class_name", "width", "height", F.col("channels").alias("n_channels"),
        F.md5("content").alias("image_md5"),
    )


def list_folder(files: DataFrame, folder: str = "Hatchback", root: str = LIBRARY_ROOT) -> DataFrame:
    """Files directly inside one folder, compared exactly; content is not read."""
    prefix = root.rstrip("/") + "/" + folder + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return files.where(F.col("path").startswith(prefix) & (F.instr(rest, "/") == 0) & (F.length(rest) > 0)).select(
        "path", "length", "modification_time"
    )
