"""Cell layouts and cell-probing search over the published vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators import cells as cl
from glint.operators import publish
from glint.operators import requests as rq
from glint.operators import search as sr
from glint.operators import stored
from glint.session import Workspace
from glint.sources.tables import read_table

INDEX_NAME = "gallery_images"
RECALL_PROBES = (1, 2, 4, 8, 16, 40)


def _published(spark, root):
    return publish.published_vectors(read_table(spark, root, "image_vectors"), read_table(spark, root, "images"))


def labelled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Published vectors with their image's label (NULL unless in label_names) and normalized split."""
    attrs = sr.image_attributes(read_table(spark, root, "images")).select(
        F.col("image_id").alias("item_key"), "label", "split"
    )
    names = read_table(spark, root, "label_names").select("label", "class_name")
    j = _published(spark, root).join(attrs, "item_key", "left").join(names, "label", "left")
    return j.withColumn("label", F.when(F.col("class_name").isNotNull(), F.col("label")))


def label_centroid_rows(spark: SparkSession, root: str) -> DataFrame:
    v = labelled_vectors(spark, root).where(F.col("label").isNotNull())
    v = v.select("label", "class_name", cl.unit_double().alias("unit"))
    means = cl.mean_vectors(v, "label", "unit", publish.DIMENSION)
    names = read_table(spark, root, "label_names").select("label", "class_name")
    return means.join(names, "label").select(
        "label",
        "class_name",
        F.col("n_members").cast("bigint"),
        F.transform("mean", lambda x: x.cast("float")).alias("centroid"),
        F.sqrt(F.aggregate("mean", F.lit(0.0), lambda acc, x: acc + x * x)).alias("centroid_norm"),
    )


def label_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean unit vector of each class with members."""
    return label_centroid_rows(spark, root)


def fixed_centroids(spark: SparkSession, root: str) -> list[list[float]]:
    """Label centroids as a dense list indexed by label (zero vector for labels without members)."""
    rows = label_centroid_rows(spark, root).select("label", "centroid").collect()
    n = max([int(r["label"]) for r in rows], default=-1) + 1
    out = [[0.0] * 64 for _ in range(n)]
    for r in rows:
        out[int(r["label"])] = [float(x) for x in r["centroid"]]
    return out


def assign_cells_to_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Each published vector's nearest label centroid by cosine (ties to the lower cell)."""
    cents = fixed_centroids(spark, root)
    v = labelled_vectors(spark, root)
    a = cl.assign(v, cents, "embedding", "norm", "cosine")
    return a.select(
        "item_key", F.col("cell").cast("bigint"), F.col("cell_score").alias("cosine"), F.col("label").alias("own_label")
    )


def _corpus_with_cells(spark, root, cents) -> DataFrame:
    v = labelled_vectors(spark, root).drop("label")
    attrs = sr.image_attributes(read_table(spark, root, "images")).select(
        F.col("image_id").alias("item_key"), "label", "split"
    )
    v = v.drop("split").join(attrs, "item_key", "left")
    a = cl.assign(v, cents, "embedding", "norm", "cosine")
    return a.select(
        F.col("item_key").alias("key"), F.col("embedding").alias("vec"), "norm", "cell", "label", "split"
    )


def search_ivf_fixed_cells(spark: SparkSession, root: str, nprobe: int = 4) -> DataFrame:
    """search_batch restricted to the nprobe nearest label-centroid cells of each request."""
    cents = fixed_centroids(spark, root)
    queries = rq.vector_queries(read_table(spark, root, "search_requests"), read_table(spark, root, "vector_indexes"))
    # Written once, as the search first counts each cell's vectors.
    corpus = Workspace(spark, "search_ivf_fixed_cells").write(_corpus_with_cells(spark, root, cents), "corpus")
    hits = cl.ivf_search(queries, corpus, cents, nprobe)
    return hits.select(
        F.col("qid").alias("request_id"), "rank", F.col("key").alias("item_key"), "score", F.col("cell").cast("bigint")
    )


def recall_at_k_report(spark: SparkSession, root: str) -> DataFrame:
    """Recall of fixed-cell probing against exact search for several probe counts."""
    cents = fixed_centroids(spark, root)
    queries = rq.vector_queries(read_table(spark, root, "search_requests"), read_table(spark, root, "vector_indexes"))
    # Written once, as the exact search and the cells of its hits both read it.
    corpus = Workspace(spark, "recall_at_k_report").write(_corpus_with_cells(spark, root, cents), "corpus")
    exact = sr.batch_search(queries, corpus.drop("cell")).select(
        F.col("request_id").alias("qid"), F.col("item_key").alias("key")
    )
    cells = corpus.select(F.col("key").alias("item_key"), "cell")
    return cl.recall_by_probes(exact, queries, cells, cents, RECALL_PROBES)


def unit_table(spark: SparkSession, root: str) -> DataFrame:
    p = _published(spark, root).select("item_key", cl.unit_double().alias("unit"))
    return p.withColumn("unit_norm", F.sqrt(F.aggregate("unit", F.lit(0.0), lambda acc, x: acc + x * x)))


def train_kmeans_cells(
    spark: SparkSession, root: str, n_cells: int = 16, max_iterations: int = 20, seed: int = 0
) -> DataFrame:
    """k-means cells over the unit-length published vectors (nearest centroid by Euclidean distance)."""
    ws = Workspace(spark, "train_kmeans_cells")
    units = ws.write(unit_table(spark, root), "unit_vectors")
    cents, _ = cl.lloyd(units, n_cells, max_iterations, seed, metric="euclidean")
    a = units.withColumn("cell", cl.best_cell(F.col("unit"), F.col("unit_norm"), cents, "euclidean"))
    cent_rows = spark.createDataFrame(
        [(i, c) for i, c in enumerate(cents)], "cell int, centroid array<float>"
    )
    a = a.join(cent_rows, "cell")
    sq = F.aggregate(
        F.zip_with("unit", "centroid", lambda x, c: (x - c.cast("double")) * (x - c.cast("double"))),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    stats = a.groupBy("cell").agg(F.count(F.lit(1)).alias("n_members"), F.sum(sq).alias("inertia"))
    return cent_rows.join(stats, "cell", "left").select(
        F.col("cell").cast("int"),
        "centroid",
        F.coalesce(F.col("n_members"), F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce(F.col("inertia"), F.lit(0.0)).alias("inertia"),
    )


def build_index(spark: SparkSession, root: str, n_cells: int = 16, seed: int = 0) -> tuple[DataFrame, list[list[float]], str]:
    """Write the cell-partitioned index table, its centroids, what each cell holds, and one metadata row.

    Returns the table, the centroids and the folder, from which searches open the index again.
    """
    ws = Workspace(spark, "build_vector_index")
    units = ws.write(unit_table(spark, root), "unit_vectors")
    cents, _ = cl.lloyd(units, n_cells, 20, seed, metric="cosine")
    v = labelled_vectors(spark, root).select("item_key", "embedding", "norm", "label", "split")
    indexed = v.join(
        units.withColumn("cell", cl.best_cell(F.col("unit"), F.col("unit_norm"), cents, "cosine")).select(
            "item_key", "cell"
        ),
        "item_key",
    ).select("item_key", "embedding", "norm", F.col("label").cast("bigint"), "split", F.col("cell").cast("int"))
    # Rebalancing gathers each cell's rows in few files and splits the large cells.
    table = ws.write(indexed.hint("rebalance", "cell"), "index", partition_by=["cell"])
    spark.createDataFrame([(i, c) for i, c in enumerate(cents)], "cell int, centroid array<float>").coalesce(
        1
    ).write.mode("overwrite").parquet(ws.path("centroids"))
    ws.write(stored.cell_bounds(table, cents), "cell_bounds")
    ws.write(stored.cell_members(table), "cell_members")
    source_version = _published(spark, root).agg(F.max("embedded_at")).first()[0]
    n_rows = table.count()
    spark.createDataFrame(
        [(INDEX_NAME, publish.ENCODER_ID, publish.DIMENSION, n_rows, source_version, len(cents))],
        "index_name string, encoder_id string, dimension int, n_rows bigint, source_version timestamp, n_cells int",
    ).coalesce(1).write.mode("overwrite").parquet(ws.path("metadata"))
    return table.select("item_key", "embedding", "norm", "label", "split", F.col("cell").cast("int")), cents, ws.root


def build_vector_index(spark: SparkSession, root: str, n_cells: int = 16) -> DataFrame:
    return build_index(spark, root, n_cells)[0]


def search_stored_cells(
    spark: SparkSession, root: str, request_id: int | None = None, k: int = 10, metric: str = "cosine", filter_json: str | None = None, n_cells: int = 16
) -> DataFrame:
    """The exact ``search_by_vector`` (or ``search_filtered``) result, read from the few cells of a stored index that can hold a hit."""
    folder = build_index(spark, root, n_cells)[2]
    query = sr.request_vector(read_table(spark, root, "search_requests"), request_id)
    return stored.search(spark, folder, query, k, metric, filter_json)


def search_ivf_probe(
    spark: SparkSession, root: str, nprobe: int = 4, n_cells: int = 16, fill: float | None = 1.0
) -> DataFrame:
    """Top-k per valid vector request, probing only the nearest k-means cells of the built index.

    A request probes its nprobe nearest cells, widened (nearest first) until
    the probed cells hold k vectors that pass its filter (``fill`` × k in general).
    """
    table, cents, _ = build_index(spark, root, n_cells)
    queries = rq.vector_queries(read_table(spark, root, "search_requests"), read_table(spark, root, "vector_indexes"))
    corpus = table.select(F.col("item_key").alias("key"), F.col("embedding").alias("vec"), "norm", "cell", "label", "split")
    hits = cl.ivf_search(queries, corpus, cents, nprobe, fill)
    return hits.select(F.col("qid").alias("request_id"), "rank", F.col("key").alias("item_key"), "score")
