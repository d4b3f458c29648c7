"""Search jobs: one query, every logged request, and the end-to-end answer job.

Filters always apply before ranking, so a filtered search returns
min(k, passing vectors) rows. Scores are computed in double; ties go to the
lower key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions import filters as flt
from glint.functions import pnm
from glint.functions import vectors as vf
from glint.operators import blocked
from glint.operators import captions as cap
from glint.operators import codes
from glint.operators import images as im
from glint.operators import publish
from glint.operators import requests as rq
from glint.operators import search as sr
from glint.operators.changes import upserted_table
from glint.session import Workspace
from glint.sources.tables import read_table
from glint.plans.vectors import PUBLISHED_VECTORS_CTE

DEFAULT_FILTER = '{"label >=": 2, "label <": 5}'


def _published(spark, root) -> DataFrame:
    return publish.published_vectors(read_table(spark, root, "image_vectors"), read_table(spark, root, "images"))


def _hit_attributes(spark, root) -> DataFrame:
    attrs = sr.image_attributes(read_table(spark, root, "images"))
    return attrs.select(F.col("image_id").alias("item_key"), "label", "split", "split_raw")


def score_all_vectors(spark: SparkSession, root: str, request_id: int | None = None) -> DataFrame:
    """dot and cosine of one request's query vector against every published vector."""
    q = sr.request_vector(read_table(spark, root, "search_requests"), request_id)
    cols = sr.score_columns("embedding", "norm", q)
    return _published(spark, root).select("item_key", cols["dot"].alias("dot"), cols["cosine"].alias("cosine"))


def search_by_vector(
    spark: SparkSession, root: str, request_id: int | None = None, k: int = 10, metric: str = "cosine"
) -> DataFrame:
    """k nearest published vectors to one request's query vector, with label and split."""
    q = sr.request_vector(read_table(spark, root, "search_requests"), request_id)
    hits = sr.search_vector(_published(spark, root), q, k, metric)
    return hits.join(_hit_attributes(spark, root), "item_key", "left").select(
        "rank", "item_key", "score", "label", "split"
    )


def search_filtered(
    spark: SparkSession,
    root: str,
    filter_json: str = DEFAULT_FILTER,
    request_id: int | None = None,
    k: int = 10,
    metric: str = "cosine",
) -> DataFrame:
    """search_by_vector over only the vectors whose image passes a JSON filter."""
    clauses = flt.parse_filter(filter_json, flt.SEARCH_COLUMNS)
    q = sr.request_vector(read_table(spark, root, "search_requests"), request_id)
    corpus = _published(spark, root).join(_hit_attributes(spark, root), "item_key", "left")
    cond = flt.predicate(clauses, {"label": F.col("label"), "split": F.col("split"), "item_key": F.col("item_key")})
    hits = sr.search_vector(corpus.select("item_key", "embedding", "norm", "label", "split"), q, k, metric, where=cond)
    return hits.join(_hit_attributes(spark, root).select("item_key", "label", "split"), "item_key", "left").select(
        "rank", "item_key", "score", "label", "split"
    )


def similar_to_item(spark: SparkSession, root: str, item_key: int | None = None, k: int = 10) -> DataFrame:
    """The k stored images most similar to one stored image (corpus-normalized score), with their records."""
    published = _published(spark, root)
    if item_key is None:
        item_key = published.agg(F.min("item_key")).first()[0]
        if item_key is None:
            raise sr.SearchError("no published vectors")
    q = sr.stored_vector(published, item_key)
    cols = sr.score_columns("embedding", "norm", q)
    hits = sr.top_k(published.select("item_key", cols["demo"].alias("score")), k)
    hits = sr.materialize_small(hits, k)
    # Late materialization: only the k hit keys reach the image scan, so row
    # groups without a hit are skipped and their bytes are never read.
    keys = [r["item_key"] for r in hits.select("item_key").collect()]
    images = read_table(spark, root, "images").where(F.col("image_id").isin(keys)).select(
        F.col("image_id").alias("item_key"), "label", F.lower(F.trim("split")).alias("split"),
        im.md5_or_null("image").alias("image_md5"),
    ).distinct()
    names = read_table(spark, root, "label_names").select("label", "class_name")
    return (
        hits.join(images, "item_key", "left")
        .join(names, "label", "left")
        .select("rank", "item_key", F.col("score").alias("similarity_score"), "label", "class_name", "split", "image_md5")
    )


def search_exact_demo(
    spark: SparkSession, root: str, request_id: int | None = None, n: int = 100, seed: int = 0, k: int = 5
) -> DataFrame:
    """Score one query against a seeded sample of images, normalizing only the corpus; keep the top k."""
    images = read_table(spark, root, "images")
    q = sr.request_vector(read_table(spark, root, "search_requests"), request_id)
    drawn = (
        im.sample_with_replacement(images, n, seed)
        .groupBy(F.col("image_id").alias("item_key"))
        .agg(F.count(F.lit(1)).alias("n_draws"))
    )
    corpus = _published(spark, root).join(drawn, "item_key")
    cols = sr.score_columns("embedding", "norm", q)
    hits = sr.top_k(corpus.select("item_key", "n_draws", cols["demo"].alias("score")), k)
    return hits.select("rank", "item_key", "n_draws", "score")


# ---- logged requests ------------------------------------------------------------------


def _requests(spark, root):
    return read_table(spark, root, "search_requests"), read_table(spark, root, "vector_indexes")


def validate_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Give every request valid/reason; write the rejected requests with their reason."""
    ws = Workspace(spark, "validate_search_requests")
    requests, indexes = _requests(spark, root)
    result = ws.write(rq.validate(requests, indexes), "validation")
    ws.write(
        requests.join(result.where(~F.col("valid")).select("request_id", "reason"), "request_id"),
        "rejected_requests",
    )
    return result


def parse_request_filters(spark: SparkSession, root: str) -> DataFrame:
    return rq.filter_clauses(read_table(spark, root, "search_requests"))


def _search_corpus(spark, root) -> DataFrame:
    return sr.search_corpus(_published(spark, root), read_table(spark, root, "images"))


def search_batch_hits(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    """request_id, rank, item_key, score for every valid vector request on the image indexes.

    With ``wanted``, only requests with a ``request_id`` in it are searched.
    """
    requests, indexes = _requests(spark, root)
    if wanted is not None:
        requests = requests.join(wanted, "request_id", "left_semi")
    queries = rq.vector_queries(requests, indexes)
    return sr.batch_search(queries, _search_corpus(spark, root))


def search_batch(spark: SparkSession, root: str) -> DataFrame:
    """Answer every valid vector request on the image indexes; write the hit rows."""
    ws = Workspace(spark, "search_batch")
    return ws.write(search_batch_hits(spark, root), "hits")


def search_compressed_index(spark: SparkSession, root: str, candidates_per_hit: int = 10) -> DataFrame:
    """``search_batch`` from an index of 32-byte codes: better hits may be missing, scores are exact."""
    folder = Workspace(spark, "search_compressed_index").path("index")
    codes.store(_search_corpus(spark, root), folder)
    hits = codes.search(spark, folder, rq.vector_queries(*_requests(spark, root)), candidates_per_hit)
    return hits.select(F.col("qid").alias("request_id"), "rank", F.col("key").alias("item_key"), "score")


def top_k_per_label(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k best hits of every valid vector request within each known label."""
    requests, indexes = _requests(spark, root)
    queries = rq.vector_queries(requests, indexes).withColumn("k", F.lit(k)).withColumn(
        "filters_json", F.lit(None).cast("string")
    )
    names = read_table(spark, root, "label_names").select("label")
    corpus = _search_corpus(spark, root).join(names, "label", "left_semi")
    hits = sr.batch_search(queries, corpus, group_col="label", per_group_k=k)
    return hits.select(
        "request_id", F.col("grp").alias("label"), F.col("rank").alias("rank_in_label"), "item_key", "score"
    )


def select_requested_columns(spark: SparkSession, root: str) -> DataFrame:
    """search_batch hits with the label, split and embedding columns each request asked for."""
    requests, indexes = _requests(spark, root)
    hits = search_batch_hits(spark, root)
    asked = requests.select(
        "request_id",
        F.coalesce(F.array_contains("columns", "label"), F.lit(False)).alias("want_label"),
        F.coalesce(F.array_contains("columns", "split"), F.lit(False)).alias("want_split"),
        F.coalesce(F.array_contains("columns", "embedding"), F.lit(False)).alias("want_embedding"),
    )
    attrs = _hit_attributes(spark, root)
    vectors = _published(spark, root).select("item_key", "embedding")
    j = hits.join(asked, "request_id").join(attrs, "item_key", "left").join(vectors, "item_key", "left")
    return j.select(
        "request_id",
        "rank",
        "item_key",
        "score",
        F.when(F.col("want_label"), F.col("label")).alias("label"),
        F.when(F.col("want_split"), F.col("split_raw")).alias("split"),
        F.when(F.col("want_embedding"), F.col("embedding")).alias("embedding"),
    )


def filter_selectivity(spark: SparkSession, root: str) -> DataFrame:
    """Published vectors passing each filtered request's filter, against its k."""
    requests, indexes = _requests(spark, root)
    queries = rq.vector_queries(requests, indexes).where(F.col("filters_json").isNotNull())
    corpus = _search_corpus(spark, root)
    filters = queries.select("filters_json").distinct()
    counts = blocked.count_passing(filters, corpus)
    n_total = corpus.count()
    return queries.join(counts, "filters_json", "left").select(
        F.col("qid").alias("request_id"),
        F.coalesce(F.col("n_passing"), F.lit(0)).cast("bigint").alias("n_passing"),
        F.lit(n_total).cast("bigint").alias("n_total"),
        (F.coalesce(F.col("n_passing"), F.lit(0)) / F.lit(float(n_total)) if n_total else F.lit(None).cast("double")).alias(
            "fraction"
        ),
        (F.coalesce(F.col("n_passing"), F.lit(0)) < F.col("k")).alias("short"),
    )


# ---- text and image queries -----------------------------------------------------------


def caption_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Caption vectors as a search corpus keyed by image_id (one current caption per image)."""
    vectors = cap.caption_vectors(read_table(spark, root, "captions"))
    attrs = sr.image_attributes(read_table(spark, root, "images")).select("image_id", "label", "split")
    c = vectors.join(attrs, "image_id")
    return c.select(
        F.col("image_id").alias("key"), "caption_id", F.col("embedding").alias("vec"), vf.norm("embedding").alias("norm"),
        "label", "split",
    ).where(F.col("norm") > 0)


def text_queries(
    requests: DataFrame, indexes: DataFrame, index_names=("gallery_captions",),
    validated: DataFrame | None = None,
) -> DataFrame:
    v = validated if validated is not None else rq.validation(requests, indexes)
    q = v.where(F.col("valid") & (F.col("query_kind") == "text") & F.col("index_name").isin(*index_names))
    q = cap.embed_texts(q, "query_text").where(F.col("n_tokens") > 0)
    return q.select(
        F.col("request_id").alias("qid"), F.col("embedding").alias("qvec"),
        F.coalesce(F.col("num_results"), F.lit(rq.DEFAULT_K)).alias("k"), F.col("metric"), "filters_json",
        "index_name",
    )


def image_queries(
    requests: DataFrame, indexes: DataFrame, index_names=("gallery_pixels",),
    validated: DataFrame | None = None,
) -> DataFrame:
    v = validated if validated is not None else rq.validation(requests, indexes)
    q = v.where(F.col("valid") & (F.col("query_kind") == "image") & F.col("index_name").isin(*index_names))
    q = q.withColumn("g", pnm.grey_grid("query_image"))
    q = q.where(F.col("g.error").isNull()).where(~vf.is_zero("g.pixels"))
    return q.select(
        F.col("request_id").alias("qid"), F.col("g.pixels").alias("qvec"),
        F.coalesce(F.col("num_results"), F.lit(rq.DEFAULT_K)).alias("k"), F.col("metric"), "filters_json",
        "index_name",
    )


def text_to_image_search_hits(spark: SparkSession, root: str) -> DataFrame:
    requests, indexes = _requests(spark, root)
    corpus = caption_corpus(spark, root)
    hits = sr.batch_search(text_queries(requests, indexes), corpus.drop("caption_id"))
    ids = corpus.select(F.col("key").alias("item_key"), "caption_id")
    return hits.join(ids, "item_key").select(
        "request_id", "rank", F.col("item_key").alias("image_id"), "caption_id", "score"
    )


def text_to_image_search(spark: SparkSession, root: str) -> DataFrame:
    """Answer prompts by searching current caption vectors; hits are images, best first."""
    return text_to_image_search_hits(spark, root)


def format_hits(spark: SparkSession, root: str, width: int = 32) -> DataFrame:
    """One display line per caption-search hit, with the caption cut to ``width`` characters."""
    hits = text_to_image_search_hits(spark, root)
    captions = read_table(spark, root, "captions").select("caption_id", "title", "text")
    t = F.when(F.length("text") > width, F.concat(F.substring("text", 1, width), F.lit("..."))).otherwise(F.col("text"))
    line = F.concat(
        F.lit("id: "), F.col("image_id").cast("string"),
        F.lit("  title: "), F.coalesce(F.col("title"), F.lit("")),
        F.lit(" text: '"), F.coalesce(t, F.lit("")), F.lit("'"),
        F.lit(" score: "), F.format_string("%.6f", F.col("score")),
    )
    return hits.join(captions, "caption_id", "left").select("request_id", "rank", line.alias("line"))


def pixel_corpus(spark: SparkSession, root: str) -> DataFrame:
    images = read_table(spark, root, "images")
    vectors = im.embed_pixels(images).where(F.col("error").isNull() & (F.col("norm") > 0))
    attrs = sr.image_attributes(images).select(F.col("image_id").alias("item_key"), "label", "split")
    return vectors.join(attrs, "item_key", "left").select(
        F.col("item_key").alias("key"), F.col("embedding").alias("vec"), "norm", "label", "split"
    )


def search_by_image(spark: SparkSession, root: str) -> DataFrame:
    """Answer image queries by encoding the query picture and searching the pixel vectors."""
    requests, indexes = _requests(spark, root)
    return sr.batch_search(image_queries(requests, indexes), pixel_corpus(spark, root))


def direct_corpus(spark: SparkSession, root: str, table: DataFrame) -> DataFrame:
    attrs = sr.image_attributes(read_table(spark, root, "images")).select(
        F.col("image_id").alias("key"), "label", "split"
    )
    return table.select(F.col("item_key").alias("key"), F.col("embedding").alias("vec"), vf.norm("embedding").alias("norm")).join(
        attrs, "key", "left"
    )


def answer_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate, embed, filter and rank every logged request on the index it names.

    Writes the rejections, the hit rows, and the hits joined to the image
    records for requests that asked for label or split.
    """
    ws = Workspace(spark, "answer_search_requests")
    requests, indexes = _requests(spark, root)
    checked = ws.write(rq.validation(requests, indexes), "validated")
    ws.write(checked.where(~F.col("valid")).select("request_id", "index_name", "reason"), "rejections")
    parts = []
    # Each corpus is written once, so sizing the blocks and searching read
    # the written table instead of recomputing embeddings and resolutions.
    corpora = {
        "images": _search_corpus(spark, root),
        "direct": direct_corpus(spark, root, upserted_table(spark, root)),
        "captions": caption_corpus(spark, root).withColumnsRenamed({"key": "image_id", "caption_id": "key"}),
        "pixels": pixel_corpus(spark, root),
    }
    corpora = {name: ws.write(df, f"corpus_{name}") for name, df in corpora.items()}
    queries = {
        "images": rq.vector_queries(requests, indexes, ("gallery_images", "gallery_images_dot"), checked),
        "direct": rq.vector_queries(requests, indexes, ("gallery_direct",), checked),
        "captions": text_queries(requests, indexes, validated=checked),
        "pixels": image_queries(requests, indexes, validated=checked),
    }
    for name, q in queries.items():
        parts.append(sr.batch_search(q, corpora[name].drop("image_id")))
    hits = parts[0]
    for p in parts[1:]:
        hits = hits.unionByName(p)
    names = requests.select("request_id", "index_name", "columns")
    hits = hits.join(names, "request_id")
    written = ws.write(hits.select("request_id", "index_name", "rank", "item_key", "score", "columns"), "hits")
    wants = F.exists("columns", lambda c: c.isin("label", "split"))
    asked = written.where(F.coalesce(wants, F.lit(False)))
    # Hits on captions belong to the caption's image, all others are images themselves.
    on_captions = F.col("index_name") == "gallery_captions"
    images_of = corpora["captions"].select(F.col("key").alias("item_key"), "image_id")
    asked = asked.where(~on_captions).withColumn("image_id", F.col("item_key")).unionByName(
        asked.where(on_captions).join(images_of, "item_key")
    )
    attrs = _hit_attributes(spark, root).withColumnRenamed("item_key", "image_id")
    ws.write(
        asked.join(attrs, "image_id", "left")
        .select("request_id", "rank", "item_key", "score", "label", F.col("split_raw").alias("split")),
        "hits_with_records",
    )
    return written.select("request_id", "index_name", "rank", "item_key", "score")


# ---- reference SQL (DuckDB, tables registered as views under their names) ----------------


# The default query: smallest request_id that sets only a usable 64-element vector.
DEFAULT_QUERY_CTE = """
q AS (
  SELECT query_vector::DOUBLE[] AS qv FROM search_requests WHERE request_id = (
    SELECT min(request_id) FROM search_requests
    WHERE query_vector IS NOT NULL AND (query_text IS NULL OR trim(query_text) = '') AND query_image IS NULL
      AND len(query_vector) = 64
      AND NOT list_bool_or(list_transform(query_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(query_vector, lambda x: x = 0))))
"""

ALL_SCORES_SQL = f"""
WITH {PUBLISHED_VECTORS_CTE}, {DEFAULT_QUERY_CTE}
SELECT item_key, list_dot_product(qv, embedding::DOUBLE[]) AS dot,
       list_dot_product(qv, embedding::DOUBLE[]) / (sqrt(list_dot_product(qv, qv)) * norm) AS cosine
FROM published, q
"""

NEAREST_TEN_SQL = f"""
WITH {PUBLISHED_VECTORS_CTE}, {DEFAULT_QUERY_CTE},
scored AS (
  SELECT item_key, list_dot_product(qv, embedding::DOUBLE[]) / (sqrt(list_dot_product(qv, qv)) * norm) AS score
  FROM published, q),
top AS (SELECT row_number() OVER (ORDER BY score DESC, item_key) AS rank, item_key, score FROM scored
        ORDER BY score DESC, item_key LIMIT 10),
attrs AS (SELECT DISTINCT image_id, label, lower(trim(split)) AS split FROM images)
SELECT rank::INTEGER AS rank, item_key, score, label, split FROM top LEFT JOIN attrs ON attrs.image_id = top.item_key
"""

SIMILAR_TO_FIRST_ITEM_SQL = f"""
WITH {PUBLISHED_VECTORS_CTE},
q AS (SELECT embedding::DOUBLE[] AS qv FROM published ORDER BY item_key LIMIT 1),
scored AS (SELECT item_key, list_dot_product(qv, embedding::DOUBLE[]) / norm AS score FROM published, q),
top AS (SELECT row_number() OVER (ORDER BY score DESC, item_key) AS rank, item_key, score FROM scored
        ORDER BY score DESC, item_key LIMIT 10),
imgs AS (SELECT DISTINCT image_id, label, lower(trim(split)) AS split,
                CASE WHEN image IS NULL THEN NULL ELSE md5(image) END AS image_md5 FROM images)
SELECT rank::INTEGER AS rank, item_key, score AS similarity_score, imgs.label, class_name, split, image_md5
FROM top LEFT JOIN imgs ON imgs.image_id = top.item_key LEFT JOIN label_names USING (label)
"""

SAMPLED_DEMO_SQL = f"""
WITH {PUBLISHED_VECTORS_CTE}, {DEFAULT_QUERY_CTE},
idx AS (
  SELECT row_number() OVER (ORDER BY image_id) - 1 AS row_index, image_id FROM (SELECT DISTINCT image_id FROM images)),
draws AS (
  SELECT ('0x' || substr(md5('0:' || range::VARCHAR), 1, 8))::BIGINT % (SELECT count(*) FROM idx) AS position
  FROM range(100)),
drawn AS (SELECT image_id AS item_key, count(*) AS n_draws FROM draws JOIN idx ON idx.row_index = draws.position
          GROUP BY image_id),
scored AS (SELECT item_key, n_draws, list_dot_product(qv, embedding::DOUBLE[]) / norm AS score
           FROM published JOIN drawn USING (item_key), q)
SELECT row_number() OVER (ORDER BY score DESC, item_key)::INTEGER AS rank, item_key, n_draws, score
FROM scored ORDER BY score DESC, item_key LIMIT 5
"""
