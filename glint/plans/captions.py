"""Jobs over captions and prompts with the token-count text encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glint.functions import tokens as tok
from glint.operators import captions as cap
from glint.session import Workspace
from glint.sources.tables import read_table


def tokenize_texts(spark: SparkSession, root: str) -> DataFrame:
    return cap.tokenized_texts(read_table(spark, root, "captions"), read_table(spark, root, "search_requests"))


def embed_caption_table(spark: SparkSession, root: str) -> DataFrame:
    """Embed each image's current caption; write the caption vectors and the encoder record."""
    ws = Workspace(spark, "embed_caption_table")
    spark.createDataFrame([(tok.ENCODER_ID, tok.DIMENSION)], "encoder_id string, dimension int").coalesce(
        1
    ).write.mode("overwrite").parquet(ws.path("metadata"))
    return ws.write(cap.caption_vectors(read_table(spark, root, "captions")), "caption_vectors")


def embed_distinct_prompts(spark: SparkSession, root: str) -> DataFrame:
    return cap.distinct_prompts(read_table(spark, root, "search_requests"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ----------------

# Token ids of a text column, as the token-count encoder computes them.
_TOKEN_IDS = (
    "list_transform(regexp_extract_all(lower({text}), '[a-z0-9]+')[1:77], "
    "lambda w: (('0x' || substr(md5(w), 1, 8))::BIGINT % 64)::INTEGER)"
)
_COUNTS = "list_transform(range(64), lambda i: len(list_filter({ids}, lambda x: x = i))::FLOAT)"

TOKENIZED_TEXTS_SQL = f"""
WITH t AS (
  SELECT 'caption' AS source, caption_id AS id, text FROM captions WHERE text IS NOT NULL
  UNION ALL
  SELECT 'request', request_id, query_text FROM search_requests WHERE query_text IS NOT NULL),
tok AS (SELECT source, id, {_TOKEN_IDS.format(text='text')} AS token_ids FROM t)
SELECT source, id, len(token_ids)::INTEGER AS n_tokens, token_ids FROM tok
"""

CAPTION_VECTORS_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY updated_at DESC, caption_id DESC) AS rn
    FROM captions) WHERE rn = 1 AND text IS NOT NULL),
tok AS (SELECT caption_id, image_id, {_TOKEN_IDS.format(text='text')} AS ids FROM cur)
SELECT caption_id, image_id, {_COUNTS.format(ids='ids')} AS embedding, len(ids)::INTEGER AS n_tokens FROM tok
"""

DISTINCT_PROMPTS_SQL = f"""
WITH tok AS (
  SELECT client_id, {_TOKEN_IDS.format(text='query_text')} AS ids
  FROM search_requests WHERE query_text IS NOT NULL)
SELECT ids AS token_ids, count(*) AS n_requests, count(DISTINCT client_id) AS n_clients,
       {_COUNTS.format(ids='ids')} AS embedding
FROM tok GROUP BY ids
"""
