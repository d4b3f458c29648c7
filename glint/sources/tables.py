"""Explicit schemas and readers for the image-search tables.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns and push filters; no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "images": (
        "image_id bigint, dataset string, split string, label bigint, image binary, "
        "format string, source_uri string, ingested_at timestamp"
    ),
    "image_files": "path string, modification_time timestamp, length bigint, content binary",
    "image_vectors": "item_key bigint, embedding array<float>, encoder_id string, embedded_at timestamp",
    "vector_changes": (
        "change_id bigint, item_key bigint, change_type string, embedding array<float>, "
        "commit_version bigint, commit_ts timestamp, arrived_at timestamp"
    ),
    "captions": (
        "caption_id bigint, image_id bigint, lang string, title string, text string, updated_at timestamp"
    ),
    "search_requests": (
        "request_id bigint, client_id string, index_name string, query_text string, "
        "query_vector array<float>, query_image binary, columns array<string>, num_results int, "
        "filters_json string, requested_at timestamp, logged_at timestamp"
    ),
    "search_responses": (
        "response_id bigint, request_id bigint, attempt int, status_code int, body string, "
        "received_at timestamp"
    ),
    "label_names": "label bigint, class_name string, folder_name string, group_name string",
    "vector_indexes": (
        "index_name string, source_table string, kind string, key_column string, "
        "vector_column string, text_column string, dimension int, metric string, "
        "encoder_id string, created_at timestamp"
    ),
    "encoder_weights": "weight_id bigint, tower string, input string, weights array<float>",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)
