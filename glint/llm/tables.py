"""Readers for the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glint.sources.tables import table_path


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (documents, benchmark, labels or pages) under ``root``."""
    return spark.read.parquet(table_path(root, name))
