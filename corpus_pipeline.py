"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage works on everything that the stage before it kept. Its result is
written to the shared checkpoint folder and read again, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from glint.llm.bpe import encode_kept_documents
from glint.llm.decontaminate import drop_contaminated_documents
from glint.llm.near_duplicates import keep_one_of_each_group
from glint.llm.quality import keep_good_documents
from glint.llm.secrets import mask_secrets
from glint.llm.tables import read_text_table
from glint.session import shared_root

STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated_documents),
    ("secrets", mask_secrets),
    ("tokens", encode_kept_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of all documents under ``root`` that pass every stage."""
    docs = read_text_table(spark, root, "documents")
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
