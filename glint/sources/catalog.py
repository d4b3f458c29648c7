"""Catalog tables: save a DataFrame under a name, and replace it as a whole.

The rows go to a new folder first, and only then does the name lead there.
Whoever reads the earlier table keeps its files, and a failed write changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from glint.session import shared_root


def quoted(column: str) -> str:
    """A column name as Spark reads it, whatever characters it holds."""
    return "`" + column.replace("`", "``") + "`"


def save_table(df: DataFrame, name: str, source: str = "parquet") -> DataFrame:
    """Save ``df`` as the table ``name`` ([schema.]table), replacing an earlier one, and read it back by name.

    Only tables over files of their own folder are replaced. A managed table or
    a view of that name is an error, as Spark would delete a managed table's files.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and (kind := spark.catalog.getTable(name).tableType) != "EXTERNAL":
        raise ValueError(f"{name} is a {kind.lower()} table or view, which is not replaced")
    path = f"{shared_root(spark)}/glint/tables/{name}/{uuid.uuid4().hex}"
    df.write.format(source).save(path)
    if exists:
        spark.sql("DROP TABLE " + ".".join(quoted(part) for part in name.split(".")))
    spark.catalog.createTable(name, path=path, source=source, schema=df.schema)
    return spark.table(name)
