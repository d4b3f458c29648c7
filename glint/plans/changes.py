"""Jobs over the vector table's change feed: quality, snapshots, diffs, upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators import changes as ch
from glint.operators import publish
from glint.session import Workspace, publish_version
from glint.sources.tables import read_table
from glint.plans.vectors import PUBLISHED_VECTORS_CTE

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 2, 19, tzinfo=UTC)
DEFAULT_FROM = dt.datetime(2026, 2, 4, tzinfo=UTC)
DEFAULT_TO = dt.datetime(2026, 3, 6, tzinfo=UTC)


def change_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return ch.feed_quality(read_table(spark, root, "vector_changes"))


def vector_table_as_of(spark: SparkSession, root: str, t: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The synced vector table as it stood at commit time ``t``, from the change feed alone."""
    return ch.as_of(read_table(spark, root, "vector_changes"), t)


def table_changes_between(
    spark: SparkSession, root: str, t1: dt.datetime = DEFAULT_FROM, t2: dt.datetime = DEFAULT_TO
) -> DataFrame:
    if not t1 < t2:
        raise ValueError("t1 must be before t2")
    return ch.changes_between(read_table(spark, root, "vector_changes"), t1, t2)


def upsert_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Apply the resolved change feed to the published vectors and publish the result as a new version."""
    ws = Workspace(spark, "upsert_vectors")
    base = publish.published_vectors(read_table(spark, root, "image_vectors"), read_table(spark, root, "images"))
    result = ch.apply_upserts(base, read_table(spark, root, "vector_changes"))
    _, table = publish_version(spark, ws.path("vector_table"), result, note="change feed applied")
    return table


def write_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write what the published vectors changed since the last sync as change rows that the next sync reads.

    The index is taken as a sync of the whole change feed leaves it. The rows
    have one commit_version, above all in the feed, so they win over all of it.
    """
    ws = Workspace(spark, "write_change_feed")
    feed = read_table(spark, root, "vector_changes")
    last = feed.agg(F.max("commit_version").alias("version"), F.max("change_id").alias("id"), F.current_timestamp().alias("now")).first()
    published = publish.published_vectors(read_table(spark, root, "image_vectors"), read_table(spark, root, "images"))
    changes = ch.version_changes(ch.resolve(feed), published, (last["version"] or 0) + 1)
    now = F.lit(last["now"])
    rows = changes.select(
        (F.monotonically_increasing_id() + (last["id"] or 0) + 1).alias("change_id"), "item_key", "change_type", "embedding", "commit_version",
        now.alias("commit_ts"), now.alias("arrived_at"),
    )
    return ws.write(rows, "vector_changes").select("item_key", "change_type", "embedding", "commit_version")


# ---- reference SQL (DuckDB, tables registered as views under their names) ----------------


def _winners_cte(name: str, cutoff: str | None) -> str:
    """The winning change per key, committed at or before ``cutoff`` (a UTC timestamp literal)."""
    where = f"AND commit_ts <= TIMESTAMPTZ '{cutoff}'" if cutoff else ""
    return f"""
{name} AS (
  SELECT item_key, op, embedding, commit_version,
         op <> 'delete' AND embedding IS NOT NULL AND len(embedding) = 64 AS present
  FROM (
    SELECT *, row_number() OVER (PARTITION BY item_key ORDER BY commit_version DESC, op_rank DESC, change_id DESC) AS rn
    FROM (SELECT *, lower(change_type) AS op,
                 CASE lower(change_type) WHEN 'insert' THEN 1 WHEN 'update_postimage' THEN 2 WHEN 'delete' THEN 3 END AS op_rank
          FROM vector_changes)
    WHERE op_rank IS NOT NULL {where})
  WHERE rn = 1)
"""


FEED_QUALITY_SQL = """
WITH c AS (
  SELECT *, lower(change_type) AS ct,
         max(commit_version) OVER (PARTITION BY item_key ORDER BY epoch_us(arrived_at)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM vector_changes)
SELECT ct AS change_type, count(*) AS n_rows, count(*) - count(DISTINCT change_id) AS n_replays,
       count(*) FILTER (WHERE change_type <> ct) AS n_upper,
       count(*) FILTER (WHERE arrived_at > commit_ts + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE max_before > commit_version) AS n_out_of_order,
       count(*) FILTER (WHERE ct <> 'delete' AND (embedding IS NULL OR len(embedding) <> 64)) AS n_bad_vector
FROM c GROUP BY ct
"""

TABLE_AS_OF_SQL = f"""
WITH {_winners_cte("w", "2026-02-19 00:00:00+00")}
SELECT item_key, embedding, commit_version FROM w WHERE present
"""

NET_CHANGES_SQL = f"""
WITH {_winners_cte("wa", "2026-02-04 00:00:00+00")}, {_winners_cte("wb", "2026-03-06 00:00:00+00")},
a AS (SELECT item_key, embedding FROM wa WHERE present)
SELECT coalesce(a_key, b_key) AS item_key, op, embedding, version FROM (
  SELECT a.item_key AS a_key, wb.item_key AS b_key,
    CASE WHEN a.item_key IS NULL AND wb.present THEN 'insert'
         WHEN a.item_key IS NOT NULL AND NOT coalesce(wb.present, false) THEN 'delete'
         WHEN a.item_key IS NOT NULL AND wb.present AND a.embedding::VARCHAR <> wb.embedding::VARCHAR THEN 'update'
    END AS op,
    CASE WHEN wb.present THEN wb.embedding END AS embedding,
    wb.commit_version AS version
  FROM a FULL OUTER JOIN wb ON a.item_key = wb.item_key)
WHERE op IS NOT NULL
"""


UPSERTED_TABLE_SQL = f"""
WITH {PUBLISHED_VECTORS_CTE}, {_winners_cte("w", None)}
SELECT item_key, embedding, 'base' AS source, 0::BIGINT AS version FROM published
WHERE item_key NOT IN (SELECT item_key FROM w)
UNION ALL
SELECT item_key, embedding, 'change', commit_version FROM w WHERE present
"""
