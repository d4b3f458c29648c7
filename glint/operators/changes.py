"""The vector table's change feed: resolution, snapshots, diffs and upserts.

Rules of the feed: change_type is compared ignoring case; update_preimage
rows carry no new state; replayed copies count once. For each key the change
with the highest commit_version wins whatever its arrival order; at equal
version delete beats update_postimage, which beats insert. A key is present
when its winner is an insert or update_postimage with a non-NULL vector of
the table's dimension. Resolution is one ``max_by`` per key, which combines
partially before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glint.operators import publish
from glint.sources.tables import read_table

DIMENSION = 64

# Precedence of change types at equal commit_version (higher wins).
TYPE_RANK = {"insert": 1, "update_postimage": 2, "delete": 3}


def normalized(changes: DataFrame) -> DataFrame:
    """Change rows that carry state, with a lower-cased ``op`` and its precedence."""
    op = F.lower(F.col("change_type"))
    rank = F.when(op == "insert", 1).when(op == "update_postimage", 2).when(op == "delete", 3)
    return changes.withColumn("op", op).withColumn("op_rank", rank).where(F.col("op_rank").isNotNull())


def winners(changes: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """One row per key: its winning change, and whether the key is present after it.

    Columns: item_key, op, embedding, commit_version, change_id, present.
    """
    n = normalized(changes)
    w = (
        n.groupBy("item_key")
        .agg(
            F.max_by(
                F.struct("op", "embedding", "commit_version", "change_id"),
                F.struct("commit_version", "op_rank", "change_id"),
            ).alias("w")
        )
        .select("item_key", "w.*")
    )
    present = (F.col("op") != "delete") & F.col("embedding").isNotNull() & (F.size("embedding") == dim)
    return w.withColumn("present", F.coalesce(present, F.lit(False)))


def resolve(changes: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """item_key, embedding, commit_version of every present key."""
    return winners(changes, dim).where("present").select("item_key", "embedding", "commit_version")


def as_of(changes: DataFrame, t, dim: int = DIMENSION) -> DataFrame:
    """The resolved table from only the changes committed at or before ``t``."""
    return resolve(changes.where(F.col("commit_ts") <= F.lit(t).cast("timestamp")), dim)


def vector_text(col: str) -> Column:
    """A text form that differs exactly when two float vectors differ bit for bit (NaN equals NaN)."""
    return F.array_join(F.transform(F.col(col), lambda x: x.cast("string")), ",", "null")


def version_changes(old: DataFrame, new: DataFrame, commit_version: int) -> DataFrame:
    """``item_key, change_type, embedding, commit_version`` rows that turn the table ``old`` into ``new``.

    Both have a unique ``item_key`` and an ``embedding``. A key that is only in
    one of them is an insert or a delete, even if its vector is NULL. An update
    is two rows, the vector before and the one after.
    """
    side = lambda table, name: table.select("item_key", F.struct("embedding").alias(name))
    both = side(old, "old").join(side(new, "new"), "item_key", "full_outer")
    row = lambda kind, vector: F.struct(F.lit(kind).alias("change_type"), vector.alias("embedding"))
    none = F.lit(None).cast("array<float>")
    rows = (
        F.when(F.col("old").isNull(), F.array(row("insert", F.col("new.embedding"))))
        .when(F.col("new").isNull(), F.array(row("delete", none)))
        .when(
            ~vector_text("old.embedding").eqNullSafe(vector_text("new.embedding")),
            F.array(row("update_preimage", F.col("old.embedding")), row("update_postimage", F.col("new.embedding"))),
        )
    )
    return both.select("item_key", F.explode(rows).alias("x")).select("item_key", "x.*", F.lit(commit_version).cast("bigint").alias("commit_version"))


def changes_between(changes: DataFrame, t1, t2, dim: int = DIMENSION) -> DataFrame:
    """Net insert, update and delete rows that turn the table at t1 into the table at t2."""
    a = as_of(changes, t1, dim).select("item_key", F.col("embedding").alias("a_vec"))
    b_all = winners(changes.where(F.col("commit_ts") <= F.lit(t2).cast("timestamp")), dim).select(
        "item_key",
        F.when(F.col("present"), F.col("embedding")).alias("b_vec"),
        F.col("present").alias("b_present"),
        "commit_version",
    )
    j = a.join(b_all, "item_key", "full_outer")
    in_a = F.col("a_vec").isNotNull()
    in_b = F.coalesce(F.col("b_present"), F.lit(False))
    op = (
        F.when(~in_a & in_b, "insert")
        .when(in_a & ~in_b, "delete")
        .when(in_a & in_b & (vector_text("a_vec") != vector_text("b_vec")), "update")
    )
    return j.withColumn("op", op).where(F.col("op").isNotNull()).select(
        "item_key",
        "op",
        F.when(F.col("op") != "delete", F.col("b_vec")).alias("embedding"),
        F.col("commit_version").alias("version"),
    )


def apply_upserts(base: DataFrame, changes: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Base vectors (version 0) with the resolved feed applied by key.

    Keys the feed does not mention keep their base vector; keys present
    after the feed take its vector; keys it deletes (or leaves unusable) go.
    """
    feed = winners(changes, dim).select(
        "item_key", F.col("embedding").alias("f_vec"), "commit_version", F.col("present").alias("f_present")
    )
    b = base.select("item_key", F.col("embedding").alias("b_vec"))
    j = b.join(feed, "item_key", "full_outer")
    source = F.when(F.col("f_present").isNull(), "base").when(F.col("f_present"), "change")
    return j.withColumn("source", source).where(F.col("source").isNotNull()).select(
        "item_key",
        F.when(F.col("source") == "base", F.col("b_vec")).otherwise(F.col("f_vec")).alias("embedding"),
        "source",
        F.when(F.col("source") == "base", F.lit(0).cast("bigint")).otherwise(F.col("commit_version")).alias("version"),
    )


def upserted_table(spark: SparkSession, root: str) -> DataFrame:
    """The published vectors with the whole change feed applied (not written)."""
    base = publish.published_vectors(read_table(spark, root, "image_vectors"), read_table(spark, root, "images"))
    return apply_upserts(base, read_table(spark, root, "vector_changes"))


def max_version_before(changes: DataFrame, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Adds ``max_before``: the highest commit_version among rows of the same key that arrived earlier.

    A key's rows are split by arrival hour: each (key, hour) keeps its own
    running maximum, and a prefix maximum over the key's earlier hours (one
    row per hour) is added. No task ever holds all rows of one key, so a key
    with a large share of the feed is spread over many tasks.
    """
    arrival = F.unix_micros(F.col("arrived_at"))
    c = changes.withColumn("_t", arrival).withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_micros)))
    per_bucket = c.groupBy("item_key", "_bucket").agg(F.max("commit_version").alias("_bmax"))
    earlier_buckets = Window.partitionBy("item_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("_prev", F.max("_bmax").over(earlier_buckets)).drop("_bmax")
    earlier_rows = Window.partitionBy("item_key", "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_inside", F.max("commit_version").over(earlier_rows)).join(prefix, ["item_key", "_bucket"])
    return c.withColumn("max_before", F.greatest("_inside", "_prev")).drop("_t", "_bucket", "_inside", "_prev")


def feed_quality(changes: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Per lower-cased change_type: rows, replays, case variants, late, out-of-order and bad vectors."""
    c = max_version_before(changes).withColumn("ct", F.lower("change_type"))
    late = F.col("arrived_at") > (F.col("commit_ts") + F.expr("INTERVAL 1 HOUR"))
    bad = (F.col("ct") != "delete") & (F.col("embedding").isNull() | (F.size("embedding") != dim))
    return c.groupBy(F.col("ct").alias("change_type")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.countDistinct("change_id")).alias("n_replays"),
        F.count(F.when(F.col("change_type") != F.col("ct"), 1)).alias("n_upper"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("max_before") > F.col("commit_version"), 1)).alias("n_out_of_order"),
        F.count(F.when(bad, 1)).alias("n_bad_vector"),
    ).select(
        "change_type",
        *[F.col(c).cast("bigint") for c in ("n_rows", "n_replays", "n_upper", "n_late", "n_out_of_order", "n_bad_vector")],
    )
