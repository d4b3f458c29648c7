import datetime as dt

from pyspark.sql import functions as F

from glint.operators import changes as ch
from glint.plans import changes
from glint.plans.vectors import load_published

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
V1 = [1.0] * 64
V2 = [2.0] * 64
SCHEMA = ("change_id bigint, item_key bigint, change_type string, embedding array<float>, "
          "commit_version bigint, commit_ts timestamp, arrived_at timestamp")


def _feed(spark):
    h = dt.timedelta(hours=1)
    # Made-up change rows: late deletes, upper-case types, replays, equal versions, short vectors.
    rows = [
        (1, 1, "insert", V1, 1, T0, T0),
        (2, 1, "delete", None, 3, T0 + 3 * h, T0 + 3 * h),
        (3, 1, "update_postimage", V2, 2, T0 + 2 * h, T0 + 50 * h),  # late old update: must not revive key 1
        (4, 2, "INSERT", V1, 1, T0, T0),
        (5, 2, "update_preimage", V1, 4, T0 + 4 * h, T0 + 4 * h),
        (6, 2, "update_postimage", V2, 4, T0 + 4 * h, T0 + 4 * h),
        (6, 2, "update_postimage", V2, 4, T0 + 4 * h, T0 + 4 * h),  # replayed copy
        (7, 3, "insert", V1, 5, T0 + 5 * h, T0 + 5 * h),
        (8, 3, "delete", None, 5, T0 + 5 * h, T0 + 5 * h),  # equal version: delete wins
        (9, 4, "update_postimage", [1.0] * 32, 6, T0 + 6 * h, T0 + 6 * h),  # unusable vector
        (10, 5, "update_postimage", V1, 7, T0 + 7 * h, T0 + 7 * h),  # first change need not be an insert
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_resolution_rules(spark):
    got = {r["item_key"]: (r["commit_version"], list(r["embedding"])[0]) for r in ch.resolve(_feed(spark)).collect()}
    assert got == {2: (4, 2.0), 5: (7, 1.0)}


def test_result_does_not_depend_on_arrival_order(spark):
    feed = _feed(spark)
    a = sorted(ch.resolve(feed).collect())
    b = sorted(ch.resolve(feed.orderBy(F.desc("arrived_at")).repartition(3)).collect())
    assert a == b


def test_as_of_and_net_changes_rebuild_the_later_table(spark):
    feed = _feed(spark)
    t1, t2 = T0 + dt.timedelta(hours=2, minutes=30), T0 + dt.timedelta(hours=10)
    a = {r["item_key"]: list(r["embedding"]) for r in ch.as_of(feed, t1).collect()}
    b = {r["item_key"]: list(r["embedding"]) for r in ch.as_of(feed, t2).collect()}
    assert a == {1: V2, 2: V1}
    diff = ch.changes_between(feed, t1, t2).collect()
    applied = dict(a)
    for r in diff:
        if r["op"] == "delete":
            applied.pop(r["item_key"])
        else:
            applied[r["item_key"]] = list(r["embedding"])
    assert applied == b
    ops = {r["item_key"]: (r["op"], r["version"]) for r in diff}
    assert ops == {1: ("delete", 3), 2: ("update", 4), 5: ("insert", 7)}


def test_upserts_are_idempotent(spark):
    base = spark.createDataFrame([(1, V1), (9, V1), (4, V1)], "item_key bigint, embedding array<float>")
    feed = _feed(spark)
    once = ch.apply_upserts(base, feed)
    twice = ch.apply_upserts(once.select("item_key", "embedding"), feed)
    got = {r["item_key"]: (r["source"], r["version"]) for r in once.collect()}
    assert got == {9: ("base", 0), 2: ("change", 4), 5: ("change", 7)}
    assert sorted((r["item_key"], r["version"]) for r in twice.collect()) == sorted(
        (r["item_key"], r["version"]) for r in once.collect()
    )


def test_feed_quality_counts(spark):
    q = {r["change_type"]: r.asDict() for r in ch.feed_quality(_feed(spark)).collect()}
    assert q["insert"]["n_upper"] == 1 and q["update_postimage"]["n_replays"] == 1
    assert q["update_postimage"]["n_late"] == 1 and q["update_postimage"]["n_out_of_order"] == 1
    assert q["update_postimage"]["n_bad_vector"] == 1


def test_version_changes_turn_one_table_into_the_other(spark):
    nan = float("nan")
    old = [(1, [1.0, nan]), (2, [1.0, 2.0]), (3, [1.0]), (4, None), (5, None)]
    new = [(1, [1.0, nan]), (2, [1.0, 2.5]), (4, None), (5, [0.0]), (6, [-0.0])]
    table = lambda rows: spark.createDataFrame(rows, "item_key long, embedding array<float>")
    found = ch.version_changes(table(old), table(new), 12).collect()
    assert sorted((r.item_key, r.change_type, r.embedding) for r in found) == [
        (2, "update_postimage", [1.0, 2.5]), (2, "update_preimage", [1.0, 2.0]), (3, "delete", None),
        (5, "update_postimage", [0.0]), (5, "update_preimage", None), (6, "insert", [-0.0]),
    ]
    assert {r.commit_version for r in found} == {12}
    assert ch.version_changes(table(new), table(new), 12).count() == 0


def test_next_sync_after_the_written_feed_holds_the_published_vectors(spark, sf001):
    written = changes.write_change_feed(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/vector_changes.parquet")
    columns = ["item_key", "change_type", "embedding", "commit_version"]
    both = feed.select(columns).union(written.select(columns)).selectExpr("*", "0L as change_id")
    synced, published = ch.resolve(both), load_published(spark, sf001)
    assert ch.version_changes(synced, published, 1).count() == 0
    assert synced.count() == published.count() > 0
    assert written.select("item_key", "change_type").distinct().count() == written.count()
