import datetime as dt
import math

from pyspark.sql import functions as F

from glint.functions import vectors as vf
from glint.operators import publish

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def test_vector_status_checks_in_order(spark):
    # Made-up edge vectors: a tie pair, an opposite, zero, NaN, NULL element, NULL, short.
    rows = [
        (1, [3.0, 4.0]), (2, [6.0, 8.0]), (3, [-3.0, -4.0]), (4, [0.0, 0.0]),
        (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, None), (8, [1.0]), (9, [float("inf"), 1.0]),
    ]
    df = spark.createDataFrame(rows, "id bigint, v array<float>")
    got = dict(df.select("id", vf.vector_status("v", 2).alias("s")).collect())
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "zero_norm", 5: "non_finite", 6: "null_element",
                   7: "null_vector", 8: "wrong_length", 9: "non_finite"}


def test_dot_and_norm_sum_in_element_order(spark):
    df = spark.createDataFrame([([0.1, 0.2, 0.3], [0.3, 0.2, 0.1])], "a array<float>, b array<float>")
    row = df.select(vf.dot("a", "b").alias("d"), vf.norm("a").alias("n"), vf.dot_literal("a", [0.3, 0.2, 0.1]).alias("l")).first()
    a = [float(x) for x in df.first()["a"]]
    b = [float(x) for x in df.first()["b"]]
    expect = 0.0
    for x, y in zip(a, b):
        expect += x * y
    assert row["d"] == expect
    assert row["n"] == math.sqrt(sum(x * x for x in a))
    bb = [float(x) for x in __import__("numpy").array([0.3, 0.2, 0.1], dtype="float32")]
    assert abs(row["l"] - expect) < 1e-7 and row["d"] == sum(x * y for x, y in zip(a, bb))


def test_publish_takes_latest_vector_and_never_falls_back(spark):
    v64 = [1.0] * 64
    bad = [1.0] * 63
    # Made-up vector rows: key 1 has a valid older and an invalid newer vector; key 2 a repeat;
    # key 3 has no image; key 4 comes from another encoder only.
    vectors = spark.createDataFrame(
        [
            (1, v64, "vis-enc-64a", T0), (1, bad, "vis-enc-64a", T0 + dt.timedelta(days=1)),
            (2, v64, "vis-enc-64a", T0), (2, v64, "vis-enc-64a", T0),
            (3, v64, "vis-enc-64a", T0), (4, v64, "vis-enc-64b", T0),
        ],
        "item_key bigint, embedding array<float>, encoder_id string, embedded_at timestamp",
    )
    images = spark.createDataFrame([(1,), (2,), (2,), (4,)], "image_id bigint")
    out = {r["item_key"]: r["reason"] for r in publish.vector_outcomes(vectors, images).collect()}
    assert out == {1: "invalid_vector", 2: None, 3: "no_image"}
    pub = publish.published_vectors(vectors, images).collect()
    assert [r["item_key"] for r in pub] == [2] and pub[0]["norm"] == 8.0


def test_unit_vectors_have_norm_one_and_ignore_scale(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [30.0, 40.0])], "item_key bigint, embedding array<float>")
    df = df.withColumn("norm", vf.norm("embedding"))
    units = {r["item_key"]: list(r["unit"]) for r in publish.unit_vectors(df).collect()}
    assert units[1] == units[2]
    assert abs(math.hypot(*units[1]) - 1) < 1e-6


def test_join_coverage_counts(spark):
    vectors = spark.createDataFrame([(1,), (1,), (2,), (9,)], "item_key bigint")
    images = spark.createDataFrame([(1,), (2,), (2,), (3,)], "image_id bigint")
    row = publish.join_coverage(vectors, images).first().asDict()
    assert row == {"n_vector_rows": 4, "n_vector_keys": 3, "n_image_rows": 4, "n_image_ids": 3,
                   "n_joined_rows": 3, "n_keys_without_image": 1, "n_images_without_vector": 1}
