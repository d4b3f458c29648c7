import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from glint.operators.own_vectors import import_vectors, search_table, vectors_to_column
from glint.operators.search import SearchError
from glint.sources.catalog import save_table

COLUMNS = ["x.1", "b", "a`"]


def delivery(spark, rows):
    return spark.createDataFrame(rows, "id string, `x.1` double, b double, `a``` double, extra int")


def test_numbers_become_a_vector_in_the_given_order(spark):
    nan, inf = math.nan, math.inf
    rows = [
        ("a", 0.1, 2.0, -3.0, 1), ("a", 0.1, 2.0, -3.0, 2), ("b", 0.0, -0.0, 0.0, 1), ("c", None, 1.0, 1.0, 1), ("d", nan, 1.0, 1.0, 1),
        ("e", 1.0, inf, 1.0, 1), ("f", 1e300, 1.0, 1.0, 1), ("g", None, None, None, 1), ("h", 1.0, 1.0, 1.0, 1), ("h", 1.0, 1.0, 2.0, 1),
        ("i", 1.0, 1.0, 1.0, 1), ("i", None, None, None, 1), (None, 1.0, 1.0, 1.0, 1), ("j", 1e-60, 0.0, 0.0, 1),
    ]
    found = {r.key: (r.vector, r.reason) for r in vectors_to_column(delivery(spark, rows), "id", COLUMNS).collect()}
    assert found.pop("a") == ([float(np.float32(0.1)), 2.0, -3.0], None)
    assert {k: reason for k, (_, reason) in found.items()} == {
        "b": "zero_norm", "c": "null_element", "d": "non_finite", "e": "non_finite", "f": "non_finite", "g": "null_vector",
        "h": "conflicting_vectors", "i": "conflicting_vectors", None: "null_key", "j": "zero_norm",
    }
    with pytest.raises(ValueError):
        vectors_to_column(delivery(spark, rows), "id", [])


def test_saved_table_is_replaced_and_searched_by_its_own_names(spark):
    rows = [("east", 1.0, 0.0, 0.0, 1), ("north", 0.0, 2.0, 0.0, 1), ("between", 3.0, 3.0, 0.0, 1), ("nowhere", 0.0, 0.0, 0.0, 1)]
    names = dict(table="own_places", key_name="place", vector_name="direction")
    import_vectors(delivery(spark, [("old", 1.0, 1.0, 1.0, 1)]), "id", COLUMNS, **names)
    earlier = spark.table("own_places")
    for _ in range(2):
        saved = import_vectors(delivery(spark, rows), "id", COLUMNS, **names)
        assert dict(saved.dtypes) == {"place": "string", "direction": "array<float>"}
        assert {r.place for r in spark.table("own_places").collect()} == {"east", "north", "between"}
        assert [tuple(r) for r in spark.table("own_places_rejected").collect()] == [("nowhere", "zero_norm")]
    assert [r.place for r in earlier.collect()] == ["old"]
    hits = search_table(spark, "own_places", [1.0, 0.1, 0.0], 2, key_name="place", vector_name="direction")
    assert [(r["rank"], r["place"]) for r in hits.collect()] == [(1, "east"), (2, "between")]
    by_dot = search_table(spark, "own_places", [1.0, 0.1, 0.0], 1, "dot", "place", "direction").first()
    assert by_dot.place == "between" and by_dot.score == pytest.approx(3.3)
    with pytest.raises(SearchError):
        search_table(spark, "own_places", [1.0, 0.1], 2, key_name="place", vector_name="direction")


def test_a_table_can_be_replaced_by_its_own_rows_but_managed_tables_and_views_stay(spark):
    save_table(spark.range(4), "own_numbers")
    save_table(spark.table("own_numbers").where("id > 1"), "own_numbers")
    assert sorted(r.id for r in spark.table("own_numbers").collect()) == [2, 3]
    assert save_table(spark.range(0).select(F.col("id").alias("n")), "own_numbers").columns == ["n"]
    spark.range(2).createOrReplaceTempView("own_view")
    with pytest.raises(ValueError):
        save_table(spark.range(1), "own_view")
    assert spark.table("own_view").count() == 2
