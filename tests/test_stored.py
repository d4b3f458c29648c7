import numpy as np
import pytest

from glint.functions.filters import FilterError
from glint.operators import stored
from glint.operators.search import SearchError, search_vector
from glint.plans import cells, search


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    """A stored index over made-up vectors in twelve clusters; label 7 is in one cluster only."""
    pick = np.random.default_rng(8)
    centers = pick.normal(size=(12, 16))
    rows = [
        (i, (float(pick.uniform(0.5, 3)) * (centers[i % 12] + 0.1 * pick.normal(size=16))).tolist(), 7 if i % 60 == 3 else i % 5, ["train", "test", None][i % 3], i % 12)
        for i in range(1200)
    ]
    table = spark.createDataFrame(rows, "item_key long, embedding array<float>, label long, split string, cell int")
    table = table.withColumn("norm", stored.vf.norm("embedding"))
    units = centers / np.linalg.norm(centers, axis=1, keepdims=True)
    folder = str(tmp_path_factory.mktemp("index"))
    table.write.partitionBy("cell").parquet(f"{folder}/index")
    spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(units)], "cell int, centroid array<float>").write.parquet(f"{folder}/centroids")
    stored.cell_bounds(table, units.tolist()).write.parquet(f"{folder}/cell_bounds")
    stored.cell_members(table).write.parquet(f"{folder}/cell_members")
    return folder, table.persist(), centers


def hits(df):
    return [(r["rank"], r["item_key"], r["score"]) for r in df.orderBy("rank").collect()]


@pytest.mark.parametrize("metric", ["cosine", "dot"])
def test_exact_hits_from_few_cells(spark, clustered, metric):
    folder, table, centers = clustered
    for query in (centers[4] + 0.1, -centers[2], centers[0] + centers[1]):
        read = []
        found = hits(stored.search(spark, folder, query.tolist(), 10, metric, read=read))
        assert found == hits(search_vector(table, query.tolist(), 10, metric))
        assert len(set(read)) == len(read) <= 12
    read = []
    stored.search(spark, folder, centers[4].tolist(), 10, read=read)
    assert read == [4]


@pytest.mark.parametrize("text, where, cells_read", [
    ('{"label": 7}', "label = 7", {3}),
    ('{"label >=": 2, "split": "test"}', "label >= 2 and split = 'test'", None),
    ('{"item_key <": 5}', "item_key < 5", None),
    ('{"label": 99}', "label = 99", set()),
])
def test_cells_without_a_passing_vector_are_not_read(spark, clustered, text, where, cells_read):
    folder, table, centers = clustered
    read = []
    found = hits(stored.search(spark, folder, centers[9].tolist(), 10, filter_json=text, read=read))
    assert found == hits(search_vector(table.where(where), centers[9].tolist(), 10))
    assert cells_read is None or set(read) == cells_read


def test_bad_searches_are_refused(spark, clustered):
    folder, _, centers = clustered
    with pytest.raises(SearchError):
        stored.search(spark, folder, [1.0] * 15)
    with pytest.raises(SearchError):
        stored.search(spark, folder, [0.0] * 16)
    for text in ('{"label ": 7}', '{"label >= ": 7}'):
        with pytest.raises(FilterError):
            stored.search(spark, folder, centers[0].tolist(), filter_json=text)


def test_built_index_gives_the_hits_of_the_full_search(spark, sf001):
    columns = ["rank", "item_key", "score", "label", "split"]
    rows = lambda df: sorted((r["rank"], r["item_key"], round(r["score"], 9), r["label"], r["split"]) for r in df.select(columns).collect())
    exact = search.search_by_vector(spark, sf001)
    known = {r["label"] for r in spark.read.parquet(f"{sf001}/label_names.parquet").collect()}
    expected = [(*r[:3], r[3] if r[3] in known else None, r[4]) for r in rows(exact)]
    assert rows(cells.search_stored_cells(spark, sf001, n_cells=4)) == expected
