"""Invariants of whole jobs on the smallest tables."""

from pyspark.sql import functions as F
from glint.operators import requests as rq
from glint.plans import cells, changes, responses, search, vectors
from glint.sources.tables import read_table


def test_client_quality_adds_up(spark, sf001):
    q = responses.answer_quality_by_client(spark, sf001)
    totals = q.agg(F.sum("n_requests"), F.sum("n_rejected")).first()
    checked = search.validate_search_requests(spark, sf001)
    assert totals[0] == read_table(spark, sf001, "search_requests").count()
    assert totals[1] == checked.where(~F.col("valid")).count()
    assert set(r["reason"] for r in checked.where(~F.col("valid")).collect()) <= set(rq.REASONS)


def test_recall_report_is_monotone_and_exact_with_every_cell(spark, sf001):
    rows = sorted(cells.recall_at_k_report(spark, sf001).collect(), key=lambda r: r["nprobe"])
    recalls = [r["mean_recall"] for r in rows]
    assert recalls == sorted(recalls) and abs(recalls[-1] - 1.0) < 1e-12


def test_kmeans_cells_cover_every_published_vector(spark, sf001):
    km = cells.train_kmeans_cells(spark, sf001, n_cells=4)
    n_pub = vectors.load_published(spark, sf001).count()
    assert km.agg(F.sum("n_members")).first()[0] == n_pub
    assert km.where(F.col("n_members") == 0).count() == 0


def test_filter_clause_rows_are_positions_or_one_error(spark, sf001):
    rows = search.parse_request_filters(spark, sf001).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
    for rs_ in by_request.values():
        positions = sorted(r["position"] for r in rs_)
        if positions == [0]:
            assert rs_[0]["error"] in ("malformed", "unknown_column", "unknown_operator", "bad_value")
        else:
            assert positions == list(range(1, len(rs_) + 1)) and all(r["error"] is None for r in rs_)


def test_appended_batches_hold_every_row(spark, sf001):
    report = sorted(vectors.append_vector_batches(spark, sf001).collect(), key=lambda r: r["batch_day"])
    assert report[-1]["n_total"] == read_table(spark, sf001, "image_vectors").count()
    assert sum(r["n_rows"] for r in report) == report[-1]["n_total"]


def test_upserting_twice_publishes_two_equal_versions(spark, sf001):
    first = sorted(changes.upsert_vectors(spark, sf001).select("item_key", "version").collect())
    second = sorted(changes.upsert_vectors(spark, sf001).select("item_key", "version").collect())
    assert first == second


def test_probing_every_kmeans_cell_equals_exact_batch_search(spark, sf001):
    exact = sorted(
        (r["request_id"], r["rank"], r["item_key"]) for r in search.search_batch_hits(spark, sf001).collect()
    )
    probed = sorted(
        (r["request_id"], r["rank"], r["item_key"])
        for r in cells.search_ivf_probe(spark, sf001, nprobe=4, n_cells=4, fill=None).collect()
    )
    assert probed == exact
