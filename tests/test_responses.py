import datetime as dt
import json
import random
import re

from glint.operators import responses as rs
from glint.plans import responses, search

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
SCHEMA = "response_id bigint, request_id bigint, attempt int, status_code int, body string, received_at timestamp"


def _responses(spark):
    s = dt.timedelta(seconds=1)
    # Made-up service answers, including errors, truncated JSON and mixed key spellings.
    rows = [
        (1, 10, 1, 500, '{"error_code": "INTERNAL", "message": "x"}', T0),
        (2, 10, 2, 200, '{"result": {"data_array": [[3, 0.5], ["7", 0.25], [3.0, 0.2], ["x", 0.1], [9, 0.1]]}}', T0 + s),
        (3, 11, 1, 200, '{"result": {"row_count": 0}}', T0),
        (4, 12, 1, 200, '{"result": {"data_array": [[1, 0.9]]', T0),
        (5, 13, 1, 200, '{"result": {"data_array": [[1, 0.9]]}}', T0),
        (6, 13, 1, 200, '{"result": {"data_array": [[2, 0.8]]}}', T0 + s),
        (7, 14, 1, 429, None, T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_hits_keep_positions_and_exact_keys(spark):
    got = sorted((r["request_id"], r["rank"], r["item_key"], r["similarity_score"]) for r in rs.hits(_responses(spark)).collect())
    assert got == [(10, 1, 3, 0.5), (10, 2, 7, 0.25), (10, 5, 9, 0.1), (13, 1, 2, 0.8)]


def test_outcomes_across_retries(spark):
    requests = spark.createDataFrame([(i,) for i in (10, 11, 12, 13, 14, 15)], "request_id bigint")
    got = {r["request_id"]: (r["n_attempts"], r["outcome"], r["final_status"]) for r in rs.outcomes(requests, _responses(spark)).collect()}
    assert got == {10: (2, "answered", 200), 11: (1, "answered_empty", 200), 12: (1, "failed", 200),
                   13: (2, "answered", 200), 14: (1, "failed", 429), 15: (0, "no_response", None)}


def test_only_wanted_requests_are_searched(spark, monkeypatch):
    vector = [1.0] * 64
    requests = spark.createDataFrame(
        [(i, "gallery_images", None, vector, None, None, 1, None, None) for i in range(5)],
        "request_id long, index_name string, query_text string, query_vector array<float>, query_image binary, "
        "columns array<string>, num_results int, filters_json string, requested_at timestamp",
    )
    indexes = spark.createDataFrame(
        [("gallery_images", "self_managed_sync", "item_key", "embedding", 64, "cosine", "vis-enc-64a")],
        "index_name string, kind string, key_column string, vector_column string, dimension int, metric string, encoder_id string",
    )
    corpus = spark.createDataFrame([(9, vector, 8.0, 1, "train")], "key long, vec array<float>, norm double, label long, split string")
    monkeypatch.setattr(search, "_requests", lambda *_: (requests, indexes))
    monkeypatch.setattr(search, "_search_corpus", lambda *_: corpus)
    wanted = spark.createDataFrame([(1,), (3,), (3,), (8,)], "request_id long")
    found = search.search_batch_hits(spark, "", wanted).collect()
    assert sorted((r.request_id, r.item_key) for r in found) == [(1, 9), (3, 9)]
    assert search.search_batch_hits(spark, "").count() == 5


def test_many_hits_of_few_responses_are_not_sent_whole(spark, monkeypatch, capsys):
    pick = random.Random(1)
    # Made-up service answers with 200 hits each.
    body = lambda: json.dumps({"result": {"data_array": [[pick.randrange(3000), pick.random()] for _ in range(200)]}})
    tables = {
        "search_responses": spark.createDataFrame([(i, i, 1, 200, body(), T0) for i in range(100)], SCHEMA),
        "images": spark.createDataFrame([(i, 1, "train", bytearray(b"x%d" % i)) for i in range(3000)], "image_id long, label long, split string, image binary"),
        "label_names": spark.createDataFrame([(1, "one")], "label long, class_name string"),
    }
    monkeypatch.setattr(responses, "read_table", lambda spark, root, name: tables[name])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        joined = responses.join_service_hits_to_images(spark, "")
        assert len(joined.collect()) == 20000
        joined.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    sent = re.findall(r"BroadcastQueryStage.*rowCount=([^)]*)\)", capsys.readouterr().out)
    assert all(float(n) < 100 for n in sent), sent
