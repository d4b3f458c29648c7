import numpy as np
import pytest

from glint.functions import filters as flt


@pytest.mark.parametrize(
    "text, reason",
    [
        ("[]", "malformed"),
        ("null", "malformed"),
        ("", "malformed"),
        ('{"label": 15', "malformed"),
        ('{"label": NaN}', "malformed"),
        ('{"LABEL": 3}', "unknown_column"),
        ('{"color": "red"}', "unknown_column"),
        ('{"label !=": 3}', "unknown_operator"),
        ('{"label": "3"}', "bad_value"),
        ('{"label": true}', "bad_value"),
        ('{"split": 3}', "bad_value"),
        ('{"label": {"a": 1}}', "bad_value"),
    ],
)
def test_unreadable_filters_name_a_reason(text, reason):
    assert flt.filter_error(text) == reason


def test_clauses_keep_written_order_and_operators():
    clauses = flt.parse_filter('{ "label >=" : 2, "label <": 5, "split": "test" }')
    assert [(c.column, c.op, c.value) for c in clauses] == [("label", ">=", 2), ("label", "<", 5), ("split", "=", "test")]
    assert flt.parse_filter("{}") == []


def test_request_clauses_need_integers_but_search_filters_take_numbers():
    assert flt.filter_error('{"label": 2.5}', flt.REQUEST_CLAUSE_COLUMNS) == "bad_value"
    assert flt.filter_error('{"label": 2.5}', flt.SEARCH_COLUMNS) is None


def test_numpy_mask_matches_spark_predicate(spark):
    # Small made-up rows, with NULL label and split.
    rows = [(1, 3, "test"), (2, None, "train"), (3, 4, None), (4, 2, "train"), (5, 5, "test")]
    df = spark.createDataFrame(rows, "item_key bigint, label bigint, split string")
    for text in ['{"label >=": 2, "label <": 5}', '{"split": "test"}', '{"item_key >": 2, "label": 4}', "{}"]:
        clauses = flt.parse_filter(text)
        cond = flt.predicate(clauses, {c: df[c] for c in ("item_key", "label", "split")})
        spark_keys = sorted(r[0] for r in df.where(cond).select("item_key").collect())
        labels = np.array([r[1] or 0 for r in rows])
        cols = {
            "item_key": (np.array([r[0] for r in rows]), np.ones(5, bool)),
            "label": (labels, np.array([r[1] is not None for r in rows])),
            "split": (np.array([r[2] for r in rows], dtype=object), np.array([r[2] is not None for r in rows])),
        }
        mask = flt.numpy_mask(clauses, cols)
        assert spark_keys == [r[0] for r, m in zip(rows, mask) if m], text
