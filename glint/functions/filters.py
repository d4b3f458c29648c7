"""JSON search filters: ``{"label >=": 2, "label <": 5, "split": "test"}``.

Each key is a column name, optionally followed by white space and one of
``<``, ``>``, ``<=``, ``>=``; a bare name means equality. All clauses must hold
and NULL never passes. A filter is parsed once (a small Python helper over a
short string) and then evaluated either as a Spark Column, so the predicate
reaches the scan, or as NumPy masks inside blocked search tasks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPERATORS = ("<", ">", "<=", ">=")

# Column kinds: "number" takes JSON numbers, "integer" only JSON integers,
# "string" only JSON strings.
IMAGE_COLUMNS = {"image_id": "number", "label": "number", "split": "string"}
SEARCH_COLUMNS = {"label": "number", "split": "string", "item_key": "number"}
REQUEST_CLAUSE_COLUMNS = {"label": "integer", "split": "string", "item_key": "integer"}


class FilterError(ValueError):
    """A filter that cannot be read; ``reason`` names why."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


@dataclass(frozen=True)
class Clause:
    column: str
    op: str  # one of =, <, >, <=, >=
    value: object  # int, float or str

    @property
    def text(self) -> str:
        return self.value if isinstance(self.value, str) else str(self.value)


class _Object(list):
    """Key-value pairs of one JSON object, in the order written."""


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def _value_ok(kind: str, value) -> bool:
    if isinstance(value, (bool, list)) or value is None:
        return False
    if kind == "string":
        return isinstance(value, str)
    if kind == "integer":
        return isinstance(value, int)
    return isinstance(value, int) or (isinstance(value, float) and math.isfinite(value))


def parse_filter(text: str | None, columns: Mapping[str, str] = SEARCH_COLUMNS) -> list[Clause]:
    """Clauses of a JSON filter in the order written; raises FilterError.

    Reasons: malformed (not JSON or not an object), unknown_column,
    unknown_operator, bad_value. The first failing key decides.
    """
    if text is None:
        return []
    try:
        pairs = json.loads(text, object_pairs_hook=_Object, parse_constant=_reject_constant)
    except (ValueError, RecursionError) as exc:
        raise FilterError("malformed", str(exc)) from None
    if not isinstance(pairs, _Object):
        raise FilterError("malformed", "not a JSON object")
    clauses = []
    for key, value in pairs:
        parts = key.split()
        if len(parts) == 0 or key[0].isspace():
            raise FilterError("unknown_column", repr(key))
        name = parts[0]
        if name not in columns or (len(parts) == 1 and key != name):
            raise FilterError("unknown_column", repr(key))
        if len(parts) == 1:
            op = "="
        elif len(parts) == 2 and parts[1] in OPERATORS and key.endswith(parts[1]):
            op = parts[1]
        else:
            raise FilterError("unknown_operator", key)
        if not _value_ok(columns[name], value):
            raise FilterError("bad_value", f"{key}: {value!r}")
        clauses.append(Clause(name, op, value))
    return clauses


def filter_error(text: str | None, columns: Mapping[str, str] = SEARCH_COLUMNS) -> str | None:
    try:
        parse_filter(text, columns)
    except FilterError as exc:
        return exc.reason
    return None


def _compare(col: Column, op: str, value) -> Column:
    lit = F.lit(value)
    if op == "=":
        return col == lit
    if op == "<":
        return col < lit
    if op == ">":
        return col > lit
    if op == "<=":
        return col <= lit
    return col >= lit


def predicate(clauses: list[Clause], columns: Mapping[str, Column]) -> Column:
    """A Spark predicate for ``where``: every clause holds; NULL never passes.

    Plain comparisons are kept (a NULL comparison filters the row out), so
    the optimizer can push them into the scan.
    """
    if not clauses:
        return F.lit(True)
    parts = [_compare(columns[c.column], c.op, c.value) for c in clauses]
    return reduce(lambda a, b: a & b, parts)


def numpy_mask(clauses: list[Clause], columns: Mapping[str, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Boolean mask for NumPy column arrays given as (values, present) pairs."""
    n = len(next(iter(columns.values()))[0])
    mask = np.ones(n, dtype=bool)
    for c in clauses:
        values, present = columns[c.column]
        if isinstance(c.value, str):
            v = np.asarray(values, dtype=object)
            ok = present.copy()
            cmp = np.zeros(n, dtype=bool)
            idx = np.nonzero(ok)[0]
            sub = v[idx]
            if c.op == "=":
                cmp[idx] = sub == c.value
            elif c.op == "<":
                cmp[idx] = sub < c.value
            elif c.op == ">":
                cmp[idx] = sub > c.value
            elif c.op == "<=":
                cmp[idx] = sub <= c.value
            else:
                cmp[idx] = sub >= c.value
        else:
            with np.errstate(invalid="ignore"):
                if c.op == "=":
                    cmp = values == c.value
                elif c.op == "<":
                    cmp = values < c.value
                elif c.op == ">":
                    cmp = values > c.value
                elif c.op == "<=":
                    cmp = values <= c.value
                else:
                    cmp = values >= c.value
        mask &= present & cmp
    return mask


CLAUSE_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("op", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    )
)


def clause_rows(filters_json, columns: Mapping[str, str] = REQUEST_CLAUSE_COLUMNS) -> Column:
    """Arrow UDF: the clauses of each filter as array<struct<position, column_name, op, value, error>>.

    A filter that cannot be read gives one element at position 0 carrying the
    error; an empty object gives an empty array.
    """
    columns = dict(columns)

    @F.pandas_udf(CLAUSE_SCHEMA)
    def _clauses(texts: pd.Series) -> pd.Series:
        cache: dict = {}
        out = []
        for text in texts:
            if text not in cache:
                try:
                    cache[text] = [
                        {"position": i + 1, "column_name": c.column, "op": c.op, "value": c.text, "error": None}
                        for i, c in enumerate(parse_filter(text, columns))
                    ]
                except FilterError as exc:
                    cache[text] = [
                        {"position": 0, "column_name": None, "op": None, "value": None, "error": exc.reason}
                    ]
            out.append(None if text is None else cache[text])
        return pd.Series(out)

    return _clauses(F.col(filters_json) if isinstance(filters_json, str) else filters_json)


def error_of(filters_json, columns: Mapping[str, str] = SEARCH_COLUMNS) -> Column:
    """Arrow UDF: the reason a filter cannot be read, NULL when it can (or is NULL)."""
    columns = dict(columns)

    @F.pandas_udf(T.StringType())
    def _error(texts: pd.Series) -> pd.Series:
        cache: dict = {}
        out = []
        for text in texts:
            if text not in cache:
                cache[text] = filter_error(text, columns)
            out.append(cache[text])
        return pd.Series(out, dtype=object)

    return _error(F.col(filters_json) if isinstance(filters_json, str) else filters_json)
