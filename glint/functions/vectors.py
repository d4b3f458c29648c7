"""Column expressions over float-array vectors.

All arithmetic is in double and sums run element by element from the first
element, so a score computed here equals the same sum written in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_INF = float("inf")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Σ a_i·b_i in double, summed in element order."""
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(v: ColumnOrName) -> Column:
    """Euclidean norm in double, squares summed in element order."""
    return F.sqrt(
        F.aggregate(_col(v), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def dot_literal(v: ColumnOrName, q: Sequence[float]) -> Column:
    """Σ v_i·q_i against a fixed query, unrolled so it compiles to plain arithmetic."""
    v = _col(v)
    total = None
    for i, x in enumerate(q):
        term = v.getItem(i).cast("double") * F.lit(float(x))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def literal_norm(q: Sequence[float]) -> float:
    """Norm of a driver-side query vector, summed in element order like ``norm``."""
    acc = 0.0
    for x in q:
        acc += float(x) * float(x)
    return acc ** 0.5


def scale(v: ColumnOrName, by: ColumnOrName) -> Column:
    """Each element divided by ``by`` in double, stored back as float."""
    return F.transform(divide(v, by), lambda x: x.cast("float"))


def divide(v: ColumnOrName, by: ColumnOrName) -> Column:
    """Each element divided by ``by`` in double.

    ``by`` stands outside the function of the elements. Inside it, Spark would
    compute a norm anew for each element.
    """
    return F.zip_with(_col(v), F.array_repeat(_col(by), F.size(_col(v))), lambda x, n: x.cast("double") / n)


def vector_status(v: ColumnOrName, dim: int | Column = 64) -> Column:
    """First failing check of a vector, or ``ok``.

    Order: null_vector, wrong_length, null_element, non_finite, zero_norm.
    """
    v = _col(v)
    d = dim if isinstance(dim, Column) else F.lit(dim)
    return (
        F.when(v.isNull(), "null_vector")
        .when(F.size(v) != d, "wrong_length")
        .when(F.exists(v, lambda x: x.isNull()), "null_element")
        .when(F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == F.lit(_INF))), "non_finite")
        .when(F.forall(v, lambda x: x == 0), "zero_norm")
        .otherwise("ok")
    )


def is_valid_vector(v: ColumnOrName, dim: int | Column = 64) -> Column:
    """True when the vector passes every check of ``vector_status``."""
    return F.coalesce(vector_status(v, dim) == "ok", F.lit(False))


def is_zero(v: ColumnOrName) -> Column:
    return F.forall(_col(v), lambda x: x == 0)
