"""Raw answers of an external vector index: parsing, choosing, outcomes.

Bodies are parsed as VARIANT, so the JSON type of every value stays visible:
a key counts only when it is a JSON integer or a quoted decimal string that
fits in 64 bits, and a score only when it is a JSON number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _attempt_order() -> Column:
    """Preference among responses of one request: highest attempt, latest received_at, highest id."""
    return F.struct("attempt", "received_at", "response_id")


def judged(responses: DataFrame) -> DataFrame:
    """Responses with ``qualifies`` and the parsed ``data_array`` (array<variant>, NULL when absent)."""
    v = F.try_parse_json("body")
    result_type = F.schema_of_variant(F.try_variant_get(v, "$.result", "variant"))
    qualifies = (F.col("status_code") == 200) & F.coalesce(result_type.startswith("OBJECT"), F.lit(False))
    return responses.withColumn("qualifies", qualifies).withColumn(
        "data_array", F.when(qualifies, F.try_variant_get(v, "$.result.data_array", "array<variant>"))
    )


def chosen(responses: DataFrame) -> DataFrame:
    """The winning qualifying response per request: request_id, response_id, data_array."""
    q = judged(responses).where("qualifies")
    return (
        q.groupBy("request_id")
        .agg(F.max_by(F.struct("response_id", "body"), _attempt_order()).alias("w"))
        .select("request_id", "w.response_id", "w.body")
    )


def _key(e: Column) -> Column:
    kv = F.try_variant_get(e, "$[0]", "variant")
    kt = F.schema_of_variant(kv)
    ks = F.try_variant_get(e, "$[0]", "string")
    as_int = F.when(kt.isin(*_INTEGER_TYPES), F.try_variant_get(e, "$[0]", "bigint"))
    as_text = F.when((kt == "STRING") & ks.rlike(r"^-?[0-9]+$"), ks.try_cast("bigint"))
    return F.coalesce(as_int, as_text)


def _score(e: Column) -> Column:
    st = F.schema_of_variant(F.try_variant_get(e, "$[1]", "variant"))
    is_number = F.lit(False)
    for p in _NUMBER_PREFIXES:
        is_number = is_number | st.startswith(p)
    return F.when(is_number, F.try_variant_get(e, "$[1]", "double"))


def hits(responses: DataFrame) -> DataFrame:
    """request_id, rank, item_key, similarity_score of each chosen response, in array order."""
    c = chosen(responses).withColumn(
        "data_array", F.try_variant_get(F.try_parse_json("body"), "$.result.data_array", "array<variant>")
    )
    e = c.select("request_id", F.posexplode("data_array").alias("pos", "e"))
    rows = e.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        _key(F.col("e")).alias("item_key"),
        _score(F.col("e")).alias("similarity_score"),
    )
    return rows.where(F.col("item_key").isNotNull() & F.col("similarity_score").isNotNull())


def final_status(responses: DataFrame) -> DataFrame:
    """request_id, n_attempts, final_status (of the preferred response), has_qualifying."""
    j = judged(responses)
    return j.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_attempts"),
        F.max_by("status_code", _attempt_order()).alias("final_status"),
        F.max(F.col("qualifies").cast("int")).alias("has_qualifying"),
    )


def unanswered(responses: DataFrame) -> DataFrame:
    """Requests with responses but no qualifying one, with their last status_code."""
    return final_status(responses).where(F.col("has_qualifying") == 0).select("request_id", "final_status")


def outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """request_id, n_attempts, outcome, final_status for every logged request."""
    per_request = final_status(responses)
    answered = hits(responses).select("request_id").distinct().withColumn("has_hits", F.lit(True))
    j = requests.select("request_id").join(per_request, "request_id", "left").join(answered, "request_id", "left")
    outcome = (
        F.when(F.col("n_attempts").isNull(), "no_response")
        .when(F.col("has_hits").isNotNull(), "answered")
        .when(F.col("has_qualifying") == 1, "answered_empty")
        .otherwise("failed")
    )
    return j.select(
        "request_id",
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("int").alias("n_attempts"),
        outcome.alias("outcome"),
        F.col("final_status").cast("int"),
    )
