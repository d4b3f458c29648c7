"""Find personal data: e-mail and IP addresses, card and phone numbers, and what looks like them.

Fixed formats are found by pattern and checked: parts of IP addresses by value,
card numbers by their check digit, phone numbers by length. Generous patterns
then propose further spans, which may overlap. Boosted trees judge them by
format and by the words before them. They learn from the proposals that a
checked format confirms; the threshold is set on documents held out from
training, so that proposals above it are nearly always confirmed ones.

All work is done by DataFrame functions. A NULL text is empty; every row keeps
its own result. Without proposals of both kinds only the fixed formats count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.tables import read_text_table

#: Patterns start at the first character of a run or where the last match ended; no text is scanned twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = r"[+(]?[0-9][0-9\x20()./-]{5,40}[0-9]|[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9.-]{1,64}"
KINDS = [*PATTERNS, "other"]

#: Most documents with proposals that are used for training, picked by a hash of their text.
MAX_TRAINING_ROWS = 4000
#: Share of the proposals above the threshold that a fixed format must confirm.
MIN_PRECISION = 0.95

FEATURES = ["length", "digits", "groups", "plus", "brackets", "dots", "dashes", "spaces", "at", "longest", "word_before", "named"]


class PersonalDataModel(NamedTuple):
    trees: GBTClassificationModel
    threshold: float


def _is_valid(kind: str, match: str) -> str:
    digits = f"regexp_replace({match}, '[^0-9]', '')"
    return {
        "email": "true",
        "ip": f"{match} rlike '^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])([.]|$)){{4}}$'",
        "card": f"length({digits}) between 12 and 19 and luhn_check({digits})",
        "phone": f"length({digits}) between 9 and 15",
        "other": "true",
    }[kind]


def _spans(kind: str, pattern: str) -> Column:
    """Start, kind number and end of each valid match, from the lengths of the matches and of the text between."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    kind_number = KINDS.index(kind)
    return F.expr(f"""aggregate(
        zip_with(split(text, '{quoted}', -1), regexp_extract_all(text, '{quoted}', 0), (g, m) -> named_struct('gap', g, 'found', m)),
        named_struct('spans', cast(array() as array<struct<start: bigint, kind: int, end: bigint>>), 'at', 0L),
        (s, x) -> named_struct(
            'spans', if(x.found is not null and {_is_valid(kind, 'x.found')}, array_append(s.spans, named_struct(
                'start', s.at + length(x.gap), 'kind', {kind_number}, 'end', s.at + length(x.gap) + length(x.found))), s.spans),
            'at', s.at + length(x.gap) + coalesce(length(x.found), 0)),
        s -> s.spans)""")


def propose(docs: DataFrame) -> DataFrame:
    """``row, doc_id``, the sorted ``base`` spans and one line for each proposal, at least one for each document."""
    text = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.select(
        "row", "doc_id", "text",
        F.array_sort(F.concat(*(_spans(k, p) for k, p in PATTERNS.items()))).alias("base"), _spans("other", PROPOSALS).alias("proposed"),
    )
    # Only a proposal's own text and the 24 characters before it go on.
    near = F.transform("proposed", lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"),
        F.substring("text", p["start"].cast("int") + 1, (p["end"] - p["start"]).cast("int")).alias("own"),
        F.substring("text", F.greatest(p["start"] - 23, F.lit(1)).cast("int"), F.least(p["start"], F.lit(24)).cast("int")).alias("before"),
    ))
    return found.select("row", "doc_id", "base", F.explode_outer(near).alias("p")).select("row", "doc_id", "base", "p.*")


def _with_features(proposals: DataFrame) -> DataFrame:
    own, before = F.coalesce("own", F.lit("")), F.coalesce("before", F.lit(""))
    count = lambda characters: F.length(F.regexp_replace(own, f"[^{characters}]", "")).cast("double")
    runs = F.split(own, "[^0-9]+")
    features = {
        "length": F.length(own).cast("double"), "digits": count("0-9"), "groups": F.size(runs).cast("double"), "plus": count("+"),
        "brackets": count("()"), "dots": count("."), "dashes": count("-"), "spaces": count(" "), "at": count("@"),
        "longest": F.array_max(F.transform(runs, F.length)).cast("double"),
        "word_before": before.rlike("[^0-9][ :=]$").cast("double"),
        "named": before.rlike("(?i)(mail|phone|tel|call|fax|card|visa|address|contact)").cast("double"),
    }
    confirmed = F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        proposals.withColumns(features).withColumn("confirmed", F.coalesce(confirmed, F.lit(False)).cast("double"))
    ).drop(*FEATURES)


def train_personal_data_model(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PersonalDataModel | None:
    """Learn which proposals are personal data; None if the sample has only one kind."""
    sample = docs.where(F.col("text").rlike("[0-9@]")).orderBy(F.xxhash64("text")).limit(max_rows)
    rows = _with_features(propose(sample).where("start is not null")).select("row", "features", "confirmed").persist()
    held = F.pmod(F.xxhash64("row"), F.lit(4)) == 0
    train = rows.where(~held)
    if train.select("confirmed").distinct().count() < 2:
        return None
    trees = GBTClassifier(labelCol="confirmed", maxIter=10, maxDepth=4, seed=7).fit(train)
    # From the highest probability down, as long as enough of the held-out proposals are confirmed.
    chance = F.round(vector_to_array("probability")[1], 2)
    bins = trees.transform(rows.where(held)).groupBy(chance.alias("chance")).agg(F.sum("confirmed").alias("good"), F.count("*").alias("n"))
    good = total = 0
    threshold = 1.01
    for r in sorted(bins.collect(), key=lambda r: -r["chance"]):
        good, total = good + r["good"], total + r["n"]
        if good >= MIN_PRECISION * total:
            threshold = max(r["chance"], 0.5)
    rows.unpersist()
    return PersonalDataModel(trees, threshold)


def find_personal_data(docs: DataFrame, model: PersonalDataModel | None) -> DataFrame:
    """``doc_id``, the ``base`` spans and all ``spans`` of each document: start, kind number and end, sorted."""
    rows = _with_features(propose(docs))
    chosen = F.lit(False)
    if model is not None:
        rows = model.trees.transform(rows)
        # What a fixed format has found already is not listed twice.
        chosen = F.col("start").isNotNull() & (F.col("confirmed") == 0) & (vector_to_array("probability")[1] >= model.threshold)
    added = F.when(chosen, F.struct("start", F.lit(KINDS.index("other")).alias("kind"), "end"))
    found = rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("base").alias("base"), F.collect_list(added).alias("added"))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", "added")).alias("spans"))


def personal_data_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the list of all personal data in each document."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    listed = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat({names}[s.kind], ':', s.start, ':', s.end)), ',')")
    count = lambda i: F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as long)")
    return find_personal_data(docs, train_personal_data_model(docs)).select(
        "doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(PATTERNS)),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
