"""Find credentials in texts: fixed formats, and strings that look random.

Fixed formats are assignments to password-like names, access key ids and long
hexadecimal strings. Other tokens of 8 characters or more are scored by two
first-order Markov models of characters, one of random strings and one of
ordinary identifiers; a token is a secret if the first explains it much better,
by the log-likelihood ratio. The shorter the token, the higher its ratio a
character must be. Both models are counted from labelled samples. Tokens
without a letter are numbers, not secrets.

A NULL text is empty. Every row keeps its own result, repeated rows included.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from glint.llm.tables import read_text_table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile("[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random"]

#: Tokens that the Markov models judge.
CANDIDATE = re.compile("(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{8,}")
#: Natural-log ratio a character at which a token counts as random,
MIN_RATIO = 0.5
#: and the least ratio of the whole token.
MIN_EVIDENCE = 8.0
#: Different tokens whose verdict a task remembers.
REMEMBERED = 1 << 17
#: Most sampled documents from which the labelled strings are taken.
SAMPLE_DOCUMENTS = 2000


class RandomStringModel:
    """Log-likelihood ratio of each pair of characters under the two models."""

    def __init__(self, random: Iterable[str], ordinary: Iterable[str]):
        self.ratio = self._model(random) - self._model(ordinary)

    @staticmethod
    def _pairs(text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(f" {text}".encode("ascii", "replace"), dtype=np.uint8)
        return codes[:-1], codes[1:]

    def _model(self, samples: Iterable[str]) -> np.ndarray:
        """Log-probability of a character after another, with one added to each count of printable pairs."""
        counts = np.zeros((128, 128))
        counts[:, 33:127] = 1
        for text in samples:
            np.add.at(counts, self._pairs(text), 1)
        return np.log(np.maximum(counts, 1e-9) / counts.sum(axis=1, keepdims=True))

    def score(self, text: str) -> float:
        """Mean log-likelihood ratio a character; positive for random strings."""
        return float(self.ratio[self._pairs(text)].mean()) if text else 0.0

    def is_random(self, token: str, min_ratio: float = MIN_RATIO) -> bool:
        return self.score(token) >= max(min_ratio, MIN_EVIDENCE / len(token))


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed formats."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return found


def label_strings(docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled samples from at most ``max_documents`` documents, picked by a hash of their text.

    Values of the fixed formats are secrets, plain words are not.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            random, ordinary = [], []
            for text in batch["text"].to_pylist():
                spans = known_secrets(text)
                random += [ASSIGNMENT.sub(r"\2", text[a:b]) for a, _, b in spans]
                rest = "".join(" " + text[a:b] for a, b in zip([0, *(s[2] for s in sorted(spans))], [*(s[0] for s in sorted(spans)), len(text)]))
                ordinary += re.findall("[A-Za-z_-]{4,}", rest)
            labels = [True] * len(random) + [False] * len(ordinary)
            yield pa.record_batch([pa.array(random + ordinary, pa.string()), pa.array(labels, pa.bool_())], names=["value", "secret"])

    # Half of the sample are documents with an assignment or a long digest, where there are any.
    likely = F.col("text").rlike("(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]|[0-9a-f]{32}")
    texts = docs.select("text", F.xxhash64("text").alias("order")).where("text is not null")
    half = max_documents // 2
    sample = texts.where(likely).orderBy("order").limit(half).union(texts.orderBy("order").limit(half))
    return sample.select("text").mapInArrow(label, "value string, secret boolean")


def train_random_string_model(samples: DataFrame) -> RandomStringModel:
    """Count both models from rows of ``value`` and ``secret``."""
    rows = samples.where("value is not null and secret is not null").groupBy("value", "secret").count().toArrow()
    secret, values = rows["secret"].to_pylist(), rows["value"].to_pylist()
    return RandomStringModel(
        [v for v, s in zip(values, secret) if s], [v for v, s in zip(values, secret) if not s]
    )


_SPAN = StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())


def secrets_in(text: str, is_random: Callable[[str], bool]) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all secrets, in order. A random token that overlaps a fixed format is not one more."""
    spans = known_secrets(text)
    base = sorted((a, b) for a, _, b in spans)
    at = reach = 0
    for m in CANDIDATE.finditer(text):
        while at < len(base) and base[at][0] < m.end():
            reach = max(reach, base[at][1])
            at += 1
        if reach <= m.start() and is_random(m[0]):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    pieces, at = [], 0
    for start, _, end in spans:
        if start >= at:
            pieces += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def _per_text(
    docs: DataFrame, model: RandomStringModel, min_ratio: float, column: str, kind: pa.DataType, schema: StructType,
    result: Callable[[str | None, list[tuple[int, int, int]]], object],
) -> DataFrame:
    """``docs`` with ``column`` set to the result for each text and its secrets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_random = lru_cache(REMEMBERED)(lambda token: model.is_random(token, min_ratio))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = (x.as_py() for x in rows["text"])
                columns = dict(zip(rows.schema.names, rows.columns))
                columns[column] = pa.array([result(t, secrets_in(t or "", is_random)) for t in texts], kind)
                yield pa.record_batch(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, schema)


def find_secrets(docs: DataFrame, model: RandomStringModel, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end of each, in code points, by start and kind.

    A random-looking token inside a span of a fixed format is not listed again.
    """
    docs = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    listed = lambda _, spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
    return _per_text(docs, model, min_ratio, "secrets", kind, StructType(list(docs.schema)).add("secrets", ArrayType(_SPAN)), listed)


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"


def secrets_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the list of all secrets in each document."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_random_string_model(label_strings(docs)))
    count = lambda kind: F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(F.expr(_listed("filter(secrets, s -> s.kind != 'random')")), 256).alias("base_sha256"),
        F.expr(_listed("secrets")).alias("spans"),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with each secret replaced by ``[secret]``; overlapping secrets are one."""
    model = train_random_string_model(label_strings(docs))
    mask = lambda text, spans: None if text is None else _masked(text, spans)
    return _per_text(docs, model, MIN_RATIO, "text", pa.string(), docs.schema, mask)
