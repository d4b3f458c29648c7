"""Compare the vocabulary of a corpus's sources, language by language.

Tasks split texts into terms and count them with Arrow's compute functions.
Spark adds the counts up and deals the terms of each language into shards:
columns of terms, sources and counts. A term stays if at least 3 documents of
its language hold it. From the shards follow, for each source,

* how far its shares of the terms are from those of every other source, as a
  chi-square sum over all terms (``part`` is 'pair'), and
* the terms that it uses more than its language does (``part`` is 'term').

Shares are whole numbers of billionths with one added to each count, so all
results are exact and do not depend on how the work is split.

NULL texts, languages and sources count as ''. Each row is a document of its
own, also when its id or text is repeated. A source without terms has the same
share of every term. Each source gets a row for every other source of its
language, so the result is meant for thousands of sources, not for millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from glint.llm.tables import read_text_table
from glint.llm.words import text_chunks
from glint.session import Workspace

#: All ASCII characters but lower-case letters, once A-Z are in lower case.
SEPARATORS = r"[\x00-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
#: Text whose terms are counted at a time, in bytes.
COUNTED_AT_ONCE = 4 << 20
#: Shares of terms by source that are compared at a time.
CELLS = 1 << 20

_COUNTS = pa.schema([*((k, pa.string()) for k in ("lang", "source", "term")), ("n", pa.int64()), ("docs", pa.int64())])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term stands in the texts of each language and source, and in how many of them."""
    for batch in batches:
        for chunk in text_chunks(batch["text"], COUNTED_AT_ONCE):
            rows = batch.slice(chunk.first, chunk.rows)
            split = pc.split_pattern_regex(pc.ascii_lower(rows["text"].cast(pa.large_string())), SEPARATORS)
            terms = split.flatten().dictionary_encode()
            table = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices})
            table = table.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            lang, source = (rows[k].dictionary_encode() for k in ("lang", "source"))
            table = pa.table({
                "lang": lang.indices.take(table["row"].combine_chunks()),
                "source": source.indices.take(table["row"].combine_chunks()),
                "term": table["term"], "n": table["count_all"],
            })
            table = table.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            table = table.sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()
            decoded = [x.dictionary.take(table[k].combine_chunks()) for k, x in (("lang", lang), ("source", source), ("term", terms))]
            counts = pa.table([*decoded, table["n_sum"], table["n_count"]], names=["lang", "source", "term", "n", "docs"])
            # Texts that begin or end with a separator have an empty piece there.
            counts = counts.filter(pc.not_equal(counts["term"], ""))
            yield from counts.cast(_COUNTS).to_batches()


_SHARD = "lang string, terms array<string>, term array<int>, source array<string>, n array<long>"


def _shards(counts: DataFrame, min_documents: int) -> DataFrame:
    """Terms of a language in order, and their counts: ``n[i]`` times ``terms[term[i]]`` in ``source[i]``."""

    def gather(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        terms = table["term"].combine_chunks().dictionary_encode()
        code = terms.indices.to_numpy()
        held = np.zeros(len(terms.dictionary), dtype=np.int64)
        np.add.at(held, code, table["docs"].to_numpy())
        order = pc.sort_indices(terms.dictionary).to_numpy()
        order = order[held[order] >= min_documents]
        place = np.full(len(held), -1)
        place[order] = np.arange(len(order))
        keep = place[code] >= 0
        values = {
            "lang": table["lang"][0].as_py(), "terms": terms.dictionary.take(pa.array(order)), "term": pa.array(place[code][keep], pa.int32()),
            "source": table["source"].combine_chunks().filter(pa.array(keep)), "n": table["n"].combine_chunks().filter(pa.array(keep)),
        }
        one_row = lambda v: pa.array([v]) if isinstance(v, str) else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
        return pa.table({k: one_row(v) for k, v in values.items()})

    n_shards = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.xxhash64("term"), F.lit(n_shards)).alias("shard")
    return counts.groupBy("lang", shard).applyInArrow(gather, _SHARD)


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(a billion times (count + 1) / total), three digits at a time so that no product is too large."""
    share, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare(top_terms: int, cells: int):
    """Each shard's part of the distances between sources, and its best terms of each source."""

    def one_shard(
        lang: str, sources: list[str], totals: np.ndarray, n_terms: int,
        terms: pa.Array, term: np.ndarray, source: np.ndarray, n: np.ndarray,
    ) -> pa.RecordBatch:
        size = len(sources)
        totals = totals + n_terms
        distance = np.zeros((size, size), dtype=np.int64)
        found = []
        order = np.argsort(term, kind="stable")
        term, source, n = term[order], source[order], n[order]
        step = max(cells // size, 1)
        for first in range(0, len(terms), step):
            a, b = np.searchsorted(term, [first, first + step])
            counts = np.zeros((min(step, len(terms) - first), size), dtype=np.int64)
            counts[term[a:b] - first, source[a:b]] = n[a:b]
            shares = _shares(counts, totals)
            for s in range(size):
                distance[s] += _distance(shares[:, s : s + 1], shares).sum(axis=0)
            usual = _shares(counts.sum(axis=1, keepdims=True), totals.sum() - (size - 1) * n_terms)
            at, s = np.nonzero((counts > 0) & (shares > usual))
            found.append((s, at + first, _distance(shares[at, s], usual[at, 0])))
        s, at, value = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        best = np.lexsort((at, -value, s))
        s, at, value = s[best], at[best], value[best]
        best = np.arange(len(s)) - np.searchsorted(s, s) < top_terms
        s, at, value = s[best], at[best], value[best]
        ends = pa.array(np.searchsorted(s, np.arange(size + 1)), pa.int32())
        return pa.record_batch([
            pa.array([lang] * size, pa.string()), pa.array(sources, pa.string()), pa.array(np.arange(size), pa.int32()),
            pa.ListArray.from_arrays(pa.array(np.arange(size + 1) * size, pa.int32()), pa.array(distance.reshape(-1))),
            pa.ListArray.from_arrays(ends, terms.take(pa.array(at))), pa.ListArray.from_arrays(ends, pa.array(value)),
        ], names=["lang", "source", "own", "distances", "terms", "values"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch[k][i] for k in batch.schema.names}
                sources = row["sources"].as_py()
                source = pc.index_in(row["source"].values, value_set=pa.array(sources, pa.string())).to_numpy()
                totals, term, n = (row[k].values.to_numpy() for k in ("totals", "term", "n"))
                yield one_shard(row["lang"].as_py(), sources, totals, row["n_terms"].as_py(), row["terms"].values, term, source, n)

    return compare


def _add_up(table: pa.Table) -> pa.Table:
    """One source's distances to the others, which go by their numbers, and its terms from all shards."""
    table = table.combine_chunks()
    distance = sum(row.values.to_numpy() for row in table["distances"])
    others = np.flatnonzero(np.arange(len(distance)) != table["own"][0].as_py())
    terms, values = (table[k].combine_chunks().flatten() for k in ("terms", "values"))
    rows = len(others) + len(terms)
    return pa.table({
        "lang": pa.array([table["lang"][0].as_py()] * rows, pa.string()), "source": pa.array([table["source"][0].as_py()] * rows, pa.string()),
        "part": pa.array(["pair"] * len(others) + ["term"] * len(terms), pa.string()),
        "other": pa.concat_arrays([pa.array(others, pa.int32()), pa.nulls(len(terms), pa.int32())]),
        "term": pa.concat_arrays([pa.nulls(len(others), pa.string()), terms]), "value": pa.concat_arrays([pa.array(distance[others]), values]),
    })


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, cells: int = CELLS) -> DataFrame:
    """``lang, source, part, item, value, rank``: the distance of each source to the others, and its ``top_terms`` most typical terms."""
    spark = docs.sparkSession
    texts = docs.select(*(F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in ("lang", "source", "text")))
    counts = texts.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    space = Workspace(spark, "source_divergence")
    shards = space.write(_shards(counts, min_documents), "shards")

    pairs = F.explode(F.arrays_zip("source", "n")).alias("x")
    totals = shards.select("lang", pairs).groupBy("lang", "x.source").agg(F.sum("x.n").alias("total"))
    kept = shards.groupBy("lang").agg(F.sum(F.size("terms")).cast("long").alias("n_terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    listed = F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))))
    langs = groups.groupBy("lang").agg(listed.alias("x")).join(kept, "lang", "left")
    langs = space.write(langs.select("lang", F.col("x.source").alias("sources"), F.col("x.total").alias("totals"), F.coalesce("n_terms", F.lit(0)).alias("n_terms")), "langs")

    # A shard without terms for each language, so that languages that keep none have their pairs too.
    none = langs.select("lang", *(F.expr(f"cast(array() as {kind})").alias(k) for k, kind in shards.dtypes[1:]))
    # Each shard gives one row for each source, however many others there are.
    found = shards.unionByName(none).join(langs, "lang").mapInArrow(
        _compare(top_terms, cells), "lang string, source string, own int, distances array<long>, terms array<string>, values array<long>"
    )
    found = found.groupBy("lang", "source").applyInArrow(_add_up, "lang string, source string, part string, other int, term string, value long")
    named = F.posexplode("sources").alias("other", "name")
    found = found.join(langs.select("lang", named), ["lang", "other"], "left")
    found = found.select("lang", "source", "part", F.coalesce("name", "term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def divergence_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of the documents differ in their words."""
    return audit_sources(read_text_table(spark, root, "documents"))
