"""How much the sources of a language differ in their words.

Every source of a language, and the language as a whole, gives each of its terms a
smoothed share in billionths.  The divergence of one source from another is the sum
over all terms of ``(p - q)**2 / q``, rounded down term by term.

Sources are compared in one task for each unordered pair and range of terms.  It
co-groups both sides' sorted arrays of term numbers and counts, finds the terms of the
shorter array in the longer one by binary search, and prices in both directions the
terms that both hold and those that one holds.  Terms that neither holds all cost the
same and are only counted.  No task holds more than two arrays of ``RANGE_TERMS``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unionframe.llm.arrow import LETTER_BYTES, LOWER_CASE, digest_spans, text_slices, word_spans
from unionframe.operators.ordering import number_rows
from unionframe.sources.tables import read_table
from unionframe.staging import Scratch, maybe_broadcast

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
RANGE_TERMS = 1 << 16
_GROUP_BYTES = "64 + octet_length(lang) + octet_length(source)"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``lang, source, text``: how often each source uses a term, and in how many documents.

    Terms are runs of letters and of anything outside ASCII, with A to Z
    lower-cased.  Counts are partial: one for each few megabytes of text.
    """
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
        names = {}
        group = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups.to_pylist()], np.int64)
        langs, sources = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
        for texts in text_slices(batch.column(2), max_bytes=4 << 20):
            texts = texts._replace(data=LOWER_CASE[texts.data])
            doc, start, end = word_spans(texts, LETTER_BYTES)
            _, first, term = np.unique(digest_spans(texts.data, start, end), return_index=True, return_inverse=True)
            in_doc, n = np.unique(doc * len(first) + term, return_counts=True)
            owner = group[texts.rows][in_doc // max(len(first), 1)]
            keys, place, docs = np.unique(owner * len(first) + in_doc % max(len(first), 1), return_inverse=True, return_counts=True)
            terms = pa.array([texts.data[a:b].tobytes() for a, b in zip(start[first], end[first], strict=True)], pa.binary())
            owner = pa.array(keys // max(len(first), 1))
            yield pa.RecordBatch.from_arrays(
                [langs.take(owner), sources.take(owner), terms.take(pa.array(keys % max(len(first), 1))).cast(pa.string()),
                 pa.array(np.bincount(place, n, len(keys)).astype(np.int64)), pa.array(docs.astype(np.int64))],
                ["lang", "source", "term", "n", "docs"],
            )


def _share(n: Column | int) -> Column:
    """The smoothed share of a term used ``n`` times, in billionths; NULL in a language without terms."""
    n = F.lit(n).cast("long")
    return F.call_function("div", (n + 1) * BILLION, F.nullif(F.col("total") + F.col("terms"), F.lit(0))) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pack_terms(terms: pa.Table) -> pa.Table:
    """One source's terms of one range, in order, as a short binary."""
    place, n = terms["place"].to_numpy(), terms["n"].to_numpy()
    order = np.argsort(place)
    packed = zlib.compress(place[order].astype("<u2").tobytes() + n[order].astype("<i8").tobytes(), 1)
    return terms.slice(0, 1).select(["lang", "source", "range"]).append_column("packed", pa.array([packed], pa.binary()))


def _unpack_terms(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data = zlib.decompress(side["packed"][0].as_py()) if side.num_rows else b""
    size = len(data) // 10
    return np.frombuffer(data, "<u2", size), np.frombuffer(data, "<i8", size, 2 * size)


def compare_sources(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
    """Divergences of two sources over the terms of one range that either holds."""
    lang, a, b, _, a_size, b_size = (k.as_py() for k in key)
    (a_terms, a_n), (b_terms, b_n) = _unpack_terms(left), _unpack_terms(right)
    long, short = (a_terms, b_terms) if len(a_terms) >= len(b_terms) else (b_terms, a_terms)
    at = np.searchsorted(long, short)
    at[at == len(long)] = 0
    both = np.flatnonzero(long[at] == short) if len(short) else np.zeros(0, np.int64)
    in_a, in_b = (at[both], both) if long is a_terms else (both, at[both])

    def shares(n: np.ndarray, size: int) -> np.ndarray:
        return (n + 1) * BILLION // size + 1

    # Terms of both, then those of a only and of b only, which the other one holds 0 times.
    a_all = np.concatenate([a_n[in_a], np.delete(a_n, in_a), np.zeros(len(b_n) - len(in_b), np.int64)])
    b_all = np.concatenate([b_n[in_b], np.zeros(len(a_n) - len(in_a), np.int64), np.delete(b_n, in_b)])
    p, q = shares(a_all, a_size), shares(b_all, b_size)
    square = (p - q) ** 2
    return pa.table({"lang": [lang], "a": [a], "b": [b], "held": [len(p)], "a_from_b": [int((square // q).sum())], "b_from_a": [int((square // p).sum())]})


def source_divergence(
    docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text"
) -> DataFrame:
    """Compare the word use of all sources of a language, and name each one's telling terms.

    A term counts if at least three documents of its language hold it.  Returns
    ``lang, source, part, item, value, rank``.  In part ``pair``, ``item`` is
    another source of the language and ``value`` the source's divergence from it.
    In part ``term``, ``item`` is one of the up to 200 terms that the source uses
    more than its language does and that add most to its divergence from it.  Ranks
    go by falling value, then by item.

    NULL in any of the three columns counts as the empty string, so rows without text
    still make a source.  Each row is a document, repeated ones too.  Other columns
    are ignored; no rows give an empty result.
    """
    scratch = Scratch(docs.sparkSession, "source-divergence")
    texts = docs.select(
        *(F.coalesce(docs[c], F.lit("")).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text")))
    )
    counts = texts.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    counts = scratch.write(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")

    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS)
    kept = number_rows(scratch.write(kept.drop("docs"), "kept-terms"), ["lang", "term"], "number", first=0)
    kept = scratch.write(kept, "numbered-terms")
    held = scratch.write(counts.drop("docs").join(kept, ["lang", "term"]), "held-terms")

    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("total"), F.count("*").alias("terms"))
    langs = scratch.write(langs, "languages")
    sizes = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
        .join(langs.drop("total"), "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
    )
    groups = scratch.write(groups, "sources")
    result = _rank(_pair_values(scratch, held, groups), "pair").unionByName(_rank(_term_values(held, groups, langs), "term").where(F.col("rank") <= TOP_TERMS))
    return scratch.finish(result)


def _rank(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pair_values(scratch: Scratch, held: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each two sources of a language, in both directions."""
    size = (F.col("total") + F.col("terms")).alias("size")
    sides = groups.select("lang", "source", size, "terms", _share(0).alias("absent"))
    a = sides.select("lang", *(F.col(c).alias(n) for c, n in (("source", "a"), ("size", "a_size"), ("absent", "a_absent"))), "terms")
    b = sides.select("lang", *(F.col(c).alias(n) for c, n in (("source", "b"), ("size", "b_size"), ("absent", "b_absent"))))
    pairs = scratch.write(a.join(b, "lang").where("a < b"), "pairs")

    ranged = held.select("lang", "source", F.expr(f"number div {RANGE_TERMS}").alias("range"), (F.col("number") % RANGE_TERMS).cast("int").alias("place"), "n")
    arrays = ranged.groupBy("lang", "source", "range").applyInArrow(_pack_terms, "lang string, source string, range long, packed binary")
    arrays = scratch.write(arrays, "term-arrays")
    tasks = maybe_broadcast(pairs.drop("terms", "a_absent", "b_absent"), "64 + octet_length(lang) + octet_length(a) + octet_length(b)")
    keys = ["lang", "a", "b", "range", "a_size", "b_size"]

    def side(name: str) -> DataFrame:
        found = arrays.withColumnRenamed("source", name).join(tasks, ["lang", name])
        # New columns for each side, so that the two can be told apart.
        return found.select(*(F.col(c).alias(c) for c in (*keys, "packed"))).groupBy(*keys)

    priced = side("a").cogroup(side("b")).applyInArrow(
        compare_sources, "lang string, a string, b string, held long, a_from_b long, b_from_a long"
    )
    priced = priced.groupBy("lang", "a", "b").agg(*(F.sum(c).alias(c) for c in ("held", "a_from_b", "b_from_a")))

    def value(priced_terms: str, p: str, q: str) -> Column:
        absent = F.col("terms") - F.coalesce("held", F.lit(0))
        return F.coalesce(F.col(priced_terms), F.lit(0)) + F.coalesce(absent * _divergence(F.col(p), F.col(q)), F.lit(0))

    ways = F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item"), value("a_from_b", "a_absent", "b_absent").alias("value")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"), value("b_from_a", "b_absent", "a_absent").alias("value")),
    )
    return pairs.join(priced, ["lang", "a", "b"], "left").select("lang", F.explode(ways).alias("way")).select("lang", "way.*")


def _term_values(held: DataFrame, groups: DataFrame, langs: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each term that a source uses more than its language."""
    in_lang = held.join(maybe_broadcast(langs, "32 + octet_length(lang)"), "lang").withColumn("q", _share(F.col("lang_n"))).drop("total", "terms")
    both = in_lang.join(maybe_broadcast(groups, _GROUP_BYTES), ["lang", "source"]).withColumn("p", _share(F.col("n")))
    return both.where("p > q").select("lang", "source", F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of ``documents`` within their languages."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
