"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it kept,
with the columns of ``documents``; the last one returns the packed pieces.  Every
stage works on what its predecessor left, read back from a table.  A document is
known by its ``doc_id``; further columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.llm.exact_dedup import exact_duplicates
from unionframe.llm.labelled import fold
from unionframe.llm.language import UNDETERMINED, identify_languages
from unionframe.llm.packing import VOCABULARY, pack_documents
from unionframe.llm.passages import repeated_passages
from unionframe.llm.similar import similar_documents
from unionframe.sources.tables import read_table
from unionframe.staging import Scratch, maybe_broadcast


def _with_decisions(docs: DataFrame, decisions: DataFrame, row_bytes: str | None, how: str = "inner") -> DataFrame:
    """Put one decision per document beside it, as a struct ``__decided``.

    ``row_bytes`` sizes a decision for broadcast; None, for decisions that carry text, never broadcasts.
    """
    stored = Scratch(docs.sparkSession, "decisions").write(decisions, "by-document")
    stored = (maybe_broadcast(stored, row_bytes) if row_bytes else stored).select(F.col("doc_id").alias("__id"), F.struct("*").alias("__decided"))
    return docs.join(stored, docs["doc_id"].eqNullSafe(F.col("__id")), how)


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; documents without any language go."""
    found = identify_languages(docs, docs.where(fold("doc_id", 4) != 2))
    found = found.where(F.col("lang_pred") != UNDETERMINED).groupBy("doc_id").agg(F.min("lang_pred").alias("lang"))
    decided = _with_decisions(docs, found, "48")
    return decided.withColumn("lang", F.col("__decided.lang")).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those with equal texts, and one row of repeated rows."""
    groups = exact_duplicates(docs)
    rows = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.collect_set(F.when(F.col("kept"), F.col("text_sha256"))).alias("kept"))
    decided = _with_decisions(docs, rows.where(F.size("kept") > 0), "128")
    text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    single = decided.where(F.col("__decided.rows") == 1)
    repeated = decided.where((F.col("__decided.rows") > 1) & F.array_contains("__decided.kept", text))
    return single.select(docs.columns).unionByName(repeated.select(docs.columns).dropDuplicates(["doc_id", "text"]))


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    classes = similar_documents(docs).where("doc_id <=> class_id").select("doc_id").distinct()
    return _with_decisions(docs, classes, "24").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    cut = repeated_passages(docs).where("kept_text IS NOT NULL").groupBy("doc_id").agg(F.max("kept_text").alias("text"))
    decided = _with_decisions(docs, cut, None, "left")
    rest = F.col("__decided.text")
    changed = decided.where(rest.isNull() | (rest != "")).withColumns(
        {"text": F.coalesce(rest, docs["text"]), "n_chars": F.when(rest.isNull(), docs["n_chars"]).otherwise(F.length(rest))}
    )
    return changed.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all remaining documents in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", keep_identified),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, tables_dir), f"{i + 1}-{name.replace(' ', '-')}")
    return docs
