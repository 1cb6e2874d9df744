"""Exact duplicate documents by most-significant-digit radix partitioning.

Texts are split into groups by their leading bytes, each group again by the
bytes that follow, and so on.  A group is finished once it holds one document
or its texts have ended; documents of a finished group have equal texts,
because every byte was compared.  The digits grow from level to level, so a
text of n bytes takes a logarithmic number of levels, and only texts that
still share all earlier bytes with another one are read further.

A group of copies may hold any share of the table: it is only ever counted by
a grouped aggregate, which is combined before the shuffle, and joined to its
one summary row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.staging import Scratch, maybe_broadcast
from unionframe.sources.tables import read_table

FIRST_DIGIT = 64
DIGIT_GROWTH = 32


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group rows whose texts are equal byte by byte.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    the group), ``group_size``, ``kept`` and ``text_sha256``.  NULL text counts
    as empty text.  Exactly one row of a group is kept, also where an id is
    repeated; a NULL id sorts below all others.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    texts = docs.select(
        docs[id_column].cast("long").alias("doc_id"),
        F.coalesce(docs[text_column], F.lit("")).cast("binary").alias("rest"),
    )
    first = F.substring("rest", 1, FIRST_DIGIT)
    shared = texts.groupBy(first.alias("digit")).agg(F.count("*").alias("n")).where("n > 1")
    shared = scratch.write(shared.select("digit", F.monotonically_increasing_id().alias("part")), "level-0-digits")
    level = (
        texts.withColumn("digit", first)
        .join(maybe_broadcast(shared, "octet_length(digit) + 64"), "digit", "left")
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.sha2("rest", 256).alias("text_sha256"),
            "part",
            F.when(F.col("part").isNotNull(), F.expr(f"substring(rest, {FIRST_DIGIT + 1})")).alias("rest"),
        )
    )
    level = scratch.write(level, "level-0")
    finished = [
        level.where("part IS NULL").select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
            F.lit(True).alias("kept"), "text_sha256",
        )
    ]
    level, depth, width = level.where("part IS NOT NULL"), 0, FIRST_DIGIT
    while not level.isEmpty():
        depth, width = depth + 1, width * DIGIT_GROWTH
        level, done = _split(scratch, level, depth, width)
        finished.append(done)
    return scratch.finish(reduce(DataFrame.unionByName, finished))


def _split(scratch: Scratch, level: DataFrame, depth: int, width: int) -> tuple[DataFrame, DataFrame]:
    """Split each part by its texts' next ``width`` bytes; returns the rest and the finished rows."""
    cut = level.select(
        "row", "doc_id", "text_sha256", "part",
        F.substring("rest", 1, width).alias("digit"),
        F.expr(f"substring(rest, {width + 1})").alias("rest"),
    )
    rank = F.coalesce("doc_id", F.lit(-(1 << 63)))
    groups = cut.groupBy("part", "digit").agg(
        F.count("*").alias("n"), F.max("doc_id").alias("keep_id"), F.max_by("row", rank).alias("keep_row")
    )
    groups = scratch.write(groups, f"level-{depth}-digits")
    split = (
        cut.join(groups, ["part", "digit"])
        .withColumn("ended", (F.col("n") == 1) | (F.octet_length("digit") < width))
        .select(
            "row", "doc_id", "text_sha256", F.col("keep_row").alias("part"), "ended", "keep_id",
            F.col("n").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
            F.when(~F.col("ended"), F.col("rest")).alias("rest"),
        )
    )
    split = scratch.write(split, f"level-{depth}")
    done = split.where("ended").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    return split.where("NOT ended").select("row", "doc_id", "text_sha256", "part", "rest"), done


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts among all ``documents``."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
