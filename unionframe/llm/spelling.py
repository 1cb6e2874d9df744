"""Spelling variants: words one edit apart, joined by asymmetric q-chunks.

Of two words that differ by one inserted, deleted or replaced character, the
longer one gives two disjoint chunks, its first and its last half; the other one
gives its positional grams of the same size.  One edit spoils at most one of the
chunks, and moves the other by at most one place.  So words meet on equal text
with places at most one apart, and each meeting is verified by edit distance.

A chunk is half a word, so even common ones are shared by few words of nearly the
same length; what is left of the skew is one key of an equi-join, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unionframe.staging import Scratch

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
# How many times as frequent a near word must be to count as the usual form.
FORM_RATIO = 2


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; text without other letters takes the quick way."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every maximal run of letters in the texts, lower-cased: ``doc_id, word``; none for NULL text."""
    runs = F.regexp_extract_all(docs[text_column], F.lit(LETTER_RUN), 0)
    return docs.select(docs[id_column].alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def _part(word: Column, place: Column, size: Column) -> Column:
    return F.substr(word, place + 1, size)


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of words that one edit turns into each other, once.

    ``words`` has distinct ``word`` and their count ``n``.  Returns ``word, n,
    near, near_n``.
    """
    word, length, size = F.col("word"), F.char_length("word"), F.col("size")

    def keyed(spots: Column) -> DataFrame:
        spot = F.col("spot")
        found = words.select("word", "n", F.explode(spots).alias("spot")).where((spot["at"] >= 0) & (spot["size"] > 0))
        return found.select("word", "n", spot["place"].alias("place"), F.xxhash64(_part(word, spot["at"], spot["size"]), spot["place"]).alias("key"))

    def spot(at: Column, size: Column, place: Column) -> Column:
        return F.struct(at.alias("at"), size.alias("size"), place.alias("place"))

    half = F.floor(length / 2).cast("int")
    last, start = length - half, F.lit(0)
    # The partner is no longer, so a chunk keeps its place or moves one to the left.
    chunks = keyed(F.array(spot(start, half, start), spot(last, half, last), spot(last, half, last - 1)))
    # Chunks of a partner have half its length, which is this one's or one more.
    sizes = F.array_distinct(F.array(half, F.floor((length + 1) / 2).cast("int")))
    # All grams of that size but those that lie over one place from where a chunk can start.
    grams = keyed(F.flatten(F.transform(sizes, lambda q: F.transform(
        F.array_distinct(F.array(start, F.greatest(length - q - 1, start), length - q)), lambda at: spot(at, q, at)
    ))))
    a, b = chunks.alias("a"), grams.alias("b")
    longer = F.char_length("a.word") - F.char_length("b.word")
    size = F.floor(F.char_length("a.word") / 2).cast("int")
    by_first = F.col("a.place") == 0
    firsts_equal = _part(F.col("a.word"), start, size) == _part(F.col("b.word"), start, size)
    return (
        a.join(b, F.col("a.key") == F.col("b.key"))
        .where((longer == 1) | ((longer == 0) & (F.col("a.word") < F.col("b.word"))))
        # A pair that shares both chunks counts where the first ones meet.
        .where(by_first | (~firsts_equal & (F.col("a.place") == F.char_length("b.word") - size)))
        .where(F.levenshtein("a.word", "b.word", 1) == 1)
        .select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    )


def spelling_variants(words: DataFrame, word_column: str = "word") -> DataFrame:
    """Group the spellings of a corpus, given one row for each word in it.

    Words of at least five characters that occur three times take part; NULL does
    not.  Two are near if one inserted, deleted or replaced character turns one into
    the other.  Returns for each word: ``form``, its most frequent near word (the
    smallest of equals) if that is at least twice as frequent, else NULL; ``root``,
    the word where following the forms ends; ``n`` and ``form_n``, how often the two
    occur; ``n_near``, how many near words there are.  Repeated rows count as often as
    they come; other columns are ignored; no words give an empty result.
    """
    scratch = Scratch(words.sparkSession, "spelling-variants")
    word = words[word_column]
    counts = words.where(F.char_length(word) >= LEAST_LENGTH).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    counts = scratch.write(counts.where(F.col("n") >= LEAST_COUNT), "counts")

    pairs = scratch.write(near_pairs(counts), "pairs")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    usual = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    formed = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n"),
    )
    formed = scratch.write(formed, "forms")

    # Follow forms, twice as far each time; counts double at each form, so this ends soon.
    roots, step = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    roots = scratch.write(roots, "roots-0")
    while not roots.alias("r").join(roots.alias("on"), F.col("r.root") == F.col("on.word"), "left_semi").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
        step += 1
        roots = scratch.write(further, f"roots-{step}")
    result = formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
    return scratch.finish(result)
