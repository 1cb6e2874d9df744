"""Removal of passages that an earlier document already holds.

A passage repeats if some run of 50 words also starts in a document with a
smaller id.  All such words are found, to the word, without comparing documents:

1. Every run of 50 words has one telling phrase of 8 words, the least of its
   phrases under a random order.  Equal runs have equal telling phrases, so only
   phrases that tell in two different texts can lead to a repeated passage.
2. Documents are dealt out in shards of bounded size, and each confirmed phrase
   goes to the shards of the documents it was seen in.  A shard compiles its
   phrases into an Aho-Corasick automaton and streams its documents through it to
   locate every occurrence.
3. Runs whose telling phrase was located are hashed whole, and the least document
   id of each run's hash settles which words go.

Texts with equal words are one text: of these, only the document with the
smallest id takes part, and the others repeat it from end to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.llm.arrow import MULTIPLIER, Texts, Words, mix, powers, split_words, text_slices
from unionframe.sources.tables import read_table
from unionframe.staging import Scratch, maybe_broadcast

PASSAGE_WORDS = 50
PHRASE_WORDS = 8
SHARD_WORDS = 2_000_000
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_NOTHING = hashlib.sha256(b"").hexdigest()


def letters_of_words(words: Words) -> np.ndarray:
    """One 16-bit letter for each word, so that a phrase is a short string of letters."""
    return (words.hashes % np.uint64(0xD600) + np.uint64(0x100)).astype("<u2")


def telling_phrases(words: Words, letters: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of ``size`` words of one text: its start, and where its telling phrase starts."""
    runs, phrases = len(letters) - size + 1, len(letters) - PHRASE_WORDS + 1
    if runs <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.zeros(phrases, np.uint64)
    for i in range(PHRASE_WORDS):
        order = order * np.uint64(MULTIPLIER) + letters[i : phrases + i]
    # The place in the low bits finds the phrase again; of equal phrases the first one tells.
    place = np.uint64(max(phrases - 1, 1).bit_length())
    least = mix(order) >> place << place | np.arange(phrases, dtype=np.uint64)
    width, reach = 1, size - PHRASE_WORDS + 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < reach:
        least = np.minimum(least[: -(reach - width)], least[reach - width :])
    start = np.flatnonzero(words.doc[:runs] == words.doc[size - 1 :])
    return start, (least[start] & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)


def run_hashes(words: Words, start: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of runs of ``size`` words."""
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * powers(MULTIPLIER, len(words.hashes)), out=sums[1:])
    return mix((sums[start + size] - sums[start]) * powers(_INVERSE, len(sums))[start])


def _kept(text: bytes) -> str:
    return hashlib.sha256(b" ".join(text.split())).hexdigest()


def _ends(owner: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)


def repeated_passages(
    docs: DataFrame, passage_words: int = PASSAGE_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every word that lies in a run already started in a document of smaller id.

    Words stand between ASCII white space.  Runs are judged on the texts as they
    come in.  Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text`` for
    every input row; ``kept_text`` holds the kept words joined by single spaces, or
    NULL where nothing was removed.  NULL text has no words.  Rows that repeat an
    id do not repeat each other.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                n, words = len(part.bounds) - 1, split_words(part)
                letters = letters_of_words(words)
                at = np.unique(telling_phrases(words, letters, passage_words)[1])
                phrases = np.lib.stride_tricks.sliding_window_view(letters, PHRASE_WORDS)[at] if len(at) else letters[:0]
                pairs = np.ascontiguousarray(phrases).view(np.int64).reshape(-1, 2)
                ends = _ends(words.doc[at], n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows], pa.array(np.bincount(words.doc, minlength=n)),
                     pa.array([_kept(part.text(i)) for i in range(n)]),
                     pa.ListArray.from_arrays(ends, pa.array(pairs[:, 0])), pa.ListArray.from_arrays(ends, pa.array(pairs[:, 1]))],
                    ["doc_id", "n_words", "words_sha256", "a", "b"],
                )

    rows = texts.mapInArrow(summarise, "doc_id long, n_words long, words_sha256 string, a array<long>, b array<long>")
    rows = scratch.write(rows, "summaries")
    copies = rows.groupBy("words_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = scratch.write(copies.drop("n"), "copies")
    rows = rows.join(maybe_broadcast(copies, "96"), "words_sha256", "left")

    # Confirm: phrases that tell in two different texts.
    phrases = rows.where("first_id IS NULL OR first_id = doc_id").select(
        "doc_id", F.xxhash64("words_sha256").alias("text"), F.explode(F.arrays_zip("a", "b")).alias("p")
    ).select("doc_id", "text", "p.a", "p.b")
    confirmed = phrases.groupBy("a", "b").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low < high")
    confirmed = maybe_broadcast(scratch.write(confirmed.select("a", "b"), "confirmed-phrases"), "32")
    seen = scratch.write(phrases.join(confirmed, ["a", "b"]).select("doc_id", "a", "b"), "seen-phrases")

    # Locate: each shard's phrases first, then its documents.
    size = rows.agg(F.sum("n_words")).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, -(-size // SHARD_WORDS)))).alias("shard")
    holders = scratch.write(seen.select("doc_id").distinct(), "holders")
    stream = (
        seen.select(shard, "a", "b").distinct()
        .select("shard", "a", "b", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"))
        .unionByName(texts.join(maybe_broadcast(holders, "16"), "doc_id").select(shard, "doc_id", "text"), allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.col("a").isNull())
    )

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton = None, None
        for batch in batches:
            shards, a = batch.column(0).to_numpy(), batch.column(1)
            is_text = a.is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(shards * 2 + is_text, prepend=-1))
            for low, high in zip(cuts, [*cuts[1:], len(shards)], strict=True):
                part = batch.slice(low, high - low)
                if shards[low] != current:
                    current, automaton = shards[low], ahocorasick.Automaton()
                if not is_text[low]:
                    pairs = np.column_stack([part.column(1).to_numpy(), part.column(2).to_numpy()])
                    for phrase in pairs:
                        automaton.add_word(phrase.tobytes().decode("utf-16-le"), 0)
                else:
                    if automaton.kind == ahocorasick.TRIE:
                        automaton.make_automaton()
                    for texts_part in text_slices(part.column(4)):
                        yield _located_runs(texts_part, part.column(3), automaton, passage_words)

    runs = stream.mapInArrow(
        locate, "doc_id long, text string, words_sha256 string, starts array<int>, hashes array<long>"
    ).where(F.size("starts") > 0)
    runs = scratch.write(runs.withColumn("row", F.monotonically_increasing_id()), "located-runs")

    # Settle: the least document of every run.
    each = runs.select("row", "doc_id", F.explode(F.arrays_zip("starts", "hashes")).alias("r")).select(
        "row", "doc_id", F.col("r.starts").alias("start"), F.col("r.hashes").alias("run")
    )
    first = each.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    first = scratch.write(first.select("run", "first"), "repeated-runs")  # grows with the corpus: never broadcast
    repeated = each.join(first, "run").where("first < doc_id").groupBy("row").agg(F.collect_list("start").alias("starts"))
    repeated = scratch.write(repeated, "repeated-starts")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, starts in zip(batch.column(2), batch.column(3), strict=True):
                words = text.as_py().encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts.values.to_numpy(), 1)
                np.add.at(change, starts.values.to_numpy() + passage_words, -1)
                stays = np.cumsum(change[:-1]) == 0
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stays)]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "words_sha256", "n_removed", "kept_text"],
            )

    changed = runs.select("row", "doc_id", "words_sha256", "text").join(repeated, "row").select(
        "doc_id", "words_sha256", "text", "starts"
    ).mapInArrow(remove, "doc_id long, words_sha256 string, n_removed long, kept_text string")
    changed = changed.groupBy("doc_id", "words_sha256").agg(F.max("n_removed").alias("cut"), F.max("kept_text").alias("rest"))
    changed = scratch.write(changed, "changed")

    copy = (F.col("first_id") < F.col("doc_id")) & (F.col("n_words") >= passage_words)
    kept = F.when(copy, F.lit("")).otherwise(F.col("rest"))
    result = rows.join(changed, ["doc_id", "words_sha256"], "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.lit(_NOTHING)).when(F.col("rest").isNotNull(), F.sha2(F.col("rest"), 256))
        .otherwise(F.col("words_sha256")).alias("kept_sha256"),
        kept.alias("kept_text"),
    )
    return scratch.finish(result)


def _located_runs(texts: Texts, ids: pa.Array, automaton: ahocorasick.Automaton, passage_words: int) -> pa.RecordBatch:
    """Runs whose telling phrase the automaton finds, by text."""
    n, words = len(texts.bounds) - 1, split_words(texts)
    letters = letters_of_words(words)
    found = np.zeros(len(letters) + 1, bool)
    found[[end - PHRASE_WORDS + 1 for end, _ in automaton.iter(letters.tobytes().decode("utf-16-le"))]] = True
    start, phrase = telling_phrases(words, letters, passage_words)
    start = start[found[phrase]]
    ends = _ends(words.doc[start], n)
    first_word = np.searchsorted(words.doc, np.arange(n))
    return pa.RecordBatch.from_arrays(
        [ids[texts.rows], pa.array([texts.text(i).decode() for i in range(n)], pa.string()),
         pa.array([_kept(texts.text(i)) for i in range(n)]),
         pa.ListArray.from_arrays(ends, pa.array((start - first_word[words.doc[start]]).astype(np.int32))),
         pa.ListArray.from_arrays(ends, pa.array(run_hashes(words, start, passage_words).view(np.int64)))],
        ["doc_id", "text", "words_sha256", "starts", "hashes"],
    )


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all ``documents`` once passages of earlier ones are gone."""
    return repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")
