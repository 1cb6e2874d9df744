"""Packing tokenised documents into training sequences of fixed length.

How well documents pack depends only on how many pieces there are of each
length.  That histogram has at most as many bins as a sequence has tokens, so
it fits the driver at any corpus size, and so does the plan made from it:

1. The configuration linear program chooses how often to use each way of
   filling a sequence.  It is solved in phases by multiplicative weights:
   lengths that lag behind their demand get dearer, those ahead get cheaper,
   and a knapsack dynamic program finds the most valuable filling around each
   length at these prices, with no more pieces of a length than there are.
2. Rounding takes each full filling a whole number of times, as long as pieces
   of its lengths remain.  What is left is solved and rounded again.
3. The last few pieces, which fill no sequence, go where they fit best.

Pieces are then numbered within their length and look up their place in the
plan.  Numbering needs no sort: each task counts its own pieces, and only the
counts are summed over tasks.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unionframe.staging import Scratch, maybe_broadcast
from unionframe.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PHASES = 6
PRICE_STEP = 6.0
# Fillings whose prices differ by less than this share are equally good.
ALMOST = 1e-3
# Largest share of a sequence that a full filling leaves free.
MOST_WASTE = 0.002
# Share of all pieces that is too small to solve again.
REMAINDER = 0.1
# Recent words that a worker remembers; as many older ones stay until it is full.
REMEMBERED_WORDS = 700_000

Filling = tuple[tuple[int, int], ...]  # (length, pieces of it), longest first


def knapsack(prices: np.ndarray) -> np.ndarray:
    """For each room, the highest total price of pieces that fit into it.

    ``prices[n]`` is the price of a piece of ``n`` tokens, 0 where there is none.
    """
    lengths = np.flatnonzero(prices)
    values = prices[lengths]
    best = np.zeros(len(prices))
    for room, fits in enumerate(np.searchsorted(lengths, np.arange(len(prices)), side="right")):
        if fits:
            best[room] = max(best[room - 1], (values[:fits] + best[room - lengths[:fits]]).max())
    return best


def _filling(first: int, lengths: np.ndarray, values: np.ndarray, best: np.ndarray, copies: np.ndarray) -> dict[int, int]:
    """The most valuable filling around a piece of ``lengths[first]``, as slots by position in ``lengths``.

    It uses each length at most ``copies`` times.  Of almost equal choices the
    longest piece goes in, because short ones find room anywhere.
    """
    free, slots, at = copies.copy(), defaultdict(int), first
    room = len(best) - 1
    while True:
        slots[at] += 1
        free[at] -= 1
        room -= int(lengths[at])
        fits = np.searchsorted(lengths, room, side="right")
        totals = (values[:fits] + best[room - lengths[:fits]]) * (free[:fits] > 0)
        most = totals.max(initial=0.0)
        if not most:
            return slots
        at = int(np.flatnonzero(totals >= most * (1 - ALMOST))[-1])


def _waste(filling: Filling, capacity: int) -> float:
    return 1 - sum(n * slots for n, slots in filling) / capacity


def solve_configurations(demand: np.ndarray) -> dict[Filling, float]:
    """How often to use each filling so that every length's demand is covered exactly.

    Each phase covers an equal share of every demand.  Lengths that only fit
    badly wait for the next phase, where they are dearer and so choose first.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    wanted, covered, amounts = demand[lengths], np.zeros(len(lengths)), defaultdict(float)
    for phase in range(1, PHASES + 1):
        ahead = covered / wanted - (phase - 1) / PHASES
        prices = np.zeros(capacity + 1)
        prices[lengths] = values = lengths / capacity * np.exp(-PRICE_STEP * ahead)
        best = knapsack(prices)
        lacking = wanted * phase / PHASES - covered
        copies = np.where(lacking > 1e-9 * wanted, wanted, 0)
        for first in range(len(lengths) - 1, -1, -1):
            while copies[first]:
                there = np.flatnonzero(copies)
                slots = _filling(int(np.searchsorted(there, first)), lengths[there], values[there], best, copies[there])
                filling = tuple(sorted(((int(lengths[there[i]]), n) for i, n in slots.items()), reverse=True))
                if phase < PHASES and _waste(filling, capacity) > MOST_WASTE:
                    break
                at, n = there[list(slots)], np.array(list(slots.values()))
                amount = (lacking[at] / n).min()
                amounts[filling] += amount
                lacking[at] -= amount * n
                covered[at] += amount * n
                copies[at[lacking[at] <= 1e-9 * wanted[at]]] = 0
    return amounts


def round_configurations(amounts: dict[Filling, float], left: np.ndarray) -> list[tuple[int, Filling]]:
    """Whole numbers of full fillings, most used first, for which ``left`` has the pieces; takes those out of it."""
    plan = []
    for filling, amount in sorted(amounts.items(), key=lambda x: -x[1]):
        copies = min(max(1, int(amount + 1e-6)), *(int(left[n]) // slots for n, slots in filling))
        if copies and _waste(filling, len(left) - 1) <= MOST_WASTE:
            plan.append((copies, filling))
            for n, slots in filling:
                left[n] -= copies * slots
    return plan


def _best_fit(left: np.ndarray) -> list[tuple[int, Filling]]:
    """Best fit, longest first, for all pieces of a length at once."""
    capacity = len(left) - 1
    rooms: list[int] = []  # distinct free rooms, in order
    alike: dict[int, list[tuple[int, Filling]]] = {}  # by free room

    def put(copies: int, filling: Filling) -> None:
        room = capacity - sum(n * slots for n, slots in filling)
        if room not in alike:
            alike[room] = []
            insort(rooms, room)
        alike[room].append((copies, filling))

    for length in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[length])
        while pieces:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                copies, filling = alike[room].pop()
                if not alike[room]:
                    del alike[room], rooms[at]
            else:
                room, copies, filling = capacity, pieces, ()
            slots = min(room // length, pieces)
            used = min(copies, pieces // slots)
            put(used, (*filling, (length, slots)))
            if copies > used and filling:
                put(copies - used, filling)
            pieces -= used * slots
    return [x for group in alike.values() for x in group]


def plan_sequences(demand: np.ndarray) -> list[tuple[int, Filling]]:
    """Fillings and how often each is used; ``demand[n]`` counts pieces of ``n`` tokens."""
    left, plan = demand.astype(np.int64), []
    while left.sum() > REMAINDER * demand.sum():
        placed = round_configurations(solve_configurations(left), left)
        if not placed:
            break
        plan += placed
    return plan + _best_fit(left)


def _places(plan: list[tuple[int, Filling]]) -> dict[str, np.ndarray]:
    """The plan by length: runs of piece numbers that share a filling."""
    runs, numbered, sequence = [], defaultdict(int), 0
    for copies, filling in plan:
        offset = 0
        for length, slots in filling:
            runs.append((length, numbered[length], slots, sequence, offset))
            numbered[length] += copies * slots
            offset += length * slots
        sequence += copies
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "number", "slots", "sequence", "offset"), columns, strict=True))


class WordTokenizer:
    """Token ids of whole texts, asking the library once for each distinct word.

    The vocabulary turns white space into plain spaces and drops it, and no
    token reaches across it, so the ids of a text are those of its words.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            # Case is dropped and ASCII letters never join a closing mark, so most new words are known ones.
            if word.isascii() and word[-1] in ",." and word[-2:-1].isalpha():
                ids = self._known(word[:-1]) + self._known(word[-1])
            elif word.isascii() and not word.islower() and word != word.lower():
                ids = self._known(word.lower())
            else:
                ids = self._ids(word)
        if len(self._recent) >= REMEMBERED_WORDS:
            self._older, self._recent = self._recent, {}
        if len(word) <= 64:
            self._recent[word] = ids
        return ids

    def _known(self, word: str) -> bytes:
        return self._recent.get(word) or self._word(word)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(x in text for x in ("\x1c", "\x1d", "\x1e", "\x1f", *self._special)):
            return self._ids(text)  # Python splits at these four, the vocabulary doesn't
        recent, new = self._recent.get, self._word
        return b"".join([recent(word) or new(word) for word in text.split()])


@lru_cache(maxsize=2)
def _tokenizer(file_name: str) -> WordTokenizer:
    """One tokenizer per worker process, kept between tasks."""
    return WordTokenizer(SparkFiles.get(file_name))


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_OF_DOCUMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and give each piece a place in a training sequence.

    A document is its ids and ``end_token``; only documents longer than a
    sequence are cut, into full sequences and a last piece.  Returns ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset`` for each piece.  NULL
    text counts as empty and still yields its end token; repeated rows are
    packed as often as they occur; other columns are ignored.  ``vocabulary`` is
    the path of a ``tokenizers`` file, readable on the driver.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = _tokenizer(name), TaskContext.get().partitionId()
        seen = [0] * (sequence_tokens + 1)
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokenizer.encode(value.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    part = ids[at : at + 4 * sequence_tokens]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
         ("ids_crc32", pa.int64()), ("task", pa.int32()), ("number", pa.int64())]
    )
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    pieces = texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    )
    pieces = scratch.write(pieces, "pieces")

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = scratch.write(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "counts")
    demand = np.zeros(sequence_tokens + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        demand[row.length] = row.n
    places = spark.sparkContext.broadcast(_places(plan_sequences(demand)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = places.value
        keys = runs["length"] << 48 | runs["number"]
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (3, 5))
            run = np.searchsorted(keys, length << 48 | number, side="right") - 1
            copy, slot = np.divmod(number - runs["number"][run], runs["slots"][run])
            sequence, offset = runs["sequence"][run] + copy, runs["offset"][run] + slot * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    numbered = pieces.join(maybe_broadcast(counts.drop("n"), "64"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number")
    )
    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences; the vocabulary's folder is in ``TOKENIZER_DIR``."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
