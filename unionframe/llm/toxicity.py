"""Toxicity of texts whose writers may have disguised their words.

Disguise is treated as a noisy channel: a writer means a word and sends it with
digits and signs for letters, letters repeated, or gaps between them.  Each
suspicious stretch becomes a lattice of what every character may stand for, and
a Viterbi search finds the likeliest word under a letter trigram model of the
corpus.  A stretch spelled letter by letter may hold several words, so it is
read both as one word and with some of its gaps as word borders.  The restored text is then scored by the words, and beginnings of
words, that set labelled toxic documents apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.llm.arrow import LETTER_BYTES, LOWER_CASE, Texts, mix, prefix_sums, span_hashes, text_slices, word_spans
from unionframe.llm.labelled import balanced_sample, fold
from unionframe.sources.tables import read_table

SAMPLE_PER_LABEL = 2500
THRESHOLD = 0.7
STEMS = (4, 5, 6)
# A feature counts if it is in this many toxic sample texts, and clearly less often in others.
LEAST_TEXTS = 6
SURE_BY = 3.0

# What a sign may stand for, besides itself where it is a letter.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "abcdefghijklmnopqrstuvwxyz",
}
_SIGNS = re.escape("".join(LOOKALIKES))
_GAPS = " ._*-"
SUSPICIOUS = re.compile(
    rf"(?<![^\s])[a-z{_SIGNS}](?:[{re.escape(_GAPS)}]+[a-z{_SIGNS}]){{2,}}(?![^\W_])"  # s t u p i d
    rf"|[a-z{_SIGNS}]*(?:[a-z][{_SIGNS}]+[a-z]|(?<![^\s])[{_SIGNS}]+[a-z]{{2}}|([a-z])\1{{2}})[a-z{_SIGNS}]*"
)
_GAP_RUN = re.compile(rf"[{re.escape(_GAPS)}]+")
_ADJOINING = re.compile(rf"[a-z{re.escape(''.join(c for c in LOOKALIKES if c not in _GAPS))}]{{2}}")
# Longer stretches hardly ever recur, so their words are not remembered.
LONGEST_KNOWN = 60
SUBSTITUTION, DROPPED = -1.0, -0.5
EDGE, OTHER = 0, 27
_SIGN_BYTES = np.zeros(256, bool)
_SIGN_BYTES[[ord(c) for c in LOOKALIKES]] = True
_GAP_BYTES = np.zeros(256, bool)
_GAP_BYTES[[ord(c) for c in _GAPS]] = True


class ToxicityModel(NamedTuple):
    letters: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    scale: np.ndarray


def letter_counts(texts: Texts) -> np.ndarray:
    """How often three letters follow one another within words, edges included."""
    data = LOWER_CASE[texts.data]
    symbols = np.where((data > 96) & (data < 123), data - 96, np.where(data > 127, OTHER, EDGE)).astype(np.int64)
    symbols = np.insert(symbols, np.repeat(texts.bounds, 2), EDGE)  # so no letters meet across texts
    triples = (symbols[:-2] * 28 + symbols[1:-1]) * 28 + symbols[2:]
    return np.bincount(triples, minlength=28**3)


def corpus_letter_counts(texts: DataFrame) -> np.ndarray:
    """``letter_counts`` of every ``text``: one partial count per task, summed in Spark."""

    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(28**3, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                counts += letter_counts(part)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["triple", "n"])

    summed = (
        texts.select("text").mapInArrow(count_letters, "triple long, n long")
        .groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    )
    return np.bincount(summed["triple"].astype(np.int64), summed["n"], 28**3)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a letter after two others."""
    counts = counts.reshape(28, 28, 28) + 0.02
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(stretch: str, letters: np.ndarray, borders: bool = False) -> str:
    """The likeliest word behind a disguised stretch of lower-case text.

    With ``borders``, gaps may also stand between words.  Time and memory grow
    linearly with the stretch.
    """
    # The best log-probability for each ending of two symbols, and how every step reached it.
    best = np.full((28, 28), -np.inf)
    best[EDGE, EDGE] = 0.0
    steps = []
    for i, char in enumerate(stretch):
        before = stretch[i - 1 : i]
        meant = char if char.isalpha() else LOOKALIKES.get(char, "")
        symbols, costs = [ord(c) - 96 for c in meant], [0.0 if c == char else SUBSTITUTION for c in meant]
        if borders and char in _GAPS:
            symbols, costs = [*symbols, EDGE], [*costs, 0.0]
        following, origins, dropped = np.full((28, 28), -np.inf), None, None
        if symbols:
            reached = best[:, :, None] + letters[:, :, symbols]
            if symbols[-1] == EDGE:
                reached[:, EDGE, -1] = -np.inf  # one border is enough
            origins = reached.argmax(axis=0).astype(np.int8)
            following[:, symbols] = reached.max(axis=0) + costs
        if char in _GAPS or before == char:
            # A run of gaps is dropped as one.
            stay = best + (0.0 if char in _GAPS and before and before in _GAPS else DROPPED)
            dropped = np.packbits(stay > following)
            following = np.maximum(stay, following)
        best = following
        steps.append((symbols, origins, dropped))
    a, b = divmod(int((best + letters[:, :, EDGE]).argmax()), 28)
    word = []
    for symbols, origins, dropped in reversed(steps):
        state = a * 28 + b
        if dropped is None or not dropped[state >> 3] >> (7 - state % 8) & 1:
            word.append(chr(b + 96) if b else " ")
            a, b = int(origins[a, symbols.index(b)]), a
    return "".join(reversed(word))


def readings(stretch: str, letters: np.ndarray) -> str:
    """What a stretch may say: one word and, where it is spelled letter by letter, several."""
    found = [restore(stretch, letters)]
    gaps = _GAP_RUN.findall(stretch)
    if gaps and not _ADJOINING.search(stretch):
        # Gaps wider than the narrowest part words; the others may.
        wider = rf"[{re.escape(_GAPS)}]{{{min(map(len, gaps)) + 1},}}"
        found += [restore(part, letters, borders=True) for part in re.split(wider, stretch) if part]
    return " ".join(found)


def _may_hide(data: np.ndarray) -> np.ndarray:
    """Bytes at which a disguised word may be under way; a quick test before the exact pattern."""
    letter, sign, gap = LETTER_BYTES[data], _SIGN_BYTES[data], _GAP_BYTES[data]
    either, found = letter | sign, np.zeros(len(data), bool)
    found[2:] = sign[1:-1] & letter[2:] | sign[:-2] & letter[1:-1] & letter[2:]
    found[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    found[2:] |= gap[:-2] & either[1:-1] & gap[2:]
    return found


def restored_words(texts: Texts, letters: np.ndarray, known: dict[str, str]) -> tuple[np.ndarray, Texts]:
    """Words behind the disguised stretches, and the text each is from."""
    starts = np.concatenate([[0], np.cumsum(_may_hide(texts.data))])
    owners, words = [], []
    for i in np.flatnonzero(starts[texts.bounds[1:]] > starts[texts.bounds[:-1]]):
        for match in SUSPICIOUS.finditer(texts.text(i).decode("utf-8", "replace")):
            stretch = match[0]
            word = known.get(stretch)
            if word is None:
                word = readings(stretch, letters)
                if len(known) > 200_000:
                    known.clear()
                if len(stretch) <= LONGEST_KNOWN:
                    known[stretch] = word
            owners.append(i)
            words.append(word.encode())
    bounds = np.cumsum([0, *map(len, words)])
    return np.array(owners, np.int64), Texts(slice(0, len(words)), np.frombuffer(b"".join(words), np.uint8), bounds)


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, with the text of each."""
    doc, start, end = word_spans(texts, LETTER_BYTES)
    sums = prefix_sums(texts.data)
    docs, hashes = [doc], [span_hashes(sums, start, end)]
    for size in STEMS:
        long = end - start > size
        docs.append(doc[long])
        hashes.append(mix(span_hashes(sums, start[long], start[long] + size) + np.uint64(size)))
    return np.concatenate(docs), np.concatenate(hashes)


def text_features(texts: Texts, letters: np.ndarray, known: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the texts as written and of what was restored."""
    texts = texts._replace(data=LOWER_CASE[texts.data])
    doc, hashes = word_features(texts)
    owners, words = restored_words(texts, letters, known)
    if len(owners):
        which, more = word_features(words)
        doc, hashes = np.concatenate([doc, owners[which]]), np.concatenate([hashes, more])
    return doc, hashes


def evidence(doc: np.ndarray, hashes: np.ndarray, n: int, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The strongest and the summed weight of each text's known features, each counted once."""
    strongest, total = np.zeros(n), np.zeros(n)
    if len(features):
        at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        hit = features[at] == hashes
        pairs = np.unique(doc[hit] * len(features) + at[hit])
        owner, weight = pairs // len(features), weights[pairs % len(features)]
        np.maximum.at(strongest, owner, weight)
        total = np.bincount(owner, weight, n)
    return np.stack([np.ones(n), strongest, np.log1p(total)], axis=1)


def fit_scale(x: np.ndarray, y: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression by Newton's method, both labels weighing the same."""
    scale, share = np.zeros(x.shape[1]), np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    for _ in range(steps):
        score = 1 / (1 + np.exp(-(x @ scale)))
        bend = (x * (share * score * (1 - score))[:, None]).T @ x + 1e-3 * np.eye(len(scale))
        scale = scale - np.linalg.solve(bend, x.T @ (share * (score - y)) + 1e-3 * scale)
    return scale


def fit_toxicity(sample: DataFrame, corpus: DataFrame) -> ToxicityModel | None:
    """Learn from ``text`` and ``label`` of the sample; None unless both labels occur.

    One pass over every ``text`` of the corpus for letter statistics, and two over
    the sample: features counted by label, and the evidence in each text.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return None
    letters = letter_model(corpus_letter_counts(corpus))

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                doc, hashes = text_features(texts, letters, known)
                label = batch.column(1)[texts.rows].to_numpy()
                order = np.lexsort((hashes, doc))
                doc, hashes = doc[order], hashes[order]
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[new].view(np.int64)), pa.array(label[doc[new]])], ["feature", "label"]
                )

    toxic, clean = (F.log((F.col(n) + 1) / (sizes[k] + 2)) for k, n in ((1, "toxic"), (0, "clean")))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    telling = (
        sample.mapInArrow(list_features, "feature long, label int")
        .groupBy("feature").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where(F.col("toxic") >= LEAST_TEXTS)
        .select("feature", (toxic - clean).alias("weight"), (toxic - clean - SURE_BY * spread).alias("least"))
        .where("least > 0").toPandas()
    )
    features = telling["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    features, weights = features[order], telling["weight"].to_numpy()[order]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                found = evidence(*text_features(texts, letters, known), len(texts.bounds) - 1, features, weights)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[texts.rows], pa.array([row.tobytes() for row in found], pa.binary())], ["label", "x"]
                )

    learnt = sample.mapInArrow(weigh, "label int, x binary").toArrow()
    x = np.frombuffer(b"".join(learnt["x"].to_pylist())).reshape(-1, 3)
    return ToxicityModel(letters, features, weights, fit_scale(x, learnt["label"].to_numpy()))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, label_column: str = "toxic", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every text of ``docs``; ``labels`` marks some ids as toxic (1) or not (0).

    Learns letter statistics from all texts, and the telling words from about
    ``SAMPLE_PER_LABEL`` documents of each label.  Returns
    ``doc_id, score`` for every row, higher where label 1 is likelier.  NULL text
    counts as empty text.  Labels that are NULL or of no document teach nothing;
    without both labels every score is 0.
    """
    known = labels.select(labels[id_column].cast("long").alias("id"), labels[label_column].cast("int").alias("label"))
    sample = balanced_sample(known, "label", "id", SAMPLE_PER_LABEL)
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    chosen = texts.join(F.broadcast(sample), texts["doc_id"] == sample["id"]).select("text", "label").persist()
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(chosen, texts))
    chosen.unpersist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, restored = shared.value, {}
        for batch in batches:
            for part in text_slices(batch.column(1)):
                scores = np.zeros(n := len(part.bounds) - 1)
                if model is not None:
                    found = evidence(*text_features(part, model.letters, restored), n, model.features, model.weights)
                    scores = 1 / (1 + np.exp(-(found @ model.scale)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.rows], pa.array(scores)], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double")


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from two of three folds of ``labels``."""
    labels = read_table(spark, tables_dir, "labels")
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), labels.where(fold("doc_id", 3) != 1))
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
