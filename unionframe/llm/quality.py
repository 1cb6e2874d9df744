"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, yet it is usually a part of one that makes
it bad.  Every passage of 64 words is described by a few measures of its make-up and
encoded; gated attention, learnt from the documents' labels alone, weighs the
passages, and the weighted sum of their encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.llm.arrow import Texts, split_words, text_slices
from unionframe.llm.labelled import balanced_sample, fold
from unionframe.sources.tables import read_table

PASSAGE_WORDS = 64
SAMPLE_PER_LABEL = 2500
ENCODING, HIDDEN = 16, 8

# A class for each ASCII mark, and one each for lower case, capitals, digits, white space and the rest.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.full(256, 4, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[:33] = 0, 1, 2, 3
_CLASS[_MARKS] = np.arange(5, 5 + len(_MARKS))
CLASSES = 5 + len(_MARKS)
MEASURES = CLASSES + 4


def passage_measures(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every passage, and the text that each belongs to.

    A text without words has one passage, whose measures are all 0.
    """
    words, n = split_words(texts), len(texts.bounds) - 1
    per_text = np.bincount(words.doc, minlength=n)
    passages = np.maximum(-(-per_text // PASSAGE_WORDS), 1)
    first_passage = np.cumsum(passages) - passages
    owner = np.repeat(np.arange(n), passages)
    measures = np.zeros((len(owner), MEASURES), np.float32)
    if not len(words.doc):
        return measures, owner
    order = np.arange(len(words.doc)) - (np.cumsum(per_text) - per_text)[words.doc]
    passage = first_passage[words.doc] + order // PASSAGE_WORDS
    size = np.maximum(np.bincount(passage, minlength=len(owner)), 1)

    opens = np.flatnonzero(order % PASSAGE_WORDS == 0)
    spans = np.append(words.start[opens], len(texts.data))
    kinds = _CLASS[texts.data[spans[0] :]]
    bins = np.repeat(passage[opens], np.diff(spans)) * CLASSES + kinds
    # A passage ends with its text; white space before the next text's first word is not part of it.
    own = np.arange(spans[0], len(texts.data)) < np.repeat(texts.bounds[words.doc[opens] + 1], np.diff(spans))
    shares = np.bincount(bins[own], minlength=len(owner) * CLASSES).reshape(-1, CLASSES)
    measures[:, :CLASSES] = np.sqrt(shares / np.maximum(shares.sum(axis=1, keepdims=True), 1))

    # Words share a key only with equal words of the same passage.
    keys = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(owner))
    again = (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])
    measures[:, CLASSES] = distinct / size
    measures[:, CLASSES + 1] = np.bincount(passage[1:][again], minlength=len(owner)) / size
    measures[:, CLASSES + 2] = np.bincount(passage, words.end - words.start, len(owner)) / size / 10
    measures[:, CLASSES + 3] = np.minimum(size / PASSAGE_WORDS, 1)
    return measures, owner


class AttentionScorer:
    """Encoder, gated attention and output layer, trained together."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {
            "encode": (MEASURES, ENCODING), "encode_bias": (ENCODING,), "content": (ENCODING, HIDDEN),
            "gate": (ENCODING, HIDDEN), "attend": (HIDDEN,), "out": (ENCODING,), "out_bias": (1,),
        }
        self.p = {k: draw.normal(0, 0.3, s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()}

    def _forward(self, x: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
        p, v = self.p, {}
        v["h"] = np.tanh(x @ p["encode"] + p["encode_bias"])
        v["t"] = np.tanh(v["h"] @ p["content"])
        v["g"] = 1 / (1 + np.exp(-(v["h"] @ p["gate"])))
        logit = (v["t"] * v["g"]) @ p["attend"]
        weight = np.exp(logit - np.maximum.reduceat(logit, starts)[owner])
        v["a"] = weight / np.add.reduceat(weight, starts)[owner]
        v["z"] = np.add.reduceat(v["a"][:, None] * v["h"], starts)
        v["score"] = 1 / (1 + np.exp(-(v["z"] @ p["out"] + p["out_bias"][0])))
        return v

    def score(self, x: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """A score for each text; ``owner`` is ascending and names every text."""
        return self._forward(x, np.flatnonzero(np.diff(owner, prepend=-1)), owner)["score"]

    def fit(self, x: np.ndarray, owner: np.ndarray, y: np.ndarray, steps: int = 500, rate: float = 0.02) -> None:
        """Minimise the cross-entropy of the texts' labels, both labels weighing the same."""
        starts, p = np.flatnonzero(np.diff(owner, prepend=-1)), self.p
        share = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
        mean, spread = {k: 0.0 for k in p}, {k: 0.0 for k in p}
        for step in range(1, steps + 1):
            v = self._forward(x, starts, owner)
            off = share * (v["score"] - y)
            to_z = off[:, None] * p["out"]
            to_a = (to_z[owner] * v["h"]).sum(axis=1)
            to_logit = v["a"] * (to_a - np.add.reduceat(v["a"] * to_a, starts)[owner])
            to_t = to_logit[:, None] * p["attend"] * v["g"] * (1 - v["t"] ** 2)
            to_g = to_logit[:, None] * p["attend"] * v["t"] * v["g"] * (1 - v["g"])
            to_h = v["a"][:, None] * to_z[owner] + to_t @ p["content"].T + to_g @ p["gate"].T
            to_x = to_h * (1 - v["h"] ** 2)
            slopes = {
                "encode": x.T @ to_x, "encode_bias": to_x.sum(axis=0), "content": v["h"].T @ to_t,
                "gate": v["h"].T @ to_g, "attend": (v["t"] * v["g"]).T @ to_logit, "out": v["z"].T @ off,
                "out_bias": off.sum(keepdims=True),
            }
            for k, slope in slopes.items():
                slope = slope + 1e-5 * p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.999 * spread[k] + 0.001 * slope**2
                p[k] = p[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)


def score_quality(
    docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every text of ``docs``; ``labels`` marks some ids as good (1) or bad (0).

    Learns from about ``SAMPLE_PER_LABEL`` documents of each label.  Returns
    ``doc_id, score`` for every row; the score is higher where label 1 is
    likelier.  NULL text counts as empty text, which is scored too.  Labels that
    are NULL or of no document teach nothing; without both labels every score is 0.5.
    """
    spark = docs.sparkSession
    known = labels.select(labels[id_column].cast("long").alias("id"), labels[label_column].cast("int").alias("label"))
    sample = balanced_sample(known, "label", "id", SAMPLE_PER_LABEL)
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                x, owner = passage_measures(part)
                rows = [x[owner == i].tobytes() for i in range(len(part.bounds) - 1)]
                yield pa.RecordBatch.from_arrays([batch.column(1)[part.rows], pa.array(rows, pa.binary())], ["label", "x"])

    learnt = (
        texts.join(F.broadcast(sample), texts["doc_id"] == sample["id"])
        .select("text", "label").mapInArrow(measure, "label int, x binary").toArrow()
    )
    y = learnt["label"].to_numpy()
    scorer = None
    if len(set(y)) == 2:
        bags = [np.frombuffer(b, np.float32).reshape(-1, MEASURES) for b in learnt["x"].to_pylist()]
        scorer = AttentionScorer()
        scorer.fit(np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags]), y)
    shared = spark.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                n = len(part.bounds) - 1
                scores = np.full(n, 0.5) if shared.value is None else shared.value.score(*passage_measures(part))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.rows], pa.array(scores)], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double")


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from two of three folds of ``labels``."""
    labels = read_table(spark, tables_dir, "labels")
    scored = score_quality(read_table(spark, tables_dir, "documents"), labels.where(fold("doc_id", 3) != 1))
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
