"""Language identification in two steps: the family, then the language.

Documents are compared by their letter trigrams.  Linear support vector
machines, one for each pair, first separate the language families; within the
winning family, others that only ever saw its own languages tell the closely
related ones apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.llm.arrow import LETTER_BYTES, LOWER_CASE, Texts, text_slices
from unionframe.llm.labelled import balanced_sample, fold
from unionframe.sources.tables import read_table

TRIGRAM_BINS = 2048
SAMPLE_PER_LANGUAGE = 800
UNDETERMINED = "und"

# Families of common ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "Germanic": "en de nl sv da no nb nn is af",
    "Romance": "fr es it pt ro ca gl",
    "Slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "Uralic": "fi et hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


class Separator(NamedTuple):
    """One linear machine: a positive margin speaks for ``yes``."""

    yes: str
    no: str
    weights: np.ndarray
    bias: float


class LanguageModel(NamedTuple):
    families: dict[str, list[str]]
    between: list[Separator]
    within: dict[str, list[Separator]]


def trigram_profiles(texts: Texts) -> np.ndarray:
    """Unit vectors of the square roots of trigram shares, a row for each text."""
    n, bounds = len(texts.bounds) - 1, texts.bounds
    letters = np.where(LETTER_BYTES[texts.data], LOWER_CASE[texts.data], 32).astype(np.uint32)
    counts = np.zeros((n, TRIGRAM_BINS), np.float32)
    if len(letters) > 2:
        codes = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77)) ^ (
            letters[2:] * np.uint32(0xC2B2AE3D)
        )
        codes = (codes * np.uint32(0x27D4EB2F)) >> np.uint32(21)
        doc = np.repeat(np.arange(n), np.diff(bounds))
        inside = doc[:-2] == doc[2:]
        inside &= (letters[1:-1] != 32) | (letters[:-2] != 32)
        bins = doc[:-2][inside] * TRIGRAM_BINS + codes[inside]
        counts = np.bincount(bins, minlength=n * TRIGRAM_BINS).reshape(n, TRIGRAM_BINS).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss); ``y`` is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    rate = 1 / (2 * (share * (x**2).sum(axis=1)).sum() + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * short))
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    return weights[:-1].astype(np.float32), float(weights[-1])


def _separators(x: np.ndarray, labels: np.ndarray) -> list[Separator]:
    machines = []
    for yes, no in combinations(sorted(set(labels)), 2):
        rows = (labels == yes) | (labels == no)
        machines.append(Separator(yes, no, *fit_machine(x[rows], np.where(labels[rows] == yes, 1, -1))))
    return machines


def fit_language_model(profiles: np.ndarray, languages: np.ndarray) -> LanguageModel:
    families = np.array([FAMILY_OF.get(x, x) for x in languages])
    members = {f: sorted(set(languages[families == f])) for f in sorted(set(families))}
    within = {f: _separators(profiles[families == f], languages[families == f]) for f in members}
    return LanguageModel(members, _separators(profiles, families), within)


def _vote(profiles: np.ndarray, names: list[str], machines: list[Separator]) -> tuple[np.ndarray, np.ndarray]:
    """The winner of all pairings for each row, and how sure its closest pairing is."""
    closest = np.full((len(profiles), len(names)), np.inf)
    for m in machines:
        margin = profiles @ m.weights + m.bias
        for name, signed in ((m.yes, margin), (m.no, -margin)):
            i = names.index(name)
            closest[:, i] = np.minimum(closest[:, i], signed)
    winner = closest.argmax(axis=1)
    return winner, 1 / (1 + np.exp(-4 * closest[np.arange(len(profiles)), winner]))


def predict(model: LanguageModel, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language of each row and a score from 0 to 1."""
    names = list(model.families)
    family, score = _vote(profiles, names, model.between)
    language = np.full(len(profiles), UNDETERMINED, object)
    for i, name in enumerate(names):
        rows = np.flatnonzero(family == i)
        winner, sure = _vote(profiles[rows], model.families[name], model.within[name])
        language[rows] = np.array(model.families[name], object)[winner]
        score[rows] *= sure
    return language, score


def _has_letter(texts: Texts) -> np.ndarray:
    ascii_letters = np.concatenate([[0], np.cumsum(LETTER_BYTES[texts.data] & (texts.data < 128))])
    found = ascii_letters[texts.bounds[1:]] > ascii_letters[texts.bounds[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts.text(i).decode()))
    return found


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Predict the language of every text in ``docs``, having learnt from ``labelled``.

    Learns from about ``SAMPLE_PER_LANGUAGE`` rows of each language; their
    profiles are the only rows that reach the driver.  Returns ``doc_id,
    lang_pred, score`` for every row of ``docs``.  Text that is NULL or has no
    letter is ``und`` with score 0, as is every text if nothing was labelled.
    """
    sample = balanced_sample(
        labelled.select(
            labelled[id_column].alias("id"), labelled[text_column].alias("text"), labelled[lang_column].alias("lang")
        ).where("text IS NOT NULL"),
        "lang", "id", SAMPLE_PER_LANGUAGE,
    )

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), max_rows=256):
                rows = [row.tobytes() for row in trigram_profiles(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(1)[texts.rows], pa.array(rows, pa.binary())], ["lang", "profile"])

    learnt = sample.select("text", "lang").mapInArrow(profile, "lang string, profile binary").toArrow()
    model = None
    if learnt.num_rows:
        profiles = np.frombuffer(b"".join(learnt["profile"].to_pylist()), np.float32).reshape(-1, TRIGRAM_BINS)
        model = fit_language_model(profiles, np.array(learnt["lang"].to_pylist(), object))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1), max_rows=256):
                n = len(texts.bounds) - 1
                language, score = np.full(n, UNDETERMINED, object), np.zeros(n)
                if shared.value is not None:
                    found = _has_letter(texts)
                    guess, sure = predict(shared.value, trigram_profiles(texts))
                    language[found], score[found] = guess[found], sure[found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[texts.rows], pa.array(language, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``, learnt from three of four folds."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
