"""Divergence of sources against plain sums over all terms; the texts are made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from unionframe.llm import divergence


def divergence_by_brute_force(rows, top):
    upper_to_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    by_source, by_lang, documents = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = Counter(t.translate(upper_to_lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))
        by_source[lang, source].update(terms)
        by_lang[lang].update(terms)
        documents[lang].update(terms.keys())
    want = set()
    for lang, source in by_source:
        terms = [t for t in by_lang[lang] if documents[lang][t] >= 3]

        def shares(counts, terms=terms):
            total = sum(counts[t] for t in terms)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(terms)) for t in terms}

        own, whole = shares(by_source[lang, source]), shares(by_lang[lang])
        pairs = []
        for other in {s for key, s in by_source if key == lang} - {source}:
            q = shares(by_source[lang, other])
            pairs.append((-sum((own[t] - q[t]) ** 2 // q[t] for t in terms), other))
        telling = [(-((own[t] - whole[t]) ** 2 // whole[t]), t) for t in terms if by_source[lang, source][t] and own[t] > whole[t]]
        for part, values in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
            want |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(values)}
    return want


@pytest.mark.parametrize(("range_terms", "top"), [(divergence.RANGE_TERMS, divergence.TOP_TERMS), (16, 5)])
def test_divergence_equals_plain_sums(spark, monkeypatch, range_terms, top):
    monkeypatch.setattr(divergence, "RANGE_TERMS", range_terms)
    monkeypatch.setattr(divergence, "TOP_TERMS", top)
    draw = random.Random(2)
    rows = []
    for i in range(150):
        source = draw.choice(["a", "b", "b", "b", "c"])
        words = [draw.choice("Wwéß漢") + draw.choice("abcdefgh") * draw.randrange(1, 4) for _ in range(draw.randrange(60))]
        rows.append((draw.choice(["de", "en"]), source, " 1-".join(words) + (" " + source * 2) * 3))
    rows += [rows[0]] * 5 + [("en", "silent", None), ("en", "silent too", "123"), ("xx", "only", "once"), ("xx", None, "twice")]
    rows += [(None, "a", "none none"), (None, None, "none"), (None, "a", "none"), ("en", "a", "x" * 100_000), ("en", "b", "word " * 30_000)]
    frame = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    frame = frame.withColumns({name: F.lit("other") for name in ("n", "term", "total", "value", "rank")})
    assert {tuple(r) for r in divergence.source_divergence(frame).collect()} == divergence_by_brute_force(rows, top)


def test_no_documents(spark):
    frame = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(frame).collect() == []
