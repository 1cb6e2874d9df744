"""Spelling variants against comparing all words; the words are made up here."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from unionframe.llm.spelling import letter_runs, spelling_variants


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    return a[same + 1 :] == b[same + (len(a) == len(b)) :]


def variants_by_brute_force(words):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def test_variants_equal_comparing_all_words(spark):
    draw = random.Random(4)
    words = []
    for _ in range(60):  # few letters, so that many words lie one edit apart
        word = "".join(draw.choice("abé") for _ in range(draw.randrange(4, 10)))
        words += [word] * draw.choice([2, 3, 6, 13, 30, 70])
        for _ in range(3):
            at = draw.randrange(len(word))
            words += [draw.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1 :]])] * draw.randrange(2, 9)
    long = "ab" * 20_000
    words += [None, "", "four"] * 4 + [long] * 3 + [long[1:]] * 7 + ["aaaaaa", "aaaaa"] * 5 + ["fünfe", "funfe"] * 4
    frame = spark.createDataFrame([(w,) for w in words], "word string").repartition(4).withColumn("n", F.lit("other"))
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(frame).collect()}
    want = variants_by_brute_force(words)
    assert found == want
    assert any(form not in (None, root) for form, root, *_ in want.values())  # some forms have a form themselves


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs(spark):
    texts = ["Don't STOP", None, "", "12 ÉTÉ été×x 漢字", "A" * 100_000]
    rows = letter_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    upper_to_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [(i, w.translate(upper_to_lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(tuple(r) for r in rows) == sorted(want)
