"""Text operators against brute force, on small rows made up here."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unionframe.llm import bpe, exact_dedup, language, nearest, packing, passages, quality, sharding, similar, toxicity
from unionframe.llm.arrow import text_slices

VOCABULARIES = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")
ODD = [None, "", "   ", "one", "é ñ 😀", "a b c d", "12 34 --", "x" * 200_000, "word " * 30_000, "\n\t"]


def made_up_text(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Random texts, copies, near copies, shared passages and odd values; no row is real."""
    texts = [made_up_text(i, 20 + 7 * (i % 40)) for i in range(120)]
    texts += [texts[3]] * 30 + [texts[7]] * 2
    near = made_up_text("near", 200).split()
    for i in range(25):
        texts.append(" ".join(near[:i] + ["changed"] + near[i + 1 :]))
    shared = made_up_text("shared", 70)
    texts += [f"{made_up_text(900 + i, 30)} {shared} {made_up_text(950 + i, i)}" for i in range(12)]
    return list(enumerate(texts + ODD + ODD))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    """With further columns whose names the operators use themselves."""
    frame = spark.createDataFrame(corpus, "doc_id long, text string").repartition(5)
    return frame.withColumns({n: F.lit("other") for n in ("row", "score", "digest", "piece", "kept", "shard")})


def rows_by_id(frame):
    return {row[0]: tuple(row[1:]) for row in frame.collect()}


def test_exact_duplicates_equal_grouping(docs, corpus):
    groups = {}
    for doc_id, text in corpus:
        groups.setdefault(text or "", []).append(doc_id)
    want = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    assert rows_by_id(exact_dedup.exact_duplicates(docs)) == want


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same"), (2, "other")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(frame).collect()
    assert sorted(r.group_size for r in found) == [1, 3, 3, 3]
    assert sum(r.kept for r in found) == 2


def test_passages_equal_brute_force(docs, corpus):
    seen, want = {}, {}
    for doc_id, text in corpus:
        words = passages_words(text)
        runs = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {k for i, run in enumerate(runs) if seen.get(run, doc_id) < doc_id for k in range(i, i + 50)}
        for run in runs:
            seen.setdefault(run, doc_id)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept if gone else None)
    assert rows_by_id(passages.repeated_passages(docs)) == want
    assert sum(removed > 0 for _, removed, _, _ in want.values()) > 30  # the rows do repeat passages


def test_long_words_of_two_letters_are_told_apart(spark):
    """Such patterns make sums of letter codes equal."""
    pattern = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    words = " ".join(f"w{i}" for i in range(49))
    rows = [(0, f"{words} {pattern}"), (1, f"{words} {pattern.translate(str.maketrans('ab', 'ba'))}"), (2, f"{words} {pattern}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in found.collect()} == {0: 0, 1: 0, 2: 50}


def passages_words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_similar_documents_equal_brute_force(docs, corpus):
    sets = {}
    for doc_id, text in corpus:
        words = passages_words((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links, root = dict.fromkeys(sets, 0), {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert rows_by_id(similar.similar_documents(docs)) == {i: (root[i], links[i]) for i in sets}


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "SMALL_BUCKET", 8)
    base = made_up_text("block", 300).split()
    texts = [(i, " ".join(base[:i] + [f"changed{i}"] + base[i + 1 :])) for i in range(40)]
    found = similar.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 39)}


@needs_vocabulary
def test_encoding_equals_the_library(docs, corpus):
    path = os.path.join(VOCABULARIES, bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    want = {}
    for doc_id, text in corpus:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), decoded)]
        want[doc_id] = (len(ids), *digests)
    assert rows_by_id(bpe.encode_round_trip(docs, path)) == want


@needs_vocabulary
def test_encoder_on_random_characters():
    import json

    path = os.path.join(VOCABULARIES, bpe.VOCABULARY)
    with open(path, encoding="utf-8") as f:
        encoder = bpe.BytePairEncoder(json.load(f))
    library, draw = Tokenizer.from_file(path), random.Random(4)
    for _ in range(2000):
        text = "".join(draw.choice("aabet 's\n\t.,=-01é😀\x1c　<|endoftext|>") for _ in range(draw.randrange(50)))
        assert encoder.encode_decode(text)[0] == ",".join(map(str, library.encode(text, add_special_tokens=False).ids))


@needs_vocabulary
def test_packing_places_every_piece_once(docs, corpus):
    path = os.path.join(VOCABULARIES, packing.VOCABULARY)
    library = Tokenizer.from_file(path)
    placed = packing.pack_documents(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in placed.itertuples()}
    want = {}
    for doc_id, text in corpus:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            want[doc_id, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert pieces == want
    by_sequence = placed.groupby("sequence_id")["length"]
    assert (placed["offset"] == by_sequence.cumsum() - placed["length"]).all() and by_sequence.sum().max() <= 4096
    assert by_sequence.ngroups <= -(-placed["length"].sum() // 4096) + 1


def test_plan_uses_all_room_it_can():
    demand = np.zeros(101, np.int64)
    demand[[60, 40, 30, 70, 100]] = 50, 50, 20, 20, 3
    assert sum(copies for copies, _ in packing.plan_sequences(demand)) == 73


@pytest.mark.parametrize("pieces", [4_000, 40_000])
def test_linear_program_places_nearly_all_pieces(monkeypatch, pieces):
    lengths = np.random.default_rng(4).lognormal(5.5, 1.2, pieces).astype(np.int64).clip(1, 4096)
    demand, rest = np.bincount(lengths, minlength=4097), []
    best_fit = packing._best_fit
    monkeypatch.setattr(packing, "_best_fit", lambda left: rest.append(int(left.sum())) or best_fit(left))
    plan = packing.plan_sequences(demand)
    assert rest[0] <= 0.1 * pieces
    held = np.zeros_like(demand)
    for copies, filling in plan:
        assert copies > 0 and sum(n * slots for n, slots in filling) <= 4096
        for n, slots in filling:
            held[n] += copies * slots
    assert (held == demand).all()
    assert sum(copies for copies, _ in plan) <= np.ceil(lengths.sum() / 4096) * 1.001 + 1


def test_languages_on_held_out_text(spark):
    words = {"en": "the of and shall with", "de": "der und nicht schon mit", "fr": "le et avec une les", "es": "el y con una los"}
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=30)), lang) for i in range(400) for lang in [list(words)[i % 4]]]
    odd = [(1000, None, "en"), (1001, "12 -- 34", "de"), (1002, "", None)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = rows_by_id(language.identify_languages(frame, frame.where("doc_id < 200")))
    assert np.mean([found[i][0] == lang for i, _, lang in rows[200:]]) > 0.98
    assert all(found[i] == ("und", 0.0) for i, _, _ in odd)


def test_similar_pairs_are_found_with_the_target_recall_after_every_split():
    missed = (1 - similar.THRESHOLD**similar.MOST_SPLITS) ** similar.RUNS
    assert missed < 0.002


def test_quality_and_toxicity_on_held_out_text(spark):
    """The insults and junk lines are made up for this test."""
    rows, labels = [], []
    for i in range(600):
        text, bad, rude = made_up_text(i, 80, 3000), i % 3 == 0, i % 4 == 1
        text = " ".join(["BUY!!"] * 70) + " " + text if bad else text
        rows.append((i, f"{text} you {['blorkface', 'bl0rkface', 'blorkfaaaace'][i % 3]} now" if rude else text))
        labels.append((i, int(not bad), int(rude)))
    docs = spark.createDataFrame(rows + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame(labels + [(901, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int")
    good = rows_by_id(quality.score_quality(docs, labels.where("doc_id < 300 OR doc_id > 900")))
    rude = rows_by_id(toxicity.score_toxicity(docs, labels.where("doc_id < 300 OR doc_id > 900")))
    assert np.mean([(good[i][0] >= 0.5) == (i % 3 != 0) for i in range(300, 600)]) > 0.97
    assert np.mean([(rude[i][0] >= 0.7) == (i % 4 == 1) for i in range(300, 600)]) > 0.97
    assert 0 <= good[900][0] <= 1 and 0 <= rude[900][0] < 0.7


def test_letter_statistics_cover_unlabelled_texts(spark):
    """The texts are made up for this test."""
    texts = ["you blorkface", "good day", None, "", "zyx", "zyx zyxw"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sample = docs.where("doc_id < 2").select("text", (F.col("doc_id") == 0).cast("int").alias("label"))
    counts = np.zeros((28, 28, 28))
    for text in texts:
        symbols = [0, 0, *(ord(c) - 96 if c != " " else 0 for c in text or ""), 0, 0]
        for triple in zip(symbols, symbols[1:], symbols[2:]):
            counts[triple] += 1
    found = toxicity.fit_toxicity(sample, docs).letters
    written = counts.sum(axis=2) > 0
    written[0, 0] = False  # only how often texts are empty
    assert np.allclose(found[written], toxicity.letter_model(counts)[written])


def restored(text, corpus="you are a stupid man. he is not a stupid man. are you? "):
    """The words restored from a text, by the letters of a made-up corpus."""
    texts = [next(text_slices(pa.array([t]))) for t in (corpus * 50, text)]
    _, words = toxicity.restored_words(texts[1], toxicity.letter_model(toxicity.letter_counts(texts[0])), {})
    return words.data.tobytes().decode().split()


def test_spelled_out_sentences_are_restored_word_by_word():
    """The disguised insults are made up for this test."""
    assert "stupid" in restored("a s t u p i d")
    assert "stupid" in restored("y o u   a r e   s t u p i d")
    assert "stupid" in restored(" ".join("youareastupidmanheisnotastupidmanareyou"))
    assert "stupid" in restored("stu" + "p" * 5000 + "id")
    assert "stupid" in restored("5tup1d") and "stupid" in restored("st*pid")


def test_letters_set_apart_by_several_gaps_are_restored():
    """The disguised insults are made up for this test."""
    for text in ("s  t  u  p  i  d", "s. t. u. p. i. d", "well, s - t - u - p - i - d!"):
        assert "stupid" in restored(text)


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.integers(-9, 9, 8).tolist() for i in range(700)} | {i: [1] * 8 for i in range(700, 900)}
    odd = [(2000, None), (2100, [1, None] * 4), (None, [1] * 8), (5, vectors[5])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<long>")
    found = nearest.top_products(frame, F.col("vec_id") % 100 == 0, k=7).collect()
    want = []
    for q in range(0, 900, 100):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == want


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert np.mean([a != b for a, b in zip(before, after, strict=True)]) < 0.35
    frame = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id long, shard string")
    placed = sharding.assign_shards(frame, F.col("id"), names).collect()
    assert len(placed) == 3 and len({r["shard"] for r in placed if r["id"] == 1}) == 1
    with pytest.raises(ValueError, match="prime"):
        sharding.lookup_table(names, 1000)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    results = [
        exact_dedup.exact_duplicates(docs), passages.repeated_passages(docs), similar.similar_documents(docs),
        language.identify_languages(docs, docs), quality.score_quality(docs, labels), toxicity.score_toxicity(docs, labels),
        nearest.top_products(vectors, F.lit(True)), sharding.assign_shards(docs, F.col("doc_id"), ["only"]),
    ]
    if VOCABULARIES:
        results.append(packing.pack_documents(docs, os.path.join(VOCABULARIES, packing.VOCABULARY)))
        results.append(bpe.encode_round_trip(docs, os.path.join(VOCABULARIES, bpe.VOCABULARY)))
    assert [r.count() for r in results] == [0] * len(results)


def test_quality_measures_end_with_their_text():
    text = "Some words, and a mark!"
    alone, _ = quality.passage_measures(next(text_slices(pa.array([text]))))
    beside, _ = quality.passage_measures(next(text_slices(pa.array([text, " " * 5000, "next"]))))
    assert (alone[0] == beside[0]).all()


@needs_vocabulary
def test_packing_ids_equal_the_library():
    path = os.path.join(VOCABULARIES, packing.VOCABULARY)
    library, ours = Tokenizer.from_file(path), packing.WordTokenizer(path)
    draw = random.Random(8)
    letters = "aZİıß,.é´\u0307\u0300漢 -'9ǅﬁΣ"
    for text in ["VELİ, ALİ.", *("".join(draw.choice(letters) for _ in range(12)) for _ in range(3000))]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
