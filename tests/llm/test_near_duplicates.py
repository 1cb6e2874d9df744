"""Groups of near duplicates against comparing all pairs; every text is made up here."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from unionframe.llm import forest


def made_up_words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(500)}" for _ in range(n)]


def with_changes(words, seed, n):
    draw, words = random.Random(seed), list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"changed{draw.randrange(1000)}"
    return " ".join(words)


def shingles(text):
    words = [w.decode() for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(texts):
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, many variants of one text with few and with many changes, copies, and odd values."""
    base, loose = made_up_words("base", 200), made_up_words("loose", 300)
    made = [" ".join(made_up_words(i, 10 + i)) for i in range(40)]
    made += [with_changes(base, i, 1 + i % 4) for i in range(60)] + [with_changes(loose, i, 1 + i % 8) for i in range(40)]
    made += [made[3]] * 5 + [made[4].upper()]
    made += [None, None, "", " \t\n", "one", "One", "a b c d", "a b c d e", "é ñ 😀", "x" * 200_000, "word " * 30_000, "word " * 29_000]
    return list(enumerate(made))


@pytest.mark.parametrize("region_sets", [forest.REGION_SETS, 8])
def test_groups_equal_comparing_all_pairs(spark, texts, monkeypatch, region_sets):
    monkeypatch.setattr(forest, "REGION_SETS", region_sets)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    docs = docs.withColumns({n: F.lit("other") for n in ("row", "member", "labels", "kept", "component_id")})
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in forest.near_duplicates(docs).collect()}
    assert found == groups_by_brute_force(texts)


def test_rows_without_id_and_repeated_rows(spark):
    text = "these are more than five words"
    rows = [(None, text), (7, text), (7, text), (None, "a text of its own here"), (None, None)]
    found = forest.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 2, 0, True), (0, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True),
    ]


def test_empty_table(spark):
    assert forest.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_are_stored_small(spark, scratch, monkeypatch):
    """The stored copy of long texts takes well under the space of Spark's default format."""
    sizes, write = {}, forest.Scratch.write

    def measured(self, df, name, *options):
        table = write(self, df, name, *options)
        if name == "signed":
            table.write.parquet(f"{scratch}/default", compression="snappy")
            for kind, folder in (("stored", f"{self.folder}/{name}"), ("default", f"{scratch}/default")):
                sizes[kind] = sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).glob("*.parquet"))
        return table

    monkeypatch.setattr(forest.Scratch, "write", measured)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=3000))) for i in range(40)], "doc_id long, text string")
    assert forest.near_duplicates(docs).where("kept").count() == 40
    assert sizes["stored"] < 0.75 * sizes["default"]
