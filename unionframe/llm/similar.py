"""Similar documents by a chosen-path join on word shingles.

A document is the set of its runs of five words; two are linked if their sets
have a Jaccard similarity of at least 0.8.  Sets are split recursively: each
goes to the bucket of a token sampled from it, the least under a random order,
which two sets share with a probability equal to their similarity.  Buckets that
are still large are split again by a further token; small ones are compared by
brute force.  Independent runs repeat this until a pair at the threshold is found
with the target recall: with 12 runs over 99.99 % in buckets split twice, 99.8 %
where large buckets needed four splits.  Every link found was verified exactly.

Documents with equal sets form one class from the start and are compared once.
A bucket that no split makes small, such as thousands of variants of one text,
is compared in blocks, so no task ever holds more than two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.llm.arrow import LOWER_CASE, mix, split_words, text_slices, windows
from unionframe.operators.graph import connected_components
from unionframe.sources.tables import read_table
from unionframe.staging import Scratch, maybe_broadcast

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RUNS = 12
FIRST_SPLITS, MOST_SPLITS = 2, 4
SMALL_BUCKET = 512
_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, (RUNS, MOST_SPLITS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _reorder(tokens: np.ndarray, seed: np.uint64) -> np.ndarray:
    """The place of each token in a random order."""
    place = tokens * seed
    place ^= place >> np.uint64(32)
    place *= np.uint64(0x9E3779B97F4A7C15)
    return place


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``doc_id, text``: each document's shingle set, its digest and its paths.

    A text of one to four words has one shingle, the whole text.  One without
    words has no set.
    """
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            n = len(texts.bounds) - 1
            words = split_words(texts._replace(data=LOWER_CASE[texts.data]))
            hashes, first = windows(words, SHINGLE_WORDS)
            owner = words.doc[first]
            for i in np.flatnonzero(np.isin(np.arange(n), words.doc) & ~np.isin(np.arange(n), owner)):
                whole = np.uint64(int.from_bytes(hashlib.blake2b(words.hashes[words.doc == i].tobytes(), digest_size=8).digest()))
                hashes, owner = np.append(hashes, whole), np.append(owner, i)
            keys = np.unique(owner.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
            owner, tokens = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
            full = np.flatnonzero(np.diff(owner, prepend=-1))  # where each set starts
            paths = np.zeros((n, RUNS, MOST_SPLITS), np.uint64)
            if len(full):
                mixed = mix(tokens.astype(np.uint64))
                for run in range(RUNS):
                    path = np.full(len(full), run + 1, np.uint64)
                    for split in range(MOST_SPLITS):
                        path = mix(path ^ np.minimum.reduceat(_reorder(mixed, _SEEDS[run, split]), full))
                        paths[owner[full], run, split] = path
            ends = np.searchsorted(owner, np.arange(n + 1))
            sets = [tokens[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            digests = [hashlib.blake2b(x, digest_size=16).digest() if x else None for x in sets]
            flat = pa.array(paths[:, :, FIRST_SPLITS - 1 :].reshape(-1).view(np.int64))
            width = RUNS * (MOST_SPLITS - FIRST_SPLITS + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[texts.rows], pa.array(digests, pa.binary()), pa.array(sets, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, (n + 1) * width, width, dtype=np.int32), flat)],
                ["doc_id", "digest", "tokens", "paths"],
            )


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        part = (column >= low) & (column < low + 4096)
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[part], column[part] - low] = 1
        common += present @ present.T
    return common


def compare_bucket(bucket: pa.Table) -> pa.Table:
    """Links among the sets of one bucket, or between two of its blocks.

    A pair that an earlier run already brought together is not counted again.
    Every set also gets the least member of those it is connected with here.
    """
    member, copies = bucket["member"].to_numpy(), bucket["copies"].to_numpy()
    sets = [np.frombuffer(x, np.uint32) for x in bucket["tokens"].to_pylist()]
    size = np.array([len(s) for s in sets], np.float32)
    common = _intersections(sets)
    linked = common >= np.float32(THRESHOLD - 1e-6) * (size[:, None] + size - common)
    np.fill_diagonal(linked, False)
    block = bucket["own_block"].to_numpy()
    if block.min() != block.max():
        linked &= block[:, None] != block
    label = member.copy()
    while True:  # spreads the least member along links
        least = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1))
        if (least == label).all():
            break
        label = least
    leaves = np.array(bucket["leaves"].to_pylist(), np.int64)
    for run in range(bucket["run"][0].as_py()):
        linked &= (leaves[:, run][:, None] != leaves[:, run]) | (leaves[:, run] == 0)
    return pa.table({"member": member, "links": linked @ copies, "least": label})


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents by similarity of their word shingles, in any letter case.

    Returns ``doc_id, class_id, n_links`` for every input row.  ``n_links`` counts
    the other documents linked to it directly, copies included; ``class_id`` is the
    smallest id among all that are connected by links.  NULL text and text without
    words is linked to nothing.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "similar-documents")
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    rows = texts.mapInArrow(shingle_sets, "doc_id long, digest binary, tokens binary, paths array<long>")
    rows = scratch.write(rows.withColumn("row", F.monotonically_increasing_id()), "sets")

    classes = rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("row").alias("member"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    classes = scratch.write(classes, "classes")
    members = maybe_broadcast(classes.select("member", "copies"), "48")
    leaves = _split_recursively(scratch, rows.select(F.col("row").alias("member"), "paths").join(members, "member"))
    found = scratch.write(_compare(scratch, rows, leaves), "links")

    links = scratch.write(found.groupBy("member").agg(F.sum("links").alias("links")), "link-counts")
    edges = found.where("member != least").select(F.col("member").alias("src"), F.col("least").alias("dst"))
    components = connected_components(edges, found.select(F.col("member").alias("node")))
    labelled = (
        classes.join(maybe_broadcast(components, "32"), F.col("member") == F.col("node"), "left")
        .join(maybe_broadcast(links, "32"), "member", "left")
        .select(
            "digest", "first_id", F.coalesce("component", "member").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    labelled = scratch.write(labelled, "labels")
    ids = scratch.write(labelled.groupBy("component").agg(F.min("first_id").alias("class_id")), "class-ids")
    labelled = labelled.join(maybe_broadcast(ids, "32"), "component").select("digest", "class_id", "n_links")
    labelled = maybe_broadcast(scratch.write(labelled, "labels-by-digest"), "64")
    result = rows.select("doc_id", "digest").join(labelled, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
    return scratch.finish(result)


def _split_recursively(scratch: Scratch, sets: DataFrame) -> DataFrame:
    """The final bucket of every set in each run, where it is not alone there.

    Returns ``member, copies, run, leaf, size``.
    """
    depths = MOST_SPLITS - FIRST_SPLITS + 1
    level = sets.select(
        "member", "copies",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.slice("paths", r * depths + 1, depths)))
        .alias("run", "path"),
    )
    leaves = []
    for depth in range(depths):
        key = F.element_at("path", depth + 1)
        sizes = level.groupBy(key.alias("leaf")).agg(F.count("*").alias("size")).where("size > 1")
        sizes = scratch.write(sizes, f"bucket-sizes-{depth}")
        level = level.withColumn("leaf", key).join(maybe_broadcast(sizes, "32"), "leaf")
        level = scratch.write(level, f"buckets-{depth}")
        final = F.lit(depth == depths - 1) | (F.col("size") <= SMALL_BUCKET)
        leaves.append(level.where(final).select("member", "copies", "run", "leaf", "size"))
        level = level.where(~final).drop("leaf", "size")
    return reduce(DataFrame.unionByName, leaves)


def _compare(scratch: Scratch, rows: DataFrame, leaves: DataFrame) -> DataFrame:
    """Compare the sets of each bucket, once where several runs made the same bucket."""
    same = leaves.groupBy("leaf").agg(
        F.min("run").alias("run"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("member")).alias("members")
    )
    first = scratch.write(same.groupBy("n", "members").agg(F.min_by("leaf", "run").alias("leaf")).select("leaf"), "buckets")
    # All final buckets of a set, by run; 0 where it is alone.
    by_run = [F.coalesce(F.max(F.when(F.col("run") == r, F.col("leaf"))), F.lit(0)) for r in range(RUNS)]
    sets = leaves.groupBy("member").agg(F.array(*by_run).alias("leaves"))
    sets = scratch.write(sets, "candidates")
    sets = rows.select(F.col("row").alias("member"), "tokens").join(maybe_broadcast(sets, "128"), "member")
    sets = scratch.write(sets, "candidate-sets")
    blocks = F.ceil(F.col("size") / SMALL_BUCKET)
    placed = (
        leaves.join(maybe_broadcast(first, "16"), "leaf")
        .withColumn("own_block", F.pmod(F.xxhash64("member"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("own_block", "other"))
        .withColumn("high", F.greatest("own_block", "other"))
        .join(sets, "member")
    )
    return placed.groupBy("leaf", "low", "high").applyInArrow(compare_bucket, "member long, links long, least long")


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
