"""Near duplicates found by a forest of sorted signatures.

A document is the set of its runs of five words; two are linked if at least 85 of 100
runs in either are in both.  A set is signed with the least of its members under each of
64 random functions.  Each of ``TREES`` sorted orders puts these values in another
sequence, so that the sets sharing the longest prefix stand side by side; those are
candidates.  How long it must be adapts to the region: four values where they leave at
most ``REGION_SETS`` candidates, else five, else six.  A pair at the threshold meets in
some order with a probability of over 99.999 % at four values and 99.99 % at six.  All
candidates are verified on the shingles of their whole texts.

Only connected groups are asked for, so sets that are connected already are not compared
again.  A few orders come first and connect most near copies.  Of the other orders, only
regions that still hold several groups are compared.  A region that stays large, such as
a million variants of one text, is cut in blocks that are each compared with a few leaders
of the region; what these leave apart is then compared with the whole region, in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.llm.arrow import LOWER_CASE, Texts, mix, split_words, text_slices, windows
from unionframe.operators.graph import connected_components
from unionframe.sources.tables import read_table
from unionframe.staging import Scratch, maybe_broadcast

SHINGLE_WORDS = 5
PERCENT = 85
TREES, FIRST_TREES = 32, 3
DEPTHS = (4, 5, 6)
REGION_SETS = 256
LEADERS = 16
_SEEDS = np.random.default_rng(11).integers(0, 1 << 32, 2 * TREES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct runs of five words of every text, as 64-bit digests.

    A text of one to four words has one run, the whole text.
    """
    words = split_words(texts._replace(data=LOWER_CASE[texts.data]))
    hashes, first = windows(words, SHINGLE_WORDS)
    n = len(texts.bounds) - 1
    ends = np.searchsorted(words.doc[first], np.arange(n + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    for i in np.flatnonzero((np.bincount(words.doc, minlength=n) > 0) & (np.diff(ends) == 0)):
        whole = hashlib.blake2b(words.hashes[words.doc == i].tobytes(), digest_size=8).digest()
        sets[i] = np.frombuffer(whole, np.uint64)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least member of each non-empty set under every random function."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    tokens = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), len(_SEEDS)), np.uint32)
    for i, seed in enumerate(_SEEDS):
        place = tokens * seed
        place ^= place >> np.uint32(15)
        place *= np.uint32(0x2C1B3C6D)
        least[:, i] = np.minimum.reduceat(place, starts)
    return least


def sorted_label(tree: Column, depth: int) -> Column:
    """The first ``depth`` values of a signature in the sequence of one sorted order.

    Two values begin no other order; each further one also begins an order some way off.
    """
    at = [F.pmod(tree - (7 * (i - 2) + 5 if i > 1 else 0), F.lit(TREES)) * 2 + i % 2 for i in range(depth)]
    return F.concat(*(F.substr("signature", i * 4 + 1, F.lit(4)) for i in at))


def sign_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``doc_id, text``: the size, digest and signature of each document's set, beside its text."""
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            signed = [None] * len(sets)
            for i, least in zip(full, signatures([sets[i] for i in full]) if full else [], strict=True):
                signed[i] = least.tobytes()
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[texts.rows], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signed, pa.binary()), batch.column(1)[texts.rows]],
                ["doc_id", "n_shingles", "digest", "signature", "text"],
            )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    shared = np.flatnonzero(held_by > 1)
    place = np.full(len(held_by), -1)
    place[shared] = np.arange(len(shared))
    at = place[token]
    for low in range(0, len(shared), 4096):
        part = (at >= low) & (at < low + 4096)
        holds = np.zeros((len(sets), min(4096, len(shared) - low)), np.float32)
        holds[owner[part], at[part] - low] = 1
        product = holds @ holds.T
        np.fill_diagonal(product, 0)
        common += product
    return common


def connect_sets(task: pa.Table) -> pa.Table:
    """Each set of a task, with the least one that links within the task connect it to."""
    member = task["member"].to_numpy()
    sets = [s for texts in text_slices(task["text"]) for s in shingle_sets(texts)]
    common, size = _common(sets).astype(np.int64), np.array([len(s) for s in sets])
    linked = 100 * common >= PERCENT * (size[:, None] + size - common)
    least = member
    while True:
        lower = np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
        if (lower == least).all():
            return pa.table({"member": member, "least": least})
        least = lower


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are connected by links, whatever the case of A to Z.

    Returns ``doc_id, n_shingles, component_id, kept`` for every input row.
    ``component_id`` is the smallest id of the group, and ``kept`` marks the row that
    has it.  NULL text and text without words has no shingles and is linked to
    nothing.  Equal texts are linked, repeated rows too, and rows that repeat the
    smallest id are all kept; an id that is NULL names a group only if no other row
    is in it.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    rows = texts.mapInArrow(sign_documents, "doc_id long, n_shingles long, digest binary, signature binary, text string")
    rows = scratch.write(rows.withColumn("row", F.monotonically_increasing_id()), "signed", "zstd")

    sets = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("row").alias("member"), F.min("doc_id").alias("first_id"))
    sets = scratch.write(sets, "sets")
    distinct = maybe_broadcast(sets.select("member"), "16")
    signed = rows.select(F.col("row").alias("member"), "signature").join(distinct, "member")

    first = _regions(scratch, signed, range(FIRST_TREES), "first")
    edges = _connect(scratch, rows, _first_tasks(first), "first")
    groups = connected_components(edges, _nodes(edges))

    later = _regions(scratch, signed, range(FIRST_TREES, TREES), "later").unionByName(first.where(F.col("size") > REGION_SETS))
    edges = edges.unionByName(_connect(scratch, rows, _open_tasks(scratch, later, groups), "later"))
    groups = connected_components(edges, _nodes(edges))

    labelled = sets.join(maybe_broadcast(groups, "32"), F.col("member") == F.col("node"), "left").select(
        "digest", "first_id", F.coalesce("component", "member").alias("component")
    )
    labelled = scratch.write(labelled, "labels")
    ids = scratch.write(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-ids")
    labelled = labelled.join(maybe_broadcast(ids, "32"), "component").select("digest", "component_id")
    labelled = maybe_broadcast(scratch.write(labelled, "ids-by-digest"), "64")
    named = rows.select("doc_id", "n_shingles", "digest").join(labelled, "digest", "left")
    named = named.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return scratch.finish(named.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node"))


def _regions(scratch: Scratch, signed: DataFrame, trees: range, name: str) -> DataFrame:
    """The region of every set in some of the orders, where it is not alone there: ``region, member, size``."""
    tree = F.explode(F.sequence(F.lit(trees.start), F.lit(trees.stop - 1)))
    level = signed.select("member", "signature", tree.alias("tree"))
    level = level.select("member", "tree", sorted_label(F.col("tree"), DEPTHS[-1]).alias("label"))
    found = []
    for depth in DEPTHS:
        region = F.xxhash64("tree", F.substring("label", 1, 4 * depth))
        sizes = level.groupBy(region.alias("region")).agg(F.count("*").alias("size")).where("size > 1")
        sizes = scratch.write(sizes, f"{name}-sizes-{depth}")
        level = level.withColumn("region", region).join(maybe_broadcast(sizes, "32"), "region")
        level = scratch.write(level, f"{name}-regions-{depth}")
        final = F.lit(depth == DEPTHS[-1]) | (F.col("size") <= REGION_SETS)
        found.append(level.where(final).select("region", "member", "size"))
        level = level.where(~final).select("member", "tree", "label")
        if level.isEmpty():
            break
    regions = reduce(DataFrame.unionByName, found)
    # Several orders often bring the same sets together; one region for them will do.
    same = regions.groupBy("region").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("member")).alias("members"))
    once = scratch.write(same.groupBy("n", "members").agg(F.min("region").alias("region")).select("region"), f"{name}-distinct")
    return scratch.write(regions.join(maybe_broadcast(once, "16"), "region"), f"{name}-regions")


def _first_tasks(regions: DataFrame) -> DataFrame:
    """One task for a region, or one for each block of a large one, to which its leaders are added."""
    blocks = F.ceil(F.col("size") / REGION_SETS).cast("int")
    leads = (F.col("size") > REGION_SETS) & (F.pmod(F.xxhash64("member", "region"), F.col("size")) < LEADERS)
    block = F.pmod(F.xxhash64("member"), blocks).cast("int")
    places = F.when(leads, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(block))
    return regions.select("region", "member", F.explode(places).alias("i"), F.lit(0).alias("j"))


def _open_tasks(scratch: Scratch, regions: DataFrame, groups: DataFrame) -> DataFrame:
    """Tasks for the regions that hold sets of several groups.

    Sets outside the largest group of a region meet all of its sets; within that
    group nothing is left to find.
    """
    component = F.coalesce("component", "member").alias("component")
    grouped = regions.join(maybe_broadcast(groups, "32"), F.col("member") == F.col("node"), "left").select("region", "member", "size", component)
    grouped = scratch.write(grouped, "grouped-regions")
    shares = grouped.groupBy("region", "component").agg(F.count("*").alias("n"))
    main = shares.groupBy("region").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
    main = scratch.write(main.where("components > 1").select("region", "main.n", F.col("main.component").alias("main")), "open-regions")
    opened = grouped.join(maybe_broadcast(main, "40"), "region")
    small = F.col("size") <= REGION_SETS
    blocks = F.when(small, 1).otherwise(F.ceil(F.col("size") / REGION_SETS)).cast("int")
    apart_blocks = F.when(small, 1).otherwise(F.ceil((F.col("size") - F.col("n")) / REGION_SETS)).cast("int")
    own, apart = F.pmod(F.xxhash64("member"), blocks).cast("int"), F.pmod(F.xxhash64("member"), apart_blocks).cast("int")
    as_any = F.transform(F.sequence(F.lit(0), apart_blocks - 1), lambda j: F.struct(own.alias("i"), j.alias("j")))
    as_apart = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(i.alias("i"), apart.alias("j")))
    places = F.when(F.col("component") == F.col("main"), as_any).otherwise(F.array_union(as_any, as_apart))
    return opened.select("region", "member", F.explode(places).alias("at")).select("region", "member", "at.i", "at.j")


def _connect(scratch: Scratch, rows: DataFrame, tasks: DataFrame, name: str) -> DataFrame:
    """Run tasks; returns ``src, dst`` for every set that is linked to a smaller one."""
    texts = rows.select(F.col("row").alias("member"), "text")
    placed = scratch.write(tasks, f"{name}-tasks")
    wanted = scratch.write(placed.select("member").distinct(), f"{name}-wanted")
    texts = texts.join(maybe_broadcast(wanted, "16"), "member")
    found = placed.join(texts, "member").groupBy("region", "i", "j").applyInArrow(connect_sets, "member long, least long")
    links = found.where("least < member").select(F.col("member").alias("src"), F.col("least").alias("dst")).distinct()
    return scratch.write(links, f"{name}-links")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
