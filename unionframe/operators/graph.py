"""Connected components of a large graph, as DataFrame joins and aggregates.

The graph is contracted step by step, as in Bögeholz, Brand and Todor, "In-database
connected component analysis" (ICDE 2020).  Every node moves to the first node among
itself and its neighbours; edges then connect the places moved to, and those within one
place are gone.  The first step takes nodes in their own order, which settles most small
components at once.  Later steps take them in a random order, new each time, so that
whatever the graph's shape a constant share of the remaining nodes is expected to
disappear.  All steps together therefore move data in proportion to the graph.  Between
steps the edges are stored in the shared checkpoint folder, which cuts the lineage and
lets a lost executor's work be recovered without replaying earlier steps.

A node of very high degree (one phone shared by many records) is safe: the place it
moves to comes from an aggregate that is combined before the shuffle, and is joined back
by broadcast where the measured size allows it, else by a join of two plain shuffles,
which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unionframe.staging import Scratch, maybe_broadcast

# Bytes of a row with two nodes, given as text or numbers.
_ROW_BYTES = "32 + octet_length(string({0})) + octet_length(string({1}))"


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def _neighbours(e: DataFrame) -> DataFrame:
    """Both directions of every edge."""
    return e.select(F.col("a").alias("node"), F.col("b").alias("to")).unionByName(
        e.select(F.col("b").alias("node"), F.col("a").alias("to"))
    )


def _shuffled_moves(e: DataFrame, step: int) -> DataFrame:
    """Where each node moves if nodes are taken in the random order of this step."""
    place = lambda c: F.struct(F.xxhash64(c, F.lit(step)).alias("order"), F.col(c).alias("to"))
    first = _neighbours(e).groupBy("node").agg(F.min(place("to")).alias("first"))
    return first.select("node", F.least("first", place("node"))["to"].alias("to"))


def _moved(moves: DataFrame) -> DataFrame:
    """The nodes that do not stay, for broadcast where their size allows it."""
    return maybe_broadcast(moves.where(F.col("node") != F.col("to")), _ROW_BYTES.format("node", "to"))


def _follow(df: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """Replace the nodes of a column by the places they moved to; others stay."""
    moved = moved.select(F.col("node").alias("__node"), F.col("to").alias("__to"))
    joined = df.join(moved, F.col(column) == F.col("__node"), "left")
    return joined.withColumn(column, F.coalesce("__to", column)).drop("__node", "__to")


def _contract(e: DataFrame, moves: DataFrame) -> DataFrame:
    """Edges between the places that nodes moved to."""
    moved = _moved(moves)
    return _canonical(_follow(_follow(e, "a", moved), "b", moved).toDF("src", "dst"))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type; ``nodes`` has
    ``node``, names all nodes of the edges, and may include nodes without
    edges.  Returns ``node, component``, stored, with one row per node.  Runs
    until no edge is left.
    """
    scratch = Scratch(edges.sparkSession, "components")
    e = scratch.write(_canonical(edges), "edges-0")
    reached = _neighbours(e).unionByName(nodes.select("node", F.col("node").alias("to")))
    first = scratch.write(reached.groupBy("node").agg(F.min("to").alias("to")), "moves-0")
    e = scratch.write(_contract(e, first), "edges-1")

    later = []
    while not e.isEmpty():
        step = len(later) + 1
        later.append(scratch.write(_shuffled_moves(e, step), f"moves-{step}"))
        e = scratch.write(_contract(e, later[-1]), f"edges-{step + 1}")
    if later:
        # The smallest node of a component never moves in the first step, so it is among those left after it.
        ends = later[-1]
        for step in range(len(later) - 1, 0, -1):
            ends = scratch.write(_follow(later[step - 1], "to", _moved(ends)), f"ends-{step}")
        least = ends.groupBy("to").agg(F.min("node").alias("least"))
        names = scratch.write(ends.join(least, "to").select("node", F.col("least").alias("to")), "names")
        first = _follow(first, "to", _moved(names))
    return scratch.finish(first.select("node", F.col("to").alias("component")))
