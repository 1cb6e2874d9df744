import random

from unionframe.operators import graph


def test_long_paths_and_hot_nodes(spark, monkeypatch):
    """Every component has its smallest node's name, and the steps together store few rows for each edge."""
    stored, write = [], graph.Scratch.write

    def counted(scratch, df, name):
        table = write(scratch, df, name)
        stored.append(table.count())
        return table

    monkeypatch.setattr(graph.Scratch, "write", counted)
    rng = random.Random(3)
    mixed = rng.sample(range(1000, 1200), 200)
    path = [(i, i + 1) for i in range(200)] + list(zip(mixed, mixed[1:], strict=False))
    star = [(5000, i) for i in range(4000, 4100)] + [(4000, 5000), (5000, 5000)]
    edges = spark.createDataFrame([(f"{a:05}", f"{b:05}") for a, b in path + star], "src string, dst string")
    alone = spark.createDataFrame([("09000",), ("09000",)], "node string")
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").unionByName(alone)

    found = graph.connected_components(edges, nodes).collect()
    expected = {f"{i:05}": "00000" for i in range(201)} | {f"{i:05}": "01000" for i in range(1000, 1200)}
    expected |= {f"{i:05}": "04000" for i in [*range(4000, 4100), 5000]} | {"09000": "09000"}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
    assert sum(stored) < 12 * edges.count()
