"""Connected components of a table of links, in a number of rounds that grows with the logarithm of their size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.storage import written

NODES_AT_ONCE = 500_000


def _own_stars(batches):
    """Replace a task's links by stars that connect the same nodes. After ``NODES_AT_ONCE`` nodes it starts anew."""
    lower: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := lower.get(node, node)) != node:
            lower[node] = lower.get(up, up)
            node = up
        return node

    def stars():
        found = [(node, root(node)) for node in lower]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in ([a for a, _ in found], [b for _, b in found])], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                lower[max(a, b)] = min(a, b)
        if len(lower) >= NODES_AT_ONCE:
            yield stars()
            lower.clear()
    yield stars()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour and no larger one, or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (``a``, ``b``) the smallest node it can reach: ``node``, ``root``.

    Each task first connects what its own links connect, which settles small
    tables. Then every round links each node's larger neighbours, then its smaller
    ones, to the smallest neighbour, until only stars are left. No node's
    neighbours are ever collected: each step is a minimum per node and a join.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    edges = written(edges.mapInArrow(_own_stars, "a long, b long"), "links")
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = written(large.where("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        edges = written(small.where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
