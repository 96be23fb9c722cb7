"""Approximate nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one of
its leaves. A query visits leaves best bin first: a priority queue always opens
the closest branch seen so far. How many leaves to visit is measured, not
guessed. For some calibration queries the true neighbours are found by brute
force, and visits are widened until the wanted share of these is reached.

Equal vectors are represented by the few smallest ids that can appear in a
result, so a vector that fills a third of the table costs no more than another.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.storage import written

NEIGHBOURS = 5
RECALL = 0.95
#: Vectors that the tree is fitted on, and vectors per leaf among them.
SAMPLE_ROWS = 50_000
LEAF_ROWS = 50
BRANCHES = 8
CALIBRATION_QUERIES = 200
#: Vectors that one task compares with the queries that visit them. Small leaves share a block, large ones are split.
BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 256
_ROUNDS = 8


@dataclass(frozen=True)
class KMeansTree:
    """Centres of all branches; ``children[i]`` are the branches below ``i``, none for a leaf. Branch 0 is the root."""

    centres: np.ndarray
    children: list[np.ndarray]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by always taking the closest branch."""
        at = np.zeros(len(vectors), np.int64)
        waiting = [0]
        while waiting:
            branch = waiting.pop()
            rows = np.flatnonzero(at == branch)
            below = self.children[branch]
            if len(rows) and len(below):
                at[rows] = below[np.argmax(vectors[rows] @ self.centres[below].T - self._half(below), axis=1)]
                waiting.extend(below.tolist())
        return at

    def _half(self, branches: np.ndarray) -> np.ndarray:
        return (self.centres[branches] ** 2).sum(axis=1) / 2

    def visit_order(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves in best-bin-first order."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < leaves:
            _, branch = heapq.heappop(queue)
            below = self.children[branch]
            if not len(below):
                found.append(branch)
                continue
            for distance, child in zip((self._half(below) - self.centres[below] @ vector).tolist(), below.tolist()):
                heapq.heappush(queue, (distance, child))
        return found


def fit_tree(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS, seed: int = 5) -> KMeansTree:
    """Split unit vectors by k-means again and again until a branch holds ``leaf_rows`` or fewer."""
    random = np.random.default_rng(seed)
    centres, children, waiting = [vectors.mean(axis=0)], [np.zeros(0, np.int64)], [(0, np.arange(len(vectors)))]
    while waiting:
        branch, rows = waiting.pop()
        if len(rows) <= leaf_rows:
            continue
        own = vectors[rows]
        means = own[random.choice(len(own), min(BRANCHES, len(own)), replace=False)]
        for _ in range(_ROUNDS):
            nearest = np.argmax(own @ means.T - (means**2).sum(axis=1) / 2, axis=1)
            means = np.stack([own[nearest == k].mean(axis=0) for k in np.unique(nearest)])
        nearest = np.argmax(own @ means.T - (means**2).sum(axis=1) / 2, axis=1)
        parts = [rows[nearest == k] for k in range(len(means))]
        if max(map(len, parts)) == len(rows):
            continue  # equal vectors cannot be split
        children[branch] = np.arange(len(centres), len(centres) + len(means))
        centres.extend(means)
        waiting.extend(zip(children[branch].tolist(), parts))
        children.extend(np.zeros(0, np.int64) for _ in means)
    return KMeansTree(np.stack(centres), children)


def _vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int,
          among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` nearest vectors of each query, ties to smaller ids: query numbers, row numbers and cosines.

    ``among`` says which vectors a query may find (one row per query).

    A matrix product finds candidates. Their cosines are then summed in one
    fixed order, so that equal pairs of vectors get exactly equal scores.
    """
    close = _unit(queries) @ _unit(vectors).T
    if among is not None:
        close[~among] = -3.0
    kth = np.partition(close, -count, axis=1)[:, -count] if close.shape[1] > count else np.full(len(close), -2.0)
    query, row = np.nonzero(close >= np.maximum(kth, -2.0)[:, None] - 1e-9)
    a, b = queries[query], vectors[row]
    score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < count], row[place < count], score[place < count]


def blocks_of_leaves(sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Deal leaves to blocks of about ``BLOCK_ROWS`` vectors: each leaf's first block and number of blocks.

    Leaves that follow each other share a block until it is full; a larger leaf gets several of its own.
    """
    first, blocks = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    block, filled = 0, 0
    for leaf, size in enumerate(sizes):
        if filled and filled + size > BLOCK_ROWS:
            block, filled = block + 1, 0
        first[leaf], blocks[leaf] = block, max(1, -(-size // BLOCK_ROWS))
        block, filled = block + blocks[leaf] - 1, filled + size if blocks[leaf] == 1 else BLOCK_ROWS
    return first, blocks


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Vectors with finite components that are not all zero, of the most frequent length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists(vector, lambda x: x != 0))
    sizes = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size(vector) == (sizes.n if sizes else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       count: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``count`` vectors closest to each query by cosine, a query itself excepted.

    ``queries`` are rows of ``vectors``. Returns ``query_id``, ``rank`` (from
    1), ``key`` and ``score``, nearest first, ties to the smaller key. Vectors
    that are null, zero or hold null or non-finite components take no part,
    nor do rows without a key or with a vector of unusual length. A key that is repeated with
    the same vector counts once. Few vectors give shorter results.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("vector")), "vector")
    copies = Window.partitionBy("vector").orderBy("id")
    kept = written(rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1), "vectors")
    total = kept.count()
    asked = queries.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("vector")).distinct()
    asked = written(asked.join(kept.where("copy = 1").select("vector", F.col("id").alias("same")), "vector"), "queries")
    schema = f"query_id long, rank int, {key} long, score double"
    if not total or asked.isEmpty():
        return spark.createDataFrame([], schema)

    share = min(1.0, SAMPLE_ROWS / total)
    sample = kept.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share)).select("vector").limit(SAMPLE_ROWS)
    fitted_on = _vectors(sample.toArrow().column("vector").combine_chunks())
    tree = fit_tree(_unit(fitted_on if len(fitted_on) else np.ones((1, 1))))
    shared = spark.sparkContext.broadcast(tree)

    def filed(batches):
        for batch in batches:
            leaves = shared.value.leaves_of(_unit(_vectors(batch.column("vector"))))
            yield batch.append_column("leaf", pa.array(leaves))

    kind = dict(kept.dtypes)["vector"]
    index = written(kept.select("id", "vector").mapInArrow(filed, f"id long, vector {kind}, leaf long"), "vector-index")
    distinct = asked.groupBy("same").agg(F.first("vector").alias("vector"))
    visits = _calibrated_visits(index, distinct, tree, count, recall)

    # One row per leaf, of which there are fewer than sampled vectors.
    sizes = {r["leaf"]: r["n"] for r in index.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    first, count_of = blocks_of_leaves([sizes.get(leaf, 0) for leaf in range(len(tree.children))])
    layout = spark.createDataFrame([(leaf, int(first[leaf]), int(count_of[leaf])) for leaf in sizes], "leaf long, first long, blocks long")
    dealt = index.join(F.broadcast(layout), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks"))).alias("block"), "leaf", "id", "vector")

    def opened(batches):
        """Send each query once to every block that holds a leaf it visits, with the list of these leaves."""
        for batch in batches:
            for row, vector in enumerate(_unit(_vectors(batch.column("vector")))):
                leaves = np.array(shared.value.visit_order(vector, visits), np.int64)
                where = np.repeat(first[leaves], count_of[leaves])
                where += np.arange(len(where)) - np.repeat(np.cumsum(count_of[leaves]) - count_of[leaves], count_of[leaves])
                order = np.argsort(where, kind="stable")
                blocks, starts = np.unique(where[order], return_index=True)
                lists = pa.ListArray.from_arrays(np.r_[starts, len(order)].astype(np.int32), np.repeat(leaves, count_of[leaves])[order])
                yield pa.RecordBatch.from_arrays([pa.array(blocks), lists, *batch.take(pa.array([row] * len(blocks))).columns],
                                                 ["block", "leaves", *batch.schema.names])

    visited = distinct.select("same", "vector").mapInArrow(opened, f"block long, leaves array<long>, same long, vector {kind}")

    def searched(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [pa.table({"same": pa.array([], pa.int64()), "found": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if right.num_rows:
            ids, data = right["id"].to_numpy(), _vectors(right["vector"].combine_chunks())
            names, leaf = np.unique(right["leaf"].to_numpy(), return_inverse=True)
            for start in range(0, left.num_rows, QUERIES_AT_ONCE):
                part = left.slice(start, QUERIES_AT_ONCE)
                open_ = np.zeros((part.num_rows, len(names)), bool)
                for row, leaves in enumerate(part["leaves"].to_pylist()):
                    open_[row, np.isin(names, leaves)] = True
                query, row, score = _best(_vectors(part["vector"].combine_chunks()), data, ids, count + 1, open_[:, leaf])
                found.append(pa.table({"same": part["same"].to_numpy()[query], "found": ids[row], "score": score}))
        return pa.concat_tables(found)

    near = visited.groupBy("block").cogroup(dealt.groupBy("block")).applyInArrow(searched, "same long, found long, score double")
    best = Window.partitionBy("same").orderBy(F.desc("score"), "found")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (
        asked.select(F.col("id").alias("query_id"), "same").join(near, "same").where("found != query_id")
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
        .select("query_id", "rank", F.col("found").alias(key), "score")
    )


def _calibrated_visits(index: DataFrame, queries: DataFrame, tree: KMeansTree, count: int, recall: float) -> int:
    """Leaves to visit so that calibration queries find ``recall`` of their true neighbours."""
    chosen = queries.orderBy(F.xxhash64("same"), "same").limit(CALIBRATION_QUERIES).toArrow()
    points = _vectors(chosen.column("vector").combine_chunks())

    def exact(batches):
        for batch in batches:
            if batch.num_rows:
                query, row, score = _best(points, _vectors(batch.column("vector")), batch.column("id").to_numpy(), count + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), batch.column("leaf").take(pa.array(row)), pa.array(score)], ["query", "leaf", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "leaf")
    true = index.mapInArrow(exact, "query long, leaf long, score double").withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= count + 1).select("query", "leaf").toPandas()
    orders = [{leaf: k for k, leaf in enumerate(tree.visit_order(p, len(tree.children)))} for p in _unit(points)]
    needed = np.sort([orders[q][leaf] + 1 for q, leaf in zip(true["query"], true["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])
