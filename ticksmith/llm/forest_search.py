"""Approximate nearest neighbours: a forest of random-projection trees with one priority queue.

The trees are fitted on a bounded sample and every row is placed in one leaf of each tree. A query
walks all trees through a single queue, which always opens the branch whose splits it misses by the
least. The number of leaves it opens is set on the sample, where the true neighbours are known. The
rows in those leaves are ranked by their exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm import vectors as vec
from ticksmith.llm.frames import map_arrow

SAMPLE_ROWS = 10_000
TREES = 4
LEAF_ROWS = 1000
MOST_LEAVES = 512
RECALL = 0.96


@dataclass(frozen=True)
class Tree:
    """Inner node n splits by normals[n] . x > offsets[n]; children < 0 are leaves -1 - leaf."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int


def grow(rows: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Split at the median of a random direction, down to `depth`; equal rows stay together."""
    normals, offsets, children, leaves = [], [], [], 0

    def split(members: np.ndarray, level: int) -> int:
        nonlocal leaves
        if level < depth and len(members) > 1:
            a, b = rows[rng.choice(members, 2, replace=False)]
            normal = a - b if np.any(a != b) else rng.normal(size=rows.shape[1])
            normal = normal / np.linalg.norm(normal)
            height = rows[members] @ normal
            offset = float(np.median(height))
            above = height > offset
            if above.any():
                node = len(normals)
                normals.append(normal), offsets.append(offset), children.append([0, 0])
                children[node] = [split(members[~above], level + 1), split(members[above], level + 1)]
                return node
        leaves += 1
        return -leaves

    split(np.arange(len(rows)), 0)
    width = rows.shape[1]
    return Tree(np.array(normals).reshape(-1, width), np.array(offsets), np.array(children, dtype=np.int64).reshape(-1, 2), leaves)


def place(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    node = np.zeros(len(rows), dtype=np.int64) if len(tree.normals) else np.full(len(rows), -1)
    while (inner := np.flatnonzero(node >= 0)).size:
        at = node[inner]
        above = np.einsum("ij,ij->i", rows[inner], tree.normals[at]) > tree.offsets[at]
        node[inner] = tree.children[at, above.astype(int)]
    return -1 - node


def walk(trees: list[Tree], query: np.ndarray, most: int) -> list[tuple[int, int]]:
    """(tree, leaf) in the order in which the shared queue opens them."""
    margins = [(t.normals @ query - t.offsets).tolist() for t in trees]
    queue = [(0.0, number, 0 if len(t.normals) else -1) for number, t in enumerate(trees)]
    opened = []
    while queue and len(opened) < most:
        missed, number, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[number][node]
            low, high = trees[number].children[node].tolist()
            node, other = (high, low) if margin > 0 else (low, high)
            heapq.heappush(queue, (max(missed, abs(margin)), number, other))
        opened.append((number, -1 - node))
    return opened


def leaves_to_open(trees: list[Tree], ids: np.ndarray, rows: np.ndarray, k: int, recall: float, tests: int = 100) -> int:
    """How many leaves find the share `recall` of the true neighbours of sampled rows."""
    placed = [place(t, rows) for t in trees]
    total = sum(t.leaves for t in trees)
    ranks = []
    for q in range(min(tests, len(rows))):
        _, near, _ = vec.best_rows(ids[q:q + 1], rows[q:q + 1], ids, rows, k)
        order = {leaf: n for n, leaf in enumerate(walk(trees, rows[q], total))}
        near = np.flatnonzero(np.isin(ids, near))
        ranks += [min(order[number, leaf[x]] for number, leaf in enumerate(placed)) for x in near]
    return int(np.quantile(ranks, recall, method="higher")) + 1 if ranks else total


def search(queries: DataFrame, data: DataFrame, k: int, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id, score: for each query k rows of large inner product, nearest first.

    Both sides have columns id and vector, see `vectors.usable`; rows of length zero take no part. The
    query's own id is left out, a repeated id counts once, ties go to the smaller id, and scores are exact. About the share
    `recall` of the true k best is found. With few rows every leaf is opened, so no query goes short.
    """
    long_enough = F.exists("vector", lambda x: x != 0)
    queries, data = queries.where(long_enough), data.where(long_enough)
    ids, rows = vec.sample(data, SAMPLE_ROWS)
    if not len(ids):
        return vec.ranked(data.sparkSession.createDataFrame([], "query_id long, vec_id long, score double"), k)
    width, total = rows.shape[1], data.count()
    depth = int(np.ceil(np.log2(max(1, min(total / LEAF_ROWS, MOST_LEAVES)))))
    rng = np.random.default_rng(5)
    trees = [grow(rows, depth, rng) for _ in range(TREES)]
    most = leaves_to_open(trees, ids, rows, k, recall)
    once = np.unique(ids, return_index=True)[1]
    ids, rows = ids[once], rows[once]
    sampled = [place(tree, rows) for tree in trees]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = vec.matrix(batch.column("vector"), width)
            for number, tree in enumerate(trees):
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(place(tree, own) + number * MOST_LEAVES * 2)],
                                                 names=["id", "vector", "leaf"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, asking = vec.matrix(batch.column("vector"), width), batch.column("id").to_numpy()
            least, leaves = np.full(len(own), -np.inf), []
            for q in range(len(own)):
                opened = walk(trees, own[q], most)
                leaves.append([leaf + number * MOST_LEAVES * 2 for number, leaf in opened])
                # sampled rows in the same leaves will be found, so worse ones need not be sent on
                reached = np.zeros(len(ids), dtype=bool)
                for number, leaf in opened:
                    reached |= sampled[number] == leaf
                _, _, score = vec.best_rows(asking[q:q + 1], own[q:q + 1], ids[reached], rows[reached], k)
                if len(score) == k:
                    least[q] = score[-1] - 1e-9 * (1 + abs(score[-1]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(least), pa.array(leaves, pa.list_(pa.int64()))],
                                             names=["id", "vector", "least", "leaves"])

    placed = data.transform(map_arrow, index, "id long, vector array<double>, leaf long")
    sizes = {r["leaf"]: -(-r["count"] // vec.BLOCK_ROWS) for r in placed.groupBy("leaf").count().collect()}  # one row per leaf
    parts = F.create_map(*[x for leaf, n in sizes.items() for x in (F.lit(leaf), F.lit(n))])
    placed = placed.select("id", "vector", (F.col("leaf") * (1 << 32) + F.pmod(F.xxhash64("id"), parts[F.col("leaf")])).alias("block"))
    asked = (queries.transform(map_arrow, ask, "id long, vector array<double>, least double, leaves array<long>")
             .withColumn("leaf", F.explode("leaves")).where(parts[F.col("leaf")].isNotNull())
             .withColumn("part", F.explode(F.sequence(F.lit(0), parts[F.col("leaf")] - 1)))
             .select("id", "vector", "least", (F.col("leaf") * (1 << 32) + F.col("part")).alias("block")))

    def rerank(asking: pa.Table, own: pa.Table) -> pa.Table:
        own = own.take(pa.array(np.unique(own.column("id").to_numpy(), return_index=True)[1]))
        sides = [(t.column("id").to_numpy(), vec.matrix(t.column("vector").combine_chunks(), width)) for t in (asking, own)]
        found = vec.best_rows(*sides[0], *sides[1], k, asking.column("least").to_numpy())
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = asked.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(rerank, "query_id long, vec_id long, score double")
    # trees share rows; the same pair can differ in its last bits from block to block
    return vec.ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
