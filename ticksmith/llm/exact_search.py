"""Exact top-k search by inner product: a Voronoi join.

Vectors are grouped by their nearest pivot. From the size and radius of each group follow bounds on
every inner product between a group of queries and a group of data. A group of queries goes only to
the data groups that can hold one of its k best, and each block of a data group is solved locally.
Queries are the smaller side, so they are the side that is replicated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm import vectors as vec
from ticksmith.llm.frames import map_arrow

PIVOTS = 32


def top_k(queries: DataFrame, data: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank, vec_id, score for each query's k largest inner products, its own id left out.

    Both sides have columns id and vector, see `vectors.usable`. Ties go to the smaller id. A repeated
    row is a candidate of its own, but is asked once: an id is one query. Queries get fewer than k rows only if there are fewer candidates.
    """
    _, centres = vec.sample(data, pivots)
    if not len(centres):
        centres = np.zeros((1, 1))
    width = centres.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = vec.matrix(batch.column("vector"), width)
            squares = (centres ** 2).sum(axis=1) - 2 * rows @ centres.T
            group = squares.argmin(axis=1)
            radius = np.sqrt(((rows - centres[group]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(group), pa.array(radius)],
                                             names=["id", "vector", "cell", "radius"])

    schema = "id long, vector array<double>, cell long, radius double"
    queries, data = queries.dropDuplicates(["id"]).transform(map_arrow, assign, schema), data.transform(map_arrow, assign, schema)
    # one row per pivot on either side
    sizes = [side.groupBy("cell").agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("n"), F.max("radius").alias("radius")).collect()
             for side in (queries, data)]
    asked, held = ({r["cell"]: (r["ids"], r["radius"]) for r in side} for side in sizes)
    parts = {r["cell"]: -(-r["n"] // vec.BLOCK_ROWS) for r in sizes[1]}
    goals = needed_cells(centres, asked, held, k)
    if not goals:
        return vec.ranked(data.sparkSession.createDataFrame([], "query_id long, vec_id long, score double"), k)
    # one entry per pivot, however many blocks its rows fill
    near = F.create_map(*[x for cell, to in goals.items() for x in (F.lit(cell), F.array(*map(F.lit, to)))])
    salt = F.create_map(*[x for cell, n in parts.items() for x in (F.lit(cell), F.lit(n))])
    block = (F.col("cell") * (1 << 32) + F.col("part")).alias("block")
    sent = (queries.select("id", "vector", F.explode(near[F.col("cell")]).alias("cell"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), salt[F.col("cell")] - 1))).select("id", "vector", block))
    placed = data.withColumn("part", F.pmod(F.xxhash64("id"), salt[F.col("cell")])).select("id", "vector", block)

    def solve(asking: pa.Table, rows: pa.Table) -> pa.Table:
        sides = [(t.column("id").to_numpy(), vec.matrix(t.column("vector").combine_chunks(), width)) for t in (asking, rows)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), vec.best_rows(*sides[0], *sides[1], k))))

    found = sent.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(solve, "query_id long, vec_id long, score double")
    return vec.ranked(found, k)


def needed_cells(centres: np.ndarray, asked: dict, held: dict, k: int) -> dict[int, list[int]]:
    """For each cell with queries, the data cells that can hold one of a query's k best.

    For a query q within R of pivot p and a row x within r of pivot c, q.x differs from p.c by at most
    |p| r + |c| R + R r. Cells taken from the best lower bound on until they hold k other ids than the
    query's, which each of them can hold, set the score that other cells must be able to reach.
    """
    cells = sorted(held)
    norms = np.sqrt((centres ** 2).sum(axis=1))
    counts, radii = np.array([held[c][0] for c in cells]), np.array([held[c][1] for c in cells])
    goals = {}
    for cell, (_, reach) in asked.items():
        if not cells:
            continue
        middle = centres[cells] @ centres[cell]
        slack = norms[cell] * radii + norms[cells] * reach + reach * radii
        slack += 1e-9 * (1 + np.abs(middle) + slack)
        order = np.argsort(slack - middle)
        enough = np.searchsorted(np.cumsum(counts[order] - 1), k)
        least = (middle - slack)[order[enough]] if enough < len(order) else -np.inf
        goals[cell] = [c for c, high in zip(cells, middle + slack) if high >= least]
    return goals
