"""Shared parts of the vector searches: usable rows, matrices, and the best rows of one block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def usable(embeddings: DataFrame, vector: str = "embedding", transform=lambda x: x) -> DataFrame:
    """(id, vector) in double precision of all rows whose vector has finite components only.

    `transform` is applied to each component afterwards, as it can turn NaN and infinity into finite numbers.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (embeddings.select(F.col("vec_id").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where("id is not null and vector is not null").where(finite)
            .select("id", F.transform("vector", transform).alias("vector")))


def sample(vectors: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, matrix) of up to `rows` rows, drawn by hash, so always the same ones."""
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    return drawn.column("id").to_numpy(), matrix(drawn.column("vector").combine_chunks(), width)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows. Shorter ones count as zero in the components they lack."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if np.all(sizes == width):
        return values.reshape(-1, width)
    result = np.zeros((len(sizes), width))
    result[np.arange(width) < sizes[:, None]] = values
    return result


def best_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
              least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, score): each query's k largest inner products in a block, ties to smaller ids.

    A query's own id is left out, and so are scores under its `least`.
    """
    found = []
    scores = queries @ rows.T
    for q, own in enumerate(scores):
        own[ids == query_ids[q]] = -np.inf
        floor = np.partition(own, len(own) - k)[len(own) - k] if len(own) > k else -np.inf
        if least is not None:
            floor = max(floor, least[q])
        near = np.flatnonzero((own >= floor) & (own > -np.inf))
        near = near[np.lexsort((ids[near], -own[near]))[:k]]
        found.append((np.full(len(near), query_ids[q]), ids[near], own[near]))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (ids[:0], ids[:0], np.empty(0))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: the k best of what the blocks found."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
