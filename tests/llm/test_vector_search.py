"""Vector searches against plain comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticksmith.llm import exact_search, forest_search, queries
from ticksmith.llm import vectors as vec
from tests.conftest import sf_dir, write_table


def plain(rows: list, ask: int, k: int) -> dict:
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows])
    result = {}
    for q in np.flatnonzero(ids % ask == 0):
        score = x @ x[q]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[q]][:k]
        result[int(ids[q])] = [(int(ids[j]), float(score[j])) for j in order]
    return result


def grouped(frame) -> dict:
    result: dict = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        own = result.setdefault(r.query_id, [])
        own.append((r.vec_id, r.score))
        assert r.rank == len(own)
    return result


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_exact_search_over_whole_numbers(spark, folder):
    rows = spark.read.parquet(sf_dir(folder) + "/embeddings.parquet").collect()
    good = [(r.vec_id, [int(np.floor(256 * float(x))) for x in r.embedding]) for r in rows
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    assert grouped(queries.exact_neighbours(spark, sf_dir(folder))) == plain(good, 50, 5)


def test_exact_search_leaves_out_vectors_that_are_not_finite(spark, tmp_path):
    rows = [(i, [1.0, i / 256]) for i in range(8)]
    odd = [(50, [float("nan"), 9.0]), (51, [float("inf"), 1.0]), (52, [float("-inf"), 1.0]), (53, [None, 9.0])]
    folder = write_table(spark, tmp_path, "embeddings", rows + odd, "vec_id long, embedding array<float>")
    expected = [(i, 256 * 256) for i in range(1, 6)]
    assert grouped(queries.exact_neighbours(spark, folder)) == {0: expected}


def test_bounds_leave_out_far_groups(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (100 * np.eye(8)[i % 8] + rng.normal(size=8)).tolist()) for i in range(800)]
    data = spark.createDataFrame(rows, "id long, vector array<double>")
    found = grouped(exact_search.top_k(data.where("id % 20 = 0"), data, 3, pivots=40))
    expected = plain(rows, 20, 3)
    assert {q: [i for i, _ in own] for q, own in found.items()} == {q: [i for i, _ in own] for q, own in expected.items()}
    centres = 100 * np.eye(8)
    cells = {c: (100, 5.0) for c in range(8)}
    assert exact_search.needed_cells(centres, cells, cells, 3) == {c: [c] for c in range(8)}


def test_a_repeated_query_row_is_asked_once(spark, tmp_path):
    rows = [(0, [1.0]), (0, [1.0]), *[(i, [i / 256]) for i in range(1, 10)]]
    folder = write_table(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<float>")
    assert grouped(queries.exact_neighbours(spark, folder)) == {0: [(i, 256 * i) for i in (9, 8, 7, 6, 5)]}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_forest_recall(spark, folder):
    rows = vec.usable(spark.read.parquet(sf_dir(folder) + "/embeddings.parquet")).where(F.exists("vector", lambda x: x != 0)).collect()
    expected = plain([tuple(r) for r in rows], 20, 20)
    found = grouped(queries.approximate_neighbours(spark, sf_dir(folder)))
    assert found.keys() == expected.keys() and all(len(own) == 20 for own in found.values())
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 20 for q in expected]
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("search", [exact_search.top_k, forest_search.search])
def test_odd_rows(spark, search):
    same = [1.0, 0.0]
    rows = [(1, same), (2, same), (3, same), (3, same), (4, [2.0]), (5, [float("nan"), 1.0]), (6, None), (7, [None, 1.0]), (8, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    data = vec.usable(table)
    found = grouped(search(data.where("id = 2"), data, 4))
    assert found == {2: [(4, 2.0), (1, 1.0), (3, 1.0), (3, 1.0)]} or found == {2: [(4, 2.0), (1, 1.0), (3, 1.0), (8, -1.0)]}
    assert search(data.limit(0), data.limit(0), 4).count() == 0
    assert search(data.limit(0), data, 4).count() == 0
