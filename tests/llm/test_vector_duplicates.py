"""Near-duplicate vectors against plain comparison of all pairs of a label."""

from __future__ import annotations

import numpy as np
import pytest

from ticksmith.llm import queries, vector_duplicates
from tests.conftest import sf_dir

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows: list, cosine: float = 0.98) -> list:
    """(vec_id, n_links, component_id, kept) in the order of the rows."""
    width = max(len(v) for _, v, _ in rows if v)
    usable = [i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for i, v, label in rows]
    x = np.array([(list(v) + [0.0] * width)[:width] if good else [0.0] * width for (_, v, _), good in zip(rows, usable)])
    x = x / (np.linalg.norm(x, axis=1, keepdims=True) + 1e-300)
    labels = np.array([-1 if label is None else label for _, _, label in rows])
    linked = (x @ x.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    result = []
    for start, (vec_id, _, _) in enumerate(rows):
        seen, front = {start}, [start]
        while front:
            front = [j for j in np.flatnonzero(linked[front].any(axis=0)).tolist() if j not in seen]
            seen.update(front)
        component = min((rows[j][0] for j in seen), default=None) if vec_id is not None else None
        result.append((vec_id, int(linked[start].sum()), component, component == vec_id))
    return result


def found(frame) -> list:
    return sorted((tuple(r) for r in frame.collect()), key=str)


def clusters(rng, sizes: list, spread: float, width: int = 64) -> list:
    centres = rng.normal(size=(len(sizes), width))
    return [(centre / np.linalg.norm(centre) + rng.normal(size=width) * spread / np.sqrt(width)).tolist() for centre, n in zip(centres, sizes) for _ in range(n)]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_whole_tables(spark, folder):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(sf_dir(folder) + "/embeddings.parquet").collect()]
    assert found(queries.duplicate_vectors(spark, sf_dir(folder))) == sorted(plain(rows), key=str)


def test_links_in_blocks(spark, monkeypatch):
    """Groups from two vectors to hundreds, around the threshold, some copied, with blocks smaller than the groups."""
    monkeypatch.setattr(vector_duplicates, "BLOCK", 64)
    rng = np.random.default_rng(4)
    vectors = clusters(rng, [300, 100, *[2] * 200, *[1] * 100], 0.13)
    rows = [(3 * i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(3 * i + 1, v, 1) for i, v in enumerate(vectors[:50])] + [(5000 + i, vectors[1], 1) for i in range(200)]
    data = spark.createDataFrame(rows, SCHEMA)
    expected, got = sorted(plain(rows)), sorted(tuple(r) for r in vector_duplicates.near_duplicates(data).collect())
    links, true = sum(r[1] for r in got), sum(r[1] for r in expected)
    assert true > 50_000 and 0.9995 * true <= links <= true
    assert all(a[1] <= b[1] for a, b in zip(got, expected))
    assert [r[2:] for r in got] == [r[2:] for r in expected]


def test_recall_at_the_threshold(spark):
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(2, 20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    a, b = (vector_duplicates.cell_pairs(side, 0.98) for side in (x, y))
    assert np.mean((a[:, :, None] == b[:, None]).any(axis=(1, 2))) > 0.999


def test_odd_rows(spark):
    same = [1.0, 0.0, 0.0]
    rows = [(4, same, 1), (4, same, 1), (9, same, 1), (2, [5.0], 1), (1, same, 2), (3, same, None), (None, same, 1), (5, None, 1), (6, [], 1), (7, [0.0, 0.0], 1),
            (8, [float("nan"), 1.0], 1), (10, [None, 1.0], 1), (11, [float("inf"), 1.0], 1), (12, [1e-200, 0.0], 1), (13, [0.98, 0.2], 1), (14, [-1.0, 0.0], 1)]
    data = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "label node", "vec_id vector")
    alone = [(i, 0, i, True) for i in (1, 3, None, 5, 6, 7, 8, 10, 11, 14)]
    together = [(4, 4, 2, False), (4, 4, 2, False), (9, 4, 2, False), (2, 4, 2, True), (12, 4, 2, False)]
    near = sorted(found(vector_duplicates.near_duplicates(data, 0.99)), key=str)
    assert near == sorted([*alone, *together, (13, 0, 13, True)], key=str)
    assert found(vector_duplicates.near_duplicates(data.limit(0))) == []


def test_nearest_lattice_point():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2000, 8)) * 3
    own = vector_duplicates.nearest_point(x)
    assert np.all(own.sum(axis=1) % 2 == 0) and np.all((2 * own) % 2 == (2 * own[:, :1]) % 2)
    distance = ((x - own) ** 2).sum(axis=1)
    others = ((x[:, None] - own[:, None] - vector_duplicates._NEXT) ** 2).sum(axis=2)
    assert len(vector_duplicates._NEXT) == 240 and np.all(distance[:, None] <= others + 1e-9) and distance.max() <= 1
