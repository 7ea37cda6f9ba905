"""Mixing: targets against plain water filling, totals near targets, odd rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from ticksmith.llm import source_mixing
from tests.conftest import sf_dir


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 3 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3.0 * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_each_source_meets_its_target(spark, folder):
    documents = spark.read.parquet(sf_dir(folder) + "/documents.parquet")
    rows = source_mixing.mix_sources(documents).collect()
    plain = [(r.doc_id, r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in documents.collect()]
    assert sorted((r.doc_id, r.source or "", r.size) for r in rows) == sorted((a, b or "", c) for a, b, c in plain)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    targets = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.target == 0 or r.rate == pytest.approx(min(3, r.target / r.source_size))
    for source, target in targets.items():
        least = min((r.size for r in rows if r.source == source and r.size), default=0)  # whole copies cannot come nearer
        assert abs(taken[source] - target) <= max(0.05 * target, least)
    again = source_mixing.mix_sources(documents.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_odd_rows(spark):
    rows = [(1, "a b", None), (1, "a b", None), (2, None, "s"), (None, "one two three", "t"), (3, "", "u")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert source_mixing.mix_sources(documents).count() == 5
    assert source_mixing.mix_sources(documents.limit(0)).count() == 0
    empty = source_mixing.mix_sources(documents.where("doc_id in (2, 3)")).collect()
    assert [(r.size, r.taken, r.target) for r in empty] == [(0, 0, 0.0)] * 2
