"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ticksmith.llm import near_duplicates as nd
from ticksmith.llm.components import components


def plain_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows: list[tuple]) -> dict[int, tuple]:
    sets = {i: plain_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_texts() -> list[tuple]:
    """Texts made up for the test: a large group of edited copies, small groups and odd rows."""
    rng = random.Random(5)
    prose = lambda n: [rng.choice("alpha Beta gamma delta Äpfel nine ten of the and".split()) + str(rng.randrange(60)) for _ in range(n)]
    base, rows = prose(90), []
    for doc_id in range(360):
        if doc_id % 3 == 0:
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
        elif doc_id % 3 == 1 and doc_id > 10:
            words = (rows[rng.randrange(len(rows))][1] or "").split()
            if words and rng.random() < 0.7:
                words[rng.randrange(len(words))] = "changed"
        else:
            words = prose(rng.choice([1, 2, 4, 5, 6, 30, 200]))
        rows.append((doc_id, rng.choice([" ", "\n", "\t ", "\x0b"]).join(words)))
    return rows + [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One two"), (1004, "one\ttwo"), (1005, "one two three"), (1006, "a b")]


@pytest.mark.parametrize("block", [1024, 40])
def test_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = made_up_texts()
    documents = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "doc_id long, text string").repartition(4)
    found = {r[0]: tuple(r[1:]) for r in nd.near_duplicates(documents).collect()}
    assert found == expected(rows)


def test_odd_rows(spark):
    text = "these words are made up for the test of copies"
    rows = [(None, text), (7, text), (7, text), (9, text), (3, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, nd.near_duplicates(documents).collect()), key=str)
    assert found == sorted([(None, 6, None, True), (7, 6, 7, True), (7, 6, 7, True), (9, 6, 7, False), (3, 0, 3, True)], key=str)
    assert nd.near_duplicates(documents.limit(0)).count() == 0


def test_components_of_a_long_path_a_star_and_repeated_links(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 4), (200, 200), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
