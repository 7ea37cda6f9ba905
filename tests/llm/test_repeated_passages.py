"""Removal of repeated passages against a search for every string of 100 bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from ticksmith.llm import repeated_passages

NONE_COMMON = np.zeros(1 << repeated_passages.BUCKET_BITS, dtype=bool)


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    seen: set[bytes] = set()
    result = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            piece = data[start:start + 100]
            if piece in seen:
                gone[start:start + 100] = [True] * 100
            seen.add(piece)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def made_up_texts() -> list[tuple[int, str | None]]:
    """Texts made up for the test: shared passages, copies, edits, periods and very short rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(n) for n in (15, 20, 30, 60, 200)]
    rows: list[tuple[int, str | None]] = []
    for doc_id in range(160):
        kind = doc_id % 8
        if kind < 4:
            text = prose(rng.randint(5, 80)) + rng.choice(passages) + prose(rng.randint(0, 40))
        elif kind == 4:
            text = rows[rng.randrange(len(rows))][1] or ""
        elif kind == 5:
            text = rows[rng.randrange(len(rows))][1] or ""
            cut = rng.randint(0, len(text))
            text = text[:cut] + "X" + text[cut:]
        elif kind == 6:
            text = rng.choice(["a" * 350, "ab" * 90, "", "x" * 99, "x" * 100, passages[2] * 3])
        else:
            text = None if doc_id % 3 else passages[4]
        rows.append((doc_id, text))
    return rows


def test_every_removed_byte_matches_the_plain_search(spark):
    rows = made_up_texts()
    documents = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in repeated_passages.digest(documents).collect()}
    assert found == expected(rows)


def test_long_documents_are_worked_in_segments(spark, monkeypatch):
    rows = made_up_texts()[:40]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    batch = pa.RecordBatch.from_pandas(documents.toPandas())
    monkeypatch.setattr(repeated_passages, "SEGMENT", 300)
    strings = sum(sum(b.column("strings").to_pylist()) for b in repeated_passages._runs(batch, 100, NONE_COMMON))
    assert strings == sum(max(0, len((t or "").encode()) - 99) for _, t in rows)


def test_odd_rows(spark):
    text = "made up words for this test " * 8
    rows = [(None, text), (1, text), (1, text), (2, None), (3, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.n_removed) for r in repeated_passages.digest(documents).collect()}
    own = expected([(1, text)])[1][1]
    assert found == {(None, 0), (1, own), (2, 0), (3, 0)}
    assert repeated_passages.digest(documents.limit(0)).count() == 0


def test_a_common_line_does_not_gather_its_surroundings(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    line = letters(70)
    rows = [(i, letters(150) + line + letters(150)) for i in range(300)]  # texts made up for the test
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    common = NONE_COMMON.copy()
    common[repeated_passages.common_buckets(documents)] = True
    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})
    largest = lambda flags: max(Counter(s for b in repeated_passages._runs(batch, 100, flags)
                                        for s in b.column("sample").to_pylist()).values())
    assert largest(NONE_COMMON) >= 150
    assert largest(common) < 10
    found = {r[0]: tuple(r[1:]) for r in repeated_passages.digest(documents).collect()}
    assert found == expected(rows)


def test_runs_are_judged_alike_however_batches_are_cut():
    rng = random.Random(9)
    rows = sorted((rng.randrange(6), rng.randrange(3), rng.randrange(5), rng.randrange(2), 4, 0) for _ in range(80))
    names = "sample run doc_id start strings state".split()
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    def judged(size: int) -> list[tuple]:
        parts = repeated_passages._judge(batch.slice(i, size) for i in range(0, len(rows), size))
        return sorted(tuple(row.values()) for part in parts for row in part.to_pylist())

    assert judged(1) == judged(7) == judged(80)
    kinds = {s: len({r[1] for r in rows if r[0] == s}) for s in range(6)}
    first = {(s, r): min(x[2:4] for x in rows if x[:2] == (s, r)) for s, r, *_ in rows}
    unclear = {(s, r, *at) for (s, r), at in first.items() if kinds[s] > 1}
    assert {x[:4] for x in judged(7) if x[5] == repeated_passages._UNCLEAR} == unclear
    assert {x[:4] for x in judged(7) if x[5] == repeated_passages._REPEATED} == {x[:4] for x in rows if x[2:4] != first[x[:2]]}
