"""The filter audit against counting document by document."""

from __future__ import annotations

from itertools import permutations

import pytest

from ticksmith.llm import filter_audit
from tests.conftest import sf_dir


def plain(documents: list, labels: list) -> dict:
    """{(part, order, step): counts}, with sets of failing documents."""
    quality, toxic = ({r[0] for r in labels if r[i] == 1} for i in (1, 2))
    fails = {letter: set() for letter in "ABCDE"}
    parts: dict = {}
    smallest: dict = {}
    for doc_id, text, _ in documents:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    for doc_id, text, lang in documents:
        text = text or ""
        words = text.encode().split()
        parts.setdefault(lang or "", set()).add(doc_id)
        for letter, failed in zip("ABCDE", (
                len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                any(c in "#$%&*|" for c in text), smallest[text] < doc_id)):
            if failed:
                fails[letter].add(doc_id)
    result = {}
    for part, ids in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        own = {letter: failing & ids for letter, failing in fails.items()}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                removed = left & own[letter]
                left -= removed
                shapley[letter] += len(removed)
                others = set().union(*(own[other] for other in "ABCDE" if other != letter))
                result[part, "".join(order), step] = [len(left), len(removed), len(own[letter]) - len(removed), len(own[letter] - others),
                                                      len(removed & quality), len(removed & toxic)]
        for (where, order, step), counts in result.items():
            if where == part:
                counts.append(shapley[order[step - 1]])
    return result


def found(spark, documents, labels) -> dict:
    rows = filter_audit.digest(documents, labels).collect()
    result = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in rows}
    assert len(result) == len(rows) and all(r.filter == r.filter_order[r.step - 1] for r in rows)
    return result


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_whole_tables(spark, folder):
    documents = spark.read.parquet(sf_dir(folder) + "/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(sf_dir(folder) + "/labels.parquet")
    assert found(spark, documents, labels) == plain(documents.collect(), labels.collect())


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 2)
    varied = " ".join(f"word{i}" for i in range(100))
    texts = [None, "", " ", varied, varied, varied + " |", "THE " * 30_000, varied + " é" * 200, "ÀÉ" * 60, varied]
    rows = [(i * 3 - 5, text, [None, "", "en"][i % 3]) for i, text in enumerate(texts)]
    labels = [(-5, 1, 0), (-5, 1, 0), (4, None, 1), (7, 1, 1), (99, 1, 1), (None, 1, 1)]
    documents = spark.createDataFrame(rows + rows[:4], "doc_id long, text string, lang string").selectExpr("*", "text part", "doc_id id", "lang A")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert found(spark, documents, labels) == plain(rows, labels.collect())
    assert found(spark, documents.limit(0), labels) == {}


def test_documents_without_id_are_no_copies(spark):
    rows = [(None, "a", "en"), (None, "b", "en"), (1, "a", "en"), (2, "a", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = found(spark, documents, labels)["en", "EABCD", 1]
    assert counts[:3] == [3, 1, 0]
