"""The corpus pipeline from raw documents to sequences."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticksmith.llm import source_mixing
from tests.conftest import sf_dir


def test_stages_keep_columns_and_take_effect(spark):
    folder = sf_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.schema.names, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.schema.names == columns
        kept.append(docs.count())
    assert 1000 > kept[0] > 850 and kept[0] > kept[1] == kept[2] > 800
    ids = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert max(ids.values()) <= 3
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    tokens = sequences.selectExpr("sum(length)", "count(distinct sequence_id) = count(*)").first()
    assert tokens[0] > 10_000 and tokens[1]


def test_run_returns_sequences(spark):
    assert corpus_pipeline.run(spark, sf_dir("sf0.001")).where("length > 0").count() > 200


def test_mix_reads_each_row_as_often_as_its_own_copies_say(spark):
    rows = [(i % 50 if i % 3 else None, " ".join([f"w{i}"] * (i % 17 + 1)), "ab"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = Counter()
    for r in source_mixing.mix_sources(docs).collect():
        expected[r.doc_id, r.source, r.size] += r.copies
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert Counter((r.doc_id, r.source, len(r.text.split())) for r in mixed) == +expected
    assert max(Counter(r.text for r in mixed).values()) <= 3
    assert any(r.doc_id is None for r in mixed)


def test_one_document_of_each_group_of_near_duplicates_stays(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"}
    rows = [(1, text["a"])] * 5 + [(9, text["b"]), (3, text["b"] + " more"), (None, text["b"])]
    rows += [(None, text["c"]), (None, text["c"] + " more"), (None, text["d"])]
    rows += [(7, text["a"] + " more"), (7, text["e"]), (8, text["f"]), (10, None), (11, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = [(r.doc_id, r.text and r.text[0]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert Counter(kept) == Counter([(1, "a"), (3, "b"), (None, "c"), (None, "d"), (7, "e"), (8, "f"), (10, None), (11, None)])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=lambda stage: stage.__name__)
def test_columns_with_names_that_stages_use_themselves(spark, stage):
    folder = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = """score sentences spans kept n_bytes n_removed n_spans n_shingles component_id size row copies taken rate target settled
        source_size toxic _toxic _row _copies _copy _others start block node a.b""".split()
    wide = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    found = stage(spark, wide, folder)
    assert found.columns == wide.columns
    rows = found.collect()
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert sorted(r.text for r in rows) == sorted(r.text for r in stage(spark, docs, folder).collect())
