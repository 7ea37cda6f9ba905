"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents so far, data folder) and returns the documents it keeps, with the
same columns; the last returns sequences. `run` writes every stage's result as Parquet to the shared
folder in spark.checkpoint.dir and reads it again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm import near_duplicates, packing, repeated_passages, source_mixing, toxicity
from ticksmith.llm.frames import shared_folder, table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED = ("doc_id", "text", "source", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """Hand a stage the columns that it works on and the others as one, so no name can clash with its own."""
    @functools.wraps(stage)
    def run_aside(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = docs.select(*[c for c in docs.columns if c in USED], F.struct(*others).alias("_others"))
        return stage(spark, packed, sf_dir).select([F.col(c) if c in USED else F.col("_others")[c].alias(c) for c in docs.columns])

    return run_aside


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model, trained on all labels, scores 0.7 or more."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("score") < toxicity.THRESHOLD).select(docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near-duplicates, and all documents without any.

    Ids can be missing or shared by different texts, so documents go by a hash of id and text. Rows
    that agree in both are one document. The first is the one with the smallest id.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    classes = (near_duplicates.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
               .select(F.col("doc_id").alias("_row"), "component_id").distinct())
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_row")).alias("first")
    kept = classes.join(keyed.select("_row", "doc_id").distinct(), "_row").groupBy("component_id").agg(first).select("first._row")
    return keyed.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").select(docs.columns)


@keeps_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document holds; keep every document."""
    return repeated_passages.cut_repeats(docs)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their target weights."""
    copies = source_mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("row").alias("_row")).agg(F.max("copies").alias("_copies"))
    return (docs.withColumn("_row", source_mixing.row_key()).join(copies, "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths up to 2048, none of which crosses documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
