"""Mix sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix should read it. Among all rates that give
every source its target number of words, entropy balancing takes those closest to reading each word
once, in relative entropy over words. They are exp(lambda) with one lambda per source, the root of
the convex dual's gradient, which Newton's method finds for all sources at once. Rates become whole
copies by rounding with a fixed random number per document, and what rounding leaves of a source's
target is settled on a bounded set of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.llm import textbytes
from ticksmith.llm.frames import checkpoint, map_arrow

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
NEWTON_STEPS = 80
SPARES = 6


def word_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add `target` to one row per source (source, source_size): its share of all words.

    Sources ordered by code point, null last, take the weights in turn. A target stops at `most`
    times its source's size, and the excess goes to the other sources by weight: targets are
    least(most * size, level * weight) with the level that gives away all words. The windows run
    over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number + 1).cast("int")))
    ranked = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    level = ((F.sum("source_size").over(everything) - full)
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # the level rises while sources that exceed their limit are set aside, and falls after that
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("source_size") * float(most), F.col("level") * F.col("weight")))
            .drop("level"))


def rates(sources: DataFrame, steps: int = NEWTON_STEPS) -> DataFrame:
    """Add `rate` = exp(lambda) to each source, with lambda from Newton steps on the dual.

    The gradient of the dual is size * exp(lambda) - target. From a start above the root the steps
    fall to it without overshooting, since the gradient is convex. A source without words has rate 0.
    """
    newton = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), F.log(F.lit(float(MOST_COPIES))),
        lambda dual, _: dual - (F.col("source_size") * F.exp(dual) - F.col("target")) / (F.col("source_size") * F.exp(dual)))
    return sources.withColumn("rate", F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.least(F.exp(newton), F.lit(float(MOST_COPIES))))
                              .otherwise(F.lit(0.0)))


def row_key() -> Column:
    """Hash of a document's id, source and text, which tells rows apart that share an id or have none."""
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text")


def mix_sources(documents: DataFrame) -> DataFrame:
    """doc_id, source, row, size, source_size, target, rate, copies, taken: how often the mix reads each row.

    `row` is the document's row_key, `size` counts words (null text: 0) and `taken` is copies * size.
    No document is read more than three times. The result depends on the rows alone, so reruns agree,
    and equal rows get equal copies.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), batch.column("row"), pa.array(textbytes.word_counts(batch.column("text")))],
                names=["doc_id", "source", "row", "size"])

    sized = checkpoint(documents.select("doc_id", "source", "text", row_key().alias("row"))
                       .transform(map_arrow, measure, "doc_id long, source string, row long, size long"))
    sources = checkpoint(rates(word_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))))
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", "rate")
    random = (F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), "size"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    rounded = (sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
               .withColumn("copies", F.least(F.floor(F.col("rate") + random), F.lit(MOST_COPIES)).cast("long")))
    settled = _settle(rounded)
    return (rounded.join(settled, "row", "left")
            .withColumn("copies", F.coalesce("settled", "copies")).drop("settled")
            .withColumn("taken", F.col("copies") * F.col("size")))


def _settle(rounded: DataFrame) -> DataFrame:
    """(row, settled): new numbers of copies for a few documents of each source.

    For each source and power of two of the size, up to SPARES documents are drawn by hash. One pass
    from the largest to the smallest adds or drops copies while that brings the source nearer to its
    target. A source has at most SPARES * 63 such documents, however large it is.
    """
    number = F.coalesce("doc_id", "row")
    candidate = F.struct("row", number.alias("id"), "size", "copies")
    level = rounded.where("size > 0").withColumn("level", F.floor(F.log2("size")))
    drawn = (level.groupBy("source", "level")
             .agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                  F.array(*[F.min_by(candidate, F.struct(F.xxhash64(number, F.lit(n)), "row")) for n in range(SPARES)]).alias("spares")))
    by_source = drawn.groupBy("source").agg(
        (F.first("target") - F.sum("taken")).alias("missing"),
        F.array_distinct(F.flatten(F.collect_list("spares"))).alias("spares"))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for missing, spares in zip(batch["missing"], batch["spares"]):
                for spare in sorted(spares, key=lambda s: (-s["size"], s["id"], s["row"])):
                    wanted = round(missing / spare["size"])
                    copies = min(max(spare["copies"] + wanted, 0), MOST_COPIES)
                    missing -= (copies - spare["copies"]) * spare["size"]
                    if copies != spare["copies"]:
                        rows.append((spare["row"], copies))
            yield pd.DataFrame(rows, columns=["row", "settled"]).astype("int64")

    return by_source.select("missing", "spares").mapInPandas(settle, "row long, settled long")


def digest(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken of every document."""
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken", "copies")
