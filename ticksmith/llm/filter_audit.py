"""How text filters interact: what each removes in every order in which they can run.

Documents are cut into ranges of ids. Each range holds one sorted posting list per filter with the ids
that fail it. Merging the lists, each by searching the shorter one in the longer from hit to hit, gives
the ids that a filter removes after any set of others. Only the sizes leave a range, and they add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm import textbytes
from ticksmith.llm.frames import checkpoint, map_arrow

RANGE_BITS = 14

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"

_FLAGS = "few_words boolean, repetitive boolean, capitals boolean, symbols boolean"


def audit(documents: DataFrame, filters: list[str], losses: list[str]) -> DataFrame:
    """One row per part, order of the filters and step; `filter` runs at that step.

    `documents` has the columns part and id, a boolean column for each filter (true: fails) and one for
    each kind of loss to count. Rows of a part that share an id are one document, which fails what any
    of them fails. Null counts as false. Counts: kept (documents left), removed (by this step),
    redundant (fail the filter but were gone), unique_fails (fail no other filter), shapley (removed by
    the filter at any step, summed over all orders), and removed documents of each kind of loss.
    """
    number = F.shiftright("id", RANGE_BITS).alias("range")
    place = F.col("id").bitwiseAND((1 << RANGE_BITS) - 1).cast("int")
    listed = lambda name, which: F.sort_array(F.collect_set(F.when(which, place))).alias(name)
    postings = (documents.groupBy("part", number)
                .agg(listed("documents", F.lit(True)),
                     *[listed(name, F.col(name)) for name in [*filters, *losses]]))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                lists = {name: batch.column(name)[i].values.to_numpy() for name in ["documents", *filters, *losses]}
                rows += [(batch.column("part")[i].as_py(), *sizes) for sizes in removals(lists, filters, losses)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)

    counts = ["documents", "gone", "removed", "failing", "unique_fails", "shapley", *losses]
    names = ["part", "number", "before", *counts]
    sizes = (map_arrow(postings, tally, "part string, " + ", ".join(f"{name} long" for name in names[1:]))
             .groupBy("part", "number", "before").agg(*[F.sum(name).alias(name) for name in counts]))
    # one row per order and step: n! * n, 600 for five filters
    steps = [("-".join(filters[f] for f in order), step + 1, f, sum(1 << g for g in order[:step]), filters[f])
             for order in permutations(range(len(filters))) for step, f in enumerate(order)]
    steps = documents.sparkSession.createDataFrame(steps, "filter_order string, step int, number long, before long, filter string")
    return sizes.join(F.broadcast(steps), ["number", "before"]).select(
        "part", "filter_order", "step", "filter", (F.col("documents") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *losses, "shapley")


def removals(lists: dict[str, np.ndarray], filters: list[str], losses: list[str]) -> Iterator[tuple]:
    """Sizes for each filter after each set of others, from the sorted posting lists of one range."""
    n = len(filters)
    union = [np.empty(0, dtype=np.int32)]
    for earlier in range(1, 1 << n):
        last = earlier.bit_length() - 1
        rest = union[earlier - (1 << last)]
        new = without(lists[filters[last]], rest)
        union.append(np.insert(rest, np.searchsorted(rest, new), new))
    for number, name in enumerate(filters):
        own, bit = lists[name], 1 << number
        removed = {earlier: without(own, union[earlier]) for earlier in range(1 << n) if not earlier & bit}
        orders = {earlier: factorial(earlier.bit_count()) * factorial(n - 1 - earlier.bit_count()) for earlier in removed}
        share = sum(orders[earlier] * len(ids) for earlier, ids in removed.items())
        unique = len(removed[(1 << n) - 1 - bit])
        for earlier, ids in removed.items():
            yield (number, earlier, len(lists["documents"]), len(union[earlier]), len(ids), len(own), unique, share,
                   *[len(ids) - len(without(ids, lists[loss])) for loss in losses])


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids that `others` lacks; both are sorted, and the shorter list is searched in the longer."""
    if not len(ids) or not len(others):
        return ids
    if len(ids) <= len(others):
        at = np.searchsorted(others, ids)
        return ids[others[np.minimum(at, len(others) - 1)] != ids]
    at = np.searchsorted(ids, others)
    at = at[ids[np.minimum(at, len(ids) - 1)] == others]
    return np.delete(ids, at)


def failures(documents: DataFrame) -> DataFrame:
    """doc_id, part (language), id and what each text fails; null texts are empty.

    few_words: under 100 words. repetitive: under 80 % of the words differ. capitals: over 10 % of the
    characters are A to Z. symbols: holds one of # $ % & * |. copy: equal to the text of a smaller doc_id.
    Documents without doc_id are no copies, and those with equal texts share an id.
    """
    hashed = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("hash"))
    checked = checkpoint(map_arrow(hashed, _check, f"doc_id long, part string, hash string, {_FLAGS}"))
    # joined by id and text, so that the rows of a frequent text are spread
    first = checked.where("doc_id is not null").groupBy("hash").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return (checked.join(first, ["doc_id", "hash"], "left")
            .withColumn("copy", F.col("doc_id").isNotNull() & F.col("first").isNull())
            .withColumn("id", F.coalesce("doc_id", F.xxhash64("hash"))).drop("hash", "first"))


def digest(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the five filters per language, with good and toxic documents as losses."""
    letters = dict(zip("ABCDE", ("few_words", "repetitive", "capitals", "symbols", "copy")))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    marked = failures(documents).withColumnsRenamed({name: letter for letter, name in letters.items()}).join(known, "doc_id", "left")
    return audit(marked, list(letters), ["good_lost", "toxic_lost"]).withColumn("filter_order", F.replace("filter_order", F.lit("-"), F.lit("")))


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textbytes.chunks(batches):
        data, offsets = textbytes.flat(batch.column("text"))
        starts, ends, first = textbytes.word_bounds(data, offsets)
        words = np.diff(first)
        owner = np.repeat(np.arange(batch.num_rows), words)
        hashed = textbytes.RollingHash(data).of(starts, ends)
        order = np.lexsort((hashed, owner))
        new = (np.diff(hashed[order], prepend=~hashed[order[:1]]) != 0) | (np.diff(owner, prepend=-1) != 0)
        distinct = np.bincount(owner[new], minlength=batch.num_rows)
        count = lambda bytes_: np.diff(np.concatenate([[0], np.cumsum(bytes_)])[offsets])
        flags = [words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words,
                 100 * count((data >= 65) & (data <= 90)) > MOST_CAPITALS_PERCENT * count(data & 0xC0 != 0x80),
                 count(np.isin(data, list(SYMBOLS))) > 0]
        yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in ("doc_id", "part", "hash")], *map(pa.array, flags)],
                                         names=["doc_id", "part", "hash", "few_words", "repetitive", "capitals", "symbols"])
