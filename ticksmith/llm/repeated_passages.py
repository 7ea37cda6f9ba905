"""Remove passages that already occur earlier in a corpus, byte by byte.

A byte goes if it lies in a string of `length` bytes that also starts earlier: in a document with a
smaller id, or at an earlier start of the same document. Strings are judged on the input.

The work follows the order of a suffix array without building one over every byte. Each string of
`length` bytes contains one sampled substring, the one with the smallest hash, so equal strings
contain equal samples at equal places. Neighbouring strings mostly share their sample and form a
run of about 35 strings, which is one row. Spark's external sort brings equal samples together:

1. runs that are equal as a whole are repeats of the first of them;
2. runs that share a sample but differ around it are compared string by string, on their bytes;
3. the repeated strings of a document are joined to spans and cut from it.

Copies inside one batch of text are settled before the shuffle, so a passage that a third of all
documents share sends one row per batch. Substrings that are common in the corpus serve as samples
only where a string has no other, so a common line does not bring all its surroundings together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ticksmith.llm import textbytes
from ticksmith.llm.frames import map_arrow, whole_groups

LENGTH = 100
SAMPLE = 24
SEGMENT = 1 << 20
COMMON = 100_000  # a substring is common if it is more than one in so many
LEAST_SEEN = 8  # fewer in one task say nothing about the corpus
BUCKET_BITS = 22

_RUN = "sample long, run long, doc_id long, start long, strings long, state long"
_FIRST, _REPEATED, _UNCLEAR = 0, 1, 2
_FOUND = [*[StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")], StructField("kept", BinaryType())]


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans to remove, one row per document that has any: doc_id, spans (start, end in bytes).

    Spans are sorted, do not overlap or touch, and count UTF-8 bytes. Rows without doc_id take no
    part. Rows that repeat a doc_id are the same document, so they do not make each other repeats.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    buckets = common_buckets(texts, length)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(1 << BUCKET_BITS, dtype=bool)
        common[buckets] = True
        for batch in textbytes.chunks(batches):
            yield from _runs(batch, length, common)

    sampled = (texts.transform(map_arrow, runs, _RUN)
               .repartition("sample").sortWithinPartitions("sample", "run", "doc_id", "start"))
    judged = sampled.transform(map_arrow, _judge, _RUN)
    unclear = (judged.where(F.col("state") == _UNCLEAR).groupBy("doc_id")
               .agg(F.collect_list(F.struct("sample", "start", "strings")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.chunks(batches):
            yield from _cut_runs(batch, length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "sample", 20_000):
            yield _compare(rows, length)

    compared = (texts.join(unclear, "doc_id").transform(map_arrow, cut, "sample long, doc_id long, start long, bytes binary")
                .repartition("sample").sortWithinPartitions("sample")
                .transform(map_arrow, compare, "doc_id long, start long, strings long"))
    repeated = judged.where(F.col("state") == _REPEATED).select("doc_id", "start", "strings")
    return (repeated.unionByName(compared).groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("strings") + (length - 1)).alias("end")))
                 .alias("spans")))


def common_buckets(texts: DataFrame, length: int = LENGTH) -> np.ndarray:
    """Hash buckets that hold more than one in COMMON of all substrings of a sample's size.

    There can be no more than COMMON of them. A run that repeats within a batch of text counts once,
    as only different surroundings make a group large. Each task reports buckets with at least half
    that share of its own substrings. The choice affects how work is spread, never the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(1 << BUCKET_BITS, dtype=bool)
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in textbytes.chunks(batches):
            data, offsets = textbytes.flat(batch.column("text"))
            for begin in range(0, max(0, len(data) - length + 1), SEGMENT):
                part = data[begin:begin + SEGMENT + length - 1]
                starts, strings, _, whole = _segment(part, offsets - begin, length, none)
                once = np.unique(whole, return_index=True)[1]
                hashed = textbytes.RollingHash(part).windows(SAMPLE)
                covered = np.zeros(len(hashed) + 1, dtype=np.int64)
                covered[starts[once]] += 1
                np.subtract.at(covered, starts[once] + strings[once] + length - SAMPLE, 1)
                counts += np.bincount(_bucket(hashed[np.cumsum(covered[:-1]) > 0]), minlength=len(counts))
        total = int(counts.sum())
        often = np.flatnonzero(counts >= max(LEAST_SEEN, total // (2 * COMMON)))
        yield _rows("bucket seen", np.append(often, -1), np.append(counts[often], total))

    counted = texts.transform(map_arrow, count, "bucket long, seen long").groupBy("bucket").agg(F.sum("seen").alias("seen"))
    # bucket -1 holds the total, so it comes first
    most = counted.orderBy(F.desc("seen"), "bucket").limit(COMMON + 1).toArrow()
    bucket, seen = (most.column(c).to_numpy() for c in ("bucket", "seen"))
    return bucket[(bucket >= 0) & (seen * COMMON > seen.max(initial=0))]


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document with its repeated passages removed.

    Adds to doc_id and the other columns: n_bytes, n_removed, n_spans, kept (the remaining bytes).
    A null text counts as empty. A cut can fall inside a UTF-8 character, so `kept` is binary.
    """
    spans = repeated_spans(documents, length)
    # with the same filter as in repeated_spans, Spark shuffles the texts once for both joins
    joined = (documents.where("doc_id is not null")
              .join(spans.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
              .unionByName(documents.where("doc_id is null"), allowMissingColumns=True))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.chunks(batches):
            yield _remove(batch)

    return joined.transform(map_arrow, remove, StructType([*documents.schema.fields, *_FOUND]))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their text, in the columns they had.

    Bytes of a character that a cut split are dropped. A text that repeats as a whole becomes empty.
    n_chars, if present, counts the characters left.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.chunks(batches):
            texts = [t.as_py().decode("utf-8", "ignore") for t in batch.column("text")]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    cut = (without_repeats(documents).withColumn("text", F.col("kept")).select(documents.columns)
           .transform(map_arrow, decode, documents.schema))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in documents.columns else cut


def _rows(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _runs(batch: pa.RecordBatch, length: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of strings that share their sample; those settled inside the batch are marked so."""
    ids = batch.column("doc_id").to_numpy()
    if np.any(ids[1:] < ids[:-1]):
        batch = batch.take(pa.array(np.argsort(ids, kind="stable")))
        ids = batch.column("doc_id").to_numpy()
    data, offsets = textbytes.flat(batch.column("text"))
    for begin in range(0, max(0, len(data) - length + 1), SEGMENT):
        part = data[begin:begin + SEGMENT + length - 1]
        starts, strings, samples, whole = _segment(part, offsets - begin, length, common)
        if not len(starts):
            continue
        where = np.searchsorted(offsets, starts + begin, side="right") - 1
        docs, inside = ids[where], starts + begin - offsets[where]
        order = np.argsort(whole, kind="stable")
        new = np.ones(len(order), dtype=bool)
        new[1:] = whole[order][1:] != whole[order][:-1]
        first = np.empty(len(order), dtype=np.int64)
        first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        repeated = (docs[first] != docs) | (inside[first] != inside)
        joined = repeated.copy()  # a repeated run that goes on where the one before it ended
        joined[1:] &= repeated[:-1] & (docs[1:] == docs[:-1]) & (inside[:-1] + strings[:-1] == inside[1:])
        joined[0] = False
        heads = np.flatnonzero(~joined)
        total = np.add.reduceat(strings, heads)
        state = np.where(repeated, _REPEATED, _FIRST)[heads]
        sample = np.where(state == _REPEATED, textbytes.mix(whole[heads] + docs[heads].view(np.uint64)), samples[heads])
        yield _rows("sample run doc_id start strings state", sample.view(np.int64), whole[heads].view(np.int64),
                    docs[heads], inside[heads], total, state)


def _segment(data: np.ndarray, offsets: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, number of strings, hash of the sample, hash of all its bytes) of each run."""
    hashes = textbytes.RollingHash(data)
    samples = hashes.windows(SAMPLE)
    width = length - SAMPLE + 1
    bits = np.uint64((1 << 22) - 1)
    rank = (samples >> np.uint64(1)) | (common[_bucket(samples)].astype(np.uint64) << np.uint64(63))
    least = (rank & ~bits) | np.arange(len(samples), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    place = (least & bits).astype(np.int64)
    inside = np.ones(len(place) + 1, dtype=bool)  # strings that do not cross a document's end
    for end in offsets[(offsets > 0) & (offsets < len(data))]:
        inside[max(0, end - length + 1):end] = False
    inside[-1] = False
    change = inside[:-1].copy()
    change[1:] &= (place[1:] != place[:-1]) | ~inside[:-2]
    starts = np.flatnonzero(change)
    before = np.concatenate([[0], np.cumsum(inside[:-1])])
    strings = before[np.append(starts[1:], len(place))] - before[starts]
    return starts, strings, samples[place[starts]], hashes.of(starts, starts + strings + length - 1)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle runs by their sorted neighbours: alone, repeated as a whole, or unclear.

    Between batches only the first row of the latest run is held, as its state depends on the next.
    """
    names = "sample run doc_id start strings state"
    held, follows = np.empty((6, 0), dtype=np.int64), False
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
        if not rows.shape[1]:
            continue
        sample, run, docs, start, _, state = rows
        new_sample = np.append(True, sample[1:] != sample[:-1])
        new_run = new_sample | np.append(True, run[1:] != run[:-1])
        heads = np.flatnonzero(new_run)
        first = heads[np.cumsum(new_run) - 1]
        repeated = (docs[first] != docs) | (start[first] != start) | (state == _REPEATED)
        after = np.append(follows, ~new_sample[heads[1:]])  # another run with this sample comes before
        mixed = after | np.append(after[1:], False)
        result = np.where(repeated, _REPEATED, _FIRST)
        result[heads[mixed & ~repeated[heads]]] = _UNCLEAR
        keep = result != _FIRST
        if batch is not None:
            keep[heads[-1]] = False
            held, follows = rows[:, heads[-1:]], bool(after[-1])
        yield _rows(names, *rows[:5, keep], result[keep])


def _cut_runs(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each unclear run."""
    data, offsets = textbytes.flat(batch.column("text"))
    lists = batch.column("runs")
    runs = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    start = runs.field("start").to_numpy()
    size = runs.field("strings").to_numpy().astype(np.int64) + length - 1
    text = data.tobytes()
    cuts = [text[a:b] for a, b in zip((offsets[owner] + start).tolist(), (offsets[owner] + start + size).tolist())]
    yield pa.RecordBatch.from_arrays(
        [runs.field("sample"), pa.array(batch.column("doc_id").to_numpy()[owner]), pa.array(start),
         pa.array(cuts, pa.binary())], names=["sample", "doc_id", "start", "bytes"])


def _compare(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of strings that occur earlier in another run with the same sample."""
    data, offsets = textbytes.flat(rows.column("bytes").combine_chunks())
    counts = np.diff(offsets) - length + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashed = textbytes.RollingHash(data).windows(length)[offsets[owner] + at]
    docs, starts = rows.column("doc_id").to_numpy()[owner], rows.column("start").to_numpy()[owner] + at
    order = np.lexsort((starts, docs, hashed))
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashed[order][1:] != hashed[order][:-1]
    first = np.empty(len(order), dtype=np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = (docs[first] != docs) | (starts[first] != starts)
    head = repeated.copy()
    head[1:] &= ~repeated[:-1] | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(head)
    total = np.add.reduceat(repeated.astype(np.int64), heads) if len(heads) else np.empty(0, np.int64)
    return _rows("doc_id start strings", docs[heads], starts[heads], total)


def _remove(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = textbytes.flat(batch.column("text"))
    removed, pieces, kept = [], [], []
    for begin, end, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("spans")):
        text = data[begin:end].tobytes()
        rest, at, runs, gone = [], 0, 0, 0
        reach = -1
        if spans.is_valid:
            values = spans.values
            starts, ends = values.field("start").to_numpy(), values.field("end").to_numpy()
            for k in np.argsort(starts, kind="stable").tolist():
                a, b = int(starts[k]), int(ends[k])
                if a > reach:
                    runs += 1
                    rest.append(text[at:a])
                    reach = at = a
                if b > reach:
                    gone += b - reach
                    reach = at = b
        rest.append(text[at:])
        removed.append(gone)
        pieces.append(runs)
        kept.append(b"".join(rest))
    own = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "spans"]
    names = [name for name in batch.schema.names if name != "spans"]
    return pa.RecordBatch.from_arrays(
        [*own, pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(pieces, pa.int64()),
         pa.array(kept, pa.binary())], names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])


def digest(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 of the remaining bytes."""
    return without_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
