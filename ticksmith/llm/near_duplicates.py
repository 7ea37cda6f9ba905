"""Near-duplicate documents: MinHash signatures joined by multi-index Hamming search.

A document's set holds its distinct 5-word shingles, with A to Z in lower case. Two documents are
linked if their sets have a Jaccard similarity of 0.75 or more.

1. Equal sets are one text from here on.
2. Each text gets a signature of 25 MinHash values of 16 bits, cut into 5 chunks of 5. Two texts
   whose signatures differ in up to 14 values have, by the pigeonhole principle, a chunk with at
   most 2 errors. All ways to leave 2 values out of a chunk are enumerated, 10 per chunk, so such
   texts share one of 50 keys exactly. Two texts at similarity 0.75 share none with probability
   1.2e-5; more similar ones less often.
3. Texts that share keys form candidate groups, which are compared on their full sets in blocks of
   bounded size. Only links that join texts leave a block, never all pairs.
4. Connected links make one class of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm import textbytes
from ticksmith.llm.components import components
from ticksmith.llm.frames import checkpoint, map_arrow, whole_groups

WORDS = 5
CHUNKS, CHUNK_VALUES, CHUNK_ERRORS = 5, 5, 2
BLOCK = 1024

_RANDOM = np.random.default_rng(11)
_PLACE = _RANDOM.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_XOR = _RANDOM.integers(1, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64)
_FACTOR = _RANDOM.integers(1, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) | np.uint64(1)
_KEYS = [[chunk * CHUNK_VALUES + i for i in kept] for chunk in range(CHUNKS)
         for kept in combinations(range(CHUNK_VALUES), CHUNK_VALUES - CHUNK_ERRORS)]


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the class), kept (it is that one).

    Texts without words (null, empty or blank) have an empty set and are linked with nothing. Texts
    of fewer than five words have one shingle, the whole text. Rows without doc_id are kept and
    have no component.
    """
    texts = documents.select("doc_id", "text")
    signed = checkpoint(texts.transform(
        map_arrow,
        _sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"))
    sets = checkpoint(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
                      .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")))
    groups = _candidates(sets)
    nodes = groups.select("node").distinct()
    full = texts.join(nodes, F.col("doc_id") == F.col("node"), "left_semi").transform(map_arrow, _full_sets, "node long, shingles binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "block", 1):
            yield _compare(rows, percent)

    links = (groups.join(full, "node").repartition("block").sortWithinPartitions("block")
             .transform(map_arrow, compare, "a long, b long"))
    classes = components(links)
    found = checkpoint(sets.join(classes, "node", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    result = signed.join(found, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _candidates(sets: DataFrame) -> DataFrame:
    """(block, node): groups of at most about BLOCK texts that cover every pair with a common key."""
    keys = sets.select("node", "signature").transform(map_arrow, _keys, "key long, node long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("hub")).where("size > 1")
    members = checkpoint(keys.join(shared, "key"))
    clusters = checkpoint(components(members.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("texts"))
    parts = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    located = members.join(clusters, "node").withColumn("parts", parts("size"))
    # a cluster is compared as a whole or key by key, whichever sends fewer sets
    sizes = (sizes.join(located.groupBy("component").agg(F.sum("parts").alias("by_key")), "component")
             .withColumn("whole", F.col("texts") * parts("texts") <= F.col("by_key")))
    whole = clusters.join(sizes.where("whole"), "component").select("node", F.col("component").alias("unit"), parts("texts").alias("parts"))
    keyed = located.join(sizes.where("not whole").select("component"), "component").select("node", F.col("key").alias("unit"), "parts")
    # a unit of several parts is compared in pairs of parts
    return (whole.unionByName(keyed)
            .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(F.xxhash64("unit", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "node"))


def shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hashes of all shingles of a batch, index of each text's first; one more for the end)."""
    data, offsets = textbytes.flat(batch.column("text"))
    data = textbytes.lower(data)
    starts, ends, first = textbytes.word_bounds(data, offsets)
    words = textbytes.RollingHash(data).of(starts, ends)
    padded = np.concatenate([words, np.zeros(WORDS, dtype=np.uint64)])
    hashed = sum(padded[i:len(words) + i] * _PLACE[i] for i in range(WORDS))
    counts = np.diff(first)
    for text in np.flatnonzero((counts > 0) & (counts < WORDS)):
        own = words[first[text]:first[text + 1]]
        hashed[first[text]] = np.sum(own * _PLACE[:len(own)])
    sizes = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], sizes)
    return textbytes.mix(hashed[at]), bounds


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textbytes.chunks(batches):
        hashed, bounds = shingles(batch)
        filled = np.flatnonzero(np.diff(bounds))
        sizes = np.zeros(batch.num_rows, dtype=np.int64)
        ids = np.zeros((2, batch.num_rows), dtype=np.uint64)
        for text in filled:
            distinct = np.unique(hashed[bounds[text]:bounds[text + 1]])
            sizes[text] = len(distinct)
            ids[0, text] = distinct.sum()
            ids[1, text] = textbytes.mix(distinct ^ _XOR[0]).sum()
        signatures = np.zeros((batch.num_rows, len(_XOR)), dtype=np.uint16)
        if len(filled):
            for value, (flip, factor) in enumerate(zip(_XOR, _FACTOR)):
                least = np.minimum.reduceat((hashed ^ flip) * factor, bounds[filled])
                signatures[filled, value] = (textbytes.mix(least) >> np.uint64(48)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(ids[0].view(np.int64)), pa.array(ids[1].view(np.int64)),
             pa.array([row.tobytes() for row in signatures], pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
        values = values.reshape(-1, len(_XOR)).astype(np.uint64)
        for number, (a, b, c) in enumerate(_KEYS):
            key = textbytes.mix((values[:, a] << np.uint64(32) | values[:, b] << np.uint64(16) | values[:, c])
                                + np.uint64(number << 48))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("node")], names=["key", "node"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textbytes.chunks(batches):
        hashed, bounds = shingles(batch)
        sets = [np.unique(hashed[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _compare(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Links that hold the near-duplicates of each block together, found on the full sets."""
    blocks = rows.column("block").to_numpy()
    nodes = rows.column("node").to_numpy()
    data = rows.column("shingles").combine_chunks()
    cuts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
    a, b = [], []
    for begin, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(blocks)]):
        sets = [np.frombuffer(data[i].as_buffer(), dtype=np.uint64) for i in range(begin, end)]
        for text, root in enumerate(_classes(_linked(sets, percent))):
            if root != text:
                a.append(nodes[begin + text])
                b.append(nodes[begin + root])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which texts of a block are linked: their common shingles are counted by matrix products."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashed = np.concatenate(sets)
    order = np.argsort(hashed, kind="stable")
    hashed, owner = hashed[order], owner[order]
    new = np.append(True, hashed[1:] != hashed[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        part = slice(*np.searchsorted(column, [low, low + 1024]))
        block = np.zeros((len(sets), int(column[part][-1]) - low + 1), dtype=np.float32)
        block[owner[part], column[part] - low] = 1
        common += block @ block.T
    linked = np.empty(common.shape, dtype=bool)
    for row, shared_by in enumerate(common):  # row by row, to need no further tables of this size
        linked[row] = 100 * shared_by >= percent * (sizes[row] + sizes - shared_by)
    return linked


def _classes(linked: np.ndarray) -> np.ndarray:
    root = np.full(len(linked), -1)
    for text in range(len(linked)):
        front = [text] if root[text] < 0 else []
        while front:
            root[front] = text
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
            front = front.tolist()
    return root
