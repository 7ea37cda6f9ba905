"""Near-duplicate vectors of the same label, found by hashing to the E8 lattice.

1. Equal vectors of a label are one node from here on, with their number.
2. Random projections take each unit vector to two points in eight dimensions, in each of several
   tables. A point's cell is its nearest point of the E8 lattice, the densest packing there, so cells are
   almost round. A vector is filed under the pairs of cells nearest to it, its own and neighbouring ones.
3. Vectors filed under the same pair are compared by their exact cosine, in blocks of bounded size. Two
   vectors can meet several times and are linked at the first of their common pairs only, so that links
   can be counted without ever being listed.
4. Connected links make one class.

Two vectors just at the threshold share no pair of cells with a probability of about 1e-4, closer ones less.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm import textbytes
from ticksmith.llm import vectors as vec
from ticksmith.llm.components import components
from ticksmith.llm.frames import checkpoint, map_arrow, whole_groups

COSINE = 0.98
TABLES = 3
PROBES = 8
NEIGHBOURS = 8
SPREAD = 0.14
BLOCK = 1024

# the 240 points next to the origin: two entries of +-1, or eight of +-1/2 with an even number of minus signs
_NEXT = np.array([[dict(zip(places, signs)).get(i, 0) for i in range(8)] for places in combinations(range(8), 2) for signs in product((1, -1), repeat=2)]
                 + [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0])


def near_duplicates(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links (other vectors linked directly), component_id, kept (vec_id = component_id).

    Vectors of the same label are linked from that cosine on. Vectors that are null or zero or hold null
    or non-finite components, and those without label or vec_id, are linked with nothing and kept. A
    shorter vector counts as zero in the components it lacks. A repeated row is another vector with the
    same id. `embeddings` has columns vec_id, embedding and label; others are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    rows = (embeddings.select("vec_id", F.when(usable, vector).alias("vector"), F.xxhash64("label").alias("label"))
            .withColumns({name: F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(name), "vector")) for name in ("hash_a", "hash_b")}))
    key = ["label", "hash_a", "hash_b"]
    nodes = checkpoint(rows.where("vector is not null").groupBy(key).agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = cell_pairs(_units(batch.column("vector")), cosine) ^ textbytes.mix(batch.column("label").to_numpy().view(np.uint64))[:, None]
            for column in cells.T:
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("hash_a"), pa.array(column.view(np.int64))], names=["node", "hash_a", "cell"])

    filed = map_arrow(nodes.select("node", "hash_a", "label", "vector"), file, "node long, hash_a long, cell long")
    shared = filed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"), F.count(F.lit(1)).alias("size")).where("size > 1")
    # at most TABLES * PROBES cells for each vector
    places = filed.join(shared, "cell").groupBy("node", "hash_a").agg(F.sort_array(F.collect_list(F.struct("cell", "parts"))).alias("places"))
    met = (nodes.join(places, ["node", "hash_a"])
           .select("node", "hash_a", "copies", "vector", "places.cell", F.explode("places").alias("place"))
           .withColumn("part", F.pmod(F.xxhash64("hash_a"), "place.parts"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.parts") - 1)))
           .select(F.xxhash64("place.cell", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "part",
                   (F.col("part") == F.col("other")).alias("same"), "node", "hash_a", "copies", "vector",
                   F.filter("cell", lambda cell: cell < F.col("place.cell")).alias("earlier")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block", 1):
            yield _compare(table, cosine)

    links = checkpoint(met.repartition("block").sortWithinPartitions("block")
                       .transform(map_arrow, compare, "node long, hash_a long, links long, other long"))
    counted = links.groupBy("node", "hash_a").agg(F.sum("links").alias("links"))
    classes = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = checkpoint(nodes.drop("vector").join(counted, ["node", "hash_a"], "left").join(classes, "node", "left")
                       .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.drop("vector").join(found, key, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def _units(column: pa.Array) -> np.ndarray:
    """The vectors, scaled to length one; scaled by the largest component first, so squares stay in range."""
    rows = vec.matrix(column, int(np.diff(column.offsets.to_numpy()).max(initial=1)))
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice: whole numbers, or all of them plus a half, with an even sum."""
    found = []
    for shift in (0.0, 0.5):
        point = np.rint(x - shift)
        off = x - shift - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        found.append(point + shift)
    whole, half = found
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cell_pairs(units: np.ndarray, cosine: float) -> np.ndarray:
    """Hashes of the PROBES nearest pairs of cells of each vector in each table, one column for each."""
    rng = np.random.default_rng(17)
    codes = rng.integers(1, 1 << 63, (TABLES, 2, 8), dtype=np.uint64) | np.uint64(1)
    # directions are drawn component by component, so they do not depend on the longest vector of a batch
    planes = rng.normal(size=(units.shape[1], TABLES, 2, 8)) * SPREAD / np.sqrt(max(2 - 2 * cosine, 1e-12))
    columns = []
    for table in range(TABLES):
        hashed, far = [], []
        for half in range(2):
            x = units @ planes[:, table, half]
            own = nearest_point(x)
            # squared distance to a neighbouring point, less that to the own one
            further = 2 - 2 * (x - own) @ _NEXT.T
            near = np.argpartition(further, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS - 1]
            points = np.concatenate([own[:, None], own[:, None] + _NEXT[near]], axis=1)
            hashed.append((2 * points).astype(np.int64).view(np.uint64) @ codes[table, half])
            far.append(np.concatenate([np.zeros((len(x), 1)), np.take_along_axis(further, near, axis=1)], axis=1))
        pairs = textbytes.mix(hashed[0][:, :, None] + hashed[1][:, None] + np.uint64(table)).reshape(len(units), -1)
        nearest = np.argsort((far[0][:, :, None] + far[1][:, None]).reshape(len(units), -1), axis=1, kind="stable")[:, :PROBES]
        columns.append(np.take_along_axis(pairs, nearest, axis=1))
    return np.concatenate(columns, axis=1)


def _compare(rows: pa.Table, cosine: float) -> pa.RecordBatch:
    """For each vector with links in its block: their number, and a node that they connect it to."""
    blocks = rows.column("block").to_numpy()
    rows = rows.combine_chunks()
    column = lambda name: rows.column(name).to_numpy()
    nodes, copies, part, same = column("node"), column("copies"), column("part"), column("same")
    units = _units(rows.column("vector").chunk(0))
    earlier = rows.column("earlier").chunk(0)
    cells, ends = earlier.flatten().to_numpy(), np.cumsum(np.diff(earlier.offsets.to_numpy()))
    owner = np.repeat(np.arange(len(nodes)), np.diff(ends, prepend=0))
    cuts = np.flatnonzero(np.diff(blocks)) + 1
    at, links, other = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(blocks)]):
        near = units[begin:end] @ units[begin:end].T >= cosine
        if same[begin]:
            np.fill_diagonal(near, False)
        else:
            near &= part[begin:end, None] != part[begin:end]
        if not near.any():
            continue
        held = slice(*np.searchsorted(owner, [begin, end]))
        near &= ~_share(owner[held] - begin, cells[held], end - begin)
        linked = np.flatnonzero(near.any(axis=1))
        at.append(begin + linked)
        links.append(near[linked] @ copies[begin:end])
        other.append(nodes[begin + _roots(near)[linked]])
    at = np.concatenate(at)
    return pa.RecordBatch.from_arrays([pa.array(nodes[at]), pa.array(column("hash_a")[at]), pa.array(np.concatenate(links)), pa.array(np.concatenate(other))],
                                      names=["node", "hash_a", "links", "other"])


def _share(owner: np.ndarray, cells: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` rows have a cell in common."""
    _, cell, count = np.unique(cells, return_inverse=True, return_counts=True)
    common = count[cell] > 1
    owner, cell = owner[common], cell[common]
    _, cell = np.unique(cell, return_inverse=True)
    result = np.zeros((size, size), dtype=bool)
    for low in range(0, int(cell.max(initial=-1)) + 1, 1024):
        some = (cell >= low) & (cell < low + 1024)
        held = np.zeros((size, 1024), dtype=np.float32)
        held[owner[some], cell[some] - low] = 1
        result |= held @ held.T > 0
    return result


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first row that each row is connected to."""
    root = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, root, len(linked)).min(axis=1)
        if np.array_equal(lower, root):
            return root
        root = lower
