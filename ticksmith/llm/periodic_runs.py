"""Word sequences that repeat with a short period, such as looping model output or copied table rows.

A run is a stretch of words in which words `period` apart are equal, at least `REPEATS` periods and
`LEAST_WORDS` words long, and as long as it can be.

1. Recursive frequency splitting: every word of a run occurs in it at least `REPEATS` times. A word that
   is rarer in its segment therefore lies in no run and splits the segment. The parts are split again
   until no word is too rare. Little is left of ordinary prose.
2. Lag scan of the segments left: for phrases of 1, 2, 4, 8 ... words, the distance from each phrase to
   its next occurrence is taken. A run of a period up to the phrase's length, and over half of it, shows
   as neighbouring phrases that all have the period as their distance. Texts of n words take n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm import textbytes
from ticksmith.llm.frames import map_arrow

LEAST_WORDS = 6
REPEATS = 4

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start and period), text without repetitions.

    The text keeps each run's first period; its words are joined by one space. Texts that are null,
    empty or blank have no runs and an empty text. Repeated rows and rows without doc_id are treated
    like any other row, and further columns of `documents` are left out.
    """
    return documents.select("doc_id", "text").transform(
        map_arrow, _collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def digest(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with most repetitions, and hashes of runs and remaining text."""
    ratio = lambda run: run["length"] / run["period"]
    best = F.array_max(F.transform("runs", lambda run: F.struct(ratio(run), -run["start"], -run["period"], run.alias("run"))))["run"]
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textbytes.chunks(batches):
        data, offsets = textbytes.flat(batch.column("text"))
        starts, ends, first = textbytes.word_bounds(data, offsets)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
        start, length, period = find_runs(textbytes.RollingHash(data).of(starts, ends), owner)
        repeated = np.zeros(len(starts) + 1, dtype=np.int64)
        np.add.at(repeated, start + period, 1)
        np.add.at(repeated, start + length, -1)
        text = _joined(data, starts, ends, first, np.cumsum(repeated[:-1]) == 0)
        runs = pa.StructArray.from_arrays([pa.array(start - first[owner[start]]), pa.array(length), pa.array(period)],
                                          names=["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), runs)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, text], names=["doc_id", "runs", "text"])


def find_runs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in texts laid end to end, ordered by start and period.

    `words` holds a number for each word, `owner` the number of its text. No run crosses texts.
    """
    at, segment = _frequent_segments(words, owner)
    size = np.bincount(segment)[segment] if len(at) else at
    left = np.searchsorted(segment, segment, side="right") - np.arange(len(at))
    phrase = textbytes.mix(words[at] + segment.astype(np.uint64) * _SPREAD)
    found = [np.empty((3, 0), dtype=np.int64)]
    span = 1
    while len(at):
        order = np.argsort(phrase, kind="stable")
        again = phrase[order[1:]] == phrase[order[:-1]]
        lag = np.zeros(len(at) + 1, dtype=np.int64)
        lag[order[:-1][again]] = np.diff(order)[again]
        lag[(lag <= span // 2) | (lag > span)] = 0
        cuts = np.flatnonzero(np.diff(lag, prepend=0))
        begin, end = cuts[:-1], cuts[1:]
        period = lag[begin]
        length = end - begin + period + span - 1
        whole = (period > 0) & (length >= np.maximum(LEAST_WORDS, REPEATS * period))
        found.append(np.array([at[begin[whole]], length[whole], period[whole]]))
        longer = np.flatnonzero((left >= 2 * span) & (size >= REPEATS * (span + 1)))
        phrase = textbytes.mix(phrase[longer] * _SPREAD + phrase[longer + span]) if len(longer) else phrase[:0]
        at, left, size = at[longer], left[longer], size[longer]
        span *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _frequent_segments(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, number of their segment) of words that are frequent enough in their segment."""
    at, segment, stable = np.arange(len(words)), owner, [np.empty(0, dtype=np.int64)]
    while len(at):
        _, kind, count = np.unique(textbytes.mix(words[at] + segment.astype(np.uint64) * _SPREAD), return_inverse=True, return_counts=True)
        frequent = count[kind] >= REPEATS
        split = np.bincount(segment, ~frequent)[segment] > 0
        stable.append(at[~split])
        at, segment = at[split & frequent], segment[split & frequent]
        segment = _numbered(at, segment)
        long_enough = np.bincount(segment)[segment] >= LEAST_WORDS if len(at) else slice(0)
        at, segment = at[long_enough], segment[long_enough]
    at = np.sort(np.concatenate(stable))
    return at, _numbered(at, owner[at])


def _numbered(at: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Number the stretches of adjacent positions within the same segment."""
    return np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)) - 1


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    before = np.concatenate([[0], np.cumsum(kept)])[first]
    starts, ends = starts[kept], ends[kept]
    # every word but a text's last takes the white space after it along
    followed = np.ones(len(starts), dtype=bool)
    followed[before[1:][np.diff(before) > 0] - 1] = False
    data = data.copy()
    data[ends[followed]] = ord(" ")
    taken = np.zeros(len(data) + 1, dtype=np.int8)
    taken[starts] += 1
    taken[ends + followed] -= 1
    sizes = np.concatenate([[0], np.cumsum(ends + followed - starts)])
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(sizes[before].astype(np.int32)),
                                       pa.py_buffer(data[np.cumsum(taken[:-1], dtype=np.int8) > 0]))
