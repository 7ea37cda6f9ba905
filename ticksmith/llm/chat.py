"""Render logged conversations as training text, one per conversation that was not continued.

A chat service logs the whole conversation at every turn, so most logs are the beginning of a longer
one. Rolling hashes of the turns name every beginning. A conversation whose own hash is the beginning
of a longer one is dropped by an anti-join, and of equal conversations the smallest id stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.frames import checkpoint, map_arrow

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
MARKS = ("<|im_start|>", "<|im_end|>")


def render(turns: list[tuple[str, str]]) -> str:
    """Turns between their marks. A mark inside a text gets a space, so no text can open a turn."""
    def plain(text: str) -> str:
        for mark in MARKS:
            text = text.replace(mark, "< " + mark[1:])
        return text

    return "".join(TURN.format(role=plain(role), text=plain(text)) for role, text in turns)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns, copies (equal conversations), text of each conversation worth keeping.

    `conversations` has conv_id, turn, role, text. Turns without number, role or text hold nothing to
    render and are left out, and so are conversations of such turns only. Repeated rows count once;
    different rows of one turn follow each other by role and text.
    """
    turns = (conversations.where("conv_id is not null and turn is not null and role is not null and text is not null")
             .groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")))

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, own in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                said, state, beginnings = [(t["role"], t["text"]) for t in own], hashlib.sha256(), []
                for role, text in said:
                    for part in (role.encode(), text.encode()):
                        state.update(len(part).to_bytes(8, "little") + part)
                    beginnings.append(state.digest()[:16])
                rows.append((conv_id, len(own), beginnings[-1], beginnings[:-1], render(said)))
            types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["conv_id", "n_turns", "whole", "beginnings", "text"])

    logged = checkpoint(turns.transform(map_arrow, roll, "conv_id long, n_turns long, whole binary, beginnings array<binary>, text string"))
    first = logged.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    continued = logged.select(F.explode("beginnings").alias("whole")).distinct()
    kept = first.join(continued, "whole", "left_anti").select("conv_id", "copies")
    return logged.join(kept, "conv_id").select("conv_id", "n_turns", "copies", "text")
