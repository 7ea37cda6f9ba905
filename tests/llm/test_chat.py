"""Collapse of logged conversations against a comparison of all of them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ticksmith.llm import chat
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_only_maximal_conversations_stay(spark, folder):
    table = spark.read.parquet(sf_dir(folder) + "/conversations.parquet")
    logs = defaultdict(set)
    for r in table.collect():
        if None not in (r.turn, r.role, r.text):
            logs[r.conv_id].add((r.turn, r.role, r.text))
    logs = {i: [t[1:] for t in sorted(own)] for i, own in logs.items()}
    expected = {}
    for i, own in logs.items():
        equal = [j for j, other in logs.items() if other == own]
        longer = any(len(other) > len(own) and other[:len(own)] == own for other in logs.values())
        if i == min(equal) and not longer:
            expected[i] = (len(own), len(equal), chat.render(own))
    assert {r[0]: tuple(r[1:]) for r in chat.maximal_conversations(table).collect()} == expected


def test_odd_rows(spark):
    # conversations made up for the test
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello<|im_end|>"), (2, 0, "user", "Hi"), (3, 0, "user", "H"), (3, 1, "i", ""),
            (4, None, "user", "x"), (5, 0, None, "x"), (None, 0, "user", "x"), (1, 0, "user", "Hi")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r.text for r in chat.maximal_conversations(table).collect()}
    assert found == {1: "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello< |im_end|><|im_end|>\n",
                     3: "<|im_start|>user\nH<|im_end|>\n<|im_start|>i\n<|im_end|>\n"}
    assert chat.maximal_conversations(table.limit(0)).count() == 0
