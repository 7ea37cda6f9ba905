"""Physical plan shape: no Python workers, pruned scans, one exchange per aggregate level."""

from __future__ import annotations

import re

import pytest

from ticksmith.plans import feed, quotes

from .conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    text = plan(feed.symbol_average(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text
    text = plan(quotes.quote_status_summary(spark, sf_dir("sf0.001")))
    assert "elapsed_ms" in text and "fetched_at" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.fixture(scope="module")
def wide_capture(spark, tmp_path_factory):
    """A capture that as many tasks read as there are cores."""
    folder = str(tmp_path_factory.mktemp("wide"))
    for name in ("tick_messages", "tick_store", "trace_spans"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").repartition(8).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_window_average_shuffles_twice(spark, wide_capture):
    assert plan(feed.window_average(spark, wide_capture)).count("Exchange hashpartitioning") == 2


def test_copies_are_dropped_by_hash_on_narrow_columns(spark):
    for job in (feed.symbol_average, feed.window_average):
        assert "SortAggregate" not in plan(job(spark, sf_dir("sf0.001")))
