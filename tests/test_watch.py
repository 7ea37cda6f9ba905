"""The live trace watch against a plain version that sees all spans at once."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ticksmith import schemas
from ticksmith.plans import streams
from ticksmith.sources import tables
from ticksmith.streaming import jobs, watch

from .conftest import sf_dir

NEEDED = ["execute", "fetch_price", "fetch_price_and_sent", "save_data", "send_to_kafka"][1:]


def plain(spans: list, timeout: dt.timedelta) -> dict:
    traces = defaultdict(dict)
    for s in spans:
        if s.start_time is not None:
            at = s.start_time + dt.timedelta(microseconds=s.duration_us or 0)
            own = traces[s.trace_id.lower()]
            own[s.span_id.lower()] = min(own.get(s.span_id.lower(), (at, s.span_name)), (at, s.span_name))
    result = {}
    for trace, own in traces.items():
        arrived = sorted(own.values())
        opened, seen, whole = arrived[0][0], set(), None
        for at, name in arrived:
            seen.add(name)
            if whole is None and seen.issuperset(NEEDED):
                whole = at
        complete = whole is not None and whole - opened <= timeout
        decided = whole if complete else opened + timeout
        by_then = {name for at, name in arrived if at <= decided}
        result[trace] = ("complete" if complete else "late" if whole else "incomplete", decided,
                         [n for n in NEEDED if n not in by_then], sum(at > decided for at, _ in arrived))
    return result


@pytest.mark.parametrize("order", ["start_time", "reversed", "shuffled"])
def test_reports_do_not_depend_on_the_reads(spark, order):
    spans = tables.trace_spans(spark, sf_dir("odd"))
    if order == "start_time":
        found = streams.live_trace_completion(spark, sf_dir("odd"), 3)
    else:
        part = F.pmod(F.xxhash64("span_id", "host"), F.lit(3)) if order == "shuffled" else -F.dayofyear("start_time") % 3
        found = streams.watched_traces(spark, [spans.where(part == n if order == "shuffled" else F.abs(part) == n) for n in range(3)])
    rows = {r.trace_id: (r.outcome, r.decided_at, r.missing, r.late_spans) for r in found.collect()}
    expected = plain(spans.collect(), dt.timedelta(minutes=5))
    assert rows == expected and {"complete", "late", "incomplete"} == {r[0] for r in rows.values()}


def test_a_watch_that_forgets_ends_with_its_input(spark, tmp_path):
    spans = tables.trace_spans(spark, sf_dir("odd"))
    feed, late = str(tmp_path / "spans"), F.col("span_name") == "save_data"
    for part in (spans.where(~late), spans.where(late)):
        part.write.mode("append").parquet(feed)
        query = watch.trace_watch_job(spark.readStream.schema(schemas.SPAN).parquet(feed), str(tmp_path / "reports"), str(tmp_path / "ck"), keep_ms=86_400_000)
        try:
            assert query.awaitTermination(120)
        finally:
            query.stop()
    rows = jobs.latest_by_batch(spark, str(tmp_path / "reports"), "trace_id").collect()
    assert {r.trace_id: (r.outcome, r.decided_at, r.missing, r.late_spans) for r in rows} == plain(spans.collect(), dt.timedelta(minutes=5))
