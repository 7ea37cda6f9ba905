"""Feed audits, and jobs checked against their DuckDB statements."""

from __future__ import annotations

import collections
import math

import duckdb
import pandas as pd
import pytest

from ticksmith.plans import feed, quotes, streams

from .conftest import message_rows, ms, sf_dir, tick_body, write_messages

TABLES = ("tick_messages", "quote_responses", "tick_store", "trace_spans")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_df, con, sql):
    cols = spark_df.columns
    got = collections.Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    exp_rows = con.execute(sql).fetchall()
    exp = collections.Counter(tuple(_norm(x) for x in r) for r in exp_rows)
    assert len(exp_rows) > 0, cols
    assert got == exp, (cols, list((got - exp).items())[:3], list((exp - got).items())[:3])


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (feed.partition_offset_gaps, feed.PARTITION_OFFSET_GAPS_SQL),
    (feed.recaptured_messages, feed.RECAPTURED_MESSAGES_SQL),
    (feed.tick_stamp, feed.TICK_STAMP_SQL),
    (quotes.trace_attach, quotes.TRACE_ATTACH_SQL),
    (quotes.quote_ingest, quotes.QUOTE_INGEST_SQL),
    (quotes.quote_status_summary, quotes.QUOTE_STATUS_SUMMARY_SQL),
    (quotes.quote_symbol_mismatch, quotes.QUOTE_SYMBOL_MISMATCH_SQL),
    (quotes.quote_average_by_symbol, quotes.QUOTE_AVERAGE_BY_SYMBOL_SQL),
    (quotes.quote_vs_last_tick, quotes.QUOTE_VS_LAST_TICK_SQL),
    (feed.symbol_sum_count, feed.SYMBOL_SUM_COUNT_SQL),
    (feed.symbol_average, feed.SYMBOL_AVERAGE_SQL),
    (feed.window_average, feed.WINDOW_AVERAGE_SQL),
    (feed.microbatch_average, feed.MICROBATCH_AVERAGE_SQL),
    (feed.daily_symbol_average, feed.DAILY_SYMBOL_AVERAGE_SQL),
    (feed.ticks_per_minute, feed.TICKS_PER_MINUTE_SQL),
    (feed.delivery_latency_stats, feed.DELIVERY_LATENCY_STATS_SQL),
    (feed.top_active_symbols, feed.TOP_ACTIVE_SYMBOLS_SQL),
    (feed.stale_symbols, feed.STALE_SYMBOLS_SQL),
    (feed.late_ticks, feed.LATE_TICKS_SQL),
    (feed.duplicate_ticks, feed.DUPLICATE_TICKS_SQL),
    (feed.producer_silence_gaps, feed.PRODUCER_SILENCE_GAPS_SQL),
    (feed.heavy_hitter_symbols_approx, feed.HEAVY_HITTER_SYMBOLS_SQL),
    (feed.topic_read, feed.TOPIC_READ_SQL),
    (feed.tick_quarantine, feed.TICK_QUARANTINE_SQL),
    (feed.tick_project, feed.TICK_PROJECT_SQL),
    (feed.trade_time_normalize, feed.TRADE_TIME_NORMALIZE_SQL),
    (feed.reject_summary, feed.REJECT_SUMMARY_SQL),
    (streams.stream_reject_counts, feed.STREAM_REJECT_COUNTS_SQL),
    (feed.oversized_messages, feed.OVERSIZED_MESSAGES_SQL),
    (feed.retried_sends, feed.RETRIED_SENDS_SQL),
    (feed.minute_bars, feed.MINUTE_BARS_SQL),
    (feed.price_jumps, feed.PRICE_JUMPS_SQL),
    (feed.price_narrowing_audit, feed.PRICE_NARROWING_AUDIT_SQL),
    (feed.symbol_spelling_variants, feed.SYMBOL_SPELLING_VARIANTS_SQL),
    (streams.stream_last_price_per_symbol, streams.STREAM_LAST_PRICE_PER_SYMBOL_SQL),
    (streams.arrival_batch_averages, streams.ARRIVAL_BATCH_AVERAGES_SQL),
    (streams.event_window_averages, streams.EVENT_WINDOW_AVERAGES_SQL),
    (streams.stream_late_drop_count, streams.STREAM_LATE_DROP_COUNT_SQL),
    (streams.average_pipeline, streams.AVERAGE_PIPELINE_SQL),
])
def test_matches_duckdb_statement(spark, data, job, sql):
    d = sf_dir(data)
    same_rows(job(spark, d), duck(d), sql)


def test_spelling_variants_and_retries(spark, tmp_path):
    # Made-up symbols differing in case, padding and a zero-width space.
    bodies = [tick_body("ZU", 0, 1), tick_body(" zu ", 1, 1), tick_body("ZU​", 2, 1),
              tick_body("ZUÉ", 3, 1), tick_body("ZU", 0, 1)]
    d = write_messages(spark, tmp_path, message_rows(bodies))
    got = {(r.canonical, r.spelling): r.messages for r in feed.symbol_spelling_variants(spark, d).collect()}
    assert got == {("ZU", "ZU"): 2, ("ZU", " zu "): 1, ("ZU", "ZU​"): 1}
    retries = [(r.first_offset, r.copies, r.span_ms) for r in feed.retried_sends(spark, d).collect()]
    assert retries == [(0, 2, 4000)]
    dups = [(r.symbol, r.copies, r.topics) for r in feed.duplicate_ticks(spark, d).collect()]
    assert dups == [("ZU", 2, 1)]


def test_reject_summary_adds_up(spark):
    d = sf_dir("odd")
    s = feed.reject_summary(spark, d).groupBy("topic").sum("messages").collect()
    distinct = feed.topic_read(spark, d).groupBy("topic").count().collect()
    assert {r[0]: r[1] for r in s} == {r[0]: r[1] for r in distinct}
