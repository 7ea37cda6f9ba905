"""Store and audit jobs against plain-Python statements over the odd table.

The odd table holds nulls, captured copies, retried sends, corrections and
repeated keys. Every job here is recomputed row by row from the plain
rules in :mod:`tests.bruteforce` and compared in full.
"""

from __future__ import annotations

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from ticksmith.plans import feed

from . import bruteforce as bf
from .conftest import sf_dir

UTC = dt.timezone.utc


def naive(ts):
    if ts is None:
        return None
    if hasattr(ts, "to_pydatetime"):
        ts = ts.to_pydatetime()
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def ms_of(ts):
    return (naive(ts) - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)


@pytest.fixture(scope="module")
def odd():
    d = sf_dir("odd")
    msgs = {}
    for r in pq.read_table(f"{d}/tick_messages.parquet").to_pylist():
        msgs[(r["topic"], r["partition"], r["offset"])] = r
    checked = {}
    for mid, r in msgs.items():
        reason, sym, price, tt = bf.check(r["value"])
        checked[mid] = (reason, sym, price, naive(tt), naive(r["timestamp"]))
    snapshot = [(r["symbol"], naive(r["trade_time"]), r["price"])
                for r in pq.read_table(f"{d}/tick_store.parquet").to_pylist()]
    return d, msgs, checked, snapshot


def valid(checked):
    return {mid: c for mid, c in checked.items() if c[0] is None}


def versions(checked, snapshot):
    per_key = collections.defaultdict(list)
    for sym, tt, price in snapshot:
        per_key[(sym, tt)].append(((0, 0, 0, ""), price, None))
    for (topic, part, off), (_, sym, price, tt, _) in valid(checked).items():
        per_key[(sym, tt)].append(((1, off, part, topic), bf.stored_price(price), (topic, part, off)))
    return per_key


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_delivery_and_late_ticks(spark, odd):
    d, _, checked, _ = odd
    v = valid(checked)
    late = {mid: ms_of(c[4]) - ms_of(c[3]) for mid, c in v.items() if ms_of(c[4]) - ms_of(c[3]) > 10_000}
    got = {(r.topic, r.partition, r.offset): r.delay_ms for r in feed.late_ticks(spark, d).collect()}
    assert got == late and len(late) > 0
    stats = collections.defaultdict(list)
    for mid, c in v.items():
        stats[(c[1], c[4].replace(minute=0, second=0, microsecond=0))].append(ms_of(c[4]) - ms_of(c[3]))
    got_s = {(r.symbol, r.hour): (r.n, r.min_delay_ms, r.avg_delay_ms, r.max_delay_ms)
             for r in feed.delivery_latency_stats(spark, d).collect()}
    assert set(got_s) == set(stats)
    for k, xs in stats.items():
        n, lo, avg, hi = got_s[k]
        assert (n, lo, hi) == (len(xs), min(xs), max(xs)) and avg == pytest.approx(sum(xs) / len(xs))


def test_stale_symbols(spark, odd):
    d, _, checked, _ = odd
    v = valid(checked)
    per = collections.defaultdict(list)
    for c in v.values():
        per[c[1]].append(c[3])
    end = max(max(ts) for ts in per.values())
    exp = {s: (max(ts), len(ts), ms_of(end) - ms_of(max(ts))) for s, ts in per.items()
           if max(ts) < end - dt.timedelta(hours=1)}
    got = {r.symbol: (r.last_trade_time, r.ticks, r.stale_ms) for r in feed.stale_symbols(spark, d).collect()}
    assert got == exp


def test_retries_repeats_and_narrowing(spark, odd):
    d, msgs, checked, _ = odd
    groups = collections.defaultdict(list)
    for mid, r in msgs.items():
        if bf.parse_body(r["value"]) is not None:
            groups[(mid[0], r["value"])].append((naive(r["timestamp"]), mid[1], mid[2]))
    exp = {}
    for (topic, _), xs in groups.items():
        if len(xs) > 1:
            first = min(xs)
            exp[(topic, first[1], first[2])] = (len(xs), ms_of(max(xs)[0]) - ms_of(first[0]))
    got = {(r.topic, r.first_partition, r.first_offset): (r.copies, r.span_ms) for r in feed.retried_sends(spark, d).collect()}
    assert got == exp and len(exp) > 0
    v = valid(checked)
    reps = collections.defaultdict(list)
    for mid, c in v.items():
        reps[(c[1], c[3], c[2])].append(mid[0])
    exp_r = {k: (len(t), len(set(t))) for k, t in reps.items() if len(t) > 1}
    got_r = {(r.symbol, r.trade_time, r.price): (r.copies, r.topics) for r in feed.duplicate_ticks(spark, d).collect()}
    assert got_r == exp_r
    narrow = collections.defaultdict(lambda: [0, 0, 0.0, 0.0])
    for c in v.values():
        e = narrow[c[1]]
        stored = bf.stored_price(c[2])
        err = abs(stored - c[2])
        e[0] += 1
        e[1] += stored != c[2]
        e[2] = max(e[2], err)
        if c[2] != 0:
            e[3] = max(e[3], err / abs(c[2]))
    got_n = {r.symbol: (r.ticks, r.changed, r.max_abs_error, r.max_rel_error) for r in feed.price_narrowing_audit(spark, d).collect()}
    assert set(got_n) == set(narrow)
    for k, e in narrow.items():
        g = got_n[k]
        assert g[0] == e[0] and abs(g[1] - e[1]) <= max(1, e[0] // 1000)
        assert g[2] == pytest.approx(e[2], abs=1e-6) and g[3] == pytest.approx(e[3], abs=1e-6)


def test_reject_summary_and_oversized(spark, odd):
    d, msgs, checked, _ = odd
    summary = collections.defaultdict(lambda: [0, set()])
    for mid, c in checked.items():
        e = summary[(mid[0], c[0] or "ok")]
        e[0] += 1
        if c[1] is not None:
            e[1].add(c[1])
    exp = {k: (e[0], len(e[1])) for k, e in summary.items()}
    got = {(r.topic, r.outcome): (r.messages, r.symbols) for r in feed.reject_summary(spark, d).collect()}
    assert got == exp
    big = {mid: (len(r["value"]), checked[mid][0] or "ok") for mid, r in msgs.items()
           if r["value"] is not None and len(r["value"]) > 1024}
    got_b = {(r.topic, r.partition, r.offset): (r.bytes, r.outcome) for r in feed.oversized_messages(spark, d).collect()}
    assert got_b == big and len(big) > 0


def test_minute_bars_and_price_jumps(spark, odd):
    d, _, checked, _ = odd
    per_symbol = collections.defaultdict(list)
    for (topic, part, off), c in valid(checked).items():
        per_symbol[c[1]].append((c[3], off, part, topic, c[2]))
    bars, jumps = {}, {}
    for sym, ticks in per_symbol.items():
        ticks.sort()
        for t in ticks:
            minute = t[0].replace(second=0, microsecond=0)
            b = bars.get((sym, minute))
            bars[(sym, minute)] = (b[0] if b else t[4], max(b[1], t[4]) if b else t[4],
                                   min(b[2], t[4]) if b else t[4], t[4], (b[4] if b else 0) + 1)
        for prev, cur in zip(ticks, ticks[1:]):
            if prev[4] != 0 and abs((cur[4] - prev[4]) / abs(prev[4])) > 0.1:
                jumps[(cur[3], cur[2], cur[1])] = (prev[0], prev[4])
    got = {(r.symbol, r.minute): (r.open, r.high, r.low, r.close, r.ticks) for r in feed.minute_bars(spark, d).collect()}
    assert got == bars
    got_j = {(r.topic, r.partition, r.offset): (r.prev_trade_time, r.prev_price) for r in feed.price_jumps(spark, d).collect()}
    assert got_j == jumps and len(jumps) > 100


def test_quote_vs_last_tick(spark, odd):
    import bisect
    from ticksmith.plans import quotes
    d, _, checked, _ = odd

    def canon(s):
        return s.strip(" \t\n\r\x0b\x0c​‌‍﻿").upper()

    per = collections.defaultdict(list)
    for (topic, part, off), c in valid(checked).items():
        per[canon(c[1])].append((c[3], off, part, topic, c[2]))
    for v in per.values():
        v.sort()
    got = {r.request_id: (r.tick_time, r.tick_price) for r in quotes.quote_vs_last_tick(spark, d).collect()}
    qt = {r.request_id: r for r in quotes.quote_ingest(spark, d).collect()}
    assert set(got) == set(qt)
    matched = 0
    for rid, q in qt.items():
        ticks = per.get(canon(q.symbol), [])
        i = bisect.bisect_right([t[0] for t in ticks], q.trade_time)
        expect = (ticks[i - 1][0], ticks[i - 1][4]) if i else (None, None)
        matched += i > 0
        assert got[rid] == expect, rid
    assert matched > 0
