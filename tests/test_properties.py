"""Property tests: decoding inverts encoding, and the last write wins in any order."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticksmith import schemas
from ticksmith.functions import messages as M
from ticksmith.operators import store

from .conftest import T0

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

symbols = st.text(min_size=1, max_size=12).filter(lambda s: "\x00" not in s)
prices = st.floats(allow_nan=False, allow_infinity=False, width=64)
times = st.integers(min_value=0, max_value=253402300799999)
ticks = st.lists(st.tuples(symbols, times, prices), min_size=1, max_size=40)


@SETTINGS
@given(ticks)
def test_decode_inverts_encode(spark, rows):
    bodies = [(None, json.dumps({"symbol": s, "last_trade_time": t, "price": p}).encode(), "ticks", 0, i,
               T0, 0) for i, (s, t, p) in enumerate(rows)]
    checked = M.check(spark.createDataFrame(bodies, schemas.MESSAGE).withColumnRenamed("timestamp", "message_time"))
    encoded = checked.where(F.col("reject_reason").isNull()).select(
        "offset", "symbol", "price", "trade_time", F.encode(M.encode_ticks(checked), "UTF-8").alias("value"))
    again = M.check(encoded.select("offset", "value", F.lit(T0).alias("message_time")))
    got = {r.offset: (r.symbol, r.price, r.trade_time) for r in again.collect()}
    first = {r.offset: (r.symbol, r.price, r.trade_time) for r in encoded.collect()}
    assert got == first
    for i, (s, t, p) in enumerate(rows):
        if i in first and s != "":
            assert first[i][0] == s and first[i][1] == p
            assert first[i][2] == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t)


versions_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", " a"]), st.integers(0, 3), st.integers(0, 50),
              st.integers(0, 2), st.sampled_from(["ticks", "ticks_traced"]), prices),
    min_size=1, max_size=30)


@SETTINGS
@given(versions_strategy, st.integers(0, 1000))
def test_last_write_wins_in_any_order(spark, writes, seed):
    ddl = "symbol string, trade_time timestamp, price float, seq struct<offset:bigint,partition:int>, topic string, trade_date date"

    def rows(order):
        out = []
        for sym, t, off, part, topic, price in order:
            ts = dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=t)
            out.append((sym, ts, float(price) if math.isfinite(price) else 0.0, (off, part), topic, ts.date()))
        return out

    shuffled = list(writes)
    random.Random(seed).shuffle(shuffled)
    a = store.upsert_view(spark.createDataFrame(rows(writes), ddl))
    b = store.upsert_view(spark.createDataFrame(rows(shuffled) + rows(shuffled[:3]), ddl))
    assert sorted(a.collect()) == sorted(b.collect())


# Made-up field values of every JSON type, including numeric text and padding.
field_values = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-2**63, max_value=2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
    st.sampled_from(["12.5", " 7 ", "-3e2", "+.5", "1e400", "NaN", "abc", "", "2026-02-03 04:05:06",
                     "2026-02-30 00:00:00", "1770000000000", "true", "TRUE", "0x10", "1_000"]),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2))
bodies = st.dictionaries(st.sampled_from(["symbol", "last_trade_time", "price", "is_sampled", "trace_id", "x"]),
                         field_values, max_size=6)


@SETTINGS
@given(st.lists(st.tuples(bodies, st.sampled_from(["", " ", "\n", "\t "])), min_size=1, max_size=30))
def test_check_follows_the_plain_rules_on_random_bodies(spark, items):
    from . import bruteforce as bf
    raw = [(None, (pad + json.dumps(b) + pad).encode(), "ticks", 0, i, T0, 0) for i, (b, pad) in enumerate(items)]
    df = spark.createDataFrame(raw, schemas.MESSAGE).withColumnRenamed("timestamp", "message_time")
    got = {r.offset: r for r in M.check(df).select("offset", "reject_reason", "symbol", "price", "trade_time", "sampled").collect()}
    for i, (b, pad) in enumerate(items):
        reason, sym, price, tt = bf.check(raw[i][1])
        r = got[i]
        expect_tt = tt.replace(tzinfo=None) if tt else None
        assert (r.reject_reason, r.symbol, r.price, r.trade_time) == (reason, sym, price, expect_tt), b
        assert r.sampled == bf.typed_sampled(b), b
