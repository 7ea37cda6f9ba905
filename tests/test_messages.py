"""Decoding, typing, validation and encoding of tick messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticksmith.functions import messages as M
from ticksmith.plans import feed
from ticksmith.sources import tables

from . import bruteforce as bf
from .conftest import message_rows, sf_dir, write_messages

# Made-up message bodies covering each validation outcome.
DIRTY = [
    (b'{"symbol":"A","last_trade_time":1704067200000,"price":100}', None),
    (b'{"symbol":"A","last_trade_time":"2024-01-01 00:00:01","price":"12.5"}', None),
    (b'{"symbol":"A","last_trade_time":1704067202000,"price":0,"extra":1}', None),
    (b'{"symbol":"O\'X","last_trade_time":1704067200000,"price":1}', None),
    (b'{"last_trade_time":1704067200000,"price":1}', "bad_symbol"),
    (b'{"symbol":"","last_trade_time":1704067200000,"price":1}', "bad_symbol"),
    (b'{"symbol":"A","last_trade_time":1704067200000}', "bad_price"),
    (b'{"symbol":"A","last_trade_time":1704067200000,"price":"abc"}', "bad_price"),
    (b'{"symbol":"A","last_trade_time":1704067200000,"price":true}', "bad_price"),
    (b'{"symbol":"A","last_trade_time":1704067200000,"price":"NaN"}', "bad_price"),
    (b'{"symbol":"A","last_trade_time":1704067200000,"price":NaN}', "bad_price"),
    (b'{"symbol":"A","price":1}', "bad_time"),
    (b'{"symbol":"A","last_trade_time":9223372036854775807,"price":1}', "bad_time"),
    (b'{"symbol":"A","last_trade_time":"2024-02-30 00:00:00","price":1}', "bad_time"),
    (b'{"symbol":"A","last_trade_time":"1704067200000","price":1}', "bad_time"),
    (b'{"symbol":"A","last_trade_time":1704067200000.5,"price":1}', "bad_time"),
    (b'{"symbol":"A","price":', "bad_json"),
    (b"{'symbol':'A','price':1}", "bad_json"),
    (b'[{"symbol":"A","price":1}]', "bad_json"),
    (b"null", "bad_json"),
    (b"", "bad_json"),
    (b"   ", "bad_json"),
    (None, "bad_json"),
    (b'\xff{"symbol":"A","last_trade_time":1704067200000,"price":1}', "bad_json"),
    (b'{"symbol":123,"last_trade_time":1704067200000,"price":1}', "bad_symbol"),
    (b'{"symbol":"A","symbol":"B","last_trade_time":1704067200000,"price":" 2.5e1 "}', None),
    (b' \n{"symbol":"A","last_trade_time":0,"price":-3}\t', None),
]


@pytest.fixture(scope="module")
def dirty_dir(spark, tmp_path_factory):
    rows = message_rows([b for b, _ in DIRTY])
    return write_messages(spark, tmp_path_factory.mktemp("dirty"), rows)


def test_reject_reasons(spark, dirty_dir):
    got = {r.offset: r.reject_reason for r in feed.tick_quarantine(spark, dirty_dir).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(DIRTY)}


def test_typed_values_follow_the_rules(spark, dirty_dir):
    rows = feed.tick_quarantine(spark, dirty_dir).collect()
    by_offset = {r.offset: r for r in rows}
    assert by_offset[1].price == 12.5 and by_offset[1].trade_time == dt.datetime(2024, 1, 1, 0, 0, 1)
    assert by_offset[25].symbol == "B" and by_offset[25].price == 25.0
    assert by_offset[26].price == -3.0 and by_offset[26].trade_time == dt.datetime(1970, 1, 1)


def test_require_price_only_accepts_symbol_and_time_failures(spark, dirty_dir):
    got = {r.offset: r.reject_reason for r in feed.tick_quarantine(spark, dirty_dir, require=("price",)).collect()}
    assert got[4] is None and got[11] is None and got[6] == "bad_price" and got[16] == "bad_json"


def test_text_time_uses_the_given_zone(spark, tmp_path):
    # Made-up tick with a zone-less text time.
    body = b'{"symbol":"A","last_trade_time":"2024-01-01 09:30:00","price":1}'
    d = write_messages(spark, tmp_path, message_rows([body]))
    row = feed.trade_time_normalize(spark, d, tz="America/New_York").first()
    assert int(row.trade_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) == 1704119400000


def test_decode_keeps_text_as_written(spark, tmp_path):
    # Made-up traced body with mixed field types.
    body = (b'{"symbol":"A\\u00e9","last_trade_time":1704067200000,"price":73.0,'
            b'"trace_id":"00000000000000a1","parent_span_id":null,"is_sampled":"True"}')
    d = write_messages(spark, tmp_path, message_rows([body, b"[1]"]))
    rows = {r.offset: r for r in feed.tick_decode(spark, d).collect()}
    r = rows[0]
    assert (r.json_ok, r.symbol, r.last_trade_time, r.price, r.trace_id, r.parent_span_id, r.is_sampled) == (
        True, "Aé", "1704067200000", "73.0", "00000000000000a1", None, "True")
    assert rows[1].json_ok is False and rows[1].symbol is None


@pytest.mark.parametrize("number", ["12.50", "1e3", "-0.0", "1E-7", "100", "0.1000000000000000055511151231257827", "73.0", "-5"])
def test_numbers_are_given_as_written(spark, tmp_path, number):
    # Made-up bodies in which the price also stands in another place.
    bodies = [f'{{"price" : {number},"symbol":"A"}}', f'{{"note":{{"price":7.10}},"price":{number}}}', f'{{"price":7.10,"price":{number}}}']
    d = write_messages(spark, tmp_path, message_rows([body.encode() for body in bodies]))
    assert [r.price for r in feed.tick_decode(spark, d).collect()] == [number] * 3


def test_check_agrees_with_plain_python_on_odd_table(spark):
    raw = tables.tick_messages(spark, sf_dir("odd")).withColumnRenamed("timestamp", "message_time")
    rows = M.check(raw).select("value", "reject_reason", "symbol", "price", "trade_time").collect()
    mismatches = 0
    for r in rows:
        reason, sym, price, tt = bf.check(None if r.value is None else bytes(r.value))
        got_tt = r.trade_time.replace(tzinfo=dt.timezone.utc) if r.trade_time else None
        if (reason, sym, price, tt) != (r.reject_reason, r.symbol, r.price, got_tt):
            mismatches += 1
    assert len(rows) > 20000 and mismatches == 0


def test_one_row_per_message(spark):
    d = sf_dir("odd")
    q = feed.tick_quarantine(spark, d)
    assert q.count() == q.select("topic", "partition", "offset").distinct().count()
    distinct_ids = tables.tick_messages(spark, d).select("topic", "partition", "offset").distinct().count()
    assert q.count() == distinct_ids


def test_encode_then_check_gives_the_same_tick(spark):
    d = sf_dir("odd")
    enc = feed.tick_encode(spark, d).withColumnRenamed("value", "json")
    q = feed.tick_quarantine(spark, d).where("reject_reason is null")
    back = M.check(enc.select("topic", "partition", "offset", F.encode("json", "UTF-8").alias("value"),
                              F.current_timestamp().alias("message_time")))
    joined = back.join(q, ["topic", "partition", "offset"])
    assert joined.count() == q.count()
    bad = joined.where(back.reject_reason.isNotNull() | (back.symbol != q.symbol) | (back.price != q.price)
                       | (back.trade_time != q.trade_time))
    assert bad.count() == 0


def test_stamp_text_reads_back_to_stamp_ms(spark):
    rows = feed.tick_stamp(spark, sf_dir("odd"), tz="America/New_York").limit(200).collect()
    from zoneinfo import ZoneInfo
    for r in rows:
        local = dt.datetime.strptime(r.stamp_text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=ZoneInfo("America/New_York"))
        assert int(local.timestamp()) * 1000 == r.stamp_ms // 1000 * 1000


def test_text_after_the_object_is_bad_json(spark):
    # Bodies made up for the test; only the last three hold exactly one object.
    tick = '{"symbol": "A", "price": 1, "last_trade_time": 5}'
    bodies = [tick + ' {"x": 2}', tick + "}", tick + " junk }", tick + "],[" + tick, tick + ',"z":{}',
              tick, " " + tick + "\n", '{"symbol": "A}", "price": 1, "last_trade_time": 5, "more": {"a": NaN}}']
    frame = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(bodies)], "i int, value binary")
    reasons = [r.reject_reason for r in M.check(frame).orderBy("i").collect()]
    assert reasons == ["bad_json"] * 5 + [None] * 3


def test_repair_of_rejected_messages(spark):
    from pyspark.sql import functions as F
    # Made-up damaged bodies, each with its message key and what the repair should give.
    good = b'"last_trade_time": 1704067200000, "price": 2.5'
    cases = [
        (None, b"{'symbol': 'A', 'last_trade_time': 1704067200000, 'price': 2.5}", None, "A"),
        (None, b'[{"symbol": "O\'X", ' + good + b"}]", None, "O'X"),
        (None, b"[{'symbol': 'B', 'last_trade_time': 1704067200000, 'price': 2.5}]", None, "B"),
        (None, b'[{"symbol": "A", ' + good + b'}, {"symbol": "B"}]', "bad_json", None),
        (b"K", b"{" + good + b"}", None, "K"),
        (b"K", b'{"symbol": "", ' + good + b"}", None, "K"),
        (b"", b"{" + good + b"}", "bad_symbol", None),
        (b"\xff", b"{" + good + b"}", "bad_symbol", None),
        (None, b'{"symbol": "A", "last_trade_time": 1704067200000999, "price": 2.5}', None, "A"),
        (None, b'{"symbol": "A", "last_trade_time": 9223372036854775807, "price": 2.5}', "bad_time", None),
        (None, b'{"symbol": "A", "last_trade_time": -5, "price": 2.5}', "bad_time", None),
        (None, b'{"symbol": "A", "last_trade_time": 1704067200000, "price": true}', "bad_price", None),
        (b"K", None, "bad_json", None), (b"K", b"", "bad_json", None), (b"K", b"null", "bad_json", None),
    ]
    rows = [(n, key, value) for n, (key, value, _, _) in enumerate(cases)]
    checked = M.check(spark.createDataFrame(rows, "n int, key binary, value binary"))
    rejected = checked.where(F.col("reject_reason").isNotNull()).select("n", "key", "value", "reject_reason")
    got = {r.n: r for r in M.repair(rejected).withColumn("ms", F.unix_millis("trade_time")).collect()}
    assert {n: (r.remaining_reason, r.symbol) for n, r in got.items()} == {n: c[2:] for n, c in enumerate(cases)}
    assert {r.ms for r in got.values()} == {None, 1704067200000}
