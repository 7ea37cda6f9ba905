"""Stored results against plain Python versions that start over from all messages."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ticksmith import schemas
from ticksmith.operators import history
from ticksmith.plans import common, feed, upkeep

from .conftest import message_rows, ms, sf_dir, tick_body, write_messages, write_table


def rounded(rows) -> list:
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_running_averages(spark, folder):
    found = upkeep.incremental_symbol_averages(spark, sf_dir(folder)).collect()
    last = {}
    for row in sorted(found, key=lambda r: r.run_date):
        assert row.n == row.new_n + (last[row.symbol].n if row.symbol in last else 0)
        last[row.symbol] = row
    assert rounded((r.symbol, r.average, r.n) for r in last.values()) == rounded(feed.symbol_average(spark, sf_dir(folder)).select("symbol", "average", "n").collect())


def test_a_repeated_run_counts_nothing_twice(spark, tmp_path):
    rows = message_rows([tick_body("A", 0, price) for price in range(1, 9)])
    parts = [rows[:3], rows[2:6], rows[6:]]  # the third message was captured again for the second run
    root = str(tmp_path / "averages")
    for day, part in [(1, 0), (2, 1), (2, 1), (1, 0), (3, 2), (3, 2)]:
        upkeep.add_to_averages(spark, spark.createDataFrame(parts[part], schemas.MESSAGE), root, dt.date(2024, 1, day))
    assert sorted((r.run_date.day, r.average, r.n, r.new_n) for r in upkeep.averages_by_run(spark, root).collect()) == [
        (1, 2.0, 3, 3), (2, 3.5, 6, 3), (3, 4.5, 8, 2)]


def test_price_bands_lie_within_one_percent_of_their_rank(spark):
    d = sf_dir("sf0.1")
    prices, dates = defaultdict(list), set()
    for r in common.valid(spark, d, ["symbol", "price", "trade_time"]).select("symbol", "price", F.to_date("trade_time").alias("day")).collect():
        dates.add(r.day)
        for later in range(7):
            prices[r.day + dt.timedelta(days=later), r.symbol].append(r.price)
    symbols = defaultdict(int)
    for day, _ in prices:
        symbols[day] += 1
    found = upkeep.trailing_price_bands_approx(spark, d).collect()
    assert {(r.trade_date, r.symbol) for r in found} == {k for k in prices if k[0] in dates} and len(found) > 1000
    for r in found:
        own = sorted(prices[r.trade_date, r.symbol])
        assert r.n == len(own) and abs(r.symbols_est - symbols[r.trade_date]) <= 0.03 * symbols[r.trade_date]
        for share, price in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            low, high = (share * len(own) - math.ceil(0.01 * len(own)), share * len(own) + math.ceil(0.01 * len(own)))
            first, last = own.index(price) + 1, len(own) - own[::-1].index(price)
            assert first <= high and last >= low, (r.symbol, len(own), share, first, last)


def test_a_correction_without_a_new_price_publishes_nothing(spark, tmp_path):
    hour = 3_600_000
    ticks = [(0, 1.0), (0, 1.0), (0, 3.0), (1000, 5.0)]  # made-up prices of one symbol
    rows = message_rows([tick_body("A", t, p) for t, p in ticks], times=[ms(hour * i) for i in range(4)])
    write_messages(spark, tmp_path, rows)
    write_table(spark, tmp_path, "tick_store", [("A", ms(2000), float("nan"))], schemas.STORED_TICK)
    found = sorted((r.published_at.hour, r.average, r.n, r.revision) for r in upkeep.revised_window_averages(spark, str(tmp_path)).collect())
    assert found == [(1, 1.0, 1, 0), (3, 3.0, 1, 1), (4, 4.0, 2, 2)]


def test_revised_averages_check_each_message_once(spark, monkeypatch):
    stored = []
    read_back = upkeep._stored
    monkeypatch.setattr(upkeep, "_stored", lambda rows, folder: stored.append(read_back(rows, folder)) or stored[-1])
    upkeep.revised_window_averages(spark, sf_dir("sf0.001"))
    versions, topic = (rows._jdf.queryExecution().executedPlan().toString() for rows in stored)
    assert "from_json" not in versions + topic and "Window" not in topic


def test_keys_without_symbol_or_time_have_no_average(spark):
    rows = [(None, ms(0), 1.0, ms(0), None), ("A", None, 2.0, ms(0), None), ("A", ms(0), 3.0, ms(0), None), ("A", ms(1), 5.0, ms(1), None)]
    periods = spark.createDataFrame(rows, "symbol string, trade_time timestamp, price float, known_from timestamp, known_to timestamp")
    found = sorted(history.revised_averages(periods).select("symbol", "average", "n", "revision").collect())
    assert found == [("A", 3.0, 1, 0), ("A", 4.0, 2, 1)]
