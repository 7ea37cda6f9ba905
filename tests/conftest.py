"""Shared Spark session and helpers that write small made-up tables to disk."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import SparkSession

from ticksmith import schemas

DATA_ROOT = os.environ["TEST_DATA_DIR"]
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T0_MS = 1704067200000


def sf_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = (SparkSession.builder.master("local[4]")
               .appName("ticksmith-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .config("spark.sql.warehouse.dir", str(warehouse))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def ms(offset_ms: int) -> dt.datetime:
    """UTC timestamp ``offset_ms`` after 2024-01-01 00:00:00 UTC."""
    return T0 + dt.timedelta(milliseconds=offset_ms)


def tick_body(symbol, t_ms, price, **extra) -> bytes:
    return json.dumps({"symbol": symbol, "last_trade_time": T0_MS + t_ms, "price": price, **extra}).encode()


def message_rows(bodies, topic="ticks", partition=0, start_offset=0, times=None):
    """Raw message tuples for ``bodies`` at consecutive offsets; broker time defaults to T0 + offset s."""
    rows = []
    for i, body in enumerate(bodies):
        off = start_offset + i
        ts = times[i] if times is not None else ms(1000 * off)
        rows.append((None, body, topic, partition, off, ts, 0))
    return rows


def write_table(spark, folder, name, rows, schema) -> str:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)


def write_messages(spark, folder, rows) -> str:
    return write_table(spark, folder, "tick_messages", rows, schemas.MESSAGE)
