"""The keyed tick table on Parquet: create, append versions, read, compact.

Layout: Parquet partitioned by ``trade_date``, one row per written version
(``symbol, trade_time, price, seq, topic``). Appends never rewrite untouched
dates. See :mod:`ticksmith.operators.store` for how readers pick winners.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import store
from ..schemas import TICK_TABLE_DDL
from ..session import ensure_utc

# Each file tells which symbols it may hold, so a reader of one symbol skips the others.
INDEX_OPTIONS = {"parquet.bloom.filter.enabled#symbol": "true", "parquet.bloom.filter.expected.ndv#symbol": "100000",
                 "parquet.bloom.filter.adaptive.enabled": "true"}

_COLUMNS = ("symbol", "trade_time", "price", "seq", "topic", "trade_date")


def create(spark: SparkSession, database: str, table: str, location: str,
           database_location: str | None = None) -> str:
    """Create the namespace and the table when absent; an existing table is left untouched.

    ``database_location`` places a new namespace's folder; by default Spark
    uses its warehouse folder. Returns the qualified table name.
    """
    ensure_utc(spark)
    name = f"{database}.{table}"
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    options = ", ".join(f"'{key}' = '{value}'" for key, value in INDEX_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({TICK_TABLE_DDL}) "
        f"USING parquet OPTIONS ({options}) PARTITIONED BY (trade_date) LOCATION '{location}'")
    return name


def _clustered(versions: DataFrame, bulk: bool) -> DataFrame:
    """Rows ordered for writing by date and key.

    A bulk write is first range-partitioned on (trade_date, symbol,
    trade_time): each task then writes a contiguous slice of one or a few
    dates, so files stay few and large, and a busy symbol is split over
    several tasks by its trade times. A streaming micro-batch is small and is
    only sorted within its tasks.
    """
    rows = versions.select(*_COLUMNS)
    if bulk:
        rows = rows.repartitionByRange("trade_date", "symbol", "trade_time")
    return rows.sortWithinPartitions("trade_date", "symbol", "trade_time")


def append(versions: DataFrame, location: str, bulk: bool = False, table: str | None = None) -> None:
    """Append versions to the table's folder; untouched dates are never rewritten.

    With the name of a table made by :func:`create`, new trade dates are also
    registered in the catalog, so that the table can be read by its name.
    """
    writer = _clustered(versions, bulk).write.mode("append").options(**INDEX_OPTIONS)
    if table is not None:
        writer.insertInto(table)
    else:
        writer.partitionBy("trade_date").parquet(location)


def read_versions(spark: SparkSession, location: str) -> DataFrame:
    """Every stored version, with ``trade_date`` from the partition folders."""
    ensure_utc(spark)
    return spark.read.schema(TICK_TABLE_DDL).parquet(location)


def read(spark: SparkSession, location: str) -> DataFrame:
    """The table as readers see it: one row per key, the winning price."""
    return store.upsert_view(read_versions(spark, location))


def history(spark: SparkSession, location: str, symbol: str, start=None, end=None) -> DataFrame:
    """One symbol's stored ticks within ``[start, end)``, in trade time order, read from the table.

    The symbol and the trade-date bounds are stated on the stored versions,
    before the latest version per key is chosen, so the scan prunes date
    folders and pushes the symbol filter into Parquet, where the order of the
    rows and a Bloom filter per file tell which parts can hold the symbol.
    """
    versions = read_versions(spark, location).where(F.col("symbol") == F.lit(symbol))
    if start is not None:
        versions = versions.where((F.col("trade_date") >= F.to_date(F.lit(start).cast("timestamp")))
                                  & (F.col("trade_time") >= F.lit(start).cast("timestamp")))
    if end is not None:
        versions = versions.where((F.col("trade_date") <= F.to_date(F.lit(end).cast("timestamp")))
                                  & (F.col("trade_time") < F.lit(end).cast("timestamp")))
    return store.upsert_view(versions).select("trade_time", "price").orderBy("trade_time")


def read_with_dates(versions: DataFrame) -> DataFrame:
    return store.latest(versions).select("symbol", "trade_time", "price", "trade_date")


def compact(spark: SparkSession, table: str, target: str, before: dt.date | str) -> None:
    """Give every trade date before ``before`` a new folder with one row per key.

    The winning versions are first written to ``target``, a new folder. Then the catalog's partitions are
    pointed there, one date at a time. Readers of the table by name see a date's old folder or its new
    one, never a part of either, also when the job dies on the way. Winners keep their sequence, so later
    writes still beat them. Old folders stay where they are; drop them once no reader uses them. Run this
    apart from the streaming writer, whose rows for a closed date would be missed while it is rewritten.
    """
    closed = spark.table(table).where(F.col("trade_date") < F.lit(str(before)).cast("date"))
    winners = store.latest(closed).select(*_COLUMNS)
    _clustered(winners, bulk=True).write.options(**INDEX_OPTIONS).partitionBy("trade_date").parquet(target)
    # one row per date
    for (date,) in spark.read.schema(TICK_TABLE_DDL).parquet(target).select("trade_date").distinct().collect():
        spark.sql(f"ALTER TABLE {table} PARTITION (trade_date = '{date}') SET LOCATION '{target}/trade_date={date}'")
    spark.catalog.refreshTable(table)
