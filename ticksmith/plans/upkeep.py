"""Jobs that keep stored results up to date: running averages, daily summaries, price history and revised averages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import messages as M
from ..operators import aggregates, history, store, summaries
from ..session import run_path
from ..sources import tables, tick_table
from ..sources.tables import MESSAGE_ID
from . import common


def incremental_symbol_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's all-time average after each daily run that brought messages of it."""
    root = run_path(spark, "running-averages")
    messages = tables.tick_messages(spark, data_dir)
    days = [day for (day,) in messages.select(F.to_date("timestamp")).distinct().collect()]  # one row per day
    for day in sorted(days):
        add_to_averages(spark, messages.where((F.col("timestamp") >= F.lit(day)) & (F.col("timestamp") < F.lit(day + dt.timedelta(days=1)))), root, day)
    if not days:
        return spark.createDataFrame([], "run_date date, symbol string, average double, n long, new_n long")
    return averages_by_run(spark, root)


def add_to_averages(spark: SparkSession, messages: DataFrame, root: str, run: dt.date) -> None:
    """Add the messages that no earlier run covered to the sums and counts stored in ``root``.

    A run leaves all symbols' sums and, for each topic partition, the next offset to read. It starts from
    what the run before it left, so repeating one replaces its results and counts nothing twice. Offsets
    must grow from run to run.
    """
    stored = lambda part, ddl: spark.read.schema(f"{ddl}, run_date date").parquet(f"{root}/{part}")
    covered = sums = None
    earlier = None
    if _exists(spark, root):
        earlier = stored("offsets", "next long").where(F.col("run_date") < F.lit(run)).agg(F.max("run_date")).first()[0]
    rows = messages.withColumnRenamed("timestamp", "message_time")
    if earlier is not None:
        covered = stored("offsets", "topic string, partition int, next long").where(F.col("run_date") == F.lit(earlier)).drop("run_date")
        sums = stored("sums", "symbol string, price_sum double, n long").where(F.col("run_date") == F.lit(earlier)).drop("run_date")
        rows = rows.join(covered, ["topic", "partition"], "left").where("next IS NULL OR offset >= next").drop("next")
    checked = M.check(tables.dealt_out(rows), require=("price",))
    new = aggregates.sum_count(M.keep(checked, F.col("reject_reason").isNull(), [*MESSAGE_ID, "symbol", "price"]).distinct())
    new = new.withColumn("new_n", F.col("n"))
    ends = rows.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
    if earlier is not None:
        new = new.unionByName(sums.withColumn("new_n", F.lit(0)))
        ends = ends.unionByName(covered)
    merged = new.groupBy("symbol").agg(*[F.sum(c).alias(c) for c in ("price_sum", "n", "new_n")])
    merged.write.mode("overwrite").parquet(f"{root}/sums/run_date={run}")
    # written last: a run without offsets has not taken place
    ends.groupBy("topic", "partition").agg(F.max("next").alias("next")).coalesce(1).write.mode("overwrite").parquet(f"{root}/offsets/run_date={run}")


def averages_by_run(spark: SparkSession, root: str) -> DataFrame:
    """run_date, symbol, average, n and new_n for the symbols that each run had messages of."""
    sums = spark.read.schema("symbol string, price_sum double, n long, new_n long, run_date date").parquet(f"{root}/sums")
    return sums.where("new_n > 0").select("run_date", "symbol", (F.col("price_sum") / F.col("n")).alias("average"), "n", "new_n")


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/offsets")
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def trailing_price_bands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual price range of every symbol over the seven days up to each date, from stored daily summaries."""
    root = run_path(spark, "daily-summaries")
    ticks = common.valid(spark, data_dir, ["symbol", "price", "trade_time"])
    summaries.daily(ticks).write.partitionBy("trade_date").parquet(root + "/prices")
    prices = spark.read.schema("symbol string, n long, prices binary, trade_date date").parquet(root + "/prices")
    summaries.daily_symbols(prices).write.parquet(root + "/symbols")
    return summaries.trailing_bands(prices, spark.read.schema("trade_date date, symbols binary").parquet(root + "/symbols"))


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """Rows written to a new folder and read back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _dated_versions(spark: SparkSession, data_dir: str, known_from) -> DataFrame:
    """Snapshot rows and stored messages, with the moment from which readers could see them."""
    valid = common.valid(spark, data_dir, ["symbol", "price", "trade_time", "message_time"]).withColumn("known_from", known_from)
    snapshot = store.snapshot_versions(tables.tick_store(spark, data_dir)).withColumn("known_from", F.lit(None).cast("timestamp"))
    return snapshot.unionByName(store.storage_rows(valid, also=("known_from",)).drop("partition", "offset"))


def tick_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price that the tick table has held for a key, with the period in which it stood.

    The periods are written to a table; ``history.as_of`` gives the tick table at any moment from it.
    """
    folder = run_path(spark, "price-versions")
    periods = history.price_periods(_dated_versions(spark, data_dir, F.col("message_time")))
    periods.repartitionByRange("symbol", "trade_time").sortWithinPartitions("symbol", "trade_time").write.parquet(folder)
    return spark.read.schema(periods.schema).parquet(folder)


def revised_window_averages(spark: SparkSession, data_dir: str, width_ms: int = 5000) -> DataFrame:
    """5-second averages over the tick table, published again by each hourly run that changed one.

    The ticks are written to the tick table and the averages to the averages topic, which is read back.
    What a run publishes follows from the price changes of its hour, so repeating it gives nothing new.
    """
    location = common.new_tick_table(spark, data_dir, "revised-averages")
    # messages are checked once; the versions are read for the tick table and for the averages
    versions = _stored(_dated_versions(spark, data_dir, history.hour_end(F.col("message_time"))), location + "-versions")
    tick_table.append(store.message_versions(versions.where("known_from IS NOT NULL")), location, bulk=True, table=common.table_name(location))
    averages = history.revised_averages(history.price_periods(versions), width_ms)
    seconds = F.unix_micros("published_at") / F.lit(1e6)
    messages = averages.withColumns({"key": F.encode("symbol", "UTF-8"), "value": M.encode_average(F.col("symbol"), F.col("average"), seconds)})
    return _stored(messages, location + "-topic").select(*averages.columns)
