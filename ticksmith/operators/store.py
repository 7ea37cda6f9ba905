"""The keyed tick table: stored rows, last-write-wins reads, history and audits.

Parquet has no upsert, so the table is append-only: every written version of a
``(symbol, trade_time)`` key is kept with its write sequence, and readers keep
the winning version per key. The winner is the version with the greatest
``(offset, partition, topic)``; a snapshot row has no sequence and is the
oldest version of its key. Replaying a batch appends rows that lose or tie
with themselves, so replays never change what readers see. Compaction
rewrites closed dates to one row per key.

Reading the latest version per key is a group-by on the key. Keys are
``(symbol, trade_time)`` pairs, so even a symbol with a large share of the
ticks spreads over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("symbol", "trade_time")


def stored_price(price: Column) -> Column:
    """Price as the table stores it: six decimals, halves to even, then 32 bits."""
    return F.bround(price, 6).cast("float")


def storage_rows(valid: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Shape valid ticks as table rows with stored price, trade date and sequence, and the columns ``also``."""
    return valid.select(
        "topic", "partition", "offset", "symbol", "trade_time",
        stored_price(F.col("price")).alias("price"),
        F.to_date("trade_time").alias("trade_date"),
        F.struct(F.col("offset").cast("long").alias("offset"),
                 F.col("partition").cast("int").alias("partition")).alias("seq"), *also)


def snapshot_versions(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as the oldest versions: null sequence and topic."""
    return snapshot.select(
        "symbol", "trade_time", "price",
        F.lit(None).cast("struct<offset:bigint,partition:int>").alias("seq"),
        F.lit(None).cast("string").alias("topic"),
        F.to_date("trade_time").alias("trade_date"))


def message_versions(rows: DataFrame) -> DataFrame:
    """Storage rows in the table's column order."""
    return rows.select("symbol", "trade_time", "price", "seq", "topic", "trade_date")


def version_order() -> Column:
    """Sort key of versions: any message beats the snapshot, then offset, partition, topic."""
    return F.struct(F.col("seq").isNotNull().alias("from_topic"),
                    F.col("seq.offset").alias("offset"),
                    F.col("seq.partition").alias("partition"),
                    F.col("topic").alias("topic"))


def latest(versions: DataFrame) -> DataFrame:
    """One row per key: the winning version, plus ``versions``, the number competing.

    Keeps ``price``, ``seq``, ``topic`` and ``trade_date`` of the winner. Most keys have one version, so the
    versions are dealt out by key as they are; the sorting then takes place in tasks of bounded size and
    not in those that read the table's files.
    """
    winner = F.max_by(F.struct("price", "seq", "topic", "trade_date"), version_order())
    return (versions.repartition(*KEY).groupBy(*KEY)
            .agg(winner.alias("_w"), F.count(F.lit(1)).alias("versions"))
            .select(*KEY, "_w.price", "_w.seq", "_w.topic", "_w.trade_date", "versions"))


def upsert_view(versions: DataFrame) -> DataFrame:
    """The table as readers see it: one row per key with the winning price."""
    return latest(versions).select("symbol", "trade_time", "price")


def overwritten_keys(versions: DataFrame) -> DataFrame:
    """Keys whose versions hold at least two distinct stored prices.

    Prices compare as 32-bit floats with NaN equal to NaN; a missing snapshot
    price counts as a value of its own.

    Reports the number of versions, the oldest version's price and the winner's.
    """
    order = version_order()
    return (versions.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.countDistinct(F.struct("price")).alias("_prices"),
                 F.min_by("price", order).alias("first_price"),
                 F.max_by("price", order).alias("last_price"))
            .where(F.col("_prices") >= 2)
            .select(*KEY, "versions", "first_price", "last_price"))


def snapshot_overwrites(snapshot: DataFrame, rows: DataFrame) -> DataFrame:
    """Snapshot keys that messages also carry, with the old and the winning new price."""
    new = (rows.groupBy(*KEY)
           .agg(F.max_by("price", F.struct(F.col("seq.offset"), F.col("seq.partition"), F.col("topic")))
                .alias("new_price"),
                F.count(F.lit(1)).alias("messages")))
    return (snapshot.select(*KEY, F.col("price").alias("old_price"))
            .join(new, list(KEY))
            .select(*KEY, "old_price", "new_price", "messages"))


def last_price(view: DataFrame) -> DataFrame:
    """Latest stored price of each symbol, with its number of stored keys."""
    return (view.groupBy("symbol")
            .agg(F.max_by(F.struct("trade_time", "price"), "trade_time").alias("_l"),
                 F.count(F.lit(1)).alias("keys"))
            .select("symbol", F.col("_l.trade_time").alias("last_trade_time"),
                    F.col("_l.price").alias("price"), "keys"))


def rows_by_date(winners: DataFrame) -> DataFrame:
    """Keys, symbols and their origin (topic or snapshot) per trade date."""
    from_topic = F.col("seq").isNotNull()
    return (winners.withColumn("trade_date", F.to_date("trade_time"))
            .groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("keys"), F.countDistinct("symbol").alias("symbols"),
                 F.count_if(from_topic).alias("from_topic"), F.count_if(~from_topic).alias("from_snapshot")))


def dirty_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows an old writer let through, with the first issue that applies."""
    s, p = F.col("symbol"), F.col("price")
    issue = (F.when(s == "None", "none_symbol")
             .when(s.rlike(r"^\s|\s$"), "padded_symbol")
             .when(s.rlike(r"\p{Ll}"), "lower_case_symbol")
             .when(F.isnan(p), "nan_price")
             .when(p.isNull(), "null_price")
             .when(p <= 0, "non_positive_price"))
    return (snapshot.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("symbol", "trade_time", "price", "issue"))


def history(view: DataFrame, symbol: str, start=None, end=None) -> DataFrame:
    """One symbol's stored ticks within ``[start, end)`` in trade time order.

    The trade-date bounds are stated next to the time bounds so that a
    date-partitioned table prunes its partitions.
    """
    cond = F.col("symbol") == F.lit(symbol)
    if start is not None:
        cond = cond & (F.col("trade_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("trade_time") < F.lit(end).cast("timestamp"))
    return view.where(cond).select("trade_time", "price").orderBy("trade_time")
