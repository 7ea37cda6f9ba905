"""Shared first steps of the tick jobs: read, check and keep one row per message."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ..functions import messages as M
from ..operators import store
from ..session import TICKS_DB, database_location, run_path
from ..sources import tables, tick_table
from ..sources.tables import MESSAGE_ID

log = logging.getLogger(__name__)


def captured(spark: SparkSession, data_dir: str, topics: Iterable[str] | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Captured messages with the broker time as ``message_time``; copies are still present.

    See :func:`tables.dealt_out` for small captures; larger ones are decoded where they are read.
    """
    raw = tables.select_topics(tables.tick_messages(spark, data_dir), topics)
    return tables.dealt_out(raw.select("value", *MESSAGE_ID, F.col("timestamp").alias("message_time"), *also))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message id and broker time of every message, without its body."""
    return (tables.tick_messages(spark, data_dir).select(*MESSAGE_ID, F.col("timestamp").alias("message_time")).distinct())


def _decoded(spark: SparkSession, data_dir: str, require: Iterable[str], tz: str) -> DataFrame:
    """Every captured row decoded and checked, copies included.

    Callers select a few typed columns and drop copies with ``distinct``: copies agree in every
    column, and a distinct of narrow columns is a hash aggregate, so no body is sorted or shuffled.
    """
    return M.check(captured(spark, data_dir), require, tz)


def sorted_out(spark: SparkSession, data_dir: str, label: str, require: Iterable[str] = M.ALL_FIELDS, tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """(valid ticks, quarantine) of all messages, read back from the tables that one checked pass wrote.

    The quarantine has each rejected message with its reason, key and raw value. Both counts are logged.
    """
    folder = run_path(spark, label)
    checked = M.check(captured(spark, data_dir, also=("key",)), require, tz)
    rejected = F.col("reject_reason").isNotNull()
    raw = {c: F.when(rejected, F.col(c)) for c in ("key", "value")}
    rows = checked.withColumns(raw).select(*MESSAGE_ID, "message_time", "reject_reason", "symbol", "price", "trade_time", *raw).distinct()
    counts = Observation(label)
    (rows.withColumn("rejected", rejected)
     .observe(counts, F.count_if(~F.col("rejected")).alias("valid"), F.count_if("rejected").alias("rejected"))
     .write.partitionBy("rejected").parquet(folder))
    log.info("%s: %s", folder, counts.get)
    written = spark.read.schema(StructType([*rows.schema.fields, StructField("rejected", BooleanType())])).parquet(folder)
    return written.where("NOT rejected").drop("rejected", "key", "value"), written.where("rejected").drop("rejected")


def new_tick_table(spark: SparkSession, data_dir: str, label: str, with_snapshot: bool = True) -> str:
    """Create a tick table in a new run folder, loaded with the store snapshot; returns its location."""
    location = run_path(spark, label)
    name = table_name(location)
    tick_table.create(spark, *name.split("."), location, database_location(spark))
    if with_snapshot:
        tick_table.append(store.snapshot_versions(tables.tick_store(spark, data_dir)), location, bulk=True, table=name)
    return location


def table_name(location: str) -> str:
    """Catalog name of the tick table that a job keeps in a run folder."""
    return f"{TICKS_DB}.{location.rsplit('/', 1)[1].replace('-', '_')}"


def distinct_checked(spark: SparkSession, data_dir: str, columns: Sequence[str],
                     require: Iterable[str] = M.ALL_FIELDS, tz: str = "UTC") -> DataFrame:
    """One row per message with the id, ``reject_reason`` and ``columns``."""
    cols = [c for c in columns if c not in MESSAGE_ID and c != "reject_reason"]
    return _decoded(spark, data_dir, require, tz).select(*MESSAGE_ID, "reject_reason", *cols).distinct()


def valid(spark: SparkSession, data_dir: str, columns: Sequence[str],
          require: Iterable[str] = M.ALL_FIELDS, tz: str = "UTC") -> DataFrame:
    """One row per valid message with the id and ``columns``."""
    cols = [c for c in columns if c not in MESSAGE_ID]
    ticks = M.keep(_decoded(spark, data_dir, require, tz), F.col("reject_reason").isNull(), [*MESSAGE_ID, *cols])
    return ticks.distinct()


# DuckDB statement of the checked messages (one row per message id, typed
# fields and reject_reason, all fields required, UTC), as a WITH clause that
# ends in a relation named checked. DuckDB's JSON reader rejects bare NaN and
# Infinity values, which Spark's reader takes as numbers, so they are read as
# null here: both engines then find the body well-formed and its price unusable.
CHECKED_MESSAGES_SQL = r"""
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         "timestamp" AS message_time, value, TRY(decode(value)) AS body
  FROM tick_messages),
n AS (
  SELECT *, regexp_replace(body, '(:\s*)[-+]?(NaN|Infinity)(\s*[,}\]])', '\1null\3', 'g') AS body_n
  FROM m),
j AS (
  SELECT *, CASE WHEN json_valid(body_n) THEN CASE WHEN json_type(body_n) = 'OBJECT' THEN body_n END END AS obj
  FROM n),
t AS (
  SELECT topic, "partition", "offset", message_time, value, obj IS NOT NULL AS json_ok, body,
         CASE WHEN json_type(obj, '$.symbol') = 'VARCHAR' THEN json_extract_string(obj, '$.symbol') END AS symbol,
         json_type(obj, '$.price') AS pk, json_extract_string(obj, '$.price') AS ptext,
         json_type(obj, '$.last_trade_time') AS tk, json_extract_string(obj, '$.last_trade_time') AS ttext,
         coalesce(json_exists(obj, '$.trace_id') OR json_exists(obj, '$.parent_span_id')
                  OR json_exists(obj, '$.is_sampled'), false) AS has_trace,
         json_extract_string(obj, '$.trace_id') AS trace_id,
         json_extract_string(obj, '$.parent_span_id') AS parent_span_id,
         CASE WHEN json_type(obj, '$.is_sampled') = 'BOOLEAN' THEN CAST(json_extract(obj, '$.is_sampled') AS BOOLEAN)
              WHEN json_type(obj, '$.is_sampled') = 'VARCHAR'
                   AND lower(json_extract_string(obj, '$.is_sampled')) IN ('true', 'false')
              THEN lower(json_extract_string(obj, '$.is_sampled')) = 'true' END AS sampled
  FROM j),
c AS (
  SELECT *,
         CASE WHEN pk IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(ptext AS DOUBLE)
              WHEN pk = 'VARCHAR' AND regexp_matches(ptext, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim(ptext) AS DOUBLE) END AS p0,
         CASE WHEN tk IN ('UBIGINT', 'BIGINT') AND TRY_CAST(ttext AS HUGEINT) BETWEEN 0 AND 253402300799999
              THEN make_timestamp(CAST(ttext AS BIGINT) * 1000)
              WHEN tk = 'VARCHAR' AND regexp_matches(ttext, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(ttext, '%Y-%m-%d %H:%M:%S') END AS trade_time
  FROM t),
checked AS (
  SELECT topic, "partition", "offset", message_time, value, json_ok, symbol, body,
         CASE WHEN isfinite(p0) THEN p0 END AS price, trade_time, has_trace, trace_id, parent_span_id, sampled,
         CASE WHEN NOT json_ok THEN 'bad_json'
              WHEN symbol IS NULL OR symbol = '' THEN 'bad_symbol'
              WHEN NOT isfinite(p0) OR p0 IS NULL THEN 'bad_price'
              WHEN trade_time IS NULL THEN 'bad_time' END AS reject_reason,
         epoch_us(message_time) // 1000 AS message_ms,
         epoch_us(trade_time) // 1000 AS trade_ms
  FROM c)
"""
