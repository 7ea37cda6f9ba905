"""Jobs over captured quote-service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import quotes, store
from ..session import run_path
from ..sources import tables, tick_table, topics
from ..streaming import jobs
from . import common
from .streams import run_to_end


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id; the capture logged some responses twice as whole-row copies."""
    return tables.quote_responses(spark, data_dir).dropDuplicates(["request_id"])


def quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks of successful quote responses: requested symbol, fetch time, first quote's price."""
    return quotes.ingest(responses(spark, data_dir))


def quote_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per status and content type, with how many yielded a tick."""
    return quotes.status_summary(responses(spark, data_dir))


def quote_symbol_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful responses whose first quote is for another symbol than requested."""
    return quotes.symbol_mismatch(responses(spark, data_dir))


def quote_average_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quoted price per requested symbol and UTC day."""
    return quotes.daily_average(quote_ingest(spark, data_dir))


def trace_attach(spark: SparkSession, data_dir: str, sample_rate: float = 100.0) -> DataFrame:
    """Quote ticks with a new trace each: trace id, root span id and sampling decision."""
    return quotes.attach_trace(quote_ingest(spark, data_dir), sample_rate)


def _responses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stream(spark, data_dir, "quote_responses", schemas.QUOTE_RESPONSE)


def _publish(spark: SparkSession, data_dir: str, traced: bool) -> tuple[str, str | None]:
    root = run_path(spark, "quote-publish")
    spans = root + "/spans" if traced else None
    run_to_end(jobs.quote_publish_job(spark, _responses_stream(spark, data_dir), root + "/topic", root + "/checkpoint", spans=spans))
    return root + "/topic", spans


def quote_feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every quote request after the traced producer and the storage job have run.

    The producer publishes the quotes' ticks to a topic, which the storage job consumes into a new tick
    table. ``outcome`` is ``no_tick`` (nothing to publish), ``quarantined`` (rejected by storage),
    ``overwritten`` (stored, then replaced by a later message of its key) or ``stored``.
    """
    topic, producer_spans = _publish(spark, data_dir, traced=True)
    location = common.new_tick_table(spark, data_dir, "quote-feed", with_snapshot=False)
    run_to_end(jobs.storage_job(spark, topics.numbered_topic_stream(spark, topic, "quotes"), location, location + "-quarantine",
                                location + "-checkpoint", spans=location + "-spans", table=common.table_name(location)))
    body = F.from_json(F.col("value").cast("string"), "symbol string, last_trade_time long, trace_id string")
    published = (spark.read.schema("value binary, request_id long, partition int, offset long").parquet(topic)
                 .select("request_id", "partition", "offset", body.symbol.alias("symbol"), body.trace_id.alias("trace_id"),
                         F.timestamp_millis(body.last_trade_time).alias("trade_time")))
    rejected = spark.read.parquet(location + "-quarantine").select("partition", "offset", F.lit(True).alias("rejected"))
    winners = store.latest(tick_table.read_versions(spark, location)).select(
        "symbol", "trade_time", F.col("price").alias("stored_price"), "seq")
    spans = (spark.read.parquet(producer_spans).select("trace_id").unionAll(spark.read.parquet(location + "-spans").select("trace_id"))
             .groupBy("trace_id").agg(F.count(F.lit(1)).alias("spans")))
    outcome = (F.when(F.col("offset").isNull(), "no_tick").when(F.col("rejected"), "quarantined")
               .when((F.col("seq.offset") == F.col("offset")) & (F.col("seq.partition") == F.col("partition")), "stored").otherwise("overwritten"))
    return (tables.quote_responses(spark, data_dir).select("request_id").distinct()
            .join(published, "request_id", "left").join(rejected, ["partition", "offset"], "left")
            .join(winners, ["symbol", "trade_time"], "left").join(spans, "trace_id", "left")
            .select("request_id", outcome.alias("outcome"), "symbol", "trade_time", "stored_price", F.coalesce("spans", F.lit(0)).alias("spans")))


def publish_quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote producer job: publish quote ticks to the tick topic and read the topic back."""
    topic, _ = _publish(spark, data_dir, traced=False)
    return (spark.read.schema("key binary, value binary, request_id bigint").parquet(topic)
            .select("request_id", "key", F.col("value").cast("string").alias("value")))


def publish_traced_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traced producer job: publish traced quote ticks, log producer spans, read the topic back."""
    topic, _ = _publish(spark, data_dir, traced=True)
    msgs = spark.read.schema("key binary, value binary, request_id bigint").parquet(topic)
    value = F.col("value").cast("string")
    trace = F.from_json(value, "trace_id string, parent_span_id string, is_sampled boolean")
    return msgs.select("request_id", trace.trace_id.alias("trace_id"),
                       trace.parent_span_id.alias("parent_span_id"),
                       trace.is_sampled.alias("is_sampled"), value.alias("value"))


# DuckDB statement of quote_ingest over a view named quote_responses.
QUOTE_INGEST_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM quote_responses),
p AS (
  SELECT request_id, symbol, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                   AND json_type(body, '$[0]') = 'OBJECT'
              THEN json_extract(body, '$[0].lastSalePrice') END AS price_json
  FROM r WHERE status_code = 200)
SELECT request_id, symbol, make_timestamp(epoch_us(fetched_at) // 1000 * 1000) AS trade_time,
       CAST(price_json AS DOUBLE) AS price
FROM p
WHERE json_type(price_json) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""

_QUOTES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM quote_responses),
q AS (
  SELECT r.*,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS arr
  FROM r),
f AS (
  SELECT q.*, CASE WHEN json_type(arr, '$[0]') = 'OBJECT' THEN json_extract(arr, '$[0]') END AS first
  FROM q),
p AS (
  SELECT f.*,
         CASE WHEN status_code = 200 AND json_type(first, '$.lastSalePrice') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(first, '$.lastSalePrice') AS DOUBLE) END AS price
  FROM f)
"""

# DuckDB statement of quote_status_summary.
QUOTE_STATUS_SUMMARY_SQL = _QUOTES_SQL + """
SELECT status_code, content_type, count(*) AS responses, count(price) AS with_tick,
       count(DISTINCT symbol) AS symbols, avg(elapsed_ms) AS avg_elapsed_ms
FROM p GROUP BY ALL
"""

# DuckDB statement of quote_symbol_mismatch.
QUOTE_SYMBOL_MISMATCH_SQL = _QUOTES_SQL + r"""
SELECT request_id, symbol AS requested, json_extract_string(first, '$.symbol') AS returned,
       CAST(json_array_length(arr) AS INTEGER) AS elements
FROM p
WHERE status_code = 200 AND json_type(first, '$.symbol') = 'VARCHAR'
  AND upper(regexp_replace(json_extract_string(first, '$.symbol'), '^\s+|\s+$', '', 'g'))
      <> upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g'))
"""

# DuckDB statement of quote_average_by_symbol.
QUOTE_AVERAGE_BY_SYMBOL_SQL = _QUOTES_SQL + """
SELECT symbol, CAST(fetched_at AS DATE) AS day, sum(price) / count(*) AS average, count(*) AS n
FROM p WHERE price IS NOT NULL GROUP BY ALL
"""


def quote_vs_last_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote tick beside the latest valid topic tick of its symbol at or before the quote.

    Symbols are matched in canonical form (trimmed, upper-cased), since quote
    requests carry lower-case and padded symbols. ``lag_ms`` is how long
    before the quote that tick traded and ``divergence`` the relative price
    difference; both are null when the symbol had no earlier tick.
    """
    from ..functions.messages import epoch_ms
    from ..operators import asof
    from ..operators.audits import canonical_symbol
    from . import common
    q = quote_ingest(spark, data_dir).withColumn("canonical", canonical_symbol(F.col("symbol")))
    t = (common.valid(spark, data_dir, ["symbol", "price", "trade_time"])
         .withColumn("canonical", canonical_symbol(F.col("symbol"))))
    m = asof.last_at_or_before(q, t, "canonical", "trade_time", "trade_time",
                               right_order=("offset", "partition", "topic"), right_cols=("price",))
    return m.select(
        "request_id", "symbol", "canonical", F.col("trade_time").alias("quote_time"),
        F.col("price").alias("quote_price"), F.col("match.time").alias("tick_time"),
        F.col("match.price").alias("tick_price"),
        (epoch_ms(F.col("trade_time")) - epoch_ms(F.col("match.time"))).alias("lag_ms"),
        F.try_divide(F.col("price") - F.col("match.price"), F.abs(F.col("match.price"))).alias("divergence"))

# DuckDB statement of trace_attach at sample rate 100 over a view named quote_responses.
TRACE_ATTACH_SQL = "WITH ticks AS (" + QUOTE_INGEST_SQL + """),
ids AS (SELECT *, substr(md5('trace:' || CAST(request_id AS VARCHAR)), 1, 16) AS trace_id FROM ticks)
SELECT request_id, symbol, trade_time, price, trace_id,
       substr(md5(trace_id || ':fetch_price_and_sent'), 1, 16) AS parent_span_id, true AS is_sampled
FROM ids
"""

_CANONICAL = "upper(regexp_replace({c}, '^[\\s\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{FEFF}}]+|[\\s\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{FEFF}}]+$', '', 'g'))"


def _quote_vs_last_tick_sql() -> str:
    from .common import CHECKED_MESSAGES_SQL
    return CHECKED_MESSAGES_SQL + f"""
, last_ticks AS (SELECT {_CANONICAL.format(c="symbol")} AS canonical, trade_time,
               arg_max(price, ("offset", "partition", topic)) AS price
        FROM checked WHERE reject_reason IS NULL GROUP BY 1, 2),
quoted AS (SELECT *, {_CANONICAL.format(c="symbol")} AS canonical FROM ({QUOTE_INGEST_SQL}))
SELECT q.request_id, q.symbol, q.canonical, q.trade_time AS quote_time, q.price AS quote_price,
       k.trade_time AS tick_time, k.price AS tick_price,
       (epoch_us(q.trade_time) - epoch_us(k.trade_time)) // 1000 AS lag_ms,
       CASE WHEN k.price <> 0 THEN (q.price - k.price) / abs(k.price) END AS divergence
FROM quoted q ASOF LEFT JOIN last_ticks k ON q.canonical = k.canonical AND q.trade_time >= k.trade_time
"""


# DuckDB statement of quote_vs_last_tick, with DuckDB's own as-of join.
QUOTE_VS_LAST_TICK_SQL = _quote_vs_last_tick_sql()
