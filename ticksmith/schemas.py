"""Fixed schemas of every table and message the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw topic messages, with the column names of Spark's Kafka source.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Fields of a tick body. VARIANT keeps each field's JSON type (string,
# number, boolean, object) so that typing rules can tell "60" from 60.
BODY_FIELDS = ("symbol", "last_trade_time", "price", "trace_id", "parent_span_id", "is_sampled")
BODY_DDL = ", ".join(f"{f} variant" for f in BODY_FIELDS) + ", _corrupt_record string"

QUOTE_RESPONSE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

STORED_TICK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_time", T.TimestampType()),
    T.StructField("price", T.FloatType()),
])

SEQ = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
])

# On-disk layout of the keyed tick table: every written version of a key,
# with its write sequence; readers keep the winning version per key.
TICK_TABLE_DDL = (
    "symbol string, trade_time timestamp, price float, "
    "seq struct<offset:bigint,partition:int>, topic string, trade_date date"
)

SPAN = T.StructType([
    T.StructField("trace_id", T.StringType()),
    T.StructField("span_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("span_name", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("duration_us", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

# Lineage spans written by the jobs themselves.
SPAN_LOG_DDL = (
    "trace_id string, span_id string, parent_span_id string, "
    "service_name string, span_name string, ok boolean"
)

# A quote object inside a quote-service response body.
QUOTE_OBJECT_DDL = "symbol variant, lastSalePrice variant"
