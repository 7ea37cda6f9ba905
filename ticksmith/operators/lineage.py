"""Record lineage: trace context in messages, span tables and trace assembly.

Trace and span ids compare case-insensitively and are reported in lower case.
A span is a distinct ``(trace_id, span_id)``; when the collector received a
span more than once, the report with the earliest start time counts (ties by
duration, service, span name and parent, nulls last), so results do not depend on read order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import message_span_id, span_id_for
from ..functions.messages import keep

PRODUCER = "data-producer"
STORAGE = "data-storage"
ROOT_SPAN = "fetch_price_and_sent"
PRODUCER_CHILDREN = ("fetch_price", "send_to_kafka")
STORE_SPAN = "save_data"


def continue_trace(decoded: DataFrame) -> DataFrame:
    """Storage-side trace context of each traced message.

    Rows are well-formed messages with any trace field. Trace fields are copied
    as text, ``is_sampled`` becomes a boolean, and a new ``span_id`` is hashed
    from the message id; ``flags`` is '0'.
    """
    has_trace = (F.col("trace_id_v").isNotNull() | F.col("parent_span_id_v").isNotNull()
                 | F.col("is_sampled_v").isNotNull())
    rows = decoded.withColumns({
        "is_sampled": F.col("sampled"),
        "span_id": message_span_id(F.col("topic"), F.col("partition"), F.col("offset"), STORE_SPAN),
        "flags": F.lit("0"),
    })
    return keep(rows, F.col("json_ok") & has_trace,
                ["topic", "partition", "offset", "trace_id", "parent_span_id", "is_sampled", "span_id", "flags"])


def storage_spans(checked: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One ``save_data`` span per well-formed, traced and sampled message, with the columns ``also``.

    ``ok`` is true when the message is a valid tick and false when quarantined.
    """
    rows = checked.withColumns({
        "span_id": message_span_id(F.col("topic"), F.col("partition"), F.col("offset"), STORE_SPAN),
        "service_name": F.lit(STORAGE), "span_name": F.lit(STORE_SPAN),
        "ok": F.col("reject_reason").isNull(),
    })
    cond = F.col("json_ok") & F.col("trace_id").isNotNull() & F.coalesce("sampled", F.lit(False))
    return keep(rows, cond, ["topic", "partition", "offset", "trace_id", "span_id", "parent_span_id",
                             "service_name", "span_name", "ok", *also])


def producer_spans(sampled_messages: DataFrame) -> DataFrame:
    """The producer tree of each sampled trace: root plus ``fetch_price`` and ``send_to_kafka``.

    The root's id is the messages' ``parent_span_id``; if copies disagree, the
    copy with the earliest message time counts.
    """
    roots = (sampled_messages.groupBy("trace_id")
             .agg(F.min_by("parent_span_id", F.struct("message_time", "partition", "offset", "topic"))
                  .alias("root_id")))
    return roots.select("trace_id", F.inline(_producer_tree(F.col("root_id")))).withColumn("ok", F.lit(True))


def _producer_tree(root_id: Column) -> Column:
    """The producer's three spans of a row's trace as an array of structs."""
    spans = [(root_id, F.lit(None).cast("string"), ROOT_SPAN),
             *[(span_id_for(F.col("trace_id"), name), root_id, name) for name in PRODUCER_CHILDREN]]
    return F.array(*[F.struct(span_id.alias("span_id"), parent.alias("parent_span_id"),
                              F.lit(PRODUCER).alias("service_name"), F.lit(name).alias("span_name"))
                     for span_id, parent, name in spans])


def producer_spans_for_ticks(traced_ticks: DataFrame) -> DataFrame:
    """Producer tree of each sampled quote tick, from the ids that ``attach_trace`` set."""
    return traced_ticks.where("is_sampled").select(
        "request_id", "trace_id", F.inline(_producer_tree(F.col("parent_span_id"))))


def distinct_spans(spans: DataFrame) -> DataFrame:
    """One row per span (lower-cased ids), from its first report."""
    lowered = spans.withColumns({
        "trace_id": F.lower("trace_id"), "span_id": F.lower("span_id"), "parent_id": F.lower("parent_id")})
    columns = ("start_time", "duration_us", "service_name", "span_name", "parent_id", "host")
    first = F.min_by(F.struct(*columns), F.struct(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))]))
    return (lowered.groupBy("trace_id", "span_id")
            .agg(first.alias("_r"))
            .select("trace_id", "span_id", "_r.*"))


def duplicate_reports(spans: DataFrame) -> DataFrame:
    """Spans received more than once; ``identical`` when all reports agree in every column."""
    lowered = spans.withColumns({
        "trace_id": F.lower("trace_id"), "span_id": F.lower("span_id"), "parent_id": F.lower("parent_id")})
    full = F.struct(*[F.col(c) for c in lowered.columns])
    return (lowered.groupBy("trace_id", "span_id")
            .agg(F.count(F.lit(1)).alias("reports"), F.min(full).alias("_lo"), F.max(full).alias("_hi"))
            .where(F.col("reports") > 1)
            .select("trace_id", "span_id", "reports", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def orphans(spans: DataFrame) -> DataFrame:
    """Spans with a parent id that no span of the same trace has."""
    d = distinct_spans(spans)
    ids = d.select("trace_id", F.col("span_id").alias("parent_id"))
    return (d.where(F.col("parent_id").isNotNull())
            .join(ids, ["trace_id", "parent_id"], "left_anti")
            .select("trace_id", "span_id", "parent_id", "service_name", "span_name"))


def assemble(spans: DataFrame, valid_trace_ids: DataFrame) -> DataFrame:
    """Per trace: span count, root present, reached storage, stored, first start and last end.

    ``valid_trace_ids`` holds lower-case ``trace_id`` values of valid ticks.
    """
    d = distinct_spans(spans)
    end = F.timestamp_micros(F.unix_micros("start_time") + F.col("duration_us"))
    per_trace = (d.groupBy("trace_id")
                 .agg(F.count(F.lit(1)).alias("n_spans"),
                      F.bool_or(F.col("parent_id").isNull()).alias("has_root"),
                      F.coalesce(F.bool_or((F.col("span_name") == STORE_SPAN) & (F.col("service_name") == STORAGE)),
                                 F.lit(False)).alias("reached_storage"),
                      F.min("start_time").alias("first_start"),
                      F.max(end).alias("last_end")))
    stored_ids = valid_trace_ids.select("trace_id").distinct().withColumn("_valid", F.lit(True))
    return (per_trace.join(stored_ids, "trace_id", "left")
            .select("trace_id", "n_spans", "has_root", "reached_storage",
                    (F.col("reached_storage") & F.coalesce("_valid", F.lit(False))).alias("stored"),
                    "first_start", "last_end"))


def stored_trace_ids(spans: DataFrame) -> DataFrame:
    """Lower-case trace ids that have a ``save_data`` span."""
    return (spans.where(F.col("span_name") == STORE_SPAN)
            .select(F.lower("trace_id").alias("trace_id")).distinct())


def lost(sampled_messages: DataFrame, spans: DataFrame) -> DataFrame:
    """Sampled traces without any collected ``save_data`` span."""
    per_trace = (sampled_messages.withColumn("trace_id", F.lower("trace_id"))
                 .groupBy("trace_id")
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.min("message_time").alias("first_message_time"),
                      F.min_by("symbol", F.struct("message_time", "partition", "offset")).alias("symbol")))
    return per_trace.join(stored_trace_ids(spans), "trace_id", "left_anti")


def sampled_share(traced_messages: DataFrame, spans: DataFrame) -> DataFrame:
    """Per symbol: traced messages, sampled ones, and sampled ones that never reached storage."""
    stored = stored_trace_ids(spans).withColumn("_stored", F.lit(True))
    m = (traced_messages.withColumn("_tid", F.lower("trace_id"))
         .join(stored.withColumnRenamed("trace_id", "_tid"), "_tid", "left"))
    is_sampled = F.coalesce("sampled", F.lit(False))
    return (m.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("traced"), F.count_if(is_sampled).alias("sampled"),
                 F.count_if(is_sampled & F.col("_stored").isNull()).alias("lost")))


def duration_stats(spans: DataFrame) -> DataFrame:
    """Span count and shortest, mean and longest duration per service and span name."""
    d = distinct_spans(spans)
    return (d.groupBy("service_name", "span_name")
            .agg(F.count(F.lit(1)).alias("spans"), F.min("duration_us").alias("min_us"),
                 F.avg("duration_us").alias("avg_us"), F.max("duration_us").alias("max_us")))


def dependency_links(spans: DataFrame) -> DataFrame:
    """Which service called which, per day: ``day, parent_service, child_service, calls, traces``.

    A call is a span whose parent another service reported in the same trace. ``calls`` counts
    distinct child spans, so repeated reports count once; reports that differ in parent or service
    give one link each. Spans without a service, and those whose parent never arrived, make no call.
    ``day`` is the UTC date on which the trace starts, null if no span of it has a start time.
    """
    lowered = spans.select(F.lower("trace_id").alias("trace_id"), F.lower("span_id").alias("span_id"),
                           F.lower("parent_id").alias("parent_id"), "service_name", "start_time")
    days = lowered.groupBy("trace_id").agg(F.to_date(F.min("start_time")).alias("day"))
    parents = lowered.select("trace_id", F.col("span_id").alias("parent_id"),
                             F.col("service_name").alias("parent_service")).distinct()
    children = lowered.select("trace_id", "span_id", "parent_id", F.col("service_name").alias("child_service")).distinct()
    per_trace = (children.join(parents, ["trace_id", "parent_id"])
                 .where(F.col("parent_service") != F.col("child_service"))
                 .groupBy("trace_id", "parent_service", "child_service")
                 .agg(F.countDistinct("span_id").alias("calls")))
    return (per_trace.join(days, "trace_id")
            .groupBy("day", "parent_service", "child_service")
            .agg(F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("traces")))


def delay_breakdown(spans: DataFrame) -> DataFrame:
    """Per hour of storing: deliveries, and their mean time in the producer, on the way and in storage.

    A delivery is a ``save_data`` span of a trace whose producer spans arrived. The way through the topic
    lasts from the end of sending to the start of storing. Spans without start or duration are ignored.
    """
    timed = spans.where("start_time IS NOT NULL AND duration_us IS NOT NULL").select(
        F.lower("trace_id").alias("trace_id"), F.lower("span_id").alias("span_id"), "span_name",
        F.unix_micros("start_time").alias("start"), "duration_us")
    named = lambda name: F.col("span_name") == name
    producer = (timed.groupBy("trace_id")
                .agg(F.min(F.when(named(ROOT_SPAN), F.col("start"))).alias("began"),
                     F.max(F.when(named("send_to_kafka"), F.col("start") + F.col("duration_us"))).alias("sent"))
                .where("began IS NOT NULL AND sent IS NOT NULL"))
    stored = (timed.where(named(STORE_SPAN)).groupBy("trace_id", "span_id").agg(F.min(F.struct("start", "duration_us")).alias("_s"))
              .select("trace_id", "_s.*"))
    return (stored.join(producer, "trace_id").groupBy(F.date_trunc("hour", F.timestamp_micros("start")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.avg(F.col("sent") - F.col("began")).alias("avg_produce_us"),
                 F.avg(F.col("start") - F.col("sent")).alias("avg_transit_us"), F.avg("duration_us").alias("avg_store_us")))
