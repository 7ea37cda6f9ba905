"""Watches traces live and tells which ticks were stored in time.

Whatever order the spans come in, a trace's report follows from its spans with their earliest arrival. They
are kept in a table, and a report is sent again only when it has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.lineage import PRODUCER_CHILDREN, ROOT_SPAN, STORE_SPAN
from .jobs import _batch_folder, _start

NEEDED = tuple(sorted((ROOT_SPAN, *PRODUCER_CHILDREN, STORE_SPAN)))

_SPANS = "trace_id string, spans array<struct<span_id: string, arrived: long, span_name: string>>, read_us long, batch_id int"


def report(first: dict[str, Column], arrivals: Column, timeout_us: int) -> Column:
    """(outcome, decision time, names missing then, spans after it) of a trace.

    ``first`` has the first arrival of each needed name, ``arrivals`` those of all spans; null without spans.
    """
    limit = F.array_min(arrivals) + timeout_us
    whole = F.when(~F.exists(F.array(*first.values()), lambda at: at.isNull()), F.greatest(*first.values()))
    in_time = F.coalesce(whole <= limit, F.lit(False))
    decided = F.when(in_time, whole).otherwise(limit)
    missing = F.array_compact(F.array(*[F.when(at.isNull() | (at > decided), F.lit(name)) for name, at in first.items()]))
    outcome = F.when(in_time, "complete").when(whole.isNull(), "incomplete").otherwise("late")
    return F.when(F.size(arrivals) > 0, F.struct(
        outcome.alias("outcome"), F.timestamp_micros(decided).alias("decided_at"), missing.alias("missing"),
        F.size(F.filter(arrivals, lambda at: at > decided)).cast("long").alias("late_spans")))


def trace_watch_job(spans: DataFrame, target: str, checkpoint: str, timeout_ms: int = 300_000, keep_ms: int | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Report each trace as complete, late or incomplete, and amend the report when missing spans arrive.

    A span arrives when it ends. A trace is complete if all of `NEEDED` arrived within ``timeout_ms`` of its
    first span, and late if they did afterwards. Until then its report says incomplete, which holds from
    ``decided_at`` on unless an amendment comes first. Each micro-batch writes the spans so far of the traces it
    read to its own folder beside the checkpoint, and its reports to its own folder of ``target``, so a redone
    one replaces itself; see ``jobs.latest_by_batch`` for the reports that stand. With ``keep_ms``, a trace is
    forgotten that long after its last span was read; a live job needs it, so that what it reads again stays bounded.
    """
    spark, state = spans.sparkSession, f"{checkpoint}-spans"
    arrived = F.unix_micros("start_time") + F.coalesce("duration_us", F.lit(0))
    rows = (spans.where("start_time IS NOT NULL")
            .select(F.lower("trace_id").alias("trace_id"), F.lower("span_id").alias("span_id"), arrived.alias("arrived"), "span_name",
                    F.unix_micros(F.current_timestamp()).alias("read_us")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        at = F.struct("arrived", "span_name")
        found = batch.select("trace_id", "span_id", at.alias("now"), F.lit(None).cast("struct<arrived: long, span_name: string>").alias("before"), "read_us")
        if batch_id > 0:
            known = spark.read.schema(_SPANS).parquet(state).where(F.col("batch_id") < batch_id)
            if keep_ms is not None:
                known = known.where(F.col("read_us") > F.unix_micros(F.current_timestamp()) - 1000 * keep_ms)
            again = batch.select(F.col("trace_id").alias("_read")).distinct()
            known = (known.join(again, F.col("trace_id").eqNullSafe(F.col("_read")), "left_semi")
                     .select("trace_id", "read_us", F.inline("spans")))
            found = found.unionByName(known.select("trace_id", "span_id", at.alias("now"), at.alias("before"), "read_us"))
        # of repeated reports the earliest arrival counts
        each = found.repartition("trace_id").groupBy("trace_id", "span_id").agg(
            F.min("now").alias("now"), F.min("before").alias("before"), F.max("read_us").alias("read_us"))
        first = {f"{when}_{name}": F.min(F.when(F.col(f"{when}.span_name") == name, F.col(f"{when}.arrived"))).alias(f"{when}_{name}")
                 for when in ("now", "before") for name in NEEDED}
        traces = each.groupBy("trace_id").agg(
            F.collect_list(F.struct("span_id", "now.arrived", "now.span_name")).alias("spans"), F.max("read_us").alias("read_us"),
            F.collect_list("before.arrived").alias("_before"), *first.values())
        now, before = (report({name: F.col(f"{when}_{name}") for name in NEEDED}, arrivals, 1000 * timeout_ms)
                       for when, arrivals in (("now", F.col("spans.arrived")), ("before", F.col("_before"))))
        folder = _batch_folder(state, batch_id)
        traces = traces.select("trace_id", "spans", "read_us", now.alias("report"), before.alias("_reported"))
        traces = traces.withColumn("report", F.when(~F.col("report").eqNullSafe(F.col("_reported")), F.col("report"))).drop("_reported")
        traces.write.mode("overwrite").parquet(folder)
        (spark.read.schema(traces.schema).parquet(folder).where("report IS NOT NULL").select("trace_id", "report.*")
         .write.mode("overwrite").parquet(_batch_folder(target, batch_id)))

    return _start(rows, checkpoint, write_batch, trigger=trigger)
