"""Streaming jobs: batch isolation, restarts from the checkpoint and replayed batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ticksmith import schemas
from ticksmith.plans import common, streams
from ticksmith.sources import tables, tick_table
from ticksmith.streaming import jobs

from .conftest import T0_MS, message_rows, ms, sf_dir, tick_body, write_messages, write_table

# Made-up arrival batches: (symbol, ms after T0, price).
BATCHES = [
    [("AAPL", 0, 100), ("AAPL", 1000, 110), ("AMZN", 2000, 30), ("AAPL", 5000, 120)],
    [("AAPL", 4999, 90), ("AMZN", 6000, 31), ("AMZN", 7000, 32)],
    [("AAPL", 30000, 50)],
    [("AAPL", 31000, 60)],
    [("AAPL", 3000, 40)],
]


def _batch_rows(b, off):
    ticks = BATCHES[b]
    bodies = [tick_body(s, t, p) for s, t, p in ticks]
    return message_rows(bodies, start_offset=off, times=[ms(5000 * b + 100 * i) for i in range(len(ticks))])


def _write_batch_file(spark, folder, b, off):
    spark.createDataFrame(_batch_rows(b, off), schemas.MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def _run(q):
    try:
        q.awaitTermination()
    finally:
        q.stop()
    assert q.exception() is None


def test_event_time_job_agrees_with_replay(spark, tmp_path):
    feed = str(tmp_path / "feed")
    target, ckpt = str(tmp_path / "averages"), str(tmp_path / "ckpt")
    off, dropped = 0, 0
    for b in range(len(BATCHES)):
        _write_batch_file(spark, feed, b, off)
        off += len(BATCHES[b])
        source = spark.readStream.schema(schemas.MESSAGE).parquet(feed)
        q = jobs.event_window_averages_job(spark, source, target, ckpt)
        _run(q)
        dropped += jobs.dropped_by_watermark(q)
    assert dropped == 1
    got = {(r.symbol, r.window_start_ms - T0_MS): (r.average, r.n) for r in spark.read.parquet(target).collect()}
    assert got == {("AAPL", 0): (100.0, 3), ("AAPL", 5000): (120.0, 1),
                   ("AMZN", 0): (30.0, 1), ("AMZN", 5000): (31.5, 2)}


def test_restart_emits_no_window_twice(spark, tmp_path):
    feed = str(tmp_path / "feed")
    target, ckpt = str(tmp_path / "averages"), str(tmp_path / "ckpt")
    _write_batch_file(spark, feed, 0, 0)
    _write_batch_file(spark, feed, 2, 10)
    source = spark.readStream.schema(schemas.MESSAGE).parquet(feed)
    _run(jobs.event_window_averages_job(spark, source, target, ckpt))
    first = spark.read.parquet(target).count()
    source = spark.readStream.schema(schemas.MESSAGE).parquet(feed)
    _run(jobs.event_window_averages_job(spark, source, target, ckpt))
    assert spark.read.parquet(target).count() == first


def test_a_slice_spread_over_batches_and_a_restart_is_published_once(spark, tmp_path):
    feed, out, ckpt = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    # Made-up prices of one symbol: the slice from 5 s on comes in three micro-batches and two runs.
    parts = [[(0, 10), (5000, 20)], [(6000, 40)], [(9999, 60), (10000, 5)], [(12000, 7)]]
    offset = 0
    for number, part in enumerate(parts):
        rows = message_rows([tick_body("A", 0, p) for _, p in part], start_offset=offset, times=[ms(t) for t, _ in part])
        offset += len(part)
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(feed)
        if number != 0:
            source = spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", 1).parquet(feed)
            _run(jobs.arrival_averages_job(spark, source, out, ckpt))
    jobs.heartbeat(spark.read.parquet(feed)).write.mode("append").parquet(feed)
    _run(jobs.arrival_averages_job(spark, spark.readStream.schema(schemas.MESSAGE).parquet(feed), out, ckpt))
    rows = spark.read.parquet(out)
    got = sorted((r.timestamps - T0_MS / 1000, r.average, r.n) for r in rows.collect())
    assert got == [(5.0, 10.0, 1), (10.0, 40.0, 3), (15.0, 6.0, 2)]


def test_jobs_do_not_depend_on_the_batch_split(spark, tmp_path):
    """Copies in other files than their twins, files in reverse time order, six micro-batches in one run."""
    from ticksmith.plans import feed as feed_plans
    d, feed = sf_dir("odd"), str(tmp_path / "feed")
    raw = tables.tick_messages(spark, d).withColumn("part", F.expr("ntile(5) over (order by timestamp desc)")).persist()
    for part in range(1, 6):
        raw.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(feed)
    raw.where("offset % 3 = 0").drop("part").coalesce(1).write.mode("append").parquet(feed)
    split = lambda folder: spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", 1).parquet(folder)
    clean = str(tmp_path / "clean")
    _run(jobs.clean_topic_job(split(feed), clean, str(tmp_path / "ck0")))
    source = spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", 8).parquet(clean)
    counts, latest, topic, rejects = (str(tmp_path / n) for n in ("counts", "latest", "topic", "rejects"))
    _run(jobs.reject_counts_job(spark, source, counts, str(tmp_path / "ck1")))
    _run(jobs.last_price_job(spark, source, latest, str(tmp_path / "ck2")))
    _run(jobs.publish_job(spark, source, topic, rejects, str(tmp_path / "ck3")))
    expect = {r.outcome: r.n for r in feed_plans.reject_summary(spark, d).groupBy("outcome").agg(F.sum("messages").alias("n")).collect()}
    assert {r.outcome: r.messages for r in jobs.latest_by_batch(spark, counts, "outcome").collect()} == expect
    assert spark.read.parquet(topic).count() == expect["ok"]
    assert spark.read.parquet(rejects).count() == sum(expect.values()) - expect["ok"]
    assert sorted(jobs.latest_by_batch(spark, latest, "symbol").collect()) == sorted(streams.stream_last_price_per_symbol(spark, d).collect())


def test_late_ticks_are_dropped_in_one_run_of_many_batches(spark, tmp_path):
    feed, target = str(tmp_path / "feed"), str(tmp_path / "averages")
    off = 0
    for b in range(len(BATCHES)):
        _write_batch_file(spark, feed, b, off)
        off += len(BATCHES[b])
    source = spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", 1).parquet(feed)
    q = jobs.event_window_averages_job(spark, source, target, str(tmp_path / "ck"))
    _run(q)
    assert jobs.dropped_by_watermark(q) == 1
    got = {(r.symbol, r.window_start_ms - T0_MS): (r.average, r.n) for r in spark.read.parquet(target).collect()}
    assert got[("AAPL", 0)] == (100.0, 3)


def test_a_quote_batch_without_ticks_does_not_stop_the_job(spark, tmp_path):
    feed, target = str(tmp_path / "quotes"), str(tmp_path / "topic")
    # Made-up responses: an outage, then a good one.
    for request, status, body in ((1, 500, "down"), (2, 200, '[{"lastSalePrice": 3.5}]')):
        rows = [(request, "A", ms(request), status, "application/json", body, 5)]
        spark.createDataFrame(rows, schemas.QUOTE_RESPONSE).coalesce(1).write.mode("append").parquet(feed)
        source = spark.readStream.schema(schemas.QUOTE_RESPONSE).parquet(feed)
        _run(jobs.quote_publish_job(spark, source, target, str(tmp_path / "ck")))
    assert spark.read.schema("key binary, value binary").parquet(target).count() == 1


def test_kafka_sink_options_keep_keys_in_order():
    from ticksmith.sources import topics
    opts = topics.kafka_sink_options("averages", "broker:9092")
    assert opts["topic"] == "averages" and opts["kafka.enable.idempotence"] == "true"


@pytest.mark.parametrize("job,batch", [("stream_reject_counts", "reject_summary"),
                                       ("stream_last_price_per_symbol", None)])
def test_running_state_jobs_match_batch_results(spark, job, batch):
    d = sf_dir("odd")
    from ticksmith.plans import feed as feed_plans
    got = getattr(streams, job)(spark, d)
    if batch == "reject_summary":
        expect = feed_plans.reject_summary(spark, d).groupBy("outcome").agg(F.sum("messages").alias("messages"))
        assert sorted(got.collect()) == sorted(expect.collect())
    else:
        v = common.valid(spark, d, ["symbol", "trade_time", "price"])
        order = F.struct("trade_time", "offset", "partition", "topic")
        expect = v.groupBy("symbol").agg(F.max_by(F.struct("trade_time", "price"), order).alias("l"),
                                         F.count(F.lit(1)).alias("ticks")).select(
            "symbol", F.col("l.trade_time").alias("last_trade_time"), F.col("l.price").alias("price"), "ticks")
        assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_topic_write_keys_each_symbol_to_one_partition(spark, tmp_path):
    from ticksmith.plans import feed as feed_plans
    d = sf_dir("odd")
    target = str(tmp_path / "topic")
    source = tables.tick_messages_stream(spark, d)
    _run(jobs.publish_job(spark, source, target, str(tmp_path / "q"), str(tmp_path / "ck")))
    out = spark.read.parquet(target)
    assert out.count() == feed_plans.tick_quarantine(spark, d).where("reject_reason is null").count()
    assert out.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    parsed = out.select(F.col("key").cast("string").alias("k"),
                        F.from_json(F.col("value").cast("string"), "symbol string").alias("v"))
    assert parsed.where(F.col("k") != F.col("v.symbol")).count() == 0


def test_kafka_source_options_read_whole_topics():
    from ticksmith.sources import topics
    opts = topics.kafka_options("broker:9092", ["ticks", "ticks_traced"])
    assert opts["subscribe"] == "ticks,ticks_traced" and opts["startingOffsets"] == "earliest"
    assert opts["failOnDataLoss"] == "true"


def test_running_state_survives_restart_and_batch_split(spark, tmp_path):
    from ticksmith.plans import feed as feed_plans
    d = sf_dir("odd")
    raw = tables.one_per_message(tables.tick_messages(spark, d))
    feed_dir = str(tmp_path / "feed")
    first = F.col("timestamp") < F.lit("2026-02-05 00:00:00").cast("timestamp")
    counts, latest = str(tmp_path / "counts"), str(tmp_path / "latest")
    for part in (first, ~first):
        raw.where(part).repartition(3).write.mode("append").parquet(feed_dir)
        source = spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", 2).parquet(feed_dir)
        _run(jobs.reject_counts_job(spark, source, counts, str(tmp_path / "ck1")))
        source = spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", 2).parquet(feed_dir)
        _run(jobs.last_price_job(spark, source, latest, str(tmp_path / "ck2")))
    got = jobs.latest_by_batch(spark, counts, "outcome")
    expect = feed_plans.reject_summary(spark, d).groupBy("outcome").agg(F.sum("messages").alias("messages"))
    assert sorted(got.collect()) == sorted(expect.collect())
    assert sorted(jobs.latest_by_batch(spark, latest, "symbol").collect()) == sorted(
        streams.stream_last_price_per_symbol(spark, d).collect())


def test_repaired_ticks_reach_the_table_and_its_name(spark):
    d = sf_dir("odd")
    rows = streams.repair_rejected_ticks(spark, d).persist()
    assert rows.count() == common.distinct_checked(spark, d, []).where("reject_reason IS NOT NULL").count()
    assert 0 < rows.where("remaining_reason IS NULL").count() < rows.count()


def test_the_storage_table_is_readable_by_name(spark):
    paths = streams.run_storage(spark, sf_dir("odd"), "store-named")
    named = spark.table(common.table_name(paths["table"]))
    assert named.count() == tick_table.read_versions(spark, paths["table"]).count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assembly_gives_every_trace_once(spark, folder):
    spans = spark.read.parquet(sf_dir(folder) + "/trace_spans.parquet").where("start_time IS NOT NULL")
    spans = spans.select(F.lower("trace_id").alias("trace_id"), F.lower("span_id").alias("span_id"), "start_time").distinct()
    expected = {r.trace_id: (r.n, r.first) for r in spans.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_time").alias("first")).collect()}
    rows = streams.stream_trace_assemble(spark, sf_dir(folder)).collect()
    assert len(rows) == len(expected)
    assert {r.trace_id: (r.n_spans, r.first_start) for r in rows} == expected
    assert all(r.first_start <= r.last_end < r.closed_at for r in rows)


def test_a_part_of_a_capture_is_dealt_into_like_files(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so that small test data stays dealt out
    try:
        streams.add_to_feed(tables.tick_messages(spark, sf_dir("sf0.01")).coalesce(1), str(tmp_path / "feed"), tables.MESSAGE_ID)
    finally:
        spark.conf.unset(setting)
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "feed")).groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 1.5 * min(sizes)


def test_only_rejected_bodies_are_kept_in_memory(spark, tmp_path, monkeypatch):
    kept, frame = [], type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(persist(self, *level)) or self)
    monkeypatch.setattr(frame, "unpersist", lambda self, *args: self)
    streams.run_storage(spark, sf_dir("odd"), "store-narrow")
    monkeypatch.undo()
    checked = kept[0]
    assert checked.where("reject_reason IS NULL AND value IS NOT NULL").count() == 0 < checked.where("value IS NOT NULL").count()
    checked.unpersist()


@pytest.mark.parametrize("traced", [False, True])
def test_trace_fields_are_kept_only_for_spans(spark, monkeypatch, traced):
    kept, frame = [], type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
    streams.run_storage(spark, sf_dir("sf0.001"), "store-fields", traced=traced)
    assert [{"json_ok", "trace_id", "parent_span_id", "sampled"} <= set(columns) for columns in kept] == [traced]
    assert traced or not {"json_ok", "trace_id", "parent_span_id", "sampled"} & set(kept[0])


def test_storage_batches_without_rejects_or_messages(spark, tmp_path, monkeypatch):
    # Made-up messages: a batch with a body that is cut off, one without rejects, and one without messages.
    bodies = [tick_body("A", 0, 1), b"{", tick_body("A", 1000, 2), tick_body("B", 0, 3)]
    logged = []
    monkeypatch.setattr(jobs.log, "info", lambda text, *values: logged.append(values))
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    for part in (bodies[:2], bodies[2:], []):
        spark.createDataFrame(message_rows(part), schemas.MESSAGE).coalesce(1).write.mode("append").parquet(feed)
        _run(jobs.storage_job(spark, spark.readStream.schema(schemas.MESSAGE).parquet(feed), table, str(tmp_path / "rejects"), str(tmp_path / "ck")))
    assert logged == [(0, {"valid": 1, "rejected": 1}), (1, {"valid": 2, "rejected": 0}), (2, {"valid": 0, "rejected": 0})]
    assert tick_table.read_versions(spark, table).count() == 3


def test_checked_messages_of_one_row_group_are_dealt_out(spark, tmp_path, monkeypatch):
    """The file is read by many tasks, but its only row group falls to one of them."""
    d = write_messages(spark, tmp_path, message_rows([tick_body("A", 1000 * i, i) for i in range(5000)]))
    write_table(spark, d, "tick_store", [("A", ms(0), 1.0)], schemas.STORED_TICK)
    kept, frame = [], type(spark.range(1))
    persist, setting = frame.persist, "spark.sql.files.maxPartitionBytes"
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(persist(self, *level)) or self)
    monkeypatch.setattr(frame, "unpersist", lambda self, *args: self)
    spark.conf.set(setting, "8k")
    try:
        assert tables.tick_messages(spark, d).rdd.getNumPartitions() > 4
        paths = streams.run_storage(spark, d, "store-even", traced=True)
    finally:
        spark.conf.unset(setting)
    monkeypatch.undo()
    sizes = [r["count"] for r in kept[0].groupBy(F.spark_partition_id()).count().collect()]
    kept[0].unpersist()
    assert len(sizes) > 4 and max(sizes) < 2 * sum(sizes) / len(sizes)
    assert tick_table.read(spark, paths["table"]).count() == 5000
    assert spark.read.parquet(paths["quarantine"]).count() == spark.read.parquet(paths["spans"]).count() == 0
