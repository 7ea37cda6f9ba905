"""ticksmith: market price tick analytics on Spark DataFrames and Structured Streaming.

The package reads captured tick topics, quote-service responses, a keyed tick
store snapshot and trace spans; validates and types messages; keeps a
last-write-wins price history; computes per-symbol averages by arrival batch
or event-time window; and follows ticks from producer to storage through
trace spans.

Layout:
    sources/    readers and writers for topics, tables and snapshots
    functions/  column-level building blocks (decode, type, encode, ids)
    operators/  DataFrame -> DataFrame operators (aggregates, store, lineage, audits)
    streaming/  checkpointed Structured Streaming jobs
    plans/      end-to-end jobs of (spark, data_dir) -> DataFrame
"""

__version__ = "0.1.0"
