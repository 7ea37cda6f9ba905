"""Deterministic 64-bit ids written as 16 lower-case hex characters.

Ids are hashed from stable record ids instead of drawn at random, so a
retried or replayed batch produces the same trace and span ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_id(*parts: Column | str) -> Column:
    """First 16 hex characters of the MD5 of the parts joined by ':'."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.substring(F.md5(F.concat_ws(":", *[c.cast("string") for c in cols])), 1, 16)


def trace_id_for(record_id: Column) -> Column:
    return hex_id("trace", record_id)


def span_id_for(trace_id: Column, span_name: str) -> Column:
    return hex_id(trace_id, span_name)


def message_span_id(topic: Column, partition: Column, offset: Column, span_name: str) -> Column:
    """Span id of a per-message span, unique per (topic, partition, offset)."""
    return hex_id("span", topic, partition, offset, span_name)


def sampled_at(trace_id: Column, sample_rate: float) -> Column:
    """Sampling decision as a fixed function of the trace id.

    The first 8 hex characters of md5(trace_id), as an integer modulo 10000,
    are compared with the rate in hundredths of a percent.
    """
    if sample_rate >= 100:
        return F.lit(True)
    if sample_rate <= 0:
        return F.lit(False)
    bucket = F.conv(F.substring(F.md5(trace_id), 1, 8), 16, 10).cast("long") % 10000
    return bucket < F.lit(int(round(sample_rate * 100)))
