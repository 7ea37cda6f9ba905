"""Trace context, span tables, trace assembly and root resolution."""

from __future__ import annotations

import json

import pytest

from ticksmith import schemas
from ticksmith.operators import traces

from .conftest import T0_MS, message_rows, ms, write_messages, write_table


def span(trace, sid, parent, service="data-producer", name="fetch_price", start=0, dur=10):
    return (trace, sid, parent, service, name, ms(start), dur, "10.0.0.1", [])


def test_root_resolution_matches_walking_the_links(spark):
    # Made-up span trees: a long chain, a missing parent, a cycle and a lone root.
    chain = [span("t1", "s0", None)] + [span("t1", f"s{i}", f"s{i - 1}") for i in range(1, 40)]
    rows = chain + [span("t2", "a", "missing"), span("t2", "b", "a"),
                    span("t3", "x", "y"), span("t3", "y", "x"), span("t3", "z", "x"),
                    span("t4", "r", None), span("T4", "C", "R")]
    df = spark.createDataFrame(rows, schemas.SPAN)
    from ticksmith.operators import lineage as L
    got = {(r.trace_id, r.span_id): (r.root_span_id, r.depth)
           for r in traces.resolve_roots(spark, L.distinct_spans(df)).collect()}
    parents = {(t.lower(), s.lower()): (p.lower() if p else None) for t, s, p, *_ in rows}
    for (t, s), (root, depth) in got.items():
        seen, cur, d = set(), s, 0
        while parents.get((t, cur)) is not None and cur not in seen:
            seen.add(cur)
            cur, d = parents[(t, cur)], d + 1
        ok = (t, cur) in parents and parents[(t, cur)] is None and cur not in seen
        assert (root, depth) == ((cur, d) if ok else (None, None)), (t, s)
    assert got[("t1", "s39")] == ("s0", 39) and got[("t4", "c")] == ("r", 1)


@pytest.fixture(scope="module")
def traced_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("traced")

    def body(tid, price=1.0, sampled=True):
        # Made-up traced tick.
        return json.dumps({"symbol": "A", "last_trade_time": T0_MS, "price": price, "trace_id": tid,
                           "parent_span_id": f"root{tid}", "is_sampled": sampled}).encode()

    bodies = [body("aa01"), body("aa02"), body("aa03", price="abc"), body("aa04", sampled=False),
              json.dumps({"symbol": "A", "last_trade_time": T0_MS, "price": 1}).encode(), body("aa01")]
    write_messages(spark, folder, message_rows(bodies, topic="ticks_traced"))
    spans = [span("aa01", "rootaa01", None, name="fetch_price_and_sent"), span("aa01", "f1", "rootaa01"),
             span("AA01", "S1", "rootaa01", service="data-storage", name="save_data", start=5, dur=100),
             span("aa01", "s1", "rootaa01", service="data-storage", name="save_data", start=5, dur=100),
             span("aa02", "rootaa02", None, name="fetch_price_and_sent"),
             span("aa03", "rootaa03", None, name="fetch_price_and_sent"),
             span("aa03", "s3", "rootaa03", service="data-storage", name="save_data"),
             span("zz", "o1", "gone")]
    write_table(spark, folder, "trace_spans", spans, schemas.SPAN)
    return str(folder)
