"""Quote-service responses turned into ticks, and response audits.

A response yields a tick when its status is 200 and its body is a JSON array
whose first element is an object with a numeric ``lastSalePrice``. The tick
keeps the symbol as requested and the fetch time; later elements and the
first element's own symbol are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import sampled_at, span_id_for, trace_id_for
from ..functions.messages import epoch_ms, keep, one_value

_SPACE = " \t\r\n"


def _parsed(body: Column) -> Column:
    """The body as an array of VARIANT elements, null unless it is exactly one JSON array."""
    trimmed = F.btrim(body, F.lit(_SPACE))
    arr = F.from_json(body, "array<variant>", {"allowSingleQuotes": "false"})
    return F.when(trimmed.startswith("[") & trimmed.endswith("]") & one_value(body, "]"), arr)


def with_first_quote(responses: DataFrame) -> DataFrame:
    """Adds ``_elements`` (array length) and ``_first`` (first element when it is an object)."""
    arr = _parsed(F.col("body"))
    df = responses.withColumn("_arr", arr)
    first = F.get(F.col("_arr"), 0)
    return df.withColumns({
        "_elements": F.size("_arr"),
        "_first": F.when(F.schema_of_variant(first).startswith("OBJECT"), first),
    }).drop("_arr")


def _quote_price(first: Column) -> Column:
    v = F.variant_get(first, "$.lastSalePrice", "variant")
    kind = F.schema_of_variant(v)
    numeric = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    price = F.when(numeric, F.try_variant_get(v, "$", "double"))
    return F.when(~F.isnan(price) & (F.abs(price) != F.lit(float("inf"))), price)


def ingest(responses: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Ticks of successful responses: request_id, symbol, trade_time, price, and the columns ``also``.

    ``responses`` should hold one row per request; status is checked first so
    failed responses are never parsed.
    """
    ok = responses.where(F.col("status_code") == 200)
    quoted = with_first_quote(ok).withColumns({
        "price": _quote_price(F.col("_first")),
        "trade_time": F.timestamp_millis(epoch_ms(F.col("fetched_at"))),
    })
    return keep(quoted, F.col("price").isNotNull(), ["request_id", "symbol", "trade_time", "price", *also])


def yields_tick(responses: DataFrame) -> DataFrame:
    """Adds ``with_tick``: whether the response would yield a tick."""
    quoted = with_first_quote(responses)
    price = F.when(F.col("status_code") == 200, _quote_price(F.col("_first")))
    return quoted.withColumn("with_tick", price.isNotNull()).drop("_first", "_elements")


def status_summary(responses: DataFrame) -> DataFrame:
    """Responses, ticks yielded, distinct symbols and mean round trip per status and content type."""
    return (yields_tick(responses)
            .groupBy("status_code", "content_type")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if("with_tick").alias("with_tick"),
                 F.countDistinct("symbol").alias("symbols"), F.avg("elapsed_ms").alias("avg_elapsed_ms")))


def _strip_upper(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def symbol_mismatch(responses: DataFrame) -> DataFrame:
    """Successful responses whose first quote is for another symbol than requested."""
    quoted = with_first_quote(responses.where(F.col("status_code") == 200))
    ret = F.variant_get(F.col("_first"), "$.symbol", "variant")
    returned = F.when(F.schema_of_variant(ret) == "STRING", ret.cast("string"))
    rows = quoted.withColumns({"returned": returned, "requested": F.col("symbol"),
                               "elements": F.col("_elements").cast("int")})
    differs = F.col("returned").isNotNull() & (_strip_upper(F.col("returned")) != _strip_upper(F.col("symbol")))
    return keep(rows, differs, ["request_id", "requested", "returned", "elements"])


def daily_average(ticks: DataFrame) -> DataFrame:
    """Mean quoted price and tick count per requested symbol and UTC day."""
    return (ticks.withColumn("day", F.to_date("trade_time"))
            .groupBy("symbol", "day")
            .agg((F.sum("price") / F.count("price")).alias("average"), F.count("price").alias("n")))


def attach_trace(ticks: DataFrame, sample_rate: float = 100.0) -> DataFrame:
    """Start one trace per tick: trace id, root span id and the sampling decision.

    Ids are hashed from ``request_id``, so reruns give the same ids; unsampled
    ticks keep their ids and still flow.
    """
    tid = trace_id_for(F.col("request_id"))
    return (ticks.withColumn("trace_id", tid)
            .withColumn("parent_span_id", span_id_for(F.col("trace_id"), "fetch_price_and_sent"))
            .withColumn("is_sampled", sampled_at(F.col("trace_id"), sample_rate)))


def tick_message_value(ticks: DataFrame, traced: bool = False) -> Column:
    """JSON body of a quote tick: symbol, last_trade_time (epoch ms), price, and trace fields."""
    fields = [F.col("symbol"), epoch_ms(F.col("trade_time")).alias("last_trade_time"), F.col("price")]
    if traced:
        fields += [F.col("trace_id"), F.col("parent_span_id"), F.col("is_sampled")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
