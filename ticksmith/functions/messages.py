"""Tick message decoding, typing, validation and encoding.

All of it is built from Spark's JSON reader and column expressions, so it runs
inside whole-stage code generation on the executors, for tables and streams
alike.

Decoding reads each body once with ``from_json`` into VARIANT fields. VARIANT
keeps the JSON type of each field, which the typing rules need: a symbol must
be a JSON string, a trade time is either a JSON integer or text of one exact
form, and a price may be a number or numeric text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import BODY_DDL, BODY_FIELDS

# Validation checks in the order they are applied; the first failing one is
# the reject reason.
REASONS = ("bad_json", "bad_symbol", "bad_price", "bad_time")
ALL_FIELDS = ("symbol", "price", "time")

# Largest epoch millisecond accepted as a trade time: 9999-12-31 23:59:59.999 UTC.
MAX_EPOCH_MS = 253402300799999

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "mode": "PERMISSIVE",
}

JSON_OPTIONS_PLAIN = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}

_TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_JSON_SPACE = " \t\r\n"
_TEXT_DDL = ", ".join(f"{f} string" for f in BODY_FIELDS)


def body_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _json_kind(field: Column) -> Column:
    """JSON type of a VARIANT field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, ..."""
    return F.schema_of_variant(field)


def one_value(text: Column, close: str) -> Column:
    """Whether JSON text that starts a value and ends with ``close`` holds nothing after that value.

    Spark's reader stops at the end of the first value. If the first ``close`` is the last character,
    nothing can follow. Other text is read once more as a member of an object, whose next member is
    found only if the text before it is one whole value.
    """
    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    wrapped = F.from_json(F.concat(F.lit('{"body":'), text, F.lit(',"end":1}')), "map<string,string>", JSON_OPTIONS_PLAIN)
    return F.when(F.instr(trimmed, close) == F.length(trimmed), F.lit(True)).otherwise(
        F.coalesce(F.map_keys(wrapped) == F.array(F.lit("body"), F.lit("end")), F.lit(False)))


def _one_object(text: Column, parsed: Column) -> Column:
    """Whether text, also given as read into the body's fields, is exactly one JSON object."""
    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    return F.coalesce(text.isNotNull() & parsed.isNotNull() & parsed.getField("_corrupt_record").isNull()
                      & trimmed.startswith("{") & trimmed.endswith("}") & one_value(text, "}"), F.lit(False))


def repaired_body(value: Column) -> Column:
    """The one JSON object in a damaged body, as text; null if there is none.

    Accepts an array around the object, and single quotes in place of double ones where the body is not JSON.
    """
    text = body_text(value)
    tries = []
    for quoted in (text, F.replace(text, F.lit("'"), F.lit('"'))):
        tries += [quoted, F.regexp_extract(quoted, r"^[ \t\r\n]*\[([\s\S]*)\][ \t\r\n]*$", 1)]
    return F.coalesce(*[F.when(_one_object(t, F.from_json(t, BODY_DDL, JSON_OPTIONS)), t) for t in tries])


def repair(rejected: DataFrame, tz: str = "UTC") -> DataFrame:
    """Check rejected messages again after repairing known damage; adds ``remaining_reason``.

    Bodies are read by :func:`repaired_body`. A symbol that is missing, empty or not text comes from
    the message key, and an integer trade time too large for milliseconds is read as microseconds.
    ``remaining_reason`` is null for a recovered tick, whose typed columns are then set.
    """
    columns = [c for c in rejected.columns if c != "reject_reason"]
    read = project(decode(rejected.select(*columns, F.col("reject_reason").alias("_before"),
                                          F.encode(repaired_body(F.col("value")), "UTF-8").alias("_body_bytes")),
                          "_body_bytes"), tz)
    micros = F.when(_json_kind(F.col("last_trade_time_v")) == "BIGINT",
                    F.try_variant_get(F.col("last_trade_time_v"), "$", "bigint"))
    fixed = read.withColumns({
        "symbol": F.coalesce(F.nullif("symbol", F.lit("")), F.when(F.col("json_ok"), F.nullif(body_text(F.col("key")), F.lit("")))),
        "trade_time": F.coalesce("trade_time", F.when(micros.between(MAX_EPOCH_MS + 1, MAX_EPOCH_MS * 1000 + 999),
                                                           F.timestamp_micros(micros - micros % 1000))),
    }).withColumn("remaining_reason", reject_reason())
    recovered = F.col("remaining_reason").isNull()
    return fixed.select(*columns, F.col("_before").alias("reject_reason"), "remaining_reason",
                        *[F.when(recovered, F.col(c)).alias(c) for c in ("symbol", "price", "trade_time")])


def decode(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded body to each message.

    Adds ``json_ok`` (the body is exactly one JSON object, white space around
    it allowed) and, per body field, ``<field>_v`` (VARIANT, keeps the JSON
    type) and ``<field>`` (the value as text: strings unquoted with escapes
    decoded, numbers and booleans as text, JSON null or absent as null).
    A repeated field keeps its last value. Bodies that are null, empty,
    blank, invalid UTF-8, arrays, bare null, single-quoted or truncated give
    ``json_ok`` false and null fields.
    """
    text = body_text(F.col(value_col))
    df = messages.withColumn("_body", F.from_json(text, BODY_DDL, JSON_OPTIONS)).withColumn(
        "json_ok", _one_object(text, F.col("_body")))
    # Number text as written: both readers reformat numbers (12.50 becomes 12.5), so it is taken from
    # the body where it names the field; of several places, the last with the value that was read.
    # NaN and Infinity keep the text of a string-typed read. Jobs that never output the text have all
    # this pruned by the optimizer.
    as_text = F.from_json(text, _TEXT_DDL, JSON_OPTIONS)
    cols = {}
    for f in BODY_FIELDS:
        v = F.col(f"_body.{f}")
        kind = _json_kind(v)
        places = F.regexp_extract_all(text, F.lit(rf'"{f}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
        value = F.try_variant_get(v, "$", "double")
        written = F.try_element_at(F.filter(places, lambda number: number.try_cast("double") == value), F.lit(-1))
        number_text = F.coalesce(written, F.regexp_replace(as_text.getField(f), r'^"|"$', ""))
        cols[f"{f}_v"] = F.when(F.col("json_ok"), v)
        cols[f] = F.when(F.col("json_ok"), F.when(_numeric(kind), number_text).otherwise(v.cast("string")))
    return df.withColumns(cols).drop("_body")


def _numeric(kind: Column) -> Column:
    return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")


def project(decoded: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed tick columns: ``symbol``, ``price``, ``trade_time`` and ``sampled``.

    * ``symbol``: the value exactly as sent when it is a JSON string, else null.
    * ``price``: a JSON number, or text holding a decimal number (optional
      sign, fraction, exponent and surrounding white space), as a double.
      Null for booleans, other text, NaN or infinite values, absent or null
      fields. Zero and negative prices are kept.
    * ``trade_time``: a JSON integer from 0 to 253402300799999 is epoch
      milliseconds; text of exactly ``YYYY-MM-DD HH:MM:SS`` naming a real date
      and time is wall-clock time in ``tz``; anything else is null. Requires a
      UTC session clock.
    * ``sampled``: JSON true/false, or the text true/false in any case.

    ``symbol`` and ``price`` replace the text columns of :func:`decode`; the
    raw text stays available as ``symbol_text`` and ``price_text``. The JSON
    kind and raw value of each field are computed once, in their own
    projection, and then reused by the typing rules, which keeps the
    generated code small.
    """
    staged = decoded.withColumns({
        "_symbol_kind": _json_kind(F.col("symbol_v")),
        "_price_kind": _json_kind(F.col("price_v")),
        "_time_kind": _json_kind(F.col("last_trade_time_v")),
        "_sampled_kind": _json_kind(F.col("is_sampled_v")),
    })
    price_text = F.col("price_v").cast("string")
    time_text = F.col("last_trade_time_v").cast("string")
    staged = staged.withColumns({
        "_price_raw": (F.when(_numeric(F.col("_price_kind")), F.try_variant_get(F.col("price_v"), "$", "double"))
                       .when((F.col("_price_kind") == "STRING") & price_text.rlike(_DECIMAL_TEXT),
                             F.trim(price_text).try_cast("double"))),
        "_time_ms": F.when(F.col("_time_kind") == "BIGINT", F.try_variant_get(F.col("last_trade_time_v"), "$", "bigint")),
        "_time_text": F.when((F.col("_time_kind") == "STRING") & time_text.rlike(_TEXT_TIME), time_text),
        "_sampled_text": F.when(F.col("_sampled_kind") == "STRING", F.lower(F.col("is_sampled_v").cast("string"))),
    })
    raw = F.col("_price_raw")
    ms = F.col("_time_ms")
    local = F.try_to_timestamp(F.col("_time_text"), F.lit("yyyy-MM-dd HH:mm:ss"))
    sampled_text = F.col("_sampled_text")
    typed = staged.withColumns({
        "symbol_text": F.col("symbol"),
        "price_text": F.col("price"),
        "symbol": F.when(F.col("_symbol_kind") == "STRING", F.col("symbol_v").cast("string")),
        "price": F.when(~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf"))), raw),
        "trade_time": F.coalesce(F.when(ms.between(0, MAX_EPOCH_MS), F.timestamp_millis(ms)),
                                 F.to_utc_timestamp(local, tz)),
        "sampled": (F.when(F.col("_sampled_kind") == "BOOLEAN", F.col("is_sampled_v").cast("boolean"))
                    .when(sampled_text.isin("true", "false"), sampled_text == "true")),
    })
    return typed.drop("_symbol_kind", "_price_kind", "_time_kind", "_sampled_kind",
                      "_price_raw", "_time_ms", "_time_text", "_sampled_text")


def reject_reason(require: Iterable[str] = ALL_FIELDS) -> Column:
    """First failing check among bad_json, bad_symbol, bad_price, bad_time.

    Checks for fields not in ``require`` are skipped; null means valid.
    """
    req = set(require)
    unknown = req - set(ALL_FIELDS)
    if unknown:
        raise ValueError(f"unknown required fields: {sorted(unknown)}")
    chain = F.when(~F.col("json_ok"), F.lit("bad_json"))
    if "symbol" in req:
        chain = chain.when(F.col("symbol").isNull() | (F.col("symbol") == ""), F.lit("bad_symbol"))
    if "price" in req:
        chain = chain.when(F.col("price").isNull(), F.lit("bad_price"))
    if "time" in req:
        chain = chain.when(F.col("trade_time").isNull(), F.lit("bad_time"))
    return chain


def check(messages: DataFrame, require: Iterable[str] = ALL_FIELDS, tz: str = "UTC") -> DataFrame:
    """Decode, type and validate raw messages; adds ``reject_reason``.

    Every message is kept: valid ones have a null reason, so one bad message
    never stops a job. Split with :func:`split`.
    """
    return project(decode(messages), tz).withColumn("reject_reason", reject_reason(require))


def keep(df: DataFrame, condition: Column, columns: Iterable[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, with ``columns``.

    Written as the explode of a zero- or one-element array rather than a
    filter: Catalyst pushes a filter on decoded fields below the projection
    that decodes the body, which then parses every body twice (once for the
    filter, once for the columns). A generator stays above that projection,
    so each body is parsed once.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns]))).otherwise(F.array())
    return df.select(F.inline(packed))


def split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) halves of a checked frame."""
    return (checked.where(F.col("reject_reason").isNull()),
            checked.where(F.col("reject_reason").isNotNull()))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated toward earlier time."""
    return F.floor(F.unix_micros(ts) / 1000).cast("long")


def encode_ticks(valid: DataFrame) -> Column:
    """JSON tick message of a validated row.

    ``symbol``, ``last_trade_time`` (epoch ms) and ``price``; when the body had
    any trace field, also ``trace_id``, ``parent_span_id`` and ``is_sampled``.
    Null fields are written as null.
    """
    base = [F.col("symbol").alias("symbol"),
            epoch_ms(F.col("trade_time")).alias("last_trade_time"),
            F.col("price").alias("price")]
    traced = base + [F.col("trace_id").alias("trace_id"),
                     F.col("parent_span_id").alias("parent_span_id"),
                     F.col("sampled").alias("is_sampled")]
    opts = {"ignoreNullFields": "false"}
    has_trace = (F.col("trace_id_v").isNotNull() | F.col("parent_span_id_v").isNotNull()
                 | F.col("is_sampled_v").isNotNull())
    return F.when(has_trace, F.to_json(F.struct(*traced), opts)).otherwise(F.to_json(F.struct(*base), opts))


def stamp_ms(clock: Column) -> Column:
    return epoch_ms(clock)


def stamp_text(clock: Column, tz: str = "UTC") -> Column:
    """Wall-clock time of ``clock`` in ``tz`` as ``YYYY-MM-DD HH:MM:SS``."""
    return F.date_format(F.from_utc_timestamp(clock, tz), "yyyy-MM-dd HH:mm:ss")


def encode_average(symbol: Column, average: Column, emitted_seconds: Column) -> Column:
    """Averages-topic message: ``{symbol, average, timestamps}``, nulls written."""
    return F.to_json(
        F.struct(symbol.alias("symbol"), average.alias("average"), emitted_seconds.alias("timestamps")),
        {"ignoreNullFields": "false"},
    )
