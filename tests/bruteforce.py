"""Plain-Python statements of the tick validation rules, used as test oracles.

They process one message at a time and are only meant for small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from zoneinfo import ZoneInfo

FIELDS = ("symbol", "last_trade_time", "price", "trace_id", "parent_span_id", "is_sampled")
MAX_EPOCH_MS = 253402300799999
_DECIMAL = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
_TEXT_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def parse_body(value: bytes | None):
    """The body as a dict when it is exactly one JSON object, else None."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    stripped = text.strip(" \t\r\n")
    if not stripped.startswith("{") or not stripped.endswith("}"):
        return None
    try:
        body = json.loads(stripped)
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def field_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def typed_symbol(body):
    v = body.get("symbol")
    return v if isinstance(v, str) else None


def typed_price(body):
    v = body.get("price")
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str) and _DECIMAL.match(v):
        f = float(v.strip())
    else:
        return None
    return f if math.isfinite(f) else None


def typed_trade_time(body, tz="UTC"):
    v = body.get("last_trade_time")
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        if 0 <= v <= MAX_EPOCH_MS:
            return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=v)
        return None
    if isinstance(v, str) and _TEXT_TIME.match(v):
        try:
            local = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return local.replace(tzinfo=ZoneInfo(tz)).astimezone(dt.timezone.utc)
    return None


def typed_sampled(body):
    v = body.get("is_sampled")
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and v.lower() in ("true", "false"):
        return v.lower() == "true"
    return None


def check(value: bytes | None, require=("symbol", "price", "time"), tz="UTC"):
    """(reject_reason, symbol, price, trade_time) of one message body."""
    body = parse_body(value)
    if body is None:
        return ("bad_json", None, None, None)
    sym, price, tt = typed_symbol(body), typed_price(body), typed_trade_time(body, tz)
    reason = None
    if "symbol" in require and (sym is None or sym == ""):
        reason = "bad_symbol"
    elif "price" in require and price is None:
        reason = "bad_price"
    elif "time" in require and tt is None:
        reason = "bad_time"
    return (reason, sym, price, tt)


def stored_price(price: float) -> float:
    """Six decimals, halves to even, then the nearest 32-bit float, widened back."""
    import decimal
    import struct
    d = decimal.Decimal(repr(price)).quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_EVEN)
    return struct.unpack("f", struct.pack("f", float(d)))[0]
