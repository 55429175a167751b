"""A plain-Python statement of how messages decode, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\Z")
STRING_FIELDS = ("user_id", "transaction_id", "currency", "timestamp", "location", "method")


def event_time(text):
    """UTC instant of an ISO-8601 text, as a naive datetime; None when invalid."""
    if text is None or not ISO.match(text):
        return None
    s = text if len(text) != 10 else text + "T00:00:00"
    s = s.replace(" ", "T", 1)
    if s.endswith("Z"):
        s = s[:-1] + "+00:00"
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return None
    return json.dumps(v, separators=(",", ":"))


def _double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity", "+Infinity", "+INF", "INF", "-INF"):
        return float(v.replace("INF", "inf"))
    return None


def parse_object(raw: bytes):
    """The decoded object, or None when the payload is not a JSON object."""
    text = bytes(raw).decode("utf-8", errors="replace") if raw is not None else None
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode_transaction(raw: bytes) -> dict:
    obj = parse_object(raw) or {}
    out = {f: _text(obj.get(f)) for f in STRING_FIELDS}
    out["amount"] = _double(obj.get("amount"))
    out["event_time"] = event_time(out["timestamp"])
    return out


ALERT_STRINGS = ("user_id", "transaction_id", "currency", "timestamp", "location", "method", "fraud_type", "reason")
ALERT_COUNTS = ("count", "location_count", "country_count")


def _long(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    return None


def decode_alert(raw: bytes) -> dict:
    obj = parse_object(raw) or {}
    out = {f: _text(obj.get(f)) for f in ALERT_STRINGS}
    out["amount"] = _double(obj.get("amount"))
    for f in ALERT_COUNTS:
        out[f] = _long(obj.get(f))
    out["event_time"] = event_time(_text(obj.get("event_time")))
    out["window_start"] = event_time(_text(obj.get("window_start")))
    kind = out["fraud_type"]
    if kind == "high_value":
        out["alert_time"] = out["event_time"]
    elif kind == "high_frequency" and out["window_start"] is not None:
        out["alert_time"] = out["window_start"] + dt.timedelta(minutes=1)
    elif kind in ("location_anomaly", "country_anomaly") and out["window_start"] is not None:
        out["alert_time"] = out["window_start"] + dt.timedelta(minutes=5)
    else:
        out["alert_time"] = None
    return out
