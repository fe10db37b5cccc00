"""Plain-Python statements of the decoding and report rules, for comparison.

They read whole tables into memory, so they only serve small test inputs.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

FIELDS = {
    "event_id": str,
    "transaction_id": str,
    "op": str,
    "op_seq": int,
    "event_ts": str,
    "store_id": str,
    "product_id": str,
    "quantity": int,
    "unit_price": float,
    "payment_type": str,
}


def strip(text: str) -> str:
    if text.startswith("﻿"):
        text = text[1:]
    return text.strip()


def decode(text: str):
    """('blank' | 'bad' | 'event', fields or None)."""
    t = strip(text)
    if not t:
        return "blank", None
    try:
        obj = json.loads(t)
    except ValueError:
        return "bad", None
    if not isinstance(obj, dict):
        return "bad", None
    out = {}
    for name, typ in FIELDS.items():
        v = obj.get(name)
        if isinstance(v, bool):
            v = None
        elif typ is int and not isinstance(v, int):
            v = None
        elif typ is float and isinstance(v, (int, float)):
            v = float(v)
        elif typ is float or (typ is str and not isinstance(v, str)):
            v = None
        if typ is int and v is not None and not (-(2**31) <= v < 2**31):
            v = None
        out[name] = v
    out["event_ts"] = parse_time(out["event_ts"])
    return "event", out


def parse_time(text):
    if text is None:
        return None
    try:
        d = datetime.fromisoformat(text.replace("Z", "+00:00").replace("z", "+00:00"))
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return d.astimezone(timezone.utc).replace(tzinfo=None)


def valid(e) -> bool:
    return e["transaction_id"] is not None and e["op"] is not None and e["op_seq"] is not None


def winners(events):
    best = {}
    for e in events:
        if not valid(e):
            continue
        rank = (-e["op_seq"], e["event_id"] is None, e["event_id"] or "")
        k = e["transaction_id"]
        if k not in best or rank < best[k][0]:
            best[k] = (rank, e)
    return {k: e for k, (_, e) in best.items()}


def cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), ROUND_HALF_UP)


def buckets(live, minutes=5):
    out = {}
    for e in live:
        ts = e["event_ts"]
        if ts is None:
            continue
        secs = int((ts - datetime(1970, 1, 1)).total_seconds())
        start = secs - secs % (minutes * 60)
        b = out.setdefault((start, e["store_id"]), {"amount": None, "units": None, "n": 0})
        q, p = e["quantity"], e["unit_price"]
        if q is not None and p is not None:
            b["amount"] = (b["amount"] or Decimal(0)) + q * Decimal(repr(p))
        if q is not None:
            b["units"] = (b["units"] or 0) + q
        b["n"] += 1
    return out
