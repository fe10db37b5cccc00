"""Constant tables that Spark expressions look words up in."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest


def lookup_table(entries: Mapping[str, object], value_type: str) -> Callable[[Column], Column]:
    """A function that maps a text column to the entry of that name, or null.

    The entries become one literal of the plan. Spark searches a map from end
    to end, so they are dealt by hash over an array of maps with about two
    entries each; a lookup then takes the same time for any number of entries.
    """
    slots: list[dict[str, object]] = [{} for _ in range(max(1, len(entries) // 2))]
    for name, value in entries.items():
        hashed = xxh64_intdigest(name.encode(), 42)
        slots[(hashed - (hashed >> 63 << 64)) % len(slots)][name] = value
    table = F.from_json(F.lit(json.dumps(slots)), f"array<map<string, {value_type}>>")
    return lambda name: F.get(table, F.pmod(F.xxhash64(name), F.lit(len(slots))).cast("int"))[name]
