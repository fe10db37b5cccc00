"""Change resolution: validity, per-key winners, live rows.

A change is valid when its key, operation and sequence are all present.  The
winner of a key is its valid change with the highest ``op_seq``; equal
sequences go to the smallest ``event_id`` (a missing id last).  A winner whose
``op`` is exactly ``DELETE`` voids the key; any other value is an upsert, so a
later UPDATE revives a voided sale.

Winners are picked with ``row_number() == 1`` over the key.  Spark plans this
as a ``WindowGroupLimit`` on both sides of the shuffle: each map task keeps
only its best row per key before anything is exchanged, so a key holding a
large share of all rows still ships one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.schema import DELETE, EVENT_ID, KEY, OP, SEQ

_RANK = "_rank"
# Columns used, when present, to make the pick deterministic among rows that
# tie on sequence and event id (repeated deliveries of one event); in each,
# a present value ranks before a missing one.
TIE_COLUMNS = ["op", "event_ts", "store_id", "product_id", "quantity", "unit_price", "payment_type"]


def is_valid() -> Column:
    """True when key, operation and sequence are all present."""
    return F.col(KEY).isNotNull() & F.col(OP).isNotNull() & F.col(SEQ).isNotNull()


def valid_changes(df: DataFrame) -> DataFrame:
    """Rows that can be resolved: key, operation and sequence are all present."""
    return df.filter(is_valid())


def invalid_changes(df: DataFrame) -> DataFrame:
    """Rows that cannot be resolved: a null key, operation or sequence."""
    return df.filter(~is_valid())


def is_void(op: Column | None = None) -> Column:
    """True when the operation is exactly ``DELETE`` (case and spaces matter)."""
    return F.coalesce((F.col(OP) if op is None else op) == F.lit(DELETE), F.lit(False))


def newest_first(columns: list[str]) -> list[Column]:
    """Winner order within a key: highest sequence, then smallest event id."""
    order = [F.col(SEQ).desc(), F.col(EVENT_ID).asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in TIE_COLUMNS if c in columns and c != SEQ]
    return order


def oldest_first(columns: list[str]) -> list[Column]:
    """First-change order within a key: lowest sequence, then smallest event id."""
    order = [F.col(SEQ).asc(), F.col(EVENT_ID).asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in TIE_COLUMNS if c in columns and c != SEQ]
    return order


def pick_one_per_key(df: DataFrame, order: list[Column], key: str = KEY) -> DataFrame:
    """Keep the first row of each key in ``order``; all columns are kept."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(changes: DataFrame) -> DataFrame:
    """Each key's winning change, voids included; invalid rows are ignored."""
    valid = valid_changes(changes)
    return pick_one_per_key(valid, newest_first(valid.columns))


def first_per_key(changes: DataFrame) -> DataFrame:
    """Each key's first change: lowest sequence, ties to the smallest event id."""
    valid = valid_changes(changes)
    return pick_one_per_key(valid, oldest_first(valid.columns))


def live_rows(winners: DataFrame) -> DataFrame:
    """Drop voided keys.  Must run after the winners are picked, never before."""
    return winners.filter(~is_void())


def resolve_current_state(changes: DataFrame) -> DataFrame:
    """Collapse a change log to its live sales: one winner per key, voids removed."""
    return live_rows(latest_per_key(changes))


def split_resolved_by_op(changes: DataFrame) -> DataFrame:
    """Each key's winner tagged ``delete`` (op exactly DELETE) or ``upsert`` for a merge."""
    return latest_per_key(changes).select(
        KEY,
        EVENT_ID,
        OP,
        SEQ,
        F.when(is_void(), F.lit("delete")).otherwise(F.lit("upsert")).alias("action"),
    )


def upserts_and_deletes(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split resolved winners into the rows to upsert and the rows to delete."""
    return resolved.filter(~is_void()), resolved.filter(is_void())


def quarantine_invalid(changes: DataFrame) -> DataFrame:
    """Invalid rows with ``reason`` naming the first null of key, operation, sequence."""
    reason = (
        F.when(F.col(KEY).isNull(), F.lit("null_transaction_id"))
        .when(F.col(OP).isNull(), F.lit("null_op"))
        .otherwise(F.lit("null_op_seq"))
    )
    return invalid_changes(changes).withColumn("reason", reason)
