"""Merging resolved changes into a stored current state.

Two rules are offered:

* **by sequence** (the default): for every key the row with the highest
  ``op_seq`` wins across the stored state and all batches, ties to the
  smallest ``event_id``.  A void is stored as a tombstone row (op DELETE), so
  an older change that arrives later can neither replace a newer row nor
  revive a voided sale.  The result does not depend on batching, order or
  redelivery, and replaying a batch changes nothing.
* **by arrival**: each batch's winner replaces the key's row even if its
  sequence is lower; a DELETE winner removes the key and is then forgotten.
  This is the simpler rule some pipelines use; it agrees with the sequence
  rule only when every key's changes arrive in order.

Both are expressed as a union of state and batch ranked per key, so Spark
shuffles each side once on the key and never broadcasts an unbounded side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.resolve import is_void, latest_per_key, newest_first, pick_one_per_key, valid_changes
from tillstream.schema import EVENT_COLUMNS, EVENT_ID, KEY, SEQ, STATE_COLUMNS

_BATCH = "_batch_order"


def _event_rows(df: DataFrame) -> DataFrame:
    return df.select(*EVENT_COLUMNS)


def merge_by_sequence(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """New state snapshot: the per-key winner of state rows and valid changes, tombstones kept."""
    batch = _event_rows(valid_changes(changes))
    both = batch if state is None else _event_rows(state).unionByName(batch)
    return latest_per_key(both).select(*STATE_COLUMNS)


def merge_by_arrival(state: DataFrame | None, changes: DataFrame, batch_col: str) -> DataFrame:
    """Final state when batches are applied in ``batch_col`` order and the later batch wins.

    ``state`` holds live rows only (a tombstone has no meaning under this
    rule).  Within a batch the key's winner is the highest sequence; across
    batches the latest batch holding the key decides; a DELETE there removes
    the key.  Keys no batch touches keep their state row.
    """
    batch = valid_changes(changes).select(*EVENT_COLUMNS, F.col(batch_col).alias(_BATCH))
    rows = batch
    if state is not None:
        start = _event_rows(state.filter(~is_void())).withColumn(_BATCH, F.lit(None).cast(batch.schema[_BATCH].dataType))
        rows = start.unionByName(batch)
    order = [F.col(_BATCH).desc_nulls_last()] + newest_first(rows.columns)
    final = pick_one_per_key(rows, order)
    return final.filter(~is_void()).select(*STATE_COLUMNS)


def fold_history(base: DataFrame, history: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """One row per key of a base snapshot or its appended history: the best one, tombstones kept.

    The highest sequence wins, then the smallest event id, the base row, and
    the lowest batch. ``history_rows`` counts the history rows of the key,
    repeated ones included. One aggregation, partial on the map side, does
    both, so a key with a long history is reduced before the shuffle.
    """
    rows = history.select(*EVENT_COLUMNS, F.col(batch_col).alias(_BATCH)).unionByName(
        _event_rows(base), allowMissingColumns=True
    )
    is_history = F.col(_BATCH).isNotNull()
    order = [(-F.col(SEQ).cast("long")).alias("_s"), F.col(EVENT_ID).isNull().alias("_n"), EVENT_ID, is_history.alias("_h"), _BATCH]
    best = F.min(F.struct(*order, F.struct(*(c for c in EVENT_COLUMNS if c != KEY)).alias("row")))
    folded = rows.groupBy(KEY).agg(best.alias("_best"), F.count_if(is_history).alias("history_rows"))
    return folded.select(KEY, "_best.row.*", "history_rows").select(*EVENT_COLUMNS, "history_rows")


def merge_into_table(winners: DataFrame, table: str) -> None:
    """Apply resolved batch winners to a merge-capable table with ``MERGE INTO``, by sequence.

    For deployments whose state lives in a table format that supports
    row-level merges (a DataSource V2 table accepting ``MERGE INTO``): a row
    replaces the stored one only if it ranks higher (a higher sequence, or an
    equal one with a smaller event id); rows of new keys are inserted,
    DELETE winners included as tombstones.  Only the touched rows are
    rewritten instead of the whole snapshot.  ``winners`` must hold one row
    per key (see :func:`latest_per_key`).
    """
    src, dst = F.col(f"source.{SEQ}"), F.col(f"{table}.{SEQ}")
    outranks = (src > dst) | (
        (src == dst)
        & F.col(f"source.{EVENT_ID}").isNotNull()
        & (F.col(f"{table}.{EVENT_ID}").isNull() | (F.col(f"source.{EVENT_ID}") < F.col(f"{table}.{EVENT_ID}")))
    )
    (
        winners.select(*STATE_COLUMNS)
        .alias("source")
        .mergeInto(table, F.col(f"source.{KEY}") == F.col(f"{table}.{KEY}"))
        .whenMatched(outranks)
        .updateAll()
        .whenNotMatched()
        .insertAll()
        .merge()
    )
