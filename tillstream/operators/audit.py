"""Support and audit views: histories, stale and orphan changes, ties, revivals.

Per-key facts are computed with ``groupBy`` on the key (partial aggregation
map-side, so a key with very many rows is pre-reduced per task) and joined to
the per-key winners, which are already partitioned by the key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money, windows
from tillstream.sources import storage
from tillstream.operators.resolve import (
    first_per_key,
    is_void,
    latest_per_key,
    valid_changes,
)
from tillstream.schema import (
    ARRIVAL_TS,
    DELETE,
    EVENT_COLUMNS,
    EVENT_ID,
    EVENT_TS,
    KEY,
    OP,
    QUANTITY,
    SEQ,
    STORE,
)

HISTORY_COLUMNS = [KEY, EVENT_ID, OP, SEQ, QUANTITY, EVENT_TS]


def distinct_valid_changes(changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid changes with identical repeats collapsed to one row."""
    valid = valid_changes(changes)
    cols = columns or [c for c in valid.columns if c != ARRIVAL_TS]
    return valid.select(*cols).dropDuplicates()


def resolved_quantity(changes: DataFrame) -> DataFrame:
    """Per key: the winner's quantity if the key is live, else null."""
    return latest_per_key(changes.select(*EVENT_COLUMNS)).select(
        KEY, F.when(is_void(), F.lit(None)).otherwise(F.col(QUANTITY)).alias("resolved_quantity")
    )


def correction_audit(changes: DataFrame, shares: int = 8) -> DataFrame:
    """Every distinct valid change of each corrected key beside the key's resolved quantity.

    The changes of a key are dealt over ``shares`` tasks by event, and the one
    row with the key's outcome is sent to each, so a key with very many
    changes does not end up in one task.
    """
    corrected = valid_changes(changes).filter(F.col(OP) == F.lit("UPDATE")).select(KEY).distinct()
    outcomes = resolved_quantity(changes).join(corrected, KEY, "left_semi")
    outcomes = outcomes.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    share = F.pmod(F.hash(EVENT_ID), F.lit(shares))
    history = distinct_valid_changes(changes, HISTORY_COLUMNS).withColumn("_share", share)
    return history.join(outcomes, [KEY, "_share"]).select(*HISTORY_COLUMNS, "resolved_quantity")


def first_correction_history(changes: DataFrame, work_root: str | None = None) -> DataFrame:
    """History of the key of the first correction (smallest event id among valid UPDATEs).

    The example key is found with a top-1 and joined back as a one-row
    broadcast; positions number that key's distinct changes by sequence
    with :func:`number_in_order`, which writes them once under ``work_root``
    (by default a fresh folder under the checkpoint folder).
    """
    first = (
        valid_changes(changes)
        .filter(F.col(OP) == F.lit("UPDATE"))
        .orderBy(F.col(EVENT_ID).asc_nulls_last())
        .limit(1)
        .select(KEY)
    )
    history = distinct_valid_changes(changes, HISTORY_COLUMNS).join(
        F.broadcast(first), KEY, "left_semi"
    )
    resolved = resolved_quantity(changes.join(F.broadcast(first), KEY, "left_semi"))
    order = [F.col(SEQ).asc(), F.col(EVENT_ID).asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in (OP, QUANTITY, EVENT_TS)
    ]
    numbered = number_in_order(history, order, work_root)
    return (
        numbered.withColumn("position", F.col("position").cast("int"))
        .join(resolved, KEY, "left")
        .select(KEY, "position", EVENT_ID, OP, SEQ, QUANTITY, EVENT_TS, "resolved_quantity")
        .orderBy("position")
    )


def number_in_order(df: DataFrame, order: list, work_root: str | None = None) -> DataFrame:
    """Add ``position`` = 1, 2, ... in ``order`` over all rows.

    The rows are range-partitioned and sorted, tagged with their partition and
    written once (so every later step sees the same partitions); each
    partition numbers its own rows, and a prefix sum over the per-partition
    counts (one row per partition) gives each partition's offset.
    """
    spark = df.sparkSession
    path = work_root or storage.work_dir(spark, "numbering")
    df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    local = table.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = table.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered window over it is small.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn("position", F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def stale_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct valid changes that lose to the stored state row of their key."""
    c = distinct_valid_changes(changes, [EVENT_ID, KEY, OP, SEQ])
    s = state.select(
        KEY,
        F.col(SEQ).alias("state_op_seq"),
        F.col(OP).alias("state_op"),
        F.col(EVENT_ID).alias("_state_event_id"),
    )
    outranked = (F.col("state_op_seq") > F.col(SEQ)) | (
        (F.col("state_op_seq") == F.col(SEQ))
        & F.col("_state_event_id").isNotNull()
        & (F.col(EVENT_ID).isNull() | (F.col("_state_event_id") < F.col(EVENT_ID)))
    )
    return c.join(s, KEY, "inner").filter(outranked).select(
        EVENT_ID, KEY, OP, SEQ, "state_op_seq", "state_op"
    )


def moved_sales_audit(changes: DataFrame, minutes: int = 5) -> DataFrame:
    """Live keys whose first and winning changes fall in different windows."""
    narrow = changes.select(*EVENT_COLUMNS)
    ntz = windows.is_ntz(narrow, EVENT_TS)
    final = latest_per_key(narrow).filter(~is_void() & F.col(EVENT_TS).isNotNull()).select(
        KEY, STORE, windows.window_start(F.col(EVENT_TS), minutes, ntz).alias("final_window_start")
    )
    first = first_per_key(narrow).filter(F.col(EVENT_TS).isNotNull()).select(
        KEY, windows.window_start(F.col(EVENT_TS), minutes, ntz).alias("first_window_start")
    )
    return final.join(first, KEY, "inner").filter(
        F.col("first_window_start") != F.col("final_window_start")
    ).select(KEY, STORE, "first_window_start", "final_window_start")


def redelivered_events(changes: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with delivery count and first and last arrival."""
    return (
        changes.groupBy(EVENT_ID)
        .agg(
            F.min(KEY).alias(KEY),
            F.count(F.lit(1)).alias("deliveries"),
            F.min(ARRIVAL_TS).alias("first_arrival"),
            F.max(ARRIVAL_TS).alias("last_arrival"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def op_seq_ties(changes: DataFrame) -> DataFrame:
    """Keys whose highest sequence is carried by two or more distinct events.

    Events are counted per key and sequence, then the highest sequence of each
    key is kept. Both steps sum up before they shuffle, so no key's rows are
    gathered in one place even when it has very many.
    """
    events = valid_changes(changes.select(KEY, OP, SEQ, EVENT_ID)).select(KEY, SEQ, EVENT_ID).distinct()
    sequences = events.groupBy(KEY, SEQ).agg(F.count(EVENT_ID).alias("events"), F.min(EVENT_ID).alias("winner_event_id"))
    top = sequences.groupBy(KEY).agg(F.max(F.struct(SEQ, "events", "winner_event_id")).alias("top"))
    return top.select(KEY, "top.*").filter(F.col("events") >= 2)


def orphan_changes(changes: DataFrame, state: DataFrame) -> DataFrame:
    """Keys with valid changes but no INSERT among them and no stored state row."""
    per_key = (
        valid_changes(changes.select(KEY, OP, SEQ, EVENT_ID))
        .groupBy(KEY)
        .agg(
            F.count_distinct(EVENT_ID).alias("changes"),
            F.min(SEQ).alias("min_op_seq"),
            F.max((F.col(OP) == F.lit("INSERT")).cast("int")).alias("_has_insert"),
        )
        .filter(F.col("_has_insert") == 0)
    )
    return per_key.join(state.select(KEY), KEY, "left_anti").select(KEY, "changes", "min_op_seq")


def revived_transactions(changes: DataFrame) -> DataFrame:
    """Keys voided at some point and brought back by a newer, non-void winner."""
    narrow = valid_changes(changes.select(*EVENT_COLUMNS))
    deletes = (
        narrow.filter(F.col(OP) == F.lit(DELETE)).groupBy(KEY).agg(F.max(SEQ).alias("delete_op_seq"))
    )
    winners = latest_per_key(narrow).select(
        KEY, F.col(SEQ).alias("winner_op_seq"), F.col(OP).alias("winner_op")
    )
    return (
        deletes.join(winners, KEY, "inner")
        .filter(~is_void(F.col("winner_op")) & (F.col("winner_op_seq") > F.col("delete_op_seq")))
        .select(KEY, "delete_op_seq", "winner_op_seq", "winner_op")
    )


def transaction_change_profile(changes: DataFrame) -> DataFrame:
    """Per key: distinct changes, deliveries, final op and sequence, liveness, time span."""
    narrow = valid_changes(changes.select(*EVENT_COLUMNS))
    per_key = narrow.groupBy(KEY).agg(
        F.count_distinct(EVENT_ID).alias("changes"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min(EVENT_TS).alias("first_event_ts"),
        F.max(EVENT_TS).alias("last_event_ts"),
    )
    winners = latest_per_key(narrow).select(
        KEY,
        F.col(OP).alias("final_op"),
        F.col(SEQ).alias("final_op_seq"),
        (~is_void()).alias("is_live"),
    )
    return per_key.join(winners, KEY, "inner").select(
        KEY,
        "changes",
        "deliveries",
        "final_op",
        "final_op_seq",
        "is_live",
        "first_event_ts",
        "last_event_ts",
    )


def lookup_transaction_changes(changes: DataFrame, transaction_ids: DataFrame | Iterable[str]) -> DataFrame:
    """Every change (repeats included) of the given keys, by sequence, event id, arrival.

    ``transaction_ids`` is a list of ids (pushed to the scan as an ``IN``
    filter) or a DataFrame with a ``transaction_id`` column (a semi join).
    """
    order = [F.col(SEQ).asc_nulls_last(), F.col(EVENT_ID).asc_nulls_last()]
    if ARRIVAL_TS in changes.columns:
        order.append(F.col(ARRIVAL_TS).asc_nulls_last())
    return _select_keys(changes, transaction_ids).orderBy(*order)


def lookup_state_rows(state: DataFrame, transaction_ids: DataFrame | Iterable[str]) -> DataFrame:
    """Stored state rows of the given keys, tombstones included."""
    return _select_keys(state, transaction_ids)


def filter_changes_by_op(changes: DataFrame, ops: Iterable[str] = ("UPDATE",)) -> DataFrame:
    """Change rows whose op equals one of ``ops`` exactly; pushed to the scan."""
    wanted = list(ops)
    if not wanted:
        return changes.limit(0)
    return changes.filter(F.col(OP).isin(*wanted))


def _select_keys(df: DataFrame, transaction_ids: DataFrame | Iterable[str]) -> DataFrame:
    if isinstance(transaction_ids, DataFrame):
        return df.join(transaction_ids.select(KEY), KEY, "left_semi").select(*df.columns)
    ids = list(transaction_ids)
    if not ids:
        return df.limit(0)
    return df.filter(F.col(KEY).isin(*ids))


def correction_impact_by_store(changes: DataFrame) -> DataFrame:
    """Per store: how much corrections and voids changed revenue against the first recorded sale.

    A key counts when one of its valid changes is exactly ``UPDATE``.  Its
    original revenue is its first change's quantity times price, its resolved
    revenue its winner's (zero once voided); both are exact sums rounded
    half-up to cents per store.  The store is the winner's.
    """
    narrow = changes.select(*EVENT_COLUMNS)
    corrected = valid_changes(narrow).filter(F.col(OP) == F.lit("UPDATE")).select(KEY).distinct()
    first = first_per_key(narrow).select(KEY, money.exact_amount(F.col(QUANTITY), F.col("unit_price")).alias("_orig"))
    final = latest_per_key(narrow).select(
        KEY,
        STORE,
        (~is_void()).alias("_live"),
        F.when(~is_void(), money.exact_amount(F.col(QUANTITY), F.col("unit_price"))).alias("_res"),
    )
    keyed = final.join(corrected, KEY, "left_semi").join(first, KEY, "inner")
    no_sales = F.lit(0).cast(money.CENTS_TYPE)
    per_store = keyed.groupBy(STORE).agg(
        F.count(F.lit(1)).alias("corrected_keys"),
        F.count_if(~F.col("_live")).alias("voided_keys"),
        F.coalesce(money.total_cents(F.col("_orig")), no_sales).alias("_o"),
        F.coalesce(money.total_cents(F.col("_res")), no_sales).alias("_r"),
    )
    return per_store.select(
        STORE,
        "corrected_keys",
        "voided_keys",
        F.col("_o").cast("double").alias("original_revenue"),
        F.col("_r").cast("double").alias("resolved_revenue"),
        (F.col("_r") - F.col("_o")).cast("double").alias("revenue_change"),
    )


def void_lag_by_store(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: voided sales and how long after the sale the void came.

    For each voided key the lag is its winning DELETE's change time minus
    its first change's time, in seconds (both wall-clock).  Keys with either
    time missing count as voided but add no lag.  ``p50_lag_s`` and
    ``p95_lag_s`` are approximate quantiles (rank error at most
    1/``accuracy`` of the lags); ``max_lag_s`` is exact.
    """
    narrow = changes.select(*EVENT_COLUMNS)
    ntz = windows.is_ntz(narrow, EVENT_TS)
    voided = latest_per_key(narrow).filter(is_void()).select(KEY, STORE, F.col(EVENT_TS).alias("_void_ts"))
    first = first_per_key(narrow).select(KEY, F.col(EVENT_TS).alias("_sale_ts"))
    lag = (
        windows.epoch_micros(F.col("_void_ts"), ntz) - windows.epoch_micros(F.col("_sale_ts"), ntz)
    ).cast("double") / F.lit(1_000_000.0)
    rows = voided.join(first, KEY, "inner").select(STORE, lag.alias("_lag"))
    q = F.percentile_approx("_lag", [0.5, 0.95], accuracy)
    return rows.groupBy(STORE).agg(
        F.count(F.lit(1)).alias("voided_keys"),
        q.alias("_q"),
        F.max("_lag").alias("max_lag_s"),
    ).select(STORE, "voided_keys", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"), "max_lag_s")
