"""Counts and summaries over change logs and resolved states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import windows
from tillstream.operators.resolve import is_valid, is_void, latest_per_key
from tillstream.schema import (
    ARRIVAL_TS,
    EVENT_COLUMNS,
    EVENT_TS,
    KEY,
    KNOWN_OPS,
    OP,
    STORE,
)


def op_counts(changes: DataFrame) -> DataFrame:
    """Raw events per operation value as given (case and spaces matter), by name, null last."""
    return (
        changes.groupBy(OP)
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col(OP).asc_nulls_last())
    )


def distinct_transactions(changes: DataFrame) -> DataFrame:
    """Exact number of distinct non-null keys in the raw log."""
    return changes.agg(F.count_distinct(F.col(KEY)).alias("keys"))


def cdc_summary(changes: DataFrame) -> DataFrame:
    """One row: events, rejected rows, keys seen, live and voided keys, corrections.

    Raw counts and per-key counts are two single-row aggregates; they are
    stacked and summed rather than joined.
    """
    raw = changes.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~is_valid()).alias("rejected"),
        F.count_if(is_valid() & (F.col(OP) == F.lit("UPDATE"))).alias("corrections"),
    )
    winners = latest_per_key(changes.select(*EVENT_COLUMNS)).agg(
        F.count(F.lit(1)).alias("keys_seen"),
        F.count_if(~is_void()).alias("live_keys"),
    )
    both = raw.unionByName(winners, allowMissingColumns=True)
    out = both.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
          ["events", "rejected", "keys_seen", "live_keys", "corrections"]]
    )
    return out.select(
        "events",
        "rejected",
        "keys_seen",
        "live_keys",
        (F.col("keys_seen") - F.col("live_keys")).alias("voided_keys"),
        "corrections",
    )


def cdc_summary_by_store(changes: DataFrame) -> DataFrame:
    """Per store of the winners: keys, live and voided keys and the void rate."""
    winners = latest_per_key(changes.select(*EVENT_COLUMNS))
    per_store = winners.groupBy(STORE).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(~is_void()).alias("live_keys"),
        F.count_if(is_void()).alias("voided_keys"),
    )
    return per_store.withColumn("void_rate", F.col("voided_keys").cast("double") / F.col("keys"))


def validate_change_log(changes: DataFrame) -> DataFrame:
    """Rows breaking the declared event schema, per rule; always ten rows."""
    checked = [c for c in EVENT_COLUMNS if c != "payment_type"]
    counts = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in checked]
    counts.append(
        F.count_if(F.col(OP).isNotNull() & ~F.col(OP).isin(*KNOWN_OPS)).alias("unknown_op")
    )
    one_row = changes.agg(*counts)
    rules = [f"null_{c}" for c in checked] + ["unknown_op"]
    return one_row.unpivot([], rules, "rule", "violations").select(
        "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def approx_distinct_transactions(changes: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per store and day of the change time: distinct keys within 5%, and the exact row count.

    Every group is one sketch of 2 to the power ``log_registers`` registers (a
    standard error of about 0.8%), merged map-side, so a hot store costs no
    more than a cold one. The sketch keeps small groups as lists of hashes,
    which makes their counts all but exact.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(KEY, F.lit(log_registers)))
    return changes.groupBy(STORE, F.to_date(EVENT_TS).alias("event_date")).agg(
        F.coalesce(sketch, F.lit(0)).alias("approx_keys"), F.count(F.lit(1)).alias("rows")
    )


def arrival_lag_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per known operation: row count and approximate p50 / p90 / p99 arrival lag in seconds.

    The lag is the arrival instant minus the change time read as UTC.
    ``percentile_approx`` with ``accuracy`` N has a rank error of at most 1/N
    of the rows and merges fixed-size sketches, so no group is collected.
    """
    rows = changes.filter(F.col(EVENT_TS).isNotNull() & F.col(OP).isin(*KNOWN_OPS)).select(
        OP, windows.seconds_between_utc(F.col(ARRIVAL_TS), F.col(EVENT_TS)).alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy(OP)
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            OP,
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def bucket_revenue_quantiles(buckets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: number of metric buckets and approximate median and p95 bucket revenue."""
    q = F.percentile_approx(F.col("total_revenue"), [0.5, 0.95], accuracy)
    return buckets.groupBy(STORE).agg(
        F.count(F.lit(1)).alias("buckets"), q.alias("_q")
    ).select(STORE, "buckets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def late_changes_by_store(changes: DataFrame, minutes: int = 5) -> DataFrame:
    """Per store and day of the change time: changes that arrived after their window closed.

    A change is late when its arrival instant is after the end of the
    tumbling window of its change time (read as UTC).  ``max_lateness_s`` is
    the largest such gap in seconds (null when nothing was late).  Rows
    without a change time are left out; repeated deliveries count.
    """
    ntz = windows.is_ntz(changes, EVENT_TS)
    start = windows.window_start(F.col(EVENT_TS), minutes, ntz)
    end_micros = windows.epoch_micros(start, ntz) + F.lit(int(minutes) * windows.MICROS_PER_MINUTE)
    lateness = (F.unix_micros(F.col(ARRIVAL_TS)) - end_micros).cast("double") / F.lit(1_000_000.0)
    rows = changes.filter(F.col(EVENT_TS).isNotNull()).select(
        STORE, F.to_date(F.col(EVENT_TS)).alias("change_date"), lateness.alias("_late")
    )
    return rows.groupBy(STORE, "change_date").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_late") > 0).alias("late_changes"),
        F.max(F.when(F.col("_late") > 0, F.col("_late"))).alias("max_lateness_s"),
    )
