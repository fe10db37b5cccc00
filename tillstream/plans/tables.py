"""Jobs over the change-log tables of one folder: each takes (spark, folder).

These are the entry points a scheduler or notebook calls; they read the
Parquet tables, apply the operators and return the result DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.windows import with_window
from tillstream.operators import audit, forecast, journal, metrics, resolve, sales, summary
from tillstream.schema import EVENT_COLUMNS, EVENT_ID, KEY, OP
from tillstream.sources import tables


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_changes(spark, folder)


def windowed_sales_metrics(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """Revenue, units and sales per store and tumbling window after corrections and voids."""
    return metrics.metrics_from_changes(_changes(spark, folder), minutes)


def resolve_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The live sales of the change log: one winner per key, voided keys removed."""
    return resolve.resolve_current_state(_changes(spark, folder).select(*EVENT_COLUMNS))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's newest change by sequence, voids included."""
    return resolve.latest_per_key(_changes(spark, folder).select(*EVENT_COLUMNS))


def split_resolved_by_op(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's winner tagged as an upsert or a delete for a merge."""
    return resolve.split_resolved_by_op(_changes(spark, folder).select(*EVENT_COLUMNS))


def op_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw change events per operation value."""
    return summary.op_counts(_changes(spark, folder))


def distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct keys in the raw log."""
    return summary.distinct_transactions(_changes(spark, folder))


def cdc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary: events, rejected, keys seen, live, voided, corrections."""
    return summary.cdc_summary(_changes(spark, folder))


def cdc_summary_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: keys, live and voided keys, void rate."""
    return summary.cdc_summary_by_store(_changes(spark, folder))


def metrics_totals(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """One-row totals over the windowed store metrics."""
    return metrics.metrics_totals(windowed_sales_metrics(spark, folder, minutes))


def metrics_ordered(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """Windowed store metrics in report order."""
    return metrics.metrics_ordered(windowed_sales_metrics(spark, folder, minutes))


def first_windows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ten metrics rows in report order."""
    return metrics.first_windows(windowed_sales_metrics(spark, folder), n)


def top_windows_by_revenue(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five highest-revenue store windows, ranked."""
    return metrics.top_windows_by_revenue(windowed_sales_metrics(spark, folder), k)


def metrics_display_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics with ISO window bounds and revenue as currency text."""
    return metrics.metrics_display_rows(windowed_sales_metrics(spark, folder))


def live_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each live sale line in exact cents."""
    live = resolve.resolve_current_state(_changes(spark, folder).select(*EVENT_COLUMNS))
    return metrics.live_line_revenue(live)


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, units and sales per store over the live sales."""
    live = metrics.live_for_metrics(_changes(spark, folder))
    return metrics.daily_store_sales(live)


def approx_bucket_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p95 of 5-minute bucket revenue per store."""
    return summary.bucket_revenue_quantiles(windowed_sales_metrics(spark, folder))


def approx_distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct keys per store and day of the change time."""
    return summary.approx_distinct_transactions(_changes(spark, folder))


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-lag quantiles per operation."""
    return summary.arrival_lag_quantiles(_changes(spark, folder))


def validate_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the declared event schema, per rule."""
    return summary.validate_change_log(_changes(spark, folder))


def assign_tumbling_window(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """Every change row with the bounds of its tumbling window; rows without time kept."""
    rows = _changes(spark, folder).select(EVENT_ID, "event_ts")
    return with_window(rows, "event_ts", minutes)


def late_changes_by_store(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """Per store and day: changes that arrived after their window closed, and the worst delay."""
    return summary.late_changes_by_store(_changes(spark, folder), minutes)


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every corrected key's change history beside its resolved quantity."""
    return audit.correction_audit(_changes(spark, folder))


def first_correction_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of the first corrected key with its resolved quantity."""
    return audit.first_correction_history(_changes(spark, folder))


def moved_sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Live sales moved to another 5-minute window by a correction."""
    return audit.moved_sales_audit(_changes(spark, folder))


def redelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered more than once."""
    return audit.redelivered_events(_changes(spark, folder))


def op_seq_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose highest sequence is shared by several events."""
    return audit.op_seq_ties(_changes(spark, folder))


def orphan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with changes but no INSERT and no stored state row."""
    return audit.orphan_changes(_changes(spark, folder), tables.read_state(spark, folder))


def revived_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys voided and later revived by a newer change."""
    return audit.revived_transactions(_changes(spark, folder))


def transaction_change_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: change counts, final operation, liveness and time span."""
    return audit.transaction_change_profile(_changes(spark, folder))


def stale_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming changes that lose to the stored state row."""
    return audit.stale_changes(tables.read_state(spark, folder), _changes(spark, folder))


def filter_changes_by_op(spark: SparkSession, folder: str, ops=("UPDATE",)) -> DataFrame:
    """Change rows of the given operations (all corrections by default)."""
    return audit.filter_changes_by_op(_changes(spark, folder), ops)


def first_corrected_key(changes: DataFrame) -> DataFrame:
    """One-row frame: the key of the valid UPDATE with the smallest event id."""
    return (
        resolve.valid_changes(changes)
        .filter(F.col(OP) == F.lit("UPDATE"))
        .orderBy(F.col(EVENT_ID).asc_nulls_last())
        .limit(1)
        .select(KEY)
    )


def lookup_transaction_changes(spark: SparkSession, folder: str, transaction_ids=None) -> DataFrame:
    """Every change of the given keys; by default of the first corrected key."""
    changes = _changes(spark, folder)
    ids = transaction_ids if transaction_ids is not None else F.broadcast(first_corrected_key(changes))
    return audit.lookup_transaction_changes(changes, ids)


def lookup_state_rows(spark: SparkSession, folder: str, transaction_ids=None) -> DataFrame:
    """Stored state rows of the given keys; by default of every stored key the log changes."""
    state = tables.read_state(spark, folder)
    ids = transaction_ids if transaction_ids is not None else _changes(spark, folder).select(KEY)
    return audit.lookup_state_rows(state, ids)


def read_live_state(spark: SparkSession, folder: str) -> DataFrame:
    """The stored current state as live sales, tombstones hidden."""
    return resolve.live_rows(tables.read_state(spark, folder))


def correction_impact_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: corrected keys and the revenue change corrections and voids made."""
    return audit.correction_impact_by_store(_changes(spark, folder))


def void_lag_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: voided sales and how long after the sale their voids came."""
    return audit.void_lag_by_store(_changes(spark, folder))


def hourly_store_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and hour of the day: revenue, units and sales over the live sales."""
    return metrics.hourly_store_profile(metrics.live_for_metrics(_changes(spark, folder)))


def top_products_by_store(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each store's best-selling products by revenue, after corrections and voids."""
    return sales.top_products_by_store(_changes(spark, folder), k)


def missed_voids(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that count as live only because their void is misspelled."""
    return sales.missed_voids(_changes(spark, folder))


def daily_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day: sales as known at the day's close beside the final ones."""
    return sales.daily_close_restatement(_changes(spark, folder))


def longest_store_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day: the longest stretch without any change event."""
    return sales.longest_store_silence(_changes(spark, folder))


def cashier_void_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per cashier: sales that ended voided and their worth, beside the store's void rate."""
    return journal.cashier_void_audit(_changes(spark, folder), tables.read_journal(spark, folder))


def terminal_clock_audit(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """Per terminal: clock offset and resets, and the live revenue that sits in the wrong window for it."""
    return journal.terminal_clock_audit(_changes(spark, folder), tables.read_journal(spark, folder), minutes)


def replenishment_forecast(spark: SparkSession, folder: str, start: date = date(2026, 6, 24)) -> DataFrame:
    """Per store and product: units expected in the week from ``start`` on, beside those of the week before."""
    return forecast.replenishment_forecast(_changes(spark, folder), start)
