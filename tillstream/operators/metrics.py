"""Windowed store metrics over live sales, and the views derived from them.

Metrics are restated from the resolved state, never accumulated from raw
events: a correction can move a sale to another window and a void can empty a
bucket, so each bucket is recomputed from the live rows that fall in it.
Revenue is summed exactly in decimal and rounded half-up to cents per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money, windows
from tillstream.functions.text import iso_timestamp
from tillstream.operators.resolve import latest_per_key, live_rows
from tillstream.schema import EVENT_COLUMNS, EVENT_TS, KEY, PRICE, QUANTITY, STORE

_REVENUE = "_revenue_cents"


def bucket_metrics(live: DataFrame, minutes: int = 5, ts_col: str = EVENT_TS) -> DataFrame:
    """Per (window_start, store_id): exact revenue in cents (decimal), units and sales.

    ``live`` holds one live row per key.  Rows without a time are left out;
    a null store is a group of its own.  Aggregation is partial on the map
    side, so a store holding a large share of the sales is pre-summed per
    task before the shuffle.
    """
    ntz = windows.is_ntz(live, ts_col)
    rows = live.filter(F.col(ts_col).isNotNull()).select(
        windows.window_start(F.col(ts_col), minutes, ntz).alias("window_start"),
        F.col(STORE),
        F.col(QUANTITY),
        money.exact_amount(F.col(QUANTITY), F.col(PRICE)).alias("_amount"),
    )
    return rows.groupBy("window_start", STORE).agg(
        money.total_cents(F.col("_amount")).alias(_REVENUE),
        F.sum(QUANTITY).cast("bigint").alias("total_units"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def _publish(buckets: DataFrame, minutes: int) -> DataFrame:
    return buckets.select(
        "window_start",
        windows.window_end(F.col("window_start"), minutes).alias("window_end"),
        STORE,
        F.col(_REVENUE).cast("double").alias("total_revenue"),
        "total_units",
        "transaction_count",
    )


def windowed_sales_metrics(live: DataFrame, minutes: int = 5, ts_col: str = EVENT_TS) -> DataFrame:
    """Revenue, units and sale count per store and tumbling window of live rows."""
    return _publish(bucket_metrics(live, minutes, ts_col), minutes)


def live_for_metrics(changes: DataFrame) -> DataFrame:
    """Live winners of a change log (all ten columns take part in breaking exact ties)."""
    return live_rows(latest_per_key(changes.select(*EVENT_COLUMNS)))


def metrics_from_changes(changes: DataFrame, minutes: int = 5) -> DataFrame:
    """Resolve a change log and compute its windowed store metrics."""
    return windowed_sales_metrics(live_for_metrics(changes), minutes)


def daily_store_sales(live: DataFrame, ts_col: str = EVENT_TS) -> DataFrame:
    """Revenue, units and sale count per store and calendar day of the sale time."""
    rows = live.filter(F.col(ts_col).isNotNull()).select(
        F.to_date(F.col(ts_col)).alias("sale_date"),
        F.col(STORE),
        F.col(QUANTITY),
        money.exact_amount(F.col(QUANTITY), F.col(PRICE)).alias("_amount"),
    )
    return rows.groupBy("sale_date", STORE).agg(
        money.total_double(F.col("_amount")).alias("total_revenue"),
        F.sum(QUANTITY).cast("bigint").alias("total_units"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def metrics_totals(metrics: DataFrame) -> DataFrame:
    """One row: number of metrics rows, their revenue and units; zeros when empty."""
    revenue = F.col("total_revenue").cast(money.CENTS_TYPE)
    return metrics.agg(
        F.count(F.lit(1)).alias("metric_rows"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast("double").alias("total_revenue"),
        F.coalesce(F.sum("total_units"), F.lit(0)).cast("bigint").alias("total_units"),
    )


def metrics_order() -> list:
    """Report order of metrics rows: window start, then store (a null store last)."""
    return [F.col("window_start").asc(), F.col(STORE).asc_nulls_last()]


def metrics_ordered(metrics: DataFrame) -> DataFrame:
    """Metrics sorted by window start, then store."""
    return metrics.orderBy(*metrics_order())


def first_windows(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` metrics rows in report order (a top-n, planned without a full sort)."""
    return metrics.orderBy(*metrics_order()).limit(n)


def top_windows_by_revenue(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` store windows with the highest revenue, ties in report order, ranked 1..k."""
    order = [F.col("total_revenue").desc_nulls_last()] + metrics_order()
    top = metrics.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so numbering them in one partition is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def metrics_display_rows(metrics: DataFrame) -> DataFrame:
    """Metrics rendered for a report: ISO window bounds and revenue as currency text."""
    return metrics.select(
        iso_timestamp(F.col("window_start")).alias("window_start_iso"),
        iso_timestamp(F.col("window_end")).alias("window_end_iso"),
        STORE,
        F.when(F.col("total_revenue").isNull(), F.lit(None).cast("string"))
        .otherwise(money.format_currency(F.col("total_revenue")))
        .alias("revenue_text"),
        "total_units",
        "transaction_count",
    )


def live_line_revenue(live: DataFrame) -> DataFrame:
    """Revenue of each live sale line, half-up to cents from the exact product."""
    return live.select(
        KEY,
        STORE,
        QUANTITY,
        PRICE,
        money.line_revenue(F.col(QUANTITY), F.col(PRICE)).alias("line_revenue"),
    )


def restatement_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Buckets whose metrics differ between two metrics tables (from :func:`bucket_metrics`).

    ``change`` is ``added``, ``removed`` or ``changed``; before and after values
    are null where the bucket is absent.  A null store is matched as a value.
    """
    b = before.select(
        "window_start",
        F.col(STORE).alias("_store_b"),
        F.col(_REVENUE).alias("_rev_b"),
        F.col("total_units").alias("units_before"),
        F.col("transaction_count").alias("count_before"),
    )
    a = after.select(
        F.col("window_start").alias("_ws_a"),
        F.col(STORE).alias("_store_a"),
        F.col(_REVENUE).alias("_rev_a"),
        F.col("total_units").alias("units_after"),
        F.col("transaction_count").alias("count_after"),
    )
    cond = (F.col("window_start") == F.col("_ws_a")) & F.col("_store_b").eqNullSafe(F.col("_store_a"))
    j = b.join(a, cond, "full_outer")
    present_b = F.col("count_before").isNotNull()
    present_a = F.col("count_after").isNotNull()
    same = (
        F.col("_rev_b").eqNullSafe(F.col("_rev_a"))
        & F.col("units_before").eqNullSafe(F.col("units_after"))
        & (F.col("count_before") == F.col("count_after"))
    )
    return j.filter(~(present_b & present_a & same)).select(
        F.coalesce(F.col("window_start"), F.col("_ws_a")).alias("window_start"),
        F.when(present_b, F.col("_store_b")).otherwise(F.col("_store_a")).alias(STORE),
        F.when(~present_a, F.lit("removed"))
        .when(~present_b, F.lit("added"))
        .otherwise(F.lit("changed"))
        .alias("change"),
        F.col("_rev_b").cast("double").alias("revenue_before"),
        F.col("_rev_a").cast("double").alias("revenue_after"),
        "units_before",
        "units_after",
        "count_before",
        "count_after",
    )


def signed_sums(live: DataFrame, sign: int | Column = 1, minutes: int = 5) -> DataFrame:
    """What live rows add to their store windows (or take away, where ``sign`` is -1), exactly."""
    ntz = windows.is_ntz(live, EVENT_TS)
    amount = money.exact_amount(F.col(QUANTITY), F.col(PRICE), sign)
    present = lambda value: value.isNotNull().cast("long") * sign
    return live.filter(F.col(EVENT_TS).isNotNull()).select(
        windows.window_start(F.col(EVENT_TS), minutes, ntz).alias("window_start"),
        STORE,
        F.lit(None).cast("double").alias("total_revenue"),
        *(amount[part].alias(f"_{part}") for part in money.PARTS),
        present(amount).alias("_amounts"),
        (F.col(QUANTITY).cast("long") * sign).alias("_units"),
        present(F.col(QUANTITY)).alias("_quantities"),
        F.lit(sign).cast("long").alias("transaction_count"),
    )


def metrics_from_sums(sums: DataFrame, minutes: int = 5) -> DataFrame:
    """Store metrics from rows of :func:`signed_sums` or of an earlier result of this function.

    The exact sums stay in the table beside the published columns, so that the
    next changes can be added to them. Windows without sales disappear. A
    window that nothing was added to keeps its revenue, which saves rounding
    the whole table again for a few changes.
    """
    parts = ["_whole", "_fraction", "_amounts", "_units", "_quantities", "transaction_count"]
    kept = F.when(F.count(F.lit(1)) == 1, F.max("total_revenue")).alias("_kept")
    total = sums.groupBy("window_start", STORE).agg(*(F.sum(c).alias(c) for c in parts), kept).filter("transaction_count > 0")
    revenue = F.coalesce("_kept", money.in_cents(F.col("_whole"), F.col("_fraction")).cast("double"))
    return total.select(
        "window_start",
        windows.window_end(F.col("window_start"), minutes).alias("window_end"),
        STORE,
        F.when(F.col("_amounts") > 0, revenue).alias("total_revenue"),
        F.when(F.col("_quantities") > 0, F.col("_units")).alias("total_units"),
        *("transaction_count", "_whole", "_fraction", "_amounts", "_units", "_quantities"),
    )


def hourly_store_profile(live: DataFrame, ts_col: str = EVENT_TS) -> DataFrame:
    """Per store and hour of the day (0-23, wall clock), over all days: revenue, units, sales."""
    rows = live.filter(F.col(ts_col).isNotNull()).select(
        F.col(STORE),
        F.hour(F.col(ts_col)).alias("hour_of_day"),
        F.col(QUANTITY),
        money.exact_amount(F.col(QUANTITY), F.col(PRICE)).alias("_amount"),
    )
    return rows.groupBy(STORE, "hour_of_day").agg(
        money.total_double(F.col("_amount")).alias("total_revenue"),
        F.sum(QUANTITY).cast("bigint").alias("total_units"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
