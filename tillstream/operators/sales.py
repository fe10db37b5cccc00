"""Sales reports over a change log that also use when each change arrived.

Each report first picks winners per key (or per key and day), limited before
the shuffle, and sums before it groups, so neither a much-changed sale nor a
store with a large share of all sales ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money, windows
from tillstream.operators.resolve import is_void, live_rows, newest_first, pick_one_per_key, valid_changes
from tillstream.schema import ARRIVAL_TS, DELETE, EVENT_TS, KEY, OP, PRICE, QUANTITY, STORE

PRODUCT = "product_id"


def first_arrived_order(columns: list[str]) -> list[Column]:
    """Winner order in which, of several deliveries of one event, the earliest wins."""
    sequence, event, *ties = newest_first(columns)
    return [sequence, event, F.col(ARRIVAL_TS).asc_nulls_first(), *ties]


def delivered_winners(changes: DataFrame) -> DataFrame:
    """Each key's winning change, voids included, from its earliest delivery."""
    valid = valid_changes(changes)
    return pick_one_per_key(valid, first_arrived_order(valid.columns))


def top_products_by_store(changes: DataFrame, k: int = 5) -> DataFrame:
    """Each store's ``k`` products with the highest revenue over the live sales, ranked from 1.

    A missing store is a group of its own; sales without a product are left out.
    """
    sold = live_rows(delivered_winners(changes)).filter(F.col(PRODUCT).isNotNull())
    products = sold.groupBy(STORE, PRODUCT).agg(
        money.total_double(money.exact_amount(F.col(QUANTITY), F.col(PRICE))).alias("total_revenue"),
        F.sum(QUANTITY).cast("bigint").alias("total_units"),
    )
    best = Window.partitionBy(STORE).orderBy(F.col("total_revenue").desc_nulls_last(), PRODUCT)
    ranked = products.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select(STORE, "rank", PRODUCT, "total_revenue", "total_units")


def missed_voids(changes: DataFrame) -> DataFrame:
    """Live sales whose newest change is a misspelled void (``delete``, ``DELETE ``), and their revenue."""
    winners = delivered_winners(changes)
    reads_void = F.upper(F.regexp_replace(OP, r"(?U)^\s+|\s+$", "")) == DELETE
    return winners.filter(~is_void() & reads_void).select(
        KEY, OP, EVENT_TS, STORE, money.line_revenue(F.col(QUANTITY), F.col(PRICE)).alias("revenue")
    )


def daily_close_restatement(changes: DataFrame) -> DataFrame:
    """Per store and sale date: revenue and sales as known when the day closed, and as known now.

    A day closes at the midnight UTC that ends it. Only a key's best change of
    each arrival day can be its winner at some midnight, so each key is first
    reduced to those. One of them counts at its own date's close if it had
    arrived by then and none that beats it had.
    """
    valid = valid_changes(changes).withColumn("_arrived", windows.utc_date(F.col(ARRIVAL_TS)))
    order = first_arrived_order(valid.columns)
    a_day = Window.partitionBy(KEY, "_arrived").orderBy(*order)
    daily = valid.withColumn("_r", F.row_number().over(a_day)).filter("_r = 1")
    better = Window.partitionBy(KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sales = live_rows(daily.withColumn("_beaten", F.min("_arrived").over(better))).filter(F.col(EVENT_TS).isNotNull())
    sale_date = F.to_date(EVENT_TS)
    counted = sales.select(
        sale_date.alias("sale_date"),
        STORE,
        money.exact_amount(F.col(QUANTITY), F.col(PRICE)).alias("_amount"),
        ((F.col("_arrived") <= sale_date) & (F.col("_beaten").isNull() | (F.col("_beaten") > sale_date))).alias("_closing"),
        F.col("_beaten").isNull().alias("_final"),
    ).filter("_closing or _final")
    revenue = lambda flag: money.total_double(F.when(F.col(flag), F.col("_amount")))
    return counted.groupBy("sale_date", STORE).agg(
        revenue("_closing").alias("closing_revenue"),
        revenue("_final").alias("final_revenue"),
        F.count_if("_closing").alias("closing_transactions"),
        F.count_if("_final").alias("final_transactions"),
    )


def longest_store_silence(changes: DataFrame) -> DataFrame:
    """Per store and date with two event times or more: the longest stretch between neighbouring ones.

    Times are compared within each minute first and then from minute to
    minute, so that a busy store's day is never sorted as a whole.
    """
    day, minute = [STORE, "event_date"], F.hour(EVENT_TS) * 60 + F.minute(EVENT_TS)
    times = changes.filter(F.col(STORE).isNotNull() & F.col(EVENT_TS).isNotNull()).select(
        STORE, F.to_date(EVENT_TS).alias("event_date"), minute.alias("_minute"), EVENT_TS
    )
    # The smallest of these is the longest gap, and of equal gaps the earliest.
    gap = lambda start, end: F.when(end.isNotNull(), F.struct((start - end).alias("back"), start.alias("start"), end.alias("end")))
    following = F.lead(EVENT_TS).over(Window.partitionBy(*day, "_minute").orderBy(EVENT_TS))
    minutes = (
        times.distinct()
        .withColumn("_gap", gap(F.col(EVENT_TS), following))
        .groupBy(*day, "_minute")
        .agg(F.min("_gap").alias("_inner"), F.min(EVENT_TS).alias("_first"), F.max(EVENT_TS).alias("_last"))
    )
    next_first = F.lead("_first").over(Window.partitionBy(*day).orderBy("_minute"))
    longest = minutes.withColumn("_outer", gap(F.col("_last"), next_first)).groupBy(*day).agg(
        F.array_min(F.array(F.min("_inner"), F.min("_outer"))).alias("_gap")
    )
    length = F.col("_gap.end") - F.col("_gap.start")
    part = lambda unit: F.extract(F.lit(unit), length)
    seconds = part("HOUR") * 3600 + part("MINUTE") * 60 + F.floor(part("SECOND"))
    return longest.filter(F.col("_gap").isNotNull()).select(
        "event_date",
        STORE,
        F.col("_gap.start").alias("silence_start"),
        F.col("_gap.end").alias("silence_end"),
        seconds.cast("bigint").alias("silence_seconds"),
    )
