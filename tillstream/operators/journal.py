"""The stores' own journals beside the change log: lost changes, voiding cashiers, wrong clocks.

A journal holds one row per change that was entered, with the terminal, the
cashier and the time by the store's clock. Both tables are matched by event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money, windows
from tillstream.operators.resolve import is_void, live_rows
from tillstream.operators.sales import delivered_winners
from tillstream.schema import ARRIVAL_TS, EVENT_ID, EVENT_TS, KEY, PRICE, QUANTITY, STORE

TERMINAL, CASHIER, RECORDED_TS = "terminal_id", "cashier_id", "recorded_ts"
MICROS_PER_DAY = 86_400_000_000


def first_deliveries(changes: DataFrame, *columns: str) -> DataFrame:
    """Each event once, with ``columns`` from the row that arrived first."""
    first = F.min(F.struct(ARRIVAL_TS, *columns)).alias("first")
    return changes.groupBy(EVENT_ID).agg(first).select(EVENT_ID, *(f"first.{c}" for c in columns))


def compared_events(changes: DataFrame, journal: DataFrame) -> DataFrame:
    """How many events of each terminal and day both tables hold, and every event that only one holds.

    Matched events are summed into one row per terminal and day, without
    ``missing``. Each other event has a row of its own with ``missing`` filled.
    """
    received = first_deliveries(changes, KEY, STORE, EVENT_TS).select(EVENT_ID, F.struct(KEY, STORE, EVENT_TS).alias("received"))
    recorded = journal.select(EVENT_ID, F.struct(STORE, TERMINAL, CASHIER, RECORDED_TS).alias("recorded"))
    lost, unrecorded = F.col("received").isNull(), F.col("recorded").isNull()
    store = F.when(unrecorded, F.col(f"received.{STORE}")).otherwise(F.col(f"recorded.{STORE}"))
    changed_at = F.when(unrecorded, F.col(f"received.{EVENT_TS}")).otherwise(F.col(f"recorded.{RECORDED_TS}"))
    missing = F.struct(
        EVENT_ID,
        F.when(lost, "log").otherwise("journal").alias("missing_from"),
        F.col(f"received.{KEY}").alias(KEY),
        F.col(f"recorded.{CASHIER}").alias(CASHIER),
        changed_at.alias("changed_at"),
    )
    both = received.join(recorded, EVENT_ID, "full_outer")
    place = [store.alias(STORE), F.col(f"recorded.{TERMINAL}").alias(TERMINAL), F.to_date(changed_at).alias("day")]
    return both.groupBy(*place, F.when(lost | unrecorded, missing).alias("missing")).agg(F.count(F.lit(1)).alias("events"))


def missing_changes(compared: DataFrame) -> DataFrame:
    """One row per event that only the journal or only the log holds."""
    columns = [EVENT_ID, "missing.missing_from", f"missing.{KEY}", STORE, TERMINAL, f"missing.{CASHIER}", "missing.changed_at"]
    return compared.filter(F.col("missing").isNotNull()).select(f"missing.{EVENT_ID}", *columns[1:])


def delivery_counts(compared: DataFrame) -> DataFrame:
    """Per terminal and day: changes recorded in the journal, received in the log, and recorded but not received.

    Changes without a journal row are counted under no terminal.
    """
    source = F.coalesce("missing.missing_from", F.lit("none"))
    events = lambda counted: F.coalesce(F.sum(F.when(counted, F.col("events"))), F.lit(0))
    return compared.groupBy(STORE, TERMINAL, "day").agg(
        events(source != "journal").alias("recorded"), events(source != "log").alias("received"), events(source == "log").alias("missing")
    )


def cashier_void_audit(changes: DataFrame, journal: DataFrame) -> DataFrame:
    """Per store and cashier who entered the newest change: sales, voids, their revenue and rate, and the store's rate."""
    entered = journal.select(EVENT_ID, STORE, CASHIER)
    sales = delivered_winners(changes).select(EVENT_ID, QUANTITY, PRICE, is_void().alias("void")).join(entered, EVENT_ID, "left")
    voided = F.when(F.col("void"), money.exact_amount(F.col(QUANTITY), F.col(PRICE)))
    cashiers = sales.groupBy(STORE, CASHIER).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("void").alias("voids"),
        F.coalesce(money.total_double(voided), F.lit(0.0)).alias("voided_revenue"),
    )
    in_store = Window.partitionBy(STORE)
    return cashiers.withColumn("void_rate", F.col("voids") / F.col("transactions")).withColumn(
        "store_void_rate", F.sum("voids").over(in_store) / F.sum("transactions").over(in_store)
    )


def terminal_clock_audit(changes: DataFrame, journal: DataFrame, minutes: int = 5) -> DataFrame:
    """Per terminal: how far its clock is off, its resets, and live sales that it put into a wrong window.

    A clock that shows a time more than a day before the store's counts as
    reset. Events and live sales go through one join with the journal. The
    exact median holds one terminal's different offsets in memory.
    """
    events = first_deliveries(changes, EVENT_TS)
    sold = live_rows(delivered_winners(changes)).select(EVENT_ID, EVENT_TS, F.struct(QUANTITY, PRICE).alias("sale"))
    timed = events.unionByName(sold, allowMissingColumns=True).filter(F.col(EVENT_TS).isNotNull())
    shown, recorded = (windows.epoch_micros(F.col(ts), ntz=True) for ts in (EVENT_TS, RECORDED_TS))
    window = lambda micros: F.floor(micros / F.lit(minutes * windows.MICROS_PER_MINUTE))
    rows = timed.join(journal.select(EVENT_ID, STORE, TERMINAL, RECORDED_TS), EVENT_ID).select(
        STORE,
        TERMINAL,
        F.when(F.col("sale").isNull(), shown - recorded).alias("offset"),
        F.when(window(shown) != window(recorded), F.col("sale")).alias("misplaced"),
    )
    amount: Column = money.exact_amount(F.col("misplaced")[QUANTITY], F.col("misplaced")[PRICE])
    return rows.groupBy(STORE, TERMINAL).agg(
        F.count("offset").alias("changes"),
        (F.percentile("offset", F.lit(0.5)) / 1_000_000).alias("median_offset_seconds"),
        F.count_if(F.col("offset") < -MICROS_PER_DAY).alias("resets"),
        F.count("misplaced").alias("misplaced_sales"),
        F.coalesce(money.total_double(amount), F.lit(0.0)).alias("misplaced_revenue"),
    )
