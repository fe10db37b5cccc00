"""How each sale's row in the state changed over time, and what that did to revenue.

A stored row and the changes after it are ranked once per key by the winner
order. A change becomes current when it arrives if it outranks everything that
arrived before it; all others never show in the state.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions import money, windows
from tillstream.operators.resolve import is_void, valid_changes
from tillstream.operators.sales import first_arrived_order
from tillstream.schema import ARRIVAL_TS, EVENT_COLUMNS, KEY, PRICE, QUANTITY, STATE_COLUMNS, STORE

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def _in_time() -> WindowSpec:
    return Window.partitionBy(KEY).orderBy(F.col(VALID_FROM).asc_nulls_first())


def winning_versions(changes: DataFrame, state: DataFrame, since: Column) -> DataFrame:
    """Each key's winner at every value of ``since`` that brought a new one.

    ``since`` is computed from ``arrival_ts``; it becomes ``valid_from`` and is
    null for a row of ``state``, which precedes all changes.
    """
    stored = state.select(*EVENT_COLUMNS)
    rows = valid_changes(changes).select(*EVENT_COLUMNS, ARRIVAL_TS).unionByName(stored, allowMissingColumns=True)
    best_first = Window.partitionBy(KEY).orderBy(*first_arrived_order(rows.columns))
    ranked = rows.withColumn(VALID_FROM, since).withColumn("_rank", F.row_number().over(best_first))
    # The default frame takes in all rows of the same time, so only the best of them can equal its minimum.
    return ranked.withColumn("_best", F.min("_rank").over(_in_time())).filter("_rank = _best").select(VALID_FROM, *STATE_COLUMNS)


def sale_versions(changes: DataFrame, state: DataFrame) -> DataFrame:
    """Every row that was ever current for its key, voids included, with the time span in which it was."""
    versions = winning_versions(changes, state, F.col(ARRIVAL_TS))
    columns = [c for c in STATE_COLUMNS if c != KEY]
    return versions.withColumn(VALID_TO, F.lead(VALID_FROM).over(_in_time())).select(KEY, VALID_FROM, VALID_TO, *columns)


def current_at(versions: DataFrame, at: datetime) -> DataFrame:
    """The versions that were current at an instant, one per key known by then."""
    begun = F.col(VALID_FROM).isNull() | (F.col(VALID_FROM) <= F.lit(at))
    return versions.filter(begun & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.lit(at))))


def ledger_entries(changes: DataFrame, state: DataFrame) -> DataFrame:
    """What each UTC date of arrival added to every store's revenue, as sales, corrections and voids.

    A correction takes the old revenue from the store it was booked for and
    adds the new revenue to the store it names now. The revenue of ``state``
    plus all amounts is the revenue after the last change.
    """
    versions = winning_versions(changes, state, windows.utc_date(F.col(ARRIVAL_TS)))
    amount = money.exact_amount(F.col(QUANTITY), F.col(PRICE))
    cents = F.coalesce(money.in_cents(amount["whole"], amount["fraction"]), F.lit(0).cast(money.CENTS_TYPE))
    sale = F.when(~is_void(), F.struct(F.col(STORE), cents.alias("amount")))
    booked = versions.select(KEY, F.col(VALID_FROM), sale.alias("new")).withColumn("old", F.lag("new").over(_in_time()))
    side = lambda store, value: F.struct(store.alias(STORE), value.cast(money.CENTS_TYPE).alias("amount"))
    old, new = F.col("old"), F.col("new")
    entry = F.when(old.isNull(), "sale").when(new.isNull(), "void").otherwise("correction")
    plus, minus = side(new[STORE], new["amount"]), side(old[STORE], -old["amount"])
    sides = (
        F.when(old.isNull(), F.array(plus))
        .when(new.isNull(), F.array(minus))
        .when(old[STORE].eqNullSafe(new[STORE]), F.array(side(new[STORE], new["amount"] - old["amount"])))
        .otherwise(F.array(minus, plus))
    )
    changed = booked.filter(F.col(VALID_FROM).isNotNull() & (old.isNotNull() | new.isNotNull()))
    lines = changed.select(F.col(VALID_FROM).alias("posting_date"), entry.alias("entry"), F.explode(sides).alias("side"))
    return lines.groupBy("posting_date", F.col(f"side.{STORE}").alias(STORE), "entry").agg(
        F.sum("side.amount").cast("double").alias("amount"), F.count(F.lit(1)).alias("transactions")
    )
