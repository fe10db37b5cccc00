"""Forecast the units that each store will sell of each product, from sales known by a given day."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.resolve import live_rows
from tillstream.operators.sales import PRODUCT, delivered_winners
from tillstream.schema import ARRIVAL_TS, EVENT_TS, QUANTITY, STORE


def sold_units(changes: DataFrame) -> DataFrame:
    """Live sales that name a store, a product, a time and a quantity."""
    sales = live_rows(delivered_winners(changes)).select(STORE, PRODUCT, F.to_date(EVENT_TS).alias("day"), QUANTITY)
    return sales.dropna()


def replenishment_forecast(changes: DataFrame, start: date, history_days: int = 28, prior_days: int = 28) -> DataFrame:
    """Units of the week before ``start``, of the week from ``start`` on, and what was to be expected for the latter.

    The forecast knows only changes that had arrived when ``start`` began. It
    is the average of up to ``history_days``, drawn towards what the store's
    and the product's totals suggest, which counts like ``prior_days`` more
    days. A product that a store rarely sells thus gets a steady small figure.
    """
    midnight = datetime.combine(start, time(), timezone.utc)
    known = sold_units(changes.filter(F.col(ARRIVAL_TS) < F.lit(midnight))).filter(F.col("day") < F.lit(start))
    later = sold_units(changes).filter(F.col("day").between(F.lit(start), F.lit(start + timedelta(days=6))))
    since = lambda days: F.lit(start - timedelta(days=days))
    units = lambda counted: F.coalesce(F.sum(F.when(counted, F.col(QUANTITY))), F.lit(0))
    is_known, recent = F.col("known"), F.col("day") >= since(history_days)
    pairs = (
        known.withColumn("known", F.lit(True))
        .unionByName(later.withColumn("known", F.lit(False)))
        .groupBy(STORE, PRODUCT)
        .agg(
            F.bool_or("known").alias("known"),
            units(is_known & (F.col("day") >= since(7))).alias("previous_units"),
            units(~is_known).alias("actual_units"),
            units(is_known & recent).alias("recent_units"),
            F.min(F.when(is_known & recent, F.col("day"))).alias("first_day"),
        )
        .filter("known")
    )
    # Days for which there are sales at all, and the units sold in them by everyone.
    days = F.datediff(F.lit(start), pairs.agg(F.min("first_day")).scalar())
    total = pairs.agg(F.sum("recent_units")).scalar()
    of = lambda column: F.sum("recent_units").over(Window.partitionBy(column))
    suggested = F.coalesce(F.try_divide(of(STORE) * of(PRODUCT).cast("double"), total), F.lit(0.0))
    a_day = (F.col("recent_units") + suggested * prior_days / days) / (days + prior_days)
    forecast = F.greatest(F.coalesce(7 * a_day, F.lit(0.0)), F.lit(0.0))
    return pairs.select(STORE, PRODUCT, "previous_units", "actual_units", forecast.alias("forecast_units"))
