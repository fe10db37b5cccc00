"""The replenishment forecast on small made-up sales."""

from datetime import date

import pytest

from tests.test_sales_reports import arrived, june, log, values
from tillstream.operators.forecast import replenishment_forecast


def sold(event, day, store, product, quantity, arrival):
    return (event, event, "INSERT", 1, june(day), store, product, quantity, 1.0, arrived(arrival))


def test_forecast_uses_only_what_had_arrived(spark):
    early = [sold("E1", 1, "S1", "P1", 4, 1), sold("E2", 9, "S1", "P1", 6, 9), sold("E3", 9, "S2", "P2", 10, 9)]
    late = [sold("E4", 9, "S1", "P1", 50, 12), sold("E5", 12, "S1", "P1", 3, 12), sold("E6", 12, "S2", "P1", 7, 12)]
    run = lambda rows: values(replenishment_forecast(log(spark, *rows), date(2026, 6, 11), prior_days=10))
    # Ten days are known. Of all 20 units, S1 and P1 have half each, so 5 are suggested beside the 10 sold.
    assert run(early + late) == [("S1", "P1", 6, 3, pytest.approx(7 * (10 + 5) / 20)), ("S2", "P2", 10, 0, pytest.approx(7 * (10 + 5) / 20))]
    assert [row[4] for row in run(early)] == [row[4] for row in run(early + late)]


def test_old_sales_alone_forecast_nothing(spark):
    rows = [sold("E1", 1, "S1", "P1", 4, 1)]
    assert values(replenishment_forecast(log(spark, *rows), date(2026, 7, 20))) == [("S1", "P1", 0, 0, 0.0)]
    assert values(replenishment_forecast(log(spark, *rows), date(2026, 5, 1))) == []
