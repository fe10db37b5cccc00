"""Version history, revenue ledger and journal audits on small cases worked out by hand. All rows are made up."""

from datetime import date, datetime, timezone

from tests.test_sales_reports import arrived, june, log, values
from tillstream.operators import journal, versions
from tillstream.plans import state_jobs


def state_row(spark, *rows):
    return log(spark, *((*row, None) for row in rows)).drop("arrival_ts")


def sale(event, key, op, seq, store, quantity, price, arrival=None):
    return (event, key, op, seq, june(1), store, "P1", quantity, price, *([arrival] if arrival else []))


def cases(spark):
    """One stored sale that is corrected, moved and voided; one new sale with a stale change and a redelivery."""
    state = state_row(spark, sale("E0", "T1", "INSERT", 1, "S1", 1, 10.0))
    changes = log(
        spark,
        sale("E0", "T1", "INSERT", 1, "S1", 1, 10.0, arrived(1)),  # delivered again: changes nothing
        sale("E1", "T1", "UPDATE", 2, "S1", 2, 10.0, arrived(2)),
        sale("E2", "T1", "UPDATE", 3, "S2", 2, 2.675, arrived(3)),
        sale("E3", "T1", "DELETE", 4, "S2", 2, 2.675, arrived(4)),
        sale("E5", "T2", "UPDATE", 2, None, 1, 2.675, arrived(2, 9)),
        sale("E4", "T2", "INSERT", 1, "S1", 1, 1.0, arrived(2, 10)),  # stale on arrival
        sale("E7", "T3", "UPDATE", 2, "S1", 1, 5.0, arrived(2)),
        sale("E6", "T3", "INSERT", 1, "S1", 1, 4.0, arrived(2)),  # at the same instant as a newer change
        sale("E8", None, "INSERT", 1, "S1", 1, 4.0, arrived(2)),
    )
    return changes, state


def test_only_rows_that_were_current_have_a_version(spark):
    history = versions.sale_versions(*cases(spark))
    spans = history.selectExpr("transaction_id", "event_id", "day(valid_from)", "day(valid_to)")
    assert values(spans) == [
        ("T1", "E0", None, 2), ("T1", "E1", 2, 3), ("T1", "E2", 3, 4), ("T1", "E3", 4, None), ("T2", "E5", 2, None), ("T3", "E7", 2, None),
    ]


def test_ledger_moves_revenue_between_stores(spark):
    entries = versions.ledger_entries(*cases(spark)).selectExpr("day(posting_date)", "store_id", "entry", "amount", "transactions")
    assert values(entries) == sorted(
        [
            (2, "S1", "correction", 10.0, 1),
            (2, "S1", "sale", 5.0, 1),
            (2, None, "sale", 2.68, 1),
            (3, "S1", "correction", -20.0, 1),
            (3, "S2", "correction", 5.35, 1),
            (4, "S2", "void", -5.35, 1),
        ],
        key=str,
    )


def test_past_sales_and_booked_dates_can_be_read_again(spark, scratch):
    changes, state = cases(spark)
    changes.write.parquet(f"{scratch}/pos_changes.parquet")
    state.write.parquet(f"{scratch}/pos_state.parquet")
    history = f"{scratch}/history"
    state_jobs.sale_version_history(spark, scratch, history)
    at = lambda day: values(state_jobs.live_sales_at(spark, history, datetime(2026, 6, day, 12, 30, tzinfo=timezone.utc)).select("event_id"))
    assert [at(1), at(2), at(4)] == [[("E0",)], [("E1",), ("E5",), ("E7",)], [("E5",), ("E7",)]]

    ledger = f"{scratch}/ledger"
    early = values(state_jobs.revenue_ledger(spark, scratch, ledger, until=date(2026, 6, 3)))
    assert {row[0].day for row in early} == {2}
    late = values(state_jobs.revenue_ledger(spark, scratch, ledger))
    assert late == values(versions.ledger_entries(changes, state)) == values(state_jobs.revenue_ledger(spark, scratch, ledger))


def entered(spark, *rows):
    return spark.createDataFrame(rows, "event_id string, store_id string, terminal_id string, cashier_id string, recorded_ts timestamp_ntz")


def test_lost_changes_are_named_and_counted(spark):
    changes = log(spark, sale("E1", "T1", "INSERT", 1, "S1", 1, 1.0, arrived(1)), sale("E1", "T1", "INSERT", 1, "S1", 1, 1.0, arrived(2)), sale("E2", "T2", None, 1, "S1", 1, 1.0, arrived(1)))
    compared = journal.compared_events(changes, entered(spark, ("E1", "S1", "R1", "C1", june(1)), ("E3", "S1", "R1", None, june(1, 13))))
    assert values(journal.missing_changes(compared)) == [
        ("E2", "journal", "T2", "S1", None, None, june(1)),
        ("E3", "log", None, "S1", "R1", None, june(1, 13)),
    ]
    assert values(journal.delivery_counts(compared)) == [("S1", "R1", date(2026, 6, 1), 2, 1, 1), ("S1", None, date(2026, 6, 1), 0, 1, 0)]


def test_clocks_and_voids_are_told_by_terminal_and_cashier(spark):
    changes = log(
        spark,
        sale("E1", "T1", "INSERT", 1, "S9", 1, 3.0, arrived(1)),  # shows 12:00, entered at 11:58
        sale("E2", "T2", "INSERT", 1, "S9", 1, 2.0, arrived(1)),  # entered at 12:01, in the same window
        sale("E3", "T2", "DELETE", 2, "S9", 2, 2.0, arrived(1)),  # entered three days later: a reset clock
        sale("E4", "T3", "DELETE", 1, "S9", 1, None, arrived(1)),  # in no journal
    )
    kept = entered(spark, ("E1", "S1", "R1", "C1", june(1, 11, 58)), ("E2", "S1", "R1", "C1", june(1, 12, 1)), ("E3", "S1", "R1", None, june(4)))
    assert values(journal.terminal_clock_audit(changes, kept)) == [("S1", "R1", 3, -60.0, 1, 1, 3.0)]
    assert values(journal.cashier_void_audit(changes, kept)) == sorted(
        [("S1", "C1", 1, 0, 0.0, 0.0, 0.5), ("S1", None, 1, 1, 4.0, 1.0, 0.5), (None, None, 1, 1, 0.0, 1.0, 1.0)], key=str
    )
