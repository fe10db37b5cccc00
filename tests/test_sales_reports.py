"""Reports that depend on when changes arrive, on small cases worked out by hand. All rows are made up."""

from datetime import date, datetime, timezone

from pyspark.sql import types as T

from tillstream.operators import merge, sales
from tillstream.schema import EVENT_SCHEMA

CHANGES = T.StructType([*EVENT_SCHEMA.fields, T.StructField("arrival_ts", T.TimestampType())])


def june(day, hour=12, minute=0, second=0, micro=0):
    return datetime(2026, 6, day, hour, minute, second, micro)


def arrived(day, hour=12):
    return datetime(2026, 6, day, hour, 30, tzinfo=timezone.utc)


def log(spark, *rows):
    """rows: (event_id, key, op, seq, event_ts, store, product, quantity, price, arrival)."""
    return spark.createDataFrame([(*row[:9], "card", row[9]) for row in rows], CHANGES)


def values(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_top_products_break_ties_by_product_and_drop_voids(spark):
    changes = log(
        spark,
        ("E1", "T1", "INSERT", 1, june(1), "S1", "P2", 2, 1.25, arrived(1)),
        ("E2", "T2", "INSERT", 1, None, "S1", "P1", 1, 2.5, arrived(1)),
        ("E3", "T3", "INSERT", 1, june(1), "S1", "P3", 9, 9.0, arrived(1)),
        ("E4", "T3", "DELETE", 2, june(1), "S1", "P3", 9, 9.0, arrived(1)),
        ("E5", "T4", "INSERT", 1, june(1), "S1", "P4", None, 9.0, arrived(1)),
        ("E6", "T5", "INSERT", 1, june(1), None, "P4", 1, 2.675, arrived(1)),
        ("E7", "T6", "INSERT", 1, june(1), "S1", None, 1, 99.0, arrived(1)),
    )
    top = values(sales.top_products_by_store(changes, k=2))
    assert top == [("S1", 1, "P1", 2.5, 1), ("S1", 2, "P2", 2.5, 2), (None, 1, "P4", 2.68, 1)]


def test_only_a_misspelled_newest_void_is_missed(spark):
    sale = lambda event, key, op, seq: (event, key, op, seq, june(1), "S1", "P1", 2, 1.5, arrived(1))
    rows = [sale("E1", "T1", "INSERT", 1), sale("E2", "T1", "delete ", 2), sale("E3", "T2", "Delete", 1), sale("E4", "T2", "UPDATE", 2)]
    changes = log(spark, *rows, sale("E5", "T3", "DELETE", 1), sale("E6", "T4", "DELETED", 1))
    assert values(sales.missed_voids(changes)) == [("T1", "delete ", june(1), "S1", 3.0)]


def test_a_day_closes_at_midnight_with_what_had_arrived(spark):
    changes = log(
        spark,
        ("E1", "T1", "INSERT", 1, june(1), "S1", "P1", 1, 10.0, arrived(1)),
        ("E2", "T1", "UPDATE", 2, june(1), "S1", "P1", 3, 10.0, arrived(2)),  # corrected the day after
        ("E3", "T2", "INSERT", 1, june(1, 23), "S1", "P1", 1, 5.0, arrived(3)),  # came late
        ("E4", "T3", "INSERT", 1, june(1), "S1", "P1", 1, 7.0, arrived(1)),
        ("E5", "T3", "DELETE", 2, june(1), "S1", "P1", 1, 7.0, arrived(1, 13)),  # voided before the close
        ("E6", "T4", "INSERT", 1, june(2), "S1", "P1", 1, None, arrived(2)),
        ("E7", "T5", "INSERT", 1, june(2), "S2", "P1", 1, 2.0, arrived(2)),
        ("E8", "T5", "UPDATE", 2, june(3), "S2", "P1", 1, 2.0, arrived(4)),  # moved to another day
    )
    assert values(sales.daily_close_restatement(changes)) == sorted(
        [
            (date(2026, 6, 1), "S1", 10.0, 35.0, 1, 2),
            (date(2026, 6, 2), "S1", None, None, 1, 1),
            (date(2026, 6, 2), "S2", 2.0, None, 1, 0),
            (date(2026, 6, 3), "S2", None, 2.0, 0, 1),
        ],
        key=str,
    )


def test_the_first_of_equally_long_silences_counts(spark):
    times = [june(1, 8), june(1, 8, 0, 0, 1), june(1, 10), june(1, 10), june(1, 12, 0, 0, 0), june(2, 0), june(3, 7, 1), june(3, 7, 1, 30, 900_000)]
    changes = log(spark, *((f"E{i}", None, None, None, at, "S1", None, None, None, arrived(4)) for i, at in enumerate(times)))
    assert values(sales.longest_store_silence(changes)) == [
        (date(2026, 6, 1), "S1", june(1, 10), june(1, 12), 7200),
        (date(2026, 6, 3), "S1", june(3, 7, 1), june(3, 7, 1, 30, 900_000), 30),
    ]


def test_folding_keeps_the_best_row_and_counts_copies(spark):
    row = lambda event, key, op, seq, quantity: (event, key, op, seq, june(1), "S1", "P1", quantity, 1.0, None)
    base = log(spark, row("E1", "T1", "INSERT", 2, 1), row("E2", "T2", "INSERT", 1, 1)).drop("arrival_ts")
    history = log(spark, row("E1", "T1", "INSERT", 2, 9), row("E0", "T1", "UPDATE", 1, 8), row("E3", "T3", "DELETE", 4, 1), row("E3", "T3", "DELETE", 4, 1))
    history = history.drop("arrival_ts").selectExpr("*", "bigint(op_seq) as batch_id")
    folded = merge.fold_history(base, history).select("transaction_id", "event_id", "op", "quantity", "history_rows")
    assert values(folded) == [("T1", "E1", "INSERT", 1, 2), ("T2", "E2", "INSERT", 1, 0), ("T3", "E3", "DELETE", 1, 2)]
