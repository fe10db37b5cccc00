"""Example cases for resolution, windows, metrics and merges, with edge cases.

All inputs are small frames built here; keys, stores and times are made up.
"""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute
from tillstream.functions import money, windows
from tillstream.operators import audit, merge, metrics, resolve, summary
from tillstream.schema import EVENT_SCHEMA

D = datetime(2026, 6, 1)


def at(h, m, s=0):
    return datetime(2026, 6, 1, h, m, s)


def changes(spark, rows):
    """rows: (event_id, key, op, seq, ts, store, qty, price)."""
    full = [(e, k, op, seq, ts, st, "P1", q, p, "card") for (e, k, op, seq, ts, st, q, p) in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def live(spark, rows):
    return resolve.resolve_current_state(changes(spark, rows))


def by_key(df):
    return {r["transaction_id"]: r for r in df.collect()}


# Resolution

# Made-up sales: the changes of each (operation, sequence, event, quantity) and the quantity left of it.
SALES = {
    "never touched again": ([("INSERT", 4, "m", 11)], 11),
    "an unknown operation is an upsert": ([("INSERT", 1, "m", 11), ("REFUND?", 8, "n", 13)], 13),
    "void last": ([("UPDATE", 6, "m", 17), ("DELETE", 9, "n", 17)], None),
    "void older than the correction": ([("DELETE", 2, "m", 19), ("UPDATE", 3, "n", 23)], 23),
    "void spelled with a space": ([("INSERT", 1, "m", 29), ("DELETE ", 2, "n", 31)], 31),
    "void in lower case": ([("INSERT", 1, "m", 29), ("delete", 2, "n", 37)], 37),
    "tie between a void and a sale": ([("DELETE", 5, "x", 41), ("UPDATE", 5, "k", 43)], 43),
    "tie with a nameless event": ([("UPDATE", 5, None, 47), ("UPDATE", 5, "z", 53)], 53),
    "negative sequence": ([("INSERT", -7, "m", 59), ("UPDATE", -3, "n", 61)], 61),
    "no sequence": ([("UPDATE", None, "a", 67), ("INSERT", 0, "b", 71)], 71),
    "no operation": ([(None, 99, "a", 73), ("INSERT", 1, "b", 79)], 79),
    "only an invalid change": ([(None, 1, "a", 83)], None),
}


@pytest.mark.parametrize("newest_first", [False, True])
def test_what_is_left_of_each_sale(spark, newest_first):
    rows = [(event, sale, op, seq, at(17, 20), "S7", quantity, 0.99) for sale, (log, _) in SALES.items() for op, seq, event, quantity in log]
    left = {sale: row["quantity"] for sale, row in by_key(live(spark, rows[::-1] if newest_first else rows)).items()}
    assert left == {sale: quantity for sale, (_, quantity) in SALES.items() if quantity is not None}
    counts = summary.cdc_summary(changes(spark, rows)).first()
    assert (counts["events"], counts["rejected"], counts["live_keys"]) == (len(rows), 3, len(left))


# Windows


@pytest.mark.parametrize(
    "ts, minutes, start",
    [
        (at(17, 33, 1), 5, at(17, 30)),
        (at(23, 55), 5, at(23, 55)),
        (datetime(1969, 12, 31, 23, 58), 5, datetime(1969, 12, 31, 23, 55)),
        (at(9, 7, 42), 7, at(9, 7)),
    ],
)
def test_window_start(spark, ts, minutes, start):
    df = spark.createDataFrame([(ts,)], "event_ts timestamp_ntz")
    r = windows.with_window(df, "event_ts", minutes).first()
    assert r["window_start"] == start
    assert (r["window_end"] - r["window_start"]).total_seconds() == minutes * 60


def test_window_keeps_null_time(spark):
    df = spark.createDataFrame([(None,)], "event_ts timestamp_ntz")
    r = windows.with_window(df).first()
    assert r["window_start"] is None and r["window_end"] is None


# Metrics


def metric_rows(spark, rows, minutes=5):
    return sorted(metrics.metrics_from_changes(changes(spark, rows), minutes).collect(),
                  key=lambda r: (r["window_start"], r["store_id"]))


def test_windows_add_up_what_is_left(spark):
    # Made-up sales of two stores around quarter past five; one is corrected, one moves to another store.
    rows = [
        ("a1", "A", "INSERT", 1, at(17, 15), "north", 3, 4.2),
        ("a2", "A", "UPDATE", 2, at(17, 19, 59), "north", 4, 4.2),
        ("b1", "B", "INSERT", 1, at(17, 16), "north", 10, 0.05),
        ("c1", "C", "INSERT", 1, at(17, 14, 59), "north", 1, 7.0),
        ("d1", "D", "INSERT", 1, at(17, 15), "north", 6, 1.1),
        ("d2", "D", "UPDATE", 2, at(17, 17), "south", 6, 1.1),
        ("e1", "E", "INSERT", 1, at(17, 15), None, 2, 3.3),
    ]
    found = metrics.metrics_from_changes(changes(spark, rows), 15).collect()
    values = {(r["window_start"], r["store_id"]): (r["total_revenue"], r["total_units"], r["transaction_count"]) for r in found}
    assert values == {
        (at(17, 0), "north"): (7.0, 1, 1),
        (at(17, 15), "north"): (17.3, 14, 2),
        (at(17, 15), "south"): (6.6, 6, 1),
        (at(17, 15), None): (6.6, 2, 1),
    }


def test_exact_money(spark):
    m = metric_rows(spark, [(f"E{i}", f"T{i}", "INSERT", 1, at(9, 1), "S1", 1, 0.1) for i in range(3)])
    assert m[0]["total_revenue"] == 0.3
    m = metric_rows(spark, [("E1", "T1", "INSERT", 1, at(9, 1), "S1", 1, 2.675)])
    assert m[0]["total_revenue"] == 2.68
    m = metric_rows(spark, [("E1", "T1", "INSERT", 1, at(9, 1), "S1", 3, 7.550000000002)])
    assert m[0]["total_revenue"] == 22.65


def test_correction_moves_window(spark):
    m = metric_rows(spark, [("E1", "T1", "INSERT", 1, at(9, 4, 30), "S1", 1, 1.0),
                            ("E2", "T1", "UPDATE", 2, at(9, 5, 30), "S1", 1, 1.0)])
    assert [r["window_start"] for r in m] == [at(9, 5)]


def test_null_time_in_state_not_in_metrics(spark):
    rows = [("E1", "T1", "INSERT", 1, None, "S1", 1, 1.0)]
    assert len(live(spark, rows).collect()) == 1
    assert metric_rows(spark, rows) == []


def test_null_measures(spark):
    m = metric_rows(spark, [("E1", "T1", "INSERT", 1, at(9, 1), "S1", None, None)])
    assert m[0]["total_revenue"] is None and m[0]["total_units"] is None and m[0]["transaction_count"] == 1


def test_empty_log_totals(spark):
    empty = changes(spark, [])
    t = metrics.metrics_totals(metrics.metrics_from_changes(empty)).first()
    assert (t["metric_rows"], t["total_revenue"], t["total_units"]) == (0, 0.0, 0)
    s = summary.cdc_summary(empty).first()
    assert all(v == 0 for v in s.asDict().values())


def test_currency_text(spark):
    df = spark.createDataFrame([(at(9, 0), at(9, 5), "S1", 1234.5, 1, 1), (at(9, 0), at(9, 5), "S2", None, None, 1)],
                               "window_start timestamp_ntz, window_end timestamp_ntz, store_id string, "
                               "total_revenue double, total_units bigint, transaction_count bigint")
    got = {r["store_id"]: r for r in metrics.metrics_display_rows(df).collect()}
    assert got["S1"]["revenue_text"] == "$1,234.50" and got["S1"]["window_start_iso"] == "2026-06-01T09:00:00"
    assert got["S2"]["revenue_text"] is None


# Merges


def test_merge_by_sequence_keeps_tombstone_and_ignores_stale(spark):
    state = changes(spark, [("E2", "T1", "DELETE", 2, at(9, 2), "S1", 2, 1.0),
                            ("E5", "T2", "UPDATE", 3, at(9, 2), "S1", 7, 1.0)])
    batch = changes(spark, [("E1", "T1", "INSERT", 1, at(9, 1), "S1", 2, 1.0),
                            ("E4", "T2", "UPDATE", 2, at(9, 2), "S1", 1, 1.0),
                            ("E6", "T3", "DELETE", 1, at(9, 2), "S1", 1, 1.0)])
    snap = by_key(merge.merge_by_sequence(state, batch))
    assert snap["T1"]["op"] == "DELETE" and snap["T2"]["quantity"] == 7 and snap["T3"]["op"] == "DELETE"
    again = by_key(merge.merge_by_sequence(merge.merge_by_sequence(state, batch), batch))
    assert again == snap


def test_merge_by_arrival_later_batch_wins(spark):
    rows = changes(spark, [("E2", "T1", "UPDATE", 2, at(9, 2), "S1", 5, 1.0),
                           ("E1", "T1", "INSERT", 1, at(9, 1), "S1", 2, 1.0),
                           ("E3", "T2", "DELETE", 2, at(9, 2), "S1", 1, 1.0),
                           ("E4", "T2", "INSERT", 1, at(9, 1), "S1", 1, 1.0)])
    batched = rows.withColumn("b", F.when(F.col("event_id").isin("E2", "E3"), 0).otherwise(1))
    got = by_key(merge.merge_by_arrival(None, batched, "b"))
    assert got["T1"]["quantity"] == 2  # the late INSERT overwrote the correction
    assert got["T2"]["quantity"] == 1  # the void arrived first and was forgotten
    by_seq = by_key(merge.merge_by_sequence(None, rows).filter(~resolve.is_void()))
    assert by_seq["T1"]["quantity"] == 5 and "T2" not in by_seq


def test_merge_by_sequence_is_independent_of_batching(spark, small_dir):
    from tillstream.sources import tables

    log = tables.read_changes(spark, small_dir)
    whole = resolve.resolve_current_state(log.select(*EVENT_SCHEMA.names))
    state = None
    for b in range(3):
        part = log.filter(F.abs(F.xxhash64("event_id", "arrival_ts")) % 3 == b)
        state = merge.merge_by_sequence(state, part)
    got = sorted(tuple(r) for r in resolve.live_rows(state).select(*EVENT_SCHEMA.names).collect())
    want = sorted(tuple(r) for r in whole.collect())
    assert got == want


def test_wall_clock_windows_ignore_session_zone(spark):
    # Made-up times around a daylight-saving change in New York.
    times = [datetime(2026, 3, 8, 1, 59, 59), datetime(2026, 3, 8, 3, 0, 1), datetime(2026, 6, 1, 9, 7, 42, 123456),
             datetime(1969, 12, 31, 23, 58), datetime(1900, 1, 1, 0, 3)]
    df = spark.createDataFrame([(t,) for t in times], "event_ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [tuple(r) for r in windows.with_window(df, "event_ts", 7).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = datetime(1970, 1, 1)
    for ts, start, end in got:
        micros = (ts - epoch) // __import__("datetime").timedelta(microseconds=1)
        want = epoch + __import__("datetime").timedelta(microseconds=micros - micros % (7 * 60_000_000))
        assert start == want and (end - start).total_seconds() == 420


def test_failfast_decoding_raises_on_bad_text(spark):
    from tillstream.sources import jsonl

    # Made-up lines: one event, one blank line and one junk line.
    rows = [("f", 1, '{"event_id": "E1", "transaction_id": "T1", "op": "INSERT", "op_seq": 1}'), ("f", 2, "  "), ("f", 3, "PING")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    assert jsonl.decode_lines(df, keep=["line_no"]).count() == 1
    with pytest.raises(Exception):
        jsonl.decode_lines(df, keep=["line_no"], mode="FAILFAST").collect()
    assert jsonl.decode_lines(df.filter("line_no < 3"), keep=["line_no"], mode="FAILFAST").count() == 1


def test_merge_into_needs_a_merge_capable_table(spark):
    # Parquet tables do not accept MERGE INTO; the call must fail loudly, not silently.
    df = changes(spark, [("E1", "T1", "INSERT", 1, at(9, 1), "S1", 2, 1.0)])
    spark.sql("CREATE TABLE IF NOT EXISTS merge_target_plain (x INT) USING parquet")
    try:
        with pytest.raises(Exception):
            merge.merge_into_table(df, "merge_target_plain")
    finally:
        spark.sql("DROP TABLE IF EXISTS merge_target_plain")


def test_number_in_order_spans_partitions(spark, tmp_path):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = audit.number_in_order(df.repartition(5), [F.col("v")], str(tmp_path / "n")).collect()
    assert sorted((r["v"], r["position"]) for r in got) == [(v, v + 1) for v in range(5000)]


def test_changes_of_one_hot_sale_are_spread(spark):
    # Made-up log: one sale has most of the changes.
    log = spark.range(0, 60_000, 1, 8).selectExpr(
        "concat('E', id) as event_id", "if(id % 10 < 8, 'hot', concat('T', id % 997)) as transaction_id", "'UPDATE' as op",
        "int(id) as op_seq", "timestamp_ntz'2026-06-01 09:00:00' as event_ts", "'S' as store_id", "'P' as product_id",
        "int(id % 7) as quantity", "1.5D as unit_price", "'card' as payment_type",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = audit.correction_audit(log).groupBy("transaction_id", F.spark_partition_id()).count().collect()
        hot = [r["count"] for r in tasks if r["transaction_id"] == "hot"]
        assert sum(r["count"] for r in tasks) == 60_000 and sum(hot) == 48_000 and max(hot) < 24_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def test_kafka_source_and_sink_name_the_missing_connector(spark):
    # No broker is contacted: without Spark's Kafka connector both calls must
    # fail up front with an error that names the missing source.
    from tillstream.sources import kafka

    with pytest.raises(Exception, match="(?i)kafka"):
        kafka.kafka_event_stream(spark, "broker:9092", "pos-events", starting_offsets="earliest")
    msgs = kafka.encode_messages(changes(spark, [("E1", "T1", "INSERT", 1, at(9, 1), "S1", 2, 1.0)]))
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka.publish(msgs, "broker:9092", "pos-events")


def test_large_prices_count_and_impossible_ones_stop_the_job(spark):
    # Made-up rows: prices far beyond any till, and an ordinary one.
    rows = [("E1", "T1", "INSERT", 1, at(9, 1), "S1", 1, 2.5e12), ("E2", "T2", "INSERT", 1, at(9, 2), "S1", 2, 1.25)]
    assert metric_rows(spark, rows)[0]["total_revenue"] == 2_500_000_000_002.5
    with pytest.raises(Exception, match="too large"):
        metric_rows(spark, [*rows, ("E3", "T3", "INSERT", 1, at(9, 2), "S1", 1, 1e20)])
    missing = metric_rows(spark, [*rows[1:], ("E3", "T3", "INSERT", 1, at(9, 2), "S1", 1, float("nan"))])
    assert missing[0]["total_revenue"] == 2.5


def test_revenue_is_exact_for_large_prices_and_long_fractions(spark):
    prices = [2.675, 2.6749999999999994, 0.1 + 0.2, 0.012345678901234567, 7.550000000002, 2e15, 123456789012.345, 4_000_000_000.005, -2.675, 1e-7, 0.0]
    rows = [(q, p) for p in prices for q in (1, 3, -2, 2_000_000_000, None)] + [(1, None), (1, float("nan"))]
    exact = lambda q, p: brute.cents(q * Decimal(repr(p)))
    lines = spark.createDataFrame(rows, "quantity int, unit_price double")
    found = lines.select("*", money.line_revenue(F.col("quantity"), F.col("unit_price")).alias("revenue")).collect()
    for q, p, revenue in found:
        assert revenue == (None if q is None or p is None or p != p else float(exact(q, p))), (q, p)
    for chosen in ([0, 1], [1] * 7, [2, 3, 5], [6, 7, 1], [8, 0, 8], [8, 1], [9] * 50_001):
        total = brute.cents(sum(Decimal(repr(prices[i])) for i in chosen))
        table = spark.createDataFrame([(1, prices[i]) for i in chosen], "quantity int, unit_price double")
        assert table.agg(money.total_cents(money.exact_amount(F.col("quantity"), F.col("unit_price")))).first()[0] == total
