"""JSON-lines and broker-message decoding against a plain-Python statement of the rules."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import brute
from tillstream.functions import json_events
from tillstream.plans import report
from tillstream.sources import jsonl, tables

SCALES = ["sf0.001", "odd"]


def _events_py(rows):
    out = []
    for key, text in rows:
        kind, ev = brute.decode(text)
        if kind == "event":
            out.append((key, ev))
    return out


def _as_tuple(key, ev):
    ts = ev["event_ts"]
    return key + tuple(ev[k] if k != "event_ts" else (ts.isoformat() if ts else None) for k in brute.FIELDS)


def _spark_tuple(r, keys):
    vals = []
    for k in keys + list(brute.FIELDS):
        v = r[k]
        if k == "event_ts" and v is not None:
            v = v.isoformat()
        vals.append(v)
    return tuple(vals)


@pytest.mark.parametrize("scale", SCALES)
def test_offline_report_matches_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lines = tables.read_event_lines(spark, folder).collect()
    decoded = [brute.decode(r["line"]) for r in lines]
    events = [ev for kind, ev in decoded if kind == "event"]
    accepted = [e for e in events if brute.valid(e)]
    win = brute.winners(accepted)
    live = [e for e in win.values() if e["op"] != "DELETE"]
    b = brute.buckets(live)
    expected = {
        "events": len(accepted),
        "keys_seen": len(win),
        "live_keys": len(live),
        "voided_keys": len(win) - len(live),
        "corrections": sum(1 for e in accepted if e["op"] == "UPDATE"),
        "rejected_lines": sum(1 for kind, _ in decoded if kind == "bad"),
        "metric_rows": len(b),
        "total_revenue": float(sum((brute.cents(v["amount"]) for v in b.values() if v["amount"] is not None), brute.Decimal(0))),
        "total_units": sum(v["units"] or 0 for v in b.values()),
    }
    got = report.offline_cdc_report(spark, folder).first().asDict()
    assert got == expected


def test_parse_event_times_honours_offsets(spark):
    # Made-up event lines for the test.
    rows = [
        ("f", 1, '{"event_ts": "2026-06-01T09:00:00+02:00"}'),
        ("f", 2, '{"event_ts": "2026-06-01T09:00:00"}'),
        ("f", 3, '{"event_ts": "2026-06-01T09:00:00.123456Z"}'),
        ("f", 4, '{"event_ts": "2026-06-01T09:00:00-05:00"}'),
        ("f", 5, '{"event_ts": "not a time"}'),
        ("f", 6, '{"event_ts": null}'),
        ("f", 7, "﻿  {\"event_ts\": \"1969-12-31T23:58:00\"}\r"),
        ("f", 8, '{"event_ts": "2026-06-01T09:00+02:00"}'),
    ]
    from tillstream.sources import jsonl

    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in jsonl.parse_event_times(df).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 7, 8]
    utc = {k: (r["event_ts"].isoformat() if r["event_ts"] else None) for k, r in got.items()}
    assert utc[1] == "2026-06-01T07:00:00"
    assert utc[2] == "2026-06-01T09:00:00"
    assert utc[3] == "2026-06-01T09:00:00.123456"
    assert utc[4] == "2026-06-01T14:00:00"
    assert utc[5] is None
    assert utc[7] == "1969-12-31T23:58:00"
    assert utc[8] == "2026-06-01T07:00:00"


def test_event_times_need_a_date(spark):
    times = {
        "2026-06-01": "2026-06-01 00:00:00", "20260601T090000": "2026-06-01 09:00:00", "20260601T090000+0200": "2026-06-01 07:00:00",
        "2026-06": None, "09:00:00": None, "2026": None, "2026-06-01T": None, "2026-13-01T09:00:00": None, "": None,
    }
    df = spark.createDataFrame([(t,) for t in times], "t string").select("t", json_events.parse_event_time(F.col("t")).alias("at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        found = {r["t"]: r["at"] for r in df.select("t", F.unix_seconds("at").alias("at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    seconds = lambda text: text and int(datetime.fromisoformat(text + "+00:00").timestamp())
    assert found == {t: seconds(at) for t, at in times.items()}


def test_only_single_objects_with_right_types_count(spark):
    # Made-up texts: glued objects, junk after an object, and fields of the wrong kind.
    texts = [
        '{"event_id": "a"}{"event_id": "b"}',
        '{"event_id": "a"} junk }',
        '{"event_id": "a"}, {"event_id": "b"}',
        '{"event_id": "a"}],[{"event_id": "b"}',
        '{"event_id": "a"}] junk {}',
        '{"event_id": "a"}} junk {}',
        '{"event_id": "a"}, "x": {}',
        '{"event_id": "c", "store_id": 12, "product_id": {"x": 1}, "payment_type": true, "unit_price": "NaN", "quantity": 2}',
        '{"event_id": "d",\r "quantity": "3", "unit_price": 1.5, "store_id": "S1"}',
        '{"event_id": "12", "transaction_id": "true", "store_id": "[1]", "product_id": 1.5e3, "payment_type": [\n1], "unit_price": 2}',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    rows = jsonl.decode_lines(df, "line").collect()
    found = [(r["event_id"], r["store_id"], r["product_id"], r["payment_type"], r["unit_price"], r["quantity"]) for r in rows]
    assert found == [("c", None, None, None, None, 2), ("d", "S1", None, None, 1.5, None), ("12", "[1]", None, None, 2.0, None)]
    assert jsonl.quarantine_bad_lines(df).count() == 7


def test_report_document_shows_every_part(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    row = report.cdc_report_document(spark, folder).first()
    document = "\n".join(r["value"] for r in spark.read.text(row["path"]).collect())
    assert document == row["markdown"].rstrip("\n")
    figures = report.offline_cdc_report(spark, folder).first()
    counts = [figures[c] for c in ("keys_seen", "live_keys", "voided_keys", "corrections", "rejected_lines")]
    assert "| " + " | ".join(map(str, counts)) + " |" in document and f"${figures['total_revenue']:,.2f}" in document
    assert document.count("\n| 2026-") == 5 + 10 and "| UPDATE | " in document and "It counts with" in document


def test_report_keeps_the_full_history_of_the_corrected_sale(spark, tmp_path):
    # Made-up events: one sale corrected 30 times.
    line = '{"event_id": "E%02d", "transaction_id": "T1", "op": "%s", "op_seq": %d, "quantity": %d}'
    lines = [("f", i, line % (i, "UPDATE" if i else "INSERT", i, i)) for i in range(31)]
    _, document = report.build_report(spark.createDataFrame(lines, "file_name string, line_no int, line string"), work_root=f"{tmp_path}/report")
    assert "20 of its 31 changes are shown" in document and "with a quantity of 30" in document
    assert spark.read.parquet(f"{tmp_path}/report/corrected_sale").count() == 31


def test_lines_of_a_large_file_are_numbered_across_tasks(spark, tmp_path):
    for name, size in (("large", 5000), ("small", 3), ("empty", 0)):
        (tmp_path / f"{name}.jsonl").write_text("".join(f"{name} {i} {'x' * (i % 90)}\n" for i in range(1, size + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = jsonl.read_jsonl_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        found = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == 5003
    assert all(row["line"].split()[:2] == [row["file_name"].split(".")[0], str(row["line_no"])] for row in found)


def test_a_time_is_read_in_one_pass_in_every_form(spark):
    forms = {
        "2026-06-01T09:30:15": "2026-06-01 09:30:15",
        "2026-06-01 09:30:15.25Z": "2026-06-01 09:30:15.25",
        "2026-06-01T09:30": "2026-06-01 09:30:00",
        "2026-06-01T09:30-05:30": "2026-06-01 15:00:00",
        "20260601T093015+0530": "2026-06-01 04:00:15",
        "2026-06-01": "2026-06-01 00:00:00",
    }
    no_times = ["2026-06-01\n", "2026-06", "T09:30", "2026-06-01T09", "2026-06-01T25:00:00", "2026-02-30", "", None]
    texts = spark.createDataFrame([(t,) for t in [*forms, *no_times]], "value string")
    times = texts.select("value", json_events.parse_event_time(F.col("value")).cast("string").alias("time"))
    assert {r["value"]: r["time"] for r in times.collect()} == forms | dict.fromkeys(no_times)
    plan = times.select("time")._jdf.queryExecution().analyzed().toString()
    assert plan.split("LogicalRDD")[0].count("value#") <= 3  # the time names its text once


def test_only_a_single_object_is_an_event_with_or_without_inner_braces(spark):
    # Texts made up for this test.
    event = '{"op": "INSERT", "op_seq": 1}'
    events = [event, "{}", '{"op": "}"}', '{"op": "a{b"}', '{"x": {"op": 1}}', '{"op_seq": "1"}', '{"x": [1, 2]}']
    others = [event + event, f"{event},{event}", event + "],[" + event, '{"op": "}', '{"op": "a" "b"}', "{{}", "{}}", "{1}", "[{}]"]
    texts = spark.createDataFrame([(t,) for t in events + others], "value string")
    assert {r["value"] for r in json_events.with_event(texts, "value").filter("_is_event").collect()} == set(events)
