"""Approximate aggregates against exact answers computed by DuckDB."""

import os

import pytest

from tests.compare import duckdb_frame
from tillstream.plans import tables as jobs

SCALES = ["sf0.01", "odd"]


def _key(v):
    return None if v is None or v != v else v


def _rank_ok(values, got, q, tolerance):
    values = sorted(values)
    want = q * len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - want) for r in ranks) <= max(1.0, tolerance * len(values)) + 1


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = duckdb_frame(
        "SELECT store_id, CAST(event_ts AS DATE) AS d, count(DISTINCT transaction_id) AS k, count(*) AS n "
        "FROM pos_changes GROUP BY ALL",
        folder,
    )
    want = {(r.store_id, None if r.d is None or r.d != r.d else r.d): (r.k, r.n) for r in exact.itertuples()}
    got = jobs.approx_distinct_transactions(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        k, n = want[(r["store_id"], r["event_date"])]
        assert r["rows"] == n
        assert abs(r["approx_keys"] - k) <= 0.05 * k


@pytest.mark.parametrize("scale", SCALES)
def test_arrival_lag_quantiles_within_one_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lags = duckdb_frame(
        "SELECT op, (epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM pos_changes "
        "WHERE event_ts IS NOT NULL AND op IN ('INSERT', 'UPDATE', 'DELETE')",
        folder,
    )
    by_op = {op: list(g["lag"]) for op, g in lags.groupby("op")}
    got = {r["op"]: r for r in jobs.arrival_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(by_op)
    for op, values in by_op.items():
        assert got[op]["rows"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, got[op][col], q, 0.01), (op, col)


def test_bootstrap_keeps_an_existing_state(spark, data_root, tmp_path):
    from tillstream.plans import state_jobs
    from tillstream.sources import tables

    folder = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "state")
    log = tables.read_changes(spark, folder)
    first = state_jobs.bootstrap_state_table(spark, root, log.limit(100))
    n = first.count()
    again = state_jobs.bootstrap_state_table(spark, root, log)
    assert again.count() == n


def test_lookups_by_key_list(spark, data_root):
    from tillstream.operators import audit
    from tillstream.sources import tables

    folder = os.path.join(data_root, "sf0.001")
    log = tables.read_changes(spark, folder)
    key = log.first()["transaction_id"]
    rows = audit.lookup_transaction_changes(log, [key]).collect()
    assert rows and all(r["transaction_id"] == key for r in rows)
    seqs = [(r["op_seq"] is None, r["op_seq"]) for r in rows]
    assert seqs == sorted(seqs)
    assert audit.lookup_transaction_changes(log, []).count() == 0
    assert audit.lookup_transaction_changes(log, ["no such key"]).count() == 0
    state = tables.read_state(spark, folder)
    skey = state.first()["transaction_id"]
    assert audit.lookup_state_rows(state, [skey, "no such key"]).count() == 1


def test_large_groups_use_the_sketch_within_five_percent(spark):
    from pyspark.sql import functions as F

    from tillstream.operators import summary

    # Made-up log: one store-day with 60,000 distinct keys (sketched) and one with 40 (exact).
    big = spark.range(120_000).select(
        F.lit("S_BIG").alias("store_id"),
        F.lit("2026-06-01 10:00:00").cast("timestamp_ntz").alias("event_ts"),
        F.concat(F.lit("T"), (F.col("id") % 60_000).cast("string")).alias("transaction_id"),
    )
    small = spark.range(80).select(
        F.lit("S_SMALL").alias("store_id"),
        F.lit("2026-06-01 10:00:00").cast("timestamp_ntz").alias("event_ts"),
        F.concat(F.lit("U"), (F.col("id") % 40).cast("string")).alias("transaction_id"),
    )
    got = {r["store_id"]: r for r in summary.approx_distinct_transactions(big.unionByName(small)).collect()}
    assert abs(got["S_BIG"]["approx_keys"] - 60_000) <= 0.05 * 60_000 and got["S_BIG"]["rows"] == 120_000
    assert got["S_SMALL"]["approx_keys"] == 40 and got["S_SMALL"]["rows"] == 80


def test_versioned_storage(spark, tmp_path):
    from tillstream.sources import storage

    root = str(tmp_path / "table")
    assert storage.latest_version(spark, root) is None and storage.read_latest(spark, root) is None
    for v in (0, 2, 5):
        storage.write_version(spark.range(v + 1), root, v)
    assert storage.complete_versions(spark, root) == [0, 2, 5]
    assert storage.latest_version(spark, root, below=5) == 2
    assert storage.read_latest(spark, root).count() == 6
    storage.write_version(spark.range(2), root, 5)
    assert storage.read_version(spark, root, 5).count() == 2
    note = str(tmp_path / "note.json")
    storage.write_text_atomically(spark, note, '{"a": 1}')
    storage.write_text_atomically(spark, note, '{"a": 2}')
    assert storage.read_text(spark, note) == '{"a": 2}'
    assert sorted(storage.list_children(spark, str(tmp_path))) == ["note.json", "table"]
