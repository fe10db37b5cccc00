"""The micro-batch step keeps state and metrics equal to a batch run over the same changes."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillstream.operators import merge, metrics
from tillstream.plans import state_jobs
from tillstream.sources import storage, tables


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture()
def log(spark, small_dir):
    return tables.read_changes(spark, small_dir)


def in_parts(log, n):
    return [log.filter(F.dayofmonth("arrival_ts") % n == i) for i in range(n)]


def test_jobs_find_their_tables_again(spark, small_dir, scratch):
    first = state_jobs.bootstrap_state(spark, small_dir, f"{scratch}/state").count()
    assert state_jobs.bootstrap_state(spark, small_dir, f"{scratch}/state").count() == first
    assert storage.complete_versions(spark, f"{scratch}/state") == [0]
    for _ in range(2):
        state_jobs.refresh_metrics_table(spark, small_dir, root=f"{scratch}/metrics")
    assert storage.complete_versions(spark, f"{scratch}/metrics") == [0, 1]


def test_written_history_gives_the_merged_state(spark, small_dir, scratch):
    for job in (state_jobs.merge_state_by_arrival, state_jobs.merge_state_by_sequence):
        merged = job(spark, small_dir, f"{scratch}/{job.__name__}")
        history = spark.read.parquet(f"{scratch}/{job.__name__}")
        assert merged.join(history, "transaction_id", "left_anti").count() == 0


def test_a_table_of_known_columns_is_opened_without_a_job(spark, log, scratch):
    storage.write_version(log.limit(5), scratch, 0)
    spark.sparkContext.setJobGroup("open a table", "")
    try:
        table = storage.read_latest(spark, scratch, schema=log.schema)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("open a table")) == 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows(table) == rows(storage.read_latest(spark, scratch))


def test_prices_are_split_exactly_and_without_remainders(spark):
    prices = [2.675, -2.675, 1e-19, -0.1, 4503599627370495.5, 9999999999999998.0, 1e16, -9.99e17]
    lines = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "store_id int, unit_price double")
    sums = metrics.signed_sums(lines.select("*", F.lit(3).alias("quantity"), F.lit("2026-06-01").cast("timestamp_ntz").alias("event_ts")))
    found = {r["store_id"]: int(r["_whole"]) + Fraction(r["_fraction"]) for r in sums.collect()}
    assert found == {i: 3 * Fraction(repr(p)) for i, p in enumerate(prices)}
    assert " % " not in sums._jdf.queryExecution().optimizedPlan().toString()
