"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from tillstream.plans import state_jobs
from tillstream.plans import tables as jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_winner_pick_is_limited_before_the_shuffle(spark, folder):
    plan = plan_of(jobs.latest_per_key(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_metrics_aggregate_partially(spark, folder):
    plan = plan_of(jobs.windowed_sales_metrics(spark, folder))
    assert "partial_sum" in plan and "partial_count" in plan


def test_operation_filter_reaches_the_scan(spark, folder):
    plan = plan_of(jobs.filter_changes_by_op(spark, folder))
    assert "PushedFilters: [IsNotNull(op), EqualTo(op,UPDATE)]" in plan


def test_counts_read_only_needed_columns(spark, folder):
    plan = plan_of(jobs.op_counts(spark, folder))
    assert "ReadSchema: struct<op:string>" in plan


@pytest.mark.parametrize(
    "job",
    [jobs.windowed_sales_metrics, jobs.cdc_summary, jobs.correction_audit, jobs.transaction_change_profile,
     jobs.op_seq_ties, state_jobs.batch_change_stats, state_jobs.merged_state_metrics,
     state_jobs.arrival_order_conflicts],
)
def test_no_python_in_plans(spark, folder, job):
    plan = plan_of(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_hot_key_result_matches(spark):
    from pyspark.sql import functions as F

    from tillstream.operators import resolve

    # Made-up log where one key holds a third of all rows.
    n = 30_000
    df = spark.range(n).select(
        F.concat(F.lit("E"), F.lpad(F.col("id").cast("string"), 8, "0")).alias("event_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), F.col("id").cast("string"))).alias("transaction_id"),
        F.lit("UPDATE").alias("op"),
        (F.col("id") % 1000).cast("int").alias("op_seq"),
        F.lit(None).cast("timestamp_ntz").alias("event_ts"),
        F.lit("S1").alias("store_id"),
        F.lit("P1").alias("product_id"),
        F.col("id").cast("int").alias("quantity"),
        F.lit(1.0).alias("unit_price"),
        F.lit("card").alias("payment_type"),
    ).repartition(16)
    hot = resolve.latest_per_key(df).filter(F.col("transaction_id") == "HOT").first()
    # The hot key's rows have ids 0, 3, 6, ...; the highest op_seq is 999, first reached by id 999.
    assert hot["op_seq"] == 999 and hot["event_id"] == "E00000999"
