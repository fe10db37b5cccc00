"""The offline CDC report over JSON-lines event files.

The figures are Spark aggregates over the whole input; only their bounded
results reach the driver to be rendered: one row of figures, four operation
counts, fifteen windows and the newest changes of one corrected sale, whose
full history is written as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import money, windows
from tillstream.operators import audit, metrics, resolve
from tillstream.schema import EVENT_COLUMNS, KEY, OP, QUANTITY, SEQ, STORE
from tillstream.sources import jsonl, storage, tables


def classified_lines(lines: DataFrame) -> DataFrame:
    """Each line tagged blank / event / bad with its decoded event fields."""
    return jsonl.classify_lines(lines)


SUMMARY_SCHEMA = (
    "events bigint, keys_seen bigint, live_keys bigint, voided_keys bigint, corrections bigint, "
    "rejected_lines bigint, metric_rows bigint, total_revenue double, total_units bigint"
)


def report_summary(lines: DataFrame, minutes: int = 5, classified: DataFrame | None = None) -> DataFrame:
    """One row of report figures from a lines table (file_name, line_no, line).

    The raw counts are one aggregate over the classified lines. The per-key
    figures come from one aggregation over the key winners, where voided and
    untimed winners form flagged groups of their own beside the metric
    buckets.  ``classified`` may pass already classified lines (see
    :func:`classified_lines`), so that they are decoded only once.  The single
    row is computed when called.
    """
    spark = lines.sparkSession
    classified = classified if classified is not None else classified_lines(lines)
    is_event = F.col("kind") == "event"
    counts = classified.agg(
        F.count_if(F.col("kind") == "bad").alias("rejected_lines"),
        F.count_if(is_event & resolve.is_valid()).alias("events"),
        F.count_if(is_event & resolve.is_valid() & (F.col(OP) == "UPDATE")).alias("corrections"),
    ).first()
    accepted = resolve.valid_changes(classified.filter(is_event).select(*EVENT_COLUMNS))
    winners = resolve.latest_per_key(accepted)
    ntz = windows.is_ntz(winners, "event_ts")
    counted = (~resolve.is_void()) & F.col("event_ts").isNotNull()
    keyed = winners.select(
        F.when(counted, windows.window_start(F.col("event_ts"), minutes, ntz)).alias("window_start"),
        F.when(counted, F.col(STORE)).alias(STORE),
        counted.alias("_counted"),
        (~resolve.is_void()).alias("_live"),
        QUANTITY,
        money.exact_amount(F.col(QUANTITY), F.col("unit_price")).alias("_amount"),
    )
    groups = keyed.groupBy("window_start", STORE, "_counted").agg(
        F.count(F.lit(1)).alias("_keys"),
        F.count_if(F.col("_live")).alias("_live_keys"),
        money.total_cents(F.col("_amount")).alias("_revenue"),
        F.sum(QUANTITY).alias("_units"),
    )
    per_key = groups.agg(
        F.coalesce(F.sum("_keys"), F.lit(0)).alias("keys_seen"),
        F.coalesce(F.sum("_live_keys"), F.lit(0)).alias("live_keys"),
        F.count_if(F.col("_counted")).alias("metric_rows"),
        F.coalesce(F.sum(F.when(F.col("_counted"), F.col("_revenue"))), F.lit(0)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("_counted"), F.col("_units"))), F.lit(0)).alias("total_units"),
    ).first()
    row = (
        int(counts["events"] or 0),
        int(per_key["keys_seen"]),
        int(per_key["live_keys"]),
        int(per_key["keys_seen"]) - int(per_key["live_keys"]),
        int(counts["corrections"] or 0),
        int(counts["rejected_lines"] or 0),
        int(per_key["metric_rows"]),
        float(per_key["total_revenue"]),
        int(per_key["total_units"]),
    )
    return spark.createDataFrame([row], SUMMARY_SCHEMA)


def _money(amount) -> str:
    return "n/a" if amount is None else f"${amount:,.2f}"


def _table(titles: list[str], rows: list[list]) -> list[str]:
    """A Markdown table; missing values stay empty."""
    text = lambda v: "" if v is None else v.isoformat(" ") if hasattr(v, "isoformat") else str(v)
    lines = [titles, ["---"] * len(titles), *([text(v) for v in row] for row in rows)]
    return ["| " + " | ".join(line) + " |" for line in lines] + [""]


def _sale_history(accepted: DataFrame, path: str, shown: int = 20) -> list[str]:
    """The first corrected sale: its newest changes, the quantity that counts, and where the table of all changes is."""
    audit.first_correction_history(accepted).write.parquet(path)
    history = accepted.sparkSession.read.parquet(path)
    newest = history.orderBy(F.desc(SEQ), F.desc("event_id")).limit(shown).collect()
    if not newest:
        return ["No sale was corrected.", ""]
    counts = newest[0]["resolved_quantity"]
    outcome = "It was voided and counts for nothing." if counts is None else f"It counts with a quantity of {counts}."
    rows = [[r[SEQ], r[OP], r["event_ts"], r[QUANTITY]] for r in newest]
    return [
        f"Sale {newest[0][KEY]}, newest change first. {outcome}",
        "",
        *_table(["Version", "Change", "Time", "Quantity"], rows),
        f"{len(newest)} of its {history.count()} changes are shown. All are in the table `{path}`.",
        "",
    ]


def build_report(lines: DataFrame, minutes: int = 5, work_root: str | None = None) -> tuple[DataFrame, str]:
    """The report's figures (one row) and its Markdown document.

    The lines are decoded once into a table under ``work_root``, which must be
    a new folder (by default one under the checkpoint folder); every figure
    reads it. The history of the corrected sale is written beside it.
    """
    spark = lines.sparkSession
    root = work_root or storage.work_dir(spark, "report")
    classified_lines(lines).write.parquet(f"{root}/lines")
    classified = spark.read.parquet(f"{root}/lines")
    accepted = resolve.valid_changes(classified.filter(F.col("kind") == "event").select(*EVENT_COLUMNS))
    summary = report_summary(lines, minutes, classified)
    figures = summary.first()
    spelled = F.when(F.col(OP).isin("INSERT", "UPDATE", "DELETE"), F.col(OP)).otherwise("any other text")
    operations = accepted.groupBy(spelled.alias(OP)).count().orderBy(F.desc("count"), OP).collect()
    table = metrics.windowed_sales_metrics(resolve.live_rows(resolve.latest_per_key(accepted)), minutes)
    window = lambda r: [r["window_start"], r[STORE], _money(r["total_revenue"]), r["total_units"], r["transaction_count"]]
    titles = ["From", "Store", "Revenue", "Units", "Sales"]
    document = [
        "# Store sales from the change log",
        "",
        f"{_money(figures['total_revenue'])} from {figures['total_units']:,} units, "
        f"in {figures['metric_rows']:,} store windows of {minutes} minutes.",
        "",
        "## Best windows",
        "",
        *_table(titles, [window(r) for r in metrics.top_windows_by_revenue(table, 5).collect()]),
        "## Opening windows",
        "",
        *_table(titles, [window(r) for r in metrics.first_windows(table, 10).collect()]),
        "## From changes to sales",
        "",
        *_table(
            ["Sales in the log", "Still valid", "Voided", "Corrections", "Unreadable lines"],
            [[figures[c] for c in ("keys_seen", "live_keys", "voided_keys", "corrections", "rejected_lines")]],
        ),
        *_table(["Operation", "Changes"], [[r[OP], r["count"]] for r in operations]),
        "## A corrected sale",
        "",
        *_sale_history(accepted, f"{root}/corrected_sale"),
    ]
    return summary, "\n".join(document)


def _written(spark: SparkSession, document: str) -> str:
    path = storage.work_dir(spark, "reports") + "/store_sales.md"
    storage.write_text(spark, path, document)
    return path


def offline_cdc_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report for the JSON-lines files of ``folder`` and return its figures in one row."""
    figures, document = build_report(tables.read_event_lines(spark, folder))
    _written(spark, document)
    return figures


def cdc_report_document(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report for the JSON-lines files of ``folder``; one row with its path and Markdown."""
    _, document = build_report(tables.read_event_lines(spark, folder))
    return spark.createDataFrame([(_written(spark, document), document)], "path string, markdown string")
