"""Jobs that keep the current-state and metrics tables, each taking (spark, folder).

Tables are written as versioned snapshots (see
:mod:`tillstream.sources.storage`): a job writes a new version and never
overwrites the one it reads.  Each job takes the table's path as ``root``, so
that later runs find it; without one it writes a table of its own under the
cluster's shared checkpoint folder.  The returned DataFrame is read back from
the written table, so callers get the stored result and a short lineage.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import windows
from tillstream.operators import journal, merge, metrics, replay, resolve, versions
from tillstream.schema import EVENT_COLUMNS, KEY, STATE_COLUMNS
from tillstream.sources import storage, tables

_log = logging.getLogger(__name__)


def rebuild_current_state_table(changes: DataFrame, state_root: str, version: int = 0) -> str:
    """Resolve a whole change log and write it as the current-state table (live rows)."""
    live = resolve.resolve_current_state(changes.select(*EVENT_COLUMNS))
    return storage.write_version(live.select(*EVENT_COLUMNS), state_root, version)


def rebuild_current_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Batch job: resolve the change log into the next version of the current-state table."""
    root = root or storage.work_dir(spark, "current_state")
    rebuild_current_state_table(tables.read_changes(spark, folder), root, storage.next_version(spark, root))
    return storage.read_latest(spark, root)


def refresh_metrics(spark: SparkSession, state: DataFrame, metrics_root: str, version: int, minutes: int = 5) -> int:
    """Recompute all metrics from a state table and publish them as a new version.

    Tombstones are ignored.  Returns the number of metrics rows written.
    """
    table = metrics.windowed_sales_metrics(resolve.live_rows(state), minutes)
    storage.write_version(table, metrics_root, version)
    return storage.read_version(spark, metrics_root, version).count()


def refresh_metrics_table(spark: SparkSession, folder: str, minutes: int = 5, root: str | None = None) -> DataFrame:
    """Read the stored state, replace the metrics table, log its row count and return its rows."""
    root = root or storage.work_dir(spark, "metrics")
    written = refresh_metrics(spark, tables.read_state(spark, folder), root, storage.next_version(spark, root), minutes)
    _log.info("%d metrics rows written to %s", written, root)
    return storage.read_latest(spark, root)


def merge_into_state_table(
    spark: SparkSession, state_root: str, changes: DataFrame, version: int, previous: DataFrame | None = None
) -> DataFrame:
    """Merge a batch into a snapshot and write the result as ``version``.

    The snapshot merged into is ``previous`` if given, else the newest
    complete version below ``version``; it is never overwritten.
    """
    if previous is None:
        previous = storage.read_latest(spark, state_root, below=version)
    snapshot = merge.merge_by_sequence(previous, changes)
    storage.write_version(snapshot, state_root, version)
    return storage.read_version(spark, state_root, version)


def merge_changes_into_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the change log into the stored snapshot by sequence; a new snapshot with tombstones."""
    root = root or storage.work_dir(spark, "state")
    stored, version = tables.read_state(spark, folder), storage.next_version(spark, root)
    merged = merge_into_state_table(spark, root, tables.read_changes(spark, folder), version, previous=stored)
    return merged.select(*EVENT_COLUMNS)


def _merged_state(spark: SparkSession, folder: str) -> DataFrame:
    return merge.merge_by_sequence(tables.read_state(spark, folder), tables.read_changes(spark, folder))


def merged_state_metrics(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """Metrics over the stored snapshot merged with all new changes."""
    return metrics.windowed_sales_metrics(resolve.live_rows(_merged_state(spark, folder)), minutes)


def metrics_restatement_diff(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """Store windows the change log restates relative to the stored state's metrics."""
    before = metrics.bucket_metrics(resolve.live_rows(tables.read_state(spark, folder)), minutes)
    after = metrics.bucket_metrics(resolve.live_rows(_merged_state(spark, folder)), minutes)
    return metrics.restatement_diff(before, after)


def write_state_history(history: DataFrame, root: str) -> None:
    """Write each batch's changed state rows (its snapshot delta), sorted by batch.

    Files are sorted by batch within themselves, so row-group statistics
    let a reader of "the state as of batch b" skip later batches.
    """
    history.sortWithinPartitions(replay.BATCH, KEY).write.mode("overwrite").parquet(root)


def state_as_of(spark: SparkSession, root: str, batch_start=None) -> DataFrame:
    """The state after ``batch_start``, or after the last batch: each key's newest history row up to it."""
    batch = F.col(replay.BATCH)
    rows = spark.read.parquet(root)
    if batch_start is not None:
        # Rows of the stored starting snapshot carry no batch and precede all batches.
        rows = rows.filter(batch.isNull() | (batch <= F.lit(batch_start)))
    return resolve.pick_one_per_key(rows, [batch.desc_nulls_last()]).drop(replay.BATCH)


def _write_history_after(state: DataFrame, batches: DataFrame, root: str) -> None:
    """Write the starting state, as rows without a batch, and what each batch changed."""
    start = state.select(F.lit(None).cast("timestamp").alias(replay.BATCH), *STATE_COLUMNS)
    write_state_history(start.unionByName(batches.select(replay.BATCH, *STATE_COLUMNS)), root)


def merge_state_by_sequence(spark: SparkSession, folder: str, history_root: str | None = None) -> DataFrame:
    """Apply arrival-hour batches to the stored state, highest sequence winning.

    Each batch's changed rows (tombstones included) are written as that
    batch's snapshot delta; the state after batch b is the newest row per
    key up to b.  Returns the visible state after the last batch.
    """
    state = tables.read_state(spark, folder).select(*STATE_COLUMNS)
    changes = replay.with_arrival_batch(tables.read_changes(spark, folder))
    history = replay.sequence_history(changes.select(*EVENT_COLUMNS, replay.BATCH), initial_state=state)
    root = history_root or storage.work_dir(spark, "state_history")
    _write_history_after(state, history, root)
    return resolve.live_rows(state_as_of(spark, root)).select(*EVENT_COLUMNS)


def merge_state_by_arrival(spark: SparkSession, folder: str, history_root: str | None = None) -> DataFrame:
    """Apply arrival-hour batches to the stored live state, the later batch winning.

    The history has the same form as that of :func:`merge_state_by_sequence`.
    """
    state = resolve.live_rows(tables.read_state(spark, folder))
    changes = replay.with_arrival_batch(tables.read_changes(spark, folder))
    root = history_root or storage.work_dir(spark, "state_history_by_arrival")
    _write_history_after(state, replay.batch_winners(changes.select(*EVENT_COLUMNS, replay.BATCH)), root)
    return resolve.live_rows(state_as_of(spark, root)).select(*EVENT_COLUMNS)


def bootstrap_state_table(spark: SparkSession, state_root: str, first_batch: DataFrame) -> DataFrame:
    """Create the state table from a first batch's live winners, only if none exists."""
    existing = storage.read_latest(spark, state_root)
    if existing is not None:
        return existing
    live = resolve.resolve_current_state(first_batch.select(*EVENT_COLUMNS))
    storage.write_version(live.select(*STATE_COLUMNS), state_root, 0)
    return storage.read_version(spark, state_root, 0)


def bootstrap_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create the state table from the earliest arrival hour of the change log; an existing one stays as it is."""
    changes = replay.with_arrival_batch(tables.read_changes(spark, folder))
    first_hour = changes.agg(F.min(replay.BATCH).alias(replay.BATCH))
    first = changes.join(F.broadcast(first_hour), replay.BATCH, "left_semi")
    root = root or storage.work_dir(spark, "bootstrap_state")
    return bootstrap_state_table(spark, root, first).select(*EVENT_COLUMNS)


def batch_change_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival-hour batch: raw, rejected, upserts, voids and metrics rows after it."""
    return replay.batch_change_stats(tables.read_changes(spark, folder))


def batch_restated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival-hour batch: store windows added, removed or changed."""
    return replay.batch_restated_windows(tables.read_changes(spark, folder))


def arrival_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose final state differs between the arrival and the sequence rule."""
    return replay.arrival_order_conflicts(tables.read_changes(spark, folder))


def state_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival-hour batch: the live sales it inserted, updated or removed, for downstream copies."""
    return replay.state_change_feed(tables.read_changes(spark, folder), tables.read_state(spark, folder))


def state_compaction(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fold the appended state history into the next base snapshot and log how many rows it replaced.

    The new base keeps tombstones and holds, per key, the number of history
    rows it stands for; readers need the folded history no longer.
    """
    root = root or storage.work_dir(spark, "compacted_state")
    folded = merge.fold_history(tables.read_state(spark, folder), tables.read_state_history(spark, folder))
    storage.write_version(folded, root, storage.next_version(spark, root))
    base = storage.read_latest(spark, root)
    _log.info("%d history rows folded into %s", base.agg(F.sum("history_rows")).first()[0] or 0, root)
    return base


def sale_version_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every version each sale has had in the state, laid out by the date on which it was replaced.

    :func:`live_sales_at` reads the sales of any past moment from it.
    """
    root = root or storage.work_dir(spark, "sale_versions")
    history = versions.sale_versions(tables.read_changes(spark, folder), tables.read_state(spark, folder))
    laid_out = history.withColumn("replaced_on", windows.utc_date(F.col(versions.VALID_TO))).hint("rebalance", "replaced_on")
    storage.write_version(laid_out, root, storage.next_version(spark, root), partition_by=["replaced_on"])
    return storage.read_latest(spark, root).drop("replaced_on")


def live_sales_at(spark: SparkSession, root: str, at: datetime) -> DataFrame:
    """The live sales as of an instant, from a version history; versions replaced on earlier dates are not read."""
    replaced_on = F.col("replaced_on")
    kept = storage.read_latest(spark, root).filter(replaced_on.isNull() | (replaced_on >= windows.utc_date(F.lit(at))))
    return resolve.live_rows(versions.current_at(kept, at)).select(*EVENT_COLUMNS)


def revenue_ledger(spark: SparkSession, folder: str, root: str | None = None, until: date | None = None) -> DataFrame:
    """Book what each date changed in revenue, per store, as sales, corrections and voids.

    Each run adds one version that holds only dates after the last one booked,
    so booked dates stay as they are. Of a date that has not ended yet, later
    changes would be missed: give it as ``until``, and booking stops before it.
    """
    root = root or storage.work_dir(spark, "revenue_ledger")
    booked = [storage.version_path(root, version) for version in storage.complete_versions(spark, root)]
    entries = versions.ledger_entries(tables.read_changes(spark, folder), tables.read_state(spark, folder))
    last = spark.read.parquet(*booked).agg(F.max("posting_date")).first()[0] if booked else None
    if last is not None:
        entries = entries.filter(F.col("posting_date") > F.lit(last))
    if until is not None:
        entries = entries.filter(F.col("posting_date") < F.lit(until))
    booked.append(storage.write_version(entries, root, storage.next_version(spark, root)))
    return spark.read.parquet(*booked)


def journal_reconciliation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The changes that only the stores' journals or only the log holds, to have them sent again.

    Writes ``<root>/delivery_counts`` too: changes recorded, received and
    missing per terminal and day.
    """
    root = root or storage.work_dir(spark, "journal_reconciliation")
    compared = journal.compared_events(tables.read_changes(spark, folder), tables.read_journal(spark, folder))
    compared.write.parquet(f"{root}/compared")
    compared = spark.read.schema(compared.schema).parquet(f"{root}/compared")
    journal.delivery_counts(compared).write.parquet(f"{root}/delivery_counts")
    return journal.missing_changes(compared)
