"""Reading the change-log tables kept as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHANGES = "pos_changes"
STATE = "pos_state"
MESSAGES = "pos_messages"
EVENT_LINES = "pos_event_lines"
STATE_HISTORY = "pos_state_history"
JOURNAL = "pos_journal"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The typed change log: ten event columns plus ``arrival_ts``."""
    return read_table(spark, folder, CHANGES)


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """A current-state snapshot: one row per key, DELETE rows are tombstones."""
    return read_table(spark, folder, STATE)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages as a source delivers them (key, value, topic, partition, offset...)."""
    return read_table(spark, folder, MESSAGES)


def read_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON-lines text, one row per line: file_name, line_no, line."""
    return read_table(spark, folder, EVENT_LINES)


def read_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """State rows appended since the snapshot: its columns plus ``batch_id``."""
    return read_table(spark, folder, STATE_HISTORY)


def read_journal(spark: SparkSession, folder: str) -> DataFrame:
    """The stores' journals: who entered each change at which terminal, and when by the store's clock."""
    return read_table(spark, folder, JOURNAL)
