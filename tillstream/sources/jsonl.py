"""JSON-lines events: decoding lines, quarantining bad ones, reading and writing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions import json_events
from tillstream.schema import EVENT_COLUMNS

_TEXT = "_text"


def _decoded(lines: DataFrame, text_col: str) -> DataFrame:
    return json_events.with_event(lines.withColumn(_TEXT, json_events.strip_text(F.col(text_col))), _TEXT)


def keep_rows(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose ``flag`` is true, without re-evaluating the flag's inputs.

    A plain filter on a computed column is pushed below the projection and
    recomputes its expression (here a JSON parse); exploding a one-element
    array, or null, selects the rows where the value was computed once.
    """
    return df.withColumn("_keep", F.explode(F.when(F.col(flag), F.array(F.lit(True))))).drop("_keep")


def decode_lines(
    lines: DataFrame, text_col: str = "line", keep: list[str] | None = None, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Turn text rows into typed event rows; blank and non-event texts give no row.

    ``keep`` names input columns carried in front of the ten event fields
    (such as file name and line number).  ``event_ts`` is a ``timestamp``.
    With ``mode="FAILFAST"`` a non-blank text that is not an event fails the
    query instead of being skipped.
    """
    keep = keep or []
    d = _decoded(lines, text_col)
    if mode.upper() == "FAILFAST":
        bad = (F.col(_TEXT) != F.lit("")) & ~F.col("_is_event")
        d = d.withColumn(
            "_is_event",
            F.when(bad, F.raise_error(F.concat(F.lit("malformed event text: "), F.substring(F.col(_TEXT), 1, 200))))
            .otherwise(F.col("_is_event")),
        )
    elif mode.upper() != "PERMISSIVE":
        raise ValueError("mode must be PERMISSIVE or FAILFAST")
    d = keep_rows(d, "_is_event")
    return d.select(*keep, *json_events.event_columns(F.col("_parsed")))


def scan_jsonl_events(lines: DataFrame) -> DataFrame:
    """Typed events of a lines table (file_name, line_no, line), one row per event line."""
    return decode_lines(lines, "line", ["file_name", "line_no"])


def quarantine_bad_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Lines that are neither blank nor one JSON object, with their columns unchanged."""
    d = _decoded(lines, text_col).withColumn("_bad", (F.col(_TEXT) != F.lit("")) & ~F.col("_is_event"))
    return keep_rows(d, "_bad").select(*lines.columns)


def classify_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Every line with ``kind`` = ``blank``, ``event`` or ``bad`` and its decoded fields."""
    d = _decoded(lines, text_col)
    kind = (
        F.when(F.col(_TEXT) == F.lit(""), F.lit("blank"))
        .when(F.col("_is_event"), F.lit("event"))
        .otherwise(F.lit("bad"))
    )
    return d.select(*lines.columns, kind.alias("kind"), *json_events.event_columns(F.col("_parsed")))


def parse_event_times(lines: DataFrame) -> DataFrame:
    """For event lines with a non-null ``event_ts`` field: its text and the instant it names."""
    text = F.col("_parsed")["event_ts"]
    d = _decoded(lines, "line").withColumn("_timed", F.col("_is_event") & text.isNotNull())
    return keep_rows(d, "_timed").select(
        "file_name",
        "line_no",
        text.alias("event_ts_text"),
        json_events.parse_event_time(text).alias("event_ts"),
    )


def read_jsonl_lines(
    spark: SparkSession, path: str, glob: str = "*.jsonl", with_line_numbers: bool = True
) -> DataFrame:
    """Read JSON-lines files as a lines table (file_name, line_no, line).

    Files are read block by block in parallel, large ones by several tasks. A
    line's number is its place in its block and the number of lines in the
    file's earlier blocks; counting these takes a second pass. Without line
    numbers ``line_no`` is null.
    """
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    lines = reader.text(path, lineSep="\n").select(F.col("_metadata.file_name").alias("file_name"), "_metadata", F.col("value").alias("line"))
    if not with_line_numbers:
        return lines.select("file_name", F.lit(None).cast("int").alias("line_no"), "line")
    # A task reads a block in order, so its lines have consecutive numbers.
    block = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")]
    placed = lines.select("file_name", *block, F.monotonically_increasing_id().alias("_at"), "line")
    blocks = placed.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_at") - F.col("_first") + F.col("_before") + 1
    return placed.join(blocks, ["_file", "_block"]).select("file_name", line_no.cast("int").alias("line_no"), "line")


def read_jsonl_events(spark: SparkSession, path: str, glob: str = "*.jsonl") -> DataFrame:
    """Batch-read JSON-lines event files into typed event rows (blank and bad lines skipped)."""
    return decode_lines(read_jsonl_lines(spark, path, glob, with_line_numbers=False), "line")


def write_jsonl(changes: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the ten event fields as JSON lines, replacing earlier output at ``path``.

    Times keep microseconds and null fields are written as JSON null, so a
    read with the event schema returns the rows unchanged.
    """
    out = changes.select(*EVENT_COLUMNS)
    if partitions:
        out = out.repartition(partitions)
    (
        out.write.mode("overwrite")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_jsonl_typed(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON-lines files written by :func:`write_jsonl` with the typed event schema."""
    from tillstream.schema import EVENT_SCHEMA

    return (
        spark.read.schema(schema or EVENT_SCHEMA)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("mode", "FAILFAST")
        .json(path)
    )
