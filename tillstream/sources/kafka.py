"""Broker messages: decoding event payloads, encoding keyed messages, stream I/O.

Messages are keyed by ``transaction_id`` so that all changes of one sale land
in one broker partition, and carry the event as UTF-8 JSON.  Decoding and
encoding are plain column expressions, kept apart from the connector calls so
they run on any DataFrame with the broker's ``key`` / ``value`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import json_events
from tillstream.sources.jsonl import keep_rows
from tillstream.schema import EVENT_COLUMNS, EVENT_ID, EVENT_SCHEMA, KEY

# to_json options that keep microseconds and write null fields as JSON null.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
JSON_READ_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def decode_payload(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed event rows from binary ``value`` (UTF-8 JSON); non-events give no row.

    ``keep`` names message columns carried in front of the ten event fields.
    """
    keep = keep or []
    text = json_events.strip_text(F.col("value").cast("string"))
    decoded = json_events.with_event(messages.select(*keep, text.alias("_text")), "_text")
    return keep_rows(decoded, "_is_event").select(*keep, *json_events.event_columns(F.col("_parsed")))


def decode_message_payload(messages: DataFrame) -> DataFrame:
    """Typed events of broker messages, identified by partition and offset."""
    return decode_payload(messages, ["partition", "offset"])


def encode_messages(changes: DataFrame) -> DataFrame:
    """One message per change: key = UTF-8 ``transaction_id``, value = UTF-8 JSON event."""
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), JSON_WRITE_OPTIONS)
    return changes.select(
        EVENT_ID,
        KEY,
        F.encode(F.col(KEY), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def decode_encoded_value(messages: DataFrame) -> DataFrame:
    """Inverse of :func:`encode_messages`: the typed event schema from ``value``."""
    return messages.select(
        F.from_json(F.col("value").cast("string"), EVENT_SCHEMA, JSON_READ_OPTIONS).alias("e")
    ).select("e.*")


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write encoded messages to one topic (needs Spark's Kafka connector on the classpath)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream of raw messages.

    ``starting_offsets`` defaults to ``latest``, so events published before
    the first start are skipped; pass ``earliest`` to read the topic from the
    start.  A restarted query resumes from the offsets in its checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_event_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    **kwargs,
) -> DataFrame:
    """Stream of typed events decoded from one topic."""
    return decode_payload(kafka_stream(spark, bootstrap_servers, topic, starting_offsets, **kwargs))
