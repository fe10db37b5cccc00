"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.sources import storage

ASCII_SPACE = r"\x20\x09-\x0D"


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(storage.work_dir(df.sparkSession, "rdd"))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder, and read from there.

    Like ``checkpointed``, but Spark knows the size of what it reads, and so
    when a join may broadcast it.
    """
    path = storage.work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def draw(*columns: str | Column) -> Column:
    """A number from 0 to below 1 that looks random but depends only on ``columns``."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11)) / float(1 << 53)


def share_for(rows: int, total: int) -> float:
    """The share of ``total`` rows to draw so that at least ``rows`` are left, save by a freak, and hardly more."""
    return (rows + 8 * rows**0.5 + 64) / max(total, 1)


def bucket_of(column: Column, buckets: int, keep: int) -> Column:
    """Whether crc32 of the id as text leaves the remainder ``keep``, to hold rows out of training."""
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % buckets == keep, F.lit(False))
