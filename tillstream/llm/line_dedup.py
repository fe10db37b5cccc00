"""Drop lines that many documents share.

Only hashes travel. Each line becomes (hash of its key, document, position);
the rows are range-partitioned and sorted by all three, so that a line found
in a third of all documents spreads over many partitions. Each partition is
then read as a stream that counts the documents of each hash and hands on the
positions to drop, holding back fewer than ``min_documents`` documents at a
time. A hash that touches the edge of a partition may go on in the next one;
there are at most two of these for each partition, and their documents are
counted beforehand. What comes back to a document is a compressed bitmap of
the lines it keeps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from tillstream.llm.frames import checkpointed, utf8

_KEY = ["high", "low"]
_DOCUMENT = ["doc_id", "text_hash"]
_HASHES = "array<struct<position: int, high: long, low: long>>"
_CLEANED = "n_lines long, n_dropped long, text string"


def line_hashes(texts: pa.Array) -> pa.Array:
    """Position and 128-bit hash of each line that isn't blank.

    The key of a line is its text without ASCII white space at both ends, ASCII letters lower-cased.
    """
    rows = []
    for text in utf8(texts):
        keys = ((i, line.strip().lower()) for i, line in enumerate(text.split(b"\n")))
        hashes = ((i, xxh3_128_intdigest(key).to_bytes(16, "big")) for i, key in keys if key)
        rows.append([(i, int.from_bytes(h[:8], "big", signed=True), int.from_bytes(h[8:], "big", signed=True)) for i, h in hashes])
    kind = pa.struct([("position", pa.int32()), ("high", pa.int64()), ("low", pa.int64())])
    return pa.array(rows, pa.list_(kind))


def shared_lines(lines: DataFrame, min_documents: int, keep_first: bool = False) -> DataFrame:
    """The rows of ``lines`` whose hash occurs in at least ``min_documents`` documents.

    ``lines`` has high, low, doc_id, text_hash and position. With
    ``keep_first``, the first occurrence in order of doc_id, text_hash and
    position is left out with all rows equal to it, so that dropping the rest
    leaves one copy, or one in each row of a repeated document.
    """
    document = ["has_id", *_DOCUMENT]  # without nulls, which would turn the ids of a batch into floats
    place = [*document, "position"]
    order = [*_KEY, *place]
    has_id, doc_id = F.col("doc_id").isNotNull().cast("tinyint"), F.coalesce("doc_id", F.lit(0))
    lines = lines.withColumns({"has_id": has_id, "doc_id": doc_id})
    ordered = checkpointed(lines.select(order).repartitionByRange(*order).sortWithinPartitions(*order))
    ends = ordered.groupBy(F.spark_partition_id()).agg(F.min(F.struct(_KEY)).alias("a"), F.max(F.struct(_KEY)).alias("b"))
    ends = ends.select(F.inline(F.array("a", "b"))).distinct()  # at most two for each partition
    documents = ordered.join(F.broadcast(ends), _KEY).groupBy(*_KEY, *document).agg(F.min("position").alias("position"))
    counted = documents.groupBy(_KEY).agg(F.count("*").alias("documents"), F.min(F.struct(place)).alias("first"))

    def streamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, passed, passed_first = None, None, None
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True) if held is not None else batch
            if rows.empty:
                continue
            key, places = rows[_KEY].to_numpy(), rows[place].to_numpy()
            change = lambda values: pd.Series(np.append(True, (values[1:] != values[:-1]).any(axis=1)))
            run = change(key)
            number = run.cumsum()
            seen = (run | change(places[:, :-1])).groupby(number).transform("sum")
            known = (key == passed).all(axis=1) if passed is not None else np.zeros(len(rows), bool)
            shared = known | (rows["documents"].where(rows["documents"] > 0, seen) >= min_documents)
            firsts = places[np.maximum.accumulate(np.where(run, np.arange(len(rows)), 0))]
            if known.any():
                firsts[known] = passed_first
            first = (places == firsts).all(axis=1) & (rows["documents"] == 0) | rows["is_first"]
            yield rows[shared & ~first if keep_first else shared][place]
            last = number == number.iloc[-1]
            passed, passed_first = (key[-1], firsts[-1]) if shared.iloc[-1] else (None, None)
            held = rows[last] if passed is None else None

    is_first = F.struct(place).eqNullSafe(F.col("first"))
    return (
        ordered.join(F.broadcast(counted), _KEY, "left")
        .select(*order, F.coalesce("documents", F.lit(0)).alias("documents"), F.coalesce(is_first, F.lit(False)).alias("is_first"))
        .mapInPandas(streamed, "has_id byte, doc_id long, text_hash long, position int")
        .select(F.when(F.col("has_id") == 1, F.col("doc_id")).alias("doc_id"), "text_hash", "position")
    )


def keep_bitmap(dropped: pa.Array) -> pa.Array:
    """Compressed bits, one for each line up to the last dropped one or a little further: 1 keeps the line."""

    def packed(positions: list[int]) -> bytes:
        bits = np.ones(max(positions) // 8 * 8 + 8, np.uint8)
        bits[positions] = 0
        return zlib.compress(np.packbits(bits).tobytes())

    return pa.array([packed(positions) for positions in dropped.to_pylist()], pa.binary())


def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Apply a keep bitmap to its text; without one the text stays whole."""
    rows = []
    for text, bitmap in zip(utf8(texts), bitmaps):
        lines = text.split(b"\n")
        kept = lines
        if bitmap.is_valid:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))[: len(lines)]
            dropped = set(np.flatnonzero(bits == 0).tolist())
            kept = [line for i, line in enumerate(lines) if i not in dropped]
        rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
    kind = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])
    return pa.array(rows, kind)


def keep_bitmaps(documents: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bitmap`` of each document that loses lines.

    Rows equal in doc_id and text count as one document.
    """
    hashed = documents.select("doc_id", _text_hash(), F.inline(F.arrow_udf(line_hashes, _HASHES)("text")))
    dropped = shared_lines(checkpointed(hashed), min_documents, keep_first)
    return dropped.groupBy(_DOCUMENT).agg(F.collect_set("position").alias("dropped")).select(*_DOCUMENT, F.arrow_udf(keep_bitmap, "binary")("dropped").alias("bitmap"))


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """All rows and columns of ``documents``, plus ``cleaned``: n_lines, n_dropped and the remaining text.

    A line goes when its key occurs in at least ``min_documents`` documents.
    Blank lines stay. A null or empty text is one empty line. An existing
    column named ``cleaned`` is replaced.
    """
    bitmaps = keep_bitmaps(documents, min_documents, keep_first).alias("bitmaps")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", _text_hash()).alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("bitmaps.doc_id")) & (F.col("rows.text_hash") == F.col("bitmaps.text_hash"))
    joined = rows.join(bitmaps, same, "left").select("row", F.arrow_udf(kept_lines, _CLEANED)("row.text", "bitmap").alias("cleaned"))
    return joined.select("row.*", "cleaned") if "cleaned" not in documents.columns else joined.select(
        *(F.col("row")[c].alias(c) for c in documents.columns if c != "cleaned"), "cleaned"
    )


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
