"""Find page furniture by how it recurs: the same line in many documents, each time between other lines.

A line of a text that was copied many times recurs too, but mostly between the
same two lines. So a line only counts as furniture if no single pair of
neighbours surrounds more than half of its occurrences.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillstream.llm.frames import utf8

_DIGITS = re.compile(rb"\d+")


def line_key(line: bytes) -> int:
    """A hash of the line without outer white space, capitals (A-Z) and the values of its numbers; 0 for a blank line."""
    key = _DIGITS.sub(b"0", line.strip().lower())
    return xxh3_64_intdigest(key) - (1 << 63) if key else 0


def placed_lines(texts: pa.Array) -> pa.Array:
    """Each different line of each text once, as its key and a hash of the lines around its first occurrence."""
    rows = []
    for text in utf8(texts):
        keys = [key for key in map(line_key, text.split(b"\n")) if key]
        around = zip([0, *keys], keys, [*keys[1:], 0])
        places: dict[int, int] = {}
        for before, key, after in around:
            places.setdefault(key, hash((before, after)))
        rows.append(list(places.items()))
    return pa.array(rows, pa.list_(pa.struct([("line", pa.int64()), ("place", pa.int64())])))


def recurring_lines(documents: DataFrame, share: float = 0.001, min_documents: int = 10) -> frozenset[int]:
    """Keys of the furniture lines in ``text``, found in at least ``share`` of all documents and ``min_documents``.

    All lines of all documents are counted. What reaches the driver is bounded
    whatever the number of documents: if they have m different lines on
    average, at most m / ``share`` lines can be in so large a share of them.
    """
    lines = documents.select(F.inline(F.arrow_udf(placed_lines, "array<struct<line: long, place: long>>")("text")))
    places = lines.groupBy("line", "place").agg(F.count("*").alias("n"))
    counted = places.groupBy("line").agg(F.sum("n").alias("documents"), F.max("n").alias("same_place"))
    often = F.col("documents") >= max(min_documents, share * documents.count())
    return frozenset(row["line"] for row in counted.where(often & (2 * F.col("same_place") <= F.col("documents"))).select("line").collect())
