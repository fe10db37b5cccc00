"""SimHash near-duplicates: fingerprints a few bits apart, found through covering anchors.

Comparing every pair of 64-bit fingerprints is out of reach, so each one is
sent to a few *anchors*, the codewords of the Hamming code on 63 of its bits.
Every 63-bit word lies within 1 bit of a codeword (the covering radius). Two
fingerprints at most ``d`` bits apart have a midpoint within ``ceil(d / 2)``
bits of both, hence a codeword within ``1 + ceil(d / 2)`` bits of both: sending
each fingerprint to every anchor within that distance misses no pair. For
``d = 2`` that is 32 anchors out of 2**57, so unrelated texts hardly ever meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstream.llm.components import connected_components
from tillstream.llm.frames import checkpointed, stored, utf8

_BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles.

    ASCII letters are lower-cased. A text with fewer words than a shingle is
    one shingle; a text without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes, ones, total = map(xxh64_intdigest, shingles, repeat(42)), np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _BLOCK), "<u8")):
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a 64-bit integer."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text, shingle_words) for text in utf8(texts)], pa.int64())

    return hashed(text)


def codeword_flips(radius: int) -> list[np.ndarray]:
    """By syndrome: every set of at most ``radius`` bit flips that makes a codeword.

    Bit ``i`` of 1 to 63 contributes ``i`` to the syndrome; bit 0 is not part of the code.
    """
    flips: list[list[int]] = [[] for _ in range(64)]
    for size in range(radius + 1):
        for bits in combinations(range(1, 64), size):
            flips[np.bitwise_xor.reduce(bits) if bits else 0].append(sum(1 << bit for bit in bits))
    return [np.array(masks, np.uint64) for masks in flips]


def anchors(fingerprints: np.ndarray, flips: list[np.ndarray]) -> list[np.ndarray]:
    """For each 64-bit fingerprint, the codewords that ``flips`` (from ``codeword_flips``) reach."""
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    syndromes = np.bitwise_xor.reduce(bits * np.arange(64, dtype=np.uint8), axis=1)
    words = fingerprints & ~np.uint64(1)
    return [word ^ flips[syndrome] for word, syndrome in zip(words, syndromes)]


def linked(group: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Connect the fingerprints of one anchor: (a member, others it reaches), no more links than members."""
    left = group
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_distance
            if near.any():
                yield root, left[near]
                queue.extend(left[near])
                left = left[~near]


def near_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Values are compared anchor by anchor. An anchor sees only the distinct
    values within a few bits of it, a number that the geometry bounds however
    many documents share them.
    """

    flips = codeword_flips(1 + -(-max_distance // 2))

    @F.arrow_udf("array<long>")
    def anchored(values: pa.Array) -> pa.Array:
        rows = anchors(values.to_numpy(zero_copy_only=False).view(np.uint64), flips)
        return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.hstack([held, [batch.column(i).to_numpy() for i in (0, 1)]])
            starts = np.flatnonzero(np.diff(rows[0], prepend=~rows[0][:1])) if rows.size else np.empty(0, int)
            ends = np.append(starts[1:], rows.shape[1])
            if batch is not None and len(starts):  # the last anchor may go on in the next batch
                held, starts, ends = rows[:, starts[-1] :], starts[:-1], ends[:-1]
            found = [
                (np.full(len(others), root), others)
                for start, end in zip(starts, ends)
                if end - start > 1
                for root, others in linked(rows[1, start:end].view(np.uint64), max_distance)
            ]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    values = fingerprints.select("fingerprint").distinct()
    return (
        values.select(F.explode(anchored("fingerprint")).alias("anchor"), "fingerprint")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compared, "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Null and empty texts share the fingerprint 0. Repeated rows stay repeated.
    A document without id takes part but can't name a group.
    """
    prints = _fingerprints(documents, shingle_words)
    grouped = _grouped_fingerprints(prints, max_distance)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each group of near-duplicates, with all columns of ``documents``.

    It is the row with the smallest ``doc_id``, or one without id if none has
    any. Ties go by fingerprint, a hash of the text, then the other columns.

    Every text is fingerprinted once. Groups are worked out on ids and
    fingerprints alone, and only the places of the rows to drop come back to
    the texts.
    """
    names = [c for c in documents.columns if c not in ("doc_id", "text")]
    others = [F.struct(*names).alias("others")] if names else []
    ties = F.struct(F.xxhash64("text").alias("text_hash"), *others).alias("ties")
    marked = documents.select(F.struct("*").alias("row"), "doc_id", ties, fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    marked = stored(marked.withColumn("place", F.monotonically_increasing_id()), "near_copies")
    narrow = marked.drop("row")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint", "ties", "place")
    first = narrow.groupBy("fingerprint").agg(F.min(row).alias("first"))
    roots = _grouped_fingerprints(narrow, max_distance).select("fingerprint", "root")
    kept = first.join(roots, "fingerprint").groupBy("root").agg(F.min("first").alias("first")).select("first.place")
    dropped = stored(narrow.select("place").join(kept, "place", "left_anti"), "near_copies")
    return marked.join(dropped, "place", "left_anti").select("row.*")


def _fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    return checkpointed(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))


def _grouped_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each distinct ``fingerprint`` with its smallest ``doc_id`` as ``first_id`` and its group as ``root``."""
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_fingerprints(prints, max_distance))
    return first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
