"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts, up to ``order`` bytes long. A
context that has seen ``n`` bytes of ``d`` kinds gives a byte it saw ``c``
times the probability c / (n + d), and leaves d / (n + d) for an escape to the
context that is one byte shorter; below the empty context all 256 bytes are
equally likely. The statistics are frozen after training, so the code length
of each byte in each context is a constant, worked out once into a table. The
language that encodes a text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.frames import draw, share_for, utf8

UNKNOWN = "und"
_BLOCK = 1 << 20


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths of all languages.

    ``symbols`` numbers the bytes that occur in training from 1; all others are
    0. ``context`` gives the row of the longest known context that ends in the
    last ``order`` symbols, and ``bits[row, symbol]`` the code length of the
    symbol in each language.
    """

    languages: list[str]
    order: int
    symbols: np.ndarray
    context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text, ASCII letters lower-cased."""
        coded = self.symbols[np.frombuffer(bytes(self.order) + text.lower(), np.uint8)]
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), _BLOCK):
            block = coded[start : start + _BLOCK + self.order]
            size, before = len(block) - self.order, 0
            for i in range(self.order):
                before = before * self.bits.shape[1] + block[i : i + size]
            total += self.bits[self.context[before], block[self.order :]].sum(0, dtype=np.float64)
        return total

    def predict(self, text: bytes) -> tuple[str, float, float]:
        """The likeliest language, its probability and its code length in bits; ``und`` and 0 without a letter."""
        if not self.languages or not any(map(str.isalpha, text.decode())):
            return UNKNOWN, 0.0, 8.0 * len(text)
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum()), float(lengths[best])


def freeze(counts: pd.DataFrame, order: int, least: int = 4) -> ContextTrees:
    """Build the trees from ``lang``, ``gram`` (order + 1 bytes as a big-endian number) and ``n``.

    Contexts of two bytes or more that were seen fewer than ``least`` times are
    left to their shorter ones.
    """
    languages = sorted(counts["lang"].unique())
    language = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(int)
    grams, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float32)
    split = [(grams >> 8 * i) & 255 for i in reversed(range(order + 1))]
    used = np.unique(split) if len(grams) else np.empty(0, int)
    symbols = np.zeros(256, np.int64)
    symbols[used] = np.arange(1, len(used) + 1)
    size = len(used) + 1
    coded = sum(symbols[part] * size**i for i, part in enumerate(reversed(split)))

    context, tables = np.zeros(1, np.int32), [np.full((1, size, len(languages)), 8, np.float32)]
    for length in range(order + 1):
        own = coded % size ** (length + 1)
        known, place = np.unique(own // size, return_inverse=True)
        if length > 1:
            often = np.bincount(place, n, len(known)) >= least
            known, place = known[often], np.where(often, np.cumsum(often) - 1, -1)[place]
        seen = np.zeros((len(known), size, len(languages)), np.float32)
        taken = place >= 0
        np.add.at(seen, (place[taken], own[taken] % size, language[taken]), n[taken])
        shorter = context[np.arange(size**length) % size ** max(0, length - 1)]
        parents = np.concatenate(tables)[shorter[known]] if len(known) else seen
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escaped = parents - np.where(total > 0, np.log2(kinds / (total + kinds)), 0)
            tables.append(np.where(seen > 0, -np.log2(seen / (total + kinds)), escaped).astype(np.float32))
        context = shorter.copy()
        context[known] = np.arange(len(known)) + sum(map(len, tables[:-1]))
    return ContextTrees(languages, order, symbols, context, np.concatenate(tables))


def train(documents: DataFrame, order: int = 3, documents_per_language: int = 1000, languages: int = 100) -> ContextTrees:
    """Learn from at most ``documents_per_language`` whole texts of each of the ``languages`` most frequent values of lang.

    The sample is the documents with the smallest hash of their id, the same
    in every run. Rows without id, text or lang teach nothing. Only byte counts
    come back to the driver.
    """
    labelled = documents.select("doc_id", "lang", "text").where("doc_id is not null and text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    shares = documents.sparkSession.createDataFrame([(row["lang"], share_for(documents_per_language, row["count"])) for row in sizes], "lang string, share double")
    # Only about as many documents as a language needs are ranked, however many it has.
    near = labelled.select("doc_id", "lang", draw("doc_id").alias("draw")).join(F.broadcast(shares), "lang").where("draw <= share")
    sample = near.withColumn("turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id")))
    sample = sample.where(F.col("turn") <= documents_per_language).select("doc_id", "lang").distinct()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, np.ndarray] = {}
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                data = np.frombuffer(bytes(order) + text.lower(), np.uint8).astype(np.int64)
                grams = sum(data[i : len(data) - order + i] << 8 * (order - i) for i in range(order + 1))
                found.setdefault(lang, []).append(grams)
            for lang, grams in found.items():
                values, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(values), pa.array(n)], ["lang", "gram", "n"])

    texts = labelled.join(F.broadcast(sample), ["doc_id", "lang"], "left_semi").select("lang", "text")
    counts = texts.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return freeze(counts.toPandas(), order)


def predicted_language(text: Column, trees: ContextTrees) -> Column:
    """``lang``, ``score`` (0 to 1) and code length in ``bits`` of each whole text.

    A text that is null or has no letter is ``und`` with a score of 0.
    """
    shared = F.arrow_udf(lambda texts: _predictions(texts, trees), "struct<lang: string, score: double, bits: double>")
    return shared(text)


def is_in_language(found: Column, text: Column, bits_per_byte: float = 4.0) -> Column:
    """Whether ``found`` (from ``predicted_language``) really is the language of the text.

    Some language always is the likeliest. Prose takes its own language two to
    three bits for each byte; keys, encoded data and prose in a language that
    was never learned take far more. 64 bits are free, since short texts vary.
    """
    return (found["lang"] != UNKNOWN) & (found["bits"] <= F.octet_length(text) * bits_per_byte + 64)


def _predictions(texts: pa.Array, trees: ContextTrees) -> pa.Array:
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("bits", pa.float64())])
    return pa.array([trees.predict(text) for text in utf8(texts)], kind)
