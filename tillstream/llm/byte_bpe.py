"""Byte-level BPE: encode whole texts into token ids, and decode them again.

A text is cut into words by the tokenizer's split pattern. A word starts as
single bytes; as long as two neighbours joined are a token, the pair with the
lowest rank is joined. Each distinct word is worked out once for a run of Arrow
batches and looked up from then on. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the byte-level tokenizers cut a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of a base64 token and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def merge(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """The ids of one word. The time grows with n log n, so words of any length are fine."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # of the piece that starts at each byte; 0 once it is joined to another
    before = list(range(-1, len(word)))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two has been joined since
        ends[start], ends[middle], before[end] = end, 0, start
        if end < len(word) and (rank := ranks.get(word[start : ends[end]])) is not None:
            heappush(pairs, (rank, start, ends[end]))
        if start and (rank := ranks.get(word[before[start] : end])) is not None:
            heappush(pairs, (rank, before[start], end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class _Words(dict):
    """The ids of each word as little-endian 32-bit numbers, worked out when first asked for."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = np.array(merge(word.encode(), self.ranks), "<u4").tobytes()
        return ids


def encode(text: Column, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN, known_words: int = 1 << 17) -> Column:
    """The token ids of each whole text, without special tokens; a null text has none.

    About ``known_words`` distinct words are remembered between texts; beyond that they are worked out anew.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, words = regex.compile(pattern).findall, _Words(ranks)
        for texts in batches:
            rows = []
            for text in texts:
                rows.append(b"".join(map(words.__getitem__, split(text.as_py() or ""))))
                if len(words) > known_words:
                    words.clear()
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            values = np.frombuffer(b"".join(rows), "<i4")
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return encoded(text)


def round_trip_digests(text: Column, ranks: Mapping[bytes, int], known_words: int = 1 << 17) -> Column:
    """n_tokens, and the SHA-256 of the ids (little-endian, 32 bits each) and of the bytes they decode to.

    Texts are encoded and decoded one at a time, and neither ids nor bytes leave the task.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digested(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, words = regex.compile(SPLIT_PATTERN).findall, _Words(ranks)
        pieces = {rank: token for token, rank in ranks.items()}
        kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
        for texts in batches:
            rows = []
            for text in texts:
                ids = b"".join(map(words.__getitem__, split(text.as_py() or "")))
                decoded = b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest()))
                if len(words) > known_words:
                    words.clear()
            yield pa.array(rows, kind)

    return digested(text)


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """The bytes that token ids stand for."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = {rank: token for token, rank in ranks.items()}
        for rows in batches:
            yield pa.array([b"".join(map(pieces.__getitem__, row.values.to_numpy().tolist())) for row in rows], pa.binary())

    return decoded(ids)
