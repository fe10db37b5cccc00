"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.llm.frames import utf8


def token_count(text: Column, tokenizer_json: str, batch_bytes: int = 1 << 20, known_words: int = 1 << 20) -> Column:
    """Number of tokens the ``tokenizers`` library gives each text; a null text has none.

    ``tokenizer_json`` is the content of a tokenizer file whose tokens never
    contain white space. White space is then a safe boundary: texts of any
    length are split there, and the words of about ``batch_bytes`` of texts are
    encoded together, each distinct word once. Up to ``known_words`` lengths
    are remembered between batches; beyond that they are counted anew.
    """

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        tokenizer, known = Tokenizer.from_str(tokenizer_json), {}
        for texts in batches:
            counts: list[int] = []
            for group in _by_size(utf8(texts), batch_bytes):
                new = list(set().union(*group).difference(known))
                encoded = tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
                known.update(zip(new, map(len, encoded)))
                counts.extend(sum(map(known.__getitem__, words)) for words in group)
                if len(known) > known_words:
                    known.clear()
            yield pa.array(counts, pa.int64())

    return counted(text)


def _by_size(texts: Iterator[bytes], limit: int) -> Iterator[list[list[bytes]]]:
    """The texts as lists of words, in groups of about ``limit`` bytes."""
    group, size = [], 0
    for text in texts:
        group.append(text.split())
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group
