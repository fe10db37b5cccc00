"""Line-first cleaning: judge each line, remove the bad ones, then reject texts that lost too much."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.llm.boilerplate import line_key
from tillstream.llm.frames import utf8

_SYMBOLS = b"#*$%&|<>"
_ENDS = tuple(x.encode() for x in (".", "!", "?", ":", ";", '"', "'", ")", "”", "’", "»", "…", "。", "！", "？"))
#: Phrases of page furniture, matched in lower-cased lines.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "enable javascript", "licensed under", "privacy policy",
    "released under the", "subscribe to our newsletter", "terms of service", "terms of use",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode())
#: What stands between the entries of a menu or a breadcrumb trail.
_SEPARATOR = re.compile(r"\s(?:\||/|•|·|»|›|→)\s|\t".encode())


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules; shares are of a line's words.

    ``unfinished_words``: a line of so many words must end in punctuation.
    ``separators``: most words that may hold a menu separator (``|``).
    ``menu_entries``: a line of so many entries of ``entry_words`` words or
    fewer on average is a menu, and so is a run of so many lines of
    ``entry_words`` words or fewer that end without punctuation.
    ``symbols``: most words that may hold another markup symbol.
    ``shouted``: most words that may be written in capitals and end in ``!!``.
    ``lost``: largest share of its words that a text may lose and still be kept.
    """

    unfinished_words: int = 12
    separators: float = 0.2
    menu_entries: int = 4
    entry_words: int = 3
    symbols: float = 0.3
    shouted: float = 0.5
    lost: float = 0.5


def line_fault(line: bytes, words: int, rules: LineRules, furniture: frozenset[int] = frozenset()) -> str | None:
    """The first rule that a line of so many words breaks, or None.

    ``furniture`` has the keys of lines known as boilerplate.
    """
    if line.count(b"|") > rules.separators * words:
        return "navigation"
    entries = len(_SEPARATOR.findall(line.strip())) + 1
    if entries >= rules.menu_entries and words - entries + 1 <= rules.entry_words * entries:
        return "navigation"
    if sum(map(line.count, (b"#", b"*", b"$", b"%", b"&", b"<", b">"))) > rules.symbols * words:
        return "symbols"
    if words > 1 and line.count(b"!!") > rules.shouted * words:
        return "shouting"
    if words >= rules.unfinished_words and not line.rstrip().endswith(_ENDS):
        return "punctuation"
    return "boilerplate" if _BOILERPLATE.search(line.lower()) or furniture and line_key(line) in furniture else None


def stacked_menus(lines: list[bytes], sizes: list[int], rules: LineRules) -> set[int]:
    """Positions of lines in menus with one entry to a line; blank lines between entries do not matter."""
    found, run = set(), []
    for i, (line, size) in enumerate(zip(lines, sizes)):
        if not size:
            continue
        if size <= rules.entry_words and not line.rstrip().endswith((*_ENDS, b",")):
            run.append(i)
            continue
        if len(run) >= rules.menu_entries:
            found.update(run)
        run = []
    return found.union(run) if len(run) >= rules.menu_entries else found


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the text."""
    windows = lambda: zip(*(words[i:] for i in range(width)))
    if len(set(windows())) == max(0, len(words) - width + 1):
        return 0
    counts, covered, end = Counter(windows()), 0, 0
    for start, window in enumerate(windows()):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


_RESULT = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")]
    + [("clean_text", pa.string())]
)


def line_quality(text: Column, rules: LineRules = LineRules(), furniture: frozenset[int] = frozenset()) -> Column:
    """Counts over each whole text, and the text without its bad lines.

    The struct holds n_words; word_chars, the code points in words; n_symbols,
    the characters ``#*$%&|<>``; n_dup_lines, the non-blank lines equal to an
    earlier one; n_repeat_words, the words in repeated five-word windows;
    n_lost_words, the words on removed lines; and clean_text. All counts of a
    null or empty text are 0. ``furniture`` has the keys of boilerplate lines,
    as ``boilerplate.recurring_lines`` finds them.
    """

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lost_words long, clean_text string")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_judge(text, rules, furniture) for text in utf8(texts)], _RESULT)

    return judged(text)


def is_kept(quality: Column, rules: LineRules = LineRules()) -> Column:
    """Whether a text judged by ``line_quality`` has words and lost no more of them than allowed."""
    return (quality["n_words"] > 0) & (quality["n_lost_words"] <= rules.lost * quality["n_words"])


def _judge(text: bytes, rules: LineRules, furniture: frozenset[int]) -> tuple:
    words, lines = text.split(), text.split(b"\n")
    sizes = [len(line.split()) for line in lines]
    full = [line for line, size in zip(lines, sizes) if size]
    menus = stacked_menus(lines, sizes, rules)
    good = [not size or i not in menus and line_fault(line, size, rules, furniture) is None for i, (line, size) in enumerate(zip(lines, sizes))]
    return (
        len(words),
        len(text.decode()) - sum(map(text.count, b" \t\n\v\f\r")),
        sum(text.count(symbol) for symbol in _SYMBOLS),
        len(full) - len(set(full)),
        repeated_words(words),
        sum(size for size, ok in zip(sizes, good) if not ok),
        b"\n".join(line for line, ok in zip(lines, good) if ok).decode(),
    )
