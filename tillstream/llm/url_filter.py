"""Judge URLs by pattern rules, each indexed by its rarest literal token.

A rule can only match a URL that contains its literal tokens. Of these, the
one that the fewest URLs have is the rule's key in the index. Each URL looks
up its own tokens, and only the rules found that way run their expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.constants import lookup_table


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the addresses (host, then path) that a pattern fits.

    In ``pattern``, ``*`` stands for any characters and ``^`` for one that is
    neither a letter nor a digit, or for either end. With ``site`` the pattern is
    the start of an address, subdomains of its host included. Of several
    fitting rules the highest ``rank`` wins, then the longest pattern.
    """

    pattern: str
    verdict: str
    site: bool = False
    rank: int = 0

    def expression(self) -> str:
        parts = {"*": ".*", "^": "(?:^|$|[^a-zA-Z0-9])"}
        body = "".join(parts.get(c) or re.escape(c) for c in self.pattern)
        return f"^(?:[^/]*\\.)?{body}" if self.site else body

    def tokens(self) -> list[str]:
        """Runs of letters and digits that every fitting address has between separators."""
        start = "^" if self.site else "*"
        return re.findall(r"(?<![*a-zA-Z0-9])[a-zA-Z0-9]+(?![*a-zA-Z0-9])", f"{start}{self.pattern}*")


#: Words in addresses of advertising, gambling, adult and spam sites.
UNWANTED_WORDS = (
    "adult", "ads", "adserver", "apuestas", "bets", "betting", "casino", "escort", "gluecksspiel", "kasino", "pills",
    "poker", "porn", "porno", "spam", "sportwetten", "tragaperras", "viagra", "xxx",
)
#: Phrases whose words are harmless alone: shops without prescription, bets, loans, fakes, bought links and essays.
UNWANTED_PHRASES = (
    "achat de liens", "buy backlinks", "buy followers", "casas de apuesta", "cheap meds", "comprar seguidores", "essay writing service",
    "free slots", "free spins", "get rich quick", "kredit ohne schufa", "no deposit bonus", "no prescription", "ohne rezept",
    "online pharmacy", "paris sportifs", "payday loans", "replica watches", "sans ordonnance", "sin receta", "wett bonus",
)
UNWANTED = [UrlRule(f"^{phrase.replace(' ', '^')}^", "block") for phrase in (*UNWANTED_WORDS, *UNWANTED_PHRASES)]


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, "[^a-zA-Z0-9]+"))


def rule_index(addresses: DataFrame, rules: Sequence[UrlRule]) -> Mapping[str, list[UrlRule]]:
    """The rules by the token that the fewest rows of ``address`` have.

    Only tokens of the rules are counted. Rules without a token are kept under
    the empty text, and every address looks there too.
    """
    tokens = sorted({token for rule in rules for token in rule.tokens()})
    found = addresses.select(F.explode(address_tokens(F.col("address"))).alias("token"))
    wanted = lookup_table(dict.fromkeys(tokens, True), "boolean")
    counts = {row["token"]: row["count"] for row in found.where(wanted(F.col("token"))).groupBy("token").count().collect()}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda token: (counts.get(token, 0), token), default="")].append(rule)
    return index


def best_rule(address: Column, index: Mapping[str, list[UrlRule]]) -> Column:
    """The winning rule of an address as a struct of rank, length, pattern, verdict and expression, or null."""
    entries = {
        token: [{"rank": r.rank, "length": len(r.pattern), "pattern": r.pattern, "verdict": r.verdict, "expression": r.expression()} for r in rules]
        for token, rules in index.items()
    }
    find = lookup_table(entries, "array<struct<rank: int, length: int, pattern: string, verdict: string, expression: string>>")
    tokens = F.array_union(address_tokens(address), F.array(F.lit("")))
    candidates = F.flatten(F.filter(F.transform(tokens, find), F.isnotnull))
    return F.array_max(F.filter(candidates, lambda rule: F.regexp_like(address, rule["expression"])))
