"""SpotSigs: document fingerprints from the words that follow common words.

Running text is full of common words ("the", "und", "les"), menus and lists
are not. Each common word is an anchor; the anchor and the next few content
words after it, common words skipped, form one signature. The set of a
text's signatures is its fingerprint, and two texts are as alike as the
Jaccard similarity of their sets (Theobald et al., "SpotSigs", 2008).

Lists, and texts in other languages, have few anchors or none. There each
content word that no anchor's signature reaches starts one of its own, so that
every word of a text counts.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.frames import checkpointed

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their they this to was were which will with you "
    "als am auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht noch sich sie sind so und von vor war wie wird zu zum "
    "au aux avec ce cette dans de du elle en est et il je la le les leur mais ne nous ont ou par pas plus pour que qui sa se ses son sont sur un une vous "
    "al como con del el esta este fue ha las lo los más no para pero por se sin sobre su sus una y ya"
).split()
_JOINT = "\x01"


def signatures(text: Column, chain: int = 2) -> Column:
    """The distinct signatures of a text as 64-bit hashes.

    A signature is one anchor, or several in a row, with the following
    ``chain`` content words, fewer at the end of the text. The start of a text
    counts as an anchor, and its first word is a signature by itself, so that
    short texts have some too. A content word with no anchor before it or
    before the ``chain - 1`` words ahead of it starts a signature without one. Words are runs of letters and digits; a text
    of other characters is one signature. Null and blank texts have none.
    """
    word, other = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}\x01]+"
    anchor = f"(?<!{word})({'|'.join(dict.fromkeys(ANCHORS))}){other}(?={word})"
    text = F.lower(F.coalesce(text, F.lit("")))

    def chains(words: Column, bare: Column) -> Column:
        follow = lambda i: (F.get(bare, i + n) for n in range(1, chain))
        anchored = lambda w: F.contains(w, F.lit(_JOINT))
        reached = lambda i: reduce(or_, (anchored(F.get(words, i - n)) for n in range(1, chain)), i < chain)
        starts = lambda w, i: (i == 0) | anchored(w) | ~reached(i)
        found = F.transform(words, lambda w, i: F.when(starts(w, i), F.xxhash64(w, *follow(i))))
        return F.array_append(found, F.when(F.btrim(text, F.lit(" \t\n\v\f\r")) != "", F.xxhash64(F.coalesce(F.get(words, F.lit(0)), text))))

    def of_words(words: Column) -> Column:
        bare = F.transform(words, lambda w: F.substring_index(w, _JOINT, -1))
        return _let(bare, lambda bare: chains(words, bare))

    joined = F.split(F.regexp_replace(text, anchor, f"$1{_JOINT}"), other)
    return F.array_sort(F.array_distinct(F.array_compact(_let(F.array_remove(joined, ""), of_words))))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def digest(signatures: Column) -> Column:
    """A short text that is equal for equal sets of signatures."""
    return F.sha2(F.array_join(signatures.cast("array<string>"), " "), 256)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures; two empty sets are equal."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(common / F.nullif(F.size(a) + F.size(b) - common, F.lit(0)), F.lit(1.0))


def similar_pairs(documents: DataFrame, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All pairs of different fingerprints with a likeness of ``threshold`` or more, and who has which.

    Returns the links (a, b, likeness) between fingerprint digests, and the
    members (doc_id, fingerprint). Documents with equal fingerprints appear as
    members only, so copies never multiply the links.

    Sets can only be so alike if their lengths are within the threshold of each
    other and they share one of their rarest signatures. Candidates therefore
    meet by length band and rare signature, and only those are compared.
    """
    members = checkpointed(documents.select("doc_id", signatures(F.col("text")).alias("set")).select("doc_id", digest(F.col("set")).alias("fingerprint"), "set"))
    sets = members.where(F.size("set") > 0).groupBy("fingerprint").agg(F.first("set").alias("set"))
    single = sets.select("fingerprint", F.explode("set").alias("signature"))
    spread = single.groupBy("signature").agg(F.count("*").alias("texts"))
    ranked = single.join(spread, "signature").groupBy("fingerprint")
    ranked = ranked.agg(F.array_sort(F.collect_list(F.struct("texts", "signature"))).alias("ranked"))
    length = F.size("ranked")
    rare = F.slice("ranked", 1, length - F.ceil(length * threshold - 1e-9).cast("int") + 1)
    band = F.floor(-F.log(length.cast("double")) / math.log(threshold) + 1e-9).cast("int")
    index = ranked.select("fingerprint", length.alias("length"), band.alias("band"), F.explode(rare["signature"]).alias("signature"))
    probe = index.select(F.col("fingerprint").alias("a"), F.col("length").alias("a_length"), "signature", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"))
    pairs = index.withColumnRenamed("fingerprint", "b").join(probe, ["signature", "band"])
    in_order = F.expr("(a_length, a) < (length, b)") & (F.col("a_length") >= F.col("length") * threshold - 1e-9)
    pairs = pairs.where(in_order).select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.toDF(side, f"{side}_set"), side)
    links = pairs.select("a", "b", likeness(F.col("a_set"), F.col("b_set")).alias("likeness"))
    return links.where(F.col("likeness") >= threshold), members.select("doc_id", "fingerprint")


def with_next(documents: DataFrame, *columns: Column) -> DataFrame:
    """``doc_id``, ``text``, ``columns``, and as ``next`` a struct of text and columns of the next document.

    Documents come by descending ``doc_id`` (null last, then by text) and the
    last is followed by the first. They are split into runs of consecutive ids
    between quantiles; the first document of each run is also sent to the run
    before it, to follow that run's last one.
    """
    session = documents.sparkSession
    runs = 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
    quantiles = F.percentile_approx("doc_id", [i / runs for i in range(1, runs)], 20 * runs)
    ends, largest = documents.agg(quantiles, F.max("doc_id")).first()
    ends = sorted(set(ends or []))
    run = _number_below(ends, F.col("doc_id"))
    at_end = F.get(F.lit(ends) if ends else F.array().cast("array<long>"), run).eqNullSafe(F.col("doc_id"))
    copies = F.array(F.struct(run.alias("run"), F.lit(False).alias("extra")))
    copies = F.concat(copies, F.when(at_end, F.array(F.struct((run + 1).alias("run"), F.lit(True).alias("extra")))).otherwise(F.array()))
    copies = F.concat(copies, F.when(F.col("doc_id").eqNullSafe(F.lit(largest)), F.array(F.struct(F.lit(0).alias("run"), F.lit(True).alias("extra")))).otherwise(F.array()))
    dealt = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.inline(copies)).repartition("run")
    own = dealt.select("run", "extra", "doc_id", F.struct("text", *columns).alias("own"))
    order = Window.partitionBy("run").orderBy("extra", F.desc_nulls_last("doc_id"), "own.text")
    return own.withColumn("next", F.lead("own").over(order)).where(~F.col("extra")).select("doc_id", "own.*", "next")


def _number_below(ends: list[int], value: Column) -> Column:
    """How many of the sorted ``ends`` are smaller than ``value``, by halving."""
    steps = [1 << i for i in reversed(range(len(ends).bit_length()))]
    if not steps:
        return F.lit(0)
    further = lambda at, step: F.when(F.get(F.lit(ends), at + step - 1) < value, at + step).otherwise(at)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further)
