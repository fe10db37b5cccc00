"""Exact duplicates by radix partitioning, most significant bytes first.

Documents are split by successive digits of their text until each group is a
single document or has no bytes left; what ends together is equal, byte for
byte, and no digest decides anything. The first digit is the length, the next
ones are runs of bytes, each ``_GROWTH`` times as long as the one before, so
even texts of gigabytes end after a few passes. A document that is alone in its
group leaves at once, hence only texts that agree so far are carried on.

A pass counts each digit before any text moves. Only digits found twice come
back to the documents, and they are few, however many copies share one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.frames import ASCII_SPACE, stored

_FIRST_BYTES, _GROWTH = 64, 64


def single_spaced(text: Column) -> Column:
    """A text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{ASCII_SPACE}]+", " ")


def exact_groups(documents: DataFrame, text: Column, *carried: str | Column) -> DataFrame:
    """One row per document: ``row`` (a struct of the ``carried`` columns), ``keep_id``, ``group_size`` and ``kept``.

    Documents with equal ``text`` form a group; nulls are equal to each other.
    The row with the smallest ``doc_id`` stays, one without id only if none has
    any. Of repeated rows with that id, one stays.
    """
    rest = F.coalesce(text, F.lit("")).cast("binary")
    live = documents.select(F.struct(*carried).alias("row"), "doc_id", rest.alias("rest"))
    live = live.withColumn("branch", F.octet_length("rest").cast("long"))
    alone, together, width = [], [], _FIRST_BYTES
    while True:
        live = live.withColumn("digit", F.substring("rest", 1, width))
        found = live.groupBy("branch", "digit").agg(F.count("*").alias("size"), F.min("doc_id").alias("first_id")).where("size > 1")
        found = stored(found.withColumn("next", F.monotonically_increasing_id()), "exact")
        left = F.when(F.col("size").isNotNull(), F.expr(f"substring(rest, {width + 1})"))
        # Always a sort-merge join: Spark splits a digit that many texts share over several tasks.
        split = live.join(found.hint("merge"), ["branch", "digit"], "left")
        split = stored(split.select("row", "doc_id", "size", "first_id", F.col("next").alias("branch"), left.alias("rest")), "exact")
        alone.append(split.where("size is null"))
        together.append(split.where("octet_length(rest) = 0").withColumn("pass", F.lit(len(together))))
        live = split.where("octet_length(rest) > 0").select("row", "doc_id", "branch", "rest")
        if live.isEmpty():
            break
        width *= _GROWTH

    members = reduce(DataFrame.union, together).withColumn("is_first", F.col("doc_id").eqNullSafe(F.col("first_id")))
    repeated = Window.partitionBy("pass", "branch").orderBy("doc_id")  # one row, unless whole rows are repeated
    firsts = members.where("is_first").withColumn("kept", F.row_number().over(repeated) == 1)
    result = lambda rows, keep_id, size, kept: rows.select("row", F.col(keep_id).alias("keep_id"), size.alias("group_size"), kept.alias("kept"))
    return (
        result(reduce(DataFrame.union, alone), "doc_id", F.lit(1).cast("long"), F.lit(True))
        .union(result(members.where("not is_first"), "first_id", F.col("size"), F.lit(False)))
        .union(result(firsts, "first_id", F.col("size"), F.col("kept")))
    )


def without_copies(documents: DataFrame, text: Column) -> DataFrame:
    """The documents that stay, with all their columns."""
    return exact_groups(documents, text, *documents.columns).where("kept").select("row.*")
