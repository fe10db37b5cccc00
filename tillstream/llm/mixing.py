"""Mix sources to target weights: whole epochs first, then a weighted sample of documents.

A source whose target is 2.3 times its size gives every document twice and
0.3 of its words once more. The part is an Efraimidis-Spirakis sample: each
document draws an exponential key, divided by its quality weight, and the
documents with the smallest keys are taken until the budget is used up. The
draw comes from a hash of ``doc_id`` and text, so reruns agree.

Only one number for each source decides: the largest key that is taken. To
find it without sorting a source in one task, keys are first summed by slices
of nearly equal size; only the slice that holds the budget's end is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.frames import ASCII_SPACE, checkpointed, draw

_LEAST_WEIGHT = 0.1
_SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    core = F.btrim(text, F.lit(" \t\n\v\f\r"))
    return F.when(core != "", F.size(F.split(core, f"[{ASCII_SPACE}]+"))).otherwise(0).cast("long")


def quality_weight(text: Column, words: Column) -> Column:
    """From 0.1 to 1: the share of lines that don't repeat, halved if the mean word isn't 3 to 10 characters long."""
    lines = F.split(text, "\n")
    usual = F.when(F.char_length(text).between(4 * words, 11 * words), 1.0).otherwise(0.5)
    return F.greatest(F.lit(_LEAST_WEIGHT), F.coalesce(usual * F.size(F.array_distinct(lines)) / F.size(lines), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], epochs: int) -> DataFrame:
    """Add ``target`` to a table of sources and their ``source_size``: one row for each source.

    The sources, by name with null last, take turns in having the ``weights``
    and share the sum of all sizes in proportion. A target stops at ``epochs``
    times its source's size and the excess is shared again, which ends with
    target = min(epochs * size, level * weight) for one common level.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    most = F.col("source_size") * epochs
    all_sources = Window.partitionBy()
    before = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(most).over(before), F.lit(0))
    open_weight = F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(all_sources) - full) / open_weight
    return (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", most / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(all_sources))
        .select("source", "source_size", F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def drawn(documents: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and the sampling ``key`` of every document, and ``others``."""
    words = documents.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"), *others)
    key = -F.log(draw(F.lit("mix"), "doc_id", "text") + 2.0**-54) / quality_weight(F.col("text"), F.col("size"))
    return words.select("doc_id", "source", "size", key.alias("key"), *others)


def with_slice(draws: DataFrame) -> DataFrame:
    """Add ``slice``, which rises with the key; no slice holds much more than 10 / 4096 of a source."""
    return draws.withColumn("slice", F.floor(_SLICES * (1 - F.exp(-_LEAST_WEIGHT * F.col("key")))).cast("int"))


def mixing_plan(draws: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: int = 3) -> DataFrame:
    """One row for each source: source_size, target, whole_epochs, last_slice and last_key.

    The budget left after whole epochs ends in ``last_slice``, at ``last_key``
    (null if no document of the slice is taken). The document on which it ends
    is taken if at least half of it fits.
    """
    draws = with_slice(draws)
    sums = draws.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, epochs)
    whole = F.coalesce(F.floor(F.expr("target / nullif(source_size, 0)")), F.lit(0)).cast("int")
    earlier = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("slice_size").over(earlier.orderBy("slice")), F.lit(0))
    room = F.expr("target - whole_epochs * source_size - before")
    last_slices = (
        _by_source(targets.withColumn("whole_epochs", whole), sums.withColumn("before", before))
        .withColumn("room", room)
        .where("room >= 0 and room < slice_size")
        .select("source", F.col("slice").alias("last_slice"), "room")
    )
    inside = _by_source(draws, F.broadcast(last_slices)).where("slice = last_slice")  # one row for each source
    used = F.coalesce(F.sum("size").over(earlier.orderBy("key", "doc_id")), F.lit(0)) + F.col("size") / 2
    last_keys = inside.withColumn("used", used).groupBy("source", "last_slice").agg(
        F.max(F.when(F.col("used") <= F.col("room"), F.col("key"))).alias("last_key")
    )
    return _by_source(targets.withColumn("whole_epochs", whole), last_keys, "left")


def mixed(draws: DataFrame, plan: DataFrame, epochs: int) -> DataFrame:
    """Add the columns of the plan and ``copies``, how often the mix takes each row of ``draws``, at most ``epochs`` times."""
    once_more = F.expr("slice < last_slice or slice = last_slice and key <= last_key")
    joined = _by_source(with_slice(draws), F.broadcast(plan))  # one row for each source
    copies = F.col("whole_epochs") + F.coalesce(once_more, F.lit(False)).cast("int")
    return joined.withColumn("copies", F.least(copies, F.lit(epochs)))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: int = 3) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    Documents without words belong to their source but add nothing to it.
    Rows equal in id and text draw the same key and are taken together.
    """
    draws = checkpointed(drawn(documents))
    return mixed(draws, mixing_plan(draws, weights, epochs), epochs).select("doc_id", "size", "source_size", "target", "copies")


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: int = 3) -> DataFrame:
    """The mix itself: each row of ``documents`` as many times as it is taken, with its own columns."""
    plan = checkpointed(mixing_plan(checkpointed(drawn(documents)), weights, epochs))
    rows = drawn(documents.withColumn("row", F.struct("*")), "row")
    copies = F.expr("explode(array_repeat(row, copies))")
    return mixed(rows, plan, epochs).select(copies.alias("row")).select("row.*")


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null is a source like any other."""
    right = right.withColumnRenamed("source", "other_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("other_source")), how).drop("other_source")
