"""A Merkle manifest of a dataset: one root digest, and a proof for each row.

The rows of a tree are its leaves, in order. Every ``FANOUT`` consecutive nodes
are hashed into one until a single root remains. Who holds the root can check
any row with its *path*: the digests beside it on the way up.

Leaves are dealt into blocks of 4096. Each block hashes its own subtree; from
there on, blocks find root and path by a butterfly exchange. In each round the
``FANOUT`` subtrees below one node swap their roots: block number k of one
meets block number k of the others, and each hashes the node above for itself.
So every block knows the whole way up when the last round ends, and no result
has to be sent down again. A subtree at the end of a tree has fewer blocks; they
also send to the numbers it lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.frames import stored

FANOUT = 16
_BLOCK_LEVELS = 3
_NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    text = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def manifest(leaves: DataFrame, *order: str) -> DataFrame:
    """The proofs of a forest whose roots, by ``tree`` with null first, are the leaves of one more tree.

    ``leaves`` has ``tree`` (a text), ``leaf``, ``row`` (a struct to carry
    along) and the columns ``order``; ties among these go by ``leaf``. Returns
    one row per leaf: ``row``, ``leaf``, ``subroot``, ``root``, and ``path``,
    which leads over the subroot to the root.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))  # sorts like null, then text
    blocks = _blocks(named, *order)
    upper = _exchanged(blocks)
    subroots = upper.where("block = 0").select(F.lit("").alias("tree"), F.col("node").alias("leaf"), F.struct("tree").alias("row"), F.col("tree").alias("name"))
    top_blocks = _blocks(subroots, "name")
    top = _leaf_paths(top_blocks, _exchanged(top_blocks)).select("row.tree", F.col("path").alias("top_path"), F.col("node").alias("root"))
    upper = upper.join(top, "tree").withColumn("path", F.concat("path", "top_path")).drop("top_path")
    return _leaf_paths(blocks, upper).select("row", "leaf", F.col("node").alias("subroot"), "root", "path")


def _blocks(leaves: DataFrame, *order: str) -> DataFrame:
    """``tree``, ``block``, ``leaves`` in order, the digests of the levels above (``level1`` up) and the block's ``node``.

    Leaves are numbered without sorting a tree in one task: by their place in a
    range of leaves, and the number of leaves that earlier ranges hold.
    """
    order = [*order, "leaf"]
    ranged = leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    ranged = stored(ranged.select("tree", "part", *dict.fromkeys(order), "row"), "merkle")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("tree", "part").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(earlier))
    before = before.where("before > 0").select("tree", "part", "before")  # only a range's first tree can have begun earlier
    size = FANOUT**_BLOCK_LEVELS
    placed = ranged.withColumn("number", F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1)
    placed = placed.join(F.broadcast(before), ["tree", "part"], "left").withColumn("place", F.col("number") + F.coalesce("before", F.lit(0)))
    inside = F.struct((F.col("place") % size).cast("int").alias("at"), "leaf", "row")
    blocks = placed.groupBy("tree", F.expr(f"place div {size}").alias("block")).agg(F.array_sort(F.collect_list(inside)).alias("leaves"))
    blocks = blocks.withColumn("level0", F.transform("leaves", lambda leaf: leaf["leaf"]))
    for level in range(_BLOCK_LEVELS):
        nodes = F.col(f"level{level}")
        runs = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
        above = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i, FANOUT), ""), 256))
        blocks = blocks.withColumn(f"level{level + 1}", F.when(_is_hashed(level), above).otherwise(nodes))
    return stored(blocks.withColumn("node", F.col(f"level{_BLOCK_LEVELS}")[0]).drop("level0", f"level{_BLOCK_LEVELS}"), "merkle")


def _is_hashed(level: int) -> Column:
    """Whether a block hashes this level: its tree must have more than one node there."""
    return (F.col("block") > 0) | (F.size(f"level{level}" if level else "leaves") > 1)


def _exchanged(blocks: DataFrame) -> DataFrame:
    """``tree``, ``block``, its ``path`` above the block, and as ``node`` the root of the tree."""
    sizes = stored(blocks.groupBy("tree").agg((F.max("block") + 1).alias("blocks")), "merkle")
    most = sizes.agg(F.max("blocks")).first()[0] or 0
    state = blocks.select("tree", "block", "node").join(sizes, "tree").withColumn("path", F.expr(_NO_PATH))
    width = 1  # blocks in a whole subtree
    while width < most:
        number, lane, held = F.expr(f"block div {width}"), F.col("block") % width, F.least(F.lit(width), F.expr(f"blocks - block div {width} * {width}"))
        state = state.withColumns({"number": number, "lane": lane})
        lanes = F.when(F.col("number") % FANOUT > 0, F.sequence(lane, F.lit(width - 1).cast("long"), held)).otherwise(F.array(lane))
        sent = state.withColumn("to", F.explode(lanes))
        meeting = Window.partitionBy("tree", F.expr(f"number div {FANOUT}"), "to")
        met = sent.withColumn("met", F.array_sort(F.collect_list(F.struct("number", "node")).over(meeting))).where("to = lane")
        joined = lambda chosen: F.array_join(F.transform(F.filter("met", chosen), lambda other: other["node"]), "")
        beside = F.struct(joined(lambda o: o["number"] < F.col("number")).alias("before"), joined(lambda o: o["number"] > F.col("number")).alias("after"))
        climbs = F.col("blocks") > width
        state = met.select(
            "tree",
            "block",
            "blocks",
            F.when(climbs, F.sha2(joined(lambda o: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
            F.when(climbs, F.array_append("path", beside)).otherwise(F.col("path")).alias("path"),
        )
        width *= FANOUT
    return state.drop("blocks")


def _leaf_paths(blocks: DataFrame, upper: DataFrame) -> DataFrame:
    """One row per leaf: ``leaf``, ``row``, its whole ``path``, and the other columns of ``upper``.

    A block is first taken apart into runs of ``FANOUT`` leaves, so that no row carries more of it than it needs.
    """
    kept = [c for c in upper.columns if c not in ("tree", "block", "path")]

    def run(i: Column) -> Column:
        above = (_beside(F.col(f"level{n}"), F.floor(i / FANOUT ** (n - 1)).cast("int"), _is_hashed(n)) for n in range(1, _BLOCK_LEVELS))
        leaves = F.slice("leaves", i * FANOUT + 1, FANOUT)
        return F.struct(leaves.alias("leaves"), F.concat(F.array_compact(F.array(*above)) if _BLOCK_LEVELS > 1 else F.expr(_NO_PATH), "path").alias("path"))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("leaves") - 1) / FANOUT).cast("int")), run)
    rows = blocks.drop("node").join(upper, ["tree", "block"]).select(*kept, _is_hashed(0).alias("hashed"), F.explode(runs).alias("run"))
    rows = rows.select(*kept, "hashed", "run.path", F.col("run.leaves.leaf").alias("nodes"), F.posexplode("run.leaves").alias("at", "own"))
    first = F.array_compact(F.array(_beside(F.col("nodes"), F.col("at"), F.col("hashed"))))
    return rows.select("own.leaf", "own.row", F.concat(first, "path").alias("path"), *kept)


def _beside(nodes: Column, at: Column, hashed: Column) -> Column:
    """The digests before and after a node in its run, joined; null if the level isn't hashed."""
    place = at % FANOUT
    before, after = F.slice(nodes, at - place + 1, place), F.slice(nodes, at + 2, FANOUT - 1 - place)
    return F.when(hashed, F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))
