"""A prefix tree over conversations: which openings they share, and what storing shared openings once would save.

A node is a distinct sequence of first turns. Counts of whole subtrees are
rolled up in bands of ``BAND`` depths: every node adds to its ancestors inside its
band, all at once. Then, from the deepest band upwards, the finished total of
each band's top nodes is added to the ancestors in the band above. So a node is
repeated at most ``BAND`` times, and there is one step for every ``BAND`` turns
of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodix.llm.stored import stored

BAND = 16
#: Conversation ids of one node are joined in blocks of so many consecutive ids before they are hashed.
ID_BLOCK = 4096


def turn_keys(conversations: DataFrame) -> DataFrame:
    """Per turn: conv_id, place (from 1), two hashes of role and text, and size, the UTF-8 bytes of the text.

    Turns are ordered by ``turn``, null first, and those that repeat a number by their
    hashes. Null roles and texts count as empty. Rows without a conv_id belong
    to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = conversations.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("k1"),
        F.xxhash64(text, F.lit(1), role).alias("k2"),
        F.octet_length(text).cast("long").alias("size"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "k1", "k2")
    return hashed.select("conv_id", F.row_number().over(order).alias("place"), "k1", "k2", "size")


def share_openings(turns: DataFrame, family: int = 5, longest: int = 8) -> DataFrame:
    """Replace the first turns of every conversation by those of the first one of its family.

    Conversations are families of ``family`` consecutive ids. How many turns
    are replaced, 0 to ``longest``, follows from the conversation's id. A
    conversation always keeps a row with place 0, even if no turn is left.
    """
    replaced = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    own = turns.where(F.col("place") > replaced).withColumn("part", F.lit(1))
    ids = turns.where("place = 1").select("conv_id")
    first = turns.where((F.col("conv_id") % family == 0) & (F.col("place") <= longest))
    members = F.explode(F.sequence(F.col("conv_id"), F.col("conv_id") + family - 1))
    given = first.select(members.alias("conv_id"), "place", "k1", "k2", "size").where(F.col("place") <= replaced)
    given = given.join(ids, "conv_id", "left_semi").withColumn("part", F.lit(0))
    starts = ids.select("conv_id", F.lit(0).alias("place"), *[F.lit(0).cast("long").alias(c) for c in ("k1", "k2", "size")], F.lit(-1).alias("part"))
    every = own.unionByName(given).unionByName(starts)
    order = Window.partitionBy("conv_id").orderBy("part", "place")
    return every.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "k1", "k2", "size")


def _steps(turns: DataFrame) -> DataFrame:
    """Per conversation and depth: the node reached, its ancestors up to the top of the band, and whether it ends there."""
    order = Window.partitionBy("conv_id").orderBy("place")
    sofar = order.rowsBetween(Window.unboundedPreceding, 0)

    def prefix(*parts: str) -> Column:
        # Hashes hold the place, so the same turns in another order make another sum.
        return F.bit_xor(F.when(F.col("place") > 0, F.xxhash64(*parts)).otherwise(F.lit(0).cast("long"))).over(sofar)

    named = turns.select(
        "conv_id",
        F.col("place").alias("depth"),
        "place",
        "size",
        F.struct(prefix("place", "k1", "k2").alias("a"), prefix("k2", "place", "k1").alias("b")).alias("node"),
        F.lead("place").over(order).isNull().alias("ends"),
    )
    above = F.collect_list("node").over(order.rowsBetween(-BAND, -1))
    in_band = (F.col("depth") - 1) % BAND + 1
    return named.select(
        "conv_id",
        "depth",
        "size",
        "node",
        "ends",
        # nearest first
        F.when(F.col("depth") > 0, F.slice(F.reverse(above), 1, in_band)).otherwise(F.array().cast("array<struct<a:bigint,b:bigint>>")).alias("above"),
    )


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """Per node: n_leaves and saved_bytes of its subtree, and n_children, in one or more rows that add up."""
    top = F.col("depth") % BAND == 0
    own = [(F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes")]
    sums = [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes")]
    reached = F.concat(F.array("node"), F.when(top, F.slice("above", 1, 0)).otherwise(F.col("above")))
    within = nodes.select(*own, F.posexplode(reached).alias("steps", "node"))
    within = stored(within.groupBy("node").agg(*sums, F.count_if(F.col("steps") == 1).alias("n_children")), "band-totals")
    tops = nodes.where(top & (F.col("depth") > 0)).select("node", "depth", "above").join(within.drop("n_children"), "node")
    tops = stored(tops, "band-tops")
    deepest = tops.agg(F.max("depth")).first()[0] or 0
    total, below = within, None
    for depth in range(deepest, 0, -BAND):
        level = tops.where(F.col("depth") == depth).drop("depth")
        if below is not None:
            level = level.unionByName(level.select("node", "above").join(below.drop("n_children"), "node"))
        up = level.select("n_leaves", "saved_bytes", F.posexplode("above").alias("steps", "node"), F.col("node").alias("child"))
        # A band top may come in two rows, its own band's total and what it got from below, but is one child.
        children = F.count_distinct(F.when(F.col("steps") == 0, F.col("child"))).alias("n_children")
        below = stored(up.groupBy("node").agg(*sums, children), "totals-from-below")
        total = total.unionByName(below)
    return total


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    Ids are joined in blocks, and a task hashes the blocks of a node one by one, so no list is ever held whole.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    blocks = ends.groupBy("node", block.alias("block")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    joined = blocks.select("node.a", "node.b", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1, 3)]):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
            done = []
        if node is not None:
            yield _digests([(*node, digest.hexdigest())])

    ordered = joined.repartition("a", "b").sortWithinPartitions("a", "b", "block")
    return ordered.mapInArrow(run, "a bigint, b bigint, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(kinds)], schema=kinds)


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from ``turns`` as ``share_openings`` returns them.

    - conv_id, depth: smallest conversation that starts so, and the number of turns; together they name the node
    - parent_conv_id: conv_id of the node one turn shorter, null for the root
    - n_convs: conversations that start so; n_children: different next turns
    - n_leaves: ends of the tree below (a node without children is its own)
    - saved_bytes: text bytes saved below and here by storing every node's last turn once
    - ends_sha256: digest of the ids of conversations that have no further turn

    An empty table has no nodes, not even a root.
    """
    steps = stored(_steps(turns), "conversation-steps")
    nodes = steps.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        F.max("size").alias("size"),
        F.first("above").alias("above"),
    )
    nodes = stored(nodes, "conversation-nodes")
    totals = _rolled_up(nodes).groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_bytes", "n_children")])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.withColumn("parent", F.try_element_at("above", F.lit(1))).join(totals, "node")
    out = out.join(_hashed_ids(steps.where("ends").select("node", "conv_id")), "node", "left").join(parents, "parent", "left")
    return out.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
