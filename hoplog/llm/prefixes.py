"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a sequence of turns that conversations begin with; its members are
these conversations.  Every turn gets a path, a 128-bit hash of the conversation
up to it, so equal paths are one node.

**Blocks.** Conversations are first grouped by the paths at the ends of blocks
of ``BLOCK`` turns.  Where all members of one block's end go through the same
next block, its inner turns have the same members too and need no grouping.

**Turns.** Only inside the other blocks, where members part or end, are turns
grouped one by one.

**Sums over subtrees** need no walk through the levels.  Each node belongs to
its smallest member, which then owns a chain of nodes down to its last turn.
The subtree of a node holds the rest of its own chain and the whole chains of
its other members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplog.llm.columns import WORD, stored, text_or_empty

#: Turns in a block.
BLOCK = 4


def _turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, from 0 for the root: path, the path above, and those that bound its block."""
    role, text = text_or_empty("role"), text_or_empty()
    spoken = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("_spoken"), "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("_digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    ids = spoken.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("_spoken"), F.lit("").alias("_digest"), F.lit(0).cast("long").alias("words"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("_spoken", F.asc_nulls_first("turn"), "_digest")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    in_block = Window.partitionBy("conv_id", "block")

    def half(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "depth", "_digest")).over(upto)

    return (
        spoken.unionByName(roots, allowMissingColumns=True)
        .withColumn("depth", F.row_number().over(order) - 1)
        .withColumn("path", F.struct("depth", half(1).alias("a"), half(2).alias("b")))
        .withColumn("above", F.lag("path").over(order))
        .withColumn("n_turns", F.max("depth").over(whole))
        .withColumn("block", F.ceil(F.col("depth") / BLOCK))
        .withColumn("block_end", F.max("path").over(in_block))
        .withColumn("block_start", F.min("above").over(in_block))
        .select("conv_id", "path", "above", "words", "n_turns", "block_end", "block_start")
    )


def _shared_blocks(steps: DataFrame) -> DataFrame:
    """Ends of the blocks that all conversations go through which reach the block before."""
    ends = steps.where(F.col("path.depth") % BLOCK == 0).groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.min("block_start").alias("block_start")
    )
    before = ends.select(F.col("path").alias("block_start"), F.col("n").alias("n_before"))
    return ends.join(before, "block_start").where("n = n_before").select(F.col("path").alias("block_end"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each path; the rows come sorted, and only one hash is open at a time."""
    path, digest, done = None, None, []
    for batch in batches:
        ids = pc.cast(batch.column("conv_id"), pa.string()).to_pylist()
        paths = batch.column("path").to_pylist()
        begin = 0
        for i in range(1, len(ids) + 1):
            if i < len(ids) and paths[i] == paths[begin]:
                continue
            if paths[begin] == path:
                digest.update(b",")
            else:
                if path is not None:
                    done.append({"path": path, "ends_sha256": digest.hexdigest()})
                path, digest = paths[begin], hashlib.sha256()
            digest.update(",".join(ids[begin:i]).encode())
            begin = i
        if done:
            yield pa.RecordBatch.from_pylist(done, _DIGESTS)
            done = []
    if path is not None:
        yield pa.RecordBatch.from_pylist([{"path": path, "ends_sha256": digest.hexdigest()}], _DIGESTS)


_PATH = pa.struct([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])
_DIGESTS = pa.schema([("path", _PATH), ("ends_sha256", pa.string())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further ones (conv_id) that have no turns.
    Returns per node: conv_id, its smallest member; depth, in turns;
    parent_conv_id (NULL for the root); n_convs, its members; n_children;
    n_leaves, nodes without children in its subtree, itself included;
    saved_tokens, the words in its subtree that a store of shared prefixes holds
    once instead of once per member; ends_sha256, the digest of the ids of the
    members that end here, ascending and comma-joined.

    Turns go by ``turn``, NULL first; equal numbers by content.  A NULL role or
    text is empty.  Rows without conv_id belong to no conversation and are left
    out.  An empty table has no nodes.  Repeated rows are repeated turns.
    """
    steps = stored(_turn_paths(turns, conversations), "turn-paths")
    shared = stored(_shared_blocks(steps), "shared-blocks").withColumn("whole", F.lit(True))
    single = stored(
        steps.join(shared, "block_end", "left").where(F.col("whole").isNull() | (F.col("path") == F.col("block_end"))),
        "grouped-turns",
    )
    groups = stored(single.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_turns").alias("_longest"),
        F.min("above").alias("above"), F.min("words").alias("words"), F.max("whole").alias("whole"),
    ), "turn-groups")
    inner = steps.join(
        groups.where("whole").select("conv_id", F.col("path").alias("block_end"), "n_convs"), ["conv_id", "block_end"]
    ).where(F.col("path") != F.col("block_end"))
    columns = ["path", "above", "conv_id", "n_convs", "words"]
    nodes = groups.select(
        *columns, F.col("path").alias("group"), (F.col("_longest") == F.col("path.depth")).cast("long").alias("leaf")
    ).unionByName(inner.select(*columns, F.col("block_end").alias("group"), F.lit(0).cast("long").alias("leaf")))

    rest = Window.partitionBy("conv_id").orderBy(F.desc("path")).rowsBetween(Window.unboundedPreceding, 0)
    chain = Window.partitionBy("conv_id")
    saved = (F.col("n_convs") - 1) * F.col("words")
    nodes = stored(nodes.select(
        "*", F.sum(saved).over(rest).alias("saved_below"), F.sum("leaf").over(rest).alias("leaves_below"),
        F.sum(saved).over(chain).alias("saved_own"), F.sum("leaf").over(chain).alias("leaves_own"),
    ), "nodes")
    chains = nodes.groupBy("conv_id").agg(F.max("saved_own").alias("_saved"), F.max("leaves_own").alias("_leaves"))
    sums = single.join(chains, "conv_id").groupBy(F.col("path").alias("group")).agg(
        F.sum("_saved").alias("saved_all"), F.sum("_leaves").alias("leaves_all")
    )
    parents = nodes.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("above IS NOT NULL").groupBy(F.col("above").alias("path")).agg(F.count(F.lit(1)).alias("n_children"))
    ended = steps.where("path.depth = n_turns").select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    digests = ended.mapInArrow(_digests, "path struct<depth:int,a:long,b:long>, ends_sha256 string")
    return (
        nodes.join(sums, "group").join(parents, "above", "left").join(children, "path", "left").join(digests, "path", "left")
        .select(
            "conv_id", F.col("path.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            (F.col("leaves_all") - F.col("leaves_own") + F.col("leaves_below")).alias("n_leaves"),
            (F.col("saved_all") - F.col("saved_own") + F.col("saved_below")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
