"""The prefix trie of conversations: which turns they share from the start.

Conversations that begin alike need that beginning only once, in a cache of
attention states or in a packed training batch.  A node of the trie is a
distinct sequence of first turns; its members are the conversations that start
with it.

Turns are laid out in blocks of eight positional columns.  One SQL ROLLUP over
the columns groups all prefixes of a block at once, and grouping_id tells how
long each is.  Longer conversations go on in further blocks, keyed by the node
where the block before ended, so their length costs no extra rounds.

A second ROLLUP adds up what lies below every node without walking the trie.
Every node belongs to its member with the smallest id, so the nodes of one
conversation are the end of its path.  What the others of a node's members
share with earlier conversations is what the subtree saves.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from payerflow.plans.session import store_and_reread

#: Turns that one ROLLUP covers.
BLOCK_TURNS = 8
#: Values of ``turn`` that are numbered together.
_TURN_SPAN = 512
#: Conversation ids that are written out together.
_ID_SPAN = 4096

_COLUMNS = [f"turn_{i}" for i in range(BLOCK_TURNS)]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation, from 0: conv_id, place, role, text.

    Turns are in the order of ``turn``, null first; of equal ones, role and
    text decide.  A null role or text becomes empty.  Rows without conv_id are
    left out.  Spans of turns are numbered apart, so that no task needs a whole
    conversation.
    """
    empty = F.lit("")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = rows.withColumn("span", F.coalesce(F.floor(F.col("turn") / _TURN_SPAN), F.lit(-(1 << 62))))
    earlier = W.partitionBy("conv_id").orderBy("span").rowsBetween(W.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "span").count().select(
        "conv_id", "span", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = W.partitionBy("conv_id", "span").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (rows.withColumn("within", F.row_number().over(within) - 1).join(before, ["conv_id", "span"])
            .select("conv_id", (F.col("before") + F.col("within")).alias("place"), "role", "text"))


def _turn_id() -> Column:
    """A number of up to 29 digits for a turn at its place; a node's number is the sum along its path."""
    high = F.pmod(F.xxhash64("place", "role", "text"), F.lit(10 ** 14)).cast("decimal(14,0)")
    low = F.pmod(F.xxhash64(F.lit("low"), "text", "role", "place"), F.lit(10 ** 15)).cast("decimal(15,0)")
    return (high * F.lit(10 ** 15).cast("decimal(16,0)") + low).cast("decimal(38,0)")


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and block: the node it starts from and the block's turns.

    Nodes and turns are pairs of their number and their bytes of text.
    """
    block = F.expr(f"place div {BLOCK_TURNS}")
    rows = numbered_turns(turns).select("conv_id", block.alias("block"), (F.col("place") % BLOCK_TURNS).alias("column"), F.struct(
        _turn_id().alias("id"), F.octet_length("text").cast("long").alias("bytes")).alias("turn"))
    blocks = rows.groupBy("conv_id", "block").agg(
        F.count("*").alias("turns"), F.sum("turn.id").cast("decimal(38,0)").alias("id"), F.sum("turn.bytes").alias("bytes"),
        *[F.max(F.when(F.col("column") == i, F.col("turn"))).alias(c) for i, c in enumerate(_COLUMNS)])
    if conversations is not None:
        silent = (conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                  .join(blocks.where("block = 0").select("conv_id"), "conv_id", "left_anti"))
        blocks = blocks.unionByName(silent.select("conv_id", *[
            F.lit(0).cast(blocks.schema[c].dataType).alias(c) for c in ("block", "turns", "id", "bytes")]), allowMissingColumns=True)
    whole = W.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    return blocks.select(
        "conv_id", "block", *_COLUMNS,
        F.struct(F.coalesce(F.sum("id").over(earlier), F.lit(0)).cast("decimal(38,0)").alias("id"),
                 F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes")).alias("base"),
        F.sum("turns").over(whole).alias("n_turns"), F.sum("bytes").over(whole).alias("n_bytes"),
        F.sum("id").over(whole).cast("decimal(38,0)").alias("end_id"))


def _nodes(blocks: DataFrame, **measures: str) -> DataFrame:
    """All nodes with aggregates over their members.

    Returns node_id, depth, parent_id, bytes_above (text before the node's own
    turn) and the ``measures``.
    """
    columns = ", ".join(_COLUMNS)
    grouped = blocks.sparkSession.sql(
        f"SELECT block, base, {columns}, {BLOCK_TURNS} - bit_count(grouping_id()) AS length, "
        + ", ".join(f"{expression} AS {name}" for name, expression in measures.items())
        + f" FROM {{blocks}} GROUP BY block, base, ROLLUP({columns})", blocks=blocks)
    turns = F.filter(F.array(*_COLUMNS), lambda t: t.isNotNull())
    own = F.when(F.col("length") > 0, F.element_at("turns", -1))

    def along(field):
        return F.aggregate("turns", F.col(f"base.{field}"), lambda total, t: (total + t[field]).cast(
            "decimal(38,0)" if field == "id" else "long"))

    # A prefix longer than its conversation ends with null; an empty one is the last node of the block before.
    return (grouped.withColumn("turns", turns)
            .where((F.size("turns") == F.col("length")) & ((F.col("length") > 0) | (F.col("block") == 0)))
            .select(along("id").alias("node_id"), (F.col("block") * BLOCK_TURNS + F.col("length")).alias("depth"),
                    (along("id") - own["id"]).cast("decimal(38,0)").alias("parent_id"),
                    (along("bytes") - F.coalesce(own["bytes"], F.lit(0))).alias("bytes_above"), *measures))


def _hash_lists(batches):
    """The SHA-256 of each node's ids; rows come sorted by node and id."""
    node, digest = None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([node[0]], pa.decimal128(38, 0)), pa.array([node[1]], pa.int64()),
                                           pa.array([digest.hexdigest()])], names=["node_id", "depth", "ends_sha256"])

    for batch in batches:
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("node_id", "depth", "ids"))):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    yield done()
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield done()


def _ends(blocks: DataFrame) -> DataFrame:
    """For every node at which conversations end, the digest of their ids.

    Ids are joined in spans; only the hash itself has to take them one by one.
    """
    node = ["node_id", "depth"]
    spans = (blocks.where("block = 0").select(F.col("end_id").alias("node_id"), F.col("n_turns").alias("depth"), "conv_id",
                                              F.floor(F.col("conv_id") / _ID_SPAN).alias("span"))
             .groupBy(*node, "span").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (spans.repartition(*node).sortWithinPartitions(*node, "span")
            .mapInArrow(_hash_lists, "node_id decimal(38,0), depth long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie that the conversations' turns make.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored,
    whatever their names.  ``conversations`` may name more conversations by
    conv_id: those without turns, which belong to the root only.

    Turns are equal if role and text are; a null one counts as empty.  Turns of
    a conversation are ordered by ``turn``, null first, then by role and text,
    and repeated rows are turns of their own.  Rows without conv_id are left
    out.  Without any conversation the result is empty.

    Returns one row per node, the textless root included: conv_id (smallest
    member), depth (turns), parent_conv_id (the parent's conv_id; null for the
    root), n_convs (members), n_children, n_leaves (nodes without children in
    the subtree, the node included), saved_tokens (bytes of text that members
    repeat, over the subtree's turns) and ends_sha256 (of the ids of the
    members that end here, ascending, joined by commas).
    """
    blocks = store_and_reread(_blocks(turns, conversations), "trie-blocks")
    owners = _nodes(blocks, conv_id="min(conv_id)", deepest="max(n_turns)")
    owned = owners.groupBy(F.col("conv_id").alias("owner")).agg(
        F.min_by("bytes_above", "depth").alias("shared"), F.bool_or(F.col("depth") == F.col("deepest")).alias("ends_leaf"))
    facts = blocks.join(owned, F.col("conv_id") == F.col("owner"), "left").withColumns({
        "shared": F.coalesce("shared", "n_bytes"), "ends_leaf": F.coalesce("ends_leaf", F.lit(False))})
    nodes = store_and_reread(_nodes(
        facts, conv_id="min(conv_id)", n_convs="count(*)", n_leaves="count_if(ends_leaf)",
        shared_by_others="sum(shared) - min_by(shared, conv_id)"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_id").alias("node_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node_id").alias("parent_id"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    node = ["node_id", "depth"]
    return (nodes.join(children, node, "left").join(_ends(blocks), node, "left").join(parents, ["parent_id", "depth"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("shared_by_others") - (F.col("n_convs") - 1) * F.col("bytes_above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
