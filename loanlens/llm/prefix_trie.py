"""The trie of all conversations by their first turns, built from sorted shards.

Conversations are sorted by their turns and dealt to shards by range. The first turns
that two neighbouring shards share are the skeleton of the trie: few nodes, bounded by
the number of shards and the longest conversation, and broadcast to all tasks. Every
other node lies in one shard, which finishes it in one pass; skeleton nodes are added up
from what each shard holds of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.llm.scratch import stored

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


@dataclass
class Node:
    """A node whose conversations are being read. ``shared_before`` and ``shared_after``: so is it in
    the neighbouring shards."""

    key: bytes
    parent: bytes | None
    depth: int
    turn: bytes | None
    size: int
    shared_before: bool
    shared_after: bool
    first: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    has_children: bool = False
    ends: list = field(default_factory=list)
    children: list = field(default_factory=list)


def build(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
          role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the conversations that end at each.

    Nodes: node (a key), conv_id (the smallest that begins with these turns), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (of its subtree)
    and saved_tokens: the bytes that a cache of the subtree's turns saves, once each for
    every further conversation. Ends: node, first and members, runs of ids in ascending
    order; ``first`` orders the runs of a node.

    Turns are ordered by ``turn``, null first, then role and text; null roles and texts
    count as empty. Rows without a conv_id are left out. ``conversations`` may name ids
    that have no turns; they end at the root. No conversations give no nodes. A
    conversation takes 24 bytes of memory for each turn.
    """
    paths = _paths(turns, conversations, conv_id, turn, role, text)
    shards = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "ranges")
    skeleton = _skeleton(ranged)
    kind = ranged.schema["conv_id"].dataType.simpleString()
    schema = (
        f"node binary, parent binary, depth bigint, conv_id {kind}, parent_conv_id {kind}, "
        f"{', '.join(f'{c} bigint' for c in SUMS)}, partial boolean, members array<{kind}>")
    in_order = ranged.repartitionById(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    fields = to_arrow_schema(StructType.fromDDL(schema))
    found = stored(in_order.mapInArrow(lambda batches: _finish(batches, skeleton, fields), schema), "nodes")

    parts = found.where("partial").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in SUMS))
    names = parts.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", *SUMS]
    whole = found.where(~F.col("partial"))
    below = whole.where(F.col("parent").isNotNull()).select(parts.columns).union(parts)
    nodes = whole.where(F.col("parent").isNull()).select(columns).union(below.join(names, "parent", "left").select(columns))
    ends = found.where(F.size("members") > 0).select("node", F.col("members")[0].alias("first"), "members")
    return nodes, ends


def _paths(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: digests and text sizes of its turns in order."""
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))
    steps = F.array_sort(F.collect_list("step"))
    paths = (
        rows.select("conv_id", F.struct(F.row_number().over(in_order).alias("position"), digest.alias("turn"),
                                        F.octet_length("text").alias("size")).alias("step"))
        .groupBy("conv_id").agg(steps.alias("steps"))
        .select("conv_id", F.col("steps.turn").alias("path"), F.col("steps.size").alias("sizes"))
    )
    if conversations is None:
        return paths
    ids = conversations.select(F.col(conv_id).alias("conv_id")).where("conv_id is not null").distinct()
    return ids.join(paths, "conv_id", "full").select(
        "conv_id", F.coalesce("path", F.array().cast("array<binary>")).alias("path"),
        F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))


def _skeleton(ranged: DataFrame) -> dict[int, tuple[list | None, list | None]]:
    """Per shard the first turns it shares with the shard before and after it, null at the ends."""
    borders = ranged.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("shard").collect()
    shared = [None]
    for before, after in zip(borders, borders[1:]):
        shared.append(after["low"][: _common(before["high"], after["low"])])
    return {row["shard"]: both for row, both in zip(borders, zip(shared, [*shared[1:], None]))}


def _common(a: list, b: list) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _finish(batches: Iterator[pa.RecordBatch], skeleton: dict, fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Nodes of each sorted shard; those of the skeleton as what this shard adds to them."""
    shard, path, open_nodes, done = None, [], [], []

    def close(down_to: int) -> None:
        while len(open_nodes) > down_to:
            node = open_nodes.pop()
            partial = node.shared_before or node.shared_after
            # Each copy of a turn but one is saved; the one is counted where the node begins.
            node.saved_tokens += node.size * (node.n_convs - (not node.shared_before))
            node.n_leaves += not (node.has_children or node.shared_after)
            for child in node.children:
                done.append(child | {"parent_conv_id": node.first})
            row = {name: getattr(node, name) for name in ("depth", *SUMS)} | {
                "node": node.key, "conv_id": node.first, "partial": partial, "members": node.ends}
            if not open_nodes:
                done.append(row | {"parent": None})
                return
            parent = open_nodes[-1]
            parent.first = node.first if parent.first is None else min(parent.first, node.first)
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                setattr(parent, name, getattr(parent, name) + getattr(node, name))
            if parent.shared_before or parent.shared_after:
                done.append(row | {"parent": parent.key})
            else:
                parent.children.append(row)

    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard:
                close(0)
                shard, path = row["shard"], []
                before, after = skeleton[shard]
                open_nodes.append(Node(b"", None, 0, None, 0, before is not None, after is not None))
            common = _common(path, row["path"])
            close(common + 1)
            path = row["path"]
            for depth, (turn, size) in enumerate(zip(path[common:], row["sizes"][common:]), common):
                parent = open_nodes[-1]
                node = Node(
                    hashlib.md5(parent.key + turn).digest(), parent.key, depth + 1, turn, size,
                    parent.shared_before and before[depth : depth + 1] == [turn],
                    parent.shared_after and after[depth : depth + 1] == [turn])
                parent.has_children = True
                parent.n_children += not node.shared_before
                open_nodes.append(node)
            node = open_nodes[-1]
            node.n_convs += 1
            node.first = row["conv_id"] if node.first is None else min(node.first, row["conv_id"])
            node.ends.append(row["conv_id"])
        if len(done) >= 10_000:
            yield pa.RecordBatch.from_pylist(done, schema=fields)
            done = []
    close(0)
    if done:
        yield pa.RecordBatch.from_pylist(done, schema=fields)
