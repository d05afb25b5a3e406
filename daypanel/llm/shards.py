"""Sharding by a hierarchical weighted hash tree.

A row descends from region to rack to shard.  At each level every child draws
an exponential variate from a hash of (key, child) divided by the child's
weight, and the smallest draw wins.  A child's draw depends on nothing but
the key and its own weight, so changing a weight moves rows only into or out
of the subtree whose weight changed.  A new shard joins as a region of its
own and therefore takes rows only into itself.

Everything is built-in column functions; the only shuffle numbers the rows
inside their shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.llm.tables import documents, stage


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  ``name`` is unique among its siblings' whole tree; a shard's name is its number."""

    name: str
    children: tuple[Node, ...] = ()
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Node:
    """``shards`` equal shards, ``per_rack`` to a rack and ``racks`` to a region."""
    leaves = [Node(str(i)) for i in range(shards)]
    rack = [Node(f"rack{i}", tuple(leaves[i : i + per_rack])) for i in range(0, shards, per_rack)]
    regions = [Node(f"region{i}", tuple(rack[i : i + racks])) for i in range(0, len(rack), racks)]
    return Node("root", tuple(regions))


def grown(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a rack and region of its own."""
    leaf = Node(str(shard), own_weight=weight)
    return Node(tree.name, (*tree.children, Node(f"new-region{shard}", (Node(f"new-rack{shard}", (leaf,)),))))


def _draw(key: Column, node: Node) -> Column:
    """-ln(u) / weight with u in (0, 1] from 53 bits of a hash of the key and the node's name."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11)
    return -F.log((bits.cast("double") + 1.0) / F.lit(float(1 << 53))) / F.lit(node.weight)


def shard_of(key: Column, tree: Node) -> Column:
    """The shard number that ``key`` descends to.  NULL keys all go to one shard."""
    children = [c for c in tree.children if c.weight > 0]
    if not tree.children:
        return F.lit(int(tree.name))
    if not children:
        raise ValueError(f"{tree.name} has no child of positive weight")
    if len(children) == 1:
        return shard_of(key, children[0])
    draws = [_draw(key, c) for c in children]
    # With two children a comparison is enough; with more, the least draw is found once.
    least = F.least(*draws)
    last = shard_of(key, children[-1])
    return reduce(lambda out, cd: F.when(cd[1] == least, shard_of(key, cd[0])).otherwise(out), list(zip(children, draws, strict=True))[-2::-1], last)


def assign(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with its shard and its place (``slot``) there.

    Returns ``key``, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``key``: the key and the number of shards decide), shard, slot (0, 1, ...
    without gaps in each shard) and grown_shard (the shard with one more in
    the tree).  A NULL text counts as empty.  Repeated rows share a shard and
    get different slots.  Other columns of ``docs`` are ignored.

    Slots: rows are numbered inside (shard, input partition) and moved up by
    the counts of earlier partitions, so no task holds a whole shard.
    """
    tree = even_tree(shards)
    whole = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(whole) + 1).cast("bigint").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), tree).cast("int").alias("shard"),
        shard_of(F.col(key), grown(tree, shards)).cast("int").alias("grown_shard"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # Stored, so that numbers and partitions stay as they are when tasks run again.
    placed = stage(placed, "shard-rows")
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_part").orderBy("_row")
    numbered = placed.withColumn("_at", F.row_number().over(inside) - 1).join(starts, ["shard", "_part"])
    slot = (F.col("_start") + F.col("_at")).cast("bigint").alias("slot")
    return numbered.select(key, "size", "text_crc32", "law", "shard", slot, "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt over eight shards."""
    return assign(documents(spark, folder, "doc_id", "text"), 8)
