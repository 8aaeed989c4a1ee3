"""The prefix trie of many conversations, with aggregates for every node.

A node stands for the first turns that some conversations share.  Training
programs use it to pack conversations so that shared turns are stored, and
computed, once.

* Every turn gets the number of its place in its conversation, and every prefix
  a 128-bit key, by running totals over blocks of rows.  A conversation that
  holds much of the table is therefore spread over many tasks.
* Nodes with few turns below them form shards.  Each task packs its shards into
  one double-array trie over dense turn ids and reads the nodes off it.
* Upper nodes, which many shards share, are merged over all tasks.  Each node
  counts for its smallest conversation; a subtree's sum is then that of its
  conversations' own nodes from this depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.double_array import DoubleArrayTrie
from shelfrank.llm.text import read_table, small_side, text_of
from shelfrank.operators.numbering import number_rows
from shelfrank.session import ensure_checkpoint_dir

# Turns below a node up to which it belongs to a shard, and rows summed by one window.
SHARD_TURNS = 1 << 16
BLOCK = 1 << 16
# Leading turns that template() may take over, and neighbouring ids that share a template.
MOST_SHARED, FAMILY = 5, 100
KEY = ["k1", "k2"]


def number_turns(df: DataFrame) -> DataFrame:
    """(conv_id, place, turn_1, turn_2, chars) for every turn, places from 0.

    Turns are ordered by number (null first), then role and text, both of which
    are empty where null.  Two hashes identify role and text together.
    """
    turns = df.select("conv_id", "turn", text_of("role").alias("role"), text_of("text").alias("text"), F.monotonically_increasing_id().alias("row"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("row")]
    hashed = number_rows(turns, order, "at").select(
        "conv_id", "at", F.xxhash64("role", "text").alias("turn_1"), F.xxhash64(F.lit("turn"), "text", "role").alias("turn_2"), F.length("text").alias("chars")
    )
    return hashed.join(hashed.groupBy("conv_id").agg(F.min("at").alias("start")), "conv_id").withColumn("place", F.col("at") - F.col("start")).drop("at", "start")


def with_templates(turns: DataFrame) -> DataFrame:
    """Put the leading turns of a family's first conversation before the turns of each of its members.

    The family of conversation c starts at c - c % 100.  A hash of c says how
    many turns, up to 5, it takes from there instead of its own first turns.
    Returns (conv_id, depth, size, turn_1, turn_2, chars) with a row of depth 0,
    without text, for every conversation, even one left without turns.
    """
    sizes = turns.groupBy("conv_id").agg((F.max("place") + 1).alias("turns"))
    shared = F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)
    members = sizes.withColumns({"shared": shared, "family": F.col("conv_id") - F.col("conv_id") % FAMILY})
    heads = sizes.select(F.col("conv_id").alias("family"), F.col("turns").alias("head"))
    members = members.join(heads, "family", "left").withColumn("taken", F.least("shared", F.coalesce("head", F.lit(0))))
    members = members.withColumn("size", F.col("taken") + F.greatest(F.lit(0), F.col("turns") - F.col("shared"))).drop("turns", "head").checkpoint()
    turn = ["turn_1", "turn_2", "chars"]
    first = turns.where((F.col("conv_id") % FAMILY == 0) & (F.col("place") < MOST_SHARED)).withColumnRenamed("conv_id", "family")
    taken = first.join(members, "family").where(F.col("place") < F.col("taken")).select("conv_id", (F.col("place") + 1).alias("depth"), "size", *turn)
    own = turns.join(members, "conv_id").where(F.col("place") >= F.col("shared"))
    own = own.select("conv_id", (F.col("place") - F.col("shared") + F.col("taken") + 1).alias("depth"), "size", *turn)
    tops = members.select("conv_id", F.lit(0).cast("bigint").alias("depth"), "size", *(F.lit(0).cast(kind).alias(c) for c, kind in zip(turn, ["bigint", "bigint", "int"])))
    return tops.unionByName(taken).unionByName(own)


def _along(rows: DataFrame, values: list[str], total: Callable, join: Callable, undo: Callable, backwards: bool = False) -> DataFrame:
    """Replace values by their running totals along each conversation, from its first row or, backwards, its last.

    Totals run over all rows in the order of ``at``, block by block; what lies
    before a conversation is then taken off again.
    """
    place = -F.col("at") if backwards else F.col("at")
    placed = rows.withColumn("_place", place).withColumn("_block", F.floor(place / BLOCK))
    inside, earlier = Window.partitionBy("_block").orderBy("_place"), Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("_block").agg(*(total(v).alias(v) for v in values))
    starts = blocks.select("_block", *(F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"_start_{v}") for v in values))
    run = placed.join(starts, "_block").withColumns({f"_run_{v}": join(total(v).over(inside), F.col(f"_start_{v}")) for v in values})
    before = F.struct(*(undo(F.col(f"_run_{v}"), F.col(v)).alias(v) for v in values))
    offsets = run.groupBy("conv_id").agg(F.min_by(before, "_place").alias("_before"))
    done = run.join(offsets, "conv_id").withColumns({v: undo(F.col(f"_run_{v}"), F.col(f"_before.{v}")) for v in values})
    return done.select(*rows.columns)


def with_prefix_keys(rows: DataFrame) -> DataFrame:
    """Add the key of the prefix that ends with each row, and that of the prefix before it."""
    steps = rows.withColumns({"k1": F.xxhash64("depth", "turn_1"), "k2": F.xxhash64("turn_2", "depth")})
    numbered = number_rows(steps, [F.col("conv_id"), F.col("depth")], "at")
    xor: Callable[[Column, Column], Column] = lambda a, b: a.bitwiseXOR(b)
    keyed = _along(numbered, KEY, F.bit_xor, xor, xor)
    parent = {"p1": xor(F.col("k1"), F.xxhash64("depth", "turn_1")), "p2": xor(F.col("k2"), F.xxhash64("turn_2", "depth"))}
    return keyed.withColumns(parent)


def _end_digests(rows: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256) of nodes where conversations end: a digest of their ids, ascending.

    Ids are first joined in ranges of 65,536, so that the task that digests a
    very common ending reads few, long rows.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, running = None, hashlib.sha256()
        for batch in batches:
            out = []
            for k1, k2, ids in zip(batch["k1"], batch["k2"], batch["ids"]):
                if key == (k1, k2):
                    running.update(b"," + ids.encode())
                else:
                    if key:
                        out.append((*key, running.hexdigest()))
                    key, running = (k1, k2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=[*KEY, "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, running.hexdigest())], columns=[*KEY, "ends_sha256"])

    ranges = rows.where(F.col("depth") == F.col("size")).groupBy(*KEY, F.floor(F.col("conv_id") / (1 << 16)).alias("range"))
    joined = ranges.agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id"))).alias("ids"))
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "range").mapInPandas(digest, "k1 bigint, k2 bigint, ends_sha256 string")


NODE = "k1 bigint, k2 bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, top boolean"


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one or more shards, from the turns of all their conversations at or below the shards' tops."""
    rows = rows.sort_values(["conv_id", "depth"], ignore_index=True)
    starts = np.flatnonzero(np.diff(rows["conv_id"], prepend=rows["conv_id"].iloc[0] - 1))
    # A shard's top counts as one turn, told apart by its prefix; below it, turns do.
    turns = rows["turn_1"].to_numpy().copy()
    turns[starts] = rows["k1"].to_numpy()[starts]
    labels = np.unique(turns, return_inverse=True)[1].tolist()
    paths = sorted((tuple(labels[s:e]), s) for s, e in zip(starts, [*starts[1:], len(rows)]))
    trie = DoubleArrayTrie([path for path, _ in paths])
    convs, k1, k2, depths, chars, above = (rows[c].tolist() for c in ["conv_id", "k1", "k2", "depth", "chars", "above"])
    first, leaves, saved, children = ([0] * len(trie.check) for _ in range(4))
    out = []
    for slot, depth, low, high in reversed(trie.order[1:]):
        row = paths[low][1] + depth - 1
        first[slot] = min(convs[start] for _, start in paths[low:high])
        leaves[slot] += children[slot] == 0
        saved[slot] += (high - low - 1) * chars[row]
        parent = trie.check[slot]
        for sums, more in ((leaves, leaves[slot]), (saved, saved[slot]), (children, 1)):
            sums[parent] += more
        out.append((k1[row], k2[row], slot, depths[row], parent, high - low, children[slot], leaves[slot], saved[slot], depth == 1, above[row]))
    nodes = pd.DataFrame(out, columns=["k1", "k2", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "top", "above"])
    names = np.array(first)
    inner = pd.Series(names[nodes["parent_conv_id"]], dtype="Int64")
    nodes["parent_conv_id"] = inner.where(~nodes["top"], nodes["above"].astype("Int64"))
    nodes["conv_id"] = names[nodes["conv_id"]]
    return nodes.drop(columns="above")


def prefix_nodes(rows: DataFrame) -> DataFrame:
    """All nodes of conversations given as (conv_id, depth, size, turn_1, turn_2, chars), from depth 0 on."""
    ensure_checkpoint_dir(rows.sparkSession)
    keyed = with_prefix_keys(rows).checkpoint()
    total = keyed.count()
    below = F.sum(F.col("size") - F.col("depth") + 1)
    upper = (
        keyed.groupBy(*KEY).agg(below.alias("below"), F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("longest"))
        .where(F.col("below") > SHARD_TURNS).drop("below").checkpoint()
    )
    marked = keyed.join(small_side(upper), KEY, "left").checkpoint()
    is_upper = F.col("first").isNotNull()
    shards = marked.groupBy("conv_id").agg(
        F.min_by(F.when(~is_upper, F.col("k1")), F.when(~is_upper, F.col("depth"))).alias("shard"),
        F.max_by("first", F.when(is_upper, F.col("depth"))).alias("above"),
    )
    tasks = 1 + 2 * total // SHARD_TURNS
    lower = marked.where(~is_upper).select("conv_id", "depth", *KEY, "turn_1", "chars").join(shards, "conv_id")
    packed = lower.withColumn("task", F.pmod(F.xxhash64("shard"), F.lit(tasks))).groupBy("task").applyInPandas(shard_nodes, NODE).checkpoint()

    merged = _upper_nodes(marked, packed.where("top").select("conv_id", "depth", "n_leaves", "saved_tokens"))
    names = [c for c in merged.columns if c not in KEY]
    nodes = packed.select(*KEY, *names).unionByName(merged)
    return nodes.join(_end_digests(keyed), KEY, "left").select(*names, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _upper_nodes(marked: DataFrame, tops: DataFrame) -> DataFrame:
    """Nodes above the shards, from their rows and the totals of the shards' top nodes.

    ``marked`` has, where a row belongs to an upper node, the first conversation
    of that node.  Each upper node counts at the row of that conversation, and a
    shard at the row of the conversation that names its top.
    """
    upper, named, top = F.col("first").isNotNull(), F.col("first") == F.col("conv_id"), F.col("n_leaves").isNotNull()
    counted = marked.join(tops, ["conv_id", "depth"], "left").where(upper | top)
    own_leaf = F.when(named & (F.col("longest") == F.col("depth")), 1).otherwise(0)
    own_saved = F.when(named, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    sums = {"leaves": F.coalesce("n_leaves", own_leaf).cast("bigint"), "saved": F.coalesce("saved_tokens", own_saved).cast("bigint")}
    rows = counted.withColumns(sums).select("conv_id", "depth", "at", *KEY, "p1", "p2", "first", "leaves", "saved").checkpoint()
    subtree = _along(rows, ["leaves", "saved"], F.sum, lambda a, b: a + b, lambda a, b: a - b, backwards=True).where(upper)
    nodes = subtree.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
    ).checkpoint()
    children = rows.where(named | F.col("first").isNull()).groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["p1", "p2"], "left").drop("p1", "p2")
        .join(children.toDF(*KEY, "n_children"), KEY, "left").fillna(0, ["n_children"])
        .select(*KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    )


def conversation_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the trie of all conversations, each with its family's leading turns."""
    return prefix_nodes(with_templates(number_turns(read_table(spark, data_dir, "conversations"))))
