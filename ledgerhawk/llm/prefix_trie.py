"""The trie of conversation prefixes, built by halving (van Emde Boas layout).

Conversations that open with the same turns share trie nodes, and a model that
caches a shared opening saves its tokens. The sequences are cut at half the
greatest length. The cut prefix names the place where the rest of a sequence
hangs; equal prefixes merge into the upper trie, and equal rests under one name
into its lower forests. All parts are halved again in the same step, so a trie
of depth d takes log2(d) steps, however many sequences share a prefix.

Only 20 bytes for each turn take part, never its text. What a lower forest
weighs is carried up by its cut prefix, so totals over subtrees come from the
same steps.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.session import cut_lineage

NAME = ["name_a", "name_b"]
PLACE = ["depth", *NAME]


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def _after(start: list[Column], turns: Column) -> list[Column]:
    """The name of a prefix that ``turns`` lengthen. Each turn's hashes hold its position, so any cut gives the same name."""
    return [F.aggregate(turns, name, lambda all_, turn: all_.bitwiseXOR(turn[part])) for name, part in zip(start, "ab")]


def _sequences(turns: DataFrame, conv: str, order: str, role: str, text: str) -> DataFrame:
    """``conv`` and its ``turns``, after a textless first one that all share."""
    said = [F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))]
    turn = F.struct(F.col(order).alias("order"), F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
                    F.length(said[1]).alias("chars"))
    root = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("chars")))
    return turns.groupBy(F.col(conv).alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv", F.concat(root, F.transform("turns", lambda t, i: F.struct(
            F.xxhash64(i, t["a"]).alias("a"), F.xxhash64(i, t["b"]).alias("b"), t["chars"].alias("chars")))).alias("turns"))


def _grow(paths: DataFrame, longest: int, totals: list[Column]) -> DataFrame:
    """Halve ``paths`` until each row is one node, with ``totals`` over all paths through it.

    ``totals`` are aggregates that keep their column's name.
    """
    names = [F.col(c) for c in NAME]
    kept = [c for c in paths.columns if c != "turns"]
    rows = paths.select(F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in NAME], "turns", *kept)
    rows = rows.groupBy(*PLACE, "turns").agg(*totals)
    half = 1 << max(0, longest - 1).bit_length()
    while half > 1:
        half //= 2
        head = F.slice("turns", 1, half)
        upper = F.struct("depth", *NAME, head.alias("turns"))
        lower = F.struct((F.col("depth") + half).alias("depth"), *[c.alias(n) for c, n in zip(_after(names, head), NAME)],
                         F.slice("turns", half + 1, 1 << 30).alias("turns"))
        parts = F.when(F.size("turns") > half, F.array(upper, lower)).otherwise(F.array(upper))
        rows = rows.select(F.inline(parts), *kept).groupBy(*PLACE, "turns").agg(*totals)
    turn = F.get("turns", F.lit(0))
    return rows.select("depth", *[F.col(c).alias(f"up_{c}") for c in NAME], *[
        c.alias(n) for c, n in zip(_after(names, F.col("turns")), NAME)], turn["chars"].alias("chars"), *kept)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
               order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Trie:
    """All distinct sequences of first turns (``nodes``), and the node at which each conversation ends (``ends``).

    ``nodes``: ``conv_id`` (the smallest conversation through the node),
    ``depth`` (0 for the root), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree, itself
    included) and ``saved_chars`` (over the subtree, each node's last text times
    the conversations beyond the first). ``conv_id`` and ``depth`` name a node.
    ``ends``: ``member``, with the ``conv_id`` and ``depth`` of its last node.

    Turns go by ``order_col``, nulls first; ties by a hash of role and text.
    Null roles and texts are empty. ``conversations`` may list ids without any
    turn, which end at the root. Rows without a conversation id are left out.
    Other columns are ignored. No conversations give no nodes.
    """
    known = _sequences(turns.where(F.col(conv_col).isNotNull()), conv_col, order_col, role_col, text_col)
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).alias("conv")).where("conv is not null").distinct()
        nothing = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("chars")))
        known = ids.join(known, "conv", "left").select("conv", F.coalesce("turns", nothing).alias("turns"))
    known = cut_lineage(known)
    longest = known.agg(F.max(F.size("turns"))).first()[0] or 1

    nodes = _grow(known.select("turns", F.col("conv").alias("conv_id"), F.lit(1).cast("long").alias("n_convs")), longest,
                  [F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")])
    nodes = cut_lineage(nodes)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[
        F.col(f"up_{c}").alias(c) for c in NAME]).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(c).alias(f"up_{c}") for c in NAME],
                           F.col("conv_id").alias("parent_conv_id"))
    # Each node counts for the smallest conversation through it. From some depth on, these are all nodes of its path.
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = (nodes.join(children, PLACE, "left").join(parents, ["depth", *[f"up_{c}" for c in NAME]], "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
             .withColumn("own", (F.col("n_convs") - 1) * F.col("chars"))
             .withColumn("above", F.coalesce(F.sum("own").over(path), F.lit(0))))
    nodes = cut_lineage(nodes)
    weights = nodes.groupBy(F.col("conv_id").alias("conv")).agg(
        F.sum("own").alias("saved"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    below = _grow(known.join(weights, "conv").select("turns", "saved", "n_leaves"), longest,
                  [F.sum("saved").alias("saved"), F.sum("n_leaves").alias("n_leaves")])
    ends = known.select("conv", (F.size("turns") - 1).alias("depth"), *[
        c.alias(n) for c, n in zip(_after([F.lit(0).cast("long")] * 2, F.col("turns")), NAME)])
    return Trie(
        nodes.join(below.select(*PLACE, "saved", "n_leaves"), PLACE).select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved") - F.col("above")).alias("saved_chars")),
        ends.join(nodes.select(*PLACE, "conv_id"), PLACE).select(
            F.col("conv").alias("member"), "conv_id", F.col("depth").cast("long").alias("depth")))
