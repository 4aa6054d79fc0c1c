"""Classes of linked items, found without listing all pairs of a group.

Items that may be alike share at least one key. In every group of a key each
item is compared with the group's leader only, the item that shares keys with
the most others: among edited copies that is the text they were made from. What
this leaves open is settled by comparing the items outside the leader's class
with the rest of the group, or with fewer where the caller can tell them apart.
Every two linked items therefore end in one class, while a group of many copies
costs one comparison per member.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.texts import scratch_table
from martkit.operators.graph import connected_components


def _components(links: DataFrame) -> DataFrame:
    """(id, class_id) of linked items, from links (a, b).

    Items that never come first in a link follow the smallest item they are
    linked with; only the others take part in the rounds that join classes.
    """
    ranked = scratch_table(links.select("a", "b", F.min("a").over(Window.partitionBy("b")).alias("first")))
    leaders = scratch_table(ranked.select(F.col("a").alias("node")).distinct())
    follows = ranked.select("b", "first").distinct()
    inner = follows.join(leaders, F.col("b") == F.col("node"), "left_semi").select(F.col("first").alias("src"), F.col("b").alias("dst"))
    core = ranked.where("a != first").select(F.col("first").alias("src"), F.col("a").alias("dst")).distinct().unionByName(inner)
    found = connected_components(leaders, core).select(F.col("node").alias("id"), F.col("component").alias("class_id"))
    outer = follows.join(leaders, F.col("b") == F.col("node"), "left_anti")
    outer = outer.join(found, F.col("first") == F.col("id")).select(F.col("b").alias("id"), "class_id")
    return scratch_table(found.unionByName(outer))


def shared_keys(members: DataFrame, kind: Column | None = None, least: Column | None = None) -> DataFrame:
    """(key, id, leader, members) of the items that share a key with others, leaders left out.

    ``members`` has one row (``key``, ``id``) per key of an item; repeated rows
    count once. Where linked items are known to share several keys, ``kind``
    sorts the keys and ``least`` (computed from ``kind``) is how many of one kind
    they have in common. Items that share fewer with all others are left out.
    """
    group = Window.partitionBy("key")
    spread = members.withColumn("low", F.min("id").over(group)).withColumn("high", F.max("id").over(group))
    shared = scratch_table(spread.where("low < high").select("key", "id").distinct())
    if kind is not None:
        sorted_keys = shared.withColumn("kind", kind)
        enough = sorted_keys.groupBy("id", "kind").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("id", "kind")
        shared = scratch_table(sorted_keys.join(enough, ["id", "kind"]).select("key", "id"))
    partners = shared.join(shared.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("id").agg(F.sum("n").alias("partners"))
    ranked = shared.join(partners, "id")
    leaders = ranked.groupBy("key").agg(F.max(F.struct("partners", "id"))["id"].alias("leader"), F.count("*").alias("members"))
    return scratch_table(shared.join(leaders, "key").where("id != leader").select("key", "id", "leader", "members"))


def within_groups(placed: DataFrame) -> DataFrame:
    """Pairs (a, b) of a key's items in different classes, one of them outside the leader's."""
    outside = placed.where("c != lc").select("key", F.col("id").alias("x"), F.col("c").alias("xc"))
    pairs = outside.join(placed, (outside["key"] == placed["key"]) & (F.col("xc") != F.col("c")))
    return pairs.select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b"))


def linked_classes(
    shared: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    candidates: Callable[[DataFrame], DataFrame] = within_groups,
) -> DataFrame:
    """(id, class_id) of every item with a link; class_id is one of its class's ids.

    ``shared`` comes from ``shared_keys``. ``verify`` keeps the rows (``a``,
    ``b``) of a candidate table that are real links. ``candidates`` gets
    ``shared`` with the classes of item (c) and leader (lc) so far, and returns
    at least all linked pairs of different classes.
    """
    star = shared.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = scratch_table(verify(scratch_table(star)))
    classes = _components(links)

    own = classes.withColumnsRenamed({"class_id": "own_class"})
    of_leader = classes.withColumnsRenamed({"id": "leader", "class_id": "leader_class"})
    placed = (
        shared.join(own, "id", "left")
        .join(of_leader, "leader", "left")
        .select("key", "id", "leader", "members", F.coalesce("own_class", "id").alias("c"), F.coalesce("leader_class", "leader").alias("lc"))
    )
    rest = scratch_table(candidates(scratch_table(placed)).distinct())
    if rest.isEmpty():
        return classes
    return _components(scratch_table(links.unionByName(verify(rest))))
