"""Which items belong together: sets that many users rated, and groups linked by mutual similarity.

Item ids compare exactly, in code-point order; rating values play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.ratings import pair_tasks
from quire.operators.sizing import broadcast_if_small
from quire.session import reliable_checkpoint


def frequent_sets(ratings: DataFrame, min_users: int = 10) -> DataFrame:
    """Every set of two or more items that at least ``min_users`` users have rated: ``items, n_users``.

    Sets grow by one item a round. Each is kept with its users, and two sets that differ only in their last item
    meet on a user and the shared items, so only parts of frequent sets are ever joined.
    """
    if min_users < 1:
        raise ValueError("min_users must be positive")
    start = F.array().cast("array<string>").alias("first")
    members = ratings.select("user_id", start, F.col("item_id").alias("last")).distinct()
    found = ratings.sparkSession.createDataFrame([], "items array<string>, n_users bigint")
    while True:
        members = reliable_checkpoint(members)
        counts = members.groupBy("first", "last").agg(F.count(F.lit(1)).alias("n_users"))
        sets = reliable_checkpoint(counts.where(F.col("n_users") >= min_users))
        if sets.isEmpty():
            return found
        found = found.unionByName(sets.where(F.size("first") > 0).select(F.array_append("first", F.col("last")).alias("items"), "n_users"))
        members = reliable_checkpoint(members.join(broadcast_if_small(sets.select("first", "last")), ["first", "last"], "left_semi"))
        # Lists of members are short, but not the pairs that they make.
        per_list = members.groupBy("user_id", "first").agg(F.count(F.lit(1)).alias("_n"))
        n_pairs = per_list.agg(F.sum(F.col("_n") * F.col("_n"))).first()[0] or 0
        members = members.repartition(pair_tasks(members, n_pairs), "user_id", "first")
        longer = members.join(members.withColumnRenamed("last", "next"), ["user_id", "first"]).where("last < next")
        members = longer.select("user_id", F.array_append("first", F.col("last")).alias("first"), F.col("next").alias("last"))


def mutual_links(similar: DataFrame) -> DataFrame:
    """Pairs of items that are each among the other's similar items: ``a, b`` with ``a < b``.

    ``similar`` has one row ``item_i, item_j`` for each item and each of its similar items.
    """
    pairs = similar.select(F.least("item_i", "item_j").alias("a"), F.greatest("item_i", "item_j").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 2).select("a", "b")


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    """``links`` ``node, other`` with the lowest of each node and its neighbours: adds ``low``."""
    lows = links.groupBy("node").agg(F.min("other").alias("_low")).select("node", F.least("node", "_low").alias("low"))
    return links.join(lows, "node")


def lowest_linked(links: DataFrame) -> DataFrame:
    """The lowest node that a chain of links joins to each linked node: ``node, root``, the roots left out.

    ``links`` has distinct rows ``a, b`` with ``a < b``. Each round moves every node's higher neighbours, then
    its lower ones, to the lowest node in reach, until all links lead to roots. A
    chain of ``n`` links takes about ``log n`` rounds, and the links never grow in number.
    """
    links, before = reliable_checkpoint(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = state
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        higher = _lowest_neighbours(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        moved = _lowest_neighbours(higher)
        moved = moved.select(F.col("low").alias("a"), F.explode(F.array("node", "other")).alias("b")).where("a != b")
        links = reliable_checkpoint(moved.distinct())


def item_groups(items: DataFrame, similar: DataFrame) -> DataFrame:
    """Every item with its group, joined by chains of mutual similarity: ``item_id, group_id, group_size``.

    ``items`` has each ``item_id`` once. A group is named after its lowest item; an item without links is a group of its own.
    """
    roots = lowest_linked(mutual_links(similar))
    sizes = roots.groupBy(F.col("root").alias("group_id")).agg((F.count(F.lit(1)) + 1).alias("_size"))
    grouped = items.select("item_id").join(roots.withColumnRenamed("node", "item_id"), "item_id", "left")
    grouped = grouped.select("item_id", F.coalesce("root", "item_id").alias("group_id"))
    return grouped.join(broadcast_if_small(sizes), "group_id", "left").select(
        "item_id", "group_id", F.coalesce("_size", F.lit(1)).cast("bigint").alias("group_size")
    )
