"""Mixing sources to target weights that change over the course of training.

Each source has a target, the number of words that training takes from it, and a
schedule, its relative weight at the start and at the end of training. The
documents of a source stand in a fixed random order. The integral of the schedule
says which share of the target has been used up at each point of training; its
inverse gives the point at which the words before a document have been used, and
that is the document's position. A source whose target exceeds its size starts
over. Sorting by position gives the curriculum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.saved import as_one, saved
from quire.sources.tables import table

# Weights given to the sources in the order of their names, again and again.
WEIGHTS = (3.0, 1.0, 2.0)
# Relative weight at the start and at the end of training for each of them: heavy sources first, light ones last.
SCHEDULES = ((1.5, 0.5), (0.5, 1.5), (1.0, 1.0))
MIX_SHARE = 1.5  # words of the mix for each word of the corpus
MAX_REPEATS = 2  # how often a document is taken at most
ROWS_PER_BLOCK = 10_000

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    schedules: tuple[tuple[float, float], ...] = SCHEDULES,
    share: float = MIX_SHARE,
    repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Each ``source`` of ``sizes`` with ``source_size``, ``target``, and its schedule's ``early`` and ``late`` weight.

    Targets are in proportion to the weights, but at most ``repeats`` times the size;
    what that leaves over goes to the other sources by weight. In the order of size
    per weight, the sources at their limit come first; the common factor of the others
    follows from the words and weights that are left, without iteration.
    """
    # One row per source from here on.
    everything = Window.partitionBy(F.lit(1))
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1

    def cycled(values: list[float]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.col("rank") % len(values) + 1).cast("int"))

    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("rank", rank)
    ranked = ranked.select(
        "source",
        "source_size",
        (F.col("source_size") * float(repeats)).alias("limit"),
        cycled([float(w) for w in weights]).alias("weight"),
        cycled([float(s[0]) for s in schedules]).alias("early"),
        cycled([float(s[1]) for s in schedules]).alias("late"),
    )
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    factor = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # The first source that stays below its limit sets the factor for all that follow.
    tried = ranked.withColumn("factor", factor)
    below = F.when(F.col("factor") * F.col("weight") < F.col("limit"), F.col("factor"))
    common = F.first(below, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(F.least(common * F.col("weight"), F.col("limit")), F.col("limit"))
    return tried.select("source", "source_size", target.alias("target"), "early", "late")


def when_used(share: Column, early: Column, late: Column) -> Column:
    """The point of training, from 0 to 1, at which a source has used up ``share`` of its target.

    The weight goes in a straight line from ``early`` to ``late``, so the share used at
    ``t`` is a quadratic function of ``t``; this is its inverse.
    """
    mean, slope = (early + late) / 2, late - early
    root = F.sqrt(F.greatest(early * early + 2 * slope * mean * share, F.lit(0.0)))
    return F.least(F.coalesce(F.try_divide(2 * mean * share, early + root), F.lit(0.0)), F.lit(1.0))


def random_place(key: str, text: str) -> Column:
    """A number that puts the documents of a source in a fixed random order."""
    return F.xxhash64(F.lit("mix"), F.col(f"`{key}`"), F.col(f"`{text}`"))


def place(docs: DataFrame, key: str, text: str, source: str, **settings) -> DataFrame:
    """Each row's ``key``, ``draw``, ``size``, ``source_size``, ``target``, ``taken`` words and ``positions``."""
    sizes = docs.select(
        F.col(f"`{key}`").alias("key"),
        F.col(f"`{source}`").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        random_place(key, text).alias("draw"),
    )
    sizes = saved(sizes, "document-sizes")
    blocks = max(1, sizes.count() // ROWS_PER_BLOCK)
    sizes = sizes.withColumn("block", F.pmod(F.shiftright("draw", 20), F.lit(blocks)))
    # Words before each block of a source, so that no task has to order a whole source.
    in_order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.groupBy("source", "block")
        .agg(F.sum("size").alias("block_size"))
        .withColumn("start", F.coalesce(F.sum("block_size").over(in_order), F.lit(0)))
    )
    targets = source_targets(sizes.select("source", "size"), **settings)
    starts = starts.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
    starts = starts.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "start", "source_size", "target", "early", "late")
    in_block = Window.partitionBy("source", "block").orderBy("draw", F.col("key").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("before", F.coalesce(F.sum("size").over(in_block), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    placed = placed.withColumn("before", F.col("before") + F.col("start"))

    goal = F.floor("target")
    repeats = settings.get("repeats", MAX_REPEATS)
    starts_at = [F.col("before") + F.col("source_size") * n for n in range(repeats)]
    taken = [F.greatest(F.least(goal - at, F.col("size")), F.lit(0)) for at in starts_at]
    uses = [F.when(n > 0, when_used(at / F.col("target"), F.col("early"), F.col("late"))) for n, at in zip(taken, starts_at)]
    positions = F.array_compact(F.array(*uses)).alias("positions")
    return placed.select("key", "draw", "size", "source_size", "target", sum(taken[1:], taken[0]).alias("taken"), positions)


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """How often and when training takes each row of ``docs``; rows are in the order of their first use.

    Returns ``key``, ``size`` in words, ``source_size``, ``target`` and the words
    ``taken``, repeats counted. A source's taken words add up to its target, rounded
    down: the last document that is taken counts only as far as the target reaches.
    ``positions`` holds the point of training, from 0 to 1, of each use. Null texts have
    size 0 and are never taken; rows without source form a source of their own.
    Repeated rows count each. ``settings`` are those of :func:`source_targets`.
    """
    placed = place(docs, key, text, source, **settings)
    ordered = placed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "draw")
    return ordered.drop("draw").withColumnRenamed("key", key)


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The rows of ``docs`` in the order in which training uses them, each as often as :func:`mix` takes it.

    Positions are worked out without the texts, which are shuffled once to meet their
    positions and once to be sorted by them. Rows that repeat a key and its text
    count as often as they occur, but come in the form of one of them.
    """
    uses = place(docs, key, text, source, **settings).select("draw", F.explode("positions").alias("position"))
    rows = docs.select(as_one(docs).alias("row"), random_place(key, text).alias("draw")).dropDuplicates(["draw"])
    return uses.join(rows, "draw").orderBy("position", "draw").select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by the weights 3, 1 and 2 to one and a half times the corpus."""
    return mix(table(spark, tables_dir, "documents"))
