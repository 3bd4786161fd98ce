"""Recommender operators over ratings ``(user_id, item_id, rating)``.

Definitions used throughout (item ids compare exactly, as strings):

* ``M(u, i)`` — the number of rating rows of user ``u`` on item ``i``, repeats included;
* ``R(u, i)`` — the sum of the distinct rating values among those rows;
* ``C(i, j) = Σ_u M(u, i) · M(u, j)`` — the co-occurrence matrix, diagonal included;
* ``score(u, j) = Σ_i R(u, i) · C(i, j)`` — a user's score for catalog item ``j``.

Skew: one item (or one user) may hold a large share of all rows. Every
aggregate here is partial-then-final, so hot keys are pre-aggregated before
they shuffle. The self-join behind ``C`` splits a heavy user's item list into
blocks so no join key carries more than about ``PAIR_BLOCK²`` pairs. Scores
for chosen users never build ``C``: they go through user-to-user weights,
``score = (R Mᵀ) M``, which is linear in the number of ratings per target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ordering import dense_positions, rank_in_groups
from quire.operators.score_blocks import block_scores, entry_scores, list_scores
from quire.operators.sizing import broadcast_if_small, collect_if_small
from quire.session import reliable_checkpoint

# Items per block when a heavy user's item list is paired with itself.
PAIR_BLOCK = 2048
# Pairs of items that one task makes from the users' lists.
PAIRS_PER_TASK = 2_000_000


def rating_counts(ratings: DataFrame) -> DataFrame:
    """``M``: ``user_id, item_id, m`` with ``m`` the number of rows, repeats included."""
    return ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("m"))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Identical ``(user_id, item_id, rating)`` rows collapsed; ratings compare as numbers."""
    return ratings.select("user_id", "item_id", "rating").distinct()


def rating_sums(ratings: DataFrame) -> DataFrame:
    """``R``: ``user_id, item_id, r``, the sum of the distinct rating values of each pair."""
    return distinct_ratings(ratings).groupBy("user_id", "item_id").agg(F.sum("rating").alias("r"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values on two or more rows: the ``keys`` plus ``n``, their number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Pairs rated twice or more: ``user_id, item_id, n_rows, n_values``."""
    per_value = ratings.groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy("user_id", "item_id")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
        .where(F.col("n_rows") >= 2)
        .select("user_id", "item_id", F.col("n_rows").cast("bigint"), F.col("n_values").cast("bigint"))
    )


def user_vectors(ratings: DataFrame) -> DataFrame:
    """Each user's rows as one sorted list: ``user_id, items, n_rows``.

    ``items`` is ``array<struct<item_id, rating>>`` with one entry per row,
    sorted by item id then rating. The list is the output itself, so a heavy
    user's list necessarily lives in one row.
    """
    return ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias("items"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def explode_user_vectors(vectors: DataFrame) -> DataFrame:
    """The inverse of :func:`user_vectors`: ``user_id, item_id, rating`` rows."""
    return vectors.select("user_id", F.inline("items"))


def item_vectors(ratings: DataFrame) -> DataFrame:
    """Each item's rows as one sorted list of users: ``item_id, users, n_rows``."""
    return ratings.groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("users"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def item_catalog(ratings: DataFrame) -> DataFrame:
    """Every distinct item with its rows and distinct raters: ``item_id, n_rows, n_users``."""
    return (
        rating_counts(ratings)
        .groupBy("item_id")
        .agg(F.sum("m").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_users"))
    )


def catalog_items(ratings: DataFrame) -> DataFrame:
    """The catalog the scores cover: every distinct ``item_id``."""
    return ratings.select("item_id").distinct()


def pair_tasks(df: DataFrame, n_pairs: int) -> int:
    """Into how many tasks ``n_pairs`` pairs of rows of ``df`` are to be split."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-n_pairs // PAIRS_PER_TASK))


def paired_by_user(left: DataFrame, right: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Each user's rows of ``left`` with that user's rows of ``right``: ``item_i, item_j, n``, ``n`` the product of counts.

    Both sides are row counts ``user_id, item_id, m`` and are read several times, so they
    should be saved or cheap. A user with more than ``block`` rows on a side has that side
    split into blocks, and each pair of blocks is one join key, so a heavy user's pairs
    spread over many tasks. Others keep a single key and are not copied. The number of tasks follows
    the number of pairs: the lists are so small that their bytes would put far too many pairs into one task.
    """
    return _pairs_and_tasks(left, right, block)[0]


def paired_sums(left: DataFrame, right: DataFrame, block: int = PAIR_BLOCK, where: Column | None = None) -> DataFrame:
    """:func:`paired_by_user` summed per pair of items: ``item_i, item_j, n``, of the pairs that meet ``where``.

    The sums are made in as many tasks as the pairs, so that the memory of a task doesn't grow with the ratings.
    """
    pairs, tasks = _pairs_and_tasks(left, right, block)
    pairs = pairs if where is None else pairs.where(where)
    return pairs.repartition(tasks, "item_i", "item_j").groupBy("item_i", "item_j").agg(F.sum("n").alias("n"))


def _pairs_and_tasks(left: DataFrame, right: DataFrame, block: int) -> tuple[DataFrame, int]:
    sides = left.select("user_id", F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionAll(
        right.select("user_id", F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    sizes = sides.groupBy("user_id").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    heavy = sizes.where(F.greatest("_l", "_r") > block).select(
        "user_id", F.ceil(F.col("_l") / block).alias("_nl"), F.ceil(F.col("_r") / block).alias("_nr")
    )
    heavy = broadcast_if_small(reliable_checkpoint(heavy))
    n_pairs = sizes.agg(F.sum(F.col("_l") * F.col("_r"))).first()[0] or 0
    tasks = pair_tasks(left, n_pairs)
    keys = ["user_id", "_bl", "_br"]

    def blocks(m: DataFrame, item: str, count: str, own: str, other: str) -> DataFrame:
        n_own, n_other = (F.greatest(F.coalesce(f"_n{side}", F.lit(1)), F.lit(1)) for side in (own, other))
        return m.join(heavy, "user_id", "left").select(
            "user_id", F.col("item_id").alias(item), F.col("m").alias(count),
            F.pmod(F.xxhash64("item_id"), n_own).alias(f"_b{own}"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), n_other - 1)).alias(f"_b{other}"),
        ).repartition(tasks, *keys)

    pairs = blocks(left, "item_i", "m_i", "l", "r").join(blocks(right, "item_j", "m_j", "r", "l"), keys)
    return pairs.select("item_i", "item_j", (F.col("m_i") * F.col("m_j")).alias("n")), tasks


def cooccurrence(ratings: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """``C``: ``item_i, item_j, n`` for every ordered pair with ``n > 0``, diagonal included.

    See :func:`cooccurrence_half`, which is mirrored here without another shuffle.
    """
    return mirrored(cooccurrence_half(reliable_checkpoint(rating_counts(ratings)), block))


def cooccurrence_half(m: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """The entries of ``C`` with ``item_i`` up to ``item_j``, from saved row counts ``m``: ``item_i, item_j, n``.

    ``C`` is symmetric, so only half of the pairs has to be shuffled and summed. The diagonal
    needs no pairs at all.
    """
    above = paired_sums(m, m, block, in_order() & ~F.col("item_i").eqNullSafe(F.col("item_j")))
    diagonal = m.where("user_id IS NOT NULL").groupBy(F.col("item_id").alias("item_i")).agg(F.sum(F.col("m") * F.col("m")).alias("n"))
    return above.unionByName(diagonal.select("item_i", F.col("item_i").alias("item_j"), "n"))


def in_order() -> Column:
    """Whether ``item_i`` is not after ``item_j``; null comes first."""
    return F.col("item_i").isNull() | F.coalesce(F.col("item_i") <= F.col("item_j"), F.lit(False))


def mirrored(half: DataFrame) -> DataFrame:
    """The whole symmetric matrix from its entries with ``item_i`` up to ``item_j``."""
    there = F.struct("item_i", "item_j", "n")
    back = F.struct(F.col("item_j").alias("item_i"), F.col("item_i").alias("item_j"), "n")
    same = F.col("item_i").eqNullSafe(F.col("item_j"))
    return half.select(F.inline(F.when(same, F.array(there)).otherwise(F.array(there, back))))


def cooccurrence_rows(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """The rows ``C(i, ·)`` for the items ``i`` in ``items``: ``item_i, item_j, n``.

    Only the users' rows on those items are paired with their full lists, so
    the cost is ``Σ_u |items ∩ u| · d_u`` rather than ``Σ_u d_u²``.
    """
    m = rating_counts(ratings)
    wanted = broadcast_if_small(items.select("item_id").distinct())
    left = m.join(wanted, "item_id", "left_semi").select(
        "user_id", F.col("item_id").alias("item_i"), F.col("m").alias("m_i")
    )
    right = m.select("user_id", F.col("item_id").alias("item_j"), F.col("m").alias("m_j"))
    return left.join(right, "user_id").groupBy("item_i", "item_j").agg(
        F.sum(F.col("m_i") * F.col("m_j")).alias("n")
    )


def cooccurrence_between(ratings: DataFrame, rows: DataFrame, columns: DataFrame) -> DataFrame:
    """The entries ``C(i, j)`` with ``i`` among the items of ``rows`` and ``j`` among those of ``columns``: ``item_i, item_j, n``.

    Both item lists restrict the ratings before they meet on the user.
    """
    counts = reliable_checkpoint(rating_counts(ratings))
    of_rows, of_columns = (
        reliable_checkpoint(counts.join(broadcast_if_small(items.select("item_id").distinct()), "item_id", "left_semi"))
        for items in (rows, columns)
    )
    return paired_sums(of_rows, of_columns)


def similar_items(cooc: DataFrame, k: int = 10) -> DataFrame:
    """For each item, the ``k`` other items co-rated most: ``item_i, rank, item_j, n``."""
    w = Window.partitionBy("item_i").orderBy(F.col("n").desc(), F.col("item_j").asc())
    return (
        cooc.where(F.col("item_i") != F.col("item_j"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("item_i", F.col("rank").cast("int"), "item_j", "n")
    )


def item_codes(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ratings with each item's position in item-id order for its id, and the codes ``item_id, pos`` that undo it.

    Pairs of integers take much less room in a shuffle than pairs of ids, and sort the same way.
    """
    codes = dense_positions(ratings, "item_id").select("item_id", F.col("pos").cast("int").alias("pos"))
    codes = broadcast_if_small(codes)
    return ratings.join(codes, "item_id").select("user_id", F.col("pos").alias("item_id"), "rating"), codes


def most_similar(ratings: DataFrame, k: int = 10) -> DataFrame:
    """:func:`similar_items` of the ratings' own matrix, with items as integers until the last step."""
    encoded, codes = item_codes(ratings)
    best = similar_items(cooccurrence(encoded), k)
    for item in ("item_i", "item_j"):
        best = best.withColumnRenamed(item, "pos").join(codes.withColumnRenamed("item_id", item), "pos").drop("pos")
    return best.select("item_i", "rank", "item_j", "n")


# Requested users up to this many become a literal IN filter that reaches the Parquet scan.
TARGET_FILTER_MAX = 10_000


def restrict_to_users(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows of the requested users only.

    A short, measured user list becomes ``user_id IN (...)``, which Parquet
    uses to skip row groups; a longer one becomes a semi join.
    """
    ids = collect_if_small(targets.select("user_id").distinct(), "user_id", TARGET_FILTER_MAX)
    if ids is not None:
        return ratings.where(F.col("user_id").isin([i for i in ids if i is not None]))
    return ratings.join(targets.select("user_id").distinct(), "user_id", "left_semi")


def target_users(targets: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct requested users that have at least one rating: ``user_id``."""
    return restrict_to_users(ratings, targets).select("user_id").distinct()


def target_rating_sums(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """``R`` restricted to the requested users: ``user_id, item_id, r``."""
    return rating_sums(restrict_to_users(ratings, targets))


def target_scores(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Scores of the items a requested user reaches: ``user_id, item_id, score``."""
    return scores_from_sums(ratings, target_rating_sums(ratings, targets))


def scores_from_sums(ratings: DataFrame, rt: DataFrame) -> DataFrame:
    """Scores of the items reached from rating sums ``rt`` (``user_id, item_id, r``).

    Computed as ``(R Mᵀ) M`` without building ``C``: first the weight of every
    other user ``v`` for target ``t``, ``W(t, v) = Σ_i R(t, i) · M(v, i)``, by
    streaming all rating rows past the targets' (broadcast, size-checked)
    rating sums; then ``score(t, j) = Σ_v W(t, v) · M(v, j)``, by joining the
    weights back to the rating rows on the user, a join whose side adaptive
    execution sizes at run time. Unreached items are absent.
    """
    sums = broadcast_if_small(rt.select(F.col("user_id").alias("_t"), "item_id", "r"))
    weights = (
        ratings.join(sums, "item_id")
        .groupBy("_t", F.col("user_id").alias("_v"))
        .agg(F.sum("r").alias("w"))
    )
    return (
        ratings.join(weights, F.col("user_id") == F.col("_v"))
        .groupBy(F.col("_t").alias("user_id"), "item_id")
        .agg(F.sum("w").alias("score"))
    )


# Up to this many users are ranked by one global sort instead of a per-user window.
FEW_USERS = 1_000


def rank_by_score(scores: DataFrame, top_n: int | None = None, few_users: bool = False) -> DataFrame:
    """Number each user's rows from 1 by score descending, then item id: adds ``rank``.

    With many users a per-user window spreads well (and with ``top_n`` Spark
    keeps only ``top_n`` rows per user before the shuffle). With ``few_users``
    and no limit, each user may hold the whole catalog, so the rank comes from
    one range-partitioned global sort instead, which all tasks share.
    """
    order = [F.col("score").desc(), F.col("item_id").asc()]
    if few_users and top_n is None:
        return rank_in_groups(scores, "user_id", order)
    w = Window.partitionBy("user_id").orderBy(*order)
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= top_n) if top_n is not None else ranked


def recommend(
    ratings: DataFrame, targets: DataFrame, exclude_seen: bool = False, top_n: int | None = None
) -> DataFrame:
    """Rank every catalog item for each requested user: ``user_id, item_id, score, rank``.

    A requested user without ratings gets no rows. Zero scores and items the
    user already rated stay, unless ``exclude_seen`` drops the rated ones.
    The requested users' rating sums are computed once and checkpointed; the
    rows are by definition those users times the catalog, so the measured
    user list is broadcast and the catalog side never shuffles for it.
    """
    rt = reliable_checkpoint(target_rating_sums(ratings, targets))
    user_list = rt.select("user_id").distinct()
    n_users = user_list.count()
    users = broadcast_if_small(user_list)
    grid = catalog_items(ratings).crossJoin(users)
    if exclude_seen:
        grid = grid.join(rt.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    scored = grid.join(scores_from_sums(ratings, rt), ["user_id", "item_id"], "left").select(
        "user_id", "item_id", F.coalesce(F.col("score"), F.lit(0.0)).alias("score")
    )
    ranked = rank_by_score(scored, top_n, few_users=n_users <= FEW_USERS)
    return ranked.select("user_id", "item_id", "score", "rank")


def partial_products(ratings: DataFrame, targets: DataFrame, cooc: DataFrame | None = None) -> DataFrame:
    """The terms of each requested user's scores: ``user_id, item_i, item_j, product``.

    One row per target, item the target rated, and catalog item; ``product`` is
    ``R(u, i) · C(i, j)``, zero where the pair never co-occurs. Without a
    saved matrix ``cooc``, only the rows of ``C`` for the targets' items are
    computed.
    """
    rt = target_rating_sums(ratings, targets).select("user_id", F.col("item_id").alias("item_i"), "r")
    c = cooc if cooc is not None else cooccurrence_rows(ratings, rt.select(F.col("item_i").alias("item_id")))
    if cooc is not None:
        # Most rows of a saved matrix belong to items that no requested user rated.
        c = c.join(broadcast_if_small(rt.select("item_i").distinct()), "item_i", "left_semi")
    grid = catalog_items(ratings).select(F.col("item_id").alias("item_j")).crossJoin(broadcast_if_small(rt))
    if cooc is not None:
        tasks = -(-rt.count() * catalog_items(ratings).count() // PRODUCT_ROWS_PER_TASK)
        grid = grid.repartition(max(grid.sparkSession.sparkContext.defaultParallelism, tasks), "item_i", "item_j")
    return grid.join(c.select("item_i", "item_j", "n"), ["item_i", "item_j"], "left").select(
        "user_id", "item_i", "item_j", (F.col("r") * F.coalesce(F.col("n"), F.lit(0))).alias("product")
    )


def explain_recommendations(ratings: DataFrame, targets: DataFrame, k: int = 10) -> DataFrame:
    """Each requested user's ``k`` best unrated items, and the rated item that adds most to each score.

    Returns ``user_id, rank, item_id, score, because_item, because_score``. Of the matrix ``C`` only the
    entries between the recommended and the rated items are computed: both item lists
    restrict the ratings before they meet on the user. Ties go to the lowest item id; both reasons are
    null if no product ``R(u, i) · C(i, j)`` is above 0.
    """
    sums = reliable_checkpoint(target_rating_sums(ratings, targets)).select("user_id", F.col("item_id").alias("item_i"), "r")
    best = reliable_checkpoint(recommend(ratings, targets, exclude_seen=True, top_n=k))
    entries = cooccurrence_between(ratings, sums.select(F.col("item_i").alias("item_id")), best.select("item_id"))
    product = F.col("r") * F.col("n")
    terms = best.select("user_id", F.col("item_id").alias("item_j")).join(sums, "user_id").join(entries, ["item_i", "item_j"])
    reasons = terms.where(product > 0).groupBy("user_id", F.col("item_j").alias("item_id")).agg(F.min(F.struct((-product).alias("p"), "item_i")).alias("first"))
    return best.join(reasons, ["user_id", "item_id"], "left").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score",
        F.col("first")["item_i"].alias("because_item"), (-F.col("first")["p"]).alias("because_score"),
    )


def hits_among_new(ratings: DataFrame, new: DataFrame, k: int = 10) -> DataFrame:
    """How many of the items that users newly rate were among their ``k`` recommendations.

    ``ratings`` is the history, and ``new`` has ``user_id, item_id``. One row per user with history and a new
    item: ``user_id, n_new, n_hits, first_hit``, the last being the best rank of a hit or null. Only
    these users get recommendations.
    """
    known = ratings.select("user_id", "item_id").distinct()
    fresh = new.select("user_id", "item_id").distinct().join(known, ["user_id", "item_id"], "left_anti")
    fresh = reliable_checkpoint(fresh.join(known.select("user_id").distinct(), "user_id", "left_semi"))
    top = top_unrated(ratings, k, users=fresh.select("user_id").distinct())
    return fresh.join(top, ["user_id", "item_id"], "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_new"), F.count("rank").alias("n_hits"), F.min("rank").alias("first_hit")
    )


def predict_ratings(ratings: DataFrame, new: DataFrame) -> DataFrame:
    """New ratings beside those that the history ``ratings`` predicts: ``user_id, item_id, actual, predicted``.

    One row per user with history and newly rated item that the user had not rated before. ``predicted``
    is the mean of the user's earlier ratings, each weighted by how often its item was rated together with
    the new one; null if never. ``new`` doesn't enter it. A pair's ratings count by their distinct values.
    """
    def means(rows: DataFrame) -> DataFrame:
        return distinct_ratings(rows).groupBy("user_id", "item_id").agg(F.avg("rating").alias("r"))

    known = reliable_checkpoint(means(ratings))
    fresh = means(new).join(known.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    fresh = fresh.join(known.select("user_id").distinct(), "user_id", "left_semi")
    fresh = reliable_checkpoint(fresh.select("user_id", F.col("item_id").alias("item_j"), F.col("r").alias("actual")))
    own = known.join(fresh.select("user_id").distinct(), "user_id", "left_semi")
    own = reliable_checkpoint(own.select("user_id", F.col("item_id").alias("item_i"), "r"))
    entries = cooccurrence_between(ratings, own.select(F.col("item_i").alias("item_id")), fresh.select(F.col("item_j").alias("item_id")))
    terms = fresh.select("user_id", "item_j").join(own, "user_id").join(entries, ["item_i", "item_j"])
    mean = F.sum(F.col("r") * F.col("n")) / F.sum("n")
    # Rounding must not carry a mean of equal ratings past them.
    mean = F.least(F.greatest(mean, F.min("r")), F.max("r"))
    predicted = terms.groupBy("user_id", "item_j").agg(mean.alias("predicted"))
    return fresh.join(predicted, ["user_id", "item_j"], "left").select("user_id", F.col("item_j").alias("item_id"), "actual", "predicted")


# Join output rows per task when R is partitioned by user against a broadcast C.
PRODUCT_ROWS_PER_TASK = 2_000_000


def item_lists(c_rows: DataFrame) -> DataFrame:
    """``C`` with the items of a row that have the same count in one list: ``item_i, n, items``.

    Most counts of a row are equal, so a list takes about as little room as its items alone.
    """
    return c_rows.repartition("item_i", "n").groupBy("item_i", "n").agg(F.collect_list("item_j").alias("items"))


def list_entries(lists: DataFrame) -> DataFrame:
    """The single entries of :func:`item_lists`: ``item_i, item_j, n``."""
    return lists.select("item_i", F.explode("items").alias("item_j"), "n")


def _product_rows(r: DataFrame, c_rows: DataFrame) -> DataFrame:
    """Rows that each item adds to ``R ⋈ C``, its raters times its row's length: ``item_i, _a, _rows``.

    ``c_rows`` may also be :func:`item_lists`.
    """
    entries = F.size("items") if "items" in c_rows.columns else F.lit(1)
    raters = r.groupBy("item_i").agg(F.count(F.lit(1)).alias("_a"))
    lengths = c_rows.groupBy("item_i").agg(F.sum(entries).alias("_b"))
    return raters.join(lengths, "item_i").select("item_i", "_a", (F.col("_a") * F.col("_b")).alias("_rows"))


def _product_partitions(r: DataFrame, c_rows: DataFrame) -> int:
    """Tasks for ``R ⋈ C``: its output size over a per-task target.

    An explicit count also keeps adaptive execution from merging the small
    ``R`` shuffle into a few tasks that would then carry the whole product.
    """
    volume = _product_rows(r, c_rows).agg(F.sum("_rows")).first()[0] or 0
    floor = r.sparkSession.sparkContext.defaultParallelism
    return max(floor, -(-volume // PRODUCT_ROWS_PER_TASK))


def _split_hot_items(r: DataFrame, c_rows: DataFrame, rows_per_key: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of ``R ⋈ C`` with a ``_part``, so that no item's output falls to one join key.

    An item that would add more than ``rows_per_key`` rows has its raters dealt over several
    parts, and its row of ``C`` is copied to each of them. Its few bytes of input would
    not show adaptive execution that it is hot.
    """
    hot = _product_rows(r, c_rows).where(F.col("_rows") > rows_per_key)
    hot = hot.select("item_i", F.least("_a", F.ceil(F.col("_rows") / rows_per_key)).alias("_parts"))
    hot = broadcast_if_small(reliable_checkpoint(hot))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = r.join(hot, "item_i", "left").withColumn("_part", F.pmod(F.xxhash64("user_id"), parts)).drop("_parts")
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))
    return dealt, c_rows.join(hot, "item_i", "left").withColumn("_part", every_part).drop("_parts")


def score_matrix(ratings: DataFrame, cooc: DataFrame | None = None) -> DataFrame:
    """Scores of every user for every item reached through ``C``: ``user_id, item_id, score``.

    Unreached items are absent; with a given ``cooc``, reached items may still sum to zero. Without
    one, items travel as dense integer positions through the matrix and
    :func:`quire.operators.score_blocks.block_scores`, which shuffles no products, and ids are restored on the result.
    """
    if cooc is not None:
        return scored_items(ratings, cooc).select("user_id", "item_id", "score")
    encoded, code_side = item_codes(ratings)
    lists = reliable_checkpoint(item_lists(cooccurrence(encoded)))
    r_enc = reliable_checkpoint(rating_sums(encoded).select("user_id", F.col("item_id").alias("item_i"), "r"))
    scores = block_scores(r_enc, lists).withColumnRenamed("item_id", "pos")
    return scores.join(code_side, "pos").select("user_id", "item_id", "score")


def scored_items(
    ratings: DataFrame,
    cooc: DataFrame | None = None,
    max_broadcast_rows: int = 5_000_000,
    rows_per_key: int = PRODUCT_ROWS_PER_TASK,
) -> DataFrame:
    """``user_id, item_id, score, seen``: every reached item's score and whether the user rated it."""
    c = cooc if cooc is not None else cooccurrence(ratings)
    r = rating_sums(ratings).select("user_id", F.col("item_id").alias("item_i"), "r")
    return _score_products(r, c.select("item_i", "item_j", "n"), max_broadcast_rows, rows_per_key)


def _score_products(
    r: DataFrame, c_rows: DataFrame, max_broadcast_rows: int = 5_000_000, rows_per_key: int = PRODUCT_ROWS_PER_TASK
) -> DataFrame:
    """``Σ_i R(u, i) · C(i, j)`` per user and item, with a ``seen`` flag for rated items.

    ``R`` joins ``C`` on the rated item and the products are summed per user
    and item. Each rated item also contributes a zero-valued marker, so the
    same aggregate says which items the user has seen without a second join.
    When ``C`` is measured under ``max_broadcast_rows`` it is broadcast and
    ``R`` is hash-partitioned by user: the join keeps that partitioning, so
    the per-user aggregate (and any per-user window after it) needs no
    further shuffle. For a larger ``C`` see :func:`_listed_products`.
    """
    if c_rows.count() <= max_broadcast_rows:
        r = r.repartition(_product_partitions(r, c_rows), "user_id")
        products = r.join(F.broadcast(c_rows), "item_i").select(
            "user_id", F.col("item_j").alias("item_id"), (F.col("r") * F.col("n")).alias("v"), F.lit(False).alias("s")
        )
        markers = r.select("user_id", F.col("item_i").alias("item_id"), F.lit(0.0).alias("v"), F.lit(True).alias("s"))
        products = products.unionByName(markers)
    else:
        products = _listed_products(r, c_rows, max_broadcast_rows * LISTED_PER_ROW, rows_per_key)
    return products.groupBy("user_id", "item_id").agg(F.sum("v").alias("score"), F.max("s").alias("seen"))


# Items in lists that take no more memory than one broadcast row.
LISTED_PER_ROW = 4
# Items that may have their rows of a large C broadcast.
MAX_HOT_ITEMS = 1_000


def _listed_products(r: DataFrame, c_rows: DataFrame, max_listed: int, rows_per_key: int) -> DataFrame:
    """Products and markers of :func:`_score_products` for a ``C`` too large to broadcast: ``user_id, item_id, v, s``.

    No single product is shuffled. Rows of ``C`` reach the users as :func:`item_lists` and are taken apart
    there, already partitioned by user. The items that would add most products have their lists, up to
    ``max_listed`` entries, broadcast instead; the others join by a shuffle on the item, with hot ones split.
    """
    lists = reliable_checkpoint(item_lists(c_rows.join(r.select("item_i").distinct(), "item_i", "left_semi")))
    work = reliable_checkpoint(_product_rows(r, lists))
    hot = []
    for row in work.orderBy(F.col("_rows").desc(), "item_i").limit(MAX_HOT_ITEMS).collect():
        length = row["_rows"] // row["_a"]
        if length <= max_listed:
            hot.append(row["item_i"])
            max_listed -= length
    is_hot = F.col("item_i").isin(hot)
    n_products = work.agg(F.sum("_rows")).first()[0] or 0
    tasks = max(r.sparkSession.sparkContext.defaultParallelism, -(-n_products // PRODUCT_ROWS_PER_TASK))

    no_item, no_list = (F.lit(None).cast(lists.schema[name].dataType) for name in ("item_i", "items"))
    dealt, copied = _split_hot_items(r.where(~is_hot), lists.where(~is_hot), rows_per_key)
    sent = dealt.join(copied, ["item_i", "_part"]).select(
        "user_id", no_item.alias("item_i"), (F.col("r") * F.col("n")).alias("v"), "items", F.lit(False).alias("s")
    )
    looked_up = r.where(is_hot).select("user_id", "item_i", F.col("r").alias("v"), no_list.alias("items"), F.lit(False).alias("s"))
    markers = r.select("user_id", no_item.alias("item_i"), F.lit(0.0).alias("v"), F.array("item_i").alias("items"), F.lit(True).alias("s"))
    by_user = sent.unionByName(looked_up).unionByName(markers).repartition(tasks, "user_id")
    hot_lists = F.broadcast(lists.where(is_hot).select("item_i", F.col("n").alias("_n"), F.col("items").alias("_items")))
    return by_user.join(hot_lists, "item_i", "left").select(
        "user_id", F.explode(F.coalesce("items", "_items")).alias("item_id"), (F.col("v") * F.coalesce("_n", F.lit(1))).alias("v"), "s"
    )


def _best_unrated(r: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best unrated items with a score above 0: ``user_id, item_id, score, rank``."""
    return reliable_checkpoint(rank_by_score(block_scores(r, lists, k), k))


def best_by_bounds(r: DataFrame, lists: DataFrame, k: int, head_items: int) -> DataFrame:
    """The rows of :func:`_best_unrated`, with most of the product left out.

    The ``head_items`` items with the largest columns of ``C`` are scored first. No other unrated
    item ``j`` can score above ``Σ_i max(R(u, i), 0) · max_j C(i, j)``, so a user whose ``k``-th
    score is above that bound is done. Only the others' rows meet all of ``C``, given as
    :func:`item_lists`. Both inputs are read several times and should be saved.
    """
    c_rows = list_entries(lists)
    weights = c_rows.groupBy("item_j").agg(F.sum("n").alias("_w"))
    head = F.broadcast(reliable_checkpoint(weights.orderBy(F.col("_w").desc(), "item_j").limit(head_items).select("item_j")))
    first = _best_unrated(r, reliable_checkpoint(item_lists(c_rows.join(head, "item_j", "left_semi"))), k)

    # A rated item is never recommended, so the diagonal doesn't count.
    others = c_rows.where("item_i != item_j").join(head, "item_j", "left_anti").groupBy("item_i").agg(F.max("n").alias("_most"))
    term = F.greatest("r", F.lit(0.0)) * F.coalesce("_most", F.lit(0))
    bounds = r.join(others, "item_i", "left").groupBy("user_id").agg(F.sum(term).alias("_bound"))
    # The margin covers sums of fractions that are rounded in another order.
    done = first.where(F.col("rank") == k).join(bounds, "user_id").where(F.col("score") > F.col("_bound") * (1 + 1e-9))
    done = reliable_checkpoint(done.select("user_id"))
    rest = reliable_checkpoint(r.join(done, "user_id", "left_anti"))
    return first.join(done, "user_id", "left_semi").unionByName(_best_unrated(rest, lists, k))


def rated_lists(ratings: DataFrame) -> DataFrame:
    """Each user's rows of ``M`` and ``R`` as lists: ``user_id, items, counts, sums``, made with a single shuffle."""
    values = ratings.repartition("user_id").groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    pairs = values.groupBy("user_id", "item_id").agg(F.sum("_n").alias("m"), F.sum("rating").alias("r"))
    return pairs.groupBy("user_id").agg(
        F.collect_list("item_id").alias("items"),
        F.collect_list("m").alias("counts"),
        F.collect_list(F.coalesce(F.col("r").cast("double"), F.lit(0.0))).alias("sums"),
    )


def _head_columns(lists: DataFrame, head_items: int) -> tuple[list[int], DataFrame, DataFrame]:
    """The ``head_items`` largest columns of ``C``, and for each item a bound on its entries in all others.

    Returns these columns' items, their entries ``item_i, item_j, n``, and ``item_i, _most``. An item ``i`` of the head has its largest entry as the bound. Any
    other shares at most the users that rated a second item outside the head. Both come from the lists of
    :func:`rated_lists`, without the rest of ``C``.
    """
    rows = F.arrays_zip(F.col("items").alias("i"), F.col("counts").alias("m"))
    n_rows = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, m: total + m)
    weights = lists.select(n_rows.alias("_t"), F.inline(rows)).groupBy("i").agg(F.sum(F.col("m") * F.col("_t")).alias("_w"))
    head = [row["i"] for row in weights.orderBy(F.col("_w").desc(), "i").limit(head_items).collect()]

    ours = lists.select(rows.alias("_all"), F.filter(rows, lambda x: x["i"].isin(head)).alias("_head"))
    pairs = ours.where(F.size("_head") > 0).select("_head", F.inline("_all").alias("item_i", "_m")).select("item_i", "_m", F.inline("_head").alias("item_j", "m"))
    entries = reliable_checkpoint(pairs.groupBy("item_i", "item_j").agg(F.sum(F.col("_m") * F.col("m")).alias("n")))

    others = lists.select(F.filter(rows, lambda x: ~x["i"].isin(head)).alias("_others")).where(F.size("_others") > 1)
    others = others.select(F.array_max(F.transform("_others", lambda x: x["m"])).alias("_m"), F.inline("_others").alias("item_i", "m"))
    most = others.groupBy("item_i").agg(F.sum(F.col("_m") * F.col("m")).alias("_most"))
    most_of_head = entries.where(~F.col("item_i").isin(head)).groupBy(F.col("item_j").alias("item_i")).agg(F.max("n").alias("_most"))
    return head, entries, reliable_checkpoint(most.unionByName(most_of_head))


def best_from_lists(users: DataFrame, lists: DataFrame, k: int, head_items: int) -> tuple[DataFrame, DataFrame]:
    """Unrated items with a score above 0, each user's ``k`` best among them, and the users that have fewer.

    Returns ``user_id, item_id, score`` and rows of ``users``. Both inputs are saved :func:`rated_lists`, of the
    users to score and of all. As in :func:`best_by_bounds`, the largest columns of ``C`` settle most
    users. For the others, the remaining columns are searched for scores that reach their ``k``-th so far. No
    entry of these is shuffled: see :func:`quire.operators.score_blocks.list_scores`.
    """
    head, entries, most = _head_columns(lists, head_items)
    first = reliable_checkpoint(entry_scores(users, entries, k))
    r = users.select("user_id", F.inline(F.arrays_zip(F.col("items").alias("item_i"), F.col("sums").alias("r"))))
    term = F.greatest("r", F.lit(0.0)) * F.coalesce("_most", F.lit(0))
    bounds = r.join(broadcast_if_small(most), "item_i", "left").groupBy("user_id").agg(F.sum(term).alias("_bound"))
    full = first.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.min("score").alias("_last")).where(F.col("_n") == k)
    # The margins cover sums of fractions that are rounded in another order.
    full = full.join(bounds, "user_id").select(
        "user_id", (F.col("_last") * (1 - 1e-9)).alias("least"), (F.col("_last") > F.col("_bound") * (1 + 1e-9)).alias("_done")
    )
    rest = users.join(full, "user_id", "left").where(~F.coalesce("_done", F.lit(False))).select("user_id", "items", "sums", "least")
    rest = reliable_checkpoint(rest)
    best = first.unionByName(reliable_checkpoint(list_scores(rest, lists, k, head)))
    settled = best.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
    return best, rest.where("least IS NULL").join(settled, "user_id", "left_anti").select("user_id", "items", "sums")


def top_unrated(
    ratings: DataFrame, k: int = 10, cooc: DataFrame | None = None, users: DataFrame | None = None, head_items: int = 200
) -> DataFrame:
    """For every user, or for the given ``users``, the ``k`` best items they have not rated: ``user_id, rank, item_id, score``.

    Zero scores count. Most users have ``k`` positive unrated scores, which
    settle them, and most of these come from the ``head_items`` most co-rated items (see
    :func:`best_from_lists`, or :func:`best_by_bounds` with a given ``cooc``; their number changes the speed, not the result). Only the remaining users are topped up, from their own
    recomputed scores: with negative ones and with zero-score items in item-id
    order, found exactly without pairing any user with the whole catalog —
    a user's first ``k`` zero-score items lie among the first ``k + e``
    catalog items, where ``e`` counts the items the user rated or scored
    non-zero.

    Items are encoded as their position in item-id order before the heavy
    join, so it hashes longs instead of strings, and position order is
    item-id order for breaking ties. Ids are decoded only for the ``k`` rows
    kept per user.
    """
    encoded, code_side = item_codes(ratings)
    if cooc is None:
        lists = reliable_checkpoint(rated_lists(encoded))
        wanted = lists
        if users is not None:
            wanted = reliable_checkpoint(lists.join(broadcast_if_small(users.select("user_id")), "user_id", "left_semi"))
        best, needy = best_from_lists(wanted, lists, k, head_items)
        needy = reliable_checkpoint(needy.where("user_id IS NOT NULL"))
        needy_scores = reliable_checkpoint(list_scores(needy, lists))
        rated = needy.select("user_id", F.explode("items").alias("item_id"))
    else:
        matrix = (
            cooc.join(code_side.select(F.col("item_id").alias("item_i"), F.col("pos").alias("_pi")), "item_i")
            .join(code_side.select(F.col("item_id").alias("item_j"), F.col("pos").alias("_pj")), "item_j")
            .select(F.col("_pi").alias("item_i"), F.col("_pj").alias("item_j"), "n")
        )
        lists = reliable_checkpoint(item_lists(matrix))
        r_enc = rating_sums(encoded).select("user_id", F.col("item_id").alias("item_i"), "r")
        if users is not None:
            r_enc = r_enc.join(broadcast_if_small(users.select("user_id")), "user_id", "left_semi")
        r_enc = reliable_checkpoint(r_enc)
        best = best_by_bounds(r_enc, lists, k, head_items)
        settled = best.where(F.col("rank") == k).select("user_id")
        needy = r_enc.select("user_id").distinct().join(settled, "user_id", "left_anti")
        needy_r = reliable_checkpoint(r_enc.join(broadcast_if_small(needy), "user_id", "left_semi"))
        needy_scores = reliable_checkpoint(block_scores(needy_r, lists))
        rated = needy_r.select("user_id", F.col("item_i").alias("item_id"))
        best = best.drop("rank")
    worst = rank_by_score(needy_scores.where("score < 0").join(rated, ["user_id", "item_id"], "left_anti"), k)
    excluded = needy_scores.select("user_id", "item_id").unionByName(rated).distinct()
    n_excluded = excluded.groupBy("user_id").agg(F.count(F.lit(1)).alias("_e"))
    zeros = (
        n_excluded.select("user_id", F.explode(F.sequence(F.lit(0), F.col("_e") + F.lit(k - 1))).alias("item_id"))
        .join(code_side.select(F.col("pos").alias("item_id")), "item_id", "left_semi")
        .join(excluded, ["user_id", "item_id"], "left_anti")
        .select("user_id", "item_id", F.lit(0.0).alias("score"))
    )
    candidates = best.unionByName(worst.drop("rank")).unionByName(rank_by_score(zeros, k).drop("rank"))
    top = rank_by_score(candidates, k)
    return top.join(code_side.select(F.col("pos").alias("item_id"), F.col("item_id").alias("_id")), "item_id").select(
        "user_id", F.col("rank").cast("int").alias("rank"), F.col("_id").alias("item_id"), "score"
    )
