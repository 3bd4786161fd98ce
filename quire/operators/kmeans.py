"""Integer k-means (Lloyd's algorithm) over points ``(id, x, y)``.

Semantics:

* distance is the squared Euclidean distance in exact integers, no square root;
* a point goes to the nearest centroid, a tie to the lowest cluster id;
* a centroid moves to the truncated integer mean of its points; a centroid
  with no points stays where it is and may gain points later;
* a round's shift is the sum over centroids of their squared movement; the fit
  stops after the first round whose shift is below ``eta``, or after
  ``max_iter`` rounds.

Execution: the points are collapsed once to distinct coordinates with a
weight, checkpointed to the shared folder and cached. Each round is one
partial-and-final aggregate over them, and only ``k`` rows
(sum x, sum y, count per cluster) come back to the driver. The centroids go
out as literals in a ``least`` over ``k`` structs, which stays inside
whole-stage codegen, so the plan does not grow from round to round.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.sizing import broadcast_if_small
from quire.session import path_exists, reliable_checkpoint

K = 45
SEED = 42
ETA = 20
MAX_ITER = 120

Centroid = tuple[int, int, int]  # (cluster_id, cx, cy)


def seed_order(seed: int = SEED) -> list[Column]:
    """Sort keys of the seeded draw: MD5 hex of ``'<seed>:<id>'``, then id, then y."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    return [digest, F.col("id"), F.col("y")]


def initial_centroids(points: DataFrame, k: int = K, seed: int = SEED) -> list[Centroid]:
    """The first ``k`` points in seeded MD5 order, numbered from 0 (a bounded top-k)."""
    rows = points.orderBy(*seed_order(seed)).limit(k).select("x", "y").collect()
    return [(i, int(r.x), int(r.y)) for i, r in enumerate(rows)]


def random_centroids(points: DataFrame, k: int = K) -> list[Centroid]:
    """``k`` points drawn uniformly at random without a seed (a bounded top-k on a random key)."""
    rows = points.orderBy(F.rand()).limit(k).select("x", "y").collect()
    return [(i, int(r.x), int(r.y)) for i, r in enumerate(rows)]


def centroids_frame(spark: SparkSession, centroids: Sequence[Centroid]) -> DataFrame:
    """Centroids as a small DataFrame ``cluster_id, cx, cy``."""
    return spark.createDataFrame(list(centroids), "cluster_id int, cx bigint, cy bigint")


def nearest(centroids: Sequence[Centroid]) -> Column:
    """The id of the nearest centroid to ``(x, y)``; ties go to the lowest id."""
    if not centroids:  # there are no points either
        return F.lit(None).cast("int")
    return _closest(centroids)["c"].cast("int")


def _closest(centroids: Sequence[Centroid]) -> Column:
    """The squared distance ``d`` to the nearest centroid, and its id ``c``.

    ``least`` over ``(distance, cluster_id)`` structs orders by distance, then
    id. The expression is handed to Spark as one SQL string, so building it
    costs one call per round however many centroids there are.
    """
    terms = ", ".join(
        f"named_struct('d', (x - ({int(cx)})) * (x - ({int(cx)})) + (y - ({int(cy)})) * (y - ({int(cy)})), "
        f"'c', {int(cid)})"
        for cid, cx, cy in centroids
    )
    return F.expr(terms if len(centroids) == 1 else f"least({terms})")


def assign(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Each point with its nearest centroid: adds ``cluster_id``."""
    return points.withColumn("cluster_id", nearest(centroids))


def weigh(points: DataFrame) -> DataFrame:
    """Points collapsed to distinct ``(x, y)`` with their multiplicity ``w``, checkpointed and cached.

    An update needs only per-cluster sums and counts, so equal points can
    travel as one weighted row. Their number is bounded by the distinct
    coordinates (domains × distinct scores), not by the points.
    """
    return reliable_checkpoint(points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))).cache()


def update(points: DataFrame, centroids: Sequence[Centroid]) -> tuple[list[Centroid], int]:
    """One Lloyd update: the new centroids and the shift of this update.

    ``points`` may carry a weight column ``w`` (see :func:`weigh`); without it
    every row counts once.
    """
    w = F.col("w") if "w" in points.columns else F.lit(1)
    means = (
        assign(points, centroids)
        .groupBy("cluster_id")
        .agg(F.sum(F.col("x") * w).alias("sx"), F.sum(F.col("y") * w).alias("sy"), F.sum(w).alias("n"))
        .select("cluster_id", F.expr("sx div n").alias("mx"), F.expr("sy div n").alias("my"))
        .collect()
    )
    moved = {r.cluster_id: (int(r.mx), int(r.my)) for r in means}
    new = [(cid, *moved.get(cid, (cx, cy))) for cid, cx, cy in centroids]
    shift = sum((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 for a, b in zip(new, centroids))
    return new, shift


def compare_counts(
    points: DataFrame, counts: Sequence[int], seed: int = SEED, eta: int = ETA, max_iter: int = MAX_ITER
) -> list[tuple[int, int, int, int]]:
    """Fits with several cluster counts, as ``(k, n_rounds, n_clusters, spread)``.

    Each fit starts from the first ``k`` points of one seeded draw and ends by itself. All fits that still run
    share a round: the points are read once and summed by fit and cluster. ``n_clusters``
    are those with points in the end, and ``spread`` adds up all squared distances. No points, no rows.
    """
    drawn = initial_centroids(points, max(counts), seed)
    if not drawn:
        return []
    weighted = weigh(points)
    fits = {k: drawn[:k] for k in counts}
    rounds = dict.fromkeys(fits, 0)

    def per_cluster(ks: Sequence[int], *sums: Column) -> list:
        near = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), _closest(fits[k]).alias("to")) for k in ks)))
        return weighted.select("x", "y", "w", near.alias("f")).groupBy("f.k", "f.to.c").agg(*sums).collect()

    running = [k for k in fits if max_iter]
    while running:
        means = per_cluster(running, F.expr("sum(x * w) div sum(w)").alias("x"), F.expr("sum(y * w) div sum(w)").alias("y"))
        moved = {(r.k, r.c): (r.x, r.y) for r in means}
        still = []
        for k in running:
            new = [(c, *moved.get((k, c), (x, y))) for c, x, y in fits[k]]
            shift = sum((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 for a, b in zip(new, fits[k]))
            fits[k], rounds[k] = new, rounds[k] + 1
            if shift >= eta and rounds[k] < max_iter:
                still.append(k)
        running = still
    spreads = per_cluster([*fits], F.expr("sum(f.to.d * w)").alias("spread"))
    weighted.unpersist()
    return [(k, rounds[k], sum(r.k == k for r in spreads), sum(r.spread for r in spreads if r.k == k)) for k in fits]


@dataclass
class FitResult:
    centroids: list[Centroid]
    history: list[tuple[int, list[Centroid], int]]  # (round, centroids before it, shift)


def prepare_points(points: DataFrame) -> DataFrame:
    """Checkpoint the points to the shared folder and cache them for the rounds."""
    return reliable_checkpoint(points.select("id", "x", "y")).cache()


def fit(points: DataFrame, initial: Sequence[Centroid], eta: int = ETA, max_iter: int = MAX_ITER) -> FitResult:
    """Run Lloyd rounds from ``initial`` until a shift below ``eta`` or ``max_iter`` rounds."""
    weighted = weigh(points)
    centroids, history = list(initial), []
    for round_no in range(max_iter):
        new, shift = update(weighted, centroids)
        history.append((round_no, centroids, shift))
        centroids = new
        if shift < eta:
            break
    weighted.unpersist()
    return FitResult(centroids, history)


def fit_resumable(
    points: DataFrame, initial: Sequence[Centroid], state_dir: str, eta: int = ETA, max_iter: int = MAX_ITER
) -> list[Centroid]:
    """:func:`fit` that saves ``round, cluster_id, cx, cy, shift`` after every round.

    Each round goes to its own folder ``round=<n>`` under ``state_dir``. A
    restarted run reads the last complete round (all centroids present) and
    continues from it, so it returns the same centroids after the same total
    number of rounds as an uninterrupted run.
    """
    spark = points.sparkSession
    weighted = weigh(points)
    centroids, start = list(initial), 0
    if path_exists(spark, state_dir):
        # With a given schema, a folder in which no write has finished reads as empty.
        saved = spark.read.schema("cluster_id int, cx bigint, cy bigint, shift bigint, round int").parquet(state_dir)
        complete = (
            saved.groupBy("round").agg(F.count(F.lit(1)).alias("n"), F.max("shift").alias("shift"))
            .where(F.col("n") == len(centroids)).orderBy(F.col("round").desc()).limit(1).collect()
        )
        if complete:
            last = complete[0]
            rows = saved.where(F.col("round") == last["round"]).orderBy("cluster_id").collect()
            centroids = [(r.cluster_id, int(r.cx), int(r.cy)) for r in rows]
            start = last["round"] + 1
            if last["shift"] < eta:
                weighted.unpersist()
                return centroids
    for round_no in range(start, max_iter):
        centroids, shift = update(weighted, centroids)
        rows = [(cid, cx, cy, shift) for cid, cx, cy in centroids]
        spark.createDataFrame(rows, "cluster_id int, cx bigint, cy bigint, shift bigint").write.mode(
            "overwrite"
        ).parquet(f"{state_dir}/round={round_no}")
        if shift < eta:
            break
    weighted.unpersist()
    return centroids


def history_frame(spark: SparkSession, result: FitResult) -> DataFrame:
    """Every round as rows ``iteration, cluster_id, cx, cy, shift`` (centroids before the update)."""
    rows = [(r, cid, cx, cy, shift) for r, cents, shift in result.history for cid, cx, cy in cents]
    return spark.createDataFrame(rows, "iteration int, cluster_id int, cx bigint, cy bigint, shift bigint")


def cluster_report(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Per non-empty cluster: ``cluster_id, cx, cy, size, median_score, avg_score``.

    ``median_score`` is the exact median of ``y`` (an even count takes the
    truncated mean of the middle two); ``avg_score`` is the centroid's ``cy``.
    The exact median keeps one count per distinct ``y`` of a cluster.
    """
    spark = points.sparkSession
    stats = assign(points, centroids).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.median("y").cast("bigint").alias("median_score")
    )
    # The centroid table has exactly k rows.
    return stats.join(F.broadcast(centroids_frame(spark, centroids)), "cluster_id").select(
        "cluster_id", "cx", "cy", "size", "median_score", F.col("cy").alias("avg_score")
    )


def sizes_and_medians(points: DataFrame, centroids: Sequence[Centroid], name: str) -> DataFrame:
    """Every centroid, empty ones included: ``cluster_id, cx, cy, size_<name>, median_<name>``."""
    report = cluster_report(points, centroids)
    found = report.select("cluster_id", F.col("size").alias(f"size_{name}"), F.col("median_score").alias(f"median_{name}"))
    return centroids_frame(points.sparkSession, centroids).join(found, "cluster_id", "left").fillna(0, f"size_{name}")


def approximate_medians(points: DataFrame, centroids: Sequence[Centroid], accuracy: int = 10_000) -> DataFrame:
    """Per non-empty cluster, a median of ``y`` from a bounded-memory quantile summary.

    The returned value is a ``y`` of the cluster whose rank is within
    ``size / accuracy`` of the middle rank.
    """
    return assign(points, centroids).groupBy("cluster_id").agg(
        F.percentile_approx("y", 0.5, accuracy).cast("bigint").alias("median_score")
    )


def score_histogram(report: DataFrame, bins: int = 10) -> DataFrame:
    """Clusters per equal-width bin of ``avg_score``: ``bin, bin_lo, bin_hi, n_clusters``.

    A value goes to bin ``floor((v - lo) · bins / (hi - lo))`` in exact integers;
    the maximum falls in the last bin. If all values are equal every cluster is
    in bin ``bins div 2`` and the edges are ``lo ± 0.5``. Empty bins are listed.
    ``lo`` and ``hi`` are one aggregate row, passed back as literals.
    """
    spark = report.sparkSession
    bounds = report.agg(F.min("avg_score").alias("lo"), F.max("avg_score").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    b = F.col("bin").cast("double")
    if lo is None:
        return spark.range(bins).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("bin_lo"),
            F.lit(None).cast("double").alias("bin_hi"), F.lit(0).cast("bigint").alias("n_clusters"),
        )
    if hi == lo:
        bin_of = F.lit(bins // 2)
        edge_lo, edge_hi = F.lit(lo - 0.5) + b / bins, F.lit(lo - 0.5) + (b + 1) / bins
    else:
        bin_of = F.least(F.expr(f"((avg_score - ({lo})) * {bins}) div ({hi - lo})"), F.lit(bins - 1))
        edge_lo = F.lit(float(lo)) + b * F.lit(float(hi - lo)) / bins
        edge_hi = F.lit(float(lo)) + (b + 1) * F.lit(float(hi - lo)) / bins
    counts = report.select(bin_of.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n_clusters"))
    return (
        spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        .join(counts, "bin", "left")
        .select(
            "bin", edge_lo.alias("bin_lo"), edge_hi.alias("bin_hi"),
            F.coalesce(F.col("n_clusters"), F.lit(0)).alias("n_clusters"),
        )
    )


def domain_breakdown(points: DataFrame, centroids: Sequence[Centroid], domains: DataFrame, spread: int) -> DataFrame:
    """Per final cluster and domain: ``cluster_id, domain, n_points, min_score, max_score``.

    A point's domain is recovered from its ``x`` (position × ``spread``). The
    aggregate is partial-then-final; the domain list is joined after it, so
    it meets one row per cluster and domain.
    """
    stats = (
        assign(points, centroids)
        .groupBy("cluster_id", (F.col("x") / F.lit(spread)).cast("int").alias("position"))
        .agg(F.count(F.lit(1)).alias("n_points"), F.min("y").alias("min_score"), F.max("y").alias("max_score"))
    )
    return stats.join(broadcast_if_small(domains.select("position", "domain")), "position").select(
        "cluster_id", "domain", "n_points", "min_score", "max_score"
    )
