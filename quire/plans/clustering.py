"""Posting clustering jobs: from postings to integer k-means clusters and their report.

Points are one per answered question record: ``x`` is the record's domain
position × 50000 and ``y`` its best answer score. K-means starts from 45
points drawn in a seeded MD5 order and runs until a round's shift is below 20
or for 120 rounds (see :mod:`quire.operators.kmeans`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import kmeans as KM
from quire.operators import postings as PO
from quire.session import path_exists, scratch_path
from quire.sources import tables as T
from quire.sources.posting_lines import parse_posting_lines, postings_of, quarantine_posting_lines
from quire.sources.text_files import scan_lines


@dataclass(frozen=True)
class Clustering:
    """How to cluster: the number of clusters, the seed of the first draw, the shift below which
    a fit ends, its most rounds, and the width of a domain on the x axis."""

    k: int = KM.K
    seed: int = KM.SEED
    eta: int = KM.ETA
    max_iter: int = KM.MAX_ITER
    spread: int = PO.DOMAIN_SPREAD

    def fit(self, points: DataFrame) -> list[KM.Centroid]:
        return KM.fit(points, KM.initial_centroids(points, self.k, self.seed), self.eta, self.max_iter).centroids


DEFAULT = Clustering()


def parse_posting_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw posting lines: ``line_id, posting_type, id, parent_id, score, domain``."""
    return parse_posting_lines(T.posting_lines(spark, tables_dir))


def quarantine_posting_lines_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Invalid raw posting lines with the first reason: ``line_id, file_name, line, reason``.

    Saves them under ``<out>/quarantine`` (a new folder) and returns what was
    saved. With ``strict`` the job instead fails naming the first invalid line.
    """
    lines = T.posting_lines(spark, tables_dir)
    if strict:
        parse_posting_lines(lines, strict=True)
    out = output_dir or scratch_path(spark, "posting_lines")
    quarantine_posting_lines(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def question_answer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question row with every answer row naming it."""
    return PO.question_answer_pairs(T.postings(spark, tables_dir))


def question_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answered question record with its sorted list of answers."""
    return PO.question_threads(T.postings(spark, tables_dir))


def best_answer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best answer score of every answered question record."""
    return PO.best_answer_scores(T.postings(spark, tables_dir))


def question_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering input ``id, x, y``; fails on an answered record with a bad domain."""
    return PO.question_points(T.postings(spark, tables_dir), T.domains(spark, tables_dir))


def invalid_domain_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered questions whose domain is missing or unlisted: ``id, domain``."""
    return PO.invalid_domain_questions(T.postings(spark, tables_dir), T.domains(spark, tables_dir))


def orphan_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers without a question: ``id, parent_id, n_rows``."""
    return PO.orphan_answers(T.postings(spark, tables_dir))


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions no answer names: ``id, n_records``."""
    return PO.unanswered_questions(T.postings(spark, tables_dir))


def duplicate_posting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on several rows: ``id, n_rows, n_records``."""
    return PO.duplicate_posting_ids(T.postings(spark, tables_dir))


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return KM.prepare_points(question_points(spark, tables_dir))


def _fitted(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> tuple[DataFrame, list[KM.Centroid]]:
    """The points and their final centroids.

    With ``fit_dir``, centroids are saved there by the first job and read by later ones,
    which then only assign points. A folder in which a write was stopped is refused.
    ``how`` should stay the same for one folder.
    """
    points = KM.prepare_points(PO.question_points(T.postings(spark, tables_dir), T.domains(spark, tables_dir), how.spread))
    if fit_dir is None:
        return points, how.fit(points)
    if not path_exists(spark, f"{fit_dir}/_SUCCESS"):
        KM.centroids_frame(spark, how.fit(points)).write.parquet(fit_dir)
    saved = spark.read.schema("cluster_id int, cx bigint, cy bigint").parquet(fit_dir)
    return points, [tuple(row) for row in saved.orderBy("cluster_id").collect()]  # one row per cluster


def initial_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 45 starting centroids: ``cluster_id, cx, cy``."""
    return KM.centroids_frame(spark, KM.initial_centroids(question_points(spark, tables_dir)))


def initial_nearest_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its nearest starting centroid: ``id, x, y, cluster_id``."""
    points = _points(spark, tables_dir)
    return KM.assign(points, KM.initial_centroids(points))


def kmeans_first_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids after one update from the start, with that update's shift."""
    points = _points(spark, tables_dir)
    new, shift = KM.update(KM.weigh(points), KM.initial_centroids(points))
    return spark.createDataFrame(
        [(cid, cx, cy, shift) for cid, cx, cy in new], "cluster_id int, cx bigint, cy bigint, shift bigint"
    )


def kmeans_fit(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    """Final centroids of the seeded fit: ``cluster_id, cx, cy``."""
    return KM.centroids_frame(spark, _fitted(spark, tables_dir, how, fit_dir)[1])


def kmeans_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every round's starting centroids and shift: ``iteration, cluster_id, cx, cy, shift``."""
    points = _points(spark, tables_dir)
    return KM.history_frame(spark, KM.fit(points, KM.initial_centroids(points)))


def kmeans_from_saved_points(spark: SparkSession, tables_dir: str, points_dir: str | None = None) -> DataFrame:
    """The seeded fit from a saved table of points: ``cluster_id, cx, cy``.

    Points are saved under ``points_dir`` on the first run. A later run with the same folder
    clusters what is saved there and reads no postings. A folder in which a write was stopped
    is refused, not replaced.
    """
    path = points_dir or scratch_path(spark, "question_points")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        question_points(spark, tables_dir).write.parquet(path)
    points = spark.read.schema("id bigint, x bigint, y bigint").parquet(path)
    return KM.centroids_frame(spark, KM.fit(points, KM.initial_centroids(points)).centroids)


def kmeans_resume(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The seeded fit, saving every round under ``state_dir`` and resuming from it."""
    state = state_dir or scratch_path(spark, "kmeans_state")
    points = _points(spark, tables_dir)
    return KM.centroids_frame(spark, KM.fit_resumable(points, KM.initial_centroids(points), state))


def kmeans_random_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means from 45 points drawn at random without a seed: ``cluster_id, cx, cy``."""
    points = _points(spark, tables_dir)
    return KM.centroids_frame(spark, KM.fit(points, KM.random_centroids(points)).centroids)


def cluster_members(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    """Every point with its final cluster: ``id, x, y, cluster_id``."""
    points, centroids = _fitted(spark, tables_dir, how, fit_dir)
    return KM.assign(points, centroids)


def cluster_medians(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    """Exact median best-answer score per final cluster: ``cluster_id, median_score``."""
    points, centroids = _fitted(spark, tables_dir, how, fit_dir)
    return KM.cluster_report(points, centroids).select("cluster_id", "median_score")


def approx_cluster_medians(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    """Median per final cluster from a bounded-memory quantile summary."""
    points, centroids = _fitted(spark, tables_dir, how, fit_dir)
    return KM.approximate_medians(points, centroids)


def _report(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    points, centroids = _fitted(spark, tables_dir, how, fit_dir)
    return KM.cluster_report(points, centroids)


def cluster_postings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    how: Clustering = DEFAULT,
    fit_dir: str | None = None,
) -> DataFrame:
    """The whole clustering job; saves the report as Parquet to a new folder and returns it read back.

    Fails on an answered question with a missing or unlisted domain, and
    refuses an output folder that already exists.
    """
    out = output_dir or scratch_path(spark, "cluster_report")
    _report(spark, tables_dir, how, fit_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def cluster_postings_from_files(
    spark: SparkSession,
    tables_dir: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
    how: Clustering = DEFAULT,
    files: str | Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
) -> DataFrame:
    """The whole clustering job from raw posting lines.

    Lines come from the text ``files`` or folders, else from the table of posting lines;
    ``domains`` in their order replace the table of domains. Invalid lines go to
    ``<out>/quarantine`` with their reason (``strict`` fails on the first instead); the
    report goes to ``<out>/report``. An existing output folder is refused, never replaced.
    """
    out = output_dir or scratch_path(spark, "cluster_from_files")
    points = _points_from_lines(spark, tables_dir, out, strict, how, files, domains)
    KM.cluster_report(points, how.fit(points)).write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def _points_from_lines(
    spark: SparkSession,
    tables_dir: str | None,
    out: str,
    strict: bool,
    how: Clustering,
    files: str | Sequence[str] | None,
    domains: Sequence[str] | None,
) -> DataFrame:
    """The points of raw posting lines, whose invalid lines go to the new folder ``<out>/quarantine``."""
    lines = T.posting_lines(spark, tables_dir) if files is None else scan_lines(spark, files)
    if domains is None:
        listed = T.domains(spark, tables_dir)
    else:
        listed = spark.createDataFrame(list(enumerate(domains)), "position int, domain string")
    quarantine_posting_lines(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    postings = postings_of(parse_posting_lines(lines, strict=strict))
    return KM.prepare_points(PO.question_points(postings, listed, how.spread))


def cluster_score_histogram(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    """Clusters per bin of ten equal-width bins of average score."""
    return KM.score_histogram(_report(spark, tables_dir, how, fit_dir), 10)


def largest_cluster(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    """The report row with the most points; ties to the lowest cluster id."""
    return _report(spark, tables_dir, how, fit_dir).orderBy(F.col("size").desc(), "cluster_id").limit(1)


def top_scoring_cluster(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    """The report row with the highest average score; ties to the lowest cluster id."""
    return _report(spark, tables_dir, how, fit_dir).orderBy(F.col("avg_score").desc(), "cluster_id").limit(1)


def cluster_domain_breakdown(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    """How each final cluster splits over domains: ``cluster_id, domain, n_points, min_score, max_score``."""
    points, centroids = _fitted(spark, tables_dir, how, fit_dir)
    return KM.domain_breakdown(points, centroids, T.domains(spark, tables_dir), how.spread)


def classify_new_questions(
    spark: SparkSession, tables_dir: str, how: Clustering = DEFAULT, fit_dir: str | None = None
) -> DataFrame:
    """Place the answered questions of a new posting export into the fitted clusters.

    New points come from the valid lines of ``posting_lines`` only; the
    centroids fitted on ``postings`` are not updated.
    """
    _, centroids = _fitted(spark, tables_dir, how, fit_dir)
    batch = postings_of(parse_posting_lines(T.posting_lines(spark, tables_dir)))
    return KM.assign(PO.question_points(batch, T.domains(spark, tables_dir), how.spread), centroids)


def compare_cluster_counts(
    spark: SparkSession,
    tables_dir: str | None = None,
    output_dir: str | None = None,
    counts: Sequence[int] = (15, 30, 45, 60),
    how: Clustering = DEFAULT,
    files: str | Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
) -> DataFrame:
    """How tightly fits with several cluster counts hold their points: ``k, n_rounds, n_clusters, spread``.

    Helps to choose ``how.k``. Inputs and the quarantine of invalid lines are those of :func:`cluster_postings_from_files`.
    """
    points = _points_from_lines(spark, tables_dir, output_dir or scratch_path(spark, "cluster_counts"), False, how, files, domains)
    rows = KM.compare_counts(points, counts, how.seed, how.eta, how.max_iter)
    return spark.createDataFrame(rows, "k int, n_rounds int, n_clusters bigint, spread bigint")


def save_fit(spark: SparkSession, tables_dir: str, fit_dir: str, how: Clustering = DEFAULT) -> None:
    """Fit on ``postings`` and save ``cluster_id, cx, cy, size_fit, median_fit`` to the new folder ``fit_dir``.

    A folder whose write was stopped has no ``_SUCCESS`` file and is never read as a fit.
    """
    points, centroids = _fitted(spark, tables_dir, how)
    KM.sizes_and_medians(points, centroids, "fit").coalesce(1).write.parquet(fit_dir)


def compare_export_to_saved_fit(
    spark: SparkSession,
    tables_dir: str,
    fit_dir: str | None = None,
    output_dir: str | None = None,
    how: Clustering = DEFAULT,
    files: str | Sequence[str] | None = None,
    domains: Sequence[str] | None = None,
) -> DataFrame:
    """A new posting export by the clusters of a saved fit, beside the points that were fitted.

    Returns ``cluster_id, cx, cy, size_fit, median_fit, size_new, median_new``, one row per saved centroid. With a
    ``fit_dir`` that holds a complete fit, ``postings`` are not read; else the fit is made and saved first. The
    export's inputs and quarantine are those of :func:`cluster_postings_from_files`.
    """
    fit_dir = fit_dir or scratch_path(spark, "cluster_fit")
    if not path_exists(spark, f"{fit_dir}/_SUCCESS"):
        save_fit(spark, tables_dir, fit_dir, how)
    saved = spark.read.parquet(fit_dir)
    centroids = [tuple(row) for row in saved.select("cluster_id", "cx", "cy").orderBy("cluster_id").collect()]  # one row per cluster
    out = output_dir or scratch_path(spark, "cluster_export")
    new = KM.sizes_and_medians(_points_from_lines(spark, tables_dir, out, False, how, files, domains), centroids, "new")
    return saved.join(F.broadcast(new.drop("cx", "cy")), "cluster_id")


def refresh_clusters_with_export(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    how: Clustering = DEFAULT,
    files: str | Sequence[str] | None = None,
) -> DataFrame:
    """Add a new posting export to the saved postings and move the clusters on from their last centroids.

    Returns ``cluster_id, old_cx, old_cy, cx, cy, size``, one row per saved centroid. The export is the text ``files`` or folders,
    else the table of posting lines. Each run writes its postings, centroids and invalid lines to a new folder under ``state_dir``, which counts
    once it is in the log there. So an export that stops or fails, as on an unlisted domain, changes nothing,
    and one that is already in the log is not added again. The first run fits ``postings``. One run at a time may use a folder.
    """
    state = state_dir or scratch_path(spark, "cluster_state")
    lines = T.posting_lines(spark, tables_dir) if files is None else scan_lines(spark, files)
    parsed = postings_of(parse_posting_lines(lines))
    # Equal exports have equal sums in any order of their lines, repeated lines included.
    marks = [F.sum(F.xxhash64("line", F.lit(seed)).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    export = lines.agg(F.concat_ws(" ", F.count(F.lit(1)), *marks)).first()[0]

    def read_log() -> list:
        if not path_exists(spark, f"{state}/log"):
            return []
        # One row per export. With a given schema, a log in which no write has finished reads as empty.
        return spark.read.schema("version int, export string, folder string").parquet(f"{state}/log").orderBy("version").collect()

    def add_to_log(version: int, export: str, folder: str) -> None:
        row = spark.createDataFrame([(version, export, folder)], "version int, export string, folder string")
        row.coalesce(1).write.mode("append").parquet(f"{state}/log")

    if not read_log():
        folder = f"fit-{uuid.uuid4().hex}"
        fitted = [(c, x, y, x, y, 0) for c, x, y in _fitted(spark, tables_dir, how)[1]]
        spark.createDataFrame(fitted, _REFRESHED).write.parquet(f"{state}/{folder}/centroids")
        add_to_log(0, "", folder)
    log = read_log()
    known = [row["folder"] for row in log if row["export"] == export]
    if not known:
        folder = f"export-{uuid.uuid4().hex}"
        quarantine_posting_lines(lines).write.parquet(f"{state}/{folder}/quarantine")
        parsed.write.parquet(f"{state}/{folder}/postings")
        added = [f"{state}/{f}/postings" for f in (*(row["folder"] for row in log if row["version"]), folder)]
        every = T.postings(spark, tables_dir).unionByName(spark.read.schema(parsed.schema).parquet(*added))
        points = KM.prepare_points(PO.question_points(every, T.domains(spark, tables_dir), how.spread))
        last = spark.read.schema(_REFRESHED).parquet(f"{state}/{log[-1]['folder']}/centroids")
        old = [(r["cluster_id"], r["cx"], r["cy"]) for r in last.orderBy("cluster_id").collect()]  # one row per cluster
        new = KM.fit(points, old, how.eta, how.max_iter).centroids
        sizes = {r["cluster_id"]: r["count"] for r in KM.assign(points, new).groupBy("cluster_id").count().collect()}
        rows = [(c, *before, *after, sizes.get(c, 0)) for (c, *before), (_, *after) in zip(old, new)]
        spark.createDataFrame(rows, _REFRESHED).write.parquet(f"{state}/{folder}/centroids")
        add_to_log(log[-1]["version"] + 1, export, folder)
        known = [folder]
    return spark.read.schema(_REFRESHED).parquet(f"{state}/{known[0]}/centroids")


_REFRESHED = "cluster_id int, old_cx bigint, old_cy bigint, cx bigint, cy bigint, size bigint"


# Expected-result SQL (DuckDB) for the plans above, over views named after the tables.
_POSTINGS_CTE = """
questions AS (SELECT * FROM postings WHERE posting_type = 1),
answers AS (SELECT * FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL),
records AS (SELECT DISTINCT id, posting_type, parent_id, score, domain FROM questions),
best AS (SELECT parent_id AS id, max(score) AS best_score FROM answers GROUP BY parent_id),
scored AS (SELECT r.id, r.score AS question_score, r.domain, b.best_score FROM records r JOIN best b USING (id)),
points AS (
  SELECT row_number() OVER () AS pid, s.id, (d.position * 50000)::BIGINT AS x, s.best_score::BIGINT AS y
  FROM scored s JOIN domains d ON d.domain = s.domain
)"""

_KMEANS_CTE = """,
init AS (
  SELECT (row_number() OVER (ORDER BY md5('42:' || id::VARCHAR), id, y) - 1)::INTEGER AS cluster_id, x AS cx, y AS cy
  FROM points ORDER BY md5('42:' || id::VARCHAR), id, y LIMIT 45
),
rounds(it, cluster_id, cx, cy, last_shift) AS (
  SELECT 0, cluster_id, cx, cy, NULL::BIGINT FROM init
  UNION ALL
  SELECT it + 1, cluster_id, ncx, ncy,
         (sum((ncx - cx) * (ncx - cx) + (ncy - cy) * (ncy - cy)) OVER ())::BIGINT
  FROM (
    SELECT r.it, r.cluster_id, r.cx, r.cy, coalesce(m.mx, r.cx) AS ncx, coalesce(m.my, r.cy) AS ncy
    FROM rounds r
    LEFT JOIN (
      SELECT cid, (sum(x) // count(*))::BIGINT AS mx, (sum(y) // count(*))::BIGINT AS my
      FROM (
        SELECT p.pid, p.x, p.y,
               min({'d': (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy), 'c': c.cluster_id}).c AS cid
        FROM points p, rounds c GROUP BY p.pid, p.x, p.y
      ) GROUP BY cid
    ) m ON m.cid = r.cluster_id
    WHERE r.it < 120 AND (r.last_shift IS NULL OR r.last_shift >= 20)
  )
),
final AS (SELECT cluster_id, cx, cy FROM rounds WHERE it = (SELECT max(it) FROM rounds)),
members AS (
  SELECT p.pid, p.id, p.x, p.y,
         min({'d': (p.x - f.cx) * (p.x - f.cx) + (p.y - f.cy) * (p.y - f.cy), 'c': f.cluster_id}).c AS cluster_id
  FROM points p, final f GROUP BY p.pid, p.id, p.x, p.y
),
report AS (
  SELECT f.cluster_id, f.cx, f.cy, count(*)::BIGINT AS size,
         trunc(quantile_cont(m.y, 0.5))::BIGINT AS median_score, f.cy AS avg_score
  FROM members m JOIN final f USING (cluster_id) GROUP BY f.cluster_id, f.cx, f.cy
)"""

_POSTING_LINES_CTE = """
split_lines AS (SELECT line_id, file_name, line, string_split(line, ',') AS f FROM posting_lines),
checked AS (
  SELECT *,
    CASE
      WHEN len(f) < 4 THEN 'too_few_fields'
      WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'bad_type'
      WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_id'
      WHEN f[3] <> '' AND (NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL)
        THEN 'bad_parent'
      WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR TRY_CAST(f[4] AS BIGINT) IS NULL THEN 'bad_score'
    END AS reason
  FROM split_lines
),
parsed AS (
  SELECT line_id, CAST(f[1] AS INTEGER) AS posting_type, CAST(f[2] AS BIGINT) AS id,
         CAST(nullif(f[3], '') AS BIGINT) AS parent_id, CAST(f[4] AS BIGINT) AS score,
         nullif(f[5], '') AS domain
  FROM checked WHERE reason IS NULL
)"""

PARSE_POSTING_LINES_SQL = "WITH" + _POSTING_LINES_CTE + "\nSELECT * FROM parsed"

QUARANTINE_POSTING_LINES_SQL = (
    "WITH" + _POSTING_LINES_CTE + "\nSELECT line_id, file_name, line, reason FROM checked WHERE reason IS NOT NULL"
)

QUESTION_ANSWER_PAIRS_SQL = """
SELECT q.id AS question_id, q.score AS question_score, q.domain, a.id AS answer_id, a.score AS answer_score
FROM postings q JOIN postings a ON a.parent_id = q.id
WHERE q.posting_type = 1 AND a.posting_type = 2"""

QUESTION_THREADS_SQL = (
    "WITH"
    + _POSTINGS_CTE
    + """
SELECT r.id, r.score AS question_score, r.domain, l.answers
FROM records r JOIN (
  SELECT parent_id AS id, list({'answer_id': id, 'score': score} ORDER BY id, score) AS answers
  FROM answers GROUP BY parent_id
) l USING (id)"""
)

BEST_ANSWER_SCORES_SQL = "WITH" + _POSTINGS_CTE + "\nSELECT id, question_score, domain, best_score FROM scored"

QUESTION_POINTS_SQL = "WITH" + _POSTINGS_CTE + "\nSELECT id, x, y FROM points"

INVALID_DOMAIN_QUESTIONS_SQL = """
SELECT DISTINCT q.id, q.domain FROM postings q
WHERE q.posting_type = 1
  AND q.id IN (SELECT parent_id FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL)
  AND (q.domain IS NULL OR q.domain NOT IN (SELECT domain FROM domains))"""

ORPHAN_ANSWERS_SQL = """
SELECT id, parent_id, count(*)::BIGINT AS n_rows FROM postings a
WHERE posting_type = 2
  AND (parent_id IS NULL OR parent_id NOT IN (SELECT id FROM postings WHERE posting_type = 1))
GROUP BY id, parent_id"""

UNANSWERED_QUESTIONS_SQL = """
SELECT id, count(*)::BIGINT AS n_records
FROM (SELECT DISTINCT id, posting_type, parent_id, score, domain FROM postings WHERE posting_type = 1)
WHERE id NOT IN (SELECT parent_id FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL)
GROUP BY id"""

DUPLICATE_POSTING_IDS_SQL = """
SELECT id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_records
FROM (SELECT id, posting_type, parent_id, score, domain, count(*) AS n FROM postings
      GROUP BY id, posting_type, parent_id, score, domain)
GROUP BY id HAVING sum(n) >= 2"""

INITIAL_CENTROIDS_SQL = "WITH RECURSIVE" + _POSTINGS_CTE + _KMEANS_CTE + "\nSELECT cluster_id, cx, cy FROM init"

INITIAL_NEAREST_CENTROIDS_SQL = (
    "WITH RECURSIVE"
    + _POSTINGS_CTE
    + _KMEANS_CTE
    + """
SELECT p.id, p.x, p.y,
       min({'d': (p.x - i.cx) * (p.x - i.cx) + (p.y - i.cy) * (p.y - i.cy), 'c': i.cluster_id}).c AS cluster_id
FROM points p, init i GROUP BY p.pid, p.id, p.x, p.y"""
)

KMEANS_FIRST_UPDATE_SQL = (
    "WITH RECURSIVE" + _POSTINGS_CTE + _KMEANS_CTE
    + "\nSELECT cluster_id, cx, cy, last_shift AS shift FROM rounds WHERE it = 1"
)

KMEANS_FIT_SQL = "WITH RECURSIVE" + _POSTINGS_CTE + _KMEANS_CTE + "\nSELECT cluster_id, cx, cy FROM final"

KMEANS_HISTORY_SQL = (
    "WITH RECURSIVE"
    + _POSTINGS_CTE
    + _KMEANS_CTE
    + """
SELECT r.it::INTEGER AS iteration, r.cluster_id, r.cx, r.cy, n.last_shift AS shift
FROM rounds r JOIN rounds n ON n.it = r.it + 1 AND n.cluster_id = r.cluster_id"""
)

CLUSTER_MEMBERS_SQL = "WITH RECURSIVE" + _POSTINGS_CTE + _KMEANS_CTE + "\nSELECT id, x, y, cluster_id FROM members"

CLUSTER_MEDIANS_SQL = "WITH RECURSIVE" + _POSTINGS_CTE + _KMEANS_CTE + "\nSELECT cluster_id, median_score FROM report"

CLUSTER_REPORT_SQL = "WITH RECURSIVE" + _POSTINGS_CTE + _KMEANS_CTE + "\nSELECT * FROM report"

LARGEST_CLUSTER_SQL = CLUSTER_REPORT_SQL + "\nORDER BY size DESC, cluster_id LIMIT 1"

TOP_SCORING_CLUSTER_SQL = CLUSTER_REPORT_SQL + "\nORDER BY avg_score DESC, cluster_id LIMIT 1"

CLUSTER_DOMAIN_BREAKDOWN_SQL = (
    "WITH RECURSIVE"
    + _POSTINGS_CTE
    + _KMEANS_CTE
    + """
SELECT m.cluster_id, d.domain, count(*)::BIGINT AS n_points, min(m.y) AS min_score, max(m.y) AS max_score
FROM members m JOIN domains d ON d.position * 50000 = m.x
GROUP BY m.cluster_id, d.domain"""
)

CLUSTER_SCORE_HISTOGRAM_SQL = (
    "WITH RECURSIVE"
    + _POSTINGS_CTE
    + _KMEANS_CTE
    + """,
bounds AS (SELECT min(avg_score) AS lo, max(avg_score) AS hi FROM report),
binned AS (
  SELECT CASE WHEN hi = lo THEN 5 ELSE least(((avg_score - lo) * 10) // (hi - lo), 9) END AS bin
  FROM report, bounds
)
SELECT b.bin::INTEGER AS bin,
       CASE WHEN hi = lo THEN lo - 0.5 + b.bin / 10 ELSE lo + b.bin * (hi - lo) / 10 END::DOUBLE AS bin_lo,
       CASE WHEN hi = lo THEN lo - 0.5 + (b.bin + 1) / 10 ELSE lo + (b.bin + 1) * (hi - lo) / 10 END::DOUBLE AS bin_hi,
       (SELECT count(*) FROM binned x WHERE x.bin = b.bin)::BIGINT AS n_clusters
FROM range(10) b(bin), bounds"""
)

CLUSTER_POSTINGS_FROM_FILES_SQL = (
    "WITH RECURSIVE"
    + _POSTING_LINES_CTE
    + ","
    + _POSTINGS_CTE.replace("FROM postings", "FROM parsed")
    + _KMEANS_CTE
    + "\nSELECT * FROM report"
)

CLASSIFY_NEW_QUESTIONS_SQL = (
    "WITH RECURSIVE"
    + _POSTINGS_CTE
    + _KMEANS_CTE
    + ","
    + _POSTING_LINES_CTE
    + """,
new_answers AS (SELECT * FROM parsed WHERE posting_type = 2 AND parent_id IS NOT NULL),
new_records AS (SELECT DISTINCT id, posting_type, parent_id, score, domain FROM parsed WHERE posting_type = 1),
new_points AS (
  SELECT row_number() OVER () AS pid, r.id, (d.position * 50000)::BIGINT AS x, b.best::BIGINT AS y
  FROM new_records r
  JOIN (SELECT parent_id, max(score) AS best FROM new_answers GROUP BY parent_id) b ON b.parent_id = r.id
  JOIN domains d ON d.domain = r.domain
)
SELECT p.id, p.x, p.y,
       min({'d': (p.x - f.cx) * (p.x - f.cx) + (p.y - f.cy) * (p.y - f.cy), 'c': f.cluster_id}).c AS cluster_id
FROM new_points p, final f GROUP BY p.pid, p.id, p.x, p.y"""
)

REFRESH_CLUSTERS_SQL = (
    "WITH RECURSIVE"
    + _POSTING_LINES_CTE
    + """,
saved AS ("""
    + KMEANS_FIT_SQL
    + """),
every AS (SELECT id, posting_type, parent_id, score, domain FROM postings
          UNION ALL SELECT id, posting_type, parent_id, score, domain FROM parsed),"""
    + _POSTINGS_CTE.replace("FROM postings", "FROM every")
    + _KMEANS_CTE.replace("FROM init", "FROM saved")
    + """
SELECT s.cluster_id, s.cx AS old_cx, s.cy AS old_cy, f.cx, f.cy,
       (SELECT count(*) FROM members m WHERE m.cluster_id = s.cluster_id)::BIGINT AS size
FROM saved s JOIN final f USING (cluster_id)"""
)
