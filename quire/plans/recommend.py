"""Recommender jobs: rank catalog items for users by co-occurrence matrix × rating vector.

``ratings`` rows are ``(user_id, item_id, rating)``; ``rec_targets`` lists the
users to recommend for. See :mod:`quire.operators.ratings` for the matrix
definitions (``M``, ``R``, ``C`` and ``score``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import item_groups as G
from quire.operators import ratings as R
from quire.session import path_exists, reliable_checkpoint, scratch_path
from quire.sources import tables as T
from quire.sources.rating_lines import parse_rating_lines, quarantine_rating_lines
from quire.sources.text_files import read_vectors, scan_lines, write_vectors
from quire.streaming.ratings import cooccurrence_delta

TOP_SIMILAR = 10
TOP_UNRATED = 10
MIN_USERS = 10


def parse_rating_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw rating lines as typed rows: ``line_id, user_id, item_id, rating``."""
    return parse_rating_lines(T.rating_lines(spark, tables_dir))


def quarantine_rating_lines_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Invalid raw rating lines with the first reason: ``line_id, file_name, line, reason``.

    Saves them under ``<out>/quarantine`` (a new folder) and returns what was
    saved. With ``strict`` the job instead fails naming the first invalid line.
    """
    lines = T.rating_lines(spark, tables_dir)
    if strict:
        parse_rating_lines(lines, strict=True)
    out = output_dir or scratch_path(spark, "rating_lines")
    quarantine_rating_lines(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def user_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ratings as one sorted list: ``user_id, items, n_rows``."""
    return R.user_vectors(T.ratings(spark, tables_dir))


def item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's ratings as one sorted list of users: ``item_id, users, n_rows``."""
    return R.item_vectors(T.ratings(spark, tables_dir))


def item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct item with its rows and raters: ``item_id, n_rows, n_users``."""
    return R.item_catalog(T.ratings(spark, tables_dir))


def distinct_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with identical rows collapsed: ``user_id, item_id, rating``."""
    return R.distinct_ratings(T.ratings(spark, tables_dir))


def duplicate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs rated more than once: ``user_id, item_id, n_rows, n_values``."""
    return R.duplicate_ratings(T.ratings(spark, tables_dir))


def item_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The co-occurrence matrix: ``item_i, item_j, n``."""
    return R.cooccurrence(T.ratings(spark, tables_dir))


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every item, the ten other items most often co-rated: ``item_i, rank, item_j, n``."""
    return R.most_similar(T.ratings(spark, tables_dir), TOP_SIMILAR)


def item_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog in groups, linking items that are each among the other's ten most similar: ``item_id, group_id, group_size``."""
    ratings = T.ratings(spark, tables_dir)
    return G.item_groups(R.catalog_items(ratings), R.most_similar(ratings, TOP_SIMILAR))


def frequent_item_sets(spark: SparkSession, tables_dir: str, min_users: int = MIN_USERS) -> DataFrame:
    """Every set of two or more items that at least ``min_users`` users have all rated: ``items, n_users``."""
    return G.frequent_sets(T.ratings(spark, tables_dir), min_users)


def partial_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of the requested users' scores: ``user_id, item_i, item_j, product``."""
    return R.partial_products(T.ratings(spark, tables_dir), T.rec_targets(spark, tables_dir))


def recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog item ranked for each requested user: ``user_id, item_id, score, rank``."""
    return R.recommend(T.ratings(spark, tables_dir), T.rec_targets(spark, tables_dir))


def recommend_exclude_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`recommend`, leaving out items the user already rated."""
    return R.recommend(T.ratings(spark, tables_dir), T.rec_targets(spark, tables_dir), exclude_seen=True)


def score_matrix_nonzero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users' non-zero scores: ``user_id, item_id, score``."""
    return R.score_matrix(T.ratings(spark, tables_dir)).where(F.col("score") != 0)


def recommend_top10_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user, the ten best unrated items: ``user_id, rank, item_id, score``."""
    return R.top_unrated(T.ratings(spark, tables_dir), TOP_UNRATED)


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested user's ten best new items with the rated item that speaks most for each of them.

    Returns ``user_id, rank, item_id, score, because_item, because_score``.
    """
    return R.explain_recommendations(T.ratings(spark, tables_dir), T.rec_targets(spark, tables_dir), TOP_UNRATED)


def evaluate_recommender(
    spark: SparkSession, tables_dir: str, files: str | Sequence[str] | None = None, output_dir: str | None = None
) -> DataFrame:
    """How many newly rated items the recommender had foreseen: ``user_id, n_new, n_hits, first_hit``.

    Recommends from the saved ratings. New ratings come from the text ``files`` or folders, else from the table of
    rating lines; invalid lines go to ``<out>/quarantine``, a new folder, with their reason.
    """
    new = _new_ratings(spark, tables_dir, files, output_dir or scratch_path(spark, "evaluate_recommender"))
    return R.hits_among_new(T.ratings(spark, tables_dir), new, TOP_UNRATED)


def predict_new_ratings(
    spark: SparkSession, tables_dir: str, files: str | Sequence[str] | None = None, output_dir: str | None = None
) -> DataFrame:
    """Newly uploaded ratings beside the ones that each user's saved ratings predict: ``user_id, item_id, actual, predicted``.

    New ratings and their quarantine are those of :func:`evaluate_recommender`. Shows how far off predictions are before the new ratings are merged.
    """
    new = _new_ratings(spark, tables_dir, files, output_dir or scratch_path(spark, "predict_new_ratings"))
    return R.predict_ratings(T.ratings(spark, tables_dir), new)


def _new_ratings(spark: SparkSession, tables_dir: str, files: str | Sequence[str] | None, out: str) -> DataFrame:
    """The valid rating lines of ``files``, else of the table; invalid ones go to the new folder ``<out>/quarantine``."""
    lines = T.rating_lines(spark, tables_dir) if files is None else scan_lines(spark, files)
    quarantine_rating_lines(lines).write.parquet(f"{out}/quarantine")
    return parse_rating_lines(lines)


def user_vectors_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the vectors of all users, also those with free-text item ids, as text, and read them back.

    One line per user goes to a new folder under ``output_dir``, which takes the place of those written
    there before without removing them. Returns ``user_id, items, n_rows`` from the new lines alone.
    """
    path = f"{output_dir}/{uuid.uuid4().hex}" if output_dir else scratch_path(spark, "user_vectors")
    every = T.ratings(spark, tables_dir).unionByName(T.table(spark, tables_dir, "coded_ratings", "user_id", "item_id", "rating"))
    write_vectors(R.user_vectors(every), path)
    return read_vectors(spark, path).withColumn("n_rows", F.size("items").cast("bigint"))


def _write_ranked(ranked: DataFrame, path: str) -> None:
    """``item<TAB>score`` lines in rank order, one folder per user (``user_id=<id>``).

    A range partitioning on ``(user_id, rank)`` spreads a long ranking over
    many tasks; each writes one contiguous slice, and the part files of a
    user's folder, read in name order, give the ranking in order.
    """
    (
        ranked.repartitionByRange("user_id", "rank")
        .sortWithinPartitions("user_id", "rank")
        .select("user_id", F.concat_ws("\t", "item_id", F.col("score").cast("string")).alias("value"))
        .write.mode("overwrite")
        .partitionBy("user_id")
        .text(path)
    )


def recommend_from_files(
    spark: SparkSession,
    tables_dir: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
    files: str | Sequence[str] | None = None,
    users: Sequence[int] | None = None,
) -> DataFrame:
    """The whole recommender from raw rating lines.

    Lines come from the text ``files`` or folders, else from the table of rating lines;
    ``users`` replace the table of requested users. Invalid lines go to ``<out>/quarantine`` with their
    reason (or, with ``strict``, the job fails naming the first one). The valid
    rows drive :func:`quire.operators.ratings.recommend` for the requested users;
    ranked scores are saved as ``item<TAB>score`` lines per user under
    ``<out>/ranked``. Earlier output in ``<out>`` is replaced. Returns the ranked
    rows, materialized once in the shared checkpoint folder.
    """
    out = output_dir or scratch_path(spark, "recommend_from_files")
    lines = T.rating_lines(spark, tables_dir) if files is None else scan_lines(spark, files)
    if users is None:
        targets = T.rec_targets(spark, tables_dir)
    else:
        targets = spark.createDataFrame([(u,) for u in users], "user_id bigint")
    parsed = reliable_checkpoint(parse_rating_lines(lines, strict=strict).select("user_id", "item_id", "rating"))
    quarantine_rating_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    ranked = reliable_checkpoint(R.recommend(parsed, targets))
    _write_ranked(ranked, f"{out}/ranked")
    return ranked


def _stage(spark: SparkSession, path: str, build, redo: bool) -> tuple[DataFrame, bool]:
    """Reuse a completed stage folder, or (re)build it, replacing partial output."""
    if not redo and path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path), False
    build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), True


def recommend_staged(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The recommender as a chain of saved, restartable stages.

    Stages under ``<out>``: ``user_vectors``, ``cooccurrence``,
    ``partial_products`` (requested users), ``scores`` (requested users times
    the catalog) and ``ranked`` (``item<TAB>score`` lines per user). Each stage
    reads the saved output of the stages before it. A rerun reuses every stage
    that completed (its ``_SUCCESS`` marker exists) and rebuilds, by
    replacement, the first incomplete stage and all after it, so no stage ever
    holds rows twice. Returns the ranked rows: ``user_id, item_id, score, rank``.
    """
    out = output_dir or scratch_path(spark, "recommend_staged")
    targets = T.rec_targets(spark, tables_dir)
    redo = False
    vectors, redo = _stage(spark, f"{out}/user_vectors", lambda: R.user_vectors(T.ratings(spark, tables_dir)), redo)
    ratings = R.explode_user_vectors(vectors)
    cooc, redo = _stage(spark, f"{out}/cooccurrence", lambda: R.cooccurrence(ratings), redo)

    prods, redo = _stage(
        spark, f"{out}/partial_products", lambda: R.partial_products(ratings, targets, cooc), redo
    )
    scores, redo = _stage(
        spark,
        f"{out}/scores",
        lambda: prods.groupBy("user_id", F.col("item_j").alias("item_id")).agg(F.sum("product").alias("score")),
        redo,
    )
    few = scores.select("user_id").distinct().count() <= R.FEW_USERS
    ranked = R.rank_by_score(scores, few_users=few).select("user_id", "item_id", "score", "rank")
    if redo or not path_exists(spark, f"{out}/ranked/_SUCCESS"):
        _write_ranked(ranked, f"{out}/ranked")
    return ranked


def cooccurrence_with_new_batch(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Merge a batch of raw rating lines into a saved co-occurrence matrix.

    The saved state under ``state_dir`` holds the row counts ``M`` and the
    half of the symmetric matrix ``C`` over ``ratings`` (built on first use), each as numbered
    versions, plus a log of applied batches that names the current version.
    The batch is the valid lines of ``rating_lines`` (invalid ones go to the
    batch's quarantine folder). Only the batch's users are re-paired:
    ``ΔC = Mᵀδ + δᵀM + δᵀδ`` with ``δ`` the batch's row counts, and the new
    version is ``C + ΔC``. A batch already in the log is not applied again, and
    a run stopped before logging rewrites the same next version. Returns the
    current matrix: ``item_i, item_j, n``.
    """
    state = state_dir or scratch_path(spark, "cooccurrence_state")
    lines = T.rating_lines(spark, tables_dir)
    if batch_id is None:
        # line_id is unique, so an XOR of row hashes identifies the batch in any order.
        fp = lines.agg(F.bit_xor(F.xxhash64("line_id", "file_name", "line")).alias("h"), F.count(F.lit(1)).alias("n")).first()
        batch_id = f"lines-{fp['n']}-{fp['h'] & 0xFFFFFFFFFFFFFFFF:016x}"
    log_path = f"{state}/batches"
    log_schema = "batch_id string, version int"
    # With a given schema, a log in which no write has finished reads as empty.
    if not path_exists(spark, log_path) or spark.read.schema(log_schema).parquet(log_path).isEmpty():
        base = T.ratings(spark, tables_dir)
        R.rating_counts(base).write.mode("overwrite").parquet(f"{state}/counts/v=0")
        R.cooccurrence_half(spark.read.parquet(f"{state}/counts/v=0")).write.mode("overwrite").parquet(f"{state}/matrix/v=0")
        spark.createDataFrame([("initial", 0)], log_schema).write.mode("append").parquet(log_path)
    log = spark.read.schema(log_schema).parquet(log_path)
    current = log.agg(F.max("version")).first()[0]
    if log.where(F.col("batch_id") == batch_id).limit(1).count() == 0:
        version = current + 1
        quarantine_rating_lines(lines).write.mode("overwrite").parquet(f"{state}/quarantine/{batch_id}")
        batch = parse_rating_lines(lines).select("user_id", "item_id", "rating")
        old_m = spark.read.parquet(f"{state}/counts/v={current}")
        delta = R.rating_counts(batch)
        delta_c = cooccurrence_delta(old_m, delta)
        old_c = spark.read.parquet(f"{state}/matrix/v={current}").where(R.in_order())
        old_c.unionByName(delta_c).groupBy("item_i", "item_j").agg(F.sum("n").alias("n")).write.mode(
            "overwrite"
        ).parquet(f"{state}/matrix/v={version}")
        old_m.unionByName(delta).groupBy("user_id", "item_id").agg(F.sum("m").alias("m")).write.mode(
            "overwrite"
        ).parquet(f"{state}/counts/v={version}")
        spark.createDataFrame([(batch_id, version)], log_schema).write.mode("append").parquet(
            log_path
        )
        current = version
    # States saved by earlier versions hold both halves.
    half = spark.read.parquet(f"{state}/matrix/v={current}").where(R.in_order())
    return R.mirrored(half.select("item_i", "item_j", F.col("n").cast("bigint")))


# Expected-result SQL (DuckDB) for the plans above, over views named after the tables.
_MATRIX_CTE = """
m AS (SELECT user_id, item_id, count(*) AS m FROM ratings GROUP BY user_id, item_id),
r AS (
  SELECT user_id, item_id, sum(rating) AS r
  FROM (SELECT DISTINCT user_id, item_id, rating FROM ratings) GROUP BY user_id, item_id
),
c AS (
  SELECT a.item_id AS item_i, b.item_id AS item_j, sum(a.m * b.m)::BIGINT AS n
  FROM m a JOIN m b USING (user_id) GROUP BY a.item_id, b.item_id
),
catalog AS (SELECT DISTINCT item_id FROM ratings),
targets AS (SELECT DISTINCT user_id FROM rec_targets WHERE user_id IN (SELECT user_id FROM ratings)),
target_scores AS (
  SELECT t.user_id, cat.item_id, coalesce(s.score, 0)::DOUBLE AS score
  FROM targets t CROSS JOIN catalog cat
  LEFT JOIN (
    SELECT r.user_id, c.item_j AS item_id, sum(r.r * c.n) AS score
    FROM r JOIN c ON r.item_id = c.item_i
    WHERE r.user_id IN (SELECT user_id FROM targets)
    GROUP BY r.user_id, c.item_j
  ) s ON s.user_id = t.user_id AND s.item_id = cat.item_id
)"""

USER_VECTORS_SQL = """
SELECT user_id, list({'item_id': item_id, 'rating': rating} ORDER BY item_id, rating) AS items,
       count(*)::BIGINT AS n_rows
FROM ratings GROUP BY user_id"""

ITEM_VECTORS_SQL = """
SELECT item_id, list({'user_id': user_id, 'rating': rating} ORDER BY user_id, rating) AS users,
       count(*)::BIGINT AS n_rows
FROM ratings GROUP BY item_id"""

ITEM_CATALOG_SQL = """
SELECT item_id, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users
FROM ratings GROUP BY item_id"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, item_id, rating FROM ratings"

DUPLICATE_RATINGS_SQL = """
SELECT user_id, item_id, count(*)::BIGINT AS n_rows, count(DISTINCT rating)::BIGINT AS n_values
FROM ratings GROUP BY user_id, item_id HAVING count(*) >= 2"""

ITEM_COOCCURRENCE_SQL = "WITH" + _MATRIX_CTE + "\nSELECT item_i, item_j, n FROM c"

SIMILAR_ITEMS_SQL = (
    "WITH"
    + _MATRIX_CTE
    + """
SELECT item_i, rank::INTEGER AS rank, item_j, n FROM (
  SELECT item_i, item_j, n, row_number() OVER (PARTITION BY item_i ORDER BY n DESC, item_j) AS rank
  FROM c WHERE item_i <> item_j
) WHERE rank <= 10"""
)

PARTIAL_PRODUCTS_SQL = (
    "WITH"
    + _MATRIX_CTE
    + """
SELECT r.user_id, r.item_id AS item_i, cat.item_id AS item_j, (r.r * coalesce(c.n, 0))::DOUBLE AS product
FROM r JOIN targets t USING (user_id) CROSS JOIN catalog cat
LEFT JOIN c ON c.item_i = r.item_id AND c.item_j = cat.item_id"""
)

RECOMMEND_SQL = (
    "WITH"
    + _MATRIX_CTE
    + """
SELECT user_id, item_id, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
FROM target_scores"""
)

RECOMMEND_EXCLUDE_SEEN_SQL = (
    "WITH"
    + _MATRIX_CTE
    + """
SELECT user_id, item_id, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
FROM target_scores s
WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.user_id = s.user_id AND x.item_id = s.item_id)"""
)

SCORE_MATRIX_NONZERO_SQL = (
    "WITH"
    + _MATRIX_CTE
    + """
SELECT user_id, item_id, score FROM (
  SELECT r.user_id, c.item_j AS item_id, sum(r.r * c.n)::DOUBLE AS score
  FROM r JOIN c ON r.item_id = c.item_i GROUP BY r.user_id, c.item_j
) WHERE score <> 0"""
)

RECOMMEND_TOP10_ALL_USERS_SQL = (
    "WITH"
    + _MATRIX_CTE
    + """,
all_scores AS (
  SELECT u.user_id, cat.item_id, coalesce(s.score, 0)::DOUBLE AS score
  FROM (SELECT DISTINCT user_id FROM ratings) u CROSS JOIN catalog cat
  LEFT JOIN (
    SELECT r.user_id, c.item_j AS item_id, sum(r.r * c.n) AS score
    FROM r JOIN c ON r.item_id = c.item_i GROUP BY r.user_id, c.item_j
  ) s ON s.user_id = u.user_id AND s.item_id = cat.item_id
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = u.user_id AND m.item_id = cat.item_id)
)
SELECT user_id, rank::INTEGER AS rank, item_id, score FROM (
  SELECT user_id, item_id, score,
         row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
  FROM all_scores
) WHERE rank <= 10"""
)

# Rating-line validity: at least three comma/tab fields, an optionally signed 64-bit
# integer user, and a finite decimal rating once surrounding spaces are removed.
_RATING_LINES_CTE = r"""
split_lines AS (
  SELECT line_id, file_name, line, regexp_split_to_array(line, '[,\t]') AS f FROM rating_lines
),
checked AS (
  SELECT *,
    CASE
      WHEN len(f) < 3 THEN 'too_few_fields'
      WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_user'
      WHEN NOT regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
           OR NOT coalesce(isfinite(TRY_CAST(trim(f[3], ' ') AS DOUBLE)), false) THEN 'bad_rating'
    END AS reason
  FROM split_lines
)"""

PARSE_RATING_LINES_SQL = (
    "WITH"
    + _RATING_LINES_CTE
    + """
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, f[2] AS item_id, CAST(trim(f[3], ' ') AS DOUBLE) AS rating
FROM checked WHERE reason IS NULL"""
)

QUARANTINE_RATING_LINES_SQL = (
    "WITH" + _RATING_LINES_CTE + "\nSELECT line_id, file_name, line, reason FROM checked WHERE reason IS NOT NULL"
)

RECOMMEND_FROM_FILES_SQL = (
    "WITH"
    + _RATING_LINES_CTE
    + ",\nparsed AS (SELECT CAST(f[1] AS BIGINT) AS user_id, f[2] AS item_id, "
    + "CAST(trim(f[3], ' ') AS DOUBLE) AS rating FROM checked WHERE reason IS NULL),"
    + _MATRIX_CTE.replace("FROM ratings", "FROM parsed")
    + """
SELECT user_id, item_id, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
FROM target_scores"""
)

COOCCURRENCE_WITH_NEW_BATCH_SQL = (
    "WITH"
    + _RATING_LINES_CTE
    + ",\nparsed AS (SELECT CAST(f[1] AS BIGINT) AS user_id, f[2] AS item_id, "
    + "CAST(trim(f[3], ' ') AS DOUBLE) AS rating FROM checked WHERE reason IS NULL),"
    + "\nboth_batches AS (SELECT user_id, item_id, rating FROM ratings UNION ALL SELECT * FROM parsed),"
    + _MATRIX_CTE.replace("FROM ratings", "FROM both_batches")
    + "\nSELECT item_i, item_j, n FROM c"
)

EXPLAIN_RECOMMENDATIONS_SQL = (
    "WITH"
    + _MATRIX_CTE
    + """,
wanted AS (SELECT DISTINCT user_id FROM rec_targets JOIN m USING (user_id)),
terms AS (
  SELECT w.user_id, cat.item_id, r.item_id AS item_i, r.r * c.n AS p
  FROM wanted w CROSS JOIN catalog cat JOIN r ON r.user_id = w.user_id
  LEFT JOIN c ON c.item_i = r.item_id AND c.item_j = cat.item_id
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = w.user_id AND m.item_id = cat.item_id)
),
best AS (
  SELECT user_id, item_id, coalesce(sum(p), 0)::DOUBLE AS score,
         row_number() OVER (PARTITION BY user_id ORDER BY coalesce(sum(p), 0) DESC, item_id) AS rank
  FROM terms GROUP BY user_id, item_id
),
reasons AS (
  SELECT user_id, item_id, item_i, p, row_number() OVER (PARTITION BY user_id, item_id ORDER BY p DESC, item_i) AS place
  FROM terms WHERE p > 0
)
SELECT b.user_id, b.rank::INTEGER AS rank, b.item_id, b.score, s.item_i AS because_item, s.p::DOUBLE AS because_score
FROM best b LEFT JOIN reasons s ON s.user_id = b.user_id AND s.item_id = b.item_id AND s.place = 1
WHERE b.rank <= 10"""
)

EVALUATE_RECOMMENDER_SQL = (
    "WITH"
    + _RATING_LINES_CTE
    + """,
fresh AS (
  SELECT DISTINCT CAST(f[1] AS BIGINT) AS user_id, f[2] AS item_id FROM checked WHERE reason IS NULL
  EXCEPT SELECT user_id, item_id FROM ratings
),
top AS ("""
    + RECOMMEND_TOP10_ALL_USERS_SQL
    + """)
SELECT f.user_id, count(*)::BIGINT AS n_new, count(t.rank)::BIGINT AS n_hits, min(t.rank)::INTEGER AS first_hit
FROM fresh f LEFT JOIN top t ON t.user_id = f.user_id AND t.item_id = f.item_id
WHERE f.user_id IN (SELECT user_id FROM ratings) GROUP BY f.user_id"""
)

USER_VECTORS_ROUNDTRIP_SQL = USER_VECTORS_SQL.replace(
    "FROM ratings", "FROM (SELECT user_id, item_id, rating FROM ratings UNION ALL SELECT user_id, item_id, rating FROM coded_ratings)"
)

FREQUENT_ITEM_SETS_SQL = """
WITH RECURSIVE raters AS (
  SELECT item_id, list(DISTINCT user_id) AS users FROM ratings GROUP BY item_id HAVING count(DISTINCT user_id) >= 10
),
sets AS (
  SELECT [item_id] AS items, users FROM raters
  UNION ALL
  SELECT list_append(s.items, r.item_id), list_intersect(s.users, r.users)
  FROM sets s JOIN raters r ON r.item_id > s.items[-1] AND len(list_intersect(s.users, r.users)) >= 10
)
SELECT items, len(users)::BIGINT AS n_users FROM sets WHERE len(items) > 1"""

ITEM_GROUPS_SQL = (
    "WITH RECURSIVE"
    + _MATRIX_CTE
    + """,
closest AS (
  SELECT item_i, item_j FROM c WHERE item_i <> item_j
  QUALIFY row_number() OVER (PARTITION BY item_i ORDER BY n DESC, item_j) <= 10
),
links AS (SELECT a.item_i, a.item_j FROM closest a JOIN closest b ON a.item_i = b.item_j AND a.item_j = b.item_i),
reached AS (
  SELECT item_id, item_id AS other FROM catalog
  UNION
  SELECT r.item_id, l.item_j FROM reached r JOIN links l ON l.item_i = r.other
),
named AS (SELECT item_id, min(other) AS group_id FROM reached GROUP BY item_id)
SELECT item_id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size FROM named"""
)

PREDICT_NEW_RATINGS_SQL = (
    "WITH"
    + _RATING_LINES_CTE
    + ","
    + _MATRIX_CTE
    + """,
fresh AS (
  SELECT user_id, item_id, avg(DISTINCT rating) AS actual
  FROM (SELECT CAST(f[1] AS BIGINT) AS user_id, f[2] AS item_id, CAST(trim(f[3], ' ') AS DOUBLE) AS rating FROM checked WHERE reason IS NULL)
  WHERE user_id IN (SELECT user_id FROM ratings) GROUP BY user_id, item_id
),
known AS (SELECT user_id, item_id, avg(DISTINCT rating) AS r FROM ratings GROUP BY user_id, item_id)
SELECT f.user_id, f.item_id, any_value(f.actual) AS actual, sum(k.r * c.n) / sum(c.n) AS predicted
FROM fresh f JOIN known k USING (user_id) LEFT JOIN c ON c.item_i = k.item_id AND c.item_j = f.item_id
WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.user_id = f.user_id AND x.item_id = f.item_id)
GROUP BY f.user_id, f.item_id"""
)
