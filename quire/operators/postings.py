"""Question-and-answer posting operators: pairing, grouping, best scores and points.

Postings are ``(id, posting_type, parent_id, score, domain)``. A question is a
row of type 1; an answer is a row of type 2 with a parent. A question *record*
is a distinct question row over all five columns: identical rows collapse, two
rows with one id and different scores are two records.

Hot questions (one may draw a few percent of all answers) are handled by
aggregating answers per parent before any join, so a join only ever meets one
pre-aggregated row per question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.sizing import broadcast_if_small
from quire.session import reliable_checkpoint

QUESTION = 1
ANSWER = 2
POSTING_COLUMNS = ("id", "posting_type", "parent_id", "score", "domain")
# Width of one domain on the x axis: x = domain position * spread.
DOMAIN_SPREAD = 50_000
# A question with more answer rows than this is split over HOT_SALTS join keys.
HOT_ANSWERS = 1_000_000
HOT_SALTS = 64


def select_questions(postings: DataFrame) -> DataFrame:
    """Question rows (type 1), repeats kept."""
    return postings.where(F.col("posting_type") == QUESTION).select(*POSTING_COLUMNS)


def select_answers(postings: DataFrame) -> DataFrame:
    """Answer rows (type 2) that name a parent, repeats kept."""
    return postings.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()).select(
        *POSTING_COLUMNS
    )


def question_records(postings: DataFrame) -> DataFrame:
    """Distinct question rows over all five columns."""
    return select_questions(postings).distinct()


def question_answer_pairs(postings: DataFrame, hot_answers: int = HOT_ANSWERS, salts: int = HOT_SALTS) -> DataFrame:
    """Every question row joined with every answer row naming it; repeats multiply.

    Columns ``question_id, question_score, domain, answer_id, answer_score``.
    A question with more than ``hot_answers`` answer rows is split: its
    answers are spread over ``salts`` join keys by a hash of the answer, and
    its few question rows are copied to each key, so no single task joins a
    hot question's answers. The hot questions are found with a partial
    count per parent; their number is at most the answer rows over
    ``hot_answers``.
    """
    q = select_questions(postings).select(
        F.col("id").alias("question_id"), F.col("score").alias("question_score"), "domain"
    )
    a = select_answers(postings).select(
        F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"), F.col("score").alias("answer_score")
    )
    columns = ["question_id", "question_score", "domain", "answer_id", "answer_score"]
    hot = a.groupBy("question_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_answers)
    hot = reliable_checkpoint(hot.select("question_id", F.lit(salts).alias("_salts")))
    if hot.isEmpty():
        return q.join(a, "question_id").select(*columns)
    hot = broadcast_if_small(hot)
    n_salts = F.coalesce("_salts", F.lit(1))
    a_salted = a.join(hot, "question_id", "left").withColumn(
        "_salt", F.pmod(F.xxhash64("answer_id", "answer_score"), n_salts).cast("int")
    )
    q_salted = q.join(hot, "question_id", "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return q_salted.join(a_salted, ["question_id", "_salt"]).select(*columns)


def question_threads(postings: DataFrame) -> DataFrame:
    """Each answered question record with its sorted answers.

    Columns ``id, question_score, domain, answers`` where ``answers`` is
    ``array<struct<answer_id, score>>`` with one entry per answer row. Answers
    are gathered per parent first (partial, map-side lists), then joined once
    to the records.
    """
    lists = (
        select_answers(postings)
        .groupBy(F.col("parent_id").alias("id"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("id").alias("answer_id"), "score"))).alias("answers"))
    )
    return question_records(postings).join(lists, "id").select(
        "id", F.col("score").alias("question_score"), "domain", "answers"
    )


def best_answer_scores(postings: DataFrame) -> DataFrame:
    """The highest answer score of every answered question record.

    Columns ``id, question_score, domain, best_score``. The question's own score
    never enters the maximum.
    """
    best = select_answers(postings).groupBy(F.col("parent_id").alias("id")).agg(F.max("score").alias("best_score"))
    return question_records(postings).join(best, "id").select(
        "id", F.col("score").alias("question_score"), "domain", "best_score"
    )


def _answered_ids(postings: DataFrame) -> DataFrame:
    return select_answers(postings).select(F.col("parent_id").alias("id")).distinct()


def invalid_domain_questions(postings: DataFrame, domains: DataFrame) -> DataFrame:
    """Answered questions whose domain is null or not in the list: distinct ``id, domain``."""
    listed = broadcast_if_small(domains.select("domain").distinct())
    return (
        select_questions(postings)
        .join(_answered_ids(postings), "id", "left_semi")
        .join(listed, "domain", "left_anti")
        .select("id", "domain")
        .distinct()
    )


def orphan_answers(postings: DataFrame) -> DataFrame:
    """Answers (type 2) with no parent or a parent that is no question: ``id, parent_id, n_rows``."""
    question_ids = select_questions(postings).select(F.col("id").alias("parent_id")).distinct()
    answers = postings.where(F.col("posting_type") == ANSWER).select("id", "parent_id")
    return (
        answers.join(question_ids, "parent_id", "left_anti")
        .groupBy("id", "parent_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def unanswered_questions(postings: DataFrame) -> DataFrame:
    """Question ids that no answer names: ``id, n_records`` (distinct rows with that id)."""
    return (
        question_records(postings)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .join(_answered_ids(postings), "id", "left_anti")
    )


def duplicate_posting_ids(postings: DataFrame) -> DataFrame:
    """Ids on two or more rows: ``id, n_rows, n_records`` (distinct rows, nulls equal)."""
    return (
        postings.groupBy(*POSTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("id")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_rows") >= 2)
    )


def domain_points(scored: DataFrame, domains: DataFrame, spread: int = DOMAIN_SPREAD) -> DataFrame:
    """Points ``id, x, y`` from best answer scores: ``x`` is the domain's position × ``spread``.

    The domain must match a listed one exactly (case and spaces count). An
    answered record with a null or unlisted domain makes the job fail, naming
    the record.
    """
    if spread <= 0:
        raise ValueError("spread must be positive")
    listed = broadcast_if_small(domains.select("domain", F.col("position").cast("bigint").alias("_pos")))
    x = F.when(
        F.col("_pos").isNull(),
        F.raise_error(
            F.concat(
                F.lit("answered question "), F.col("id").cast("string"),
                F.lit(" has a missing or unlisted domain: "), F.coalesce(F.col("domain"), F.lit("<null>")),
            )
        ),
    ).otherwise(F.col("_pos") * F.lit(spread))
    return scored.join(listed, "domain", "left").select("id", x.cast("bigint").alias("x"), F.col("best_score").alias("y"))


def question_points(postings: DataFrame, domains: DataFrame, spread: int = DOMAIN_SPREAD) -> DataFrame:
    """The clustering input: one point ``id, x, y`` per answered question record."""
    return domain_points(best_answer_scores(postings), domains, spread)
