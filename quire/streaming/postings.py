"""Streaming best answer scores while postings arrive, answers possibly before questions.

Each micro-batch saves its distinct question records and, per parent id, the
best score among its answers. Nothing waits in memory: an answer whose
question has not arrived yet is simply a saved best score with no record to
join, and it joins as soon as a batch brings the question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import postings as PO
from quire.streaming import batch_path, folded, run_available, snapshot

RECORDS_SCHEMA = "id bigint, posting_type int, parent_id bigint, score bigint, domain string"
BEST_SCHEMA = "id bigint, best_score bigint"
# Batches between snapshots of the saved records and best scores.
SNAPSHOT_EVERY = 20


def _best():
    return [F.max("best_score").alias("best_score")]


def update_best_answers(postings_stream: DataFrame, state_dir: str, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Consume all available postings, saving each batch's question records and best answers.

    Every ``snapshot_every`` batches both fold into snapshots (distinct
    records, best score per parent).
    """
    spark = postings_stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        PO.question_records(batch).write.mode("overwrite").parquet(batch_path(state_dir, "questions", batch_id))
        (
            PO.select_answers(batch)
            .groupBy(F.col("parent_id").alias("id"))
            .agg(F.max("score").alias("best_score"))
            .write.mode("overwrite")
            .parquet(batch_path(state_dir, "best", batch_id))
        )
        if (batch_id + 1) % snapshot_every == 0:
            snapshot(spark, state_dir, "questions", RECORDS_SCHEMA, list(PO.POSTING_COLUMNS), [], batch_id)
            snapshot(spark, state_dir, "best", BEST_SCHEMA, ["id"], _best(), batch_id)

    run_available(postings_stream.select(*PO.POSTING_COLUMNS), state_dir, apply)


def current_best_answers(spark: SparkSession, state_dir: str) -> DataFrame:
    """Best answer score of every answered question record so far."""
    records = folded(spark, state_dir, "questions", RECORDS_SCHEMA, list(PO.POSTING_COLUMNS), []).drop("batch")
    best = folded(spark, state_dir, "best", BEST_SCHEMA, ["id"], _best()).drop("batch")
    return records.join(best, "id").select("id", F.col("score").alias("question_score"), "domain", "best_score")
