"""Streaming word counts and shared words while corpus lines arrive.

Counting uses Spark's own stateful aggregation: the running count of every
``(corpus, word)`` lives in the checkpointed state store, and each
micro-batch emits (update mode) the new totals of the words it touched. Those
rows are saved per batch; the current count of a word is the one from its
latest batch. Stop words are removed before counting with a broadcast anti
join against the static stop set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators import words as W
from quire.streaming import batch_path, folded, run_available, snapshot

COUNTS_SCHEMA = "corpus string, word string, n bigint"
KEYS = ["corpus", "word"]
# Batches between snapshots of the saved counts.
SNAPSHOT_EVERY = 20


def _latest():
    return [F.max_by("n", "batch").alias("n")]


def update_word_counts(
    lines_stream: DataFrame, stop: DataFrame, state_dir: str, snapshot_every: int = SNAPSHOT_EVERY
) -> None:
    """Consume all available corpus lines and save the updated per-corpus counts.

    Every ``snapshot_every`` batches the saved updates fold into a snapshot of
    each word's latest count.
    """
    spark = lines_stream.sparkSession
    counts = (
        W.remove_stopwords(W.tokenize(lines_stream), stop)
        .groupBy("corpus", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(state_dir, "counts", batch_id))
        if (batch_id + 1) % snapshot_every == 0:
            snapshot(spark, state_dir, "counts", COUNTS_SCHEMA, KEYS, _latest(), batch_id)

    run_available(counts, state_dir, save, output_mode="update")


def current_word_counts(spark, state_dir: str) -> DataFrame:
    """The latest count of every ``(corpus, word)``: ``corpus, word, n``."""
    return folded(spark, state_dir, "counts", COUNTS_SCHEMA, KEYS, _latest()).drop("batch")


def current_common_words(spark, state_dir: str, k: int = 15) -> DataFrame:
    """The current top ``k`` shared words from the latest counts: ``word, n``."""
    counts = current_word_counts(spark, state_dir)
    tagged = counts.groupBy("word").agg(
        F.sum(F.when(F.col("corpus") == W.CORPUS_A, F.col("n")).otherwise(0)).alias("n_a"),
        F.sum(F.when(F.col("corpus") == W.CORPUS_B, F.col("n")).otherwise(0)).alias("n_b"),
    )
    return W.top_words(W.common_counts(tagged), k)
