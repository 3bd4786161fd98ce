"""Streaming jobs over a folder of tables: each table is read as a file stream.

Each job consumes everything available, in micro-batches, and returns its
current result. Given the same ``state_dir`` again, a job resumes from its
checkpoint: files already processed are not read twice and new files are
added on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import words as W
from quire.session import scratch_path
from quire.sources import tables as T
from quire.streaming import postings as SP
from quire.streaming import ratings as SR
from quire.streaming import table_stream
from quire.streaming import words as SW


def stream_path(tables_dir: str, name: str) -> str:
    """A glob that matches table ``name`` whether it is one Parquet file or a folder of them."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None) -> DataFrame:
    schema = T.table(spark, tables_dir, name).schema
    return table_stream(spark, stream_path(tables_dir, name), schema, max_files)


def streaming_word_counts(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Non-stop word counts per corpus, kept by a stateful stream over ``corpus_lines``."""
    state = state_dir or scratch_path(spark, "stream_word_counts")
    stop = W.stopword_set(T.stopword_lines(spark, tables_dir))
    SW.update_word_counts(_stream(spark, tables_dir, "corpus_lines", max_files), stop, state)
    return SW.current_word_counts(spark, state)


def streaming_common_words(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The current top 15 shared words from the streamed per-corpus counts."""
    state = state_dir or scratch_path(spark, "stream_common_words")
    stop = W.stopword_set(T.stopword_lines(spark, tables_dir))
    SW.update_word_counts(_stream(spark, tables_dir, "corpus_lines", max_files), stop, state)
    return SW.current_common_words(spark, state)


def streaming_cooccurrence(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The co-occurrence matrix maintained over a stream of ``ratings``."""
    state = state_dir or scratch_path(spark, "stream_cooccurrence")
    SR.update_cooccurrence(_stream(spark, tables_dir, "ratings", max_files), state)
    return SR.current_cooccurrence(spark, state)


def streaming_recommend_scores(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Ranked scores for the requested users, refreshed after every batch of ``ratings``."""
    state = state_dir or scratch_path(spark, "stream_recommend")
    SR.update_recommend_scores(_stream(spark, tables_dir, "ratings", max_files), T.rec_targets(spark, tables_dir), state)
    return SR.current_recommend_scores(spark, state)


def streaming_best_answer_scores(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Best answer score per answered question record over a stream of ``postings``."""
    state = state_dir or scratch_path(spark, "stream_best_answers")
    SP.update_best_answers(_stream(spark, tables_dir, "postings", max_files), state)
    return SP.current_best_answers(spark, state)
