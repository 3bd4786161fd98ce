"""Bounded-memory estimates: frequent-item summaries and HyperLogLog distinct counts.

Every input partition summarises its words with a fixed number of counters per corpus.
When too many words are held, the count that the first word beyond the limit has is
taken from all, and what falls below it is dropped. As each such step takes that
count from ``capacity`` words and more, all steps together take at most
``1 / capacity`` of the partition's tokens from any one word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators import words as W


class FrequentWords:
    """Counts of the most frequent words, with room for ``capacity`` of them between batches.

    Words with equal counts are kept in alphabetical order, so partitions with the same
    words keep the same ones even if all are equally frequent.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = pd.Series(dtype="int64")
        self.taken = 0  # what all steps together took from each word

    def add(self, words: pd.Series) -> None:
        self.counts = self.counts.add(words.value_counts(), fill_value=0).astype("int64")
        if len(self.counts) > self.capacity:
            ordered = self.counts.sort_index().sort_values(ascending=False, kind="stable")
            least = int(ordered.iloc[self.capacity])
            self.counts = ordered.iloc[: self.capacity] - least
            self.taken += least

    def estimates(self) -> pd.Series:
        """Counts that are at most ``taken`` too high; a word that is missing had at most ``taken``."""
        return self.counts + self.taken


def _summarise(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[str, FrequentWords] = {}
        for batch in batches:
            for corpus, words in batch.groupby("corpus")["word"]:
                summaries.setdefault(corpus, FrequentWords(capacity)).add(words)
        for corpus, summary in summaries.items():
            found = summary.estimates()
            yield pd.DataFrame({"corpus": corpus, "word": found.index, "n": found.to_numpy()})

    return run


def lossy_word_counts(lines: DataFrame, stop: DataFrame, epsilon: float) -> DataFrame:
    """Estimated non-stop word counts per corpus, each within ``epsilon · N_corpus`` of the truth.

    Columns ``corpus, word, n``. Stop words are removed through a broadcast
    anti join before counting, which keeps the input partitioning, so the
    summaries are made on the scan's own splits.
    """
    tokens = W.remove_stopwords(W.tokenize(lines), stop).select("corpus", "word")
    partial = tokens.mapInPandas(_summarise(math.ceil(1 / epsilon)), "corpus string, word string, n long")
    return partial.groupBy("corpus", "word").agg(F.sum("n").alias("n"))


def approx_common_words(lines: DataFrame, stop: DataFrame, k: int = 15, error: float = 0.001) -> DataFrame:
    """Top ``k`` shared words from lossy counts: ``word, n``.

    With ``N`` the larger corpus token total, each reported ``n`` is within
    ``error · N`` of the true smaller count (the summaries are made for half that bound).
    """
    est = lossy_word_counts(lines, stop, error / 2)
    tagged = est.groupBy("word").agg(
        F.sum(F.when(F.col("corpus") == W.CORPUS_A, F.col("n")).otherwise(0)).alias("n_a"),
        F.sum(F.when(F.col("corpus") == W.CORPUS_B, F.col("n")).otherwise(0)).alias("n_b"),
    )
    return W.top_words(W.common_counts(tagged), k)


def approx_distinct_counts(ratings: DataFrame, lines: DataFrame, stop: DataFrame, log_size: int = 16) -> DataFrame:
    """Distinct users, items and non-stop words per corpus from HyperLogLog sketches.

    Columns ``measure, n_distinct`` with measures ``users``, ``items``,
    ``words_a``, ``words_b``. A sketch has ``2 ** log_size`` registers, whatever it
    counts; with 16, estimates have a relative standard deviation of 0.4 %. Values
    are hashed deterministically, so one input always gives one estimate.
    """

    def estimate(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(log_size)))

    from_ratings = ratings.agg(
        estimate(F.col("user_id")).alias("users"), estimate(F.col("item_id")).alias("items")
    ).select(F.expr("stack(2, 'users', users, 'items', items) AS (measure, n_distinct)"))
    tokens = W.remove_stopwords(W.tokenize(lines), stop)
    from_words = tokens.agg(
        estimate(F.when(F.col("corpus") == W.CORPUS_A, F.col("word"))).alias("a"),
        estimate(F.when(F.col("corpus") == W.CORPUS_B, F.col("word"))).alias("b"),
    ).select(F.expr("stack(2, 'words_a', a, 'words_b', b) AS (measure, n_distinct)"))
    counts = from_ratings.unionByName(from_words)
    return counts.select("measure", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
