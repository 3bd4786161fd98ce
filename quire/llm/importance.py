"""Quality classification by importance resampling.

Two generative models of hashed n-grams, one of target text and one of raw text, give
each document a weight: how much likelier it is as target text. The corpus is then
resampled by these weights without replacement, by Gumbel top-k: a random
number is added to each log weight, and the k largest sums stay. Documents that are not
drawn are rejected.

The raw model is counted on the whole corpus, so it knows every kind of text in it. The
target model is fitted on a sample of the documents with good labels. k is the number of documents that are not clearly
unlike the target, which makes the draw a classifier: only near the edge does chance
decide.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.batches import measure_texts
from quire.llm.ngrams import BUCKETS, count_ngrams, features
from quire.llm.saved import as_one, saved
from quire.sources.tables import table

NGRAM_BYTES = 3
NGRAM_SHAPES = 8
SMOOTHING = 0.5  # added to the count of each bucket, once raw text is scaled to the size of the target
MAX_LABELLED = 20_000  # documents that the target model is fitted on, chosen by a hash of their keys
TOLERANCE = 5.0  # by how much a document's log weight may be below 0 for it to count towards k
_BINS = 4096


def _features(text: bytes):
    return features(text, (NGRAM_BYTES,), NGRAM_SHAPES)


def fit_log_ratios(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """For each n-gram bucket, the log of its share in target text to that in raw text.

    ``labels`` has the column ``key`` and a boolean ``target``; rows with nulls are left
    out, and a key is a target only if all its labels say so. Without target rows all ratios are 0.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col("target").isNotNull())
    one_each = usable.groupBy(F.col(key).alias("_key")).agg(F.min("target").alias("target"))
    sample = one_each.where("target").orderBy(F.xxhash64("_key"), "_key").limit(MAX_LABELLED)
    rows = docs.select(F.col(f"`{key}`").alias("_id"), F.col(f"`{text}`").alias("text"), F.lit("all").alias("group"))
    # At most MAX_LABELLED rows are broadcast.
    target = _counts(rows.join(F.broadcast(sample), F.col("_id") == F.col("_key")))
    if not target.any():
        return np.zeros(BUCKETS)
    raw = _counts(rows)
    # On one scale, a bucket that the target lacks never speaks for a text, however large the corpus is.
    raw *= target.sum() / raw.sum()
    return np.log(target + SMOOTHING) - np.log(raw + SMOOTHING)


def _counts(rows: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in all texts of ``rows``."""
    counts = np.zeros(BUCKETS)
    for _, bucket, n in count_ngrams(rows, "group", "text", _features).collect():  # one row a bucket at most
        counts[bucket] = n
    return counts


def weigh(docs: DataFrame, keys: list[str], text: str, log_ratios: np.ndarray) -> DataFrame:
    """``keys`` and the ``log_weight`` of each text: the sum of the log ratios of all its n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def start() -> Callable[[list[bytes]], list[tuple]]:
        ratios = shared.value
        return lambda texts: [(float(sum(ratios[b].sum() for b in _features(t))),) for t in texts]

    return measure_texts(docs, keys, text, "log_weight double", start)


def log_weight(text: Column, log_ratios: Broadcast) -> Column:
    """The sum of the log ratios of all n-grams of a text, of which nothing else goes through Python."""

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        ratios = log_ratios.value
        return pa.array([float(sum(ratios[b].sum() for b in _features(t.as_py() or b""))) for t in texts], pa.float64())

    return weight(text.cast("binary"))


def gumbel(*seeds: Column) -> Column:
    """A number drawn from the standard Gumbel distribution, always the same for the same ``seeds``."""
    uniform = (F.pmod(F.xxhash64(F.lit("gumbel"), *seeds), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, value: str, k: int) -> float:
    """The ``k``-th largest of the numbers in ``value``, found by counting in ever finer bins."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while high > low:
        width = (high - low) / _BINS
        if width == 0 or low + width == low:
            break
        at = F.least(F.floor((F.col(value) - low) / width), F.lit(_BINS - 1))
        inside = rows.where(F.col(value).between(low, high))
        bins = inside.groupBy(at.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for found in sorted(bins.collect(), reverse=True):  # _BINS rows at most
            if k <= found["n"]:
                break
            k -= found["n"]
        low, high = found["low"], found["high"]
    return low


def with_draw(weighed: DataFrame, seed: Column) -> DataFrame:
    """``weighed`` plus ``draw``, the log weight with its random number."""
    return weighed.withColumn("draw", F.col("log_weight") + gumbel(seed))


def least_draw(drawn: DataFrame) -> float:
    """The draw of the last row that stays: k is the number of rows with a log weight of at least -:data:`TOLERANCE`."""
    k = drawn.where(F.col("log_weight") >= -TOLERANCE).count()
    return kth_largest(drawn, "draw", k) if k else float("inf")


def quality_targets(labels: DataFrame) -> DataFrame:
    """Labels as :func:`fit_log_ratios` takes them: target text is of good quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("target"))


def classify(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Weight and verdict of every row of ``docs``: ``key``, ``log_weight``, ``draw``, ``kept``.

    A null or empty text has no n-grams and the weight 0, so nothing speaks against it.
    Repeated rows are drawn together; an empty table gives an empty one; other columns
    don't matter. See :func:`fit_log_ratios` for ``labels``.
    """
    log_ratios = fit_log_ratios(docs, labels, key, text)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    drawn = saved(with_draw(weigh(rows, ["key"], "text", log_ratios), F.col("key")), "document-weights")
    return drawn.withColumn("kept", F.col("draw") >= least_draw(drawn)).withColumnRenamed("key", key)


def of_good_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`classify` keeps, with all their columns.

    Texts are weighed twice, once to find the last draw that stays and once to compare
    with it: this costs less than to save or shuffle them.
    """
    log_ratios = fit_log_ratios(docs, labels, key, text)
    rows = docs.select(as_one(docs).alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    drawn = saved(with_draw(weigh(rows, ["key"], "text", log_ratios), F.col("key")), "document-weights")
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    again = with_draw(rows.select("row", "key", log_weight(F.col("text"), ratios).alias("log_weight")), F.col("key"))
    return again.where(F.col("draw") >= least_draw(drawn)).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and verdict of every document, with the labelled documents of good quality as target."""
    labels = quality_targets(table(spark, tables_dir, "labels"))
    return classify(table(spark, tables_dir, "documents"), labels)
