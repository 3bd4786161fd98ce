"""Approximate queries checked against exact answers within their stated error."""

import random
from collections import Counter

import pandas as pd
import pytest

from quire.operators.sketches import FrequentWords, approx_common_words
from quire.plans import words as P
from tests.helpers import data_dir, duck_rows

EXACT_DISTINCT_SQL = r"""
WITH stop AS (
  SELECT DISTINCT lower(replace(t, 'İ', 'i̇')) AS word
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS t FROM stopword_lines)
),
tokens AS (
  SELECT corpus, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM corpus_lines
)
SELECT 'users', count(DISTINCT user_id) FROM ratings
UNION ALL SELECT 'items', count(DISTINCT item_id) FROM ratings
UNION ALL SELECT 'words_a', count(DISTINCT word) FROM tokens
  WHERE corpus = 'A' AND lower(replace(word, 'İ', 'i̇')) NOT IN (SELECT word FROM stop)
UNION ALL SELECT 'words_b', count(DISTINCT word) FROM tokens
  WHERE corpus = 'B' AND lower(replace(word, 'İ', 'i̇')) NOT IN (SELECT word FROM stop)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counts_within_two_percent(spark, folder):
    d = data_dir(folder)
    exact = dict(duck_rows(EXACT_DISTINCT_SQL, d))
    got = {r.measure: r.n_distinct for r in P.approx_distinct_counts(spark, d).collect()}
    assert set(got) == {"users", "items", "words_a", "words_b"}
    for measure, n in exact.items():
        assert abs(got[measure] - n) <= 0.02 * n, measure


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_common_words_within_error(spark, folder):
    d = data_dir(folder)
    true_n = dict(duck_rows(P.COMMON_WORD_COUNTS_SQL, d))
    totals = duck_rows(P.VOCABULARY_OVERLAP_SQL, d)[0]
    e = 0.001 * max(totals[3], totals[4])
    got = {r.word: r.n for r in P.approx_common_words(spark, d).collect()}
    assert len(got) == min(15, len(true_n))
    ranked = sorted(true_n.values(), reverse=True)
    fifteenth = ranked[min(15, len(ranked)) - 1]
    for word, n in got.items():
        assert word in true_n and abs(n - true_n[word]) <= e
        assert true_n[word] >= fifteenth - 2 * e
    for word, n in true_n.items():
        if n > fifteenth + 2 * e:
            assert word in got


def test_equally_frequent_words(spark):
    # Made-up corpora of 4,000 words that all occur equally often.
    rows = [(c, " ".join(f"w{i:04d}" for i in range(4000))) for c in "AB" for _ in range(8)]
    lines = spark.createDataFrame(rows, "corpus string, text string").repartition(4)
    stop = spark.createDataFrame([], "word string")
    got = approx_common_words(lines, stop)
    assert [abs(r["n"] - 8) <= 0.001 * 32_000 for r in got.collect()] == [True] * 15


def test_summaries_stay_small_and_within_their_error():
    summary, rng, seen = FrequentWords(200), random.Random(3), []
    for _ in range(60):
        batch = [f"w{int(rng.paretovariate(0.6)) % 20_000}" for _ in range(3000)]
        summary.add(pd.Series(batch))
        seen += batch
        assert len(summary.counts) <= 200
    true_n, estimates = Counter(seen), summary.estimates()
    assert summary.taken <= len(seen) / 200
    assert all(0 <= n - true_n[w] <= summary.taken for w, n in estimates.items())
    assert all(n <= summary.taken for w, n in true_n.items() if w not in estimates)
