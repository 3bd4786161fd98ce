"""Properties checked against brute-force Python on generated input."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quire.operators import ratings as R
from quire.operators import words as W

# Letters, case variants, punctuation, the five separators and characters that do not separate.
ALPHABET = "abAB,.'İß 　​\x0b \t\r\f\n"
line = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=25))
settings_ = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_counts(texts):
    counts = Counter()
    for corpus, text in texts:
        for token in re.findall(r"[^ \t\n\r\f]+", text or ""):
            counts[(corpus, token)] += 1
    return counts


@settings_
@given(a=st.lists(line, max_size=6), b=st.lists(line, max_size=6))
def test_word_counts_match_brute_force(spark, a, b):
    rows = [(i, "A", t) for i, t in enumerate(a)] + [(100 + i, "B", t) for i, t in enumerate(b)]
    lines = spark.createDataFrame(rows, "line_id bigint, corpus string, text string")
    got = {(r.corpus, r.word): r.n for r in W.word_counts(lines).collect()}
    assert got == dict(brute_counts([(c, t) for _, c, t in rows]))


@settings_
@given(a=st.lists(line, max_size=6), b=st.lists(line, max_size=6), stop=st.lists(st.text(alphabet="abAB ", max_size=4), max_size=3))
def test_shared_counts_symmetric_and_brute_force(spark, a, b, stop):
    stop_df = W.stopword_set(spark.createDataFrame([(s,) for s in stop], "line string"))
    stop_set = {t.lower() for s in stop for t in re.findall(r"[^ \t\n\r\f]+", s)}

    def shared(x, y):
        rows = [(i, "A", t) for i, t in enumerate(x)] + [(100 + i, "B", t) for i, t in enumerate(y)]
        lines = spark.createDataFrame(rows, "line_id bigint, corpus string, text string")
        return {r.word: r.n for r in W.common_counts(W.tagged_word_counts(lines, stop_df)).collect()}

    counts = brute_counts([("A", t) for t in a] + [("B", t) for t in b])
    want = {
        w: min(n, counts[("B", w)])
        for (c, w), n in counts.items()
        if c == "A" and counts[("B", w)] > 0 and w.lower() not in stop_set
    }
    assert shared(a, b) == want
    assert shared(b, a) == want


@settings_
@given(rows=st.lists(st.tuples(st.integers(1, 4), st.sampled_from("abcde"), st.sampled_from([0.0, 1.0, 2.5, 5.0])), max_size=15))
def test_cooccurrence_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, item_id string, rating double")
    m = Counter((u, i) for u, i, _ in rows)
    want = Counter()
    for (u, i), mi in m.items():
        for (v, j), mj in m.items():
            if u == v:
                want[(i, j)] += mi * mj
    got = {(r.item_i, r.item_j): r.n for r in R.cooccurrence(df, block=2).collect()}
    assert got == dict(want)
