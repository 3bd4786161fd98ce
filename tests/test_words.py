"""Word jobs: small built examples, then agreement with the expected-result SQL on the test tables."""

import pytest
from pyspark.sql import functions as F

from quire.operators import words as W
from quire.plans import words as P
from tests.helpers import assert_same_bag, data_dir, duck_rows


def lines_df(spark, a, b):
    rows = [(i, "A", t) for i, t in enumerate(a)] + [(100 + i, "B", t) for i, t in enumerate(b)]
    return spark.createDataFrame(rows, "line_id bigint, corpus string, text string")


def stop_df(spark, lines):
    return W.stopword_set(spark.createDataFrame([(x,) for x in lines], "line string"))


def test_small_common_words(spark):
    lines = lines_df(
        spark,
        ["The cat  sat\ton the mat", "Cat cat dog, dog fig", "", "fig fig only", None],
        ["THE cat cat cat dog", "Cat mat\ffig  fig dog.", "on"],
    )
    stop = stop_df(spark, ["The", "on"])
    top = W.top_words(W.common_counts(W.tagged_word_counts(lines, stop)), 15)
    assert [tuple(r) for r in top.collect()] == [("cat", 2), ("fig", 2), ("Cat", 1), ("dog", 1), ("mat", 1)]
    top3 = W.top_words(W.common_counts(W.tagged_word_counts(lines, stop)), 3)
    assert [r.word for r in top3.collect()] == ["cat", "fig", "Cat"]


def test_smoke_input(spark):
    lines = lines_df(spark, ["Hello World"], ["Hello Docker"])
    top = W.top_words(W.common_counts(W.tagged_word_counts(lines, stop_df(spark, []))), 15)
    assert [tuple(r) for r in top.collect()] == [("Hello", 1)]


def test_separators_and_unicode(spark):
    # Only space, tab, LF, CR and FF separate; vertical tab and no-break space stay inside.
    lines = lines_df(spark, ["a\x0bb c d　e​f  g\r\nh\x0ci"], [])
    got = sorted(r.word for r in W.word_counts(lines).collect())
    assert got == sorted(["a\x0bb", "c d　e​f", "g", "h", "i"])


def test_stopword_set_splits_and_folds(spark):
    stop = stop_df(spark, ["The", " the\t", "AND or", "", "   ", "İs"])
    got = sorted(r.word for r in stop.collect())
    assert got == sorted(["the", "and", "or", "i̇s"])


def test_stop_test_ignores_case_counting_does_not(spark):
    lines = lines_df(spark, ["Kolo kolo KOLO the The THE"], ["kolo"])
    counts = {(r.corpus, r.word): r.n for r in W.content_word_counts(lines, stop_df(spark, ["the"])).collect()}
    assert counts == {("A", "Kolo"): 1, ("A", "kolo"): 1, ("A", "KOLO"): 1, ("B", "kolo"): 1}


def test_join_form_equals_one_pass_form(spark):
    lines = lines_df(spark, ["x y y z", "w"], ["y z z q", "x"])
    stop = stop_df(spark, [])
    counts = W.word_counts(lines)
    joined = W.join_common_counts(
        counts.where(F.col("corpus") == "A"), counts.where(F.col("corpus") == "B")
    )
    one_pass = W.common_counts(W.tagged_word_counts(lines, stop))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, one_pass.collect()))


def test_common_counts_is_counted_intersect_all(spark):
    lines = lines_df(spark, ["a a b c c c", "d"], ["a b b c", "e"])
    tokens = W.tokenize(lines)
    bag_a = tokens.where("corpus = 'A'").select("word")
    bag_b = tokens.where("corpus = 'B'").select("word")
    inter = bag_a.intersectAll(bag_b).groupBy("word").count()
    common = W.common_counts(W.tagged_word_counts(lines, stop_df(spark, [])))
    assert sorted(map(tuple, inter.collect())) == sorted(map(tuple, common.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "plan, sql",
    [
        (P.stopword_set, P.STOPWORD_SET_SQL),
        (P.word_counts, P.WORD_COUNTS_SQL),
        (P.content_word_counts, P.CONTENT_WORD_COUNTS_SQL),
        (P.tagged_word_counts, P.TAGGED_WORD_COUNTS_SQL),
        (P.common_word_counts, P.COMMON_WORD_COUNTS_SQL),
        (P.top_words_per_corpus, P.TOP_WORDS_PER_CORPUS_SQL),
        (P.line_token_counts, P.LINE_TOKEN_COUNTS_SQL),
        (P.vocabulary_overlap, P.VOCABULARY_OVERLAP_SQL),
        (P.common_words, P.TOP_SHARED_WORDS_SQL),
        (P.common_words_one_pass, P.TOP_SHARED_WORDS_SQL),
        (P.common_words_staged, P.TOP_SHARED_WORDS_SQL),
        (P.saved_counts_roundtrip, P.CONTENT_WORD_COUNTS_SQL),
    ],
)
def test_plans_match_sql(spark, folder, plan, sql):
    d = data_dir(folder)
    assert_same_bag(plan(spark, d), duck_rows(sql, d))


def test_common_words_refuses_existing_folder(spark, tmp_path):
    d = data_dir("sf0.001")
    out = str(tmp_path / "out")
    P.common_words(spark, d, output_dir=out).collect()
    with pytest.raises(Exception):
        P.common_words(spark, d, output_dir=out)
