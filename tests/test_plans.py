"""Physical plan checks: pruning, pushdown, partial aggregation and no Python in hot paths."""

import pytest

from quire.plans import clustering, recommend, words
from tests.helpers import data_dir


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.split("\n") if f"{table}.parquet" in line and "Scan" in line]


@pytest.mark.parametrize(
    "plan",
    [
        words.common_word_counts, words.top_words_per_corpus, words.line_token_counts,
        recommend.item_cooccurrence, recommend.recommend, recommend.similar_items,
        clustering.best_answer_scores, clustering.question_threads, clustering.question_points,
    ],
)
def test_no_python_evaluation(spark, plan):
    text = executed(plan(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_corpus_scan_reads_only_needed_columns(spark):
    text = executed(words.common_word_counts(spark, data_dir("sf0.001")))
    for line in scans(text, "corpus_lines"):
        assert "ReadSchema: struct<corpus:string,text:string>" in line


def test_word_counts_aggregate_before_the_shuffle(spark):
    # The tree prints top-down: the final aggregate, the exchange, then the partial aggregate.
    text = executed(words.word_counts(spark, data_dir("sf0.001")))
    lines = [line.strip(" :+-") for line in text.split("\n")]
    agg_positions = [i for i, line in enumerate(lines) if line.startswith("HashAggregate")]
    exchange_positions = [i for i, line in enumerate(lines) if line.startswith("Exchange")]
    assert len(agg_positions) >= 2 and exchange_positions
    assert agg_positions[0] < exchange_positions[0] < agg_positions[-1]


def test_requested_users_reach_the_ratings_scan(spark):
    text = executed(recommend.partial_products(spark, data_dir("sf0.001")))
    assert any("In(user_id" in line for line in scans(text, "ratings"))


def test_answer_filter_reaches_the_postings_scan(spark):
    text = executed(clustering.best_answer_scores(spark, data_dir("sf0.001")))
    assert any("EqualTo(posting_type,2)" in line for line in scans(text, "postings"))
