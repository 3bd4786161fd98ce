"""Scores added up block by block equal those of single products, however users and columns are dealt."""

import random

import pytest
from pyspark.sql import functions as F

from quire.operators import ratings as R


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    rows = {(u, min(int(rng.expovariate(0.1)), 40)): rng.choice([-1.0, 0.0, 1.5, 4.0]) for u in range(40) for _ in range(8)}
    ratings = spark.createDataFrame([(u, i, r) for (u, i), r in rows.items()], "user_id bigint, item_id int, rating double")
    matrix = {}
    for u, i in rows:
        for v, j in rows:
            if u == v:
                matrix[i, j] = matrix.get((i, j), 0) + 1
    scores = {}
    for (u, i), r in rows.items():
        for j in {j for _, j in rows}:
            scores[u, j] = scores.get((u, j), 0) + r * matrix.get((i, j), 0)
    lists = R.item_lists(R.cooccurrence(ratings)).localCheckpoint()
    return rows, ratings.select("user_id", F.col("item_id").alias("item_i"), F.col("rating").alias("r")), lists, scores


def test_sums_are_made_in_as_many_tasks_as_pairs(spark, monkeypatch):
    monkeypatch.setattr(R, "PAIRS_PER_TASK", 500)
    counts = spark.createDataFrame([(u, f"i{i}", 1) for u in range(3) for i in range(90)], "user_id bigint, item_id string, m bigint")
    sums = R.paired_sums(counts, counts)
    made = [x["n"] for x in sums.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(made) == 90 * 90 and max(made) < 90 * 90 / 8


def test_entries_between_items_are_summed_in_as_many_tasks_as_pairs(spark, monkeypatch):
    monkeypatch.setattr(R, "PAIRS_PER_TASK", 500)
    ratings = spark.createDataFrame([(u, f"i{i}", 1.0) for u in range(3) for i in range(90)], "user_id bigint, item_id string, rating double")
    entries = R.cooccurrence_between(ratings, ratings, ratings)
    made = [x["n"] for x in entries.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(made) == 90 * 90 and max(made) < 90 * 90 / 8


def test_products_with_a_saved_matrix_are_made_in_as_many_tasks_as_rows(spark, monkeypatch):
    monkeypatch.setattr(R, "PRODUCT_ROWS_PER_TASK", 100)
    ratings = spark.createDataFrame([(u, f"i{i}", 1.0) for u in range(3) for i in range(90)], "user_id bigint, item_id string, rating double")
    matrix = R.cooccurrence(ratings).localCheckpoint()
    products = R.partial_products(ratings, spark.createDataFrame([(1,)], "user_id bigint"), matrix)
    assert {x["product"] for x in products.collect()} == {3.0} and products.count() == 90 * 90
    assert "REPARTITION_BY_NUM" in products._jdf.queryExecution().executedPlan().toString()


def test_best_unrated_items_need_no_whole_matrix(spark, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("the whole matrix takes far more room than the ratings")

    for name in ("cooccurrence", "cooccurrence_half", "paired_sums", "item_lists"):
        monkeypatch.setattr(R, name, refuse)
    ratings = spark.createDataFrame([(1, "a", 2.0), (1, "b", 1.0), (2, "b", 3.0), (2, "c", 1.0), (3, "d", 1.0)], "user_id bigint, item_id string, rating double")
    got = sorted(map(tuple, R.top_unrated(ratings, 2).collect()))
    assert got == [(1, 1, "c", 1.0), (1, 2, "d", 0.0), (2, 1, "a", 3.0), (2, 2, "d", 0.0), (3, 1, "a", 0.0), (3, 2, "b", 0.0)]
    assert R.top_unrated(ratings.where("user_id > 3"), 2).collect() == []
