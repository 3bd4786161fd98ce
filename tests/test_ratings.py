"""Recommender: small built examples, properties, and agreement with the expected-result SQL."""

import random

import pytest
from pyspark.sql import functions as F

from quire.operators import ratings as R
from quire.plans import recommend as P
from tests.helpers import assert_same_bag, bag, data_dir, duck_rows

SMALL = [(1, "a", 5.0), (1, "b", 3.0), (2, "a", 2.0), (2, "b", 2.5), (2, "c", 4.0), (3, "d", 1.0), (62, "a", 4.0), (62, "c", 1.5)]


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id string, rating double")


def targets_df(spark, users):
    return spark.createDataFrame([(u,) for u in users], "user_id bigint")


def test_small_cooccurrence(spark):
    c = {(r.item_i, r.item_j): r.n for r in R.cooccurrence(ratings_df(spark, SMALL)).collect()}
    assert c == {
        ("a", "a"): 3, ("a", "b"): 2, ("a", "c"): 2, ("b", "a"): 2, ("b", "b"): 2, ("b", "c"): 1,
        ("c", "a"): 2, ("c", "b"): 1, ("c", "c"): 2, ("d", "d"): 1,
    }


def test_small_scores_and_ranking(spark):
    ranked = R.recommend(ratings_df(spark, SMALL), targets_df(spark, [1, 2, 3, 62, 62, 999]))
    got = {(r.user_id, r.item_id): r.score for r in ranked.collect()}
    want = {
        (1, "a"): 21, (1, "b"): 16, (1, "c"): 13, (1, "d"): 0,
        (2, "a"): 19, (2, "b"): 13, (2, "c"): 14.5, (2, "d"): 0,
        (3, "a"): 0, (3, "b"): 0, (3, "c"): 0, (3, "d"): 1,
        (62, "a"): 15, (62, "b"): 9.5, (62, "c"): 11, (62, "d"): 0,
    }
    assert got == want
    order = [r.item_id for r in ranked.where("user_id = 62").orderBy("rank").collect()]
    assert order == ["a", "c", "b", "d"]
    unseen = R.recommend(ratings_df(spark, SMALL), targets_df(spark, [62]), exclude_seen=True)
    assert [r.item_id for r in unseen.orderBy("rank").collect()] == ["b", "d"]


def test_duplicates_multiply_counts_but_not_ratings(spark):
    rows = [(1, "a", 2.0), (1, "a", 2.0), (1, "a", 3.0), (1, "b", 1.0)]
    df = ratings_df(spark, rows)
    c = {(r.item_i, r.item_j): r.n for r in R.cooccurrence(df).collect()}
    assert c == {("a", "a"): 9, ("a", "b"): 3, ("b", "a"): 3, ("b", "b"): 1}
    scores = {r.item_id: r.score for r in R.recommend(df, targets_df(spark, [1])).collect()}
    assert scores == {"a": 48.0, "b": 16.0}


def test_blocked_self_join_matches_plain_pairs(spark):
    # A heavy user split into many blocks must give the same matrix as one block.
    rows = [(1, f"i{k}", 1.0) for k in range(60)] + [(1, "i3", 2.0), (2, "i1", 1.0), (2, "i2", 5.0)]
    df = ratings_df(spark, rows)
    plain = sorted(map(tuple, R.cooccurrence(df, block=10_000).collect()))
    blocked = sorted(map(tuple, R.cooccurrence(df, block=7).collect()))
    assert plain == blocked
    assert len(plain) == 60 * 60


def test_cooccurrence_is_symmetric(spark):
    c = R.cooccurrence(ratings_df(spark, SMALL + [(5, "a", 1.0), (5, "a", 1.0), (5, "d", 2.0)]))
    rows = {(r.item_i, r.item_j, r.n) for r in c.collect()}
    assert rows == {(j, i, n) for i, j, n in rows}


def test_explode_undoes_user_vectors(spark):
    df = ratings_df(spark, SMALL + [(1, "a", 5.0)])
    back = R.explode_user_vectors(R.user_vectors(df))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_stepwise_products_sum_to_scores(spark):
    df = ratings_df(spark, SMALL)
    t = targets_df(spark, [2, 62])
    summed = R.partial_products(df, t).groupBy("user_id", F.col("item_j").alias("item_id")).agg(
        F.sum("product").alias("score")
    )
    direct = R.recommend(df, t).select("user_id", "item_id", "score")
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, direct.collect()))


def test_top_unrated_fills_with_zero_scores(spark):
    rows = SMALL + [(7, f"z{k}", 1.0) for k in range(3)] + [(8, "q", 0.0)]
    df = ratings_df(spark, rows)
    got = [(r.rank, r.item_id, r.score) for r in R.top_unrated(df, 10).where("user_id = 8").orderBy("rank").collect()]
    # User 8 rated one item with 0: every other item scores 0 and comes in item-id order.
    assert [g[1] for g in got] == ["a", "b", "c", "d", "z0", "z1", "z2"]
    got62 = [r.item_id for r in R.top_unrated(df, 10).where("user_id = 62").orderBy("rank").collect()]
    assert got62 == ["b", "d", "q", "z0", "z1", "z2"]


def test_dense_positions(spark):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(50)] * 2, "item_id string").repartition(5)
    got = sorted((r.item_id, r.pos) for r in R.dense_positions(df, "item_id").collect())
    assert got == [(f"k{i:03d}", i) for i in range(50)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "plan, sql",
    [
        (P.parse_rating_lines_job, P.PARSE_RATING_LINES_SQL),
        (P.quarantine_rating_lines_job, P.QUARANTINE_RATING_LINES_SQL),
        (P.user_vectors, P.USER_VECTORS_SQL),
        (P.item_vectors, P.ITEM_VECTORS_SQL),
        (P.item_catalog, P.ITEM_CATALOG_SQL),
        (P.distinct_ratings, P.DISTINCT_RATINGS_SQL),
        (P.duplicate_ratings, P.DUPLICATE_RATINGS_SQL),
        (P.item_cooccurrence, P.ITEM_COOCCURRENCE_SQL),
        (P.similar_items, P.SIMILAR_ITEMS_SQL),
        (P.partial_products, P.PARTIAL_PRODUCTS_SQL),
        (P.recommend, P.RECOMMEND_SQL),
        (P.recommend_exclude_seen, P.RECOMMEND_EXCLUDE_SEEN_SQL),
        (P.recommend_from_files, P.RECOMMEND_FROM_FILES_SQL),
        (P.recommend_staged, P.RECOMMEND_SQL),
        (P.cooccurrence_with_new_batch, P.COOCCURRENCE_WITH_NEW_BATCH_SQL),
    ],
)
def test_plans_match_sql(spark, folder, plan, sql):
    d = data_dir(folder)
    assert_same_bag(plan(spark, d), duck_rows(sql, d))


@pytest.mark.parametrize("plan, sql", [
    (P.score_matrix_nonzero, P.SCORE_MATRIX_NONZERO_SQL),
    (P.recommend_top10_all_users, P.RECOMMEND_TOP10_ALL_USERS_SQL),
])
def test_all_user_plans_match_sql(spark, plan, sql):
    d = data_dir("sf0.001")
    assert_same_bag(plan(spark, d), duck_rows(sql, d))


def test_staged_rerun_resumes_without_duplicates(spark, tmp_path):
    d = data_dir("sf0.001")
    out = str(tmp_path / "staged")
    first = sorted(map(tuple, P.recommend_staged(spark, d, output_dir=out).collect()))
    again = sorted(map(tuple, P.recommend_staged(spark, d, output_dir=out).collect()))
    assert first == again
    assert spark.read.parquet(f"{out}/scores").count() == len(first)


def test_new_batch_applied_once(spark, tmp_path):
    d = data_dir("sf0.001")
    state = str(tmp_path / "state")
    once = sorted(map(tuple, P.cooccurrence_with_new_batch(spark, d, state_dir=state).collect()))
    twice = sorted(map(tuple, P.cooccurrence_with_new_batch(spark, d, state_dir=state).collect()))
    assert once == twice
    saved = spark.read.parquet(f"{state}/matrix/v=1")
    assert saved.where("item_i > item_j").isEmpty()  # the other half is its mirror image
    assert 2 * saved.where("item_i < item_j").count() + saved.where("item_i = item_j").count() == len(once)


def test_ranked_files_are_in_rank_order(spark, tmp_path):
    import glob
    import os

    out = str(tmp_path / "job")
    ranked = P.recommend_from_files(spark, data_dir("sf0.001"), output_dir=out)
    for user_dir in sorted(glob.glob(f"{out}/ranked/user_id=*")):
        user = int(os.path.basename(user_dir).split("=")[1])
        lines = []
        for part in sorted(glob.glob(f"{user_dir}/part-*")):
            with open(part, encoding="utf-8") as f:
                lines += f.read().splitlines()
        want = [r.item_id for r in ranked.where(F.col("user_id") == user).orderBy("rank").collect()]
        assert [line.split("\t")[0] for line in lines] == want


def test_hot_item_is_split_in_the_shuffled_score_product(spark):
    rows = [(u, "everyone", 1.0 + u % 4) for u in range(60)] + [(u, f"i{u % 7}", 2.0) for u in range(60)]
    ratings = ratings_df(spark, rows)
    plain = bag(R.scored_items(ratings).select("user_id", "item_id", "score", "seen").collect())
    split = R.scored_items(ratings, max_broadcast_rows=0, rows_per_key=20)
    assert bag(split.select("user_id", "item_id", "score", "seen").collect()) == plain

    r = R.rating_sums(ratings).withColumnRenamed("item_id", "item_i")
    dealt, copied = R._split_hot_items(r, R.cooccurrence(ratings), rows_per_key=20)
    per_key = dealt.join(copied, ["item_i", "_part"]).groupBy("item_i", "_part").count()
    assert max(row["count"] for row in per_key.collect()) < 60 * 8 / 4


def test_heavy_users_are_split_when_counts_are_paired(spark):
    left = spark.createDataFrame([(1, f"a{i}", 2) for i in range(9)] + [(2, "a0", 1)], "user_id int, item_id string, m bigint")
    right = spark.createDataFrame([(1, f"b{i}", 3) for i in range(5)] + [(3, "b0", 1)], "user_id int, item_id string, m bigint")
    got = bag(R.paired_by_user(left, right, block=2).collect())
    assert got == bag([(f"a{i}", f"b{j}", 6) for i in range(9) for j in range(5)])


def test_best_items_do_not_depend_on_how_many_are_scored_first(spark):
    rng = random.Random(5)
    items = [f"item{i:02d}" for i in range(40)]
    rows = {(user, items[min(int(rng.expovariate(0.15)), 39)], rng.choice([-2.0, 0.0, 1.0, 2.5, 5.0])) for user in range(60) for _ in range(rng.randrange(1, 14))}
    rows = sorted(rows) + sorted(rows)[:50]
    lists = {u: [i for v, i, _ in rows if v == u] for u in range(60)}
    sums = {u: [(i, r) for v, i, r in set(rows) if v == u] for u in range(60)}
    matrix = {(i, j): sum(own.count(i) * own.count(j) for own in lists.values()) for i in items for j in items}
    catalog = {i for _, i, _ in rows}
    wanted = []
    for user, own in lists.items():
        scores = sorted((-sum(r * matrix[i, j] for i, r in sums[user]), j) for j in catalog - set(own))
        wanted += [(user, rank, item, -score) for rank, (score, item) in enumerate(scores[:3], 1)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id string, rating double")
    for head_items in (1, 6, 1000):
        assert sorted(map(tuple, R.top_unrated(ratings, 3, head_items=head_items).collect())) == sorted(wanted)


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(R, "PAIRS_PER_TASK", 500, raising=False)
    counts = spark.createDataFrame([(u, f"i{i}", 1) for u in range(3) for i in range(90)], "user_id bigint, item_id string, m bigint")
    pairs = R.paired_by_user(counts, counts, block=10)
    made = [r["n"] for r in pairs.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(made) == 3 * 90 * 90
    # The lists take a few kilobytes, which alone would put all pairs into a task or two.
    assert max(made) < 3 * 90 * 90 / 8


def test_most_similar_items_order_ids_by_code_point(spark):
    rng = random.Random(11)
    items = ["10", "9", "a", "B", "é", "🙂", "x:1", "x_1", ""]
    ratings = ratings_df(spark, [(rng.randrange(12), rng.choice(items), 1.0) for _ in range(80)])
    matrix = {(r.item_i, r.item_j): r.n for r in R.cooccurrence(ratings).collect()}
    want = []
    for i in items:
        others = sorted((-n, j) for (a, j), n in matrix.items() if a == i and j != i)
        want += [(i, rank, j, -n) for rank, (n, j) in enumerate(others[:4], 1)]
    assert bag(R.most_similar(ratings, 4).collect()) == bag(want)


def test_large_matrix_reaches_users_as_lists(spark):
    rng = random.Random(2)
    rows = [(u, f"i{min(int(rng.expovariate(0.1)), 50)}", rng.choice([0.0, 1.5, 4.0])) for u in range(50) for _ in range(9)]
    ratings = ratings_df(spark, rows)
    columns = ["user_id", "item_id", "score", "seen"]
    plain = bag(R.scored_items(ratings).select(*columns).collect())
    for room in (0, 60):  # four times as many entries of C may be broadcast
        listed = R.scored_items(ratings, max_broadcast_rows=room, rows_per_key=300)
        assert bag(listed.select(*columns).collect()) == plain
    # Products are made after the last shuffle, so none of them goes through it.
    plan = listed._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("REPARTITION_BY_NUM")]
    assert "Generate explode" in above and above.count("Exchange") <= 2
