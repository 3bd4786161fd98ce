"""Sets and groups of items that belong together, and predictions for new ratings."""

import random
from itertools import combinations

import pytest

from quire.operators import item_groups as G
from quire.operators import ratings as R
from quire.plans import recommend
from tests.helpers import assert_same_bag, bag, data_dir, duck_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_jobs_equal_their_sql(spark, tables):
    folder = data_dir(tables)
    assert_same_bag(recommend.frequent_item_sets(spark, folder), duck_rows(recommend.FREQUENT_ITEM_SETS_SQL, folder))
    assert_same_bag(recommend.item_groups(spark, folder), duck_rows(recommend.ITEM_GROUPS_SQL, folder))
    assert_same_bag(recommend.predict_new_ratings(spark, folder), duck_rows(recommend.PREDICT_NEW_RATINGS_SQL, folder))


def test_frequent_sets_equal_a_count_of_all_sets(spark):
    rng = random.Random(3)
    baskets = {user: {i for i in "aBcdé🙂" if rng.random() < 0.6} for user in range(14)}
    rows = [(u, i, 1.0) for u, items in baskets.items() for i in items] * 2
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id string, rating double")
    for least in (1, 3, 7, 14, 15):
        counts = {s: sum(set(s) <= b for b in baskets.values()) for n in range(2, 7) for s in combinations(sorted("aBcdé🙂"), n)}
        got = [(tuple(r["items"]), r["n_users"]) for r in G.frequent_sets(ratings, least).collect()]
        assert sorted(got) == sorted((s, n) for s, n in counts.items() if n >= least)
    assert G.frequent_sets(ratings.limit(0)).collect() == []
    with pytest.raises(ValueError):
        G.frequent_sets(ratings, 0)


def test_groups_follow_chains_of_any_length(spark):
    rng = random.Random(8)
    chain = [f"n{i:03d}" for i in range(60)]
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *(("hub", f"s{i}") for i in range(40)), ("x", "y"), ("y", "z"), ("x", "z")]
    one_sided = [("alone", "hub"), ("s1", "x")]
    similar = spark.createDataFrame(links + [(b, a) for a, b in links] + one_sided, "item_i string, item_j string")
    names = sorted({i for link in links for i in link} | {"alone"})
    got = bag(G.item_groups(spark.createDataFrame([(n,) for n in names], "item_id string"), similar).collect())
    groups = [sorted(chain), ["hub", *sorted(f"s{i}" for i in range(40))], ["x", "y", "z"], ["alone"]]
    assert got == bag([(i, g[0], len(g)) for g in groups for i in g])
    assert G.item_groups(similar.limit(0).selectExpr("item_i AS item_id"), similar.limit(0)).collect() == []


def test_predictions_stay_within_the_users_own_ratings(spark):
    rows = [(1, "a", 3.3), (1, "b", 3.3), (1, "c", 3.3), (2, "a", 1.0), (2, "new", 5.0), (3, "b", 2.0), (3, "c", 2.0), (3, "new", 1.0), (4, "far", 2.0)]
    new = [(1, "new", 2.0), (1, "new", 2.0), (1, "new", 5.0), (1, "a", 1.0), (1, "unknown", 4.0), (4, "new", 1.0), (9, "a", 1.0)]
    columns = "user_id bigint, item_id string, rating double"
    got = R.predict_ratings(spark.createDataFrame(rows, columns), spark.createDataFrame(new, columns)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "new", 3.5, 3.3), (1, "unknown", 4.0, None), (4, "new", 1.0, None)]


def test_pairs_of_sets_are_dealt_over_many_tasks(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(G, "pair_tasks", lambda df, n: asked.append(n) or 3, raising=False)
    ratings = spark.createDataFrame([(u, i, 1.0) for u in range(4) for i in "abcde"], "user_id bigint, item_id string, rating double")
    assert G.frequent_sets(ratings, 4).count() == 2**5 - 5 - 1
    assert asked[0] == 4 * 5 * 5
