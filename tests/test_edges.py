"""Edge cases: empty results, fewer points than clusters, users who rated everything."""

from quire.operators import kmeans as KM
from quire.operators import ratings as R
from quire.operators import words as W


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id string, rating double")


def test_no_requested_user_has_ratings(spark):
    df = ratings_df(spark, [(1, "a", 5.0), (2, "b", 1.0)])
    targets = spark.createDataFrame([(99,), (98,)], "user_id bigint")
    assert R.recommend(df, targets).collect() == []
    assert R.partial_products(df, targets).collect() == []


def test_no_shared_words(spark):
    lines = spark.createDataFrame(
        [(1, "A", "alpha beta"), (2, "B", "gamma"), (3, "B", None)], "line_id bigint, corpus string, text string"
    )
    stop = W.stopword_set(spark.createDataFrame([], "line string"))
    assert W.top_words(W.common_counts(W.tagged_word_counts(lines, stop)), 15).collect() == []
    overlap = W.vocabulary_overlap(W.tagged_word_counts(lines, stop)).first()
    assert tuple(overlap) == (0, 2, 1, 2, 1, 0)


def test_fewer_points_than_clusters(spark):
    points = spark.createDataFrame([(1, 0, 5), (2, 50000, 7), (2, 50000, 7)], "id bigint, x bigint, y bigint")
    start = KM.initial_centroids(points, k=45)
    assert len(start) == 3
    result = KM.fit(points, start)
    report = sorted(tuple(r) for r in KM.cluster_report(points, result.centroids).collect())
    # The two equal points go to the first of the two equal centroids; the other stays empty.
    assert len(report) == 2
    assert sorted(r[3] for r in report) == [1, 2]


def test_user_who_rated_everything_gets_no_unrated_items(spark):
    df = ratings_df(spark, [(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0)])
    rows = R.top_unrated(df, 10).collect()
    assert {r.user_id for r in rows} == {2}
    assert [(r.rank, r.item_id) for r in rows] == [(1, "b")]
