"""Reasons for recommendations, their success, and the choice and reuse of a clustering."""

import pytest

from quire.operators import kmeans as KM
from quire.operators import ratings as R
from quire.plans import clustering, recommend
from tests.helpers import assert_same_bag, data_dir, duck_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reasons_and_hits_equal_their_sql(spark, tables):
    folder = data_dir(tables)
    assert_same_bag(recommend.explain_recommendations(spark, folder), duck_rows(recommend.EXPLAIN_RECOMMENDATIONS_SQL, folder))
    assert_same_bag(recommend.evaluate_recommender(spark, folder), duck_rows(recommend.EVALUATE_RECOMMENDER_SQL, folder))


def test_equal_reasons_and_none(spark):
    rows = [(1, "b", 2.0), (1, "a", 2.0), (2, "a", 1.0), (2, "b", 1.0), (2, "new", 1.0), (3, "far", 1.0), (4, "zero", 0.0), (5, "zero", 1.0), (5, "x", 1.0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id string, rating double")
    targets = spark.createDataFrame([(1,), (1,), (4,), (9,)], "user_id bigint")
    got = {(r["user_id"], r["item_id"]): (r["rank"], r["score"], r["because_item"], r["because_score"]) for r in R.explain_recommendations(ratings, targets, 2).collect()}
    assert got == {
        (1, "new"): (1, 4.0, "a", 2.0),
        (1, "far"): (2, 0.0, None, None),
        (4, "a"): (1, 0.0, None, None),
        (4, "b"): (2, 0.0, None, None),
    }


def test_cluster_counts_share_rounds_but_end_alone(spark):
    rows = [(i, (i * i) % 7 * 100, (i * 37) % 411) for i in range(300)] + [(900, 0, 0)] * 5
    points = spark.createDataFrame(rows, "id bigint, x bigint, y bigint")
    for k, n_rounds, n_clusters, spread in KM.compare_counts(points, [1, 4, 400], max_iter=9):
        fit = KM.fit(points, KM.initial_centroids(points, k), max_iter=9)
        distances = {}
        for _, x, y in rows:
            d, c = min(((x - cx) ** 2 + (y - cy) ** 2, c) for c, cx, cy in fit.centroids)
            distances.setdefault(c, []).append(d)
        assert (n_rounds, n_clusters, spread) == (len(fit.history), len(distances), sum(map(sum, distances.values())))
    assert KM.compare_counts(points.limit(0), [2, 3]) == []


def test_a_saved_fit_reports_exports_without_postings(spark, tmp_path):
    tables, fit = data_dir("sf0.001"), f"{tmp_path}/fit"
    clustering.save_fit(spark, tables, fit)
    lines = [r["line"] for r in spark.read.parquet(f"{tables}/posting_lines.parquet").collect()]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "new.csv").write_text("\n".join(lines), newline="")
    domains = [r["domain"] for r in spark.read.parquet(f"{tables}/domains.parquet").orderBy("position").collect()]
    got = clustering.compare_export_to_saved_fit(spark, "no tables here", fit, files=f"{tmp_path}/export", domains=domains).collect()
    assert sorted(got) == sorted(clustering.compare_export_to_saved_fit(spark, tables).collect())
    report = {r["cluster_id"]: (r["size"], r["median_score"]) for r in clustering.cluster_postings(spark, tables).collect()}
    assert {r["cluster_id"]: (r["size_fit"], r["median_fit"]) for r in got if r["size_fit"]} == report
    assert sum(r["size_new"] for r in got) == clustering.classify_new_questions(spark, tables, fit_dir=None).count()
