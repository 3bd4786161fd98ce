"""Posting clustering: built examples, properties, and agreement with the expected-result SQL."""

import pytest

from quire.operators import kmeans as KM
from quire.operators import postings as PO
from quire.plans import clustering as P
from quire.sources.posting_lines import parse_posting_lines, postings_of, quarantine_posting_lines
from tests.helpers import assert_same_bag, data_dir, duck_rows

# Made-up posting export lines: questions with domains, answers, orphans and an unanswered question.
LINES = [
    "1,1,,9,Woodworking", "1,2,,0,Woodworking", "1,3,,0,Woodworking", "1,4,,0,Woodworking",
    "1,5,,0,Chess", "1,6,,0,Chess", "1,7,,0,Chess", "1,8,,3,Cooking",
    "2,11,1,-4", "2,12,1,-7,", "2,13,2,-1,", "2,14,3,40,", "2,15,4,61,", "2,16,5,2,", "2,17,6,3,",
    "2,18,7,100,", "2,19,99,500,", "2,20,,500,",
]
DOMAINS = ["Woodworking", "Gardening", "Chess"]


def lines_df(spark, lines):
    return spark.createDataFrame(
        [(i, "export.csv", t) for i, t in enumerate(lines)], "line_id bigint, file_name string, line string"
    )


def domains_df(spark, names=DOMAINS):
    return spark.createDataFrame(list(enumerate(names)), "position int, domain string")


def small_points(spark, extra=()):
    postings = postings_of(parse_posting_lines(lines_df(spark, LINES + list(extra))))
    return PO.question_points(postings, domains_df(spark))


def test_small_points(spark):
    got = sorted((r.x, r.y) for r in small_points(spark).collect())
    assert got == sorted([(0, -4), (0, -1), (0, 40), (0, 61), (100000, 2), (100000, 3), (100000, 100)])


def test_unknown_domain_of_answered_question_fails(spark):
    with pytest.raises(Exception, match="answered question 8"):
        small_points(spark, ["2,21,8,1"]).collect()


def test_history_with_empty_cluster(spark):
    points = small_points(spark)
    start = [(0, 0, -4), (1, 0, -1), (2, 100000, 2), (3, 700000, 0)]
    result = KM.fit(points, start)
    assert [h[2] for h in result.history] == [2245, 293, 0]
    assert result.history[1][1] == [(0, 0, -4), (1, 0, 33), (2, 100000, 35), (3, 700000, 0)]
    assert result.history[2][1] == [(0, 0, -2), (1, 0, 50), (2, 100000, 35), (3, 700000, 0)]
    report = sorted(tuple(r) for r in KM.cluster_report(points, result.centroids).collect())
    assert report == [(0, 0, -2, 2, -2, -2), (1, 0, 50, 2, 50, 50), (2, 100000, 35, 3, 3, 35)]
    hist = {r.bin: r.n_clusters for r in KM.score_histogram(KM.cluster_report(points, result.centroids)).collect()}
    assert hist == {0: 1, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 1, 8: 0, 9: 1}


def test_history_with_equal_initial_centroids(spark):
    points = small_points(spark)
    result = KM.fit(points, [(0, 0, -4), (1, 0, -4), (2, 100000, 2)])
    assert [h[2] for h in result.history] == [1873, 680, 0]
    assert result.history[1][1] == [(0, 0, 24), (1, 0, -4), (2, 100000, 35)]


def test_histogram_of_equal_values(spark):
    report = spark.createDataFrame([(0, 7), (1, 7)], "cluster_id int, avg_score bigint")
    rows = {r.bin: (r.bin_lo, r.bin_hi, r.n_clusters) for r in KM.score_histogram(report).collect()}
    assert rows[5][2] == 2 and sum(v[2] for v in rows.values()) == 2
    assert rows[0][0] == pytest.approx(6.5) and rows[9][1] == pytest.approx(7.5)


def test_sizes_add_up_and_survive_repartition(spark):
    d = data_dir("sf0.001")
    members = P.cluster_members(spark, d)
    report = P.cluster_postings(spark, d)
    assert members.count() == sum(r.size for r in report.collect())
    again = sorted(map(tuple, members.repartition(3).collect()))
    assert again == sorted(map(tuple, members.collect()))


def test_posting_line_parsing(spark):
    # Made-up raw lines covering every rule.
    lines = [
        "1,5,,3,Pottery", "2,6,5,-2", "2,7,5,4,", "3,8,,1,x,extra", "type,id,parent,score,domain", "", "1,9,,",
        "1,x,,0", "99999999999,1,,0", "1,10,y,0", "1,11,,z", "2,12, 5,1", "2;13;;1", "+1,14,,-0,Tea",
    ]
    df = lines_df(spark, lines)
    parsed = {r.line_id: tuple(r)[1:] for r in parse_posting_lines(df).collect()}
    assert parsed == {
        0: (1, 5, None, 3, "Pottery"), 1: (2, 6, 5, -2, None), 2: (2, 7, 5, 4, None), 3: (3, 8, None, 1, "x"),
        13: (1, 14, None, 0, "Tea"),
    }
    reasons = {r.line_id: r.reason for r in quarantine_posting_lines(df).collect()}
    assert reasons == {
        4: "bad_type", 5: "too_few_fields", 6: "bad_score", 7: "bad_id", 8: "bad_type", 9: "bad_parent",
        10: "bad_score", 11: "bad_parent", 12: "too_few_fields",
    }


def test_resume_matches_uninterrupted_fit(spark, tmp_path):
    d = data_dir("sf0.001")
    points = KM.prepare_points(P.question_points(spark, d))
    start = KM.initial_centroids(points)
    full = KM.fit(points, start)
    state = str(tmp_path / "state")
    # Stop after two rounds, then restart from the saved state.
    KM.fit_resumable(points, start, state, max_iter=2)
    resumed = KM.fit_resumable(points, start, state)
    assert resumed == full.centroids
    rounds = spark.read.parquet(state).select("round").distinct().count()
    assert rounds == len(full.history)


POSTING_PLANS = [
        (P.parse_posting_lines_job, P.PARSE_POSTING_LINES_SQL),
        (P.quarantine_posting_lines_job, P.QUARANTINE_POSTING_LINES_SQL),
        (P.question_answer_pairs, P.QUESTION_ANSWER_PAIRS_SQL),
        (P.question_threads, P.QUESTION_THREADS_SQL),
        (P.best_answer_scores, P.BEST_ANSWER_SCORES_SQL),
        (P.invalid_domain_questions, P.INVALID_DOMAIN_QUESTIONS_SQL),
        (P.orphan_answers, P.ORPHAN_ANSWERS_SQL),
        (P.unanswered_questions, P.UNANSWERED_QUESTIONS_SQL),
        (P.duplicate_posting_ids, P.DUPLICATE_POSTING_IDS_SQL),
]
POINT_PLANS = [
        (P.question_points, P.QUESTION_POINTS_SQL),
        (P.initial_centroids, P.INITIAL_CENTROIDS_SQL),
        (P.initial_nearest_centroids, P.INITIAL_NEAREST_CENTROIDS_SQL),
        (P.kmeans_first_update, P.KMEANS_FIRST_UPDATE_SQL),
        (P.kmeans_fit, P.KMEANS_FIT_SQL),
        (P.kmeans_history, P.KMEANS_HISTORY_SQL),
        (P.kmeans_resume, P.KMEANS_FIT_SQL),
        (P.cluster_members, P.CLUSTER_MEMBERS_SQL),
        (P.cluster_medians, P.CLUSTER_MEDIANS_SQL),
        (P.cluster_postings, P.CLUSTER_REPORT_SQL),
        (P.cluster_postings_from_files, P.CLUSTER_POSTINGS_FROM_FILES_SQL),
        (P.cluster_score_histogram, P.CLUSTER_SCORE_HISTOGRAM_SQL),
        (P.largest_cluster, P.LARGEST_CLUSTER_SQL),
        (P.top_scoring_cluster, P.TOP_SCORING_CLUSTER_SQL),
        (P.classify_new_questions, P.CLASSIFY_NEW_QUESTIONS_SQL),
        (P.cluster_domain_breakdown, P.CLUSTER_DOMAIN_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan, sql", POSTING_PLANS)
def test_posting_plans_match_sql(spark, folder, plan, sql):
    d = data_dir(folder)
    assert_same_bag(plan(spark, d), duck_rows(sql, d))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("plan, sql", POINT_PLANS)
def test_point_plans_match_sql(spark, folder, plan, sql):
    d = data_dir(folder)
    assert_same_bag(plan(spark, d), duck_rows(sql, d))


@pytest.mark.parametrize("plan", [P.question_points, P.kmeans_fit, P.cluster_postings])
def test_point_plans_fail_on_answered_question_with_bad_domain(spark, plan):
    d = data_dir("odd")
    assert duck_rows(P.INVALID_DOMAIN_QUESTIONS_SQL, d), "the odd tables hold such a question"
    with pytest.raises(Exception, match="answered question"):
        plan(spark, d).collect()


def test_random_start_gives_k_centroids(spark):
    rows = P.kmeans_random_start(spark, data_dir("sf0.001")).collect()
    assert sorted(r.cluster_id for r in rows) == list(range(45))


def test_approximate_medians_within_rank_error(spark):
    d = data_dir("sf0.01")
    members = P.cluster_members(spark, d).collect()
    by_cluster = {}
    for r in members:
        by_cluster.setdefault(r.cluster_id, []).append(r.y)
    for r in P.approx_cluster_medians(spark, d).collect():
        ys = sorted(by_cluster[r.cluster_id])
        n = len(ys)
        allowed = max(1, n // 100)
        ranks = [i for i, v in enumerate(ys) if v == r.median_score]
        assert ranks, "median must be a value of the cluster"
        middle = (n - 1) / 2
        assert min(abs(i - middle) for i in ranks) <= allowed


def test_hot_question_pairs_equal_plain_join(spark):
    # Made-up postings: question 7 draws most answers and appears twice.
    rows = [(7, 1, None, 0, "Pottery"), (7, 1, None, 0, "Pottery"), (8, 1, None, 2, "Origami")]
    rows += [(100 + i, 2, 7, i % 5, None) for i in range(40)] + [(200, 2, 8, 1, None), (201, 2, 9, 1, None)]
    postings = spark.createDataFrame(rows, "id bigint, posting_type int, parent_id bigint, score bigint, domain string")
    salted = sorted(map(tuple, PO.question_answer_pairs(postings, hot_answers=5, salts=4).collect()))
    plain = sorted(map(tuple, PO.question_answer_pairs(postings).collect()))
    assert salted == plain
    assert len(plain) == 2 * 40 + 1
