"""Jobs that were stopped in the middle of a write: folders without a finished write count as empty."""

import os

import pytest

from quire.operators import kmeans as KM
from quire.plans import clustering, recommend, streams, words
from quire.sources.text_files import read_tuples, write_tuples
from tests.helpers import assert_same_bag, data_dir, duck_rows


def leave_unfinished(*folders):
    """What a stopped write leaves behind."""
    for folder in folders:
        os.makedirs(f"{folder}/_temporary/0")


def test_unfinished_first_batch_of_rating_streams(spark, tmp_path):
    d = data_dir("sf0.001")
    names = ("counts", "pairs", "weights", "scores", "target_rows")
    jobs = (
        (streams.streaming_cooccurrence, recommend.ITEM_COOCCURRENCE_SQL),
        (streams.streaming_recommend_scores, recommend.RECOMMEND_SQL),
    )
    for job, sql in jobs:
        state = str(tmp_path / job.__name__)
        leave_unfinished(*(f"{state}/{n}/batch=0" for n in names), *(f"{state}/{n}_snapshots" for n in names))
        assert_same_bag(job(spark, d, state_dir=state), duck_rows(sql, d))


def test_unfinished_kmeans_round(spark, tmp_path):
    d = data_dir("sf0.001")
    leave_unfinished(f"{tmp_path}/first/round=0")
    want = duck_rows(clustering.KMEANS_FIT_SQL, d)
    assert_same_bag(clustering.kmeans_resume(spark, d, str(tmp_path / "first")), want)
    leave_unfinished(f"{tmp_path}/first/round=99")
    assert_same_bag(clustering.kmeans_resume(spark, d, str(tmp_path / "first")), want)


def test_unfinished_log_of_batches(spark, tmp_path):
    d = data_dir("sf0.001")
    leave_unfinished(f"{tmp_path}/s/batches", f"{tmp_path}/s/counts/v=0")
    want = duck_rows(recommend.COOCCURRENCE_WITH_NEW_BATCH_SQL, d)
    for _ in range(2):
        assert_same_bag(recommend.cooccurrence_with_new_batch(spark, d, str(tmp_path / "s")), want)


def test_words_with_unusual_line_characters_come_back(spark, tmp_path):
    rows = [("a\u0085b", 3), ("c d", 2), (" ", 1), ("(x,1),2)", 4)]
    write_tuples(spark.createDataFrame(rows, "word string, n bigint"), "word", "n", str(tmp_path / "t"))
    assert_same_bag(read_tuples(spark, str(tmp_path / "t")), rows)


def test_staged_job_writes_nothing_if_a_stage_exists(spark, tmp_path):
    os.makedirs(tmp_path / "top")
    with pytest.raises(FileExistsError):
        words.common_words_staged(spark, data_dir("sf0.001"), str(tmp_path))
    assert os.listdir(tmp_path) == ["top"]


def test_kmeans_without_points(spark):
    points = KM.prepare_points(spark.createDataFrame([], "id bigint, x bigint, y bigint"))
    fitted = KM.fit(points, KM.initial_centroids(points))
    assert fitted.centroids == []
    assert KM.cluster_report(points, fitted.centroids).collect() == []


def test_kmeans_starts_again_from_saved_points(spark, tmp_path):
    d = data_dir("sf0.001")
    want = duck_rows(clustering.KMEANS_FIT_SQL, d)
    assert_same_bag(clustering.kmeans_from_saved_points(spark, d, str(tmp_path / "points")), want)
    assert_same_bag(clustering.kmeans_from_saved_points(spark, "/no/such/tables", str(tmp_path / "points")), want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinctive_words(spark, folder):
    d = data_dir(folder)
    assert_same_bag(words.distinctive_words(spark, d), duck_rows(words.DISTINCTIVE_WORDS_SQL, d))
