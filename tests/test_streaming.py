"""Streaming jobs: fed in pieces with a stop in between, they must end where the batch jobs do."""

import os
import shutil
import time

import pytest

from quire.plans import clustering, recommend, streams, words
from tests.helpers import assert_same_bag, data_dir, duck_rows


def split_copy(spark, src_dir, dst_dir, name, parts):
    """Copy table ``name`` as ``parts`` Parquet files, returned as a list of file paths."""
    staged = f"{dst_dir}/_staged_{name}"
    spark.read.parquet(f"{src_dir}/{name}.parquet").repartition(parts).write.parquet(staged)
    import glob

    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def feed(files, table_dir, upto):
    os.makedirs(table_dir, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(table_dir, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


@pytest.fixture()
def tables(spark, tmp_path):
    src = data_dir("sf0.01")
    dst = str(tmp_path / "tables")
    os.makedirs(dst)
    for static in ("stopword_lines", "rec_targets", "domains"):
        shutil.copy(f"{src}/{static}.parquet", f"{dst}/{static}.parquet")
    return src, dst


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (streams.streaming_word_counts, "corpus_lines", words.CONTENT_WORD_COUNTS_SQL),
        (streams.streaming_common_words, "corpus_lines", words.TOP_SHARED_WORDS_SQL),
        (streams.streaming_cooccurrence, "ratings", recommend.ITEM_COOCCURRENCE_SQL),
        (streams.streaming_best_answer_scores, "postings", clustering.BEST_ANSWER_SCORES_SQL),
        (streams.streaming_recommend_scores, "ratings", recommend.RECOMMEND_SQL),
    ],
)
def test_stream_with_restart_matches_batch(spark, tables, tmp_path, job, table, sql):
    src, dst = tables
    files = split_copy(spark, src, str(tmp_path), table, 4)
    state = str(tmp_path / "state")
    table_dir = f"{dst}/{table}.parquet"
    feed(files, table_dir, 2)
    job(spark, dst, state_dir=state, max_files=1).collect()
    # Restart on the same state after the rest of the files arrive.
    feed(files, table_dir, 4)
    for late in files[2:]:  # files may be much older than those already read
        os.utime(os.path.join(table_dir, os.path.basename(late)), (time.time() - 30 * 86400,) * 2)
    result = job(spark, dst, state_dir=state, max_files=1)
    assert_same_bag(result, duck_rows(sql, src))


def test_streams_read_whole_tables(spark):
    d = data_dir("sf0.001")
    got = streams.streaming_word_counts(spark, d)
    assert_same_bag(got, duck_rows(words.CONTENT_WORD_COUNTS_SQL, d))


def test_answers_before_questions(spark, tmp_path):
    # Made-up postings: the answers arrive in the first file, their question in the second.
    dst = str(tmp_path / "tables")
    os.makedirs(f"{dst}/postings.parquet")
    schema = "id bigint, posting_type int, parent_id bigint, score bigint, domain string"
    spark.createDataFrame([(11, 2, 1, 5, None), (12, 2, 1, 9, None)], schema).coalesce(1).write.parquet(f"{tmp_path}/a")
    spark.createDataFrame([(1, 1, None, 0, "Pottery")], schema).coalesce(1).write.parquet(f"{tmp_path}/b")
    import glob

    shutil.copy(glob.glob(f"{tmp_path}/a/part-*.parquet")[0], f"{dst}/postings.parquet/p1.parquet")
    state = str(tmp_path / "state")
    assert streams.streaming_best_answer_scores(spark, dst, state_dir=state).count() == 0
    shutil.copy(glob.glob(f"{tmp_path}/b/part-*.parquet")[0], f"{dst}/postings.parquet/p2.parquet")
    rows = [tuple(r) for r in streams.streaming_best_answer_scores(spark, dst, state_dir=state).collect()]
    assert rows == [(1, 0, "Pottery", 9)]


@pytest.mark.parametrize("table", ["corpus_lines", "postings"])
def test_snapshots_keep_word_and_answer_results(spark, tmp_path, table):
    from quire.operators import words as W
    from quire.sources import tables as T
    from quire.streaming import postings as SP
    from quire.streaming import table_stream
    from quire.streaming import words as SW

    src = data_dir("sf0.001")
    files = split_copy(spark, src, str(tmp_path), table, 5)
    table_dir = str(tmp_path / "in")
    feed(files, table_dir, 5)
    stream = table_stream(spark, table_dir, spark.read.parquet(f"{src}/{table}.parquet").schema, 1)
    state = str(tmp_path / "state")
    if table == "corpus_lines":
        SW.update_word_counts(stream, W.stopword_set(T.stopword_lines(spark, src)), state, snapshot_every=2)
        assert_same_bag(SW.current_word_counts(spark, state), duck_rows(words.CONTENT_WORD_COUNTS_SQL, src))
    else:
        SP.update_best_answers(stream, state, snapshot_every=2)
        assert_same_bag(SP.current_best_answers(spark, state), duck_rows(clustering.BEST_ANSWER_SCORES_SQL, src))
    assert spark.read.parquet(f"{state}/{'counts' if table == 'corpus_lines' else 'best'}_snapshots").count() == 2
