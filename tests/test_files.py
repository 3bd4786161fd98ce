"""Text file round trips: corpora, stop lists, raw rating and posting files, saved counts."""

import os

import pytest

from quire.operators import ratings as R
from quire.operators import words as W
from quire.sources.posting_lines import parse_posting_lines, postings_of
from quire.sources.text_files import (
    read_key_value,
    read_tuples,
    scan_corpora,
    scan_lines,
    scan_stopword_lines,
    write_key_value,
    write_tuples,
)


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_common_words_from_text_files(spark, tmp_path):
    write_file(f"{tmp_path}/a/one.txt", "The cat  sat\ton the mat\nCat cat dog, dog fig\n\nfig fig only\n")
    write_file(f"{tmp_path}/b/two.txt", "THE cat cat cat dog\nCat mat\ffig  fig dog.\non\n")
    write_file(f"{tmp_path}/stop.txt", "The\non\n")
    lines = scan_corpora(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    stop = W.stopword_set(scan_stopword_lines(spark, f"{tmp_path}/stop.txt"))
    top = W.top_words(W.common_counts(W.tagged_word_counts(lines, stop)), 15)
    assert [tuple(r) for r in top.collect()] == [("cat", 2), ("fig", 2), ("Cat", 1), ("dog", 1), ("mat", 1)]


def test_missing_stop_list_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_stopword_lines(spark, f"{tmp_path}/nothing.txt")


def test_key_value_and_tuple_round_trips(spark, tmp_path):
    # Words with quotes, commas, parentheses and non-ASCII letters must come back unchanged.
    rows = [('"quoted"', 3), ("a,b", 2), ("(x,1)", 5), ("ΟΔΟΣ", 1), ("İstif", 7), ("'", 100)]
    df = spark.createDataFrame(rows, "word string, n bigint")
    write_key_value(df, "word", "n", f"{tmp_path}/kv")
    write_tuples(df, "word", "n", f"{tmp_path}/tuples")
    assert sorted(map(tuple, read_key_value(spark, f"{tmp_path}/kv").collect())) == sorted(rows)
    assert sorted(map(tuple, read_tuples(spark, f"{tmp_path}/tuples").collect())) == sorted(rows)
    with pytest.raises(Exception):
        write_key_value(df, "word", "n", f"{tmp_path}/kv")


def test_raw_posting_files(spark, tmp_path):
    write_file(f"{tmp_path}/ex/p.csv", "1,5,,3,Pottery\n2,6,5,-2\n2,7,5,4,\n1,8,x,0\n")
    got = sorted(map(tuple, postings_of(parse_posting_lines(scan_lines(spark, f"{tmp_path}/ex"))).collect()))
    assert got == [(5, 1, None, 3, "Pottery"), (6, 2, 5, -2, None), (7, 2, 5, 4, None)]


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a")], "user_id bigint, item_id string")
    assert [tuple(r) for r in R.duplicate_keys(df, ["user_id", "item_id"]).collect()] == [(1, "a", 2)]


def test_quarantine_jobs_save_and_strict_mode_fails(spark, tmp_path):
    from quire.plans import clustering, recommend
    from tests.helpers import data_dir

    d = data_dir("sf0.01")
    saved = recommend.quarantine_rating_lines_job(spark, d, output_dir=str(tmp_path / "r"))
    assert saved.count() == spark.read.parquet(f"{tmp_path}/r/quarantine").count() > 0
    with pytest.raises(ValueError, match="invalid rating line"):
        recommend.quarantine_rating_lines_job(spark, d, output_dir=str(tmp_path / "r2"), strict=True)
    saved = clustering.quarantine_posting_lines_job(spark, d, output_dir=str(tmp_path / "p"))
    assert saved.count() > 0
    with pytest.raises(ValueError, match="invalid posting line"):
        clustering.quarantine_posting_lines_job(spark, d, output_dir=str(tmp_path / "p2"), strict=True)


def test_common_words_jobs_read_text_folders(spark, tmp_path):
    from quire.plans import words as P

    write_file(f"{tmp_path}/a/one.txt", "The cat  sat\ton the mat\nCat cat dog, dog fig\n\nfig fig only\n")
    write_file(f"{tmp_path}/b/two.txt", "THE cat cat cat dog\nCat mat\ffig  fig dog.\non\n")
    write_file(f"{tmp_path}/stop.txt", "The\non\n")
    text = P.TextInputs(f"{tmp_path}/a", f"{tmp_path}/b", f"{tmp_path}/stop.txt")
    want = [("Cat", 1), ("cat", 2), ("dog", 1), ("fig", 2), ("mat", 1)]
    for job in (P.common_words, P.common_words_one_pass, P.common_words_staged):
        got = sorted(map(tuple, job(spark, "unused", output_dir=str(tmp_path / job.__name__), text=text).collect()))
        assert got == want
