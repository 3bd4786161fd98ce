import hashlib
import re

from pyspark.sql import functions as F

from quire.llm import exact_duplicates as ed
from tests.llm.rows import ODD_TEXTS, documents, words


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def corpus():
    return [*ODD_TEXTS, "a  b\nc", *(" ".join(words(9, i % 150)) for i in range(400)), *["hot  copy", "hot copy"] * 300, "a b c", ""]


def test_groups_equal_plain_grouping(spark):
    texts = corpus()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(normal(text), []).append(i)
    got = {r["doc_id"]: tuple(r)[1:] for r in ed.exact_duplicates(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        same = groups[normal(text)]
        assert got[i] == (same[0], len(same), i == same[0], hashlib.sha256(normal(text).encode()).hexdigest())
    assert len(got) == len(texts)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    docs = documents(spark, corpus())
    before = sorted(ed.exact_duplicates(docs).collect())
    monkeypatch.setattr(ed, "MAX_WORDS", 2)
    assert sorted(ed.exact_duplicates(docs).collect()) == before


def test_rows_that_stay(spark):
    docs = documents(spark, corpus()).withColumns({"digest": F.lit("x"), "row": F.lit(1), "_word": F.lit(2), "suspect": F.lit(True)})
    kept = ed.without_exact_duplicates(docs.unionAll(docs))
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in kept.collect())
    assert ids == sorted(r["doc_id"] for r in ed.exact_duplicates(docs).where("kept").collect())
    assert ed.without_exact_duplicates(docs.limit(0)).collect() == []


def test_null_keys(spark):
    rows = [(None, "a"), (2, "a"), (None, "b")]
    got = ed.exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got} == {
        (None, 2, 2, False),
        (2, 2, 2, True),
        (None, None, 1, True),
    }
