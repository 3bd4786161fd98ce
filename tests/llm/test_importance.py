import random

from pyspark.sql import functions as F

from quire.llm.importance import classify, kth_largest, of_good_quality
from tests.llm.rows import ODD_TEXTS, documents, words


def corpus(n):
    """Made-up prose, of which every fourth text is deliberately spoilt with signs."""
    rng = random.Random(4)
    texts = []
    for i in range(n):
        text = words(rng.randrange(20, 200), i, 300)
        texts.append(" ".join(w + rng.choice(["$$$", "%%%", "***"]) for w in text) if i % 4 == 0 else " ".join(text))
    return texts


def labels(spark, ids):
    rows = [(i, i % 4 != 0) for i in ids] + [(None, True), (3, None), (10**9, True)]
    return spark.createDataFrame(rows, "doc_id bigint, target boolean")


def test_held_out_documents(spark):
    docs = documents(spark, corpus(400))
    got = classify(docs, labels(spark, range(200))).where("doc_id >= 200").collect()
    good = [r["kept"] for r in got if r["doc_id"] % 4]
    bad = [r["kept"] for r in got if r["doc_id"] % 4 == 0]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.03


def test_junk_of_a_kind_without_labels(spark):
    rng = random.Random(5)
    junk = ["".join(rng.choices("#@^~|{}[]<>=+&", k=3000)) for _ in range(20)]  # made up, deliberately no text
    docs = documents(spark, corpus(400) + junk)
    got = {r["doc_id"]: r["kept"] for r in classify(docs, labels(spark, range(200))).collect()}
    assert not any(got[i] for i in range(400, 420))
    assert sum(got[i] for i in range(400) if i % 4) > 290


def test_kept_rows_keep_all_columns_and_odd_rows_are_judged(spark):
    docs = documents(spark, corpus(100) + ODD_TEXTS).withColumns({"row": F.lit(1), "kept": F.lit("x"), "log_weight": F.lit(2)})
    target = labels(spark, range(100))
    verdicts = {r["doc_id"]: r["kept"] for r in classify(docs, target).collect()}
    assert len(verdicts) == 100 + len(ODD_TEXTS)
    kept = of_good_quality(docs, target)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, k in verdicts.items() if k}


def test_without_labels_or_rows(spark):
    docs = documents(spark)
    assert all(r["kept"] is not None for r in classify(docs, labels(spark, []).limit(0)).collect())
    assert classify(docs.limit(0), labels(spark, range(5))).collect() == []


def test_kth_largest_with_ties(spark):
    rng = random.Random(1)
    values = [rng.gauss(0, 1e6) for _ in range(3000)] + [7.5] * 500 + [1e-300, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values, reverse=True)
    for k in (1, 2, 1500, 1700, 2200, len(values)):
        assert kth_largest(rows, "v", k) == ordered[k - 1]
