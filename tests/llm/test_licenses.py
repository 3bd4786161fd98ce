import re

import pytest
from pyspark.sql import functions as F

from quire.llm import licenses
from tests.llm.rows import ODD_TEXTS, documents, words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOTICE = ("own", " ".join(words(40, 3)))


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_scan(text):
    """Names of licences, found by comparing every place of a text with every phrase."""
    own = split(text)
    hits = [(i, label) for i in range(len(own)) for p, label in licenses.PHRASES.items() if own[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in hits]
    return len(own), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits}))


NAMES = [
    "MIT License",
    "mit license MIT-LICENSE mit_license, (Mit) License",
    "permit license; the mit licenses; mit x license",
    "Apache License. General Public License\nmit\n\nlicense   apache  license",
    "KK general public general public license",
    " ".join([*words(3000, 4), "GENERAL public LICENSE", *words(3000, 5), "mit license", "end"]),
]


def test_names_equal_a_plain_scan(spark):
    texts = [*ODD_TEXTS, *NAMES]
    docs = documents(spark, texts).withColumns({"_row": F.lit(1), "words": F.lit("x"), "hash": F.lit(2), "label": F.lit(None)})
    got = {r["doc_id"]: tuple(r)[1:6] for r in licenses.with_labels(licenses.scan_licenses(docs)).collect()}
    assert got == {i: plain_scan(text) for i, text in enumerate(texts)}


def test_quoted_notices(spark):
    label, notice = NOTICE
    own = notice.split()
    texts = [
        notice,
        " ".join([*words(20, 7), *own, *words(9, 8), *own]),
        " ".join([*own[:20], "one", "more", *own[20:]]),  # added words move the rest to another diagonal
        " ".join([*own[:15], *own[16:]]),
        " ".join(own[:20]),  # half of it
        " ".join(reversed(own)),
        None,
    ]
    found = licenses.scan_licenses(documents(spark, texts), notices=[NOTICE])
    spans = {r["doc_id"]: [(s["label"], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert spans == {
        0: [(label, 0, 39)],
        1: [(label, 20, 59), (label, 69, 108)],
        2: [(label, 0, 41)],
        3: [(label, 0, 38)],
        4: [],
        5: [],
        6: [],
    }
    scores = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.with_labels(found).collect()}
    assert scores[0] == ("own", 1.0) and scores[4] == ("", 0.0)
    assert scores[2] == ("own", pytest.approx(36 / 38))


def test_usual_notices_are_found_whole(spark):
    texts = [f"Before it. {text} After it." for _, text in licenses.NOTICES]
    for row in licenses.with_labels(licenses.scan_licenses(documents(spark, texts))).collect():
        assert licenses.NOTICES[row["doc_id"]][0] in row["labels"].split(",") and row["score"] == 1.0


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["mit license", None])
    got = licenses.scan_licenses(docs.unionAll(docs)).collect()
    assert sorted((r["doc_id"], r["n_base"]) for r in got) == [(0, 1), (0, 1), (1, 0), (1, 0)]
    assert licenses.scan_licenses(docs.limit(0)).collect() == []
