import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quire.llm import periodic_runs as pr
from tests.llm.rows import ODD_TEXTS, documents, split, words


def plain_runs(text, min_length=6, min_exponent=4):
    """Every stretch of equal words one period apart, found by comparing the text with itself."""
    found = {}
    for period in range(1, len(text) // min_exponent + 1):
        start = 0
        for at in range(period, len(text) + 1):
            if at == len(text) or text[at] != text[at - period]:
                if at - start >= max(min_length, min_exponent * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(5)
    made = [t for t in ODD_TEXTS if t is None or len(t) < 20_000]
    for n in range(400):
        made.append(" ".join(rng.choice("ab" if n % 2 else "abc") for _ in range(rng.randrange(60))))
    for n in range(60):
        phrase = words(rng.randrange(1, 9), n, 3)
        made.append(" ".join([*words(n % 4, n), *phrase * rng.randrange(3, 9), *phrase[: n % 3], *words(3, n), *phrase * 5]))
    return [*made, "a " * 3000, " ".join(words(700, 8) * 5), " ".join([*words(50, 9), "tail"] * 90)]


@pytest.mark.parametrize("least", [(6, 4), (3, 3), (12, 3)])
def test_runs_equal_a_plain_search(least):
    made = [[w.encode() for w in split(text)] for text in texts() if text is None or len(text) < 4000]
    assert pr.runs_of_texts(made, *least) == [plain_runs(text, *least) for text in made]


def test_digests_of_a_table(spark):
    made = texts()
    docs = documents(spark, made).withColumns({"runs": F.lit(1), "start": F.lit("x"), "collapsed": F.lit(None)})
    got = {r["doc_id"]: r for r in pr.with_digests(pr.periodic_runs(docs)).collect()}
    assert len(got) == len(made)
    for i, text in enumerate(made):
        own = split(text)
        runs = plain_runs(own)
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        kept = " ".join(w for at, w in enumerate(own) if at not in dropped)
        assert tuple(got[i])[1:] == (
            len(runs), start, length, period, length and 1000 * length // period,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest(),
        )


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["x y " * 9, None])
    assert pr.periodic_runs(docs.unionAll(docs)).count() == 4
    assert pr.periodic_runs(docs.limit(0)).collect() == []


def test_a_long_repetitive_text():
    text = [b"same", b"line"] * 100_000 + [b"end"] + [b"w%d" % (i % 30_000) for i in range(150_000)]
    assert pr.runs_of_texts([text]) == [[(0, 200_000, 2), (200_001, 150_000, 30_000)]]
