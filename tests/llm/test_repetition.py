from collections import Counter

from quire.llm.repetition import repetition
from tests.llm.rows import ODD_TEXTS, documents, split, words


def expected(text):
    found = split(text)
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    counts = Counter(windows)
    inside = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if split(line)]
    failed = len(found) < 10 or 100 * len(inside) > 20 * len(found)
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(inside), failed


def test_measures_equal_plain_counts(spark):
    passage = words(40, 5)
    texts = [*ODD_TEXTS, " ".join([*passage, "between", *passage]), " ".join(words(300, 6) + passage[:8] + words(200, 7) + passage[:8])]
    got = {r["doc_id"]: r for r in repetition(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        row = got[i]
        assert tuple(row[1:6]) + (row["base_failed"],) == expected(text), i
        assert not (row["base_failed"] and row["kept"])


def test_repeated_passages_are_rejected_and_prose_is_kept(spark):
    passage = " ".join(words(60, 5))
    lines = "\n".join([" ".join(words(12, 8))] * 4 + [" ".join(words(12, s)) for s in range(20, 26)])
    rows = repetition(documents(spark, [" ".join(words(400, 9)), f"{passage} {passage}", lines])).collect()
    assert [r["kept"] for r in sorted(rows)] == [True, False, False]


def test_empty_table(spark):
    assert repetition(documents(spark).limit(0)).collect() == []
