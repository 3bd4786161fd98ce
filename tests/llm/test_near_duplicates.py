import random
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quire.llm.near_duplicates import (
    components,
    groups_that_meet,
    near_duplicates,
    one_set_per_class,
    packed,
    pair_neighbours,
    without_near_duplicates,
)
from tests.llm.rows import ODD_TEXTS, documents, split, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    found = split((text or "").translate(LOWER))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def find(parents, i):
    while parents[i] != i:
        i = parents[i]
    return i


def expected(texts):
    """The smallest number that each text reaches over links, by comparing all texts."""
    sets, parents = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(parents, i), find(parents, j)))
                parents[y] = x
    return [(len(s), find(parents, i)) for i, s in enumerate(sets)]


def edited(text, n, rng):
    text = list(text)
    for _ in range(n):
        text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
    return " ".join(text)


def corpus():
    """Made-up groups of copies with few and many edits, a hot group, and a passage that many texts share."""
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "ONE", "x y", "X  y"]
    for group in range(60):
        base = words(rng.randrange(20, 200), 100 + group)
        texts += [edited(base, rng.randrange(0, 9), rng) for _ in range(rng.randrange(1, 6))]
    hot, shared = words(200, 7), words(60, 8)
    texts += [edited(hot, rng.randrange(0, 7), rng) for _ in range(250)]
    texts += [" ".join(shared + words(100, 500 + i)) for i in range(100)]
    rng.shuffle(texts)
    return texts


def test_groups_equal_comparison_of_all_texts(spark):
    texts = corpus()
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(documents(spark, texts)).collect()}
    wanted = expected(texts)
    assert len({c for _, c in wanted}) > 150
    assert got == {i: (n, c, c == i) for i, (n, c) in enumerate(wanted)}


def test_pairs_among_texts_that_share_a_long_passage(spark):
    passage = words(210, 9, 10**6)  # 84 % of each text, which alone makes no two of them similar
    texts = []
    for pair in range(200):
        own = words(40, 1000 + pair, 10**6)
        texts += [" ".join(passage + own), " ".join(passage + own[: 6 + pair % 6] + words(34 - pair % 6, 5000 + pair, 10**6))]
    wanted = expected(texts)
    assert len({c for _, c in wanted}) == 200
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: c for i, (_, c) in enumerate(wanted)}


def pairs_in(bands, classes, rows_per_batch):
    table = pa.table({"band": pa.array(bands, pa.int64()), "class": pa.array(classes, pa.int64())})
    found = pa.Table.from_batches(pair_neighbours(iter(table.to_batches(rows_per_batch))))
    return set(zip(found.column("a").to_pylist(), found.column("b").to_pylist()))


def test_groups_cut_at_a_partition_border_are_marked():
    for size in (1, 2, 5, 8, 9, 30):
        for rows_per_batch in (1, 3, 100):
            group = list(range(size))
            before = pairs_in([1] * 3 + [2, 2] + [7] * size, [100, 101, 102, 103, 104, *group], rows_per_batch)
            after = pairs_in([7] * size + [8, 8, 9], [*group, 103, 104, 105], rows_per_batch)
            for found in (before, after):
                assert {(c, c) for c in group} <= found
                assert (103, 104) in found and (103, 103) not in found
    assert pairs_in([], [], 1) == set()


def test_texts_that_only_share_a_licence_do_not_meet(spark):
    rng = np.random.default_rng(4)
    licence = rng.integers(1 << 63, size=900, dtype=np.uint64)
    sizes = [1000] * 60 + [1190] * 60  # similarity 0.82 among the small ones, 0.70 between both kinds, 0.61 among the large ones
    own = [rng.integers(1 << 63, size=n - 900, dtype=np.uint64) for n in sizes]
    sets = [(i, i // 60 * (i - 59), bytearray(packed(np.unique(np.concatenate([licence, o]))))) for i, o in enumerate(own)]
    members = spark.createDataFrame(sets, "class bigint, root bigint, elements binary")
    assert groups_that_meet(members).count() == 0


def test_rows_that_stay(spark):
    texts = corpus()[:150]
    docs = documents(spark, texts).withColumns({"_word": F.lit(1), "row": F.lit("x"), "class": F.lit(0)})
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in expected(texts)})
    assert without_near_duplicates(docs.limit(0)).collect() == []


def test_null_and_repeated_keys(spark):
    text = " ".join(words(50, 3))
    rows = [(None, text), (5, text), (5, text), (5, "another text of five words"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, ((r["doc_id"], r["component_id"], r["kept"]) for r in got))) == sorted(
        map(str, [(None, 5, False), (5, 5, True), (5, 5, True), (5, 5, True), (None, None, True)])
    )


def test_one_set_is_kept_of_each_class(spark):
    sets = [(key, 7, b"same") for key in range(50)] + [(3, 7, b"same"), (None, 8, b"other"), (None, 8, b"other"), (60, 9, b"chance hit")]
    sets = spark.createDataFrame(sets, "key bigint, class bigint, elements binary")
    needed = spark.createDataFrame([(7, 3), (8, None)], "class bigint, first_key bigint")
    assert sorted((r["class"], bytes(r["elements"])) for r in one_set_per_class(sets, needed).collect()) == [(7, b"same"), (8, b"other")]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(-5, 2000)]
    got = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    groups = {}
    for row in got:
        groups.setdefault(row["root"], set()).add(row["class"])
    assert sorted(map(sorted, groups.values())) == [[-5, 2000], list(range(301)), list(range(1000, 1400))]
