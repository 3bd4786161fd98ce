import pytest
from pyspark.sql import functions as F

from quire.llm.mixing import mix, mixed, when_used
from tests.llm.rows import ODD_TEXTS, documents, split, words


def expected_targets(sizes):
    """Targets by sharing out again and again what sources at their limit leave."""
    weight = {s: [3, 1, 2][i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = {}, 1.5 * sum(sizes.values())
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = [s for s in rest if share[s] > 2 * sizes[s]]
        if not above:
            return full | share
        full |= {s: 2.0 * sizes[s] for s in above}


def test_targets_and_taken_words(spark):
    texts = ODD_TEXTS + [" ".join(words(i % 90, i)) for i in range(500)]
    docs = documents(spark, texts)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    rows = mix(docs).collect()
    sizes = {}
    for i, text in enumerate(texts):
        sizes[source[i]] = sizes.get(source[i], 0) + len(split(text))
    targets, taken = expected_targets(sizes), dict.fromkeys(sizes, 0)
    assert len(rows) == len(texts)
    for row in rows:
        i = row["doc_id"]
        assert (row["size"], row["source_size"]) == (len(split(texts[i])), sizes[source[i]])
        assert row["target"] == pytest.approx(targets[source[i]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert len(row["positions"]) == -(-row["taken"] // row["size"]) if row["size"] else row["positions"] == []
        taken[source[i]] += row["taken"]
    assert all(taken[s] == int(targets[s] + 1e-6) for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mix(docs.repartition(7)).collect()))


def test_rows_come_in_order_and_as_often_as_taken(spark):
    docs = documents(spark, [" ".join(words(40, i)) for i in range(200)]).withColumns({"position": F.lit(0), "row": F.lit("x")})
    uses = {r["doc_id"]: r["positions"] for r in mix(docs).collect()}
    rows = mixed(docs)
    assert rows.columns == docs.columns
    order = [r["doc_id"] for r in rows.collect()]
    wanted = sorted((p, i) for i, positions in uses.items() for p in positions)
    assert sorted(order) == sorted(i for _, i in wanted)
    starts = {i: min(p) for i, p in uses.items() if p}
    seen = [starts[i] for i in dict.fromkeys(order)]
    assert seen == sorted(seen)
    assert mixed(docs.limit(0)).collect() == []


def test_schedule_inverse(spark):
    for early, late in ((1.5, 0.5), (0.5, 1.5), (1.0, 1.0), (0.0, 2.0)):
        shares = spark.range(101).select((F.col("id") / 100).alias("share"))
        found = shares.select("share", when_used(F.col("share"), F.lit(early), F.lit(late)).alias("t")).collect()
        for share, t in found[1:]:
            assert (early * t + (late - early) * t * t / 2) / ((early + late) / 2) == pytest.approx(share)
