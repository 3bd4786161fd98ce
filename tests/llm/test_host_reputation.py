from quire.llm.host_reputation import judge_urls

SCHEMA = "page_id bigint, url string"
FIXED = [
    ("https://Blog.Example.ORG/en/1?x=/es/", "blog.example.org", "/en/1", "example.org/en/1", "block"),
    ("http://example.org/es/a#b", "example.org", "/es/a", "example.org/es/", "block"),
    ("http://myexample.org/es/a", "myexample.org", "/es/a", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://a.com/fr/http://b.org/", "a.com", "/fr/http://b.org/", "com/fr/", "allow"),
    ("x://a.com/de/", "a.com", "/de/", "com/de/", "block"),
    ("//a.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, row[0]) for i, row in enumerate(FIXED)], SCHEMA)
    got = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(pages).collect()}
    assert got == {i: row[1:] for i, row in enumerate(FIXED)}


def test_reputation_decides_where_no_rule_fits(spark):
    urls = [f"http://bad.one.com/de/{i}" for i in range(60)] + [f"http://good.two.com/fr/{i}" for i in range(60)]
    urls += [f"http://site{i}.net/{i}" for i in range(5)]
    urls += ["http://bad.one.com/it/", "http://good.two.com/it/", "http://new.one.com/it/", "http://other.net/"]
    rows = [(i, url) for i, url in enumerate(urls)] * 2
    verdicts = {r["host"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, SCHEMA)).where("rule is null").collect()}
    assert verdicts["bad.one.com"] == "block"
    assert verdicts["good.two.com"] == verdicts["other.net"] == "allow"


def test_empty_table_and_no_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (None, "http://a.net/")], SCHEMA)
    assert [r["verdict"] for r in judge_urls(pages).collect()] == ["allow"] * 2
    assert judge_urls(pages.limit(0)).collect() == []
