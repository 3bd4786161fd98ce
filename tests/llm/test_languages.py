import random
import time

import pytest

from quire.llm.languages import UNKNOWN, fit_languages, identify_languages, visible_text

SYLLABLES = {"aa": ["ka", "lo", "mi", "ra"], "bb": ["sch", "un", "ge", "tz"], "cc": ["eau", "ou", "que", "oi"]}


def prose(lang, n, seed):
    """Text in one of three made-up languages."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def models(spark):
    rows = [(i, prose(lang, 80, i), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    return fit_languages(spark.createDataFrame([*rows, (None, "x", "aa"), (99, None, None)], "doc_id bigint, text string, lang string"))


def page(lang, text):
    return f"<html{f' lang={lang}' if lang else ''}><script>var aa = 1;</script><p class='x'>{text}</p></html>"


def test_evidence_is_fused(spark):
    languages, model = models(spark)
    assert languages == ["aa", "bb", "cc"]
    rows = [(i, f"http://www.one.bb/{i}", page("bb", prose("bb", 50, i))) for i in range(30)]
    rows += [(i, f"http://two.com/{i}", page("aa", prose("aa", 50, i))) for i in range(30, 60)]
    rows += [
        (60, "http://two.com/x", page("aa", prose("cc", 50, 1))),  # the text outweighs a wrong declaration
        (61, "http://www.one.bb/y", page(None, "")),  # only the host speaks
        (62, "http://new.bb/", None),  # only the suffix speaks
        (63, None, page("cc", prose("cc", 9, 2))),
        (63, None, page("cc", prose("cc", 9, 2))),
        (None, "http://two.com/z", page(None, "")),
    ]
    got = identify_languages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), languages, model).collect()
    by_id = {r["page_id"]: r for r in got}
    assert len(got) == len(rows)
    assert all(by_id[i]["lang"] == ("bb" if i < 30 else "aa") for i in range(60))
    assert [by_id[i]["lang"] for i in (60, 61, 62, 63, None)] == ["cc", "bb", "bb", "cc", "aa"]
    assert all(0 < r["probability"] <= 1 for r in got)


def test_rare_languages_beside_a_dominant_one(spark):
    rare = [(-i, f"text {i}", f"r{i:03}") for i in range(1, 121)]
    docs = spark.range(60_000).selectExpr("id as doc_id", "'some text' as text", "'aa' as lang")
    languages, model = fit_languages(docs.unionAll(spark.createDataFrame(rare, docs.schema)))
    assert languages == ["aa", *(lang for _, _, lang in rare)]
    assert all(len(set(row.tolist())) > 1 for row in model)  # each has seen text


def test_nothing_known(spark):
    languages, model = fit_languages(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    pages = spark.createDataFrame([(1, "http://a.b/", "<p>x</p>")], "page_id bigint, url string, html string")
    assert [r["lang"] for r in identify_languages(pages, languages, model).collect()] == [UNKNOWN]
    assert identify_languages(pages.limit(0), languages, model).collect() == []


@pytest.mark.parametrize("opening", [b"<!-- ", b"<script> ", b"<b ", b"< ", b"<!-- <style> "])
def test_a_long_page_of_unclosed_markup(opening):
    started = time.process_time()
    visible_text(b"<p>before</p>" + opening * (1_000_000 // len(opening)))
    assert time.process_time() - started < 2


def test_unclosed_markup_hides_the_rest():
    assert visible_text(b"a<!-- b --> c <i>d</i> 1 < 2 <script>x</script>e<style> f").split() == [b"a", b"c", b"d", b"1", b"<", b"2", b"e"]
