"""The language of web pages from several kinds of evidence, joined by Bayes' rule.

* The text: its likelihood under a model of hashed n-grams for each language.
* The language that the markup declares, which is often missing or wrong. How far to
  trust it is measured: how often each code is declared on pages whose text speaks for
  each language.
* The address: the languages of the other pages of the same host. A host with few
  pages borrows from its registered domain, this from its address suffix (``de``,
  ``co.uk``) and this from all pages. These counts come from grouped sums.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import urls
from quire.llm.batches import measure_texts
from quire.llm.ngrams import BUCKETS, count_ngrams, features
from quire.llm.saved import look_up, saved
from quire.sources.tables import table

NGRAM_BYTES = (3,)
SMOOTHING = 0.5
PER_LANGUAGE = 5_000  # texts that the model of a language is fitted on, about, chosen by a hash of their keys
BORROWED = 5.0  # pages that the level above a host, domain or suffix counts for
UNKNOWN = "und"

# What is never closed reaches to the end of the page, as browsers have it. Each byte is thus passed only once.
NOT_TEXT = re.compile(
    rb"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I
)
DECLARED = re.compile(rb"<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-zA-Z]{2,3})\b", re.I)


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs``, and for each of them the log probability of every n-gram bucket."""
    known = docs.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{lang}`").alias("_lang")).where("_key is not null and _lang is not null")
    known = saved(known.groupBy("_key").agg(F.min("_lang").alias("_lang")), "texts-of-known-language")
    sizes = known.groupBy("_lang").agg(F.count(F.lit(1)).alias("n"))
    languages = sorted(row["_lang"] for row in sizes.collect())  # one row a language
    if not languages:
        return [UNKNOWN], np.zeros((1, BUCKETS), np.float32)
    texts = docs.select(F.col(f"`{key}`").alias("_id"), F.col(f"`{text}`").alias("text"))
    # All texts of a rare language, and an even share of those of a frequent one.
    drawn = F.pmod(F.xxhash64("_key"), F.lit(1 << 32)) * F.col("n") < F.lit(PER_LANGUAGE << 32).cast("double")
    sample = known.join(F.broadcast(sizes), "_lang").where(drawn).select("_key", "_lang")
    # About PER_LANGUAGE rows for each language are broadcast.
    texts = texts.join(F.broadcast(sample), F.col("_id") == F.col("_key"))
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    for language, bucket, n in count_ngrams(texts, "_lang", "text", _features).toLocalIterator():
        counts[languages.index(language), bucket] += n
    return languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _features(text: bytes):
    return features(text, NGRAM_BYTES)


def visible_text(markup: bytes) -> bytes:
    """A page's text without tags, comments, scripts and styles."""
    text = NOT_TEXT.sub(b" ", markup)
    return html.unescape(text.decode("utf-8", "replace")).encode("utf-8", "replace") if b"&" in text else text


def text_evidence(pages: DataFrame, keys: Sequence[str], markup: str, languages: list[str], model: np.ndarray) -> DataFrame:
    """``keys``, the ``declared`` language, and ``by_text``: the probability of each language by the text alone."""
    shared = pages.sparkSession.sparkContext.broadcast(np.ascontiguousarray(model.T))

    def measure(page: bytes) -> tuple:
        found = DECLARED.search(page)
        declared = found[1].decode().lower() if found else None
        likelihood = np.zeros(len(languages))
        for buckets in _features(visible_text(page)):
            likelihood += shared.value[buckets].sum(0, dtype=np.float64)
        # Each byte is part of several n-grams, which are no independent evidence.
        likelihood = (likelihood - likelihood.max()) / max(NGRAM_BYTES)
        chances = np.exp(likelihood)
        return declared if declared in languages else None, (chances / chances.sum()).tolist()

    def start() -> Callable[[list[bytes]], list[tuple]]:
        return lambda texts: [measure(t) for t in texts]

    return measure_texts(pages, keys, markup, "declared string, by_text array<double>", start)


def summed(chances: str, n: int) -> Column:
    """The sums, over a group of rows, of each of the ``n`` numbers in an array column."""
    return F.array(*(F.coalesce(F.sum(F.col(chances)[i]), F.lit(0.0)) for i in range(n)))


def smoothed(counts: Column, above: Column) -> Column:
    """Shares from expected counts, with :data:`BORROWED` more pages as in the level above."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b) + BORROWED
    return F.zip_with(counts, above, lambda n, share: (n + share * BORROWED) / total)


def host_priors(evidence: DataFrame, n: int) -> DataFrame:
    """For each host its ``n_pages``, the expected number of pages in each language, and the shares in the ``domain``."""
    hosts = evidence.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"), summed("by_text", n).alias("counts"))
    hosts = hosts.withColumns({"domain": urls.registered_domain(F.col("host")), "suffix": urls.suffix(F.col("host"))})
    hosts = saved(hosts, "host-languages")
    domains = hosts.groupBy("suffix", "domain").agg(summed("counts", n).alias("counts"))
    suffixes = domains.groupBy("suffix").agg(summed("counts", n).alias("counts"))
    overall = hosts.agg(summed("counts", n)).first()[0]
    everywhere = F.array(*(F.lit((c + 1) / (sum(overall) + n)) for c in overall))
    above = suffixes.select(F.col("suffix").alias("_suffix"), smoothed(F.col("counts"), everywhere).alias("above"))
    domains = domains.join(above, F.col("suffix") == F.col("_suffix"))
    above = domains.select(F.col("domain").alias("_domain"), smoothed(F.col("counts"), F.col("above")).alias("above"))
    return hosts.join(above, F.col("domain") == F.col("_domain")).select("host", "n_pages", "counts", "above")


def trust_in_declarations(evidence: DataFrame, languages: list[str]) -> Column:
    """For the ``declared`` code of a row, how likely it is declared on pages of each language."""
    n = len(languages)
    rows = evidence.groupBy("declared").agg(summed("by_text", n).alias("counts")).collect()  # one per language
    codes = [None, *languages]
    counts = np.ones((len(codes), n))
    for declared, found in rows:
        counts[codes.index(declared)] += found
    shares = counts / counts.sum(0)
    cases = F.lit(None)
    for code, share in zip(codes, shares.tolist()):
        cases = F.when(F.col("declared").eqNullSafe(F.lit(code)), F.array(*map(F.lit, share))).otherwise(cases)
    return cases


def identify_languages(
    pages: DataFrame, languages: list[str], model: np.ndarray, key: str = "page_id", url: str = "url", markup: str = "html"
) -> DataFrame:
    """The likeliest language of every row of ``pages``: ``key``, ``host``, ``declared``, ``by_text``, ``lang``, ``probability``.

    ``languages`` and ``model`` come from :func:`fit_languages`; ``by_text`` is the language
    that the text alone speaks for, and ``declared`` is null if missing or not among them.
    For a null or empty page the address decides; a null url belongs to the host without
    name. Of equally likely languages the first in the alphabet wins. Repeated rows each
    count as a page; an empty table gives an empty one; other columns don't matter.
    """
    rows = pages.select(F.col(f"`{key}`").alias("key"), urls.host(F.col(f"`{url}`")).alias("host"), F.col(f"`{markup}`").alias("page"))
    evidence = saved(text_evidence(rows, ["key", "host"], "page", languages, model), "text-evidence")
    trust = trust_in_declarations(evidence, languages)
    priors = saved(host_priors(evidence, len(languages)), "host-priors")
    total = priors.agg(F.sum("n_pages")).first()[0] or 0
    met = look_up(evidence, "host", priors, "host", "n_pages", total)
    # A page is no evidence for itself.
    others = F.zip_with("counts", "by_text", lambda all_, own: F.greatest(all_ - own, F.lit(0.0)))
    fused = F.zip_with("by_text", smoothed(others, F.col("above")), lambda a, b: a * b)
    met = met.withColumn("fused", F.zip_with(fused, trust, lambda a, b: a * b))
    best, names = F.array_max("fused"), F.array(*map(F.lit, languages))
    return met.select(
        F.col("key").alias(key),
        "host",
        "declared",
        F.element_at(names, F.array_position("by_text", F.array_max("by_text")).cast("int")).alias("by_text"),
        F.element_at(names, F.array_position("fused", best).cast("int")).alias("lang"),
        (best / F.aggregate("fused", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with models of the languages in which documents are labelled."""
    languages, model = fit_languages(table(spark, tables_dir, "documents"))
    return identify_languages(table(spark, tables_dir, "pages"), languages, model)
