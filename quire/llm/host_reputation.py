"""URL filtering by rules and by the reputation of hosts.

Rules decide about the pages they fit, and these pages are the labelled outcomes
from which all other pages are judged. A host's share of allowed pages is shrunk
towards that of its registered domain, which is shrunk towards that of its address
suffix, and this towards the overall share: each level is the beta prior of the one
below, with a strength estimated from how much the groups of that level differ.
A page is blocked if even the upper bound of its host's share is low, so hosts
of which little is known stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import urls
from quire.llm.saved import look_up, saved
from quire.sources.tables import table

# Verdict, host and start of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
LEAST_SHARE = 0.5  # of allowed pages, below which a host's pages are blocked
DEVIATIONS = 1.645  # standard deviations from the mean to the upper bound: 95 %
# Limits of a prior's strength, in pages.
WEAKEST, STRONGEST = 2.0, 1000.0


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule for the host or a domain above it that the path starts with, as ``verdict`` and ``rule``."""
    fits = [
        F.when(
            ((host == of) | host.endswith(f".{of}")) & path.startswith(start),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(of + start).alias("rule")),
        )
        for verdict, of, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    nothing = F.lit(None).cast("struct<verdict:string,rule:string>")
    return F.coalesce(*fits, nothing)


def prior_strength(groups: DataFrame, good: str, n: str, expected: str) -> float:
    """How many pages a prior counts for, by moments: the less the groups differ from what is expected, the more."""
    p, size = F.col(expected), F.col(n)
    chance = p * (1 - p)
    sums = groups.where(size > 1).agg(
        F.sum(size * (F.col(good) / size - p) ** 2).alias("spread"), F.sum(chance).alias("chance"), F.sum((size - 1) * chance).alias("room")
    )
    row = sums.first()
    if not row["room"]:
        return WEAKEST
    likeness = (row["spread"] - row["chance"]) / row["room"]  # correlation of two pages of one group
    return min(STRONGEST, max(WEAKEST, 1 / likeness - 1)) if likeness > 0 else STRONGEST


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """The posterior share of good pages of every host.

    ``outcomes`` has one row per host: ``host``, and its numbers of ``good`` and of
    ``labelled`` pages. Added are the ``reputation``, the posterior mean, and its upper bound
    ``best_case``. Without any labelled page, nothing speaks against a host.
    """
    hosts = outcomes.withColumns({"domain": urls.registered_domain(F.col("host")), "suffix": urls.suffix(F.col("host"))})
    total = hosts.agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")).first()
    overall = (total["good"] + 1) / (total["labelled"] + 1) if total["labelled"] else 1.0
    # Each level is a sum of the one below.
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))

    def shrunk(groups: DataFrame, expected: str) -> DataFrame:
        strength = prior_strength(groups, "good", "labelled", expected)
        weight = F.col("labelled") + strength
        return groups.withColumns({"mean": (F.col("good") + F.col(expected) * strength) / weight, "weight": weight})

    of_suffixes = shrunk(suffixes.withColumn("expected", F.lit(min(overall, 1.0))), "expected")
    above = of_suffixes.select(F.col("suffix").alias("_suffix"), F.col("mean").alias("expected"))
    of_domains = shrunk(domains.join(above, F.col("suffix") == F.col("_suffix")), "expected")
    above = of_domains.select(F.col("domain").alias("_domain"), F.col("mean").alias("expected"))
    of_hosts = shrunk(hosts.join(above, F.col("domain") == F.col("_domain")), "expected")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    best_case = F.least(F.col("mean") + DEVIATIONS * deviation, F.lit(1.0))
    return of_hosts.select(*outcomes.columns, F.col("mean").alias("reputation"), best_case.alias("best_case"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """A verdict for every row of ``pages``: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``reputation``.

    The longest rule that fits decides; ``rule`` is null where none does, and there the
    host's reputation decides. A null url, or one without ``://``, has an empty host and
    an empty path and counts as a page of the host without name. Repeated rows are
    judged alike and each count as a page; an empty table gives an empty one, and other
    columns don't matter. ``rules`` become part of the query: a few hundred at most.
    """
    address = F.col(f"`{url}`")
    parts = pages.select(F.col(f"`{key}`").alias("_key"), urls.host(address).alias("host"), urls.path(address).alias("path"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    outcomes = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count("fit").alias("labelled"),
        F.count(F.when(F.col("fit.verdict") == "allow", 1)).alias("good"),
    )
    outcomes = saved(outcomes, "host-outcomes")
    n_pages = outcomes.agg(F.sum("n_pages")).first()[0] or 0
    facts = host_reputations(outcomes).select("host", "n_pages", "reputation", "best_case")
    met = look_up(judged, "host", saved(facts, "host-reputations"), "host", "n_pages", n_pages)
    by_host = F.when(F.col("best_case") < LEAST_SHARE, "block").otherwise("allow")
    return met.select(
        F.col("_key").alias(key),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_host).alias("verdict"),
        "reputation",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(table(spark, tables_dir, "pages"))
