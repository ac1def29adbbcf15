"""Filtering web addresses by rules and by the reputation of their host.

Rules decide first: each names a host (with all its subdomains) and the start
of a path, and the longest that fits wins.  All other addresses are judged by
their host's reputation, learned from pages whose outcome (good or bad) is
known.  A host with few such pages says little by itself, so its share of bad
pages is shrunk towards that of its registered domain, the domain's towards
that of its suffix, and the suffix's towards the overall share.  The pull of
each level (a beta prior) is estimated from how much its members differ.  A
host is blocked when even the lower bound of its share of bad pages is above
a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import stored, table
from meterflow.llm.web import host_suffix, registered_domain, url_host, url_path


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: A host is blocked when its share of bad pages is surely above this.
MOST_BAD = 0.35
#: Standard deviations between the estimate and its bound (90 % one-sided).
DEVIATIONS = 1.28
LEVELS = ("suffix", "domain", "host")


def fitting_rule(rules: Sequence[Rule], host: str = "host", path: str = "path") -> Column:
    """A struct of the longest rule that fits and its verdict, or NULL."""
    longest_first = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    return F.coalesce(
        F.lit(None).cast("struct<rule: string, verdict: string>"),
        *(
            F.when(
                ((F.col(host) == r.host) | F.endswith(F.col(host), F.lit("." + r.host))) & F.startswith(F.col(path), F.lit(r.path)),
                F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
            )
            for r in longest_first
        ),
    )


def host_reputation(hosts: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Estimated share of bad pages per host, with its lower bound.

    ``hosts`` has one row per ``host`` with its ``judged`` and ``bad`` pages;
    both may be 0.  Returns ``host``, ``bad_share`` and ``bad_at_least``.
    """
    named = hosts.withColumn("suffix", host_suffix("host")).withColumn("domain", registered_domain("host"))
    overall = named.agg(F.sum("judged").alias("judged"), F.sum("bad").alias("bad")).first()
    # Half a page of each outcome keeps the overall share off 0 and 1.
    share = F.lit(((overall.bad or 0) + 0.5) / ((overall.judged or 0) + 1.0))
    above, keys = None, []
    for level in LEVELS:
        keys = [*keys, level]
        members = named.groupBy(*keys).agg(F.sum("judged").alias("judged"), F.sum("bad").alias("bad"))
        members = members.withColumn("prior", share) if above is None else members.join(above, keys[:-1])
        chance = F.col("prior") * (1 - F.col("prior"))
        # How much members differ beyond chance, as a correlation in (0, 1).
        excess, pairs = members.agg(
            F.sum((F.col("bad") - F.col("judged") * F.col("prior")) ** 2 - F.col("judged") * chance),
            F.sum(F.col("judged") * (F.col("judged") - 1) * chance),
        ).first()
        alike = min(0.9, max(0.001, (excess or 0.0) / pairs if pairs else 0.0))
        pull = (1 - alike) / alike
        weight = F.col("judged") + pull
        members = members.withColumn("share", (F.col("bad") + F.col("prior") * pull) / weight).withColumn("weight", weight)
        above = members.select(*keys, F.col("share").alias("prior"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return members.select(
        "host", F.col("share").alias("bad_share"), F.greatest(F.lit(0.0), F.col("share") - deviations * spread).alias("bad_at_least")
    )


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES, most_bad: float = MOST_BAD, deviations: float = DEVIATIONS
) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, the ``rule`` that
    decided (or NULL), the ``verdict`` (allow or block), ``bad_share`` and
    ``bad_at_least`` of the host.

    ``outcomes`` has ``url`` and ``bad`` of pages with a known outcome.  A NULL
    url or one without ``://`` has an empty host and path, and is judged like
    a host without any known page.
    """
    known = outcomes.where("bad is not null").select(url_host().alias("host"), F.lit(1).alias("judged"), F.col("bad").cast("int").alias("bad"))
    parts = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    hosts = (
        parts.select("host", F.lit(0).alias("judged"), F.lit(0).alias("bad"))
        .unionByName(known)
        .groupBy("host")
        .agg(F.sum("judged").alias("judged"), F.sum("bad").alias("bad"))
    )
    by_host = F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")
    return (
        parts.join(host_reputation(stored(hosts, "hosts"), deviations), "host")
        .withColumn("fits", fitting_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            "fits.rule",
            F.coalesce("fits.verdict", by_host).alias("verdict"),
            "bad_share",
            "bad_at_least",
        )
    )


def pages_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed.

    The outcome of a page is known when the number at the end of its path is
    that of a labelled document: it is bad if the document is toxic or of low
    quality.
    """
    pages = table(spark, folder, "pages")
    number = F.regexp_extract(url_path(), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    numbered = pages.select("url", number.try_cast("long").alias("doc_id"))
    outcomes = numbered.join(table(spark, folder, "labels"), "doc_id").select("url", bad)
    return judge_urls(pages, outcomes)
