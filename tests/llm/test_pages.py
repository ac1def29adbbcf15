"""Site boilerplate and host reputation against plain Python versions.

All sites, pages and outcomes are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import sqrt

import pytest

from meterflow.llm import line_dedup, url_filter

PAGES = "page_id long, url string, html string, host string, lines string, n long"


@pytest.mark.parametrize("most_share", [0.2, 0.5])
def test_lines_repeated_on_a_site(spark, most_share):
    rng = random.Random(3)
    sites = ["a.example", "a.example", "a.example", "b.example", "c.example", ""]

    def lines() -> list[str]:
        return ["menu"] * (rng.random() < 0.7) + [f"line {min(rng.randrange(40), rng.randrange(40))}" for _ in range(rng.randrange(9))]

    pages = [(i, rng.choice(sites), lines()) for i in range(120)]
    pages += pages[:3] + [(None, "b.example", ["line 1", "line 1"])]
    rows = [(i, f"http://{s}/p" if s else "no address", "".join(f"<p> {x} </p>" for x in lines), "x", "y", 1) for i, s, lines in pages]
    rows += [(500, None, None, None, None, None), (501, "http://a.example/", None, None, None, None)]

    totals, held = Counter(s for _, s, _ in pages), Counter((s, x) for _, s, lines in pages for x in set(lines))
    totals["a.example"] += 1
    expected = Counter({(500, "", 0, 0, ""): 1, (501, "a.example", 0, 0, ""): 1})
    for i, s, lines in pages:
        kept = [x for x in lines if not s or held[s, x] == 1 or held[s, x] <= totals[s] * most_share]
        expected[i, s, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, PAGES), most_share=most_share)
    assert Counter(tuple(r) for r in found.collect()) == expected
    assert any(dropped for _, _, _, dropped, _ in expected)


def _shares(outcomes: dict[str, list[int]]) -> dict[str, tuple[float, float]]:
    """Bad share and its lower bound per host, level by level."""
    def groups(level: int):
        out = defaultdict(lambda: [0, 0])
        for host, bad in outcomes.items():
            out[".".join(host.split(".")[-level:])][0] += len(bad)
            out[".".join(host.split(".")[-level:])][1] += sum(bad)
        return out

    judged, bad = (sum(f(b) for b in outcomes.values()) for f in (len, sum))
    shares, above = {"": (bad + 0.5) / (judged + 1)}, 0
    for level in (1, 2, 3):
        members = groups(level)
        prior = {m: shares[".".join(m.split(".")[-above:]) if above else ""] for m in members}
        excess = sum((b - n * prior[m]) ** 2 - n * prior[m] * (1 - prior[m]) for m, (n, b) in members.items())
        pairs = sum(n * (n - 1) * prior[m] * (1 - prior[m]) for m, (n, b) in members.items())
        alike = min(0.9, max(0.001, excess / pairs))
        pull, above = (1 - alike) / alike, level
        shares = {m: (b + prior[m] * pull) / (n + pull) for m, (n, b) in members.items()}
        weights = {m: n + pull for m, (n, b) in members.items()}
    return {m: (s, max(0.0, s - url_filter.DEVIATIONS * sqrt(s * (1 - s) / (weights[m] + 1)))) for m, s in shares.items()}


def test_reputation_of_hosts(spark):
    rng = random.Random(8)
    outcomes = {}
    for suffix, rate in (("net", 0.1), ("info", 0.6)):
        for domain in range(6):
            own = min(1.0, max(0.0, rate + rng.uniform(-0.3, 0.3)))
            for host in range(4):
                outcomes[f"h{host}.d{domain}.{suffix}"] = [int(rng.random() < own) for _ in range(rng.choice([0, 1, 5, 60]))]
    urls = spark.createDataFrame([(f"https://{h}/x", bool(b)) for h, bad in outcomes.items() for b in bad] + [("http://h0.d0.net/", None)], "url string, bad boolean")
    pages = spark.createDataFrame([(i, f"https://{h.upper()}/Page?q", "x") for i, h in enumerate(outcomes)], "page_id long, url string, bad string")
    found = url_filter.judge_urls(pages, urls).collect()
    expected = _shares(outcomes)
    assert {r.host: (r.bad_share, r.bad_at_least) for r in found} == {h: pytest.approx(s) for h, s in expected.items()}
    assert {r.host for r in found if r.verdict == "block"} == {h for h, (_, least) in expected.items() if least > url_filter.MOST_BAD}
    assert {r.verdict for r in found} == {"allow", "block"} and all(r.path == "/Page" and r.rule is None for r in found)


def test_no_pages(spark):
    pages = spark.createDataFrame([], PAGES)
    assert line_dedup.drop_repeated_lines(pages).collect() == []
    assert url_filter.judge_urls(pages, spark.createDataFrame([], "url string, bad boolean")).collect() == []
