"""Verdicts on made-up urls: parsing and rules against Python strings, reputation against numpy."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailcast.llm import url_filter

SCHEMA = "page_id bigint, url string, bad boolean, host string, _host string"
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.example.com", "/de/x", "allow")]
URLS = [
    None, "", "no scheme", "http://", "https://A.Example.NET/en/1?x#y", "https://example.net/EN/1", "http://net", "http://net/", "x://y.net?/en/",
    "http://a.b.example.com/de/", "http://badexample.com/de/", "http://www.org/fr/a://b.net/", "http://ÄB.org/fr#/", "http://a.example.com/de/x1",
    "http://example.com\n/de/", "a\nb://q.net/\n/c?d", "http://u:p@h.net:80/", "http://.net/", "http://a.example.com/de/X",
]


def parse(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest).group()
    return re.sub("[A-Z]", lambda m: m.group().lower(), host), re.match(r"[^?#]*", rest[len(host) :]).group()


def test_rules_fit_hosts_and_paths(spark):
    pages = spark.createDataFrame([(i, u, None, "x", "y") for i, u in enumerate([*URLS, URLS[4]])], SCHEMA)
    got = url_filter.judge_urls(pages, url_filter.rule_table(spark, RULES), F.col("bad"))
    assert got.columns == ["page_id", "url", "bad", "_host", *url_filter.ADDED]
    got = got.collect()
    assert len(got) == len(URLS) + 1
    for r in got:
        host, path = parse(r.url)
        fitting = [x for x in RULES if (host == x[0] or host.endswith("." + x[0])) and path.startswith(x[1])]
        best = max(fitting, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best[0] + best[1]), r.url
        assert r.verdict == (best[2] if best else "allow"), "without known pages nothing is blocked but by rules"


@pytest.mark.parametrize(
    "host, domain, suffix",
    [
        ("a.b.example.com", "example.com", "com"), ("a.b.co.uk:80", "b.co.uk", "co.uk"), ("b.de", "b.de", "de"), ("co.uk", "co.uk", "co.uk"),
        ("u@x.org.", "x.org", "org"), ("10.0.0.1:8080", "10.0.0.1", ""), ("localhost", "localhost", "localhost"), ("", "", ""),
    ],
)
def test_domains(spark, host, domain, suffix):
    assert tuple(spark.range(1).select(*url_filter.domain_and_suffix(F.lit(host))).first()) == (domain, suffix)


def test_chance_is_that_of_a_beta_distribution(spark):
    shapes = [(0.5, 0.5), (3.0, 1.0), (1.0, 3.0), (40.0, 35.0), (0.1, 20.0), (1e6, 0.9e6)]
    got = spark.createDataFrame(shapes, "_a double, _b double").select("_a", "_b", url_filter._chance_above(0.5)).collect()
    r = np.random.default_rng(1)
    for a, b, chance in got:
        assert abs(chance - (r.beta(a, b, 400_000) > 0.5).mean()) < 0.01, (a, b)


def test_reputation_needs_evidence_and_passes_down(spark):
    pages = []
    add = lambda host, n, bad: pages.extend((len(pages) + i, f"http://{host}/{i}", None if bad is None else i < bad, "h", "h") for i in range(n))
    for i in range(40):
        add(f"www.fine{i}.com", 12, i % 3)
    add("www.farm.com", 40, 40)
    add("one.unlucky.com", 1, 1)
    add("hot.big.com", 900, 30)
    for i in range(30):
        add(f"s{i}.spammers.org", 6, 6)
    add("new.spammers.org", 2, None)
    add("new.fine1.com", 2, None)
    df = spark.createDataFrame(pages, SCHEMA)
    got = url_filter.judge_urls(df, url_filter.rule_table(spark, [("x", "/", "block")]), F.col("bad"))
    assert got.count() == len(pages)
    verdicts = {r.host: r.verdict for r in got.select("host", "verdict").distinct().collect()}
    blocked = {h for h, v in verdicts.items() if v == "block"}
    assert blocked == {"www.farm.com", "new.spammers.org", *(f"s{i}.spammers.org" for i in range(30))}
    assert url_filter.judge_urls(df.limit(0), url_filter.rule_table(spark, RULES), F.col("bad")).count() == 0
