"""Filtering pages by their address: listed rules first, then the reputation of the host.

Some pages are known to be bad or fine. A host's share of bad pages says little if
only a few are known, so it is pulled towards the share of its registered
domain, and that one towards the share of the domain's suffix. How strongly depends on how much
hosts of one domain (domains of one suffix) differ over the whole table: this is the
precision of a beta distribution, found by the method of moments. The result is a
beta distribution of each host's share of bad pages, and a host is blocked when that
share is above the limit almost surely.

Pages are counted per host before anything is shuffled, so a host with a third of all pages
is one row per task. Everything is DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm.tables import packed_row, saved, unpacked_row
from retailcast.operators.joins import join_small

#: A host is blocked if more than this share of its pages is bad ...
LIMIT = 0.5
#: ... with at least this probability.
CERTAINTY = 0.95
#: Fewest and most pages that the share of the parent counts for.
STRENGTH = (0.1, 1_000.0)
#: Steps in which the beta distribution is added up.
STEPS = 256
#: Second-level names that belong to the suffix under a country's domain, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Largest table of hosts or rules that is broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 100_000

ADDED = ("host", "path", "rule", "verdict", "bad_chance")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case, and what follows up to ``?`` or ``#``. Both are empty for a null or a url without ``://``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain and its suffix (``b.co.uk`` and ``co.uk`` for ``a.b.co.uk:80``).

    A host without a dot is its own domain and suffix; a numeric address is a domain without suffix.
    """
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$|\.$", "")
    last = lambda n: F.substring_index(name, ".", -n)
    country = (F.length(last(1)) == 2) & F.substring_index(last(2), ".", 1).isin(*SECOND_LEVEL) & (last(2) != last(1))
    numeric = name.rlike(r"^[0-9.]+$|^\[")
    return F.when(numeric, name).when(country, last(3)).otherwise(last(2)), F.when(numeric, "").when(country, last(2)).otherwise(last(1))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A list of (host, path, verdict) as the table that ``judge_urls`` takes."""
    rows = [F.struct(*[F.lit(x).alias(c) for c, x in zip(("host", "path", "verdict"), rule)]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that fit each host, longest first, as ``_rules``; hosts without any are left out."""
    listed = rules.select(F.col("host").alias("_on"), F.struct((-F.length(F.concat("host", "path"))).alias("order"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("_rule"))
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    if not deepest:
        return hosts.select("_host", F.array().cast(f"array<{listed.schema['_rule'].dataType.simpleString()}>").alias("_rules")).limit(0)
    parents = F.array_distinct(F.array(*[F.substring_index("_host", ".", -k) for k in range(1, deepest + 1)]))
    fitting = join_small(hosts.select("_host", F.explode(parents).alias("_on")), listed, ["_on"], "inner", BROADCAST_ROWS)
    return fitting.groupBy("_host").agg(F.sort_array(F.collect_set("_rule")).alias("_rules"))


def _pull(groups: DataFrame, parent_share: Column) -> DataFrame:
    """Adds ``_a`` and ``_b`` of the beta distribution of each group's share of bad pages.

    ``groups`` has ``_n`` known and ``_bad`` bad pages. Squared deviations from the parents' shares beyond those of
    coin tosses give the correlation of two pages in one group, and with it the weight of the parent.
    """
    p = F.col("_parent")
    known = groups.withColumn("_parent", parent_share)
    off = F.when(F.col("_n") > 0, (F.col("_bad") - F.col("_n") * p) ** 2 / F.col("_n") - p * (1 - p))
    alike, most = known.agg(F.sum(off), F.sum(F.greatest(F.col("_n") - 1, F.lit(0)) * p * (1 - p))).first()
    least, largest = STRENGTH
    share = (alike or 0.0) / most if most else 0.0
    strength = min(max(1 / share - 1, least), largest) if share > 0 else largest if most else 1.0
    return known.withColumns({"_a": strength * p + F.col("_bad"), "_b": strength * (1 - p) + F.col("_n") - F.col("_bad")}).drop("_parent")


def _chance_above(limit: float) -> Column:
    """Probability that a share with the beta distribution (``_a``, ``_b``) is above ``limit``.

    With the share as a squared sine, the density is smooth up to both ends.
    """
    angle = lambda i: (i + 0.5) * (math.pi / 2 / STEPS)
    first = next((i for i in range(STEPS) if math.sin(angle(i)) ** 2 > limit), STEPS)
    density = lambda i: (2 * F.col("_a") - 1) * F.log(F.sin(angle(i))) + (2 * F.col("_b") - 1) * F.log(F.cos(angle(i)))
    logs = F.transform(F.sequence(F.lit(0), F.lit(STEPS - 1)), density)
    weights = F.transform(F.array(logs), lambda l: F.transform(l, lambda x: F.exp(x - F.array_max(l))))
    total = lambda w: F.aggregate(w, F.lit(0.0), lambda t, x: t + x)
    return F.transform(weights, lambda w: total(F.slice(w, first + 1, STEPS)) / total(w))[0]


def host_reputation(hosts: DataFrame) -> DataFrame:
    """Adds ``bad_chance``, the probability that more than ``LIMIT`` of a host's pages are bad.

    ``hosts`` has one row per ``_host``, with ``_n`` known and ``_bad`` bad pages, and is read
    several times. A host without known pages is judged by its domain.
    """
    domain, suffix = domain_and_suffix(F.col("_host"))
    counts = [F.sum("_n").alias("_n"), F.sum("_bad").alias("_bad")]
    hosts = hosts.withColumns({"_domain": domain, "_suffix": suffix})
    domains = hosts.groupBy("_domain", "_suffix").agg(*counts)
    suffixes = saved(domains.groupBy("_suffix").agg(*counts), "url-suffixes")
    n, bad = suffixes.agg(*counts).first()
    share = F.col("_a") / (F.col("_a") + F.col("_b"))
    suffixes = _pull(suffixes, F.lit(((bad or 0) + 0.5) / ((n or 0) + 1))).select("_suffix", share.alias("_above"))
    domains = saved(join_small(domains, suffixes, ["_suffix"], "inner", BROADCAST_ROWS), "url-domains")
    domains = _pull(domains, F.col("_above")).select("_domain", share.alias("_above"))
    hosts = _pull(join_small(hosts, domains, ["_domain"], "inner", BROADCAST_ROWS), F.col("_above"))
    return hosts.select("_host", _chance_above(LIMIT).alias("bad_chance"))


def judge_urls(pages: DataFrame, rules: DataFrame, bad: Column, url: str = "url") -> DataFrame:
    """Every row of ``pages`` with a verdict on its url.

    Adds ``host``, ``path``, the longest fitting ``rule`` (null if none fits), ``verdict`` (``allow``
    or ``block``: the rule's, else by reputation) and ``bad_chance`` of the host; columns of ``pages`` with
    these names are replaced. ``rules`` has ``host``, ``path`` and ``verdict``: a rule fits its host and all subdomains,
    if the path starts with the rule's. ``bad`` tells known bad pages (true) from fine ones
    (false); null if a page isn't known, and if none is, all hosts are allowed.

    Null urls and those without ``://`` have an empty host, which is judged like any other.
    Repeated rows count as often as they come. An empty table gives an empty result.
    """
    others = [c for c in pages.columns if c not in ADDED]
    host, path = host_and_path(F.col(url))
    rows = pages.select(packed_row(others), host.alias("_host"), path.alias("_path"))
    hosts = pages.select(host.alias("_host"), bad.alias("_is_bad")).groupBy("_host")
    hosts = saved(hosts.agg(F.count("_is_bad").alias("_n"), F.count_if("_is_bad").alias("_bad")), "url-hosts")
    about = saved(host_reputation(hosts).join(_rules_by_host(hosts, rules), "_host", "left"), "url-verdicts")
    judged = join_small(rows, about, ["_host"], "left", BROADCAST_ROWS)
    rule = F.get(F.filter("_rules", lambda x: F.startswith(F.col("_path"), x["path"])), F.lit(0))
    judged = judged.withColumn("_rule", rule)
    by_host = F.when(F.col("bad_chance") >= CERTAINTY, "block").otherwise("allow")
    return judged.select(
        *unpacked_row(others),
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), by_host).alias("verdict"),
        "bad_chance",
    )
