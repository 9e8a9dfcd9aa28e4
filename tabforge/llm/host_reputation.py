"""URL filter by host reputation learned from labelled pages.

Few pages of a host are labelled, so a host's own share of bad pages says little.
The empirical Bayes estimate here shrinks it level by level: a suffix (``com``,
``co.uk``) towards all pages, a registered domain towards its suffix, a host
towards its domain. Each level has a beta prior whose mean is the estimate one
level up and whose strength is fitted to how far groups of that level really
differ (beta-binomial overdispersion, method of moments). A page is blocked when
the lower posterior bound of its host's bad share exceeds a limit, so a host
needs evidence to be blocked. Explicit allow and block rules go first.

All counts are grouped sums, so a host with a third of all pages is reduced to
one row per task before any shuffle. Only six sums per level reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER = "abcdefghijklmnopqrstuvwxyz"
# Labels that form a public suffix together with a two-letter country code, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")
MIN_SPREAD, MAX_SPREAD = 1e-3, 0.5  # limits of the fitted overdispersion of a level


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, LOWER.upper(), LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_levels(host: Column) -> dict[str, Column]:
    """The public suffix, the registered domain and the host itself (without user name and port)."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    labels = F.split(name, r"\.")
    two = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL)
    last = {k: F.substring_index(name, ".", -k) for k in (1, 2, 3)}
    return {"suffix": F.when(two, last[2]).otherwise(last[1]), "domain": F.when(two, last[3]).otherwise(last[2]), "host": name}


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``host/path`` rule that covers the url, as a struct (rule, verdict); NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def level_strength(groups: DataFrame) -> float:
    """Pseudo-counts of a level's prior, from groups with ``n`` pages, ``bad`` ones and a parent ``mean``.

    The squared distance of a group's bad count from its expectation is ``n m (1-m) (1 + (n-1) s)``
    on average, where ``s`` is the spread of the level's true rates; the prior weighs ``1/s - 1`` pages.
    """
    noise = F.col("n") * F.col("mean") * (1 - F.col("mean"))
    row = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) - noise).alias("excess"),
        F.sum(noise * (F.col("n") - 1)).alias("scale"),
    ).first()
    spread = row["excess"] / row["scale"] if row["scale"] else MIN_SPREAD
    return 1 / min(max(spread, MIN_SPREAD), MAX_SPREAD) - 1


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior bad share of every host in ``outcomes`` (url, bad): host levels, n, bad_share, bad_bound.

    Rows whose ``bad`` is NULL say nothing about their host but keep it in the result, with the estimate of
    its domain. ``bad_bound`` is the posterior mean less ``z`` posterior standard deviations.
    """
    counts = outcomes.select(F.struct(*[c.alias(k) for k, c in host_levels(url_host(F.col("url"))).items()]).alias("at"),
                             F.col("bad").cast("double").alias("bad"))
    counts = counts.select("at.*", "bad").groupBy(*LEVELS).agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"))
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (total["bad"] + 0.5) / (total["n"] + 1) if total["n"] else 0.5
    parents = None
    for k, level in enumerate(LEVELS):
        keys = list(LEVELS[: k + 1])
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("mean", F.lit(overall)) if parents is None else groups.join(parents, keys[:-1])
        weight = level_strength(groups)
        a, b = F.col("bad") + weight * F.col("mean"), F.col("n") - F.col("bad") + weight * (1 - F.col("mean"))
        groups = groups.select(*keys, "n", a.alias("a"), b.alias("b"))
        parents = groups.select(*keys, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean"))
    share, size = F.col("a") / (F.col("a") + F.col("b")), F.col("a") + F.col("b")
    return groups.select(*LEVELS, "n", share.alias("bad_share"),
                         F.greatest(F.lit(0.0), share - z * F.sqrt(share * (1 - share) / (size + 1))).alias("bad_bound"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], max_bad: float = 1 / 3) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url): allow or block, with the rule or the reputation behind it.

    ``outcomes`` (url, bad) are the labelled pages. A page that no rule covers is blocked when its host's
    ``bad_bound`` exceeds ``max_bad``. A NULL url, or one without ``://``, has an empty host and path; hosts without
    any labelled page get their domain's or suffix's estimate if ``outcomes`` lists them, else they are allowed.
    Repeated rows are judged alike and all returned; other columns of either table are ignored.
    """
    hosts = host_reputation(outcomes).select(F.col("host").alias("name"), F.col("n").alias("n_labelled"), "bad_share", "bad_bound")
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumns({"found": matching_rule(F.col("host"), F.col("path"), rules), "name": host_levels(F.col("host"))["host"]})
    judged = F.when(F.col("bad_bound") > max_bad, "block").otherwise("allow")
    return urls.join(hosts, "name", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", judged).alias("verdict"),
        "n_labelled", "bad_share", "bad_bound")
