"""URL filtering by explicit rules and, where none fits, by the reputation of the host.

Every fetched page is an outcome: good, or bad where it holds hardly any
running text. Few pages say little about a host, so its share of bad pages is
shrunk towards that of its registered domain, that towards its suffix, and
that towards all pages, each by a beta-binomial prior fitted to how much the
members of that level really differ. A host is blocked only if even the lower
bound of its posterior share of bad pages is too high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BAD = 0.5
NORMAL_BOUND = 1.645
LEAST_WORDS = 50
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``place`` is a host, with its subdomains, and the start of a path, such as ``example.org/private/``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.place.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty for null and for a url without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, _URL, k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def is_bad_page(html: Column) -> Column:
    """Whether a page has under ``LEAST_WORDS`` words or reads like a table: a bar after every fifth word or more often."""
    html = F.coalesce(html, F.lit(""))
    words = F.length(html) - F.length(F.replace(html, F.lit(" ")))
    bars = F.length(html) - F.length(F.replace(html, F.lit("|")))
    return (words < LEAST_WORDS) | (bars * 5 > words)


def _levels(host: Column) -> dict[str, Column]:
    """Registered domain and suffix of a host. A second-level label such as ``co`` before a country code is part of the suffix."""
    suffix = F.regexp_extract(host, r"((?:(?:^|(?<=\.))(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*))$", 1)
    label = F.regexp_extract(F.expr("left(host, greatest(0, length(host) - length(suffix) - 1))"), r"([^.]*)$", 1)
    return {"suffix": suffix, "domain": F.concat_ws(".", F.nullif(label, F.lit("")), F.col("suffix"))}


def _shrunk(members: DataFrame, parent_mean: str, name: str) -> DataFrame:
    """Shrink each member's share ``bad / pages`` towards ``parent_mean``; adds ``name`` and the posterior's weight.

    The prior's weight follows from the members' spread beyond what chance
    alone gives.
    """
    m = F.col(parent_mean)
    noise = m * (1 - m)
    spread = members.agg(
        F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - m, 2)), F.sum(noise), F.sum((F.col("pages") - 1) * noise)
    ).first()
    beyond = (spread[0] - spread[1]) / spread[2] if spread[2] else 0.0
    weight = 1 / min(max(beyond, 1e-3), 0.99) - 1
    return members.withColumn("weight", F.col("pages") + weight).withColumn(
        name, (F.col("bad") + weight * m) / F.col("weight"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host, from rows of ``host`` and ``bad`` (boolean).

    Returns ``host``, ``pages``, ``bad_share`` and ``least_bad_share`` (the
    posterior's lower bound). Unknown outcomes (null) count as no page.
    """
    hosts = outcomes.where("bad is not null").groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad"))
    for name, column in _levels(F.col("host")).items():
        hosts = hosts.withColumn(name, column)
    tallies = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    everything = hosts.agg(*tallies).first()
    share = (everything.bad + 1) / (everything.pages + 2) if everything.pages else 0.5
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*tallies).withColumn("all_mean", F.lit(share)), "all_mean", "suffix_mean")
    domains = hosts.groupBy("suffix", "domain").agg(*tallies).join(suffixes.select("suffix", "suffix_mean"), "suffix")
    domains = _shrunk(domains, "suffix_mean", "domain_mean")
    hosts = _shrunk(hosts.join(domains.select("domain", "domain_mean"), "domain"), "domain_mean", "bad_share")
    width = NORMAL_BOUND * F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("weight") + 1))
    return hosts.select("host", "pages", "bad_share", F.greatest(F.lit(0.0), F.col("bad_share") - width).alias("least_bad_share"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html", most_bad: float = MOST_BAD) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every page and drop ``html``.

    The longest fitting rule decides; without one ``rule`` is null and the
    host's reputation decides. Urls without a host share the empty host's
    reputation. Repeated pages count as often as they occur. An empty table
    gives an empty result. Existing columns with these names are replaced, all
    others are kept.
    """
    host, path = url_parts(F.col(url))
    judged = pages.drop(*({"host", "path", "rule", "verdict"} - {url, html})).withColumns(
        {"host": host, "path": path, "_bad": is_bad_page(F.col(html))}).drop(html)
    fitting = [(rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted(rules, key=lambda r: -len(r.place))]
    judged = judged.withColumns({
        "rule": F.coalesce(*[F.when(fits, rule.place) for fits, rule in fitting], F.lit(None).cast("string")),
        "verdict": F.coalesce(*[F.when(fits, rule.verdict) for fits, rule in fitting], F.lit(None).cast("string")),
    })
    blocked = F.when(F.col("_least_bad_share") > most_bad, "block").otherwise("allow")
    reputation = host_reputation(judged.select("host", F.col("_bad").alias("bad"))).select("host", F.col("least_bad_share").alias("_least_bad_share"))
    return judged.join(reputation, "host", "left").withColumn("verdict", F.coalesce("verdict", blocked)).select(
        *[c for c in judged.columns if c != "_bad"])
