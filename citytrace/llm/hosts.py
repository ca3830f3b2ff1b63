"""URL filtering by host reputation.

Labelled pages show what share of a host's pages is bad. Few pages say little, so
each host's share is shrunk towards that of its registered domain, which is shrunk
towards that of its public suffix, which is shrunk towards that of all pages. How
strongly follows from the data: the beta-binomial prior of each level is fitted to
the spread of the level's shares. A host is blocked only if its share is bad with
enough certainty. Explicit rules come before the reputation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.llm.staging import staged


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

BAD_SHARE = 0.5
"""A host is blocked when more than this share of its pages is bad ..."""

CERTAINTY = 1.645
"""... by this many standard deviations of the posterior (one-sided 95 %)."""

SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
"""Labels that belong to the suffix when a country code follows, as in `co.uk`."""

JUNK_SHARE = 0.1
"""Runs of symbols for each word that make a page bad."""


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, in lower case (A-Z only); else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without a `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def public_suffix(host: Column) -> Column:
    """The host's last label, or its last two where they form a country's second level."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.+$", "")
    return F.regexp_extract(name, rf"(?:^|\.)((?:(?:{SECOND_LEVEL})\.[a-z]{{2}})|[^.]+)$", 1)


def registered_domain(host: Column) -> Column:
    """The public suffix with the label before it; an IP address or a lone label stands for itself."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.+$", "")
    longer = F.regexp_extract(name, rf"([^.]+\.(?:(?:(?:{SECOND_LEVEL})\.[a-z]{{2}})|[^.]+))$", 1)
    return F.when(name.rlike(r"^[\d.]+$|^\[") | (longer == ""), name).otherwise(longer)


def junk_page(html: Column) -> Column:
    """Labels a page: true if runs of symbols litter its text, null without a page.

    Counts words that end in three equal symbols such as `###`, against all words.
    """
    junk = F.regexp_count(html, F.lit(r"([#*%$])\1\1(?=[\s<])"))
    return junk > JUNK_SHARE * F.regexp_count(html, F.lit(r"\s+"))


def _shrunk(level: DataFrame, key: str, prior: Column, stats: tuple[float, float]) -> DataFrame:
    """Adds `share`, the posterior mean of the level's bad share, and `weight`, its certainty in pages."""
    _, strength = stats
    return level.withColumn("share", (F.col("bad") + strength * prior) / (F.col("pages") + strength)).withColumn(
        "weight", F.col("pages") + strength
    )


def _prior(level: DataFrame) -> tuple[float, float]:
    """Mean and strength (in pages) of the beta prior behind a level's shares, by the method of moments."""
    n, groups, squares, bad = level.agg(
        F.sum("pages"), F.count(F.lit(1)), F.sum(F.col("pages").cast("double") ** 2), F.sum("bad")
    ).first()
    if not n:
        return 0.0, 1.0
    mean = bad / n
    spread = level.agg(F.sum(F.col("pages") * (F.col("bad") / F.col("pages") - mean) ** 2)).first()[0]
    noise = mean * (1 - mean)
    room = n - squares / n - (groups - 1)
    if noise == 0 or room <= 0:
        return mean, 10.0
    correlation = min(max((spread - noise * (groups - 1)) / (noise * room), 0.001), 0.999)
    return mean, 1 / correlation - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """For each host: `host, pages, bad, share, low`.

    `outcomes` has a row for each page: `host`, and `bad` (boolean; null rows teach
    nothing). `share` is the posterior mean of the bad share, `low` its lower bound.
    """
    hosts = staged(
        outcomes.where(F.col("bad").isNotNull() & F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", public_suffix(F.col("host"))),
        "hosts",
    )
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = hosts.groupBy("suffix").agg(*sums)
    top = _prior(suffixes)
    suffixes = _shrunk(suffixes, "suffix", F.lit(top[0]), top).select("suffix", F.col("share").alias("prior"))
    domains = _shrunk(domains.join(suffixes, "suffix"), "domain", F.col("prior"), _prior(domains))
    domains = domains.select("domain", "suffix", F.col("share").alias("prior"))
    judged = _shrunk(hosts.join(domains, ["domain", "suffix"]), "host", F.col("prior"), _prior(hosts))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return judged.select("host", "pages", "bad", "share", (F.col("share") - CERTAINTY * deviation).alias("low"))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits, as `struct<verdict, rule>`; null if none does."""
    longest_first = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict:string,rule:string>")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = RULES, bad_share: float = BAD_SHARE) -> DataFrame:
    """For each row of `pages` (`page_id, url`): `page_id, host, path, rule, verdict, bad_share`.

    A null url, or one without `://`, has an empty host and path; no rule fits it. A
    host without labelled pages is allowed unless a rule says otherwise, and its
    `bad_share` is null. Repeated rows give a row each.
    """
    reputation = host_reputation(outcomes).select(F.col("host").alias("known_host"), "share", "low")
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    by_reputation = F.when(F.col("low") > bad_share, "block").otherwise("allow")
    return (
        urls.join(reputation, F.col("host") == F.col("known_host"), "left")
        .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("fit.rule").alias("rule"),
            F.coalesce("fit.verdict", by_reputation).alias("verdict"),
            F.col("share").alias("bad_share"),
        )
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the whole `pages` table, whose own html labels its pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages, pages.select(url_host(F.col("url")).alias("host"), junk_page(F.col("html")).alias("bad")))
