"""Filtering urls by rules, and by the reputation of their host.

Some pages have been labelled good or bad. A host with many labels is judged
by them; one with few leans on its registered domain, which leans on its
suffix, which leans on all labelled pages. At each level the counts are
shrunk towards the level above by a beta-binomial prior whose strength is
learned from how much that level's members differ. A host passes if the share
of good pages is high enough even at the lower end of what its labels allow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletflow.llm.staging import stage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: A host is allowed if at least half of its pages are good, at a confidence of 95 %.
LEAST_GOOD = 0.5
DEVIATIONS = 1.645
#: Strengths of a prior, in labelled pages.
WEAKEST, STRONGEST = 1.0, 1000.0


def url_host(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """A struct of ``rule`` (host and path) and ``verdict`` of the longest rule
    that fits; null if none does. For lists short enough to read."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        found = F.when(rule.fits(host, path), F.struct(
            F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column, long_suffixes: tuple[str, ...] = ()) -> Column:
    """The last two labels of a host, or three under a suffix of two labels
    such as ``co.uk``, if given."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*long_suffixes), F.substring_index(host, ".", -3)).otherwise(two) if long_suffixes else two


def _shrunk(level: DataFrame) -> tuple[DataFrame, float]:
    """``level`` (n, good, prior) with ``share``, the good share of each row after
    shrinking towards ``prior``; and how strongly.

    The strength comes from moments: rows with a common share would differ by
    chance alone, and what they differ more is the spread of the prior."""
    noise = F.col("prior") * (1 - F.col("prior"))
    spread, chance, whole = level.where("n > 0").agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2),
        F.sum(noise), F.sum(F.col("n") * noise)).first()
    # strength + 1 = variance of single pages / variance between rows
    strength = STRONGEST
    if spread is not None and spread > chance:
        strength = min(STRONGEST, max(WEAKEST, (whole - chance) / (spread - chance) - 1))
    share = (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)
    return level.withColumn("share", share), strength


def host_reputation(hosts: DataFrame, outcomes: DataFrame, long_suffixes: tuple[str, ...] = ()) -> DataFrame:
    """For each distinct ``host`` of ``hosts``: ``n`` labelled pages, the
    posterior mean ``share`` of good ones and its lower bound ``bound``.

    ``outcomes`` has ``host`` and ``good`` (1 or 0; null: no label) for each
    labelled page. Without any labels every share is a half."""
    counts = outcomes.where("good is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("good"))
    domain = registered_domain(F.col("host"), long_suffixes)
    level = stage(
        hosts.select("host").distinct().join(counts, "host", "left")
        .select("host", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("good", F.lit(0)).alias("good"),
                domain.alias("domain"), F.regexp_replace(domain, r"^[^.]*\.", "").alias("suffix")), "host-labels")
    summed = [F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")]
    n, good = level.agg(*summed).first()
    suffixes, _ = _shrunk(level.groupBy("suffix").agg(*summed).withColumn("prior", F.lit((good + 1) / (n + 2))))
    domains, _ = _shrunk(level.groupBy("suffix", "domain").agg(*summed).join(
        suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    judged, strength = _shrunk(level.join(domains.select("domain", F.col("share").alias("prior")), "domain"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1))
    return judged.select("host", "n", "share", (F.col("share") - DEVIATIONS * deviation).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[UrlRule], url: str = "url",
               least: float = LEAST_GOOD) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (replaced if
    there): allow or block, by the longest rule that fits, else by whether the
    lower bound of the host's good share reaches ``least``. Null urls and those
    without ``://`` have the empty host, which is judged like any other."""
    address = F.col(f"`{url}`")
    rest = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*[F.col(f"`{c}`") for c in rest], url_host(address).alias("host"), url_path(address).alias("path"))
    known = stage(host_reputation(parsed, outcomes), "host-reputation")
    known = known.select(F.col("host").alias("_url_host"), F.col("bound").alias("_url_bound"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return parsed.join(known, F.col("host") == F.col("_url_host")).select(
        *[F.col(f"`{c}`") for c in rest], "host", "path", found["rule"].alias("rule"),
        F.coalesce(found["verdict"], F.when(F.col("_url_bound") >= least, "allow").otherwise("block")).alias("verdict"))
