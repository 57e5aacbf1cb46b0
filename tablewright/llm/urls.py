"""Judges web addresses by rules and, where none fits, by the record of their host.

A rule names a host, with all its subdomains, and the start of a path; of the rules
that fit a url the longest decides.  Urls that rules decide are the labelled
outcomes from which hosts get a reputation: the share of blocked pages, shrunk by
beta-binomial priors.  A host is drawn towards its registered domain, that towards
its public suffix, and that towards all pages; how strongly, each level's own
spread tells.  A host is blocked only if even the lower bound of its share is over
the limit, so hosts with few or no outcomes stay allowed unless their domain's
record is clear.

Pages are reduced to counts per host before anything is joined, and only ids, hosts
and paths are shuffled.  The counts are stored before the last join, so that Spark
can split a host with very many pages over several tasks.

Defined cases: a null url, or one without ``://``, has an empty host and path; all
such pages share one reputation.  Every row gets its own verdict, repeated ones too.
Urls may have any length; an empty table gives an empty result.  Further columns
may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import cut_lineage

#: A host is blocked if its share of blocked pages is over this, ...
MAX_BLOCKED = 0.5
#: ... even at so many standard deviations below the mean (95 % of the posterior lies above).
DEVIATIONS = 1.645
#: Bounds of what a parent's share is worth, in outcomes: a single page never decides.
LEAST_WORTH, MOST_WORTH = 2.0, 1000.0
#: Second levels under which countries register domains, as in co.uk.
COUNTRY_LEVELS = "ac|co|com|edu|gov|net|org"
SUFFIX = rf"(?:(?:{COUNTRY_LEVELS})\.)?[a-z]{{2}}|[^.]+"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block urls of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the path, query or fragment, in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(host: Column) -> Column:
    return F.regexp_extract(_name(host), rf"(?:^|\.)({SUFFIX})$", 1)


def registered_domain(host: Column) -> Column:
    """The public suffix with the label before it; a host without one is its own domain."""
    found = F.regexp_extract(_name(host), rf"(?:^|\.)([^.]+\.(?:{SUFFIX}))$", 1)
    return F.when(found == "", _name(host)).otherwise(found)


def _name(host: Column) -> Column:
    return F.regexp_replace(host, r"^.*@|:[0-9]*$|\.$", "")


def _first_that_fits(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """A struct of the longest fitting rule's text and whether it allows, else null."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.allow))
    found = [
        F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")))
        for r in longest
    ]
    none = F.lit(None).cast("struct<rule: string, allow: boolean>")
    return F.coalesce(*found, none)


def _strength(groups: DataFrame, parent: Column) -> float:
    """How many outcomes a parent's share is worth for its groups (``blocked, n``).

    By moments: the more the groups' shares spread beyond chance, the less.
    """
    chance = parent * (1 - parent)
    n = F.col("n")
    spread, most = groups.agg(
        F.sum((F.col("blocked") - n * parent) ** 2 - n * chance), F.sum(n * (n - 1.0) * chance)
    ).first()
    share = spread / most if most else 0.0
    return min(max((1 - share) / share, LEAST_WORTH), MOST_WORTH) if share > 0 else MOST_WORTH


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """``host, blocked_share, blocked_bound`` from ``host, blocked, n``, one row per host.

    ``n`` counts a host's labelled pages (0 for a host known only by name) and
    ``blocked`` those that were blocked.
    """
    hosts = cut_lineage(
        outcomes.select("host", registered_domain(F.col("host")).alias("domain"), public_suffix(F.col("host")).alias("suffix"), "blocked", "n")
    )
    sums = [F.sum("blocked").alias("blocked"), F.sum("n").alias("n")]
    domains = cut_lineage(hosts.groupBy("domain", "suffix").agg(*sums))
    suffixes = domains.groupBy("suffix").agg(*sums)
    blocked, n = suffixes.agg(*sums).first()
    overall, total = F.lit(((blocked or 0) + 0.5) / ((n or 0) + 1)), F.lit((n or 0) + 1.0)

    def shrunk(groups: DataFrame, level: str, parent: Column, parent_weight: Column) -> DataFrame:
        # A parent is never worth more outcomes than its own share rests on.
        worth = F.least(F.lit(_strength(groups, parent)), parent_weight)
        weight = F.col("n") + worth
        share = (F.col("blocked") + worth * parent) / weight
        return groups.withColumns({f"{level}_share": share, f"{level}_weight": weight}).drop("blocked", "n")

    of_suffix = shrunk(suffixes, "suffix", overall, total)
    of_domain = shrunk(domains.join(of_suffix, "suffix"), "domain", F.col("suffix_share"), F.col("suffix_weight"))
    found = shrunk(hosts.join(of_domain, ["domain", "suffix"]), "host", F.col("domain_share"), F.col("domain_weight"))
    share = F.col("host_share")
    bound = share - DEVIATIONS * F.sqrt(share * (1 - share) / (F.col("host_weight") + 1))
    return found.select("host", share.alias("blocked_share"), F.greatest(bound, F.lit(0.0)).alias("blocked_bound"))


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url", max_blocked: float = MAX_BLOCKED
) -> DataFrame:
    """The verdict on every page.

    Returns ``<id_col>, host, path, rule, verdict, blocked_share``; ``rule`` is null
    where the host's reputation decided.
    """
    url = F.col(f"`{url_col}`")
    urls = pages.select(F.col(f"`{id_col}`").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    urls = urls.select("*", _first_that_fits(rules, F.col("host"), F.col("path")).alias("found"))
    outcomes = urls.groupBy("host").agg(
        F.count(F.when(~F.col("found.allow"), 1)).alias("blocked"), F.count("found.allow").alias("n")
    )
    known = cut_lineage(host_reputations(outcomes))
    allowed = F.coalesce(F.col("found.allow"), F.col("blocked_bound") <= max_blocked)
    return urls.join(known, "host", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "found.rule",
        F.when(allowed, "allow").otherwise("block").alias("verdict"),
        "blocked_share",
    )
