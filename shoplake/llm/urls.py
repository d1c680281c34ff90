"""Allow or block pages by url rules and by the reputation of their hosts.

A host's share of bad pages is estimated with beta-binomial priors on three levels: a host is
shrunk towards its registered domain, the domain towards its suffix, the suffix towards all
pages. Hosts with few labelled pages so follow their domain, hosts with many speak for themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import broadcast_if_small, stored

# (verdict, host, path): a rule fits its host and all subdomains where the url's path starts with its path.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
# Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "or.jp", "ac.jp",
                 "com.br", "com.cn", "com.mx", "co.in", "co.za", "com.tr", "com.ar")
BOUND_DEVIATIONS = 1.64
MAX_BAD_SHARE = 0.5
PRIOR_LIMITS = (2.0, 1000.0)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def host_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without its port."""
    name = F.regexp_replace(host, r":[0-9]*$", "")
    labels = F.when(F.substring_index(name, ".", -2).isin(*LONG_SUFFIXES), 2).otherwise(1)
    parts = F.split(name, r"\.")
    tail = lambda n: F.array_join(F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n), ".")
    return tail(labels + 1), tail(labels)


def _shrunk(counts: DataFrame, level: str, parent: str, parents: DataFrame) -> DataFrame:
    """Posterior of each group on a level: its own counts added to a prior around the parent's mean.

    The prior weighs as many pages as make the spread between the groups' shares fit a
    beta-binomial (method of moments), between 2 and 1000.
    """
    own = (counts.groupBy(level, parent).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
           .join(parents.select(parent, F.col("posterior").alias("mean")), parent))
    several = own.filter("n > 1").withColumn("noise", F.col("mean") * (1 - F.col("mean")))
    fit = several.agg(F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("mean")) ** 2).alias("spread"),
                      F.sum("noise").alias("noise"), F.sum(F.col("n") * F.col("noise")).alias("scale")).head()
    # n (share - mean)^2 is noise * (1 + (n - 1) / (weight + 1)) on average.
    low, high = PRIOR_LIMITS
    extra = (fit.spread or 0) - (fit.noise or 0)
    weight = min(high, max(low, (fit.scale - fit.noise) / extra - 1)) if extra > 0 else high
    total = F.col("n") + weight
    posterior = (F.col("bad") + F.col("mean") * weight) / total
    return (own.withColumn("posterior", posterior)
            .withColumn("deviation", F.sqrt(posterior * (1 - posterior) / (total + 1))).drop("mean"))


def host_reputation(pages: DataFrame) -> DataFrame:
    """Lower bound of each host's share of bad pages, from (host, bad) rows; bad is null where unlabelled.

    Every host gets a row, also one without a labelled page: it has its domain's mean and a wide
    bound. Without any label all shares are 0.
    """
    domain, suffix = host_levels(F.col("host"))
    counts = stored(pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
                    .withColumns({"domain": domain, "suffix": suffix}), "host-counts")
    labelled = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).head()
    overall = counts.sparkSession.range(1).select(F.lit("").alias("all"), F.lit(
        labelled.bad / labelled.n if labelled.n else 0.0).alias("posterior"))
    suffixes = _shrunk(counts.withColumn("all", F.lit("")), "suffix", "all", overall)
    domains = _shrunk(counts, "domain", "suffix", suffixes)
    hosts = _shrunk(counts, "host", "domain", domains)
    return hosts.select("host", F.col("posterior").alias("bad_share"),
                        F.greatest(F.lit(0.0), F.col("posterior") - BOUND_DEVIATIONS * F.col("deviation")).alias("bad_share_bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, bad: Column | None = None) -> DataFrame:
    """Allow or block every page: (page_id, host, path, rule, verdict, bad_share, bad_share_bound).

    The longest fitting rule decides. Other pages are blocked if even the lower bound of their
    host's share of bad pages is above one half. ``bad`` labels pages (true, false or null); by default
    pages under a rule are the labelled ones, blocked ones being bad. Null urls, and those without
    ``://``, have an empty host, which is judged like any other host.
    """
    host, path = url_parts()
    given = F.lit(None) if bad is None else bad
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), given.cast("boolean").alias("label"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("ruling"))
    label = F.col("ruling") == "block" if bad is None else F.col("label")
    reputation = stored(host_reputation(ruled.select("host", label.alias("bad"))), "host-reputation")
    by_host = F.when(F.col("bad_share_bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    return ruled.join(broadcast_if_small(reputation), "host").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", by_host).alias("verdict"), "bad_share", "bad_share_bound")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_urls(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select("page_id", "url"))
