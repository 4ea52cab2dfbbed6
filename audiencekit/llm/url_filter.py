"""Judge web addresses by a rule list, and where it is silent by the reputation of their host."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.line_dedup import UPPER
from audiencekit.llm.staging import kept


@dataclass(frozen=True)
class UrlRule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""
    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both '' for null and for addresses without '://'."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Name of the longest rule that fits, and whether it allows; null if none fits.

    The rules become one expression, meant for lists of up to some hundred rules.
    """
    name, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        name, allow = F.when(fits, r.name).otherwise(name), F.when(fits, F.lit(r.allow)).otherwise(allow)
    return name, allow


def _shrunk(children: DataFrame, key: str, up: str, prior: DataFrame) -> DataFrame:
    """Posterior mean of ``key``'s bad share under a beta prior centred on its parent ``up``.

    The prior's weight comes from how far the siblings' shares spread (method of moments): alike
    siblings are pulled together strongly, differing ones hardly.
    """
    share = F.col("bad") / F.col("n")
    spread = children.where("n > 0").groupBy(up).agg(
        F.sum("bad").alias("b"), F.sum("n").alias("s"), F.count("*").alias("k"),
        F.sum(F.col("n") * share * share).alias("q"))
    mean = F.col("b") / F.col("s")
    between = F.col("q") / F.col("s") - mean * mean
    noise = mean * (1 - mean) * F.col("k") / F.col("s")
    # between siblings: m(1-m)/(weight+1), after taking off the noise of finite counts
    real = F.greatest(between - noise, F.lit(1e-4))
    weight = F.least(F.greatest(mean * (1 - mean) / real - 1, F.lit(2.0)), F.lit(1000.0))
    prior = prior.join(spread.select(up, weight.alias("weight")), up, "left")
    return (children.join(prior.withColumn("weight", F.coalesce("weight", F.lit(2.0))), up)
            .withColumn("a", F.col("bad") + F.col("weight") * F.col("mean"))
            .withColumn("total", F.col("n") + F.col("weight"))
            .drop("mean", "weight").withColumn("mean", F.col("a") / F.col("total")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Bad share per host with its posterior standard deviation.

    ``outcomes`` has a row per page: ``host`` and ``bad`` (boolean, null where unknown).  Counts are
    shrunk along suffix, registered domain and host.  The suffix is the last label of the host, the
    registered domain its last two; the empty host forms its own branch.
    """
    labels = F.split("host", r"\.")
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
             .withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."))
             .withColumn("suffix", F.element_at(labels, -1)).withColumn("root", F.lit(0)))
    counts = lambda *by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    top = counts("root").select("root", ((F.col("bad") + 1) / (F.col("n") + 2)).alias("mean"))
    suffixes = _shrunk(counts("suffix", "root"), "suffix", "root", top).select("suffix", "mean")
    domains = _shrunk(counts("domain", "suffix"), "domain", "suffix", suffixes).select("domain", "mean")
    found = _shrunk(hosts, "host", "domain", domains)
    sd = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("total") + 1))
    return found.select("host", F.col("n").alias("n_known"), F.col("mean").alias("bad_share"), sd.alias("bad_sd"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], *, worst: float = 0.5, sds: float = 1.64) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict`` ('allow' or 'block').

    The longest fitting rule decides.  Pages that a rule judges are also the known outcomes from
    which hosts get their reputation; a page without a rule is blocked when even the lower bound of
    its host's bad share (``sds`` posterior standard deviations below the mean) exceeds ``worst``.
    So hosts of which little is known are allowed.

    Other columns of ``pages`` pass through, except those named like a new one.  Repeated rows and
    null ids stay as they are.  Without any known outcome all pages without a rule are allowed.
    """
    new = ["host", "path", "rule", "verdict", "bad_share"]
    host, path = split_url(F.col("url"))
    split = pages.drop(*new).withColumns({"host": host, "path": path})
    rule, allow = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "_allow": allow})
    reputation = host_reputation(ruled.select("host", (~F.col("_allow")).alias("bad")))
    # stored, as Spark can't split the join for a very common host while an aggregation is part of it
    reputation = kept(reputation.select("host", "bad_share", F.col("bad_sd").alias("_bad_sd")), "reputations")
    judged = ruled.join(reputation, "host", "left")
    low = F.col("bad_share") - sds * F.col("_bad_sd")
    good = F.coalesce("_allow", low <= worst, F.lit(True))
    return judged.select(*[c for c in ruled.columns if c != "_allow"],
                         F.when(good, "allow").otherwise("block").alias("verdict"), "bad_share")
