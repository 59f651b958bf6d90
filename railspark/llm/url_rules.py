"""URL filtering: curated rules, and association rules mined from what these decide.

Curated rules name a host and the start of a path.  The urls that they decide are the
labelled examples: FP-growth finds combinations of url tokens that go with a verdict, and
those with enough support and confidence judge all other urls.  Mined rules are indexed
by their rarest token, so a url meets only rules that it may fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_SUPPORT = 0.01
LEAST_CONFIDENCE = 0.8
BLOCK, ALLOW = "block", "allow"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty without ``://``."""
    at = F.position(F.lit("://"), url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: domain, its ending, parts of the host, words of the path and names
    of parameters.  Numbers are left out."""
    parts = F.split(host, r"\.")
    domain = F.array(F.concat(F.lit("domain="), F.substring_index(host, ".", -2)),
                     F.concat(F.lit("ending="), F.substring_index(host, ".", -1)))
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    words = F.regexp_extract_all(path, F.lit(r"[^/0-9][^/]*"), F.lit(0))
    return F.array_distinct(F.concat(
        domain, F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 2, F.lit(0))),
                            lambda x: F.concat(F.lit("host="), x)),
        F.transform(words, lambda x: F.concat(F.lit("path="), x)),
        F.transform(names, lambda x: F.concat(F.lit("parameter="), x))))


def mine_rules(examples: DataFrame, least_support: float = LEAST_SUPPORT,
               least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations that imply a verdict, from rows (tokens, verdict).

    Returns ``needed`` (tokens), ``rarest`` (one of them), ``verdict``, ``confidence`` and
    ``support``.  Rules that a shorter one with the same confidence covers do no harm.
    """
    verdicts = [f"verdict={v}" for v in (BLOCK, ALLOW)]
    baskets = examples.select(F.array_union(
        "tokens", F.array(F.concat(F.lit("verdict="), F.col("verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support,
                     minConfidence=least_confidence).fit(baskets)
    rules = (model.associationRules.filter(F.col("consequent")[0].isin(verdicts))
             .select(F.col("antecedent").alias("needed"), "confidence", "support",
                     F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict")))
    single = (model.freqItemsets.filter(F.size("items") == 1)
              .select(F.col("items")[0].alias("token"), "freq"))
    rarest = (rules.select("needed", F.explode("needed").alias("token")).distinct()
              .join(single, "token").groupBy("needed").agg(F.min_by("token", "freq").alias("rarest")))
    return rules.join(rarest, "needed")


def judge_urls(pages: DataFrame, rules: list[HostRule], url_column: str = "url",
               least_support: float = LEAST_SUPPORT,
               least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each url.

    The longest curated rule that fits decides and is named.  Other urls have a null rule;
    the mined rule with the highest confidence (then support) decides, and urls that fit
    none are allowed, as are those that are null or have no ``://``.  New columns replace
    those of the same name; all others stay.
    """
    host, path = host_and_path(F.col(url_column))
    chosen = F.coalesce(*[
        F.when(rule.fits(F.col("_host"), F.col("_path")),
               F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda r: (-len(r.name), r.name))])
    found = (pages.withColumns({"_host": host, "_path": path})
             .withColumns({"_chosen": chosen, "_tokens": F.array_sort(
                 url_tokens(F.col(url_column), F.col("_host"), F.col("_path")))}))
    mined = mine_rules(found.filter("_chosen is not null")
                       .select(F.col("_tokens").alias("tokens"), "_chosen.verdict"),
                       least_support, least_confidence)
    open_sets = found.filter("_chosen is null").select("_tokens").distinct()
    best = F.max(F.struct("confidence", "support", "verdict")).alias("_best")
    judged = (open_sets.select("_tokens", F.explode("_tokens").alias("rarest"))
              .join(mined, "rarest").filter(F.size(F.array_except("needed", "_tokens")) == 0)
              .groupBy("_tokens").agg(best).select("_tokens", F.col("_best.verdict").alias("_mined")))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return found.join(judged, "_tokens", "left").select(
        *[F.col(f"`{c}`") for c in kept], F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_chosen.rule").alias("rule"),
        F.coalesce("_chosen.verdict", "_mined", F.lit(ALLOW)).alias("verdict"))
