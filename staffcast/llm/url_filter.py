"""URL filtering by explicit rules and by host reputation, using only DataFrame operations.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on
its registered domain's rate, the domain's on its suffix's rate, and the suffix's on the global
rate. The prior strength at each level is estimated from the labelled pages (empirical Bayes). Hosts
with few labels are shrunk towards their domain, while hosts with many stay near the observed rate.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.numbers import EPSILON, array_sum, sigmoid
from staffcast.operators.joins import lookup_join
from staffcast.sources.scratch import checkpoint

# Common two-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_N_CELLS, _CELL_WIDTH = 200, 0.1


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), lowercasing A-Z; empty if missing."""
    host = F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 1), F.lit(""))
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 2), F.lit(""))


def beta_lower_bound(a: Column, b: Column, credibility: float) -> Column:
    """Return the lower credible bound of Beta(a, b), i.e. its `1 - credibility` quantile.

    The log-odds density is integrated numerically on a grid whose cells widen away from the mode.
    This resolves both the narrow peak of a host with many labels and the long tail of one with few.
    """
    a, b = (F.greatest(shape, F.lit(EPSILON)) for shape in (a, b))
    mode = F.log(a / b)
    scale = F.least(F.sqrt(1 / a + 1 / b), F.lit(1.0))

    def grid_coord(position: Column) -> Column:
        return (position - _N_CELLS / 2) * _CELL_WIDTH

    def log_odds(position: Column) -> Column:
        return mode + scale * F.sinh(grid_coord(position))

    def log_density(t: Column) -> Column:
        return F.least(a * t, -b * t) - (a + b) * F.log1p(F.exp(-F.abs(t)))

    def cell_mass(cell: Column) -> Column:
        mid = cell + 0.5
        return F.exp(log_density(log_odds(mid)) - log_density(mode)) * F.cosh(
            grid_coord(mid)
        )

    def accumulate(acc: Column, mass: Column) -> Column:
        fraction = F.when(acc["left"] >= mass, 1.0).when(
            acc["left"] > 0, acc["left"] / mass
        )
        cells = acc["cells"] + fraction.otherwise(0.0)
        return F.struct((acc["left"] - mass).alias("left"), cells.alias("cells"))

    masses = F.transform(F.sequence(F.lit(0), F.lit(_N_CELLS - 1)), cell_mass)
    tail_mass = (1 - credibility) * array_sum(masses)
    initial = F.struct(tail_mass.alias("left"), F.lit(0.0).alias("cells"))
    return F.aggregate(
        masses, initial, accumulate, lambda acc: sigmoid(log_odds(acc["cells"]))
    )


@dataclass(frozen=True)
class UrlFilter:
    """Allow or block URLs by the longest matching rule, falling back to host reputation.

    Ties between rules go to the longer host, then to the blocking rule. Null and malformed URLs
    share the empty host, which is scored like any other. Duplicate rows are each counted, and ids
    may be null. If there are no labels, no host is blocked. Other columns are ignored, and empty
    input returns no rows.
    """

    rules: Sequence[Rule] = ()
    max_bad_rate: float | None = None
    """A host is blocked if the lower credible bound of its bad rate exceeds this threshold."""
    max_odds_ratio: float = 1.5
    """If `max_bad_rate` is unset, the threshold is this multiple of the odds of all labelled pages.
    At 1, any host even slightly worse than average would be blocked, given enough labels."""
    credibility: float = 0.95
    """The posterior probability that a host's rate is above its lower bound."""
    prior_pages: tuple[float, float] = (2.0, 200.0)
    """The minimum and maximum estimated prior strength, as pseudo-counts of labelled pages."""
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
    id_column: str = "page_id"
    url_column: str = "url"
    outcome_column: str = "is_bad"
    """A boolean label column, null for unlabelled pages."""

    def judge(self, pages: DataFrame, reputation: DataFrame) -> DataFrame:
        """Return each row's id, `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound`.

        A host missing from `reputation` is allowed unless a rule blocks it.
        """
        urls = pages.select(
            F.col(self.id_column).alias("id"),
            url_host(self.url_column).alias("host"),
            url_path(self.url_column).alias("path"),
        )
        host_scores = reputation.select("host", "bad_rate", "bad_rate_bound", "blocked")
        joined = lookup_join(urls, host_scores, ["host"]).withColumn(
            "fit", self._longest_rule()
        )
        return joined.select(
            F.col("id").alias(self.id_column),
            "host",
            "path",
            "fit.rule",
            F.expr("coalesce(fit.verdict, if(blocked, 'block', 'allow')) AS verdict"),
            "bad_rate",
            "bad_rate_bound",
        )

    def reputation(self, pages: DataFrame) -> DataFrame:
        """Return one row per host, labelled or not: `domain`, `suffix`, the label counts `n` and
        `n_bad`, the posterior mean `bad_rate`, its lower bound `bad_rate_bound`, and `blocked`.
        """
        hosts = pages.groupBy(url_host(self.url_column).alias("host")).agg(
            F.count(self.outcome_column).alias("n"),
            F.count_if(self.outcome_column).alias("n_bad"),
        )
        hosts = checkpoint(hosts.withColumns(self._lineage()))
        domains, host_prior = self._pool(hosts, ["domain", "suffix"])
        suffixes, domain_prior = self._pool(domains, ["suffix"])
        totals, suffix_prior = self._pool(suffixes, [])

        (global_rate,) = totals.selectExpr(
            "coalesce((n_bad + 0.5) / (n + 1), 0.5D)"
        ).first()
        suffixes = _shrink_to_prior(
            suffixes.withColumn("prior_rate", F.lit(global_rate)), suffix_prior
        )
        domains = _shrink_to_prior(
            _join_parent_prior(domains, suffixes, "suffix"), domain_prior
        )
        hosts = _shrink_to_prior(
            _join_parent_prior(hosts, domains, "domain"), host_prior
        )

        threshold = self.max_bad_rate
        if threshold is None:
            bad = self.max_odds_ratio * F.sum("n_bad")
            good = F.expr("sum(n - n_bad)")
            (threshold,) = hosts.select(
                F.coalesce(F.try_divide(bad, bad + good), F.lit(1.0))
            ).first()
        rate = F.col("bad_rate")
        concentration = F.col("n") + host_prior
        bound = beta_lower_bound(
            rate * concentration, (1 - rate) * concentration, self.credibility
        )
        scored_hosts = hosts.withColumn("bad_rate_bound", bound)
        return scored_hosts.withColumn("blocked", F.col("bad_rate_bound") > threshold)

    def _lineage(self) -> dict[str, Column]:
        """Derive the registered domain and suffix from `host`. An IP address is its own domain."""
        hostname = F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
        suffix_pattern = "|".join([*map(re.escape, self.public_suffixes), r"[^.]*"])
        suffix = F.regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})\z", 1)
        domain = F.call_function(
            "substring_index", hostname, F.lit("."), -1 - _count_host_labels(suffix)
        )
        is_ip_address = hostname.rlike(r"^(\[.*\]|[\d.]+)\z")
        return {
            "domain": F.when(is_ip_address, hostname).otherwise(domain),
            "suffix": F.when(is_ip_address, "").otherwise(suffix),
        }

    def _pool(
        self, children: DataFrame, parent_keys: list[str]
    ) -> tuple[DataFrame, float]:
        """Return the pooled counts per parent and the prior strength to use for the children.

        Each child contributes its effective sample size, so a huge host cannot dominate its domain.
        """
        strength = self._prior_strength(children, parent_keys)
        weight = (strength + 1) / (strength + F.greatest("n", F.lit(1)))
        weighted_sums = (
            F.sum(F.col(name) * weight).alias(name) for name in ("n", "n_bad")
        )
        return checkpoint(children.groupBy(*parent_keys).agg(*weighted_sums)), strength

    def _prior_strength(self, children: DataFrame, parent_keys: list[str]) -> float:
        """Estimate prior strength from the overdispersion among siblings (method of moments)."""
        group_stats = (
            children.filter("n > 0")
            .groupBy(*parent_keys)
            .agg(
                F.expr(
                    "sum(n_bad / n * n_bad) - sum(n_bad) / sum(n) * sum(n_bad) AS scatter"
                ),
                F.expr("sum(n_bad) / sum(n) * (1 - sum(n_bad) / sum(n)) AS variance"),
                F.expr("count(*) - 1 AS freedom"),
                F.expr("sum(n) - sum(double(n) * n) / sum(n) AS reach"),
            )
        )
        excess_var, scale = (
            group_stats.filter("freedom > 0")
            .selectExpr(
                "sum(scatter - variance * freedom)", "sum(variance * (reach - freedom))"
            )
            .first()
        )
        lower, upper = self.prior_pages
        if not scale:
            return lower
        return (
            min(max(scale / excess_var - 1, lower), upper) if excess_var > 0 else upper
        )

    def _longest_rule(self) -> Column:
        ranked = sorted(
            self.rules, key=lambda r: (len(r.name), len(r.host), r.verdict == "block")
        )
        matches = (
            F.when(
                rule.fits(F.col("host"), F.col("path")),
                F.struct(
                    F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in reversed(ranked)
        )
        return F.coalesce(
            *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
        )


def _count_host_labels(hostname: Column) -> Column:
    return F.array_size(F.split(hostname, r"\."))


def _join_parent_prior(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    return lookup_join(
        children, parents.selectExpr(key, "bad_rate AS prior_rate"), [key]
    )


def _shrink_to_prior(df: DataFrame, prior_strength: float) -> DataFrame:
    """Replace `prior_rate` with `bad_rate`, the mean of the beta posterior."""
    rate = (F.col("n_bad") + prior_strength * F.col("prior_rate")) / (
        F.col("n") + prior_strength
    )
    return df.withColumn("bad_rate", rate).drop("prior_rate")
