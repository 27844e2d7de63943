"""Filter URLs using explicit rules and host reputations estimated from labelled pages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from loanmart.llm.columns import collect_salts, salted_join
from loanmart.llm.shrinkage import (
    pooled_rate,
    estimate_prior_strength,
    posterior_mean_rate,
    with_lower_bound,
)
from loanmart.llm.urls import domain_and_suffix, url_host, url_path
from loanmart.sources.scratch import materialize


@dataclass(frozen=True)
class UrlRule:
    """Allow or block the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def with_url_verdicts(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    extra_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add `host`, `path`, `bad_rate`, `bad_rate_bound`, `rule` and `verdict` to pages.

    `outcomes` contains the `url` and `bad` label of each labelled page. The longest matching rule
    applies, and block wins ties. If no rule matches, a page is blocked when its host's rate of bad
    pages exceeds `max_bad_rate` at the given `confidence`, based on the beta posterior's quantile.

    A host without outcomes inherits the reputation of its domain or suffix. If there are no
    outcomes at all, only rules can block. A null or malformed `url` maps to the empty host, and
    null `bad` labels are ignored. Duplicate rows are each counted. `page_id` is used only to salt
    the join. Empty `pages` produces an empty result.
    """
    host, path = col("host"), col("path")
    parsed_pages = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    hosts = _count_by_host(parsed_pages, outcomes, extra_suffixes)
    rate = col("bad_rate")
    evidence = col("evidence")
    host_bounds = with_lower_bound(
        _with_host_posteriors(hosts), "bad_rate_bound", rate, evidence, confidence
    )
    reputations = host_bounds.select(host.alias("key"), "salts", rate, "bad_rate_bound")

    matched_rule = lit(None).cast("string")
    verdict = lit("allow")
    verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(verdict)
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict, rule.name)
    ):
        matched_rule = when(rule.fits(host, path), rule.name).otherwise(matched_rule)
        verdict = when(rule.fits(host, path), rule.verdict).otherwise(verdict)
    scored_pages = salted_join(parsed_pages, host, "page_id", reputations)
    return scored_pages.withColumns({"rule": matched_rule, "verdict": verdict})


def _count_by_host(
    pages: DataFrame, outcomes: DataFrame, extra_suffixes: Sequence[str]
) -> DataFrame:
    """Return trial and failure counts for every host in `pages` or `outcomes`."""
    bad = col("bad")
    outcome_counts = outcomes.groupBy(url_host(col("url")).alias("host")).agg(
        count(bad).alias("trials"), count_if(bad).alias("failures")
    )
    hosts = (
        pages.groupBy("host")
        .agg(collect_salts("page_id"))
        .join(outcome_counts, "host", "full")
    )
    domain, suffix = domain_and_suffix(col("host"), extra_suffixes)
    return materialize(
        hosts.na.fill(0).withColumns({"domain": domain, "suffix": suffix}), "hosts"
    )


def _with_host_posteriors(hosts: DataFrame) -> DataFrame:
    """Add each host's posterior `bad_rate` and `evidence`, its effective sample size in pages."""
    global_rate = lit(pooled_rate(hosts))
    hosts, host_strength, domains = _pool_by_parent(hosts, "host", "domain", "suffix")
    domains, domain_strength, suffixes = _pool_by_parent(domains, "domain", "suffix")
    suffix_strength = estimate_prior_strength(suffixes, global_rate)

    suffix_posterior = _leave_one_out_posterior(global_rate, suffix_strength).alias(
        "above"
    )
    domain_priors = domains.select(
        col("domain").alias("key"), "salts", suffix_posterior
    )
    prior_mean = _leave_one_out_posterior(col("above"), domain_strength)
    return salted_join(hosts, col("domain"), "host", domain_priors).withColumns(
        {
            "bad_rate": posterior_mean_rate(
                col("failures"), col("trials"), prior_mean, host_strength
            ),
            "evidence": col("trials") + host_strength,
        }
    )


def _pool_by_parent(
    children: DataFrame, child_col: str, parent_col: str, *ancestor_cols: str
) -> tuple[DataFrame, float, DataFrame]:
    """Return the children joined to parent totals, their prior strength, and the parent rows."""
    sum_exprs = [F.sum(name).alias(name) for name in ("trials", "failures")]
    ancestor_exprs = [F.min(name).alias(name) for name in ancestor_cols]
    parents = materialize(
        children.groupBy(parent_col).agg(
            *sum_exprs, *ancestor_exprs, collect_salts(child_col)
        ),
        parent_col,
    )
    parent_totals = parents.select(parent_col, "salts", "trials", "failures")
    parent_totals = parent_totals.toDF(
        "key", "salts", "family_trials", "family_failures"
    )
    children = salted_join(children, col(parent_col), child_col, parent_totals)
    # A child with all of its parent's trials has the same rate, so it cannot show sibling variance.
    with_siblings = children.filter(col("trials") < col("family_trials"))
    parent_rate = (col("family_failures") + 0.5) / (col("family_trials") + 1)
    return children, estimate_prior_strength(with_siblings, parent_rate), parents


def _leave_one_out_posterior(prior_mean: Column, prior_strength: float) -> Column:
    """Return the parent's posterior mean, excluding the child's pages to avoid double counting."""
    sibling_failures = col("family_failures") - col("failures")
    return posterior_mean_rate(
        sibling_failures,
        col("family_trials") - col("trials"),
        prior_mean,
        prior_strength,
    )
