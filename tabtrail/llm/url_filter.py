"""Rule-based URL filtering that falls back to host reputations learned from labelled pages.

A host's share of bad pages has a beta prior centred on the posterior of its registered domain. The domain's prior
is centred on the posterior of its suffix, and the suffix's prior on the overall share. The shrinkage at each level
is estimated from its between-group variance. Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    when,
)

from tabtrail.errors import require_setting
from tabtrail.llm.columns import ascii_lower, coalesce_text
from tabtrail.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

# Prior strengths, in pages: bounds on the estimate, and the default when there are too few labels to estimate it.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_LEVELS = ("suffix", "domain", "site")


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def _normalize_host() -> Column:
    """Strip the user info, port and trailing dot from the host, so that its variants share one reputation."""
    return regexp_replace(url_host(coalesce_text("url")), r"^.*@|\.?(?::\d*)?\z", "")


def _with_domain_and_suffix(
    sites: DataFrame, compound_suffixes: Collection[str]
) -> DataFrame:
    suffix_pattern = "|".join([*map(re.escape, compound_suffixes), r"[^.]*"])
    is_ip = col("site").rlike(r"^(?:[\d.]+|\[.*\])\z")
    domain = nullif(
        regexp_extract("site", rf"(?:^|\.)([^.]+\.(?:{suffix_pattern}))\z", 1), lit("")
    )
    return sites.withColumns(
        {
            "domain": coalesce(when(~is_ip, domain), "site"),
            "suffix": when(is_ip, "").otherwise(
                regexp_extract("site", rf"(?:^|\.)({suffix_pattern})\z", 1)
            ),
        }
    )


def _estimate_prior_strength(groups: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta-binomial ``a + b`` by the method of moments, from variance between and within sibling groups."""
    n_pages = col("labelled").cast("double")
    n_bad = col("bad").cast("double")
    sum_squares = F.sum(n_bad * n_bad / n_pages)
    by_parent = groups.filter(n_pages > 0).groupBy(*parent_keys)
    anova_terms = by_parent.agg(
        (sum_squares - F.sum(n_bad) ** 2 / F.sum(n_pages)).alias("between"),
        greatest(count("*") - 1, lit(0)).alias("between_freedom"),
        (F.sum(n_bad) - sum_squares).alias("within"),
        (F.sum(n_pages) - count("*")).alias("within_freedom"),
        (F.sum(n_pages) - F.sum(n_pages * n_pages) / F.sum(n_pages)).alias("weight"),
    )
    between_ss, between_dof, within_ss, within_dof, weight = (
        anova_terms.drop(*parent_keys).groupBy().sum().first()
    )
    if not between_dof or not within_dof:
        return DEFAULT_STRENGTH
    within_var = within_ss / within_dof
    between_var = (between_ss - between_dof * within_var) / weight
    return (
        min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
        if between_var > 0
        else MAX_STRENGTH
    )


def compute_host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per ``site`` in ``pages`` (``url``) or ``outcomes`` (``url``, boolean ``bad``).

    Each row has ``domain``, ``suffix``, the ``labelled`` and ``bad`` page counts, the posterior mean ``bad_share``,
    and ``bad_share_bound``, its one-sided lower bound at the given confidence (using the normal approximation of
    the beta posterior). An unlabelled site inherits from its ancestors. Null outcomes are treated as unlabelled,
    and outcomes are not deduplicated.
    """
    require_setting(0.5 <= confidence < 1, "confidence must be from 0.5 to below 1")
    observations = outcomes.select(
        _normalize_host().alias("site"), col("bad").cast("boolean")
    )
    observations = observations.unionByName(
        pages.select(_normalize_host().alias("site")), allowMissingColumns=True
    )
    counts = observations.groupBy("site").agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    sites = materialize(_with_domain_and_suffix(counts, compound_suffixes))
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("labelled", "bad")
    ]
    overall = sites.agg(*sum_exprs).first()

    posteriors = None
    for depth in range(len(_HOST_LEVELS)):
        parent_keys = list(_HOST_LEVELS[:depth])
        groups = (
            sites
            if depth == len(_HOST_LEVELS) - 1
            else sites.groupBy(*_HOST_LEVELS[: depth + 1]).agg(*sum_exprs)
        )
        prior_strength = _estimate_prior_strength(groups, parent_keys)
        if posteriors is None:
            groups = groups.withColumn(
                "prior", lit((overall.bad + 0.5) / (overall.labelled + 1))
            )
        else:
            priors = materialize(
                posteriors.select(*parent_keys, col("bad_share").alias("prior"))
            )
            groups = groups.join(priors, parent_keys)
        posterior_strength = col("labelled") + prior_strength
        share = (col("bad") + prior_strength * col("prior")) / posterior_strength
        lower_bound = share - NormalDist().inv_cdf(confidence) * sqrt(
            share * (1 - share) / (posterior_strength + 1)
        )
        posteriors = groups.withColumns(
            {"bad_share": share, "bad_share_bound": greatest(lower_bound, lit(0.0))}
        )
    return materialize(
        posteriors.select(
            *reversed(_HOST_LEVELS), "labelled", "bad", "bad_share", "bad_share_bound"
        )
    )


def filter_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, falling back to ``compute_host_reputations`` output.

    Adds ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``bad_share`` and ``bad_share_bound``.
    Block rules take precedence over allow rules of equal length. If no rule matches, a page is blocked when the
    lower bound of its host's bad share exceeds ``max_bad_share``; hosts missing from ``reputations`` are allowed.

    Null URLs and URLs without ``://`` have an empty host and path, and share one reputation. All rows are returned,
    including duplicates. Input columns with the same name as an output are overwritten; all others are kept.
    """
    require_setting(
        all(rule.verdict in (ALLOW, BLOCK) for rule in rules),
        "a rule must allow or block",
    )
    host = col("host")
    path = col("path")
    reputation = col("bad_share")
    rule_matches = [
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    reputation_verdict = when(
        reputation["bad_share_bound"] > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    reputation_lookup = reputations.select(
        struct("site", "bad_share", "bad_share_bound").alias("bad_share")
    )
    parsed = pages.drop("bad_share").withColumns(
        {"host": url_host(coalesce_text("url")), "path": url_path(coalesce_text("url"))}
    )
    return parsed.join(
        reputation_lookup, _normalize_host() == reputation["site"], "left"
    ).withColumns(
        {
            "rule": best_match[0],
            "verdict": coalesce(best_match[1], reputation_verdict),
            "bad_share": reputation["bad_share"],
            "bad_share_bound": reputation["bad_share_bound"],
        }
    )
