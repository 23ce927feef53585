"""Allows or blocks URLs using explicit rules, falling back to host reputation if none matches.

Reputation uses a hierarchical beta-binomial model. A host's bad-page rate has a prior centred on
its registered domain's rate, the domain's on its suffix's, and the suffix's on the corpus-wide
rate. Prior strength is estimated from the data at each level, so hosts with few labelled pages are
shrunk towards their parent, while hosts with many rely mostly on their own labels.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    transform,
    try_divide,
    when,
)

from riskloom.llm.expressions import WORD_PATTERN, ascii_lower, index_range, let
from riskloom.llm.quality import SYMBOL_PATTERN
from riskloom.operators.skew import lookup_small_table
from riskloom.session import checkpoint

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass a complete list for a production crawl.
MULTI_LABEL_SUFFIXES = (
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
    "ne.jp",
    "net.au",
    "org.au",
    "org.uk",
)

# URL keywords that indicate gambling, pornography, drugs or link spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

PARENT_LEVELS = ("domain", "suffix", "corpus")

# Prior strength as a pseudo-count of pages. The default applies when it can't be estimated.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0


class BlockPolicy(NamedTuple):
    """Block a host if its bad-page rate exceeds `max_bad_share` with the given `confidence`."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: DataFrame,
    policy: BlockPolicy = BlockPolicy(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `lower_bound` for each page's `url`.

    `labels` has a `url` and a `bad` flag; rows with nulls are ignored, and duplicates each count.
    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains by path
    prefix. The longest matching rule applies, and blocking rules take precedence on ties. A URL
    that is null or lacks `://` gets an empty host and path, and is allowed.
    """
    parsed_pages = pages.select(
        struct("*").alias("page"),
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    hosts = checkpoint(
        compute_host_reputation(parsed_pages.select("host"), labels, policy)
    )
    host_lookup = hosts.join(_rules_by_host(hosts, rules), "host", "left")
    best_rule = array_max(
        F.filter("rules", lambda rule: startswith("path", rule["path"]))
    )
    reputation_verdict = when(
        col("lower_bound") > policy.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": best_rule["name"],
        "verdict": coalesce(
            best_rule["verdict"], when(col("host") == "", ALLOW), reputation_verdict
        ),
        "bad_share": col("bad_share"),
        "lower_bound": col("lower_bound"),
    }
    return lookup_small_table(parsed_pages, host_lookup, ["host"]).select(
        *(
            col("page")[name].alias(name)
            for name in pages.columns
            if name.lower() not in new_columns
        ),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def compute_host_reputation(
    hosts: DataFrame, labels: DataFrame, policy: BlockPolicy = BlockPolicy()
) -> DataFrame:
    """Return the posterior mean `bad_share` and `lower_bound` per host in `hosts` or `labels`."""
    is_bad = col("bad").cast("boolean")
    observations = labels.select(extract_host(col("url")).alias("host"), is_bad).filter(
        col("host") != ""
    )
    level_stats = (
        observations.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(count("bad").alias("n"), count_if("bad").alias("n_bad"))
        .withColumns(
            {
                "corpus": lit(""),
                **_extract_parent_domains(col("host"), policy.long_suffixes),
            }
        )
    )
    levels = []
    for depth, parent_col in enumerate(PARENT_LEVELS):
        children = checkpoint(level_stats)
        strength = _estimate_prior_strength(children, parent_col)
        levels.append((children, parent_col, strength))
        effective_counts = [
            F.sum(_effective_sample_size(name, strength)).alias(name)
            for name in ("n", "n_bad")
        ]
        level_stats = children.groupBy(*PARENT_LEVELS[depth:]).agg(*effective_counts)
    level_stats = level_stats.withColumns({"alpha": lit(1.0), "beta": lit(1.0)})
    for children, parent_col, strength in reversed(levels):
        level_stats = _with_priors(children, level_stats, parent_col, strength)
    alpha = col("alpha") + col("n_bad")
    beta = col("beta") + col("n") - col("n_bad")
    return level_stats.select(
        "host",
        (alpha / (alpha + beta)).alias("bad_share"),
        beta_lower_bound(alpha, beta, policy.confidence).alias("lower_bound"),
    )


def label_pages(pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Generate heuristic labels for an unlabelled crawl from each page's `url` and `html`.

    A page is bad if its URL contains a spam word or its visible text has more than one symbol or
    exclamation mark per five words. Otherwise, a page with no visible words gets a null label.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*+>|&#?\w{1,10};"
    spam_pattern = (
        rf"(?i)(?<![a-z])({'|'.join(map(re.escape, spam_words)) or '(?!)'})(?![a-z])"
    )

    def exceeds_symbol_ratio(text: Column) -> Column:
        n_symbols, n_words = (
            regexp_count(text, lit(p)) for p in (f"{SYMBOL_PATTERN}|!", WORD_PATTERN)
        )
        return try_divide(n_symbols, n_words) > 0.2

    is_low_quality = let(
        regexp_replace("html", markup_pattern, " "), exceeds_symbol_ratio
    )
    return pages.select(
        "url", (col("url").rlike(spam_pattern) | is_low_quality).alias("bad")
    )


def extract_host(url: Column) -> Column:
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the lower credible bound of a beta distribution, its `1 - confidence` quantile.

    The log-odds density is integrated on a grid that is fine near the mode and coarser in the
    tails, which handles anything from fractional page counts to billions.
    """

    def compute_quantiles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        grid = np.linspace(-14, 14, 1025)
        log_odds = np.log(a / b) + np.minimum(np.sqrt(1 / a + 1 / b), 1) * np.sinh(grid)
        log_density = a * log_odds - (a + b) * np.logaddexp(0, log_odds)
        mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(
            grid
        )
        reached_quantile = mass.cumsum(axis=1) >= (1 - confidence) * mass.sum(
            axis=1, keepdims=True
        )
        return 0.5 + 0.5 * np.tanh(
            log_odds[np.arange(len(a)), reached_quantile.argmax(axis=1)] / 2
        )

    @arrow_udf("double")
    def lower_bound(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        params = np.array([alphas.to_numpy(), betas.to_numpy()])[:, :, None]
        chunks = np.array_split(params, len(alphas) // 256 + 1, axis=1)
        return pa.array(np.concatenate([compute_quantiles(*chunk) for chunk in chunks]))

    return lower_bound(alpha, beta)


def _extract_parent_domains(
    host: Column, long_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the public suffix and registered domain. An IP address is its own domain."""
    hostname = regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    suffixes = _endings(hostname)
    last_index = size(suffixes) - 1
    is_public_suffix = transform(
        suffixes, lambda suffix, i: suffix.isin(*long_suffixes) | (i == last_index)
    )
    suffix_index = array_position(is_public_suffix, True).cast("int") - 1
    is_ip = hostname.rlike(r"^([0-9.]+|\[.*\])$")
    return {
        "suffix": when(is_ip, "").otherwise(suffixes[suffix_index]),
        "domain": when(is_ip, hostname).otherwise(
            suffixes[greatest(suffix_index - 1, lit(0))]
        ),
    }


def _endings(host: Column) -> Column:
    """Return all domain suffixes of `host`, e.g. `a.b.c`, `b.c` and `c` for `a.b.c`."""
    return let(
        size(split(host, r"\.")),
        lambda n: transform(
            index_range(n),
            lambda i: call_function("substring_index", host, lit("."), i - n),
        ),
    )


def _effective_sample_size(count_col: str, strength: float) -> Column:
    """Discount a child's count so it adds at most `strength + 1` independent pages to its parent."""
    return col(count_col) * (strength + 1) / (col("n") + strength)


def _with_priors(
    children: DataFrame, parents: DataFrame, parent_col: str, strength: float
) -> DataFrame:
    """Add the prior parameters `alpha` and `beta` to `children`.

    Each prior is centred on the parent's posterior, excluding the child's own pages to avoid double
    counting. The more uncertain that posterior, the further the prior weakens below `strength`.
    """
    parent_posteriors = parents.select(
        parent_col,
        (col("alpha") + col("n_bad")).alias("parent_bad"),
        (col("alpha") + col("beta") + col("n")).alias("parent_n"),
    )
    n_others = col("parent_n") - _effective_sample_size("n", strength)
    mean = (col("parent_bad") - _effective_sample_size("n_bad", strength)) / n_others
    effective_strength = strength * n_others / (strength + n_others + 1)
    joined = lookup_small_table(children, parent_posteriors, [parent_col])
    return joined.withColumns(
        {"alpha": effective_strength * mean, "beta": effective_strength * (1 - mean)}
    )


def _estimate_prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate prior strength by the method of moments, from the variance in sibling bad-page rates.

    For a prior with mean m and strength s, the observed rate over n pages has variance
    m (1 - m) (1 / n + (1 - 1 / n) / (s + 1)).
    """
    sibling_stats = (
        children.filter(col("n") > 1)
        .groupBy(parent_col)
        .agg(
            count("*").alias("k"),
            expr("avg(n_bad / n) AS m"),
            expr("var_samp(n_bad / n) AS observed"),
            expr("avg(1 / n) AS chance"),
        )
        .withColumn("greatest", expr("m * (1 - m) + observed / k"))
    )
    excess_variance = expr("sum((k - 1) * (observed - greatest * chance))")
    max_excess_variance = expr("sum((k - 1) * greatest * (1 - chance))")
    correlation = sibling_stats.agg(
        try_divide(excess_variance, max_excess_variance)
    ).first()[0]
    if correlation is None:
        return DEFAULT_STRENGTH
    return max(MIN_STRENGTH, 1 / max(correlation, 1 / (MAX_STRENGTH + 1)) - 1)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, as structs that compare by priority."""
    rule_host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    name = concat(rule_host, path)
    rule = struct(
        length(name).alias("size"), "verdict", name.alias("name"), path.alias("path")
    )
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK))
    return (
        hosts.select("host", explode(_endings(col("host"))).alias("ending"))
        .join(
            valid_rules.select(rule_host.alias("ending"), rule.alias("rule")), "ending"
        )
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
