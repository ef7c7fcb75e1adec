"""URL filtering with static rules and empirical Bayes host reputation.

Bad-page rates follow a hierarchical beta model: a host's rate is centred on its registered domain's, the
domain's on its suffix's, and the suffix's on the whole crawl's. The concentration at each level is
estimated from the data. Everything is implemented with built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    sqrt,
    substring_index,
    try_divide,
    when,
)

from teamscore.llm.columns import ascii_lower, collection_literal
from teamscore.llm.stored import CheckpointedTable, checkpoint_table

# Common multi-label public suffixes. Any single label also counts as a suffix.
COMPOUND_SUFFIXES = (
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.pl com.tr com.tw "
    "edu.au gov.uk ne.jp net.au or.jp org.au org.uk"
).split()

LEVELS = ("host", "domain", "suffix", "crawl")

# Prior strength as a page pseudocount: the default when a level's dispersion cannot be estimated, and its bounds.
DEFAULT_STRENGTH = 10.0
WEAKEST_STRENGTH = 1.0
STRONGEST_STRENGTH = 1000.0

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w{1,10};"


@dataclass(frozen=True)
class UrlRule:
    """A fixed ``verdict``, allow or block, for a host and its subdomains under a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def is_junk_page(html: Column, max_symbols_per_word: float = 0.3) -> Column:
    """Flag pages whose visible text has a high symbol-to-word ratio, as a heuristic label for unlabelled crawls.

    Returns null (unlabelled) for a page with no visible words.
    """
    visible_text = regexp_replace(html, _MARKUP_PATTERN, " ")
    symbol_count, word_count = (
        regexp_count(visible_text, lit(pattern)) for pattern in (r"[#$%&*|!]", r"\S+")
    )
    return try_divide(symbol_count, word_count) > max_symbols_per_word


def compute_host_reputation(
    outcomes_df: DataFrame, suffixes: DataFrame | Collection[str] = COMPOUND_SUFFIXES
) -> CheckpointedTable:
    """Compute the beta posterior (``alpha``, ``beta``) of the ``bad`` page rate for each ``host`` parsed from ``url``.

    ``suffixes`` holds lines in Public Suffix List format, including wildcards (``*.ck``), exceptions
    (``!www.ck``) and comments, so the list can be passed straight from ``spark.read.text``. Rows with a null
    ``bad`` are unlabelled; a host with only such rows inherits from its domain. Duplicate rows are counted
    separately, URLs without a host are grouped under the empty host, other columns are ignored, and empty
    input returns no rows.
    """
    counts_df = outcomes_df.groupBy(extract_host(col("url")).alias("host")).agg(
        F.count("bad").cast("double").alias("labelled"),
        count_if("bad").cast("double").alias("bad"),
    )
    if not isinstance(suffixes, DataFrame):
        suffixes = outcomes_df.sparkSession.range(1).select(
            explode(collection_literal(list(suffixes), "array<string>"))
        )
    hosts = checkpoint_table(
        _with_domain_and_suffix(counts_df, _parse_suffix_rules(suffixes)).withColumn(
            "crawl", lit("")
        )
    )
    return checkpoint_table(
        _compute_posteriors(hosts.rows, LEVELS).select(
            "host", "domain", "labelled", "bad", "alpha", "beta"
        )
    )


def join_page_labels(pages_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Left-join labels on ``page_id``, returning ``url`` and ``bad``: true if any label is bad, null if unlabelled."""
    page_labels = checkpoint_table(
        labels_df.groupBy("page_id").agg(
            bool_or(col("bad").cast("boolean")).alias("bad")
        )
    )
    return page_labels.attach_to(
        pages_df.select("page_id", "url"), ["page_id"], "left"
    ).select("url", "bad")


def classify_urls(
    pages_df: DataFrame,
    reputation: CheckpointedTable,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_floor`` per page.

    The longest rule matching the ``url`` applies, with ties broken by rule order. If no rule matches, a
    page is blocked when its host's rate exceeds ``max_bad_rate`` with the given ``confidence``, that is,
    when the posterior's lower bound ``bad_rate_floor`` does. Hosts missing from ``reputation`` are allowed,
    with null rates. Duplicate rows are preserved, ids may be null, other columns are ignored, and empty
    input returns no rows.
    """
    host = col("host")
    path = col("path")
    alpha = col("alpha")
    beta = col("beta")
    host_rates = reputation.select(
        "host",
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_lower_bound(alpha, beta, confidence).alias("bad_rate_floor"),
    )
    parsed_df = pages_df.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )

    def apply_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(is_match, array(lit(str(rule)), lit(rule.verdict)))

    reputation_verdict = when(col("bad_rate_floor") > max_bad_rate, "block").otherwise(
        "allow"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    decision = coalesce(
        *map(apply_rule, sorted_rules),
        array(lit(None).cast("string"), reputation_verdict),
    )
    return host_rates.attach_to(parsed_df, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "bad_rate",
        "bad_rate_floor",
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Estimate a beta distribution's one-sided lower bound at the given confidence, using Paulson's approximation.

    The approximation requires shape parameters of at least 1. For smaller ones the bound is conservatively low.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(1.0))
    c, d = 1 / (9 * alpha), 1 / (9 * beta)
    margin = F.pow(1 - c, 2) - z * z * c
    cube_root = margin / (
        (1 - c) * (1 - d) + z * sqrt(margin * d + F.pow(1 - d, 2) * c)
    )
    odds = alpha / beta * F.pow(cube_root, 3)
    return when((alpha >= 1) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _parse_suffix_rules(lines_df: DataFrame) -> CheckpointedTable:
    """Parse suffix rules into one row per suffix (``tail``), with ``exception``, ``wildcard`` and ``plain`` flags."""
    rule = col("rule")
    rule_types = {
        "exception": rule.startswith("!"),
        "wildcard": rule.startswith("*."),
        "plain": ~rule.rlike("^[!*]"),
    }
    rules_df = lines_df.select(
        lower(regexp_extract(lines_df.columns[0], r"^\s*([^\s/]*)", 1)).alias("rule")
    )
    rules_by_suffix = rules_df.where(rule != "").groupBy(
        regexp_replace(rule, r"^(!|\*\.)", "").alias("tail")
    )
    return checkpoint_table(
        rules_by_suffix.agg(
            *(bool_or(condition).alias(name) for name, condition in rule_types.items())
        )
    )


def _with_domain_and_suffix(hosts_df: DataFrame, rules: CheckpointedTable) -> DataFrame:
    """Add each host's registered ``domain`` and ``suffix``. IP addresses are their own domains and share one suffix.

    Exception rules take precedence. Otherwise, the longest rule that leaves a label before the suffix applies.
    """
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    depth = col("depth")
    num_labels = regexp_count(hostname, lit(r"\.")) + 1
    max_rule_dots = (
        rules.rows.select(F.max(regexp_count("tail", lit(r"\.")))).first()[0] or 0
    )
    candidates_df = hosts_df.withColumn(
        "depth", explode(sequence(lit(1), least(num_labels, lit(max_rule_dots + 1))))
    )
    joined_df = rules.attach_to(
        candidates_df.withColumn("tail", _last_labels(hostname, depth)),
        ["tail"],
        "left",
    )

    rule_depth = when(col("wildcard") & (depth + 1 < num_labels), depth + 1).when(
        col("plain") & (depth < num_labels), depth
    )
    suffix_depth = coalesce(
        F.max(when(col("exception"), depth - 1)), F.max(rule_depth), lit(1)
    ).alias("depth")
    is_ip_address = hostname.rlike(r"^(\[|[\d.]+\z)")
    domain = when(is_ip_address, hostname).otherwise(_last_labels(hostname, depth + 1))
    suffix = when(is_ip_address, ".").otherwise(_last_labels(hostname, depth))
    suffix_depths_df = joined_df.groupBy(hosts_df.columns).agg(suffix_depth)
    return suffix_depths_df.select(
        *hosts_df.columns, domain.alias("domain"), suffix.alias("suffix")
    )


def _last_labels(name: Column, count: Column) -> Column:
    return call_function("substring_index", name, lit("."), -count)


def _compute_posteriors(groups: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add ``alpha`` and ``beta`` to the first level's groups, propagating evidence up the hierarchy and priors down."""
    labelled, bad = col("labelled"), col("bad")
    parent_keys = list(levels[1:])
    if not parent_keys:
        return groups.withColumns({"alpha": bad + 1, "beta": labelled - bad + 1})

    # Pages in a group are correlated, so its effective sample size for the parent is capped near the prior strength.
    strength = _prior_strength(groups, parent_keys)
    discount = (strength + 1) / (strength + labelled)
    discounted_sums = (
        F.sum(col(name) * discount).alias(name) for name in ("labelled", "bad")
    )
    parents = checkpoint_table(groups.groupBy(parent_keys).agg(*discounted_sums))
    priors = CheckpointedTable(
        _compute_posteriors(parents.rows, parent_keys).select(
            *parent_keys, "alpha", "beta"
        ),
        parents.count,
    )

    # A group's prior is its parent's posterior excluding the group's own pages, widened by the level's dispersion.
    parent_alpha = col("alpha") - bad * discount
    parent_beta = col("beta") - (labelled - bad) * discount
    prior_weight = strength / (parent_alpha + parent_beta + strength + 1)
    posterior = {
        "alpha": parent_alpha * prior_weight + bad,
        "beta": parent_beta * prior_weight + labelled - bad,
    }
    return priors.attach_to(groups, parent_keys).withColumns(posterior)


def _prior_strength(groups: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the beta-binomial concentration from the overdispersion of sibling groups' rates."""
    labelled, bad = col("labelled"), col("bad")
    page_count = F.sum(labelled)
    dof = F.count("*") - 1
    rate = F.sum(bad) / page_count
    variance = rate * (1 - rate)
    groups_by_parent = groups.where(labelled > 0).groupBy(parent_keys)
    moments_df = groups_by_parent.agg(
        (F.sum(bad * bad / labelled) - page_count * rate * rate - variance * dof).alias(
            "excess"
        ),
        (variance * (page_count - F.sum(labelled * labelled) / page_count - dof)).alias(
            "room"
        ),
    )
    excess, max_excess = moments_df.select(F.sum("excess"), F.sum("room")).first()
    if not max_excess or max_excess < 1:
        return DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess - 1, WEAKEST_STRENGTH), STRONGEST_STRENGTH)
        if excess > 0
        else STRONGEST_STRENGTH
    )
