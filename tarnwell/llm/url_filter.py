"""Allow or block pages using URL rules, falling back to link-based host reputation.

Trust propagates along links from trusted hosts as a personalised PageRank (Gyöngyi et al., 2004).
Distrust propagates along reversed links from blocked hosts, because a host should be penalised for
linking to spam, not for being linked from it (Krishnan and Raj, 2006). Each iteration propagates
both scores in the same join.

Pages are reduced to host edges before any shuffle, and all logic uses native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tarnwell.errors import InvalidSetting
from tarnwell.llm.blocks import salted_lookup_join
from tarnwell.operators.skew import find_hot_keys, salted_join
from tarnwell.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PARENT_DOMAIN_PATTERN = r"^[^.]+\.([^.]+\.[^:]*[^.:\d])(?::\d+)?$"
_LINKED_HOST_PATTERN = (
    r"""<[aA]\s(?i:(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+))"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. A seed scores at least ``1 - damping`` regardless of graph size.

    ``tie_subdomains`` adds bidirectional edges between each host and its parent domain, so hosts
    on the same site share their reputation. Top-level domains are excluded as parents.
    """

    damping: float = 0.85
    passes: int = 10
    block_from: float = 0.1
    tie_subdomains: bool = True


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: tuple[str, ...] = (),
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``verdict``, ``host`` and ``path``
    and may be a blocklist of any size. A rule matches pages on its host and all subdomains by path
    prefix. The longest matching rule takes precedence, with ties resolved in favour of blocking.

    A host is a blocked seed if rules block most of its pages, or if its name contains one of the
    ``blocked_words`` delimited by non-letters. Otherwise it is a trusted seed if rules allow most
    of its pages. A page with no matching rule is blocked if its host's distrust is at least
    ``config.block_from`` and exceeds its trust.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Null HTML yields
    no links. A rule without a host matches nothing, and one without a path matches every path.
    Duplicate pages are classified and counted separately.
    """
    parsed_df = _with_host_and_path(pages)
    labelled_df = materialize(_with_rule(parsed_df.drop("html"), rules), "ruled-pages")
    seeds = materialize(_build_seeds(labelled_df, blocked_words), "hosts")
    edges = host_edges(pages)
    if config.tie_subdomains:
        edges = edges.union(_subdomain_edges(seeds))
    scores = propagate_trust(edges, seeds, config)
    scored_df = salted_lookup_join(labelled_df, scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= config.block_from) & (
        col("distrust") > col("trust")
    )
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def host_edges(pages: DataFrame) -> DataFrame:
    """Extract a (``source``, ``target``) host edge for each external host that a page links to."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = _with_host_and_path(pages).select(
        col("host").alias("source"), explode(targets).alias("target")
    )
    return links.withColumn("target", _ascii_lower(col("target"))).filter(
        "source != '' AND source != target"
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every host reached from the seeds.

    ``seeds`` has ``host`` and its ``trust`` and ``distrust`` weights. Edges are deduplicated, so
    repeating a link cannot inflate a score. Dangling hosts propagate nothing, which is equivalent
    to redistributing their scores to the seeds, up to a constant factor.
    """
    transitions = _compute_transition_weights(
        materialize(edges.distinct(), "host-edges")
    )
    restart_cols = [
        (col(name) * (1 - config.damping)).alias(name) for name in ("trust", "distrust")
    ]
    scores = restart_scores = seeds.filter("trust > 0 OR distrust > 0").select(
        "host", *restart_cols
    )
    hot_keys = find_hot_keys("host", transitions)
    for _ in range(config.passes):
        contributions = salted_join(transitions, scores, hot_keys).select(
            col("neighbour").alias("host"),
            (col("trust") * col("trust_share") * config.damping).alias("trust"),
            (col("distrust") * col("distrust_share") * config.damping).alias(
                "distrust"
            ),
        )
        totals = (F.sum(name).alias(name) for name in ("trust", "distrust"))
        scores = materialize(
            contributions.union(restart_scores).groupBy("host").agg(*totals),
            "host-scores",
        )
    return scores


def _compute_transition_weights(edges: DataFrame) -> DataFrame:
    """Compute the fraction of a ``host``'s trust or distrust propagated to each ``neighbour``."""
    adjacency_df = edges.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (host, neighbour, outward)"
    )
    degrees = adjacency_df.groupBy("host").agg(
        count_if("outward").alias("out"), count_if(~col("outward")).alias("in")
    )
    weights = salted_lookup_join(adjacency_df, degrees, "host").select(
        "host",
        "neighbour",
        when(col("outward"), 1 / col("out")).otherwise(0.0).alias("trust_share"),
        when(~col("outward"), 1 / col("in")).otherwise(0.0).alias("distrust_share"),
    )
    return materialize(weights, "host-flows")


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path"), "html"
    )


def _with_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each page's best matching ``rule`` and its ``verdict``.

    Rules are equi-joined to distinct hosts on domain suffix, then joined to pages on host.
    """
    clean_df = rules.filter("host != ''").select(
        "verdict",
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("path"),
    )
    is_invalid = col("verdict").isNull() | ~col("verdict").isin(ALLOW, BLOCK)
    max_depth, has_invalid = clean_df.agg(
        F.max(size(split("domain", r"\."))), bool_or(is_invalid)
    ).first()
    if has_invalid:
        raise InvalidSetting(f"a rule's verdict is {ALLOW} or {BLOCK}")
    suffixes = array(
        *(
            substring_index("host", ".", -depth)
            for depth in range(1, (max_depth or 1) + 1)
        )
    )
    domains = (
        pages.select("host")
        .distinct()
        .withColumn("domain", explode(array_distinct(suffixes)))
    )
    rule_name = concat("domain", "path")
    rule_struct = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    domain_rules = clean_df.groupBy("domain").agg(
        collect_set(rule_struct).alias("rules")
    )
    matches = salted_lookup_join(
        domains, materialize(domain_rules, "domain-rules"), "domain"
    )
    host_rules = materialize(
        matches.groupBy("host").agg(expr("flatten(collect_list(rules)) rules")),
        "host-rules",
    )
    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule.path))
    )
    joined_df = salted_lookup_join(pages, host_rules, "host", "left").withColumn(
        "best", best_rule
    )
    return joined_df.select("page_id", "host", "path", "best.rule", "best.verdict")


def _build_seeds(labelled_df: DataFrame, blocked_words: tuple[str, ...]) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    words = array(*(lit(word.lower()) for word in blocked_words if word)).cast(
        "array<string>"
    )
    is_blocked = has_majority(BLOCK) | arrays_overlap(split("host", "[^a-z]+"), words)
    is_trusted = has_majority(ALLOW) & ~is_blocked
    by_host = labelled_df.filter("host != ''").groupBy("host")
    return by_host.agg(
        is_trusted.cast("double").alias("trust"),
        is_blocked.cast("double").alias("distrust"),
    )


def _subdomain_edges(hosts: DataFrame) -> DataFrame:
    """Link hosts and their parent domains in both directions, skipping TLDs and partial IP addresses."""
    parents = hosts.select(
        "host", regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1).alias("parent")
    ).filter("parent != ''")
    return parents.selectExpr(
        "stack(2, host, parent, parent, host) AS (source, target)"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)
