"""Allow or block pages by URL, using only DataFrame operations.

Matching rules take precedence. All other pages are classified by host reputation in the link graph, which is seeded
with the hosts that the rules allow or block entirely and the hosts whose name contains a spam term.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tickstrata.llm.link_graph import host_reputation
from tickstrata.sources.scratch import ScratchDirectory, materialize

ALLOW, BLOCK = "allow", "block"

# Gambling, pharmacy and adult spam terms. A host whose name contains one as a whole word is a blocked seed.
SPAM_TERMS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Maximum number of labels in a DNS name.
_MAX_LABELS = 127
_LINK_HOST_PATTERN = (
    r"""(?i)<a(?:\s[^<>]*?)?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end. Empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end. Empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_hyperlink_edges(pages: DataFrame) -> DataFrame:
    """Extract ``source, target`` edges from the host of each page's ``url`` to the hosts linked in its ``html``."""
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    edges = pages.select(
        url_host(col("url")).alias("source"), explode(linked_hosts).alias("target")
    )
    return edges.filter("source != ''").withColumn(
        "target", _ascii_lower(col("target"))
    )


def build_parent_domain_edges(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges between each ``host`` and its parent domain, so a site's hosts share reputation."""
    with_parent = hosts.select(
        "host", regexp_extract("host", r"^[^.]+\.(.+\.[a-z][^.]*)$", 1).alias("parent")
    )
    return with_parent.filter("parent != ''").selectExpr(
        "stack(2, host, parent, parent, host) AS (source, target)"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    edges: DataFrame | None = None,
    spam_terms: Sequence[str] = SPAM_TERMS,
    max_distrust: float = 0.1,
    steps: int = 20,
) -> DataFrame:
    """Classify each row of ``pages``, returning ``page_id, host, path, rule, verdict, trust, distrust``.

    ``rules`` has the columns ``action`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains by path prefix. The longest match wins, and block rules win ties. If no rule matches, a page is
    blocked when its host's distrust exceeds its trust by more than ``max_distrust``; an isolated seed scores 0.15.
    ``edges`` defaults to the union of ``extract_hyperlink_edges`` and ``build_parent_domain_edges``.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Duplicate rows and null ids are
    classified normally. Rules with a null field or an unknown action are ignored, as are other columns. Empty input
    produces empty output, and URL length is unlimited.
    """
    url = col("url")
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    with ScratchDirectory(pages.sparkSession) as scratch:
        hosts = scratch.store(_with_rules(parsed_urls.select("host").distinct(), rules))
        edges = (
            extract_hyperlink_edges(pages).union(build_parent_domain_edges(hosts))
            if edges is None
            else edges
        )
        reputation = host_reputation(
            edges, _label_seed_hosts(hosts, spam_terms), steps=steps
        )
        # Materialize so that the join below shuffles both sides and Spark can split skewed host partitions.
        scored_hosts = materialize(
            hosts.join(reputation, "host", "left").fillna(0.0, ["trust", "distrust"])
        )

    with_rule = parsed_urls.join(scored_hosts, "host").withColumn(
        "winner", _first_matching_rule(col("path"))
    )
    rule_verdict = when(col("winner.blocks"), BLOCK).when(~col("winner.blocks"), ALLOW)
    reputation_verdict = when(
        col("distrust") - col("trust") > max_distrust, BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce(rule_verdict, reputation_verdict).alias("verdict")
    return with_rule.select(
        "page_id", "host", "path", "winner.rule", verdict, "trust", "distrust"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, sorted by precedence."""
    domain = _ascii_lower(col("host"))
    rule_name = concat(domain, "path")
    rule = struct(
        length(rule_name),
        (col("action") == BLOCK).alias("blocks"),
        rule_name.alias("rule"),
        "path",
    )
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK) & rule_name.isNotNull())
    domain_rules = valid_rules.select(
        domain.alias("domain"), rule.alias("rule")
    ).distinct()
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(_MAX_LABELS)))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    host_rules = hosts.withColumn("domain", explode(domains)).join(
        domain_rules, "domain", "left"
    )
    return host_rules.groupBy("host").agg(
        sort_array(collect_list("rule"), asc=False).alias("rules")
    )


def _first_matching_rule(path: Column) -> Column:
    return get(F.filter("rules", lambda rule: path.startswith(rule["path"])), 0)


def _label_seed_hosts(hosts: DataFrame, spam_terms: Sequence[str]) -> DataFrame:
    """Label hosts with a spam term as untrusted, and others by their root path rule (null, not a seed, if none)."""
    is_spam = exists(split("host", "[^a-z]+"), lambda word: word.isin(list(spam_terms)))
    return hosts.select(
        "host",
        (~is_spam & ~_first_matching_rule(lit("/"))["blocks"]).alias("is_trusted"),
    )
