"""URL filtering based on allow/block rules and the host-level link graph.

Rules classify the pages they match and seed the scores of those pages' hosts. Trust propagates forward
along links, because good hosts rarely link to bad ones. Distrust propagates backward, because a host
is responsible for its own outbound links. Both scores are personalised PageRank.

A bad host's distrust is split among all hosts that link to it, so it is a weak signal at high in-degree.
Exposure is not diluted this way: it measures how much of a host's outbound linking leads to blocked pages.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.text import lower_ascii
from trackmill.llm.tasks import materialize_compressed, checkpoint_for_joins
from trackmill.operators.skew import find_skewed_keys, join_lookup, salted_join
from trackmill.workspace import releasing_tables

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Also match comments and scripts so that anchor tags inside them are skipped.
_ANCHOR_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|a(\s[^<>]*))"
)
_HREF_HOST_PATTERN = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]*)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*+=\s*+["']?[\w ]*\b(?:nofollow|sponsored|ugc)\b"""


class UrlRule(NamedTuple):
    """A rule matching URLs on a lowercase `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    max_distrust: float = 0.4,
    damping: float = 0.85,
    steps: int = 30,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust`, `distrust` and `exposure` to pages with `url` and `html`.

    The longest matching rule sets the verdict, and block rules win ties. An unmatched page is blocked if
    its host's distrust or exposure exceeds its trust by more than `max_distrust`. Each host is seeded with
    the fractions of its pages that rules allow and block, so a fully listed host has a seed weight of 1.

    A url that is null or lacks `://` gets an empty host and path, is excluded from the graph and is
    allowed. Null html has no links. Duplicate links count once, and duplicate rows each get a verdict.
    Pages are scanned in full regardless of length. Other columns are preserved unless they share a name
    with an output column. Empty input produces empty output.
    """
    parsed_df = pages.withColumns(
        {"host": lower_ascii(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    with_rule_df = parsed_df.withColumn("rule", _longest_matching_rule(rules))
    with releasing_tables():
        valid_df = with_rule_df.filter("host != ''")
        page_links = materialize_compressed(
            valid_df.select(
                "host", "rule.verdict", _extract_linked_hosts().alias("targets")
            ),
            "page-links",
        )
        edges = (
            page_links.select("host", F.explode("targets").alias("target"))
            .filter("host != target")
            .distinct()
        )
        seeds = page_links.groupBy("host").agg(
            _verdict_fraction("allow").alias("trust"),
            _verdict_fraction("block").alias("distrust"),
        )
        graph = materialize_compressed(edges, "host-links"), materialize_compressed(
            seeds, "host-shares"
        )
        scores = propagate_trust(*graph, damping, steps).join(
            exposure(*graph, damping, steps), "host", "left"
        )
        scores = materialize_compressed(scores, "host-scores", keep=True)
    score_cols = ["trust", "distrust", "exposure"]
    scored_df = join_lookup(
        with_rule_df.drop(*score_cols), scores, ["host"], "left"
    ).fillna(0.0, score_cols)
    link_verdict = F.when(
        F.greatest("distrust", "exposure") - F.col("trust") > max_distrust, "block"
    ).otherwise("allow")
    return scored_df.withColumns(
        {
            "rule": F.col("rule.name"),
            "verdict": F.coalesce("rule.verdict", link_verdict),
        }
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 30
) -> DataFrame:
    """Propagate seeds (host, trust, distrust) over distinct edges (host, target), omitting unreached hosts.

    At each step a host forwards `damping` times the weight it just received, splitting trust evenly over
    its outbound links and distrust over its inbound links. A host's score is the total weight received.
    This is its personalised PageRank up to a constant factor, so thresholds are independent of graph
    size. After `steps` iterations, at most `damping ** steps` of the seed weight is left to propagate.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, host, target, false, target, host) AS (trusting, host, target)"
    )
    seed_weights = seeds.selectExpr(
        "stack(2, true, host, trust, false, host, distrust) AS (trusting, host, weight)"
    )
    step_weights = islice(
        _iter_propagation_steps(
            materialize_compressed(bidirectional_edges, "arcs"),
            materialize_compressed(seed_weights.filter("weight > 0"), "seeds"),
            damping,
        ),
        steps + 1,
    )
    return (
        reduce(DataFrame.union, step_weights)
        .groupBy("host")
        .agg(
            F.expr("sum(if(trusting, weight, 0)) AS trust"),
            F.expr("sum(if(trusting, 0, weight)) AS distrust"),
        )
    )


def exposure(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 30
) -> DataFrame:
    """Compute each host's `exposure`: its seed distrust plus `damping` times the mean exposure of its link targets.

    A host that links only to a fully blocked host scores at least `damping`, regardless of the target's in-degree.
    Paths of up to `steps` links contribute. Unreached hosts are omitted.
    """
    reversed_edges = edges.selectExpr(
        "false AS trusting", "target AS host", "host AS target"
    )
    seed_weights = seeds.selectExpr(
        "false AS trusting", "host", "distrust AS weight"
    ).filter("weight > 0")
    step_weights = islice(
        _iter_propagation_steps(reversed_edges, seed_weights, damping, averaged=True),
        steps + 1,
    )
    return (
        reduce(DataFrame.union, step_weights)
        .groupBy("host")
        .agg(F.sum("weight").alias("exposure"))
    )


def _iter_propagation_steps(
    edges: DataFrame, weights: DataFrame, damping: float, averaged: bool = False
) -> Iterator[DataFrame]:
    """Yield the seed weights, then the weights received at each step, until none are left to propagate.

    Weights are normalized by the source's out-degree or, if `averaged`, by the target's in-degree.
    Edges are partitioned once, with skewed source hosts salted, so each step shuffles only the weights.
    """
    yield weights
    if edges.isEmpty():
        return
    source_keys = ["trusting", "host"]
    salted_keys = ["trusting", "host", "slice"]
    skewed_keys_df = F.broadcast(find_skewed_keys(edges, source_keys))
    num_salts = F.coalesce("slices", F.lit(1))
    edge_salt = F.pmod(F.hash("target"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys_df, source_keys, "left")
            .withColumn("slice", salt)
            .drop("slices")
        )

    degree_keys = ["trusting", "target"] if averaged else source_keys
    shares = edges.groupBy(*degree_keys).agg((damping / F.count("*")).alias("share"))
    if averaged:
        weighted_edges = add_salt(salted_join(edges, shares, degree_keys), edge_salt)
    else:
        weighted_edges = add_salt(edges, edge_salt).join(
            add_salt(shares, all_salts), salted_keys
        )
    partitioned_edges = checkpoint_for_joins(weighted_edges, salted_keys)
    while not weights.isEmpty():
        contributions = partitioned_edges.join(
            add_salt(weights, all_salts), salted_keys
        ).groupBy("trusting", F.col("target").alias("host"))
        weights = materialize_compressed(
            contributions.agg(F.sum(F.col("weight") * F.col("share")).alias("weight")),
            "received",
        )
        yield weights


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _longest_matching_rule(rules: Iterable[UrlRule]) -> Column:
    candidates = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is 'allow' or 'block', not {verdict!r}."
            )
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _extract_linked_hosts() -> Column:
    """Extract the distinct hosts of a page's absolute links, excluding nofollow, sponsored and ugc links."""
    tags = F.filter(
        F.regexp_extract_all("html", F.lit(_ANCHOR_TAG_PATTERN), 1),
        lambda tag: ~tag.rlike(_NOFOLLOW_PATTERN),
    )
    hosts = F.array_remove(
        F.transform(tags, lambda tag: F.regexp_extract(tag, _HREF_HOST_PATTERN, 1)), ""
    )
    return F.array_distinct(F.transform(hosts, lambda host: lower_ascii(host)))


def _verdict_fraction(verdict: str) -> Column:
    return F.count_if(F.col("verdict") == verdict) / F.count("*")
