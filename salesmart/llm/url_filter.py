"""Allow or block web pages using URL rules and host reputation propagated over the link graph.

Trust is personalised PageRank seeded from allowed hosts (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust is seeded from blocked hosts and follows reversed links, penalizing hosts
that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).

A null URL, or one without '://', has an empty host and path; it is excluded from the graph and
allowed. A page with null HTML has no links. All input rows are returned, including duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import corpus
from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import IterativeMaterializer

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Captures the host of an anchor tag whose href is absolute or protocol-relative ('//').
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_NODE_KEY = ["verdict", "host"]
# A host still on the threshold at this relative error is a tie that more iterations cannot resolve.
_TIE_TOLERANCE = 1e-12


class Rule(NamedTuple):
    """Allows or blocks URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to each page.

    ``pages`` must have ``url`` and ``html`` columns. The longest matching rule applies, with block
    rules winning ties. If no rule matches, a page is blocked when distrust makes up more than
    ``threshold`` of its host's reputation. A host's trust and distrust seed weights are the
    fractions of its pages that the rules allow and block, respectively.
    """
    parsed_pages = pages.withColumns(
        {
            "host": _lower_ascii(_extract_url_part("://([^/?#]*)")),
            "path": _extract_url_part("://[^/?#]*([^?#]*)"),
        }
    )
    best_rule = _best_matching_rule(rules)
    labelled_pages = parsed_pages.withColumns(
        {"rule": best_rule["rule"], "verdict": best_rule["verdict"]}
    )
    reputation = compute_host_reputation(
        _extract_host_links(parsed_pages),
        _compute_seed_weights(labelled_pages),
        damping,
        tolerance,
        threshold,
    )

    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    reputation_verdict = F.when(
        distrust > threshold * (trust + distrust), "block"
    ).otherwise("allow")
    return corpus.join_annotations(
        labelled_pages, reputation, {"host": F.col("host")}
    ).withColumns(
        {
            "trust": trust,
            "distrust": distrust,
            "verdict": F.coalesce("verdict", reputation_verdict),
        }
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    threshold: float | None = None,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed; each sums to 1.

    ``links`` has ``source`` and ``target`` hosts, and ``seeds`` has ``host``, ``verdict`` and a
    positive ``weight``. A random walk that reaches a dangling node restarts from the seeds.

    Both ranks are computed in the same iterations, until every reachable host is within a relative
    ``tolerance`` of its final values, however small. If ``threshold`` is set, iteration continues
    while the remaining error could move any host's share of distrust across it.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "Ranks settle only with a damping below 1 and a positive tolerance"
        )
    compute_ranks = partial(_run_pagerank, links, seeds, damping, tolerance, threshold)
    return corpus.build_and_checkpoint(links.sparkSession, compute_ranks, "reputation")


def _run_pagerank(
    links: DataFrame,
    seeds: DataFrame,
    damping: float,
    tolerance: float,
    threshold: float | None,
) -> DataFrame:
    """Sum the PageRank power series; ``total`` is the running sum and ``mass`` the latest term."""
    transitions = corpus.checkpoint_rows(_build_transitions(links), "steps")
    materializer = IterativeMaterializer(links.sparkSession, "waves")
    initial_mass = seeds.groupBy(*_NODE_KEY).agg(F.sum("weight").alias("mass"))
    state = materializer.store(initial_mass.withColumn("total", F.col("mass")))
    iteration = 1
    while not _has_converged(state, iteration, tolerance, threshold):
        edge_mass = damping * F.col("mass") / F.col("degree")
        contributions = lookup_join(
            transitions, state.filter("mass > 0"), _NODE_KEY, "inner"
        ).select(
            "verdict",
            F.col("next_host").alias("host"),
            edge_mass.alias("mass"),
            edge_mass.alias("total"),
        )
        combined = state.withColumn("mass", F.lit(0.0)).unionByName(contributions)
        sums = F.sum("mass").alias("mass"), F.sum("total").alias("total")
        state = materializer.store(combined.groupBy(*_NODE_KEY).agg(*sums))
        iteration = iteration + 1
    return _ranks(state)


def _has_converged(
    state: DataFrame, iteration: int, tolerance: float, threshold: float | None
) -> bool:
    """Return True if more iterations can neither change a rank by ``tolerance`` nor flip a verdict.

    If the last of n terms contributes at most a fraction s of every total, all later terms together
    contribute at most n * s of any final total. A term that reaches a new host has s = 1.
    """
    error_bound = iteration * (
        state.agg(F.max(F.try_divide("mass", "total"))).first()[0] or 0.0
    )
    if error_bound >= min(tolerance, 1):
        return False
    if threshold is None or error_bound <= _TIE_TOLERANCE:
        return True
    weighted_ranks = threshold * F.col("trust"), (1 - threshold) * F.col("distrust")
    return (
        _ranks(state)
        .filter(
            F.least(*weighted_ranks)
            > (1 - error_bound) ** 2 * F.greatest(*weighted_ranks)
        )
        .isEmpty()
    )


def _ranks(state: DataFrame) -> DataFrame:
    totals = dict(state.groupBy("verdict").sum("total").collect())

    def normalize_rank(verdict: str) -> Column:
        raw_rank = F.when(F.col("verdict") == verdict, F.col("total")).otherwise(0.0)
        return F.sum(raw_rank) / (totals.get(verdict) or 1.0)

    ranks = normalize_rank("allow").alias("trust"), normalize_rank("block").alias(
        "distrust"
    )
    return state.groupBy("host").agg(*ranks)


def _build_transitions(links: DataFrame) -> DataFrame:
    """Build forward edges for trust and reversed edges for distrust, with their out-degrees."""
    edges = links.select("source", "target").filter("source <> target").distinct()
    transitions = corpus.checkpoint_rows(edges, "edges").selectExpr(
        "stack(2, 'allow', source, target, 'block', target, source) AS (verdict, host, next_host)"
    )
    out_degrees = transitions.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
    return lookup_join(transitions, out_degrees, _NODE_KEY, "inner")


def _extract_host_links(parsed_pages: DataFrame) -> DataFrame:
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN)))
    return (
        parsed_pages.filter("host <> ''")
        .select(F.col("host").alias("source"), F.explode(targets).alias("target"))
        .withColumn("target", _lower_ascii(F.col("target")))
    )


def _compute_seed_weights(labelled_pages: DataFrame) -> DataFrame:
    verdict_fractions = [
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("double")).alias(verdict)
        for verdict in ("allow", "block")
    ]
    per_host = (
        labelled_pages.filter("host <> ''").groupBy("host").agg(*verdict_fractions)
    )
    return per_host.unpivot("host", ["allow", "block"], "verdict", "weight").filter(
        "weight > 0"
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block"),
        reverse=True,
    )
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules_by_priority
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_url_part(pattern: str) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), pattern, 1)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
