"""Tests comparing generic operators to brute-force results on random data with skew and ties."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date
from salesmart.operators import similarity
from salesmart.operators.baskets import find_frequent_pairs
from salesmart.operators.calendars import with_parsed_dates
from salesmart.operators.components import find_component_roots
from salesmart.operators.dedup import find_duplicate_keys, find_duplicate_integer_keys
from salesmart.operators.joins import as_of_join
from salesmart.operators.ranking import exact_quantiles, running_totals
from salesmart.operators.sampling import sample_per_group
from salesmart.session import settings
from tests.support import bag, collect_by_key, get_final_plan


@pytest.fixture
def dice() -> random.Random:
    return random.Random(5)


@pytest.fixture
def frame(spark):
    """Yield a factory that builds DataFrames from tuples.

    Disables AQE partition coalescing so that shuffles do not collapse into a single task.
    """

    def create_df(rows, *columns):
        return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_df


def test_finds_duplicate_keys_across_full_int64_range(frame, dice):
    ids = [dice.randrange(-200, 200) for _ in range(300)] + [7] * 150 + [None] * 5
    ids += [2**63 - 1, 2**63 - 1, 2**63 - 2, -(2**63), -(2**63)]
    df = frame([(key,) for key in ids], "id")
    expected = {key: count for key, count in Counter(ids).items() if count > 1}
    assert (
        collect_by_key(find_duplicate_integer_keys(df, "id"), "id", "copies")
        == expected
    )
    assert bag(find_duplicate_keys(df, "id")) == {
        (key,): 1 for key in expected if key is not None
    }


@pytest.mark.parametrize(
    "formats",
    [["d/M/yyyy"], ["M/d/yyyy", "d/M/yyyy"], ["yyyy-MM-dd", "dd/M/yyyy"]],
    ids=" ".join,
)
def test_calendar_lookup_matches_parse_date(spark, frame, formats):
    date_parts = {f"{n:0{width}}" for n in range(33) for width in (1, 2, 3)}
    date_strings = [None, "", "soon"]
    for first, second, year in product(
        date_parts, date_parts, (1999, 2000, 2023, 2039, 2040)
    ):
        date_strings += [f"{first}/{second}/{year}", f"{year}-{first}-{second}"]
    df = frame([(text, text) for text in date_strings], "text", "day")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        parsed_df = with_parsed_dates(df, ["day"], formats)
    is_mismatch = ~F.equal_null("day", parse_date("text", formats))
    comparison_df = parsed_df.agg(
        F.count("*"), F.count_if(is_mismatch), F.count("day") > 1800
    )
    assert "BroadcastHashJoin" in get_final_plan(comparison_df)
    assert comparison_df.first() == (len(date_strings), 0, True)


def test_connected_components_handle_long_chains_and_hubs(frame, dice):
    chain = dice.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(299, n) for n in range(200, 299)], (500, 500)]
    edges += [(dice.randrange(300, 400), dice.randrange(300, 400)) for _ in range(70)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        collect_by_key(find_component_roots(frame(edges, "a", "b")), "node", "root")
        == expected
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(3, 256), (3, 4), (2, 8), (1, 8)]
)
def test_frequent_pairs_are_exact_for_any_tile_size(
    frame, dice, min_baskets, tile_size
):
    sizes = [dice.randint(1, 4) for _ in range(60)] + [40, 30, 30, 20, 12, 9]
    baskets = [sorted(dice.sample(range(40), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = {
        (*pair, count): 1 for pair, count in pair_counts.items() if count >= min_baskets
    }
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        frame(basket_items, "basket", "item"), min_baskets, tile_size
    )
    assert bag(pairs_df) == expected


def test_large_basket_is_not_exploded_into_all_pairs(spark, frame):
    large_basket_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = frame([(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], "basket", "item")
    assert bag(find_frequent_pairs(large_basket_df.union(small_baskets_df), 3)) == {
        (5, 6, 3): 1
    }


@pytest.mark.parametrize("segments", [3, 5, 8])
def test_finds_each_similar_pair_exactly_once(frame, dice, monkeypatch, segments):
    monkeypatch.setattr(similarity, "_SEGMENTS_BY_BLOCK_SIZE", ((0, segments),))
    monkeypatch.setattr(similarity, "_IDS_PER_LANE", 3)
    texts = ["a", "ab ab", "abcabcabc", "the quick brown fox", *["same"] * 8]
    while len(texts) < 220:
        base = dice.choice(texts)
        edit_pos = dice.randrange(len(base) + 1)
        texts.append(
            base[:edit_pos]
            + dice.choice(["", *"abc "])
            + base[edit_pos + dice.randrange(2) :]
        )
    df = frame(
        [(n, n % 2, text) for n, text in enumerate(texts)], "id", "block", "text"
    )
    brute_force_sql = """
        SELECT a.id, b.id, block, levenshtein(a.text, b.text) AS distance
        FROM t a JOIN t b USING (block) WHERE a.id < b.id AND distance <= 2
    """
    expected = duckdb.from_arrow(df.toArrow()).query("t", brute_force_sql).fetchall()
    assert bag(similarity.find_similar_pairs(df)) == Counter(expected)


def test_running_totals_accumulate_across_range_partitions(frame, dice):
    amounts = [dice.randint(-5, 9) for _ in range(200)]
    df = frame(dice.sample(list(enumerate(amounts)), 200), "place", "amount")
    totals_df = running_totals(df, [], [F.asc("place")], {"so_far": F.col("amount")})
    expected = {
        (n, running_total, sum(amounts)): 1
        for n, running_total in enumerate(accumulate(amounts))
    }
    assert bag(totals_df, "place", "so_far", "so_far_overall") == expected


def test_quantiles_are_exact_for_tied_clustered_and_extreme_values(frame, dice):
    groups = {
        "single": [4.0],
        "tied": [float(dice.randrange(3)) for _ in range(50)],
        "crowded": [1 + dice.random() * 1e-9 for _ in range(201)],
        "wide": [dice.uniform(-1, 1) * 10 ** dice.randint(-30, 30) for _ in range(102)],
    }
    probabilities = {"low": Fraction(1, 4), "mid": Fraction(1, 2), "top": Fraction(1)}
    df = frame(
        [(name, value) for name in groups for value in groups[name]], "name", "value"
    )
    expected = {
        (
            name,
            *[
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in probabilities.values()
            ],
        ): 1
        for name, values in groups.items()
    }
    assert bag(exact_quantiles(df, ["name"], "value", probabilities)) == expected


def test_as_of_join_returns_effective_version(frame, dice):
    def random_date() -> date:
        return date(1969, 10, 1) + timedelta(dice.randrange(200))

    version_starts = sorted((dice.choice("aaab"), random_date()) for _ in range(60)) + [
        ("c", random_date())
    ]
    versions_df = frame(
        [(*start, n) for n, start in enumerate(version_starts)], "key", "day", "number"
    )
    facts = [(dice.choice("abcd"), random_date()) for _ in range(300)]
    expected = Counter()
    for key, day in facts:
        key_versions = [n for n, start in enumerate(version_starts) if start[0] == key]
        eligible_versions = [n for n in key_versions if version_starts[n][1] <= day]
        expected[
            key,
            day,
            max(eligible_versions, default=None),
            min(key_versions, default=None),
        ] += 1
    versions_df = versions_df.withColumn("version", F.struct("number"))
    joined_df = as_of_join(
        frame(facts, "key", "day"), versions_df, "key", "day", "version"
    )
    assert bag(joined_df, "key", "day", "as_of.number", "earliest.number") == expected


def test_sample_depends_on_seed_but_not_partitioning(frame):
    df = frame(
        [("big", n % 150) for n in range(200)] + [("small", None)] * 3, "group", "n"
    )
    sample = bag(sample_per_group(df, "group", 20, seed=1))
    assert Counter(row[:2] for row in sample.elements()) == {
        ("big", 200): 20,
        ("small", 3): 3,
    }
    assert Counter((group, n) for group, _, n in sample.elements()) <= bag(df)
    assert bag(sample_per_group(df.repartition(7), "group", 20, seed=1)) == sample
    assert bag(sample_per_group(df, "group", 20, seed=2)) != sample


def test_sampling_is_uniform_with_duplicate_rows(frame):
    population = ["copy"] * 10 + [str(n) for n in range(10)]
    df = frame(
        [(group, value) for group in range(400) for value in population],
        "group",
        "value",
    )
    sample = bag(sample_per_group(df, "group", 5, seed=0), "value")
    assert sample[("copy",)] / sample.total() == pytest.approx(0.5, abs=0.04)
