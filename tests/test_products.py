"""Tests for consolidating product records and diffing product lookups."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import CheckFailed, product_lookup
from salesmart.sales.products import CONFLICT_COLUMNS, diff_products
from tests.support import bag

CONFLICT_FLAG_COLUMNS = [f"{name}_conflict_flag" for name in CONFLICT_COLUMNS]


def test_selects_minimum_value_per_attribute(make):
    raw_df = make.products(
        {"product_name": "Rake", "category": "Garden", "price_per_product": "7.5"},
        {"product_name": " Hoe ", "category": "Tools", "product_id": " p1"},
        {"product_name": "Hoe", "category": None, "price_per_product": "-1"},
    )
    [product] = product_lookup(raw_df).collect()
    assert (product.canonical_product_name, product.category) == ("Hoe", "Garden")
    assert (product.min_unit_price, product.max_unit_price) == (-1, 20)
    assert (product.source_record_count, product.product_name_count) == (3, 2)


@pytest.mark.parametrize("attribute", [*CONFLICT_COLUMNS, "state"])
def test_flags_only_conflicting_attribute(make, attribute):
    [product] = product_lookup(make.products({}, {attribute: ""})).collect()
    assert product[f"{attribute}_count"] == 2
    assert [product[flag] for flag in CONFLICT_FLAG_COLUMNS] == [
        name == attribute for name in CONFLICT_COLUMNS
    ]


def test_nulls_do_not_count_as_conflicts(make):
    raw_df = make.products({"category": None, "sub_category": None}, {"category": None})
    actual = bag(
        product_lookup(raw_df),
        "category",
        "category_count",
        "sub_category_count",
        *CONFLICT_FLAG_COLUMNS,
    )
    assert actual == {(None, 0, 1, False, False, False): 1}


def test_records_without_an_id_are_dropped(make):
    raw_df = make.products(
        {"product_id": None}, {"product_id": "  "}, {"product_id": "P2"}
    )
    assert bag(product_lookup(raw_df), "product_id") == {("P2",): 1}


def test_casts_string_prices_to_decimal(make):
    raw_df = make.products({}).withColumn(
        "price_per_product", F.explode(F.lit(["3.00005", "ask"]))
    )
    assert bag(product_lookup(raw_df), "min_unit_price") == {(Decimal("3.0001"),): 1}


def test_only_state_column_is_optional(make):
    assert product_lookup(make.products({}).drop("state")).first().state_count == 0
    with pytest.raises(CheckFailed, match="product_name, sub_category$"):
        product_lookup(make.products({}).drop("sub_category", "product_name"))


def test_diff_lists_added_removed_and_changed_products(make):
    unchanged = {"product_id": "SAME", "category": None}
    old_df = make.products(unchanged, {"product_id": "GONE"}, {})
    new_df = make.products(
        unchanged,
        unchanged,
        {"product_id": "NEW"},
        {"category": None, "price_per_product": "21"},
    )
    diff_df = diff_products(product_lookup(old_df), product_lookup(new_df))
    assert set(bag(diff_df)) == {
        ("GONE", "REMOVED", "", "Garden", None, 20, None),
        ("NEW", "ADDED", "", None, "Garden", None, 20),
        (
            "P1",
            "CHANGED",
            "category|min_unit_price|max_unit_price",
            "Garden",
            None,
            20,
            21,
        ),
    }
