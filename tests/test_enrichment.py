"""Tests for order line enrichment, aggregation and reports. All customer data is synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from salesmart import (
    Lookups,
    SalesData,
    aggregate_enriched,
    check_orders,
    customer_lookup,
    enrich_lines,
    product_lookup,
    reconcile_counts,
    reconcile_profit,
    require_unique_key,
    split_valid,
)
from salesmart.sales import profit
from tests.support import bag, collect_by_key


@pytest.fixture(scope="module")
def data(make) -> SalesData:
    tables = {
        "orders_raw": make.orders(
            {"profit": "1.10"},
            {"profit": "-4.30"},
            {"order_date": "1/1/2023"},
            {"customer_id": "NAMESAKE"},
            {"customer_id": "NAMELESS", "product_id": "BARE", "profit": "50"},
            {"customer_id": "UNLISTED", "product_id": "UNLISTED", "profit": "-1"},
        ),
        "customers_raw": make.customers(
            {},
            {"customer_id": "c1"},
            {"customer_id": "NAMESAKE", "country": ""},
            {"customer_id": "NAMELESS", "customer_name": None, "country": None},
        ),
        "products_raw": make.products({}, {}, {"product_id": "BARE", "category": None}),
    }
    return SalesData(tables.get)


@pytest.fixture(scope="module")
def enriched(data) -> list:
    return sorted(data.enriched_lines().collect())


def test_duplicate_and_missing_lookup_keys_do_not_add_or_drop_lines(enriched):
    assert [line.row_id for line in enriched] == [1, 2, 3, 4, 5, 6]


def test_customer_matches_when_key_exists_in_lookup(enriched):
    actual = [
        (row.customer_name, row.customer_country, row.customer_lookup_status)
        for row in enriched[2:]
    ]
    assert actual == [
        ("Mira Talven", "Velmora", "MATCHED"),
        ("Mira Talven", "", "MATCHED"),
        ("Unknown", "Unknown", "MATCHED"),
        ("Unknown", "Unknown", "MISSING"),
    ]


def test_product_match_requires_category(enriched):
    actual = [
        (line.product_category, line.product_sub_category, line.product_lookup_status)
        for line in enriched[3:]
    ]
    assert actual == [
        ("Garden", "Seeds", "MATCHED"),
        ("Unknown", "Seeds", "MISSING"),
        ("Unknown", "Unknown", "MISSING"),
    ]


def test_product_matches_on_key_when_category_is_not_required(data):
    lookups = Lookups(data.customers, data.products)
    enriched_df = lookups.enrich(data.clean_lines(), match_needs_category=False)
    statuses = collect_by_key(enriched_df, "row_id", "product_lookup_status")
    assert (statuses[5], statuses[6]) == ("MATCHED", "MISSING")


@pytest.mark.parametrize("size", ["small", "large"])
def test_lookup_size_hint_does_not_change_result(data, enriched, size):
    enriched_df = enrich_lines(data.clean_lines(), data.customers, data.products, size)
    assert sorted(enriched_df.collect()) == enriched


def test_aggregate_groups_by_year_and_customer_id_and_includes_losses(data):
    aggregate = bag(aggregate_enriched(data.enriched_lines()))
    assert set(aggregate) == {
        (2024, "Garden", "Seeds", "C1", "Mira Talven", Decimal("-3.20"), 2),
        (2023, "Garden", "Seeds", "C1", "Mira Talven", Decimal("12.50"), 1),
        (2024, "Garden", "Seeds", "NAMESAKE", "Mira Talven", Decimal("12.50"), 1),
        (2024, "Unknown", "Seeds", "NAMELESS", "Unknown", 50, 1),
        (2024, "Unknown", "Unknown", "UNLISTED", "Unknown", -1, 1),
    }
    assert bag(data.aggregate()) == aggregate


def test_customer_report_is_sorted_by_profit_descending(data):
    report_df = profit.BY_CUSTOMER.sort(data.report_totals(profit.BY_CUSTOMER))
    ranking = [row.customer_id for row in report_df.collect()]
    assert ranking == ["NAMELESS", "NAMESAKE", "C1", "UNLISTED"]


@pytest.mark.parametrize("report", profit.REPORTS, ids=lambda report: report.name)
def test_report_from_lines_matches_sql_over_aggregate(spark, data, report):
    sql_df = spark.sql(report.sql("{aggregate}"), aggregate=data.aggregate())
    assert report.sort(data.report_totals(report)).collect() == sql_df.collect()
    assert dict(sql_df.dtypes)["total_profit"] == "decimal(29,2)"


def test_public_api_runs_end_to_end(data):
    customers_df = customer_lookup(data.customers_raw)
    products_df = product_lookup(data.products_raw)
    valid_df, quarantine_df = split_valid(check_orders(data.orders_raw))
    require_unique_key(customers_df, "customer_id")
    enriched_df = enrich_lines(valid_df, customers_df, products_df)
    reconcile_counts(valid_df, enriched_df)
    reconcile_profit(enriched_df, aggregate_enriched(enriched_df))
    assert (enriched_df.count(), quarantine_df.count()) == (6, 0)
