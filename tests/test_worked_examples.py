"""Tests for analytics and data quality reports, using small inputs and hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart import SalesData, product_lookup
from salesmart.analytics.customers import decompose_yoy_change, compute_running_profit
from salesmart.analytics.orders import compute_restatements
from salesmart.quality.anomalies import find_mispriced_lines
from salesmart.quality.quarantine import flag_bad_loads, recover_dates
from salesmart.sales.orders import parse_order_lines
from tests.rows import timestamp_at_day
from tests.support import bag, collect_by_key


def make_sale(customer_id: str, order_date: str, profit: str, **overrides) -> dict:
    return {
        "customer_id": customer_id,
        "order_date": order_date,
        "profit": profit,
        **overrides,
    }


def test_yoy_change_splits_into_gained_lost_and_retained_customers(make):
    lines = make.orders(
        make_sale("KEPT", "1/6/2021", "10"),
        make_sale("LOST", "1/6/2021", "7"),
        make_sale("EVEN", "1/6/2021", "0"),
        make_sale("KEPT", "1/6/2022", "4"),
        make_sale("KEPT", "2/6/2022", "1"),
        make_sale("EVEN", "1/6/2022", "2"),
        make_sale("GAINED", "1/6/2022", "-30"),
        make_sale("KEPT", "1/6/2024", "9"),
    )
    categorised_df = parse_order_lines(lines).withColumn(
        "product_category", F.lit("Garden")
    )
    yoy_df = decompose_yoy_change(categorised_df)
    # Columns: year, total, previous total, gained, lost, retained. 2023 has no order lines, so it has no row.
    assert set(bag(yoy_df.drop("product_category"))) == {
        (2021, 17, 0, 17, 0, 0),
        (2022, -23, 17, -30, 7, -3),
        (2024, 9, 0, 9, 0, 0),
    }


def test_load_alert_requires_at_least_five_rejects_and_over_triple_recent_rate(make):
    def make_load(day: float, reject_count: int, row_count: int) -> list[dict]:
        return [
            {"ingested_at": timestamp_at_day(day), "quantity": int(n >= reject_count)}
            for n in range(row_count)
        ]

    load_specs = [(0.99, 5, 50), (28, 6, 20), (29, 10, 10), (58, 0, 3), (59, 4, 4)]
    raw_df = make.orders(*[row for spec in load_specs for row in make_load(*spec)])
    alerts = flag_bad_loads(
        SalesData({"orders_raw": raw_df}.get).checked_lines("ingested_at")
    )
    assert set(bag(alerts)) == {
        (date(2024, 1, 1), 50, 5, 0.1, None, False),
        (date(2024, 1, 29), 20, 6, 0.3, 0.1, False),
        (date(2024, 1, 30), 10, 10, 1.0, 0.3, True),
        (date(2024, 2, 28), 3, 0, 0.0, None, False),
        (date(2024, 2, 29), 4, 4, 1.0, 0.0, False),
    }


def test_late_arrival_cutoff_is_start_of_sixteenth_of_next_month(make):
    lines = make.orders(
        make_sale("C1", "31/12/2023", "10", ingested_at=timestamp_at_day(14.999)),
        make_sale("C1", "1/12/2023", "-4", ingested_at=timestamp_at_day(15)),
        make_sale("C1", "1/1/2024", "3", ingested_at=timestamp_at_day(15)),
    )
    restatements = compute_restatements(parse_order_lines(lines, keep=["ingested_at"]))
    assert {tuple(row.values()) for row in restatements.toArrow().to_pylist()} == {
        (date(2023, 12, 1), 2, 1, 10, -4, 6, timestamp_at_day(15)),
        (date(2024, 1, 1), 1, 0, 3, 0, 3, timestamp_at_day(15)),
    }


def test_ytd_resets_while_rolling_90_day_window_spans_year_boundary(make):
    lines = make.orders(
        make_sale("C1", "31/12/2023", "1"),
        make_sale("C1", "31/12/2023", "2"),
        make_sale("C1", "29/3/2024", "10"),
        make_sale("C1", "30/3/2024", "100"),
        make_sale("C2", "30/3/2024", "-5"),
    )
    assert set(bag(compute_running_profit(parse_order_lines(lines)))) == {
        ("C1", date(2023, 12, 31), 3, 3, 3, None),
        ("C1", date(2024, 3, 29), 10, 10, 13, 89),
        ("C1", date(2024, 3, 30), 100, 110, 110, 1),
        ("C2", date(2024, 3, 30), -5, -5, -5, None),
    }


def test_price_range_check_has_one_cent_tolerance(make):
    priced_products = [{"price_per_product": price} for price in ("20", "25")]
    unpriced_product = {"product_id": "P2", "price_per_product": None}
    products = product_lookup(make.products(*priced_products, unpriced_product))
    prices = [{"price": price} for price in ("79.98", "79.99", "100.01", "100.02")]
    lines = make.orders(*prices, {"product_id": "P2"}, {"product_id": "UNLISTED"})
    mispriced = collect_by_key(
        find_mispriced_lines(parse_order_lines(lines), products), "price", "direction"
    )
    assert mispriced == {Decimal("79.98"): "BELOW", Decimal("100.02"): "ABOVE"}


def test_mixed_day_first_and_month_first_dates_are_flagged_ambiguous(make):
    date_pairs = [
        ("12/10/2023", "12/14/2023"),
        ("1/20/2023", "2/3/2023"),
        ("12/12/2023", "12/14/2023"),
        ("12/13/2023", "12/14/2023"),
        ("2023-10-12", "12/14/2023"),
        ("12/10/2023", "2023-12-14"),
    ]
    raw_df = make.orders(
        *[
            {"order_date": order_date, "ship_date": ship_date}
            for order_date, ship_date in date_pairs
        ]
    )
    flags = collect_by_key(
        recover_dates(SalesData({"orders_raw": raw_df}.get)), "row_id", "is_ambiguous"
    )
    assert flags == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}
