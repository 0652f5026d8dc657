"""Tests for customer cleaning, deduplication and history. All customer data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from salesmart import CheckFailed, CustomerPolicy, customer_lookup
from salesmart.functions.text import ALL_LETTERS
from salesmart.sales.customers import clean_customer_records, get_records_without_id
from salesmart.sales.history import build_customer_history, join_customer_as_of
from salesmart.sales.orders import parse_order_lines
from salesmart.sources.specs import CUSTOMERS
from tests.rows import timestamp_at_day
from tests.support import bag, collect_by_key

# (column, raw value, expected cleaned value, expected quality flag)
CLEANING_CASES = [
    ("customer_name", " Mira Talven ", "Mira Talven", "VALID"),
    ("customer_name", "Mira42 Talven", "Mira Talven", "CLEANED"),
    ("customer_name", "404", "Unknown", "CLEANED"),
    ("customer_name", "Unknown", "Unknown", "VALID"),
    ("customer_name", "  ", "Unknown", "MISSING"),
    ("customer_name", None, "Unknown", "MISSING"),
    ("email", " MIRA@POST.EXAMPLE ", "mira@post.example", "VALID"),
    ("email", "mira@post", "mira@post", "INVALID"),
    ("email", "mira@post.example\n", "mira@post.example\n", "INVALID"),
    ("email", None, None, "INVALID"),
    ("phone", " #ERROR! ", None, "INVALID"),
    ("phone", "", None, "INVALID"),
    ("phone", "#error!", "#error!", "VALID"),
]


@pytest.mark.parametrize(("column", "written", "kept", "flag"), CLEANING_CASES)
def test_values_are_cleaned_and_flagged(make, column, written, kept, flag):
    record = clean_customer_records(make.customers({column: written})).first()
    assert (record[column], record[f"{column}_quality_flag"]) == (kept, flag)


def test_preserves_raw_name_and_normalizes_id_and_postal_code(make):
    raw_df = make.customers(
        {"customer_id": " c1 ", "customer_name": " M1ra ", "postal_code": "441.0"}
    )
    actual = bag(
        customer_lookup(raw_df), "customer_id", "customer_name_raw", "postal_code"
    )
    assert actual == {("C1", "M1ra", "00441"): 1}


def test_deduplication_keeps_most_complete_record_without_merging_fields(make):
    raw_df = make.customers(
        {"customer_name": "Aa", "phone": "#ERROR!"},
        {"customer_name": "Zz", "segment": None, "customer_id": "c1"},
        {"customer_name": "Ab", "city": " "},
    )
    actual = bag(
        customer_lookup(raw_df), "customer_name", "segment", "source_record_count"
    )
    assert actual == {("Zz", None, 3): 1}


def test_tie_breaking_is_independent_of_input_order(make):
    records = [
        {"region": "West"},
        {"region": None},
        {"region": "East"},
        {"email": "z@z.example"},
    ]
    for permutation in (records, records[::-1]):
        assert bag(customer_lookup(make.customers(*permutation)), "region") == {
            (None,): 1
        }


def test_excludes_null_ids_but_keeps_empty_id(make):
    raw_df = make.customers(
        {"customer_id": None}, {"customer_id": None}, {"customer_id": " "}
    )
    assert bag(customer_lookup(raw_df), "customer_id") == {("",): 1}
    assert get_records_without_id(clean_customer_records(raw_df)).count() == 2


def test_custom_policy_overrides_cleaning_rules(make):
    policy = CustomerPolicy(
        name_letters=ALL_LETTERS,
        phone_placeholders=("n/a",),
        postal_countries=("Elsewhere",),
    )
    raw_df = make.customers(
        {"customer_name": "Zoë7 Ng", "phone": "n/a", "postal_code": "441"}
    )
    actual = bag(
        customer_lookup(raw_df, policy), "customer_name", "phone", "postal_code"
    )
    assert actual == {("Zoë Ng", None, "441"): 1}


def test_named_record_outranks_unknown_only_with_prefer_named(make):
    raw_df = make.customers({"customer_name": None}, {"customer_name": "Vera Roe"})
    policy = CustomerPolicy(prefer_named=True)
    assert customer_lookup(raw_df).first().customer_name == "Unknown"
    assert customer_lookup(raw_df, policy).first().customer_name == "Vera Roe"


def test_accepts_source_headers_and_missing_optional_columns(make):
    raw_df = make.customers({}).select(*CUSTOMERS.columns).toDF(*CUSTOMERS.headings)
    assert bag(customer_lookup(raw_df.drop("Region")), "customer_id", "region") == {
        ("C1", None): 1
    }
    with pytest.raises(CheckFailed, match="Country, Customer ID$"):
        customer_lookup(raw_df.drop("Customer ID", "Country", "City"))


@pytest.fixture(scope="module")
def versions(make):
    snapshots = [(0, "Norda"), (5, "Norda"), (10, None), (10.5, "Sura"), (300, "Norda")]
    raw_df = make.customers(
        *[
            {"ingested_at": timestamp_at_day(day), "state": state}
            for day, state in snapshots
        ]
    )
    return build_customer_history(clean_customer_records(raw_df, keep=["ingested_at"]))


def test_each_change_creates_version_including_reverts(versions):
    history = versions.orderBy("version_number").collect()
    assert [version.state for version in history] == ["Norda", None, "Sura", "Norda"]
    assert [v.valid_to for v in history] == [*[v.valid_from for v in history[1:]], None]
    assert [version.is_current for version in history] == [False, False, False, True]


def test_as_of_join_uses_latest_version_on_order_date(make, versions):
    order_dates = ["31/12/2023", "10/1/2024", "11/1/2024", "1/6/2024", "1/1/2030"]
    raw_df = make.orders(
        *[{"order_date": day} for day in order_dates], {"customer_id": "C9"}
    )
    joined_df = join_customer_as_of(parse_order_lines(raw_df), versions)
    assert collect_by_key(joined_df, "row_id", "version_number") == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
        5: 4,
        6: None,
    }
    assert bag(
        joined_df.filter("match_status <> 'AS_OF'"), "order_date", "match_status"
    ) == {
        (date(2023, 12, 31), "EARLIEST"): 1,
        (date(2024, 3, 5), "MISSING"): 1,
    }
