"""Tests for identity resolution and name repair. All names and contact details are synthetic."""

from __future__ import annotations

import random

import pytest

from salesmart import SalesData
from salesmart.identity.names import repair_names
from salesmart.identity.resolution import build_identity_clusters
from salesmart.sales.customers import clean_customer_records
from tests.support import bag

# (raw name, email, expected repaired name, expected evidence)
NAME_REPAIR_CASES = [
    ("Mira Talven", None, "Mira Talven", "INTACT"),
    ("Zoë   77Ng", None, "Zoë Ng", "SPELLING"),
    ("Ode5512tt Varn", "odett.varn7@post.example", "Odett Varn", "OWN_EMAIL"),
    ("Mira Tal!!ven", None, "Mira Talven", "VOCABULARY"),
    ("M1ra Talven", None, "Mira Talven", "VOCABULARY"),
    ("Mira_Talven", None, "Mira Talven", "VOCABULARY"),
    ("Quor99in Talven", None, "Quorin Talven", "GUESS"),
    ("404", "ilsa.talven12@post.example", "Ilsa Talven", "MAILBOX"),
    ("", "front.desk@post.example", "Unknown", "NONE"),
    (None, "front.desk@post.example", "Unknown", "NONE"),
]


def run_name_repair(make, records: list[dict]):
    data = SalesData({"customers_raw": make.customers(*records)}.get)
    return repair_names(data.customers, data.customer_records())


@pytest.fixture(scope="module")
def repairs(make) -> dict:
    records = [
        {"customer_id": str(index), "customer_name": name, "email": email}
        for index, (name, email, *_) in enumerate(NAME_REPAIR_CASES)
    ]
    rows = run_name_repair(make, records).collect()
    return {row.customer_name_raw: (row.repaired_name, row.evidence) for row in rows}


@pytest.mark.parametrize("case", NAME_REPAIR_CASES, ids=lambda case: repr(case[0]))
def test_repairs_name_and_reports_evidence(repairs, case):
    assert repairs[case[0]] == case[2:]


def test_fills_missing_name_from_another_record(make):
    repaired_df = run_name_repair(make, [{"customer_name": None}, {"phone": None}])
    assert bag(repaired_df, "repaired_name", "evidence") == {
        ("Mira Talven", "OTHER_RECORD"): 1
    }


def test_identity_clusters_are_transitive_and_ignore_placeholders(make):
    contacts = [
        ("C3", "Ana@post.example", None),
        ("C2", "ana@post.example", None),
        ("C2", None, "(999) 010-2030"),
        ("C1", "none", "999.010.2030"),
        ("C4", "none", "000-000-0000"),
        ("C5", None, "000-000-0000"),
        ("C6", None, "123456"),
        ("C7", None, "123456"),
        ("", "ana@post.example", None),
    ]
    raw_df = make.customers(
        *[dict(zip(("customer_id", "email", "phone"), row)) for row in contacts]
    )
    linked = {(f"C{n}", "C1", 3): 1 for n in (1, 2, 3)}
    singletons = {(f"C{n}", f"C{n}", 1): 1 for n in (4, 5, 6, 7)}
    assert bag(build_identity_clusters(clean_customer_records(raw_df))) == {
        **linked,
        **singletons,
    }
