"""Tests for the source file readers. All file contents, valid or deliberately corrupt, are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from salesmart import CheckFailed
from salesmart.session import settings
from salesmart.sources.bulk import read_bulk
from salesmart.sources.extracts import (
    read_extract,
    require_file_columns,
    check_required_columns,
)
from salesmart.sources.specs import CUSTOMERS, ORDERS, PRODUCTS, SOURCES
from tests import plain_readers
from tests.files import (
    read_archived_files,
    make_customer_file,
    land_files,
    make_order_file,
    make_product_file,
    make_text_row,
    make_workbook,
)
from tests.support import bag, collect_by_key

CSV_HEADER = ",".join(PRODUCTS.headings).encode()
SHEET_HEADER = make_text_row(1, CUSTOMERS.headings)
HUGE_EXPONENTS = ("1e2147483647", "-1e2147483648", "1e-2147483647", "0e2147483647")

EDGE_CASE_FILES = {
    "products": {
        "quoting": CSV_HEADER
        + b'\nP1,"a,b","say ""hi""","two\r\nlines\n",back\\slash,1.00005\n',
        "backslash_at_end": CSV_HEADER + b'\nP1,"a\\","""","\\""",12" wide,2\n',
        "spaces": CSV_HEADER + b'\r\n p1 ," x ","",, ,  3 \r\n \r\n#P2\r\n',
        "ragged": CSV_HEADER
        + b"\n\nP1\n\n\nP2,a,b,c,d,4,surplus\n,,,,,\nP3,a,b,c,d,four",
        "large_price": make_product_file(
            ["P1", "", "", "", "", "1e14"], ["P2", "", "", "", "", "-.5"]
        ),
        "huge_exponent": make_product_file(
            *[["P1", "", "", "", "", n] for n in HUGE_EXPONENTS]
        ),
        "noncharacter": CSV_HEADER + "\nP1,a\uffffb,c,d,e,1\nP2,a,b,c,d,2\n".encode(),
        "loose_quotes": CSV_HEADER + b'\nP1,"a"b,c""d,"\x00",e,1\nP2,"open, to the end',
        "long_text": make_product_file(
            ["P1", "Série 😀", "", '"x",\n' * 30_000, "", ""]
        ),
        "marked": b"\xef\xbb\xbf" + make_product_file(["P1"]),
        "quoted_header": b'"' + CSV_HEADER.replace(b",", b'","') + b'"\nP1',
        "header_only": CSV_HEADER,
        "swapped": make_product_file(["P1"], header=PRODUCTS.headings[::-1]),
        "added": make_product_file(["P1"], header=[*PRODUCTS.headings, ""]),
        "no_bytes": b"",
    },
    "orders": {
        "integers": make_order_file(
            *[
                {"row_id": n, "quantity": n}
                for n in ("7", 2.0, 2.5, 2**31, 2**63, -4, True, [1])
            ]
        ),
        "decimals": make_order_file(
            *[
                {"price": n, "discount": n}
                for n in ("1.005", 1.005, -2.675, 1e3, "a", "", 1e30, {})
            ]
        ),
        "texts": make_order_file(
            *[{"order_id": v} for v in (' é\n"', 12, True, None, {"a": [1, 2]})]
        ),
        "digits": b'[{"Profit": 0.1249999999999999999999, "Price": 125E-3, "Row ID": 1e2}]',
        "exponents": b'[{"Price": 1234567890123456.78e0, "Profit": 1.0049999999999999999e0}]',
        "huge_exponent": make_order_file(*[{"price": n} for n in HUGE_EXPONENTS]),
        "bad_cells": b'[{"Price": {"a":1,"a":2}, "Row ID": 1}, {"Price": %s}]'
        % (b"7" * 1200),
        "escapes": rb'[{"Order ID": "\"Price\": 1, \\", "Price": 1.005, "Row ID": -0}]',
        "closes_early": b'[{"Row ID":1}]]} junk',
        "adds_a_key": b'[{"Row ID":2}]], "x":[[]',
        "number_as_key": b"[{1: 2}]",
        "leading_zero": b'[{"Row ID": 01}]',
        "no bytes +": b"",
        "keys": b'[{}, {"row id": 1, "Extra": {"Row ID": 2}}, {"Profit": 1, "broken": "x"}]',
        "empty_array": b" [ ]\n",
        "cut_off": make_order_file({}, {})[:-9],
        "lone_object": b'{"Row ID": 1}',
        "scalar_inside": b'[{"Row ID": 1}, 2]',
        "null_inside": b'[{"Row ID": 1}, null]',
        "array_inside": b'[[{"Row ID": 1}]]',
        "two_arrays": b"[{}], [{}]",
        "trailing_text": b"[{}] x",
        "single_quotes": b"[{'Row ID': 1}]",
        "not_a_number": b'[{"Profit": NaN}]',
        "null": b"null",
        "no_bytes": b"",
    },
    "customers": {
        "cells": make_workbook(
            {
                "Notes": make_text_row(1, ["ignored"]),
                "Sheet1": SHEET_HEADER
                + '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="s"><v>0</v></c><c r="C2"/>'
                + '<c r="D2" t="e"><v>#ERROR!</v></c><c r="J2"><f>A1</f><v>441</v></c></row>'
                + '<row r="3"/>'
                + make_text_row(5, ["", *[None] * 10, "beyond the headings"])
                + make_text_row(6, [" C2\n", "Zoë & <Ng>"]),
            },
            "<si><r><t>Mira </t></r><r><t>Talven</t></r><rPh><t>hint</t></rPh></si>"
            "<si><t>C1</t></si>",
        ),
        "repeats": make_customer_file(["C1"], ["C1"]),
        "header_only": make_customer_file(),
        "no_sheet": make_workbook({"Data": SHEET_HEADER}),
        "low_header": make_workbook({"Sheet1": make_text_row(2, CUSTOMERS.headings)}),
        "added": make_customer_file(["C1"], header=[*CUSTOMERS.headings, "Fax"]),
        "cut_off": make_customer_file(["C1"])[:-40],
        "no_bytes": b"",
    },
}


def assert_matches_reference_reader(spark, folder, spec, files):
    with read_extract(
        spark, land_files(folder, spec, files), spec
    ).parsed_once() as extract:
        assert bag(extract.records) == plain_readers.read_reference_records(spec, files)
        receipts = extract.receipts.collect()
    expected = {
        name: plain_readers.read(spec, content) for name, content in files.items()
    }
    assert sorted(
        (name, count, reject_reason is None) for name, count, reject_reason in receipts
    ) == sorted(
        (name, len(records or []), records is not None)
        for name, records in expected.items()
    )


@pytest.mark.parametrize("ansi", ["true", "false"], ids=["ansi", "not_ansi"])
@pytest.mark.parametrize("spec", SOURCES, ids=lambda spec: spec.name)
def test_edge_case_files_match_reference_reader(spark, tmp_path, spec, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_matches_reference_reader(
            spark, tmp_path, spec, EDGE_CASE_FILES[spec.name]
        )


@pytest.mark.parametrize("spec", SOURCES, ids=lambda spec: spec.name)
def test_sample_files_match_reference_reader(spark, tmp_path, data_root, spec):
    files = read_archived_files(str(data_root / "sf0.1"), spec)
    assert_matches_reference_reader(spark, tmp_path, spec, files)


def test_workbook_cells_map_to_correct_columns(spark, tmp_path):
    folder = land_files(
        tmp_path, CUSTOMERS, {"a.xlsx": EDGE_CASE_FILES["customers"]["cells"]}
    )
    records = read_extract(spark, folder, CUSTOMERS).records
    assert set(
        bag(records, "customer_id", "customer_name", "email", "phone", "postal_code")
    ) == {
        ("C1", "Mira Talven", None, "#ERROR!", "441"),
        (" C2\n", "Zoë & <Ng>", None, None, None),
    }


def test_rejected_files_report_reason(spark, tmp_path):
    folder = land_files(tmp_path, CUSTOMERS, EDGE_CASE_FILES["customers"])
    reasons = collect_by_key(
        read_extract(spark, folder, CUSTOMERS).receipts, "source_file", "refusal"
    )
    assert (reasons["cut_off"], reasons["no_sheet"]) == (
        "DAMAGED_WORKBOOK",
        "MISSING_SHEET",
    )
    assert reasons["added"].startswith("UNEXPECTED_HEADER") and reasons[
        "added"
    ].endswith("Fax")


def test_sources_can_share_one_folder(spark, tmp_path):
    (tmp_path / "new prices+1.csv").write_bytes(make_product_file(["P1"]))
    (tmp_path / "orders.json").write_bytes(make_order_file({}))
    records = read_extract(spark, str(tmp_path), PRODUCTS).records
    assert bag(records, "product_id", "source_file") == {("P1", "new prices+1.csv"): 1}


@pytest.fixture
def incomplete_folder(tmp_path) -> str:
    reordered = make_customer_file(header=CUSTOMERS.required_headings[::-1])
    land_files(
        tmp_path,
        CUSTOMERS,
        {"ok": reordered, "few": make_customer_file(header=["email", "Country"])},
    )
    land_files(
        tmp_path,
        PRODUCTS,
        {"case": make_product_file(header=["product id", *PRODUCTS.headings[1:]])},
    )
    renamed = make_order_file({"price": None}).replace(b"Profit", b"Margin")
    mixed_schema = b'[{"Profit": null},' + renamed[1:]
    return land_files(
        tmp_path,
        ORDERS,
        {"none": b"[]", "cut": b"[", "renamed": renamed, "all": mixed_schema},
    )


def test_required_columns_are_reported_per_file(spark, incomplete_folder):
    assert set(bag(check_required_columns(spark, incomplete_folder))) == {
        ("customers", "ok", "OK", ""),
        (
            "customers",
            "few",
            "MISSING_COLUMNS",
            "Customer ID, Customer Name, Postal Code, phone",
        ),
        ("products", "case", "MISSING_COLUMNS", "Product ID"),
        ("orders", "none", "OK", ""),
        ("orders", "cut", "UNREADABLE", ""),
        ("orders", "renamed", "MISSING_COLUMNS", "Profit"),
        ("orders", "all", "OK", ""),
    }


def test_require_file_columns_error_lists_all_missing_columns(spark, incomplete_folder):
    with pytest.raises(
        CheckFailed, match="Customer ID.*Postal Code.*phone.*Profit.*Product ID"
    ):
        require_file_columns(spark, incomplete_folder)


def test_bulk_csv_parses_escaped_quotes_and_keeps_corrupt_records(spark, tmp_path):
    content = make_product_file(
        ["P1", 'a "b"', "", "", "", "2"], ["P2", "c", "", "", "", "two"]
    )
    (tmp_path / "feed.csv").write_bytes(content)
    records = read_bulk(spark, str(tmp_path), PRODUCTS)
    assert set(
        bag(records, "category", "price_per_product", "corrupt_record", "source_file")
    ) == {
        ('a "b"', 2, None, "feed.csv"),
        ("c", None, "P2,c,,,,two", "feed.csv"),
    }
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_bulk(spark, str(tmp_path), PRODUCTS, strict=True).collect()


def test_bulk_csv_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(EDGE_CASE_FILES["products"]["swapped"])
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_bulk(spark, str(tmp_path), PRODUCTS).collect()


def test_bulk_json_reads_json_lines_and_arrays(spark, tmp_path):
    (tmp_path / "lines.json").write_text(
        '{"Row ID": 1, "Profit": 7.125}\n{"Row ID": 2}\n'
    )
    (tmp_path / "array.json").write_bytes(make_order_file({}, {"row_id": 2}))
    jsonl_df = read_bulk(spark, str(tmp_path / "lines.json"), ORDERS)
    assert collect_by_key(jsonl_df, "row_id", "profit") == {1: Decimal("7.13"), 2: None}
    array_df = read_bulk(spark, str(tmp_path / "array.json"), ORDERS, multi_line=True)
    assert collect_by_key(array_df, "row_id", "order_id") == {1: "WB-7", 2: "WB-7"}
