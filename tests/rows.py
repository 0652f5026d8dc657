"""Small raw tables for tests. All names, contact details and corrupted values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.files import make_customer_file, make_order_file, make_product_file

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")


def timestamp_at_day(day: float) -> datetime:
    """Return the UTC timestamp ``day`` days after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)


# Each table's columns, with their data type and a valid default value.
_LOAD_FIELDS = {
    "source_file": (_TEXT, "f"),
    "ingested_at": (_INSTANT, timestamp_at_day(70)),
    "run_id": (_TEXT, "r"),
}
_LINE_FIELDS = {
    "row_id": (pa.int64(), 1),
    "order_id": (_TEXT, "WB-7"),
    "order_date": (_TEXT, "5/3/2024"),
    "ship_date": (_TEXT, "9/3/2024"),
    "ship_mode": (_TEXT, "Ground"),
    "customer_id": (_TEXT, "C1"),
    "product_id": (_TEXT, "P1"),
    "quantity": (pa.int32(), 4),
    "price": (pa.decimal128(18, 2), "80.00"),
    "discount": (pa.decimal128(5, 2), "0.25"),
    "profit": (pa.decimal128(18, 2), "12.50"),
}
_CUSTOMER_DEFAULTS = {
    "customer_id": "C1",
    "customer_name": "Mira Talven",
    "email": "mira.talven@post.example",
    "phone": "999 010 203 040",
    "address": "3 Quay Lane",
    "segment": "Household",
    "country": "Velmora",
    "city": "Sund",
    "state": "Norda",
    "postal_code": "04410",
    "region": "Lakes",
}
_TABLE_FIELDS = {
    "orders_raw": {**_LINE_FIELDS, **_LOAD_FIELDS},
    "customers_raw": {
        **{name: (_TEXT, value) for name, value in _CUSTOMER_DEFAULTS.items()},
        **_LOAD_FIELDS,
    },
    "products_raw": {
        "product_id": (_TEXT, "P1"),
        "category": (_TEXT, "Garden"),
        "sub_category": (_TEXT, "Seeds"),
        "product_name": (_TEXT, "Meadow Mix"),
        "state": (_TEXT, "Norda"),
        "price_per_product": (pa.decimal128(18, 4), "20"),
        **_LOAD_FIELDS,
    },
    "order_corrections": {
        "correction_id": (pa.int64(), 1),
        "row_id": _LINE_FIELDS["row_id"],
        **{
            name: (_TEXT, str(value))
            for name, (_, value) in _LINE_FIELDS.items()
            if name != "row_id"
        },
        "is_cancelled": (pa.bool_(), False),
        "changed_at": (_INSTANT, timestamp_at_day(75)),
        "ingested_at": (_INSTANT, timestamp_at_day(75)),
    },
}


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build a raw Arrow table, filling unspecified fields with valid defaults."""
    columns = {}
    for column, (data_type, default) in _TABLE_FIELDS[name].items():
        values = [row.get(column, default) for row in rows]
        if pa.types.is_decimal(data_type):
            values = [None if value is None else Decimal(value) for value in values]
        columns[column] = pa.array(values, data_type)
    return pa.table(columns)


class RawTableFactory:
    """Build raw DataFrames from per-row overrides. Row and correction IDs count up from 1."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def orders(self, *rows: dict) -> DataFrame:
        return self._frame(
            "orders_raw", [{"row_id": n, **row} for n, row in enumerate(rows, 1)]
        )

    def corrections(self, *rows: dict) -> DataFrame:
        rows_with_ids = [{"correction_id": n, **row} for n, row in enumerate(rows, 1)]
        return self._frame("order_corrections", rows_with_ids)

    def customers(self, *rows: dict) -> DataFrame:
        return self._frame("customers_raw", list(rows))

    def products(self, *rows: dict) -> DataFrame:
        return self._frame("products_raw", list(rows))

    def _frame(self, name: str, rows: list[dict]) -> DataFrame:
        return self.spark.createDataFrame(table(name, rows))


def make_edge_case_tables(seed: int = 11) -> dict[str, pa.Table]:
    """Generate tables with many nulls, blanks, ties, duplicates, extreme values and skewed keys.

    Each hot key accounts for about a third of the rows.
    """
    rng = _RandomRowGenerator(seed)
    rows_by_table = {
        "orders_raw": [{**rng.line(row_id), **rng.load()} for row_id in range(1500)],
        "customers_raw": [{**rng.customer(), **rng.load()} for _ in range(150)],
        "products_raw": [{**rng.product(), **rng.load()} for _ in range(60)],
        "order_corrections": [
            rng.correction(correction_id) for correction_id in range(400)
        ],
    }
    tables = {
        name: table(name, rows + rng.sample(rows, 40))
        for name, rows in rows_by_table.items()
    }
    return {**tables, **_make_archive_tables()}


def _make_archive_tables() -> dict[str, pa.Table]:
    """Build an archive table for each source.

    Each holds three copies of a valid file, a file with no records and a truncated file.
    """
    file_contents = {
        "order_files": (make_order_file({}, {"row_id": 2}), make_order_file()),
        "product_files": (make_product_file(["P1", "Garden"]), make_product_file()),
        "customer_workbooks": (
            make_customer_file(["C1", "Mira Talven"]),
            make_customer_file(),
        ),
    }
    return {
        name: pa.table(
            {
                "file_name": ["b", "a", "c", "no records", "_cut off"],
                "landed_at": pa.array(
                    [
                        timestamp_at_day(1),
                        timestamp_at_day(2),
                        timestamp_at_day(1),
                        timestamp_at_day(3),
                        timestamp_at_day(3),
                    ],
                    _INSTANT,
                ),
                "content": pa.array(
                    [populated, populated, populated, empty, populated[:20]],
                    pa.binary() if name == "customer_workbooks" else _TEXT,
                ),
            }
        )
        for name, (populated, empty) in file_contents.items()
    }


class _RandomRowGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.04 else default

    def dirty(self, text: str) -> str | None:
        padded = (f" {text} ", f"{text}\t", f"{text}\n")
        return self.mostly(text, None, "", "  ", text.lower(), *padded)

    def key(self, prefix: str, cardinality: int) -> str | None:
        return self.dirty(
            f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"
        )

    def day(self, offset: int) -> str | None:
        timestamp = timestamp_at_day(offset)
        date_str = (
            f"{timestamp.day}/{timestamp.month:0{self.randint(1, 2)}}/{timestamp.year}"
        )
        invalid_dates = ("29/2/2023", "1/2/24", "2024-02-01", "001/2/2024", "1/1/0000")
        return self.dirty(self.mostly(date_str, *invalid_dates, "3/1/1500", "1/1/9999"))

    def load(self) -> dict:
        run_day = self.randrange(-400, 200, 9)
        return {
            "ingested_at": timestamp_at_day(run_day + self.choice((0, 0, 0.99999))),
            "run_id": f"run{run_day}",
        }

    def line(self, row_id: int) -> dict:
        order_day = self.randrange(-500, 200)
        return {
            "row_id": self.mostly(row_id, None, 7, -1, 2**63 - 1),
            "order_id": self.key("Ö", 200),
            "order_date": self.day(order_day),
            "ship_date": self.day(order_day + self.mostly(self.randrange(6), -1)),
            "ship_mode": self.dirty(self.choice(("Ground", "Air"))),
            "customer_id": self.key("Ç", 70),
            "product_id": self.key("P", 40),
            "quantity": self.mostly(self.randint(1, 4), None, 0, -2, 2**31 - 1),
            "price": self.mostly(
                self.choice(("9.99", "20.01", "40", "60.02")), None, "0", "-0.01"
            ),
            "discount": self.mostly(
                self.choice(("0", "0.15", "0.5")), None, "1", "1.01", "-0.01"
            ),
            "profit": self.mostly(
                str(self.randint(-3, 5)), None, "-9999999.99", "100000000000000"
            ),
        }

    def correction(self, correction_id: int) -> dict:
        line = self.line(self.choice((7, self.randrange(1600), self.randrange(100))))
        edge_cases = (
            "2.5",
            "$4",
            "4,10",
            "NaN",
            ".5",
            "5.",
            "1e2",
            "\t+3\n",
            "0.00495",
            "٣",
            "",
        )
        for name in ("quantity", "price", "discount", "profit"):
            raw_value = None if line[name] is None else str(line[name])
            line[name] = self.mostly(raw_value, "9" * 20, *edge_cases)
        return {
            **line,
            "correction_id": correction_id,
            "is_cancelled": self.random() < 0.2,
            "changed_at": timestamp_at_day(self.randrange(8)),
            "ingested_at": self.load()["ingested_at"]
            + timedelta(days=self.choice((-1, 0, 14))),
        }

    def customer(self) -> dict:
        names = (
            "Ana Roe",
            "Anna Roe",
            "Ann Rowe",
            "A9na - Roe",
            "Unknown",
            "Zoë Ng",
            "404",
            None,
        )
        phone = f"99{self.randrange(150):05}"
        email = f"U{self.randrange(150)}@post.example"
        phone_variants = (phone, f"({phone[:2]}) {phone[2:]}")
        return {
            **{
                name: self.dirty(value + self.choice("ab"))
                for name, value in _CUSTOMER_DEFAULTS.items()
            },
            "customer_id": self.key("Ç", 70),
            "customer_name": self.choice(names),
            "email": self.dirty(self.choice((email, "none", "a@b"))),
            "phone": self.choice((*phone_variants, "#ERROR!", "000-000-0000", "")),
            "postal_code": self.dirty(
                self.choice(("441", "00441.0", "441.0", "K2-9", "1.0.0"))
            ),
        }

    def product(self) -> dict:
        return {
            "product_id": self.key("P", 45),
            "category": self.choice(
                ("Garden", "garden", "Unknown", "ALL", "😀", "￿", "", None)
            ),
            "sub_category": self.dirty(self.choice(("Seeds", "Tools"))),
            "product_name": self.dirty(self.choice(("Rake", 'Hoe 12"', "Série Ø"))),
            "state": self.dirty(self.choice(("Norda", "Sura"))),
            "price_per_product": self.choice(("10", "20.005", "0", "-1", None)),
        }
