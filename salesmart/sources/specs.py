"""Schema definitions for the customer, product and order sources."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from salesmart.functions.numbers import FINE_MONEY, FRACTION, MONEY
from salesmart.operators.checks import require_columns


class Field(NamedTuple):
    """A mapping from a source column name (``heading``) to a table column name (``name``)."""

    heading: str
    name: str
    type: DataType = StringType()
    required: bool = True

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)


@dataclass(frozen=True)
class SourceSpec:
    """A source's name, file format and ordered columns.

    ``archive_table`` stores the landed files as rows, if they are archived. ``sheet`` is the
    worksheet to read for Excel sources.
    """

    name: str
    file_type: str
    archive_table: str
    fields: tuple[Field, ...]
    sheet: str = "Sheet1"

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def receipts_table(self) -> str:
        return f"{self.name}_receipts"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headings(self) -> list[str]:
        return [field.heading for field in self.fields]

    @property
    def required_headings(self) -> list[str]:
        return [field.heading for field in self.fields if field.required]

    @property
    def number_types(self) -> dict[str, DataType]:
        return {field.name: field.type for field in self.fields if not field.is_text}

    def file_schema(self) -> StructType:
        """Return the declared schema with source column names."""
        return StructType(
            [StructField(field.heading, field.type) for field in self.fields]
        )

    def missing_from(self, df: DataFrame) -> list[str]:
        """Return sorted missing required columns, using source or table names to match ``df``."""
        uses_source_names = bool(self._renames(df))
        required = [field for field in self._absent(df) if field.required]
        return sorted(
            field.heading if uses_source_names else field.name for field in required
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to table column names, accepting either source or table names as input.

        Raises a single error listing all missing required columns. Missing optional columns are
        added as nulls. Extra columns pass through.
        """
        require_columns(df, self.missing_from(df))
        if renames := self._renames(df):
            df = df.withColumnsRenamed(renames)
        if missing_fields := self._absent(df):
            df = df.withColumns(
                {f.name: F.lit(None).cast(f.type) for f in missing_fields}
            )
        return df

    def _renames(self, df: DataFrame) -> dict[str, str]:
        columns = set(df.columns)
        source_fields = [field for field in self.fields if field.heading in columns]
        return {
            field.heading: field.name
            for field in source_fields
            if field.name not in columns
        }

    def _absent(self, df: DataFrame) -> list[Field]:
        columns = set(df.columns)
        return [
            field for field in self.fields if not {field.heading, field.name} & columns
        ]


# Column names, types and required fields as delivered by the source systems.
CUSTOMERS = SourceSpec(
    "customers",
    "xlsx",
    "customer_workbooks",
    (
        Field("Customer ID", "customer_id"),
        Field("Customer Name", "customer_name"),
        Field("email", "email"),
        Field("phone", "phone"),
        Field("address", "address", required=False),
        Field("Segment", "segment", required=False),
        Field("Country", "country"),
        Field("City", "city", required=False),
        Field("State", "state", required=False),
        Field("Postal Code", "postal_code"),
        Field("Region", "region", required=False),
    ),
)
PRODUCTS = SourceSpec(
    "products",
    "csv",
    "product_files",
    (
        Field("Product ID", "product_id"),
        Field("Category", "category"),
        Field("Sub-Category", "sub_category"),
        Field("Product Name", "product_name"),
        Field("State", "state", required=False),
        Field("Price per product", "price_per_product", FINE_MONEY),
    ),
)
ORDERS = SourceSpec(
    "orders",
    "json",
    "order_files",
    (
        Field("Row ID", "row_id", LongType()),
        Field("Order ID", "order_id"),
        Field("Order Date", "order_date"),
        Field("Ship Date", "ship_date"),
        Field("Ship Mode", "ship_mode"),
        Field("Customer ID", "customer_id"),
        Field("Product ID", "product_id"),
        Field("Quantity", "quantity", IntegerType()),
        Field("Price", "price", MONEY),
        Field("Discount", "discount", FRACTION),
        Field("Profit", "profit", MONEY),
    ),
)
SOURCES = (CUSTOMERS, PRODUCTS, ORDERS)
