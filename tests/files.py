"""Build landing zone files for tests. All content is synthetic, including the corrupt files."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from salesmart.sources.specs import CUSTOMERS, ORDERS, PRODUCTS, SourceSpec

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_VALID_LINE = (
    1,
    "WB-7",
    "5/3/2024",
    "9/3/2024",
    "Ground",
    "C1",
    "P1",
    4,
    80,
    0.25,
    12.5,
)


def make_order_file(*lines: dict) -> bytes:
    """Build a JSON array of order lines. Each dict overrides valid defaults by column name."""
    header_by_column = dict(zip(ORDERS.columns, ORDERS.headings))
    defaults = dict(zip(ORDERS.headings, _VALID_LINE))
    records = [
        {**defaults, **{header_by_column[name]: line[name] for name in line}}
        for line in lines
    ]
    return json.dumps(records, indent=1).encode()


def make_product_file(
    *records: Sequence, header: Sequence[str] = tuple(PRODUCTS.headings)
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *records])
    return buffer.getvalue().encode()


def make_customer_file(
    *records: Sequence, header: Sequence[str] = tuple(CUSTOMERS.headings)
) -> bytes:
    rows = [
        make_text_row(row_number, values)
        for row_number, values in enumerate([header, *records], 1)
    ]
    return make_workbook({"Sheet1": "".join(rows)})


def make_text_row(row_number: int, values: Sequence[str | None]) -> str:
    cells = [
        f'<c r="{chr(ord("A") + column_index)}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        for column_index, value in enumerate(values)
        if value is not None
    ]
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def make_workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from each sheet's row XML and the shared strings XML."""
    sheet_entries = ""
    relationships = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="s.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet_id, (name, rows_xml) in enumerate(sheets.items(), 1):
            sheet_entries += (
                f'<sheet name="{name}" sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
            )
            relationships += f'<Relationship Id="r{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="t{sheet_id}.xml"/>'
            sheet_xml = f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
            archive.writestr(f"xl/t{sheet_id}.xml", sheet_xml)
        workbook_xml = f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr("xl/s.xml", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>")
    return buffer.getvalue()


def land_files(landing_dir: Path, spec: SourceSpec, files: Mapping[str, bytes]) -> str:
    """Write files to the source's subdirectory and return the landing directory."""
    (landing_dir / spec.name).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (landing_dir / spec.name / name).write_bytes(content)
    return str(landing_dir)


def read_archived_files(data_dir: str, spec: SourceSpec) -> dict[str, bytes]:
    archive = pq.read_table(f"{data_dir}/{spec.archive_table}.parquet")
    contents = archive["content"].cast("binary").to_pylist()
    return dict(zip(archive["file_name"].to_pylist(), contents))
