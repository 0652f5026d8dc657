"""Single-file reference readers built on the standard library, used to verify the Spark readers."""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from collections import Counter
from collections.abc import Mapping
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import minidom

from pyspark.sql.types import DataType, DecimalType, LongType

from salesmart.sources.specs import Field, SourceSpec


def read_reference_records(spec: SourceSpec, files: Mapping[str, bytes]) -> Counter:
    """Return the records from all valid files, each with its source file name appended."""
    return Counter(
        (*record, name)
        for name, content in files.items()
        for record in read(spec, content) or []
    )


@cache
def read(spec: SourceSpec, content: bytes) -> list[tuple] | None:
    """Parse a file into records, or return None if the file should be rejected."""
    return {"csv": _parse_csv, "json": _parse_json, "xlsx": _parse_xlsx}[
        spec.file_type
    ](spec, content)


def headings(spec: SourceSpec, content: bytes) -> set[str] | None:
    """Return the file's column names, or None if it is unreadable."""
    if spec.file_type == "csv":
        return set(
            next(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")), [])
        )
    if spec.file_type == "xlsx":
        rows = _read_sheet_rows(content)
        return None if rows is None else set(rows.get("1", {}).values())
    if read(spec, content) is None:
        return None
    return set().union(*json.loads(content) or [spec.headings])


def reference_parse_decimal(text: str | None, data_type: DecimalType) -> Decimal | None:
    if not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "", re.ASCII
    ):
        return None
    limit = 10 ** (data_type.precision - data_type.scale)
    if Decimal(text).copy_abs() >= limit:
        return None
    rounded = Decimal(text).quantize(Decimal(10) ** -data_type.scale, ROUND_HALF_UP)
    return rounded if abs(rounded) < limit else None


def _parse_csv(spec: SourceSpec, content: bytes) -> list[tuple] | None:
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    rows = [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]
    if rows[:1] != [spec.headings]:
        return None
    return [
        tuple(
            (
                (value or None)
                if field.is_text
                else reference_parse_decimal(value, field.type)
            )
            for field, value in zip(spec.fields, row + [""] * len(spec.fields))
        )
        for row in rows[1:]
    ]


def _parse_json(spec: SourceSpec, content: bytes) -> list[tuple] | None:
    try:
        objects = json.loads(content, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(objects, list) or not all(
        isinstance(obj, dict) for obj in objects
    ):
        return None
    return [
        tuple(_parse_json_value(obj.get(f.heading), f) for f in spec.fields)
        for obj in objects
    ]


def _parse_json_value(value: object, field: Field) -> object:
    if value is None or (field.is_text and isinstance(value, str)):
        return value
    if field.is_text:
        return json.dumps(
            value, separators=(",", ":"), ensure_ascii=False, default=float
        )
    if isinstance(field.type, DecimalType):
        return reference_parse_decimal(str(value), field.type)
    return (
        value if type(value) is int and _fits_integer_type(value, field.type) else None
    )


def _fits_integer_type(value: int, data_type: DataType) -> bool:
    limit = 2**63 if data_type == LongType() else 2**31
    return -limit <= value < limit


def _read_sheet_rows(content: bytes) -> dict[str, dict[str, str]] | None:
    """Return Sheet1's non-empty cells by row number and column letter, or None if unreadable."""
    try:
        workbook = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def read_elements(member: str, tag: str) -> list:
        path = member.lstrip("/") if member.startswith("/") else f"xl/{member}"
        return minidom.parseString(workbook.read(path)).getElementsByTagName(tag)

    def extract_text(node, tag: str) -> str:
        elements = [elem for elem in node.getElementsByTagName(tag) if elem.firstChild]
        return "".join(
            elem.firstChild.data
            for elem in elements
            if elem.parentNode.tagName != "rPh"
        )

    rels = [
        dict(n.attributes.items())
        for n in read_elements("_rels/workbook.xml.rels", "Relationship")
    ]
    sheet_rel_ids = {
        n.getAttribute("name"): n.getAttribute("r:id")
        for n in read_elements("workbook.xml", "sheet")
    }
    if "Sheet1" not in sheet_rel_ids:
        return None
    shared_string_paths = [
        rel["Target"] for rel in rels if rel["Type"].endswith("sharedStrings")
    ]
    shared_strings = [
        extract_text(item, "t")
        for path in shared_string_paths
        for item in read_elements(path, "si")
    ]
    rows = {}
    for cell in read_elements(
        next(rel["Target"] for rel in rels if rel["Id"] == sheet_rel_ids["Sheet1"]), "c"
    ):
        raw_value = extract_text(cell, "v")
        value = (
            shared_strings[int(raw_value)]
            if cell.getAttribute("t") == "s"
            else raw_value or extract_text(cell, "t")
        )
        column_letter, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        if value:
            rows.setdefault(row_number, {})[column_letter] = value
    return rows


def _parse_xlsx(spec: SourceSpec, content: bytes) -> list[tuple] | None:
    rows = _read_sheet_rows(content)
    column_letters = [chr(ord("A") + i) for i in range(len(spec.fields))]
    if rows is None or rows.pop("1", None) != dict(zip(column_letters, spec.headings)):
        return None
    records = [tuple(map(cells.get, column_letters)) for cells in rows.values()]
    return [record for record in records if any(record)]
