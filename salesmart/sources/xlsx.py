"""The cell texts of one sheet of one workbook, read with the standard library inside a task."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

# What a cut-off, encrypted or inconsistent workbook raises while it is read.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# How the format writes a character that XML cannot hold; surrogates are no characters.
_ESCAPE = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def read_sheet(content: bytes, sheet_name: str, width: int) -> dict:
    """Either ``damage``, or the first row as ``headings`` and the later ones as ``records``.

    A record has exactly ``width`` cells, and at least one of them holds a value.
    """
    headings, records = [], []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            sheet, strings = _open_sheet(book, sheet_name)
            if sheet is None:
                return {"damage": "MISSING_SHEET"}
            for number, cells in _rows(book, sheet, strings):
                if number == 1:
                    headings = [
                        cells.get(column)
                        for column in range(max(cells, default=-1) + 1)
                    ]
                elif min(cells, default=width) < width:
                    records.append([cells.get(column) for column in range(width)])
    except _CORRUPT_FILE_ERRORS:
        return {"damage": "DAMAGED_WORKBOOK"}
    return {"headings": headings, "records": records}


def _open_sheet(book: zipfile.ZipFile, sheet_name: str) -> tuple[str | None, list[str]]:
    """The archive member that holds the named sheet, and the workbook's shared texts."""
    members, strings = {}, []
    for link in _iter_elements(book, "xl/_rels/workbook.xml.rels", "Relationship"):
        member = posixpath.normpath(
            posixpath.join("/xl", link.attrib["Target"])
        ).lstrip("/")
        members[link.attrib["Id"]] = member
        if link.attrib["Type"].endswith("/sharedStrings"):
            strings = [
                _join_text_runs(item) for item in _iter_elements(book, member, "si")
            ]
    for sheet in _iter_elements(book, "xl/workbook.xml", "sheet"):
        attributes = {_local_name(name): value for name, value in sheet.items()}
        if attributes["name"] == sheet_name:
            return members[attributes["id"]], strings
    return None, strings


def _rows(
    book: zipfile.ZipFile, sheet: str, strings: list[str]
) -> Iterator[tuple[int, dict]]:
    """Each row's number and its non-empty cells by column, counted from 0."""
    number = 0
    for row in _iter_elements(book, sheet, "row"):
        number = int(row.get("r", number + 1))
        cells, column = {}, -1
        for cell in row:
            column = (
                _column_index(cell.attrib["r"]) if "r" in cell.attrib else column + 1
            )
            if text := _cell_text(cell, strings):
                cells[column] = text
        yield number, cells


def _cell_text(cell: ElementTree.Element, strings: list[str]) -> str | None:
    for part in cell:
        if _local_name(part.tag) == "is":
            return _join_text_runs(part)
        if _local_name(part.tag) == "v" and part.text:
            if cell.get("t") == "b":
                return "TRUE" if part.text == "1" else "FALSE"
            return strings[int(part.text)] if cell.get("t") == "s" else part.text
    return None


def _join_text_runs(item: ElementTree.Element) -> str:
    """Plain text or formatted pieces, without pronunciation hints."""
    pieces = [
        node.text or ""
        for child in item
        if _local_name(child.tag) != "rPh"
        for node in child.iter()
        if _local_name(node.tag) == "t"
    ]
    return _ESCAPE.sub(lambda code: chr(int(code[1], 16)), "".join(pieces))


def _column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not (len(letters) <= 3 and letters.isascii() and letters.isupper()):
        raise ValueError(f"Not a cell address: {address}")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _iter_elements(
    book: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    """The elements of one name, each released after use."""
    with book.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
