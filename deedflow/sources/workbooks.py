"""Decode the sheets of an ``.xlsx`` workbook (ECMA-376), which has no built-in Spark data source."""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

from deedflow.errors import UnreadableFileError
from deedflow.functions.text import MISSING_MARKERS
from deedflow.sources.raw_table import (
    BOOLEAN,
    NUMBER,
    ROWS_PER_CHUNK,
    TEXT,
    TIME,
    Chunk,
    Opener,
    RawTable,
)

_ERROR_KIND = "e"
_BLANK_CELL = (TEXT, "")
_MAX_COLUMNS = 16_384
# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS_RE = re.compile(r'"[^"]*"|\[[^]]*\]|[\\_*].')
_ESCAPED_CONTROL_RE = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError)


def decode_workbook(open_file: Opener) -> list[RawTable]:
    """Return one table per sheet in tab order, including hidden and empty sheets."""
    try:
        return list(_Workbook(zipfile.ZipFile(open_file())).tables())
    except _ARCHIVE_ERRORS + _CONTENT_ERRORS as error:
        raise UnreadableFileError("not a valid workbook") from error


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        workbook_part = self._links("")["officeDocument"]
        self.parts = self._links(workbook_part)
        self.sheets = list(self._elements(workbook_part, "sheet"))
        self.uses_1904 = any(
            e.get("date1904") in ("1", "true")
            for e in self._elements(workbook_part, "workbookPr")
        )
        self.strings = [
            _parse_rich_text(item)
            for item in self._elements(self.parts.get("sharedStrings"), "si")
        ]
        self.date_styles = self._date_styles(self.parts.get("styles"))

    def tables(self) -> Iterator[RawTable]:
        for position, sheet in enumerate(self.sheets, 1):
            (rel_id,) = [value for name, value in sheet.items() if name.endswith("}id")]
            header, *data = list(self._rows(self.parts[rel_id])) or [{}]
            columns = range(max(max(row, default=-1) for row in [header, *data]) + 1)
            headers = [header.get(column, _BLANK_CELL)[1] for column in columns]
            chunks = map(
                partial(_build_dense_chunk, columns), batched(data, ROWS_PER_CHUNK)
            )
            yield RawTable(headers, len(data), chunks, position, sheet.attrib["name"])

    def _elements(self, part: str | None, name: str) -> Iterator[Element]:
        """Stream elements named ``name``, in any namespace, from ``part``. Yields nothing if ``part`` is None."""
        suffix = "}" + name
        if part is not None:
            with self.archive.open(part) as stream:
                yield from (
                    element
                    for _, element in ElementTree.iterparse(stream)
                    if element.tag.endswith(suffix)
                )

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._elements(
            posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _date_styles(self, part: str | None) -> set[str]:
        """Return the indices of date styles. Dates are stored as numbers, so only the number format identifies them."""
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in self._elements(part, "numFmt"):
            symbols = _FORMAT_LITERALS_RE.sub("", custom_format.attrib["formatCode"])
            is_date[int(custom_format.attrib["numFmtId"])] = bool(
                re.search("[dmyhs]", symbols, re.IGNORECASE)
            )
        styles = [style for group in self._elements(part, "cellXfs") for style in group]
        return {
            str(idx)
            for idx, style in enumerate(styles)
            if is_date.get(int(style.get("numFmtId", 0)))
        }

    def _rows(self, part: str) -> Iterator[dict[int, tuple[str, str]]]:
        """Yield each row that has a stored value as ``{column: (kind, text)}``."""
        for element in self._elements(part, "row"):
            namespace = element.tag.removesuffix("row")
            row = {}
            column = -1
            for cell in element.findall(namespace + "c"):
                column = (
                    _column_index(address) if (address := cell.get("r")) else column + 1
                )
                if value := self._value(cell, namespace):
                    row[column] = value
            element.clear()
            if row:
                yield row

    def _value(self, cell: Element, namespace: str) -> tuple[str, str] | None:
        inline_string = cell.find(namespace + "is")
        raw_value = cell.findtext(namespace + "v")
        if inline_string is not None:
            return TEXT, _parse_rich_text(inline_string)
        if not raw_value:
            return None
        match cell.get("t"):
            case "s":
                return TEXT, self.strings[int(raw_value)]
            case "str":
                return TEXT, raw_value
            case "b":
                return BOOLEAN, "true" if raw_value in ("1", "true") else "false"
            case "e":
                return _ERROR_KIND, raw_value
            case "d":
                return TIME, datetime.fromisoformat(raw_value).replace(
                    tzinfo=None
                ).isoformat(" ", "seconds")
        if cell.get("s", "0") in self.date_styles:
            return self._time(float(raw_value))
        return NUMBER, _format_plain_decimal(float(raw_value))

    def _time(self, serial: float) -> tuple[str, str]:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            datetime(1904, 1, 1)
            if self.uses_1904
            else datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return TIME, (epoch + timedelta(seconds=round(serial * 86_400))).isoformat(
                " "
            )
        except OverflowError:
            return _ERROR_KIND, "#VALUE!"


def _parse_rich_text(item: Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    text = "".join(
        element.findtext(namespace + "t", "")
        for element in [item, *item.findall(namespace + "r")]
    )
    return (
        _ESCAPED_CONTROL_RE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _format_plain_decimal(number: float) -> str:
    """Format a number as its shortest decimal string, without an exponent or a trailing ``.0``."""
    shortest = repr(number + 0.0)
    return (
        format(Decimal(shortest), "f")
        if "e" in shortest
        else shortest.removesuffix(".0")
    )


def _column_index(address: str) -> int:
    """Return the zero-based column index of a cell address, e.g. 0 for ``A7`` and 26 for ``AA7``."""
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    if not 1 <= index <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return index - 1


def _build_dense_chunk(
    columns: range, rows: tuple[dict[int, tuple[str, str]], ...]
) -> Chunk:
    grid = [[row.get(column, _BLANK_CELL) for column in columns] for row in rows]
    values = [
        [
            None if kind == _ERROR_KIND or text in MISSING_MARKERS else text
            for kind, text in cells
        ]
        for cells in grid
    ]
    kinds = ["".join(kind for kind, _ in cells) for cells in grid]
    return Chunk(pa.array(values, pa.list_(pa.string())), pa.array(kinds, pa.string()))
