"""Reference raw zone reader that parses files into Python values in memory, one file at a time.

It shares no code with the library and supports only the format features used by the test files.
"""

import html
import io
import math
import re
import unicodedata
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from tests import plain_rules


@dataclass
class Table:
    file: dict
    format: str
    name: str
    headers: list[str]
    cells: list[list]
    sheet_pos: int = 0

    @property
    def cols(self) -> list[str]:
        names = []
        for position, header in enumerate(self.headers, 1):
            unaccented = "".join(
                c
                for c in unicodedata.normalize("NFKD", header)
                if not unicodedata.combining(c)
            )
            name = (
                re.sub(
                    "[^a-z0-9_]",
                    "",
                    re.sub(r"[\s/-]+", "_", unaccented.strip().lower()),
                )
                or f"col_{position}"
            )
            names.append(
                next(
                    n
                    for n in [name, *(f"{name}_{i}" for i in range(2, 99))]
                    if n not in names
                )
            )
        return names

    def csv_type(self, col_idx: int) -> str:
        values = [
            plain_rules.strip(row[col_idx])
            for row in self.cells
            if row[col_idx] is not None
        ]
        type_checks = {
            "long": lambda v: re.fullmatch("[+-]?[0-9]+", v)
            and -(2**63) <= int(v) < 2**63,
            "double": lambda v: plain_rules.number(v) is not None,
            "boolean": lambda v: v.lower() in ("true", "false"),
        }
        return next(
            (
                name
                for name, check in type_checks.items()
                if values and all(map(check, values))
            ),
            "string",
        )

    def stored(self) -> dict[str, list]:
        """Return the values expected when reading the table from the warehouse, keyed by column name."""
        columns = {}
        for col_idx, name in enumerate(self.cols):
            values = [
                row[col_idx] if row[col_idx] == row[col_idx] else math.nan
                for row in self.cells
            ]
            if self.format == "csv":
                convert = {
                    "long": int,
                    "double": float,
                    "boolean": lambda v: "t" in v.lower(),
                    "string": str,
                }[self.csv_type(col_idx)]
                values = [None if v is None else convert(v) for v in values]
            elif len({type(v) for v in values if v is not None}) > 1:
                values = [None if v is None else _format_value(v) for v in values]
            if self.file["origin"] == "local":
                values = [
                    plain_rules.strip(v) if isinstance(v, str) else v for v in values
                ]
            columns[name] = values
        return columns

    def description(self) -> tuple:
        source_file = ("drive:" if self.file["origin"] == "remote" else "") + self.file[
            "path"
        ]
        return source_file, len(self.cells), ",".join(self.cols)


def parse_csv_records(content: bytes) -> list[list[str]]:
    """Return the header and the records padded to its width. Raise ValueError for malformed CSV."""
    text = content.decode("utf-8-sig")
    offset = 0
    records = [[]]
    field_pattern = re.compile(
        r'(?:"((?:[^"]|"")*+)"|(?!")([^,\r\n]*))(,|\r\n|\r|\n|\Z)'
    )
    while offset < len(text) or records[-1]:
        if not (match := field_pattern.match(text, offset)):
            raise ValueError("bad quoting")
        if match[3] == "," or records[-1] or match[2] != "":
            records[-1].append(
                match[2] if match[1] is None else match[1].replace('""', '"')
            )
            records += [] if match[3] == "," else [[]]
        offset = match.end()
    header, *data = records[:-1]
    if any(len(record) > len(header) for record in data):
        raise ValueError("long record")
    return [record + [""] * (len(header) - len(record)) for record in [header, *data]]


def _format_value(value) -> str:
    return plain_rules.text(value) if isinstance(value, float) else str(value)


def _read_sheets(content: bytes):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_part(name: str) -> str:
        return archive.read(f"xl/{name}").decode()

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"(?s)<t[^>]*>(.*?)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(r"(?s)<si>(.*?)</si>", read_part("sharedStrings.xml"))
    ]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in read_part("workbook.xml")
        else datetime(1899, 12, 30)
    )

    def parse_cell(attributes: str, body: str):
        raw_value = "".join(re.findall(r"(?s)<v>(.*)</v>", body))
        cell_type = "".join(re.findall(r' t="(\w+)"', attributes))
        if cell_type:
            readers = {
                "s": lambda: shared_strings[int(raw_value)],
                "inlineStr": lambda: extract_text(body),
                "e": lambda: "#N/A",
            }
            readers |= {
                "b": lambda: ["false", "true"][int(raw_value)],
                "str": lambda: html.unescape(raw_value),
            }
            return readers[cell_type]()
        return (
            epoch + timedelta(seconds=round(float(raw_value) * 86400))
            if re.search(' s="[12]"', attributes)
            else float(raw_value)
        )

    for name, rel_id in re.findall(
        r'<sheet name="(.*?)".*?r:id="(\w+)"', read_part("workbook.xml")
    ):
        (tag,) = [
            tag
            for tag in re.findall(
                "<Relationship .*?>", read_part("_rels/workbook.xml.rels")
            )
            if f'Id="{rel_id}"' in tag
        ]
        grid = {}
        sheet_xml = read_part(re.search('Target="(.*?)"', tag)[1])
        for column, row, attributes, body in re.findall(
            r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet_xml
        ):
            grid.setdefault(int(row), {})[ord(column) - ord("A")] = parse_cell(
                attributes, body
            )
        width = max((max(row) + 1 for row in grid.values()), default=0)
        yield html.unescape(name), [
            [row.get(col_idx, "") for col_idx in range(width)] for row in grid.values()
        ] or [[]]


def _read_file_tables(file: dict, stem: str, file_format: str) -> list[Table]:
    def build_table(name: str, records: list[list], sheet_pos: int = 0) -> Table:
        cells = [
            [None if value in STR_NA_VALUES else value for value in record]
            for record in records[1:]
        ]
        return Table(
            file,
            file_format,
            name,
            list(map(_format_value, records[0])),
            cells,
            sheet_pos,
        )

    if file_format == "csv":
        return [build_table(stem, parse_csv_records(file["content"]))]
    if file_format == "xlsx":
        sheets = enumerate(_read_sheets(file["content"]), 1)
        return [
            build_table(
                f"{stem}__{re.sub(r'\W+', '_', name).strip('_')}".lower(),
                rows,
                sheet_pos,
            )
            for sheet_pos, (name, rows) in sheets
        ]
    arrow_table = pq.ParquetFile(pa.BufferReader(file["content"])).read()
    return [
        Table(
            file,
            file_format,
            stem,
            arrow_table.column_names,
            list(zip(*[c.to_pylist() for c in arrow_table.columns])),
        )
    ]


def read_raw_zone(files: list[dict]) -> tuple[list[Table], list[dict]]:
    """Return all parsed tables, without resolving name collisions, and the unreadable files."""
    tables, unreadable_files = [], []
    for file in files:
        name_match = re.search(r"(?i)([^/]+)\.(csv|xlsx|xls|parquet)\Z", file["path"])
        if name_match and (
            file["origin"] == "local"
            or file["origin"] == "remote"
            and "/" not in file["path"]
        ):
            try:
                tables += _read_file_tables(file, name_match[1], name_match[2].lower())
            except (OSError, ValueError, zipfile.BadZipFile):
                unreadable_files.append(file)
    return tables, unreadable_files


def settled(tables) -> dict[str, Table]:
    """Deduplicate tables by name, preferring local files, then the last path and sheet in sort order."""
    sorted_tables = sorted(
        tables, key=lambda t: (t.file["origin"] == "local", t.file["path"], t.sheet_pos)
    )
    return {table.name: table for table in sorted_tables}
