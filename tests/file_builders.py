"""Builders for synthetic test data: small workbooks, Parquet files and a raw zone of edge-case files."""

import io
import zipfile
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.00\\ &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


class RawCellXml(str):
    """A raw XML fragment, inserted verbatim after a cell's address attribute."""


def _links(targets: dict[str, tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_URI}/{kind}" Target="{target}"/>'
        for rel_id, (kind, target) in targets.items()
    )
    return f"<Relationships {_PACKAGE_XMLNS}>{relationships}</Relationships>"


def workbook(sheets: dict[str, list[list]], date1904: bool = False) -> bytes:
    """Build an ``.xlsx`` file from Python values, omitting cells whose value is None."""
    shared_strings: list[str] = []

    def render_cell(value) -> str:
        if isinstance(value, RawCellXml):
            return value
        if isinstance(value, str):
            shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            return f' t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, datetime):
            since_epoch = value - (
                datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
            )
            return f' s="2"><v>{since_epoch.total_seconds() / 86400}</v></c>'
        return (
            f' t="b"><v>{int(value)}</v></c>'
            if isinstance(value, bool)
            else f"><v>{value}</v></c>"
        )

    def render_row(row_number: int, values: list) -> str:
        cells = [
            f'<c r="{chr(ord("A") + i)}{row_number}"{render_cell(v)}'
            for i, v in enumerate(values)
            if v is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts = {
        "_rels/.rels": _links({"w": ("officeDocument", "xl/workbook.xml")}),
        "xl/styles.xml": _STYLES_XML,
    }
    sheets_xml = ""
    targets = {
        "st": ("styles", "styles.xml"),
        "sh": ("sharedStrings", "/xl/sharedStrings.xml"),
    }
    for i, (name, rows) in enumerate(sheets.items()):
        targets[f"r{i}"] = "worksheet", f"worksheets/sheet{9 - i}.xml"
        sheets_xml += f'<sheet name="{escape(name)}" sheetId="{9 - i}" r:id="r{i}"/>'
        rows_xml = "".join(
            render_row(*indexed_row) for indexed_row in enumerate(rows, 1)
        )
        parts[f"xl/worksheets/sheet{9 - i}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    parts[
        "xl/workbook.xml"
    ] = f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}">
        <workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets></workbook>"""
    parts["xl/_rels/workbook.xml.rels"] = _links(targets)
    parts["xl/sharedStrings.xml"] = (
        f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def parquet(columns: dict, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def write_files(folder: Path, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


AGENTS_CSV = """ID Conseiller,Mail,Département,Date Entrée,Date/Sortie,Sexe,Age
A1, Ann@Example.COM ,1,2024-01-01,,F,34
A2,bo@example.com,971,2024-01-17,2024-09-30,M,abc
A3,,2A,2024-01-16,,,NA
A1,dup@example.com,75,2020-01-01,2021-01-01,F,50
A4,di@example.com,,not a date,,F,41
A5,ed@example.com,75,2024-03-04,,M,29
""".encode()
DEALS_CSV = b"""id_conseiller,date_compromis,date_acte,honoraires_ht
A1,2024-01-10,2024-04-02,1000.50
A1,2024-01-25,,2000
A1,2024-07-31,,400
A1,2024-08-01,2024-10-15,800
A2,2024-01-20,,500
A2,2024-02-05,2024-05-01,n/a
A3,2024-01-20,,300
A4,2024-02-10,,700
A1,,2024-03-01,50
ZZ,2024-02-11,,900
"""


def build_edge_case_raw_zone() -> dict[tuple[str, str], bytes]:
    """Return the contents of the edge-case files, keyed by origin and path."""
    timestamp = datetime(2024, 3, 31, 2, 30)
    sales = [
        [],
        ["Agent-ID", "Signed At", None, "CA HT", 2024],
        [7, timestamp, None, 1200.5],
        [" A7 ", "9/3/2024", True, " 80 "],
    ]
    sales += [
        [],
        [7.25, 45123, None, RawCellXml(' t="e"><v>#DIV/0!</v></c>'), None, "far right"],
        ["NA"],
    ]
    typed_columns = {
        "user_id": [7.0, 1e21, 0.00001, float("nan")],
        "signed_at": pa.array(
            [timestamp.replace(tzinfo=UTC)] * 4, pa.timestamp("ns", "Asia/Tokyo")
        ),
        "deed_at": [date(9999, 12, 31), date(2024, 2, 29), None, None],
        "fees_ht": [Decimal("10.50"), Decimal("-3.00"), None, Decimal("0.01")],
        "Note": pa.array([" a ", "NA", "", None]).dictionary_encode(),
        "bien": [
            {"pieces": 3, "vu le": timestamp, "prix": Decimal("1.5")},
            None,
            {"pieces": None},
            {},
        ],
        "lots": [[1, None], [], None, [2]],
        "scan": [b"\x00\xff", b"", None, b"x"],
    }
    return {
        ("local", "agents.csv"): AGENTS_CSV,
        ("local", "deals.csv"): DEALS_CSV,
        ("remote", "deals.csv"): b"id\n1\n",
        (
            "local",
            "sub/Extra.CSV",
        ): b'\xef\xbb\xbf"a b",a-b,,a_b_2,NA\r\r"x\r\n""y""",1"2, 007 ,TRUE\r\n""\n,,+8, false',
        ("local", "Book.xlsx"): workbook(
            {"Q1 2024": sales, "(notes)": [], "Q1-2024": sales[:3], "Été & co": sales}
        ),
        ("remote", "Mac.xlsx"): workbook(
            {"Équipe": [["mail", "dept", "created_at"], [" B@X ", 1, timestamp]]},
            date1904=True,
        ),
        ("local", "a/dup.csv"): b"x\n1\n",
        ("local", "b [1]/dup.parquet"): parquet(typed_columns),
        ("remote", "typed.parquet"): parquet(typed_columns),
        ("local", "places.parquet"): parquet({"location": ["x"] * 101}),
        ("local", "none.parquet"): parquet({"mail": pa.array([], pa.string())}),
        (
            "remote",
            "padded.csv",
        ): b"mail,age,emial,wide\n a@b ,\t3 ,x,9223372036854775808\nc@d,4.5, ,1\n",
        ("local", "_draft.csv"): DEALS_CSV,
        ("local", "_old/.hidden.csv"): b"mail,ages,date_acte\n",
        ("remote", "kept.csv"): b"x\n1\n",
        # Deliberately corrupt files.
        ("local", "kept.csv"): b'x\n"never closed\n',
        ("local", "after.csv"): b'x\n"a"b\n',
        ("local", "long.csv"): b"x\n1\n2,3\n",
        ("local", "latin.csv"): "é\n".encode("latin-1"),
        ("local", "empty.csv"): b"",
        ("local", "~$Book.xlsx"): b"lock",
        ("local", "cut.parquet"): parquet(typed_columns)[:-9],
        ("local", "torn.parquet"): b"PAR1"
        + bytes(60)
        + parquet({"x": list(range(99))})[64:],
        ("local", "old.xls"): b"\xd0\xcf\x11\xe0",
        # Files that ingestion ignores.
        ("local", "notes.txt"): b"x\n1\n",
        ("local", "sub/.csv"): b"x\n1\n",
        ("local", "csv"): b"x\n1\n",
        ("remote", "deep/down.csv"): b"x\n1\n",
    }
