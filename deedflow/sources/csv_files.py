"""Parse CSV files.

Supported dialect: UTF-8 with an optional BOM, comma-delimited, with LF, CRLF, CR or mixed line
endings. Fields that start with a double quote may contain commas, line breaks and doubled quotes.
Empty lines are skipped and short records are padded. Any other malformed input rejects the whole
file, because metrics computed from a truncated export are worse than no metrics.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

from deedflow.errors import UnreadableFileError
from deedflow.functions.text import MISSING_MARKERS
from deedflow.sources.raw_table import ROWS_PER_CHUNK, Chunk, Opener, RawTable

# A quote starts a quoted value only at the beginning of a field; elsewhere it is a literal character.
QUOTE_PATTERN = rb'(?<=[^,\r\n])"|"(?:[^"]++|"")*+"'
_VALID_QUOTING_RE = re.compile(rb'(?:[^"]++|%s(?![^,\r\n]))*+' % QUOTE_PATTERN)
_MISSING_MARKER_ARRAY = pa.array(sorted(MISSING_MARKERS))


def iter_records(stream: BinaryIO, start_of_file: bool = True) -> Iterator[list[str]]:
    """Lazily yield the non-empty records of a byte stream."""
    csv.field_size_limit(2**31 - 1)
    lines = io.TextIOWrapper(
        stream, "utf-8-sig" if start_of_file else "utf-8", newline=""
    )
    try:
        yield from filter(None, csv.reader(lines, strict=True))
    except UnicodeDecodeError as error:
        raise UnreadableFileError("not UTF-8") from error
    except csv.Error as error:
        reason = (
            "unclosed quote"
            if "end of data" in str(error)
            else "text after a closing quote"
        )
        raise UnreadableFileError(reason) from error


def read_header(records: Iterator[list[str]]) -> list[str]:
    """Consume and return the first record."""
    header = next(records, None)
    if header is None:
        raise UnreadableFileError("no header")
    return header


def padded(records: Iterable[list[str]], num_columns: int) -> Iterator[list[str]]:
    """Pad short records to ``num_columns`` with empty fields, raising if a record is too long."""
    for record in records:
        if len(record) > num_columns:
            raise UnreadableFileError("record longer than the header")
        yield (
            record
            if len(record) == num_columns
            else record + [""] * (num_columns - len(record))
        )


def parse_fields(data: bytes, num_columns: int) -> pa.Table:
    """Parse complete CSV records into a table of string columns.

    Arrow's reader is much faster than Python's, but it accepts malformed quoting and cannot pad
    short records. It is only used for input on which both readers are known to agree.
    """
    schema = pa.schema({str(index): pa.string() for index in range(num_columns)})
    if _VALID_QUOTING_RE.fullmatch(data):
        with suppress(pa.ArrowInvalid):
            return arrow_csv.read_csv(
                pa.BufferReader(
                    b"\n" + data
                ),  # The newline stops a leading U+FEFF from being treated as a BOM.
                arrow_csv.ReadOptions(
                    column_names=schema.names,
                    block_size=len(data) + 1,
                    use_threads=False,
                ),
                arrow_csv.ParseOptions(newlines_in_values=True),
                arrow_csv.ConvertOptions(column_types=schema),
            )
    batches = batched(
        padded(iter_records(io.BytesIO(data), start_of_file=False), num_columns),
        ROWS_PER_CHUNK,
    )
    return pa.Table.from_batches(
        [pa.record_batch(list(zip(*rows)), schema) for rows in batches], schema
    )


def decode_csv(open_file: Opener) -> list[RawTable]:
    """Decode a CSV file into a single table, replacing missing-value markers with null."""
    data = open_file().read()
    header = read_header(iter_records(io.BytesIO(data)))
    table = parse_fields(data.removeprefix(codecs.BOM_UTF8), len(header))[1:]

    def to_chunk(batch: pa.RecordBatch) -> Chunk:
        cells, kinds = Chunk.of_columns(batch.columns)
        cleaned_values = pc.if_else(
            pc.is_in(cells.values, _MISSING_MARKER_ARRAY), None, cells.values
        )
        return Chunk(pa.ListArray.from_arrays(cells.offsets, cleaned_values), kinds)

    return [
        RawTable(header, len(table), map(to_chunk, table.to_batches(ROWS_PER_CHUNK)))
    ]
