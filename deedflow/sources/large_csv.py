"""Read a CSV export of any size in parallel, including files with multiline values.

Spark's CSV source reads a multiline file in a single task, rewrites line breaks inside quotes, and
merges records when line endings are mixed. This module divides the file into byte ranges instead.
A range may start inside a quoted value, so each one is probed for both initial quote states.
Window functions over the probe results then find the actual record boundaries, and the splits
between those boundaries are decoded independently using the ``csv_files`` dialect.
"""

import codecs
import io
import posixpath
import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.errors import UnreadableFileError
from deedflow.functions.sql import quoted
from deedflow.functions.text import null_if_missing
from deedflow.session import create_local_dataframe
from deedflow.sources.csv_files import (
    QUOTE_PATTERN,
    parse_fields,
    iter_records,
    read_header,
)
from deedflow.sources.folders import list_dataset_parts, resolve_filesystem, open_file
from deedflow.sources.headers import ERROR, ROW_ORDER, clean_headers
from deedflow.sources.raw_table import ROWS_PER_CHUNK
from deedflow.sources.tasks import flat_map, map_batches
from deedflow.storage.paths import resolve_existing_uri

_MIN_RANGE_BYTES = 1 << 20
_MAX_RANGE_BYTES = 64 << 20

_UP_TO_OPEN_QUOTE_RE = re.compile(rb'(?:[^"]++|%s)*+' % QUOTE_PATTERN)
_FIRST_RECORD_RE = re.compile(rb'(?:[^"\r\n]++|%s)*+[\r\n]' % QUOTE_PATTERN)
_LINE_BREAK_RE = re.compile(rb"[\r\n]")


def read_large_csv(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read a CSV file or a folder of part files into string columns with normalized names.

    Every part file must have the same header. Missing-value markers become null, and ``ROW_ORDER``
    increases in file order. A malformed split produces one row with the reason in ``ERROR``,
    which is null for all other rows.
    """
    root, parts = _list_part_files(spark, path)
    if not parts:
        raise UnreadableFileError("no header")
    header = read_header(iter_records(open_file(root, parts[0][0])))
    data_cols = list(map(quoted, clean_headers(header)))
    if range_bytes is None:
        bytes_per_core = (
            sum(size for _, size in parts) // spark.sparkContext.defaultParallelism + 1
        )
        range_bytes = min(max(bytes_per_core, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES)

    internal_cols = [quoted(ROW_ORDER), quoted(ERROR)]
    schema = ", ".join(
        [
            f"{internal_cols[0]} BIGINT",
            *[f"{name} STRING" for name in [internal_cols[1], *data_cols]],
        ]
    )
    decoded_df = map_batches(
        _pieces(spark, root, parts, range_bytes),
        partial(_decode_splits, root, header),
        schema,
    )
    return decoded_df.selectExpr(
        *[f"{null_if_missing(name)} AS {name}" for name in data_cols], *internal_cols
    )


def _list_part_files(
    spark: SparkSession, path: str
) -> tuple[str, list[tuple[str, int]]]:
    """Return the export's folder URI and the name and size of each of its non-empty files."""
    uri = resolve_existing_uri(spark, path)
    if uri is None:
        raise FileNotFoundError(path)
    filesystem, fs_path = resolve_filesystem(uri)
    file_info = filesystem.get_file_info(fs_path)
    root, files = (
        (posixpath.dirname(uri), [file_info])
        if file_info.is_file
        else (uri, list_dataset_parts(uri, ""))
    )
    return root, [(file.base_name, file.size) for file in files if file.size]


def _pieces(
    spark: SparkSession, root: str, parts: list[tuple[str, int]], range_bytes: int
) -> DataFrame:
    """Compute record-aligned splits covering the files, one per task, as ``piece, file, start, end``."""
    first_split_ids = list(
        accumulate((-(-size // range_bytes) for _, size in parts), initial=0)
    )
    file_rows = [
        (*part, first_split_id) for part, first_split_id in zip(parts, first_split_ids)
    ]
    files_df = create_local_dataframe(
        spark, file_rows, "file STRING, size BIGINT, first BIGINT"
    )

    def repartition_by_split(pieces: DataFrame) -> DataFrame:
        return pieces.repartitionById(first_split_ids[-1], F.expr("int(piece)"))

    if first_split_ids[-1] == len(parts):
        return repartition_by_split(
            files_df.selectExpr("first AS piece", "file", "0L AS start", "size AS end")
        )

    ranges_df = files_df.selectExpr(
        "*", f"posexplode(sequence(0, size - 1, {range_bytes})) AS (at, offset)"
    ).selectExpr("first + at AS piece", "file", "size", "file AS name", "offset")
    probes_df = flat_map(
        repartition_by_split(ranges_df),
        ["name", "offset"],
        partial(_probe, root, range_bytes),
        "start_if_closed BIGINT, open_if_closed BOOLEAN, start_if_open BIGINT, open_if_open BOOLEAN",
    )
    # Each range preserves, toggles or overwrites the quote state. The state at the start of a range
    # is therefore the last value set, toggled once for every toggling range since then.
    file_window = "PARTITION BY file ORDER BY piece"
    last_set_state = f"last(IF(open_if_closed = open_if_open, int(open_if_open) + flips, NULL), true) OVER ({file_window})"
    return (
        probes_df.selectExpr(
            "*",
            f"count_if(open_if_closed AND NOT open_if_open) OVER ({file_window}) AS flips",
        )
        .selectExpr(
            "*", f"(coalesce({last_set_state}, 0) + flips) % 2 = 1 AS ends_open"
        )
        .selectExpr(
            "*",
            f"IF(lag(ends_open) OVER ({file_window}), start_if_open, start_if_closed) AS start",
        )
        .filter("start IS NOT NULL")
        .selectExpr(
            "piece",
            "file",
            "start",
            f"coalesce(lead(start) OVER ({file_window}), size) AS end",
        )
        .transform(repartition_by_split)
    )


def _probe(root: str, range_bytes: int, name: str, offset: int) -> Iterator[tuple]:
    """Scan the lines that follow a line break in this byte range, or that start the file.

    For each initial quote state (closed, then open), report the offset of the first record, if any,
    and whether the lines end inside a quoted value.
    """
    with open_file(root, name) as file:
        file.seek(offset)
        data = bytearray(file.read(range_bytes))
        if offset == 0:
            skip_bytes = len(codecs.BOM_UTF8) if data.startswith(codecs.BOM_UTF8) else 0
        elif line_break := _LINE_BREAK_RE.search(data):
            skip_bytes = line_break.end()
        else:
            return
        while (lookahead := file.read(1 << 16)) and not _LINE_BREAK_RE.search(
            lookahead
        ):
            data += lookahead
    lines = data[skip_bytes:] + (
        lookahead[: _LINE_BREAK_RE.search(lookahead).end()] if lookahead else b""
    )
    open_quote_lines = b'"' + lines
    rest_of_record = _FIRST_RECORD_RE.match(open_quote_lines)
    yield (
        offset + skip_bytes if offset else 0,
        _UP_TO_OPEN_QUOTE_RE.match(lines).end() < len(lines),
        offset + skip_bytes + rest_of_record.end() - 1 if rest_of_record else None,
        _UP_TO_OPEN_QUOTE_RE.match(open_quote_lines).end() < len(open_quote_lines),
    )


def _decode_splits(
    root: str, header: list[str], pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = [ROW_ORDER, ERROR, *clean_headers(header)]
    for split in (split for batch in pieces for split in batch.to_pylist()):
        with open_file(root, split["file"]) as file:
            data = file.read_at(split["end"] - split["start"], split["start"])
        try:
            if split["start"] > 0:
                columns = parse_fields(data, len(header)).columns
            elif read_header(iter_records(io.BytesIO(data))) == header:
                columns = parse_fields(data.removeprefix(codecs.BOM_UTF8), len(header))[
                    1:
                ].columns
            else:
                raise UnreadableFileError("parts with different headers")
            errors = pa.nulls(len(columns[0]), pa.string())
        except UnreadableFileError as error:
            errors, columns = pa.array([str(error)]), [pa.nulls(1, pa.string())] * len(
                header
            )
        row_order = (split["piece"] << 32) + np.arange(len(errors))
        yield from pa.table([row_order, errors, *columns], column_names).to_batches(
            ROWS_PER_CHUNK
        )
