"""Common table representation returned by all file decoders."""

from collections.abc import Callable, Iterable, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

# Returns a new stream positioned at the start of the file.
Opener = Callable[[], BinaryIO]

# Workbook cell type codes. A row's ``kinds`` string has one code per cell.
TEXT, NUMBER, TIME, BOOLEAN = "s", "n", "t", "b"
ROWS_PER_CHUNK = 20_000


class Chunk(NamedTuple):
    """A batch of rows, each with one nullable string cell per header and, if known, the cell type codes."""

    cells: pa.ListArray
    kinds: pa.Array

    @classmethod
    def of_columns(cls, columns: Sequence[pa.Array]) -> "Chunk":
        num_rows, num_cols = len(columns[0]), len(columns)
        row_major = pa.concat_arrays(columns).take(
            np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
        )
        offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
        return cls(
            pa.ListArray.from_arrays(offsets, row_major),
            pa.nulls(num_rows, pa.string()),
        )


class RawTable(NamedTuple):
    """A decoded table. ``families`` and ``types`` (Spark types as JSON) are set when the file declares them."""

    headers: list[str]
    row_count: int
    chunks: Iterable[Chunk]
    sheet_pos: int = 0
    sheet_name: str | None = None
    families: list[str] | None = None
    types: list[str] | None = None
