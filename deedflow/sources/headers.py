"""Normalize free-form headers into column names."""

import re
import unicodedata
from collections.abc import Iterable

from deedflow.functions.text import WHITE_SPACE

# Internal column holding a stored table's source row order. It cannot collide with a normalized name.
ROW_ORDER = "@row"
# Internal column in which readers report corrupt data.
ERROR = "@error"

_SEPARATORS_RE = re.compile(f"[{WHITE_SPACE}/-]+")
_INVALID_CHARS_RE = re.compile("[^a-z0-9_]")


def clean_name(header: str) -> str:
    """Strip accents, lowercase, join words with ``_`` and drop invalid characters. The result may be empty."""
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFKD", header)
        if unicodedata.category(c)[0] != "M"
    )
    words = _SEPARATORS_RE.split(unaccented.strip(WHITE_SPACE).lower())
    return _INVALID_CHARS_RE.sub("", "_".join(words))


def clean_headers(headers: Iterable[str]) -> list[str]:
    """Normalize a table's headers into unique column names. This operation is idempotent.

    An empty name becomes ``col_<position>``; a duplicate gets the first unused suffix, starting at ``_2``.
    """
    last_suffix: dict[str, int] = {}
    for position, header in enumerate(headers, 1):
        name = base_name = clean_name(header) or f"col_{position}"
        while name in last_suffix:
            last_suffix[base_name] += 1
            name = f"{base_name}_{last_suffix[base_name]}"
        last_suffix[name] = 1
    return list(last_suffix)
