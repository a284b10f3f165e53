"""Lenient parsing of dates and numbers from strings. Unparseable values become null.

Spark's built-in casts are too permissive (``45123`` as a year, ``12d`` and ``nan`` as numbers) and
slow on invalid input, so values are validated with a regex before casting. The most common formats
are tried first, since they need no normalisation.
"""

from deedflow.functions.sql import literal
from deedflow.functions.text import strip

_OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*+"
# 1678 to 2261. Exports use years outside this range, such as 9999, as sentinels for a missing date.
_YEAR = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_TIME = r"[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"
_TIME_AND_ZONE = rf"(?:(?<time>{_TIME})(?:Z|[+-]\d\d:\d\d)?)?{_OPTIONAL_WHITESPACE}\z"

_PLAIN_DATE = rf"\A{_YEAR}-\d\d-\d\d(?:{_TIME})?\z"
_ISO_DATE = rf"\A{_OPTIONAL_WHITESPACE}(?<date>{_YEAR}-\d\d-\d\d){_TIME_AND_ZONE}"
_SLASH_YEAR = rf"/(?<year>{_YEAR}){_TIME_AND_ZONE}"
# Each pattern falls back to the opposite day/month order when the preferred order gives an invalid month.
_MONTH_FIRST = rf"\A{_OPTIONAL_WHITESPACE}(?:(?<m1>{_MONTH})/(?<d1>\d\d?)|(?<d2>\d\d?)/(?<m2>{_MONTH})){_SLASH_YEAR}"
_DAY_FIRST = rf"\A{_OPTIONAL_WHITESPACE}(?:(?<d1>\d\d?)/(?<m1>{_MONTH})|(?<m2>{_MONTH})/(?<d2>\d\d?)){_SLASH_YEAR}"

_PLAIN_NUMBER = r"\A-?\d{1,18}+(?:\.\d++)?\z"
_NUMBER = rf"\A{_OPTIONAL_WHITESPACE}[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{_OPTIONAL_WHITESPACE}\z"
_INTEGER = rf"\A{_OPTIONAL_WHITESPACE}[+-]?\d++{_OPTIONAL_WHITESPACE}\z"
_BOOLEAN = rf"\A{_OPTIONAL_WHITESPACE}(?i:true|false){_OPTIONAL_WHITESPACE}\z"


def _regex_replace_clause(text: str, pattern: str, replacement: str) -> str:
    regex = literal(pattern)
    return f"WHEN {text} RLIKE {regex} THEN regexp_replace({text}, {regex}, {literal(replacement)})"


def parse_timestamp(text: str, dayfirst: bool = False) -> str:
    """Parse a wall-clock timestamp using the first valid format of ``yyyy-MM-dd``, ``M/d/yyyy`` and ``d/M/yyyy``.

    A time may follow after a space or ``T``; any time zone suffix is ignored. ``dayfirst`` tries
    ``d/M/yyyy`` before ``M/d/yyyy``, as required for French exports.
    """
    slash_pattern = _DAY_FIRST if dayfirst else _MONTH_FIRST
    return f"""try_cast(CASE
        WHEN {text} RLIKE {literal(_PLAIN_DATE)} THEN {text}
        {_regex_replace_clause(text, slash_pattern, "${year}-${m1}${m2}-${d1}${d2}${time}")}
        {_regex_replace_clause(text, _ISO_DATE, "${date}${time}")}
    END AS TIMESTAMP_NTZ)"""


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"CASE WHEN abs({number}) < double('Infinity') THEN {number} END"


def parse_number(text: str) -> str:
    """Parse a finite double from ASCII digits with optional sign, decimal point and exponent. ``1,5`` gives null."""
    fallback_expr = finite_or_null(
        f"try_cast(IF({text} RLIKE {literal(_NUMBER)}, {strip(text)}, NULL) AS DOUBLE)"
    )
    return f"IF({text} RLIKE {literal(_PLAIN_NUMBER)}, try_cast({text} AS DOUBLE), {fallback_expr})"


def is_number(text: str) -> str:
    """Check whether ``parse_number`` can parse ``text``."""
    return f"({text} RLIKE {literal(_NUMBER)} AND abs(try_cast({strip(text)} AS DOUBLE)) < double('Infinity'))"


def is_integer(text: str) -> str:
    """Check whether ``text`` is an optionally signed integer in ASCII digits that fits in 64 bits."""
    return f"({text} RLIKE {literal(_INTEGER)} AND try_cast({strip(text)} AS BIGINT) IS NOT NULL)"


def is_boolean(text: str) -> str:
    """Check whether ``text`` is ``true`` or ``false``, ignoring case."""
    return f"({text} RLIKE {literal(_BOOLEAN)})"
