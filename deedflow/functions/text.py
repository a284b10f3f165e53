"""SQL expressions for cleaning and normalising strings."""

from deedflow.functions.sql import literal, literals

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets, databases and DataFrame libraries.
MISSING_MARKERS = frozenset(
    ["", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None"]
    + ["NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
)


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` removes plain spaces only.

    Trimming by a character set is slow, so values that start and end in visible ASCII skip it.
    """
    is_trimmed = f"ascii({text}) BETWEEN 33 AND 126 AND ascii(substr({text}, -1)) BETWEEN 33 AND 126"
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def null_if_missing(text: str) -> str:
    """Replace ``text`` with null if it exactly matches a missing-value marker."""
    return f"IF({text} IN ({literals(sorted(MISSING_MARKERS))}), NULL, {text})"


def normalize_email(text: str) -> str:
    """Lowercase an email address without validating it."""
    return f"lower({text})"


def pad_department(text: str) -> str:
    """Zero-pad a department code to at least two characters: ``1`` becomes ``01`` and ``971`` is unchanged."""
    return f"IF(length({text}) < 2, lpad({text}, 2, '0'), {text})"


def table_name(stem: str, sheet: str) -> str:
    """Build a warehouse table name: the file stem, or lowercase ``stem__sheet`` for a worksheet."""
    slug = rf"btrim(regexp_replace({sheet}, r'[^\p{{L}}\p{{N}}_]+', '_'), '_')"
    return f"coalesce(lower(concat({stem}, '__', {slug})), {stem})"
