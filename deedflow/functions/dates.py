"""Calendar arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Tables identify a month by its *key*, ``yyyy-MM``. Arithmetic uses its *index*, the number of months
since January of year 0.
"""

# One twelfth of the mean Gregorian year.
SECONDS_PER_MONTH = 2_629_746


def _key(year: str, month_offset: str) -> str:
    """Build a month key by concatenation, since a date formatter would be as expensive as parsing the date."""
    suffixes = ", ".join(f"'-{month:02d}'" for month in range(1, 13))
    return f"concat(IF({year} < 1000, lpad({year}, 4, '0'), string({year})), get(array({suffixes}), {month_offset}))"


def month_key(timestamp: str) -> str:
    """Return the ``yyyy-MM`` month key of a timestamp."""
    return _key(f"year({timestamp})", f"month({timestamp}) - 1")


def month_start(key: str) -> str:
    """Return midnight on the first day of the month."""
    return f"CAST(try_cast({key} AS DATE) AS TIMESTAMP_NTZ)"


def month_index(timestamp: str) -> str:
    """Return the month index of a timestamp."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def key_to_index(key: str) -> str:
    """Convert a month key to a month index."""
    return f"({key_year(key)} * 12 + int(substr({key}, -2)) - 1)"


def index_to_key(index: str) -> str:
    """Convert a month index to a month key."""
    return _key(f"({index}) DIV 12", f"({index}) % 12")


def key_year(key: str) -> str:
    """Extract the year from a month key."""
    return f"int(substring_index({key}, '-', 1))"


def days_between(start: str, end: str) -> str:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return f"datediff(date({end}), date({start}))"


def mean_months_between(start: str, end: str) -> str:
    """Return the elapsed wall-clock time from ``start`` to ``end`` in average-length months."""
    return f"(double(CAST({end} - {start} AS DECIMAL(20, 6))) / {SECONDS_PER_MONTH})"


def tenure_months(month_start_at: str, joined_at: str) -> str:
    """Return tenure at the start of a month in average-length months, rounded half to even.

    An agent who joins on the 17th or later has tenure -1 in that month.
    """
    return f"int(rint({mean_months_between(joined_at, month_start_at)}))"


def iso_seconds(timestamp: str) -> str:
    """Format a wall-clock timestamp as ``yyyy-MM-ddTHH:mm:ss``."""
    return f"replace(substring_index(string({timestamp}), '.', 1), ' ', 'T')"


def utc_wall_clock(instant: str) -> str:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
