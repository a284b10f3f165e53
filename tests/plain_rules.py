"""Scalar Python reference implementations of the date, number and ID conversion rules."""

import math
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import regex


def strip(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def number(value) -> float | None:
    if isinstance(value, str):
        value = (
            float(strip(value))
            if re.fullmatch(r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", strip(value))
            else None
        )
    return (
        float(value)
        if type(value) in (int, float, Decimal) and math.isfinite(value)
        else None
    )


def timestamp(value, dayfirst: bool = False) -> datetime | None:
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    pattern = r"(?a)(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|[+-]\d\d:\d\d)?)?"
    if not (match := isinstance(value, str) and re.fullmatch(pattern, strip(value))):
        return None
    date_part, hour, minute, second, fraction = match.groups("0")
    for date_format in [
        "%Y-%m-%d",
        *(["%d/%m/%Y", "%m/%d/%Y"] if dayfirst else ["%m/%d/%Y", "%d/%m/%Y"]),
    ]:
        try:
            parsed = datetime.strptime(date_part, date_format).replace(
                hour=int(hour), minute=int(minute), second=int(second)
            )
        except ValueError:
            continue
        return (
            parsed.replace(microsecond=int(fraction.ljust(6, "0")[:6]))
            if 1678 <= parsed.year <= 2261
            else None
        )
    return None


def text(value) -> str | None:
    if isinstance(value, str):
        return strip(value)
    if type(value) in (int, Decimal):
        return format(Decimal(value).normalize(), "f")
    return (
        np.format_float_positional(value + 0.0, trim="-")
        if number(value) is not None
        else None
    )
