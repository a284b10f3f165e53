"""Aggregation and formatting of euro amounts."""


def _split_amount_sums(amount: str, window_spec: str = "") -> list[str]:
    """Split amounts into integer millions, remaining euros and micro-euros, and sum each component.

    The last two are below a million in every row, so their sums fit in 64 bits for nine trillion rows.
    Millions are summed as doubles, which is exact up to 9e21 euros and avoids overflow on outlier fees.
    """
    over_clause = f" OVER ({window_spec})" if window_spec else ""
    components = [
        f"rint((rint({amount}) - rint({amount}) % 1e6) / 1e6)",
        f"try_cast(rint({amount}) % 1e6 AS BIGINT)",
        f"try_cast(rint((({amount}) - rint({amount})) * 1e6) AS BIGINT)",
    ]
    return [f"sum({component}){over_clause}" for component in components]


def money_sum(amount: str, window_spec: str = "") -> str:
    """Sum a double ``amount`` independently of row order, returning 0 if there are no values.

    A plain sum of doubles varies with partitioning, and a decimal sum is slow and can overflow on
    a single outlier fee. This matches decimal arithmetic at scale 6 and returns a double.
    Pass ``window_spec`` for a running sum.
    """
    millions, remainder, micros = _split_amount_sums(amount, window_spec)
    euros = f"({millions} * 1e6 + {remainder})"
    # A single division gives the nearest double, provided the total in micro-euros is exact.
    total = f"IF(abs({millions}) < 1e3, ({euros} * 1e6 + {micros}) / 1e6, {euros} + {micros} / 1e6)"
    return zero_if_null(total)


def exact_money_sum(amount: str) -> str:
    """Sum amounts as a decimal, since doubles lose precision from 2**53. Return null on overflow or empty input."""
    millions, remainder, micros = _split_amount_sums(amount)
    return f"try_cast({millions} AS DECIMAL(17, 0)) * 1000000 + {remainder} + {micros} * 0.000001"


def zero_if_null(number: str) -> str:
    """Replace null with 0."""
    return f"coalesce({number}, 0)"


def format_euros(amount: str) -> str:
    """Format as whole euros, rounded half to even, with space separators: ``6650.5`` gives ``6 650 €``."""
    rounded = f"bround({amount}) + 0"  # Adding zero normalises -0 to 0.
    return f"concat(replace(format_number({rounded}, 0), ',', ' '), ' €')"
