"""Sales mandates, the funnel stage that precedes an agreement."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.conversion import as_integer, as_text, as_timestamp
from deedflow.functions.dates import (
    days_between,
    index_to_key,
    key_to_index,
    month_index,
    month_key,
)
from deedflow.functions.sql import literal
from deedflow.operators.aliases import MANDATE_ALIASES, Aliases, completed
from deedflow.operators.conform import Target, conform
from deedflow.operators.joins import salted_join
from deedflow.operators.months import by_month, fill_months
from deedflow.operators.ordering import first_per_key

# Range join bin width, as a multiple of the match window. At 4, about one date in four is replicated to a second bin.
_REACHES_PER_PERIOD = 4


def _as_label(value: str, type_family: str) -> str:
    return f"nullif(lower({as_text(value, type_family)}), '')"


def _mandate_targets(dayfirst: bool = False) -> dict[str, Target]:
    return {
        "mandate_id": Target("mandate_id", as_integer),
        "agent_id": Target("agent_id", as_text),
        "created_at": Target(
            "mandate_created_at", partial(as_timestamp, dayfirst=dayfirst)
        ),
        "mandate_type": Target("mandate_type", _as_label),
    }


def conform_mandate_rows(
    raw: DataFrame, aliases: Aliases = MANDATE_ALIASES, dayfirst: bool = False
) -> DataFrame:
    """Conform every row of a mandate export to the target schema, keeping ``received_at``."""
    return conform(
        raw, _mandate_targets(dayfirst), completed(aliases), keep=["received_at"]
    )


def fact_mandate(mandate_rows: DataFrame) -> DataFrame:
    """Deduplicate by non-null ``mandate_id``, keeping the earliest row so renewals do not replace the original."""
    sort_keys = [
        "created_at",
        "received_at",
        "try_cast(agent_id AS BIGINT)",
        "agent_id",
        "mandate_type",
    ]
    rows_with_id = mandate_rows.filter("mandate_id IS NOT NULL")
    deduplicated = first_per_key(
        rows_with_id,
        ["mandate_id"],
        ", ".join(f"{key} NULLS LAST" for key in sort_keys),
    )
    return deduplicated.selectExpr(
        *_mandate_targets(), f"{month_key('created_at')} AS ym"
    )


def _with_outcomes(mandates: DataFrame, deals: DataFrame) -> DataFrame:
    """Add each mandate's first signing and deed dates. Deals are aggregated before the join."""
    outcomes = deals.groupBy("mandate_id").agg(
        F.expr("min(compromise_signed_at) AS first_signed_at"),
        F.expr("min(deed_at) AS first_deed_at"),
    )
    return mandates.join(outcomes, "mandate_id", "left")


def mandate_funnel(mandates: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute conversion to agreements and deeds, and mean days to signing, per month and mandate type.

    ``deals`` is the deal fact table with ``mandate_id``.
    """
    days_to_signing = days_between("created_at", "first_signed_at")
    return (
        _with_outcomes(mandates, deals)
        .groupBy("ym", "mandate_type")
        .agg(
            F.expr("count(*) AS mandates"),
            F.expr("count(first_signed_at) AS with_compromise"),
            F.expr("count(first_deed_at) AS with_deed"),
            F.expr("count(first_signed_at) / count(*) AS conversion"),
            F.expr(
                f"avg({days_to_signing}) FILTER (WHERE {days_to_signing} >= 0) AS mean_days"
            ),
        )
    )


def mandate_stock(
    mandate_rows: DataFrame, deals: DataFrame, through: str, valid_months: int = 12
) -> DataFrame:
    """Count active mandates at each month end, by type, up to and including the month ``through``.

    ``mandate_rows`` is the output of ``conform_mandate_rows``, including renewals. Each month in which
    a mandate is signed or renewed starts a term, counted as ``taken``. A term ends as ``agreed`` in the
    month of its first agreement; otherwise as ``renewed`` if the next term starts within
    ``valid_months``; otherwise as ``lapsed`` after ``valid_months``. A renewal therefore extends or
    reactivates a mandate. ``months_of_supply`` is the stock divided by that month's agreements.
    """
    last_month = key_to_index(literal(through))
    offers = mandate_rows.selectExpr(
        "mandate_id",
        f"{month_index('created_at')} AS month",
        "struct(created_at, mandate_type) AS offer",
    )
    signings = deals.selectExpr(
        "mandate_id", f"{month_index('compromise_signed_at')} AS month"
    )
    # There is one row per mandate and month, so window partition size is bounded by the number of months.
    mandate_window = "PARTITION BY mandate_id ORDER BY month"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    terms = (
        offers.unionByName(signings, allowMissingColumns=True)
        .filter("mandate_id IS NOT NULL AND month IS NOT NULL")
        .groupBy("mandate_id", "month")
        .agg(F.expr("max(offer) AS offer"), F.expr("bool_or(offer IS NULL) AS signed"))
        .selectExpr(
            "month",
            "offer",
            f"min(IF(offer IS NULL, NULL, month)) OVER ({mandate_window} DESC {preceding_frame}) AS renewal",
            f"min(IF(signed, month, NULL)) OVER ({mandate_window} DESC) AS signing",
            f"bool_and(offer IS NULL) OVER ({mandate_window} {preceding_frame}) AS sold_beforehand",
        )
        .filter("offer IS NOT NULL")
        .selectExpr(
            "*",
            "IF(sold_beforehand, month, IF(signing >= renewal, NULL, signing)) AS sale",
        )
        .selectExpr("*", f"least(sale, renewal, month + {valid_months}) AS ends")
        .selectExpr(
            "*",
            "CASE ends WHEN sale THEN 'agreed' WHEN renewal THEN 'renewed' ELSE 'lapsed' END AS ending",
        )
    )
    event_types = ["taken", "agreed", "renewed", "lapsed"]
    monthly_counts = (
        terms.selectExpr(
            "offer.mandate_type",
            "stack(2, month, 'taken', ends, ending) AS (month, move)",
        )
        .filter(f"month <= {last_month}")
        .groupBy("mandate_type", "month")
        .agg(*[F.expr(f"count_if(move = '{name}') AS {name}") for name in event_types])
    )
    stock_expr = (
        f"sum({' - '.join(event_types)}) OVER ({by_month(['mandate_type'])}) AS stock"
    )
    return (
        fill_months(monthly_counts, ["mandate_type"], last=last_month)
        .selectExpr(
            "mandate_type", f"{index_to_key('month')} AS ym", *event_types, stock_expr
        )
        .selectExpr("*", "try_divide(stock, agreed) AS months_of_supply")
    )


def period_of(timestamp: str, max_days: int) -> str:
    """Return SQL for a range join bin index. Dates up to ``max_days`` apart fall in the same or adjacent bins."""
    return f"floor(unix_date(date({timestamp})) / {max_days + 1})"


def match_mandates(
    deals: DataFrame, mandates: DataFrame, max_days: int = 365
) -> DataFrame:
    """Range join each deal to its mandate's dates that fall 0 to ``max_days`` days before the signing.

    ``deals`` has ``row_no, mandate_id, compromise_signed_at``; ``mandates`` has distinct
    ``mandate_id, mandate_at``. Each mandate date joins only to deals in the one or two bins its match
    window overlaps, which avoids a per-mandate cross join when a mandate is renewed for years.
    """
    bin_sql = partial(period_of, max_days=_REACHES_PER_PERIOD * max_days)
    overlapping_bins = f"sequence({bin_sql('mandate_at')}, {bin_sql(f'date_add(date(mandate_at), {max_days})')})"
    binned_deals = deals.selectExpr(
        "*",
        f"struct(mandate_id, {bin_sql('compromise_signed_at')} AS period) AS _meeting",
    )
    binned_mandates = (
        mandates.selectExpr("*", f"explode({overlapping_bins}) AS _period")
        .selectExpr("*", "struct(mandate_id, _period AS period) AS _meeting")
        .drop("mandate_id", "_period")
    )
    # Use a sort-merge join: both sides grow with the data, yet compress so well that Spark would broadcast millions of rows.
    return (
        salted_join(
            binned_deals,
            binned_mandates.hint("merge"),
            "_meeting",
            "inner",
            spread_by="row_no",
        )
        .drop("_meeting")
        .selectExpr(
            "*",
            f"{days_between('mandate_at', 'compromise_signed_at')} AS days_on_market",
        )
        .filter(f"days_on_market BETWEEN 0 AND {max_days}")
    )
