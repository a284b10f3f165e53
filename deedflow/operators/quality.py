"""Data quality checks on how lenient parsing, keep-first deduplication and late-arriving rows affect the metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.errors import ReconciliationError
from deedflow.functions.dates import month_key
from deedflow.functions.money import money_sum
from deedflow.functions.parsing import parse_number, parse_timestamp
from deedflow.functions.sql import literal, quoted
from deedflow.functions.text import strip
from deedflow.operators import marts
from deedflow.operators.aliases import DEFAULT_ALIASES, Aliases, map_fields_to_columns
from deedflow.operators.conform import (
    AGENT_COLUMNS,
    deal_targets,
    fact_deal,
    target_expressions,
)
from deedflow.operators.joins import salted_join, with_bloom_filter_flag
from deedflow.session import create_local_dataframe
from deedflow.storage.scratch import materialize

# Failure condition for each rule. Dates are compared by calendar day, and a condition that evaluates to null passes.
DEAL_QUALITY_RULES = {
    "no_agent": "agent_id IS NULL",
    "unknown_agent": "agent_id IS NOT NULL AND known IS NULL",
    "undated": "compromise_signed_at IS NULL",
    "bad_deed_date": f"deed_at IS NULL AND {strip('raw_deed_at')} != ''",
    "bad_fees": f"fees_ht IS NULL AND {strip('raw_fees_ht')} != ''",
    "negative_fees": "fees_ht < 0",
    "deed_before_signing": "date(deed_at) < date(compromise_signed_at)",
    "before_joining": "date(compromise_signed_at) < date(joined_at)",
    "after_leaving": "date(compromise_signed_at) > date(left_at)",
    "repeated_transaction": "row_no > first_row_no",
}
_AGENT_ISSUES = ("unknown_agent", "before_joining", "after_leaving")


def failed_rules_sql(rules: Mapping[str, str]) -> str:
    """Return SQL for an array of the names of the rules that a row fails."""
    rule_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return f"array_compact(array({rule_exprs}))"


def profile_parse_results(
    raw: DataFrame, date_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Count the blank, parsed, rejected and ambiguous values in each of the given text columns.

    An ambiguous value is one that parses to a different date when read day-first.
    ``top_rejected`` is the most frequent rejected value.
    """
    columns = [*date_cols, *numeric_cols]
    stack_args = ", ".join(
        f"{literal(name)}, {name in date_cols}, string({quoted(name)})"
        for name in columns
    )
    outcome_expr = f"""CASE
        WHEN coalesce(text, '') = '' THEN 'blank'
        WHEN IF(is_date, {parse_timestamp("text")} IS NULL, {parse_number("text")} IS NULL) THEN 'rejected'
        WHEN contains(text, '/') AND {parse_timestamp("text")} != {parse_timestamp("text", True)} THEN 'ambiguous'
        ELSE 'parsed'
    END"""
    counts = (
        raw.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, is_date, raw)"
        )
        .selectExpr("column_name", "is_date", f"{strip('raw')} AS text")
        .selectExpr("column_name", "text", f"{outcome_expr} AS outcome")
        .groupBy(
            "column_name",
            "outcome",
            F.expr("IF(outcome = 'rejected', text, NULL) AS text"),
        )
        .count()
    )
    zero_counts = create_local_dataframe(
        raw.sparkSession,
        [(name, "blank", None, 0) for name in columns],
        counts.schema.toDDL(),
    )

    def count_outcomes(outcomes: str, name: str):
        return F.expr(f"sum(IF(outcome IN ({outcomes}), count, 0)) AS {name}")

    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            count_outcomes("'blank'", "blank"),
            count_outcomes("'parsed', 'ambiguous'", "parsed"),
            count_outcomes("'rejected'", "rejected"),
            count_outcomes("'ambiguous'", "ambiguous"),
            F.expr(
                "min_by(text, struct(-count, text)) FILTER (WHERE outcome = 'rejected') AS top_rejected"
            ),
        )
    )


def find_invalid_deals(
    raw: DataFrame, dim: DataFrame, aliases: Aliases = DEFAULT_ALIASES
) -> DataFrame:
    """Return the deal export rows that fail a quality rule, with their raw values and ``issues``.

    Deals are prefiltered using Bloom filters on their IDs and signing date. Only candidates that may
    fail a rule are shuffled with their raw values for exact validation.
    """
    field_to_column = map_fields_to_columns(raw.columns, aliases)
    raw_value_exprs = {
        f"raw_{field}": f"string({quoted(field_to_column[field]) if field in field_to_column else 'NULL'})"
        for field in ("compromise_signed_at", "deed_at", "fees_ht")
    }
    passthrough_cols = [
        "row_no",
        "transaction_id",
        *[f"{expr} AS {name}" for name, expr in raw_value_exprs.items()],
    ]
    duplicate_ids = materialize(
        raw.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(F.expr("IF(count(*) > 1, min(row_no), NULL) AS first_row_no"))
        .filter("first_row_no IS NOT NULL")
    )
    agents = materialize(
        dim.selectExpr("agent_id", "joined_at", "left_at", "true AS known")
    )
    deals = fact_deal(raw, passthrough_cols, aliases).selectExpr(
        "*", "date(compromise_signed_at) AS day"
    )

    def join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
        return salted_join(
            df, lookup.hint("merge"), join_key, spread_by="row_no", counted=deals
        )

    invalid_agent_days = materialize(
        join_lookup(
            deals.selectExpr("row_no", "agent_id", "day AS compromise_signed_at"),
            agents,
            "agent_id",
        )
        .filter(" OR ".join(DEAL_QUALITY_RULES[name] for name in _AGENT_ISSUES))
        .selectExpr("agent_id", "compromise_signed_at AS day")
    )
    flagged = with_bloom_filter_flag(
        deals, invalid_agent_days, invalid_agent_days.count(), "doubtful"
    )
    flagged = with_bloom_filter_flag(
        flagged, duplicate_ids.select("transaction_id"), duplicate_ids.count(), "resent"
    )
    row_level_rules = [
        rule
        for name, rule in DEAL_QUALITY_RULES.items()
        if name not in (*_AGENT_ISSUES, "repeated_transaction")
    ]
    candidates = flagged.filter(" OR ".join(["doubtful", "resent", *row_level_rules]))
    enriched = join_lookup(
        join_lookup(candidates, duplicate_ids, "transaction_id"), agents, "agent_id"
    )
    return enriched.filter(" OR ".join(DEAL_QUALITY_RULES.values())).selectExpr(
        "row_no",
        "transaction_id",
        "agent_id",
        *raw_value_exprs,
        f"{failed_rules_sql(DEAL_QUALITY_RULES)} AS issues",
    )


def find_agent_conflicts(agent_rows: DataFrame) -> DataFrame:
    """Find attributes with conflicting values across an agent's conformed rows. Null counts as a distinct value."""
    attributes = [name for name in AGENT_COLUMNS if name != "agent_id"]
    stack_args = ", ".join(f"'{name}', string({name})" for name in attributes)
    keys = ["agent_id", "attribute"]
    distinct_values = (
        agent_rows.filter("agent_id IS NOT NULL")
        .withColumn(
            "age", F.expr("age + 0D")
        )  # Normalize -0 to 0 so they match as strings.
        .selectExpr(
            "agent_id",
            "row_no",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, value)",
        )
        .groupBy(*keys, "value")
        .agg(F.expr("min(row_no) AS row_no"))
    )
    conflicts = (
        distinct_values.groupBy(*keys)
        .agg(
            F.expr("count(*) AS distinct_values"),
            F.expr("min(row_no) AS kept_row_no"),
            F.expr("min_by(value IS NULL, row_no) AS kept_is_null"),
        )
        .filter("distinct_values > 1")
    )
    first_conflicts = (
        distinct_values.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY agent_id, attribute ORDER BY row_no) AS place",
        )
        .filter("place = 2")
        .selectExpr(*keys, "row_no AS first_conflict_row_no")
    )
    return conflicts.join(first_conflicts, keys).select(
        *keys, "distinct_values", "kept_row_no", "first_conflict_row_no", "kept_is_null"
    )


def funnel_dayfirst(raw: DataFrame, aliases: Aliases = DEFAULT_ALIASES) -> DataFrame:
    """Compute the funnel with slash dates parsed day-first, counting the deals that move into and out of each month."""
    month_first_expr = target_expressions(raw, deal_targets(), aliases)[
        "compromise_signed_at"
    ]
    return (
        fact_deal(raw, [f"{month_first_expr} AS other_reading"], aliases, dayfirst=True)
        .groupBy("ym", F.expr(f"{month_key('other_reading')} AS other_ym"))
        .agg(*marts.deal_measure_aggs(), F.expr("count(*) AS rows"))
        .selectExpr("*", "IF(ym <=> other_ym, 0, rows) AS moved")
        .selectExpr(
            """stack(2, ym, compromises, deeds, fees_ht, moved, 0L, other_ym, 0L, 0L, 0D, 0L, moved)
            AS (ym, compromises, deeds, fees_ht, moved_in, moved_out)"""
        )
        .groupBy("ym")
        .agg(
            *marts.rollup_measure_aggs(),
            F.expr("sum(moved_in) AS moved_in"),
            F.expr("sum(moved_out) AS moved_out"),
        )
    )


def funnel_restatements(fact: DataFrame) -> DataFrame:
    """Compute each signing month's measures as of each month-end run. ``fact`` must include ``received_at``."""
    running_window = "PARTITION BY ym ORDER BY received_ym"
    return (
        fact.groupBy("ym", F.expr(f"{month_key('received_at')} AS received_ym"))
        .agg(F.expr("count(*) AS new_rows"), *marts.deal_measure_aggs())
        .selectExpr(
            "ym",
            "received_ym",
            "new_rows",
            f"sum(compromises) OVER ({running_window}) AS compromises",
            f"sum(deeds) OVER ({running_window}) AS deeds",
            f"{money_sum('fees_ht', running_window)} AS fees_ht",
            f"sum(new_rows) OVER ({running_window}) / sum(new_rows) OVER (PARTITION BY ym) AS completeness",
        )
    )


def check_monthly_totals(*tables: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless all tables have the same months and the same monthly totals."""
    totals = reduce(
        DataFrame.union,
        [table.groupBy("ym").agg(*marts.rollup_measure_aggs()) for table in tables],
    )
    totals_match = f"""count(*) = {len(tables)} AND min(compromises) = max(compromises) AND min(deeds) = max(deeds)
        AND max(fees_ht) - min(fees_ht) < 0.005 + 1e-12 * max(abs(fees_ht))"""
    mismatches = (
        totals.groupBy("ym")
        .agg(F.expr(f"{totals_match} AS agree"))
        .filter("NOT agree")
        .collect()
    )
    if mismatches:
        months = ", ".join(sorted(row.ym or "undated" for row in mismatches))
        raise ReconciliationError(f"The marts disagree about these months: {months}.")


def fee_breakdown(
    funnel: DataFrame, agent_month: DataFrame, dim: DataFrame, months: int = 6
) -> DataFrame:
    """Break down each month's fees by the reason they are included in or excluded from the churn features."""
    # Each agent-month is assigned to the first matching category.
    categories = {
        "no_agent_fees": "agent_id IS NULL",
        "unknown_agent_fees": "known IS NULL",
        "no_tenure_fees": "tenure_months IS NULL",
        "before_joining_fees": "tenure_months < 0",
        "early_fees": f"tenure_months <= {months}",
        "established_fees": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in categories.items()
    )
    categorized_fees = (
        agent_month.join(
            dim.selectExpr("agent_id", "true AS known"), "agent_id", "left"
        )
        .selectExpr("ym", f"CASE {when_clauses} END AS part", "fees_ht")
        .union(funnel.selectExpr("ym", "'funnel_fees'", "fees_ht"))
    )
    fee_aggs = [
        F.expr(money_sum(f"IF(part = '{name}', fees_ht, NULL)")).alias(name)
        for name in ["funnel_fees", *categories]
    ]
    return categorized_fees.groupBy("ym").agg(*fee_aggs)
