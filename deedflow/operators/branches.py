"""Reconcile deals in branch files with the central list: report discrepancies and backfill missing data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.conversion import as_number, as_text, as_timestamp
from deedflow.operators.aliases import DEFAULT_ALIASES, Aliases, completed
from deedflow.operators.conform import Target, conform, deal_targets, with_signing_month
from deedflow.operators.history import latest_deals
from deedflow.operators.joins import salted_join
from deedflow.operators.quality import failed_rules_sql
from deedflow.sources.raw_files import SOURCE_FILE_EXPR
from deedflow.storage.scratch import materialize


def _as_plain_id(value: str, type_family: str) -> str:
    """Build SQL that normalizes an id as a string: ``7.0``, ``0000007`` and ``A7`` all become ``7``."""
    return rf"regexp_replace({as_text(value, type_family)}, r'\A[Aa]?0*(\d+)(?:\.0*)?\z', '$1')"


def _as_transaction(value: str, type_family: str) -> str:
    return f"try_cast({_as_plain_id(value, type_family)} AS BIGINT)"


# Deal columns read from both sources. Slash dates are parsed month-first and day-first, as files declare no format.
AUDITED_TARGETS = {
    "transaction_id": Target("transaction_id", _as_transaction),
    "agent_id": Target("agent_id", _as_plain_id),
    "compromise_signed_at": Target("compromise_signed_at", as_timestamp),
    "compromise_signed_at_dayfirst": Target(
        "compromise_signed_at", partial(as_timestamp, dayfirst=True)
    ),
    "deed_at": Target("deed_at", as_timestamp),
    "deed_at_dayfirst": Target("deed_at", partial(as_timestamp, dayfirst=True)),
    "fees_ht": Target("fees_ht", as_number),
}


def _date_differs(field: str) -> str:
    """Build SQL that checks the branch and central dates differ however they are parsed; null if either is missing."""
    variants = field, f"{field}_dayfirst"
    return " AND ".join(
        f"date({branch}) != date(central.{central})"
        for branch in variants
        for central in variants
    )


# Rules for detecting mismatches between branch and central records. A null branch value is not a mismatch.
DISCREPANCY_RULES = {
    "missing_centrally": "central IS NULL",
    "agent_differs": "agent_id != central.agent_id",
    "signing_differs": _date_differs("compromise_signed_at"),
    "deed_differs": _date_differs("deed_at"),
    "deed_missing_centrally": "central IS NOT NULL AND central.deed_at IS NULL AND deed_at IS NOT NULL",
    "fees_differ": "abs(fees_ht - central.fees_ht) >= 0.005",
}


def get_central_deals(raw: DataFrame, aliases: Aliases = DEFAULT_ALIASES) -> DataFrame:
    """Return the latest record for each transaction in a deal export, conformed to ``AUDITED_TARGETS``."""
    return latest_deals(
        conform(
            raw,
            AUDITED_TARGETS,
            completed(aliases),
            ["row_no", "received_at", "1L AS versions"],
        )
    )


def find_discrepancies(branch_deals: DataFrame, central_deals: DataFrame) -> DataFrame:
    """Return one row per discrepancy between a branch record and the central record for the same transaction."""
    deals_with_id = materialize(branch_deals.filter("transaction_id IS NOT NULL"))
    central_records = central_deals.select(
        "transaction_id", F.struct(*list(AUDITED_TARGETS)[1:]).alias("central")
    )
    issue_expr = f"explode({failed_rules_sql(DISCREPANCY_RULES)}) AS issue"
    joined = salted_join(
        deals_with_id, central_records, "transaction_id", spread_by="path, row_pos"
    )
    return joined.selectExpr(
        SOURCE_FILE_EXPR,
        "sheet_pos",
        "table_name",
        "row_pos",
        issue_expr,
        "transaction_id",
    )


def ledger(branch_deals: DataFrame, central_deals: DataFrame) -> DataFrame:
    """Merge both sources into one row per transaction, filling central nulls with the latest non-null branch value.

    ``branch_deals`` must include each file's ``modified_at`` and ``file_id``. The merge is a single
    aggregation, so a transaction repeated across many files is partially aggregated before the shuffle.
    """
    fields = list(deal_targets())
    recency = "struct(modified_at, file_id, sheet_pos, row_pos) AS recency"
    branch_records = branch_deals.filter("transaction_id IS NOT NULL").selectExpr(
        "transaction_id", *fields, recency
    )
    merged = (
        branch_records.unionByName(
            central_deals.select("transaction_id", *fields), allowMissingColumns=True
        )
        .groupBy("transaction_id")
        .agg(
            *[
                F.expr(f"max({name}) FILTER (WHERE recency IS NULL) AS central_{name}")
                for name in fields
            ],
            *[
                F.expr(
                    f"max_by({name}, recency) FILTER (WHERE {name} IS NOT NULL) AS branch_{name}"
                )
                for name in fields
            ],
            F.expr("bool_or(recency IS NULL) AS in_central"),
            F.expr("count(recency) AS branch_rows"),
        )
    )
    recovered_count = " + ".join(
        f"int(central_{name} IS NULL AND branch_{name} IS NOT NULL)" for name in fields
    )
    backfilled = merged.selectExpr(
        "*", *[f"coalesce(central_{name}, branch_{name}) AS {name}" for name in fields]
    )
    return with_signing_month(backfilled).selectExpr(
        "transaction_id",
        *fields,
        "ym",
        "in_central",
        "branch_rows",
        f"{recovered_count} AS recovered",
    )
