"""Derive the latest state of each deal and the change history of each agent from versioned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.aliases import DEFAULT_ALIASES, Aliases
from deedflow.operators.conform import (
    DEAL_COLUMNS,
    conform_agent_rows,
    id_expression,
    fact_deal,
    with_signing_month,
)
from deedflow.operators.marts import deal_measure_aggs
from deedflow.operators.ordering import (
    SLICE_COLUMN,
    with_running_sums,
    with_range_slices,
    with_previous_non_null,
)
from deedflow.storage.scratch import materialize

TRACKED_COLUMNS = ("email", "department", "left_at")
_ARRIVAL_ORDER = ["received_at", "row_no"]


def conform_deal_versions(
    raw: DataFrame, aliases: Aliases = DEFAULT_ALIASES, dayfirst: bool = False
) -> DataFrame:
    """Conform a deal export, treating each row as one version of its transaction."""
    extra_columns = [
        f"{id_expression(raw, 'transaction_id', aliases)} AS transaction_id",
        *_ARRIVAL_ORDER,
    ]
    deals = fact_deal(raw, extra_columns, aliases, dayfirst)
    return deals.selectExpr(
        "transaction_id", *DEAL_COLUMNS, "row_no", "received_at", "1L AS versions"
    )


def latest_deals(versions: DataFrame) -> DataFrame:
    """Return the last received record, in full, and the version count for each non-null transaction id.

    Supports incremental updates: the result can be passed back in with further versions, in any order.
    """
    fields = [
        name for name in versions.columns if name not in ("transaction_id", "versions")
    ]
    # Putting the arrival columns first makes the struct its own sort key, which avoids shuffling a separate one.
    struct_fields = ", ".join(dict.fromkeys([*_ARRIVAL_ORDER, *fields]))
    return (
        versions.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.expr(f"max(struct({struct_fields})) AS latest"),
            F.expr("sum(versions) AS versions"),
        )
        .select("transaction_id", *[f"latest.{name}" for name in fields], "versions")
    )


def agent_updates(
    raw: DataFrame, aliases: Aliases = DEFAULT_ALIASES, dayfirst: bool = False
) -> DataFrame:
    """Extract ``TRACKED_COLUMNS`` from each row of an agent export that has a non-null agent id."""
    agents = conform_agent_rows(raw, _ARRIVAL_ORDER, aliases, dayfirst)
    return agents.filter("agent_id IS NOT NULL").select(
        "agent_id", *_ARRIVAL_ORDER, *TRACKED_COLUMNS
    )


def agent_history(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 agent history, starting a numbered version whenever an update differs from the previous one."""
    key = ["agent_id"]
    state = f"struct({', '.join(TRACKED_COLUMNS)})"
    changes = materialize(
        with_previous_non_null(
            with_range_slices(updates, key, _ARRIVAL_ORDER),
            key,
            _ARRIVAL_ORDER,
            state,
            "previous",
        )
        .filter(f"NOT previous <=> {state}")
        .select(*key, *_ARRIVAL_ORDER, *TRACKED_COLUMNS, SLICE_COLUMN)
    )
    versions = with_running_sums(
        changes, key, _ARRIVAL_ORDER, {"version": "1"}
    ).selectExpr(
        "agent_id",
        "int(version) AS version",
        *TRACKED_COLUMNS,
        "received_at AS valid_from",
    )
    end_times = versions.selectExpr(
        "agent_id", "version - 1 AS version", "valid_from AS valid_to"
    ).filter("version > 0")
    return versions.join(end_times, ["agent_id", "version"], "left")


def department_funnel_asof(updates: DataFrame, deals: DataFrame) -> DataFrame:
    """Aggregate ``latest_deals`` into a funnel by the agent's last known department as of signing.

    The as-of join sorts deals and updates into one timeline per agent, so each deal matches at most
    one update. An agent's first department is also placed at the start of the timeline, so that it
    applies to earlier and undated deals.
    """
    initial = updates.groupBy("agent_id").agg(
        F.expr("min_by(department, struct(received_at, row_no)) AS department")
    )
    update_events = updates.unionByName(initial, allowMissingColumns=True).selectExpr(
        "agent_id",
        "received_at AS at",
        "false AS is_deal",
        "row_no AS serial",
        "struct(department) AS move",
    )
    deal_events = deals.selectExpr(
        "agent_id",
        "compromise_signed_at AS at",
        "true AS is_deal",
        "transaction_id AS serial",
        "deed_at",
        "fees_ht",
    )
    key = ["agent_id"]
    order = ["at", "is_deal", "serial"]
    timeline = with_range_slices(
        update_events.unionByName(deal_events, allowMissingColumns=True), key, order
    )
    return (
        with_previous_non_null(timeline, key, order, "move", "known")
        .filter("is_deal")
        .selectExpr(
            "known.department", "at AS compromise_signed_at", "deed_at", "fees_ht"
        )
        .transform(with_signing_month)
        .groupBy("department", "ym")
        .agg(*deal_measure_aggs())
    )
