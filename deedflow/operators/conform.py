"""Conform raw agent and deal tables with varying headers and types to fixed schemas."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from deedflow.functions.conversion import (
    Conversion,
    as_integer,
    as_number,
    as_text,
    as_timestamp,
    get_type_family,
)
from deedflow.functions.dates import month_key, utc_wall_clock
from deedflow.functions.sql import quoted
from deedflow.functions.text import normalize_email, pad_department
from deedflow.operators.aliases import (
    DEFAULT_ALIASES,
    Aliases,
    map_fields_to_columns,
    completed,
)
from deedflow.operators.ordering import first_per_key
from deedflow.sources.headers import ROW_ORDER


class Target(NamedTuple):
    """Definition of a conformed column: its field in the alias map and its type conversion."""

    field: str
    convert: Conversion


def agent_targets(dayfirst: bool = False) -> dict[str, Target]:
    parse_timestamp = partial(as_timestamp, dayfirst=dayfirst)
    return {
        "agent_id": Target("agent_id", as_text),
        "email": Target("agent_email", as_text),
        "department": Target("agent_department", as_text),
        "joined_at": Target("agent_joined_at", parse_timestamp),
        "left_at": Target("agent_left_at", parse_timestamp),
        "sex": Target("agent_sex", as_text),
        "age": Target("agent_age", as_number),
    }


def deal_targets(dayfirst: bool = False) -> dict[str, Target]:
    parse_timestamp = partial(as_timestamp, dayfirst=dayfirst)
    return {
        "agent_id": Target("agent_id", as_text),
        "compromise_signed_at": Target("compromise_signed_at", parse_timestamp),
        "deed_at": Target("deed_at", parse_timestamp),
        "fees_ht": Target("fees_ht", as_number),
    }


AGENT_COLUMNS = list(agent_targets())
DEAL_COLUMNS = [*deal_targets(), "ym"]


def target_expressions(
    raw: DataFrame, targets: Mapping[str, Target], aliases: Aliases
) -> dict[str, str]:
    """Build the SQL expression that reads each target from ``raw``. Unmapped fields become typed nulls."""
    mapping = map_fields_to_columns(
        [name for name in raw.columns if name != ROW_ORDER], aliases
    )

    def build_expression(target: Target) -> str:
        if target.field not in mapping:
            return target.convert("NULL", "other")
        column = quoted(mapping[target.field])
        data_type = raw.schema[mapping[target.field]].dataType
        is_tz_aware = isinstance(data_type, TimestampType)
        return target.convert(
            utc_wall_clock(column) if is_tz_aware else column,
            get_type_family(data_type),
        )

    return {name: build_expression(target) for name, target in targets.items()}


def id_expression(
    raw: DataFrame, field: str, aliases: Aliases = DEFAULT_ALIASES
) -> str:
    """Build the SQL expression that reads ``transaction_id`` or ``mandate_id`` from a deal export."""
    return target_expressions(
        raw, {field: Target(field, as_integer)}, completed(aliases)
    )[field]


def conform(
    raw: DataFrame,
    targets: Mapping[str, Target],
    aliases: Aliases,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the SQL expressions in ``keep``, followed by the conformed ``targets``. No rows are dropped."""
    expressions = target_expressions(raw, targets, aliases)
    return raw.selectExpr(
        *keep, *[f"{expr} AS {name}" for name, expr in expressions.items()]
    )


def normalize_agents(agents: DataFrame) -> DataFrame:
    """Normalize emails and department codes to their canonical form."""
    return agents.withColumns(
        {
            "email": F.expr(normalize_email("email")),
            "department": F.expr(pad_department("department")),
        }
    )


def with_signing_month(deals: DataFrame) -> DataFrame:
    """Add the signing month as ``ym``, which is null for an undated deal."""
    return deals.selectExpr("*", f"{month_key('compromise_signed_at')} AS ym")


def conform_agent_rows(
    raw: DataFrame,
    keep: Sequence[str] = (),
    aliases: Aliases = DEFAULT_ALIASES,
    dayfirst: bool = False,
) -> DataFrame:
    """Conform every row of an agent table without deduplicating."""
    return normalize_agents(conform(raw, agent_targets(dayfirst), aliases, keep))


def dedup_agents(agents: DataFrame, order: str) -> DataFrame:
    """Keep the first row per agent, without filling its nulls from later rows. Null ids count as one agent."""
    return first_per_key(agents, ["agent_id"], order)


def dim_agent(
    raw: DataFrame,
    order: str = "row_no",
    aliases: Aliases = DEFAULT_ALIASES,
    dayfirst: bool = False,
) -> DataFrame:
    """Build the agent dimension: one typed row per agent, keeping the first by the ``order`` column."""
    agents = conform_agent_rows(raw, [f"{quoted(order)} AS _order"], aliases, dayfirst)
    return dedup_agents(agents, "_order").drop("_order")


def fact_deal(
    raw: DataFrame,
    keep: Sequence[str] = (),
    aliases: Aliases = DEFAULT_ALIASES,
    dayfirst: bool = False,
) -> DataFrame:
    """Build the deal fact table: one typed row per source row, with the ``keep`` columns or SQL expressions first."""
    return with_signing_month(conform(raw, deal_targets(dayfirst), aliases, keep))
