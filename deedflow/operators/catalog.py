"""Select source tables and map their columns, using one metadata row per table.

The metadata comes from the warehouse catalog, or from ``raw_files.list_candidate_tables`` for a dry run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deedflow.errors import EmptyWarehouseError
from deedflow.functions.sql import literal, literals
from deedflow.operators.aliases import (
    DEFAULT_ALIASES,
    FALLBACK_FIELD,
    Aliases,
    normalize_aliases,
)
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.ordering import first_per_key
from deedflow.sources.raw_files import LOCAL, SOURCE_FILE_EXPR
from deedflow.storage.scratch import materialize

# For tables with the same name, prefer local over remote, then the path that sorts last, then the last sheet.
PRECEDENCE = f"struct(origin = '{LOCAL}' AS is_local, path, sheet_pos)"

_SIZE_BONUS = "IF(row_count > 100, 1, 0)"
# Heuristic scores for identifying the agents table and the deals table.
_AGENT_SCORE = f"""
    IF(exists(cols, name -> name IN ('email', 'mail')), 3, 0)
    + IF(exists(cols, name -> name RLIKE 'depart'), 1, 0) + {_SIZE_BONUS}"""
_DEAL_SCORE = f"""
    IF(exists(cols, name -> name RLIKE 'comprom|signed|date_signature'), 3, 0)
    + IF(exists(cols, name -> name RLIKE 'honor|fees|ca'), 2, 0) + {_SIZE_BONUS}"""


def resolve_name_conflicts(
    tables: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate tables by name according to ``PRECEDENCE``. Tables are never unioned."""
    return first_per_key(tables, [*partition_by, "table_name"], f"{PRECEDENCE} DESC")


def find_shadowed_tables(tables: DataFrame) -> DataFrame:
    """Return the tables shadowed in a name conflict, with the file that took precedence and the columns lost."""
    tables = materialize(tables.selectExpr("*", SOURCE_FILE_EXPR))
    selected_tables = resolve_name_conflicts(tables).selectExpr(
        "table_name",
        "source_file AS kept_file",
        "sheet_pos AS kept_sheet",
        "array_join(cols, ',') AS kept_cols",
    )
    lost_cols = (
        "array_join(array_except(cols, split(kept_cols, ',')), ',') AS lost_cols"
    )
    return (
        skew_aware_join(tables, selected_tables, "table_name", spread_by="path")
        .filter("source_file != kept_file OR sheet_pos != kept_sheet")
        .selectExpr(
            "table_name",
            "source_file",
            "sheet_pos",
            "row_count",
            "kept_file",
            lost_cols,
        )
    )


def exclude_draft_tables(catalog: DataFrame) -> DataFrame:
    """Filter out draft tables, whose names start with ``_``."""
    return catalog.filter("NOT startswith(table_name, '_')")


def select_best_tables(catalog: DataFrame) -> tuple[Row, Row]:
    """Return the entries with the highest agent score and deal score, even if 0, breaking ties by name."""
    best_exprs = [
        f"min_by(struct(*), struct(-({score}), table_name))"
        for score in (_AGENT_SCORE, _DEAL_SCORE)
    ]
    agents, deals = exclude_draft_tables(catalog).selectExpr(*best_exprs).first()
    if agents is None:
        raise EmptyWarehouseError(
            "The warehouse holds no table to choose the agents and deals from."
        )
    return agents, deals


def pick_tables(catalog: DataFrame) -> DataFrame:
    """Return each non-draft table's scores and whether it was selected as the agents or deals table."""
    agents, deals = select_best_tables(catalog)
    return exclude_draft_tables(catalog).selectExpr(
        "table_name",
        f"{_AGENT_SCORE} AS agent_score",
        f"{_DEAL_SCORE} AS deal_score",
        f"table_name = {literal(agents.table_name)} AS is_agents",
        f"table_name = {literal(deals.table_name)} AS is_deals",
    )


def aliased_column(names: Sequence[str]) -> str:
    """Build SQL for the first of a field's normalized aliases that appears in a table's ``cols``."""
    return f"get(array_intersect(array({literals(names)}), cols), 0)"


def bound_column(field: str, names: Sequence[str]) -> str:
    """Build SQL like ``aliased_column``, but fall back to the first column for an unmatched agent id."""
    return (
        f"coalesce({aliased_column(names)}, get(cols, 0))"
        if field == FALLBACK_FIELD
        else aliased_column(names)
    )


def alias_bindings(
    catalog: DataFrame, aliases: Aliases = DEFAULT_ALIASES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``source_column`` and ``fallback`` flag per table and field, skipping tables without columns."""
    bindings = [
        f"""struct({literal(field)} AS field, {bound_column(field, names)} AS source_column,
            {field == FALLBACK_FIELD} AND {aliased_column(names)} IS NULL AS fallback)"""
        for field, names in normalize_aliases(aliases).items()
    ]
    tables = exclude_draft_tables(catalog).filter("size(cols) > 0")
    return tables.selectExpr(
        "table_name", *keep, f"inline(array({', '.join(bindings)}))"
    )


def alias_near_misses(
    catalog: DataFrame, aliases: Aliases = DEFAULT_ALIASES, max_distance: int = 2
) -> DataFrame:
    """Find columns within ``max_distance`` edits of an alias for a field that is unresolved in their table.

    Tables are aggregated first, so each distinct header is compared with a field's aliases only once.
    """
    by_field = normalize_aliases(aliases)
    known_aliases = literals(name for names in by_field.values() for name in names)
    map_entries = ", ".join(
        f"{literal(field)}, array({literals(names)})"
        for field, names in by_field.items()
    )
    distance_lambda = "(name, at) -> struct(levenshtein(column_name, name) AS distance, at, name AS alias)"
    return (
        alias_bindings(catalog, aliases, keep=["row_count", "cols"])
        .filter("source_column IS NULL OR fallback")
        .selectExpr(
            "field",
            "row_count",
            f"explode(array_except(cols, array({known_aliases}))) AS column_name",
        )
        .groupBy("field", "column_name")
        .agg(F.expr("count(*) AS table_count"), F.expr("sum(row_count) AS row_count"))
        .selectExpr(
            "*",
            f"array_min(transform(map({map_entries})[field], {distance_lambda})) AS closest",
        )
        .filter(f"closest.distance <= {max_distance}")
        .select(
            "field",
            "column_name",
            "closest.alias",
            "closest.distance",
            "table_count",
            "row_count",
        )
    )
