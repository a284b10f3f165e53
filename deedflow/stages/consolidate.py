"""Warehouse-wide jobs that profile all tables and conform every branch's deal and agent data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedflow.functions.conversion import convert_cell
from deedflow.functions.sql import literal, quoted
from deedflow.functions.text import strip
from deedflow.operators.aliases import (
    DEFAULT_ALIASES,
    FALLBACK_FIELD,
    Aliases,
    normalize_aliases,
    completed,
)
from deedflow.operators.branches import AUDITED_TARGETS
from deedflow.operators.catalog import (
    aliased_column,
    bound_column,
    exclude_draft_tables,
)
from deedflow.operators.conform import (
    AGENT_COLUMNS,
    Target,
    agent_targets,
    conform,
    deal_targets,
    normalize_agents,
    with_signing_month,
)
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.ordering import (
    SLICE_COLUMN,
    with_running_sums,
    with_range_slices,
)
from deedflow.sources.headers import ROW_ORDER
from deedflow.storage.warehouse import (
    PACKED,
    PACKED_KEY,
    Entry,
    Warehouse,
    with_entries,
)

_ROWS_PER_SLICE = 4_000_000
# Columns that uniquely identify a source table, even when table names collide.
_SOURCE_COLUMNS = ["table_name", "origin", "path", "sheet_pos"]


def consolidated_deals(
    warehouse: Warehouse, aliases: Aliases = DEFAULT_ALIASES, dayfirst: bool = False
) -> DataFrame:
    """Build one fact table from all tables with a signing date, adding ``table_name, row_pos``. Keeps duplicates."""
    targets = deal_targets(dayfirst)
    deals = _conform_tables(
        warehouse,
        exclude_draft_tables(warehouse.catalog()),
        "compromise_signed_at",
        targets,
        aliases,
    )
    return with_signing_month(deals.select("table_name", "row_pos", *targets))


def with_row_no(deals: DataFrame) -> DataFrame:
    """Add a global row number to ``consolidated_deals`` output, ordered by table name and then source order."""
    row_counts = deals.groupBy("table_name").count()
    cumulative_counts = with_running_sums(
        with_range_slices(row_counts, [], ["table_name"]),
        [],
        ["table_name"],
        {"last_row_no": "count"},
    )
    offsets = cumulative_counts.selectExpr(
        "table_name", "last_row_no - count AS rows_before"
    )
    joined = skew_aware_join(deals, offsets, "table_name", spread_by="row_pos")
    return joined.selectExpr("rows_before + row_pos AS row_no", *deals.columns)


def audited_deals(
    warehouse: Warehouse, entries: DataFrame, aliases: Aliases = DEFAULT_ALIASES
) -> DataFrame:
    """Return ``AUDITED_TARGETS`` and source columns for all rows of the tables in ``entries`` with a signing date."""
    return _conform_tables(
        warehouse, entries, "compromise_signed_at", AUDITED_TARGETS, completed(aliases)
    )


def consolidated_agents(
    warehouse: Warehouse, aliases: Aliases = DEFAULT_ALIASES, dayfirst: bool = False
) -> DataFrame:
    """Build one dimension from all tables with emails, keeping each agent's first row by table name and source order."""
    entries = exclude_draft_tables(warehouse.catalog())
    agent_rows = normalize_agents(
        _conform_tables(
            warehouse, entries, "agent_email", agent_targets(dayfirst), aliases
        )
    )
    first_row_expr = f"min_by(struct({', '.join(AGENT_COLUMNS)}, table_name), struct(table_name, row_pos)) AS first"
    agents = agent_rows.groupBy("agent_id").agg(
        F.expr(first_row_expr), F.expr("count(*) AS source_rows")
    )
    return agents.select("first.*", "source_rows")


def _conform_tables(
    warehouse: Warehouse,
    entries: DataFrame,
    required_field: str,
    targets: Mapping[str, Target],
    aliases: Aliases,
) -> DataFrame:
    """Return ``_SOURCE_COLUMNS, row_pos`` and ``targets`` from every table with a column mapped to ``required_field``."""
    names = normalize_aliases(aliases)
    entries = entries.filter(
        f"{aliased_column(names.get(required_field, []))} IS NOT NULL"
    )
    conform_packed = partial(_conform_packed, entries, required_field, targets, names)
    return warehouse.over_tables(
        entries, conform_packed, partial(_conform_dataset, warehouse, targets, aliases)
    )


def _conform_packed(
    entries: DataFrame,
    required_field: str,
    targets: Mapping[str, Target],
    names: Aliases,
    packed: DataFrame,
) -> DataFrame:
    """Conform all packed tables in a single scan, even when their headers differ.

    Each row's signature is used to filter tables and locate the cells for the target fields, so only
    those cells are shuffled. Their types are then looked up in the catalog.
    """
    fields = list(dict.fromkeys(field for field, _ in targets.values()))

    def position_sql(field: str) -> str:
        candidates = [
            f"nullif(find_in_set({literal(name)}, signature), 0)"
            for name in names.get(field, [])
        ]
        return f"coalesce({', '.join([*candidates, '1' if field == FALLBACK_FIELD else '0'])})"

    cells = packed.filter(f"{position_sql(required_field)} > 0").selectExpr(
        *PACKED_KEY,
        "row_pos",
        *[f"get(cells, {position_sql(field)} - 1) AS {field}_cell" for field in fields],
    )
    position_exprs = {
        field: f"int(array_position(cols, {bound_column(field, names.get(field, []))}))"
        for field in fields
    }
    family_exprs = [
        f"get(families, {position} - 1) AS {field}_family"
        for field, position in position_exprs.items()
    ]
    table_metadata = entries.selectExpr(
        *dict.fromkeys([*PACKED_KEY, *_SOURCE_COLUMNS]), "row_count", *family_exprs
    )
    target_exprs = [
        f"{convert_cell(convert, f'{field}_cell', f'{field}_family')} AS {name}"
        for name, (field, convert) in targets.items()
    ]
    return (
        with_entries(cells, table_metadata)
        .withColumns(
            {f"{field}_cell": F.expr(strip(f"{field}_cell")) for field in fields}
        )
        .selectExpr(*_SOURCE_COLUMNS, "row_pos", *target_exprs)
    )


def _conform_dataset(
    warehouse: Warehouse, targets: Mapping[str, Target], aliases: Aliases, entry: Entry
) -> DataFrame:
    """Conform a table stored as a standalone dataset, renumbering rows since its row order may have gaps."""
    table = warehouse.open(entry)
    order_col = quoted(ROW_ORDER)
    if isinstance(table.schema[ROW_ORDER].dataType, StructType):
        slice_expr = f"struct({order_col}.file_path, {order_col}.row_index DIV {_ROWS_PER_SLICE})"
    else:
        slice_expr = f"{order_col} DIV {_ROWS_PER_SLICE}"
    conformed = conform(
        table, targets, aliases, [order_col, f"{slice_expr} AS {SLICE_COLUMN}"]
    )
    source_cols = [F.lit(getattr(entry, name)) for name in _SOURCE_COLUMNS]
    return with_running_sums(conformed, [], [order_col], {"row_pos": "1"}).select(
        *source_cols, "row_pos", *targets
    )


def profile_columns(warehouse: Warehouse) -> DataFrame:
    """Count rows, null/NaN values and strings with leading or trailing whitespace per stored table and column."""
    entries = exclude_draft_tables(warehouse.catalog()).filter("size(cols) > 0")
    return warehouse.over_tables(
        entries, partial(_profile_packed, entries), partial(_profile_table, warehouse)
    )


def _profile_packed(entries: DataFrame, packed: DataFrame) -> DataFrame:
    counts = (
        packed.selectExpr(*PACKED_KEY, "posexplode(cells) AS (at, value)")
        .groupBy(*PACKED_KEY, "at")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("count(*) - count(value) AS nulls"),
            F.expr("count_if(value = 'nan') AS nans"),
            F.expr(f"count_if(value != {strip('value')}) AS padded"),
        )
    )
    return (
        entries.filter(f"layout = '{PACKED}'")
        .selectExpr(
            *PACKED_KEY,
            "table_name",
            "families",
            "posexplode(cols) AS (at, column_name)",
        )
        .join(counts, [*PACKED_KEY, "at"], "left")
        .selectExpr(
            "table_name",
            "at + 1 AS col_pos",
            "column_name",
            "coalesce(rows, 0) AS row_count",
            "coalesce(nulls + IF(families[at] = 'double', nans, 0), 0) AS null_count",
            "IF(families[at] = 'string', coalesce(padded, 0), 0) AS padded_count",
        )
    )


def _profile_table(warehouse: Warehouse, entry: Entry) -> DataFrame:
    def column_stats_sql(position: int, name: str, family: str) -> str:
        column = quoted(name)
        is_missing = f"{column} IS NULL" + (
            f" OR isnan({column})" if family == "double" else ""
        )
        is_padded = f"{column} != {strip(column)}" if family == "string" else "false"
        return f"struct({position}, {literal(name)}, count(*), count_if({is_missing}), count_if({is_padded}))"

    stats_exprs = [
        column_stats_sql(pos, *column)
        for pos, column in enumerate(zip(entry.cols, entry.families), 1)
    ]
    totals = warehouse.open(entry).selectExpr(
        f"array({', '.join(stats_exprs)}) AS columns"
    )
    return totals.selectExpr(literal(entry.table_name), "inline(columns)")
