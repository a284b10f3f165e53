"""Compare the raw file queries with an in-memory reference implementation."""

import math
from collections import Counter
from datetime import datetime
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedflow.operators.aliases import DEFAULT_ALIASES
from deedflow.plans import files, streams, warehouse
from deedflow.sources.exports import export_path, read_export
from deedflow.sources.headers import ROW_ORDER
from deedflow.stages.ingest import ingest_files
from tests import plain_rules
from tests.file_builders import build_edge_case_raw_zone
from tests.helpers import assert_rows_equal, to_column_dict, to_row_tuples
from tests.plain_raw_zone import Table, read_raw_zone, settled


@pytest.fixture(scope="module", params=["given", "odd"])
def zone_dir(request, data_dir, tmp_path_factory) -> str:
    if request.param == "given":
        return data_dir
    folder = tmp_path_factory.mktemp("zone")
    rows = [
        {
            "file_id": file_id,
            "origin": origin,
            "path": path,
            "modified_at": datetime(2025 - file_id % 2, 1, 1),
            "content": content,
        }
        for file_id, ((origin, path), content) in enumerate(
            build_edge_case_raw_zone().items()
        )
    ]
    pq.write_table(pa.Table.from_pylist(rows), export_path(folder, "raw_files"))
    return str(folder)


@pytest.fixture(scope="module")
def zone(zone_dir) -> tuple[list[Table], list[dict]]:
    return read_raw_zone(pq.read_table(export_path(zone_dir, "raw_files")).to_pylist())


@pytest.fixture(scope="module")
def tables(zone) -> list[Table]:
    return zone[0]


@pytest.fixture(scope="module")
def loaded(tables) -> list[Table]:
    return [
        table
        for name, table in sorted(settled(tables).items())
        if not name.startswith("_")
    ]


def _iter_cells(tables: list[Table], file_format: str):
    for table in tables:
        for row_pos, row in enumerate(
            table.cells if table.format == file_format else [], 1
        ):
            yield from (
                (table, row_pos, col_pos, value) for col_pos, value in enumerate(row, 1)
            )


def _resolve_column_alias(table: Table, field: str) -> str | None:
    return next(
        (alias for alias in DEFAULT_ALIASES[field] if alias in table.cols), None
    )


def _fields(table: Table, *fields: str):
    columns = table.stored()
    names = [
        _resolve_column_alias(table, field)
        or (table.cols[0] if field == "agent_id" else None)
        for field in fields
    ]
    return zip(*[columns.get(name, [None] * len(table.cells)) for name in names])


def _parse_deals(table: Table):
    for agent, signed, deed, fees in _fields(
        table, "agent_id", "compromise_signed_at", "deed_at", "fees_ht"
    ):
        signed = plain_rules.timestamp(signed)
        deed = plain_rules.timestamp(deed)
        yield plain_rules.text(agent), signed, deed, plain_rules.number(
            fees
        ), signed and signed.isoformat()[:7]


def _compute_role_scores(table: Table) -> tuple[int, int]:
    def has_column_containing(*substrings: str) -> bool:
        return any(substring in name for name in table.cols for substring in substrings)

    is_large = len(table.cells) > 100
    agent_score = (
        3 * bool({"email", "mail"} & set(table.cols))
        + has_column_containing("depart")
        + is_large
    )
    return (
        agent_score,
        3 * has_column_containing("comprom", "signed", "date_signature")
        + 2 * has_column_containing("honor", "fees", "ca")
        + is_large,
    )


def _select_source_tables(loaded: list[Table]) -> list[Table]:
    return [
        max(loaded, key=lambda table: _compute_role_scores(table)[role])
        for role in (0, 1)
    ]


def test_unreadable_files(spark, zone_dir, zone):
    actual_df = files.unreadable_files(spark, zone_dir)
    assert_rows_equal(
        actual_df.filter("reason != ''").select("file_id"),
        [(file["file_id"],) for file in zone[1]],
    )


def test_scan_csv(spark, zone_dir, tables):
    assert_rows_equal(
        files.scan_csv(spark, zone_dir),
        [(t.file["file_id"], *cell) for t, *cell in _iter_cells(tables, "csv")],
    )


def test_infer_csv_types(spark, zone_dir, tables):
    expected = [
        (
            table.file["file_id"],
            col_idx + 1,
            table.csv_type(col_idx),
            len(table.cells) - null_count,
            null_count,
        )
        for table in tables
        if table.format == "csv"
        for col_idx in range(len(table.headers))
        for null_count in [sum(row[col_idx] is None for row in table.cells)]
    ]
    assert_rows_equal(files.infer_csv_types(spark, zone_dir), expected)


def test_scan_workbooks(spark, zone_dir, tables):
    expected = [
        (
            t.file["file_id"],
            t.sheet_pos,
            row,
            col,
            t.name,
            *[
                v if type(v) is cell_type else None
                for cell_type in (str, float, datetime)
            ],
        )
        for t, row, col, v in _iter_cells(tables, "xlsx")
        if v is not None
    ]
    assert_rows_equal(files.scan_workbooks(spark, zone_dir), expected)


def test_scan_parquet(spark, zone_dir, tables):
    type_mapping = {
        "int": "long",
        "bool": "boolean",
        "list": "array",
        "dictionary": "string",
        "binary": "other",
    }
    expected = []
    for table in (table for table in tables if table.format == "parquet"):
        schema = pq.read_schema(pa.BufferReader(table.file["content"]))
        for col_pos, (field, values) in enumerate(
            zip(schema, table.stored().values()), 1
        ):
            base_type = (
                str(field.type)
                .translate(str.maketrans("0123456789<[", " " * 12))
                .split()[0]
            )
            missing_count = values.count(None) + values.count(math.nan)
            expected.append(
                (
                    table.file["file_id"],
                    col_pos,
                    field.name,
                    type_mapping.get(base_type, base_type),
                    len(values),
                    missing_count,
                )
            )
    assert_rows_equal(files.scan_parquet(spark, zone_dir), expected)


def test_normalize_columns(spark, zone_dir, tables):
    expected = [
        (t.file["file_id"], t.sheet_pos, *column)
        for t in tables
        for column in enumerate(t.cols, 1)
    ]
    assert_rows_equal(files.normalize_columns(spark, zone_dir), expected)


def test_preview_tables(spark, zone_dir, tables):
    expected = [
        (table.file["path"], row, col, table.headers[col - 1], value)
        for table, row, col, value in _iter_cells(tables, "csv")
        if row <= 5
        and table.file["origin"] == "remote"
        and table.file["path"].endswith(".csv")
    ]
    assert_rows_equal(files.preview_tables(spark, zone_dir), expected)


@pytest.mark.parametrize(
    "query, origin",
    [(warehouse.ingest_folder, "local"), (warehouse.ingest_remote, "remote")],
)
def test_ingest_one_origin(spark, zone_dir, tables, query, origin):
    stored_tables = settled(table for table in tables if table.file["origin"] == origin)
    assert_rows_equal(
        query(spark, zone_dir),
        [(name, *table.description()) for name, table in stored_tables.items()],
    )


def test_ingest_both_origins(spark, zone_dir, tables):
    remote_names = {table.name for table in tables if table.file["origin"] == "remote"}
    expected = [
        (
            name,
            table.file["origin"],
            *table.description(),
            table.file["origin"] == "local" and name in remote_names,
        )
        for name, table in settled(tables).items()
    ]
    assert_rows_equal(warehouse.ingest_both_origins(spark, zone_dir), expected)
    assert_rows_equal(
        streams.stream_ingest_files(spark, zone_dir), [row[:-1] for row in expected]
    )


def test_ingest_manifest(spark, zone_dir, tables):
    expected = [
        (origin, name, *table.description())
        for origin in ("local", "remote")
        for name, table in settled(
            table for table in tables if table.file["origin"] == origin
        ).items()
    ]
    assert_rows_equal(warehouse.ingest_manifest(spark, zone_dir), expected)


def test_shadowed_tables(spark, zone_dir, tables):
    stored_tables, expected = settled(tables), []
    for table in tables:
        if (stored_table := stored_tables[table.name]) is not table:
            missing_columns = ",".join(
                name for name in table.cols if name not in stored_table.cols
            )
            source, row_count, _ = table.description()
            expected.append(
                (
                    table.name,
                    source,
                    table.sheet_pos,
                    row_count,
                    stored_table.description()[0],
                    missing_columns,
                )
            )
    assert_rows_equal(warehouse.shadowed_tables(spark, zone_dir), expected)


def test_reingest_warehouse(spark, zone_dir, tables):
    local_tables = [table for table in tables if table.file["origin"] == "local"]
    old_tables = settled(
        table for table in local_tables if table.file["modified_at"].year < 2025
    )
    new_tables = settled(
        table for table in local_tables if table.file["modified_at"].year >= 2025
    )
    expected = [
        (
            name,
            *table.description(),
            (
                "kept"
                if name not in new_tables
                else "replaced" if name in old_tables else "added"
            ),
        )
        for name, table in (old_tables | new_tables).items()
    ]
    assert_rows_equal(warehouse.reingest_warehouse(spark, zone_dir), expected)


def test_table_round_trip_preserves_types_and_row_order(spark, zone_dir, tables):
    scratch_warehouse = warehouse.create_scratch_warehouse(spark)
    ingest_files(scratch_warehouse, read_export(spark, zone_dir, "raw_files"))
    for name, table in settled(tables).items():
        actual = (
            scratch_warehouse.table(name, ordered=True)
            .toArrow()
            .sort_by(ROW_ORDER)
            .drop_columns(ROW_ORDER)
        )
        assert to_column_dict(actual) == table.stored(), name


def test_load_warehouse(spark, zone_dir, loaded):
    expected = [
        (
            t.name,
            col_pos,
            name,
            len(values),
            values.count(None) + values.count(math.nan),
            sum(type(v) is str and v != plain_rules.strip(v) for v in values),
        )
        for t in loaded
        for col_pos, (name, values) in enumerate(t.stored().items(), 1)
    ]
    assert_rows_equal(warehouse.load_warehouse(spark, zone_dir), expected)


def test_resolve_aliases(spark, zone_dir, loaded):
    expected = [
        (
            table.name,
            field,
            table.cols[0] if is_fallback else _resolve_column_alias(table, field),
            is_fallback,
        )
        for table in loaded
        for field in (DEFAULT_ALIASES if table.cols else [])
        for is_fallback in [
            field == "agent_id" and not _resolve_column_alias(table, field)
        ]
    ]
    assert_rows_equal(warehouse.resolve_aliases(spark, zone_dir), expected)


def test_alias_near_misses(spark, zone_dir, loaded):
    @cache
    def edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        )

    known_aliases = set().union(*DEFAULT_ALIASES.values())
    row_counts = {}
    for table in loaded:
        for field in (
            field
            for field in DEFAULT_ALIASES
            if not _resolve_column_alias(table, field)
        ):
            for name in set(table.cols) - known_aliases:
                alias = min(
                    DEFAULT_ALIASES[field], key=lambda alias: edit_distance(name, alias)
                )
                if edit_distance(name, alias) <= 2:
                    row_counts.setdefault(
                        (field, name, alias, edit_distance(name, alias)), []
                    ).append(len(table.cells))
    assert row_counts
    assert_rows_equal(
        warehouse.alias_near_misses(spark, zone_dir),
        [(*key, len(counts), sum(counts)) for key, counts in row_counts.items()],
    )


def test_pick_tables(spark, zone_dir, loaded):
    selected_tables = _select_source_tables(loaded)
    expected = [
        (
            table.name,
            *_compute_role_scores(table),
            *[table is selected for selected in selected_tables],
        )
        for table in loaded
    ]
    assert_rows_equal(warehouse.pick_tables(spark, zone_dir), expected)


def test_consolidate_deal_files(spark, zone_dir, loaded):
    deal_tables = [
        table
        for table in loaded
        if _resolve_column_alias(table, "compromise_signed_at")
    ]
    expected = [
        (table.name, row_pos, *deal)
        for table in deal_tables
        for row_pos, deal in enumerate(_parse_deals(table), 1)
    ]
    assert_rows_equal(warehouse.consolidate_deal_files(spark, zone_dir), expected)

    deals_by_agent_month = {}
    for _, _, agent, signed, deed, fees, ym in expected:
        deals_by_agent_month.setdefault((agent, ym), []).append(
            (signed is not None, deed is not None, fees or 0.0)
        )
    agent_rows = to_row_tuples(warehouse.consolidate_agent_files(spark, zone_dir))
    agents_by_id = {row[0]: row[2:7] for row in agent_rows if row[0] is not None}

    def get_agent_month_attributes(agent: str | None, ym: str | None) -> tuple:
        department, joined_at, left_at, sex, age = agents_by_id.get(agent, [None] * 5)
        month_start = ym and datetime.strptime(ym, "%Y-%m")
        tenure_months = (
            round((month_start - joined_at).total_seconds() / 2_629_746)
            if month_start and joined_at
            else None
        )
        return joined_at, department, age, sex, left_at, month_start, tenure_months

    expected = [
        (*key, *map(sum, zip(*deals)), *get_agent_month_attributes(*key))
        for key, deals in deals_by_agent_month.items()
    ]
    assert_rows_equal(warehouse.branch_files_to_marts(spark, zone_dir), expected)


def test_consolidate_agent_files(spark, zone_dir, loaded):
    first_records, record_counts = {}, Counter()
    fields = [
        f"agent_{name}"
        for name in ("id", "email", "department", "sex", "joined_at", "left_at", "age")
    ]
    for table in (
        table for table in loaded if _resolve_column_alias(table, "agent_email")
    ):
        for *text_values, joined_at, left_at, age in _fields(table, *fields):
            agent, email, department, sex = map(plain_rules.text, text_values)
            department = None if department is None else department.rjust(2, "0")
            dates = plain_rules.timestamp(joined_at), plain_rules.timestamp(left_at)
            first_records.setdefault(
                agent,
                (
                    email and email.lower(),
                    department,
                    *dates,
                    sex,
                    plain_rules.number(age),
                    table.name,
                ),
            )
            record_counts[agent] += 1
    assert_rows_equal(
        warehouse.consolidate_agent_files(spark, zone_dir),
        [
            (agent_id, *row, record_counts[agent_id])
            for agent_id, row in first_records.items()
        ],
    )


def test_raw_zone_to_marts(spark, zone_dir, loaded):
    agents, deals = _select_source_tables(loaded)
    agent_ids = {plain_rules.text(agent) for (agent,) in _fields(agents, "agent_id")}
    deal_rows = list(_parse_deals(deals))
    deal_agent_count = len({row[0] for row in deal_rows} - {None})
    totals = (
        sum(bool(r[1]) for r in deal_rows),
        sum(bool(r[2]) for r in deal_rows),
        sum(r[3] or 0.0 for r in deal_rows),
    )
    expected = {
        "dim_agent": (len(agent_ids), len(agent_ids - {None}), None, None, None),
        "fact_deal": (len(deal_rows), deal_agent_count, *totals),
        "mart_agent_month": (
            len({(row[0], row[4]) for row in deal_rows}),
            deal_agent_count,
            *totals,
        ),
        "mart_funnel": (len({row[4] for row in deal_rows}), None, *totals),
    }
    actual_df = warehouse.raw_zone_to_marts(spark, zone_dir)
    assert_rows_equal(
        actual_df.filter("mart != 'mart_churn_pred'"),
        [
            (mart, agents.name, deals.name, *metrics)
            for mart, metrics in expected.items()
        ],
    )
    assert actual_df.filter("mart = 'mart_churn_pred'").first().row_count == len(
        agent_ids
    )
