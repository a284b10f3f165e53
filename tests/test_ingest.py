"""Tests for ingesting on-disk folders, large files, and Parquet data types."""

import csv
import io
import math
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.errors import EmptyWarehouseError, MissingTableError, UnreadableFileError
from deedflow.operators.aliases import resolve_aliases
from deedflow.operators.ordering import take_ordered
from deedflow.session import create_local_dataframe
from deedflow.sources.csv_files import decode_csv, parse_fields
from deedflow.sources.headers import ERROR, ROW_ORDER
from deedflow.sources.large_csv import read_large_csv
from deedflow.sources.workbooks import decode_workbook
from deedflow.stages import consolidate
from deedflow.stages.ingest import (
    STANDALONE_BYTES,
    attach,
    ingest_csv,
    ingest_files,
    ingest_folders,
)
from deedflow.storage.warehouse import Warehouse, scan_in_order
from tests.file_builders import (
    AGENTS_CSV,
    DEALS_CSV,
    RawCellXml,
    build_edge_case_raw_zone,
    parquet,
    workbook,
    write_files,
)
from tests.helpers import (
    assert_rows_equal,
    to_column_dict,
    executed_plan,
    to_row_tuples,
)
from tests.plain_raw_zone import parse_csv_records, read_raw_zone, settled

FILES_SCHEMA = "origin STRING, path STRING, content BINARY"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "entrepôt [1]")


def _read_ordered_table(warehouse: Warehouse, name: str) -> pa.Table:
    return (
        warehouse.table(name, ordered=True)
        .toArrow()
        .sort_by(ROW_ORDER)
        .drop_columns(ROW_ORDER)
    )


@pytest.mark.parametrize(
    "standalone_bytes", [STANDALONE_BYTES, 0], ids=["packed", "standalone"]
)
def test_ingest_folders_matches_reference_in_both_layouts(
    spark, warehouse, tmp_path, standalone_bytes
):
    raw_zone = build_edge_case_raw_zone()
    write_files(
        tmp_path,
        {f"{origin}/{path}": content for (origin, path), content in raw_zone.items()},
    )
    tables, unreadable = read_raw_zone(
        [
            {"origin": o, "path": p, "content": content}
            for (o, p), content in raw_zone.items()
        ]
    )

    ingest_folders(
        warehouse,
        tmp_path / "local",
        f"file://{tmp_path}/remote",
        standalone_bytes=standalone_bytes,
    )

    reopened = Warehouse(spark, warehouse.root)
    assert reopened.catalog().count() == len(settled(tables))
    for name, table in settled(tables).items():
        assert (
            to_column_dict(_read_ordered_table(reopened, name)) == table.stored()
        ), name
    assert_rows_equal(
        reopened.rejected_files().select("origin", "path"),
        [(f["origin"], f["path"]) for f in unreadable],
    )
    for origin in ("local", "remote"):
        expected = settled(
            table for table in tables if table.file["origin"] == origin
        ).values()
        assert_rows_equal(
            reopened.manifest(origin),
            [(t.description()[0], t.name, len(t.cells), t.cols) for t in expected],
        )

    from_table = Warehouse(spark, tmp_path / "other")
    ingest_files(
        from_table,
        create_local_dataframe(
            spark, [(*key, content) for key, content in raw_zone.items()], FILES_SCHEMA
        ),
    )
    for job in (
        consolidate.consolidated_deals,
        consolidate.consolidated_agents,
        consolidate.profile_columns,
    ):
        assert_rows_equal(job(reopened), to_row_tuples(job(from_table)))


def test_unreadable_files_are_rejected_with_reason(spark, warehouse):
    ingest_files(
        warehouse,
        create_local_dataframe(
            spark,
            [(*key, content) for key, content in build_edge_case_raw_zone().items()],
            FILES_SCHEMA,
        ),
    )
    assert dict(to_row_tuples(warehouse.rejected_files().select("path", "reason"))) == {
        "kept.csv": "unclosed quote",
        "after.csv": "text after a closing quote",
        "long.csv": "record longer than the header",
        "latin.csv": "not UTF-8",
        "empty.csv": "no header",
        "~$Book.xlsx": "not a valid workbook",
        "cut.parquet": "not valid Parquet",
        "torn.parquet": "not valid Parquet",
        "old.xls": "unsupported format",
    }


def test_corrupt_files_do_not_abort_ingestion(spark, warehouse):
    rng = random.Random(1)
    raw_zone = build_edge_case_raw_zone()
    files = []
    for origin, path in [
        ("local", "Book.xlsx"),
        ("remote", "typed.parquet"),
        ("local", "sub/Extra.CSV"),
    ] * 400:
        # Simulate corruption by overwriting one random byte in each copy.
        content = bytearray(raw_zone[origin, path])
        content[rng.randrange(len(content))] = rng.randrange(256)
        files.append(("local", f"{len(files)}{Path(path).suffix}", bytes(content)))
    ingest_files(warehouse, create_local_dataframe(spark, files, FILES_SCHEMA))
    processed_paths = (
        warehouse.catalog()
        .select("path")
        .distinct()
        .union(warehouse.rejected_files().select("path"))
    )
    assert_rows_equal(processed_paths, [(path,) for _, path, _ in files])


def test_missing_and_unset_folders_are_skipped(warehouse, tmp_path):
    assert ingest_folders(warehouse, local_dir=tmp_path / "absent") is None
    assert not Path(warehouse.root).exists()
    with pytest.raises(EmptyWarehouseError):
        warehouse.catalog()


@pytest.mark.parametrize("at_once", [1, 9])
def test_part_files_load_as_one_table_in_filename_order(
    warehouse, tmp_path, monkeypatch, at_once
):
    monkeypatch.setattr("deedflow.stages.ingest.DATASETS_AT_ONCE", at_once)
    parts = {
        f"raw/a.parquet/part-{n}.parquet": parquet(
            {"N": [n * 2, n * 2 + 1] + [99] * n * 500}
        )
        for n in range(3)
    }
    parts |= {
        f"raw/b.csv/part-{n}.csv": f"N\n{n * 2}\n{n * 2 + 1}\n".encode()
        for n in range(3)
    }
    parts |= {
        "raw/b.csv/_SUCCESS": b"",
        "raw/c.csv/part-1.csv": b"x\n1\n",
        "raw/c.csv/part-2.csv": b"y\n1\n",
    }
    write_files(tmp_path, parts)
    ingest_folders(warehouse, tmp_path / "raw")
    for name in "ab":
        assert [
            n for n in _read_ordered_table(warehouse, name)["n"].to_pylist() if n != 99
        ] == list(range(6))
    assert to_row_tuples(warehouse.preview("b", 2)) == [(0,), (1,)]
    assert_rows_equal(
        warehouse.rejected_files().select("path", "reason"),
        [("c.csv", "parts with different headers")],
    )
    with pytest.raises(MissingTableError):
        warehouse.table("c")


@pytest.mark.parametrize("range_bytes", [23, 150, 10**6])
def test_read_large_csv_is_independent_of_split_size(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)

    def generate_field() -> str:
        # Synthetic text that exercises quoting, delimiter and line-ending edge cases.
        text = "".join(
            rng.choices(
                ['"', '""', ",", "\n", "\r\n", "\r", "é", "\\", '",\n"', "x" * 30],
                k=rng.randrange(5),
            )
        )
        return rng.choice(
            [
                '"' + text.replace('"', '""') + '"',
                '"' + text.replace('"', '""') + '"',
                '5"',
                "NA",
                "",
            ]
        )

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(1, 3)))
        + rng.choice(["\n", "\r\n", "\r"])
        for _ in range(80)
    ]
    content = ('"a\n",b,c\n' + "".join(lines) + "last").encode("utf-8-sig")
    write_files(tmp_path, {"big.csv": content})
    actual = (
        read_large_csv(spark, tmp_path / "big.csv", range_bytes)
        .toArrow()
        .sort_by(ROW_ORDER)
    )
    expected = [
        cells
        for chunk in decode_csv(lambda: io.BytesIO(content))[0].chunks
        for cells in chunk.cells.to_pylist()
    ]
    assert to_row_tuples(actual.select(["a", "b", "c", ERROR])) == [
        (*cells, None) for cells in expected
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ['"', '""', '"a"', ",", ",", "\n", "\r", "a", " ", "\\", "\x00", "\ufeff"]
        )
    ),
    st.integers(1, 2),
)
def test_large_and_small_csv_files_use_same_dialect(tokens, num_columns):
    data = "".join(tokens).encode()
    try:
        expected = list(
            map(
                tuple,
                parse_csv_records(b",".join([b"h"] * num_columns) + b"\n" + data)[1:],
            )
        )
    except ValueError:
        with pytest.raises(UnreadableFileError):
            parse_fields(data, num_columns)
    else:
        assert to_row_tuples(parse_fields(data, num_columns)) == expected


def test_ingest_csv_round_trips_with_schema_and_preserves_table_on_failure(
    warehouse, tmp_path
):
    note = 'a "b",\\\r\n' + "é" * 300_000
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["Row No", "Note"], [2**62 + 1, f" {note}\n"], ["", " NA "], [-3, "NA"]]
    )
    # The second file is deliberately truncated inside a quoted value.
    write_files(
        tmp_path,
        {"good.csv": buffer.getvalue().encode(), "bad.csv": b'row_no,note\n1,"cut'},
    )
    expected = [(2**62 + 1, note), (None, "NA"), (-3, None)]
    assert_rows_equal(
        ingest_csv(warehouse, "deals", tmp_path / "good.csv", "row_no BIGINT"), expected
    )
    with pytest.raises(UnreadableFileError, match="unclosed quote"):
        ingest_csv(warehouse, "deals", tmp_path / "bad.csv")
    assert_rows_equal(warehouse.table("deals"), expected)
    assert warehouse.locations_in_use().count() == 1


def test_types_values_and_tables_do_not_depend_on_file_size(spark, tmp_path):
    timestamps = pa.array([1_710_000_000_123_456_789, -1, None], pa.timestamp("ns"))
    deals = {
        "agent_id": [Decimal("12345678901234567890123"), Decimal("7"), None],
        "signed_at": timestamps,
        "fees_ht": pa.array([0.1, math.nan, None], pa.float32()),
        "seen": pa.ListArray.from_arrays([0, 1, 1, 1], timestamps),
    }
    fractional_ids = {
        "agent_id": [Decimal("1E-9"), Decimal("70.50"), Decimal(0)],
        "signed_at": [None] * 3,
    }
    files = {
        "deals.parquet": parquet(deals, row_group_size=2),
        "fractions.parquet": parquet(fractional_ids),
        "unsigned.parquet": parquet(
            fractional_ids | {"agent_id": pa.array([2**64 - 1, 0, None], pa.uint64())}
        ),
        "split.parquet/year=2024/part-0.parquet": parquet({"at": timestamps[:1]}),
        "split.parquet/year=__HIVE_DEFAULT_PARTITION__/part-0.parquet": parquet(
            {"at": timestamps[2:]}
        ),
        "grown.parquet/part-0.parquet": parquet({"n": [1]}),
        "grown.parquet/part-1.parquet": parquet({"n": [2], "fees_ht": [5.0]}),
        "grown.parquet/_SUCCESS": b"",
        "clash.parquet/part-0.parquet": parquet({"n": [1]}),
        "clash.parquet/part-1.parquet": parquet({"n": ["one"]}),
        **{f"exports.csv/{name}.csv": b"x\n1\n" for name in ("a", "b", "_c")},
    }
    write_files(tmp_path / "raw", files)
    packed = Warehouse(spark, tmp_path / "small")
    standalone = Warehouse(spark, tmp_path / "large")
    ingest_folders(packed, tmp_path / "raw")
    ingest_folders(standalone, tmp_path / "raw", standalone_bytes=0)

    catalog_cols = "table_name", "path", "row_count", "cols", "families"
    assert_rows_equal(
        packed.catalog().select(*catalog_cols),
        catalog := to_row_tuples(standalone.catalog().select(*catalog_cols)),
    )
    tables = {name: _read_ordered_table(packed, name) for name, *_ in catalog}
    assert sorted(tables) == [
        "_c",
        "a",
        "b",
        "deals",
        "fractions",
        "grown",
        "split",
        "unsigned",
    ]
    for name, table in tables.items():
        standalone_table = _read_ordered_table(standalone, name)
        assert (table.schema, to_column_dict(table)) == (
            standalone_table.schema,
            to_column_dict(standalone_table),
        ), name
    assert tables["deals"].schema.field("fees_ht").type == pa.float32()
    assert to_column_dict(tables["deals"])["fees_ht"][1:] == [math.nan, None]
    assert to_row_tuples(tables["split"]) == [
        (datetime(2024, 3, 9, 16, 0, 0, 123456), "2024"),
        (None, None),
    ]
    assert to_row_tuples(tables["grown"]) == [(1, None), (2, 5.0)]
    rejected = packed.rejected_files().select("path", "reason")
    assert_rows_equal(rejected, [("clash.parquet", "parts with different types for n")])

    deal_rows = to_row_tuples(consolidate.consolidated_deals(packed))
    assert_rows_equal(
        consolidate.consolidated_deals(standalone), deal_rows, tolerance=0
    )
    agent_ids = {row[2] for row in deal_rows}
    assert agent_ids == {
        "12345678901234567890123",
        "7",
        "0.000000001",
        "70.5",
        "0",
        str(2**64 - 1),
        None,
    }


def test_multipart_dataset_is_ordered_with_single_scan_and_no_shuffle(
    spark, warehouse, tmp_path
):
    id_ranges = [range(start, start + 300) for start in range(0, 1200, 300)]
    parts = {
        f"part-{n}.parquet": {"agent_id": ids, "signed_at": [""] * 300}
        for n, ids in enumerate(id_ranges)
    }
    parts["part-3.parquet"]["fees_ht"] = [1.0] * 300
    write_files(
        tmp_path / "deals", {name: parquet(columns) for name, columns in parts.items()}
    )
    scan = scan_in_order(spark, tmp_path / "deals")
    assert executed_plan(scan).count(
        "FileScan"
    ) == 1 and "Exchange" not in executed_plan(scan)
    first_rows = take_ordered(scan.withColumnRenamed(ROW_ORDER, "at"), "at", 350)
    assert [row[0] for row in to_row_tuples(first_rows)] == list(range(350))
    attach(warehouse, {"deals": tmp_path / "deals"})
    actual = consolidate.consolidated_deals(warehouse).select(
        "row_pos", "agent_id", "fees_ht"
    )
    assert_rows_equal(
        actual, [(n + 1, str(n), 1.0 if n >= 900 else None) for n in range(1200)]
    )


def test_consolidated_agents_filters_out_deal_rows_before_join(
    spark, warehouse, monkeypatch
):
    join_inputs = []
    with_entries = consolidate.with_entries
    monkeypatch.setattr(
        consolidate,
        "with_entries",
        lambda *args: join_inputs.append(args[0]) or with_entries(*args),
    )
    files = [("local", "agents.csv", AGENTS_CSV), ("local", "deals.csv", DEALS_CSV)]
    ingest_files(warehouse, create_local_dataframe(spark, files, FILES_SCHEMA))
    assert consolidate.consolidated_agents(warehouse).count() == 5
    assert join_inputs[0].count() == 6 and "cells" not in join_inputs[0].columns


def test_decode_workbook_cell_types():
    cells = {
        ' t="inlineStr"><is><r><t> a</t></r><r><t>b_x000D_</t></r><rPh><t>hint</t></rPh></is></c>': (
            " ab\r",
            "s",
        ),
        ' t="str"><f>A1</f><v>cached</v></c>': ("cached", "s"),
        ' t="e"><v>#REF!</v></c>': (None, "e"),
        ' t="b"><v>0</v></c>': ("false", "b"),
        ' t="d"><v>2024-03-09T10:00:00Z</v></c>': ("2024-03-09 10:00:00", "t"),
        ' s="1"><v>45360.999999</v></c>': ("2024-03-10 00:00:00", "t"),
        ' s="1"><v>59</v></c>': ("1900-02-28 00:00:00", "t"),
        ' s="1"><v>1e9</v></c>': (None, "e"),
        ' s="1"/>': (None, "s"),
        ' s="3"><f>1+1</f><v>7.5E+3</v></c>': ("7500", "n"),
    }
    content = workbook(
        {"s": [[RawCellXml(' s="1"/>')], ["NA", 2024.0], list(map(RawCellXml, cells))]}
    )
    (table,) = decode_workbook(lambda: io.BytesIO(content))
    assert table.headers == ["NA", "2024"] + [""] * 8
    ((texts, cell_types),) = table.chunks
    assert (
        list(zip(texts[0].as_py(), cell_types[0].as_py())) == list(cells.values())
        and len(texts) == 1
    )


def test_resolve_aliases_maps_raw_headers_by_priority(spark, warehouse):
    raw_df = (
        spark.range(1)
        .selectExpr("1", "2", "3", "4")
        .toDF("Matricule", "CA HT", "Honoraires (HT)", "E-mail")
    )
    assert resolve_aliases(raw_df).first().asDict() == {
        "agent_id": 1,
        "agent_email": 4,
        "fees_ht": 3,
    }
    ingest_files(
        warehouse,
        create_local_dataframe(
            spark, [("local", "agents.csv", AGENTS_CSV)], FILES_SCHEMA
        ),
    )
    assert resolve_aliases(
        warehouse.table("agents"), {"zone": ["Département"]}
    ).columns == ["agent_id", "zone"]
