"""Test incremental and streaming jobs with replayed batches, out-of-order data and failures."""

import re
from contextlib import contextmanager
from itertools import count
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deedflow.errors import MissingTableError
from deedflow.models.churn import FEATURES, ChurnModel
from deedflow.operators import conform, marts
from deedflow.plans import history as history_queries
from deedflow.plans import warehouse as warehouse_queries
from deedflow.plans.marts import dim_agent
from deedflow.plans.sql import build_statement
from deedflow.session import create_local_dataframe
from deedflow.sources.exports import SCHEMAS, read_export
from deedflow.stages.incremental import (
    AgentHistory,
    CurrentDeals,
    IncrementalMarts,
    split_deliveries_by_year,
)
from deedflow.storage import batches
from deedflow.storage.batches import AppendTable, KeyedTable
from deedflow.storage.scratch import scratch_folder
from deedflow.storage.warehouse import Warehouse
from deedflow.streaming.ingest import keep_warehouse
from deedflow.streaming.mandates import MandateMatches
from deedflow.streaming.marts import keep_churn_scores
from deedflow.streaming.sources import replay_as_stream
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    executed_plan,
    to_row_tuples,
)


@pytest.fixture
def failing(monkeypatch):
    """Return a context manager that injects and expects a failure right after the n-th batch write across all tables."""

    @contextmanager
    def fail_after_write(n: int):
        write_counter = count(1)
        original_write = batches._BatchFolders._write

        def write_then_fail(*args):
            original_write(*args)
            if next(write_counter) == n:
                raise OSError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(
            (OSError, StreamingQueryException), match="made-up"
        ):
            patch.setattr(batches._BatchFolders, "_write", write_then_fail)
            yield

    return fail_after_write


@pytest.fixture
def stream(spark, awkward_dir, tmp_path):
    return lambda name, folder=awkward_dir: replay_as_stream(
        read_export(spark, folder, name), str(tmp_path / name), SCHEMAS[name]
    )


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "x")


def test_keyed_table_keeps_latest_rows_across_merges(spark, tmp_path):
    expected = {}
    for batch in range(7):
        table = KeyedTable(spark, tmp_path, ["key"], merge_after=3)
        changes = {None: batch, str(batch % 4): batch}
        table.upsert(
            f"day {batch}/7",
            create_local_dataframe(
                spark, list(changes.items()), "key STRING, value INT"
            ),
        )
        table.upsert(
            "day 0/7",
            create_local_dataframe(spark, [("0", -1)], "key STRING, value INT"),
        )
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(
        table.lookup(
            create_local_dataframe(
                spark, [(None,), ("0",), ("0",), ("9",)], "key STRING"
            )
        ),
        [(None, 6), ("0", 4)],
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3


def test_single_row_delivery_reads_only_one_stored_file(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BUCKET_BYTES", 30_000)
    deals = read_export(spark, data_dir, "deal_export")
    last_row_no = (
        deals.filter("transaction_id IS NOT NULL").selectExpr("max(row_no)").first()[0]
    )
    CurrentDeals(spark, tmp_path).apply(
        "backlog", deals.filter(f"row_no != {last_row_no}")
    )

    job = CurrentDeals(spark, tmp_path)
    scanned_files = set()
    original_write = batches._BatchFolders._write
    stored_files = set(job.deals.read().inputFiles())

    def record_inputs_and_write(table, suffix, df):
        scanned_files.update(df.inputFiles())
        original_write(table, suffix, df)

    monkeypatch.setattr(batches._BatchFolders, "_write", record_inputs_and_write)
    job.apply("one row", deals.filter(f"row_no = {last_row_no}"))
    assert len(stored_files) >= 16 and len(scanned_files & stored_files) == 1
    assert_matches_sql(job.deals.read(), data_dir, build_statement("deal_upsert"))


def test_lookup_pushes_down_period_filters_and_distinguishes_merged_batches(
    spark, tmp_path
):
    table = AppendTable(spark, tmp_path, ["key", "period"], bucket_bytes=3_000)
    df = spark.range(900).selectExpr("nullif(id % 90, 0) AS key", "id DIV 90 AS period")
    for label in "ab":
        table.append(label, df.selectExpr("*", f"'{label}' AS label"))
    actual_df = table.lookup(
        create_local_dataframe(
            spark, [(7, 3), (None, 4), (1000, 4)], "key LONG, period LONG"
        ),
        before="b",
    )
    assert_rows_equal(actual_df, [(7, 3, "a"), (None, 4, "a")])
    assert all(
        re.search(rf"period#\d+L {bound}", executed_plan(actual_df))
        for bound in (">= 3", "<= 4")
    )
    assert table.lookup(create_local_dataframe(spark, [], "key LONG")).count() == 0


@pytest.mark.parametrize(
    "job, query",
    [("marts", "agent_month"), ("streamed_matches", "stream_mandate_match")],
)
def test_bucketing_does_not_change_job_results(
    spark, awkward_dir, monkeypatch, job, query
):
    monkeypatch.setattr(batches, "BUCKET_BYTES", 5_000)
    actual_df = getattr(history_queries.create_backfill(spark, awkward_dir), job)()
    assert_matches_sql(actual_df, awkward_dir, build_statement(query))


def test_compaction_preserves_rows_when_interrupted_or_repeated(
    spark, tmp_path, failing
):
    df = spark.range(90, numPartitions=5).selectExpr(
        "id DIV 2 AS n", "nullif(least(id % 5, 2), 0) AS month"
    )
    table = AppendTable(spark, tmp_path)
    expected = to_row_tuples(df) * 2
    table.append("a", df)
    table.compact("month")
    assert not list(tmp_path.glob("*-a/*.parquet"))
    table.append("b", df)
    with failing(1):
        table.compact("month", rows_per_file=50)

    reopened = AppendTable(spark, tmp_path)
    assert_rows_equal(reopened.read(), expected)
    reopened.append("a", df)
    reopened.compact("month")
    assert_rows_equal(reopened.read(), expected)
    files = [
        pq.ParquetFile(path.removeprefix("file://")).read()
        for path in reopened.read().inputFiles()
    ]
    assert 3 <= len(files) <= 5 and all(
        len(file["month"].unique()) == 1 for file in files
    )


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/000000000-a")
    table = AppendTable(spark, tmp_path)
    with pytest.raises(MissingTableError):
        table.read()
    table.append("a", spark.range(2))
    assert AppendTable(spark, tmp_path).read().count() == 2


def test_incremental_marts_match_full_rebuild_after_each_delivery(
    spark, awkward_dir, tmp_path, failing
):
    agents, deals = (
        read_export(spark, awkward_dir, name)
        for name in ("agent_export", "deal_export")
    )
    for fail_after, delivery in enumerate(split_deliveries_by_year(agents, deals), 1):
        with failing(fail_after):
            IncrementalMarts(spark, tmp_path).apply(*delivery)
        job = IncrementalMarts(spark, tmp_path)
        job.apply(*delivery)
        job.apply(*delivery)

        received_filter = f"year(received_at) <= {delivery[0]}"
        dim = conform.dim_agent(agents.filter(received_filter))
        fact = conform.fact_deal(deals.filter(received_filter), ["row_no"])
        assert_rows_equal(job.dim_agent.read().drop("row_no"), to_row_tuples(dim))
        assert_rows_equal(job.fact_deal.read(), to_row_tuples(fact))
        assert_rows_equal(job.funnel.read(), to_row_tuples(marts.funnel(fact)))
        assert_rows_equal(
            job.agent_month.read(), to_row_tuples(marts.agent_month(dim, fact))
        )


@pytest.mark.parametrize(
    "job, export, table, query",
    [
        (CurrentDeals, "deal_export", "deals", "deal_upsert"),
        (AgentHistory, "agent_export", "versions", "agent_history"),
    ],
)
def test_handles_out_of_order_duplicate_and_interrupted_deliveries(
    spark, awkward_dir, tmp_path, failing, job, export, table, query
):
    oldest, middle, newest = split_deliveries_by_year(
        read_export(spark, awkward_dir, export)
    )
    with failing(1):
        job(spark, tmp_path).apply(*newest)
    for delivery in (newest, oldest, middle, oldest):
        job(spark, tmp_path).apply(*delivery)
    assert_matches_sql(
        getattr(job(spark, tmp_path), table).read(), awkward_dir, build_statement(query)
    )


def test_deals_without_transaction_id_are_routed_to_unidentified_table(
    spark, awkward_dir, tmp_path
):
    deals = read_export(spark, awkward_dir, "deal_export")
    job = CurrentDeals(spark, tmp_path)
    job.apply("all", deals)
    assert_rows_equal(
        job.unidentified.read(), to_row_tuples(deals.filter("transaction_id IS NULL"))
    )


def test_streaming_churn_scores_resume_after_failure(
    spark, awkward_dir, tmp_path, stream, failing
):
    inputs = (
        stream("deal_export"),
        dim_agent(spark, awkward_dir),
        ChurnModel((0.0, 0.0, 0.0, 1.0)),
    )
    with failing(3):
        keep_churn_scores(
            *inputs, KeyedTable(spark, tmp_path / "table", ["agent_id"])
        ).awaitTermination()
    table = KeyedTable(spark, tmp_path / "table", ["agent_id"])
    keep_churn_scores(*inputs, table).awaitTermination()
    assert_matches_sql(
        table.read().select("agent_id", "churned", *FEATURES),
        awkward_dir,
        build_statement("churn_features"),
    )
    assert table.read().filter("churn_proba != 1 / (1 + exp(-months_obs))").isEmpty()


@pytest.mark.parametrize("write", [3, 4], ids=["after arrivals", "after matches"])
def test_streaming_mandate_matches_resume_after_failure(
    spark, awkward_dir, tmp_path, stream, failing, write
):
    streams = stream("mandate_export"), stream("deal_export")
    with failing(write):
        MandateMatches(spark, tmp_path / "job").follow(*streams).awaitTermination()
    job = MandateMatches(spark, tmp_path / "job")
    job.follow(*streams).awaitTermination()
    actual_df = job.matches.read().select(
        "row_no", "mandate_at", "mandate_id", "compromise_signed_at", "days_on_market"
    )
    assert_matches_sql(actual_df, awkward_dir, build_statement("stream_mandate_match"))


def test_streaming_ingest_resumes_after_failure_and_preserves_manifests(
    spark, data_dir, tmp_path, stream, failing
):
    files = stream("raw_files", data_dir)
    with failing(3):
        keep_warehouse(
            files, Warehouse(spark, tmp_path / "warehouse")
        ).awaitTermination()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    keep_warehouse(files, warehouse).awaitTermination()
    expected_df = warehouse_queries.ingest_both_origins(spark, data_dir).select(
        "source_file", "table_name", "row_count"
    )
    assert_rows_equal(
        warehouse.manifest("local").union(warehouse.manifest("remote")).drop("cols"),
        to_row_tuples(expected_df),
    )
    rejected_df = warehouse.rejected_files().select("origin", "path")
    assert 0 < rejected_df.count() == rejected_df.distinct().count()
