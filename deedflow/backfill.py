"""Backfill historical data through the incremental and streaming jobs, using batch run settings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedflow.models import churn
from deedflow.operators import conform, marts
from deedflow.operators.aliases import prune_unused_columns
from deedflow.session import run_concurrently
from deedflow.settings import ModelSettings
from deedflow.stages.incremental import (
    AgentHistory,
    CurrentDeals,
    IncrementalMarts,
    split_deliveries_by_year,
)
from deedflow.storage.batches import AppendTable, KeyedTable
from deedflow.storage.paths import child
from deedflow.storage.tables import TableFolder
from deedflow.storage.warehouse import Warehouse
from deedflow.streaming.ingest import keep_warehouse
from deedflow.streaming.mandates import MandateMatches
from deedflow.streaming.marts import keep_churn_scores, keep_dim_agent, keep_funnel
from deedflow.streaming.sources import replay_as_stream

_FACT_FIELDS = [target.field for target in conform.deal_targets().values()]
_ARRIVAL_COLUMNS = ["row_no", "received_at"]
_MATCH_FIELDS = ["mandate_id", "mandate_created_at", "compromise_signed_at"]


@dataclass(frozen=True)
class Backfill:
    """Backfill runner. Each method runs one job on historical exports and returns its output table.

    ``read`` loads an export by name. Jobs write their tables under a new ``folder``, from which they
    can resume with later deliveries. Rows from ``recent_year`` onward are delivered last.
    """

    spark: SparkSession
    read: Callable[[str], DataFrame]
    folder: str
    recent_year: int
    settings: ModelSettings = field(default_factory=ModelSettings)

    def marts(self) -> DataFrame:
        job = IncrementalMarts(
            self.spark, child(self.folder, "marts"), **self.settings.rules
        )
        for delivery in split_deliveries_by_year(
            self._export("agent_export"), self._export("deal_export", _FACT_FIELDS)
        ):
            job.apply(*delivery)
        return job.agent_month.read()

    def compacted_fact(self) -> DataFrame:
        """Load the deal fact table, compacting it by month before and after the last delivery."""
        fact_table = AppendTable(self.spark, child(self.folder, "fact_deal"))
        *backlog, last_delivery = split_deliveries_by_year(self._export("deal_export"))
        for deliveries in (backlog, [last_delivery]):
            for label, deals_df in deliveries:
                fact_table.append(
                    label,
                    conform.fact_deal(deals_df, ["row_no"], **self.settings.rules),
                )
            fact_table.compact("ym")
        return fact_table.read()

    def current_deals(self) -> DataFrame:
        job = CurrentDeals(
            self.spark, child(self.folder, "deals"), **self.settings.rules
        )
        for delivery in split_deliveries_by_year(self._export("deal_export")):
            job.apply(*delivery)
        return job.deals.read()

    def agent_history(self) -> DataFrame:
        job = AgentHistory(
            self.spark, child(self.folder, "history"), **self.settings.rules
        )
        agents_df = self.read("agent_export")
        is_recent = f"received_at >= TIMESTAMP_NTZ '{self.recent_year}-01-01'"
        job.apply("backlog", agents_df.filter(f"NOT {is_recent}"))
        job.apply("recent", agents_df.filter(is_recent))
        return job.versions.read()

    def streamed_warehouse(self) -> DataFrame:
        warehouse = Warehouse(self.spark, child(self.folder, "warehouse"))
        self._stream(
            "warehouse",
            partial(keep_warehouse, warehouse=warehouse),
            self.read("raw_files"),
        )
        return warehouse.catalog()

    def streamed_funnel(self) -> DataFrame:
        table = KeyedTable(self.spark, child(self.folder, "funnel"), ["ym"])
        start_query = partial(keep_funnel, table=table, **self.settings.rules)
        self._stream(
            "funnel",
            start_query,
            self._export("deal_export", _FACT_FIELDS),
            unused=_ARRIVAL_COLUMNS,
        )
        return table.read()

    def streamed_agents(self) -> DataFrame:
        table = KeyedTable(self.spark, child(self.folder, "agents"), ["agent_id"])
        start_query = partial(keep_dim_agent, table=table, **self.settings.rules)
        self._stream("agents", start_query, self._export("agent_export"))
        return table.read()

    def streamed_scores(self) -> DataFrame:
        """Train and save the churn model, then reload it to update scores as deals arrive."""
        store = TableFolder(self.spark, child(self.folder, "churn"))
        rules = self.settings.rules
        deals_df = self._export("deal_export", _FACT_FIELDS)
        months = self.settings.observation_months
        dim_df = store.write(
            "dim_agent", conform.dim_agent(self.read("agent_export"), **rules)
        )
        features_df = churn.build_split_features(
            dim_df,
            marts.agent_month(dim_df, conform.fact_deal(deals_df, **rules)),
            months,
        )
        store.write("model", churn.fit_churn(features_df).terms(self.spark))

        model = churn.ChurnModel.from_terms(store.read("model"))
        table = KeyedTable(self.spark, child(self.folder, "scores"), ["agent_id"])
        start_query = partial(
            keep_churn_scores,
            dim=dim_df,
            model=model,
            table=table,
            months=months,
            **rules,
        )
        self._stream("scores", start_query, deals_df, unused=_ARRIVAL_COLUMNS)
        return table.read().select(*churn.PREDICTION_COLUMNS)

    def streamed_matches(self) -> DataFrame:
        job = MandateMatches(
            self.spark, child(self.folder, "matches"), **self.settings.rules
        )
        exports = [
            self._export(name, _MATCH_FIELDS)
            for name in ("mandate_export", "deal_export")
        ]
        self._stream("matches", job.follow, *exports)
        return job.matches.read().select(
            "row_no",
            "mandate_at",
            "mandate_id",
            "compromise_signed_at",
            "days_on_market",
        )

    def _export(self, name: str, fields: Sequence[str] = ()) -> DataFrame:
        return prune_unused_columns(self.read(name), self.settings.aliases, fields)

    def _stream(
        self,
        job_name: str,
        start_query: Callable[..., StreamingQuery],
        *exports: DataFrame,
        unused: Sequence[str] = (),
    ) -> None:
        """Simulate two scheduled runs of a streaming job: process the backlog, stop, then resume with recent rows."""

        def replay_export(
            export_index: int, year_filter: str, n_batches: int
        ) -> DataFrame:
            export_df = exports[export_index]
            arrival_col = (
                "received_at" if "received_at" in export_df.columns else "modified_at"
            )
            landing_path = child(self.folder, "landing", f"{job_name}-{export_index}")
            filtered_df = export_df.filter(f"year({arrival_col}) {year_filter}").drop(
                *unused
            )
            return replay_as_stream(
                filtered_df, landing_path, filtered_df.schema, n_batches
            )

        for year_filter, n_batches in (
            (f"< {self.recent_year}", 2),
            (f">= {self.recent_year}", 1),
        ):
            streams = run_concurrently(
                self.spark,
                *[
                    partial(replay_export, i, year_filter, n_batches)
                    for i in range(len(exports))
                ],
            )
            start_query(*streams).awaitTermination()
