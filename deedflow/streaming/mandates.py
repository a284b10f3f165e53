"""Incremental matching of sale agreements to mandates, whichever arrives first."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedflow.operators.aliases import DEFAULT_ALIASES, Aliases
from deedflow.operators.conform import id_expression, fact_deal
from deedflow.operators.mandates import conform_mandate_rows, match_mandates, period_of
from deedflow.session import run_concurrently
from deedflow.storage.batches import AppendTable
from deedflow.storage.paths import ZSTD_OPTIONS, child
from deedflow.storage.scratch import write_scratch
from deedflow.streaming.sinks import start_foreach_batch


class MandateMatches:
    """The ``matches`` table and its join state: the ``deals`` and distinct ``mandates`` seen so far.

    Because lateness is unbounded, a stream-stream join would keep both streams in executor state
    indefinitely, with all rows for a hot mandate in one partition. The state is stored in Parquet
    instead, keyed by mandate and ``period``, and each batch looks up only the keys it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_days: int = 365,
        aliases: Aliases = DEFAULT_ALIASES,
        dayfirst: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.max_days = max_days
        self.rules = {"aliases": aliases, "dayfirst": dayfirst}
        self.deals = AppendTable(
            spark, child(folder, "deals"), ["mandate_id", "period"]
        )
        self.mandates = AppendTable(
            spark, child(folder, "mandates"), ["mandate_id", "period"]
        )
        self.matches = AppendTable(spark, child(folder, "matches"))

    def follow(
        self, mandates: DataFrame, deals: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that matches raw deals to raw mandates."""
        mandates_df = conform_mandate_rows(mandates, **self.rules).selectExpr(
            "mandate_id", "created_at AS mandate_at"
        )
        extra_columns = [
            "row_no",
            f"{id_expression(deals, 'mandate_id', self.rules['aliases'])} AS mandate_id",
        ]
        deals_df = fact_deal(deals, extra_columns, **self.rules).select(
            "row_no", "mandate_id", "compromise_signed_at"
        )
        return start_foreach_batch(
            mandates_df.unionByName(deals_df, allowMissingColumns=True),
            self.folder,
            self._take_in,
            interval,
        )

    def _take_in(self, label: str, batch_df: DataFrame) -> None:
        period_expr = period_of(
            "coalesce(mandate_at, compromise_signed_at)", self.max_days
        )
        keyed_df = batch_df.filter("mandate_id IS NOT NULL").selectExpr(
            "*", f"{period_expr} AS period"
        )
        batch_df = write_scratch(keyed_df, "batch", **ZSTD_OPTIONS)
        mandates_df = batch_df.select("mandate_id", "period", "mandate_at").dropna()
        run_concurrently(
            self.spark,
            partial(self.deals.append, label, batch_df.drop("mandate_at").dropna()),
            partial(self._add_unseen_mandates, label, mandates_df),
        )

        def build_lookup_keys(df: DataFrame, offset: int) -> DataFrame:
            return df.selectExpr(
                "mandate_id", f"explode(array(period, period + {offset})) AS period"
            )

        # Each match is emitted by the batch in which its second side arrives.
        new_deals = self.deals.batch(label)
        new_mandates = self.mandates.batch(label)
        join_inputs = [
            (
                new_deals,
                self.mandates.lookup(build_lookup_keys(new_deals, -1), exact=False),
            )
        ]
        if self.matches.exists:
            join_inputs.append(
                (
                    self.deals.lookup(
                        build_lookup_keys(new_mandates, 1), before=label, exact=False
                    ),
                    new_mandates,
                )
            )
        jobs = [
            partial(match_mandates, *[df.drop("period") for df in pair], self.max_days)
            for pair in join_inputs
        ]
        self.matches.append(
            label, reduce(DataFrame.union, run_concurrently(self.spark, *jobs))
        )

    def _add_unseen_mandates(self, label: str, batch_df: DataFrame) -> None:
        new_mandates = batch_df.distinct()
        if self.mandates.exists:
            new_mandates = new_mandates.join(
                self.mandates.lookup(batch_df, exact=False),
                batch_df.columns,
                "left_anti",
            )
        self.mandates.append(label, new_mandates)
