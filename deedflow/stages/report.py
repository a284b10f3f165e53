"""Report stage: build the management report data and a CSV export for spreadsheet users."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.errors import MissingTableError
from deedflow.operators import dashboard
from deedflow.operators.conform import DEAL_COLUMNS
from deedflow.session import run_concurrently
from deedflow.stages.consolidate import with_row_no
from deedflow.stages.model import CHURN_PRED, FACT_DEAL, FUNNEL, read_mart
from deedflow.storage.paths import child, escape_glob, get_commit_time, overwrite_writer
from deedflow.storage.tables import TableFolder

REPORT = "report"
EXPORT_SCHEMAS = {
    "funnel": "ym STRING, compromises BIGINT, deeds BIGINT, fees_ht DOUBLE",
    "churn_pred": """agent_id STRING, churned INT, churn_proba DOUBLE,
        fees_0_6 DOUBLE, compromises_0_6 BIGINT, months_obs BIGINT""",
    "fact_sample": """agent_id STRING, compromise_signed_at TIMESTAMP_NTZ, deed_at TIMESTAMP_NTZ,
        fees_ht DOUBLE, ym STRING""",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spreadsheets are limited to 1,048,576 rows, so larger datasets are split across files.
_ROWS_PER_FILE = 1_000_000


def build_report(
    marts: TableFolder, reports: TableFolder, top_n: int = 50
) -> DataFrame:
    """Write and return the report, one row per metric value: KPIs, funnel series and top churn risks."""
    fact, funnel, predictions = (
        read_mart(marts, name) for name in (FACT_DEAL, FUNNEL, CHURN_PRED)
    )
    unpivot_sql = """stack(3,
        'ca_ht', ca_ht_text, ca_ht, 'compromises', NULL, double(compromises), 'deeds', NULL, double(deeds)
    ) AS (metric, label, value)"""
    kpis = dashboard.compute_kpis(fact).selectExpr(
        "'kpi' AS section", "1 AS position", unpivot_sql
    )
    series = dashboard.unpivot_funnel(funnel).selectExpr(
        "'funnel'", "position", "metric", "ym", "value"
    )
    top_risk_agents = dashboard.top_churn_risk(predictions, top_n)
    risk = top_risk_agents.selectExpr(
        "'risk'", "risk_rank", "'churn_proba' AS metric", "agent_id", "churn_proba"
    )
    return reports.write(
        REPORT,
        kpis.union(series)
        .union(risk)
        .withColumn("generated_at", F.current_timestamp()),
    )


def export_bundle(marts: TableFolder, export_dir: str, deals: int = 200_000) -> None:
    """Overwrite three CSV datasets: the monthly funnel, all churn scores, and the first ``deals`` deals."""
    fact, funnel, predictions = (
        read_mart(marts, name) for name in (FACT_DEAL, FUNNEL, CHURN_PRED)
    )
    if "row_no" not in fact.columns:
        fact = with_row_no(fact)

    def write_csv(name: str, df: DataFrame) -> None:
        overwrite_writer(df).options(
            **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
        ).csv(child(export_dir, name))

    run_concurrently(
        marts.spark,
        partial(
            write_csv,
            "funnel",
            funnel.repartition(1).sortWithinPartitions(F.asc_nulls_last("ym")),
        ),
        partial(write_csv, "churn_pred", predictions),
        lambda: write_csv(
            "fact_sample", dashboard.fact_sample(fact, deals).select(*DEAL_COLUMNS)
        ),
    )


def read_exported(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read an exported dataset with its schema. Reading fails if a file's header does not match."""
    path = child(export_dir, name)
    if get_commit_time(spark, path) is None:
        raise MissingTableError(
            f"{name} is missing from {export_dir}; run the report stage first."
        )
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema="false", multiLine="true")
    return reader.schema(EXPORT_SCHEMAS[name]).csv(escape_glob(path))
