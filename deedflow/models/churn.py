"""Score agents' churn risk from their first months of sales activity.

The label is "has ever left", with no prediction horizon, and agents in the training set are scored too.
The score ranks risk; ``models.evaluation`` measures how well it performs as a forecast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.dates import key_year
from deedflow.functions.money import money_sum, zero_if_null
from deedflow.models.logistic import Coefficients, fit_logistic, with_probability
from deedflow.operators.ordering import SLICE_COLUMN, with_running_sums
from deedflow.session import create_local_dataframe
from deedflow.storage.scratch import materialize

FEATURES = ("fees_0_6", "compromises_0_6", "months_obs")
PREDICTION_COLUMNS = ("agent_id", "churned", "churn_proba", *FEATURES)
OBSERVATION_MONTHS = 6
MIN_AGENTS = 200
SEED = 42
# Number of department models trained together. Limits how much is collected and broadcast at once.
_MODELS_PER_BATCH = 2_000


def with_churn_label(dim: DataFrame) -> DataFrame:
    """Add ``churned``: 1 for an agent with a departure date, past or future."""
    return dim.withColumn("churned", F.expr("int(left_at IS NOT NULL)"))


def filter_early_tenure(
    agent_month: DataFrame, months: int = OBSERVATION_MONTHS
) -> DataFrame:
    """Keep the agent-months with a tenure between 0 and ``months``, inclusive."""
    return agent_month.filter(f"tenure_months BETWEEN 0 AND {months}")


def aggregate_early_activity(
    agent_month: DataFrame, months: int = OBSERVATION_MONTHS
) -> DataFrame:
    """Compute ``FEATURES`` for agents with an early deal. ``months_obs`` counts the months with a deal."""
    return (
        filter_early_tenure(agent_month, months)
        .groupBy("agent_id")
        .agg(
            F.expr(f"{money_sum('fees_ht')} AS fees_0_6"),
            F.expr("sum(compromises) AS compromises_0_6"),
            F.expr("count(*) AS months_obs"),
        )
    )


def churn_features(
    dim: DataFrame,
    agent_month: DataFrame,
    months: int = OBSERVATION_MONTHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each agent's label, ``FEATURES`` (zero if no early deals), and the ``keep`` columns of ``dim``."""
    return (
        with_churn_label(dim)
        .join(aggregate_early_activity(agent_month, months), "agent_id", "left")
        .selectExpr(
            "agent_id",
            "churned",
            *[f"{zero_if_null(name)} AS {name}" for name in FEATURES],
            *keep,
        )
    )


def with_feature_vectors(features: DataFrame) -> DataFrame:
    """Add the ``features`` and ``label`` columns that MLlib estimators expect, for trying other models."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        features.withColumn("label", F.expr("double(churned)"))
    )


def with_random_rank(
    labelled_df: DataFrame, within: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add ``place``, a reproducible 1-based random rank within each class, and ``place_total``, the class size.

    Rows are ordered by a hash of the id, whose prefix splits each class into 4,096 evenly sized buckets.
    """
    hashed_df = labelled_df.selectExpr(
        "*", f"md5(concat('{seed}:', coalesce(agent_id, ''))) AS _draw"
    )
    bucketed_df = hashed_df.selectExpr("*", f"left(_draw, 3) AS {SLICE_COLUMN}")
    return with_running_sums(
        bucketed_df, [*within, "churned"], ["_draw", "agent_id"], {"place": "1"}
    ).drop("_draw", SLICE_COLUMN)


def stratified_split(
    labelled_df: DataFrame,
    test_fraction: float = 0.25,
    within: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``), holding out exactly ``test_fraction`` of each class."""
    split_expr = f"IF(place <= floor({test_fraction} * place_total + 0.5), 'test', 'train') AS split"
    return with_random_rank(labelled_df, within, seed).selectExpr(
        *labelled_df.columns, split_expr
    )


def is_trainable(label_col: str = "churned", min_per_class: int = 2) -> str:
    """Return an aggregate SQL predicate checking that there are enough rows to train on, overall and per class."""
    return f"count(*) >= {MIN_AGENTS} AND least(count_if({label_col} = 0), count_if({label_col} = 1)) >= {min_per_class}"


@dataclass(frozen=True)
class ChurnModel:
    """Logistic regression intercept and ``FEATURES`` weights. Falls back to a score of 0 without coefficients."""

    coefficients: Coefficients | None = None
    train_rows: int = 0

    def score(self, features: DataFrame, output_col: str = "churn_proba") -> DataFrame:
        """Add each agent's churn probability."""
        if self.coefficients is None:
            return features.withColumn(output_col, F.lit(0.0))
        return with_probability(features, FEATURES, {0: self.coefficients}, output_col)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as a ``term, coefficient, train_rows`` table for display or storage."""
        names = ["intercept", *FEATURES]
        rows = [
            (name, value, self.train_rows)
            for name, value in zip(names, self.coefficients or [None] * len(names))
        ]
        return create_local_dataframe(
            spark, rows, "term STRING, coefficient DOUBLE, train_rows BIGINT"
        ).coalesce(1)

    @classmethod
    def from_terms(cls, terms: DataFrame) -> "ChurnModel":
        by_term = {row.term: row for row in terms.collect()}
        coefficients = tuple(
            by_term[name].coefficient for name in ["intercept", *FEATURES]
        )
        return (
            cls()
            if None in coefficients
            else cls(coefficients, by_term["intercept"].train_rows)
        )


def fit_churn(agents: DataFrame) -> ChurnModel:
    """Fit on the ``train`` split of materialized features; return the fallback model if there are too few agents."""
    can_train, train_rows = agents.selectExpr(
        is_trainable(), "count_if(split = 'train')"
    ).first()
    if not can_train:
        return ChurnModel()
    return ChurnModel(
        fit_logistic(agents.filter("split = 'train'"), FEATURES, "churned")[0],
        train_rows,
    )


def build_split_features(
    dim: DataFrame,
    agent_month: DataFrame,
    months: int = OBSERVATION_MONTHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``churn_features`` with a ``split`` column, materialized for training and scoring."""
    return materialize(
        churn_features(
            stratified_split(with_churn_label(dim)),
            agent_month,
            months,
            ["split", *keep],
        )
    )


def score_agents(
    dim: DataFrame,
    agent_month: DataFrame,
    months: int = OBSERVATION_MONTHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Train a model on the output of ``build_split_features`` and add its ``churn_proba`` to every row."""
    agents = build_split_features(dim, agent_month, months, keep)
    return fit_churn(agents).score(agents)


def churn_predictions(
    dim: DataFrame, agent_month: DataFrame, months: int = OBSERVATION_MONTHS
) -> DataFrame:
    """Build the churn mart with each agent's label, score and features."""
    return score_agents(dim, agent_month, months).select(*PREDICTION_COLUMNS)


def score_by_department(
    features: DataFrame, models_at_once: int = _MODELS_PER_BATCH
) -> DataFrame:
    """Train and score one model per ``department``. Departments with too little data to train score 0."""
    spark = features.sparkSession
    features = materialize(features)
    departments = (
        features.groupBy("department")
        .agg(F.expr(f"{is_trainable()} AS enough"))
        .filter("enough")
    )
    scores = [create_local_dataframe(spark, [], "scored_id STRING, churn_proba DOUBLE")]
    for batch in batched(departments.toLocalIterator(), models_at_once):
        model_ids = create_local_dataframe(
            spark,
            [(row.department, i) for i, row in enumerate(batch)],
            "owner STRING, model INT",
        )
        batch_features = features.join(
            F.broadcast(model_ids), F.expr("department <=> owner")
        )
        train_df = stratified_split(batch_features, within=["model"]).filter(
            "split = 'train'"
        )
        coefficients = fit_logistic(train_df, FEATURES, "churned", model="model")
        scored_df = with_probability(
            batch_features, FEATURES, coefficients, "churn_proba", "model"
        )
        scores.append(materialize(scored_df.select("agent_id", "churn_proba")))
    return features.join(
        reduce(DataFrame.union, scores), F.expr("agent_id <=> scored_id"), "left"
    ).selectExpr(
        "agent_id",
        "department",
        "churned",
        "churn_proba IS NOT NULL AS trained",
        f"{zero_if_null('churn_proba')} AS churn_proba",
    )


def _active_agents_with_fees(
    scored_df: DataFrame, totals: DataFrame, year: int
) -> DataFrame:
    """Return the non-churned agents with a non-null id, with their total ``fees`` for ``year``."""
    year_totals = totals.filter(f"{key_year('ym')} = {year}")
    fees_by_agent = year_totals.groupBy("agent_id").agg(
        F.expr(f"{money_sum('fees_ht')} AS fees")
    )
    active_agents = scored_df.filter("churned = 0 AND agent_id IS NOT NULL").join(
        fees_by_agent, "agent_id", "left"
    )
    return active_agents.withColumn("fees", F.expr(zero_if_null("fees")))


def fees_at_risk(scored_df: DataFrame, totals: DataFrame, year: int) -> DataFrame:
    """Sum active agents' fees for ``year`` by department, both unweighted and weighted by churn score."""
    return (
        _active_agents_with_fees(scored_df, totals, year)
        .groupBy("department")
        .agg(
            F.expr("count(*) AS agents"),
            F.expr("sum(churn_proba) AS expected_leavers"),
            F.expr(f"{money_sum('fees')} AS recent_fees"),
            F.expr("sum(churn_proba * fees) AS fees_at_risk"),
        )
    )


def retention_watchlist(
    scored_df: DataFrame, totals: DataFrame, year: int, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` active agents per department, ranked by fees weighted by churn score."""
    priority_expr = "row_number() OVER (PARTITION BY department ORDER BY fees_at_risk DESC, agent_id) AS priority"
    return (
        _active_agents_with_fees(scored_df, totals, year)
        .selectExpr("*", "churn_proba * fees AS fees_at_risk")
        .filter("fees_at_risk > 0")
        .selectExpr(
            "department",
            priority_expr,
            "agent_id",
            "churn_proba",
            "fees AS recent_fees",
            "fees_at_risk",
        )
        .filter(f"priority <= {top_n}")
    )
