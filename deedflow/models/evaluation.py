"""Evaluate the churn model with holdout metrics, cross-validation and backtesting."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.sql import literal
from deedflow.models.churn import (
    FEATURES,
    ChurnModel,
    churn_features,
    with_churn_label,
    filter_early_tenure,
    with_random_rank,
    is_trainable,
)
from deedflow.models.logistic import fit_logistic, with_probability
from deedflow.operators.dashboard import churn_risk_sort_order
from deedflow.operators.ordering import (
    with_row_number,
    with_running_sums,
    with_range_slices,
)
from deedflow.session import run_concurrently, create_local_dataframe
from deedflow.storage.scratch import materialize


def evaluate_scores(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``agents, churners, auc, log_loss, brier`` grouped by ``keys``.

    The AUC is exact, with ties counting as half. To avoid pairwise comparisons, each distinct score
    is weighted by the cumulative count of non-churners with a lower score.
    """
    counts_by_score = scored_df.groupBy(*keys, F.expr("churn_proba AS p")).agg(
        F.expr("count_if(churned = 1) AS leavers"),
        F.expr("count_if(churned = 0) AS stayers"),
    )
    log_loss_expr = (
        "-leavers * ln(greatest(p, 1e-15)) - stayers * ln(greatest(1 - p, 1e-15))"
    )
    return (
        with_running_sums(
            with_range_slices(counts_by_score, keys, ["p"]),
            keys,
            ["p"],
            {"no_higher": "stayers"},
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(leavers + stayers) AS agents"),
            F.expr("sum(leavers) AS churners"),
            F.expr(
                "try_divide(sum(leavers * (no_higher - stayers / 2)), double(sum(leavers)) * sum(stayers)) AS auc"
            ),
            F.expr(f"sum({log_loss_expr}) / sum(leavers + stayers) AS log_loss"),
            F.expr(
                "sum(leavers * (1 - p) * (1 - p) + stayers * p * p) / sum(leavers + stayers) AS brier"
            ),
        )
    )


def calibration(scored_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed churn in equal-frequency bins, numbered from highest risk to lowest."""
    overall_rate = "sum(churners) OVER () / sum(agents) OVER ()"  # The window runs over bins, not individual agents.
    return (
        with_row_number(
            scored_df.select("agent_id", "churned", "churn_proba"),
            [],
            churn_risk_sort_order(),
            "place",
        )
        .groupBy(F.expr(f"int({n_bins} * (place - 1) DIV place_total + 1) AS decile"))
        .agg(
            F.expr("count(*) AS agents"),
            F.expr("avg(churn_proba) AS mean_proba"),
            F.expr("sum(churned) AS churners"),
            F.expr("avg(churned) AS churn_rate"),
        )
        .selectExpr("*", f"try_divide(churn_rate, {overall_rate}) AS lift")
    )


def cross_validate(
    dim: DataFrame,
    agent_month: DataFrame,
    windows: Sequence[int] = (3, 6, 12),
    n_folds: int = 5,
) -> DataFrame:
    """Compute held-out AUC and log loss per observation window and stratified fold; null with too few agents."""
    spark = dim.sparkSession
    keys = ["window_months", "fold"]
    agent_folds = with_random_rank(with_churn_label(dim)).selectExpr(
        "*", f"int((place - 1) % {n_folds}) AS fold"
    )
    early_activity = filter_early_tenure(agent_month, max(windows))
    agent_folds, early_activity = run_concurrently(
        spark,
        partial(
            materialize, agent_folds.select("agent_id", "left_at", "churned", "fold")
        ),
        partial(
            materialize,
            early_activity.select(
                "agent_id", "tenure_months", "compromises", "fees_ht"
            ),
        ),
    )
    default_metrics = create_local_dataframe(
        spark,
        [
            (months, fold, 0, None, None)
            for months in windows
            for fold in range(n_folds)
        ],
        "window_months INT, fold INT, agents BIGINT, auc DOUBLE, log_loss DOUBLE",
    )
    features_by_window = [
        churn_features(agent_folds, early_activity, months, ["fold"]).selectExpr(
            "*", f"{months} AS window_months", f"{i} AS at"
        )
        for i, months in enumerate(windows)
    ]
    agents = materialize(reduce(DataFrame.union, features_by_window).drop("agent_id"))
    if agent_folds.selectExpr(is_trainable(min_per_class=n_folds)).first()[0]:
        train_df = agents.selectExpr(
            "*", f"explode(array_remove(sequence(0, {n_folds - 1}), fold)) AS held_out"
        )
        coefficients = fit_logistic(
            train_df, FEATURES, "churned", model=f"at * {n_folds} + held_out"
        )
        metrics = evaluate_scores(
            with_probability(
                agents, FEATURES, coefficients, "churn_proba", f"at * {n_folds} + fold"
            ),
            keys,
        )
    else:
        metrics = agents.groupBy(*keys).agg(F.expr("count(*) AS agents"))
    return (
        default_metrics.unionByName(metrics, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("max(agents) AS test_agents"),
            F.expr("max(auc) AS auc"),
            F.expr("max(log_loss) AS log_loss"),
        )
    )


def horizon_backtest(
    features: DataFrame,
    train_before: str,
    test_before: str,
    horizon_months: int = 36,
    observed_months: int = 6,
) -> DataFrame:
    """Train on earlier cohorts to predict churn within the horizon, then score both earlier and later cohorts.

    ``features`` must include ``joined_at`` and ``left_at``. Agents who left during the observation
    window are excluded because their features would leak the label.
    """

    def months_after_joining(months: int) -> str:
        return f"joined_at + make_ym_interval(0, {months})"

    agents = materialize(
        features.filter(f"joined_at < TIMESTAMP_NTZ {literal(test_before)}")
        .filter(f"left_at IS NULL OR left_at > {months_after_joining(observed_months)}")
        .selectExpr(
            "agent_id",
            f"IF(joined_at < TIMESTAMP_NTZ {literal(train_before)}, 'train', 'test') AS split",
            f"IF(left_at <= {months_after_joining(horizon_months)}, 1, 0) AS left_in_horizon",
            *FEATURES,
        )
    )
    train_df = agents.filter("split = 'train'")
    model = ChurnModel()
    can_train, train_rows = train_df.selectExpr(
        is_trainable("left_in_horizon"), "count(*)"
    ).first()
    if can_train:
        model = ChurnModel(
            fit_logistic(train_df, FEATURES, "left_in_horizon")[0], train_rows
        )
    return model.score(agents, "leave_proba").drop(*FEATURES)
