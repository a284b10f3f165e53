"""Tests for models and estimates, using in-memory reference implementations and accuracy checks."""

import hashlib
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from deedflow.models import churn, evaluation, forecast, segments
from deedflow.models.deeds import predict_deed_completion
from deedflow.models.logistic import fit_logistic
from deedflow.operators.history import conform_deal_versions, latest_deals
from deedflow.plans import churn as queries
from deedflow.plans import sales, streams
from deedflow.plans.marts import load_dim_and_agent_month
from deedflow.session import create_local_dataframe
from deedflow.sources.exports import read_export
from tests.helpers import assert_rows_equal, get_reference_rows, to_row_tuples

FEATURES = list(churn.FEATURES)
FEATURE_SCHEMA = "agent_id STRING, churned INT, fees_0_6 DOUBLE, compromises_0_6 BIGINT, months_obs BIGINT"


def _load_reference_df(data_dir: str, name: str) -> pd.DataFrame:
    return pd.DataFrame(get_reference_rows(data_dir, name))


def _to_row_tuples(df: pd.DataFrame, *columns: str) -> list[tuple]:
    selected = df[list(columns)].astype(object)
    return list(
        selected.where(selected.notna(), None).itertuples(index=False, name=None)
    )


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-z, 700)))


def _fit_logistic_regression(
    train_df: pd.DataFrame, label_col: str = "churned"
) -> np.ndarray:
    x = np.c_[np.ones(len(train_df)), train_df[FEATURES]]
    y = train_df[label_col].to_numpy()
    weights = np.zeros(4)
    for _ in range(60):
        p = _sigmoid(x @ weights)
        penalty = np.diag([0.0, 1, 1, 1])
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return weights


def _predict(agents: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return _sigmoid(
        weights[0] + (agents[FEATURES].to_numpy(float) * weights[1:]).sum(axis=1)
    )


def _compute_metrics(score, label) -> tuple[float, float, float]:
    """Return the pairwise AUC, log loss and Brier score."""
    score = np.asarray(score)
    label = np.asarray(label)
    auc = (np.sign(score[label == 1, None] - score[label == 0]).mean() + 1) / 2
    return (
        auc,
        -np.log(np.maximum(np.where(label == 1, score, 1 - score), 1e-15)).mean(),
        ((score - label) ** 2).mean(),
    )


def _places(agents: pd.DataFrame) -> pd.Series:
    hashes = agents.agent_id.map(
        lambda agent_id: hashlib.md5(f"42:{agent_id or ''}".encode()).hexdigest()
    )
    return (
        agents.assign(draw=hashes)
        .sort_values("draw")
        .groupby("churned")
        .cumcount()
        .loc[agents.index]
    )


def _get_training_mask(agents: pd.DataFrame) -> pd.Series:
    return _places(agents) >= np.floor(
        agents.groupby("churned").churned.transform("size") * 0.25 + 0.5
    )


@pytest.fixture
def agents(any_dir) -> pd.DataFrame:
    """Return all agents with attributes, features, split and score, by descending churn probability."""
    df = _load_reference_df(any_dir, "churn_features").merge(
        _load_reference_df(any_dir, "dim_agent")
    )
    df["split"] = np.where(_get_training_mask(df), "train", "test")
    df["churn_proba"] = _predict(df, _fit_logistic_regression(df[df.split == "train"]))
    return df.sort_values(
        ["churn_proba", "agent_id"], ascending=[False, True], ignore_index=True
    )


def test_fit_churn(spark, any_dir, agents):
    train_df = agents[agents.split == "train"]
    expected = [
        (term, weight, len(train_df))
        for term, weight in zip(
            ["intercept", *FEATURES], _fit_logistic_regression(train_df)
        )
    ]
    assert_rows_equal(queries.fit_churn(spark, any_dir), expected, 1e-9)


@pytest.mark.parametrize(
    "query", [queries.churn_predictions, streams.stream_churn_scores]
)
def test_churn_scores(spark, any_dir, agents, query):
    assert_rows_equal(
        query(spark, any_dir), _to_row_tuples(agents, *churn.PREDICTION_COLUMNS), 1e-8
    )


def test_holdout_metrics(spark, any_dir, agents):
    expected = [
        (s, len(g), int(g.churned.sum()), *_compute_metrics(g.churn_proba, g.churned))
        for s, g in agents.groupby("split")
    ]
    assert_rows_equal(queries.churn_holdout_metrics(spark, any_dir), expected, 1e-8)


def test_calibration(spark, any_dir, agents):
    holdout = agents[agents.split == "test"]
    expected = [
        (
            int(decile),
            len(g),
            g.churn_proba.mean(),
            int(g.churned.sum()),
            g.churned.mean(),
            g.churned.mean() / holdout.churned.mean(),
        )
        for decile, g in holdout.groupby(
            10 * np.arange(len(holdout)) // len(holdout) + 1
        )
    ]
    assert_rows_equal(queries.churn_calibration(spark, any_dir), expected, 1e-8)


def test_cross_validation(spark, any_dir, agents):
    months = _load_reference_df(any_dir, "agent_month")
    folds = _places(agents) % 5
    expected = []
    for window in (3, 6, 12):
        early_months = months[months.tenure_months.between(0, window)].groupby(
            "agent_id"
        )
        totals = early_months.agg(
            fees_0_6=("fees_ht", "sum"),
            compromises_0_6=("compromises", "sum"),
            months_obs=("ym", "size"),
        )
        features = (
            agents[["agent_id", "churned"]]
            .join(totals.round(6), on="agent_id")
            .fillna(0)
        )
        for fold in range(5):
            holdout = features[folds == fold]
            expected.append(
                (
                    window,
                    fold,
                    len(holdout),
                    *_compute_metrics(
                        _predict(
                            holdout, _fit_logistic_regression(features[folds != fold])
                        ),
                        holdout.churned,
                    )[:2],
                )
            )
    assert_rows_equal(queries.churn_cross_validation(spark, any_dir), expected, 1e-8)


def _score_by_department(agents: pd.DataFrame) -> list[tuple]:
    rows = []
    for _, group in agents.groupby("department", dropna=False):
        trained = len(group) >= 200
        scores = (
            _predict(group, _fit_logistic_regression(group[_get_training_mask(group)]))
            if trained
            else 0.0
        )
        rows += _to_row_tuples(
            group.assign(trained=trained, p=scores),
            "agent_id",
            "department",
            "churned",
            "trained",
            "p",
        )
    assert {row[3] for row in rows} == {True, False}
    return rows


def test_trains_one_model_per_department(spark, data_dir):
    agents = _load_reference_df(data_dir, "churn_features").merge(
        _load_reference_df(data_dir, "dim_agent")
    )
    assert_rows_equal(
        queries.churn_models_by_department(spark, data_dir),
        _score_by_department(agents),
        1e-8,
    )


def test_score_by_department_handles_multiple_batches_and_null_department(
    spark, data_dir
):
    agents = _load_reference_df(data_dir, "churn_features")
    agents["department"] = np.resize(["75", None, "2A"], len(agents))
    agents.loc[:100, "department"] = "2a"
    features = create_local_dataframe(
        spark,
        _to_row_tuples(agents, *agents.columns),
        f"{FEATURE_SCHEMA}, department STRING",
    )
    assert_rows_equal(
        churn.score_by_department(features, models_at_once=2),
        _score_by_department(agents),
        1e-8,
    )


def test_horizon_backtest(spark, data_dir):
    agents = _load_reference_df(data_dir, "churn_features").merge(
        _load_reference_df(data_dir, "dim_agent")
    )
    agents = agents[
        (agents.joined_at < "2023")
        & ~(agents.left_at <= agents.joined_at + pd.DateOffset(months=6))
    ].copy()
    agents["leaves"] = (
        agents.left_at <= agents.joined_at + pd.DateOffset(months=36)
    ).astype(int)
    agents["split"] = np.where(agents.joined_at < "2022", "train", "test")
    agents["p"] = _predict(
        agents, _fit_logistic_regression(agents[agents.split == "train"], "leaves")
    )
    assert_rows_equal(
        queries.churn_horizon_backtest(spark, data_dir),
        _to_row_tuples(agents, "agent_id", "split", "leaves", "p"),
        1e-8,
    )


def test_fees_at_risk_by_department_and_by_agent(spark, any_dir, agents):
    months = _load_reference_df(any_dir, "agent_month")
    recent_fees = (
        months[months.ym_date.dt.year == 2025].groupby("agent_id").fees_ht.sum()
    )
    active_agents = agents[(agents.churned == 0) & agents.agent_id.notna()].join(
        recent_fees, on="agent_id"
    )
    active_agents = active_agents.assign(
        n=1, risk=active_agents.churn_proba * active_agents.fees_ht
    )
    totals = (
        active_agents.groupby("department", dropna=False)[
            ["n", "churn_proba", "fees_ht", "risk"]
        ]
        .sum()
        .reset_index()
    )
    assert_rows_equal(
        queries.fees_at_risk(spark, any_dir),
        _to_row_tuples(totals, *totals.columns),
        1e-8,
    )

    ranked = active_agents[active_agents.risk > 0].sort_values(
        ["risk", "agent_id"], ascending=[False, True]
    )
    ranked["priority"] = ranked.groupby("department", dropna=False).cumcount() + 1
    expected = _to_row_tuples(
        ranked[ranked.priority <= 5],
        "department",
        "priority",
        "agent_id",
        "churn_proba",
        "fees_ht",
        "risk",
    )
    assert_rows_equal(queries.retention_watchlist(spark, any_dir), expected, 1e-8)


@pytest.mark.parametrize(
    "size, churners, train_rows",
    [(199, 40, 0), (200, 0, 0), (200, 200, 0), (200, 1, 0), (200, 40, 150)],
)
def test_scores_fall_back_to_zero_with_too_few_samples_overall_or_per_class(
    spark, size, churners, train_rows
):
    features = create_local_dataframe(
        spark,
        [(str(n), int(n < churners), n * 10.0, n % 4, 1) for n in range(size)],
        FEATURE_SCHEMA,
    )
    model = churn.fit_churn(churn.stratified_split(features))
    assert model.train_rows == train_rows
    assert model.score(features).where("churn_proba > 0").count() == (
        size if train_rows else 0
    )
    assert churn.ChurnModel.from_terms(model.terms(spark)) == model


def test_cross_validation_reports_fold_sizes_when_it_cannot_train(spark, tiny_dir):
    dim, months = load_dim_and_agent_month(spark, tiny_dir)
    actual = evaluation.cross_validate(
        dim.where("left_at IS NULL").orderBy("agent_id").limit(3), months, windows=[6]
    )
    assert_rows_equal(
        actual, [(6, fold, int(fold < 3), None, None) for fold in range(5)]
    )


def test_fit_logistic_matches_mllib(spark, data_dir):
    features = queries.churn_features(spark, data_dir)
    estimator = LogisticRegression(
        regParam=1 / features.count(), standardization=False, tol=1e-12, maxIter=200
    )
    mllib_model = estimator.fit(churn.with_feature_vectors(features))
    assert fit_logistic(features, FEATURES, "churned")[0] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-4
    )


@pytest.mark.parametrize(
    "fees",
    [
        lambda n: 0.0,
        lambda n: n * 5000.0,
        lambda n: 1e15 if n == 299 else n % 7 * 900.0 + n,
    ],
)
def test_fit_logistic_converges_on_constant_separable_and_outlier_fees(spark, fees):
    rows = [(str(n), int(n < 100), fees(n), n % 3, n % 3) for n in range(300)]
    weights = np.array(
        fit_logistic(
            create_local_dataframe(spark, rows, FEATURE_SCHEMA), FEATURES, "churned"
        )[0]
    )
    x = np.array([(1, *row[2:]) for row in rows])
    y = np.array([row[1] for row in rows])
    gradient = x.T @ (_sigmoid(x @ weights) - y) + weights * [0, 1, 1, 1]
    assert np.abs(gradient / [1, 1e4, 1, 1]).max() < 1e-6


def test_segments_converge_are_ordered_and_outperform_fee_quintiles(
    spark, any_dir, agents
):
    actual = agents.merge(
        queries.agent_segments(spark, any_dir).toPandas()
    ).sort_values(["fees_0_6", "agent_id"])
    points = (actual[FEATURES] - actual[FEATURES].mean()) / actual[FEATURES].std(ddof=0)
    centroids = points.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    quintile_means = points.groupby(
        5 * np.arange(len(points)) // len(points)
    ).transform("mean")
    assert len(actual) == len(agents)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.fees_0_6.is_monotonic_increasing
    )
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual.segment - 1], abs=1e-9
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (actual.distance**2).sum() <= (
        (points - quintile_means) ** 2
    ).to_numpy().sum()


def test_segments_and_deed_scores_do_not_depend_on_partitioning(spark, data_dir):
    features = queries.churn_features(spark, data_dir)
    assert_rows_equal(
        segments.agent_segments(features.repartition(7)),
        to_row_tuples(segments.agent_segments(features)),
    )

    dim = load_dim_and_agent_month(spark, data_dir)[0]
    deals = latest_deals(
        conform_deal_versions(read_export(spark, data_dir, "deal_export"))
    )
    first, second = (
        predict_deed_completion(dim, deals.repartition(n), "2024-01-01", "2025-01-01")
        for n in (2, 7)
    )
    assert_rows_equal(first, to_row_tuples(second), 1e-6)


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_low_cardinality_input_yields_one_segment_per_distinct_point(spark, distinct):
    levels = [0] * 40 * bool(distinct) + list(range(distinct))
    features = create_local_dataframe(
        spark,
        [(str(i), 0, level * 0.1, 2, 1) for i, level in enumerate(levels)],
        FEATURE_SCHEMA,
    )
    assert_rows_equal(
        segments.agent_segments(features),
        [(str(i), level + 1, 0.0) for i, level in enumerate(levels)],
    )


def test_forecast_captures_trend_and_seasonality_without_backtest_leakage(spark):
    def run_forecast(last_year_factor: int) -> dict:
        factors = {2023: 1, 2024: 2, 2025: last_year_factor}
        months = [
            (f"{year}-{month}", n * factor, -5.0)
            for year, factor in factors.items()
            for month, n in [("05", 30), ("08", 10)]
        ]
        forecast_df = forecast.funnel_forecast(
            create_local_dataframe(
                spark, months, "ym STRING, compromises BIGINT, fees_ht DOUBLE"
            ),
            2025,
            damping=1,
        )
        return {row.ym: row.forecast for row in forecast_df.collect() if row.forecast}

    baseline = run_forecast(3)
    assert baseline == pytest.approx(
        {
            f"{y}-{m}": n * (y - 2022)
            for y in range(2025, 2029)
            for m, n in [("05", 30), ("08", 10)]
        }
    )
    assert run_forecast(50)["2025-05"] == baseline["2025-05"]


def test_forecast_uses_earliest_year_of_history(spark):
    def run_forecast(first_year_count: int) -> list[float]:
        months = [
            (f"{year}-05", first_year_count if year == 2018 else 100, 0.0)
            for year in range(2018, 2026)
        ]
        history = create_local_dataframe(
            spark, months, "ym STRING, compromises BIGINT, fees_ht DOUBLE"
        )
        return [
            row.forecast
            for row in forecast.funnel_forecast(history, 2025).collect()
            if row.forecast
        ]

    assert run_forecast(100) == pytest.approx([100] * 4)
    assert all(value > 101 for value in run_forecast(10))


def test_deed_model_outperforms_base_rate_and_fees_only_baselines(spark, data_dir):
    deals = _load_reference_df(data_dir, "deal_upsert").dropna(
        subset="compromise_signed_at"
    )
    train_df = deals[deals.compromise_signed_at < datetime(2024, 1, 1)]
    actual = sales.deed_completion_model(spark, data_dir).toPandas().merge(deals)
    assert (
        len(actual) == len(deals) - len(train_df)
        and actual.deed_proba.between(0, 1, inclusive="neither").all()
    )
    assert (actual.completed == actual.deed_at.notna()).all() and (
        (actual.split == "test") == (actual.ym < "2025")
    ).all()
    test_df = actual[actual.split == "test"]
    auc, log_loss, _ = _compute_metrics(test_df.deed_proba, test_df.completed)
    assert (
        log_loss
        < _compute_metrics(
            [train_df.deed_at.notna().mean()] * len(test_df), test_df.completed
        )[1]
    )
    assert auc > _compute_metrics(-test_df.fees_ht.fillna(0), test_df.completed)[0]


def test_approx_active_agents_is_within_tolerance(spark, any_dir):
    months = (
        _load_reference_df(any_dir, "agent_month")
        .dropna(subset=["agent_id", "ym"])
        .fillna({"department": "none"})
    )
    active_agents = months.groupby(["department", "ym"]).agent_id.agg(set).to_dict()
    compromise_counts = months.groupby(["department", "ym"]).compromises.sum().to_dict()
    actual = {
        (row.department or "none", row.ym): row
        for row in sales.approx_active_agents(spark, any_dir).collect()
    }
    assert actual.keys() == active_agents.keys()
    for (department, ym), row in actual.items():
        agents_12m = set().union(
            *[
                active_agents.get((department, str(pd.Period(ym) - lag)), ())
                for lag in range(12)
            ]
        )
        assert (row.compromises, row.agents_month) == (
            compromise_counts[department, ym],
            len(active_agents[department, ym]),
        )
        assert row.agents_12m == pytest.approx(len(agents_12m), rel=0.03)


def test_approx_deal_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_dir
):
    deals = _load_reference_df(any_dir, "fact_deal").merge(
        _load_reference_df(any_dir, "dim_agent").dropna(subset="agent_id"), how="left"
    )
    deals["days_to_deed"] = (
        deals.deed_at.dt.normalize() - deals.compromise_signed_at.dt.normalize()
    ).dt.days
    values = (
        deals.fillna({"department": "none"})
        .melt("department", ["fees_ht", "days_to_deed"])
        .dropna()
    )
    groups = values.groupby(["department", "variable"]).value
    actual = sales.approx_deal_quantiles(spark, any_dir).collect()
    assert len(actual) == groups.ngroups
    for department, metric, n, *estimates in actual:
        group = groups.get_group((department or "none", metric))
        assert n == len(group)
        for quantile, estimate in zip([0.1, 0.5, 0.9, 0.99], estimates):
            ranks = np.arange((group < estimate).sum(), (group <= estimate).sum()) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.005 * n + 1
