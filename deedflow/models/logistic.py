"""Fit multiple L2-regularised logistic regressions on a small feature set using Newton's method.

Each iteration is one Spark aggregation that computes every model's gradient and Hessian.
Cross-validation and per-department models therefore share about six passes over the data, compared
with about thirty per model in MLlib, and unscaled features such as fees do not slow convergence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.sql import double_array
from deedflow.storage.scratch import materialize

MAX_ITERATIONS = 200
# Convergence threshold on the largest change in log-odds per step. The remaining error is about its square.
_STEP_TOLERANCE = 1e-4

Coefficients = tuple[float, ...]


@dataclass
class _OptimizerState:
    """Optimizer state for one model: the best coefficients so far and the candidate step."""

    best: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    done: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.step

    def advance(
        self,
        loss: float,
        gradient: list[float],
        hessian_terms: list[float],
        max_abs: list[float],
    ) -> None:
        """Accept the trial coefficients and compute the next Newton step, or halve the step if they are worse."""
        coefs = self.trial
        penalty_mask = np.arange(len(coefs)) > 0
        objective = loss + np.sum(coefs[penalty_mask] ** 2) / 2
        if not objective <= self.objective * (1 + 1e-12):
            self.step = self.step / 2
            return
        upper = np.zeros((len(coefs), len(coefs)))
        upper[np.triu_indices(len(coefs))] = hessian_terms
        hessian = upper + np.triu(upper, 1).T + np.diag(penalty_mask)
        scale = np.sqrt(np.diag(hessian))
        scaled_gradient = (gradient + coefs * penalty_mask) / scale
        self.best, self.objective = coefs, objective
        self.step = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), scaled_gradient)[0]
            / scale
        )
        self.done = np.abs(self.step) @ max_abs < _STEP_TOLERANCE


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, model: str = "0"
) -> dict[int, Coefficients]:
    """Return each model's intercept and weights, minimising total log loss plus half the squared weights.

    ``label`` must be 0 or 1. ``model`` is a SQL expression that assigns each row a small, zero-based model
    id. Rows with identical features are pre-aggregated, and only a few aggregates per model are collected.
    """
    points = materialize(
        df.groupBy(
            F.expr(f"int({model}) AS model"),
            *[F.expr(f"double({name}) AS {name}") for name in features],
        ).agg(
            F.expr("double(count(*)) AS cases"),
            F.expr(f"double(sum({label})) AS positives"),
        )
    )
    terms = ["1D", *features]
    gradient = [f"sum(((cases - positives) * p - positives * q) * {x})" for x in terms]
    hessian = [
        f"sum(cases * p * q * {x} * {y})"
        for x, y in combinations_with_replacement(terms, 2)
    ]
    stats_expr = F.expr(f"""struct(
        sum(cases * log1p(exp(-abs(z))) + IF(z > 0, cases - positives, -positives) * z),
        array({", ".join(gradient)}), array({", ".join(hessian)}), array({", ".join(f"max(abs({x}))" for x in terms)})
    )""")

    zeros = np.zeros(len(terms))
    states: dict[int, _OptimizerState] = {}
    for _ in range(MAX_ITERATIONS):
        trials = {model_id: tuple(state.trial) for model_id, state in states.items()}
        scored = (
            _with_log_odds(points, features, trials, "model")
            if trials
            else points.selectExpr("*", "0D AS z")
        )
        probabilities = scored.selectExpr(
            "*", "1 / (1 + exp(-z)) AS p", "1 / (1 + exp(z)) AS q"
        )
        for model_id, stats in probabilities.groupBy("model").agg(stats_expr).collect():
            state = states.setdefault(model_id, _OptimizerState(zeros, zeros))
            if not state.done:
                state.advance(*stats)
        if all(state.done for state in states.values()):
            break
    return {
        model_id: tuple(map(float, s.trial if s.done else s.best))
        for model_id, s in states.items()
    }


def with_probability(
    df: DataFrame,
    features: Sequence[str],
    coefs: Mapping[int, Coefficients],
    output_col: str,
    model: str = "0",
) -> DataFrame:
    """Add the predicted probability as ``output_col``. The SQL expression ``model`` selects each row's ``coefs``."""
    return _with_log_odds(df, features, coefs, model).selectExpr(
        *df.columns, f"1 / (1 + exp(-z)) AS {output_col}"
    )


def _with_log_odds(
    df: DataFrame,
    features: Sequence[str],
    coefs: Mapping[int, Coefficients],
    model: str,
) -> DataFrame:
    stride = len(features) + 1
    weights = double_array(
        value
        for model_id in range(max(coefs) + 1)
        for value in coefs.get(model_id, [0] * stride)
    )
    z = " + ".join(
        f"_weights[({model}) * {stride} + {i}] * {x}"
        for i, x in enumerate(["1", *features])
    )
    return df.selectExpr("*", f"{weights} AS _weights").selectExpr("*", f"{z} AS z")
