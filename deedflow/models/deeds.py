"""Predict which sale agreements will complete with a deed, to separate likely fees from at-risk fees."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.dates import mean_months_between
from deedflow.functions.sql import double_array, literal
from deedflow.operators.marts import join_agents
from deedflow.storage.scratch import materialize

_TENURE = mean_months_between("joined_at", "compromise_signed_at")
# Use only data available at signing, to avoid leakage. Fees are clipped so that a data entry error
# cannot distort the fit, then log-transformed and centred on a typical fee.
_FEATURES = {
    "fee_level": "IF(fees_ht IS NULL, 0, ln(least(greatest(fees_ht, 1500), 60000) / 7000))",
    "fees_missing": "fees_ht IS NULL",
    "experience": f"""CASE WHEN {_TENURE} < 0 THEN 'not joined' WHEN {_TENURE} < 12 THEN 'first year'
        WHEN {_TENURE} < 36 THEN 'settled' WHEN {_TENURE} >= 36 THEN 'veteran' END""",
    "department": "department",
}
_NUM_HASHED_FEATURES = 2048
# L2 regularization strength, relative to the summed log loss. A department needs about a hundred
# deals before its own history carries as much weight as the network's.
_PENALTY = 20.0
_EPSILON = 1e-6


def predict_deed_completion(
    dim: DataFrame, deals: DataFrame, train_before: str, test_before: str
) -> DataFrame:
    """Train on the deals signed before ``train_before`` and predict ``deed_proba`` for later deals.

    ``deals`` has one row per transaction. Scored deals signed before ``test_before`` have had time to
    complete and form the ``test`` split; the rest are ``recent``.
    """
    signed_deals = deals.filter("compromise_signed_at IS NOT NULL").selectExpr(
        "transaction_id",
        "agent_id",
        "compromise_signed_at",
        "fees_ht",
        "int(deed_at IS NOT NULL) AS completed",
    )
    split_expr = f"""CASE WHEN compromise_signed_at < TIMESTAMP_NTZ {literal(train_before)} THEN 'train'
        WHEN compromise_signed_at < TIMESTAMP_NTZ {literal(test_before)} THEN 'test' ELSE 'recent' END"""
    examples = materialize(
        join_agents(
            signed_deals,
            dim.select("agent_id", "joined_at", "department"),
            spread_by="transaction_id",
        ).selectExpr(
            "transaction_id",
            f"{split_expr} AS split",
            "completed",
            *[f"{sql} AS {name}" for name, sql in _FEATURES.items()],
        )
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    hashed_df = hasher.transform(examples)
    log_odds = _fit_log_odds(hashed_df.filter("split = 'train'"))
    return (
        hashed_df.filter("split != 'train'")
        .withColumn("x", F.unwrap_udt("features"))
        .selectExpr(
            "transaction_id",
            "split",
            "completed",
            f"1 / (1 + exp(-({log_odds}))) AS deed_proba",
        )
        .withColumn(
            "deed_proba",
            F.expr(f"least(greatest(deed_proba, {_EPSILON}), 1 - {_EPSILON})"),
        )
    )


def _fit_log_odds(train_df: DataFrame) -> str:
    """Fit the model and return SQL for the log-odds of completion given the sparse feature vector ``x``.

    Weights are rounded to six decimals to remove floating-point noise caused by task completion
    order, which makes scores exactly reproducible.
    """
    n_completed, n_failed = train_df.selectExpr(
        "count_if(completed = 1)", "count_if(completed = 0)"
    ).first()
    if not (n_completed and n_failed):
        return f"ln({n_completed + 1} / {n_failed + 1})"
    reg_param = _PENALTY / (n_completed + n_failed)
    model = LogisticRegression(
        labelCol="completed", regParam=reg_param, standardization=False, tol=1e-5
    ).fit(train_df)
    weights = double_array(model.coefficients.toArray().round(6))
    terms = f"zip_with(x.indices, x.values, (at, value) -> {weights}[at] * value)"
    return (
        f"aggregate({terms}, {round(model.intercept, 6)}D, (sum, term) -> sum + term)"
    )
