"""Fraud scoring for new orders, trained on historical orders with the suspected fraud status as the label."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tillbook.functions.times import timestamp
from tillbook.operators.relational import aggregate
from tillbook.session import materialize

FRAUD_STATUS = "SUSPECTED_FRAUD"

# Numeric features available when an order is placed. Each is encoded as its logarithm, which is unbounded, and
# as binary indicators at quantiles of the training set, so that the model can also learn thresholds.
AMOUNT_COLUMNS = ("total_quantity", "largest_quantity", "net")
BIN_QUANTILES = (0.2, 0.4, 0.6, 0.8, 0.9, 0.97)
# Strength of the L2 prior that shrinks each coefficient towards zero, as an equivalent number of orders.
PRIOR_STRENGTH = 1.0


def build_order_profiles(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return one row per dated order: its earliest date, whether it was ever flagged as fraud, and item totals."""
    headers_df = aggregate(
        orders_df.filter("order_id IS NOT NULL AND order_date IS NOT NULL"),
        ["order_id"],
        order_date="min(order_date)",
        is_fraud=f"bool_or(order_status <=> '{FRAUD_STATUS}')",
    )
    item_totals_df = aggregate(
        items_df,
        ["order_item_order_id AS order_id"],
        total_quantity="sum(order_item_quantity)",
        largest_quantity="max(abs(double(order_item_quantity)))",
        net="sum(order_item_subtotal)",
    )
    return headers_df.join(item_totals_df, "order_id", "left").fillna(
        0, ["total_quantity", "largest_quantity", "net"]
    )


def score_orders(profiles_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the orders before ``cutoff`` and return the rest with their fraud probability as ``score``.

    Training orders are pre-aggregated into counts and mean log amounts per hour and quantile bins, so the logistic
    regression iterates over a table of bounded size. If the full feature set does not improve the AIC, the
    quantity-only model is used.
    """
    log_features = {
        f"log_{name}": f"signum({name}) * log1p(abs(double({name})))"
        for name in AMOUNT_COLUMNS
    }
    output_columns = ["order_id", "order_date", "total_quantity", "is_fraud"]
    feature_exprs = (
        f"{expr} AS {name}"
        for name, expr in {"hour": "hour(order_date)", **log_features}.items()
    )
    orders_df = materialize(profiles_df.selectExpr(*output_columns, *feature_exprs))
    train_df = orders_df.filter(f"order_date < {timestamp(cutoff)}")
    scoring_df = orders_df.filter(f"order_date >= {timestamp(cutoff)}")

    # Rounding leaves at most a few thousand distinct log values, which bounds the memory used by exact quantiles.
    quantile_exprs = (
        f"percentile(round({name}, 2), array{BIN_QUANTILES})" for name in log_features
    )
    n_fraud, n_orders, *bin_edges = train_df.selectExpr(
        "count_if(is_fraud)", "count(*)", *quantile_exprs
    ).first()
    if n_fraud in (0, n_orders):
        return scoring_df.select(
            *output_columns, lit((n_fraud + 1) / (n_orders + 2)).alias("score")
        )

    threshold_exprs = [
        f"round({name}, 2) > {edge}D"
        for name, edges in zip(log_features, bin_edges)
        for edge in sorted(set(edges))
    ]
    binned_df = aggregate(
        train_df,
        ["hour", f"array({', '.join(threshold_exprs)}) AS steps"],
        frauds="count_if(is_fraud)",
        others="count_if(NOT is_fraud)",
        **{name: f"avg({name})" for name in log_features},
    )
    weighted_df = materialize(
        binned_df.selectExpr(
            "hour", *log_features, "stack(2, 1D, frauds, 0D, others) AS (label, orders)"
        )
    )
    feature_sets = [
        ["log_total_quantity"],
        [*log_features, *threshold_exprs, *(f"hour = {hour}" for hour in range(24))],
    ]
    fits = [
        (*_fit(weighted_df, features, n_orders), features) for features in feature_sets
    ]
    model, _, features = min(fits, key=lambda fit: fit[1])
    predictions_df = model.transform(
        scoring_df.withColumn("features", _feature_vector(features))
    )
    return predictions_df.select(
        *output_columns, vector_to_array("probability")[1].alias("score")
    )


def _fit(
    weighted_df: DataFrame, feature_exprs: Sequence[str], n_orders: int
) -> tuple[LogisticRegressionModel, float]:
    """Fit a model on the SQL ``feature_exprs`` and return it with its AIC (lower is better)."""
    reg_param = PRIOR_STRENGTH / n_orders
    estimator = LogisticRegression(
        weightCol="orders", regParam=reg_param, standardization=False, tol=1e-4
    )
    model = estimator.fit(
        weighted_df.filter("orders > 0").withColumn(
            "features", _feature_vector(feature_exprs)
        )
    )
    return model, 2 * (
        n_orders * model.summary.objectiveHistory[-1] + len(feature_exprs)
    )


def _feature_vector(feature_exprs: Sequence[str]) -> Column:
    return array_to_vector(
        array(*(F.expr(f"double({expr})") for expr in feature_exprs))
    )
