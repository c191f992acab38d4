"""Models trained on earlier orders and applied to later, held-out orders."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.models import (
    anomalies,
    behaviour,
    delivery_time,
    forecast,
    fraud_score,
    refunds,
)
from orderlake.operators.revenue import daily_revenue
from orderlake.operators.versions import drop_null_order_ids
from orderlake.queries import inputs
from orderlake.sources.exports import read_export
from orderlake.sources.scratch import ScratchDir, materialize

TRAINING_END = datetime(2025, 3, 24, tzinfo=UTC)
FORECAST_START = date(2025, 3, 31)


def _split_train_test(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = materialize(orders)
    is_train = F.col("order_ts") < F.lit(TRAINING_END)
    return orders.filter(is_train), orders.filter(~is_train)


def _new_model_path(spark: SparkSession) -> str:
    return ScratchDir(spark, "model").path("model")


def _load_features(
    spark: SparkSession, data_dir: str, unknown_amount: float | None = 0.0
) -> DataFrame:
    columns = ("order_id", "customer_id", "card_id", "amount", "status", "order_ts")
    current_orders = inputs.materialize_current_orders(spark, data_dir, *columns)
    return behaviour.build_order_features(current_orders, unknown_amount)


def fraud_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on the review labels of earlier orders and score the held-out orders."""
    model_path = _new_model_path(spark)
    reviews = read_export(spark, data_dir, "fraud_reviews")
    train_df, test_df = _split_train_test(
        drop_null_order_ids(_load_features(spark, data_dir))
    )
    fraud_score.train(train_df, reviews, model_path)
    scores = materialize(fraud_score.score(test_df, model_path))
    fraud_score.record_quality(scores, reviews, model_path)
    return scores


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund probability and actual outcome of each held-out fulfilled order."""
    model_path = _new_model_path(spark)
    train_df, test_df = _split_train_test(
        refunds.label_fulfilled_orders(inputs.current(spark, data_dir))
    )
    refunds.train(train_df, model_path)
    return refunds.score(test_df, model_path).select(
        "order_id", "refund_probability", "refunded"
    )


def fulfilment_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual delivery time of each held-out order."""
    model_path = _new_model_path(spark)
    deliveries = delivery_time.compute_delivery_durations(
        inputs.versions(spark, data_dir)
    )
    train_df, test_df = _split_train_test(deliveries)
    delivery_time.train(train_df, model_path)
    predictions = delivery_time.predict(test_df, model_path)
    return predictions.select("order_id", "predicted_seconds", "actual_seconds")


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week revenue forecast for each zone, with actuals."""
    gold = materialize(daily_revenue(inputs.current(spark, data_dir)))
    return forecast.with_actuals(forecast.forecast_revenue(gold, FORECAST_START), gold)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and explain order anomalies with an unsupervised model, to find what the rules miss."""
    model_path = _new_model_path(spark)
    features = materialize(_load_features(spark, data_dir, unknown_amount=None))
    anomalies.train(features, model_path)
    return anomalies.score(features, model_path)
