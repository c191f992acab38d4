"""Tests that the models are accurate on holdout orders and free of data leakage."""

import math
import shutil
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlake import schemas
from orderlake.models import (
    anomalies,
    behaviour,
    delivery_time,
    forecast,
    fraud_score,
    refunds,
)
from orderlake.models.metrics import compute_auc
from orderlake.operators.versions import to_versions
from orderlake.queries import predictions, sql
from tests.builders import at, bronze, day, make_df, message, order, silver
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_dicts,
    run_sql,
    collect_tuples,
    values,
)

HOLDOUT_PREDICATE = f"order_ts >= '{predictions.TRAINING_END:%F}'"
HOLDOUT_ORDERS_SQL = f"""
    WITH {sql.CURRENT_CTE} SELECT order_id FROM current_orders WHERE order_id IS NOT NULL AND {HOLDOUT_PREDICATE}
"""


def auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs (ties count 0.5)."""
    scores, labels = map(np.array, zip(*scores_and_labels, strict=True))
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def compute_fraud_auc(scores: dict[str, float], export_dir: str) -> float:
    labels = run_sql(f"WITH {sql.VERDICTS_CTE} FROM verdicts", export_dir).to_pylist()
    is_fraud = dict(row.values() for row in labels)
    return auc(
        [
            (scores[order_id], is_fraud[order_id])
            for order_id in scores.keys() & is_fraud.keys()
        ]
    )


@pytest.fixture(scope="module")
def fraud_scores(spark, medium_export) -> list[tuple]:
    return collect_tuples(predictions.fraud_order_model(spark, medium_export))


def test_fraud_model_meets_auc_threshold_on_holdout(fraud_scores, medium_export):
    holdout_ids = run_sql(HOLDOUT_ORDERS_SQL, medium_export)["order_id"].to_pylist()
    assert sorted(order_id for order_id, _ in fraud_scores) == sorted(holdout_ids)
    assert compute_fraud_auc(dict(fraud_scores), medium_export) >= 0.8


def test_holdout_labels_do_not_leak_into_fraud_scores(
    spark, fraud_scores, medium_export, tmp_path
):
    flipped_labels_sql = f"""
        SELECT * REPLACE (is_fraud <> (order_id IN ({HOLDOUT_ORDERS_SQL})) AS is_fraud) FROM fraud_reviews
    """
    pq.write_table(
        run_sql(flipped_labels_sql, medium_export), tmp_path / "fraud_reviews.parquet"
    )
    shutil.copy(f"{medium_export}/order_messages.parquet", tmp_path)
    assert_rows_equal(predictions.fraud_order_model(spark, str(tmp_path)), fraud_scores)


def test_saved_fraud_model_scores_holdout_and_logs_metrics(spark, tmp_path):
    amounts = {f"o{number}": 900 if number % 2 else 20 for number in range(60)}
    orders_df = silver(
        spark,
        *(
            order(order_id, amount=Decimal(amount))
            for order_id, amount in amounts.items()
        ),
    )
    reviews = [
        (n, order_id, amount > 20, at())
        for n, (order_id, amount) in enumerate(amounts.items())
    ]
    reviews_df = make_df(spark, schemas.FRAUD_REVIEWS, reviews)
    features_df = behaviour.build_order_features(orders_df)
    model_path = f"{tmp_path}/model"

    fraud_score.train(features_df.where("length(order_id) = 3"), reviews_df, model_path)
    scored_df = fraud_score.score(features_df.where("length(order_id) = 2"), model_path)
    fraud_score.record_quality(scored_df, reviews_df, model_path)
    assert_rows_equal(
        fraud_score.quality_log_table(spark, model_path).read().drop("measured_at"),
        [(5, 5, 1.0)],
    )


def test_refund_model_meets_auc_threshold_and_matches_refund_rate(spark, medium_export):
    scores_and_labels = [
        row[1:]
        for row in collect_tuples(predictions.refund_risk_model(spark, medium_export))
    ]
    mean_probability, refund_rate = np.mean(scores_and_labels, axis=0)
    assert auc(scores_and_labels) >= 0.56
    assert mean_probability == pytest.approx(refund_rate, abs=0.04)


def test_delivery_time_model_beats_training_median_baseline(spark, medium_export):
    median_sql = f"""
        WITH {sql.CURRENT_CTE}, deliveries AS (
            SELECT order_id, min(updated_at) AS delivered_at FROM versions
            WHERE status = 'delivered' GROUP BY order_id
        ), timed AS (
            SELECT {sql.seconds("delivered_at")} - {sql.seconds("order_ts")} AS duration
            FROM current_orders JOIN deliveries USING (order_id) WHERE NOT {HOLDOUT_PREDICATE}
        )
        SELECT median(duration) FROM timed WHERE duration BETWEEN 0 AND 21600
    """
    baseline = run_sql(median_sql, medium_export)[0][0].as_py()
    scored_pdf = predictions.fulfilment_time_model(spark, medium_export).toPandas()
    mae = (scored_pdf.predicted_seconds - scored_pdf.actual_seconds).abs().mean()
    assert mae <= 0.85 * (baseline - scored_pdf.actual_seconds).abs().mean()


@pytest.mark.parametrize(
    ("size", "share"), [("medium_export", 1.25), ("large_export", 0.85)]
)
def test_forecast_error_is_bounded_relative_to_trailing_mean_baseline(
    spark, request, size, share
):
    export_dir = request.getfixturevalue(size)
    trailing_mean = defaultdict(float)
    for row in run_sql(f"WITH {sql.GOLD_CTE} FROM gold", export_dir).to_pylist():
        age_days = (
            row["order_date"] and (predictions.FORECAST_START - row["order_date"]).days
        )
        if age_days and 1 <= age_days <= 28:
            trailing_mean[row["zone"]] += float(row["revenue"] or 0) / 28
    forecasts = collect_tuples(predictions.revenue_forecast(spark, export_dir))
    error = sum(abs(predicted - float(actual)) for _, _, predicted, actual in forecasts)
    assert error <= share * sum(
        abs(trailing_mean[zone] - float(actual)) for zone, _, _, actual in forecasts
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_closed_zones_and_future_data(
    spark,
):
    def make_gold_row(day_offset: int, zone: str) -> tuple:
        order_count = 2000 if day_offset % 7 >= 5 else 1000
        return (day(day_offset), zone, order_count, Decimal(20 * order_count))

    gold_rows = [make_gold_row(day_offset, "steady") for day_offset in range(-28, -1)]
    gold_rows += [
        (day(-1), "steady", 2000, Decimal(99999999)),
        (day(0), "steady", 1, Decimal(1)),
    ]
    gold_rows += [make_gold_row(day_offset, "closed") for day_offset in range(-28, -7)]
    gold_rows += [make_gold_row(day_offset, "too new") for day_offset in range(-7, 0)]
    forecasts = collect_tuples(
        forecast.forecast_revenue(make_df(spark, schemas.GOLD, gold_rows), day(0))
    )
    expected = {
        ("steady", day(n)): float(make_gold_row(n, "steady")[3]) for n in range(7)
    }
    expected |= {("closed", day(n)): 0.0 for n in range(7)}
    assert {row[:2]: row[2] for row in forecasts} == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize("orders", [7, 1000])
@pytest.mark.parametrize("gap", [1, 5])
def test_feed_gap_is_not_treated_as_zone_closure_at_any_volume(spark, orders, gap):
    gold_rows = [
        (day(n), "prompt", orders, Decimal(20 * orders)) for n in range(-28, -gap)
    ]
    gold_rows += [
        (day(n), "late", orders, Decimal(20 * orders)) for n in range(-28, -gap - 1)
    ]
    forecasts = values(
        forecast.forecast_revenue(make_df(spark, schemas.GOLD, gold_rows), day(0)),
        "forecast",
    )
    assert forecasts == pytest.approx([20 * orders] * 14, rel=0.2)


def test_extreme_and_null_amounts_get_higher_anomaly_scores(spark, tmp_path):
    def build_features(amounts: list):
        orders = [
            order(str(amount), order_ts=at(hours=n), amount=amount and Decimal(amount))
            for n, amount in enumerate(amounts)
        ]
        return behaviour.build_order_features(
            silver(spark, *orders), unknown_amount=None
        )

    train_amounts = [*range(10, 60), -5000, 0, None, 60_000, 999_999]
    model_path = f"{tmp_path}/model"
    anomalies.train(build_features(train_amounts), model_path)
    scores = dict(
        collect_tuples(
            anomalies.score(
                build_features([*train_amounts, 99_999_999]), model_path
            ).drop("main_reason")
        )
    )
    max_normal_score = max(scores[str(amount)] for amount in range(10, 60))
    assert (
        max_normal_score < scores["0"] < scores["-5000"]
        and max_normal_score < scores["None"]
    )
    assert max_normal_score < scores["60000"] < scores["999999"] < scores["99999999"]


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_export):
    scores_df = predictions.order_anomaly_scores(spark, medium_export).drop(
        "main_reason"
    )
    assert compute_fraud_auc(dict(collect_tuples(scores_df)), medium_export) >= 0.75


def test_every_current_order_gets_an_anomaly_score(spark, awkward_export):
    scored_df = predictions.order_anomaly_scores(spark, awkward_export).select(
        "order_id"
    )
    assert_matches_sql(
        scored_df, "SELECT DISTINCT order_id FROM order_messages", awkward_export
    )


def test_anomaly_score_includes_main_reason(spark, tmp_path):
    normal_orders = [
        order(f"o{number}", order_ts=at(hours=number)) for number in range(50)
    ]
    large_order = order("large", order_ts=at(days=-1), amount=Decimal(900))
    features_df = behaviour.build_order_features(
        silver(spark, *normal_orders, large_order)
    )
    anomalies.train(features_df, f"{tmp_path}/model")
    scores = collect_dicts(anomalies.score(features_df, f"{tmp_path}/model"))
    top_anomaly = max(scores, key=lambda row: row["anomaly_score"])
    assert (top_anomaly["order_id"], top_anomaly["main_reason"]) == (
        "large",
        "large_amount",
    )


@pytest.mark.parametrize(
    ("query", "column", "greatest"),
    [
        (predictions.fraud_order_model, "fraud_score", 1),
        (predictions.refund_risk_model, "refund_probability", 1),
        (predictions.fulfilment_time_model, "predicted_seconds", math.inf),
        (predictions.order_anomaly_scores, "anomaly_score", math.inf),
    ],
)
def test_scores_are_finite_and_in_range_on_edge_cases(
    spark, awkward_export, at_scale, query, column, greatest
):
    scores = values(query(spark, awkward_export), column)
    assert scores and all(
        math.isfinite(score) and 0 <= score <= greatest for score in scores
    )


def test_saved_models_handle_unseen_categories_and_nulls(spark, tmp_path):
    unseen_df = silver(
        spark, order("new", customer_id=None, zone="Moon", amount=None, order_ts=None)
    )
    train_df = silver(spark, *map(order, "abc"), order("d", status="refunded"))
    refunds.train(refunds.label_fulfilled_orders(train_df), f"{tmp_path}/refunds")
    assert values(
        refunds.score(unseen_df, f"{tmp_path}/refunds"), "refund_probability"
    ) == [0.25]

    deliveries_df = delivery_time.compute_delivery_durations(
        to_versions(bronze(spark, message("a")))
    )
    delivery_time.train(deliveries_df, f"{tmp_path}/times")
    predicted = values(
        delivery_time.predict(unseen_df, f"{tmp_path}/times"), "predicted_seconds"
    )
    assert predicted == pytest.approx([timedelta(minutes=30).total_seconds()])


def test_order_features_include_card_and_customer_aggregates(spark, either_scale):
    orders_df = silver(
        spark,
        order("burst", status="refunded"),
        order("same window", order_ts=at(minutes=9)),
        order("bobs", customer_id="bob"),
        order("other card", card_id="card-2", order_ts=at(hours=1)),
        order("cash", card_id=None, order_ts=at(hours=2), amount=None),
        order("anonymous", customer_id=None, order_ts=at(hours=3)),
        order("undated", order_ts=None),
    )
    expected = [
        ("burst", 20, 12, 1, 3, 2, 2, 2, 5, 2, 0.2, 0.6),
        ("same window", 20, 12, 0, 3, 2, 2, 2, 5, 2, 0.2, 0.6),
        ("bobs", 20, 12, 0, 3, 2, 1, 2, 1, 1, 0, 1),
        ("other card", 20, 13, 0, 1, 1, 1, 1, 5, 2, 0.2, 0.2),
        ("cash", 0, 14, 0, 0, 0, 1, 0, 5, 2, 0.2, 0),
        ("undated", 20, 0, 0, 0, 0, 0, 2, 5, 2, 0.2, 0.6),
        ("anonymous", 20, 15, 0, 1, 0, 0, 2, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        behaviour.build_order_features(orders_df).drop("order_ts"), expected
    )


def test_compute_auc_matches_pairwise_reference(spark):
    scores_and_labels = [
        (0.9, True),
        (0.5, True),
        (0.5, False),
        (0.5, False),
        (1e-9, True),
        (0.0, False),
    ]
    df = make_df(spark, "score double, label boolean", scores_and_labels)
    assert_rows_equal(
        compute_auc(df, "score", "label"), [(3, 3, auc(scores_and_labels))]
    )
