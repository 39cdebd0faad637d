"""Compare models with simple baselines on a holdout period, and sketches with exact counts."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from larder.defaults import AS_OF, FORECAST_MONTH, TRAIN_CUTOFF
from larder.learning.anomalies import score_payouts
from larder.learning.forecast import forecast_daily_orders
from larder.learning.predictions import (
    predict_cancellation_risks,
    predict_delivery_durations,
)
from larder.learning.recommendations import recommend_untried_restaurants
from larder.learning.segments import build_rfm_profiles, assign_segments
from larder.reports import estimates
from larder.reports import jobs as reports
from larder.star.views import IS_CLOSED, open_star
from larder.storage.scratch import materialize
from tests.brute_force import CHECKS
from tests.support import to_multiset, make_df

BEFORE_TRAINING_CUTOFF = f"order_ts < '{TRAIN_CUTOFF}'"


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def orders(spark, large_dir):
    return materialize(open_star(spark, large_dir).order_totals())


def test_delivery_duration_model_beats_median_baseline(spark, large_dir):
    deliveries_df = materialize(open_star(spark, large_dir).delivered_orders())
    train_df = deliveries_df.where(
        f"seconds_taken >= 0 AND delivery_ts < '{TRAIN_CUTOFF}'"
    )
    median = train_df.selectExpr("median(seconds_taken)").first()[0]
    predictions = predict_delivery_durations(deliveries_df, TRAIN_CUTOFF).toPandas()
    mae = (predictions.actual_seconds - predictions.predicted_seconds).abs().mean()
    assert mae <= 0.9 * (predictions.actual_seconds - median).abs().mean()


def test_cancellation_model_meets_auc_threshold_without_label_leakage(orders):
    risks_df = predict_cancellation_risks(orders, TRAIN_CUTOFF)
    risks = risks_df.toPandas()
    ranks = risks.probability.rank()
    positives = risks.cancelled.sum()
    assert (ranks[risks.cancelled].mean() - (positives + 1) / 2) / (
        ~risks.cancelled
    ).sum() >= 0.62
    masked_status = (
        f"if({BEFORE_TRAINING_CUTOFF}, order_status, 'CLOSED') AS order_status"
    )
    masked_risks_df = predict_cancellation_risks(
        orders.selectExpr("* EXCEPT (order_status)", masked_status), TRAIN_CUTOFF
    )
    joined = risks.merge(masked_risks_df.toPandas(), on="order_key")
    assert np.allclose(joined.probability_x, joined.probability_y)


def test_forecast_beats_restaurant_mean_baseline_without_data_leakage(orders):
    closed_df = orders.where(IS_CLOSED)
    train_df = closed_df.where(f"order_ts < '{FORECAST_MONTH}'")
    forecast = forecast_daily_orders(closed_df, FORECAST_MONTH).toPandas()
    ages_df = train_df.selectExpr(
        "restaurant_id", f"datediff('{FORECAST_MONTH}', date(order_ts)) AS age"
    )
    by_restaurant = ages_df.toPandas().groupby("restaurant_id").age
    baseline = forecast.restaurant_id.map(by_restaurant.size() / by_restaurant.max())
    squared_error = ((forecast.actual_orders - forecast.forecast_orders) ** 2).sum()
    assert squared_error <= 0.9 * ((forecast.actual_orders - baseline) ** 2).sum()
    train_only_forecast = forecast_daily_orders(train_df, FORECAST_MONTH).toPandas()
    assert np.allclose(
        sorted(forecast.forecast_orders), sorted(train_only_forecast.forecast_orders)
    )


def test_weeks_without_orders_lower_forecast_without_zeroing_it(spark):
    order_rows = [("r1", datetime(2022, 11, 1) + timedelta(day)) for day in range(45)]
    history_df = make_df(
        spark, "restaurant_id string, order_ts timestamp_ntz", order_rows
    )
    forecast = (
        forecast_daily_orders(history_df, FORECAST_MONTH).toPandas().forecast_orders
    )
    assert forecast.between(0.01, 0.5).all()


def test_models_warn_when_not_converged(orders, caplog):
    may_orders_df = orders.where("month(order_ts) = 5")
    recommend_untried_restaurants(may_orders_df, 5, max_passes=1)
    assign_segments(build_rfm_profiles(may_orders_df, AS_OF), 5, max_steps=1)
    assert (
        "communities hadn't settled" in caplog.text
        and "segments may not" in caplog.text
    )


def test_recommendations_beat_popularity_baseline(orders):
    closed_df = orders.where(IS_CLOSED)
    train_pairs, holdout_pairs = (
        set(to_multiset(closed_df.where(period), "user_id", "restaurant_id"))
        for period in (BEFORE_TRAINING_CUTOFF, f"NOT {BEFORE_TRAINING_CUTOFF}")
    )
    restaurant_ids, user_counts = np.unique(
        [item for _, item in train_pairs], return_counts=True
    )
    popular = restaurant_ids[np.argsort(-user_counts, kind="stable")].tolist()
    baseline = set()
    for user_id in {user_id for user_id, _ in train_pairs}:
        candidates = (
            (user_id, item) for item in popular if (user_id, item) not in train_pairs
        )
        baseline.update(pair for _, pair in zip(range(5), candidates))
    recommended = to_multiset(
        recommend_untried_restaurants(closed_df.where(BEFORE_TRAINING_CUTOFF), 5),
        "user_id",
        "restaurant_id",
    )

    def count_users_with_hits(pairs):
        return len({user_id for user_id, _ in holdout_pairs.intersection(pairs)})

    assert count_users_with_hits(recommended) >= 1.1 * count_users_with_hits(baseline)


def test_segments_are_compact_and_ordered_by_revenue(orders):
    result = assign_segments(build_rfm_profiles(orders, AS_OF), 5).toPandas()
    points = np.log1p(
        result[["recency_days", "orders_count", "revenue"]].astype(float).to_numpy()
    )
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[result.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == result.segment).mean() >= 0.95
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert (np.diff(centroids[:, 2]) > 0).all()


def test_score_payouts_flags_only_injected_anomalies(spark):
    rng, payouts = Random(4), {}
    for payee in range(30):
        for day in range(40):
            count = (payee + 1) * rng.randint(4, 6)
            payouts[f"r{payee}", day] = (count, count * rng.randint(900, 1100))
    payouts["r0", 7] = (5, 40_000)
    payouts["r1", 9] = (150, 150_000)
    rows = [
        ("settlement", payee, date(2022, 1, 1) + timedelta(day), count, Decimal(reward))
        for (payee, day), (count, reward) in payouts.items()
    ]
    schema = "mart string, payee_id string, period_start date, orders_count int, reward_sum decimal"
    payouts_df = make_df(spark, schema, rows)
    is_early = "period_start < '2022-01-12'"
    scored_df = score_payouts(payouts_df, 3.5)
    assert to_multiset(scored_df.where(is_early)) == to_multiset(
        score_payouts(payouts_df.where(is_early), 3.5)
    )
    assert set(
        to_multiset(scored_df.where("flagged"), "payee_id", "reward_sum", "reason")
    ) == {
        ("r0", 40_000, "per_order_high"),
        ("r1", 150_000, "amount_high"),
    }


def test_sketches_deduplicate_customers_across_loads(warehouse, orders, large_dir):
    sketches = warehouse.table(estimates.CUSTOMER_SKETCHES)
    closed_df = orders.where(IS_CLOSED)
    for batch_filter in ("day(order_ts) <= 15", "day(order_ts) > 15"):
        sketches.append(
            estimates.build_customer_sketches(closed_df.where(batch_filter))
        )
    counts = estimates.estimate_active_customers(sketches.read()).toArrow().to_pylist()
    CHECKS["approx_active_customers"](counts, large_dir)


@pytest.mark.parametrize(
    "job", [reports.approx_frequent_products, reports.approx_delivery_percentiles]
)
def test_estimates_stay_within_tolerance_at_sketch_capacity(spark, large_dir, job):
    CHECKS[job.__name__](job(spark, large_dir).toArrow().to_pylist(), large_dir)
