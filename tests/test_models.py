"""Tests for model holdout accuracy on the supplied tables and behavior on small datasets."""

import random
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tallyhouse.finance.queries import fraud_review_yield
from tallyhouse.models import queries
from tallyhouse.models.adjusted_risk import adjusted_failure_risk
from tallyhouse.models.anomalies import anomaly_scores
from tallyhouse.models.categories import predict_categories
from tallyhouse.models.churn import churn_probabilities
from tallyhouse.models.failures import failure_probabilities
from tallyhouse.models.forecast import forecast_volumes
from tallyhouse.models.personas import assign_personas
from tallyhouse.models.recommendations import recommend
from tallyhouse.plans.silver import clean_merchants
from tests.comparing import run_reference_query, to_sorted_tuples
from tests.rows import at, make_landing_df, make_gold_df, make_merchant, payment


@pytest.fixture(scope="module")
def payments(data_dir) -> pd.DataFrame:
    return run_reference_query(data_dir, "payments").to_pandas(date_as_object=False)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def test_failure_model_auc_and_calibration(spark, data_dir, payments):
    scored = queries.payment_failure_model(spark, data_dir).toArrow().to_pandas()

    dates = payments[payments.is_success | payments.is_failed].transaction_date
    assert len(scored) == (dates > dates.max() - pd.Timedelta(days=90)).sum()
    assert area_under_roc(scored.is_failed, scored.failure_probability) > 0.66
    assert scored.failure_probability.mean() == pytest.approx(
        scored.is_failed.mean(), abs=0.02
    )


def test_failure_model_ignores_holdout_labels_and_scores_unseen_values(spark):
    history = [
        payment(f"t{n}", at(days=n), payment_method=method, status=status)
        for n, (method, status) in enumerate(
            [("UPI", "Success"), ("CC", "Failed")] * 10
        )
    ]

    def predict_probabilities(status: str) -> dict[str, float]:
        holdout = [
            payment("upi", at(days=200), status=status),
            payment("card", at(days=200), payment_method="CC", status=status),
            payment(
                "new", at(days=200), merchant_id="m9", device_type="ussd", status=status
            ),
        ]
        scored_df = failure_probabilities(make_gold_df(spark, history + holdout))
        return dict(to_sorted_tuples(scored_df.drop("is_failed")))

    predicted = predict_probabilities("Success")
    assert predicted == pytest.approx(predict_probabilities("Failed"))
    assert predicted["upi"] < 0.5 < predicted["card"]
    assert 0 < predicted["new"] < 1


def test_churn_model_auc_and_calibration(spark, data_dir):
    scored = queries.customer_churn_model(spark, data_dir).toArrow().to_pandas()

    assert scored.customer_id.is_unique
    assert area_under_roc(scored.churned, scored.churn_probability) > 0.85
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.05
    )


def test_churn_uses_90_day_window_and_handles_empty_training_set(spark):
    rows = [
        payment("t1", at(days=10), customer_id="left"),
        payment("t2", at(days=10), customer_id="left"),
        payment("t3", at(days=10), customer_id="stayed"),
        payment("t4", at(days=11), customer_id="stayed"),
        payment("t5", at(days=100), customer_id="newcomer"),
        payment("t6", None, customer_id="left"),
        payment("t7", at(days=500), customer_id=None),
    ]
    assert to_sorted_tuples(churn_probabilities(make_gold_df(spark, rows))) == [
        ("left", 2, True, 0.5),
        ("stayed", 1, False, 0.5),
    ]


def test_churn_predictions_have_no_holdout_leakage(spark):
    history = [
        payment(f"t{n}-{day}", at(days=day), customer_id=f"c{n}")
        for n in range(20)
        for day in range(0, 10 * n + 1, 10)
    ]

    def predict_probabilities(active_customers: range) -> dict[str, float]:
        holdout = [
            payment(f"r{n}", at(days=290), customer_id=f"c{n}")
            for n in active_customers
        ]
        scored_df = churn_probabilities(make_gold_df(spark, history + holdout))
        return dict(
            to_sorted_tuples(scored_df.select("customer_id", "churn_probability"))
        )

    predicted = predict_probabilities(range(10))
    assert predicted == pytest.approx(predict_probabilities(range(10, 30)))
    assert predicted["c19"] < predicted["c0"] - 0.05


def test_persona_clusters_are_compact_and_converged(spark, data_dir, payments):
    personas = queries.customer_personas(spark, data_dir).toArrow().to_pandas()
    personas = personas.set_index("customer_id").sort_index()

    dated_payments = payments.dropna(subset="transaction_date").astype(
        {"is_weekend": float}
    )
    by_customer = dated_payments.groupby("customer_id")
    features = pd.crosstab(
        dated_payments.customer_id, dated_payments.time_segment, normalize="index"
    ).assign(
        often=np.log(by_customer.size()),
        much=np.log(by_customer.amount.mean()),
        weekend=by_customer.is_weekend.mean(),
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(personas.persona).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )

    assert personas.payments.equals(by_customer.size())
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == personas.persona).mean() > 0.99
    assert (
        squared_distances.min(axis=1).sum() < 0.62 * (scaled_features.values**2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 4])
def test_personas_handle_few_distinct_feature_vectors(spark, kinds):
    common_rows = [payment(f"t{n}", customer_id=f"c{n}") for n in range(50)]
    outliers = [
        payment(f"u{n}", customer_id=f"d{n}", amount=100 + 10.0**-n)
        for n in range(kinds - 1)
    ]
    personas_df = assign_personas(make_gold_df(spark, common_rows + outliers))
    assert {persona for *_, persona in to_sorted_tuples(personas_df)} == set(
        range(kinds)
    )


def test_recommendations_beat_popularity_baseline(spark, data_dir, payments):
    recommendations = (
        queries.merchant_recommendations(spark, data_dir).toArrow().to_pandas()
    )
    by_customer = (
        recommendations.sort_values("position").groupby("customer_id").agg(list)
    )

    purchases = payments[
        payments.is_success & (payments.merchant_id != "Unknown Merchant")
    ]
    purchases = purchases.dropna(subset=["customer_id", "transaction_date"])
    is_holdout = (
        purchases.transaction_date
        > purchases.transaction_date.max() - pd.Timedelta(days=90)
    )
    train_merchants = purchases[~is_holdout].groupby("customer_id").merchant_id.agg(set)
    holdout_merchants = (
        purchases[is_holdout].groupby("customer_id").merchant_id.agg(set)
    )
    customer_counts = (
        purchases[~is_holdout].groupby("merchant_id").customer_id.nunique()
    )
    popular = customer_counts.sort_values(ascending=False, kind="stable").index

    assert list(by_customer.index) == list(train_merchants.index)
    hits = baseline_hits = 0
    for customer, row in by_customer.iterrows():
        assert row.position == list(range(1, 11))
        assert row.score == sorted(row.score, reverse=True)
        assert len(set(row.merchant_id) - train_merchants[customer]) == 10
        baseline = islice(
            (name for name in popular if name not in train_merchants[customer]), 10
        )
        hits += not holdout_merchants.get(customer, set()).isdisjoint(row.merchant_id)
        baseline_hits += not holdout_merchants.get(customer, set()).isdisjoint(baseline)
    assert hits > 1.2 * baseline_hits


def test_recommendations_are_complete_when_local_candidates_are_exhausted(
    spark, as_if_large
):
    visited = {
        "all": range(60),
        "most": range(57),
        "many": range(45),
        "stranger": range(1),
    }
    rows = [
        payment(
            f"{customer}{n}",
            customer_id=customer,
            merchant_id=f"m{n}",
            city=customer[0],
        )
        for customer, merchant_indices in visited.items()
        for n in merchant_indices
    ]
    rows.append(
        payment("held out", at(days=100), customer_id="late", merchant_id="too new")
    )
    recommendations = recommend(make_gold_df(spark, rows)).toArrow().to_pandas()

    assert set(recommendations.customer_id) == {"most", "many", "stranger"}
    for customer, group in recommendations.groupby("customer_id"):
        unvisited = {f"m{n}" for n in range(60) if n not in visited[customer]}
        assert sorted(group.position) == list(range(1, min(10, len(unvisited)) + 1))
        assert group.merchant_id.is_unique and set(group.merchant_id) <= unvisited


def test_recommends_remaining_local_merchants_to_highly_active_customer(spark):
    def make_payments(customer: str, city: str, count: int) -> list[dict]:
        fields = {"customer_id": customer, "city": city}
        return [
            payment(f"{customer}{n}", merchant_id=f"{city}{n}", **fields)
            for n in range(count)
        ]

    rows = make_payments("active", "Pune", 40) + make_payments("neighbour", "Pune", 50)
    rows += [row for name in "abc" for row in make_payments(name, "Delhi", 10)]
    rows.append(payment("held out", at(days=100)))
    result_df = recommend(make_gold_df(spark, rows)).where("customer_id = 'active'")
    assert [row[2] for row in to_sorted_tuples(result_df)] == [
        f"Pune{n}" for n in range(40, 50)
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, payments):
    forecasts = queries.daily_volume_forecast(spark, data_dir).toArrow().to_pandas()
    forecasts = forecasts.pivot(index="transaction_date", columns="payment_method")

    counts = pd.crosstab(payments.transaction_date, payments.payment_method)
    counts = counts.asfreq("D", fill_value=0).values
    actual, last_week = counts[-28:], counts[-35:-28]
    assert (forecasts.actual_payments.values == actual).all()
    error = np.abs(forecasts.forecast_payments.values - actual).sum()
    assert error < 0.8 * np.abs(np.tile(last_week, (4, 1)) - actual).sum()


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark):
    rows = [
        payment(f"t{day}-{n}", at(days=day))
        for day in range(364)
        for n in range(3 if day % 7 == 5 else 2)
    ]
    rows += [payment(f"late{n}", at(days=391), payment_method="CC") for n in range(99)]
    forecasts = to_sorted_tuples(forecast_volumes(make_gold_df(spark, rows)))

    assert len(forecasts) == 28
    for method, date, actual, forecast in forecasts:
        assert (method, actual) == ("UPI", 0)
        assert forecast == pytest.approx(3 if date.weekday() == 5 else 2, rel=0.02)


def test_forecast_trend_includes_earliest_day(spark):
    # Switch the first day's card payment to UPI, which leaves seasonality unchanged.
    rows = [
        payment(
            f"t{day}-{n}", at(days=day), payment_method="CC" if n and day else "UPI"
        )
        for day in range(800)
        for n in range(2)
    ]
    forecast_df = forecast_volumes(make_gold_df(spark, rows)).where(
        "payment_method = 'UPI'"
    )
    trend_coefficients = np.polyfit(range(772), [2] + [1] * 771, 1)
    expected = np.polyval(trend_coefficients, range(772, 800))
    assert [row[-1] for row in to_sorted_tuples(forecast_df)] == pytest.approx(expected)


def test_category_imputation_meets_accuracy_threshold(spark, data_dir):
    predictions = (
        queries.merchant_category_imputation(spark, data_dir).toArrow().to_pandas()
    )
    labelled = predictions[predictions.is_labelled]

    assert (
        len(predictions) == run_reference_query(data_dir, "silver_merchants").num_rows
    )
    assert set(predictions.predicted_category) <= set(labelled.merchant_category)
    assert (labelled.predicted_category == labelled.merchant_category).mean() > 0.65


@pytest.mark.parametrize(
    ("categories", "predictions"),
    [
        (["Fuel", None], [None, "Fuel"]),
        (["Fuel", "Travel", ""], ["Travel", "Fuel", "Fuel"]),
        ([None], [None]),
    ],
)
def test_category_prediction_excludes_own_label(spark, categories, predictions):
    rows = [
        make_merchant(
            f"m{n}", f"name{n}" if category else "", merchant_category=category
        )
        for n, category in enumerate(categories)
    ]
    merchants_df = clean_merchants(make_landing_df(spark, "raw_merchants", rows))
    actual = to_sorted_tuples(predict_categories(merchants_df, make_gold_df(spark, [])))
    assert [row[-1] for row in actual] == predictions


def fit_iterative_scaling(df: pd.DataFrame) -> pd.Series:
    """Return expected failures per merchant using iterative scaling run well past convergence."""
    factors = ["merchant_id", "payment_method", "device_type", "time_segment"]
    factor_codes = [pd.factorize(df[factor])[0] for factor in factors]
    effects = np.ones((len(factors), len(df)))
    is_failed = df.transaction_status == "Failed"
    for _ in range(500):
        for effect, codes in zip(effects, factor_codes):
            fitted = np.bincount(codes, effects.prod(axis=0))
            effect *= (np.bincount(codes, is_failed) / np.maximum(fitted, 1e-300))[
                codes
            ]
    expected = pd.Series(effects[1:].prod(axis=0)).groupby(df.merchant_id.values).sum()
    return expected * is_failed.sum() / expected.sum()


def test_adjusted_risk_matches_iterative_scaling(spark, data_dir, payments):
    actual = (
        queries.merchant_adjusted_failure_risk(spark, data_dir).toArrow().to_pandas()
    )
    actual = actual.set_index("merchant_id").sort_index()

    expected = fit_iterative_scaling(payments)
    assert actual.expected_failures.to_dict() == pytest.approx(
        expected.to_dict(), rel=1e-5
    )
    assert list(actual.risk_ratio) == pytest.approx(
        list(actual.failed / expected), rel=1e-5
    )


def test_adjusted_risk_handles_confounding_and_zero_failure_device(spark):
    rng = random.Random(1)
    rows = [payment("safe", merchant_id="safe", device_type="ussd")]
    for n in range(2000):
        is_card = rng.random() < (0.95 if n % 2 else 0.05)
        is_failed = rng.random() < (0.1 + 0.2 * is_card) * (1 + n % 2)
        rows.append(
            payment(
                f"t{n}",
                at(hours=rng.randrange(24)),
                merchant_id=f"m{n % 6}",
                payment_method="CC" if is_card else "UPI",
                status="Failed" if is_failed else "Success",
            )
        )
    gold_df = make_gold_df(spark, rows)
    actual = {
        row[0]: row[3:] for row in to_sorted_tuples(adjusted_failure_risk(gold_df))
    }

    expected = fit_iterative_scaling(gold_df.toArrow().to_pandas())
    assert {name: row[0] for name, row in actual.items()} == pytest.approx(
        dict(expected), rel=1e-5
    )
    assert actual["safe"] == (0.0, None)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, either_size):
    normal_rows = [
        payment(
            f"{customer}-{day}", at(days=day), customer_id=customer, amount=90.0 + day
        )
        for customer in ("c1", "c2")
        for day in range(30)
    ]
    anomalies = {
        "merchant_amount": payment(
            "merchant_amount", customer_id=None, amount=90_000.0
        ),
        "customer_amount": payment(
            "customer_amount", at(days=40), merchant_id="m2", amount=9e4
        ),
        "time": payment("time", at(days=41, hours=16)),
        "device": payment("device", at(days=43), device_type="ussd"),
        "city": payment("city", at(days=44), city="Delhi"),
    }
    burst = [
        payment(f"burst{n}", at(days=50, seconds=n), customer_id="c2") for n in range(6)
    ]
    null_row = payment(
        "blank", None, customer_id=None, merchant_id=None, city=None, device_type=None
    )
    gold_df = make_gold_df(spark, [*normal_rows, *anomalies.values(), *burst, null_row])
    scores = anomaly_scores(gold_df).toArrow().to_pandas().set_index("transaction_id")

    reasons = {name: name for name in anomalies} | {
        row["transaction_id"]: "pace" for row in burst
    }
    assert (
        scores.nlargest(len(reasons), "anomaly_score").main_reason.to_dict() == reasons
    )
    assert len(scores) == len(normal_rows) + len(reasons) + 1
    assert (scores.anomaly_score["blank"], scores.main_reason["blank"]) == (0, None)


def test_burst_of_new_customers_at_one_merchant_ranks_highest(spark):
    normal_rows = [
        payment(f"t{n}", at(days=n), customer_id=f"c{n % 3}") for n in range(60)
    ]
    # The burst spans midnight, so it crosses both an hour boundary and a day boundary.
    overrides = {"device_type": "ussd", "city": "Delhi"}
    burst = [
        payment(
            f"burst{n}",
            at(days=70, hours=14, seconds=n - 25),
            customer_id=f"n{n}",
            **overrides,
        )
        for n in range(50)
    ]
    scores = (
        anomaly_scores(make_gold_df(spark, normal_rows + burst)).toArrow().to_pandas()
    )
    top = scores.nlargest(len(burst), "anomaly_score")

    assert top.transaction_id.str.startswith("burst").all()
    assert (
        set(top.main_reason) == {"merchant_pace"}
        and top.merchant_pace_score.nunique() == 1
    )
    assert all(
        top[f"merchant_{feature}_score"].min() > 3
        for feature in ("time", "device", "city")
    )


def test_high_anomaly_scores_have_elevated_confirmed_fraud_rate(
    spark, data_dir, payments
):
    bands = (
        fraud_review_yield(spark, data_dir).toArrow().to_pandas().set_index("min_score")
    )
    baseline = bands.loc[0]
    assert (baseline.reviewed, baseline.fraud_caught_pct) == (len(payments), 100)
    band_within_budget = (
        bands[bands.reviewed < 0.05 * len(payments)].sort_index().iloc[0]
    )
    assert band_within_budget.hit_rate > 3 * baseline.hit_rate
