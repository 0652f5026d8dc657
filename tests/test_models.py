"""Tests that models beat their baselines on holdout data, avoid leakage and handle edge cases."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart import SalesData
from salesmart.models.categories import suggest_categories
from salesmart.models.forecast import forecast_profit
from salesmart.models.margins import (
    MarginLimits,
    MarginModel,
    estimate_profit,
    score_loss_risk,
)
from salesmart.models.queries import CUTOFF
from salesmart.models.segments import RFM_FEATURES, segment_customers
from salesmart.queries import QUERIES
from salesmart.sales.orders import parse_order_lines
from salesmart.session import run_concurrently
from salesmart.storage.scratch import materialize
from tests.support import bag, run_selected

# Each model's prediction column, and a query for the rows it must score.
PREDICTIONS = {
    "loss_risk_model": (
        "loss_probability",
        "FROM orders_clean WHERE order_year >= 2024",
    ),
    "missing_profit_estimate": (
        "estimated_profit",
        """FROM orders_checked
        WHERE is_valid AND order_year >= 2024 OR dq_error_reason = 'MISSING_PROFIT'""",
    ),
    "product_category_inference": (
        "suggested_category",
        """FROM products_enriched
        WHERE coalesce(category, '') = '' OR category_conflict_flag OR product_id[-1] IN ('0', '5')
        """,
    ),
    "customer_value_segments": (
        "segment_id",
        "SELECT DISTINCT customer_id FROM orders_clean",
    ),
    "monthly_profit_forecast": (
        "forecast_profit",
        """SELECT DISTINCT product_category, unnest(range(12))
        FROM order_enriched WHERE order_year < 2024""",
    ),
}


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return materialize(
        SalesData.in_folder(spark, str(data_root / "sf0.1")).categorised_lines()
    )


def fit_original_and_perturbed(model, lines):
    """Run the model on the original lines and on a copy with holdout profits negated."""
    perturbed_profit = F.when(
        F.col("order_date") >= CUTOFF, -F.col("profit")
    ).otherwise(F.col("profit"))
    fit_tasks = [
        partial(model, df)
        for df in (lines, lines.withColumn("profit", perturbed_profit))
    ]
    return run_concurrently(lines.sparkSession, *fit_tasks)


def collect_predictions(scored, column: str) -> np.ndarray:
    table = scored.rows.toArrow()
    return table.sort_by([(name, "ascending") for name in table.column_names[:2]])[
        column
    ].to_numpy()


def collect_amounts(lines) -> pd.DataFrame:
    amount_exprs = [f"double({name}) AS {name}" for name in ("price", "profit")]
    return (
        lines.selectExpr("order_year", "product_category", *amount_exprs)
        .toArrow()
        .to_pandas()
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_loss_risk_auc_beats_discount_baseline(lines):
    scored, perturbed = fit_original_and_perturbed(
        partial(score_loss_risk, cutoff=CUTOFF), lines
    )
    discounts_df = lines.selectExpr("row_id", "double(discount) AS discount")
    predictions = scored.rows.join(discounts_df, "row_id").toArrow().to_pandas()
    auc = area_under_roc(predictions.loss_probability, predictions.is_loss)
    assert auc > area_under_roc(predictions.discount, predictions.is_loss)
    assert scored.metrics["area_under_roc"] == pytest.approx(auc)
    assert predictions.loss_probability.between(0, 1).all()
    assert predictions.loss_probability.mean() == pytest.approx(
        predictions.is_loss.mean(), abs=0.02
    )
    assert np.allclose(
        *[
            collect_predictions(result, "loss_probability")
            for result in (scored, perturbed)
        ]
    )


def test_profit_estimate_mae_beats_overall_margin_baseline_by_25_percent(lines):
    scored, perturbed = fit_original_and_perturbed(
        partial(estimate_profit, cutoff=CUTOFF), lines
    )
    model_mae = scored.rows.selectExpr(
        "avg(abs(estimated_profit - actual_profit))"
    ).first()[0]
    assert scored.metrics["model_error"] == pytest.approx(model_mae)
    amounts = collect_amounts(lines)
    train = amounts[amounts.order_year < CUTOFF.year]
    holdout = amounts[amounts.order_year >= CUTOFF.year]
    baseline_mae = (
        (holdout.price * train.profit.sum() / train.price.sum() - holdout.profit)
        .abs()
        .mean()
    )
    assert scored.metrics["baseline_error"] == pytest.approx(baseline_mae)
    assert model_mae <= 0.75 * baseline_mae
    assert np.allclose(
        *[
            collect_predictions(result, "estimated_profit")
            for result in (scored, perturbed)
        ]
    )


def test_forecast_beats_prior_year_monthly_average(lines):
    scored, perturbed = fit_original_and_perturbed(
        partial(forecast_profit, year=CUTOFF.year), lines
    )
    amounts = collect_amounts(lines)
    predictions = scored.rows.toArrow().to_pandas()
    prior_year_profit = (
        amounts[amounts.order_year == CUTOFF.year - 1]
        .groupby("product_category")
        .profit.sum()
    )
    actual = predictions.actual_profit.astype(float)
    model_error = (predictions.forecast_profit - actual).abs().sum()
    baseline_error = (
        (predictions.product_category.map(prior_year_profit).fillna(0) / 12 - actual)
        .abs()
        .sum()
    )
    assert scored.metrics == pytest.approx(
        {"model_error": model_error, "baseline_error": baseline_error}
    )
    assert model_error < baseline_error
    assert np.allclose(
        *[
            collect_predictions(result, "forecast_profit")
            for result in (scored, perturbed)
        ]
    )


def test_suggested_categories_beat_majority_class_baseline(
    spark, sample_dir, new_schema
):
    products_df = SalesData.in_folder(spark, sample_dir).products
    scored = suggest_categories(products_df, held_out=F.col("product_id").endswith("3"))
    holdout_rows = scored.rows.where("product_role = 'TEST'").collect()
    accuracy = np.mean(
        [row.suggested_category == row.known_category for row in holdout_rows]
    )
    assert scored.metrics["accuracy"] == pytest.approx(accuracy)
    labelled_df = products_df.where("category <> '' AND NOT category_conflict_flag")
    [((majority_class,), _)] = bag(
        labelled_df.where("product_id NOT LIKE '%3'"), "category"
    ).most_common(1)
    assert (
        accuracy
        >= np.mean([row.known_category == majority_class for row in holdout_rows]) + 0.2
    )
    target = new_schema()
    scored.reported("categories", target)
    assert dict(target.read("categories_metrics").collect()) == scored.metrics


def test_margins_are_clipped_to_configured_limits(make):
    lines = parse_order_lines(make.orders({"profit": "400"}))
    lines = lines.withColumn("product_sub_category", F.lit("Seeds"))
    assert MarginModel.fit(lines).intercept == 1
    assert MarginModel.fit(lines, MarginLimits(highest=math.inf)).intercept == 5


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact(spark, data_root, scale):
    customers = QUERIES["customer_value_segments"](
        spark, str(data_root / scale)
    ).toArrow()
    log_features = np.log1p(
        customers.select(RFM_FEATURES).to_pandas().astype(float).to_numpy()
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segment_ids = customers["segment_id"].to_numpy()
    assert set(segment_ids) == set(range(5))
    centroids = np.array(
        [points[segment_ids == segment_id].mean(0) for segment_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segment_ids).mean() >= 0.95
    assert ((points - centroids[segment_ids]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize(
    "prices", [["80"], ["80", "80", "80"], ["80", "80", "5"]], ids=" ".join
)
def test_customers_with_identical_features_share_segment_in_small_datasets(
    make, prices
):
    lines = [{"customer_id": f"C{n}", "price": price} for n, price in enumerate(prices)]
    groups = bag(
        segment_customers(parse_order_lines(make.orders(*lines))),
        "total_price",
        "segment_id",
    )
    assert (
        len(groups) == len({segment_id for _, segment_id in groups}) == len(set(prices))
    )


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir"])
def odd_results(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_selected(
        request, lambda name: QUERIES[name](spark, data_dir).collect()
    )
