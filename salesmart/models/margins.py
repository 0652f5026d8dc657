"""Predict the margin of an order line, and derive its profit and loss probability.

Margin is modelled as a linear function of the discount plus one effect each for the sub-category,
the ship mode and the product. Effects are means shrunk towards zero, so a rarely sold product stays
close to its sub-category and an unseen one adds nothing. They are stored as DataFrames rather than
a vector in one process, so the number of products is limited only by cluster capacity.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import safe_divide
from salesmart.models.scored import ModelResult
from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize

# Order matters: each feature is fitted on the residuals of the previous ones.
CATEGORICAL_FEATURES = ("product_sub_category", "ship_mode", "product_id")
_INPUT_COLUMNS = (
    "row_id",
    "order_date",
    "price",
    "discount",
    "profit",
    *CATEGORICAL_FEATURES,
)

# Shrinkage prior: the pseudo-count of zero-effect lines added to every level of a feature.
_PRIOR_LINES = 3.0


@dataclass(frozen=True)
class MarginLimits:
    """Bounds that limit the influence of outliers on training. Every line still gets a prediction.

    Training margins are clipped to [``lowest``, ``highest``], since a mistyped profit would
    otherwise dominate its product's margin; infinite limits disable clipping. Only lines priced
    above ``price_above`` are used for training. It must be at least 0, as a free line has no margin.
    """

    lowest: float = -1.0
    highest: float = 1.0
    price_above: float = 0.0


@dataclass(frozen=True)
class MarginModel:
    intercept: float
    discount_slope: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, lines_df: DataFrame, limits: MarginLimits = MarginLimits()
    ) -> MarginModel:
        """Fit the model on categorised lines, aggregated by product and ship mode in one scan."""
        min_margin = F.lit(limits.lowest)
        max_margin = F.lit(limits.highest)
        x = F.col("discount").cast("double")
        y = F.least(F.greatest(safe_divide("profit", "price"), min_margin), max_margin)
        terms = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y}
        sum_exprs = [F.sum(term).alias(name) for name, term in terms.items()]
        priced_df = lines_df.filter(F.col("price") > limits.price_above)
        stats_df = materialize(
            priced_df.groupBy(*CATEGORICAL_FEATURES).agg(*sum_exprs), "margin_cells"
        )

        means = stats_df.agg(
            *[safe_divide(F.sum(name), F.sum("n")).alias(name) for name in terms]
        ).first()
        if means.n is None:
            return cls(0.0, 0.0, {})
        variance = means.xx - means.x**2
        slope = (means.xy - means.x * means.y) / variance if variance > 1e-9 else 0.0
        intercept = means.y - slope * means.x

        residual = F.col("y") - intercept * F.col("n") - slope * F.col("x")
        effects = {}
        for feature in CATEGORICAL_FEATURES:
            effect = (F.sum(residual) / (F.sum("n") + _PRIOR_LINES)).alias(
                f"{feature}_effect"
            )
            effects_df = materialize(
                stats_df.groupBy(feature).agg(effect), "margin_effects"
            )
            effects[feature] = sized_lookup(effects_df, stored=True)
            stats_df = lookup_join(stats_df, effects[feature], feature)
            residual -= F.col("n") * F.col(f"{feature}_effect")
        return cls(intercept, slope, effects)

    def predict(self, lines_df: DataFrame) -> DataFrame:
        """Add a non-null ``expected_margin`` column. The ``profit`` column is not used."""
        margin = self.intercept + self.discount_slope * F.col("discount").cast("double")
        joined_df = lines_df
        for feature, effects_df in self.effects.items():
            joined_df = lookup_join(joined_df, effects_df, feature)
            margin += F.zeroifnull(f"{feature}_effect")
        return joined_df.select(*lines_df.columns, margin.alias("expected_margin"))


def estimate_profit(
    categorised: DataFrame, cutoff: date, limits: MarginLimits = MarginLimits()
) -> ModelResult:
    """Estimate profit where it is missing, and for a test set of known lines from ``cutoff`` on.

    The baseline applies the overall margin of the training set to every line.
    """
    lines_df = materialize(categorised.select(*_INPUT_COLUMNS), "lines")
    is_training = F.col("profit").isNotNull() & (F.col("order_date") < cutoff)
    train_df = lines_df.filter(is_training)
    overall_margin = (
        train_df.agg(safe_divide(F.sum("profit"), F.sum("price"))).first()[0] or 0.0
    )
    price = F.col("price").cast("double")
    estimates_df = (
        MarginModel.fit(train_df, limits)
        .predict(lines_df.filter(~is_training))
        .withColumn("estimated_profit", price * F.col("expected_margin"))
    )
    metrics_df = estimates_df.agg(
        F.avg(F.abs(F.col("estimated_profit") - F.col("profit"))).alias("model_error"),
        F.avg(F.abs(price * overall_margin - F.col("profit"))).alias("baseline_error"),
    )
    result_df = estimates_df.select(
        "row_id",
        F.when(F.col("profit").isNull(), "MISSING")
        .otherwise("TEST")
        .alias("line_role"),
        F.col("profit").alias("actual_profit"),
        "estimated_profit",
    )
    return ModelResult(result_df, metrics_df.first().asDict())


def score_loss_risk(
    categorised: DataFrame, cutoff: date, limits: MarginLimits = MarginLimits()
) -> ModelResult:
    """Predict the loss probability of each line from ``cutoff`` on, training on earlier lines."""
    lines_df = materialize(
        categorised.select(*_INPUT_COLUMNS, F.expr("profit < 0 AS is_loss")), "lines"
    )
    train_df = lines_df.filter(F.col("order_date") < cutoff)
    model = MarginModel.fit(train_df, limits)
    probability = _fit_loss_probability(model.predict(train_df)).alias(
        "loss_probability"
    )
    test_df = model.predict(lines_df.filter(F.col("order_date") >= cutoff))
    scored_df = materialize(
        test_df.select("row_id", "is_loss", probability), "loss_risk"
    )
    return ModelResult(scored_df, {"area_under_roc": _area_under_roc(scored_df)})


def _fit_loss_probability(predictions_df: DataFrame) -> Column:
    """Fit a logistic regression on finely binned expected margins and return the loss probability."""
    binned_df = predictions_df.selectExpr(
        "round(expected_margin, 3) AS margin", "double(is_loss) AS label"
    )
    histogram_df = materialize(
        binned_df.groupBy("margin", "label").count(), "margin_histogram"
    )
    base_rate = histogram_df.agg(
        safe_divide(F.sum(F.expr("label * count")), F.sum("count"))
    ).first()[0]
    if base_rate in (None, 0.0, 1.0):
        return F.lit(0.5 if base_rate is None else base_rate)
    features_df = histogram_df.withColumn(
        "features", array_to_vector(F.array("margin"))
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
        features_df
    )
    log_odds = model.intercept + float(model.coefficients[0]) * F.col("expected_margin")
    return 1 / (1 + F.exp(-log_odds))


def _area_under_roc(scored_df: DataFrame) -> float | None:
    if scored_df.select("is_loss").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="loss_probability", numBins=0
    )
    return evaluator.evaluate(
        scored_df.withColumn("label", F.col("is_loss").cast("double"))
    )
