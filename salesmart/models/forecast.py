"""Forecast a year's monthly profit per category.

Order line counts are far less volatile than profit, so growth and seasonality are estimated from
counts across all categories. Each category's forecast is the expected total line count multiplied
by the recent ratio of that category's profit to the total line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import MONEY_TOTAL, money_sum, safe_divide
from salesmart.models.scored import ModelResult
from salesmart.storage.scratch import materialize

# Exponential decay factor applied to the weight for each year of age.
_DECAY = 0.5


def forecast_profit(
    categorised: DataFrame, year: int, growth_range: tuple[float, float] = (0.5, 1.5)
) -> ModelResult:
    """Return twelve monthly forecasts per category, fitted on prior years only, alongside actuals.

    Year-over-year growth is clamped to ``growth_range``, as more extreme values are assumed to
    reflect missing data. The baseline spreads the category's prior-year profit evenly across months.
    """
    monthly_totals = categorised.groupBy(
        "product_category",
        (year - F.col("order_year")).alias("age"),
        F.month("order_date").alias("month"),
    ).agg(F.count("*").alias("lines"), F.sum("profit").alias("profit"))
    monthly_totals = materialize(monthly_totals, "monthly_profit")
    # The lower bound prevents all weights from underflowing to zero when the history is very old.
    weight = F.greatest(F.pow(F.lit(_DECAY), "age"), F.lit(1e-30))
    history = monthly_totals.filter("age > 0").withColumn("weight", weight)

    volumes = _forecast_monthly_volumes(history, growth_range)
    weighted_lines = history.agg(F.sum(F.expr("weight * lines"))).first()[0]
    category_stats = history.groupBy("product_category").agg(
        safe_divide(F.sum(F.expr("weight * profit")), F.lit(weighted_lines)).alias(
            "per_line"
        ),
        (money_sum("profit", F.col("age") == 1).cast("double") / 12).alias("baseline"),
    )
    actuals = monthly_totals.filter("age = 0").select(
        "product_category", "month", "profit"
    )
    forecasts = (
        category_stats.select(
            "*", F.posexplode(F.lit(volumes)).alias("index", "volume")
        )
        .withColumn("month", F.col("index") + 1)
        .join(actuals, ["product_category", "month"], "left")
        .select(
            "product_category",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("forecast_month"),
            F.zeroifnull("profit").cast(MONEY_TOTAL).alias("actual_profit"),
            F.expr("per_line * volume AS forecast_profit"),
            "baseline",
        )
    )
    errors = forecasts.selectExpr(
        "sum(abs(forecast_profit - actual_profit)) AS model_error",
        "sum(abs(baseline - actual_profit)) AS baseline_error",
    )
    return ModelResult(forecasts.drop("baseline"), errors.first().asDict())


def _forecast_monthly_volumes(
    history: DataFrame, growth_range: tuple[float, float]
) -> list[float]:
    """Forecast each month's line count as a weighted average of its growth-adjusted history."""
    counts = history.groupBy("age", "month", "weight").agg(
        F.sum("lines").alias("lines")
    )
    prior_year_counts = counts.selectExpr("age - 1 AS age", "month", "lines AS earlier")
    growth = (
        counts.join(prior_year_counts, ["age", "month"])
        .agg(
            safe_divide(
                F.sum(F.expr("weight * lines")), F.sum(F.expr("weight * earlier"))
            )
        )
        .first()[0]
    )
    growth = min(max(growth or 1.0, growth_range[0]), growth_range[1])
    weighted_projection = F.pow(F.lit(_DECAY * growth), "age") * F.col("lines")
    volume_by_month = dict(
        counts.groupBy("month")
        .agg(F.sum(weighted_projection) / F.sum("weight"))
        .collect()
    )
    return [volume_by_month.get(month, 0.0) for month in range(1, 13)]
