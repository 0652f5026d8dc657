"""Suggest product categories from names and prices with naive Bayes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.models.scored import ModelResult
from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize

# Additive smoothing: the pseudocount for every (feature, category) pair.
_SMOOTHING = 0.1


def suggest_categories(products: DataFrame, held_out: Column) -> ModelResult:
    """Predict categories for products that are ``held_out`` or have a missing or conflicting one.

    The baseline always predicts the most frequent category in the training set.
    """
    label = F.when(
        (F.col("category") != "") & ~F.col("category_conflict_flag"), F.col("category")
    )
    role = F.when(label.isNull(), "OPEN").when(held_out, "TEST").otherwise("TRAIN")
    featurized = products.select("product_id", role, label, _extract_features()).toDF(
        "product_id", "product_role", "known_category", "clues"
    )
    featurized = materialize(featurized, "product_clues")
    is_training = F.col("product_role") == "TRAIN"
    training_df = featurized.filter(is_training).withColumnRenamed(
        "known_category", "category"
    )
    inference_df = featurized.filter(~is_training)

    majority_class = (
        training_df.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .first()
    )
    fallback = F.lit(majority_class and majority_class.category).cast("string")
    predictions = inference_df.join(
        _predict_category(training_df, inference_df), "product_id", "left"
    ).select(
        "product_id",
        "product_role",
        "known_category",
        F.coalesce("category", fallback).alias("suggested_category"),
    )
    predictions = materialize(predictions, "suggestions")
    metrics = predictions.filter("product_role = 'TEST'").agg(
        F.avg(F.expr("int(known_category = suggested_category)")).alias("accuracy"),
        F.avg((F.col("known_category") == fallback).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return ModelResult(predictions, metrics.first().asDict())


def _extract_features() -> Column:
    """Return the distinct words of the full product name and the log2 bucket of each price."""
    name = F.lower(F.concat_ws("", "canonical_product_name"))
    words = F.regexp_extract_all(name, F.lit(r"(\p{L}{2,})"))
    price_buckets = [
        F.concat(F.lit("price:"), F.floor(F.log2(price_col)).cast("string"))
        for price_col in ("min_unit_price", "max_unit_price")
    ]
    return F.array_distinct(F.concat(words, F.array_compact(F.array(*price_buckets))))


def _predict_category(training_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Return each product's highest-scoring category among those that share a feature with it.

    Counts stay in DataFrames and only observed (feature, category) pairs are joined. A product's
    remaining features all contribute the same smoothed term, so they are added in one step.
    """
    occurrences = training_df.select("category", F.explode("clues").alias("clue"))
    counts = materialize(occurrences.groupBy("clue", "category").count(), "clue_counts")
    vocabulary = counts.select("clue").distinct()
    smoothed_total = F.sum(F.array_size("clues")) + _SMOOTHING * (
        vocabulary.count() + 1
    )
    category_stats = training_df.groupBy("category").agg(
        F.ln(F.count("*")).alias("prior"),
        F.ln(_SMOOTHING / smoothed_total).alias("unseen"),
    )

    features = inference_df.select("product_id", F.explode("clues").alias("clue"))
    in_vocab_counts = (
        lookup_join(features, vocabulary, "clue", "left_semi")
        .groupBy("product_id")
        .count()
    )
    feature_scores = (
        lookup_join(features, counts, "clue", "inner")
        .groupBy("product_id", "category")
        .agg(F.sum(F.log1p(F.col("count") / _SMOOTHING)).alias("support"))
    )
    score = F.round(F.expr("prior + count * unseen + support"), 9).alias("score")
    return (
        lookup_join(
            feature_scores.join(in_vocab_counts, "product_id"),
            category_stats,
            "category",
            "inner",
        )
        .groupBy("product_id")
        .agg(F.max(F.struct(score, "category"))["category"].alias("category"))
    )
