"""Predict each listing's body style from the highest-confidence feature of its name.

The features are make and model (combined and separately) and the first words of the title. The model is a lookup
table of the most frequent style per feature value, so it supports any number of styles and names.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import has_text
from forecourt.models.store import (
    ModelStore,
    add_columns,
    is_held_out,
    with_best_feature_prediction,
)
from forecourt.quality.records import most_frequent_value
from forecourt.sources.scratch import materialize

_FALLBACK_FEATURE = "any"
_FEATURE_EXPRESSIONS = {
    "name": "concat(make, '|', model)",
    "model": "nullif(model, '')",
    "make": "nullif(make, '')",
    "title": "nullif(substring_index(title, ' ', 2), '')",
    _FALLBACK_FEATURE: "''",
}
# A feature's confidence is the share of its most frequent style, with this pseudocount added to the denominator.
_CONFIDENCE_SMOOTHING = 1


def build_feature_pipeline() -> PipelineModel:
    """Build a pipeline that adds each listing's features as the ``cues`` array column."""
    features_sql = ", ".join(
        f"concat('{name}:', {expression})"
        for name, expression in _FEATURE_EXPRESSIONS.items()
    )
    return PipelineModel([add_columns(cues=f"array_compact(array({features_sql}))")])


def fit_body_style_model(train_df: DataFrame) -> DataFrame:
    """Compute ``predicted_style`` and ``confidence`` for each feature (``cue``) of the labelled listings."""
    features = (
        build_feature_pipeline()
        .transform(train_df.filter(has_text("body_style")))
        .withColumn("cue", F.explode("cues"))
    )
    counts = features.groupBy("cue", "body_style").agg(F.count("*").alias("n"))
    confidence = (F.max("n") / (F.sum("n") + _CONFIDENCE_SMOOTHING)).alias("confidence")
    return counts.groupBy("cue").agg(
        confidence, most_frequent_value("body_style", "n").alias("predicted_style")
    )


def train_body_style_model(
    listings: DataFrame, model_dir: str, seed: int = 0
) -> DataFrame:
    """Train on the labelled listings with a 20% holdout, publish the model and classify every listing.

    The report compares holdout accuracy with a baseline that always predicts the most frequent training style.
    """
    is_test = is_held_out(has_text("body_style"), seed).alias("is_test")
    examples = materialize(
        listings.select("link", "title", "make", "model", "body_style", is_test),
        "style-examples",
    )
    feature_lookup = materialize(
        fit_body_style_model(examples.filter(~F.col("is_test"))), "style-cues"
    )
    features = (
        build_feature_pipeline()
        .transform(examples)
        .select("link", "body_style", "is_test", "cues")
    )
    scored = materialize(
        with_best_feature_prediction(features, feature_lookup), "style-scores"
    )
    baseline_style = (
        feature_lookup.filter(F.col("cue") == f"{_FALLBACK_FEATURE}:")
        .agg(F.max("predicted_style"))
        .first()[0]
    )
    report = scored.filter("is_test").agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("body_style") == F.col("predicted_style")).cast("int")).alias(
            "test_accuracy"
        ),
        F.avg((F.col("body_style") == F.lit(baseline_style)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    ModelStore(listings.sparkSession, model_dir).publish_model(
        build_feature_pipeline(), report, feature_lookup
    )
    return scored
