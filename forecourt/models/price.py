"""Estimate a fair asking price for each listing with robust ridge regression of log price on the car's features.

Categorical features are hashed, so the model size is fixed regardless of their cardinality, and unseen values
contribute nothing to the prediction.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.models.store import ModelStore, add_columns, is_held_out
from forecourt.operators.listings import NUMERIC_COLUMNS, PLAUSIBLE_YEARS
from forecourt.records import CATEGORY_FIELDS
from forecourt.sources.scratch import materialize

MODEL_INPUTS = (*CATEGORY_FIELDS, *NUMERIC_COLUMNS)

# Clamp the exponent so that the result is a finite, positive double.
_CLAMPED_PRICE_EXPR = "exp(greatest(-700D, least(700D, log_estimate)))"
_HAS_YEAR = "coalesce(year_num BETWEEN {} AND {}, false)".format(*PLAUSIBLE_YEARS)
# SQL expressions for age and mileage. The log transform limits the effect of extreme mileage outliers.
CONDITION_FEATURES = {
    "decades": f"if({_HAS_YEAR}, (year_num - 2015) / 10, 0)",
    "mileage": "log1p(coalesce(km_num, 0) / 100000)",
}
_DERIVED_FEATURES = {
    "make_and_model": "concat(make, '|', model)",
    **CONDITION_FEATURES,
    "has_year": _HAS_YEAR,
    "has_mileage": "km_num IS NOT NULL",
}


def fit_price_model(
    train_df: DataFrame, loss_scales: Sequence[float] = (1.5, 0.3)
) -> PipelineModel:
    """Fit a model for ``predicted_price`` on listings with a positive price. Predictions are null if there are none.

    Cauchy loss keeps placeholders and prices given in thousands from distorting the fit. It is minimised by
    iteratively reweighted least squares (IRLS), starting from the median, with one iteration per entry in
    ``loss_scales``. Each scale is the log-price residual at which a row's weight is halved.
    """
    labelled = train_df.filter(F.col("price_num") > 0).withColumn(
        "log_price", F.log("price_num")
    )
    if not (median := labelled.approxQuantile("log_price", [0.5], 0.001)):
        return PipelineModel(
            [add_columns(**CONDITION_FEATURES, predicted_price="double(NULL)")]
        )

    input_columns = [
        *(field for field in CATEGORY_FIELDS if field != "model"),
        *_DERIVED_FEATURES,
    ]
    feature_stages = [
        add_columns(**_DERIVED_FEATURES),
        FeatureHasher(
            inputCols=input_columns, outputCol="price_features", numFeatures=2**16
        ),
    ]
    regression = LinearRegression(
        featuresCol="price_features",
        labelCol="log_price",
        weightCol="weight",
        predictionCol="log_estimate",
        regParam=0.005,
        maxIter=30,
        tol=1e-4,
    )
    examples = PipelineModel(feature_stages).transform(labelled)
    predictions = examples.withColumn("log_estimate", F.lit(median[0]))
    for scale in loss_scales:
        residual = (F.col("log_price") - F.col("log_estimate")) / scale
        model = regression.fit(
            predictions.withColumn("weight", 1 / (1 + residual * residual)).drop(
                "log_estimate"
            )
        )
        predictions = model.transform(examples)
    return PipelineModel(
        [*feature_stages, model, add_columns(predicted_price=_CLAMPED_PRICE_EXPR)]
    )


def train_price_model(listings: DataFrame, model_dir: str, seed: int = 0) -> DataFrame:
    """Train on the priced listings with a 20% holdout, publish the model and predict a price for every listing.

    The report compares median relative error on the holdout with a baseline that always predicts the training median.
    """
    price = F.col("price_num")
    examples = materialize(
        listings.select(
            "link", *MODEL_INPUTS, is_held_out(price > 0, seed).alias("is_test")
        ),
        "price-examples",
    )
    train_df = examples.filter(~F.col("is_test") & (price > 0))
    model = fit_price_model(train_df)
    scored = model.transform(examples).select(
        "link", "price_num", "is_test", "predicted_price"
    )

    def median_relative_error(prediction_column: str) -> Column:
        return F.percentile_approx(F.abs(F.col(prediction_column) - price) / price, 0.5)

    test_df = scored.filter("is_test").withColumn(
        "guess", train_df.agg(F.percentile_approx(price, 0.5)).scalar()
    )
    report = test_df.agg(
        F.count("*").alias("n_test"),
        median_relative_error("predicted_price").alias("test_error"),
        median_relative_error("guess").alias("baseline_error"),
    )
    ModelStore(listings.sparkSession, model_dir).publish_model(model, report)
    return scored
