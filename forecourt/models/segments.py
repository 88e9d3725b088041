"""Market segments: k-means on standardised log price, mileage and year."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.analytics.statistics import varies
from forecourt.models.store import ModelStore, add_columns
from forecourt.operators.listings import NUMERIC_COLUMNS, has_price_model_inputs
from forecourt.sources.scratch import materialize


def fit_segments(listings: DataFrame, k: int = 8, seed: int = 0) -> PipelineModel:
    """Fit a model that assigns a ``segment`` from 0 to ``k`` - 1, skipping listings missing price, mileage or year."""
    # Spark's k-means fails on fewer than two distinct points.
    if not any(listings.agg(*map(varies, NUMERIC_COLUMNS)).first()):
        return PipelineModel([add_columns(segment="0")])
    stages = [
        add_columns(log_price="ln(price_num)"),
        VectorAssembler(
            inputCols=["log_price", "km_num", "year_num"],
            outputCol="numbers",
            handleInvalid="skip",
        ),
        StandardScaler(inputCol="numbers", outputCol="point", withMean=True),
        KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=k,
            seed=seed,
            maxIter=60,
            tol=0.01,
        ),
    ]
    return Pipeline(stages=stages).fit(listings)


def train_market_segments(
    listings: DataFrame, model_dir: str, k: int = 8, seed: int = 0
) -> DataFrame:
    """Assign a segment to every listing with valid inputs, and publish the model with each segment's size and means."""
    examples = materialize(
        listings.filter(has_price_model_inputs()).select("link", *NUMERIC_COLUMNS),
        "segment-points",
    )
    model = fit_segments(examples, k, seed)
    segmented = model.transform(examples).select("link", *NUMERIC_COLUMNS, "segment")
    report = segmented.groupBy("segment").agg(
        F.count("*").alias("n_listings"),
        F.avg("price_num").alias("mean_price"),
        F.avg("km_num").alias("mean_km"),
        F.avg("year_num").alias("mean_year"),
    )
    ModelStore(listings.sparkSession, model_dir).publish_model(model, report)
    return segmented
