"""Predict whether a new listing will be delisted by the next crawl, using logistic regression on its relative price."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.price import CONDITION_FEATURES, MODEL_INPUTS, fit_price_model
from forecourt.models.store import ModelStore, add_columns
from forecourt.operators.joins import salted_lookup_join
from forecourt.operators.listings import with_numeric_columns
from forecourt.operators.quantiles import mean_ranks, value_counts
from forecourt.operators.runs import number_runs
from forecourt.records import LABELLED_FIELDS
from forecourt.sources.scratch import materialize

# Links first seen in the latest runs are right-censored: they have not had time to reappear.
CENSORED_RUNS = 2


def build_labelled_dataset(feed: DataFrame, test_runs: int = 7) -> DataFrame:
    """Return the earliest record of each link that first appeared after the initial run and has a known outcome.

    ``left_quickly`` is true if the link appears in only one run, and ``is_test`` if it first appeared in the last
    ``test_runs`` runs.
    """
    first_record = F.min(F.struct("run_id", "row_id", "price", *LABELLED_FIELDS))
    links = feed.groupBy("link").agg(
        first_record.alias("first"),
        (F.min("run_id") == F.max("run_id")).alias("left_quickly"),
    )
    remaining_runs = F.col("n_runs") - F.col("run_number")
    return (
        with_numeric_columns(links.select("*", "first.*"))
        .join(number_runs(feed), "run_id")
        .filter((F.col("run_number") > 1) & (remaining_runs >= CENSORED_RUNS))
        .select(
            "link",
            *MODEL_INPUTS,
            "left_quickly",
            (remaining_runs < test_runs).alias("is_test"),
        )
    )


def fit_quick_exit_model(
    train_df: DataFrame, outlier_threshold: float = 0.7
) -> PipelineModel:
    """Fit a model for ``exit_probability`` on all links. The pipeline includes a price model to estimate fair prices.

    A log price more than ``outlier_threshold`` from the estimate indicates a placeholder or typo rather than a
    bargain, so its influence decays smoothly to zero.
    """
    n_links, n_positive = train_df.agg(F.count("*"), F.count_if("left_quickly")).first()
    if n_positive in (0, n_links):
        return PipelineModel(
            [add_columns(exit_probability=f"{(n_positive + 1) / (n_links + 2)}D")]
        )
    stages = [
        *fit_price_model(train_df).stages,
        add_columns(log_gap="zeroifnull(ln(price_num) - ln(predicted_price))"),
        add_columns(
            price_gap=f"log_gap / (1 + pow(log_gap / {outlier_threshold}D, 4))"
        ),
        VectorAssembler(
            inputCols=["price_gap", *CONDITION_FEATURES], outputCol="features"
        ),
        GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-4, predictionCol="exit_probability"
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("left_quickly").cast("double"))
    )


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Compute the exact ``auc`` of the training and test sets from probability ranks. Ties count as one half."""
    ranks = mean_ranks(
        value_counts(scored, ["is_test"], "exit_probability"), ["is_test"]
    )
    ranked = salted_lookup_join(
        scored,
        ranks.withColumnRenamed("value", "exit_probability"),
        ["is_test", "exit_probability"],
    )
    n_positive = F.count_if("left_quickly")
    n_negative = F.count_if(~F.col("left_quickly"))
    mean_positive_rank = F.avg(F.when(F.col("left_quickly"), F.col("rank")))
    return ranked.groupBy("is_test").agg(
        F.count("*").alias("n_links"),
        F.try_divide(mean_positive_rank - (n_positive + 1) / 2, n_negative).alias(
            "auc"
        ),
    )


def train_quick_exit_model(
    feed: DataFrame, model_dir: str, test_runs: int = 7
) -> DataFrame:
    """Train on new links from earlier runs, publish the model with its AUC report, and score every labelled link."""
    examples = materialize(build_labelled_dataset(feed, test_runs), "exit-examples")
    model = fit_quick_exit_model(examples.filter(~F.col("is_test")))
    scored = materialize(
        model.transform(examples).select(
            "link", "left_quickly", "is_test", "exit_probability"
        ),
        "exit-scores",
    )
    ModelStore(feed.sparkSession, model_dir).publish_model(
        model, area_under_roc(scored)
    )
    return scored
