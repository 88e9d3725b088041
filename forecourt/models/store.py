"""Helpers for train/test splitting and for publishing models with their evaluation reports."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sampling import uniform_hash
from forecourt.operators.joins import salted_lookup_join
from forecourt.sources.folders import AtomicFolder
from forecourt.sources.stores import Releases

TEST_SHARE = 0.2


def is_held_out(is_labelled: Column, seed: int) -> Column:
    """Flag a random fraction of labelled listings as the test set. The split is deterministic for a given seed."""
    return is_labelled.eqNullSafe(True) & (uniform_hash("link", seed) < TEST_SHARE)


def add_columns(**expressions: str) -> SQLTransformer:
    """Build a pipeline stage that adds columns from SQL expressions, so feature logic is saved with the model."""
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def with_best_feature_prediction(
    listings: DataFrame, feature_lookup: DataFrame
) -> DataFrame:
    """Replace each listing's ``cues`` with the prediction of its highest-confidence feature.

    The prediction is the last column of ``feature_lookup``.
    """
    prediction_column = feature_lookup.columns[-1]
    candidates = salted_lookup_join(
        listings.select("link", F.explode("cues").alias("cue")), feature_lookup, ["cue"]
    )
    best_predictions = candidates.groupBy("link").agg(
        F.max(F.struct("confidence", prediction_column))[prediction_column].alias(
            prediction_column
        )
    )
    return listings.join(best_predictions, "link", "left").select(
        *listings.drop("cues").columns, prediction_column
    )


class ModelStore(Releases):
    """Versioned model store that scores with the latest release.

    Each training run publishes a ``model``, a ``report`` and optionally a feature lookup table (``cues``).
    """

    def publish_model(
        self,
        model: PipelineModel,
        report: DataFrame,
        feature_lookup: DataFrame | None = None,
    ) -> None:
        """Save a model and its report as the latest release."""
        with self.publishing() as release:
            model.save(f"{release}/model")
            report.write.parquet(f"{release}/report")
            if feature_lookup is not None:
                feature_lookup.write.parquet(f"{release}/cues")

    def score(self, listings: DataFrame) -> DataFrame:
        """Append the model's prediction to typed listings: the last column added by its pipeline or feature lookup."""
        scored = PipelineModel.load(f"{self.latest()}/model").transform(listings)
        if "cues" in AtomicFolder(self.spark, self.latest()):
            scored = with_best_feature_prediction(scored, self.read("cues"))
        return scored.select(*listings.columns, scored.columns[-1])
