"""Shared linear model utilities: feature hashing, fitting that handles empty input, and storage."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any, TypeVar

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, lit

from tallyhouse.schema import TableSpec
from tallyhouse.sources.store import TableStore

logger = logging.getLogger(__name__)

# A fixed number of hash buckets keeps the model size independent of feature cardinality.
NUM_FEATURES = 1024
_PRIOR_WEIGHT = 1e-6
_MODEL_SPEC = TableSpec("model", fields=(), key=())

Fitted = TypeVar("Fitted", bound=Model)


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add a hashed ``features`` vector. Strings are categorical, numbers continuous, nulls 0."""
    input_columns = {f"input_{name}": value for name, value in features.items()}
    hasher = FeatureHasher(
        numFeatures=NUM_FEATURES, inputCols=list(input_columns), outputCol="features"
    )
    return hasher.transform(df.withColumns(input_columns)).drop(*input_columns)


def fit(
    estimator: Estimator, examples: DataFrame, label_column: str, prior: Sequence[float]
) -> Model:
    """Fit the estimator on the ``features`` and ``label_column`` of the examples.

    The ``prior`` labels are added as synthetic rows with negligible weight. They determine the
    model only when there is no training data, in which case Spark's estimators would raise.
    """
    observed_rows = examples.select(
        col(label_column).cast("double"), "features", lit(1.0)
    )
    prior_rows = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(prior))),
        array_to_vector(array_repeat(lit(0.0), NUM_FEATURES)),
        lit(_PRIOR_WEIGHT),
    )
    training_data = observed_rows.union(prior_rows).toDF("label", "features", "weight")
    return estimator.setWeightCol("weight").fit(training_data)


class ModelStore:
    """Versioned storage for a single model under ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._store = TableStore(spark, root, name)
        self._draft = None

    @property
    def quality(self) -> dict[str, Any]:
        """Evaluation metrics of the published model."""
        return self._store.note

    def save(self, model: Fitted) -> Fitted:
        """Save a model and return a reloaded copy, so that evaluation uses the persisted model."""
        self._draft = self._store.new_folder("model")
        model.save(self._store.path(self._draft))
        return type(model).load(self._store.path(self._draft))

    def publish(self, metrics: Mapping[str, Any]) -> None:
        """Commit the most recently saved model and its metrics as the current version."""
        self._store.commit(replace={_MODEL_SPEC: [self._draft]}, note=metrics)
        logger.info("published the model in %s: %s", self._store.root, metrics)

    def load(self, model_type: type[Fitted]) -> Fitted:
        """Load the published model."""
        if _MODEL_SPEC not in self._store:
            raise FileNotFoundError(
                f"no model has been published in {self._store.root}"
            )
        return model_type.load(self._store.path(*self._store.folders(_MODEL_SPEC)))
