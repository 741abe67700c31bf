"""K-means segmentation of web sessions by browsing behaviour."""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    stddev_pop,
    when,
)

from tallyhouse.models.browsing import BROWSING_MEASURES, log_transform_measure
from tallyhouse.sources.scratch import materialize, resolve_output_root
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables

MODEL_NAME = "session_segments"


@dataclass(frozen=True)
class Segments:
    """Cluster centres, with the mean and scale used to standardise each log-transformed measure."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def learn(
        cls, measures: DataFrame, num_segments: int = 4, seed: int = 1
    ) -> "Segments":
        """Fit up to ``num_segments`` clusters to the output of :func:`log_transform_measures`."""
        stats = measures.agg(
            *(
                array(*map(statistic, BROWSING_MEASURES))
                for statistic in (avg, _inverse_stddev)
            )
        )
        means, scales = stats.first()
        if not any(scales):
            # All measures have zero variance, so return a single segment centred at the origin.
            return cls(means=scales, scales=scales, centres=[scales])
        features = array_to_vector(array(*BROWSING_MEASURES)).alias("features")
        training_df = _standardise(measures, means, scales).select(features)
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(
            training_df
        )
        return cls(
            means, scales, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Segments":
        """Load the latest model saved under ``root``, for scoring new sessions."""
        return cls(**TableStore(spark, root, MODEL_NAME).note)

    def save(self, spark: SparkSession, root: str) -> None:
        TableStore(spark, root, MODEL_NAME).commit(note=asdict(self))

    def assign(self, measures: DataFrame) -> DataFrame:
        """Assign each row from :func:`log_transform_measures` to the nearest ``segment``."""
        features = [col(name) for name in BROWSING_MEASURES]

        def squared_distance(centre: list[float]) -> Column:
            diffs = [
                feature - coord for feature, coord in zip(features, centre, strict=True)
            ]
            return sum(diff * diff for diff in diffs)

        nearest_segment = array_position("distances", array_min("distances")) - 1
        return (
            _standardise(measures, self.means, self.scales)
            .withColumn("distances", array(*map(squared_distance, self.centres)))
            .select("event_id", nearest_segment.cast("int").alias("segment"))
        )


def log_transform_measures(sessions: DataFrame) -> DataFrame:
    """Apply ``ln(1 + x)`` to the nine browsing measures, dropping sessions where any is invalid."""
    log_cols = (log_transform_measure(name).alias(name) for name in BROWSING_MEASURES)
    return sessions.select("event_id", *log_cols).dropna()


def _inverse_stddev(name: str) -> Column:
    return when(F.min(name) < F.max(name), 1 / stddev_pop(name)).otherwise(0.0)


def _standardise(
    measures: DataFrame, means: list[float], scales: list[float]
) -> DataFrame:
    stats = zip(BROWSING_MEASURES, means, scales, strict=True)
    return measures.withColumns(
        {name: (col(name) - mean) * scale for name, mean, scale in stats}
    )


def session_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster web sessions into four segments and save the model for scoring new sessions."""
    measures = log_transform_measures(Tables(spark, data_dir).sessions)
    model = Segments.learn(measures)
    model.save(spark, resolve_output_root(spark, output_dir))
    assignments = materialize(model.assign(measures))
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("segment_size"))
    with_sizes = assignments.join(broadcast(segment_sizes), "segment")
    return with_sizes.select("event_id", "segment", "segment_size")
