"""Score document quality with boosted trees trained on text statistics."""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col

from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.boosted_trees import BoostingParams, Forest, fit_forest
from tallyhouse.llm.frames import Workspace, bounded_sample
from tallyhouse.llm.text_statistics import text_statistics

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """Binary document quality classifier that uses only text features."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        params: BoostingParams | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> "QualityClassifier":
        """Train on documents joined by id to ``labels``, where 1 is high quality and 0 is low.

        Other labels and null ids are ignored. Conflicting labels for an id are averaged, and
        duplicate documents count once. With no training data, every text scores 0.5.

        Args:
            max_rows: maximum number of training documents, sampled by hash. Their labels are
                broadcast and their features collected; no text is shuffled.
        """
        doc_id = col(id_column).alias("id")
        label = col(label_column).cast("double")
        docs = docs.select(doc_id, col(text_column).alias("text"))
        targets = (
            labels.filter(label.isin(0, 1))
            .groupBy(doc_id)
            .agg(avg(label).alias("label"))
        )
        with Workspace(docs.sparkSession) as workspace:
            targets = workspace.materialize(
                targets.join(docs.select("id").distinct(), "id")
            )
            labelled = docs.join(broadcast(bounded_sample(targets, max_rows)), "id")
            features = map_texts(
                "text", lambda: _extract_feature_lists, "array<float>"
            ).alias("features")
            examples = workspace.materialize(labelled.select("id", "label", features))
            # One id can match many texts, so apply the row limit again after the join.
            sample = bounded_sample(examples, max_rows).toArrow()
        values = sample["features"].combine_chunks().flatten().to_numpy()
        feature_matrix = values.reshape(len(sample), len(values) // max(len(sample), 1))
        return cls(
            fit_forest(
                feature_matrix, sample["label"].to_numpy(), params or BoostingParams()
            )
        )

    def score(self, text: Column | str) -> Column:
        """Predict the probability that the full text is high quality. Null is scored as empty."""
        forest = self.forest

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(forest.probabilities(_extract_features(texts)))

        return map_texts(text, lambda: score_batch, "double")

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``. Rows are scored independently."""
        return docs.filter(self.score(text_column) >= min_score)

    def to_json(self) -> str:
        return json.dumps(asdict(self.forest), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, model_json: str) -> "QualityClassifier":
        fields = json.loads(model_json)
        bias = fields.pop("bias")
        return cls(
            Forest(bias=bias, **{name: np.array(rows) for name, rows in fields.items()})
        )


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return Ragged.from_matrix(_extract_features(texts)).to_arrow()
