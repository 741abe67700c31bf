"""Language identification by selecting the character model with the lowest cross-entropy."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.batches import (
    map_texts,
    slices_by_bytes,
    sanitize_text,
    to_struct_array,
)
from tallyhouse.llm.frames import Workspace, bounded_sample
from tallyhouse.llm.kneser_ney import CharacterGrams, CharacterModel, cross_entropies
from tallyhouse.llm.spilled_models import estimate_spilled

UNDETERMINED = "und"
ORDER = 4
MAX_GRAMS = 1_000_000
CALIBRATION_ROWS = 5_000
REJECTION_RATE = 0.01

_BATCH_BYTES = 2 << 20
_COUNT_COLUMNS = ("count", "unless_aside")
_MAX_HOLDOUT_FRACTION = 0.2
# Above roughly this many symbols, cross-entropy varies more with topic than with text length.
_SATURATION_SYMBOLS = 500
_PREDICTION_SCHEMA = (
    "language string, best string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class Calibration:
    """Calibration parameters fitted on the cross-entropies of holdout texts.

    Attributes:
        sharpness: inverse temperature that converts cross-entropy differences between languages
            into probabilities, chosen to minimize log loss.
        usual: each language's median cross-entropy under its own model; infinite if it had no
            holdout texts.
        oddities: each text's length-adjusted residual from that median, in ascending order.
    """

    sharpness: float
    usual: np.ndarray
    oddities: np.ndarray

    @classmethod
    def fit(
        cls, entropies: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        medians = np.full(entropies.shape[1], np.inf)
        if not len(labels):
            return cls(1.0, medians, np.empty(0))
        label_entropies = entropies[np.arange(len(labels)), labels]
        for language in np.unique(labels):
            medians[language] = np.median(label_entropies[labels == language])

        # As in Platt scaling, smooth the targets to allow for one more error than was observed.
        smoothing = 1 / (len(labels) + 2)
        targets = np.eye(len(medians))[labels] * (1 - smoothing) + smoothing / len(
            medians
        )
        sharpness = min(
            np.geomspace(0.01, 100, 81),
            key=lambda candidate: -(
                targets * _log_posteriors(entropies, lengths, candidate)
            ).sum(),
        )
        return cls(
            sharpness,
            medians,
            np.sort((label_entropies - medians[labels]) * _confidence_weight(lengths)),
        )

    def typicality(
        self, best_index: np.ndarray, entropy: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the empirical p-value: the fraction of holdout texts with equal or worse fit."""
        residual = (entropy - self.usual[best_index]) * _confidence_weight(lengths)
        return 1 - np.searchsorted(self.oddities, residual) / (len(self.oddities) + 1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Calibrated classifier with one character model per language, in alphabetical order."""

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    calibration: Calibration

    def predict(
        self, text: Column | str, rejection_rate: float = REJECTION_RATE
    ) -> Column:
        """Return a prediction struct computed from the full text, independently of other rows.

        - ``best``: the language with the lowest ``cross_entropy``, in bits per symbol; ties are
          broken alphabetically.
        - ``score``: the calibrated probability that ``best`` is correct among the known languages.
        - ``rejected``: whether the text fits even the best language too poorly. About
          ``rejection_rate`` of in-distribution texts are rejected, or none if the calibration set
          was too small.
        - ``language``: ``best``, or ``und`` if the text is rejected.

        If the text is null or has no letters, or no languages are known, ``best`` is also ``und``,
        the score is 0 and the cross-entropy is null.
        """
        predict_batch = partial(self._predict_batch, rejection_rate=rejection_rate)
        return map_texts(text, lambda: predict_batch, _PREDICTION_SCHEMA, _BATCH_BYTES)

    def _predict_batch(self, texts: pa.Array, rejection_rate: float) -> pa.Array:
        best_index, (score, entropy, p_value) = np.full(len(texts), -1), np.zeros(
            (3, len(texts))
        )
        if self.models:
            row_indices, entropies, lengths = _score_texts(self.models, texts)
            best_index[row_indices], entropy[row_indices] = entropies.argmin(
                axis=1
            ), entropies.min(axis=1)
            posteriors = np.exp(
                _log_posteriors(entropies, lengths, self.calibration.sharpness)
            )
            score[row_indices] = posteriors.max(axis=1)
            p_value[row_indices] = self.calibration.typicality(
                best_index[row_indices], entropy[row_indices], lengths
            )
        rejected = (best_index < 0) | (p_value <= rejection_rate)
        language_names = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(
            language=language_names.take(np.where(rejected, 0, best_index + 1)),
            best=language_names.take(best_index + 1),
            score=score,
            cross_entropy=pa.array(entropy, mask=best_index < 0),
            rejected=rejected,
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = ORDER,
    max_grams: int = MAX_GRAMS,
    calibration_rows: int = CALIBRATION_ROWS,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Count the character n-grams of all documents by language, and estimate a model for each.

    Rows with a null language or no letters do not contribute to training, so empty input gives an
    identifier with no languages. Duplicate rows are counted each time; other columns are ignored.

    Args:
        order: the length of the n-grams.
        max_grams: maximum number of n-grams per order held in memory across all models. It never
            affects results. Larger models are estimated in Spark and spill the rest to files, so
            the identifier is then only valid for the lifetime of the Spark application.
        calibration_rows: maximum number of texts used to calibrate scores and rejection. They are
            held out by hash, along with their duplicates, and scored by models fit without them.
    """
    language = col(language_column).cast("string").alias("language")
    labelled_docs = docs.select(language, sanitize_text(text_column).alias("text"))
    labelled_docs = labelled_docs.filter(isnotnull("language"))
    holdout_fraction = min(
        calibration_rows / max(labelled_docs.count(), 1), _MAX_HOLDOUT_FRACTION
    )
    is_holdout = pmod(xxhash64("text"), lit(1 << 40)) < holdout_fraction * (1 << 40)
    labelled_docs = labelled_docs.withColumn("is_aside", is_holdout)

    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.materialize(_count_grams(labelled_docs, order))
        vocab_sizes = dict(counts.groupBy("language").count().collect())
        languages = sorted(vocab_sizes)
        if sum(vocab_sizes.values()) <= max_grams:
            all_models = _estimate_on_driver(counts.toArrow(), languages, order)
        else:
            model_counts = _counts_by_model(counts, languages)
            max_in_memory = max_grams // len(languages)
            all_models = estimate_spilled(
                workspace, model_counts, 2 * len(languages), order, max_in_memory
            )
        models = all_models[::2]
        calibration_models = all_models[1::2]
        holdout_docs = labelled_docs.filter(
            col("is_aside") & col("language").isin(languages)
        )
        calibration = _calibrate(
            workspace, holdout_docs, languages, calibration_models, calibration_rows
        )
    return LanguageIdentifier(languages, models, calibration)


def _count_grams(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, both including and excluding the holdout texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            groups = indexed_table.group_by(["language", "is_aside"], use_threads=False)
            for group in groups.aggregate([("row", "list")]).to_pylist():
                texts = batch["text"].take(group.pop("row_list"))
                for chunk in slices_by_bytes(texts, _BATCH_BYTES):
                    grams = CharacterGrams.of(texts[chunk], order)
                    counts = np.bincount(grams.per_text.values)
                    gram_lists = Ragged.from_matrix(grams.distinct.view(np.int32))
                    key_columns = {
                        name: pa.repeat(value, len(counts))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(
                        {**key_columns, "gram": gram_lists.to_arrow(), "count": counts}
                    )

    schema = "language string, is_aside boolean, gram array<int>, count bigint"
    train_count = when(col("is_aside"), 0).otherwise(col("count"))
    return (
        labelled_docs.mapInArrow(count_batches, schema)
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"), F.sum(train_count).alias("unless_aside"))
    )


def _counts_by_model(counts: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Unpivot the positive counts by ``model`` index, numbered by language, then count column."""
    base_index = 2 * (array_position(lit(list(languages)), col("language")) - 1)
    exploded_counts = posexplode(array(*_COUNT_COLUMNS)).alias("variant", "count")
    return (
        counts.select(base_index.alias("first"), "gram", exploded_counts)
        .filter(col("count") > 0)
        .select((col("first") + col("variant")).alias("model"), "gram", "count")
    )


def _estimate_on_driver(
    counts: pa.Table, languages: Sequence[str], order: int
) -> list[CharacterModel]:
    """Estimate one model per language and count column, ordered by language."""
    by_language = (counts.filter(pc.field("language") == name) for name in languages)
    return [
        _estimate_model(table, column, order)
        for table in by_language
        for column in _COUNT_COLUMNS
    ]


def _estimate_model(counts: pa.Table, count_column: str, order: int) -> CharacterModel:
    observed = counts.filter(pc.field(count_column) > 0)
    grams = observed["gram"].combine_chunks().flatten().to_numpy().view(np.uint32)
    return CharacterModel.estimate(
        grams.reshape(-1, order), observed[count_column].to_numpy()
    )


def _calibrate(
    workspace: Workspace,
    holdout_docs: DataFrame,
    languages: Sequence[str],
    models: Sequence[CharacterModel],
    max_rows: int,
) -> Calibration:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_bytes(batch["text"], _BATCH_BYTES):
                row_indices, entropies, lengths = _score_texts(
                    models, batch["text"][chunk]
                )
                labels = pc.index_in(
                    batch["language"][chunk].take(row_indices), pa.array(languages)
                )
                entropy_lists = Ragged.from_matrix(entropies).to_arrow()
                yield pa.record_batch(
                    {"entropies": entropy_lists, "symbols": lengths, "truth": labels}
                )

    schema = "entropies array<double>, symbols bigint, truth int"
    scored_docs = workspace.materialize(holdout_docs.mapInArrow(score_batches, schema))
    sample = bounded_sample(scored_docs, max_rows).toArrow()
    entropies = sample["entropies"].combine_chunks().flatten().to_numpy()
    entropies = entropies.reshape(len(sample), len(models))
    return Calibration.fit(
        entropies, sample["symbols"].to_numpy(), sample["truth"].to_numpy()
    )


def _score_texts(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, cross-entropies and symbol counts of texts that contain a letter."""
    grams = CharacterGrams.of(texts, len(models[0].masses))
    row_indices = np.flatnonzero(grams.has_letter)
    return (
        row_indices,
        cross_entropies(models, grams)[row_indices],
        grams.per_text.lengths[row_indices],
    )


def _confidence_weight(lengths: np.ndarray) -> np.ndarray:
    """Return weights inversely proportional to the standard deviation of a text's cross-entropy."""
    return (1 / lengths + 1 / _SATURATION_SYMBOLS) ** -0.5


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = -sharpness * _confidence_weight(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
