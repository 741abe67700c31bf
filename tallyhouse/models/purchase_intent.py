"""Predict the probability that a web session ends in a purchase, using logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, substring, upper, when

from tallyhouse.functions.text import parse_flag
from tallyhouse.models.browsing import BROWSING_MEASURES, log_transform_measure
from tallyhouse.models.linear import ModelStore, fit, with_features
from tallyhouse.sources.scratch import materialize, resolve_output_root
from tallyhouse.sources.tables import Tables

MODEL_NAME = "purchase_intent_model"

# Sessions whose ID starts with one of these digits (about 25%) are held out for testing.
TEST_HASH_DIGITS = ("0", "1", "2", "3")

_CATEGORICAL_COLUMNS = (
    "visit_month",
    "operating_systems",
    "browser",
    "region_code",
    "traffic_type",
    "visitor_type",
    "weekend",
)


def _with_session_features(sessions: DataFrame) -> DataFrame:
    features = {
        name: log_transform_measure(name)
        for name in (*BROWSING_MEASURES, "special_day")
    }
    features |= {name: upper(col(name).cast("string")) for name in _CATEGORICAL_COLUMNS}
    features["saw_valued_page"] = (col("page_values") > 0).cast("string")
    return with_features(sessions, features)


def train(sessions: DataFrame) -> LogisticRegressionModel:
    """Train the model on sessions with a known outcome."""
    labelled = sessions.withColumn("label", parse_flag("revenue")).dropna(
        subset="label"
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.02, maxIter=30, tol=1e-4
    )
    return fit(estimator, _with_session_features(labelled), "label", prior=[0.0, 1.0])


def score(model: LogisticRegressionModel, sessions: DataFrame) -> DataFrame:
    """Add each session's ``probability`` of ending in a purchase."""
    scored = model.transform(_with_session_features(sessions))
    return scored.select(
        *sessions.columns, vector_to_array("probability")[1].alias("probability")
    )


def load(spark: SparkSession, root: str) -> LogisticRegressionModel:
    """Load the model saved under ``root`` by :func:`purchase_intent_model` to score sessions."""
    return ModelStore(spark, root, MODEL_NAME).load(LogisticRegressionModel)


def purchase_intent_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on about 75% of the sessions, then score all sessions.

    The model is saved with its area under the ROC curve (AUC) on the held-out sessions.
    """
    is_test = substring("event_id", 1, 1).isin(*TEST_HASH_DIGITS)
    sessions = Tables(spark, data_dir).sessions
    model_store = ModelStore(spark, resolve_output_root(spark, output_dir), MODEL_NAME)
    model = model_store.save(train(sessions.filter(~is_test)))
    scores = materialize(
        score(model, sessions).select(
            "event_id",
            when(is_test, "test").otherwise("train").alias("split"),
            parse_flag("revenue").alias("label"),
            "probability",
        )
    )
    test_scores = scores.filter((col("split") == "test") & col("label").isNotNull())
    test_count, purchase_count = test_scores.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(test_scores) if 0 < purchase_count < test_count else None
    model_store.publish({"test_rows": test_count, "area_under_roc": auc})
    return scores
