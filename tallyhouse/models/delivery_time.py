"""Predict delivery time from features available at order time, using robust ridge regression."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    month,
    sqrt,
    when,
)

from tallyhouse.functions.times import MINUTES_PER_DAY, calendar_date, minutes_between
from tallyhouse.models.linear import ModelStore, fit, with_features
from tallyhouse.sources.scratch import materialize, resolve_output_root
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import (
    get_delivered_orders,
    with_seller_state,
    with_user_state,
)

MODEL_NAME = "delivery_time_model"

# Orders placed on or after this date are held out for testing.
TEST_START_DATE = date(2024, 7, 1)
MAX_PROMISE_DAYS = 365
# The Huber loss is quadratic for residuals up to this many interquartile ranges of delivery time.
HUBER_THRESHOLD_MULTIPLIER = 3
ROBUST_PASSES = 2


def with_point_in_time_features(
    orders: DataFrame,
    items: DataFrame,
    users: DataFrame,
    sellers: DataFrame,
    max_promise_days: float = MAX_PROMISE_DAYS,
) -> DataFrame:
    """Add the buyer's state, promised lead time and line item aggregates to timestamped orders.

    A promised lead time that is negative or exceeds ``max_promise_days`` is treated as a data entry
    error and set to null.
    """
    promised_days = minutes_between("ordered_at", "promised_at") / MINUTES_PER_DAY
    orders = orders.withColumn(
        "promised_days", when(promised_days.between(0, max_promise_days), promised_days)
    )
    item_features = (
        with_seller_state(items, sellers)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            avg("shipping_cost").alias("mean_shipping"),
            min_by("seller_state", "order_item_id").alias("seller_state"),
        )
    )
    return with_user_state(orders, users).join(item_features, "order_id", "left")


def _with_order_features(orders: DataFrame) -> DataFrame:
    promised_days = col("promised_days")
    features = {
        "promised_days": promised_days,
        "no_promise": promised_days.isNull().cast("double"),
        "lines": log1p("line_count"),
        "shipping": log1p(greatest("mean_shipping", lit(0))),
        "user_state": col("user_state"),
        "seller_state": col("seller_state"),
        "same_state": (col("user_state") == col("seller_state")).cast("string"),
        "month": month("ordered_at").cast("string"),
        "weekday": dayofweek("ordered_at").cast("string"),
    }
    return with_features(orders, features)


def train(orders: DataFrame) -> LinearRegressionModel:
    """Fit ``actual_days`` with Huber loss on the output of :func:`with_point_in_time_features`.

    All rows are used, but residuals are clipped so that outliers such as a mistyped year cannot
    distort the model. Starting from the median, each iteration fits the previous prediction plus
    the clipped residual (Huber's method of modified residuals).
    """
    q1, median, q3 = (
        orders.approxQuantile("actual_days", [0.25, 0.5, 0.75], 0.001) or [0.0] * 3
    )
    threshold = lit(max(HUBER_THRESHOLD_MULTIPLIER * (q3 - q1), 1.0))
    examples = _with_order_features(orders)
    prediction = col("prediction")
    clipped_residual = greatest(
        -threshold, least(col("actual_days") - prediction, threshold)
    )
    scored = examples.withColumn("prediction", lit(median))
    for _ in range(ROBUST_PASSES):
        estimator = LinearRegression(solver="normal", regParam=0.2)
        model = fit(
            estimator,
            scored.withColumn("aim", prediction + clipped_residual),
            "aim",
            prior=[0.0],
        )
        scored = model.transform(examples)
    return model


def score(model: LinearRegressionModel, orders: DataFrame) -> DataFrame:
    """Add non-negative ``predicted_days`` to the output of :func:`with_point_in_time_features`."""
    predicted_days = greatest("prediction", lit(0.0)).alias("predicted_days")
    return model.transform(_with_order_features(orders)).select(
        *orders.columns, predicted_days
    )


def load(spark: SparkSession, root: str) -> LinearRegressionModel:
    """Load the model saved under ``root`` by :func:`delivery_time_model` to score new orders."""
    return ModelStore(spark, root, MODEL_NAME).load(LinearRegressionModel)


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_START_DATE,
    max_promise_days: float = MAX_PROMISE_DAYS,
) -> DataFrame:
    """Train on delivered orders placed before ``test_from``, then score all delivered orders.

    The model is saved with its root mean squared error (RMSE) on the held-out orders.
    """
    tables = Tables(spark, data_dir)
    deliveries = get_delivered_orders(tables.orders).select(
        *("order_id", "user_name", "ordered_at", "promised_at"),
        _train_test_split_label(test_from).alias("split"),
        (col("delivery_minutes") / MINUTES_PER_DAY).alias("actual_days"),
    )
    examples = materialize(
        with_point_in_time_features(
            deliveries, tables.items, tables.users, tables.sellers, max_promise_days
        )
    )
    model_store = ModelStore(spark, resolve_output_root(spark, output_dir), MODEL_NAME)
    model = model_store.save(train(examples.filter(col("split") == "train")))
    predictions = score(model, examples).select(
        "order_id", "split", "actual_days", "predicted_days"
    )

    error = col("predicted_days") - col("actual_days")
    metrics = predictions.filter(col("split") == "test").agg(
        count("*").alias("test_rows"), sqrt(avg(error * error)).alias("rmse_days")
    )
    model_store.publish(metrics.first().asDict())
    return predictions


def _train_test_split_label(test_from: date) -> Column:
    return when(calendar_date("ordered_at") < lit(test_from), "train").otherwise("test")
