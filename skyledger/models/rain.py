"""Predict rain a few hours ahead using logistic regression on a city's current readings."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROS_PER_HOUR, as_utc
from skyledger.functions.values import finite_or_null, valid_or_null
from skyledger.operators.skew import lookup_join
from skyledger.schemas import HUMIDITY, WIND
from skyledger.storage.scratch import ScratchDir

_INPUT_COLUMNS = ("precipitation_mm", "relative_humidity", "wind_speed_kmh")


def _features() -> list[Column]:
    """Build the rain, humidity and wind features, each with a missing-value indicator.

    Values are binned so that a history of any length aggregates to a bounded number of
    distinct rows, which keeps the solver's many iterations cheap.
    """
    rain = finite_or_null("precipitation_mm")
    readings = (
        F.when(
            rain.isNotNull(), F.ceil(F.log1p(F.greatest(rain, F.lit(0.0))) * 10) / 10
        ),
        F.rint(valid_or_null(HUMIDITY)),
        F.rint(valid_or_null(WIND)),
    )
    return [
        F.coalesce(rain > 0, F.lit(False)).cast("double"),
        *(F.coalesce(reading, F.lit(0.0)) for reading in readings),
        *(reading.isNull().cast("double") for reading in readings),
    ]


@dataclass(frozen=True)
class RainModel:
    """Fitted coefficients for the log-odds of rain. Without weights, the prediction is constant."""

    intercept: float
    weights: tuple[float, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability of rain for a fact row; never null."""
        terms = (feature * weight for feature, weight in zip(_features(), self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def label_examples(facts: DataFrame, hours_ahead: int = 3) -> DataFrame:
    """Label facts with whether it ``rained`` ``hours_ahead`` later; drop those with no outcome."""
    feature_time = F.timestamp_micros(
        F.unix_micros("timestamp_utc") - hours_ahead * MICROS_PER_HOUR
    )
    labels = (
        facts.filter(finite_or_null("precipitation_mm").isNotNull())
        .groupBy("city_id", feature_time.alias("timestamp_utc"))
        .agg((F.max("precipitation_mm") > 0).alias("rained"))
    )
    readings = facts.select("metric_id", "city_id", "timestamp_utc", *_INPUT_COLUMNS)
    return lookup_join(readings, labels, ["city_id", "timestamp_utc"])


def fit_rain_model(examples: DataFrame) -> RainModel:
    """Fit the model, falling back to a smoothed constant probability for single-class data."""
    weighted_examples = examples.groupBy(
        F.col("rained").cast("double").alias("label"),
        *(
            feature.alias(f"feature_{index}")
            for index, feature in enumerate(_features())
        ),
    ).count()
    with ScratchDir(examples.sparkSession) as scratch:
        training_df = scratch.hold(weighted_examples)
        label_counts = dict(training_df.groupBy("label").sum("count").collect())
        if len(label_counts) < 2:
            return RainModel(
                math.log(
                    (label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)
                )
            )
        vectors = training_df.withColumn(
            "features", array_to_vector(F.array(*training_df.columns[1:-1]))
        )
        model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
            vectors
        )
    return RainModel(model.intercept, tuple(map(float, model.coefficients)))


def backtest(facts: DataFrame, split_time: datetime, hours_ahead: int = 3) -> DataFrame:
    """Train on features and labels before ``split_time``, and score the examples from then on."""
    is_training = F.col("timestamp_utc") < as_utc(split_time)
    model = fit_rain_model(label_examples(facts.filter(is_training), hours_ahead))
    return label_examples(facts.filter(~is_training), hours_ahead).select(
        *("metric_id", "city_id", "timestamp_utc", "rained"),
        model.probability().alias("rain_probability"),
    )
