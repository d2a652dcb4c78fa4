"""Probability that the lot is over capacity at the time of an access, from hour and calendar features."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boomgate.functions.calendar import clock_hour
from boomgate.storage.scratch import Scratch

# Maps each categorical predictor to (SQL expression for its zero-based index, cardinality).
PREDICTORS = {
    "hour": ("hour(ts)", 24),
    "weekday": ("weekday(to_date(ts))", 7),
    "holiday": ("int(descanso_oficial)", 2),
    "vacation": ("int(vacacional)", 2),
}


@dataclass(frozen=True)
class OvercapacityModel:
    """A logistic regression model with one additive log-odds effect per predictor value."""

    intercept: float
    effects: dict[str, list[float]]

    def probability(self) -> Column:
        """Return the probability as an expression over silver columns, so it needs no join and works on streams."""
        log_odds = F.lit(self.intercept)
        for name, effects in self.effects.items():
            log_odds += F.get(F.lit(effects), F.expr(PREDICTORS[name][0]))
        return 1 / (1 + F.exp(-log_odds))


def _aggregate_sample_weights(accesses: DataFrame) -> DataFrame:
    """Compute the sample ``weight`` for each combination of predictors and ``label`` (at most 1,344 rows).

    Accesses in the same clock hour are correlated, so n of them are weighted as only sqrt(n) observations.
    Otherwise a single event day, or one heavily duplicated record, would outweigh months of ordinary days.
    """
    predictors = [
        F.expr(expression).alias(name) for name, (expression, _) in PREDICTORS.items()
    ]
    label = F.col("capacidad_sobrepasada").cast("double").alias("label")
    return (
        accesses.groupBy(clock_hour("ts").alias("clock_hour"), *predictors, label)
        .count()
        .withColumn(
            "weight",
            F.col("count")
            / F.sqrt(F.sum("count").over(Window.partitionBy("clock_hour"))),
        )
        .groupBy(*PREDICTORS, "label")
        .agg(F.sum("weight").alias("weight"))
    )


def fit(accesses: DataFrame) -> OvercapacityModel:
    """Fit the model on valid accesses. They are scanned once; the solver iterates only over weighted aggregates."""
    indicators = [
        f"double({name} = {value})"
        for name, (_, size) in PREDICTORS.items()
        for value in range(size)
    ]
    with Scratch(accesses.sparkSession) as scratch:
        samples = scratch.materialize(_aggregate_sample_weights(accesses))
        total_weight, min_label, max_label = samples.agg(
            F.sum("weight"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return OvercapacityModel(float("inf" if max_label else "-inf"), {})
        # This L2 penalty is a standard normal prior on each effect, which prevents extreme estimates for rare hours.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / total_weight,
            standardization=False,
            tol=1e-4,
        )
        fitted = estimator.fit(
            samples.withColumn(
                "features", array_to_vector(F.expr(f"array({', '.join(indicators)})"))
            )
        )
    coefs = iter(fitted.coefficients.toArray().tolist())
    effects = {
        name: [next(coefs) for _ in range(size)]
        for name, (_, size) in PREDICTORS.items()
    }
    return OvercapacityModel(fitted.intercept, effects)
