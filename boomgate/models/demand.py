"""Daily access forecast: a baseline multiplied by weekday, holiday and vacation factors."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Indicator features as SQL expressions over a date and its flags. A working Monday is the baseline.
FEATURES = (
    *(f"weekday(fecha) = {day}" for day in range(1, 7)),
    "descanso_oficial",
    "vacacional",
)

# Sample weights halve with each year of age, so the baseline tracks growth without extrapolating it.
HALF_LIFE_DAYS = 365
# A log residual of this size halves a date's weight in the next fit, which downweights outliers such as event days.
TYPICAL_LOG_ERROR = 0.25
# Convergence tolerance on the relative change of each factor. Not converging within MAX_FITS raises an error.
TOLERANCE = 0.005
MAX_FITS = 200


@dataclass(frozen=True)
class DemandModel:
    """A linear model of log(1 + accesses)."""

    intercept: float
    effects: tuple[float, ...] = ()

    def log_level(self) -> Column:
        terms = [
            F.expr(feature).cast("double") * effect
            for feature, effect in zip(FEATURES, self.effects)
        ]
        return sum(terms, F.lit(self.intercept))

    def forecast(self) -> Column:
        """Predict the access count from the columns ``fecha``, ``descanso_oficial`` and ``vacacional``."""
        return F.greatest(F.expm1(self.log_level()), F.lit(0.0))


def compute_daily_totals(accesses: DataFrame) -> DataFrame:
    """Count valid accesses per date, resolving each calendar flag by majority vote."""
    return (
        accesses.filter("is_valid")
        .groupBy(F.to_date("ts").alias("fecha"))
        .agg(
            *[
                (F.count_if(flag) * 2 > F.count("*")).alias(flag)
                for flag in ("descanso_oficial", "vacacional")
            ],
            F.count("*").alias("total_accesos"),
        )
    )


def fit(daily_totals: DataFrame) -> DemandModel:
    """Fit materialized ``compute_daily_totals`` output by iteratively reweighted least squares.

    Missing dates are treated as unknown, not zero.
    """
    # Measure age from the access-weighted 90th percentile date, which is robust to outlier dates.
    reference_day = daily_totals.selectExpr(
        "percentile(unix_date(fecha), 0.9, total_accesos)"
    ).first()[0]
    if reference_day is None:
        return DemandModel(0.0)
    decay = F.expr(
        f"pow(0.5, greatest({reference_day} - unix_date(fecha), 0) / {HALF_LIFE_DAYS})"
    )
    features = array_to_vector(
        F.array(*[F.expr(feature).cast("double") for feature in FEATURES])
    )
    training_df = daily_totals.withColumns(
        {"features": features, "label": F.log1p("total_accesos")}
    )

    estimator = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
    weight, prev_coefs = decay, np.inf
    for _ in range(MAX_FITS):
        fitted = estimator.fit(training_df.withColumn("weight", weight))
        model = DemandModel(
            fitted.intercept, tuple(fitted.coefficients.toArray().tolist())
        )
        coefs = np.array([model.intercept, *model.effects])
        if np.abs(coefs - prev_coefs).max() < TOLERANCE:
            return model
        weight = decay / (
            1 + ((F.col("label") - model.log_level()) / TYPICAL_LOG_ERROR) ** 2
        )
        prev_coefs = coefs
    raise RuntimeError(f"The forecast did not settle in {MAX_FITS} fits.")
