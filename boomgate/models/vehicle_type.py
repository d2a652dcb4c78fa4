"""Imputation of missing vehicle types from plate history. A plate nearly always belongs to one vehicle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boomgate.functions.cleaning import VEHICLE_TYPES
from boomgate.functions.text import null_if_empty
from boomgate.operators.skew import salted_join
from boomgate.storage.scratch import materialize


def _plate_key() -> Column:
    """Normalize the plate to an uppercase alphanumeric join key, so that "abc123d" matches "ABC-123-D"."""
    return null_if_empty(F.upper(F.regexp_replace("placa", r"[^\p{L}\p{Nd}]+", "")))


@dataclass(frozen=True)
class VehicleTypeModel:
    """The most frequent type per plate, with the most frequent type overall as the fallback for unseen plates."""

    by_plate: DataFrame
    fallback: str

    def suggest(self, accesses: DataFrame) -> DataFrame:
        """Add a non-null ``tipo_sugerido`` column, ignoring the type recorded on the access."""
        keyed = accesses.withColumn("plate_key", _plate_key())
        joined = salted_join(
            keyed, self.by_plate, ["plate_key"], "left", spread_by="bronce_id"
        )
        return joined.fillna({"tipo_sugerido": self.fallback}).drop("plate_key")


def fit(labelled: DataFrame) -> VehicleTypeModel:
    """Fit the model on accesses with a recognised type, breaking ties by overall type frequency."""
    counts = materialize(
        labelled.groupBy(_plate_key().alias("plate_key")).agg(
            *[
                F.count_if(F.col("tipo_vehiculo") == label).alias(label)
                for label in VEHICLE_TYPES
            ]
        )
    )
    totals = counts.agg(
        *[F.zeroifnull(F.sum(label)).alias(label) for label in VEHICLE_TYPES]
    ).first()
    ranked_types = sorted(VEHICLE_TYPES, key=lambda label: -totals[label])
    top_type = F.coalesce(
        *[
            F.when(F.col(label) == F.greatest(*VEHICLE_TYPES), label)
            for label in ranked_types
        ]
    )
    return VehicleTypeModel(
        counts.select("plate_key", top_type.alias("tipo_sugerido")), ranked_types[0]
    )
