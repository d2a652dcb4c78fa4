"""Reports on the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.functions.arithmetic import percent
from boomgate.operators.ordering import exact_median
from boomgate.storage.scratch import materialize

TASK_KEY = ["dag_id", "task_id"]
RUN_KEY = [*TASK_KEY, "execution_date"]
ATTEMPT_KEY = [*RUN_KEY, "task_start_time"]


def recent_task_runs(run_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest log entries with their percentage of records inserted, null execution dates first."""
    return (
        run_log.select(
            "log_id",
            *RUN_KEY,
            F.col("task_duration_seconds").cast("double"),
            "status",
            "records_processed",
            "records_inserted",
        )
        .orderBy(F.desc_nulls_first("execution_date"), "log_id")
        .limit(limit)
        .withColumn(
            "tasa_exito_porcentaje", percent("records_inserted", "records_processed")
        )
    )


def task_reliability(run_log: DataFrame) -> DataFrame:
    """Summarize runs, retries, final failures and successful attempt durations for each scheduled task.

    Attempts are deduplicated by keeping the latest log entry.
    """
    attempts = materialize(
        run_log.dropna(subset=ATTEMPT_KEY)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.max("log_id").alias("attempt_id"),
            F.max_by(F.upper("status").eqNullSafe("SUCCESS"), "log_id").alias(
                "succeeded"
            ),
            F.max_by("task_duration_seconds", "log_id").alias("seconds"),
        )
    )
    run_stats = attempts.groupBy(*RUN_KEY).agg(
        F.count("*").alias("attempts"),
        F.max_by("succeeded", "task_start_time").alias("ended_well"),
        F.max(F.when(F.col("succeeded"), F.col("seconds"))).alias("longest"),
    )
    task_stats = run_stats.groupBy(*TASK_KEY).agg(
        F.count("*").alias("ejecuciones"),
        F.sum("attempts").alias("intentos"),
        F.count_if(F.col("attempts") > 1).alias("con_reintento"),
        F.count_if(~F.col("ended_well")).alias("sin_exito"),
        F.max("longest").cast("double").alias("maximo_segundos"),
    )
    medians = exact_median(
        attempts.filter("succeeded"), TASK_KEY, "seconds", row_id="attempt_id"
    )
    return task_stats.join(
        medians.withColumnRenamed("median", "mediana_segundos"), TASK_KEY, "left"
    ).select(
        *TASK_KEY,
        "ejecuciones",
        "intentos",
        "con_reintento",
        "sin_exito",
        "mediana_segundos",
        "maximo_segundos",
    )
