"""License plate queries: frequency, overnight accesses, return intervals and misreads."""

from pyspark.sql import DataFrame, SparkSession

from boomgate.plans import inputs
from boomgate.plans.layer_sql import RECORD_LAYER_CTES, percent, strip
from boomgate.reports import approximate, plates
from boomgate.storage.warehouse import PLATE_SKETCHES


def top_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent plates."""
    return plates.top_plates(inputs.cleaned(spark, data_dir))


TOP_PLATES_SQL = f"""{RECORD_LAYER_CTES}
SELECT placa, count(*) AS total_accesos, count(DISTINCT ts::DATE) AS dias_unicos, min(ts) AS primer_acceso,
       max(ts) AS ultimo_acceso, any_value(first_type) AS tipo_vehiculo
FROM (SELECT *, first_value(tipo_vehiculo) OVER (PARTITION BY placa ORDER BY bronce_id) AS first_type FROM silver)
WHERE is_valid GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overnight accesses by date, hour, plate and vehicle type, returning twenty rows from the latest dates."""
    return plates.unusual_hours(inputs.cleaned(spark, data_dir))


UNUSUAL_HOURS_SQL = f"""{RECORD_LAYER_CTES}
SELECT ts::DATE AS fecha, hour(ts)::INTEGER AS hora, placa, tipo_vehiculo, count(*) AS cantidad
FROM silver WHERE is_valid AND hour(ts) IN (23, 0, 1, 2, 3, 4) GROUP BY 1, 2, 3, 4 ORDER BY 1 DESC, 2, 3, 4 LIMIT 20"""


def sticker_and_top_plate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic shares of vehicles with a parking sticker and of the ten most frequent plates."""
    return plates.sticker_and_top_plate_share(inputs.cleaned(spark, data_dir))


STICKER_AND_TOP_PLATE_SHARE_SQL = f"""{RECORD_LAYER_CTES},
busiest AS (SELECT placa, true AS leading_plate FROM silver WHERE is_valid GROUP BY 1 ORDER BY count(*) DESC LIMIT 10)
SELECT count(*) AS total_accesos, count(*) FILTER (engomado) AS accesos_con_engomado,
       count(leading_plate) AS accesos_top10,
       {percent("accesos_con_engomado", "total_accesos")} AS porcentaje_engomado,
       {percent("accesos_top10", "total_accesos")} AS porcentaje_top10
FROM silver LEFT JOIN busiest USING (placa) WHERE is_valid"""


def plate_return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median and maximum interval between consecutive visits for each plate."""
    return plates.return_gaps(inputs.cleaned(spark, data_dir))


PLATE_RETURN_GAPS_SQL = f"""{RECORD_LAYER_CTES},
visits AS (SELECT DISTINCT upper({strip("placa")}) AS placa_norm, ts FROM silver WHERE is_valid)
SELECT placa_norm, count(*) AS visitas, max(ts) AS ultima_visita, min(gap) AS intervalo_minimo,
       median(gap) AS intervalo_mediano, max(gap) AS intervalo_maximo
FROM (SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY placa_norm ORDER BY ts), ts) AS gap FROM visits)
GROUP BY 1"""


def plate_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plates into connected components, linked by different readings of the same photo."""
    return plates.variant_groups(inputs.cleaned(spark, data_dir))


PLATE_VARIANT_GROUPS_SQL = f"""{RECORD_LAYER_CTES.replace("WITH", "WITH RECURSIVE", 1)},
readings AS (SELECT upper({strip("placa")}) AS plate, ts, foto FROM silver WHERE is_valid),
links AS (
    SELECT DISTINCT a.plate, b.plate AS other FROM readings a JOIN readings b USING (ts, foto)
    WHERE a.plate <> b.plate AND {strip("foto")} <> ''
), reach(plate, other) AS (
    SELECT plate, other FROM links
    UNION SELECT reach.plate, links.other FROM reach JOIN links ON links.plate = reach.other
)
SELECT plate AS placa_norm, min(other) AS grupo, count(*) AS placas_en_grupo, sum(n)::BIGINT AS accesos_grupo
FROM reach JOIN (SELECT plate AS other, count(*) AS n FROM readings GROUP BY 1) USING (other) GROUP BY 1"""


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per month and vehicle type, then use the sketches to estimate distinct plates per period."""
    sketch_table = inputs.create_warehouse(spark).table(PLATE_SKETCHES)
    sketch_table.replace(approximate.plate_sketches(inputs.cleaned(spark, data_dir)))
    return approximate.estimate_distinct_plates(sketch_table.read())


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plates estimated to account for at least 0.1% of valid accesses."""
    return approximate.frequent_plates(inputs.cleaned(spark, data_dir))


APPROX_FREQUENT_PLATES_SQL = f"""{RECORD_LAYER_CTES}
SELECT placa, count(*) AS accesos_estimados, (sum(count(*)) OVER ())::BIGINT AS total_accesos
FROM silver WHERE is_valid GROUP BY 1 QUALIFY accesos_estimados * 1000 >= total_accesos"""
