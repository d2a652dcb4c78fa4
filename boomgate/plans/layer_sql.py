"""DuckDB SQL for the medallion layers, shared by the reference queries used in tests.

Nothing is imported from the Spark code, so a bug there cannot be masked by also affecting the expected results.
"""

FIELDS = (
    "fecha, hora, tipo_vehiculo, placa, barra_acceso, engomado, bitacora, foto, "
    "capacidad_sobrepasada, descanso_oficial, vacacional, anio"
)
NEW_LOAD_PREDICATE = "raw_loaded_at >= TIMESTAMP '2025-07-01'"


def strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x{{85}}\p{{Z}}]+|[\t-\r\x{{85}}\p{{Z}}]+$', '', 'g')"


def ratio(numerator: str, denominator: str, unit: int = 100) -> str:
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    return f"((sign({dividend}) * ((2 * {unit} * abs({dividend}) + {divisor}) // (2 * {divisor})))::DOUBLE / {unit})"


def percent(part: str, total: str) -> str:
    return ratio(f"100 * ({part})::HUGEINT", total)


def band(hour: str) -> str:
    return f"""CASE {hour} // 3 WHEN 2 THEN 'Matutina (6-9)' WHEN 3 THEN 'Mañana (9-12)' WHEN 4 THEN 'Mediodía (12-15)'
        WHEN 5 THEN 'Tarde (15-18)' WHEN 6 THEN 'Atardecer (18-21)' ELSE 'Nocturno (21-6)' END"""


def alert(event_count: str) -> str:
    return f"""CASE WHEN {event_count} > 0 THEN '🔴 CRÍTICO - SOBREPASADO' WHEN total_accesos > 50 THEN '🟠 ALTO'
        WHEN total_accesos > 30 THEN '🟡 MEDIO' ELSE '🟢 BAJO' END"""


def _date(expr: str) -> str:
    well_formed = rf"regexp_full_match({expr}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {well_formed} THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"


def _parse_time_sql(expr: str) -> str:
    well_formed = rf"regexp_full_match({expr}, '\d{{1,2}}:\d{{1,2}}:\d{{1,2}}')"
    return f"CASE WHEN {well_formed} THEN try_strptime({expr}, '%H:%M:%S')::TIME END"


def _parse_flag_sql(col_name: str) -> str:
    return f"coalesce(lower({strip(col_name)}) IN ('sí', 'si', 'yes', 'true', '1', 'verdadero'), false) AS {col_name}"


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def layers(raw_table: str, prefix: str = "") -> str:
    """Build the checked, silver, hourly, daily, summary and bands CTEs from a table of raw records."""
    return rf"""
{prefix}prepared AS (
    SELECT *, {_date(strip("fecha"))} + {_parse_time_sql(strip("hora"))} AS ts,
           nullif(translate(lower({strip("tipo_vehiculo")}), 'áó', 'ao'), '') AS folded,
           nullif(upper({strip("placa")}), '') AS placa_norm,
           list_filter(['sedan', 'moto', 'camioneta', 'carga', 'suv', 'minibus', 'pickup', 'auto'],
                       lambda word: contains(folded, word))[1] AS hit
    FROM {raw_table}
), {prefix}checked AS (
    SELECT *,
           CASE WHEN fecha IS NULL OR hora IS NULL THEN 'fecha_o_hora_vacia'
                WHEN ts IS NULL THEN 'timestamp_parsing_error' END AS ts_error,
           CASE WHEN folded IS NULL THEN 'tipo_vehiculo_vacio'
                WHEN hit IS NULL THEN 'tipo_vehiculo_no_reconocido: ' || tipo_vehiculo END AS type_error,
           CASE WHEN placa_norm IS NULL THEN 'placa_vacia'
                WHEN length(placa_norm) < 4 THEN 'placa_muy_corta'
                WHEN length(placa_norm) > 20 THEN 'placa_muy_larga'
                WHEN NOT (regexp_matches(placa_norm, '\pL') AND regexp_matches(placa_norm, '\p{{Nd}}'))
                    THEN 'placa_formato_inválido' END AS plate_error
    FROM {prefix}prepared
), {prefix}silver AS (
    SELECT bronce_id, {_date("fecha")} AS fecha, hour({_parse_time_sql("hora")})::INTEGER AS hora, ts,
           CASE hit WHEN 'pickup' THEN 'camioneta' WHEN 'auto' THEN 'sedan' ELSE coalesce(hit, folded) END
               AS tipo_vehiculo,
           placa, {_parse_integer_sql("barra_acceso")} AS barra_acceso, {_parse_flag_sql("engomado")}, {_parse_flag_sql("bitacora")}, foto,
           {_parse_flag_sql("capacidad_sobrepasada")}, {_parse_flag_sql("descanso_oficial")}, {_parse_flag_sql("vacacional")},
           {_parse_integer_sql("anio")} AS anio,
           coalesce(ts_error, type_error, plate_error) IS NULL AS is_valid,
           nullif(concat_ws(' | ', ts_error, type_error, plate_error), '') AS validation_errors,
           CASE WHEN count(*) OVER (PARTITION BY placa, ts) > 1 THEN 'DUPLICADO' END AS duplicate_marker
    FROM {prefix}checked
), {prefix}hourly AS (
    SELECT fecha, hora, tipo_vehiculo, anio, count(*) AS total_accesos,
           count(*) FILTER (capacidad_sobrepasada) AS capacidad_sobrepasada_count,
           bool_or(descanso_oficial) AS descanso_oficial, bool_or(vacacional) AS vacacional
    FROM {prefix}silver
    WHERE is_valid AND fecha IS NOT NULL AND hora IS NOT NULL AND anio IS NOT NULL
    GROUP BY ALL
), {prefix}daily AS (
    SELECT fecha, tipo_vehiculo, anio, sum(h.total_accesos)::BIGINT AS total_accesos,
           sum(capacidad_sobrepasada_count)::BIGINT AS capacidad_sobrepasada_events,
           bool_or(descanso_oficial) AS descanso_oficial, bool_or(vacacional) AS vacacional,
           dayname(fecha) AS dia_semana, {ratio("sum(h.total_accesos)", "count(*)")} AS promedio_accesos_hora,
           first(hora ORDER BY h.total_accesos DESC, hora) AS pico_hora, max(h.total_accesos) AS pico_valor
    FROM {prefix}hourly h
    GROUP BY fecha, tipo_vehiculo, anio
), {prefix}summary AS (
    SELECT tipo_vehiculo, count(*) AS total_accesos, count(*) FILTER (is_valid) AS total_accesos_validos,
           count(*) FILTER (NOT is_valid) AS total_accesos_invalidos,
           {percent("count(*) FILTER (is_valid)", "count(*)")} AS porcentaje_validez,
           min(fecha) AS primer_acceso, max(fecha) AS ultimo_acceso, count(DISTINCT fecha) AS dias_con_acceso,
           count(*) FILTER (engomado) AS accesos_con_engomado, count(*) FILTER (bitacora) AS accesos_con_bitacora,
           count(*) FILTER (descanso_oficial) AS accesos_descanso_oficial,
           count(*) FILTER (vacacional) AS accesos_vacacional,
           count(*) FILTER (capacidad_sobrepasada) AS capacidad_sobrepasada_events
    FROM {prefix}silver
    WHERE tipo_vehiculo IS NOT NULL
    GROUP BY tipo_vehiculo
), {prefix}bands AS (
    SELECT {band("hora")} AS rango_horario, tipo_vehiculo, anio, sum(h.total_accesos)::BIGINT AS total_accesos,
           {ratio("sum(h.total_accesos)", "count(DISTINCT fecha)")} AS promedio_accesos_dia,
           sum(capacidad_sobrepasada_count)::BIGINT AS capacidad_sobrepasada_events,
           bool_or(descanso_oficial) AS descanso_oficial, bool_or(vacacional) AS vacacional
    FROM {prefix}hourly h
    GROUP BY 1, 2, 3
)"""


_JSON_PROJECTION = ", ".join(
    f"raw_record ->> '{name.replace('anio', 'año')}' AS {name}"
    for name in FIELDS.split(", ")
)
_CSV_PROJECTION = ", ".join(
    f"nullif(cells[{position}], '') AS {name}"
    for position, name in enumerate(FIELDS.split(", "), 1)
)
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

RECORD_LAYER_CTES = f"WITH {layers('access_records')}"

PARSED_DOCUMENT_CTES = f"""
objects AS MATERIALIZED (
    SELECT * FROM bronze_documents WHERE CASE WHEN json_valid(raw_record) THEN json_type(raw_record) = 'OBJECT' END
), parsed AS (SELECT bronce_id, {_JSON_PROJECTION} FROM objects)"""

DOCUMENT_LAYER_CTES = f"WITH {PARSED_DOCUMENT_CTES}, {layers('parsed')}"

LINE_LAYER_CTES = f"""
WITH data_lines AS (
    SELECT *, regexp_full_match(',' || line_text, '(?:,(?:{_CSV_FIELD_PATTERN})){{1,12}}') AS well_formed
    FROM report_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY source_file) AND trim(line_text, ' ') <> ''
), split AS (
    SELECT source_file,
           list_transform(regexp_extract_all(',' || line_text, ',({_CSV_FIELD_PATTERN})', 1),
                          lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM data_lines WHERE well_formed
), loaded AS (SELECT row_number() OVER () AS bronce_id, source_file, {_CSV_PROJECTION} FROM split
), bronze AS (
    SELECT * EXCLUDE (bronce_id), {_parse_integer_sql("anio")} AS meta_anio, {_date(strip("fecha"))} AS meta_fecha FROM loaded
), {layers("loaded")}"""
