"""Ad hoc SQL access to a warehouse for analysts.

Every table is exposed under its stored name and a Spanish alias. The aliases keep accented column names, so
queries written that way for a relational database need no renaming. Only read-only queries are allowed. This
prevents accidental writes, but is no substitute for permissions on the warehouse directory.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from boomgate.operators import views
from boomgate.storage.table import Table
from boomgate.storage.warehouse import Warehouse

DAILY_VIEW = "daily_consolidated"
CRITICAL_HOURS_VIEW = "critical_hours"

# Spanish aliases for the tables and views, and the columns that are renamed in them.
SPANISH_NAMES = {
    "bronze_access_raw": "bronce_parking_raw",
    "silver_access": "plata_parking",
    "gold_hourly_access": "oro_accesos_hora",
    "gold_daily_occupancy": "oro_ocupacion_diaria",
    "gold_vehicle_summary": "oro_resumen_tipo_vehiculo",
    "gold_time_band_patterns": "oro_patrones_horarios",
    "run_log": "oro_execution_log",
    "vehicle_types": "cat_tipo_vehiculo",
    DAILY_VIEW: "v_resumen_diario_consolidado",
    CRITICAL_HOURS_VIEW: "v_horarios_criticos",
}
SPANISH_COLUMNS = {
    "ts": "timestamp",
    "anio": "año",
    "dia_semana": "día_semana",
    "dia_semana_num": "día_semana_num",
    "dias_con_acceso": "días_con_acceso",
}

# A cast to numeric without a precision keeps its decimal places in other databases, but has scale 0 in Spark.
WIDE_DECIMAL = "decimal(38, 10)"

# String literals, quoted identifiers and comments, which must not be rewritten.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_LITERAL = rf"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|{_COMMENT}"""
_BARE_DECIMAL = (
    r"(::\s*)(?:numeric|decimal)\b(?!\s*\()|\b(as\s+)(?:numeric|decimal)(?=\s*\))"
)
_TOKEN = re.compile(rf"{_LITERAL}|{_BARE_DECIMAL}|(\w+)", re.DOTALL | re.IGNORECASE)
_STATEMENT = re.compile(rf"(?:{_LITERAL}|[^;])+", re.DOTALL)
_QUERY_START_KEYWORDS = {"select", "with", "from", "values", "table"}


class NonQueryStatementError(ValueError):
    """Raised when a statement is not a query and could modify the warehouse or the session."""


@dataclass(frozen=True)
class StatementResult:
    """The outcome of one statement in a script. Statements are numbered from 1."""

    number: int
    error: str | None = None


def to_spark_dialect(statement: str) -> str:
    """Backtick-quote non-ASCII identifiers, which Spark rejects unquoted, and widen decimal casts with no precision."""

    def rewrite_token(token: re.Match) -> str:
        if cast_prefix := token[1] or token[2]:
            return cast_prefix + WIDE_DECIMAL
        return token[0] if (token[3] or "").isascii() else f"`{token[3]}`"

    return _TOKEN.sub(rewrite_token, statement)


def split_script(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping empty statements."""
    return [
        statement
        for statement in _STATEMENT.findall(script)
        if re.sub(_COMMENT, "", statement, flags=re.DOTALL).strip()
    ]


def _current_rows_subquery(table: Table) -> str:
    """Build a subquery that reads the table at query time. Like ``Table.read``, it fails during a pending commit."""
    table.create()
    select_list = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in table.spec.columns.items()
    )
    assertion = f"assert_true(count(*) = 0, 'The last write to {table.spec.name} has not finished')"
    is_complete = f"(SELECT {assertion} FROM text.`{table.journal.path}`) IS NULL"
    return f"(SELECT {select_list} FROM parquet.`{table.path}` WHERE {is_complete})"


def create_analyst_views(warehouse: Warehouse) -> None:
    """Register the two analyst views as temporary views. They reflect later changes to their source tables."""
    subqueries = {
        "daily": _current_rows_subquery(warehouse.daily),
        "hourly": _current_rows_subquery(warehouse.hourly),
    }
    for name, query in (
        (DAILY_VIEW, views.DAILY_CONSOLIDATED),
        (CRITICAL_HOURS_VIEW, views.CRITICAL_HOURS),
    ):
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format(**subqueries)}"
        )


def _create_spanish_views(warehouse: Warehouse) -> None:
    warehouse.bronze.read().createOrReplaceTempView("bronze_access_raw")
    star_schema_tables = (warehouse.facts, warehouse.vehicles, warehouse.dates)
    auxiliary_tables = (
        warehouse.run_log,
        warehouse.validation_summaries,
        warehouse.catalog,
    )
    for table in (
        warehouse.silver,
        *warehouse.gold,
        *star_schema_tables,
        *auxiliary_tables,
    ):
        table.read().createOrReplaceTempView(table.spec.name)
    create_analyst_views(warehouse)
    for name, spanish_name in SPANISH_NAMES.items():
        warehouse.spark.table(name).withColumnsRenamed(
            SPANISH_COLUMNS
        ).createOrReplaceTempView(spanish_name)


def _run_read_only_query(
    spark: SparkSession, statement: str, parameters: dict | None
) -> DataFrame:
    """Run a statement in parentheses. Spark's grammar allows only queries there, so anything else fails to parse."""
    try:
        return spark.sql(f"({to_spark_dialect(statement)}\n)", parameters)
    except ParseException:
        words = [token[3].lower() for token in _TOKEN.finditer(statement) if token[3]]
        if words and (words[0] not in _QUERY_START_KEYWORDS or "insert" in words):
            raise NonQueryStatementError(
                "Only queries are run; this statement could change the warehouse."
            ) from None
        raise


def run_statement(
    warehouse: Warehouse, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Run one query against the current tables and views, binding ``parameters`` to ``:name`` markers."""
    if len(statements := split_script(statement)) != 1:
        raise ValueError(
            f"Expected one statement, not {len(statements)}; run_script takes several."
        )
    _create_spanish_views(warehouse)
    return _run_read_only_query(warehouse.spark, statements[0], parameters)


def run_script(
    warehouse: Warehouse, script: str, on_result: Callable[[int, DataFrame], None]
) -> list[StatementResult]:
    """Run a script's statements in order, calling ``on_result`` with each statement's number and DataFrame.

    A statement that is rejected or fails, including inside ``on_result``, is reported and doesn't stop the rest.
    """
    _create_spanish_views(warehouse)
    results = []
    for number, statement in enumerate(split_script(script), 1):
        try:
            on_result(number, _run_read_only_query(warehouse.spark, statement, None))
        except (NonQueryStatementError, PySparkException, Py4JJavaError) as error:
            results.append(StatementResult(number, str(error).strip()))
        else:
            results.append(StatementResult(number))
    return results
