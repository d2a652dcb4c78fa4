"""Builders for small test inputs. All plates, photos and files are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from boomgate.operators import gold
from boomgate.operators.silver import to_silver
from boomgate.schemas import RAW_FIELDS, SOURCE_NAMES, to_ddl
from boomgate.sources.archive import HEADER
from boomgate.sources.datasets import DATASET_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

VALID_ACCESS = {
    "raw_loaded_at": datetime(2024, 3, 8, 2),
    "source_file": "gate.csv",
    "fecha": "2024-03-07",
    "hora": "07:05:09",
    "tipo_vehiculo": "sedan",
    "placa": "AAA-111-A",
    "barra_acceso": "1",
    "engomado": "sí",
    "bitacora": "no",
    "foto": "photo.jpg",
    "capacidad_sobrepasada": "no",
    "descanso_oficial": "no",
    "vacacional": "no",
    "anio": "2024",
}


def access(when: str | None = None, **changes) -> dict:
    """Build a raw access record from valid defaults and field overrides. ``when`` sets the date, time and year."""
    if when:
        changes = {"fecha": when[:10], "hora": when[11:], "anio": when[:4], **changes}
    return VALID_ACCESS | changes


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def make_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[dict | tuple]
) -> DataFrame:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), to_ddl(schema))


def assign_missing_ids(accesses: Iterable[dict]) -> list[dict]:
    """Default each record's ``bronce_id`` to its 1-based position."""
    return [
        {"bronce_id": bronze_id, **record}
        for bronze_id, record in enumerate(accesses, 1)
    ]


def records(spark: SparkSession, accesses: Iterable[dict]) -> DataFrame:
    return make_df(
        spark, DATASET_SCHEMAS["access_records"], assign_missing_ids(accesses)
    )


def silver(spark: SparkSession, accesses: Iterable[dict]) -> DataFrame:
    return to_silver(records(spark, accesses))


def daily_with_barriers(accesses: DataFrame) -> DataFrame:
    """Compute the expected daily table directly from the accesses, without partial aggregates."""
    barrier_counts = gold.daily_barrier_breakdown(accesses).drop("total_accesos")
    return gold.daily_occupancy(gold.hourly_access(accesses)).join(
        barrier_counts, list(gold.DAILY_KEY)
    )


def as_json(record: dict) -> str:
    return json.dumps({key: record[field] for field, key in SOURCE_NAMES.items()})


def make_document_rows(texts: Iterable[str], first_id: int = 1) -> list[dict]:
    lineage = {name: VALID_ACCESS[name] for name in ("raw_loaded_at", "source_file")}
    return [
        {"bronce_id": bronze_id, "raw_record": text, **lineage}
        for bronze_id, text in enumerate(texts, first_id)
    ]


def documents(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    return make_df(
        spark, DATASET_SCHEMAS["bronze_documents"], make_document_rows(texts)
    )


def to_csv_line(record: dict) -> str:
    return ",".join(record[field] or "" for field in RAW_FIELDS)


def write_csv(path: Path, lines: Iterable[dict | str]) -> None:
    """Write access records and literal lines to a CSV file with a header."""
    csv_lines = [line if isinstance(line, str) else to_csv_line(line) for line in lines]
    path.write_text("\n".join([HEADER, *csv_lines, ""]), encoding="utf-8")


def write_parquet(path: Path, dataset: str, rows: Iterable[dict]) -> None:
    pq.write_table(make_arrow_table(DATASET_SCHEMAS[dataset], rows), path)


def write_datasets(output_dir: Path, **rows_by_dataset: Iterable[dict]) -> str:
    """Write the input datasets for the predefined queries. Omitted datasets are written empty."""
    for name in DATASET_SCHEMAS:
        write_parquet(
            output_dir / f"{name}.parquet", name, rows_by_dataset.get(name, [])
        )
    return str(output_dir)
