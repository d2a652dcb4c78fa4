"""Generate small edge-case datasets with a high rate of malformed values, ties, duplicates and hot keys.

All data, including the corrupted text, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from boomgate.schemas import FLAG_FIELDS, RAW_FIELDS, SOURCE_NAMES
from boomgate.sources.archive import HEADER
from tests.building import write_datasets

# DST transitions in Mexico City skipped 02:00 on 2021-04-04 and repeated 01:00 on 2021-10-31.
EDGE_CASE_DATES = [
    "2021-04-04",
    "2021-10-31",
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2025-06-30",
    "2025-07-01",
]
EDGE_CASE_TIMES = [
    "00:00:00",
    "01:30:00",
    "02:30:00",
    "07:05:09",
    "07:40:00",
    "18:00:00",
    "23:59:59",
]

# Maps each field to (typical values, edge-case values).
VALUES = {
    "fecha": (
        EDGE_CASE_DATES,
        [
            None,
            "",
            "2024-2-29",
            " 2025-01-01\n",
            "2023-02-29",
            "07/03/2024",
            "2024-03-07 x",
            "1999-1-1",
        ],
    ),
    "hora": (
        EDGE_CASE_TIMES,
        [None, "", "7:5:9", "\xa007:05:09", "24:00:00", "07:05", "07:60:00"],
    ),
    "tipo_vehiculo": (
        ["sedan", "sedan", "moto", "suv"],
        [
            None,
            "",
            " \t",
            "Automóvil",
            "Camión",
            "minibús",
            "suv, pickup",
            'tipo "raro"',
            "otro",
            "ñ" * 51,
            "a | b",
        ],
    ),
    "placa": (
        [
            "VIS-000-Q",
            "VIS-000-Q",
            "VIS-000-Q",
            "AAA-111-A",
            "BBB-222-B",
            "CCC-333-C",
            "DDD-444-D",
        ],
        [
            None,
            "",
            " ",
            "A1",
            "vis-000-q",
            "VIS-000-Q ",
            "ÑÑ１２",
            "ABCDEF",
            "A1" * 11,
            "A1-😀",
            "A1-\uffee",
        ],
    ),
    "barra_acceso": (
        ["1", "2"],
        [None, "0", "01", "12", "1.0", "+2", "2147483647", "2147483648", "1\n"],
    ),
    "foto": (
        [f"{number}.jpg" for number in range(40)],
        [None, "", "\xa0", 'a,"b"\\', "x" * 256],
    ),
    **dict.fromkeys(
        FLAG_FIELDS,
        (
            ["no", "no", "no", "sí"],
            [None, "", " SÍ\t", "1", "1.0", "si\u0301", "quizá"],
        ),
    ),
}
EDGE_CASE_YEARS = [None, "24", "2024.0", "2023", "2147483647"]
MALFORMED_DOCUMENTS = [
    "",
    " ",
    "[]",
    '[{"placa": "AAA-111-A"}]',
    "12",
    "null",
    '{"placa": "AAA',
    "{} {}",
    '{"hora": "1"} x',
]
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    HEADER,
    "2024-02-29,07:05:09",
    "," * 11,
    "," * 12,
    '"unclosed,sedan',
    'a"b,c',
    '"a"b,c',
]


def _random_fields(rng: random.Random) -> dict:
    record = {
        name: rng.choice(edge_cases if rng.random() < 0.15 else typical)
        for name, (typical, edge_cases) in VALUES.items()
    }
    if rng.random() < 1 / 3:
        record |= {"fecha": "2024-12-31", "hora": "23:59:59", "placa": "VIS-000-Q"}
    return record | {
        "anio": (
            rng.choice(EDGE_CASE_YEARS)
            if rng.random() < 0.15
            else (record["fecha"] or "")[:4]
        )
    }


def _random_lineage(rng: random.Random, index: int, record: dict) -> dict:
    event_date = datetime.fromisoformat(
        record["fecha"]
        if record["fecha"] in EDGE_CASE_DATES
        else rng.choice(EDGE_CASE_DATES)
    )
    return {
        "bronce_id": index * 7_000_000_019 % 10**11 - 10**9,
        "raw_loaded_at": event_date
        + timedelta(hours=rng.choice([0, 26, 26, 26, 48, 66, 24 * 400])),
        "source_file": rng.choice(["a.csv", "A.csv", "a.csv "]),
    }


def _random_json_document(rng: random.Random, record: dict) -> str:
    if rng.random() < 0.1:
        return rng.choice([*MALFORMED_DOCUMENTS, "{}"])
    fields = {key: record[field] for field, key in SOURCE_NAMES.items()}
    fields |= rng.choice(
        [
            {},
            {"barra_acceso": 1},
            {"año": 2024.0},
            {"engomado": True},
            {"Placa": {"placa": [1]}},
        ]
    )
    return json.dumps(
        dict(rng.sample(list(fields.items()), len(fields))),
        ensure_ascii=rng.random() < 0.5,
    )


def _random_csv_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_CSV_LINES)
    record = _random_fields(rng)
    quote_all = rng.random() < 0.2
    cells = [(record[name] or "").replace("\n", "\t") for name in RAW_FIELDS]
    return ",".join(
        '"' + c.replace('"', '""') + '"' if quote_all or set(c) & set('",') else c
        for c in cells
    )


def _lines(rng: random.Random) -> list[dict]:
    line_counts = {
        "big.csv": 300,
        "BIG.csv": 30,
        "año 100% a=b+[1]*.csv": 30,
        "_hidden.csv": 30,
        "header only.csv": 0,
    }
    files = {
        name: [f"\ufeff{HEADER}", *(_random_csv_line(rng) for _ in range(count))]
        for name, count in line_counts.items()
    }
    files |= {
        "again.csv": files["BIG.csv"],
        "blank header.csv": ["", *files["BIG.csv"][1:]],
    }
    return [
        {
            "source_file": name,
            "line_no": line_no,
            "delivered_at": datetime(2025, 6, 28)
            + timedelta(days=file_index + line_no % 2),
            "line_text": line,
        }
        for file_index, (name, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, 1)
    ]


def _random_log_entry(rng: random.Random, log_id: int) -> dict:
    timestamps = [None, *(datetime(2021, 4, 4, hour) for hour in range(5))]
    return {
        "log_id": log_id,
        "dag_id": rng.choice([None, "nightly", "nightly", "Nightly"]),
        "task_id": rng.choice([None, "load_to_gold", "load_to_gold", "validate_data"]),
        "execution_date": rng.choice(timestamps),
        "task_start_time": rng.choice(timestamps),
        "task_duration_seconds": rng.choice(
            [None, Decimal("1.01"), Decimal(rng.randrange(9999)) / 100]
        ),
        "status": rng.choice([None, "SUCCESS", "success", "FAILED"]),
        "records_processed": rng.choice([None, -1, 0, 800, 2**31 - 1]),
        "records_inserted": rng.choice([None, -1, 1, 2**31 - 1]),
    }


def write_edge_case_datasets(output_dir: Path) -> str:
    rng = random.Random(7)
    accesses = [_random_fields(rng) for _ in range(1200)]
    accesses = [
        record | _random_lineage(rng, index, record)
        for index, record in enumerate(accesses)
    ]
    ids = [record["bronce_id"] for record in accesses]
    corrections = [
        {
            "correction_id": correction_id,
            "bronce_id": rng.choice([None, 5, ids[0], ids[0], *rng.sample(ids, 4)]),
            "corrected_at": datetime(rng.choice([2020, 2026]), 1, rng.randint(1, 2)),
            **_random_fields(rng),
        }
        for correction_id in range(150)
    ]
    deletion_reasons = dict.fromkeys(ids[500::249], "carga de prueba") | dict.fromkeys(
        ids[501:520], "Carga de prueba"
    )
    return write_datasets(
        output_dir,
        access_records=accesses,
        bronze_documents=[
            record
            | {
                "anio": None,
                "fecha": None,
                "raw_record": _random_json_document(rng, record),
            }
            for record in accesses[:700]
        ],
        report_lines=_lines(rng),
        access_corrections=corrections + corrections[:20],
        bronze_deletions=[
            {
                "bronce_id": bronze_id,
                "deleted_at": datetime(2026, 1, 1),
                "motivo": deletion_reasons.get(bronze_id),
            }
            for bronze_id in ids[500:750] * 2
        ],
        execution_log=[_random_log_entry(rng, log_id) for log_id in range(100)],
        vehicle_catalog=[
            {
                "tipo_id": 9,
                "tipo_vehiculo": "sedan",
                "categoria_general": "Ligero",
                "es_activo": False,
            },
            {"tipo_id": 2**40, "tipo_vehiculo": "moto"},
            {
                "tipo_id": -3,
                "tipo_vehiculo": "SUV",
                "categoria_general": "Ligero",
                "es_activo": True,
            },
        ],
    )
