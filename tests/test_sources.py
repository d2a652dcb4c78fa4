"""Test JSON document parsing and CSV ingestion. The malformed inputs are synthetic."""

import gzip
import json
from datetime import date, datetime

import pytest

from boomgate.jobs.extract import extract
from boomgate.operators.silver import validate_plates
from boomgate.reports.lineage import schema_drift
from boomgate.schemas import RAW_FIELDS
from boomgate.sources import deliveries
from boomgate.sources.archive import HEADER, Archive
from boomgate.sources.datasets import DATASET_SCHEMAS
from boomgate.sources.documents import parse_documents, with_raw_fields
from tests.building import access, to_csv_line, write_csv, documents, make_df
from tests.comparing import collect_sorted_tuples


def read_bronze_documents(warehouse):
    return [
        json.loads(text)
        for _, text in collect_sorted_tuples(
            warehouse.bronze.read(), "bronce_id", "raw_record"
        )
    ]


def test_only_single_well_formed_json_object_is_readable(spark):
    readable = [
        "{}",
        ' \n{"placa": "A"}\t',
        '{"fault": 1, "items": [2]}',
        '{"placa": "}]"}',
    ]
    unreadable = [
        *("", " ", "null", "7", '"text"', "[]", "[{}]"),
        *(
            '{"placa": "A',
            '{"placa": "A"',
            '{"placa": "A",}',
            "{'placa': 'A'}",
            "{placa: 1}",
            '{"placa": NaN}',
        ),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "{}]}",
            '{},{"fecha":"1"}]}',
            '{"placa": 01}',
            '{"placa": "a\nb"}',
        ),
        *('{"other": "\\x"}', '{"other": [1,]}'),
    ]
    rows = collect_sorted_tuples(
        with_raw_fields(documents(spark, readable + unreadable)),
        "bronce_id",
        "readable",
    )
    actual = {
        text: is_readable
        for text, (_, is_readable) in zip(readable + unreadable, rows, strict=True)
    }
    assert actual == dict.fromkeys(readable, True) | dict.fromkeys(unreadable, False)


def test_json_values_are_parsed_as_strings(spark):
    cases = {
        '{"placa": " a\\"\\u00f1 ", "a\\u00f1o": 2024}': (' a"ñ ', "2024"),
        '{"año": 2024.0, "placa": true}': ("true", "2024.0"),
        '{"placa": "", "año": null}': ("", None),
        '{"Placa": "A", "anio": "2024", "inner": {"placa": "B"}}': (None, None),
        '{"placa": "first", "placa": "last", "año": 1, "año": null}': ("last", None),
        '{"placa": [1, "a b"], "año": {"x" : null}}': ('[1,"a b"]', '{"x":null}'),
    }
    rows = collect_sorted_tuples(
        parse_documents(documents(spark, cases)), "bronce_id", "placa", "anio"
    )
    assert [row[1:] for row in rows] == list(cases.values())


def test_json_numbers_preserve_original_formatting(spark):
    numbers = [
        "12345678.0",
        "0.0001",
        "1e400",
        "-0",
        "1.50",
        "-2E-3",
        "1234567890.123456789012",
        "1" * 30,
    ]
    cases = {
        f'{{"foto": "a:1.50,", "x": -7, "placa" : {number}\n}}': number
        for number in numbers
    }
    cases['{"foto": "a:1.50,", "placa": [1.50, {"b": 1e3}, "2.50"]}'] = (
        '[1.50,{"b":1e3},"2.50"]'
    )
    malformed = [
        '{"placa": 01.5}',
        '{"placa": 1.5.5}',
        "{1.5: 2}",
        '{"placa": --1.5}',
        '{"placa": 1.}',
        '{"a": 1.5} 2.5',
    ]
    parsed_df = parse_documents(documents(spark, [*cases, *malformed]))

    assert [
        row[1:]
        for row in collect_sorted_tuples(parsed_df, "bronce_id", "foto", "placa")
    ] == [("a:1.50,", n) for n in cases.values()]
    assert (
        validate_plates(parsed_df).filter("bronce_id = 1").first().plate_error
        == "placa_formato_inválido"
    )


def test_schema_drift_distinguishes_json_types(spark):
    texts = [
        '{"a\\u00f1o": "1", "x": "{\\"", "y": [1], "": "true"}',
        '{"año": 1, "x": {"nested": 1}, "y": null}',
        '{"año": "first", "año": 1e3, "x": false, "y": -123456789012345678901234567890}',
        '{"año": 1.0}',
        '{"cut": 1',
    ]
    assert collect_sorted_tuples(
        schema_drift(documents(spark, texts)),
        "campo",
        "tipo_json",
        "documentos",
        "esperado",
    ) == [
        ("", "string", 1, False),
        ("año", "decimal", 2, True),
        ("año", "integer", 1, True),
        ("año", "string", 1, True),
        ("x", "boolean", 1, False),
        ("x", "object", 1, False),
        ("x", "string", 1, False),
        ("y", "array", 1, False),
        ("y", "integer", 1, False),
        ("y", "null", 1, False),
    ]


def test_csv_to_json_conversion_omits_null_fields(warehouse, landing):
    cases = {
        '"a,b","say ""hi""",c\\': {
            "fecha": "a,b",
            "hora": 'say "hi"',
            "tipo_vehiculo": "c\\",
        },
        '"c:\\",""""," "': {"fecha": "c:\\", "hora": '"', "tipo_vehiculo": " "},
        ' a\t,,"",null': {"fecha": " a\t", "placa": "null"},
        "#no comment": {"fecha": "#no comment"},
        "," * 11: {},
        "," * 11 + "2024": {"año": "2024"},
        HEADER: {name: name for name in HEADER.split(",")},
    }
    write_csv(landing / "gate.csv", ["", *cases, "   "])
    extract(warehouse, str(landing))
    assert read_bronze_documents(warehouse) == list(cases.values())


def test_malformed_lines_are_quarantined_unchanged(warehouse, landing):
    malformed = [
        "," * 12,
        '"unclosed,x',
        'stray"quote,x',
        '"closed"early,x',
        ' "padded",x',
    ]
    write_csv(landing / "gate.csv", [*malformed, access(fecha=" 2024-3-7 ")])
    result = extract(warehouse, str(landing))

    assert (result.processed, result.inserted, result.failed) == (6, 1, 5)
    quarantined = collect_sorted_tuples(
        warehouse.bronze.quarantined_lines(), "source_file", "line_text"
    )
    assert quarantined == [("gate.csv", line) for line in sorted(malformed)]
    assert collect_sorted_tuples(warehouse.bronze.read(), "anio", "fecha") == [
        (2024, date(2024, 3, 7))
    ]


def test_skips_only_first_line_and_empty_or_space_only_lines(warehouse, landing):
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}2024-03-07"
    valid = [bom_line, "\t", " \t ", "\x00", "\x1f", "\xa0", bom_line]
    skipped = ["", "   "]
    malformed = ['"']
    (landing / "blank header.csv").write_text(
        "\n".join(["", *valid, *skipped, *malformed]), encoding="utf-8"
    )
    write_csv(landing / "usual.csv", [*valid, *skipped, *malformed])
    result = extract(warehouse, str(landing))

    assert (result.inserted, result.failed) == (2 * len(valid), 2 * len(malformed))
    assert read_bronze_documents(warehouse) == [{"fecha": line} for line in valid] * 2
    assert collect_sorted_tuples(
        warehouse.bronze.read().select("fecha").distinct(), "fecha"
    ) == [(None,)]


def test_file_split_across_partitions_skips_only_header(spark, landing):
    session = spark.newSession()
    lines = [f"line {i}" for i in range(500)]
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    write_csv(landing / "gate.csv", lines)
    assert collect_sorted_tuples(
        deliveries.read_lines(session, str(landing)), "line"
    ) == sorted(zip(lines))


def test_ignored_files_are_reported(warehouse, landing):
    (landing / "north").mkdir()
    for name in ("gate.CSV", "_x.csv", "north/.y,z.csv", "notes.txt", "_SUCCESS"):
        write_csv(landing / name, [access()])
    result = extract(warehouse, str(landing))

    assert (result.inserted, result.details["ignored_files"]) == (1, 3)
    assert [path.rpartition("/")[2] for path in result.details["ignored"]] == [
        "_x.csv",
        ".y,z.csv",
        "notes.txt",
    ]
    assert extract(warehouse, str(landing), patterns=["*.txt"]).inserted == 1


def test_backlog_is_split_by_files_per_load_limit(warehouse, landing, monkeypatch):
    monkeypatch.setattr("boomgate.jobs.extract.FILES_PER_LOAD", 2)
    for i in range(3):
        write_csv(landing / f"{i}.csv", [access()])
    result = extract(warehouse, str(landing))
    assert (result.inserted, result.details["load_ids"]) == (3, [1, 2])


def test_extract_handles_crlf_compression_and_subdirectories(warehouse, landing):
    content = f"\ufeff{HEADER}\r\n{to_csv_line(access())}\r\n\r\n".encode()
    (landing / "north").mkdir()
    (landing / "north" / "año [1] 50%+.csv").write_bytes(content)
    (landing / "packed.csv.gz").write_bytes(gzip.compress(content))
    extract(warehouse, str(landing))

    fields = tuple(access()[name] for name in RAW_FIELDS)
    actual = collect_sorted_tuples(
        parse_documents(warehouse.bronze.read()), "source_file", *RAW_FIELDS
    )
    assert actual == [("año [1] 50%+.csv", *fields), ("packed.csv.gz", *fields)]


def test_each_file_is_loaded_once_with_unique_ids(warehouse, landing):
    write_csv(landing / "first.csv", [access(), access(), '"bad'])
    extract(warehouse, str(landing))
    before = collect_sorted_tuples(
        warehouse.bronze.read(), "bronce_id", "raw_loaded_at"
    )
    write_csv(landing / "same {again} 50%+.csv", [access(), access(), '"bad'])

    assert [extract(warehouse, str(landing)).inserted for _ in range(2)] == [2, 0]
    after = collect_sorted_tuples(warehouse.bronze.read(), "bronce_id", "raw_loaded_at")
    assert after[:2] == before and len(dict(after)) == 4
    assert warehouse.bronze.quarantined_lines().count() == 2


def test_missing_input_fails_before_anything_is_written(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        extract(warehouse, str(tmp_path / "absent.csv"))
    assert list(tmp_path.iterdir()) == []


def test_archived_file_round_trips_when_split_into_parts(spark, landing):
    texts = [
        f"line {line_number}" if line_number % 4 else "" for line_number in range(2, 30)
    ]
    rows = [
        ("big.csv", line_number, datetime(2024, 1, 1), text)
        for line_number, text in enumerate([HEADER, *texts], 1)
    ]
    Archive(
        make_df(spark, DATASET_SCHEMAS["report_lines"], rows[::-1]), lines_per_part=4
    ).unpack(str(landing))

    lines_df = deliveries.read_lines(spark, str(landing))
    assert lines_df.select("part").distinct().count() == 8
    assert collect_sorted_tuples(lines_df, "source_file", "line") == sorted(
        ("big.csv", text) for text in texts if text
    )
