"""Tests for row-level cleaning and validation rules. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from boomgate.functions.arithmetic import percent, ratio
from boomgate.functions.cleaning import normalize_plate
from boomgate.operators import silver
from boomgate.schemas import FLAG_FIELDS
from tests.building import access, make_df, records
from tests.comparing import collect_sorted_tuples

DAY = date(2024, 3, 7)
MOMENT = datetime(2024, 3, 7, 7, 5, 9)
MISSING = "fecha_o_hora_vacia"
UNPARSABLE = "timestamp_parsing_error"


def collect_step_results(spark, step, accesses, *columns):
    """Apply a step to the access records and return the selected columns in input order."""
    return [
        row[1:]
        for row in collect_sorted_tuples(
            step(records(spark, accesses)), "bronce_id", *columns
        )
    ]


@pytest.mark.parametrize(
    ("fecha", "hora", "expected"),
    [
        ("2024-03-07", "07:05:09", (MOMENT, DAY, 7, None)),
        ("2024-3-7", "7:5:9", (MOMENT, DAY, 7, None)),
        ("\t2024-03-07\xa0", "07:05:09", (MOMENT, None, 7, None)),
        ("2024-03-07", "07:05:09\n", (MOMENT, DAY, None, None)),
        (
            "2021-04-04",
            "02:30:00",
            (datetime(2021, 4, 4, 2, 30), date(2021, 4, 4), 2, None),
        ),
        (None, "07:05:09", (None, None, 7, MISSING)),
        ("nonsense", None, (None, None, None, MISSING)),
        ("", "07:05:09", (None, None, 7, UNPARSABLE)),
        ("2023-02-29", "07:05:09", (None, None, 7, UNPARSABLE)),
        ("0000-01-01", "07:05:09", (None, None, 7, UNPARSABLE)),
        ("24-03-07", "07:05:09", (None, None, 7, UNPARSABLE)),
        ("２０２４-03-07", "07:05:09", (None, None, 7, UNPARSABLE)),
        ("2024-03-07 07:05:09", "", (None, None, None, UNPARSABLE)),
        ("2024-03-07", "24:00:00", (None, DAY, None, UNPARSABLE)),
        ("2024-03-07", "07:05:60", (None, DAY, None, UNPARSABLE)),
        ("2024-03-07", "07:05", (None, DAY, None, UNPARSABLE)),
        ("2024-03-07", "07:05:09Z", (None, DAY, None, UNPARSABLE)),
    ],
)
def test_parses_date_and_time(spark, fecha, hora, expected):
    columns = ("ts", "fecha", "hora", "timestamp_error")
    assert collect_step_results(
        spark, silver.parse_times, [access(fecha=fecha, hora=hora)], *columns
    ) == [expected]


def test_normalizes_vehicle_types(spark):
    cases = {
        "sedan": ("sedan", None),
        "\xa0SEDÁN\n": ("sedan", None),
        "Automóvil": ("sedan", None),
        "Motocicleta": ("moto", None),
        "pickup": ("camioneta", None),
        "suv camioneta": ("camioneta", None),
        "auto de carga": ("carga", None),
        "pickup suv": ("suv", None),
        "Camión": ("camion", "tipo_vehiculo_no_reconocido: Camión"),
        "minibús": ("minibús", "tipo_vehiculo_no_reconocido: minibús"),
        "seda\u0301n": ("seda\u0301n", "tipo_vehiculo_no_reconocido: seda\u0301n"),
        " Otro ": ("otro", "tipo_vehiculo_no_reconocido:  Otro "),
        "x" * 5000 + "moto": ("moto", None),
        " \t": (None, "tipo_vehiculo_vacio"),
        None: (None, "tipo_vehiculo_vacio"),
    }
    accesses = [access(tipo_vehiculo=text) for text in cases]
    actual = collect_step_results(
        spark, silver.normalize_vehicle_types, accesses, "tipo_vehiculo", "type_error"
    )
    assert dict(zip(cases, actual)) == cases


def test_validates_and_normalizes_plates(spark):
    cases = {
        "AAA-111-A": ("AAA-111-A", None),
        "\tab 1\xa0": ("AB 1", None),
        "ñ-１２": ("Ñ-１２", None),
        "A\n\n1": ("A\n\n1", None),
        "AAA-" + "1" * 16: ("AAA-" + "1" * 16, None),
        "AAA-" + "1" * 17: ("AAA-" + "1" * 17, "placa_muy_larga"),
        " A1😀 ": ("A1😀", "placa_muy_corta"),
        "ABCD": ("ABCD", "placa_formato_inválido"),
        "1234": ("1234", "placa_formato_inválido"),
        "ABC²": ("ABC²", "placa_formato_inválido"),
        "\u2003": (None, "placa_vacia"),
        None: (None, "placa_vacia"),
    }

    def validate_and_normalize(df):
        return silver.validate_plates(df).withColumn("normal", normalize_plate("placa"))

    actual = collect_step_results(
        spark,
        validate_and_normalize,
        [access(placa=text) for text in cases],
        "normal",
        "plate_error",
    )
    assert dict(zip(cases, actual)) == cases


def test_parses_boolean_flags(spark):
    cases = dict.fromkeys(
        ["sí", " SÍ\n", "si", "Yes", "TRUE", "1", "verdadero\xa0"], True
    )
    cases |= dict.fromkeys(
        ["no", "0", "falso", "1.0", "si\u0301", "s", "", None], False
    )
    accesses = [access(**dict.fromkeys(FLAG_FIELDS, text)) for text in cases]
    actual = collect_step_results(
        spark, silver.type_flags_and_integers, accesses, *FLAG_FIELDS
    )
    assert actual == [(value,) * len(FLAG_FIELDS) for value in cases.values()]


def test_parses_integers(spark):
    cases = {"2": 2, "01": 1, "0": 0, "0" * 30 + "7": 7, "2147483647": 2147483647}
    cases |= dict.fromkeys(
        ["2147483648", "1.0", "+2", "-1", " 1", "1\n", "１", "", None]
    )
    accesses = [access(barra_acceso=text, anio=text) for text in cases]
    actual = collect_step_results(
        spark, silver.type_flags_and_integers, accesses, "barra_acceso", "anio"
    )
    assert actual == [(value, value) for value in cases.values()]


def test_validation_errors_are_ordered_and_solely_determine_validity(spark):
    accesses = [
        access(fecha=" 2024-03-07", anio=None, barra_acceso="nine", engomado="?"),
        access(placa="A1"),
        access(hora=None, tipo_vehiculo="bici", placa=None),
    ]
    assert collect_step_results(
        spark, silver.clean, accesses, "is_valid", "validation_errors"
    ) == [
        (True, None),
        (False, ["placa_muy_corta"]),
        (False, [MISSING, "tipo_vehiculo_no_reconocido: bici", "placa_vacia"]),
    ]


def test_duplicates_match_on_exact_plate_and_parsed_timestamp(spark):
    cases = [
        (access(), "DUPLICADO"),
        (access(fecha="2024-3-7", barra_acceso="2"), "DUPLICADO"),
        (access(placa="aaa-111-a"), None),
        (access(hora="07:05:10"), None),
        (access(hora="late"), "DUPLICADO"),
        (access(fecha=None), "DUPLICADO"),
        (access(placa=None), "DUPLICADO"),
        (access(placa=None), "DUPLICADO"),
        (access(placa=""), None),
    ]
    actual = collect_step_results(
        spark, silver.to_silver, [record for record, _ in cases], "duplicate_marker"
    )
    assert actual == [(marker,) for _, marker in cases]


def test_derives_weekday_and_time_band(spark):
    daytime_bands = [
        "Matutina (6-9)",
        "Mañana (9-12)",
        "Mediodía (12-15)",
        "Tarde (15-18)",
        "Atardecer (18-21)",
    ]
    hourly_bands = [
        band
        for band in ["Nocturno (21-6)"] * 2 + daytime_bands + ["Nocturno (21-6)"]
        for _ in range(3)
    ]
    accesses = [
        *(access(hora=f"{hour}:00:00") for hour in range(24)),
        access(fecha=None, hora=None),
    ]
    actual = collect_step_results(
        spark,
        lambda df: silver.enrich(silver.clean(df)),
        accesses,
        "dia_semana",
        "franja_horaria",
    )
    assert actual == [
        *(("Thursday", band) for band in hourly_bands),
        (None, "Nocturno (21-6)"),
    ]


def test_ratios_round_half_away_from_zero(spark):
    def expected_ratio(numerator, denominator):
        return (
            float(
                (Decimal(numerator) / denominator).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            )
            if denominator > 0
            else None
        )

    pairs = [
        (a, b)
        for a in (-201, -1, 0, 1, 201, 1005, 10**13 + 5)
        for b in (-1, 0, 3, 200, 800, 1000)
    ]
    df = make_df(spark, {"a": "bigint", "b": "bigint"}, pairs)
    actual_df = df.withColumns({"ratio": ratio("a", "b"), "percent": percent("a", "b")})
    assert collect_sorted_tuples(actual_df, *actual_df.columns) == [
        (a, b, expected_ratio(a, b), expected_ratio(100 * a, b)) for a, b in pairs
    ]
