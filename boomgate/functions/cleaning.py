"""Parsing and validation rules for the raw string fields of an access record.

Rules never raise: invalid input yields null, false or an error code. Several rules have a fast path for
the format that terminals normally send, so most rows skip trimming and case conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boomgate.functions.text import matches, null_if_empty, strip

# Maps keywords to canonical vehicle types. Earlier entries take precedence.
VEHICLE_KEYWORDS = {
    "sedan": "sedan",
    "moto": "moto",
    "camioneta": "camioneta",
    "carga": "carga",
    "suv": "suv",
    "minibus": "minibus",
    "pickup": "camioneta",
    "auto": "sedan",
}
VEHICLE_TYPES = tuple(dict.fromkeys(VEHICLE_KEYWORDS.values()))

# Accepted values for boolean flag fields. Unrecognized values are parsed as false.
TRUE_VALUES = ("sí", "si", "yes", "true", "1", "verdadero")
FALSE_VALUES = ("no", "false", "0", "falso")

# Allowed plate length, in code points.
MIN_PLATE_LENGTH = 4
MAX_PLATE_LENGTH = 20

# Error codes written to validation_errors.
MISSING_TIMESTAMP = "fecha_o_hora_vacia"
BAD_TIMESTAMP = "timestamp_parsing_error"
MISSING_TYPE = "tipo_vehiculo_vacio"
UNKNOWN_TYPE = "tipo_vehiculo_no_reconocido: "
MISSING_PLATE = "placa_vacia"
SHORT_PLATE = "placa_muy_corta"
LONG_PLATE = "placa_muy_larga"
MALFORMED_PLATE = "placa_formato_inválido"

# There is no year 0000.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_STANDARD_PLATE_PATTERN = r"[A-Z]{3}-\d[-\dA-Z]{0,15}"


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string, or return null if it is invalid. Surrounding whitespace is rejected."""
    return F.when(matches(text, _DATE_PATTERN), text.try_cast("date"))


def parse_hour(text: Column) -> Column:
    """Return the hour of an hour:minute:second string, or null if it is invalid. Surrounding whitespace is rejected."""
    return F.when(
        matches(text, _TIME_PATTERN), F.substring_index(text, ":", 1).try_cast("int")
    )


def combine_date_time(date: Column, time: Column) -> Column:
    """Build a ``timestamp_ntz`` from strings already validated by ``parse_date`` and ``parse_hour``."""
    return F.concat(date, F.lit(" "), time).try_cast("timestamp_ntz")


def parse_timestamp(date: Column, time: Column) -> Column:
    """Trim and parse date and time strings into a ``timestamp_ntz``, or return null if they are invalid."""
    timestamp_text = F.concat(strip(date), F.lit(" "), strip(time))
    return F.when(
        matches(timestamp_text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        timestamp_text.try_cast("timestamp_ntz"),
    )


def timestamp_error(date: Column, time: Column, parsed_ts: Column) -> Column:
    """Return the error code for a null ``parse_timestamp`` result: a missing field or an unparseable value."""
    return F.when(date.isNull() | time.isNull(), MISSING_TIMESTAMP).when(
        parsed_ts.isNull(), BAD_TIMESTAMP
    )


def normalize_vehicle_text(raw: Column) -> Column:
    """Trim and lowercase a vehicle description, removing accents from á and ó only."""
    normalized = F.replace(
        F.replace(F.lower(strip(raw)), F.lit("á"), F.lit("a")), F.lit("ó"), F.lit("o")
    )
    return F.when(raw.isin(*VEHICLE_TYPES), raw).otherwise(normalized)


def match_vehicle_type(normalized: Column) -> Column:
    """Return the vehicle type whose keyword appears in a normalized description, or null if none does."""
    return F.coalesce(
        *[
            F.when(normalized.contains(keyword), vehicle_type)
            for keyword, vehicle_type in VEHICLE_KEYWORDS.items()
        ]
    )


def vehicle_type_error(raw: Column, normalized: Column, matched_type: Column) -> Column:
    """Return the error code for a missing or unknown type. Unknown types include the raw value for traceability."""
    return F.when(null_if_empty(normalized).isNull(), MISSING_TYPE).when(
        matched_type.isNull(), F.concat(F.lit(UNKNOWN_TYPE), raw)
    )


def normalize_plate(plate: Column | str) -> Column:
    """Trim and uppercase a plate, returning null if the result is empty."""
    return null_if_empty(F.upper(strip(plate)))


def plate_error(plate: Column) -> Column:
    """Return the first applicable plate error: missing, too short, too long, or lacking a letter or a digit."""
    normalized = F.upper(strip(plate))
    return (
        F.when(matches(plate, _STANDARD_PLATE_PATTERN), None)
        .when(plate.isNull() | (normalized == ""), MISSING_PLATE)
        .when(F.length(normalized) < MIN_PLATE_LENGTH, SHORT_PLATE)
        .when(F.length(normalized) > MAX_PLATE_LENGTH, LONG_PLATE)
        .when(~normalized.rlike(r"(?s)^(?=.*\p{L}).*\p{Nd}"), MALFORMED_PLATE)
    )


def parse_flag(raw: Column) -> Column:
    """Return true if the normalized value is in ``TRUE_VALUES``, and false for anything else, including null."""
    return F.when(raw.isNull() | (raw == "no"), False).otherwise(
        (raw == "sí") | F.lower(strip(raw)).isin(*TRUE_VALUES)
    )


def is_invalid_flag(raw: Column) -> Column:
    """Return true if the value is not a recognized boolean string. Null is not considered invalid."""
    return (
        raw.isNotNull()
        & ~raw.isin("sí", "no")
        & ~F.lower(strip(raw)).isin(*TRUE_VALUES, *FALSE_VALUES)
    )


def parse_integer(raw: Column) -> Column:
    """Parse a string of ASCII digits as an int. Return null on overflow or any other input."""
    return F.when(matches(raw, r"\d+"), raw.try_cast("int"))
