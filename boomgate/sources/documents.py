"""Parse bronze JSON documents into the twelve raw string fields."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boomgate.schemas import SOURCE_NAMES, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_RAW_STRUCT_TYPE = f"struct<{to_ddl(dict.fromkeys(SOURCE_NAMES.values(), 'string'))}>"

# Spark would round-trip decimals, exponents and -0 through a double, so they are parsed as strings with this prefix.
_NUMBER_SENTINEL = uuid.uuid4().hex
_FLOAT_PREFILTER_PATTERN = r"[:,\[]\s*+(?:-0|-?+[0-9]++[.eE])"
_NEXT_FLOAT_PATTERN = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?:0|-?[1-9][0-9]*+)(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)


def with_parsed_document(df: DataFrame, data_type: str) -> DataFrame:
    """Parse ``raw_record`` into a ``document`` struct or map, which is null unless the input is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    that ends with a checksum of the text. The checksum is parsed as the second and last element only if
    the document spans the entire input.
    """
    checksum = F.xxhash64("raw_record").cast("string")
    envelope = F.concat(
        F.lit('{"items":['), "raw_record", F.lit(',{"fecha":"'), checksum, F.lit('"}]}')
    )
    is_well_formed = F.expr("_parsed.fault IS NULL AND size(_parsed.items) = 2") & (
        F.get("_parsed.items", 1).fecha == checksum
    )
    return (
        df.withColumn(
            "_parsed",
            F.from_json(
                envelope,
                f"items array<{data_type}>, fault string",
                _STRICT_JSON_OPTIONS,
            ),
        )
        # The generator blocks predicate pushdown, which would reparse the document for each filter.
        .withColumn(
            "document",
            F.explode_outer(F.when(is_well_formed, F.slice("_parsed.items", 1, 1))),
        ).drop("_parsed")
    )


def _strip_number_sentinels(value: Column) -> Column:
    restored = F.regexp_replace(
        value, f'^{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*+)"', "$1"
    )
    return F.when(value.contains(_NUMBER_SENTINEL), restored).otherwise(value)


def with_raw_fields(documents: DataFrame) -> DataFrame:
    """Replace ``raw_record`` with its raw fields and a ``readable`` flag, true if it is exactly one JSON object.

    Booleans and nested values are serialized as compact JSON, and numbers keep their original formatting.
    The bronze ``anio`` and ``fecha`` columns are overwritten with the document's values.
    """
    raw_json = F.col("raw_record")
    tagged_json = F.when(
        raw_json.rlike(_FLOAT_PREFILTER_PATTERN),
        F.regexp_replace(raw_json, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'),
    )
    parsed = with_parsed_document(
        documents.withColumn("raw_record", tagged_json.otherwise(raw_json)),
        _RAW_STRUCT_TYPE,
    )
    # Stripping sentinels with a separate expression per field generates a method too large for the JVM to JIT-compile.
    values = F.array(*[F.expr(f"document.`{key}`") for key in SOURCE_NAMES.values()])
    restored_values = F.when(
        raw_json.contains(_NUMBER_SENTINEL),
        F.transform(values, _strip_number_sentinels),
    ).otherwise(values)
    fields = {
        field: F.get("_values", index) for index, field in enumerate(SOURCE_NAMES)
    }
    with_values = parsed.withColumns(
        {"readable": F.isnotnull("document"), "_values": restored_values}
    )
    return with_values.withColumns(fields).drop("document", "raw_record", "_values")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Return the raw fields and lineage columns of each document, dropping malformed documents."""
    return with_raw_fields(documents).filter("readable").drop("readable")
