"""Strict JSON parsing and serialization with Spark's built-in functions.

By default ``from_json`` is permissive: it accepts single quotes, ignores content after the
first value, and coerces numbers where the schema expects a string. These helpers accept only
well-formed JSON and return null for fields of the wrong type.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    from_json,
    inline,
    json_object_keys,
    lit,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    when,
)

from tickflow.functions.numbers import ColumnOrName
from tickflow.schemas import Schema, to_ddl

_JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Serialization options: lossless, or compact (omits null fields and truncates to milliseconds).
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
COMPACT_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}

IS_OBJECT = "_is_object"

# Possible first characters of a JSON number, array, object or boolean.
_NON_STRING_START_CHARS = "-0123456789[{tf"


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: ColumnOrName, dtype: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``; null unless it is exactly one ``dtype`` value.

    The input is wrapped in an envelope that ends with its hash as a sentinel. The parser reaches
    the sentinel only if the input is complete and has no trailing content. Exploding a one-element
    array blocks predicate pushdown below the parse, where each filter would reparse the input.
    """
    envelope_and_hash = struct(
        _parse_in_envelope(json_col, f"value {dtype}, seal int"), F.hash(json_col)
    )
    parsed_df = df.select(
        "*", inline(array(envelope_and_hash)).alias(output_col, "_seal")
    )
    is_complete = col(output_col)["seal"] == col("_seal")
    return parsed_df.withColumn(
        output_col, when(is_complete, col(output_col)["value"])
    ).drop("_seal")


def _parse_in_envelope(json_col: ColumnOrName, schema_ddl: str) -> Column:
    sentinel = F.hash(json_col).cast("string")
    wrapped = concat(lit('{"value":'), json_col, lit(',"seal":'), sentinel, lit("}"))
    return from_json(wrapped, schema_ddl, _JSON_READ_OPTIONS)


def with_json_fields(
    df: DataFrame,
    json_col: ColumnOrName,
    schema: Schema,
    field_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the top-level JSON fields as columns, plus an ``IS_OBJECT`` flag for valid objects.

    ``field_mapping`` maps column names to JSON keys where they differ; keys that differ only by
    case are supported. A ``raw`` column accepts any JSON value as a string. Field values are
    undefined when the input is not a JSON object.
    """
    json_names = {name: name for name in schema} | dict(field_mapping or {})
    spark_types = {
        name: "string" if dtype == "raw" else dtype for name, dtype in schema.items()
    }
    json_schema = {json_names[name]: dtype for name, dtype in spark_types.items()}
    # A cast renames by position, which works where selecting by name would be ambiguous.
    record = col("_record").cast(f"struct<{to_ddl(spark_types)}>")
    fields = {
        name: (
            _string_or_null(record[name], json_col, json_names[name])
            if dtype == "string"
            else record[name]
        )
        for name, dtype in schema.items()
    }
    # The parser tolerates a malformed string as a type mismatch, unless it is skipping the field.
    not_null_checks = [
        record[name].isNotNull()
        for name, dtype in spark_types.items()
        if dtype == "string"
    ]
    is_well_formed = (
        reduce(and_, not_null_checks, lit(True))
        | _parse_in_envelope(json_col, "seal int").seal.isNotNull()
    )
    fields[IS_OBJECT] = col("_record").isNotNull() & is_well_formed
    parsed_df = with_parsed_json(
        df, "_record", json_col, f"struct<{to_ddl(json_schema)}>"
    )
    return parsed_df.withColumns(fields).drop("_record")


def _string_or_null(value: Column, json_col: ColumnOrName, name: str) -> Column:
    """Return the value if it was a JSON string, else null. Only ambiguous values are reparsed."""
    is_ambiguous = lit(_NON_STRING_START_CHARS).contains(substring(value, 1, 1))
    dtype = schema_of_variant(
        from_json(json_col, to_ddl({name: "variant"}), _JSON_READ_OPTIONS)[name]
    )
    return when(value.isNull() | ~is_ambiguous, value).when(dtype == "STRING", value)


def has_fields(json_col: ColumnOrName, field_mapping: Mapping[str, str]) -> Column:
    """Check whether a JSON object has a key for every mapped column, even if its value is null.

    The JSON is reparsed only if one of the parsed columns is null.
    """
    all_non_null = reduce(and_, (col(name).isNotNull() for name in field_mapping))
    missing_keys = array_except(
        lit(list(field_mapping.values())), json_object_keys(json_col)
    )
    return all_non_null | (size(missing_keys) == 0)


def to_messages(
    records: DataFrame, schema: Schema, options: dict[str, str] = LOSSLESS_JSON_OPTIONS
) -> DataFrame:
    """Serialize each record to ``msg_key`` (symbol) and ``msg_value`` (``schema`` fields as JSON)."""
    value = to_json(struct(*schema), options)
    return records.select(col("symbol").alias("msg_key"), value.alias("msg_value"))


def from_messages(messages: DataFrame, schema: Schema) -> DataFrame:
    """Deserialize ``to_messages`` output into columns, keeping the message key and raw value."""
    record = from_json("msg_value", to_ddl(schema))
    return messages.select("msg_key", "msg_value", inline(array(record)))
