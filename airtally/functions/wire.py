"""Parse and serialize the JSON wire format of sensor readings.

`from_json` alone is not strict enough: it ignores content after the first value, parses a quoted "NaN" as a number,
and treats a numeric type mismatch as malformed JSON. Payloads that may be affected are parsed a second time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_replace,
    schema_of_variant,
    sha2,
    struct,
    substring_index,
    to_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from airtally.functions.shapes import alias_columns, with_column_evaluated_once
from airtally.functions.values import is_finite, null_to_zero
from airtally.schemas import WIRE_FIELDS, WIRE_READING_SCHEMA

# Set while `explode_payload_items` is evaluated so that duplicate keys in an item resolve to the last value, as in a whole message.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_NUMERIC_FIELDS = [
    name for name, data_type in WIRE_FIELDS.items() if data_type == "double"
]
_RAW_READING_SCHEMA = ", ".join(
    f"`{name}` {'variant' if name in _NUMERIC_FIELDS else 'string'}"
    for name in WIRE_FIELDS
)
_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damage",
}
_JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}


def with_parsed_reading(messages: DataFrame) -> DataFrame:
    """Add a `reading` struct of wire fields, null unless `payload` is exactly one well-formed UTF-8 JSON object."""
    text = _payload_text()
    first_parse = col("_first_try")
    second_parse = col("_second_try")
    parsed_df = with_column_evaluated_once(
        messages,
        "_first_try",
        from_json(text, f"{WIRE_READING_SCHEMA}, damage string", _JSON_READ_OPTIONS),
    )
    parsed_df = with_column_evaluated_once(
        parsed_df,
        "_is_sure",
        _is_single_flat_object(col("payload").cast("string"), first_parse),
    )
    needs_reparse = (
        ~col("_is_sure") & _starts_with_bracket(text, "{") & _is_single_json_value(text)
    )
    raw_reading = when(
        needs_reparse, from_json(text, _RAW_READING_SCHEMA, _JSON_READ_OPTIONS)
    )
    typed_fields = {
        name: (
            _variant_to_double(second_parse[name])
            if name in _NUMERIC_FIELDS
            else second_parse[name]
        )
        for name in WIRE_FIELDS
    }
    reading = when(col("_is_sure"), first_parse.dropFields("damage")).when(
        second_parse.isNotNull(), struct(*alias_columns(typed_fields))
    )
    reparsed_df = with_column_evaluated_once(parsed_df, "_second_try", raw_reading)
    return with_column_evaluated_once(reparsed_df, "reading", reading).drop(
        "_first_try", "_is_sure", "_second_try"
    )


def explode_payload_items(messages: DataFrame) -> DataFrame:
    """Explode each JSON object or array payload into one row per object, with its `item` index and `reading`."""
    text, element = _payload_text(), col("_element")
    array_json = when(_starts_with_bracket(text, "["), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    elements = when(
        _is_single_json_value(text),
        from_json(array_json, "array<variant>", _JSON_READ_OPTIONS),
    )
    fields = {
        name: try_variant_get(element, f"$.{name}", "variant") for name in WIRE_FIELDS
    }
    typed_fields = {
        name: (
            _variant_to_double(value)
            if name in _NUMERIC_FIELDS
            else value.cast("string")
        )
        for name, value in fields.items()
    }
    items_df = messages.select("*", posexplode(elements).alias("item", "_element"))
    objects_df = items_df.filter(schema_of_variant(element).startswith("OBJECT"))
    return with_column_evaluated_once(
        objects_df, "reading", struct(*alias_columns(typed_fields))
    ).drop("_element")


def encode_payload(time_col: str = "event_time") -> Column:
    """Serialize the wire field columns as UTF-8 JSON, reading `timestamp` from `time_col`."""
    fields = [
        col(time_col if name == "timestamp" else name).alias(name)
        for name in WIRE_FIELDS
    ]
    text = to_json(struct(*fields), _JSON_WRITE_OPTIONS)
    unquoted = regexp_replace(
        text, rf'("(?:{"|".join(_NUMERIC_FIELDS)})":)"(NaN|-?Infinity)"', "$1$2"
    )
    return (
        when(_all_finite([col(name) for name in _NUMERIC_FIELDS]), text)
        .otherwise(unquoted)
        .cast("binary")
    )


def _payload_text() -> Column:
    return try_validate_utf8(col("payload").cast("string"))


def _is_single_flat_object(text: Column, reading: Column) -> Column:
    """Check for a clean parse with finite numbers. Ending at the first closing brace rules out trailing content."""
    ends_at_first_brace = octet_length(
        substring_index(text, "}", 1)
    ) + 1 == octet_length(text)
    return (
        reading["damage"].isNull()
        & ends_at_first_brace
        & _all_finite([reading[name] for name in _NUMERIC_FIELDS])
    )


def _starts_with_bracket(text: Column, bracket: str) -> Column:
    return ltrim(text, lit(" \t\r\n")).startswith(bracket)


def _is_single_json_value(text: Column) -> Column:
    """Check that `[text, sentinel]` parses as two elements. The sentinel is the text's hash, so the text cannot contain it."""
    sentinel = sha2(text, 256)
    elements = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _JSON_READ_OPTIONS,
    )
    return F.slice(elements, 2, 2) == array(sentinel)


def _variant_to_double(value: Column) -> Column:
    """Cast a variant to double, returning null unless it holds a JSON number."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def _all_finite(numbers: list[Column]) -> Column:
    return is_finite(sum(null_to_zero(number) for number in numbers))
