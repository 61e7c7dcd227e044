"""Encode and parse line protocol, the text format used by time-series databases: `name,tag=v field=v nanoseconds`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring_index,
    timestamp_micros,
    try_validate_utf8,
    unix_micros,
    when,
)

from airtally.functions.values import is_finite

_TAG_ESCAPES = {
    ",": r"\,",
    " ": r"\ ",
    "=": r"\=",
    "\t": r"\t",
    "\n": r"\n",
    "\r": r"\r",
}
_NAME = r"(?:[^=\\\n]++|\\=?+)++"
_VALUE = r'[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|-?\d+i|\d+u|(?i:t|true|f|false)|""'
_TAGS = rf"^(?:\n{_NAME}={_NAME})*+\z"
_FIELDS = rf"^(?:\n{_NAME}=(?:{_VALUE})(?=\n|\z))++\z"
# Backslashes cannot be escaped, so in a series key a delimiter after one still splits if a plain `name=` follows.
_PLAIN_NAME = r"[^,= \\]++="
_SERIES_KEY = rf"^(?:[^ ]++|(?<=\\) (?!{_PLAIN_NAME}))*+"
_FIELD_SET = r"^(?:[^ ]++|(?<=\\) )*+"
_TAG_COMMA = rf",(?:(?<!\\,)|(?={_PLAIN_NAME}))"
_FIELD_COMMA = r",(?<!\\,)"
_SPACE = r" (?<!\\ )"
_TEXT_FIELD = r'="(?:[^"\\]++|\\.)*+"'


def escape_tag(value: Column) -> Column:
    for character, escape in _TAG_ESCAPES.items():
        value = replace(value, lit(character), lit(escape))
    return value


def series_key(measurement: str, tags: Sequence[str]) -> Column:
    """Encode the measurement and its tags, sorted by name. Empty tags are omitted as the protocol disallows them."""
    pairs = [
        when(col(tag) != "", concat(lit(f"{tag}="), escape_tag(col(tag))))
        for tag in sorted(tags)
    ]
    return concat_ws(",", lit(measurement), *pairs)


def field_set(float_cols: Sequence[str], integer_cols: Sequence[str]) -> Column:
    """Encode the fields, sorted by name. Null, NaN and infinity are omitted as the protocol cannot represent them."""
    encoded = {
        name: when(is_finite(name), col(name).cast("string")) for name in float_cols
    }
    encoded |= {
        name: concat(col(name).cast("string"), lit("i")) for name in integer_cols
    }
    return concat_ws(
        ",", *(concat(lit(f"{name}="), encoded[name]) for name in sorted(encoded))
    )


def epoch_nanos(time_col: Column | str) -> Column:
    """Return epoch nanoseconds as a string, because timestamps from a faulty clock can overflow a bigint."""
    micros = unix_micros(time_col)
    return when(micros == 0, "0").otherwise(concat(micros.cast("string"), lit("000")))


def line(series: Column, fields: Column, time_col: Column | str) -> Column:
    return concat_ws(" ", series, fields, epoch_nanos(time_col))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into `measurement`, `tags`, `fields` and `time`, prefixing each key-value pair with a newline.

    `time` is null if missing or invalid, and `is_well_formed` validates the rest. String field values are blanked.
    Tags and fields remain strings because Spark recompiles the `split` regex per row and interprets array lambdas.
    """
    remainder = ltrim(_strip_prefix("text", "key"))
    blanked_remainder = when(
        col("text").contains('="'), regexp_replace(remainder, _TEXT_FIELD, '=""')
    ).otherwise(remainder)
    is_well_formed = (
        ~col("nanos").rlike(_SPACE)
        & col("tags").rlike(_TAGS)
        & col("fields").rlike(_FIELDS)
    )
    return (
        lines.withColumn("text", btrim(try_validate_utf8("line"), lit(" \t")))
        .withColumn("key", _first_token("text", _SERIES_KEY))
        .withColumns(
            {
                "series": _commas_to_newlines("key", _TAG_COMMA),
                "rest": blanked_remainder,
            }
        )
        .withColumns(
            {
                "measurement": substring_index("series", "\n", 1),
                "pairs": _first_token("rest", _FIELD_SET),
            }
        )
        .withColumns(
            {
                "tags": _strip_prefix("series", "measurement"),
                "fields": concat(lit("\n"), _commas_to_newlines("pairs", _FIELD_COMMA)),
                "nanos": ltrim(_strip_prefix("rest", "pairs")),
            }
        )
        .withColumns(
            {
                "time": _parse_epoch_nanos(col("nanos")),
                "is_well_formed": coalesce(is_well_formed, lit(False)),
            }
        )
        .drop("text", "key", "series", "rest", "pairs", "nanos")
    )


def tag_value(name: str) -> Column:
    """Return a tag's unescaped value from `tags`, or an empty string if it is missing."""
    value = coalesce(_extract_value("tags", name), lit(""))
    for character, escape in _TAG_ESCAPES.items():
        value = replace(value, lit(escape), lit(character))
    return value


def field_value(name: str) -> Column:
    """Return an integer or float field from `fields` as a double, or null if it is missing or non-numeric."""
    return rtrim(_extract_value("fields", name), lit("iu")).try_cast("double")


def _extract_value(pairs_col: str, name: str) -> Column:
    prefix = f"\n{name}="
    return when(
        col(pairs_col).contains(prefix),
        substring_index(substring_index(pairs_col, prefix, -1), "\n", 1),
    )


def _first_token(text_col: str, pattern: str) -> Column:
    """Return the first space-delimited token, falling back to the regex only if the text has an escaped space."""
    has_escaped_space = col(text_col).contains("\\ ")
    return when(has_escaped_space, regexp_extract(text_col, pattern, 0)).otherwise(
        substring_index(text_col, " ", 1)
    )


def _commas_to_newlines(text_col: str, comma_pattern: str) -> Column:
    """Replace delimiter commas with newlines, which cannot occur within a line."""
    has_escaped_comma = col(text_col).contains("\\,")
    return when(
        has_escaped_comma, regexp_replace(text_col, comma_pattern, "\n")
    ).otherwise(replace(text_col, lit(","), lit("\n")))


def _strip_prefix(text_col: str, prefix_col: str) -> Column:
    return substr(text_col, length(prefix_col) + 1)


def _parse_epoch_nanos(nanos: Column) -> Column:
    """Parse epoch nanoseconds without a direct cast to bigint, which timestamps from a faulty clock can overflow."""
    floored_micros = floor(nanos.try_cast("decimal(21, 0)") / 1000).cast("bigint")
    return timestamp_micros(
        when(
            nanos.rlike(r"^\d{4,21}\z"),
            left(nanos, length(nanos) - 3).try_cast("bigint"),
        ).when(nanos.rlike(r"^-?\d{1,21}$"), floored_micros)
    )
