"""Column expressions shared by the corpus operators."""

import string
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)

# Word delimiters: space and U+0009 to U+000D, the same six characters that Python's `bytes.split` uses.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def utf8(name: str = "text") -> Column:
    """Cast text to bytes, treating null as empty. On bytes, Python lowercases only A-Z and splits only on `WHITE_SPACE`."""
    return text_or_empty(name).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster than `translate`, but equivalent only for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"
