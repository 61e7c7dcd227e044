"""Line-level deduplication: remove boilerplate lines that appear in many documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from airtally.llm.columns import WHITE_SPACE, ascii_lower, text_or_empty
from airtally.llm.joins import join_salted
from airtally.sources.scratch import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Drop common lines and return `doc_id`, the original `n_lines`, `n_dropped` and the cleaned `text` for each row.

    A line's key is the line with whitespace trimmed and ASCII letters lowercased. A line is dropped if its key has at
    least `min_length` code points and appears under `min_documents` or more distinct ids. Lines are shuffled as 128-bit
    hashes and positions; each full text is shuffled at most once, to join it with the positions to drop.

    Null or empty text counts as one empty line, and the cost per text is linear in its line count. Rows with the same
    id count as one document and rows with a null id are not counted, but all are cleaned. Empty input returns no rows.
    """
    doc_key = struct("doc_id", xxhash64(text_or_empty()).alias("version"))
    texts = docs.select(doc_key.alias("document"), text_or_empty().alias("text"))
    lines = materialize(_hash_lines(texts, min_length), "lines")
    counts = lines.groupBy("hash").agg(
        count_distinct("document.doc_id").alias("ids"), count("*").alias("uses")
    )
    common_lines = materialize(
        counts.filter(col("ids") >= min_documents).drop("ids"), "common-lines"
    )
    dropped_lines = join_salted(
        lines, common_lines, "hash", "uses", "document", "inner"
    )
    dropped_positions = dropped_lines.groupBy("document").agg(
        collect_set("position").alias("dropped")
    )
    return _reassemble_texts(texts.join(dropped_positions, "document", "left"))


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    trimmed = transform(
        F.split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE))
    )
    lines = texts.select("document", posexplode(trimmed).alias("position", "line"))
    key_hash = unhex(md5(ascii_lower(col("line"))))
    return lines.filter(length("line") >= min_length).select(
        "document", "position", key_hash.alias("hash")
    )


def _reassemble_texts(texts: DataFrame) -> DataFrame:
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    split = texts.select(
        "document.doc_id",
        F.split("text", "\n").alias("lines"),
        dropped_positions.alias("dropped"),
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return split.select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        array_join(
            transform(kept_positions, lambda position: get("lines", position)), "\n"
        ).alias("text"),
    )
