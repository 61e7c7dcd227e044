"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtally.sources.frames import create_small_df

SYLLABLES = "an ber co da el fi gu ha is jo ka lu mé ni ö pa ra su ti ve".split()

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "band bits bucket cell component_id count digest document fingerprint group hash held_out ids kept label lines "
    "metadata n_tokens node offset order page parent payload position precedence rank row score shard size spans "
    "uses word odd.name"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return (
        " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)).capitalize()
        + "."
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "One",
    "Two Words",
    "ÉCOLE École\u00a0no\u2003break\u0085here\x1c\x00end ΟΔΟΣ e\u0301 \u0301İ",
    "🙂 𝔘nicode 漢字かな it's we'LL <|endoftext|> 12 345",
    "x" * 30_000,
    "\n".join(generate_text(seed, 12) for seed in range(3000)),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame or iterable of rows to tuples, sorted by `repr` for null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def find_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Find connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
