"""Column and row reshaping helpers: aliasing, selecting by label, unpivoting and unioning."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

LabelledRows = Mapping[str | int, Mapping[str, Column]]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL's three-valued OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate the expression only once per row.

    Predicate pushdown inlines a projected expression into every pushed filter. Wrapping it in a generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def explode_labelled_rows(label_col: str, rows: LabelledRows) -> Column:
    """Generate one row per entry of `rows`, with its key in `label_col` followed by its columns."""
    return _explode_rows(_with_labels(label_col, rows))


def aggregate_rows(
    df: DataFrame, keys: Sequence[str], outputs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per group and entry of `outputs`, whose columns must be aggregates or literals.

    All entries are computed in one wide aggregation and then unpivoted, so the input is neither exploded nor rescanned.
    """
    agg_exprs = {
        f"{name}_{index}": value
        for index, row in enumerate(outputs)
        for name, value in row.items()
    }
    unpivoted_rows = [
        {name: col(f"{name}_{index}") for name in row}
        for index, row in enumerate(outputs)
    ]
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(agg_exprs))
        .select(*keys, _explode_rows(unpivoted_rows))
    )


def aggregate_labelled_rows(
    df: DataFrame, keys: Sequence[str], label_col: str, aggregates: LabelledRows
) -> DataFrame:
    """Aggregate like `aggregate_rows`, adding each entry's key as `label_col`."""
    return aggregate_rows(df, keys, _with_labels(label_col, aggregates))


def choose_by_label(label_col: str, choices: Mapping[str | int, Column]) -> Column:
    """Return the choice whose key matches the value of `label_col`, or null if none matches."""
    return coalesce(
        *(when(col(label_col) == key, choice) for key, choice in choices.items())
    )


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping `None` inputs and filling missing columns with null."""
    present_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        present_dfs,
    )


def _with_labels(label_col: str, rows: LabelledRows) -> list[dict[str, Column]]:
    return [{label_col: lit(key), **row} for key, row in rows.items()]


def _explode_rows(rows: Sequence[Mapping[str, Column]]) -> Column:
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))
