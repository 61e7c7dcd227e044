"""Tests that corpus jobs with a SQL equivalent match its results in DuckDB."""

import duckdb
import pytest

from airtally.llm import jobs, jobs_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, to_sorted_tuples

JOB_SQL_PAIRS = [
    (jobs.common_line_removal, jobs_sql.COMMON_LINE_REMOVAL),
    (jobs.exact_copies, jobs_sql.EXACT_DUPLICATES),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    common_line_texts = [
        f"\tShared É {'LINE' if n % 2 else 'line'}\r\nown {n}\n\nshared {'éÉ'[n % 2]}"
        for n in range(12)
    ]
    documents(
        spark, list(enumerate(EDGE_CASE_TEXTS + common_line_texts))
    ).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["corpus_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_job_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.register(
            "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
        )
        expected = connection.sql(statement)
        result = job(spark, data_dir)
        assert result.columns == expected.columns
        assert to_sorted_tuples(result) == to_sorted_tuples(expected.fetchall())
