"""Per-stage and end-to-end tests for the corpus pipeline. The injected texts and addresses are synthetic."""

from zlib import crc32

from pyspark.sql.functions import col

import corpus_pipeline
from airtally.llm.tables import read_documents, read_labels
from airtally.llm.token_ids import pack_token_ids
from airtally.sources.frames import create_small_df
from airtally.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, corpus_dir) -> list[list]:
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, corpus_dir), name)
        assert name == "packing" or result.dtypes == docs.dtypes
        outputs.append(result.collect())
        docs = result
    return outputs


def test_each_stage_produces_expected_output(spark, corpus_dir, tokenizer):
    high_quality_docs = read_documents(spark, corpus_dir).join(
        read_labels(spark, corpus_dir).filter("quality = 1"), "doc_id"
    )
    first, *_, second = (
        row.text
        for row in high_quality_docs.filter(~col("text").rlike("[0-9]"))
        .sort("n_chars")
        .tail(30)
    )
    texts = {
        1: first,
        2: "*** ".join(first.split()),
        3: first.replace(" ", "  "),
        4: first.swapcase()[0] + first[1:] + " ",
        5: f"{second} someone@example.org",
    }
    docs = create_small_df(
        spark, [(n, text, "en", "site", len(text)) for n, text in texts.items()], SCHEMA
    )
    *filter_outputs, redacted, chunks = run_stages(spark, docs, corpus_dir)
    assert [sorted(row.doc_id for row in rows) for rows in filter_outputs] == [
        [1, 3, 4, 5],
        [1, 4, 5],
        [1, 5],
    ]
    expected_texts = {1: first, 5: f"{second} [EMAIL]"}
    assert sorted(redacted) == [
        (n, text, "en", "site", len(text)) for n, text in expected_texts.items()
    ]
    for doc_id, text in expected_texts.items():
        doc_chunks = sorted(row for row in chunks if row.doc_id == doc_id)
        assert b"".join(row.ids for row in doc_chunks) == pack_token_ids(
            [*tokenizer.encode(text).ids, 2]
        )
        assert all(row.ids_crc32 == crc32(row.ids) for row in doc_chunks)


def test_all_stages_handle_edge_case_rows(spark, corpus_dir):
    rows = [
        (n, text, None, None, None)
        for n, text in [*enumerate(EDGE_CASE_TEXTS), (4, "One"), (None, "no id")]
    ]
    docs = add_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus_dir)
        assert result.dtypes == docs.dtypes, name
        assert {value for row in result.collect() for value in row[5:]} == {"mine"}
    chunks = corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    assert chunks.filter("start = 0").count() == len(rows)


def test_all_stages_handle_empty_input(spark, corpus_dir):
    assert run_stages(spark, create_small_df(spark, [], SCHEMA), corpus_dir) == [[]] * 5


def test_pipeline_packs_most_documents_and_filters_low_quality(
    spark, corpus_dir, corpus_texts
):
    packed_doc_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus_dir).select("doc_id").collect()
    }
    low_quality_ids = {
        row.doc_id
        for row in read_labels(spark, corpus_dir).filter("quality = 0").collect()
    }
    assert (
        len(packed_doc_ids) > 0.7 * len(corpus_texts)
        and len(packed_doc_ids & low_quality_ids) <= 1
    )
    assert len({corpus_texts[doc_id] for doc_id in packed_doc_ids}) == len(
        packed_doc_ids
    )
