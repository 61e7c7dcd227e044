"""Tests for lossless WARC round trips and capture index ordering, using synthetic pages."""

import base64
import gzip
import hashlib
import io
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airtally.llm import jobs, warc
from airtally.llm.capture_index import with_capture_history, index_archives, url_key
from airtally.llm.loser_tree import merge_runs
from airtally.llm.warc_records import Page, encode_record, read_captures
from airtally.sources.frames import create_small_df
from tests.llm.corpora import to_sorted_tuples, generate_text, add_conflicting_columns

SCHEMA = "page_id long, url string, html string, second long"
TIMESTAMP_EXPR = "timestamp_seconds(second)"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_uri_bytes(uri: str) -> bytes:
    return Path(unquote(urlparse(uri).path)).read_bytes()


@settings(deadline=None, database=None)
@given(runs=st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_merge_runs_is_stable():
    assert [type(item) for item in merge_runs([[1.0], [1], [True]])] == [
        float,
        int,
        bool,
    ]


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.org:443/A?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://user@news.example.org:8080", "org,example,news:8080)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_normalizes_url_and_reverses_host(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, tmp_path):
    tricky_html = "<p>é🙂\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    long_html = generate_text(1, 200_000)
    rows = [
        (4, "http://example.org/a b\r\nWARC-Type: revisit", tricky_html, 5),
        (2, "http://example.org/é", tricky_html, None),
        (2, "http://example.org/é", tricky_html, None),
        (None, "", tricky_html, 1),
        (7, None, None, 1),
        (8, "http://example.org/", "", 1),
        (-9, "http://example.org/", long_html, 1),
    ]
    archives = warc.write_archives(
        add_conflicting_columns(create_small_df(spark, rows, SCHEMA)),
        f"{tmp_path}/a b",
        expr(TIMESTAMP_EXPR),
    )
    captures = warc.read_archives(archives)
    original_ids = {4: 2, None: 2, 8: 7}
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            digest(html),
            original_ids.get(page_id),
        )
        + (("revisit", None) if page_id in original_ids else ("response", payload))
        for page_id, _, html, _ in rows
    ]
    actual = captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert sorted(row.position for row in index_archives(archives).collect()) == list(
        range(len(rows))
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_small_df(
        spark,
        [(n, "http://example.org/", "éé" if n < 2 else "abc", 0) for n in range(4)],
        SCHEMA,
    )
    archives = warc.write_archives(
        pages, str(tmp_path), expr(TIMESTAMP_EXPR), min_revisit_bytes=4
    )
    references = warc.read_archives(archives).select("page_id", "refers_to")
    assert to_sorted_tuples(references) == [(0, None), (1, 0), (2, None), (3, None)]


def test_index_is_sorted_across_archives_with_valid_record_offsets(spark, tmp_path):
    rows = [
        (
            n,
            (
                f"http://host{n % 7}.example.org/{n % 11}"
                if n % 3
                else "https://example.com"
            ),
            f"v{n % 4}",
            n * 37 % 50,
        )
        for n in range(400)
    ]
    archives = warc.write_archives(
        create_small_df(spark, rows, SCHEMA),
        str(tmp_path),
        expr(TIMESTAMP_EXPR),
        archive_bytes=5000,
    )
    assert archives.count() > 20 and archives.agg(F.sum("records")).first()[0] == 400
    index = (
        with_capture_history(index_archives(archives, range_captures=30))
        .orderBy("position")
        .collect()
    )
    expected = sorted(
        (url_key(url), second, page_id) for page_id, url, _, second in rows
    )
    assert [(row.position, row.page_id) for row in index] == [
        (position, key[2]) for position, key in enumerate(expected)
    ]
    assert [(row.capture_number, row.captures) for row in index[:134]] == [
        (n, 134) for n in range(1, 135)
    ]
    for row in index[::40]:
        record = gzip.decompress(
            read_uri_bytes(row.path)[row.offset : row.offset + row.length]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"\r\nWARC-Page-ID: {row.page_id}\r\n".encode() in record
        )


def test_revisit_record_refers_to_original_record_id():
    original, duplicate = (
        Page(n, f"http://example.org/{n}", jobs.UNKNOWN_TIME) for n in (1, 2)
    )
    response = gzip.decompress(encode_record(original, b"body", None))
    revisit = encode_record(duplicate, b"body", original)
    record_id = response.split(b"WARC-Record-ID: ")[1].split(b"\r\n")[0]
    assert b"WARC-Refers-To: " + record_id in gzip.decompress(
        revisit
    ) and b"body" not in gzip.decompress(revisit)


def test_rejects_truncated_or_corrupt_records():
    record = encode_record(
        Page(1, "http://example.org/", jobs.UNKNOWN_TIME), b"body", None
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(read_captures(io.BytesIO(record + record[:-3])))
    with pytest.raises(ValueError, match="does not match its digest"):
        list(
            read_captures(
                io.BytesIO(
                    gzip.compress(gzip.decompress(record).replace(b"body", b"b0dy"))
                )
            )
        )


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = warc.write_archives(
        create_small_df(spark, [], SCHEMA), str(tmp_path), expr(TIMESTAMP_EXPR)
    )
    assert index_archives(archives).collect() == list(tmp_path.iterdir()) == []


def test_archive_round_trip_job_reports_every_page(spark, corpus_dir):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    first_id_by_html = {page["html"]: page["page_id"] for page in reversed(pages)}
    expected = [
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        + (
            ("response", None)
            if first_id_by_html[page["html"]] == page["page_id"]
            else ("revisit", first_id_by_html[page["html"]])
        )
        for page in pages
    ]
    assert to_sorted_tuples(
        jobs.archive_round_trip(spark, corpus_dir).drop("url_key", "position")
    ) == to_sorted_tuples(expected)
