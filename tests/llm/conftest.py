"""Shared corpus and tokenizer fixtures for the LLM tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from airtally.llm.jobs import WORD_TOKENIZER
from airtally.llm.subwords import SubwordTokenizer
from airtally.llm.tables import resolve_vocabulary_path


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Path to a corpus of 1,000 documents that includes duplicates, low-quality text and PII."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    columns = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"], strict=True))


@pytest.fixture(scope="session")
def subwords() -> SubwordTokenizer:
    return SubwordTokenizer(resolve_vocabulary_path(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(WORD_TOKENIZER)))
