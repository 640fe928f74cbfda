"""Shared fixtures providing small corpora for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import BENCHMARK, DOCUMENT_SCHEMA, build_edge_case_documents


@pytest.fixture
def documents(table):
    """Return a factory that builds a DataFrame from a list of (doc_id, text) tuples."""
    return lambda rows: table(rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Return the path to a corpus with nulls in every column, duplicates and a very long text."""
    return _write(tmp_path_factory.mktemp("odd_corpus"), _build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Return the path to a corpus of empty tables."""
    tables = {
        name: table.slice(0, 0) for name, table in _build_edge_case_tables().items()
    }
    return _write(tmp_path_factory.mktemp("empty_corpus"), tables)


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus paths."""
    return request.getfixturevalue(request.param)


def _build_edge_case_tables() -> dict[str, pa.Table]:
    ids, texts = zip(*build_edge_case_documents())
    langs = [["en", "de", None][i % 3] for i in range(len(ids))]
    char_counts = [None if text is None else len(text) for text in texts]
    # Synthetic chat turns for testing.
    turns = {
        "conv_id": [1, 1, 1, None],
        "turn": [0, 0, None, 0],
        "role": ["user", "user", None, "assistant"],
        "text": ["hi", "hi", None, ""],
    }
    return {
        "documents": pa.table(
            {
                "doc_id": ids,
                "text": texts,
                "lang": langs,
                "source": langs,
                "n_chars": char_counts,
            }
        ),
        "labels": pa.table(
            {"doc_id": [*ids[:6], None, 1], "quality": [0, 1, None, 1, 1, 0, 1, 1]}
        ),
        "benchmark": pa.table(dict(zip(("item_id", "text"), zip(*BENCHMARK)))),
        "conversations": pa.table(turns),
    }


def _write(output_dir, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
