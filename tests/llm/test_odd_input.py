"""Tests that all document operators accept edge-case input and preserve rows and columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmill.cli import main
from feedmill.llm import queries
from feedmill.llm.decontamination import find_contamination
from feedmill.llm.frames import join_by_row_key, keyed_texts, materialize
from feedmill.llm.language_id import fit_languages, identify_languages
from feedmill.llm.line_dedup import dedup_lines
from feedmill.llm.near_dedup import find_near_copies
from feedmill.llm.packing import pack_documents
from feedmill.llm.quality_classifier import fit_quality_model, score_quality
from feedmill.llm.quality_rules import apply_rules
from feedmill.llm.sharding import assign_shards
from feedmill.llm.substring_dedup import remove_repeats
from tests.comparing import assert_same_rows, get_executed_plan, collect_dicts
from tests.llm.corpus import collect_multiset, build_edge_case_documents, read_documents

CONFLICTING_COLUMN_NAMES = """
key row size weight major range digest line score kept n_words shard slot class_id is_copy coverage
item_id tiles lang_pred n_lines dropped_lines removed_spans ids start column_0 column_3 a.b Place
""".split()

OPERATORS = {
    "classifier": lambda df: score_quality(
        df, fit_quality_model(df, df, label="doc_id")
    ),
    "rules": apply_rules,
    "lines": dedup_lines,
    "languages": lambda df: identify_languages(df, fit_languages(df)),
    "leaks": lambda df: find_contamination(df, df.withColumn("item_id", df.doc_id)),
    "passages": remove_repeats,
    "packing": pack_documents,
    "shards": lambda df: assign_shards(df, 3),
    "near copies": find_near_copies,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(documents, name):
    short_rows = [
        row for row in build_edge_case_documents() if len(row[1] or "") < 1000
    ]
    docs_df = documents(short_rows).withColumn("lang", F.lit("xa"))
    baseline_df = OPERATORS[name](docs_df)
    actual = collect_dicts(
        OPERATORS[name](
            docs_df.select("*", *(F.lit(c).alias(c) for c in CONFLICTING_COLUMN_NAMES))
        )
    )
    passthrough_columns = (
        {}
        if name == "packing"
        else {column: column for column in CONFLICTING_COLUMN_NAMES}
    )
    expected = [passthrough_columns | row for row in collect_dicts(baseline_df)]
    assert_same_rows(
        *([dict(sorted(row.items())) for row in rows] for rows in (actual, expected))
    )


def test_join_by_row_key_uses_shuffled_hash_join_without_sort(documents):
    docs_df = documents(build_edge_case_documents())
    sizes_df = materialize(
        keyed_texts(docs_df).select("key", F.length("text").alias("size")).distinct()
    )
    plan = get_executed_plan(join_by_row_key(docs_df, sizes_df))
    assert "ShuffledHash" in plan and "Sort" not in plan
    assert collect_multiset(join_by_row_key(docs_df, sizes_df)) == Counter(
        (*row, len(row[1] or "")) for row in build_edge_case_documents()
    )


@pytest.mark.parametrize("job", [queries.quality_scores, queries.languages])
@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"], indirect=True)
def test_models_score_every_row(spark, job, corpus):
    rows = job(spark, corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in read_documents(corpus)
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)


def test_jobs_run_from_the_command_line(spark, odd_corpus, tmp_path):
    output_path = str(tmp_path / "manifest")
    main(
        ["shard_manifest", "--path", odd_corpus, "--output", output_path], queries.JOBS
    )
    assert spark.read.parquet(output_path).count() == len(build_edge_case_documents())
