"""Tests for line-level deduplication and the sorted runs that support incremental batches."""

import random
from collections import Counter

import pytest

from feedmill.llm import sql
from feedmill.llm.line_dedup import dedup_lines, dedup_new_lines
from feedmill.llm.queries import repeated_lines
from feedmill.llm.sorted_runs import LineRuns
from tests.comparing import assert_matches_sql, get_executed_plan
from tests.llm.corpus import collect_multiset, generate_text

FOOTER = "Twenty code points é"
LINE_OCCURRENCE_SCHEMA = "line_hash binary, doc_id bigint"


def test_repeated_lines_matches_reference_sql(spark, corpus):
    assert_matches_sql(repeated_lines(spark, corpus), sql.REPEATED_LINES, corpus)


def test_line_in_three_documents_is_kept_only_in_max_doc_id(documents):
    short_line = FOOTER[1:]
    two_doc_line = "a long line that two documents have"
    rows = [
        (1, f"{FOOTER}\none\n{short_line}\n{FOOTER}\n"),
        (
            2,
            f"\t{FOOTER.replace('code', 'CODE')} \r\n{short_line}\n{two_doc_line}\n{two_doc_line}",
        ),
        (3, f"{FOOTER}\n{short_line}\n{two_doc_line}\n{FOOTER}"),
        (4, FOOTER.upper()),
        (None, FOOTER),
        (5, None),
    ]
    assert collect_multiset(
        dedup_lines(documents(rows)).drop("dropped_lines")
    ) == Counter(
        [
            (1, f"one\n{short_line}\n", 5, 2),
            (2, f"{short_line}\n{two_doc_line}\n{two_doc_line}", 4, 1),
            (*rows[2], 4, 0),
            (*rows[3], 1, 0),
            (None, "", 1, 1),
            (5, None, 1, 0),
        ]
    )


def test_incremental_dedup_of_unordered_batches_matches_full_dedup(
    spark, documents, tmp_path
):
    rng = random.Random(1)
    rows = [
        (i, "\n".join(generate_text(rng.randrange(40), 5) for _ in range(3)))
        for i in range(40)
    ]
    rng.shuffle(rows)
    runs = LineRuns(spark, str(tmp_path), fan_in=2)
    for batch_id in range(5):
        last_batch_df = dedup_new_lines(documents(rows[batch_id::5]), runs, batch_id)
    assert [run[:3] for run in runs.runs()] == [(2, 0, 3), (0, 4, 4)]

    expected_df = dedup_lines(documents(rows), batches=1).join(
        last_batch_df.select("doc_id"), "doc_id"
    )
    assert collect_multiset(last_batch_df.drop("dropped_lines")) == collect_multiset(
        expected_df.drop("dropped_lines")
    )
    assert not last_batch_df.filter("n_dropped > 0").isEmpty()


def test_add_is_idempotent_and_skips_known_repeated_lines(spark, table, tmp_path):
    runs = LineRuns(spark, str(tmp_path))
    runs.add(
        table(
            [(b"hot", 7), (b"hot", 8), (b"hot", 9), (b"rare", 9)],
            LINE_OCCURRENCE_SCHEMA,
        ),
        0,
    )
    for _ in range(2):
        runs.add(
            table([(b"hot", 1), (b"rare", 1), (b"rare", 1)], LINE_OCCURRENCE_SCHEMA), 1
        )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/{runs.runs()[1].name}")
    ) == {(b"rare", 1, 1): 1}
    assert collect_multiset(runs.repeated()) == {(b"hot", 9): 1}
    assert "Exchange" not in get_executed_plan(runs.repeated())
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("line_run")
    ]


@pytest.mark.parametrize("fan_in", [3, 4])
def test_document_counts_sum_across_runs_with_or_without_compaction(
    spark, table, tmp_path, fan_in
):
    runs = LineRuns(spark, str(tmp_path), fan_in=fan_in)
    for batch_id in range(3):
        runs.add(table([(b"line", batch_id)], LINE_OCCURRENCE_SCHEMA), batch_id)
    assert collect_multiset(runs.repeated()) == {(b"line", 2): 1}
    assert spark.read.parquet(f"{tmp_path}/{runs.runs()[0].name}").count() == 1


def test_ignores_incomplete_run_and_rejects_batch_gap(spark, table, tmp_path):
    (tmp_path / "level-0_batches-0-0_buckets-8_stopped").mkdir()
    runs = LineRuns(spark, str(tmp_path), min_docs=1)
    lines_df = table([(b"a", 1)], LINE_OCCURRENCE_SCHEMA)
    with pytest.raises(ValueError, match="batch 0 must be added"):
        runs.add(lines_df, 1)
    runs.add(lines_df, 0)
    assert collect_multiset(runs.repeated()) == {(b"a", 1): 1}
