"""Per-stage and end-to-end tests for the corpus pipeline."""

from pyspark.sql import functions as F

from corpus_pipeline import PIPELINE_STAGES, run
from tests.llm.corpus import BENCHMARK, collect_multiset, replace_words, generate_text

FOOTER = "All rights are reserved by the authors"


def test_each_stage_transforms_rows_and_preserves_schema(
    spark, documents, odd_corpus, tmp_path
):
    rows = [(i, f"{generate_text(i, 80)}\n{FOOTER}") for i in range(3)]
    rows += [(3, "too short"), (4, replace_words(generate_text(0, 80), 5))]
    rows += [(5, f"{generate_text(5, 80)} {BENCHMARK[0][1]}")]
    conflicting_columns = ["kept", "n_dropped", "is_copy", "contaminated", "key"]
    docs_df = documents([*rows, rows[1]]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = docs_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, odd_corpus).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 4, 5],
        [0, 1, 1, 2, 4, 5],
        [0, 1, 2, 5],
        [0, 1, 2],
    ]

    expected_texts = [generate_text(0, 80), generate_text(1, 80), rows[2][1]]
    assert collect_multiset(docs_df) == {
        (i, text, len(text), *["mine"] * 5): 1 for i, text in enumerate(expected_texts)
    }
    assert {
        row.doc_id
        for row in PIPELINE_STAGES[-1][1](spark, docs_df, odd_corpus).collect()
    } == {0, 1, 2}


def test_detects_benchmark_item_fragmented_by_line_dedup(
    spark, table, documents, tmp_path
):
    # The contamination is synthetic. Document 3 simulates a chance four-word overlap with an item.
    multiline_item = "\n".join(
        [generate_text(20, 5), generate_text(21, 50), generate_text(22, 3)]
    )
    short_item = generate_text(23, 15)
    rows = [
        (i, f"{generate_text(i, 60)} {multiline_item} {generate_text(i + 10, 60)}")
        for i in range(3)
    ]
    rows += [
        (3, f"{generate_text(3, 80)} {generate_text(23, 4)}"),
        (4, generate_text(4, 80)),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = table(
        [(1, multiline_item), (2, short_item)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert PIPELINE_STAGES[0][1](spark, documents(rows), str(tmp_path)).count() == len(
        rows
    )
    assert {row.doc_id for row in run(spark, str(tmp_path)).collect()} == {3, 4}


def test_handles_edge_case_rows_and_empty_input(spark, odd_corpus, empty_corpus):
    packed_df = run(spark, odd_corpus).filter("start = 0").select("doc_id")
    assert collect_multiset(packed_df) == {(-11,): 1, (1,): 1, (4,): 1, (None,): 1}
    assert run(spark, empty_corpus).isEmpty()


def test_drops_low_quality_and_retains_most_high_quality_documents(spark, sample):
    packed_df = (
        run(spark, sample).filter("start = 0").select("doc_id", F.lit(1).alias("stays"))
    )
    labels_df = spark.read.parquet(f"{sample}/labels.parquet").join(
        packed_df, "doc_id", "left"
    )
    retention_rates = dict(
        labels_df.groupBy("quality").agg(F.avg(F.zeroifnull("stays"))).collect()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.75
