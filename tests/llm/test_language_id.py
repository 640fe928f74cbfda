"""Tests for cross parsing against naive substring search, and language ID on held-out labels."""

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.language_id import fit_languages, identify_languages
from feedmill.llm.queries import languages
from feedmill.llm.suffix_automaton import build_automaton, count_phrases
from tests.llm.corpus import collect_multiset, generate_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
RUSSIAN_TEXT = "это обычный текст на русском языке и он довольно короткий"


def count_phrases_naive(reference: str, text: str) -> int:
    phrase_count = 0
    while text:
        lengths = range(min(len(text), len(reference)) + 1)
        match_length = max(length for length in lengths if text[:length] in reference)
        text, phrase_count = text[max(match_length, 1) :], phrase_count + 1
    return phrase_count


def count_phrases_vectorized(
    reference: str, texts: list[str], lane_bytes: int
) -> list[int]:
    lane_counts = np.array([-(-len(text) // lane_bytes) for text in texts])
    padded = "".join(
        text.ljust(count * lane_bytes, "\0") for text, count in zip(texts, lane_counts)
    )
    lanes = np.frombuffer(padded.encode(), np.uint8).reshape(-1, lane_bytes)
    phrase_counts = count_phrases(
        build_automaton(reference.encode()),
        lanes.T,
        arrays.concat_ranges(0, lane_counts) > 0,
    )
    return arrays.segment_sums(
        phrase_counts, arrays.counts_to_offsets(lane_counts)
    ).tolist()


@settings(max_examples=300)
@given(
    st.text("ab\0c", max_size=40),
    st.lists(st.text("abcd", max_size=30), min_size=1),
    st.integers(1, 30),
)
def test_phrase_counts_match_naive_implementation_for_any_lane_size(
    reference, texts, lane_bytes
):
    expected = [count_phrases_naive(reference, text) for text in texts]
    assert count_phrases_vectorized(reference, texts, lane_bytes) == expected


def test_phrase_counts_are_exact_for_periodic_texts_whose_parses_never_synchronize():
    reference = "ha " * 35
    texts = ["ha " * 3000, "a ha" + " ha" * 700]
    expected = [count_phrases_naive(reference, text) for text in texts]
    assert count_phrases_vectorized(reference, texts, 512) == expected


def test_predicts_language_of_held_out_documents(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "lang")
    rows = languages(spark, sample).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    relabelled = docs.withColumn("lang", F.when(is_held_out, "xx").otherwise(docs.lang))
    relabelled.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_multiset(languages(spark, str(tmp_path))) == collect_multiset(
        languages(spark, sample)
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    table, documents
):
    training_rows = [
        (1, generate_text(1, 5000), "xa"),
        (2, RUSSIAN_TEXT, "ru"),
        (3, "123", "no"),
        (4, "abc", None),
    ]
    model = fit_languages(table(training_rows, LABELLED_SCHEMA), reference_bytes=4096)
    assert [profile.lang for profile in model] == ["ru", "xa"] and model[
        1
    ].reference_bytes <= 4096

    texts = [
        "РУССКИЙ ТЕКСТ!",
        generate_text(2, 9),
        f"{RUSSIAN_TEXT * 40} {generate_text(3, 9000)}",
        None,
        "",
        "4 ²!́",
    ]
    predictions = (
        identify_languages(documents(list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "ru",
        "xa",
        "xa",
        "und",
        "und",
        "und",
    ]
    assert {(row.score, row.bits_per_byte) for row in predictions[3:]} == {(0, None)}


def test_tie_selects_first_language_and_empty_model_returns_undetermined(
    table, documents
):
    tied_model = fit_languages(
        table([(1, RUSSIAN_TEXT, "b"), (2, RUSSIAN_TEXT, "a")], LABELLED_SCHEMA)
    )
    docs = documents([(1, RUSSIAN_TEXT)])
    assert collect_multiset(
        identify_languages(docs, tied_model).select("lang_pred", "score")
    ) == {("a", 0.5): 1}
    assert collect_multiset(
        identify_languages(docs, []).select("lang_pred", "score")
    ) == {("und", 0): 1}


def test_mixed_text_score_approximates_dominant_language_fraction(table, documents):
    def generate_greek_text(seed: int, num_words: int) -> str:
        return generate_text(seed, num_words).translate(
            str.maketrans("aeioukl", "αειουκλ")
        )

    model = fit_languages(
        table(
            [
                (1, generate_text(1, 2000), "xa"),
                (2, generate_greek_text(2, 2000), "xb"),
            ],
            LABELLED_SCHEMA,
        )
    )
    dominant_text = generate_text(3, 1500)
    other_text = generate_greek_text(4, 400)
    predictions = identify_languages(
        documents([(1, dominant_text), (2, f"{dominant_text} {other_text}")]), model
    )
    monolingual, mixed = predictions.orderBy("doc_id").collect()
    dominant_fraction = len(dominant_text.encode()) / len(mixed.text.encode())
    assert (monolingual.lang_pred, mixed.lang_pred) == ("xa", "xa")
    assert monolingual.score > 0.99 and abs(mixed.score - dominant_fraction) < 0.05
