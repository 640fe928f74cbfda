"""Tests for text features, the additive model on synthetic data, and held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.llm.additive_model import fit_additive_model
from feedmill.llm.quality_classifier import fit_quality_model, score_quality
from feedmill.llm.quality_features import FEATURES, extract_text_features
from feedmill.llm.queries import quality_scores
from tests.llm.corpus import collect_multiset, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_features_match_hand_computed_values():
    empty_features, features, null_features = extract_text_features(
        pa.array(["", "The cat, 4!\n\nThe cat, 4!\n#é.", None])
    )
    assert not empty_features.any() and not null_features.any()
    char_ratios = [count / 28 for count in (11, 2, 2, 7, 1, 2, 2, 1)]
    assert len(features) == len(FEATURES)
    word_features = [math.log(8), 15 / 7, 7 / 3, 2 / 7, 4 / 7, 2 / 7, 4 / 5]
    assert features == pytest.approx([*char_ratios, *word_features, 2 / 3])


def test_model_learns_interval_effect_and_interaction_without_main_effects():
    features = np.random.default_rng(1).normal(size=(8000, 5))
    labels = (
        (features[:, 1] * features[:, 3] > 0) & (np.abs(features[:, 0]) < 1.5)
    ).astype(float)

    def compute_accuracy(model) -> float:
        return np.mean((model.predict(features[6000:]) > 0.5) == labels[6000:])

    model = fit_additive_model(features[:6000], labels[:6000], pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert compute_accuracy(model) > 0.93
    assert (
        compute_accuracy(fit_additive_model(features[:6000], labels[:6000], pairs=0))
        < 0.62
    )


def test_predicts_labels_of_held_out_documents(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    rows = quality_scores(spark, sample).join(labels_df, "doc_id", "left").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_multiset(quality_scores(spark, str(tmp_path))) == collect_multiset(
        quality_scores(spark, sample)
    )


def test_training_sample_is_capped_and_empty_labels_give_neutral_scores(
    table, documents
):
    docs_df = documents(
        [(i, generate_text(i, 10)) for i in range(50)] + [(50, None), (51, "")]
    )
    labels_df = table(
        [(i, 1) for i in range(5000)] + [(None, 0), (3, None)], LABEL_SCHEMA
    )
    model = fit_quality_model(docs_df, labels_df, sample_rows=9)
    assert model.intercept == pytest.approx(math.log(10))
    null_text_row, empty_text_row = (
        score_quality(docs_df, model).filter("doc_id >= 50").collect()
    )
    assert null_text_row.score == empty_text_row.score
    untrained_model = fit_quality_model(docs_df, table([], LABEL_SCHEMA))
    assert collect_multiset(
        score_quality(docs_df, untrained_model).select("score")
    ) == {(0.5,): 52}
