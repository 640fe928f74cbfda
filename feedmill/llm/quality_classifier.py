"""Train a text quality classifier on labelled documents and use it to score a corpus.

The model is additive, so each of its lookup tables can be interpreted as the effect of one or two
`FEATURES`. All features are derived from the document text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.additive_model import AdditiveModel, fit_additive_model
from feedmill.llm.frames import materialize, text_or_empty, with_text_columns
from feedmill.llm.quality_features import FEATURES, extract_text_features
from feedmill.operators.joins import broadcast_if_small


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 100_000,
) -> AdditiveModel:
    """Fit the model on at most `sample_rows` labelled documents, sampled by a hash of `doc_id`.

    `labels` contains `doc_id` and a 0/1 label column. Only the sample's features are collected.
    Null labels, null IDs and labels with no matching document are ignored. Multiple labels for the
    same ID are averaged. With no labels, the model scores every text 0.5.
    """
    text_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sample_key = F.xxhash64("doc_id")
    sampled_labels = materialize(
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg((F.col(label).cast("double") > 0).cast("int")).alias("label"))
        .dropna()
        .join(text_df, "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    labelled_df = text_df.join(
        broadcast_if_small(sampled_labels, sample_rows), "doc_id"
    )

    def compute_features(batch: pa.Array) -> dict:
        return dict(zip(FEATURES, extract_text_features(batch).T))

    features_df = with_text_columns(
        labelled_df, compute_features, ",".join(f"{f} double" for f in FEATURES)
    )
    sample = (
        features_df.drop("text")
        .orderBy(sample_key, *FEATURES)
        .limit(sample_rows)
        .toArrow()
    )
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_additive_model(feature_matrix, sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability of label 1, in one pass without a shuffle.

    Null text is treated as empty. Each row is scored independently, including duplicates.
    """
    return with_text_columns(
        docs,
        lambda batch: {"score": model.predict(extract_text_features(batch))},
        "score double",
    )
