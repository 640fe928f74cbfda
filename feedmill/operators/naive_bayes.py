"""Naive Bayes classification over (document, token) rows.

The model is a DataFrame of counts rather than an in-memory matrix, so the vocabulary needs no size
limit or feature hashing, and no document is ever collected into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.joins import join_aggregate

# Sentinel token present in every document; it holds the score terms that need no matching word.
PRIOR_TOKEN = ""


def classify(
    tokens: DataFrame, labels: DataFrame, wanted: DataFrame, smoothing: float = 0.2
) -> DataFrame:
    """Predict the most likely `label` for each `document` in `wanted`.

    `tokens` has distinct (`document`, `token`) rows and must include `PRIOR_TOKEN` for every
    document. `labels` has the `label` of each training `document`; if empty, no rows are returned.
    """
    counts = storage.materialize(
        tokens.join(labels, "document").groupBy("token", "label").count()
    )
    is_word = F.col("token") != PRIOR_TOKEN
    vocabulary = counts.select("token").distinct()
    word_total = F.zeroifnull(F.sum(F.when(is_word, F.col("count"))))

    # Each word adds log((count + s) / (total + s * V)) to a label's score. This splits into
    # `unseen`, which is constant across words, plus a `gain` that is zero, and so needs no row,
    # if the word never occurs with the label.
    gains = counts.filter(is_word).select(
        "token", "label", F.log1p(F.col("count") / smoothing).alias("gain")
    )
    priors = counts.groupBy("label").agg(
        F.lit(PRIOR_TOKEN).alias("token"),
        F.log(F.max(F.when(~is_word, F.col("count")))).alias("gain"),
        F.log(smoothing / (word_total + smoothing * vocabulary.count())).alias(
            "unseen"
        ),
    )
    model = gains.unionByName(priors, allowMissingColumns=True)

    query_tokens = tokens.join(wanted, "document", "left_semi")
    known_tokens = join_aggregate(query_tokens, vocabulary, ["token"], "left_semi")
    doc_lengths = known_tokens.groupBy("document").agg(
        F.count_if(is_word).alias("length")
    )
    score = F.col("gain") + F.col("length") * F.col("unseen")
    return (
        known_tokens.join(model, "token")
        .groupBy("document", "label")
        .agg(F.sum("gain").alias("gain"), F.max("unseen").alias("unseen"))
        .join(doc_lengths, "document")
        .groupBy("document")
        .agg(F.min_by("label", F.struct(-F.round(score, 9), "label")).alias("label"))
    )
