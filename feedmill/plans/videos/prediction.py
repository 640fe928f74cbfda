"""Video category and likes prediction. About 20% of videos are held out for evaluation."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.naive_bayes import PRIOR_TOKEN, classify
from feedmill.plans.videos.feed import read_chart, extract_video_terms

_ENGAGEMENT_COLUMNS = ("views", "dislikes", "comment_count")


def _is_held_out() -> Column:
    return F.substring(F.md5("video_id"), 1, 1).isin("0", "1", "2")


def video_category_prediction(spark: SparkSession, path: str) -> DataFrame:
    """Predict the category of held-out and uncategorised videos from title, tags and description.

    A video's label is the minimum `category_id` across its rows.
    """
    chart = read_chart(spark, path)
    videos = storage.materialize(
        chart.groupBy("video_id").agg(F.min("category_id").alias("category_id"))
    )
    needs_prediction = _is_held_out() | F.col("category_id").isNull()
    tokens = extract_video_terms(chart, "title", "tags", "description").select(
        "video_id", F.explode(F.array_append("terms", PRIOR_TOKEN))
    )

    predictions = classify(
        tokens=storage.materialize(tokens.toDF("document", "token").distinct()),
        labels=videos.filter(~needs_prediction).toDF("document", "label"),
        wanted=videos.filter(needs_prediction).select(
            F.col("video_id").alias("document")
        ),
    )
    return videos.filter(needs_prediction).join(
        predictions.toDF("video_id", "predicted_category"), "video_id", "left"
    )


def video_likes_prediction(spark: SparkSession, path: str) -> DataFrame:
    """Predict log-transformed likes for held-out videos from engagement counts and category.

    A large residual against `log_likes` indicates a video with unusually many or few likes.
    """
    video_stats = (
        read_chart(spark, path)
        .filter(
            ~F.col("ratings_disabled") & (F.col("views") >= 0) & (F.col("likes") >= 0)
        )
        .groupBy("video_id")
        .agg(
            F.log1p(F.max("likes")).alias("log_likes"),
            F.coalesce(F.min("category_id").cast("string"), F.lit("none")).alias(
                "category"
            ),
            *(F.max(col_name).alias(col_name) for col_name in _ENGAGEMENT_COLUMNS),
        )
    )
    # Add an indicator feature so missing or disabled counts are not modelled as plain zeros.
    features = {}
    for col_name in _ENGAGEMENT_COLUMNS:
        features[f"log_{col_name}"] = F.log1p(F.greatest(col_name, F.lit(0)))
        features[f"no_{col_name}"] = (F.zeroifnull(col_name) <= 0).cast("double")
    videos = storage.materialize(video_stats).withColumns(features)
    train_df = videos.filter(~_is_held_out())
    test_df = videos.filter(_is_held_out())

    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    else:
        stages = [
            StringIndexer(inputCol="category", outputCol="slot", handleInvalid="keep"),
            OneHotEncoder(inputCol="slot", outputCol="slots"),
            VectorAssembler(inputCols=[*features, "slots"], outputCol="features"),
            LinearRegression(labelCol="log_likes", solver="normal", regParam=0.01),
        ]
        predictions = Pipeline(stages=stages).fit(train_df).transform(test_df)
    return predictions.select(
        "video_id", "log_likes", F.col("prediction").alias("predicted_log_likes")
    )
