"""Predict a gear review's rating from its text with a Spark ML pipeline.

Text is split into lower-cased words and word pairs and hashed into sparse
term-frequency vectors; these are computed once for all reviews and stored
in the scratch folder below ``spark.checkpoint.dir``, because fitting reads
them many times (two IDF fits, feature statistics, every L-BFGS iteration).
Inverse-document-frequency weights and a ridge-regularized linear
regression are then fit on the stored vectors; predictions are clipped to
the 1-5 scale. Every stage is a distributed Spark ML stage.

Rows whose src_row is divisible by 5 are held out: they are never used for
fitting (neither the IDF weights nor the regression) and are the rows scored.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.operators.spread import spread
from cragline.sources.exports import read_export
from cragline.sources.tables import store_scratch

HOLD_OUT_EVERY = 5
NUM_FEATURES = 1 << 14
#: A fit that needs more is given up.
MAX_ITERATIONS = 1000

log = logging.getLogger(__name__)


def term_frequencies(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Hashed word and word-pair counts of ``review_text`` (no fitting needed)."""
    tokens = RegexTokenizer(inputCol="review_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    tf_words = HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=num_features)
    tf_pairs = HashingTF(inputCol="_pairs", outputCol="_tf_pairs", numFeatures=num_features)
    out = rows
    for stage in (tokens, pairs, tf_words, tf_pairs):
        out = stage.transform(out)
    return out.drop("_words", "_pairs", "review_text")


def rating_pipeline(reg: float = 0.3, min_doc_freq: int = 2) -> Pipeline:
    """Terms found in fewer than ``min_doc_freq`` reviews carry no weight; the
    fit runs until it meets its tolerance."""
    idf_words = IDF(inputCol="_tf_words", outputCol="_idf_words", minDocFreq=min_doc_freq)
    idf_pairs = IDF(inputCol="_tf_pairs", outputCol="_idf_pairs", minDocFreq=min_doc_freq)
    features = VectorAssembler(inputCols=["_idf_words", "_idf_pairs"], outputCol="features")
    model = LinearRegression(
        featuresCol="features", labelCol="rating", regParam=reg, elasticNetParam=0.0, maxIter=MAX_ITERATIONS, solver="l-bfgs"
    )
    return Pipeline(stages=[idf_words, idf_pairs, features, model])


def labelled_reviews(trailspace: DataFrame) -> DataFrame:
    return trailspace.where(F.col("rating").isNotNull() & F.col("review_text").isNotNull()).select(
        "src_row", "review_text", "rating"
    )


def split_reviews(trailspace: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows) with stored term-frequency vectors."""
    rows = spread(labelled_reviews(trailspace), "src_row")
    stored = store_scratch(term_frequencies(rows), "review-terms")
    held = F.col("src_row") % HOLD_OUT_EVERY == 0
    return stored.where(~held), stored.where(held)


def fit_rating_model(train: DataFrame) -> PipelineModel:
    model = rating_pipeline().fit(train)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the rating model didn't converge in {MAX_ITERATIONS} iterations")
    return model


def predict_ratings(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "src_row", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction"))).alias("predicted_rating")
    )


def rate_held_out(trailspace: DataFrame) -> tuple[DataFrame, DataFrame]:
    """By one fit: held-out rows with the rating predicted by a model of the
    others, and a report of one row with the mean absolute error of the model
    and of predicting the mean training rating for every row."""
    train, held = split_reviews(trailspace)
    predictions = predict_ratings(fit_rating_model(train), held)
    mean_rating = train.select(F.avg("rating")).scalar()
    report = predictions.join(held.select("src_row", "rating"), "src_row").agg(
        F.avg(F.abs(F.col("predicted_rating") - F.col("rating"))).alias("model_mae"),
        F.avg(F.abs(mean_rating - F.col("rating"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("held_out_rows"),
    )
    return predictions, report


def rating_model_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return rate_held_out(read_export(spark, folder, "trailspace"))[1]


def review_rating_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions; the errors they make are logged."""
    predictions, report = rate_held_out(read_export(spark, folder, "trailspace"))
    log.info("mean absolute error %s, of the mean rating %s, over %s held-out reviews", *report.first())
    return predictions
