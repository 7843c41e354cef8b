"""Course recommendations by alternating-least-squares factorisation of watched shares.

A rating is 100 × the share of a course's chapters that a viewer watched. The factorisation (10
iterations, regularisation 0.1) is fitted on the ratings as they are, and its own predictions are
returned.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.ml.features import dense_index, is_holdout
from tidewater.plans.courses import course_ratings
from tidewater.sources.tables import load

SEED = 42
RANK = 10


def _als() -> ALS:
    return ALS(
        rank=RANK, maxIter=10, regParam=0.1, userCol="u", itemCol="i", ratingCol="rating",
        coldStartStrategy="drop", seed=SEED,
    )


def indexed_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings with dense 32-bit user and item ids, plus the two id maps."""
    users = dense_index(ratings, "user_id", "u")
    items = dense_index(ratings, "course_id", "i")
    return ratings.join(users, "user_id").join(items, "course_id"), users, items


def score_holdout(ratings: DataFrame, holdout: float = 0.1) -> DataFrame:
    """Fit on ~90 % of the (user, course) pairs and predict the held-out pairs whose
    user and course both occur in training."""
    data, _, _ = indexed_ratings(ratings)
    data = data.withColumn("_hold", is_holdout(F.concat_ws(":", "user_id", "course_id"), holdout, SEED)).cache()
    model = _als().fit(data.where(~F.col("_hold")))
    scored = model.transform(data.where("_hold"))
    return scored.select("user_id", "course_id", F.col("rating").cast("double"), F.col("prediction").cast("double"))


def course_ratings_als(spark: SparkSession, table_dir: str) -> DataFrame:
    ratings = course_ratings(load(spark, table_dir, "chapter_views"), load(spark, table_dir, "chapters"))
    return score_holdout(ratings)


def recommend(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Top-n courses per user from a factorisation of all ratings; every user gets ``n``, or all
    rated courses if there are fewer. The score is the model's predicted rating."""
    data, users, items = indexed_ratings(ratings)
    data = data.cache()
    model = _als().fit(data)
    data.unpersist()
    ranked = model.recommendForAllUsers(n).select("u", F.posexplode("recommendations").alias("pos", "rec"))
    return ranked.join(users, "u").join(items, ranked["rec.i"] == items["i"]).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "course_id",
        F.col("rec.rating").cast("double").alias("score"),
    )


def course_top5_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    ratings = course_ratings(load(spark, table_dir, "chapter_views"), load(spark, table_dir, "chapters"))
    return recommend(ratings, 5)
