"""Clustering of embedding vectors."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import load

log = logging.getLogger(__name__)

SEED = 42


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Non-null embeddings of the most common length, as ML vectors."""
    sized = embeddings.where(F.col("embedding").isNotNull()).withColumn("_len", F.size("embedding"))
    common = sized.groupBy("_len").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "_len").limit(1)
    kept = sized.join(F.broadcast(common.select("_len")), "_len")
    return kept.select("vec_id", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))


def fit_kmeans(vectors: DataFrame, k: int, seed: int = SEED):
    """k-means (k-means|| start, Lloyd iterations) run to a fixed point, so every vector ends
    nearest to the mean of its own cluster."""
    return KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features", predictionCol="cluster").fit(vectors)


def cluster_embeddings(embeddings: DataFrame, k: int = 10) -> tuple[DataFrame, dict[str, Any]]:
    vectors = usable_vectors(embeddings).cache()
    model = fit_kmeans(vectors, k)
    report = {
        "sse": model.summary.trainingCost,
        "centres": [c.tolist() for c in model.clusterCenters()],
        "sizes": model.summary.clusterSizes,
    }
    log.info("kmeans k=%d sse=%.4f sizes=%s centres=%s", k, report["sse"], report["sizes"], report["centres"])
    vectors.unpersist()
    return model.transform(vectors).select("vec_id", F.col("cluster").cast("int")), report


def embedding_kmeans(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    return cluster_embeddings(load(spark, table_dir, "embeddings"), k)[0]


def kmeans_sweep(embeddings: DataFrame, ks=range(2, 9)) -> tuple[list[tuple[int, float, float]], dict[int, Any]]:
    vectors = usable_vectors(embeddings).cache()
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster", distanceMeasure="squaredEuclidean")
    rows, details = [], {}
    for k in ks:
        model = fit_kmeans(vectors, k)
        scored = model.transform(vectors)
        rows.append((k, float(model.summary.trainingCost), float(evaluator.evaluate(scored))))
        details[k] = {"centres": [c.tolist() for c in model.clusterCenters()], "sizes": model.summary.clusterSizes}
        log.info("kmeans sweep k=%d sse=%.4f silhouette=%.4f sizes=%s centres=%s", k, rows[-1][1], rows[-1][2], details[k]["sizes"], details[k]["centres"])
    vectors.unpersist()
    return rows, details


def embedding_kmeans_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    rows, _ = kmeans_sweep(load(spark, table_dir, "embeddings"))
    return spark.createDataFrame(rows, "k int, sse double, silhouette double")
