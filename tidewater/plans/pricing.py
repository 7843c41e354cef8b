"""Price models over the part and lineitem tables."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.ml.features import encoded_pipeline, hash_split
from tidewater.sources.tables import load

log = logging.getLogger(__name__)

SEED = 42
PRICE_REG_GRID = [0.01, 0.1, 0.5]
PRICE_MIX_GRID = [0.0, 0.1, 0.5]
LINE_FEATURES = ["l_quantity", "l_discount", "l_tax"]


def fit_part_price_model(parts: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, dict[str, Any]]:
    """Tuned linear model of retail price on size, size/50 and encoded brand and type."""
    data = parts.dropna(subset=["p_retailprice", "p_size", "p_brand", "p_type"]).select(
        "p_partkey",
        F.col("p_retailprice").alias("label"),
        F.col("p_size").cast("double").alias("p_size"),
        (F.col("p_size") / 50.0).alias("size_ratio"),
        "p_brand",
        "p_type",
    ).cache()
    train, test = hash_split(data, "p_partkey", holdout, SEED)
    lr = LinearRegression(maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, PRICE_REG_GRID).addGrid(lr.elasticNetParam, PRICE_MIX_GRID).build()
    tuned = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="r2"), trainRatio=0.8, seed=SEED)
    model = encoded_pipeline(["p_size", "size_ratio"], ["p_brand", "p_type"], tuned).fit(train)
    best = model.stages[-1].bestModel
    scored_train = model.transform(train)
    scored_test = model.transform(test)
    report = {"regParam": best.getRegParam(), "elasticNetParam": best.getElasticNetParam()}
    for name, scored in (("train", scored_train), ("holdout", scored_test)):
        for metric in ("r2", "rmse"):
            report[f"{name}_{metric}"] = RegressionEvaluator(metricName=metric).evaluate(scored)
    log.info("part price model: %s", report)
    data.unpersist()
    return scored_test.select("p_partkey", "label", "prediction"), report


def part_price_model(spark: SparkSession, table_dir: str) -> DataFrame:
    return fit_part_price_model(load(spark, table_dir, "part"))[0]


def line_price_fit(lines: DataFrame) -> dict[str, float]:
    """Ordinary least squares of l_extendedprice on quantity, discount and tax.

    MLlib's normal-equation solver makes one distributed pass for the Gram matrix and
    solves the small system on the driver."""
    data = lines.dropna(subset=["l_extendedprice", *LINE_FEATURES])
    vec = VectorAssembler(inputCols=LINE_FEATURES, outputCol="features").transform(data)
    model = LinearRegression(featuresCol="features", labelCol="l_extendedprice", regParam=0.0, solver="normal", standardization=False).fit(vec)
    out = {"intercept": model.intercept}
    out.update(dict(zip(LINE_FEATURES, model.coefficients.toArray().tolist())))
    out["r2"] = model.summary.r2
    out["rmse"] = model.summary.rootMeanSquaredError
    return out


def extended_price_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    fit = line_price_fit(load(spark, table_dir, "lineitem"))
    return spark.createDataFrame([(k, float(v)) for k, v in fit.items()], "term string, value double")
