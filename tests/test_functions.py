"""Column helpers on small hand-made rows, including broken ones."""

import datetime as dt

from pyspark.sql import functions as F
from tidewater.functions.criteria import criteria_column
from tidewater.operators.aggregate import truncated_bucket, upper_inclusive_bands

T0 = dt.datetime(2025, 1, 7, 4, 52, 49)


def test_bands_and_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [500, 501, 1000, 1001, -3, None, 1999, -300, -1500]], "v int")
    rows = df.select(
        upper_inclusive_bands(F.col("v"), [500, 1000], ["low", "medium", "high"]).alias("b"), truncated_bucket(F.col("v"), 1000).alias("h")
    ).collect()
    assert [r.b for r in rows] == ["low", "medium", "medium", "high", "low", None, "high", "low", "low"]
    assert [r.h for r in rows] == [0, 0, 1000, 1000, 0, None, 1000, 0, -1000]


def test_criteria(spark):
    df = spark.createDataFrame([(1, 40, None, "Ann"), (2, 40, "@x", "Bob"), (3, 20, None, "Ann"), (4, 50, "@y", "Ann")], "id int, age int, h string, name string")
    crit = {"age": {"$gt": 30}, "$or": [{"h": None}, {"name": "Bob"}]}
    assert sorted(r.id for r in df.where(criteria_column(crit)).collect()) == [1, 2]
