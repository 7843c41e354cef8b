"""Records of a topic count once across redeliveries, restarts and a batch that runs twice."""

from pyspark.sql import functions as F

from tidewater.session import fresh_dir
from tidewater.streaming import topics


def record(partition, offset, value=None):
    return ("views", partition, offset, value or f"{partition},7,2025-01-0{offset % 3 + 1} 10:00:00")


def test_every_record_counts_once(spark):
    root = fresh_dir(spark, "topic-test")
    deliveries = [
        [record(0, 1), record(0, 4), record(0, 4), record(1, 2)],
        [record(0, 1), record(0, 5), record(1, 2), record(2, 0)],
        [record(2, 0), record(1, 9, "not a view"), record(0, 4)],
    ]
    for rows in deliveries:  # the query stops and starts again between deliveries
        spark.createDataFrame(rows, topics.RECORD).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(topics.RECORD).parquet(f"{root}/in")
        topics.start_viewer_days(stream, f"{root}/days", f"{root}/checkpoint").awaitTermination()
    got = {(r.user_id, str(r.day)): (r.records, r.seconds) for r in topics.viewer_day_totals(spark, f"{root}/days").collect()}
    assert got == {(0, "2025-01-02"): (2, 10), (0, "2025-01-03"): (1, 5), (1, "2025-01-03"): (1, 5), (2, "2025-01-01"): (1, 5)}
    offsets = spark.read.parquet(f"{root}/checkpoint-offsets/after=2")
    assert {(r.partition, r.last) for r in offsets.collect()} == {(0, 5), (1, 9), (2, 0)}


def test_partitions_and_topics_are_told_apart(spark):
    seen = spark.createDataFrame([("views", 0, 5)], topics.OFFSETS)
    batch = spark.createDataFrame([record(0, 5), record(0, 6), record(1, 5), ("other", 0, 1, "x")], topics.RECORD)
    kept = topics.new_records(batch, seen).select("topic", "partition", "offset")
    assert sorted(map(tuple, kept.collect())) == [("other", 0, 1), ("views", 0, 6), ("views", 1, 5)]
    assert topics.new_records(batch.where(F.lit(False)), seen).isEmpty()


def test_days_are_counted_with_one_shuffle(spark):
    seen = spark.createDataFrame([("views", 0, 3)], topics.OFFSETS)
    batch = spark.createDataFrame([record(0, 3), record(0, 4), record(0, 4), record(0, 7), record(1, 4)], topics.RECORD)
    days = topics.viewer_days(batch, seen, 3)
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.user_id, str(r.day), r.records) for r in days.collect()) == [(0, "2025-01-02", 2), (1, "2025-01-02", 1)]
