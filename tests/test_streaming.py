"""Streaming building blocks on a landing folder written by the test."""

import uuid

from tidewater.plans.courses import watch_seconds_per_minute
from tidewater.session import fresh_dir
from tidewater.sources.schemas import SCHEMAS
from tidewater.sources.tables import load
from tidewater.streaming.jobs import drain, read_files, watch_minutes_sql


def test_sql_over_stream_equals_dataframe_plan(spark, sf001):
    root = fresh_dir(spark, "sql-stream-test")
    views, chapters = load(spark, sf001, "chapter_views"), load(spark, sf001, "chapters")
    views.write.parquet(f"{root}/landing/part-a")
    stream = read_files(spark, f"{root}/landing/*", SCHEMAS["chapter_views"])
    name = f"watch_{uuid.uuid4().hex[:6]}"
    query = watch_minutes_sql(stream, chapters).writeStream.outputMode("complete").format("memory").queryName(name)
    drain(query.option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    got = spark.table(name)
    want = watch_seconds_per_minute(views, chapters)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
