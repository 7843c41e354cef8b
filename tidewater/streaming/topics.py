"""Counting each record of a partitioned topic once, with one remembered offset per partition.

A topic delivers the records of a partition in ascending offset, and may deliver some of them
again later. It is therefore enough to remember the last offset of each partition: what lies at or
below it is known. State does not grow with the records seen, however late one comes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.courses import SECONDS_PER_VIEW

#: The columns of a topic connector that the jobs here use; ``value`` as text.
RECORD = "topic string, partition int, offset long, value string"
OFFSETS = "topic string, partition int, last long"
#: The fields of a viewing record's value, separated by commas.
VIEW_FIELDS = ("user_id", "chapter_id", "viewed_at")
#: So many records are counted in one task's memory.
RECORDS_PER_TASK = 250_000


def new_records(batch: DataFrame, seen: DataFrame, by: tuple[int | str, ...] = ()) -> DataFrame:
    """The records of a batch that lie beyond the last offsets ``seen``, each once.

    ``by``, a number of tasks and columns, deals the records out as ``repartition`` does. Copies
    of a record agree in all columns, so they still meet, and grouping by the same columns needs
    no further shuffle."""
    beyond = F.col("last").isNull() | (F.col("offset") > F.col("last"))
    # One row per partition of a topic: small by nature.
    new = batch.join(F.broadcast(seen), ["topic", "partition"], "left").where(beyond).drop("last")
    return (new.repartition(*by) if by else new).distinct()


def last_offsets(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The offsets to remember after ``batch``, and how many records it brought of each partition."""
    brought = batch.select("topic", "partition", F.col("offset").alias("last"), F.lit(1).alias("records"))
    every = brought.union(seen.select("topic", "partition", "last", F.lit(0)))
    return every.groupBy("topic", "partition").agg(F.max("last").alias("last"), F.sum("records").alias("records"))


def view_records(records: DataFrame) -> DataFrame:
    """Viewing records with their place in the topic, and their value split into typed fields."""
    fields = F.split("value", ",")
    user, chapter, at = (F.get(fields, i) for i in range(len(VIEW_FIELDS)))
    return records.select(
        "topic", "partition", "offset",
        user.try_cast("long").alias("user_id"), chapter.try_cast("long").alias("chapter_id"), at.try_cast("timestamp").alias("viewed_at"),
    )


def viewer_days(batch: DataFrame, seen: DataFrame, tasks: int) -> DataFrame:
    """New records per viewer and day. A viewer's day holds few records, so they are dealt out
    by it to ``tasks`` tasks, which drop copies and count in one go."""
    views = view_records(batch).where("user_id IS NOT NULL AND viewed_at IS NOT NULL")
    views = views.select("topic", "partition", F.to_date("viewed_at").alias("day"), "user_id", "offset")
    new = new_records(views, seen, by=(tasks, "user_id", "day"))
    return new.groupBy("user_id", "day").agg(F.count("*").alias("records"))


def start_viewer_days(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Log what each batch adds to the viewers' days (see :func:`viewer_day_totals`) and the last
    offsets after it.

    Both lie under the batch's number. A batch that runs again after a failure starts from the
    offsets of the one before it and replaces its own files, so nothing counts twice. A value
    that cannot be read has no viewer or day and adds nothing."""
    offsets = f"{checkpoint.rstrip('/')}-offsets"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = spark.createDataFrame([], OFFSETS)
        if batch_id:
            seen = spark.read.schema(OFFSETS).parquet(f"{offsets}/after={batch_id - 1}")
        after = f"{offsets}/after={batch_id}"
        last_offsets(batch, seen).coalesce(1).write.mode("overwrite").parquet(after)
        size = spark.read.schema("records long").parquet(after).agg(F.sum("records")).first()[0] or 0
        viewer_days(batch, seen, 1 + size // RECORDS_PER_TASK).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def viewer_day_totals(spark: SparkSession, path: str) -> DataFrame:
    """Records and seconds watched per viewer and day, over all batches so far."""
    parts = spark.read.schema("user_id long, day date, records long").parquet(path)
    totals = parts.groupBy("user_id", "day").agg(F.sum("records").alias("records"))
    return totals.withColumn("seconds", F.col("records") * SECONDS_PER_VIEW)


#: Records and seconds watched per viewer and day, in SQL.
VIEWER_DAY_TOTALS_SQL = f"""
SELECT user_id, CAST(viewed_at AS DATE) AS day, count(*) AS records, {SECONDS_PER_VIEW} * count(*) AS seconds
FROM (SELECT DISTINCT view_id, user_id, viewed_at FROM chapter_views) GROUP BY ALL
"""
