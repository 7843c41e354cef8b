"""Streaming jobs. Each ``start_*`` function wires a streaming DataFrame to its sink with
a checkpoint and returns the started ``StreamingQuery``; ``trigger`` defaults to
``availableNow`` (drain what has arrived, then stop), and a service passes e.g.
``{"processingTime": "30 seconds"}`` instead. Restarting a job with the same checkpoint
resumes from the offsets and state it recorded, so nothing is lost or counted twice.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.functions.access_log import parse_access_lines
from tidewater.functions.posts import decode_posts
from tidewater.plans.courses import watch_seconds_per_minute, with_titles
from tidewater.plans.posts import token_counts
from tidewater.plans.cards import FRAUD_WINDOW
from tidewater.plans.trades import clean_ticks, event_time, volume_per_moment, volume_windows
from tidewater.sources.files import with_line_numbers
from tidewater.sources.store import SnapshotStore, newest_per_key
from tidewater.streaming import stateful

# State functions run in Python workers; ship them by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[stateful.__name__])

Trigger = dict


def _trigger(writer, trigger: Trigger | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def read_files(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet",
               max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """New files below ``path`` (a folder or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Values of a Kafka topic as text lines (``value`` string, plus topic coordinates).

    Needs the Kafka connector on the classpath; with it, offsets are tracked in the
    query checkpoint like any other source."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(F.col("value").cast("string").alias("value"), "topic", "partition", "offset", "timestamp")


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_change_log(totals: DataFrame, updates_path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Log the totals of a streaming aggregation that each batch changed, under its own
    ``batch_id`` partition, which a replayed batch overwrites. The newest row of a key
    (``newest_per_key``) is its total."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(updates_path)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def snapshot_sink(store: SnapshotStore, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch sink that commits each batch's complete result as a new snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.commit(prepare(batch) if prepare else batch, mark={"batch_id": batch_id})

    return write


# ---- viewing feed --------------------------------------------------------------------
def watch_minutes_sql(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """The per-minute watching seconds written as SQL over temporary views of the
    (streaming or batch) viewing feed and the catalogue."""
    import uuid

    spark = views.sparkSession
    tag = uuid.uuid4().hex[:8]
    views.createOrReplaceTempView(f"views_{tag}")
    chapters.createOrReplaceTempView(f"chapters_{tag}")
    return spark.sql(
        f"""SELECT window.start AS window_start, window.end AS window_end, course_id, CAST(count(*) * 5 AS BIGINT) AS seconds
            FROM views_{tag} v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters_{tag}) c ON v.chapter_id = c.chapter_id
            GROUP BY window(v.viewed_at, '1 minute'), c.course_id"""
    )


def start_watch_minutes(views: DataFrame, chapters: DataFrame, titles: DataFrame, store: SnapshotStore,
                        checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Watching seconds per (minute, course), updated continuously; every batch commits
    the complete table with titles to ``store``. No row is dropped for being late, so
    the window state spans the feed (it grows with minutes × catalogue courses)."""
    per_minute = watch_seconds_per_minute(views, chapters)
    writer = per_minute.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(snapshot_sink(store, lambda b: with_titles(b, titles)))
    return _trigger(writer, trigger).start()


def start_trending(views: DataFrame, chapters: DataFrame, updates_path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Log every change of a course's watching seconds in a minute, however late the views
    are. Each batch appends only the totals it changed, under its own ``batch_id``
    partition; ``current_trending`` ranks the newest totals."""
    return start_change_log(watch_seconds_per_minute(views, chapters), updates_path, checkpoint, trigger)


def current_trending(spark: SparkSession, updates_path: str, k: int = 50) -> DataFrame:
    """The trending board as it stands: each minute's top-k courses by watching seconds."""
    from tidewater.plans.courses import top_courses_per_minute

    newest = newest_per_key(spark.read.parquet(updates_path), ["window_start", "course_id"], "batch_id")
    return top_courses_per_minute(newest, k)


# ---- application log -------------------------------------------------------------
def start_level_batch_counts(activity: DataFrame, sink: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Counts per level (as stored) within each micro-batch, no state carried. Each batch
    overwrites only its own ``batch_id`` partition, so a replayed batch is idempotent."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("level").agg(F.count(F.lit(1)).alias("entries")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink)

    writer = activity.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


# ---- web access log ingestion ---------------------------------------------------------
LOG_STORE_KEY = ["source_file", "line_no"]


def log_lines_from_files(spark: SparkSession, landing_glob: str, archive_dir: str, max_files_per_trigger: int | None = None,
                         name_from: str = "file") -> DataFrame:
    """Lines of the log files arriving under ``landing_glob``, with the place they were read from.

    Large files are split, so several tasks read one; consumed files are moved to
    ``archive_dir``. ``source_file`` is the file's name, or with ``name_from="folder"`` the value
    of its ``source_file=<name>`` parent folder (the layout a partitioned writer produces)."""
    files = read_files(
        spark, landing_glob, "value string", fmt="text", max_files_per_trigger=max_files_per_trigger,
        lineSep="\n", cleanSource="archive", sourceArchiveDir=archive_dir,
    )
    if name_from == "folder":
        name = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"source_file=([^/]+)/[^/]*$", 1))
    else:
        name = F.col("_metadata.file_name")
    return files.select(
        name.alias("source_file"), F.regexp_replace("value", r"\r\z", "").alias("line"),
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block_start"),
    )


def start_log_ingest(lines: DataFrame, store_path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Number and parse the lines of arriving files (see :func:`log_lines_from_files`) and append
    each (source_file, line_no) to the log store once.

    The store is partitioned by the file's day; each batch anti-joins only the days it
    touches, so a re-delivered file (or a replayed batch) adds nothing."""
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_lines(with_line_numbers(batch).dropDuplicates(LOG_STORE_KEY)).withColumn(
            "file_day", F.regexp_extract("source_file", r"(\d{8})", 1)
        )
        try:
            stored = spark.read.parquet(store_path).select(*LOG_STORE_KEY, "file_day")
            days = [r[0] for r in parsed.select("file_day").distinct().collect()]
            stored = stored.where(F.col("file_day").isin(days))
            parsed = parsed.join(stored, [*LOG_STORE_KEY, "file_day"], "left_anti")
        except Exception as exc:  # first batch: the store does not exist yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        parsed.write.mode("append").partitionBy("file_day").parquet(store_path)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


# ---- card payments ----------------------------------------------------------------
def unique_stream_txns(txns: DataFrame) -> DataFrame:
    """Drop re-sent copies of a transaction, however late they come. The ids seen stay in
    the state, which grows with the feed: keep it in the RocksDB state store."""
    return txns.dropDuplicates(["txn_id"])


def start_daily_mean(txns: DataFrame, store: SnapshotStore, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    daily = unique_stream_txns(txns).groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.avg("amount").alias("mean_amount"), F.sum("amount").cast("long").alias("total_amount")
    )
    writer = daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(snapshot_sink(store))
    return _trigger(writer, trigger).start()


def start_city_counts(txns: DataFrame, flagged: DataFrame, store: SnapshotStore, checkpoint: str,
                      trigger: Trigger | None = None) -> StreamingQuery:
    """Running distinct-payment counts per normalised city, excluding watch-listed
    customers. ``flagged`` is a file-backed DataFrame, re-read by every batch."""
    kept = unique_stream_txns(txns).join(flagged.select("customer_id").distinct(), "customer_id", "left_anti")
    counts = kept.groupBy(F.lower(F.trim(F.col("city"))).alias("city")).agg(F.count(F.lit(1)).alias("n_txns"))
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(snapshot_sink(store))
    return _trigger(writer, trigger).start()


ALERT_COLUMNS = ["rule", "customer_id", "txn_id", "window_start", "n_txns"]
#: Marks a window that was judged again, so that its earlier alerts no longer count.
JUDGED = "judged"


def fraud_rules(payments: DataFrame, in_windows: DataFrame, flagged: DataFrame, lost: DataFrame) -> DataFrame:
    """All four rules, using exactly the batch rule functions: the watch lists over new
    ``payments``, the window rules over all payments of the windows these touch."""
    from tidewater.plans.cards import city_change_alerts, velocity_alerts, watchlist_alerts

    watch = watchlist_alerts(payments, flagged, lost).select(
        "rule", "customer_id", "txn_id", F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("long").alias("n_txns")
    )
    velocity = velocity_alerts(in_windows).select(
        F.lit("velocity").alias("rule"), "customer_id", F.lit(None).cast("string").alias("txn_id"), "window_start", "n_txns"
    )
    city = city_change_alerts(in_windows).select(
        F.lit("city_change").alias("rule"), "customer_id", "txn_id", "window_start", F.lit(None).cast("long").alias("n_txns")
    )
    return watch.unionByName(velocity).unionByName(city)


def start_fraud_alerts(txns: DataFrame, flagged: DataFrame, lost: DataFrame, alerts_path: str, payments_path: str, checkpoint: str,
                       trigger: Trigger | None = None) -> StreamingQuery:
    """Continuous fraud alerting without a lateness limit.

    Payments are kept in a table partitioned by day. Each batch judges again just the
    (customer, window) pairs it touches, reading only their days. Payments and alerts of a
    batch have their own ``batch_id`` partition, so a replayed batch replaces rather than
    repeats them; ``current_fraud_alerts`` reads the alerts that stand."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        options = {"partitionOverwriteMode": "dynamic"}
        window_start = F.window("ts", FRAUD_WINDOW).start
        dated = batch.withColumn("day", F.to_date("ts")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        dated.write.mode("overwrite").options(**options).partitionBy("day", "batch_id").parquet(payments_path)
        kept = spark.read.schema(dated.schema).parquet(payments_path).where(F.col("batch_id") <= batch_id)
        new = kept.where(F.col("batch_id") == batch_id).drop("day", "batch_id")
        days = [r[0] for r in dated.select("day").distinct().collect()]
        touched = new.select("customer_id", window_start.alias("window_start")).distinct()
        in_windows = kept.where(F.col("day").isin(days)).withColumn("window_start", window_start).join(touched, ["customer_id", "window_start"], "left_semi")
        judged = touched.select(F.lit(JUDGED).alias("rule"), "customer_id", F.lit(None).cast("string").alias("txn_id"), "window_start", F.lit(None).cast("long").alias("n_txns"))
        alerts = fraud_rules(new, in_windows.select(*new.columns), flagged, lost).unionByName(judged)
        alerts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").options(**options).partitionBy("batch_id").parquet(alerts_path)

    return _trigger(txns.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def current_fraud_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Alerts that stand: each window's from the last batch that judged it, and each
    watch-listed payment once."""
    rows = spark.read.parquet(alerts_path)
    watch = rows.where("window_start IS NULL").select(*ALERT_COLUMNS).distinct()
    keys = ["customer_id", "window_start", "batch_id"]
    last = rows.where("window_start IS NOT NULL").groupBy(*keys[:2]).agg(F.max("batch_id").alias("batch_id"))
    return watch.unionByName(rows.where(F.col("rule") != JUDGED).join(last, keys).select(*ALERT_COLUMNS))


CARD_LINE_SCHEMA = "txn_id string, ts timestamp, city string, customer_id string, account string, card string, amount int"
CARD_LINE_FIELDS = ["txn_id", "ts", "city", "customer_id", "account", "card", "amount"]


def typed_card_lines(lines: DataFrame, ts_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """Split comma-separated payment lines by position and type the fields; empty fields
    are null. ``_ok`` is false for lines with a wrong field count or an untypable field."""
    parts = F.split(F.col("value"), ",", -1)
    raw = {name: F.nullif(F.get(parts, i), F.lit("")) for i, name in enumerate(CARD_LINE_FIELDS)}
    ts = F.try_to_timestamp(raw["ts"], F.lit(ts_format))
    amount = raw["amount"].try_cast("int")
    ok = (F.size(parts) == len(CARD_LINE_FIELDS)) & (raw["ts"].isNull() | ts.isNotNull()) & (raw["amount"].isNull() | amount.isNotNull())
    return lines.select(
        "value",
        ok.alias("_ok"),
        raw["txn_id"].alias("txn_id"), ts.alias("ts"), raw["city"].alias("city"), raw["customer_id"].alias("customer_id"),
        raw["account"].alias("account"), raw["card"].alias("card"), amount.alias("amount"),
    )


def start_card_lines(lines: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                     trigger: Trigger | None = None) -> StreamingQuery:
    """Append typed payment rows to ``table_path`` and untypable lines to ``rejects_path``.
    A batch replayed after a failure rewrites the same files, so rows are never doubled:
    each batch writes into its own ``batch_id`` partition with dynamic overwrite."""

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = typed_card_lines(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).cache()
        opts = {"partitionOverwriteMode": "dynamic"}
        typed.where("_ok").select(*CARD_LINE_FIELDS, "batch_id").write.mode("overwrite").options(**opts).partitionBy("batch_id").parquet(table_path)
        typed.where("NOT _ok").select("value", "batch_id").write.mode("overwrite").options(**opts).partitionBy("batch_id").parquet(rejects_path)
        typed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


# ---- social posts ------------------------------------------------------------------
def start_post_tokens(posts: DataFrame, updates_path: str, checkpoint: str, prefix: str = "",
                      trigger: Trigger | None = None) -> StreamingQuery:
    """Running token counts of post texts (one post per post_id). Counts live in the
    checkpointed aggregation state; each batch appends only the tokens it changed, with
    their new totals, under its own ``batch_id`` partition of ``updates_path`` (a
    replayed batch overwrites just that partition). A batch therefore costs the tokens
    it touched, not the whole vocabulary; ``current_token_counts`` reads the totals."""
    unique = posts.dropDuplicates(["post_id"])
    decoded = decode_posts(unique).where(F.col("valid") & F.col("text").isNotNull())
    return start_change_log(token_counts(decoded, "text", prefix), updates_path, checkpoint, trigger)


def current_token_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Each token's newest total from the update log (a decomposable ``max_by`` per
    token, reduced map-side before its shuffle)."""
    updates = spark.read.parquet(updates_path)
    return newest_per_key(updates, ["token"], "batch_id").select("token", "n")


def start_topic_counts(posts: DataFrame, store: SnapshotStore, invalid_path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Keep the counts of climate posts per device and hour up to date. Bodies that are not
    valid JSON are set aside in ``invalid_path``, one row each, by a query of their own: a run that
    ends with the posts at hand finishes it first, a lasting one goes on beside it."""
    from tidewater.plans.posts import invalid_bodies, topic_counts

    unique = posts.dropDuplicates(["post_id"])
    invalid = start_append(invalid_bodies(unique), invalid_path, f"{checkpoint}-invalid", trigger)
    if not trigger or {"availableNow", "once"} & trigger.keys():
        drain(invalid)
    writer = topic_counts(unique).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(snapshot_sink(store)), trigger).start()


def start_parity_split(ticks: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Append each arriving tick to the folder of its route: even, odd or invalid volume."""
    from tidewater.plans.trades import parity_routes

    return start_append(parity_routes(ticks), path, checkpoint, trigger, partition_by=["route"])


# ---- market ticks ------------------------------------------------------------------
def _by_symbol(ticks: DataFrame, fn, out_schema: str, state_schema: str) -> DataFrame:
    cols = ticks.select("symbol", "tick_id", "price", "volume")
    return cols.groupBy("symbol").applyInPandasWithState(fn, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def running_stats_stream(ticks: DataFrame) -> DataFrame:
    return _by_symbol(ticks, stateful.running_tick_stats_state, stateful.RUNNING_OUT, stateful.RUNNING_STATE)


def count_trigger_stream(ticks: DataFrame, every: int = 5) -> DataFrame:
    return _by_symbol(ticks, stateful.count_trigger_state_fn(every), stateful.TRIGGER_OUT, stateful.COUNT_STATE)


def count_reset_stream(ticks: DataFrame, size: int = 10) -> DataFrame:
    return _by_symbol(ticks, stateful.count_reset_state_fn(size), stateful.RESET_OUT, stateful.COUNT_STATE)


def buffered_flush_stream(ticks: DataFrame, threshold: int = 10) -> DataFrame:
    return _by_symbol(ticks, stateful.buffered_flush_state_fn(threshold), stateful.FLUSH_OUT, stateful.BUFFER_STATE)


def start_append(df: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a streaming DataFrame to a Parquet table through the exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()


def start_volume_windows(ticks: DataFrame, updates_path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Keep market volume up to date without a lateness limit. Copies of a tick count once;
    the ticks seen stay in the state, which grows with the feed."""
    clean = clean_ticks(ticks.dropDuplicates(), need_price=False, dedup=False)
    return start_change_log(volume_per_moment(clean), updates_path, checkpoint, trigger)


def current_volume_windows(spark: SparkSession, updates_path: str) -> DataFrame:
    """Tumbling, sliding and session windows as they stand. A late tick corrects the windows it
    falls in, and may join two sessions into one."""
    return volume_windows(newest_per_key(spark.read.parquet(updates_path), ["symbol", "event_time"], "batch_id"))


def late_tick_sessions(ticks: DataFrame, gap: str = "10 seconds", lateness: str = "3500 milliseconds") -> DataFrame:
    """Per-symbol activity sessions over event time, closed by a watermark of newest event
    time minus ``lateness``; only ticks arriving for a session that has already closed are
    dropped (counted in the query's ``numRowsDroppedByWatermark``). Copies of a tick count
    once: an open session keeps the set of its ticks."""
    timed = ticks.withColumn("event_time", event_time()).where(F.col("event_time").isNotNull() & F.col("volume").isNotNull())
    sessions = timed.withWatermark("event_time", lateness).groupBy("symbol", F.session_window("event_time", gap).alias("s")).agg(
        F.collect_set(F.struct("tick_id", "volume")).alias("ticks")
    )
    volume = F.aggregate("ticks", F.lit(0).cast("long"), lambda total, t: total + t["volume"])
    return sessions.select(
        "symbol", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
        F.size("ticks").cast("long").alias("n_ticks"), volume.alias("total_volume"),
    )


def arrival_windows(ticks: DataFrame, kind: str, arrival: str = "arrival") -> DataFrame:
    """Volume sums and counts per symbol over windows of the arrival (processing) time
    column: ``tumbling`` 2 s, ``sliding`` 2 s every 1 s, or ``session`` with a 1 s gap.
    Works on a stream and on a table of ticks stamped when they arrived."""
    spec = {
        "tumbling": F.window(arrival, "2 seconds"),
        "sliding": F.window(arrival, "2 seconds", "1 second"),
        "session": F.session_window(arrival, "1 second"),
    }[kind]
    agg = ticks.withWatermark(arrival, "0 seconds").groupBy("symbol", spec.alias("w")).agg(
        F.count(F.lit(1)).alias("n_ticks"), F.sum("volume").cast("long").alias("total_volume")
    )
    return agg.select(
        F.lit(kind).alias("window_kind"), "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n_ticks", "total_volume",
    )


def with_arrival_time(ticks: DataFrame, arrival: str = "arrival") -> DataFrame:
    """Stamp each row with the processing time of its micro-batch."""
    return ticks.withColumn(arrival, F.current_timestamp())

