"""Market tick analyses: minute reports, jump alerts, day-over-day changes, volume per
tumbling/sliding/session window, parity routing and per-symbol running statistics.

Event time is ``trade_date`` (dd/MM/yyyy) with ``trade_time`` (HH:mm:ss) in UTC. Rows
sharing a tick_id are one tick. One symbol carries a large share of ticks, so ordered
per-symbol work uses the blocked operators of :mod:`tidewater.operators.ordered`, and
window-to-window comparisons run on aggregated windows, never on raw ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.operators.merging import merged_by_key, weighted_mean
from tidewater.operators.ordered import blocked_running, gap_sessions, percent_change, previous_in_key
from tidewater.session import fresh_dir
from tidewater.sources.files import stored
from tidewater.sources.tables import load

TICK_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"


def event_time(date_col: str = "trade_date", time_col: str = "trade_time") -> Column:
    return F.try_to_timestamp(F.concat_ws(" ", F.col(date_col), F.col(time_col)), F.lit(TICK_TIME_FORMAT))


def clean_ticks(raw: DataFrame, need_price: bool = True, dedup: bool = True) -> DataFrame:
    """One row per tick_id with a readable event time and volume (and price when
    ``need_price``), plus the ``event_time`` column."""
    ticks = raw.distinct() if dedup else raw
    ticks = ticks.withColumn("event_time", event_time())
    ok = F.col("event_time").isNotNull() & F.col("volume").isNotNull()
    if need_price:
        ok = ok & F.col("price").isNotNull()
    return ticks.where(ok)


def _ticks(spark: SparkSession, table_dir: str, need_price: bool = True) -> DataFrame:
    return clean_ticks(load(spark, table_dir, "trade_ticks"), need_price)


def minute_report(ticks: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per symbol and window: first/last trade, price and volume ranges and the change
    of both maxima from the symbol's previous window with ticks."""
    per_window = ticks.groupBy("symbol", F.window("event_time", size).alias("w")).agg(
        F.min("event_time").alias("first_trade"),
        F.max("event_time").alias("last_trade"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
    ).withColumn("window_start", F.col("w.start")).drop("w")
    withprev = previous_in_key(per_window, ["symbol"], "window_start", ["max_price", "max_volume"])
    return withprev.select(
        "symbol", "window_start", "first_trade", "last_trade", "max_price", "min_price", "max_volume", "min_volume",
        percent_change(F.col("max_price"), F.col("prev_max_price")).alias("price_change_pct"),
        percent_change(F.col("max_volume").cast("double"), F.col("prev_max_volume").cast("double")).alias("volume_change_pct"),
    )


def trade_window_report(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """The minute report, stored as a table at ``out_path`` (by default a new folder)."""
    return stored(minute_report(_ticks(spark, table_dir)), out_path or fresh_dir(spark, "minute-report"))


def report_lines(report: DataFrame) -> DataFrame:
    """One text line per report row: symbol, window start (yyyy-MM-dd HH:mm:ss), prices,
    price change (two decimals), volumes and volume change (two decimals), joined by ', '.
    A null value is an empty field, so every line has the same eight positions."""

    def two_decimals(name: str) -> F.Column:
        return F.when(F.col(name).isNotNull(), F.format_string("%.2f", F.col(name)))

    fields = [
        F.col("symbol"),
        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
        F.col("max_price").cast("string"),
        F.col("min_price").cast("string"),
        two_decimals("price_change_pct"),
        F.col("max_volume").cast("string"),
        F.col("min_volume").cast("string"),
        two_decimals("volume_change_pct"),
    ]
    return report.select(F.concat_ws(", ", *[F.coalesce(f, F.lit("")) for f in fields]).alias("line"))


def export_report(report: DataFrame, csv_dir: str, text_dir: str) -> str:
    """Write the report as comma-separated files with a header, and as formatted text
    lines in exactly one file. Lines are formatted by all tasks; the one that writes the file
    only reads the finished lines, compressed. Returns the text folder."""
    report.write.option("header", "true").csv(csv_dir)
    stage(report_lines(report), "report-lines").coalesce(1).write.text(text_dir)
    return text_dir


def trade_report_export(spark: SparkSession, table_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the minute report (below ``out_root``, by default a new folder below the
    shared checkpoint folder) and return the text lines as read back from the file."""
    root = out_root or fresh_dir(spark, "trade-report")
    report = minute_report(_ticks(spark, table_dir)).cache()
    text_dir = export_report(report, f"{root}/csv", f"{root}/text")
    report.unpersist()
    return spark.read.text(text_dir).select(F.col("value").alias("line"))


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price, volume and mean price by volume for each symbol
    and day. Of ticks at the same time, the one with the smaller id is the earlier."""
    dated = ticks.withColumn("day", F.to_date("event_time"))
    moment = F.struct("event_time", "tick_id")
    bars = dated.groupBy("symbol", "day").agg(
        F.min_by("price", moment).alias("open_price"), F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.max_by("price", moment).alias("close_price"), F.sum("volume").alias("volume"), F.count("*").alias("n_ticks"),
    )
    vwap = merged_by_key(dated.select("symbol", "day", "price", "volume"), ["symbol", "day"], weighted_mean("price", "volume"), "vwap")
    return bars.join(vwap, ["symbol", "day"]).select(
        "symbol", "day", "open_price", "high_price", "low_price", "close_price", "volume", "vwap", "n_ticks"
    )


def trade_daily_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    return daily_bars(_ticks(spark, table_dir))


def jump_alerts(ticks: DataFrame, size: str = "5 minutes", pct: float = 5.0) -> DataFrame:
    """Windows whose maximum price moved more than ``pct`` percent either way from the
    symbol's previous window with ticks, with the earliest time that maximum occurred."""
    per_window = ticks.groupBy("symbol", F.window("event_time", size).alias("w")).agg(
        F.max("price").alias("max_price"),
        F.min_by("event_time", F.struct(-F.col("price"), F.col("event_time"))).alias("max_at"),
    ).withColumn("window_start", F.col("w.start")).drop("w")
    withprev = previous_in_key(per_window, ["symbol"], "window_start", ["max_price"])
    p, m = F.col("prev_max_price"), F.col("max_price")
    change = (m - p) / p * 100.0
    return withprev.where(p.isNotNull() & (p != 0) & (F.abs(change) > pct)).select(
        "symbol", "window_start", p.alias("prev_max"), "max_price", change.alias("change_pct"), "max_at"
    )


def trade_jump_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    return jump_alerts(_ticks(spark, table_dir))


def trade_daily_max_change(spark: SparkSession, table_dir: str) -> DataFrame:
    daily = _ticks(spark, table_dir).groupBy("symbol", F.to_date("event_time").alias("day")).agg(
        F.max("price").alias("max_price")
    )
    withprev = previous_in_key(daily, ["symbol"], "day", ["max_price"])
    return withprev.select(
        "symbol", "day", "max_price", percent_change(F.col("max_price"), F.col("prev_max_price")).alias("change_pct")
    )


def window_volumes(ticks: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Tick count, total and mean volume per event-time window over all symbols."""
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    agg = ticks.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("n_ticks"), F.sum("volume").cast("long").alias("total_volume")
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_ticks",
        "total_volume",
        (F.col("total_volume") / F.col("n_ticks")).alias("mean_volume"),
    )


def trade_volume_tumbling(spark: SparkSession, table_dir: str) -> DataFrame:
    return window_volumes(_ticks(spark, table_dir, need_price=False), "5 seconds")


def trade_volume_sliding(spark: SparkSession, table_dir: str) -> DataFrame:
    return window_volumes(_ticks(spark, table_dir, need_price=False), "4 seconds", "2 seconds")


def volume_sessions(ticks: DataFrame, gap_seconds: float = 1.0, bucket_seconds: int = 3600) -> DataFrame:
    """Per-symbol activity sessions split by more than ``gap_seconds`` of silence."""
    sessions = gap_sessions(
        ticks,
        ["symbol"],
        "event_time",
        gap_seconds,
        {"n_ticks": F.count(F.lit(1)), "total_volume": F.sum("volume").cast("long")},
        bucket_seconds=bucket_seconds,
    )
    end = F.col("session_last") + F.expr(f"make_dt_interval(0, 0, 0, {gap_seconds})")
    return sessions.select("symbol", "session_start", end.alias("session_end"), "n_ticks", "total_volume")


def trade_volume_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return volume_sessions(_ticks(spark, table_dir, need_price=False))


def volume_per_moment(ticks: DataFrame) -> DataFrame:
    """Tick count and volume per symbol and event time. All windows add up from these, and a
    late tick changes only its own row."""
    return ticks.groupBy("symbol", "event_time").agg(F.count(F.lit(1)).alias("n_ticks"), F.sum("volume").cast("long").alias("total_volume"))


def volume_windows(moments: DataFrame) -> DataFrame:
    """Tumbling and sliding windows over all symbols, and sessions of each symbol, labelled by
    ``window_kind``, from the rows of :func:`volume_per_moment`."""
    sums = {name: F.sum(name).cast("long") for name in ("n_ticks", "total_volume")}
    windows = {"tumbling": F.window("event_time", "5 seconds"), "sliding": F.window("event_time", "4 seconds", "2 seconds")}
    sessions = gap_sessions(moments, ["symbol"], "event_time", 1.0, sums)
    found = sessions.select(
        F.lit("session").alias("window_kind"), "symbol", F.col("session_start").alias("window_start"),
        (F.col("session_last") + F.expr("INTERVAL 1 SECOND")).alias("window_end"), *sums,
    )
    for kind, window in windows.items():
        totals = moments.groupBy(window.alias("w")).agg(*[total.alias(name) for name, total in sums.items()])
        found = found.unionByName(totals.select(
            F.lit(kind).alias("window_kind"), F.lit(None).cast("string").alias("symbol"),
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *sums,
        ))
    return found


def parity_routes(raw: DataFrame) -> DataFrame:
    """Every row to 'even', 'odd' (by the remainder's parity, so negatives work) or
    'invalid' (null volume)."""
    route = F.when(F.col("volume").isNull(), "invalid").when(F.pmod(F.col("volume"), F.lit(2)) == 0, "even").otherwise("odd")
    return raw.select(route.alias("route"), "tick_id", "symbol", "volume")


def trade_parity_split(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """Ticks written to the folder of their route, ``route=<name>``."""
    return stored(parity_routes(load(spark, table_dir, "trade_ticks")), out_path or fresh_dir(spark, "parity-routes"), "route")


def running_tick_stats(raw: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Per symbol and tick (tick_id order): running volume sum, running min/max/mean
    price and the earliest ticks holding the extremes."""
    ticks = raw.select("symbol", "tick_id", "price", "volume")
    has_price = F.col("price").isNotNull()
    stats = blocked_running(
        ticks,
        ["symbol"],
        "tick_id",
        sums={"_vol": F.col("volume").cast("long"), "_psum": F.col("price"), "_pcnt": has_price.cast("long")},
        mins={"_min": F.when(has_price, F.struct(F.col("price").alias("p"), F.col("tick_id").alias("t")))},
        maxs={"_max": F.when(has_price, F.struct(F.col("price").alias("p"), (-F.col("tick_id")).alias("t")))},
        count=None,
        block=block,
        distinct_rows=True,
    )
    return stats.select(
        "symbol",
        "tick_id",
        F.coalesce(F.col("_vol"), F.lit(0)).cast("long").alias("run_volume"),
        F.col("_min.p").alias("min_price"),
        F.col("_max.p").alias("max_price"),
        (F.col("_psum") / F.col("_pcnt")).alias("mean_price"),
        F.col("_min.t").alias("min_tick"),
        (-F.col("_max.t")).alias("max_tick"),
    )


def trade_running_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    return running_tick_stats(load(spark, table_dir, "trade_ticks"))


def tick_positions(raw: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Each distinct tick with its 1-based position ``n`` within its symbol and the
    running volume ``cum_volume`` (null volume adds 0), in tick_id order."""
    ticks = raw.select("symbol", "tick_id", "price", "volume")
    return blocked_running(
        ticks, ["symbol"], "tick_id", sums={"cum_volume": F.coalesce(F.col("volume").cast("long"), F.lit(0))},
        count="n", block=block, distinct_rows=True,
    )


def count_trigger(raw: DataFrame, n: int = 5) -> DataFrame:
    """At every n-th tick of a symbol: the tick count and cumulative volume so far."""
    pos = tick_positions(raw)
    return pos.where(F.col("n") % n == 0).select("symbol", F.col("n").alias("n_ticks"), F.col("cum_volume").alias("total_volume"))


def trade_count_trigger(spark: SparkSession, table_dir: str) -> DataFrame:
    return count_trigger(load(spark, table_dir, "trade_ticks"))


def count_reset_blocks(raw: DataFrame, n: int = 10) -> DataFrame:
    """Volume of each complete block of n consecutive ticks of a symbol."""
    pos = tick_positions(raw).withColumn("block", F.floor((F.col("n") - 1) / n).cast("long") + 1)
    blocks = pos.groupBy("symbol", "block").agg(
        F.count(F.lit(1)).alias("_size"),
        F.sum(F.coalesce(F.col("volume").cast("long"), F.lit(0))).alias("block_volume"),
        F.max("tick_id").alias("last_tick"),
    )
    return blocks.where(F.col("_size") == n).drop("_size")


def trade_count_reset(spark: SparkSession, table_dir: str) -> DataFrame:
    return count_reset_blocks(load(spark, table_dir, "trade_ticks"))


def buffered_flushes(raw: DataFrame, threshold: int = 10) -> DataFrame:
    """Ticks released in groups of ``threshold`` per symbol; the last incomplete group is
    still held and does not appear."""
    pos = tick_positions(raw).withColumn("flush", F.floor((F.col("n") - 1) / threshold).cast("long") + 1)
    last = pos.groupBy("symbol").agg(F.max("n").alias("_held"))
    complete = pos.join(last, "symbol").where(F.col("flush") <= F.floor(F.col("_held") / threshold))
    return complete.select("symbol", "tick_id", "flush", "price", "volume")


def trade_buffered_flush(spark: SparkSession, table_dir: str) -> DataFrame:
    return buffered_flushes(load(spark, table_dir, "trade_ticks"))


_TICKS = """
(SELECT *, strptime(trade_date || ' ' || trade_time, '%d/%m/%Y %H:%M:%S') AS et FROM (SELECT DISTINCT * FROM trade_ticks))
"""

#: Minute report, in SQL.
TRADE_WINDOW_REPORT_SQL = f"""
WITH m AS (SELECT symbol, time_bucket(INTERVAL 1 minute, et) AS window_start, min(et) AS first_trade, max(et) AS last_trade,
                  max(price) AS max_price, min(price) AS min_price, max(volume) AS max_volume, min(volume) AS min_volume
           FROM {_TICKS} WHERE et IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(max_price) OVER w AS pp, lag(max_volume) OVER w AS pv FROM m WINDOW w AS (PARTITION BY symbol ORDER BY window_start))
SELECT symbol, window_start, first_trade, last_trade, max_price, min_price, max_volume, min_volume,
  CASE WHEN pp IS NULL OR pp = 0 THEN 0.0 ELSE (max_price - pp) / pp * 100 END AS price_change_pct,
  CASE WHEN pv IS NULL OR pv = 0 THEN 0.0 ELSE (max_volume - pv) / pv * 100 END AS volume_change_pct
FROM p
"""

#: Five-minute jump alerts, in SQL.
TRADE_JUMP_ALERTS_SQL = f"""
WITH t AS (SELECT * FROM {_TICKS} WHERE et IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL),
m AS (SELECT symbol, time_bucket(INTERVAL 5 minute, et) AS window_start, max(price) AS max_price FROM t GROUP BY 1, 2),
a AS (SELECT m.*, (SELECT min(et) FROM t WHERE t.symbol = m.symbol AND time_bucket(INTERVAL 5 minute, t.et) = m.window_start
                   AND t.price = m.max_price) AS max_at,
             lag(max_price) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_max FROM m)
SELECT symbol, window_start, prev_max, max_price, (max_price - prev_max) / prev_max * 100 AS change_pct, max_at
FROM a WHERE prev_max IS NOT NULL AND prev_max <> 0 AND abs((max_price - prev_max) / prev_max * 100) > 5
"""

#: Day-over-day change of the daily maximum, in SQL.
TRADE_DAILY_MAX_CHANGE_SQL = f"""
WITH d AS (SELECT symbol, CAST(et AS DATE) AS day, max(price) AS max_price FROM {_TICKS}
           WHERE et IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(max_price) OVER (PARTITION BY symbol ORDER BY day) AS pp FROM d)
SELECT symbol, day, max_price, CASE WHEN pp IS NULL OR pp = 0 THEN 0.0 ELSE (max_price - pp) / pp * 100 END AS change_pct FROM p
"""

#: Five-second volume windows, in SQL.
TRADE_VOLUME_TUMBLING_SQL = f"""
SELECT time_bucket(INTERVAL 5 second, et) AS window_start, time_bucket(INTERVAL 5 second, et) + INTERVAL 5 second AS window_end,
       count(*) AS n_ticks, CAST(sum(volume) AS BIGINT) AS total_volume, sum(volume) / count(*) AS mean_volume
FROM {_TICKS} WHERE et IS NOT NULL AND volume IS NOT NULL GROUP BY 1, 2
"""

#: Four-second windows every two seconds, in SQL.
TRADE_VOLUME_SLIDING_SQL = f"""
WITH t AS (SELECT * FROM {_TICKS} WHERE et IS NOT NULL AND volume IS NOT NULL),
s AS (SELECT time_bucket(INTERVAL 2 second, et) AS window_start, volume FROM t
      UNION ALL SELECT time_bucket(INTERVAL 2 second, et) - INTERVAL 2 second, volume FROM t)
SELECT window_start, window_start + INTERVAL 4 second AS window_end, count(*) AS n_ticks,
       CAST(sum(volume) AS BIGINT) AS total_volume, sum(volume) / count(*) AS mean_volume FROM s GROUP BY 1
"""

#: Activity sessions with a one-second gap, in SQL.
TRADE_VOLUME_SESSIONS_SQL = f"""
WITH t AS (SELECT * FROM {_TICKS} WHERE et IS NOT NULL AND volume IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > INTERVAL 1 second THEN 1 ELSE 0 END AS nw
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY et)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY symbol ORDER BY et ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT symbol, min(et) AS session_start, max(et) + INTERVAL 1 second AS session_end, count(*) AS n_ticks,
       CAST(sum(volume) AS BIGINT) AS total_volume FROM s GROUP BY symbol, sid
"""

#: All three kinds of volume windows, in SQL.
TRADE_VOLUME_WINDOWS_SQL = f"""
SELECT 'tumbling' AS window_kind, CAST(NULL AS VARCHAR) AS symbol, window_start, window_end, n_ticks, total_volume FROM ({TRADE_VOLUME_TUMBLING_SQL})
UNION ALL SELECT 'sliding', NULL, window_start, window_end, n_ticks, total_volume FROM ({TRADE_VOLUME_SLIDING_SQL})
UNION ALL SELECT 'session', symbol, session_start, session_end, n_ticks, total_volume FROM ({TRADE_VOLUME_SESSIONS_SQL})
"""

#: Parity routing, in SQL.
TRADE_PARITY_SPLIT_SQL = """
SELECT CASE WHEN volume IS NULL THEN 'invalid' WHEN volume % 2 = 0 THEN 'even' ELSE 'odd' END AS route, tick_id, symbol, volume
FROM trade_ticks
"""

_ORDERED = """
(SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY tick_id) AS n,
        sum(coalesce(volume, 0)) OVER (PARTITION BY symbol ORDER BY tick_id ROWS UNBOUNDED PRECEDING) AS cum
 FROM (SELECT DISTINCT * FROM trade_ticks))
"""

#: Running per-symbol statistics, in SQL.
TRADE_RUNNING_STATS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks),
r AS (SELECT symbol, tick_id,
        CAST(coalesce(sum(volume) OVER w, 0) AS BIGINT) AS run_volume,
        min(price) OVER w AS min_price, max(price) OVER w AS max_price, avg(price) OVER w AS mean_price,
        arg_min(tick_id, price) OVER w AS amin, arg_max(tick_id, price) OVER w AS amax
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY tick_id ROWS UNBOUNDED PRECEDING))
SELECT r.symbol, r.tick_id, run_volume, min_price, max_price, mean_price,
  (SELECT min(u.tick_id) FROM t u WHERE u.symbol = r.symbol AND u.tick_id <= r.tick_id AND u.price = r.min_price) AS min_tick,
  (SELECT min(u.tick_id) FROM t u WHERE u.symbol = r.symbol AND u.tick_id <= r.tick_id AND u.price = r.max_price) AS max_tick
FROM r
"""

#: Every fifth tick's cumulative volume, in SQL.
TRADE_COUNT_TRIGGER_SQL = f"""
SELECT symbol, n AS n_ticks, CAST(cum AS BIGINT) AS total_volume FROM {_ORDERED} WHERE n % 5 = 0
"""

#: Volume of complete blocks of ten ticks, in SQL.
TRADE_COUNT_RESET_SQL = f"""
SELECT symbol, (n - 1) // 10 + 1 AS block, CAST(sum(coalesce(volume, 0)) AS BIGINT) AS block_volume, max(tick_id) AS last_tick
FROM {_ORDERED} GROUP BY 1, 2 HAVING count(*) = 10
"""

#: Ticks released in groups of ten, in SQL.
TRADE_BUFFERED_FLUSH_SQL = f"""
WITH o AS {_ORDERED}
SELECT symbol, tick_id, (n - 1) // 10 + 1 AS flush, price, volume FROM o
WHERE (n - 1) // 10 + 1 <= (SELECT max(n) FROM o x WHERE x.symbol = o.symbol) // 10
"""

#: Price bars per symbol and day, in SQL.
TRADE_DAILY_BARS_SQL = """
SELECT symbol, CAST(moment AS DATE) AS day, arg_min(price, (moment, tick_id)) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, (moment, tick_id)) AS close_price, CAST(sum(volume) AS BIGINT) AS volume,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap, count(*) AS n_ticks
FROM (SELECT DISTINCT *, try_strptime(trade_date || ' ' || trade_time, '%d/%m/%Y %H:%M:%S') AS moment FROM trade_ticks)
WHERE moment IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
"""
