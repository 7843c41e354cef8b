"""The blocked and bucketed operators must give exactly the single-partition answer
however the order column is cut into blocks or the time axis into buckets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tidewater.operators.ordered import blocked_running, gap_sessions
from tidewater.plans import trades
from tidewater.sources.tables import load


@pytest.mark.parametrize("block", [7, 64, 1000])
def test_running_stats_any_block(spark, sf001, con, block):
    raw = load(spark, sf001, "trade_ticks")
    ok, msg = compare(trades.running_tick_stats(raw, block=block), con, trades.TRADE_RUNNING_STATS_SQL)
    assert ok, msg


@pytest.mark.parametrize("bucket", [2, 60, 3600])
def test_sessions_any_bucket(spark, sf001, con, bucket):
    ticks = trades.clean_ticks(load(spark, sf001, "trade_ticks"), need_price=False)
    ok, msg = compare(trades.volume_sessions(ticks, bucket_seconds=bucket), con, trades.TRADE_VOLUME_SESSIONS_SQL)
    assert ok, msg


def test_blocked_running_small_case(spark):
    rows = [("a", i, float(v)) for i, v in enumerate([3, 1, 4, 1, 5, 9, 2, 6], start=1)] + [("b", 10, None), ("b", 11, 2.0)]
    df = spark.createDataFrame(rows, "k string, o long, v double")
    out = blocked_running(df, ["k"], "o", sums={"s": F.col("v")}, mins={"lo": F.col("v")}, maxs={"hi": F.col("v")}, block=3)
    got = {(r.k, r.o): (r._n, r.s, r.lo, r.hi) for r in out.collect()}
    assert got[("a", 4)] == (4, 9.0, 1.0, 4.0)
    assert got[("a", 8)] == (8, 31.0, 1.0, 9.0)
    assert got[("b", 10)] == (1, None, None, None)
    assert got[("b", 11)] == (2, 2.0, 2.0, 2.0)


def test_sessions_exact_gap_stays_together(spark):
    t0 = dt.datetime(2025, 1, 6, 9, 0, 0)
    times = [t0, t0 + dt.timedelta(seconds=1), t0 + dt.timedelta(seconds=2, microseconds=1), t0 + dt.timedelta(seconds=2, microseconds=1)]
    df = spark.createDataFrame([("s", t, 1) for t in times], "symbol string, ts timestamp, v int")
    out = gap_sessions(df, ["symbol"], "ts", 1.0, {"n": F.count(F.lit(1))}, bucket_seconds=1).orderBy("session_start").collect()
    assert [r.n for r in out] == [2, 2]
