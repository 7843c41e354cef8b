"""Worked examples with known answers, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators.aggregate import exact_quantiles, upper_inclusive_bands, zscores
from tidewater.operators.iterate import iterate_until
from tidewater.plans.cards import city_change_alerts
from tidewater.plans.courses import course_engagement_scores
from tidewater.plans.trades import buffered_flushes, count_reset_blocks, count_trigger

SALES = [500, 500, 600, 600, 700, 800, 1000, 1000, 2000]


def test_engagement_points(spark):
    chapters = spark.createDataFrame(
        [(c, 1) for c in (11, 12, 13)] + [(21, 2)] + [(30 + i, 3) for i in range(10)] + [(11, 1)], "chapter_id long, course_id long"
    )
    titles = spark.createDataFrame([(1, "One"), (2, " Two "), (3, "Three"), (4, "No views")], "course_id long, title string")
    views = spark.createDataFrame(
        [(1, "a", 11), (2, "a", 12), (3, "a", 21), (4, "b", 13), (5, "b", 13), (6, "b", 13), (7, "b", 30), (8, "b", 999)],
        "view_id long, user string, chapter_id long",
    ).select("view_id", F.when(F.col("user") == "a", 1).otherwise(2).cast("long").alias("user_id"), "chapter_id")
    out = [(r.course_id, r.title, r.score) for r in course_engagement_scores(views, chapters, titles).collect()]
    assert out == [(2, " Two ", 10), (1, "One", 6), (3, "Three", 0)]


def test_quartiles_score_and_bands(spark):
    df = spark.createDataFrame([(v,) for v in SALES] + [(None,)], "amount int")
    q = {r.p: r.value for r in exact_quantiles(df, "amount", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    assert q == {0.0: 500, 0.25: 600, 0.5: 700, 0.75: 1000, 1.0: 2000}
    z = zscores(df, "amount").agg(F.avg("amount"), F.stddev_pop("amount")).first()
    assert z[0] == pytest.approx(855.556, abs=1e-3) and z[1] == pytest.approx(442.496, abs=1e-3)
    bands = {r.b: r.n for r in df.groupBy(upper_inclusive_bands(F.col("amount"), [500, 1000], ["low", "medium", "high"]).alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert bands == {"low": 2, "medium": 6, "high": 1, None: 1}


def _ticks(spark, volumes, symbol="S", start=1):
    rows = [(start + i, symbol, "06/01/2025", "09:00:00", 1.0, v) for i, v in enumerate(volumes)]
    return spark.createDataFrame(rows, "tick_id long, symbol string, trade_date string, trade_time string, price double, volume int")


def test_count_trigger_and_reset(spark):
    ticks = _ticks(spark, list(range(1, 13)))
    assert [(r.n_ticks, r.total_volume) for r in count_trigger(ticks, 5).orderBy("n_ticks").collect()] == [(5, 15), (10, 55)]
    assert [r.block_volume for r in count_reset_blocks(ticks, 5).orderBy("block").collect()] == [15, 40]
    flushed = buffered_flushes(ticks, 5).orderBy("tick_id").collect()
    assert [(r.tick_id, r.flush) for r in flushed] == [(i, 1) for i in range(1, 6)] + [(i, 2) for i in range(6, 11)]


def test_null_volume_adds_nothing_and_copies_count_once(spark):
    ticks = _ticks(spark, [1, None, 3, 4, 5]).unionByName(_ticks(spark, [1]))
    assert [(r.n_ticks, r.total_volume) for r in count_trigger(ticks, 5).collect()] == [(5, 13)]


def test_city_changes(spark):
    t0 = dt.datetime(2025, 1, 6, 9, 0, 0)
    # Made-up payments of one customer within one 10-second window.
    rows = [(f"t{i}", t0 + dt.timedelta(seconds=i), city, "c1", "acc", "card", 10) for i, city in enumerate(["A", " a", "B", "C", "C"])]
    txns = spark.createDataFrame(rows, "txn_id string, ts timestamp, city string, customer_id string, account string, card string, amount int")
    out = sorted((r.txn_id, r.changes) for r in city_change_alerts(txns).collect())
    assert out == [("t3", 2), ("t4", 2)]


def test_step_iteration(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate([0, 1, 2, 3, 4, 5, 10, 11, None])], "k int, v int")
    out = iterate_until(df, "v", step=lambda v: v + 1, done=lambda v: v == 10, hopeless=lambda v: v > 10, max_rounds=100)
    assert {r.k: r.steps for r in out.collect()} == {0: 10, 1: 9, 2: 8, 3: 7, 4: 6, 5: 5, 6: 0, 7: None, 8: None}


def test_product(spark):
    df = spark.createDataFrame([(1, n) for n in range(1, 6)] + [(2, None)], "k long, n int")
    out = {r.k: r.p for r in df.groupBy("k").agg(F.product("n").alias("p")).collect()}
    assert out == {1: 120.0, 2: None}


@pytest.mark.parametrize("block", [1, 7, 1024])
def test_quartiles_any_block(spark, block):
    df = spark.createDataFrame([(v,) for v in SALES + [-40, -40, 3]], "amount int")
    q = {r.p: r.value for r in exact_quantiles(df, "amount", [0.0, 0.25, 0.5, 0.75, 1.0], block=block).collect()}
    assert q == {0.0: -40, 0.25: 3, 0.5: 600, 0.75: 800, 1.0: 2000}
