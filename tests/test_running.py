"""Running tick statistics over micro-batches against the same statistics over all ticks."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.plans import trades
from tidewater.session import fresh_dir
from tidewater.streaming import running

TICKS = "symbol string, tick_id long, price double, volume int"


@pytest.fixture(scope="module")
def batches():
    """Made-up ticks in five deliveries: one symbol has most of them; some prices and volumes are
    null, some ticks come twice, also in the next delivery."""
    draw, rows = random.Random(6), []
    for tick in range(1, 401):
        rows.append(("BUSY" if draw.random() < 0.8 else draw.choice("AB"), tick, draw.choice([None, 5.0, 7.5, 9.25]), draw.choice([None, 1, 20, 300])))
    parts = [rows[a:b] for a, b in ((0, 3), (3, 150), (150, 151), (151, 390), (390, 400))]
    return [p + draw.choices(p, k=5) + (parts[i - 1][-2:] if i else []) for i, p in enumerate(parts)]


def bag(frame, columns):
    return sorted(map(repr, (tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in frame.select(columns).collect())))


@pytest.mark.parametrize(
    ("start", "whole"),
    [
        (running.start_running_stats, trades.running_tick_stats),
        (running.start_count_trigger, trades.count_trigger),
        (running.start_count_reset, trades.count_reset_blocks),
        (running.start_buffered_flush, trades.buffered_flushes),
    ],
)
def test_batches_with_restarts_equal_one_pass(spark, batches, start, whole):
    root = fresh_dir(spark, "running-test")
    for part in batches:  # the query stops and starts again between deliveries
        spark.createDataFrame(part, TICKS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        query = start(spark.readStream.schema(TICKS).parquet(f"{root}/in"), f"{root}/out", f"{root}/checkpoint")
        query.awaitTermination()
    want = whole(spark.createDataFrame([r for p in batches for r in p], TICKS).distinct())
    assert bag(spark.read.parquet(f"{root}/out"), want.columns) == bag(want, want.columns)


def test_a_busy_symbol_is_scanned_in_blocks(spark, batches):
    ticks = spark.createDataFrame([r for p in batches for r in p], TICKS)
    nothing = spark.createDataFrame([], running.TOTALS)
    narrow = running.advance(ticks, nothing, block=16)
    assert bag(running.running_rows(narrow), ["symbol", "tick_id", "run_volume", "mean_price", "min_tick", "max_tick"]) == bag(
        trades.running_tick_stats(ticks), ["symbol", "tick_id", "run_volume", "mean_price", "min_tick", "max_tick"]
    )
    carried = running.totals_after(narrow, nothing)
    assert carried.count() == ticks.select("symbol").distinct().count()
    assert running.advance(ticks, carried).count() == 0
    assert running.advance(ticks.where(F.lit(False)), carried).count() == 0
