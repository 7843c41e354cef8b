"""Running tick statistics over a stream in which one symbol may bring most of the ticks.

Each micro-batch is numbered and summed by a prefix scan over blocks of ticks, so a busy symbol is
shared by many tasks. What is carried to the next batch is small: a row per symbol with its totals,
which enters the next scan as if it were one tick, and the ticks of groups that are not full yet.
Both are stored under the batch's number beside its output. A batch that runs again after a
failure reads what the one before it left and overwrites its own files, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.ordered import blocked_running

#: A symbol's totals after ``tick_id``: ticks, volume, sum and number of prices, and the extreme
#: prices with the earliest tick that has them (its id negated for the highest, so it wins).
TOTALS = (
    "symbol string, tick_id long, n long, run_volume long, price_sum double, price_count long, "
    "low struct<p: double, t: long>, high struct<p: double, t: long>"
)
#: Up to so many symbols, their totals are sent to all tasks, at about 30 bytes each.
FEW_SYMBOLS = 1_000_000
#: Tick ids that are scanned together; a batch holds few compared with the whole feed.
BLOCK = 1 << 12
TICK = "symbol string, tick_id long, price double, volume int"


def advance(ticks: DataFrame, carried: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each new tick with its symbol's running totals, given the totals ``carried`` so far.

    Copies of a tick count once, and ticks up to the last one carried are known already. A null
    volume adds nothing; a null price changes no price total."""
    last = carried.select("symbol", F.col("tick_id").alias("known"))
    if carried.count() <= FEW_SYMBOLS:  # else Spark deals the ticks by symbol and splits busy ones
        last = F.broadcast(last)
    new = ticks.select("symbol", "tick_id", "price", "volume").join(last, "symbol", "left")
    new = new.where("known IS NULL OR tick_id > known").drop("known").distinct()
    priced = F.col("price").isNotNull()
    as_totals = new.select(
        "symbol", "tick_id", F.lit(1).cast("long").alias("n"), F.coalesce(F.col("volume").cast("long"), F.lit(0)).alias("run_volume"),
        F.coalesce("price", F.lit(0.0)).alias("price_sum"), priced.cast("long").alias("price_count"),
        F.when(priced, F.struct(F.col("price").alias("p"), F.col("tick_id").alias("t"))).alias("low"),
        F.when(priced, F.struct(F.col("price").alias("p"), (-F.col("tick_id")).alias("t"))).alias("high"),
        "price", "volume", F.lit(True).alias("is_new"),
    )
    before = carried.select("*", F.lit(None).cast("double").alias("price"), F.lit(None).cast("int").alias("volume"), F.lit(False).alias("is_new"))
    sums = ["n", "run_volume", "price_sum", "price_count"]
    renamed = as_totals.unionByName(before).withColumnsRenamed({c: f"one_{c}" for c in [*sums, "low", "high"]})
    scanned = blocked_running(
        renamed, ["symbol"], "tick_id", sums={c: F.col(f"one_{c}") for c in sums},
        mins={"low": F.col("one_low")}, maxs={"high": F.col("one_high")}, count=None, block=block,
    )
    return scanned.where("is_new").select("symbol", "tick_id", "price", "volume", *sums, "low", "high")


def totals_after(scanned: DataFrame, carried: DataFrame) -> DataFrame:
    """The totals to carry on: those at each symbol's newest tick."""
    columns = carried.columns
    every = scanned.select(columns).unionByName(carried)
    newest = every.groupBy("symbol").agg(F.max_by(F.struct(*columns[1:]), "tick_id").alias("x"))
    return newest.select("symbol", "x.*")


def running_rows(scanned: DataFrame) -> DataFrame:
    """Per tick: volume so far, lowest, highest and mean price, and the ticks of the extremes."""
    return scanned.select(
        "symbol", "tick_id", "run_volume", F.col("low.p").alias("min_price"), F.col("high.p").alias("max_price"),
        F.when(F.col("price_count") > 0, F.col("price_sum") / F.col("price_count")).alias("mean_price"),
        F.col("low.t").alias("min_tick"), (-F.col("high.t")).alias("max_tick"),
    )


def _state(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the batch before ``batch_id`` left below ``path``; nothing before the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/after={batch_id - 1}")


def _start(ticks: DataFrame, path: str, checkpoint: str, trigger: dict | None, finish: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame | None]]) -> StreamingQuery:
    """Scan each batch, and write what ``finish`` makes of it and of the ticks held so far: rows
    for ``path`` and the ticks to hold on to."""
    state = f"{checkpoint.rstrip('/')}-carried"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _state(spark, f"{state}/totals", TOTALS, batch_id)
        scanned = advance(batch, carried).persist()
        rows, held = finish(scanned, _state(spark, f"{state}/held", TICK + ", n long", batch_id))
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        held.write.mode("overwrite").parquet(f"{state}/held/after={batch_id}")
        totals_after(scanned, carried).write.mode("overwrite").parquet(f"{state}/totals/after={batch_id}")
        scanned.unpersist()

    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_running_stats(ticks: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each tick with its symbol's running statistics."""
    return _start(ticks, path, checkpoint, trigger, lambda scanned, held: (running_rows(scanned), held))


def start_count_trigger(ticks: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, every: int = 5) -> StreamingQuery:
    """Append a symbol's tick count and volume so far at every ``every``-th tick."""

    def due(scanned: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
        return scanned.where(F.col("n") % every == 0).select("symbol", F.col("n").alias("n_ticks"), F.col("run_volume").alias("total_volume")), held

    return _start(ticks, path, checkpoint, trigger, due)


def grouped_ticks(scanned: DataFrame, held: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Ticks in full groups of ``size`` per symbol, with the number of their ``flush``, and the
    ticks of each symbol's last group while it is not full."""
    columns = ["symbol", "tick_id", "price", "volume", "n"]
    waiting = held.select(columns).unionByName(scanned.select(columns)).withColumn("flush", F.floor((F.col("n") - 1) / size).cast("long") + 1)
    full = F.count("*").over(Window.partitionBy("symbol", "flush")) == size
    waiting = waiting.withColumn("full", full)
    return waiting.where("full").drop("full"), waiting.where("NOT full").select(columns)


def start_buffered_flush(ticks: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, size: int = 10) -> StreamingQuery:
    """Hold each symbol's ticks and append them in groups once ``size`` are held."""

    def release(scanned: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
        ready, left = grouped_ticks(scanned, held, size)
        return ready.select("symbol", "tick_id", "flush", "price", "volume"), left

    return _start(ticks, path, checkpoint, trigger, release)


def start_count_reset(ticks: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, size: int = 10) -> StreamingQuery:
    """Append the volume of every ``size`` consecutive ticks of a symbol."""

    def summed(scanned: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
        ready, left = grouped_ticks(scanned, held, size)
        volume = F.coalesce(F.sum(F.col("volume").cast("long")), F.lit(0))
        blocks = ready.groupBy("symbol", F.col("flush").alias("block")).agg(volume.alias("block_volume"), F.max("tick_id").alias("last_tick"))
        return blocks, left

    return _start(ticks, path, checkpoint, trigger, summed)
