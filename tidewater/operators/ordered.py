"""Order-dependent analytics that stay parallel when one key is very large.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task;
with a key holding a third of the feed that task becomes the job. The operators here
split each key into blocks of its order column, run the window per (key, block), and
add an exclusive prefix computed over block totals, which is tiny (one row per block).
Sessions are cut per (key, time bucket) and only the first and last session of each
bucket are stitched across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default width of an order-column block (units of the order column).
DEFAULT_BLOCK = 1 << 20


def blocked_running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Mapping[str, Column] | None = None,
    mins: Mapping[str, Column] | None = None,
    maxs: Mapping[str, Column] | None = None,
    count: str | None = "_n",
    block: int = DEFAULT_BLOCK,
    distinct_rows: bool = False,
) -> DataFrame:
    """Running count, sums, minima and maxima per key in ``order`` (inclusive of the
    current row), computed as block-local windows plus block prefixes.

    ``sums``/``mins``/``maxs`` map output names to expressions; sums ignore nulls and are
    null until a non-null value has been seen, minima and maxima (which may be structs)
    likewise. ``order`` must be a unique integral column within each key.
    """
    sums, mins, maxs = dict(sums or {}), dict(mins or {}), dict(maxs or {})
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    # One shuffle by (key, block) serves everything below: copies of a row share its
    # block, so dropping them, the block windows and the block totals all stay local.
    data = df.withColumn("_blk", blk).repartition(*keys, "_blk")
    if distinct_rows:
        data = data.distinct()
    for name, expr in {**sums, **mins, **maxs}.items():
        data = data.withColumn(f"_in_{name}", expr)
    local = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = data
    if count:
        running = running.withColumn(f"_r_{count}", F.count(F.lit(1)).over(local))
    for name in sums:
        running = running.withColumn(f"_r_{name}", F.sum(f"_in_{name}").over(local))
    for name in mins:
        running = running.withColumn(f"_r_{name}", F.min(f"_in_{name}").over(local))
    for name in maxs:
        running = running.withColumn(f"_r_{name}", F.max(f"_in_{name}").over(local))

    aggs = []
    if count:
        aggs.append(F.count(F.lit(1)).alias(f"_b_{count}"))
    aggs += [F.sum(f"_in_{n}").alias(f"_b_{n}") for n in sums]
    aggs += [F.min(f"_in_{n}").alias(f"_b_{n}") for n in mins]
    aggs += [F.max(f"_in_{n}").alias(f"_b_{n}") for n in maxs]
    totals = data.groupBy(*keys, "_blk").agg(*aggs)
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = []
    if count:
        prefix_cols.append(F.coalesce(F.sum(f"_b_{count}").over(before), F.lit(0)).alias(f"_p_{count}"))
    prefix_cols += [F.sum(f"_b_{n}").over(before).alias(f"_p_{n}") for n in sums]
    prefix_cols += [F.min(f"_b_{n}").over(before).alias(f"_p_{n}") for n in mins]
    prefix_cols += [F.max(f"_b_{n}").over(before).alias(f"_p_{n}") for n in maxs]
    prefix = totals.select(*keys, "_blk", *prefix_cols)

    # Every block has a prefix row. A null-safe join infers no null filters on either
    # side, so both branches keep identical input shuffles, which Spark then reuses.
    renamed = prefix.select(*[F.col(k).alias(f"_pk_{k}") for k in [*keys, "_blk"]], *[c for c in prefix.columns if c.startswith("_p_")])
    cond = None
    for k in [*keys, "_blk"]:
        c = running[k].eqNullSafe(renamed[f"_pk_{k}"])
        cond = c if cond is None else (cond & c)
    joined = running.join(renamed, cond, "left").drop(*[f"_pk_{k}" for k in [*keys, "_blk"]])
    out = joined
    if count:
        out = out.withColumn(count, F.col(f"_p_{count}") + F.col(f"_r_{count}"))
    for n in sums:
        p, r = F.col(f"_p_{n}"), F.col(f"_r_{n}")
        out = out.withColumn(n, F.when(p.isNull(), r).when(r.isNull(), p).otherwise(p + r))
    for n in mins:
        out = out.withColumn(n, F.least(f"_p_{n}", f"_r_{n}"))
    for n in maxs:
        out = out.withColumn(n, F.greatest(f"_p_{n}", f"_r_{n}"))
    helper = [c for c in out.columns if c.startswith(("_blk", "_in_", "_r_", "_b_", "_p_"))]
    return out.drop(*helper)


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: float,
    measures: Mapping[str, Column],
    bucket_seconds: int = 3600,
    merges: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Activity sessions per key: a new session starts when an event is more than
    ``gap_seconds`` after the previous one (events exactly one gap apart, or at equal
    times, stay together).

    Returns keys, ``session_start`` (first event), ``session_last`` (last event) and the
    ``measures`` (decomposable aggregates such as count or sum) per session. Parts of a session
    have their measures added up, or joined by the function that ``merges`` names. Sessions are
    cut per (key, time bucket); only each bucket's first and last session can continue
    into a neighbouring bucket, so only those are stitched by a per-key window."""
    gap_us = int(round(gap_seconds * 1_000_000))
    us = F.unix_micros(F.col(ts))
    data = df.withColumn("_us", us).withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_us")
    prev = F.lag("_us").over(w)
    data = data.withColumn("_new", F.when(prev.isNull() | (F.col("_us") - prev > gap_us), 1).otherwise(0))
    data = data.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = data.groupBy(*keys, "_bucket", "_sid").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), *[m.alias(n) for n, m in measures.items()]
    )
    in_bucket = Window.partitionBy(*keys, "_bucket")
    pieces = pieces.withColumn("_edge", (F.col("_sid") == 1) | (F.col("_sid") == F.max("_sid").over(in_bucket)))
    # Edge sessions of a key share one stitch group; every inner session is its own group,
    # so the ordered stitch window only ever holds the edges of one key.
    group = F.when(F.col("_edge"), F.lit(None).cast("long")).otherwise(F.col("_first"))
    merged = pieces.withColumn("_group", group)
    chain = Window.partitionBy(*keys, "_group").orderBy("_first")
    prev_last = F.lag("_last").over(chain)
    starts = F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_us), F.col("_first"))
    merged = merged.withColumn("_start", F.max(starts).over(chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rolled = merged.groupBy(*keys, "_start").agg(
        F.max("_last").alias("_last"), *[(merges or {}).get(n, F.sum)(n).alias(n) for n in measures]
    )
    return rolled.select(
        *keys,
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_last").alias("session_last"),
        *measures.keys(),
    )


def previous_in_key(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Values of ``cols`` from the previous row of the same key (by ``order``). Meant for
    aggregated rows (one per key and window), where a key's partition stays small."""
    w = Window.partitionBy(*keys).orderBy(order)
    out = df
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    return out


def percent_change(current: Column, previous: Column) -> Column:
    """(current − previous) / previous × 100, and 0 when there is no previous value or it is 0."""
    return F.when(previous.isNull() | (previous == 0), F.lit(0.0)).otherwise(
        (current - previous) / previous * 100.0
    ).cast("double")
