"""Aggregations beyond a plain groupBy: exact and approximate quantiles, standard scores,
banding, histograms, correlation matrices and grouping sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], block: int = 1024) -> DataFrame:
    """Exact quantiles: for each p, the smallest value v with at least p·n values ≤ v.

    The values are reduced to one row per distinct value with its count (map-side
    combined); the running counts over the sorted values then come from the blocked
    prefix scan, so no single task walks the whole value domain. Nulls are left out.
    """
    from tidewater.operators.ordered import blocked_running

    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    cum = blocked_running(counts, [], col, sums={"_cum": F.col("_n")}, count=None, block=block)
    scored = cum.withColumn("_total", counts.agg(F.sum("_n")).scalar())
    picks = [
        F.min(F.when(F.col("_cum") >= F.lit(float(p)) * F.col("_total"), F.col(col))).alias(f"q{i}")
        for i, p in enumerate(probs)
    ]
    row = scored.agg(*picks)
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(f"q{i}").alias("value")) for i, p in enumerate(probs)])
    return row.select(F.inline(pairs))


def rows_below(df: DataFrame, col: str, blocks: int = 128) -> DataFrame:
    """Per distinct non-null number or time in ``col``: ``below``, the rows whose value is
    smaller, and ``known``, the rows with any value.

    Rows are counted by value first. The values are then dealt to blocks between approximate
    quantiles, so no task sorts them all, and the totals of earlier blocks are added."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n")).withColumn("_x", F.col(col).cast("double"))
    bounds = F.lit(sorted(set(counts.approxQuantile("_x", [i / blocks for i in range(1, blocks)], 0.002)))).cast("array<double>")
    placed = counts.withColumn("_block", F.size(F.filter(bounds, lambda b: b < F.col("_x"))))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_block").agg(F.sum("_n").alias("_total"))
    earlier = F.coalesce(F.sum("_total").over(before.partitionBy(F.lit(0)).orderBy("_block")), F.lit(0))
    totals = totals.select("_block", earlier.alias("_earlier"), F.sum("_total").over(Window.partitionBy(F.lit(0))).alias("known"))
    inside = F.coalesce(F.sum("_n").over(before.partitionBy("_block").orderBy("_x", col)), F.lit(0))
    return placed.withColumn("_inside", inside).join(totals, "_block").select(col, (F.col("_earlier") + F.col("_inside")).alias("below"), "known")


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error about 1/accuracy (Greenwald-Khanna sketch,
    merged across partitions); constant memory whatever the feed size."""
    row = df.agg(F.percentile_approx(col, [float(p) for p in probs], accuracy).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return row.select(F.inline(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))))


def zscores(df: DataFrame, col: str, out: str = "z") -> DataFrame:
    """Standard score against population mean and deviation of the non-null values.

    The statistics are one aggregate evaluated as a scalar subquery, whose value every
    row reads (no join); the score is null for a null value or a zero deviation."""
    stats = df.agg(F.struct(F.avg(col).alias("mean"), F.stddev_pop(col).alias("sd"))).scalar()
    mean, sd = F.col("_stats.mean"), F.col("_stats.sd")
    z = F.when(F.col(col).isNull() | (sd == 0), F.lit(None)).otherwise((F.col(col) - mean) / sd)
    return df.withColumn("_stats", stats).withColumn(out, z.cast("double")).drop("_stats")


def upper_inclusive_bands(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Band label with upper bounds included: value ≤ edges[0] → labels[0], ... and
    anything above the last edge → labels[-1]; null stays null."""
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(value <= edge, label) if expr is None else expr.when(value <= edge, label)
    return expr.when(value > edges[-1], labels[-1])


def truncated_bucket(value: Column, width: int) -> Column:
    """Bucket = truncation toward zero of value / width, times width; null stays null."""
    v = value.cast("long")
    return (v - v % F.lit(width)).cast("int")


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of different columns, one pass.

    Each pair uses the rows where both are non-null; it is null with fewer than two such
    rows or a constant column among them (zero variance)."""
    aggs = []
    names = []
    for i, x in enumerate(cols):
        for y in cols[i + 1:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv, yv = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
            cov = F.covar_samp(xv, yv)
            sd = F.stddev_samp(xv) * F.stddev_samp(yv)
            aggs.append(F.when(sd != 0, cov / sd).alias(f"{x}|{y}"))
            names.append((x, y))
    row = df.agg(*aggs)
    pairs = []
    for x, y in names:
        c = F.col(f"`{x}|{y}`")
        pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), c.alias("corr")))
        pairs.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), c.alias("corr")))
    return row.select(F.inline(F.array(*pairs)))
