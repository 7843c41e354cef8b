"""Bounded iteration: feed rows back through a step until they are done."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iterate_until(
    df: DataFrame,
    value: str,
    step: Callable[[Column], Column],
    done: Callable[[Column], Column],
    hopeless: Callable[[Column], Column] | None = None,
    max_rounds: int = 100,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Apply ``step`` to ``value`` of every unfinished row, round by round.

    Returns ``df`` with ``steps``: the number of rounds after which ``done`` first held
    (0 if it held at the start), or null for rows that never got there within
    ``max_rounds`` or were ``hopeless`` (cannot ever finish). Only unfinished rows are
    carried into the next round; the carried set is checkpointed to the shared
    checkpoint folder every few rounds so the plan does not grow with the rounds.
    """
    base = df.withColumn("_v", F.col(value)).withColumn("_rid", F.monotonically_increasing_id())
    base = base.checkpoint()
    finished = base.where(done(F.col("_v"))).select("_rid", F.lit(0).alias("steps"))
    alive = base.where(~done(F.col("_v")) & F.col("_v").isNotNull())
    if hopeless is not None:
        alive = alive.where(~hopeless(F.col("_v")))
    alive = alive.select("_rid", "_v")
    results = [finished]
    for rnd in range(1, max_rounds + 1):
        alive = alive.withColumn("_v", step(F.col("_v")))
        if hopeless is not None:
            alive = alive.where(~hopeless(F.col("_v")))
        if rnd % checkpoint_every == 0:
            alive = alive.checkpoint()
        results.append(alive.where(done(F.col("_v"))).select("_rid", F.lit(rnd).alias("steps")))
        alive = alive.where(~done(F.col("_v")))
        if alive.isEmpty():
            break
    steps = results[0]
    for part in results[1:]:
        steps = steps.unionByName(part)
    return base.join(steps, "_rid", "left").drop("_rid", "_v")
