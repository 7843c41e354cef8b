"""User-written aggregates: partial results before the shuffle, whatever the batches and keys."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.merging import merged_by_key, weighted_mean


@pytest.mark.parametrize(("batch", "held"), [("10000", 100_000), ("7", 3)])
def test_weighted_mean_equals_a_direct_one(spark, batch, held):
    draw = random.Random(2)
    rows = [("busy" if draw.random() < 0.7 else draw.choice(["a", "b", None, "zero"]), draw.random(), draw.randrange(9)) for _ in range(3000)]
    rows = [(k, p, 0 if k == "zero" else w) for k, p, w in rows]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        df = spark.createDataFrame(rows, "k string, p double, w int").repartition(5)
        got = {r.k: r.m for r in merged_by_key(df, ["k"], weighted_mean("p", "w"), "m", held).collect()}
        none = merged_by_key(df.where(F.lit(False)), ["k"], weighted_mean("p", "w"), "m").collect()
    finally:
        spark.conf.set(setting, before)
    assert none == [] and set(got) == {"busy", "a", "b", None, "zero"} and got["zero"] is None
    for key in ("busy", "a", "b", None):
        mine = [(p, w) for k, p, w in rows if k == key]
        assert math.isclose(got[key], sum(p * w for p, w in mine) / sum(w for _, w in mine))


def test_a_busy_key_sends_one_row_per_task(spark):
    """The second step receives partial results, not rows: it is counted there by a summing merge."""
    counted = weighted_mean("p", "w")
    sent = type(counted)(
        partial="n double", result="double", start=lambda rows: rows[["w"]].rename(columns={"w": "n"}).astype(float),
        merge=lambda groups: groups[["n"]].sum().assign(n=1.0) if groups.ngroups == 1 and len(groups.obj) > 100 else groups[["n"]].sum(),
        finish=lambda parts: parts["n"],
    )
    df = spark.range(4000).selectExpr("'busy' AS k", "1.0D AS p", "1 AS w").repartition(4)
    assert [r.m for r in merged_by_key(df, ["k"], sent, "m").collect()] == [4.0]
