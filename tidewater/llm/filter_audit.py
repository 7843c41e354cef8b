"""How the filters of a corpus act on one another, in every order they could be applied.

A filter that comes late finds less to remove, because earlier ones already took part of its
documents. The sets of filters applied so far form a lattice: each order is a path from the
empty set to the full one, and each edge applies one more filter. What an edge removes depends
on its set and filter alone, not on the order within the set, so documents are counted once per
edge. The orders that reach an edge's start times those that leave its end are the paths through
it. That many times its removals, summed over a filter's edges, is the filter's Shapley value
times the number of orders.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidewater.sources.tables import load

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"


def text_counts(text: Column) -> Column:
    """Words between ASCII white space, distinct ones, capitals A-Z and marks of markup or code.
    A null text counts as empty."""
    names = ["words", "distinct", "capitals", "symbols"]

    @arrow_udf("struct<words: long, distinct: long, capitals: long, symbols: long>")
    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            data = (value.as_py() or "").encode()
            words = data.split()
            capitals, symbols = (len(data) - len(data.translate(None, marks)) for marks in (CAPITALS, SYMBOLS))
            rows.append((len(words), len(set(words)), capitals, symbols))
        return pa.array([dict(zip(names, row, strict=True)) for row in rows], pa.struct([(n, pa.int64()) for n in names]))

    return count(text)


def quality_filters(counts: Column, n_chars: Column) -> dict[str, Column]:
    """Failure conditions of filters that look at one text: short, repetitive, shouting, markup."""
    return {
        "A": counts["words"] < 200,
        "B": 100 * counts["distinct"] < 50 * counts["words"],
        "C": 100 * counts["capitals"] > 2 * n_chars,
        "D": counts["symbols"] > 0,
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (source) and ``mask`` of failed filters: ``n``, and how many of
    them are labelled ``good`` or ``toxic``.

    Bit i of the mask stands for the i-th filter; the last one fails on texts that a document
    with a smaller id also has. Equal texts fail the same other filters, so copies are counted
    per text, source and label, and only those counts meet; however many copies a text has,
    they never meet as rows. Of equal texts, one document is the first; rows that repeat its id,
    or have none, count as copies. Repeated labels of a document count once. A null text is
    empty, a null source is the part ``''``."""
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("text_key"), F.length(text).alias("size"), text_counts(F.col("text")).alias("c"),
    )
    failed = quality_filters(F.col("c"), F.col("size")).values()
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = read.select("doc_id", "part", "text_key", mask.alias("mask")).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    texts = rows.groupBy("text_key", "mask", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("text_key").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    has_first = (F.row_number().over(order) == 1).cast("int")
    copies = 1 << len(failed)
    split = texts.withColumn("has_first", has_first).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct(F.col("mask"), F.col("has_first").cast("long").alias("n")),
            F.struct((F.col("mask") + copies).alias("mask"), (F.col("n") - F.col("has_first")).alias("n")),
        )).alias("s"),
    )
    n = F.col("s.n")
    return split.groupBy("part", "s.mask").agg(
        F.sum(n).alias("n"), F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic")
    )


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """Each set of applied filters with one more filter, and the number of orders through it:
    forward, the orders that reach the set; backward, those that go on from the next set."""
    states = range(1 << filters)
    reach, leave = {0: 1}, {len(states) - 1: 1}
    for s in states[1:]:
        reach[s] = sum(reach[s & ~(1 << f)] for f in range(filters) if s >> f & 1)
    for s in reversed(states[:-1]):
        leave[s] = sum(leave[s | 1 << f] for f in range(filters) if not s >> f & 1)
    return [(s, f, reach[s] * leave[s | 1 << f]) for s in states for f in range(filters) if not s >> f & 1]


def edge_losses(counts: DataFrame, filters: int) -> DataFrame:
    """What each edge of the lattice does in each part, given ``failure_counts``. ``shapley`` is
    the filter's removals summed over all orders."""
    edges = F.array(*(F.struct(F.lit(s).alias("before"), F.lit(f).alias("filter"), F.lit(1 << f).alias("own"), F.lit(p).cast("long").alias("paths")) for s, f, p in lattice_edges(filters)))
    rows = counts.select("*", F.explode(edges).alias("e")).select("part", "mask", "n", "good", "toxic", "e.*")
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    earlier = F.col("mask").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    losses = rows.groupBy("part", "before", "filter", "paths").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"), total(fails & ~earlier, "toxic").alias("toxic_lost"),
    )
    return losses.withColumn("shapley", F.sum(F.col("paths") * F.col("removed")).over(Window.partitionBy("part", "filter")))


def order_steps(losses: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, read from the edge that the step takes."""
    through: dict[tuple[int, int], list[Column]] = {}
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order):
            through.setdefault((before, f), []).append(F.struct(F.lit("".join(names[i] for i in order)).alias("filter_order"), F.lit(step + 1).alias("step")))
            before |= 1 << f
    steps = F.create_map(*(x for (s, f), orders in through.items() for x in (F.lit(s * len(names) + f), F.array(*orders))))
    taken = F.explode(steps[F.col("before") * len(names) + F.col("filter")])
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return losses.select("part", taken.alias("o"), *counts).select("part", "o.filter_order", "o.step", *counts)


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from each source, step by step in all of their orders."""
    counts = failure_counts(load(spark, tables, "documents"), load(spark, tables, "labels"))
    return order_steps(edge_losses(counts, 5), "ABCDE")
