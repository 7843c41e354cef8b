"""Sampling documents so that their words follow target shares of source, language and topic.

Iterative proportional fitting rakes a table of word counts: every cell (source, language,
topic) is scaled so that sources have their target shares, then languages, then topics, and
again until all three hold together. A document is then kept with a probability in proportion
to how much its cell was scaled, but at most 1. One scale for all cells is chosen such that the
part ``KEPT`` of the wanted words is kept, so a few rare documents cannot shrink the whole sample.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.sources.tables import load

MARGINS = ("source", "lang", "topic")
FLATTEN = 0.85
#: Part of the words that is kept, out of those that have a target share above 0.
KEPT = 0.5
SWEEPS, ROUNDS, CLOSE = 3, 8, 1e-4


def topic_of(text: Column) -> Column:
    """What kind of text it is, by its plainest marks."""
    return (
        F.when(text.contains(" | "), "table")
        .when(F.lower(text).contains("license"), "legal")
        .when(text.contains("@") | text.contains("token ="), "records")
        .otherwise("prose")
    )


def words_in(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _target(cells: DataFrame, margin: str, given: Mapping[str, float] | None) -> Column:
    """Target share of each cell's value: as given, else its own share, flattened."""
    if given is not None:
        total = sum(given.values())
        shares = F.create_map(*[F.lit(x) for value, share in given.items() for x in (value, share / total)])
        return F.coalesce(shares[F.col(margin)], F.lit(0.0))
    return F.pow(F.sum("words").over(Window.partitionBy(margin)).cast("double"), F.lit(FLATTEN))


def raked(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """The cells (``words`` per source, lang and topic) with ``factor``: how much more of each
    the targets ask for, relative to the others. Values with no given target get none.

    Targets that no scaling can meet, because cells are missing, are met as closely as
    ``ROUNDS`` rounds allow; the margin that is raked last holds exactly."""
    targets = targets or {}
    table = stage(cells.select("*", *[_target(cells, m, targets.get(m)).alias(f"to_{m}") for m in MARGINS]), "cells")
    sums = []
    for margin in MARGINS:
        one = table.where("words > 0").groupBy(margin).agg(F.first(f"to_{margin}").alias("t"))
        sums.append(one.agg(F.sum("t").alias("t")).select(F.lit(margin).alias("m"), "t"))
    total = {r["m"]: r["t"] or 1.0 for r in sums[0].union(sums[1]).union(sums[2]).collect()}
    table = table.withColumn("weight", F.col("words").cast("double"))
    for _ in range(ROUNDS):
        for _ in range(SWEEPS):
            for margin in MARGINS:
                share = F.col(f"to_{margin}") / total[margin]
                held = F.sum("weight").over(Window.partitionBy(margin))
                table = table.withColumn("weight", F.when(held > 0, F.col("weight") * share / held).otherwise(0.0))
        table = stage(table, "cells")
        gaps = [F.abs(F.sum("weight").over(Window.partitionBy(m)) - F.col(f"to_{m}") / total[m]) for m in MARGINS]
        if (table.where("words > 0").select(F.greatest(*gaps).alias("gap")).agg(F.max("gap")).first()[0] or 0.0) < CLOSE:
            break
    return table.select(*MARGINS, "words", F.when(F.col("words") > 0, F.col("weight") / F.col("words")).alias("factor"))


def scale_for(factors: DataFrame, part: float = KEPT) -> float:
    """The scale c for which ``words * least(1, c * factor)`` sums to a part of the words with
    a factor above 0.

    Each step sets the cells aside that the last scale already keeps whole and spreads the rest
    of the goal over the others. The scale only grows, and stops when no more cells fill up."""
    wanted = factors.where("factor > 0")
    goal = part * (wanted.agg(F.sum("words")).first()[0] or 0)
    scale, full = 0.0, -1
    while True:
        whole = F.col("factor") * scale >= 1
        row = wanted.agg(
            F.coalesce(F.sum(F.when(whole, F.col("words"))), F.lit(0)).alias("full"), F.sum(F.when(~whole, F.col("words") * F.col("factor"))).alias("open")
        ).first()
        if row["full"] <= full or not row["open"]:
            return scale
        full = row["full"]
        scale = max(scale, (goal - full) / row["open"])


def sampling(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 11) -> DataFrame:
    """The documents with ``topic``, ``words``, ``probability`` and ``kept`` in a struct
    ``mix``, so that no column of theirs can clash.

    The most wanted cells may be kept whole; see ``scale_for``. The draw is a hash of the id,
    so it repeats exactly. A null source or language is a value of its own; documents without
    words weigh nothing and are kept; documents without an id share one draw."""
    known = docs.select(F.struct(*docs.columns).alias("d") if docs.columns else F.lit(None).alias("d"))
    known = known.select("d", F.col("d.source").alias("source"), F.col("d.lang").alias("lang"), F.coalesce(topic_of(F.col("d.text")), F.lit("prose")).alias("topic"), words_in(F.col("d.text")).alias("words"))
    cells = stage(known.groupBy(*MARGINS).agg(F.sum("words").alias("words")), "cells")
    factors = stage(raked(cells, targets), "cells")
    scale = scale_for(factors)
    table = stage(factors.select(*[F.col(m).alias(f"c_{m}") for m in MARGINS], F.least(F.col("factor") * scale, F.lit(1.0)).alias("p")), "cells")
    match = F.lit(True)
    for m in MARGINS:
        match &= F.col(m).eqNullSafe(F.col(f"c_{m}"))
    draw = F.shiftrightunsigned(F.xxhash64(F.col("d.doc_id"), F.lit(seed)), 11) / float(1 << 53)
    probability = F.when(F.col("words") == 0, 1.0).otherwise(F.coalesce("p", F.lit(0.0)))
    mix = F.struct("topic", "words", probability.alias("probability"), (draw < probability).alias("kept"))
    return known.join(table, match, "left").select("d.*", mix.alias("mix"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Calibrated sampling probability and draw of every document."""
    docs = load(spark, tables, "documents").select("doc_id", "source", "lang", "text")
    return sampling(docs).select("doc_id", "source", "lang", "mix.*")


def keep_mixed(docs: DataFrame) -> DataFrame:
    """The documents that the draw keeps. A column ``mix`` of theirs stays as it is."""
    packed = docs.select("doc_id", "source", "lang", "text", F.struct(*docs.columns).alias("given"))
    return sampling(packed).where("mix.kept").select("given.*")
