"""Ranked search for words, exact, by a hybrid of term-wise and document-wise scoring.

The index is a table. Texts are dealt to shards; a row holds a shard's documents for one term, in
the order of the shard. A query reads the rows of its terms only. Within a shard, the short lists
of a query are added up term by term into one list of accumulators. That list and the long ones
are then read document by document in ranges. The most that each list can add within a range is
known, so ranges that cannot reach the best scores found so far are skipped.

Scores are whole numbers: a term counts by its rarity, and less the more often it occurs already
and the longer the document is.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.sources.tables import load

#: Letters, digits and all characters beyond ASCII make up terms; capitals A-Z are lowered.
FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
#: Terms in a shard, documents in a range, the longest list that is added up term by term, and
#: the queries that are answered at a time.
SHARD, RANGE, SHORT, QUERIES = 2_000_000, 256, 512, 5_000
INDEX = "shard long, term string, held long, docs array<long>, places array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def _shard(number: int, docs: list, sizes: list[int], places: array, known: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Rows of a shard: its documents with their lengths, then the documents of each term."""
    names = ["shard", "term", "held", "docs", "places", "counts"]
    whole = [[number], pa.array([None], pa.string()), [sum(s > 0 for s in sizes)], pa.array([docs], pa.list_(pa.int64())), pa.array([None], pa.list_(pa.int32())), pa.array([sizes], pa.list_(pa.int32()))]
    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, list) else c for c in whole], names)
    if not known:
        return
    found = np.frombuffer(places, np.uint32).astype(np.int64) << 32 | np.repeat(np.arange(len(docs)), sizes)
    pairs, counts = np.unique(found, return_counts=True)
    starts = np.searchsorted(pairs, np.arange(len(known) + 1) << 32)
    offsets = pa.array(starts.astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs & 0xFFFFFFFF, counts)]
    terms = pa.array(known, pa.binary()).cast(pa.string())
    columns = [pa.array(np.full(len(known), number)), terms, pa.array(np.diff(starts)), pa.nulls(len(known), pa.list_(pa.int64())), *lists]
    yield pa.RecordBatch.from_arrays(columns, names)


def build_index(docs: DataFrame) -> DataFrame:
    """Index of rows of ``doc`` and ``text``, written to the shared folder and read back.

    For a term of a shard, ``places`` are the documents that hold it, as places in the shard's
    list, and ``counts`` how often they do. The row without a term has that list, ``docs``, with
    the documents' lengths as ``counts``. ``held`` is the number of documents with the term, or
    with any. Each row is a document of its own, also if its key is null or repeated. A null
    text has no terms."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        docs, sizes, places, known = [], [], array("I"), {}
        for batch in batches:
            for doc, text in zip(*batch.columns, strict=True):
                terms = terms_of(text.as_py())
                docs.append(doc.as_py())
                sizes.append(len(terms))
                places.extend([known.setdefault(t, len(known)) for t in terms])
                if len(places) >= SHARD:
                    yield from _shard(number, docs, sizes, places, known)
                    docs, sizes, places, known, number = [], [], array("I"), {}, number + 1
        if docs:
            yield from _shard(number, docs, sizes, places, known)

    return stage(docs.select(F.col("doc").cast("long"), "text").mapInArrow(collect, INDEX), "search-index")


class Postings:
    """What a term, or several together, add to the scores of a shard's documents."""

    def __init__(self, places: np.ndarray, adds: np.ndarray, edges: np.ndarray):
        self.places, self.adds = places, adds
        self.starts = np.searchsorted(places, edges)
        most = np.maximum.reduceat(np.append(adds, 0), self.starts[:-1])
        self.most = np.where(np.diff(self.starts) > 0, most, 0)


def summed(lists: list[tuple[Postings, int]], edges: np.ndarray) -> Postings:
    """Accumulators of short lists, each taken a number of times, as one list."""
    places, at = np.unique(np.concatenate([p.places for p, _ in lists]), return_inverse=True)
    adds = np.zeros(len(places), np.int64)
    np.add.at(adds, at, np.concatenate([p.adds * times for p, times in lists]))
    return Postings(places, adds, edges)


def best_places(lists: list[tuple[Postings, int]], ids: np.ndarray, edges: np.ndarray, k: int, most_short: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents of a shard, equal scores by smaller id. Lists
    of up to ``most_short`` documents are added up first."""
    short = [x for x in lists if len(x[0].places) <= most_short]
    lists = [x for x in lists if len(x[0].places) > most_short]
    limit, width = 1, int(edges[1])
    if short:
        sums = summed(short, edges)
        lists.append((sums, 1))
        if len(sums.adds) >= k:
            limit = max(limit, int(np.partition(sums.adds, -k)[-k]))
    reach = sum(p.most * times for p, times in lists)
    places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for r in np.flatnonzero(reach >= limit):
        if reach[r] < limit:
            continue
        found = np.zeros(width, np.int64)
        for p, times in lists:
            a, b = p.starts[r], p.starts[r + 1]
            found[p.places[a:b] - r * width] += p.adds[a:b] * times
        good = np.flatnonzero(found >= limit)
        if len(good):
            places, scores = np.append(places, good + r * width), np.append(scores, found[good])
            order = np.lexsort((ids[places], -scores))[:k]
            places, scores = places[order], scores[order]
            if len(scores) == k:
                limit = max(limit, int(scores[-1]))
    return places, scores


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents with a score above 0 for each query: ``item``, ``rank`` from 1,
    ``doc`` and ``score``; equal scores are ranked by smaller ``doc``, null last.

    ``queries`` has rows of ``item`` and ``text``. Equal rows are one query, and so are the texts
    of one item, null included. Queries are dealt to blocks, and each block meets each shard."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*batch.columns, strict=True):
                found = terms_of(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(found), pa.int64()), pa.array(found, pa.binary()).cast(pa.string())], ["item", "term"])

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = queries.select(F.col("item").cast("long"), "text").distinct()
    blocks = queries.count() // QUERIES + 1
    asked = queries.mapInArrow(terms, "item long, term string").groupBy("item", "term").agg(F.count("*").alias("times"))
    asked = asked.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"), "term").agg(F.collect_list(F.struct("item", "times")).alias("asked"))
    shards = index.where("term IS NULL").select("shard", "docs", F.col("counts").alias("lengths"), "held")
    total = shards.agg(F.sum("held"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    held, length = total[0] or 0, max(1, total[1] or 0)

    wanted = asked.select("term").distinct()
    rarity = index.select("term", "held").join(wanted, "term").groupBy("term").agg(F.sum("held").alias("held"))
    weight = F.floor(1000 * F.log((2.0 * held + 2) / (2 * F.col("held") + 1)))
    asked = asked.join(rarity.select("term", weight.alias("weight")), "term")
    lists = index.select("shard", "term", "places", "counts").join(asked, "term").repartition(parts, "shard")
    lists = lists.groupBy("shard", "block").agg(F.collect_list(F.struct("weight", "places", "counts", "asked")).alias("lists"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, lengths, rows in zip(*(batch[c] for c in ("docs", "lengths", "lists")), strict=True):
                sizes = 75 + 25 * lengths.values.to_numpy().astype(np.int64) * held // length
                ids = docs.values.fill_null(np.iinfo(np.int64).max).to_numpy()
                edges = np.arange(0, len(ids) + RANGE, RANGE)
                items: dict[int | None, list[tuple[Postings, int]]] = {}
                for row in rows:
                    places, often = (row[c].values.to_numpy().astype(np.int64) for c in ("places", "counts"))
                    adds = row["weight"].as_py() * (1_000_000_000 * often // (1000 * often + 12 * sizes[places]))
                    postings = Postings(places, adds, edges)
                    for one in row["asked"].as_py():
                        items.setdefault(one["item"], []).append((postings, one["times"]))
                for item, lists in items.items():
                    places, scores = best_places(lists, ids, edges, k, SHORT)
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(places), pa.int64()), docs.values.take(pa.array(places)), pa.array(scores)], ["item", "doc", "score"])

    found = shards.repartition(parts, "shard").join(lists, "shard").select("docs", "lengths", "lists").mapInArrow(score, "item long, doc long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "doc", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = build_index(load(spark, tables, "documents").select(F.col("doc_id").alias("doc"), "text"))
    queries = load(spark, tables, "benchmark").select(F.col("item_id").alias("item"), "text")
    return search(index, queries).select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
