"""Exact nearest vectors by inner product, with branch and bound over dimensions.

Vectors lie in blocks with one row per dimension. Queries add up their scores a few dimensions
at a time. The part that is still to come is at most the product of the two remaining lengths,
so candidates whose best possible score is below the k-th best one found so far are dropped. Once
few are left, the remaining dimensions are only read for those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.sources.tables import load

#: Most components that the vectors of one group have together; a task holds one group.
ROOM = 1 << 22
STEP = 16
#: Queries and vectors whose scores are added up together.
QUERIES = 64
TILE = 4096
#: Fewest vectors for which it pays to deal out another group.
FEW = 256


def _rest(columns: np.ndarray) -> np.ndarray:
    """Length of what is left of each vector after every STEP dimensions, rounded up."""
    mass = np.stack([np.einsum("ij,ij->j", part, part) for part in (columns[at : at + STEP] for at in range(0, len(columns), STEP))])
    rest = np.cumsum(mass[::-1], axis=0)[::-1]
    return np.sqrt(np.vstack((rest[1:], np.zeros((1, columns.shape[1]))))) * (1 + 1e-9)


class Block:
    """Vectors to search, one row per dimension."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray):
        self.ids, self.columns = ids, np.ascontiguousarray(columns, np.float64)
        self.whole = columns
        self.rest = _rest(self.columns)
        self.largest = float(np.abs(self.columns).max(initial=0))

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best (query, vector, score) for each query, ties to smaller ids; a query's own
        id takes no part. ``queries`` has one row per dimension, too."""
        exact = float(np.abs(queries.astype(np.float64)).max(initial=0)) * self.largest * len(queries) < 2**52
        kind, columns = (np.float64, self.columns) if exact else (np.int64, self.whole)
        query_rest, queries = _rest(queries.astype(np.float64)), np.ascontiguousarray(queries, kind)
        found = [self._best(query_ids[at : at + QUERIES], queries[:, at : at + QUERIES], query_rest[:, at : at + QUERIES], columns, k) for at in range(0, len(query_ids), QUERIES)]
        of, vectors, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        return of, vectors, scores.astype(np.int64)

    def _best(self, query_ids: np.ndarray, queries: np.ndarray, query_rest: np.ndarray, columns: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        least = np.full(len(query_ids), -np.inf)  # the k-th best score of each query so far
        of, at, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, columns.dtype)
        for start in range(0, len(self.ids), TILE):
            tile = slice(start, start + TILE)
            other = self.ids[tile] != query_ids[:, None]
            score = np.zeros(other.shape, columns.dtype)
            for step, dim in enumerate(range(0, len(columns), STEP)):
                score += queries[dim : dim + STEP].T @ columns[dim : dim + STEP, tile]
                done = dim + STEP
                if done < len(columns) and 2 * done < len(columns):
                    continue  # too early to rule out many
                hope = other & (score + query_rest[step, :, None] * self.rest[step, tile] >= least[:, None])
                if np.count_nonzero(hope) * 16 < hope.size:
                    break
            if done >= len(columns) and score.shape[1] > k:
                own = np.where(other, score, -np.inf)
                hope &= own >= np.partition(own, -k, axis=1)[:, -k, None]
            q, v = np.nonzero(hope)
            rest = np.einsum("ij,ij->j", queries[done:, q], columns[done:, start + v])
            of, at, scores = np.concatenate((of, q)), np.concatenate((at, start + v)), np.concatenate((scores, score[q, v] + rest))
            order = np.lexsort((self.ids[at], -scores, of))
            of, at, scores = of[order], at[order], scores[order]
            first = np.searchsorted(of, np.arange(len(query_ids) + 1))
            keep = np.arange(len(of)) - first[of] < k
            full = np.flatnonzero(np.diff(first) >= k)
            least[full] = scores[first[full] + k - 1]
            of, at, scores = of[keep], at[keep], scores[keep]
        return query_ids[of], self.ids[at], scores


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bool, np.ndarray, np.ndarray]]:
    """The rows of a sorted batch by group and length: that pair, whether they are queries, their
    ids and their vectors as a matrix."""
    group, dims, asked, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("g", "dims", "asked", "id"))
    change = np.flatnonzero((np.diff(group) != 0) | (np.diff(dims) != 0) | (asked[1:] != asked[:-1])) + 1
    for start, end in zip([0, *change.tolist()], [*change.tolist(), len(batch)]):
        rows = batch["v"].slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
        yield (int(group[start]), int(dims[start])), bool(asked[start]), ids[start:end], rows


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` highest inner products of
    each row for which ``queries`` holds, among all other rows.

    ``vectors`` has ``id`` and ``v``, an array of whole numbers. Rows with a null in either
    take no part, and vectors are only compared with those of equal length. All rows of a
    query's id are its own.

    Vectors are dealt into groups of limited size. A task holds one group and the queries pass
    by it in small batches, so its memory does not grow with the table."""
    rows = vectors.where("id is not null and v is not null and size(v) > 0")
    rows = stage(rows.select("id", "v", F.size("v").alias("dims"), F.coalesce(queries, F.lit(False)).alias("asked")), "vectors")
    n, components = rows.agg(F.count("*"), F.coalesce(F.sum("dims"), F.lit(0))).first()
    groups = max(1, -(-components // ROOM), min(n // FEW, rows.sparkSession.sparkContext.defaultParallelism))
    held = rows.select((F.monotonically_increasing_id() % groups).cast("int").alias("g"), "dims", F.lit(False).alias("asked"), "id", "v")
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    passing = rows.where("asked").select(every.alias("g"), "dims", "asked", "id", "v")
    dealt = held.union(passing).repartitionById(groups, "g").sortWithinPartitions("g", "dims", "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, block = None, [], None
        for batch in batches:
            for key, asked, ids, rows in _runs(batch) if len(batch) else ():
                if key != at:
                    at, parts, block = key, [], None
                if not asked:
                    parts.append((ids.copy(), rows.copy()))
                    continue
                if parts:
                    block = Block(np.concatenate([i for i, _ in parts]), np.concatenate([v for _, v in parts]).T)
                    parts = []
                if block:
                    found = block.best(ids, rows.T, k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int = 64) -> DataFrame:
    """``id`` and ``v``: components times ``scale``, rounded down. Vectors that are null or
    hold a null, infinite or undefined component are left out."""
    large = F.lit(float("inf"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < large))
    return rows.where(sound).select(F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest(whole_vectors(load(spark, tables, "embeddings"), "vec_id", "embedding"), F.col("id") % 20 == 0)
