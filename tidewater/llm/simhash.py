"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are taken as 32 segments of two. The number of ones in each segment
places the fingerprint on a grid of 32 coordinates, and the Manhattan distance between two
such places never exceeds the number of differing bits. So fingerprints within d bits are
within distance d on the grid: when the coordinates are dealt into d + k blocks, at least k
blocks agree entirely. Fingerprints that agree in k blocks share a cell; pairs within a cell
pass the Manhattan bound and then the exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidewater.llm.components import connected
from tidewater.llm.staging import stage
from tidewater.sources.tables import load

SHINGLE = 4
DISTANCE = 4
SEGMENTS = 32
LANES = np.uint64(0x0101010101010101)
LOW = 0x5555555555555555
#: Mean number of fingerprints in a grid cell, and the most that one task compares.
CELL_MEAN, CELL_MOST = 16, 200_000
SMALL_CELL = 48


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text's word shingles as an unsigned 64-bit number. A bit is one if it
    is set in more than half of the shingles' hashes; a text without words has zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    else:
        parts = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64)
    n = len(hashes)
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):  # eight byte lanes count up to 255 rows at once
        lanes = ((padded >> np.uint64(bit)) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i, c in enumerate(counts.ravel().tolist()) if 2 * c > n)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint column as a signed 64-bit number; null texts count as empty."""

    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def grid_place(prints: np.ndarray) -> np.ndarray:
    """Ones per two-bit segment, written as 00, 01 or 11; so the Manhattan distance of two
    places is the number of bits in which they differ."""
    other = prints >> np.uint64(1)
    low = np.uint64(LOW)
    return ((prints | other) & low) | ((prints & other & low) << np.uint64(1))


def near(one: np.ndarray, two: np.ndarray, distance: int) -> np.ndarray:
    """True where the grid bound and then the exact bit distance allow a link."""
    found = np.bitwise_count(grid_place(one) ^ grid_place(two)) <= distance
    found &= np.bitwise_count(one ^ two) <= distance
    return found


def block_masks(distance: int, prints: int) -> list[int]:
    """Masks over the grid's places, one for each choice of blocks that must agree. The more
    fingerprints there are, the finer the blocks, so that a cell's mean size stays bounded."""
    blocks = distance + 1
    while blocks < SEGMENTS and prints * 0.375 ** (SEGMENTS * (blocks - distance) / blocks) > CELL_MEAN:
        blocks += 1
    of = [0] * blocks
    for segment in range(SEGMENTS):
        of[segment * blocks // SEGMENTS] |= 3 << (2 * segment)
    return [sum(chosen) for chosen in combinations(of, blocks - distance)]


def _forest(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join a large cell's fingerprints into the components that all its near
    pairs would give. Only fingerprints outside the largest component are compared with
    all others, so a cell full of near copies takes linear time and gives linear output."""
    label = np.arange(len(prints))
    waiting = np.ones(len(prints), bool)
    pivot = 0
    while True:
        waiting[pivot] = False
        close = np.flatnonzero(near(prints, prints[pivot], distance))
        groups, first = np.unique(label[close], return_index=True)
        if len(groups) > 1:
            for i in close[first]:
                if label[i] != label[pivot]:
                    yield prints[pivot], prints[i]
            label[np.isin(label, groups)] = groups[0]
            largest = np.bincount(label).argmax()
        elif pivot == 0:
            largest = label[0]
        rest = np.flatnonzero(waiting & (label != largest))
        if not len(rest):
            return
        pivot = rest[0]


def _links(cells: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal cells."""
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(np.append(starts, len(cells)))
    one, two = [], []
    at = np.flatnonzero(np.repeat(sizes, sizes) <= SMALL_CELL)
    step = 1
    while len(at):
        at = at[at + step < len(cells)]
        at = at[cells[at] == cells[at + step]]
        hit = at[near(prints[at], prints[at + step], distance)]
        one.append(prints[hit])
        two.append(prints[hit + step])
        step += 1
    for k in np.flatnonzero(sizes > SMALL_CELL):
        pairs = list(_forest(prints[starts[k] : starts[k] + sizes[k]], distance))
        if pairs:
            pairs = np.array(pairs, np.uint64)
            one.append(pairs[:, 0])
            two.append(pairs[:, 1])
    return np.concatenate(one or [prints[:0]]), np.concatenate(two or [prints[:0]])


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in column ``fp`` exactly as
    all pairs within ``distance`` bits would. Cells that hold more than one task should
    compare are cut into parts, and every two parts meet in a task of their own."""
    masks = block_masks(distance, prints.count())
    other = F.shiftrightunsigned("fp", 1)
    low = F.lit(LOW)
    place = F.col("fp").bitwiseOR(other).bitwiseAND(low).bitwiseOR(F.shiftleft(F.col("fp").bitwiseAND(other).bitwiseAND(low), 1))
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = prints.select("fp", place.alias("place")).select(
        "fp", F.posexplode(F.array(*[F.xxhash64(F.lit(i), F.col("place").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("i", "cell")
    ).select("cell", "fp")
    crowded = cells.groupBy("cell").count().where(F.col("count") > CELL_MOST).select("cell", F.ceil(F.col("count") / CELL_MOST).alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    meets = F.when(F.col("parts").isNull(), F.array("cell")).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda q: F.xxhash64("cell", F.least(q, part), F.greatest(q, part)))
    )
    dealt = cells.join(crowded, "cell", "left").select(F.explode(meets).alias("cell"), "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, found = np.empty(0, np.int64), np.empty(0, np.uint64)

        def out(cells: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            one, two = _links(cells, found, distance)
            return pa.RecordBatch.from_pydict({"a": one.view(np.int64), "b": two.view(np.int64)})

        for batch in batches:
            cells = np.concatenate((cells, batch["cell"].to_numpy()))
            found = np.concatenate((found, batch["fp"].to_numpy().view(np.uint64)))
            end = np.searchsorted(cells, cells[-1]) if len(cells) else 0  # the last cell may go on
            if end:
                yield out(cells[:end], found[:end])
                cells, found = cells[end:], found[end:]
        if len(cells):
            yield out(cells, found)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of each document: the smallest id that can be
    reached over fingerprints within ``distance`` bits of each other.

    Documents with equal fingerprints are compared once, as one. Null texts count as empty;
    rows without an id take part, and a component of such rows only has a null id."""
    marked = stage(docs.select(F.col(key).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected(near_links(firsts.select("fp"), distance))
    placed = firsts.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id. Rows without
    an id stay. Of rows with the same id and text one stays."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    # Only ids that come more than once have their texts compared.
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(again)
