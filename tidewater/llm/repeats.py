"""Removal of long byte strings that already occurred, by refined suffix buckets.

Two texts share a string of LENGTH bytes exactly where the suffixes that start there stay in
one bucket down to that depth. Buckets start with the first 8 bytes of a suffix and are
refined with the bucket at a later offset: 8 and 8 give 16, then 32, 64 and LENGTH bytes, each
step reusing the one before. A bucket's name is a 64-bit number made from the two names, so
every task names buckets alike without exchanging them.

Sorting every suffix of a corpus would move many times its size. So the sort starts from a
sample that loses nothing: in each window of LENGTH bytes, the 32-byte bucket with the smallest
name is its anchor, and equal windows have equal anchors. The windows of one anchor travel as
one row, sorted by (32-byte bucket, name of the whole stretch). Stretches that are equal are
settled there. Where one bucket holds different stretches, their bytes follow to the task that
has the bucket, which compares their single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidewater.llm.staging import stage
from tidewater.sources.tables import load

LENGTH = 100
ANCHOR = 32
SPREAD = LENGTH - ANCHOR + 1
PART = 1 << 19
#: Documents whose stretches are in memory at once.
GROUP = 2_000
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: What is known of a row: to be sorted, to be compared window by window, or repeated.
OPEN, SHARED, SINGLE, REPEATED = 0, 1, 2, 3
#: A row's place packs the first start, how many more follow, and the state.
ROWS = "bucket long, stretch long, doc long, place long"
FIRST, MORE = 22, 2
#: Stretches in one bucket beyond which their windows are dealt out singly.
CROWD = 50_000
PIECES = "bucket long, doc long, first long, piece binary"


def _refine(near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Names of the buckets that suffixes share if they share both given ones."""
    name = near * A
    name ^= name >> np.uint64(32)
    name += far
    name *= B
    name ^= name >> np.uint64(29)
    return name


def buckets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Names of the ANCHOR-byte and the LENGTH-byte bucket at each start; ``data`` has at
    least LENGTH bytes."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype(np.uint64)
    eight = _refine(eight, eight >> np.uint64(17))
    sixteen = _refine(eight[:-8], eight[8:])
    anchor = _refine(sixteen[:-16], sixteen[16:])
    double = _refine(anchor[:-ANCHOR], anchor[ANCHOR:])
    rest = LENGTH - 2 * ANCHOR
    return anchor, _refine(double[:-rest], double[rest:])


def _parts(docs: list[int], texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes, np.ndarray, np.ndarray]]:
    """Texts joined into parts of about PART bytes (long ones are cut, with LENGTH - 1 bytes in
    common): for each window that lies in one text its place in the part, then the part, and
    for each byte its document and its position there."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def joined() -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray]:
        sizes = np.array([len(t) for _, _, t in held])
        starts = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum())
        inside = place - np.repeat(starts, sizes)
        whole = np.flatnonzero(inside + LENGTH <= np.repeat(sizes, sizes))
        return whole, b"".join(t for _, _, t in held), np.repeat([d for d, _, _ in held], sizes), inside + np.repeat([at for _, at, _ in held], sizes)

    for doc, text in zip(docs, texts, strict=True):
        for at in range(0, max(1, len(text) - LENGTH + 1), PART):
            piece = text[at : at + PART + LENGTH - 1]
            if len(piece) >= LENGTH:
                held.append((doc, at, piece))
                size += len(piece)
            if size >= PART:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def stretches(docs: list[int], texts: list[bytes]) -> dict[str, np.ndarray]:
    """One row for each anchor: its bucket, the name of all bytes that its windows cover, the
    document, and the first and last start of these windows."""
    found: list[tuple[np.ndarray, ...]] = []
    for whole, data, doc, position in _parts(docs, texts):
        anchor, window = buckets(data)
        low = np.uint64((1 << 21) - 1)
        least = (anchor & ~low) | np.arange(len(anchor), dtype=np.uint64)
        width = 1
        while 2 * width <= SPREAD:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - SPREAD + width], least[SPREAD - width :])
        at = (least[whole] & low).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (doc[whole[1:]] != doc[whole[:-1]]) | (whole[1:] != whole[:-1] + 1))))
        start, end, at = whole[new], whole[np.append(new[1:], len(whole)) - 1], at[new]
        shape = ((end - start) * 256 + (at - start)).astype(np.uint64)
        name = _refine(window[start], window[end] + shape * A)
        found.append((anchor[at].view(np.int64), name.view(np.int64), doc[start], position[start], position[end]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 5
    return dict(zip(("bucket", "stretch", "doc", "first", "last"), columns, strict=True))


def _later(rows: dict[str, np.ndarray], new: np.ndarray) -> np.ndarray:
    """Which rows, in order, start later than the first of their run."""
    leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (rows["doc"] != rows["doc"][leader]) | (rows["first"] != rows["first"][leader])


def _settled(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Settle what one batch of rows can by itself, so that a string which is everywhere sends
    one row a batch to the task that sorts its bucket."""
    order = np.lexsort((rows["first"], rows["doc"], rows["stretch"], rows["bucket"]))
    rows = {k: v[order] for k, v in rows.items()}
    n = len(order)
    head = np.ones(n, bool)  # of each bucket
    head[1:] = rows["bucket"][1:] != rows["bucket"][:-1]
    new = head.copy()  # first of equal stretches
    new[1:] |= rows["stretch"][1:] != rows["stretch"][:-1]
    later = _later(rows, new)
    state = np.where(later, REPEATED, OPEN)
    group = np.cumsum(head) - 1
    mixed = np.bincount(group[new], minlength=n)[group] > 1
    state[new & mixed] = SINGLE
    keep, extra = new | later, head & mixed  # the extra row tells other batches that the bucket is mixed
    rows = {k: np.concatenate((v[keep], v[extra])) for k, v in rows.items()}
    state = np.concatenate((state[keep], np.full(int(extra.sum()), SHARED)))
    settled = state >= SINGLE  # these only pass through, each in a bucket of its own
    own = (rows["doc"].astype(np.uint64) * A + rows["first"].astype(np.uint64)) * B
    place = (rows["first"] << FIRST) | ((rows["last"] - rows["first"]) << MORE) | state
    return {
        "bucket": np.where(settled, own.view(np.int64), rows["bucket"]), "stretch": np.where(settled, rows["bucket"], rows["stretch"]),
        "doc": rows["doc"], "place": place,
    }


def _bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), GROUP):
            part = batch.slice(at, GROUP)
            yield pa.RecordBatch.from_pydict(_settled(stretches(part["doc"].to_pylist(), _bytes(part["text"]))))


def _sorted_states(rows: DataFrame) -> DataFrame:
    """What sorting tells of each stretch: repeated if an equal one starts earlier, single if
    its bucket holds others too. The rest is not repeated and has no row."""
    ordered = Window.partitionBy("bucket").orderBy("stretch", "doc", "place")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first, known = F.shiftright("place", FIRST), F.col("place").bitwiseAND(3)
    at = F.struct("doc", first.alias("first"))
    repeated = (F.lag("stretch").over(ordered) == F.col("stretch")) & (F.lag(at).over(ordered) < at)
    mixed = (F.min("stretch").over(whole) != F.max("stretch").over(whole)) | (F.max((known == SHARED).cast("int")).over(whole) == 1)
    state = F.when(known >= SINGLE, known).when(repeated, REPEATED).when(mixed & (known == OPEN), SINGLE)
    more = F.shiftright("place", MORE).bitwiseAND((1 << (FIRST - MORE)) - 1)
    bucket = F.when(known >= SINGLE, F.col("stretch")).otherwise(F.col("bucket"))
    return rows.select(bucket.alias("bucket"), "doc", first.alias("first"), (first + more).alias("last"), state.alias("state")).where("state is not null")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the ranges listed with each document. Ranges of crowded buckets are cut
    into windows, which go by their own names, each once a batch; what a batch finds repeated
    comes without bytes."""
    for batch in batches:
        bucket, doc, first, piece = [], [], [], []
        names: list[dict[str, np.ndarray]] = []
        for i in np.flatnonzero(batch["ranges"].is_valid().to_numpy(zero_copy_only=False)).tolist():
            text, own, ranges = (batch["text"][i].as_py() or "").encode(), batch["doc"][i].as_py(), batch["ranges"][i].values
            for low, high, name, crowded in zip(*(ranges.field(k).to_pylist() for k in ("first", "last", "bucket", "crowded")), strict=True):
                part = text[low : high + LENGTH]
                if len(part) < LENGTH:
                    continue
                if crowded:
                    found = buckets(part)[1].view(np.int64)
                    names.append({"name": found, "doc": np.full(len(found), own), "first": np.arange(low, low + len(found))})
                    names[-1]["piece"] = np.array([part[j : j + LENGTH] for j in range(len(found))], object)
                else:
                    bucket.append(name), doc.append(own), first.append(low), piece.append(part)
        if names:
            rows = {k: np.concatenate([n[k] for n in names]) for k in names[0]}
            order = np.lexsort((rows["first"], rows["doc"], rows["name"]))
            rows = {k: v[order] for k, v in rows.items()}
            new = np.concatenate(([True], rows["name"][1:] != rows["name"][:-1]))
            later = _later(rows, new)
            for k, out in (("name", bucket), ("doc", doc), ("first", first)):
                out.extend(rows[k][new | later].tolist())
            piece.extend(np.where(later, b"", rows["piece"])[new | later].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), pa.array(doc, pa.int64()), pa.array(first, pa.int64()), pa.array(piece, pa.binary())], ["bucket", "doc", "first", "piece"])


def _runs(doc: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Starts that follow each other as ranges."""
    order = np.lexsort((first, doc))
    doc, first = doc[order], first[order]
    new = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (first[1:] > first[:-1] + 1)))) if len(doc) else np.empty(0, np.int64)
    return pa.RecordBatch.from_pydict({"doc": doc[new], "first": first[new], "last": first[np.append(new[1:], len(doc)) - 1] if len(doc) else first})


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of windows that start earlier elsewhere, from pieces sorted by bucket. Equal
    windows have equal buckets, so each bucket is judged by itself."""
    held: list[tuple[int, int, int, bytes]] = []

    def out(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        short = [(d, f) for _, d, f, p in rows if not p]
        found = {"doc": [np.array([d for d, _ in short], np.int64)], "first": [np.array([f for _, f in short], np.int64)]}
        rows = [r for r in rows if r[3]]
        size = 4096
        windows: dict[str, list[np.ndarray]] = {"name": [], "doc": [], "first": []}
        for at in range(0, len(rows), size):
            part = rows[at : at + size]
            starts = np.array([f for _, _, f, _ in part])
            for whole, data, index, inside in _parts(list(range(len(part))), [p for _, _, _, p in part]):
                index = index[whole]
                windows["name"].append(buckets(data)[1][whole])
                windows["doc"].append(np.array([d for _, d, _, _ in part])[index])
                windows["first"].append(starts[index] + inside[whole])
        if windows["name"]:
            together = {k: np.concatenate(v) for k, v in windows.items()}
            order = np.lexsort((together["first"], together["doc"], together["name"]))
            together = {k: v[order] for k, v in together.items()}
            later = _later(together, np.concatenate(([True], together["name"][1:] != together["name"][:-1])))
            found["doc"].append(together["doc"][later])
            found["first"].append(together["first"][later])
        return _runs(np.concatenate(found["doc"]), np.concatenate(found["first"]))

    for batch in batches:
        held.extend(zip(*(batch[c].to_pylist() for c in ("bucket", "doc", "first", "piece")), strict=True))
        end = len(held)
        while end and held[end - 1][0] == held[-1][0]:  # the last bucket may go on
            end -= 1
        if end:
            yield out(held[:end])
            held = held[end:]
    if held:
        yield out(held)


def _by_document(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy("doc").agg(F.collect_list(F.struct("first", "last", *columns)).alias("ranges"))


def repeated_ranges(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and ``ranges``: the first and last starts of runs of LENGTH-byte strings that
    also start earlier, in a document with a smaller id or before in the same.

    Documents without such strings have no row. A null text holds no string, and a row without
    an id is not compared. Rows that repeat an id and its text are one document."""
    plain = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    rows = plain.where("doc is not null and text is not null").mapInArrow(_anchored, ROWS)
    known = stage(_sorted_states(rows), "repeats")
    single = known.where(F.col("state") == SINGLE)
    crowds = single.groupBy("bucket").count().where(F.col("count") > CROWD).select("bucket", F.lit(True).alias("crowded"))
    asked = _by_document(single.join(crowds, "bucket", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False))), "bucket", "crowded")
    pieces = plain.join(asked, "doc", "left").mapInArrow(_pieces, PIECES)
    compared = pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compared, "doc long, first long, last long")
    return _by_document(compared.union(known.where(F.col("state") == REPEATED).select("doc", "first", "last")))


def without_ranges(text: Column, ranges: Column, characters: bool = False) -> Column:
    """Struct of ``kept``, the text's bytes outside the ranges' strings, and ``spans``, the
    maximal runs that were removed (``start``, ``end`` in bytes). With ``characters``, what a
    cut leaves of a character goes too."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    @arrow_udf("struct<kept: binary, spans: array<struct<start: long, end: long>>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, spans = [], []
        for data, listed in zip(_bytes(texts), found, strict=True):
            removed: list[dict[str, int]] = []
            if listed.is_valid:
                first, last = (listed.values.field(k).to_numpy() for k in ("first", "last"))
                order = np.argsort(first, kind="stable")
                start, end = first[order], np.maximum.accumulate(last[order] + LENGTH)
                new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                ends = end[np.append(new[1:], len(end)) - 1]
                removed = [{"start": a, "end": min(b, len(data))} for a, b in zip(start[new].tolist(), ends.tolist(), strict=True) if a < len(data)]
            edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(data)]
            parts = [data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
            kept.append(b"".join(p.decode("utf-8", "ignore").encode() for p in parts) if characters else b"".join(parts))
            spans.append(removed)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.list_(span))], ["kept", "spans"])

    return cut(text, ranges)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without its repeated strings, as counts and a digest."""
    docs = load(spark, tables, "documents")
    found = docs.select(F.col("doc_id").alias("doc"), "text").join(repeated_ranges(docs), "doc", "left")
    cut = found.select("doc", F.octet_length("text").alias("n"), without_ranges(F.col("text"), F.col("ranges")).alias("c"))
    removed = F.aggregate("c.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        F.col("doc").alias("doc_id"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("c.spans").cast("long").alias("n_spans"),
        F.sha2("c.kept", 256).alias("kept_sha256"),
    )


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """The documents without the strings that occurred before; ``n_chars`` follows the text.
    Documents of which nothing is left go; those that were empty stay. The input travels in a
    struct, so its columns may have any names."""
    given = F.col("given")
    found = docs.select(F.struct(*docs.columns).alias("given")).join(repeated_ranges(docs), given["doc_id"] == F.col("doc"), "left")
    cut_text = without_ranges(given["text"], F.col("ranges"), True)["kept"].cast("string")
    cut = found.withColumn("left", F.when(F.col("ranges").isNull(), given["text"]).otherwise(cut_text)).where("ranges is null or left <> ''")
    new = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return cut.select(*[new.get(c, given[c]).alias(c) for c in docs.columns])
