"""SentencePiece ids through a table of distinct words.

No piece of the supported models reaches from the text before a space into the space, nor across
the end of a line. A text is thus a row of words, each with the spaces before it, that are
segmented alone, and a corpus needs each distinct one segmented once. Texts are kept in blocks, as
numbers of words in the block's own list. Each list is dealt to parts by the words' hash, so that
equal words of all blocks meet in one task, which segments them and answers with their ids. The
ids then go back to the places of their words.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tidewater.sources.tables import load

#: A space, and the sign that stands for it in pieces and means the same in a text.
SPACE, MARK = " ", "▁"
WORD = re.compile(f"\n|[{SPACE}{MARK}]+[^{SPACE}{MARK}\n]*|[^{SPACE}{MARK}\n]+")
#: Words in a block of texts, distinct words that a task remembers, and ids sent on at a time.
BLOCK, MEMORY, SENT = 2_000_000, 500_000, 1_000_000
BLOCKS = "block long, docs array<long>, sizes array<int>, numbers binary, lists array<binary>"
BLOCK_SCHEMA = pa.schema({"block": pa.int64(), "docs": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()), "numbers": pa.binary(), "lists": pa.list_(pa.binary())})


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its size, in a row."""
    ends = sizes.cumsum()
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Pieces:
    """A SentencePiece model that keeps texts as they are and has pieces for single bytes."""

    def __init__(self, model: bytes):
        self.model = model
        names = [self.library.id_to_piece(i) for i in range(len(self.library))]
        crossing = re.compile(f"[^{MARK}]{MARK}|.\n|\n.", re.DOTALL)
        if any(map(crossing.search, names)) or self.library.encode("\n", out_type=str) != [MARK, "<0x0A>"] or self.library.normalize(" Ａ  a ") != f"{MARK * 2}Ａ{MARK * 2}a{MARK}":
            raise ValueError("only models that keep texts as they are, with byte pieces and none across words, are supported")

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def segment(self, words: list[str]) -> list[list[int]]:
        """Ids of words as they stand inside a text. The library puts a space before each text:
        that is the word's own first space, or it is cut off with a line end behind it."""
        spaced = [w[0] in (SPACE, MARK) for w in words]
        found = self.library.encode([w[1:] if s else "\n" + w for w, s in zip(words, spaced, strict=True)], num_threads=1)
        return [ids if s and len(w) > 1 else self._spaces if s else ids[2:] for w, s, ids in zip(words, spaced, found, strict=True)]

    @cached_property
    def _spaces(self) -> list[int]:
        """A space alone; the library gives an empty text no ids."""
        return [self.library.piece_to_id(MARK)]

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and where those of each id begin and how many they are.
        Control pieces, such as the end of a text, have none."""
        known = self.library

        def spell(i: int) -> bytes:
            if known.is_control(i):
                return b""
            if known.is_unknown(i):
                return " ⁇ ".encode()
            return bytes([int(known.id_to_piece(i)[3:5], 16)]) if known.is_byte(i) else known.id_to_piece(i).replace(MARK, SPACE).encode()

        parts = [spell(i) for i in range(len(known))]
        sizes = np.array([len(p) for p in parts], np.int64)
        return np.frombuffer(b"".join(parts), np.uint8), sizes.cumsum() - sizes, sizes

    def text(self, ids: np.ndarray) -> str:
        """Text of ids. The space before the text goes; bytes that are no character are
        replaced."""
        letters, starts, sizes = self.spelled
        return letters[_spread(starts[ids], sizes[ids])].tobytes().decode("utf-8", "replace").removeprefix(SPACE)


def read_pieces(path: str) -> Pieces:
    with open(path, "rb") as file:
        return Pieces(file.read())


def default_pieces() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all low bytes first."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _block(number: int, docs: list, sizes: list[int], places: array, known: dict[str, int], parts: int) -> pa.RecordBatch:
    """A block whose words are renumbered part by part; 0 is the end of a line."""
    words = list(known)
    part = np.fromiter((zlib.crc32(w.encode()) % parts for w in words), np.int32, len(words))
    order = part[1:].argsort(kind="stable") + 1
    new = np.zeros(len(words), np.uint32)
    new[order] = np.arange(1, len(words))
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    lists = ["\n".join(words[i] for i in order[a:b]) for a, b in pairwise(edges)]
    numbers = _pack(new[np.frombuffer(places, np.uint32)])
    return pa.RecordBatch.from_pylist([
        {"block": number, "docs": docs, "sizes": sizes, "numbers": numbers, "lists": [zstandard.compress(x.encode()) if x else None for x in lists]}
    ], BLOCK_SCHEMA)


def blocks_of_words(docs: DataFrame, parts: int) -> DataFrame:
    """Blocks of texts as numbers of words, with the block's words for each part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, sizes, places, known = [], [], array("I"), {"\n": 0}
        for batch in batches:
            for doc, text in zip(*batch.columns, strict=True):
                text = text.as_py()
                words = WORD.findall(SPACE + text) if text else []
                ids.append(doc.as_py())
                sizes.append(len(words))
                places.extend([known.setdefault(w, len(known)) for w in words])
                if len(places) >= BLOCK:
                    yield _block(number, ids, sizes, places, known, parts)
                    ids, sizes, places, known, number = [], [], array("I"), {"\n": 0}, number + 1
        if ids:
            yield _block(number, ids, sizes, places, known, parts)

    return docs.mapInArrow(cut, BLOCKS)


def lists_of_words(blocks: DataFrame) -> DataFrame:
    """The blocks' lists of words, one row each. Blocks come with all of their columns, so that
    Spark shuffles them once for this step and for putting the ids in place."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lists in zip(batch["block"].to_pylist(), batch["lists"].to_pylist(), strict=True):
                rows = [(part, words) for part, words in enumerate(lists) if words]
                if rows:
                    columns = [pa.array([block] * len(rows)), *map(pa.array, zip(*rows, strict=True))]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "part", "words"])

    return blocks.mapInArrow(deal, "block long, part long, words binary")


def segmented(lists: DataFrame, pieces: Pieces) -> DataFrame:
    """Ids of the words of each list. Lists of a part arrive in one task, which segments each
    distinct word once while it remembers it."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for block, part, words in zip(*batch.columns, strict=True):
                words = zstandard.decompress(words.as_py()).decode().split("\n")
                if len(known) > MEMORY:
                    known.clear()
                new = [w for w in words if w not in known]
                known.update((w, array("I", ids).tobytes()) for w, ids in zip(new, pieces.segment(new), strict=True))
                found = [known[w] for w in words]
                sizes, ids = np.array([len(f) >> 2 for f in found]), np.frombuffer(b"".join(found), np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (block.as_py(), part.as_py(), _pack(sizes), _pack(ids))], ["block", "part", "sizes", "ids"])

    return lists.mapInArrow(answer, "block long, part long, sizes binary, ids binary")


def piece_ids(docs: DataFrame, pieces: Pieces, decode: bool = False) -> DataFrame:
    """``doc`` and ``ids`` of each row of ``doc`` and ``text``, without an end id. On request also
    ``decoded``, the text of these ids, made in the same Python process.

    Rows are taken one by one: repeated and null keys keep their own rows. Null and empty texts
    have no ids. A text of any length is one entry of its block."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks_of_words(docs.select(F.col("doc").cast("long"), "text"), parts).repartition(parts, "block")
    answers = segmented(lists_of_words(blocks).repartition(parts, "part"), pieces).repartition(parts, "block")
    tables = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "sizes", "ids"))).alias("table"))
    line_end = pieces.segment(["\n"])[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, lengths, numbers, table in zip(*(batch[c] for c in ("docs", "sizes", "numbers", "table")), strict=True):
                table = table.as_py() or []
                many = np.concatenate([[len(line_end)], *(_unpack(t["sizes"]) for t in table)]).astype(np.int64)
                ids = np.concatenate([line_end, *(_unpack(t["ids"]) for t in table)]).astype(np.int32)
                starts, numbers = many.cumsum() - many, _unpack(numbers.as_py())
                ends = np.concatenate([[0], lengths.values.to_numpy().cumsum()])
                sizes = np.concatenate([[0], many[numbers].cumsum()])[ends]
                first = 0
                while first < len(keys):
                    last = min(len(keys), max(first + 1, int(np.searchsorted(sizes, sizes[first] + SENT))))
                    words = numbers[ends[first] : ends[last]]
                    offsets = pa.array((sizes[first : last + 1] - sizes[first]).astype(np.int32))
                    found = pa.ListArray.from_arrays(offsets, pa.array(ids[_spread(starts[words], many[words])]))
                    columns = {"doc": keys.values[first:last], "ids": found}
                    if decode:
                        columns["decoded"] = pa.array([pieces.text(x.values.to_numpy()) for x in found], pa.string())
                    yield pa.RecordBatch.from_pydict(columns)
                    first = last

    return blocks.join(tables, "block", "left").mapInArrow(place, "doc long, ids array<int>" + ", decoded string" * decode)


def piece_text(ids: Column, pieces: Pieces) -> Column:
    """Text of an array of ids; null for null."""

    @arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([None if x.values is None else pieces.text(x.values.to_numpy()) for x in lists], pa.string())

    return decode(ids)


def document_piece_round_trip(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Encode every document with an end id, decode the ids again, and report both as digests."""
    pieces = read_pieces(model or default_pieces())
    docs = load(spark, tables, "documents").select(F.col("doc_id").alias("doc"), "text")
    ids = F.concat("ids", F.array(F.lit(pieces.library.eos_id())))
    return piece_ids(docs, pieces, decode=True).select(
        F.col("doc").alias("doc_id"),
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
