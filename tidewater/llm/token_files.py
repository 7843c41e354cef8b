"""Token files: canonical, length-limited Huffman codes of token ids in independent blocks.

Frequent ids get short codes, from counts over the whole corpus. Only the code lengths describe
the code. Every block of documents stands alone and lists the bit offset of every SPACING-th
id, so a reader decodes all stretches between these checkpoints at once, with one table lookup
per id.

A token file is a Parquet folder with one row per block, so any file system that Spark writes
to can hold it.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tidewater.llm.staging import stage
from tidewater.llm.vocabularies import default_vocabulary
from tidewater.session import fresh_dir
from tidewater.sources.tables import load

END = 1
LONGEST = 16
SPACING = 512
BLOCK = 1 << 18
MEMORY = 500_000
GROUP = 128
RUN = 50
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Signs that end words and are no part of a contraction.
SIGNS = ".,!?;:&%$#*|"
BLOCKS = "part int, docs array<long>, sizes array<long>, start long, n long, bits binary, offsets binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length of each id (0 if it does not occur), by package-merge: the best prefix code
    in which no code is longer than ``longest`` bits, or than the number of ids demands."""
    lengths = np.zeros(len(counts), np.uint8)
    order = np.flatnonzero(counts)
    order = order[np.argsort(counts[order], kind="stable")]
    leaves = counts[order].astype(np.int64)
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    longest = max(longest, int(len(order) - 1).bit_length())
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(longest):
        both = np.concatenate((leaves, packages))
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(leaves))
        both = both[rank]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(order) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:taken].sum())
        lengths[order[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


class Code:
    """Canonical code for given lengths: codes count up, shorter ones first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths

    def __getstate__(self) -> dict:
        return {"lengths": self.lengths}

    @cached_property
    def longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code of each id, and id and length for each possible next ``longest`` bits."""
        used = np.flatnonzero(self.lengths)
        order = used[np.lexsort((used, self.lengths[used]))]
        spans = np.int64(1) << (self.longest - self.lengths[order].astype(np.int64))
        starts = np.cumsum(spans) - spans
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[order] = starts >> (self.longest - self.lengths[order].astype(np.int64))
        ids = np.zeros(1 << self.longest, np.uint32)
        ids[: spans.sum()] = np.repeat(order, spans)
        return codes, ids, self.lengths[ids].astype(np.int64)

    def write(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Bits of the ids, and the bit offset of every SPACING-th one."""
        if not len(ids):
            return b"", b""
        lengths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word = starts >> 5
        placed = self.tables[0][ids] << (64 - (starts & 31) - lengths).astype(np.uint64)
        heads = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        frames = np.add.reduceat(placed, heads)  # codes do not overlap, so their sum joins them
        words = np.zeros(int(word[-1]) + 2, np.uint64)
        words[word[heads]] = frames >> np.uint64(32)
        words[word[heads] + 1] += frames & np.uint64(0xFFFFFFFF)
        return words.astype("<u4").tobytes(), starts[::SPACING].astype("<u8").tobytes()

    def read(self, bits: bytes, offsets: bytes, n: int) -> np.ndarray:
        """The ids of a block; the stretches between checkpoints advance side by side."""
        if not n:
            return np.empty(0, np.uint32)
        _, ids, lengths = self.tables
        words = np.append(np.frombuffer(bits, "<u4"), 0).astype(np.uint64)
        frames = (words[:-1] << np.uint64(32)) | words[1:]
        at = np.frombuffer(offsets, "<u8").astype(np.int64)
        last = len(frames) - 1
        out = np.empty((SPACING, len(at)), np.uint32)
        for i in range(min(SPACING, n)):
            shift = (64 - self.longest - (at & 31)).astype(np.uint64)
            seen = (frames[np.minimum(at >> 5, last)] >> shift) & np.uint64((1 << self.longest) - 1)
            out[i] = ids[seen]
            at += lengths[seen]
        return out.T.ravel()[:n]


class WordEncoder:
    """Token ids by the tokenizers library, which sees each distinct word once while it is
    remembered.

    That is right for tokenizers that lower-case, drop white space and part letters from other
    signs: then words do not affect each other. Other tokenizers get every text whole."""

    def __init__(self, file_text: str):
        self.file_text = file_text
        self.known: dict[str, bytes] = {}
        self.letters: dict[str, bytes] = {}
        spec = json.loads(file_text)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 2 and r"|[\p{L}]+|" in splits[0].get("pattern", {}).get("Regex", "")
        self.special = [t["content"] for t in spec["added_tokens"]]
        suffix = spec["model"].get("end_of_word_suffix")
        self.by_word &= bool(suffix)
        self.ends = np.zeros(max(spec["model"]["vocab"].values()) + 1, bool) if self.by_word else None
        if self.by_word:
            self.ends[[i for token, i in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(self.file_text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def merger(self) -> Tokenizer:
        """The tokenizer without the steps that leave lower-case words of letters as they are."""
        tokenizer = Tokenizer.from_str(self.file_text)
        tokenizer.normalizer = normalizers.Sequence([])
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return tokenizer

    def _unusual(self, text: str) -> bool:
        """True for texts to encode whole: with special tokens, or separators on which
        str.split() and tokenizers disagree."""
        return any(sign in text for sign in self.special) or any(sign in text for sign in SEPARATORS)

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words of letters. RUN words go as one text, which costs less than a
        call for each; the tokens that end words part their ids again."""
        runs = [" ".join(words[at : at + RUN]) for at in range(0, len(words), RUN)]
        data = b"".join(self._ids(self.merger, runs))
        cuts = (4 * np.flatnonzero(self.ends[np.frombuffer(data, "<u4")]) + 4).tolist()
        return [data[start:end] for start, end in zip([0, *cuts], cuts)]

    def _learn(self, words: list[str]) -> None:
        """Remember new words. Signs behind a word are encoded apart from it."""
        letters, known = self.letters, self.known
        heads = [w.rstrip(SIGNS) for w in words]
        new = [h for h in set(heads).difference(letters) if h.isalpha()]
        letters.update(zip(new, self._merged(new), strict=True))
        found = list(map(letters.get, heads))
        whole = list({w if i is None else w[len(h) :] for w, h, i in zip(words, heads, found, strict=True)}.difference(known, ("",)))
        known.update(zip(whole, self._ids(self.tokenizer, whole), strict=True))
        known.update((w, i if len(w) == len(h) else i + known[w[len(h) :]]) for w, h, i in zip(words, heads, found, strict=True) if i is not None)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), GROUP):
            group = texts[at : at + GROUP]
            for memory in (self.known, self.letters):
                if len(memory) > MEMORY:
                    memory.clear()
            words: list[list[str]] = []
            found: list[list[bytes | None]] = []
            for text in group:
                plain = self.by_word and not self._unusual(text)
                words.append(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split() if plain else [])
                found.append(list(map(self.known.get, words[-1])) if plain else self._ids(self.tokenizer, [text]))
            gaps = [[at for at, i in enumerate(ids) if i is None] for ids in found]
            self._learn(list({ws[at] for ws, empty in zip(words, gaps, strict=True) for at in empty}))
            for ws, ids, empty in zip(words, found, gaps, strict=True):
                for at in empty:
                    ids[at] = self.known[ws[at]]
                yield b"".join(ids)


@lru_cache(1)
def word_encoder(file_text: str) -> WordEncoder:
    """One encoder per Python process: tasks that follow each other there share what it has
    learnt."""
    return WordEncoder(file_text)


def _pack(ids: np.ndarray) -> bytes:
    """The width of an id, then the ids: two bytes each where that is enough."""
    width = 2 if int(ids.max(initial=0)) < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


def encoded(docs: DataFrame, tokenizer_text: str, end: int = END) -> DataFrame:
    """``doc`` and packed ``ids`` of each row of ``doc`` and ``text``, with the end id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_text)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            packed = [_pack(np.append(np.frombuffer(ids, "<u4"), np.uint32(end))) for ids in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(packed, pa.binary())], ["doc", "ids"])

    return docs.mapInArrow(encode, "doc long, ids binary")


def count_ids(packed: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole table; one row per id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                found = np.bincount(np.concatenate([_unpack(v) for v in batch["ids"].to_pylist()]))
                size = max(len(total), len(found))
                total = np.pad(total, (0, size - len(total))) + np.pad(found, (0, size - len(found)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})

    found = packed.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def write_token_files(packed: DataFrame, code: Code, path: str) -> None:
    """Write ids to a new folder, in ascending order of documents, one file per range of them.
    Starts count from the beginning of the file."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def out() -> pa.RecordBatch:
            bits, offsets = code.write(np.concatenate(held))
            row = {"part": part, "docs": docs, "sizes": [len(x) for x in held], "start": start, "n": size, "bits": bits, "offsets": offsets}
            kinds = {"part": pa.int32(), "docs": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64())}
            return pa.RecordBatch.from_pydict({k: pa.array([v], kinds.get(k)) for k, v in row.items()})

        for batch in batches:
            for doc, value in zip(batch["doc"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                docs.append(doc)
                held.append(_unpack(value))
                size += len(held[-1])
                if size >= BLOCK:
                    yield out()
                    start, size, docs, held = start + size, 0, [], []
        if docs:
            yield out()

    packed.repartitionByRange("doc").sortWithinPartitions("doc").mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, code: Code) -> DataFrame:
    """``doc``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of
    every document, from the files."""
    rows = spark.read.schema(BLOCKS).parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n").alias("n"))  # one row per file
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, docs, sizes, start, n, bits, offsets = (batch[c][row] for c in ("part", "docs", "sizes", "start", "n", "bits", "offsets"))
                ids = code.read(bits.as_py(), offsets.as_py(), n.as_py()).astype("<u4").tobytes()
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[4 * (e - s) : 4 * e]) for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ends), pa.int32()), docs.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "doc", "start", "n_tokens", "ids_crc32"],
                )

    found = rows.mapInArrow(read, "part int, doc long, start long, n_tokens long, ids_crc32 long")
    return found.join(sizes.select("part", before.alias("before")), "part").select("doc", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of all documents to token files and report what these hold.

    Null texts count as empty; each document ends with the end id. Rows without an id come
    first, and rows that repeat an id follow each other."""
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        packed = stage(encoded(load(spark, tables, "documents").select(F.col("doc_id").alias("doc"), "text"), file.read()), "token-ids")
    code = Code(code_lengths(count_ids(packed)))
    path = fresh_dir(spark, "token-files")
    write_token_files(packed, code, path)
    return read_token_files(spark, path, code).withColumnRenamed("doc", "doc_id")
