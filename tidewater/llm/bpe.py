"""Byte-pair encoding as a streaming transducer, and incremental decoding.

A merge can only change a token if the text behind it is near enough. How near follows from
the merge list: a merge (left, right) at the edge of what is known moves the uncertain edge
back by the length of ``left``, and a later merge can only move it further if its right part
begins with that ``left``. The longest such chain is the sufficient lookahead: tokens that end
further from the edge are final. So a word of any length is encoded in windows, in constant
memory.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidewater.llm.vocabularies import default_vocabulary
from tidewater.sources.tables import load

BLOCK = 1 << 16
MEMORY = 250_000
NONE = 1 << 62
#: White space by str.split() that the Unicode property White_Space lacks.
SEPARATORS = regex.compile("[\x1c-\x1f]")
BLANKS = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself for
    visible Latin-1 characters, and the letters from U+0100 on for the rest, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for a tokenizer file's text: byte-level BPE whose normaliser and
    pattern drop white space, with or without a word-end suffix."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [s["type"] for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or splits != ["Split", "ByteLevel"]:
            raise ValueError("only lower-casing byte-level BPE files with a split pattern are supported")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace("\\s", "\\p{White_Space}"))
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary = model["vocab"]
        self.merge_list = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.joined = spec["decoder"] is not None
        self.letters = byte_letters()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("pairs", "inner", "last", "words", "chunks", "spelled", "lookahead", "sizes")}

    @cached_property
    def pairs(self) -> dict[int, int]:
        """Rank and merged id, packed in one number, by packed pair of ids."""
        v, suffix = self.vocabulary, len(self.suffix)
        return {
            v[a] << 20 | v[b]: rank << 20 | v[(a[:-suffix] if suffix and a.endswith(self.suffix) else a) + b]
            for rank, (a, b) in reversed(list(enumerate(self.merge_list)))
        }

    @cached_property
    def inner(self) -> list[int]:
        return [self.vocabulary[c] for c in self.letters]

    @cached_property
    def last(self) -> list[int]:
        return [self.vocabulary[c + self.suffix] for c in self.letters]

    @cached_property
    def words(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def chunks(self) -> dict[str, bytes]:
        return {}

    def _symbols(self, token: str) -> str:
        """A token with one character per byte; the last byte of a word has its own."""
        if self.suffix and token.endswith(self.suffix):
            token = token[: -len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + 0x1000)
        return token

    @cached_property
    def lookahead(self) -> int:
        """Bytes behind a token after which no merge can change it any more."""
        reach: dict[str, int] = {}
        most = 0
        for left, right in self.merge_list:
            left, right = self._symbols(left), self._symbols(right)
            chain = len(left) + max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
            reach[left] = max(reach.get(left, 0), chain)
            most = max(most, chain)
        return most

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a window, in place: the earliest in the list first, from left to
        right. Only the pairs beside a merge are looked up again."""
        get = self.pairs.get
        found = [get(a << 20 | b, NONE) for a, b in zip(ids, ids[1:], strict=False)]
        while found:
            best = min(found)
            if best == NONE:
                break
            i, new = found.index(best), best & 0xFFFFF
            ids[i] = new
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = get(ids[i - 1] << 20 | new, NONE)
            if i < len(found):
                found[i] = get(new << 20 | ids[i + 1], NONE)
        return ids

    @cached_property
    def sizes(self) -> dict[int, int]:
        return {i: len(self._symbols(t)) for t, i in self.vocabulary.items()}

    def word(self, word: str, window: int = 0) -> Iterator[int]:
        """Token ids of one word. Each window keeps the tokens within the lookahead of its
        edge for the next one."""
        data = word.encode("utf-8", "surrogatepass")
        window = max(window, 4 * self.lookahead, 64)
        at = 0
        while len(data) - at > window:
            ids = self._merge([self.inner[b] for b in data[at : at + window]])
            stable, end = 0, at + window - self.lookahead
            for i in ids:
                if at + self.sizes[i] > end:
                    break
                at += self.sizes[i]
                stable += 1
            yield from ids[:stable]
        yield from self._merge([*(self.inner[b] for b in data[at:-1]), self.last[data[-1]]])

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of a piece of text without white space."""
        out = []
        for word in self.pattern.findall(chunk):
            found = self.words.get(word)
            if found is None:
                found = array("I", self.word(word)).tobytes()
                if len(word) < 64:
                    if len(self.words) >= MEMORY:
                        self.words.clear()
                    self.words[word] = found
            out.append(found)
        return b"".join(out)

    def _plain(self, text: str) -> Iterator[bytes]:
        """Packed ids of text without special tokens, block by block. Blocks end at white
        space, which no token spans."""
        at = 0
        while at < len(text):
            end = at + BLOCK
            if end < len(text):
                blank = BLANKS.search(text, end)
                end = blank.start() if blank else len(text)
            part = unicodedata.normalize("NFC", text[at:end]).replace("Σ", "σ").lower()
            known, out = self.chunks, []
            for chunk in BLANKS.split(part) if SEPARATORS.search(part) else part.split():
                found = known.get(chunk)
                if found is None:
                    found = self._chunk(chunk)
                    if len(chunk) < 64:
                        if len(known) >= MEMORY:
                            known.clear()
                        known[chunk] = found
                out.append(found)
            yield b"".join(out)
            at = end

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids as little-endian unsigned 32-bit numbers, in blocks."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield self.special[part].to_bytes(4, "little")
            elif part:
                yield from self._plain(part)

    @cached_property
    def spelled(self) -> list[bytes]:
        """What each id stands for: bytes of text, or the token's own name in vocabularies
        without a decoder."""
        size = 1 + max([*self.vocabulary.values(), *self.special.values()])
        out = [b""] * size
        byte = {c: b for b, c in enumerate(self.letters)}
        for token, i in self.vocabulary.items():
            out[i] = bytes(map(byte.__getitem__, token)) if self.joined else token.encode()
        for token, i in self.special.items():
            out[i] = token.encode()
        return out

    def decode(self, blocks: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids, block by block. The state between blocks is a separator and
        the bytes of a character that is not complete yet."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        glue, between = (b"", b"") if self.joined else (b" ", b"")
        for block in blocks:
            ids = np.frombuffer(block, "<u4").tolist()
            if ids:
                yield state.decode(between + glue.join(map(self.spelled.__getitem__, ids)))
                between = glue
        yield state.decode(b"", True)


def read_vocabulary(path: str) -> BytePairs:
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())


def token_ids(text: Column, pairs: BytePairs) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit numbers. A null text
    counts as empty and has no ids."""

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([b"".join(pairs.encode(t.as_py() or "")) for t in texts], pa.binary())

    return encode(text)


def token_text(ids: Column, pairs: BytePairs) -> Column:
    """Text of packed token ids."""

    @arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        def blocks(value: bytes) -> Iterator[bytes]:
            return (value[i : i + 4 * BLOCK] for i in range(0, len(value), 4 * BLOCK))

        return pa.array(["".join(pairs.decode(blocks(p.as_py() or b""))) for p in packed], pa.string())

    return decode(ids)


def round_trip(text: Column, pairs: BytePairs) -> Column:
    """Struct of a text's packed ``ids`` and the ``text`` that these decode to."""

    @arrow_udf("struct<ids: binary, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = [list(pairs.encode(t.as_py() or "")) for t in texts]
        decoded = pa.array(["".join(pairs.decode(blocks)) for blocks in ids], pa.string())
        return pa.StructArray.from_arrays([pa.array(map(b"".join, ids), pa.binary()), decoded], ["ids", "text"])

    return both(text)


def document_round_trip(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report both as digests."""
    pairs = read_vocabulary(vocabulary or default_vocabulary())
    return load(spark, tables, "documents").select("doc_id", round_trip(F.col("text"), pairs).alias("r")).select(
        "doc_id",
        (F.octet_length("r.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("r.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("r.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def with_token_ids(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The documents with their packed ``token_ids`` (a column of that name is replaced)."""
    return docs.withColumn("token_ids", token_ids(F.col("text"), read_vocabulary(vocabulary or default_vocabulary())))
