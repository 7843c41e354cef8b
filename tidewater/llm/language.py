"""Language identification with language-bitmask n-gram filters.

A text becomes overlapping 4-grams of its lower-cased letters, with one blank between
words. One Bloom filter per language would need one lookup per language and n-gram; here
the filters are bit-sliced: every slot holds a mask with one bit per language, so ANDing the
slots of an n-gram gives all languages that contain it at once. The hits of each language,
less those that its filter's fill explains by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidewater.llm.staging import fold
from tidewater.sources.tables import load

UNDETERMINED = "und"
GRAM = 4
BLANK = 32
BLOCK = 1 << 20
SLOTS = 1 << 21
PROBES = 3
MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    codes = np.full(0x110000, BLANK, np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            codes[point] = ord(char.lower()[0])
    return codes


def grams(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the n-grams of a text, block by block; nothing if it has no letter."""
    for start in range(0, len(text), BLOCK):
        raw = text[start : start + BLOCK + GRAM - 1].encode("utf-32-le", "surrogatepass")
        codes = letter_codes()[np.frombuffer(raw, np.uint32)]
        letter = codes != BLANK
        if not letter.any():
            continue
        letter[1:] |= letter[:-1]  # one blank stays after each word
        codes = np.concatenate(([BLANK], codes[letter], [BLANK] * 2)).astype(np.uint64)
        packed = codes[: 1 - GRAM].copy()
        for i in range(1, GRAM):
            packed = (packed << np.uint64(16)) ^ codes[i : len(codes) - GRAM + 1 + i]
        packed *= MIX
        yield packed ^ (packed >> np.uint64(29))


def slots_of(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(21 * i)) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``masks[word][slot]`` has bit b for language ``64 * word + b``."""

    languages: list[str]
    masks: list[np.ndarray]
    chance: np.ndarray

    @classmethod
    def build(cls, hashes: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(hashes)
        masks, chance = [], []
        for first in range(0, len(languages), 64):
            group = languages[first : first + 64]
            mask = np.zeros(SLOTS, np.min_scalar_type((1 << len(group)) - 1))
            for bit, language in enumerate(group):
                for slots in slots_of(hashes[language]):
                    mask[slots] |= mask.dtype.type(1 << bit)
                chance.append(np.count_nonzero(mask & mask.dtype.type(1 << bit)) / SLOTS)
            masks.append(mask)
        return cls(languages, masks, np.array(chance) ** PROBES)

    def classify(self, text: str | None) -> tuple[str, float]:
        """Language and score of a text: the share of its n-grams that the language has,
        corrected for chance hits. Ties go to the first language in alphabetical order."""
        total, hits = 0, np.zeros(len(self.languages))
        for hashes in grams(text or ""):
            total += len(hashes)
            slots = slots_of(hashes)
            for word, mask in enumerate(self.masks):
                found = mask[slots[0]]
                for more in slots[1:]:
                    found &= mask[more]
                for bit in range(min(64, len(self.languages) - 64 * word)):
                    hits[64 * word + bit] += np.count_nonzero(found & mask.dtype.type(1 << bit))
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        shares = np.clip((hits / total - self.chance) / (1 - self.chance), 0, 1)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = 1000, share: float = 0.005) -> LanguageFilters:
    """Filters learnt from about ``sample`` labelled documents per language, chosen by a
    hash of the key (all of them where a language has fewer).

    A language's filter takes the n-grams that occur in at least ``share`` of its sampled
    documents and in two of them (in one, if it has fewer than ten). So the table that
    reaches the driver is bounded by these parameters, whatever the corpus holds. Rows with
    a null text or language are left out; without any row, every text is undetermined."""
    labelled = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    sizes = {r["l"]: r["count"] for r in labelled.groupBy("l").count().collect()}
    if not sizes:
        return LanguageFilters.build({})
    full = 1 << 20
    cut = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, max(1, round(full * min(1.0, sample / n))))])
    chosen = labelled.where(F.pmod(F.xxhash64("k"), F.lit(full)) < cut[F.col("l")]).select("l", "t")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[np.ndarray]] = {}
            for name, value in zip(batch["l"].to_pylist(), batch["t"].to_pylist(), strict=True):
                if parts := list(grams(value)):
                    seen.setdefault(name, []).append(np.unique(np.concatenate(parts)))
            for name, parts in seen.items():
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_pydict({"l": pa.array([name] * len(keys)), "gram": keys.view(np.int64), "n": n})

    counted = chosen.mapInArrow(count, "l string, gram long, n long").groupBy("l", "gram").agg(F.sum("n").alias("n"))
    least = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, max(2.0 if n >= 10 else 1.0, share * min(n, sample)))])
    table = counted.where(F.col("n") >= least[F.col("l")]).select("l", "gram").toPandas()
    return LanguageFilters.build({name: part["gram"].to_numpy().view(np.uint64) for name, part in table.groupby("l")})


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column; ``und`` and 0 for a text
    that is null or has no letter."""

    @arrow_udf("struct<lang_pred: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        found = [filters.classify(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"]
        )

    return classify(text)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; the
    held-out quarter measures accuracy."""
    docs = load(spark, tables, "documents")
    held_out = fold("doc_id", 4, 2)
    filters = learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), filters).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )


def keep_identified(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """Documents whose language is known: the best language explains at least ``least`` of
    their n-grams. Columns stay as they are; names may clash with nothing. Where no text has a
    language to learn from, nothing can be judged and all documents stay."""
    filters = learn(docs)
    if not filters.languages:
        return docs
    found = language_of(F.col("text"), filters)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= least))
