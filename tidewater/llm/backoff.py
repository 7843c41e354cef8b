"""Text scores by a Katz backoff model over words.

Word pairs that training texts hold are discounted by Good-Turing estimates; what that frees
goes to the words that were never seen after the first one, in proportion to their own
frequency, by a backoff weight that makes the sum exactly one. The same holds for single words,
where the freed part is spread over an estimate of how many words were never seen.

Texts are kept in blocks with a dictionary each, and a word or pair travels once per block, not
once per occurrence. A block sends what it has counted as sorted 60-bit keys, cut into the same
parts of the key space by all blocks. Each part adds up what it gets and answers every block in
the order of its keys, so that the keys need not travel back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import fold, stage
from tidewater.sources.tables import load

TOKENS = 2_500_000
DISCOUNTED = 5
#: Low bits of a key that are sent; the 12 above them are the number of its part.
SENT_BITS = 48
MIX = np.uint64(0x9E3779B97F4A7C15)
CORPUS = "block long, docs array<long>, held array<boolean>, sizes array<long>, tokens binary, words binary"
COUNTS = "block long, part int, keys binary, low binary, rest binary"
TOTALS = "block long, part int, low binary, rest binary"
SCORED = "block long, docs array<long>, held array<boolean>, sizes array<long>, known array<long>, base array<double>, score array<double>, open_docs binary, open_words binary"
SHARES = "part int, keys binary, shares binary"
RESULT = "doc long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
WORDS, PAIRS, TEXTS = range(3)


class _Dictionary(dict):
    """Numbers words in order of appearance. The end of a text is number 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def _squeeze(array: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.tobytes(), 1)


def _expand(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as word numbers, with digests of the block's words."""
    number = TaskContext.get().partitionId() << 32
    known, docs, held, parts, size = _Dictionary(), [], [], [], 0

    def out() -> pa.RecordBatch:
        words = np.fromiter((xxhash.xxh64_intdigest(w) for w in known), np.uint64, len(known))
        return pa.RecordBatch.from_pydict({
            "block": [number], "docs": pa.array([docs], pa.list_(pa.int64())), "held": [held], "sizes": [[len(p) for p in parts]],
            "tokens": [_squeeze(np.concatenate(parts))], "words": [_squeeze(np.append(np.uint64(0), words))],
        })

    for batch in batches:
        for doc, is_held, text in zip(batch["doc"].to_pylist(), batch["held"].to_pylist(), batch["text"], strict=True):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            tokens = np.zeros(len(words) + 1, np.uint32)
            tokens[:-1] = np.fromiter(map(known.__getitem__, words), np.uint32, len(words))
            docs.append(doc)
            held.append(is_held)
            parts.append(tokens)
            size += len(tokens)
            if size >= TOKENS:
                yield out()
                known, docs, held, parts, size = _Dictionary(), [], [], [], 0
                number += 1
    if docs:
        yield out()


def _before(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The token before each; a text starts after an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(sizes) - sizes] = 0
    return before


def _keys(words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, kind: int) -> np.ndarray:
    """Key of each token, or of each with the one before it."""
    last = words[tokens]
    return (last if kind == WORDS else words[_before(tokens, sizes)] * MIX + last) >> np.uint64(4)


def _cut(values: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """The values between each two edges, as bytes."""
    width, data = values[:1].nbytes, values.tobytes()
    return [data[a:b] for a, b in pairwise((edges * width).tolist())]


def _joined(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _packed(numbers: np.ndarray, edges: np.ndarray) -> dict[str, list[bytes]]:
    """Numbers in a byte each; those from 255 on follow in ``rest``."""
    large = numbers >= 255
    return {"low": _cut(np.minimum(numbers, 255).astype(np.uint8), edges), "rest": _cut(numbers[large].astype(np.int64), np.append(0, np.cumsum(large))[edges])}


def _unpacked(low: pa.Array, rest: pa.Array) -> np.ndarray:
    numbers = _joined(low, np.uint8).astype(np.int64)
    numbers[numbers == 255] = _joined(rest, np.int64)
    return numbers


def _parted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Numbers of the parts that sorted keys fall into, the edges between them, and the keys'
    low bits."""
    part = (keys >> np.uint64(SENT_BITS)).astype(np.int32)
    edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
    return part[edges[:-1]], edges, _cut(keys.view(np.uint8).reshape(-1, 8)[:, : SENT_BITS // 8], edges)


def _whole_keys(parts: np.ndarray, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of some rows, and the edges between the rows."""
    low = _joined(keys, np.uint8).reshape(-1, SENT_BITS // 8)
    out = np.zeros((len(low), 8), np.uint8)
    out[:, : SENT_BITS // 8] = low
    sizes = np.array([len(k) for k in keys.to_pylist()], np.int64) // (SENT_BITS // 8)
    return out.view(np.uint64).ravel() | np.repeat(parts.astype(np.uint64) << np.uint64(SENT_BITS), sizes), np.append(0, np.cumsum(sizes))


def _counted(kind: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function that counts a block's words or pairs in its training texts. Those that only
    other texts have count 0: the block needs their totals too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"])
                keys, place = np.unique(_keys(_expand(row["words"], np.uint64), _expand(row["tokens"], np.uint32), sizes, kind), return_inverse=True)
                n = np.bincount(place[~np.repeat(np.array(row["held"]), sizes)], minlength=len(keys))
                part, edges, low = _parted(keys)
                yield pa.RecordBatch.from_pydict({"block": np.full(len(part), row["block"]), "part": part, "keys": low, **_packed(n, edges)})

    return count


def _by_part(use: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function that hands on rows, sorted by part, such that no part is torn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            parts = batch["part"].to_numpy()
            if waiting and waiting[-1]["part"][-1].as_py() != parts[0]:
                yield use(pa.Table.from_batches(waiting))
                waiting = []
            if end := int(np.searchsorted(parts, parts[-1])):
                yield use(pa.Table.from_batches([*waiting, batch.slice(0, end)]))
                waiting = []
            waiting.append(batch.slice(end))
        if waiting:
            yield use(pa.Table.from_batches(waiting))

    return run


def _added(rows: pa.Table) -> pa.RecordBatch:
    """Twice the total of each key, plus one in just one of the blocks that have it."""
    keys, edges = _whole_keys(rows["part"].to_numpy(), rows["keys"])
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    total = 2 * np.bincount(place, _unpacked(rows["low"], rows["rest"])).astype(np.int64)[place]
    total[first] += 1
    return pa.RecordBatch.from_pydict({"block": rows["block"].to_numpy(), "part": rows["part"].to_numpy(), **_packed(total, edges)})


def _totals(corpus: DataFrame, kind: int, label: str) -> DataFrame:
    sent = corpus.mapInArrow(_counted(kind), COUNTS)
    return stage(sent.repartition("part").sortWithinPartitions("part").mapInArrow(_by_part(_added), TOTALS), label)


def _kinds(totals: DataFrame) -> dict[int, int]:
    """How many keys have each total up to DISCOUNTED + 1, how many have more (as the total
    after that), and at 0 the sum of all totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _unpacked(batch["low"], batch["rest"])
            total = numbers[numbers % 2 == 1] // 2
            n = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
            n[0] = total.sum()
            yield pa.RecordBatch.from_pydict({"total": np.arange(len(n)), "n": n})

    found = totals.select("low", "rest").mapInArrow(count, "total long, n long").groupBy("total").agg(F.sum("n").alias("n"))
    return {r["total"]: r["n"] for r in found.collect()}


def discounts(kinds: dict[int, int]) -> list[float]:
    """Good-Turing factors for counts 0 to DISCOUNTED + 1, from the number of kinds with each
    count; larger counts are trusted and have the last factor, 1. Where too few kinds make an
    estimate leave the open range from 0 to 1, half an occurrence is taken off instead."""
    n = [kinds.get(r, 0) for r in range(DISCOUNTED + 2)]
    common = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    out = [0.0]
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common) if n[r] and common != 1 else 0.0
        out.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return [*out, 1.0]


def _kept(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * factors[np.minimum(n, DISCOUNTED + 1)]


def scores(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text, learning from those that are not held out.

    Returns ``doc``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training texts hold), ``train_tokens``, ``base_score`` (words by themselves, one added to
    each count) and ``score``, the model's log10 probability. A null text is empty; a row
    without an id is scored like any other."""
    corpus = stage(docs.select(F.col(key).cast("long").alias("doc"), held_out.alias("held"), F.col(text).alias("text")).mapInArrow(_corpus, CORPUS), "texts")
    words, pairs = _totals(corpus, WORDS, "words"), _totals(corpus, PAIRS, "pairs")
    by_count, pair_kinds = _kinds(words), _kinds(pairs)
    train, kinds = by_count.get(0, 0), sum(n for total, n in by_count.items() if total)
    by_word, by_pair = np.array(discounts(by_count)), np.array(discounts(pair_kinds))
    freed = sum(by_count.get(r, 0) * r * (1 - by_word[r]) for r in range(1, DISCOUNTED + 1))
    once, twice = by_count.get(1, 0), by_count.get(2, 0)
    new_word = (freed + 1) / (train + 1) / max(1.0, once * (once - 1) / (2 * (twice + 1)))

    texts = ("docs", "held", "sizes", "tokens", "words")
    types = dict(corpus.dtypes)
    none = [F.lit(None).cast(types[c]).alias(c) for c in texts]
    facts = [t.select("block", F.lit(kind).alias("kind"), "part", "low", "rest", *none) for kind, t in ((WORDS, words), (PAIRS, pairs))]
    gone = [F.lit(None).cast(t).alias(c) for c, t in (("part", "int"), ("low", "binary"), ("rest", "binary"))]
    together = facts[0].union(facts[1]).union(corpus.select("block", F.lit(TEXTS).alias("kind"), *gone, *texts))
    score = _scorer(train, kinds, by_word, by_pair, new_word)
    scored = stage(together.repartition("block").sortWithinPartitions("block", "kind", "part").mapInArrow(score, f"{SCORED}, {SHARES}"), "scores")

    weights = scored.where("part is not null").select("block", "part", "keys", "shares").repartition("part").sortWithinPartitions("part").mapInArrow(
        _by_part(_weighted), "block long, part int, weights binary"
    )
    texts = [c for c in scored.columns if c not in ("block", "part", "keys", "shares")]
    types = dict(scored.dtypes)
    last = weights.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in texts]).union(
        scored.where("part is null").select("block", F.lit(1 << 30), F.lit(None).cast("binary"), *texts)
    )
    return last.repartition("block").sortWithinPartitions("block", "part").mapInArrow(_finished(train), RESULT)


def _scorer(train: int, kinds: int, by_word: np.ndarray, by_pair: np.ndarray, new_word: float):
    """Function that collects a block's totals and scores its texts when they arrive, last.

    Pairs that were never seen still lack their backoff weight: which ones is in ``open_docs``
    and ``open_words``. What the block knows of the weights goes out by part of the key space:
    how much the discounts free after a word, and the share of the words seen after it."""

    def scored(totals: list[np.ndarray], row: dict) -> Iterator[dict]:
        sizes, held = np.array(row["sizes"]), np.array(row["held"])
        tokens, words = _expand(row["tokens"], np.uint32), _expand(row["words"], np.uint64)
        contexts, word = np.unique(_keys(words, tokens, sizes, WORDS), return_inverse=True)
        count = totals[WORDS] // 2
        share = np.where(count > 0, _kept(count, by_word) / (train + 1), new_word)
        _, first, pair = np.unique(_keys(words, tokens, sizes, PAIRS), return_index=True, return_inverse=True)
        end = int(np.searchsorted(contexts, 0))
        before = _before(word, sizes)
        before[np.cumsum(sizes) - sizes] = end
        together = (totals[PAIRS] // 2)[pair]
        chance = np.where(together > 0, _kept(together, by_pair), share[word]) / (count[before] + 1)
        base = np.log10((count + 1) / (train + kinds + 1))
        starts = np.cumsum(sizes) - sizes

        own = first[totals[PAIRS] % 2 == 1]
        own = own[together[own] > 0]
        freed = np.bincount(before[own], together[own] - _kept(together[own], by_pair), len(contexts))
        after = np.bincount(before[own], share[word[own]], len(contexts))
        missing = np.flatnonzero(together == 0)
        sent = after > 0
        sent[before[missing]] = True
        yield {
            "block": row["block"], "docs": row["docs"], "held": row["held"], "sizes": row["sizes"],
            "known": np.add.reduceat((count > 0).astype(np.int64)[word], starts), "base": np.add.reduceat(base[word], starts),
            "score": np.add.reduceat(np.log10(chance), starts),
            "open_docs": _squeeze(np.repeat(np.arange(len(held), dtype=np.uint32), sizes)[missing]),
            "open_words": _squeeze((np.cumsum(sent) - 1).astype(np.uint32)[before[missing]]),
        }
        if sent.any():
            part, edges, keys = _parted(contexts[sent])
            shares = _cut(np.stack((freed[sent], after[sent]), 1).astype(np.float32), edges)
            yield from ({"block": row["block"], "part": p, "keys": k, "shares": s} for p, k, s in zip(part.tolist(), keys, shares, strict=True))

    schema = pa.schema([
        ("block", pa.int64()), ("docs", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("known", pa.list_(pa.int64())),
        ("base", pa.list_(pa.float64())), ("score", pa.list_(pa.float64())), ("open_docs", pa.binary()), ("open_words", pa.binary()),
        ("part", pa.int32()), ("keys", pa.binary()), ("shares", pa.binary()),
    ])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[list[np.ndarray]] = [[], []]
        for batch in batches:
            kind = batch["kind"].to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1], [True]))) if len(kind) else []
            for a, b in pairwise(edges):
                rows = batch.slice(a, b - a)
                if kind[a] != TEXTS:
                    totals[kind[a]].append(_unpacked(rows["low"], rows["rest"]))
                    continue
                for row in rows.to_pylist():
                    yield pa.RecordBatch.from_pylist(list(scored([np.concatenate(t) for t in totals], row)), schema)
                totals = [[], []]

    return score


def _weighted(rows: pa.Table) -> pa.RecordBatch:
    """What is left after each word for those never seen there, over their own shares."""
    keys, edges = _whole_keys(rows["part"].to_numpy(), rows["keys"])
    _, place = np.unique(keys, return_inverse=True)
    freed, after = (np.bincount(place, v) for v in _joined(rows["shares"], np.float32).reshape(-1, 2).T)
    weights = ((freed + 1) / (1 - after))[place].astype(np.float32)
    return pa.RecordBatch.from_pydict({"block": rows["block"].to_numpy(), "part": rows["part"].to_numpy(), "weights": _cut(weights, edges)})


def _finished(train: int):
    """Function that collects a block's backoff weights and adds them to its scores."""

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for i, weights in enumerate(batch["weights"].to_pylist()):
                if weights is not None:
                    held.append(weights)
                    continue
                row = {c: batch[c][i].as_py() for c in ("docs", "held", "sizes", "known", "base", "score", "open_docs", "open_words")}
                logs = np.log10(np.frombuffer(b"".join(held), np.float32).astype(np.float64))
                more = np.bincount(_expand(row["open_docs"], np.uint32), logs[_expand(row["open_words"], np.uint32)], len(row["docs"]))
                held = []
                yield pa.RecordBatch.from_pydict({
                    "doc": pa.array(row["docs"], pa.int64()), "held_out": row["held"], "n_tokens": row["sizes"], "n_known": row["known"],
                    "train_tokens": np.full(len(more), train), "base_score": row["base"], "score": np.array(row["score"]) + more,
                })

    return finish


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Model and baseline scores of every document; a seventh of them is held out."""
    return scores(load(spark, tables, "documents"), fold("doc_id", 7, 2)).withColumnRenamed("doc", "doc_id")
