"""Each operator against brute force, an exact round trip or held-out accuracy, over rows
with nulls, copies, empty and long texts, and over an empty table."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents
from tidewater.llm import backoff, bpe, language, mixing, nearest, quality, repeats, simhash, sketches, token_files
from tidewater.llm.vocabularies import default_vocabulary


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_languages(docs, texts):
    found = docs.select("doc_id", "lang", language.language_of(F.col("text"), language.learn(docs)).alias("p")).collect()
    for row in found:
        if row["doc_id"] < 1000:
            assert row["p"]["lang_pred"] == row["lang"] and 0 < row["p"]["score"] <= 1
        elif not re.search("[a-zA-Z]", texts[row["doc_id"]] or ""):
            assert tuple(row["p"]) == ("und", 0.0)
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {1002, 1003, 1004, 1005} & {r["doc_id"] for r in kept.collect()} == set()
    empty = docs.limit(0)
    assert language.keep_identified(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = {i: simhash.simhash(t) for i, t in texts.items()}
    h = [xxhash.xxh64_intdigest(" ".join(w).encode(), 42) for w in [texts[0].lower().split()[i : i + 4] for i in range(len(texts[0].split()) - 3)]]
    assert prints[0] == sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    assert prints[1002] == prints[1003] == prints[1004] == 0
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == root
    assert {r["doc_id"] for r in simhash.keep_first_copies(docs).collect()} == set(root.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_of_crowded_cells_connect_the_same(spark, monkeypatch):
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    prints = list({centre ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 3))) for _ in range(400)} | {draw.getrandbits(64) for _ in range(200)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fp long").cache()

    def groups(links):
        root = {p: p for p in signed}

        def top(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in links:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return {p: top(p) for p in signed}

    pairs = [(signed[i], signed[j]) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    whole = [tuple(r) for r in simhash.near_links(frame).collect()]
    monkeypatch.setattr(simhash, "CELL_MOST", 50)
    cut = [tuple(r) for r in simhash.near_links(frame).collect()]
    assert groups(whole) == groups(pairs) == groups(cut)


def test_token_ids_and_text_equal_the_library(docs, texts):
    library, pairs = Tokenizer.from_file(default_vocabulary()), bpe.read_vocabulary(default_vocabulary())
    ids = docs.select("doc_id", bpe.token_ids(F.col("text"), pairs).alias("ids"))
    for row in ids.select("doc_id", "ids", bpe.token_text(F.col("ids"), pairs).alias("text")).collect():
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["text"] == library.decode(want, skip_special_tokens=False)


def test_windows_of_a_long_word_change_nothing():
    pairs = bpe.read_vocabulary(default_vocabulary())
    draw = random.Random(1)
    word = "".join(draw.choice("thinaerosé") for _ in range(9000))
    data = word.encode()
    whole = pairs._merge([*(pairs.inner[b] for b in data[:-1]), pairs.last[data[-1]]])
    assert list(pairs.word(word)) == whole and pairs.lookahead < len(data) / 8


@pytest.mark.parametrize("crowd", [50_000, 2])
def test_repeated_strings(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - repeats.LENGTH + 1):
            window = data[at : at + repeats.LENGTH]
            if window in seen:
                gone[at : at + repeats.LENGTH] = True
            seen.add(window)
        want[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    ranges = repeats.repeated_ranges(docs)
    cut = docs.join(ranges, F.col("doc_id") == F.col("doc"), "left").select("doc_id", repeats.without_ranges(F.col("text"), F.col("ranges")).alias("c"))
    assert {r["doc_id"]: r["c"]["kept"] for r in cut.collect()} == want
    left = {r["doc_id"]: r["text"] for r in repeats.keep_first_passages(docs).collect()}
    assert left == {i: texts[i] if texts[i] is None else t.decode() for i, t in want.items() if t or not texts[i]}
    assert repeats.keep_first_passages(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    with open(default_vocabulary()) as file:
        packed = token_files.encoded(docs.select(F.col("doc_id").alias("doc"), "text"), file.read()).cache()
    code = token_files.Code(token_files.code_lengths(token_files.count_ids(packed)))
    token_files.write_token_files(packed, code, str(tmp_path / "files"))
    got = {r["doc"]: tuple(r)[1:] for r in token_files.read_token_files(spark, str(tmp_path / "files"), code).collect()}
    library, start = Tokenizer.from_file(default_vocabulary()), 0
    for i in sorted(texts):
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_code_lengths_are_limited_and_full():
    counts = np.array([0, *(2**i for i in range(30)), 0, 5])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() <= 8 and (lengths > 0).tolist() == (counts > 0).tolist()
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 5000)
    code = token_files.Code(lengths)
    assert code.read(*code.write(ids), len(ids)).tolist() == ids.tolist()


def test_quality_of_held_out_texts(spark, docs):
    clean = [(i, f"{docs_text} It goes on in plain words.", 1) for i, docs_text in enumerate(["A quiet line of words."] * 40)]
    rows = [(i, " ".join(random.Random(i).choices("river stone walks under bright".split(), k=20 + i)) + ("" if i % 2 else " ### $$$ %%% &&&" * (5 + i % 7)), i % 2) for i in range(200)]
    frame = spark.createDataFrame(rows + [(i + 500, t, q) for i, t, q in clean], "id long, text string, label int")
    stats = frame.select("id", "label", quality.text_statistics(F.col("text")).alias("stats")).cache()
    model = quality.fit(stats.where("id % 5 <> 0"))
    scored = stats.where("id % 5 = 0").select("label", quality.quality_of(F.col("stats"), model).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.3) == bool(r["label"]) for r in scored]) > 0.95
    odd = docs.select(quality.quality_of(quality.text_statistics(F.col("text")), model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in odd)
    assert quality.fit(stats.limit(0)).score(np.zeros((1, quality.STATISTICS))).tolist() == [0.5]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(0, 0.3, (300, 40)).round(1))]
    rows += [(300, rows[0][1]), (301, None), (302, [None] * 40), (303, [float("nan")] * 40), (304, [0.5] * 3), (None, rows[1][1])]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    got = sorted(tuple(r) for r in nearest.nearest(vectors, F.col("id") % 20 == 0, 7).collect())
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows[:301]}
    want = []
    for q in range(0, 301, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    assert nearest.nearest(vectors.limit(0), F.col("id") % 20 == 0).count() == 0


def test_vectors_are_held_in_groups_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROOM", 600)
    draw = np.random.default_rng(5).integers(-40, 40, (500, 12))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw)], "id long, v array<long>")
    found = nearest.nearest(vectors, F.col("id") % 50 == 0, 3)
    assert "RepartitionByExpression" in (plan := found._jdf.queryExecution().optimizedPlan().toString()) and ", 10" in plan
    want = []
    for q in range(0, 500, 50):
        best = sorted((-int(draw[q] @ v), i) for i, v in enumerate(draw) if i != q)[:3]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want


def sketched(spark, rows):
    """How alike the two texts of each row are by their sketches, and both fingerprints."""
    texts = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "key long, a string, b string")
    digests = texts.select("key", *(sketches.paragraph_digests(F.col(c)).alias(c) for c in "ab")).withColumn("n", F.size("a") + F.size("b"))
    found = sketches.compare(digests, [("a", "b")], ["a", "b"], ["n"])
    return [tuple(r) for r in found.orderBy("key").select(sketches.likeness(F.col("differ0"), F.col("n")), "a", "b").collect()]


@pytest.mark.parametrize("room", [sketches.ROOM, -3])
def test_sketches_tell_the_differing_paragraphs(spark, room, monkeypatch):
    monkeypatch.setattr(sketches, "ROOM", room)
    sizes = [(0, 0, 0), (3, 2, 1), (10, 5, 5), (40, 30, 1), (5, 200, 100), (1, 3000, 3500)]
    rows = [tuple("\n".join([f"both {i}" for i in range(a)] + [f"{name} {i}" for i in range(n)]) for name, n in (("one", b), ("two", c))) for a, b, c in sizes]
    rows += [(None, ""), (None, "a"), ("x" * 900, "x" * 900)]
    got = sketched(spark, rows)
    want = [a / (a + b + c) if a + b + c else 1.0 for a, b, c in sizes] + [1.0, 0.0, 1.0]
    assert [r[0] for r in got] == pytest.approx(want)
    assert [r[1] == r[2] for r in got] == [w == 1 for w in want]


def test_sketches_of_short_texts_and_long_lines(spark):
    draw = random.Random(4)
    letters = "etaoinshrdlucmfwypvbgk"
    line, other = (" ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(700)) for _ in range(2))
    rows = [(line, line[:9] + "e" + line[9:]), (line[:300], line[:150] + other[:150]), (line[:700], line[:350] + other[:350])]
    got = [r[0] for r in sketched(spark, rows)]
    assert got[0] > 0.9 and min(got[1:]) > 0.1


def test_backoff_scores_are_probabilities(spark, docs, texts):
    found = {r["doc"]: r for r in backoff.scores(docs, F.col("doc_id") % 2 == 1).collect()}
    counts: dict[bytes, int] = {}
    tokens = {i: [*(t or "").encode().lower().split(), b" "] for i, t in texts.items()}
    for i, words in tokens.items():
        for w in words if i % 2 == 0 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    # Over a closed set of short words, the chances of all that can follow an end add up to one.
    rows = spark.createDataFrame([(i, t, False) for i, t in enumerate(["a b a c", "b a", "c", "a a b", ""] * 3)] + [(100 + i, t, True) for i, t in enumerate(["a", "b", "c", ""])], "doc_id long, text string, held boolean")
    after = {r["doc"]: r["score"] for r in backoff.scores(rows, F.col("held")).collect()}
    assert all(s < 0 for s in after.values()) and 10 ** after[103] < 1
    assert backoff.discounts({1: 100, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5})[-1] == 1.0
    assert backoff.scores(docs.limit(0), F.lit(False)).count() == 0


def test_backoff_scores_equal_a_direct_model_of_word_pairs(spark, docs, texts):
    found = {r["doc"]: r["score"] for r in backoff.scores(docs, F.col("doc_id") % 2 == 1).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b" "] for i, t in texts.items()}
    words = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    pairs = Counter(p for i, ws in tokens.items() if i % 2 == 0 for p in zip([b" ", *ws], ws, strict=False))
    by_word, by_pair = (backoff.discounts(Counter(c.values())) for c in (words, pairs))
    total, kinds = sum(words.values()), Counter(words.values())
    share = {w: n * by_word[min(n, 6)] / (total + 1) for w, n in words.items()}
    new = (1 - sum(share.values())) / max(1, kinds[1] * (kinds[1] - 1) / (2 * (kinds[2] + 1)))

    def chance(before, word):
        if n := pairs[before, word]:
            return n * by_pair[min(n, 6)] / (words[before] + 1)
        after = [(w, n) for (b, w), n in pairs.items() if b == before]
        left = 1 - sum(n * by_pair[min(n, 6)] for _, n in after) / (words[before] + 1)
        return left / (1 - sum(share[w] for w, _ in after)) * share.get(word, new)

    for i, ws in tokens.items():
        assert found[i] == pytest.approx(sum(np.log10(chance(b, w)) for b, w in zip([b" ", *ws], ws, strict=False)), rel=1e-5)


def test_mix_meets_its_targets(docs):
    targets = {"source": {f"s{i}": 1.0 for i in range(4)}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"prose": 1.0}}
    rows = docs.where("doc_id < 1000")
    found = mixing.sampling(rows, targets).select("source", "lang", "mix.*").toPandas()
    found["kept_words"] = found["words"] * found["probability"]
    for margin, shares in (("source", 0.25), ("lang", 0.5)):
        held = found.groupby(margin)["kept_words"].sum() / found["kept_words"].sum()
        assert held.tolist() == pytest.approx([shares] * len(held), abs=1e-3)
    kept = mixing.keep_mixed(docs)
    assert kept.columns == docs.columns and {1002, 1003, 1004} <= {r["doc_id"] for r in kept.collect()}
    assert mixing.keep_mixed(docs.limit(0)).count() == 0


def test_rare_cells_hardly_change_what_is_kept(spark, docs):
    rows = docs.where("doc_id < 1000").select("doc_id", "text", "lang", "source")
    many = rows.crossJoin(spark.range(50)).select((F.col("doc_id") * 50 + F.col("id")).alias("doc_id"), "text", "lang", "source").cache()

    def probabilities(frame):
        found = mixing.sampling(frame).where("doc_id >= 0").select("doc_id", "mix.*").toPandas().set_index("doc_id").sort_index()
        return found["probability"], (found["words"] * found["probability"]).sum() / found["words"].sum()

    alone, part = probabilities(many)
    assert part == pytest.approx(mixing.KEPT, abs=1e-3)
    for lang, source in (("en", "tiny"), (None, None), (None, "s1")):
        extra = spark.createDataFrame([(-1, "one more word", lang, source)], many.schema)
        with_rare, part = probabilities(many.union(extra))
        assert part == pytest.approx(mixing.KEPT, abs=5e-3)
        assert (with_rare - alone).abs().max() < 0.02
