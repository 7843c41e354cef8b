"""SentencePiece ids by the table of distinct words, against the library on whole texts."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.rows import documents
from tidewater.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.read_pieces(pieces.default_pieces())


def odd_texts():
    """Made-up texts of spaces, line ends, the space sign, controls and rare characters."""
    draw = random.Random(8)
    signs = ["a", "The", "of", " ", " ", "  ", "\n", "▁", "\t", "\x00", "é", "é", "ﬁ", "日本", "😀", "　", "</s>", "<0x0A>", ",", "9"]
    return ["".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(300)]


@pytest.mark.parametrize("size", [pieces.BLOCK, 40])
def test_ids_and_text_equal_the_library(spark, model, monkeypatch, size):
    for limit in ("BLOCK", "MEMORY", "SENT"):
        monkeypatch.setattr(pieces, limit, size)
    library = SentencePieceProcessor(model_file=pieces.default_pieces())
    docs = documents(spark).select(F.col("doc_id").alias("doc"), "text")
    docs = docs.union(spark.createDataFrame(list(enumerate(odd_texts(), 5000)), docs.schema)).cache()
    texts = {r["doc"]: r["text"] or "" for r in docs.collect()}
    encoded = pieces.piece_ids(docs, model, decode=True)
    got = {r["doc"]: r for r in encoded.select("doc", "ids", "decoded", pieces.piece_text(F.col("ids"), model).alias("text")).collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        want = library.encode(text)
        assert got[doc]["ids"] == want
        assert got[doc]["text"] == got[doc]["decoded"] == library.decode(want)


def test_repeated_and_missing_keys_keep_their_rows(spark, model):
    rows = [(1, "one text"), (1, "one text"), (1, "other"), (None, "none"), (None, None)]
    frame = spark.createDataFrame(rows, "doc long, text string")
    got = sorted((r["doc"] or 0, r["ids"]) for r in pieces.piece_ids(frame, model).collect())
    assert got == sorted((d or 0, model.library.encode(t or "")) for d, t in rows)
    assert pieces.piece_ids(frame.limit(0), model).count() == 0
