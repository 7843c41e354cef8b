"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from tidewater.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def counted(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(rows, queries, k):
    """Best rows for each query; ``rows`` are pairs of key and text."""
    docs = [(i, counted(t)) for i, t in rows]
    held, length = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in docs:
            m = 75 + 25 * c.total() * held // length
            rare = {t: math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) for t in counted(text)}
            scores.append((-sum(n * rare[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in counted(text).items()), i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(s for s in scores if s[0])[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def docs(spark):
    copies = [(4000 + i, "Stone walks under the bright river.") for i in range(40)]
    found = documents(spark).select(F.col("doc_id").alias("doc"), "text")
    return found.union(spark.createDataFrame(copies, found.schema)).coalesce(2).cache()


@pytest.mark.parametrize("limits", [{}, {"SHARD": 300, "RANGE": 4, "SHORT": 10, "QUERIES": 2}, {"RANGE": 8, "SHORT": 0}])
def test_search_equals_scoring_all(spark, docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    queries = [(1, "River, stone: WALKS under"), (2, "the the the river"), (3, "straße quiet letters of xxxx"), (4, ""), (5, None), (6, "nowhere"), (7, "12 again")]
    frame = spark.createDataFrame([*queries, queries[0]], "item long, text string")
    got = sorted(tuple(r) for r in search.search(search.build_index(docs), frame, 7).collect())
    assert got == ranked([tuple(r) for r in docs.collect()], queries, 7)


def test_odd_keys_and_empty_tables(spark, docs):
    rows = [(None, "river"), (2, "river"), (2, "river"), (1, None), (3, "other")]
    index = search.build_index(spark.createDataFrame(rows, "doc long, text string"))
    queries = spark.createDataFrame([(None, "river"), (None, "other")], "item long, text string")
    got = search.search(index, queries).orderBy("rank").collect()
    assert [(r["item"], r["rank"], r["doc"]) for r in got] == [(None, 1, 3), (None, 2, 2), (None, 3, 2), (None, 4, None)]
    assert search.search(index, queries.limit(0)).count() == 0
    assert search.search(search.build_index(docs.limit(0)), queries).count() == 0
