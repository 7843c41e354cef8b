"""The filter audit against applying the filters in every order, one after the other."""

import re
from collections import Counter
from itertools import permutations

import pytest

from tests.llm.rows import documents
from tidewater.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def failed(text, seen):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None, "E": text in seen,
    }
    return {name for name, fail in fails.items() if fail}


def every_order(rows):
    """Rows of part, failed filters, good and toxic, filtered step by step."""
    want, removed = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {r[0] for r in rows}:
            whole = left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                removed[part, name] += len(gone)
                want[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(name in r[1] for r in whole) - len(gone), sum(r[1] == {name} for r in whole),
                    sum(r[2] for r in gone), sum(r[3] for r in gone),
                ]
    return {k: [*v, removed[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_audit_equals_filtering_in_every_order(spark):
    docs = documents(spark)
    copies = docs.where("doc_id < 200").selectExpr("doc_id + 2000 AS doc_id", "text", "lang", "'s1' AS source", "n_chars", "score")
    marked = spark.createDataFrame([(3000, "# $ % " * 250, None, "", 1500, ""), (3001, "MANY BIG WORDS " * 90, None, "s1", 1350, "")], docs.schema)
    docs = docs.union(copies).union(marked).cache()
    marks = {i: (i % 2, i % 3 == 0) for i in range(0, 3002, 7)} | {3001: (None, True)}
    labels = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in marks.items()] * 2, LABELS)

    seen, rows = set(), []
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        good, toxic = marks.get(r["doc_id"], (0, False))
        rows.append((r["source"] or "", failed(r["text"] or "", seen), good == 1, toxic))
        seen.add(r["text"] or "")
    losses = filter_audit.edge_losses(filter_audit.failure_counts(docs, labels), 5)
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.order_steps(losses, "ABCDE").collect()}
    assert got == every_order(rows)


def test_rows_without_an_id_count_as_copies(spark):
    docs = spark.createDataFrame([(None, "same", "a"), (5, "same", "b"), (5, "same", "b"), (9, "other", None)], "doc_id long, text string, source string")
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([], LABELS)).where("n > 0").collect()
    assert {(r["part"], r["mask"] >> 4, r["n"]) for r in counts} == {("a", 1, 1), ("b", 0, 1), ("b", 1, 1), ("", 0, 1)}
    assert filter_audit.edge_losses(filter_audit.failure_counts(docs.limit(0), spark.createDataFrame([], LABELS)), 5).count() == 0


@pytest.mark.parametrize("filters", [1, 3, 6])
def test_paths_through_each_filter_add_up_to_all_orders(filters):
    edges = filter_audit.lattice_edges(filters)
    orders = len(list(permutations(range(filters))))
    assert len(edges) == filters << filters - 1
    assert all(sum(p for _, g, p in edges if g == f) == orders for f in range(filters))
