"""Groups of linked vertices and of customers, against a search by hand."""

import datetime as dt
import random

from tidewater.operators.aggregate import rows_below
from tidewater.operators.graph import linked_groups


def test_groups_of_chains_stars_and_rings(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(301, 302), (302, 303), (303, 301), (400, 400)]
    links += [tuple(draw.sample(range(500, 560), 2)) for _ in range(40)]
    group = {v: {v} for link in links for v in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for v in group[b]:
                group[v] = group[a]
    got = {r.vertex: r.leader for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {v: min(g) for v, g in group.items()}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_rows_below_counts_all_smaller_rows(spark):
    draw = random.Random(8)
    values = [draw.choice([None, 1.5, draw.random() * 1000]) for _ in range(2000)]
    got = {r.v: (r.below, r.known) for r in rows_below(spark.createDataFrame([(v,) for v in values], "v double"), "v", blocks=16).collect()}
    known = [v for v in values if v is not None]
    assert got == {v: (sum(o < v for o in known), len(known)) for v in known}
    assert rows_below(spark.createDataFrame([(None,)], "v double"), "v").isEmpty()
