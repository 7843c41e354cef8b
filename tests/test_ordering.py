"""Row order of the reports whose order is part of the result."""

from tidewater.plans import cards, courses, documents, orders


def _keys(rows, *cols):
    return [tuple(r[c] for c in cols) for r in rows]


def test_engagement_highest_first(spark, sf001):
    scores = [r.score for r in courses.course_engagement(spark, sf001).collect()]
    assert scores == sorted(scores, reverse=True)


def test_open_orders_by_priority(spark, sf001):
    keys = [r.o_orderpriority for r in orders.open_orders_view_report(spark, sf001).collect()]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))


def test_segment_report_highest_mean_first(spark, sf001):
    means = [r.mean_price for r in orders.segment_price_report(spark, sf001).collect()]
    assert means == sorted(means, reverse=True)


def test_category_profit_smallest_first(spark, sf001):
    profits = [r.profit for r in orders.category_profit(spark, sf001).collect()]
    assert profits == sorted(profits)


def test_ranked_outputs(spark, sf001):
    top = cards.top_spending_customers(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert _keys(top, "total") == sorted(_keys(top, "total"), reverse=True)
    kw = documents.keyword_ranking(spark, sf001).collect()
    assert [r.rank for r in kw] == list(range(1, 11))
    assert [(-r.n, r.word) for r in kw] == sorted((-r.n, r.word) for r in kw)
