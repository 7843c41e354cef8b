"""Reports without a single SQL form, checked against brute-force computations over
the same tables (pandas on the small scale) or against the properties they promise."""

import math
import os

import pandas as pd
import pytest

from tidewater.plans import cards, orders


def _frame(table_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(table_dir, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_dir(request):
    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_approx_quantiles_within_rank_bound(spark, table_dir):
    txns = _frame(table_dir, "card_txns").drop_duplicates("txn_id")
    values = sorted(txns["amount"].dropna().tolist())
    n = len(values)
    got = {r["p"]: r["value"] for r in cards.card_amount_quantiles_approx(spark, table_dir).collect()}
    assert sorted(got) == sorted(cards.PERCENTILES)
    for p, v in got.items():
        assert v in values
        # Positions (1-based) that hold v; any of them may stand for its rank.
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (p, v, lo, hi, target)


def test_priority_year_pivot_matches_pandas(spark, table_dir):
    o = _frame(table_dir, "orders")
    o["year"] = pd.to_datetime(o["o_orderdate"]).dt.year
    got = {r["o_orderpriority"]: r.asDict() for r in orders.priority_year_stats_pivot(spark, table_dir).collect()}
    want_groups = o.groupby("o_orderpriority", dropna=False)
    assert len(got) == want_groups.ngroups
    years = sorted(o["year"].dropna().astype(int).unique())
    for prio, rows in want_groups:
        key = None if (isinstance(prio, float) and math.isnan(prio)) else prio
        row = got[key]
        for y in years:
            prices = rows.loc[rows["year"] == y, "o_totalprice"].dropna()
            mean = round(prices.mean(), 2) if len(prices) else None
            sd = round(prices.std(ddof=1), 2) if len(prices) > 1 else None
            for name, want in ((f"y{y}_mean", mean), (f"y{y}_stddev", sd)):
                have = row[name]
                if want is None or (isinstance(want, float) and math.isnan(want)):
                    assert have is None or math.isnan(have), (prio, name, have)
                else:
                    assert have == pytest.approx(want, abs=0.011), (prio, name, have, want)


def test_tasks_for_product_pairs_follow_the_number_of_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 100)
    lines = [(i // 4, i % 4 + i // 400) for i in range(2000)]
    spark.createDataFrame(lines, "l_orderkey long, l_partkey long").write.parquet(f"{tmp_path}/lineitem.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    used = []
    sized = orders.session_for_rows
    monkeypatch.setattr(orders, "session_for_rows", lambda *a: used.append(sized(*a)) or used[-1])
    pairs = {(r.part_a, r.part_b): (r.baskets_both, r.baskets_a, r.baskets_b, r.lift) for r in orders.products_bought_together(spark, str(tmp_path)).collect()}
    assert used[0].conf.get("spark.sql.shuffle.partitions") == "20" and spark.conf.get("spark.sql.shuffle.partitions") == before
    assert pairs[0, 1] == (100, 100, 200, 2.5) and pairs[3, 4] == (300, 400, 400, 300 * 500 / 160000) and len(pairs) == 18
