"""Card-payment analyses: feed totals, amount distribution, top spenders and the batch
fraud rules (watch lists, velocity, city changes).

The payment feed repeats some rows exactly; rows sharing a txn_id are one transaction.
Deduplication is keyed on txn_id and combined map-side. One corporate customer makes a
large share of payments, so per-customer work is either decomposable (partial
aggregation) or partitioned by (customer, 10-second window), never by customer alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.aggregate import (
    approx_quantiles,
    exact_quantiles,
    truncated_bucket,
    upper_inclusive_bands,
    zscores,
)
from tidewater.sources.tables import load

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
FRAUD_WINDOW = "10 seconds"


def transactions(txns: DataFrame, *cols: str) -> DataFrame:
    """One row per txn_id with the given columns (all when none are named).

    Copies of a transaction are identical rows, so a distinct over the projected columns
    is the same as keeping one row per txn_id — and it runs as a hash aggregate with
    map-side combine, where a keep-one-per-key aggregate over text columns would sort
    the whole feed."""
    return (txns.select("txn_id", *cols) if cols else txns).distinct()


def _txns(spark: SparkSession, table_dir: str, *cols: str) -> DataFrame:
    return transactions(load(spark, table_dir, "card_txns"), *cols)


def feed_totals(txns: DataFrame) -> DataFrame:
    """Rows, distinct transactions, sum/mean of amounts and null-amount transactions,
    from one shuffle keyed on txn_id."""
    per_txn = txns.groupBy("txn_id").agg(F.count(F.lit(1)).alias("copies"), F.first("amount").alias("amount"))
    return per_txn.agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("txns"),
        F.sum("amount").cast("long").alias("amount_sum"),
        F.avg("amount").alias("amount_mean"),
        F.count_if(F.col("amount").isNull()).cast("long").alias("nulls"),
    )


def card_feed_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_totals(load(spark, table_dir, "card_txns"))


def card_amount_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    q = exact_quantiles(_txns(spark, table_dir, "amount"), "amount", QUARTILES)
    return q.select("p", F.col("value").cast("int").alias("value"))


def card_amount_quantiles_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    q = approx_quantiles(_txns(spark, table_dir, "amount").where(F.col("amount").isNotNull()), "amount", PERCENTILES)
    return q.select("p", F.col("value").cast("int").alias("value"))


def card_amount_zscore(spark: SparkSession, table_dir: str) -> DataFrame:
    return zscores(_txns(spark, table_dir, "amount"), "amount")


def card_amount_bins(spark: SparkSession, table_dir: str) -> DataFrame:
    band = upper_inclusive_bands(F.col("amount"), [500, 1000], ["low", "medium", "high"])
    return (
        _txns(spark, table_dir, "amount")
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n_txns"))
    )


def card_amount_histogram(spark: SparkSession, table_dir: str, width: int = 1000) -> DataFrame:
    return (
        _txns(spark, table_dir, "amount")
        .groupBy(truncated_bucket(F.col("amount"), width).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_txns"))
    )


def top_spenders(txns: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total amount (refunds subtract; all-null totals
    last; ties by customer_id). Totals are partial-aggregated; the final top-k is a
    TakeOrderedAndProject over one row per customer."""
    totals = transactions(txns, "customer_id", "amount").groupBy("customer_id").agg(
        F.sum("amount").cast("long").alias("total"),
        F.count(F.lit(1)).alias("n_txns"),
    )
    top = totals.orderBy(F.desc_nulls_last("total"), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("total"), F.asc("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "total", "n_txns")


def top_spending_customers(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    return top_spenders(load(spark, table_dir, "card_txns"), k)


ALERT_COLUMNS = ["txn_id", "rule", "ts", "customer_id", "card", "amount"]


def watchlist_alerts(txns: DataFrame, flagged: DataFrame, lost: DataFrame) -> DataFrame:
    """One alert per (transaction, rule) for payments by a flagged customer and payments
    with a card reported lost (any status). The lists are de-duplicated, so repeated
    entries add nothing, and the semi joins run before the feed is de-duplicated, so
    only alerting rows are shuffled on txn_id. Works on batch and streaming feeds."""
    flagged_ids = flagged.select("customer_id").distinct()
    lost_cards = lost.select("card").distinct()
    by_customer = txns.join(flagged_ids, "customer_id", "left_semi").withColumn("rule", F.lit("flagged_customer"))
    by_card = txns.join(lost_cards, "card", "left_semi").withColumn("rule", F.lit("lost_card"))
    return by_customer.unionByName(by_card).select(*ALERT_COLUMNS).distinct()


def card_fraud_watchlists(spark: SparkSession, table_dir: str) -> DataFrame:
    return watchlist_alerts(
        load(spark, table_dir, "card_txns"),
        load(spark, table_dir, "flagged_customers"),
        load(spark, table_dir, "lost_cards"),
    )


def velocity_alerts(txns: DataFrame, window: str = FRAUD_WINDOW, limit: int = 10) -> DataFrame:
    """Customers with more than ``limit`` distinct transactions in one tumbling window."""
    counts = txns.groupBy("customer_id", F.window("ts", window).alias("w")).agg(
        F.countDistinct("txn_id").alias("n_txns")
    )
    return counts.where(F.col("n_txns") > limit).select(
        "customer_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_txns",
    )


def card_fraud_velocity(spark: SparkSession, table_dir: str) -> DataFrame:
    return velocity_alerts(load(spark, table_dir, "card_txns"))


def city_change_alerts(txns: DataFrame, window: str = FRAUD_WINDOW, min_changes: int = 2) -> DataFrame:
    """Flag the transaction of the ``min_changes``-th city change and every later one in
    the customer's window. Cities compare trimmed and case-folded; order is ts, txn_id.

    The ordered window is partitioned by (customer, window start), so even the busiest
    customer is split into 10-second slices."""
    t = transactions(txns, "ts", "city", "customer_id").withColumn("window_start", F.window("ts", window).start)
    w = Window.partitionBy("customer_id", "window_start").orderBy("ts", "txn_id")
    city = F.lower(F.trim(F.col("city")))
    prev = F.lag(city).over(w)
    changed = F.when(prev.isNotNull() & (prev != city), 1).otherwise(0)
    running = t.withColumn("_chg", changed).withColumn(
        "changes", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return running.where(F.col("changes") >= min_changes).select(
        "txn_id", "customer_id", "window_start", "ts", "city", "changes"
    )


def card_fraud_city_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    return city_change_alerts(load(spark, table_dir, "card_txns"))


_T = "(SELECT DISTINCT * FROM card_txns)"

#: Whole-feed totals in SQL.
CARD_FEED_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM card_txns) AS rows, count(*) AS txns, CAST(sum(amount) AS BIGINT) AS amount_sum,
       avg(amount) AS amount_mean, count(*) FILTER (WHERE amount IS NULL) AS nulls FROM {_T}
"""

#: Exact quartiles in SQL: smallest value with at least p·n values at or below it.
CARD_AMOUNT_QUANTILES_SQL = f"""
WITH v AS (SELECT amount FROM {_T} WHERE amount IS NOT NULL),
c AS (SELECT amount, (SELECT count(*) FROM v WHERE v.amount <= d.amount) AS cum FROM (SELECT DISTINCT amount FROM v) d),
n AS (SELECT count(*) AS n FROM v)
SELECT p, CAST(min(amount) AS INTEGER) AS value
FROM c, n, (SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS p) WHERE cum >= p * n GROUP BY p
"""

#: Standard scores in SQL.
CARD_AMOUNT_ZSCORE_SQL = f"""
WITH t AS {_T}, s AS (SELECT avg(amount) AS m, stddev_pop(amount) AS sd FROM t)
SELECT txn_id, amount, CASE WHEN amount IS NULL OR sd = 0 THEN NULL ELSE (amount - m) / sd END AS z FROM t, s
"""

#: Amount bands in SQL.
CARD_AMOUNT_BINS_SQL = f"""
SELECT CASE WHEN amount <= 500 THEN 'low' WHEN amount <= 1000 THEN 'medium' WHEN amount > 1000 THEN 'high' END AS band,
       count(*) AS n_txns FROM {_T} GROUP BY 1
"""

#: Amount histogram in SQL.
CARD_AMOUNT_HISTOGRAM_SQL = f"""
SELECT CAST(trunc(amount / 1000) * 1000 AS INTEGER) AS bucket, count(*) AS n_txns FROM {_T} GROUP BY 1
"""

#: Top spenders in SQL.
TOP_SPENDING_CUSTOMERS_SQL = f"""
WITH c AS (SELECT customer_id, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n_txns FROM {_T} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, customer_id) AS INTEGER) AS rank, customer_id, total, n_txns
FROM c ORDER BY total DESC NULLS LAST, customer_id LIMIT 10
"""

#: Watch-list alerts in SQL.
CARD_FRAUD_WATCHLISTS_SQL = f"""
SELECT txn_id, 'flagged_customer' AS rule, ts, customer_id, card, amount FROM {_T}
WHERE customer_id IN (SELECT customer_id FROM flagged_customers)
UNION ALL
SELECT txn_id, 'lost_card', ts, customer_id, card, amount FROM {_T}
WHERE card IN (SELECT card FROM lost_cards)
"""

#: Velocity alerts in SQL.
CARD_FRAUD_VELOCITY_SQL = f"""
SELECT customer_id, time_bucket(INTERVAL 10 second, ts) AS window_start,
       time_bucket(INTERVAL 10 second, ts) + INTERVAL 10 second AS window_end, count(*) AS n_txns
FROM {_T} GROUP BY 1, 2 HAVING count(*) > 10
"""

#: City-change alerts in SQL.
CARD_FRAUD_CITY_CHANGES_SQL = f"""
WITH t AS (SELECT *, time_bucket(INTERVAL 10 second, ts) AS window_start, lower(trim(city)) AS c FROM {_T}),
g AS (SELECT *, CASE WHEN lag(c) OVER w IS NOT NULL AND lag(c) OVER w <> c THEN 1 ELSE 0 END AS chg FROM t
      WINDOW w AS (PARTITION BY customer_id, window_start ORDER BY ts, txn_id)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY customer_id, window_start ORDER BY ts, txn_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS changes FROM g)
SELECT txn_id, customer_id, window_start, ts, city, CAST(changes AS INTEGER) AS changes FROM r WHERE changes >= 2
"""


def fraud_case_file(txns: DataFrame, flagged: DataFrame, lost: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer with alerts: how many under each rule, and the number and value
    of the payments that raised one or lie in a window with too many payments."""
    watch = watchlist_alerts(txns, flagged, lost).select("customer_id", "txn_id", "amount", "rule")
    windows = velocity_alerts(txns).select("customer_id", "window_start")
    payments = transactions(txns, "ts", "customer_id", "amount").withColumn("window_start", F.window("ts", FRAUD_WINDOW).start)
    fast = payments.join(windows, ["customer_id", "window_start"], "left_semi").select("customer_id", "txn_id", "amount", F.lit("in_window").alias("rule"))
    changes = city_change_alerts(txns).select("customer_id", "txn_id")
    moved = payments.join(changes, ["customer_id", "txn_id"], "left_semi").select("customer_id", "txn_id", "amount", F.lit("city_change").alias("rule"))
    suspects = watch.unionByName(fast).unionByName(moved).groupBy("customer_id", "txn_id").agg(
        F.first("amount").alias("amount"), *[F.max((F.col("rule") == r).cast("long")).alias(r) for r in ("flagged_customer", "lost_card", "city_change")]
    )
    cases = suspects.groupBy("customer_id").agg(
        F.sum("flagged_customer").alias("flagged_txns"), F.sum("lost_card").alias("lost_card_txns"), F.sum("city_change").alias("city_change_txns"),
        F.count(F.lit(1)).alias("suspect_txns"), F.sum("amount").cast("long").alias("suspect_amount"),
    )
    counts = windows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("velocity_windows"))
    names = customers.groupBy(F.col("cust_id").alias("customer_id")).agg(F.max_by("cust_name", "modified_at").alias("cust_name"))
    return cases.join(counts, "customer_id", "left").join(names, "customer_id", "left").select(
        "customer_id", "cust_name", "flagged_txns", "lost_card_txns", F.coalesce("velocity_windows", F.lit(0)).cast("long").alias("velocity_windows"),
        "city_change_txns", "suspect_txns", "suspect_amount",
    )


def card_fraud_case_file(spark: SparkSession, table_dir: str) -> DataFrame:
    return fraud_case_file(*(load(spark, table_dir, t) for t in ("card_txns", "flagged_customers", "lost_cards", "customer_master")))


#: Fraud cases per customer, from the alerts of the single rules.
CARD_FRAUD_CASE_FILE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM card_txns),
w AS ({CARD_FRAUD_WATCHLISTS_SQL}), v AS ({CARD_FRAUD_VELOCITY_SQL}), c AS ({CARD_FRAUD_CITY_CHANGES_SQL}),
s AS (SELECT customer_id, txn_id FROM w UNION SELECT customer_id, txn_id FROM c
      UNION SELECT t.customer_id, t.txn_id FROM t JOIN v ON t.customer_id = v.customer_id AND t.ts >= v.window_start AND t.ts < v.window_end),
n AS (SELECT cust_id, arg_max(cust_name, modified_at) AS cust_name FROM customer_master GROUP BY cust_id)
SELECT s.customer_id, any_value(n.cust_name) AS cust_name,
       (SELECT count(*) FROM w WHERE w.customer_id = s.customer_id AND rule = 'flagged_customer') AS flagged_txns,
       (SELECT count(*) FROM w WHERE w.customer_id = s.customer_id AND rule = 'lost_card') AS lost_card_txns,
       (SELECT count(*) FROM v WHERE v.customer_id = s.customer_id) AS velocity_windows,
       (SELECT count(*) FROM c WHERE c.customer_id = s.customer_id) AS city_change_txns,
       count(*) AS suspect_txns, CAST(sum(t.amount) AS BIGINT) AS suspect_amount
FROM s JOIN t ON s.txn_id = t.txn_id LEFT JOIN n ON n.cust_id = s.customer_id GROUP BY s.customer_id
"""
