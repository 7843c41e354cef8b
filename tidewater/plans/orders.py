"""Order-processing analyses over the customer/orders/lineitem/part star schema:
outer joins, products and lists per group, grouping sets, pivots, monthly revenue,
chained views, bounded iteration and least-squares pricing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregate import rows_below
from tidewater.operators.iterate import iterate_until
from tidewater.operators.relational import starts_with_join
from tidewater.session import fresh_dir, session_for_rows
from tidewater.sources.files import stored
from tidewater.sources.tables import load

URGENT = "1-URGENT"
HOUSEHOLD = "HOUSEHOLD"

#: Words matched against the start of part names (each followed by one space).
PART_NAME_WORDS = ["small", "red", "blue", "large", "red widget"]


def customer_orders_right_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Urgent orders with their customer's name, keeping orders of unknown customers."""
    customers = load(spark, table_dir, "customer").select("c_custkey", "c_name")
    urgent = load(spark, table_dir, "orders").where(F.col("o_orderpriority") == URGENT)
    joined = customers.join(urgent, customers.c_custkey == urgent.o_custkey, "right")
    return joined.select("o_orderkey", "o_custkey", "c_name")


def customer_orders_full_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Household customers and urgent orders, unmatched rows of both sides kept; the key
    comes from whichever side exists."""
    customers = load(spark, table_dir, "customer").where(F.col("c_mktsegment") == HOUSEHOLD).select("c_custkey", "c_name")
    urgent = load(spark, table_dir, "orders").where(F.col("o_orderpriority") == URGENT).select("o_orderkey", "o_custkey")
    joined = customers.join(urgent, customers.c_custkey == urgent.o_custkey, "full_outer")
    return joined.select(F.coalesce("c_custkey", "o_custkey").alias("custkey"), "c_name", "o_orderkey")


def order_linenumber_product(spark: SparkSession, table_dir: str) -> DataFrame:
    lines = load(spark, table_dir, "lineitem")
    return lines.groupBy("l_orderkey").agg(F.product("l_linenumber").cast("double").alias("product"))


def nations_per_region(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each region's nation names, sorted and joined with ', ', and their count."""
    regions = load(spark, table_dir, "region")
    nations = load(spark, table_dir, "nation")
    joined = nations.join(regions, nations.n_regionkey == regions.r_regionkey)
    return joined.groupBy("r_regionkey", "r_name").agg(
        F.array_join(F.sort_array(F.collect_list("n_name")), ", ").alias("nations"),
        F.count(F.lit(1)).alias("n_nations"),
    ).select("r_name", "nations", "n_nations")


def suppliers_per_nation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each nation with its supplier keys in ascending order and their count. Keys are
    collected after the join, per nation; the list is the requested output."""
    nations = load(spark, table_dir, "nation").select("n_nationkey", "n_name")
    suppliers = load(spark, table_dir, "supplier").select("s_suppkey", "s_nationkey")
    joined = suppliers.join(nations, suppliers.s_nationkey == nations.n_nationkey)
    return joined.groupBy("n_nationkey", "n_name").agg(
        F.sort_array(F.collect_list("s_suppkey")).alias("suppliers"),
        F.count(F.lit(1)).alias("n_suppliers"),
    )


def order_status_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts per status and the grand total from one aggregation (grouping sets)."""
    orders = load(spark, table_dir, "orders")
    return orders.rollup("o_orderstatus").agg(
        (F.grouping("o_orderstatus") == 1).alias("is_total"), F.count(F.lit(1)).alias("orders")
    ).select("o_orderstatus", "is_total", "orders")


def priority_year_stats_pivot(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per priority; per order year found, the mean and sample deviation of the
    order price, rounded to two decimals (columns ``y<year>_mean``, ``y<year>_stddev``).

    The year list is discovered first (a small distinct job) and then fixed, so the
    pivot itself is a single aggregation."""
    orders = load(spark, table_dir, "orders").withColumn("year", F.year("o_orderdate"))
    years = sorted(r[0] for r in orders.where(F.col("year").isNotNull()).select("year").distinct().collect())
    pivot = orders.groupBy("o_orderpriority").pivot("year", years).agg(
        F.round(F.avg("o_totalprice"), 2).alias("mean"),
        F.round(F.stddev_samp("o_totalprice"), 2).alias("stddev"),
    )
    renamed = [F.col("o_orderpriority")]
    for y in years:
        renamed += [F.col(f"{y}_mean").alias(f"y{y}_mean"), F.col(f"{y}_stddev").alias(f"y{y}_stddev")]
    return pivot.select(*renamed)


def segment_price_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per brand: mean whole-unit retail price, largest size and part count."""
    parts = load(spark, table_dir, "part")
    return (
        parts.groupBy("p_brand")
        .agg(
            F.avg(F.col("p_retailprice").cast("long")).alias("mean_price"),
            F.max("p_size").alias("max_size"),
            F.count(F.lit(1)).alias("parts"),
        )
        .orderBy(F.desc("mean_price"), "p_brand")
    )


def category_profit(spark: SparkSession, table_dir: str, brand: str = "Brand#2") -> DataFrame:
    """Monthly revenue (price × (1 − discount)) of one brand, smallest month first.

    The brand filter is pushed into the part scan and joined to lineitem first, which
    cuts lineitem down before the large lineitem–orders join."""
    parts = load(spark, table_dir, "part").where(F.col("p_brand") == brand).select("p_partkey")
    lines = load(spark, table_dir, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount")
    orders = load(spark, table_dir, "orders").where(F.col("o_orderdate").isNotNull()).select("o_orderkey", "o_orderdate")
    kept = lines.join(parts, lines.l_partkey == parts.p_partkey, "left_semi")
    joined = kept.join(orders, kept.l_orderkey == orders.o_orderkey)
    return (
        joined.groupBy(F.date_format("o_orderdate", "yyyy-MM").alias("month"))
        .agg(F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("profit"))
        .orderBy("profit")
    )


def size_step_iteration(spark: SparkSession, table_dir: str, target: int = 10, max_rounds: int = 100) -> DataFrame:
    """Rounds of +1 needed for each part size to reach ``target``; null for sizes that
    never arrive (above the target, null, or beyond the round bound)."""
    parts = load(spark, table_dir, "part").select("p_partkey", F.col("p_size").alias("start"))
    out = iterate_until(
        parts,
        "start",
        step=lambda v: v + 1,
        done=lambda v: v == target,
        hopeless=lambda v: v > target,
        max_rounds=max_rounds,
    )
    return out.select("p_partkey", "start", F.col("steps").cast("int"))


def open_orders_view_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report over chained named views: open orders, then counts, truncated price totals
    and first order date per priority. View names are unique per call."""
    tag = uuid.uuid4().hex[:8]
    open_view, report_view = f"open_orders_{tag}", f"open_order_report_{tag}"
    load(spark, table_dir, "orders").where(F.col("o_orderstatus") == "O").createOrReplaceTempView(open_view)
    spark.sql(
        f"""SELECT o_orderpriority, count(*) AS n_orders,
                   CAST(sum(o_totalprice) AS BIGINT) AS total_price, min(o_orderdate) AS first_date
            FROM {open_view} GROUP BY o_orderpriority"""
    ).createOrReplaceTempView(report_view)
    return spark.sql(f"SELECT * FROM {report_view} ORDER BY o_orderpriority")


def part_name_word_join(spark: SparkSession, table_dir: str) -> DataFrame:
    parts = load(spark, table_dir, "part").select("p_partkey", "p_name")
    return starts_with_join(parts, "p_name", PART_NAME_WORDS).select("p_partkey", "word")


def sales_summary(items: DataFrame, sales: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """One row per item: number and value of its sales and mean review rating; null
    where an item has no sales or no reviews. Each side is aggregated per item before
    the left joins."""
    per_item = sales.groupBy(F.col("l_partkey").alias("p_partkey")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("l_extendedprice").alias("sales_value")
    )
    out = items.select("p_partkey", "p_name").join(per_item, "p_partkey", "left")
    if reviews is None:
        return out.withColumn("mean_rating", F.lit(None).cast("double"))
    ratings = reviews.groupBy("p_partkey").agg(F.avg("rating").alias("mean_rating"))
    return out.join(ratings, "p_partkey", "left")


def book_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sales summary with parts as the titles sold and lineitem as their sales."""
    return sales_summary(load(spark, table_dir, "part"), load(spark, table_dir, "lineitem"), load(spark, table_dir, "reviews"))


#: Whether an order counts as fulfilled; urgent ones must be finished.
ORDER_PASSES = """
CREATE OR REPLACE TEMPORARY FUNCTION order_passes(status STRING, priority STRING) RETURNS BOOLEAN
RETURN CASE WHEN status IS NULL OR priority IS NULL THEN NULL
            WHEN priority = '1-URGENT' THEN status = 'F' ELSE status IN ('F', 'P') END
"""


def order_fulfilment_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every order with the result of the rule, which SQL can call by name."""
    spark.sql(ORDER_PASSES)
    orders = load(spark, table_dir, "orders")
    return orders.selectExpr("o_orderkey", "o_orderpriority", "o_orderstatus", "order_passes(o_orderstatus, o_orderpriority) AS passed")


ORDER_FULFILMENT_CHECK_SQL = """
SELECT o_orderkey, o_orderpriority, o_orderstatus,
       CASE WHEN o_orderstatus IS NULL OR o_orderpriority IS NULL THEN NULL
            ELSE o_orderstatus = 'F' OR (o_orderstatus = 'P' AND o_orderpriority <> '1-URGENT') END AS passed
FROM orders
"""


def customer_product_purchases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Purchases of each customer per product name. Lines are first added up per order and
    part, so the joins carry one row for each."""
    lines = load(spark, table_dir, "lineitem").groupBy("l_orderkey", "l_partkey").agg(
        F.count(F.lit(1)).alias("n"), F.max("l_extendedprice").alias("most"), F.sum("l_extendedprice").alias("spent")
    )
    orders = load(spark, table_dir, "orders").select("o_orderkey", "o_custkey")
    customers, parts = load(spark, table_dir, "customer").select("c_custkey", "c_name"), load(spark, table_dir, "part").select("p_partkey", "p_name")
    bought = (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
    )
    return bought.groupBy("c_custkey", "c_name", "p_name").agg(
        F.sum("n").alias("number_of_purchases"), F.max("most").alias("most_exp_purchase"), F.sum("spent").alias("total_spent")
    )


CUSTOMER_PRODUCT_PURCHASES_SQL = """
SELECT c_custkey, c_name, p_name, count(*) AS number_of_purchases, max(l_extendedprice) AS most_exp_purchase, sum(l_extendedprice) AS total_spent
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey JOIN part ON l_partkey = p_partkey
GROUP BY c_custkey, c_name, p_name
"""

#: Right join of urgent orders to customers, in SQL.
CUSTOMER_ORDERS_RIGHT_JOIN_SQL = """
SELECT o.o_orderkey, o.o_custkey, c.c_name FROM customer c
RIGHT JOIN (SELECT * FROM orders WHERE o_orderpriority = '1-URGENT') o ON c.c_custkey = o.o_custkey
"""

#: Full join of household customers and urgent orders, in SQL.
CUSTOMER_ORDERS_FULL_JOIN_SQL = """
SELECT coalesce(c.c_custkey, o.o_custkey) AS custkey, c.c_name, o.o_orderkey
FROM (SELECT * FROM customer WHERE c_mktsegment = 'HOUSEHOLD') c
FULL JOIN (SELECT * FROM orders WHERE o_orderpriority = '1-URGENT') o ON c.c_custkey = o.o_custkey
"""

#: Line-number products, in SQL.
ORDER_LINENUMBER_PRODUCT_SQL = """
SELECT l_orderkey, CAST(product(l_linenumber) AS DOUBLE) AS product FROM lineitem GROUP BY 1
"""

#: Nations per region, in SQL.
NATIONS_PER_REGION_SQL = """
SELECT r_name, string_agg(n_name, ', ' ORDER BY n_name) AS nations, count(*) AS n_nations
FROM nation JOIN region ON n_regionkey = r_regionkey GROUP BY r_regionkey, r_name
"""

#: Suppliers per nation, in SQL.
SUPPLIERS_PER_NATION_SQL = """
SELECT n_nationkey, n_name, list_sort(list(s_suppkey)) AS suppliers, count(*) AS n_suppliers
FROM supplier JOIN nation ON s_nationkey = n_nationkey GROUP BY 1, 2
"""

#: Status totals, in SQL.
ORDER_STATUS_TOTALS_SQL = """
SELECT o_orderstatus, false AS is_total, count(*) AS orders FROM orders GROUP BY 1
UNION ALL SELECT NULL, true, count(*) FROM orders
"""

#: Brand price report, in SQL.
SEGMENT_PRICE_REPORT_SQL = """
SELECT p_brand, avg(trunc(p_retailprice)) AS mean_price, max(p_size) AS max_size, count(*) AS parts FROM part GROUP BY 1
"""

#: Monthly revenue of Brand#2, in SQL.
CATEGORY_PROFIT_SQL = """
SELECT strftime(o_orderdate, '%Y-%m') AS month, sum(l_extendedprice * (1 - l_discount)) AS profit
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
WHERE p_brand = 'Brand#2' AND o_orderdate IS NOT NULL GROUP BY 1
"""

#: Steps to reach 10, in SQL (closed form of the iteration).
SIZE_STEP_ITERATION_SQL = """
SELECT p_partkey, p_size AS start, CASE WHEN p_size <= 10 AND 10 - p_size <= 100 THEN 10 - p_size END AS steps FROM part
"""

#: Open-order report, in SQL.
OPEN_ORDERS_VIEW_REPORT_SQL = """
SELECT o_orderpriority, count(*) AS n_orders, CAST(trunc(sum(o_totalprice)) AS BIGINT) AS total_price,
       min(o_orderdate) AS first_date
FROM orders WHERE o_orderstatus = 'O' GROUP BY 1
"""

#: Part-name word matches, in SQL.
PART_NAME_WORD_JOIN_SQL = """
WITH w AS (SELECT unnest(['small', 'red', 'blue', 'large', 'red widget']) AS word),
m AS (SELECT p_partkey, word FROM part JOIN w ON starts_with(p_name, word || ' '))
SELECT * FROM m UNION ALL SELECT p_partkey, NULL FROM part WHERE p_partkey NOT IN (SELECT p_partkey FROM m)
"""

#: Sales count and value per part, null where a part has no sales, in SQL.
BOOK_SUMMARY_SQL = """
SELECT p.p_partkey, p.p_name, s.sales, s.sales_value, r.mean_rating
FROM part p
LEFT JOIN (SELECT p_partkey, avg(rating) AS mean_rating FROM reviews GROUP BY p_partkey) r ON p.p_partkey = r.p_partkey
LEFT JOIN (SELECT l_partkey, count(*) AS sales, sum(l_extendedprice) AS sales_value
           FROM lineitem GROUP BY l_partkey) s ON p.p_partkey = s.l_partkey
"""


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Customers with their latest order, number of orders and money spent, each scored from 1
    to 5 by the share of customers that have less. Equal values share a score."""
    customers = orders.where(F.col("o_custkey").isNotNull()).groupBy("o_custkey").agg(
        F.max("o_orderdate").alias("last_order"), F.count("*").alias("n_orders"), F.round(F.sum("o_totalprice"), 2).alias("spent")
    )
    scored = customers
    for value, score in (("last_order", "recency_score"), ("n_orders", "frequency_score"), ("spent", "value_score")):
        fifth = F.floor(5 * F.col("below") / F.col("known")).cast("int") + 1
        scored = scored.join(rows_below(customers, value).select(value, fifth.alias(score)), value, "left")
    return scored.select(*customers.columns, "recency_score", "frequency_score", "value_score")


def customer_rfm_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return rfm_scores(load(spark, table_dir, "orders"))


#: Order lines whose pairs one task makes and counts.
LINES_PER_TASK = 500_000


def basket_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the orders that hold both and either, and how
    much more often than chance they meet (lift). Repeated lines of a product count once."""
    baskets = lines.select("l_orderkey", "l_partkey").where(F.col("l_partkey").isNotNull()).distinct()
    # Each product brings its number of baskets along: there are far more pairs than products to join it to.
    counted = baskets.join(baskets.groupBy("l_partkey").agg(F.count("*").alias("n")), "l_partkey")
    first = counted.select("l_orderkey", F.col("l_partkey").alias("part_a"), F.col("n").alias("baskets_a"))
    second = counted.select("l_orderkey", F.col("l_partkey").alias("part_b"), F.col("n").alias("baskets_b"))
    pairs = first.join(second, "l_orderkey").where("part_a < part_b").groupBy("part_a", "part_b")
    both = pairs.agg(F.count("*").alias("baskets_both"), F.max("baskets_a").alias("baskets_a"), F.max("baskets_b").alias("baskets_b"))
    n = baskets.agg(F.count_distinct("l_orderkey")).scalar()
    lift = F.col("baskets_both") * n / (F.col("baskets_a") * F.col("baskets_b"))
    return both.select("part_a", "part_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """The pairs, stored as a table at ``out_path`` (by default a new folder)."""
    side = session_for_rows(spark, load(spark, table_dir, "lineitem").count(), LINES_PER_TASK)
    pairs = stored(basket_pairs(load(side, table_dir, "lineitem")), path := out_path or fresh_dir(spark, "product-pairs"))
    return spark.read.schema(pairs.schema).parquet(path)


#: Customers scored on recency, frequency and value of their orders, in SQL.
CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (SELECT o_custkey, max(o_orderdate) AS last_order, count(*) AS n_orders, round(sum(o_totalprice), 2) AS spent
           FROM orders WHERE o_custkey IS NOT NULL GROUP BY 1)
SELECT *,
  CASE WHEN last_order IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY last_order NULLS LAST) - 1) // count(last_order) OVER () AS INTEGER) END,
  CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER),
  CASE WHEN spent IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY spent NULLS LAST) - 1) // count(spent) OVER () AS INTEGER) END
FROM c
"""

#: Pairs of products in the same orders, with their lift, in SQL.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
s AS (SELECT l_partkey, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.l_partkey AS part_a, y.l_partkey AS part_b, count(*) AS n
      FROM b x JOIN b y ON x.l_orderkey = y.l_orderkey AND x.l_partkey < y.l_partkey GROUP BY ALL)
SELECT part_a, part_b, p.n, sa.n, sb.n, p.n * (SELECT count(DISTINCT l_orderkey) FROM b) / (sa.n * sb.n)
FROM p JOIN s sa ON sa.l_partkey = part_a JOIN s sb ON sb.l_partkey = part_b
"""
