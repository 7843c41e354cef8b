"""Declared schemas of the business tables.

Jobs read with these schemas instead of inferring them, so a column that changes type
upstream fails loudly at the scan and the scan can prune columns and push filters.
"""

from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # course viewing
    "chapter_views": _struct(("view_id", _L), ("user_id", _L), ("chapter_id", _L), ("viewed_at", _TS), ("seconds_watched", _I)),
    "chapters": _struct(("chapter_id", _L), ("course_id", _L)),
    "course_titles": _struct(("course_id", _L), ("title", _S)),
    "subscribers": _struct(
        ("user_id", _L), ("is_cancelled", _B), ("payment_method", _S), ("country", _S),
        ("rebill_period_months", _I), ("first_sub", _I), ("age", _I), ("all_time_views", _I),
        ("last_month_views", _I), ("chapter_access_count", _I), ("seconds_watched", _L),
        ("payments_made", _I), ("next_month_views", _I),
    ),
    # card payments
    "card_txns": _struct(("txn_id", _S), ("ts", _TS), ("city", _S), ("customer_id", _S), ("account", _S), ("card", _S), ("amount", _I)),
    "flagged_customers": _struct(("customer_id", _S), ("account", _S)),
    "lost_cards": _struct(("card", _S), ("reported_at", _TS), ("holder_name", _S), ("status", _S)),
    "customer_master": _struct(("cust_id", _S), ("cust_name", _S), ("email", _S), ("modified_at", _TS), ("twitter_handle", _S)),
    # market
    "trade_ticks": _struct(("tick_id", _L), ("symbol", _S), ("trade_date", _S), ("trade_time", _S), ("price", _D), ("volume", _I)),
    # social and logs
    "post_json": _struct(("post_id", _L), ("body", _S)),
    "access_lines": _struct(("source_file", _S), ("line_no", _L), ("line", _S), ("retry_count", _I)),
    "activity_log": _struct(("log_id", _L), ("logged_at", _S), ("level", _S), ("user_email", _S), ("activity", _S)),
    "reviews": _struct(("p_partkey", _L), ("rating", _I)),
    # order-processing star schema
    "region": _struct(("r_regionkey", _I), ("r_name", _S)),
    "nation": _struct(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _struct(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D), ("c_mktsegment", _S)),
    "supplier": _struct(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _D)),
    "part": _struct(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I), ("p_retailprice", _D)),
    "orders": _struct(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D), ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _struct(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I), ("l_quantity", _D),
        ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS),
    ),
    "documents": _struct(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "embeddings": _struct(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
}
