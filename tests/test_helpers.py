"""Helpers for ids, splits and sessions."""


def test_child_session_keeps_settings_and_own_views(spark):
    from tidewater.session import child_session

    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        side = child_session(spark)
        assert side.conf.get(key) == "7"
        assert side.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
        side.range(3).createOrReplaceTempView("child_only_view")
        assert not spark.catalog.tableExists("child_only_view")
        assert side.sparkContext is spark.sparkContext
    finally:
        spark.conf.set(key, before)
