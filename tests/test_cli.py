"""The batch entry point writes a report as Parquet."""

from tidewater.__main__ import main, reports
from tidewater.plans import courses
from tidewater.session import fresh_dir


def test_reports_listed():
    names = reports()
    assert {"course_engagement", "card_fraud_velocity", "trade_window_report", "word_count"} <= set(names)


def test_entry_point_writes_report(spark, sf001):
    out = f"{fresh_dir(spark, 'cli-test')}/engagement"
    assert main(["course_engagement", sf001, out], spark=spark) == 0
    written = spark.read.parquet(out)
    want = courses.course_engagement(spark, sf001)
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0
