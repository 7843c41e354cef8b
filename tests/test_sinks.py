"""Sinks: what a job writes reads back as the plan's rows, in the promised layout, and
existing output is never replaced."""

import os

import pytest
from pyspark.sql.utils import AnalysisException
from tidewater.plans import courses, trades
from tidewater.session import fresh_dir
from tidewater.sources.tables import load


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reports_written_once(spark, sf001):
    root = fresh_dir(spark, "sink-test")
    for name, report in {"engagement": courses.course_engagement, "views": courses.course_views_dedup, "minutes": trades.trade_window_report}.items():
        rows = report(spark, sf001, f"{root}/{name}")
        assert rows.count() > 0 and _same(spark.read.parquet(f"{root}/{name}"), rows)
        with pytest.raises(AnalysisException):
            report(spark, sf001, f"{root}/{name}")


def test_report_lines_keep_field_positions(spark):
    import datetime as dt

    row = [("S", dt.datetime(2025, 1, 2, 3, 4, 5), None, 1.5, 12.345, 7, None, None)]
    schema = (
        "symbol string, window_start timestamp, max_price double, min_price double, "
        "price_change_pct double, max_volume bigint, min_volume bigint, volume_change_pct double"
    )
    line = trades.report_lines(spark.createDataFrame(row, schema)).first().line
    assert line == "S, 2025-01-02 03:04:05, , 1.5, 12.35, 7, , "


def test_trade_report_text_export_follows_report(spark, sf001):
    root = fresh_dir(spark, "report-export-test")
    lines = trades.trade_report_export(spark, sf001, root)
    report = trades.trade_window_report(spark, sf001)
    assert lines.count() == report.count()
    assert _same(lines, trades.report_lines(report))
    assert len([f for f in os.listdir(f"{root}/text") if f.startswith("part-")]) == 1


def test_report_lines_are_formatted_before_one_task_writes_them(spark, sf001, monkeypatch):
    staged = []
    monkeypatch.setattr(trades, "stage", lambda df, label, stage=trades.stage: staged.append(stage(df, label)) or staged[-1])
    lines = trades.trade_report_export(spark, sf001)
    assert [df.columns for df in staged] == [["line"]] and _same(staged[0], lines)
