"""Records of the post and web log feeds that cannot be loaded, gathered for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.access_log import parse_access_lines
from tidewater.functions.posts import is_json_object
from tidewater.plans.logs import ACCESS_LOG_RECORDS_SQL
from tidewater.plans.posts import POST_JSON_TO_TABLE_SQL, json_to_table
from tidewater.session import fresh_dir
from tidewater.sources.files import stored
from tidewater.sources.tables import load


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Posts that are not one whole JSON object, or lack a column of the post table."""
    reason = F.when(~is_json_object(F.col("body")), "invalid_json").when(~F.col("accepted"), "missing_field")
    checked = json_to_table(posts, keep=["body"]).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return checked.select(F.lit("posts").alias("feed"), F.col("post_id").cast("string").alias("record_id"), "reason", F.col("body").alias("record"))


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Web log lines whose status cannot be read. A missing size alone is no fault."""
    parsed = parse_access_lines(lines, keep=("source_file", "line_no", "line")).where(F.col("status").isNull())
    place = F.concat_ws(":", "source_file", "line_no")
    return parsed.select(F.lit("web_log").alias("feed"), place.alias("record_id"), F.lit("unreadable_line").alias("reason"), F.col("line").alias("record"))


def rejected_records(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """Rejected records of both feeds as received, once each however often they were delivered,
    stored in a folder per feed (below ``out_path``, by default a new folder)."""
    posts = rejected_posts(load(spark, table_dir, "post_json").select("post_id", "body"))
    lines = unreadable_lines(load(spark, table_dir, "access_lines").select("source_file", "line_no", "line"))
    # Only the few rejected rows are compared to find copies.
    return stored(posts.unionByName(lines).distinct(), out_path or fresh_dir(spark, "rejected"), "feed")


#: Rejected posts and web log lines with their reasons, in SQL.
REJECTED_RECORDS_SQL = f"""
WITH judged AS (SELECT p.post_id, p.body, accepted,
                       CASE WHEN json_valid(p.body) THEN json_type(p.body) = 'OBJECT' ELSE false END AS whole
                FROM post_json p JOIN ({POST_JSON_TO_TABLE_SQL}) t ON p.post_id = t.post_id)
SELECT DISTINCT 'posts' AS feed, CAST(post_id AS VARCHAR) AS record_id,
       CASE WHEN whole THEN 'missing_field' ELSE 'invalid_json' END AS reason, body AS record
FROM judged WHERE NOT (whole AND accepted)
UNION ALL
SELECT DISTINCT 'web_log', source_file || ':' || line_no, 'unreadable_line', line
FROM access_lines JOIN ({ACCESS_LOG_RECORDS_SQL}) r USING (source_file, line_no) WHERE r.status IS NULL
"""
