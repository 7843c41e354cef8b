"""Course-viewing analyses: engagement scores, cleaned views, catalogue reconciliation,
audiences and per-minute watching time.

The viewing feed is the largest table and is skewed (one account holds a large share of
all views). Every aggregation here is decomposable, so Spark combines map-side before
each shuffle and the hot account never lands whole in one task. The chapter catalogue
and course titles are fixed-size dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_dir
from tidewater.sources.files import stored
from tidewater.sources.tables import load

#: Every row of the viewing feed stands for this many seconds of watching.
SECONDS_PER_VIEW = 5


def chapter_catalogue(chapters: DataFrame) -> DataFrame:
    """One row per chapter_id with its course (the catalogue repeats rows exactly)."""
    return chapters.select("chapter_id", "course_id").distinct()


def course_sizes(catalogue: DataFrame) -> DataFrame:
    return catalogue.groupBy("course_id").agg(F.count("chapter_id").alias("size"))


def user_course_shares(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per (user_id, course_id): distinct chapters viewed, course size and their ratio.

    Views of chapters missing from the catalogue are ignored; repeated views of a chapter
    count once.
    """
    catalogue = chapter_catalogue(chapters)
    seen = (
        views.select("user_id", "chapter_id")
        .join(catalogue, "chapter_id")
        .groupBy("course_id", "user_id")
        .agg(F.countDistinct("chapter_id").alias("seen"))
    )
    return seen.join(course_sizes(catalogue), "course_id").withColumn(
        "share", F.col("seen") / F.col("size")
    )


def engagement_points(share: F.Column) -> F.Column:
    """Points for one viewer of one course: >0.9 → 10, >0.5 → 4, >0.25 → 2, else 0."""
    return (
        F.when(share > 0.9, 10)
        .when(share > 0.5, 4)
        .when(share > 0.25, 2)
        .otherwise(0)
    )


def course_engagement_scores(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Engagement score per titled, viewed course, highest first.

    The score is the sum over viewers of :func:`engagement_points` of the share of the
    course's distinct chapters each viewer watched.
    """
    shares = user_course_shares(views, chapters)
    scores = shares.groupBy("course_id").agg(
        F.sum(engagement_points(F.col("share"))).cast("long").alias("score")
    )
    named = titles.select("course_id", "title")
    return (
        scores.join(named, "course_id")
        .select("course_id", "title", "score")
        .orderBy(F.desc("score"), "course_id")
    )


def course_engagement(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """Flagship report: engagement score of every titled course that has views, highest
    first. The report is stored as a table at ``out_path``, by default a new folder below
    the shared one."""
    scores = course_engagement_scores(
        load(spark, table_dir, "chapter_views"),
        load(spark, table_dir, "chapters"),
        load(spark, table_dir, "course_titles"),
    )
    return stored(scores, out_path or fresh_dir(spark, "course-engagement")).orderBy(F.desc("score"), "course_id")


def dedup_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Drop re-delivered view rows and views of unknown chapters; attach the course."""
    return (
        views.join(chapter_catalogue(chapters), "chapter_id")
        .select("view_id", "user_id", "chapter_id", "course_id", "viewed_at", "seconds_watched")
        .distinct()
    )


def course_views_dedup(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """The cleaned viewing feed, stored as a table at ``out_path`` (by default a new folder)."""
    views = dedup_views(load(spark, table_dir, "chapter_views"), load(spark, table_dir, "chapters"))
    return stored(views, out_path or fresh_dir(spark, "course-views"))


def catalogue_gaps(chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Courses with chapters but no title, and titles without chapters (full outer join)."""
    counts = chapters.groupBy("course_id").agg(F.countDistinct("chapter_id").alias("chapters"))
    joined = counts.join(titles.select("course_id", "title"), "course_id", "full_outer")
    return joined.where(F.col("chapters").isNull() | F.col("title").isNull()).select(
        "course_id", "chapters", "title"
    )


def course_catalogue_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalogue_gaps(load(spark, table_dir, "chapters"), load(spark, table_dir, "course_titles"))


def course_audiences(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course: ascending array of distinct viewers and its length.

    Viewers are de-duplicated before the group is collected, so the array holds each
    user once; the array itself is the requested output.
    """
    pairs = views.select("user_id", "chapter_id").join(chapter_catalogue(chapters), "chapter_id")
    return (
        pairs.select("course_id", "user_id")
        .distinct()
        .groupBy("course_id")
        .agg(F.sort_array(F.collect_list("user_id")).alias("viewers"))
        .withColumn("n_viewers", F.size("viewers").cast("long"))
    )


def users_per_course(spark: SparkSession, table_dir: str) -> DataFrame:
    return course_audiences(load(spark, table_dir, "chapter_views"), load(spark, table_dir, "chapters"))


def watch_seconds_per_minute(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Watching seconds per (one-minute event-time window, course); works on a batch or
    a streaming ``views`` DataFrame. Rows of unknown chapters are dropped."""
    return (
        views.select("chapter_id", "viewed_at")
        .join(chapter_catalogue(chapters), "chapter_id")
        .groupBy(F.window("viewed_at", "1 minute").alias("w"), "course_id")
        .agg((F.count(F.lit(1)) * SECONDS_PER_VIEW).cast("long").alias("seconds"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "course_id",
            "seconds",
        )
    )


def with_titles(per_minute: DataFrame, titles: DataFrame) -> DataFrame:
    named = titles.select("course_id", "title")
    return per_minute.join(named, "course_id", "left").select(
        "window_start", "window_end", "course_id", "title", "seconds"
    )


def course_watch_minutes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Batch form of the per-minute watching report (the stream form shares the plan)."""
    per_minute = watch_seconds_per_minute(load(spark, table_dir, "chapter_views"), load(spark, table_dir, "chapters"))
    return with_titles(per_minute, load(spark, table_dir, "course_titles"))


def top_courses_per_minute(per_minute: DataFrame, k: int = 50) -> DataFrame:
    """Rank courses within each minute by seconds (desc, then course_id) and keep k.

    The window is partitioned by minute, and a minute holds at most one row per course of
    the fixed catalogue, so no partition grows with the feed.
    """
    w = Window.partitionBy("window_start").orderBy(F.desc("seconds"), F.asc("course_id"))
    return (
        per_minute.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", "rank", "course_id", "seconds")
    )


def course_trending_minutes(spark: SparkSession, table_dir: str, k: int = 50) -> DataFrame:
    per_minute = watch_seconds_per_minute(load(spark, table_dir, "chapter_views"), load(spark, table_dir, "chapters"))
    return top_courses_per_minute(per_minute, k)


def course_ratings(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Implicit ratings for factorisation: 100 × share of the course's chapters watched."""
    return user_course_shares(views, chapters).select(
        "user_id", "course_id", (F.col("share") * 100.0).alias("rating")
    )


#: The engagement report in plain SQL over the raw tables (used to cross-check the plan).
COURSE_ENGAGEMENT_SQL = """
WITH cat AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
sizes AS (SELECT course_id, count(*) AS size FROM cat GROUP BY course_id),
seen AS (
  SELECT c.course_id, v.user_id, count(DISTINCT v.chapter_id) AS seen
  FROM chapter_views v JOIN cat c ON v.chapter_id = c.chapter_id
  GROUP BY c.course_id, v.user_id),
pts AS (
  SELECT s.course_id,
         CASE WHEN s.seen / z.size > 0.9 THEN 10 WHEN s.seen / z.size > 0.5 THEN 4
              WHEN s.seen / z.size > 0.25 THEN 2 ELSE 0 END AS points
  FROM seen s JOIN sizes z ON s.course_id = z.course_id)
SELECT p.course_id, t.title, CAST(sum(points) AS BIGINT) AS score
FROM pts p JOIN course_titles t ON p.course_id = t.course_id
GROUP BY p.course_id, t.title
"""

#: Cleaned viewing feed in SQL.
COURSE_VIEWS_DEDUP_SQL = """
SELECT DISTINCT v.view_id, v.user_id, v.chapter_id, c.course_id, v.viewed_at, v.seconds_watched
FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c
  ON v.chapter_id = c.chapter_id
"""

#: Catalogue reconciliation in SQL.
COURSE_CATALOGUE_GAPS_SQL = """
SELECT coalesce(c.course_id, t.course_id) AS course_id, c.chapters, t.title
FROM (SELECT course_id, count(DISTINCT chapter_id) AS chapters FROM chapters GROUP BY course_id) c
FULL OUTER JOIN course_titles t ON c.course_id = t.course_id
WHERE c.course_id IS NULL OR t.course_id IS NULL
"""

#: Audience lists in SQL.
USERS_PER_COURSE_SQL = """
WITH p AS (
  SELECT DISTINCT c.course_id, v.user_id FROM chapter_views v
  JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c ON v.chapter_id = c.chapter_id)
SELECT course_id, list_sort(list(user_id)) AS viewers, CAST(count(*) AS BIGINT) AS n_viewers
FROM p GROUP BY course_id
"""

#: Per-minute watching seconds in SQL.
COURSE_WATCH_MINUTES_SQL = """
WITH m AS (
  SELECT time_bucket(INTERVAL 1 minute, v.viewed_at) AS window_start, c.course_id, count(*) * 5 AS seconds
  FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c
    ON v.chapter_id = c.chapter_id
  GROUP BY 1, 2)
SELECT m.window_start, m.window_start + INTERVAL 1 minute AS window_end, m.course_id, t.title,
       CAST(m.seconds AS BIGINT) AS seconds
FROM m LEFT JOIN course_titles t ON m.course_id = t.course_id
"""

#: Per-minute top 50 in SQL.
COURSE_TRENDING_MINUTES_SQL = """
WITH m AS (
  SELECT time_bucket(INTERVAL 1 minute, v.viewed_at) AS window_start, c.course_id, count(*) * 5 AS seconds
  FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c
    ON v.chapter_id = c.chapter_id
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY seconds DESC, course_id) AS rank FROM m)
SELECT window_start, CAST(rank AS INTEGER) AS rank, course_id, CAST(seconds AS BIGINT) AS seconds
FROM r WHERE rank <= 50
"""


def viewer_cohorts(views: DataFrame) -> DataFrame:
    """Viewers by the week of their first view, and how many of them watch in each later week.

    Weeks start on Monday (UTC). The feed is reduced to one row per viewer and week before
    anything is compared, so the busiest account counts as little as any other."""
    weeks = views.select("user_id", F.to_date(F.date_trunc("week", "viewed_at")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    active = weeks.withColumn("cohort_week", first).groupBy(
        "cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count("*").alias("viewers"))
    size = F.first("viewers").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return active.withColumn("cohort_size", size).withColumn("share", F.col("viewers") / F.col("cohort_size"))


def viewer_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    return viewer_cohorts(load(spark, table_dir, "chapter_views"))


#: Viewers of each starting week who still watch in later weeks, in SQL.
VIEWER_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', viewed_at) AS DATE) AS week FROM chapter_views),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS viewers, cohort_size,
       count(*) / cohort_size AS share
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
