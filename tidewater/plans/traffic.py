"""Queries and jobs over hourly page-traffic dumps (``pagecount_lines``:
``file_name, line``): parsing, quarantine, time-of-day profiles, rankings and
the featurization job that feeds profile clustering.

A page is ``(project, title)``.  Profile entry h is the mean views over the
page's lines whose dump hour (from the file name, UTC) is h; repeated lines
count again and the divisor is the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ordering import top_ranked
from tidewater.functions.time import utc_day
from tidewater.operators import clustering, profiles, ranking
from tidewater.operators.stats import summary_stats, sum_by_key
from tidewater.plans.common import read_line_table, table
from tidewater.session import checkpoint_root, read_if_present, scratch_path, table_path
from tidewater.sources import keyed_vectors, pagecounts
from tidewater.sources.lines import write_mode

HOURS = 24
TOP_N = 10
# Profile clustering from the first K pages, stopping at a mean squared move of 0.90.
CLUSTERS = 100
PROFILE_TOLERANCE = 0.90
DAILY_SCHEMA = "project string, title string, views bigint, bytes bigint, hours int, day date"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "pagecount_lines")


def _valid(lines: DataFrame) -> DataFrame:
    return pagecounts.load_pagecounts(lines)


def hourly_profiles(valid: DataFrame, slots: int = HOURS) -> DataFrame:
    """``(project, title, features)``: per page, mean views in each slot of the day."""
    slotted = valid.withColumn("slot", profiles.hour_slot("hour", slots))
    return profiles.bucket_profile(slotted, ["project", "title"], "slot", "views", slots)


def parse_pagecounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, ts, project, title, views, bytes)`` for every valid line."""
    return _valid(_lines(spark, base_dir)).drop("hour")


def pagecounts_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid dump lines ``(file_name, line)``, also written to a quarantine folder."""
    folder = scratch_path(spark, "pagecounts-quarantine")
    pagecounts.pagecount_rejects(_lines(spark, base_dir)).select("file_name", "line").write.parquet(folder)
    return spark.read.parquet(folder)


def hourly_profiles_24(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(project, title, features)`` with 24 hourly mean views, 0.0 for hours without lines."""
    return hourly_profiles(_valid(_lines(spark, base_dir)))


def project_profiles_2slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(project, features)``: mean views in hours 0-11 and 12-23 per project."""
    valid = _valid(_lines(spark, base_dir)).withColumn("slot", profiles.hour_slot("hour", 2))
    return profiles.bucket_profile(valid, ["project"], "slot", "views", 2)


def complete_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly profiles with views in every hour of the day."""
    return profiles.complete_profiles(hourly_profiles_24(spark, base_dir))


def normalized_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete hourly profiles divided by their sum."""
    return profiles.normalize_profiles(complete_profiles(spark, base_dir))


def featurization_stages(lines: DataFrame, slots: int = HOURS) -> DataFrame:
    """``(stage, n)`` for lines, valid, invalid, pages and complete pages.

    One aggregation by page, in which invalid lines form one group with a null
    page, serves every stage.
    """
    parsed = pagecounts.parse_pagecounts(lines)
    slot = profiles.hour_slot("hour", slots)
    means = [F.avg(F.when(slot == i, F.col("views"))) for i in range(slots)]
    per_page = parsed.groupBy("project", "title").agg(F.count("*").alias("lines"), F.array(*[F.coalesce(m, F.lit(0.0)) for m in means]).alias("features"))
    is_page = F.col("project").isNotNull()
    totals = per_page.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.when(is_page, F.col("lines"))), F.lit(0)).alias("valid"),
        F.count_if(is_page).alias("pages"),
        F.count_if(is_page & F.forall("features", lambda x: x > 0)).alias("complete"),
    ).withColumn("invalid", F.col("lines") - F.col("valid"))
    stages = ["lines", "valid", "invalid", "pages", "complete"]
    return totals.select(F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("n")) for s in stages])).alias("s")).select("s.*")


def profile_stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(stage, n)``: row counts from raw lines to complete profiles."""
    return featurization_stages(_lines(spark, base_dir))


def top_pages_by_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, project, title, total)``: the ten pages with the most views."""
    totals = sum_by_key(_valid(_lines(spark, base_dir)), ["project", "title"], "views")
    order = [F.col("total").desc(), F.col("project").asc(), F.col("title").asc()]
    return top_ranked(totals, order, TOP_N).select("rank", "project", "title", "total")


def top_projects_distinct_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, project, total)``: the ten largest distinct per-project totals."""
    return ranking.top_distinct_totals(_valid(_lines(spark, base_dir)), "project", "views", TOP_N)


def views_summary_by_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(project, n, mean, stdev, max, min)`` of the views of each project's lines;
    max and min stay 64-bit integers."""
    return summary_stats(_valid(_lines(spark, base_dir)), "views", by=["project"], extremes="bigint")


def page_key(project: str = "project", title: str = "title"):
    """The keyed-vector key of a page: project and title separated by a space."""
    return F.concat_ws(" ", F.col(project), F.col(title))


@dataclass
class FeaturizationResult:
    """Normalized profiles read back from the written keyed vectors, and stage counts."""

    profiles: DataFrame
    stages: DataFrame
    output: str


def run_featurization(spark: SparkSession, input_path: str, output_dir: str, slots: int = HOURS, sep: str = ",", replace: bool = False) -> FeaturizationResult:
    """Dump lines -> hourly profiles -> complete -> normalized, saved as
    ``project title<sep>v1,...,vn`` lines in ``output_dir`` (an existing folder
    is replaced only with ``replace``); invalid lines are set aside with their
    file name in ``output_dir + "_rejects"``.

    The profiles are checkpointed once, then written and returned, so the file
    and the returned rows come from one computation.  With the default comma
    separator a title holding a comma is written as is; pass ``sep="#"`` for
    files that load back unambiguously.
    """
    checkpoint_root(spark)
    lines = read_line_table(spark, input_path) if input_path.endswith(".parquet") else pagecounts.read_pagecount_files(spark, input_path)
    normalized = profiles.normalize_profiles(profiles.complete_profiles(hourly_profiles(_valid(lines), slots)))
    keyed = normalized.select(page_key().alias("key"), "features").checkpoint(eager=True)
    keyed_vectors.write_keyed_vectors(keyed, output_dir, sep=sep, replace=replace, strict_key=sep != ",")
    pagecounts.pagecount_rejects(lines).select("file_name", "line").write.mode(write_mode(replace)).parquet(output_dir + "_rejects")
    return FeaturizationResult(keyed, featurization_stages(lines, slots), output_dir)


def traffic_featurization_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(key, features)``: normalized 24-hour page profiles saved as keyed vectors and read back."""
    return run_featurization(spark, table_path(base_dir, "pagecount_lines"), scratch_path(spark, "traffic-featurization")).profiles


def traffic_profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(cluster, center, n)``: normalized page profiles clustered by k-means from
    the first 100 pages by (project, title) until the mean squared move is at most 0.90."""
    points = clustering.prepare_points(normalized_profiles(spark, base_dir))
    try:
        centers = clustering.seed_first(points, CLUSTERS, order_by=("project", "title"))
        run = clustering.lloyd_kmeans(points, centers, tol=PROFILE_TOLERANCE)
    finally:
        points.unpersist()
    return clustering.centers_frame(spark, run.centers, run.sizes)


def daily_pageviews(lines: DataFrame) -> DataFrame:
    """``(day, project, title, views, bytes, hours)``: a page's totals for each UTC day, and in how many hours it was seen."""
    valid = pagecounts.load_pagecounts(lines).where("ts IS NOT NULL").withColumn("day", utc_day("ts"))
    # The hours seen are the bits of one number, so each task sends one row per page and day.
    hours = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("hour"))))
    sums = valid.groupBy("day", "project", "title").agg(F.sum("views").alias("views"), F.sum("bytes").alias("bytes"), hours.cast("int").alias("hours"))
    return sums.select("day", "project", "title", "views", "bytes", "hours")


def run_daily_pageviews(lines: DataFrame, output: str) -> None:
    """Load dump lines into ``output/daily``, one folder per day, and set invalid ones aside in ``output/invalid``.

    ``lines`` are ``(file_name, line)`` as from ``pagecounts.read_pagecount_files``,
    which reads a folder of plain or gzip files.  Days that the lines belong to
    are replaced, so pass all files of a day; all other days stay as they are.
    Lines of files without a time in their name are invalid too.
    """
    day = utc_day("ts").alias("day")
    rejects = pagecounts.parse_pagecounts(lines).where("NOT valid OR ts IS NULL").select("file_name", "line", day)
    for rows, name in ((rejects, "invalid"), (daily_pageviews(lines).hint("rebalance", "day"), "daily")):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{output}/{name}")


def read_daily_pageviews(spark: SparkSession, output: str) -> DataFrame:
    """The daily totals that ``run_daily_pageviews`` keeps under ``output``."""
    return read_if_present(spark, f"{output}/daily", DAILY_SCHEMA).select("day", "project", "title", "views", "bytes", "hours")


def daily_pageviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(day, project, title, views, bytes, hours)``: the hourly dumps rolled up into a table with one folder per day."""
    output = scratch_path(spark, "daily-pageviews")
    run_daily_pageviews(_lines(spark, base_dir), output)
    return read_daily_pageviews(spark, output)


# Reference SQL (DuckDB) over the same tables, used by the tests.
VALID_PAGECOUNTS_CTE = r"""
WITH f AS (
  SELECT file_name, line, string_split_regex(trim(line, ' '), ' +') AS p FROM pagecount_lines
), v AS (
  SELECT file_name, p[1] AS project, p[2] AS title, TRY_CAST(p[3] AS BIGINT) AS views, TRY_CAST(p[4] AS BIGINT) AS bytes,
         TRY_CAST(regexp_extract(file_name, 'pagecounts-\d{8}-(\d{2})\d{4}', 1) AS INTEGER) AS hour,
         strptime(regexp_extract(file_name, 'pagecounts-(\d{8}-\d{6})', 1), '%Y%m%d-%H%M%S') AT TIME ZONE 'UTC' AS ts
  FROM f
  WHERE len(p) = 4 AND regexp_full_match(p[3], '[0-9]+') AND regexp_full_match(p[4], '[0-9]+')
    AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
)
"""

_HOURLY_LIST = ", ".join(f"coalesce(avg(views) FILTER (WHERE hour = {h}), 0.0)" for h in range(HOURS))

PARSE_PAGECOUNTS_SQL = VALID_PAGECOUNTS_CTE + "SELECT file_name, ts, project, title, views, bytes FROM v"

PAGECOUNTS_QUARANTINE_SQL = r"""
WITH f AS (SELECT file_name, line, string_split_regex(trim(line, ' '), ' +') AS p FROM pagecount_lines)
SELECT file_name, line FROM f
WHERE NOT (len(p) = 4 AND regexp_full_match(p[3], '[0-9]+') AND regexp_full_match(p[4], '[0-9]+')
           AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL)
"""

HOURLY_PROFILES_SQL = VALID_PAGECOUNTS_CTE + f"SELECT project, title, [{_HOURLY_LIST}] AS features FROM v GROUP BY project, title"

PROJECT_PROFILES_2SLOT_SQL = VALID_PAGECOUNTS_CTE + """
SELECT project, [coalesce(avg(views) FILTER (WHERE hour < 12), 0.0), coalesce(avg(views) FILTER (WHERE hour >= 12), 0.0)] AS features
FROM v GROUP BY project
"""

COMPLETE_PROFILES_SQL = VALID_PAGECOUNTS_CTE + f""", h AS (SELECT project, title, [{_HOURLY_LIST}] AS features FROM v GROUP BY project, title)
SELECT project, title, features FROM h WHERE list_bool_and(list_transform(features, lambda x: x > 0))
"""

NORMALIZED_PROFILES_SQL = VALID_PAGECOUNTS_CTE + f""", h AS (SELECT project, title, [{_HOURLY_LIST}] AS features FROM v GROUP BY project, title)
SELECT project, title, list_transform(features, lambda x: x / list_reduce(features, lambda a, b: a + b)) AS features
FROM h WHERE list_bool_and(list_transform(features, lambda x: x > 0))
"""

PROFILE_STAGE_COUNTS_SQL = VALID_PAGECOUNTS_CTE + f""", h AS (SELECT project, title, [{_HOURLY_LIST}] AS features FROM v GROUP BY project, title)
SELECT 'lines' AS stage, CAST(count(*) AS BIGINT) AS n FROM pagecount_lines
UNION ALL SELECT 'valid', CAST(count(*) AS BIGINT) FROM v
UNION ALL SELECT 'invalid', CAST((SELECT count(*) FROM pagecount_lines) - (SELECT count(*) FROM v) AS BIGINT)
UNION ALL SELECT 'pages', CAST(count(*) AS BIGINT) FROM h
UNION ALL SELECT 'complete', CAST(count(*) FILTER (WHERE list_bool_and(list_transform(features, lambda x: x > 0))) AS BIGINT) FROM h
"""

TOP_PAGES_BY_VIEWS_SQL = VALID_PAGECOUNTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, project, title) AS INTEGER) AS rank, project, title, total FROM (
  SELECT project, title, CAST(sum(views) AS BIGINT) AS total FROM v GROUP BY project, title
) ORDER BY total DESC, project, title LIMIT 10
"""

TOP_PROJECTS_DISTINCT_TOTALS_SQL = VALID_PAGECOUNTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC) AS INTEGER) AS rank, project, total FROM (
  SELECT total, max(project) AS project FROM (SELECT project, CAST(sum(views) AS BIGINT) AS total FROM v GROUP BY project) GROUP BY total
) ORDER BY total DESC LIMIT 10
"""

VIEWS_SUMMARY_BY_PROJECT_SQL = VALID_PAGECOUNTS_CTE + """
SELECT project, CAST(count(views) AS BIGINT) AS n, avg(views) AS mean, stddev_pop(views) AS stdev,
       max(views) AS max, min(views) AS min
FROM v GROUP BY project
"""

TRAFFIC_FEATURIZATION_JOB_SQL = VALID_PAGECOUNTS_CTE + f""", h AS (SELECT project, title, [{_HOURLY_LIST}] AS features FROM v GROUP BY project, title)
SELECT project || ' ' || title AS key, list_transform(features, lambda x: x / list_reduce(features, lambda a, b: a + b)) AS features
FROM h WHERE list_bool_and(list_transform(features, lambda x: x > 0))
"""

DAILY_PAGEVIEWS_SQL = VALID_PAGECOUNTS_CTE + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, project, title, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(bytes) AS BIGINT) AS bytes, CAST(count(DISTINCT hour) AS INTEGER) AS hours
FROM v GROUP BY 1, 2, 3
"""
