"""Queries and top-N jobs over ``key,count`` files (``count_lines``:
``file_name, line_no, line``).

Totals are 64-bit sums per key, combined inside each task before the shuffle, so
a key that fills a third of the input costs one partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ranking
from tidewater.operators.stats import sum_by_key
from tidewater.operators.text import tokenize
from tidewater.plans.common import read_line_table, table
from tidewater.session import scratch_path, table_path
from tidewater.sources import key_counts as kc
from tidewater.sources import versions
from tidewater.sources.lines import read_written_lines, write_lines, write_mode

TOP_N = 10


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "count_lines")


def parse_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, line_no, key, value)`` for every valid line."""
    return kc.load_key_counts(_lines(spark, base_dir)).select("file_name", "line_no", "key", "value")


def key_counts_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid lines ``(file_name, line_no, line)``, also written to a quarantine folder."""
    return quarantine_key_counts(_lines(spark, base_dir), scratch_path(spark, "key-counts-quarantine"))


def quarantine_key_counts(lines: DataFrame, folder: str, replace: bool = False) -> DataFrame:
    """Write the invalid lines to ``folder`` (Parquet; an existing folder is
    replaced only with ``replace``) and return them read back."""
    rejects = kc.key_count_rejects(lines).select("file_name", "line_no", "line")
    rejects.write.mode(write_mode(replace)).parquet(folder)
    return lines.sparkSession.read.parquet(folder)


def key_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(key, total)``: the sum of values per exact key."""
    return sum_by_key(kc.load_key_counts(_lines(spark, base_dir)), "key", "value")


def bottom_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, key, total)``: the ten keys with the smallest totals, ties by key."""
    return ranking.bottom_n(kc.load_key_counts(_lines(spark, base_dir)), "key", "value", TOP_N)


def key_counts_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the valid pairs as plain ``key,value`` lines; return the lines read back."""
    out = scratch_path(spark, "key-counts-export")
    pairs = kc.load_key_counts(_lines(spark, base_dir))
    kc.write_key_counts(pairs, out)
    return read_written_lines(spark, out)


@dataclass
class TopNResult:
    """A ranking with the number of input lines that were skipped as invalid."""

    top: DataFrame
    invalid_lines: int
    snapshots: dict[str, str]


def _load_with_count(lines: DataFrame, strict: bool) -> tuple[DataFrame, int]:
    parsed = kc.parse_key_counts(lines)
    if strict:
        return kc.load_key_counts(lines, strict=True), 0
    invalid = parsed.filter(F.col("value").isNull()).count()
    return parsed.filter(F.col("value").isNotNull()), invalid


def _totals_with_snapshots(spark: SparkSession, input_path: str, output_dir: str, strict: bool, replace: bool) -> tuple[DataFrame, int, dict[str, str]]:
    """Parse, snapshot the pairs and the per-key totals as ``(key,n)`` lines, and
    return the totals read back from their Parquet snapshot (computed once)."""
    pairs, invalid = _load_with_count(read_line_table(spark, input_path), strict)
    snaps = {"pairs": f"{output_dir}/pairs", "totals": f"{output_dir}/totals", "totals_table": f"{output_dir}/totals_table"}
    write_lines(pairs.select(kc.key_count_line(F.col("key"), F.col("value"), "tuple").alias("line")), snaps["pairs"], replace=replace)
    sum_by_key(pairs, "key", "value").write.mode(write_mode(replace)).parquet(snaps["totals_table"])
    totals = spark.read.parquet(snaps["totals_table"])
    write_lines(totals.select(kc.key_count_line(F.col("key"), F.col("total"), "tuple").alias("line")), snaps["totals"], replace=replace)
    return totals, invalid, snaps


def run_top_totals(spark: SparkSession, input_path: str, output_dir: str, n: int = TOP_N, strict: bool = False, replace: bool = False) -> TopNResult:
    """Top-N job: sum per key and rank the n largest rows, ties by key.

    Writes the parsed pairs to ``output_dir/pairs`` and the totals to
    ``output_dir/totals`` as ``(key,n)`` lines.
    """
    totals, invalid, snaps = _totals_with_snapshots(spark, input_path, output_dir, strict, replace)
    return TopNResult(ranking.top_n(totals, "key", "total", n, sum_keys=False), invalid, snaps)


def run_top_distinct_totals(spark: SparkSession, input_path: str, output_dir: str, n: int = TOP_N, strict: bool = False, replace: bool = False) -> TopNResult:
    """Top-N job over distinct totals: each of the n largest distinct totals once,
    with the greatest key holding it.  Writes the same snapshots as ``run_top_totals``."""
    totals, invalid, snaps = _totals_with_snapshots(spark, input_path, output_dir, strict, replace)
    return TopNResult(ranking.top_distinct_values(totals, "key", "total", n), invalid, snaps)


def run_top_distinct_values(spark: SparkSession, input_path: str, n: int = TOP_N, strict: bool = False) -> TopNResult:
    """Top-N job over distinct values without summing repeated keys."""
    pairs, invalid = _load_with_count(read_line_table(spark, input_path), strict)
    return TopNResult(ranking.top_distinct_values(pairs, "key", "value", n), invalid, {})


def top_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, key, total)``: the ten largest per-key totals, ties kept by key order."""
    return run_top_totals(spark, table_path(base_dir, "count_lines"), scratch_path(spark, "top-totals")).top


def top_distinct_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, key, total)``: the ten largest distinct per-key totals."""
    return run_top_distinct_totals(spark, table_path(base_dir, "count_lines"), scratch_path(spark, "top-distinct-totals")).top


def top_distinct_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, key, value)``: the ten largest distinct values, one key each."""
    return run_top_distinct_values(spark, table_path(base_dir, "count_lines")).top


@dataclass
class CountUpdate:
    """``(key, saved, added, total)`` for every key, and the folder of the new version."""

    counts: DataFrame
    folder: str


def saved_count_lines(spark: SparkSession, store: str) -> DataFrame:
    """The ``key,total`` lines that the store holds now, as ``(line)``."""
    folder = versions.current_folder(spark, store)
    return read_written_lines(spark, f"{folder}/lines") if folder else spark.createDataFrame([], "line string")


def update_saved_counts(saved_lines: DataFrame, texts: DataFrame, store: str, text: str = "text") -> CountUpdate:
    """Add the word counts of ``texts`` to saved ``key,count`` lines and save the totals in ``store``.

    To go on from the last update, pass ``saved_count_lines(spark, store)``.  The
    new version holds the totals as ``key,total`` lines in ``lines/``, the same
    as a table in ``counts/``, and the saved lines that could not be read in
    ``invalid/``.  It replaces the version before only when all of it is written.
    """
    spark = saved_lines.sparkSession
    folder = versions.new_folder(store)
    kc.key_count_rejects(saved_lines).write.parquet(f"{folder}/invalid")
    none = F.lit(0).cast("bigint")
    saved = kc.load_key_counts(saved_lines).select("key", F.col("value").alias("saved"), none.alias("added"))
    added = tokenize(texts, text, token="key", position=None, keep=[]).select("key", none.alias("saved"), F.lit(1).cast("bigint").alias("added"))
    # One sum over both instead of a join, which a frequent word would overload.
    sums = saved.unionByName(added).groupBy("key").agg(F.sum("saved").alias("saved"), F.sum("added").alias("added"))
    sums.withColumn("total", F.col("saved") + F.col("added")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    kc.write_key_counts(counts, f"{folder}/lines", key="key", value="total")
    versions.publish(spark, store, folder)
    return CountUpdate(counts, folder)


def saved_counts_update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(key, saved, added, total)``: saved counts brought up to date with the words of newly collected posts."""
    posts = table(spark, base_dir, "posts").select("text")
    return update_saved_counts(_lines(spark, base_dir), posts, scratch_path(spark, "saved-counts")).counts


# Reference SQL (DuckDB) over the same tables, used by the tests.
VALID_PAIRS_CTE = r"""
WITH cut AS (
  SELECT file_name, line_no, line, regexp_extract(line, '([^,]*)$', 1) AS vt FROM count_lines
), pairs AS (
  SELECT file_name, line_no, substr(line, 1, length(line) - length(vt) - 1) AS key, CAST(vt AS BIGINT) AS value
  FROM cut
  WHERE contains(line, ',') AND regexp_full_match(vt, '-?[0-9]+') AND TRY_CAST(vt AS BIGINT) IS NOT NULL
)
"""

PARSE_KEY_COUNTS_SQL = VALID_PAIRS_CTE + "SELECT file_name, line_no, key, value FROM pairs"

KEY_COUNTS_QUARANTINE_SQL = VALID_PAIRS_CTE + """
SELECT c.file_name, c.line_no, c.line FROM count_lines c
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.file_name = c.file_name AND p.line_no = c.line_no)
"""

KEY_TOTALS_SQL = VALID_PAIRS_CTE + "SELECT key, CAST(sum(value) AS BIGINT) AS total FROM pairs GROUP BY key"

BOTTOM_TOTALS_SQL = VALID_PAIRS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total, key) AS INTEGER) AS rank, key, total FROM (
  SELECT key, CAST(sum(value) AS BIGINT) AS total FROM pairs GROUP BY key
) ORDER BY total, key LIMIT 10
"""

TOP_TOTALS_SQL = VALID_PAIRS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, key) AS INTEGER) AS rank, key, total FROM (
  SELECT key, CAST(sum(value) AS BIGINT) AS total FROM pairs GROUP BY key
) ORDER BY total DESC, key LIMIT 10
"""

TOP_DISTINCT_TOTALS_SQL = VALID_PAIRS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC) AS INTEGER) AS rank, key, total FROM (
  SELECT total, max(key) AS key FROM (SELECT key, CAST(sum(value) AS BIGINT) AS total FROM pairs GROUP BY key) GROUP BY total
) ORDER BY total DESC LIMIT 10
"""

TOP_DISTINCT_VALUES_SQL = VALID_PAIRS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank, key, value FROM (
  SELECT value, max(key) AS key FROM pairs GROUP BY value
) ORDER BY value DESC LIMIT 10
"""

KEY_COUNTS_EXPORT_SQL = VALID_PAIRS_CTE + "SELECT key || ',' || CAST(value AS VARCHAR) AS line FROM pairs"

SAVED_COUNTS_UPDATE_SQL = VALID_PAIRS_CTE + r""", new AS (
  SELECT unnest(list_filter(regexp_split_to_array(text, '[ \r\n]+'), lambda x: x <> '')) AS key FROM posts
), parts AS (
  SELECT key, value AS saved, 0 AS added FROM pairs UNION ALL SELECT key, 0, 1 FROM new
)
SELECT key, CAST(sum(saved) AS BIGINT) AS saved, CAST(sum(added) AS BIGINT) AS added, CAST(sum(saved) + sum(added) AS BIGINT) AS total
FROM parts GROUP BY key
"""
