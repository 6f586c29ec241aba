"""Queries and the model job over a CSV feature matrix (``matrix_lines``:
``file_name, line_no, line``): parsing, rejects, and library k-means with its
cost, storage and reload.

The library k-means uses its k-means|| initialization with a fixed seed, so a
rerun on the same input gives the same model.  Its cost is measured by our own
nearest-center pass at the final centers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clustering
from tidewater.plans.common import read_line_table, table
from tidewater.session import checkpoint_root, scratch_path, table_path
from tidewater.sources import feature_matrix

K = 100
MAX_ITER = 200
SEED = 42


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "matrix_lines")


def parse_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, line_no, id, features)`` for every valid row; header copies dropped."""
    return feature_matrix.load_feature_matrix(_lines(spark, base_dir))


def feature_matrix_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, line_no, line)`` for lines that are neither a header nor a valid row."""
    return feature_matrix.feature_matrix_rejects(_lines(spark, base_dir)).select("file_name", "line_no", "line")


@dataclass
class MatrixLoad:
    """Valid rows (checkpointed) with the numbers of invalid lines and header copies."""

    rows: DataFrame
    invalid_lines: int
    header_lines: int


def load_matrix(spark: SparkSession, input_path: str) -> MatrixLoad:
    """Load a feature matrix from a line table or a folder of (gzip) CSV files,
    skipping invalid lines and counting them.

    The parsed lines are checkpointed once; the counts come from a grouping by
    status with three rows.
    """
    checkpoint_root(spark)
    parsed = feature_matrix.parse_feature_matrix(read_line_table(spark, input_path)).checkpoint(eager=True)
    counts = dict(parsed.groupBy("status").count().collect())
    rows = parsed.filter(F.col("status") == "valid").select("file_name", "line_no", "id", "features")
    return MatrixLoad(rows, counts.get("invalid", 0), counts.get("header", 0))


@dataclass
class MatrixModelResult:
    """The fitted (reloaded) model, its centers, the cost at those centers and the model path."""

    model: object
    centers: list[list[float]]
    cost: float
    path: str
    invalid_lines: int


def run_matrix_kmeans(spark: SparkSession, input_path: str, model_path: str, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED, replace: bool = False) -> MatrixModelResult:
    """Fit library k-means to the valid rows, save the model, reload it and
    measure the cost at its centers.  ``input_path`` is a line table or a folder
    of (gzip) CSV files."""
    lines = read_line_table(spark, input_path)
    parsed = feature_matrix.parse_feature_matrix(lines).persist()
    try:
        invalid = parsed.filter(F.col("status") == "invalid").count()
        points = parsed.filter(F.col("status") == "valid").select("file_name", "line_no", "id", "features")
        model = clustering.fit_kmeans(points, k, max_iter, seed)
        clustering.save_model(model, model_path, replace=replace)
        reloaded = clustering.load_model(model_path)
        centers = clustering.model_centers(reloaded)
        cost = clustering.clustering_cost(points, centers).first()["wssse"]
    finally:
        parsed.unpersist()
    return MatrixModelResult(reloaded, centers, cost, model_path, invalid)


def _fit(spark: SparkSession, base_dir: str) -> tuple[DataFrame, object]:
    points = feature_matrix.load_feature_matrix(_lines(spark, base_dir))
    return points, clustering.fit_kmeans(points, K, MAX_ITER, SEED)


def matrix_kmeans_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(cluster, center)`` of library k-means (K = 100, at most 200 iterations)."""
    _, model = _fit(spark, base_dir)
    return clustering.centers_frame(spark, clustering.model_centers(model))


def matrix_cluster_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(wssse)`` of the fitted library model, measured at its final centers."""
    points, model = _fit(spark, base_dir)
    return clustering.clustering_cost(points, clustering.model_centers(model))


def matrix_model_reload_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, line_no, id, cluster)``: every valid row scored by a saved and reloaded model."""
    points, model = _fit(spark, base_dir)
    path = scratch_path(spark, "matrix-kmeans-model")
    clustering.save_model(model, path)
    reloaded = clustering.load_model(path)
    return clustering.score_with_model(reloaded, points).select("file_name", "line_no", "id", "cluster")


def matrix_kmeans_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(cluster, center, n, wssse)``: the model job's centers, points per center
    (scored by the reloaded model) and the total cost repeated on every row."""
    path = scratch_path(spark, "matrix-kmeans-job")
    result = run_matrix_kmeans(spark, table_path(base_dir, "matrix_lines"), path)
    points = feature_matrix.load_feature_matrix(_lines(spark, base_dir))
    sizes = clustering.cluster_sizes(points, result.centers)
    centers = clustering.centers_frame(spark, result.centers)
    return centers.join(sizes, "cluster").select("cluster", "center", "n", F.lit(result.cost).alias("wssse"))


# Reference SQL (DuckDB) over the same tables, used by the tests.
MATRIX_ROWS_CTE = r"""
WITH header AS (
  SELECT line AS h FROM matrix_lines WHERE line_no = 1 ORDER BY file_name LIMIT 1
), cut AS (
  SELECT m.file_name, m.line_no, m.line, lower(m.line) = lower(header.h) AS is_header,
         string_split(m.line, ',') AS f, len(string_split(header.h, ',')) AS width
  FROM matrix_lines m, header
), rows AS (
  SELECT file_name, line_no, line, is_header, f[1] AS id, list_transform(f[2:], lambda x: trim(x, ' ')) AS v, width, len(f) AS nf FROM cut
), valid AS (
  SELECT file_name, line_no, id, list_transform(v, lambda x: CAST(x AS DOUBLE)) AS features FROM rows
  WHERE NOT is_header AND nf = width
    AND list_bool_and(list_transform(v, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
    AND list_bool_and(list_transform(v, lambda x: isfinite(TRY_CAST(x AS DOUBLE))))
)
"""

PARSE_FEATURE_MATRIX_SQL = MATRIX_ROWS_CTE + "SELECT file_name, line_no, id, features FROM valid"

FEATURE_MATRIX_REJECTS_SQL = MATRIX_ROWS_CTE + """
SELECT r.file_name, r.line_no, r.line FROM rows r
WHERE NOT r.is_header AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.file_name = r.file_name AND v.line_no = r.line_no)
"""
