"""k-means: seeding, assignment, Lloyd updates, costs, and the library model.

Points are rows with a ``features`` array<double>.  Centers live on the driver
as a list of K vectors (bounded by K times the dimensions) and travel with the
plan to every task, so assigning points needs no join and no shuffle; the
nearest-center search runs as a vectorized kernel over Arrow batches.  A
Lloyd round is one aggregation keyed by cluster whose result has K rows; the
plan is rebuilt from those rows every round, so it never grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.vectors import nearest_center, partial_sums_function, partial_sums_schema
from tidewater.operators.sampling import sample_exact, seeded_uniform
from tidewater.sources.lines import write_mode

Centers = list[list[float]]


def centers_frame(spark: SparkSession, centers: Sequence[Sequence[float]], sizes: Sequence[int] | None = None) -> DataFrame:
    """``(cluster int, center array<double>[, n bigint])`` from driver-side centers."""
    if sizes is None:
        return spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centers)], "cluster int, center array<double>")
    rows = [(i, [float(v) for v in c], int(n)) for i, (c, n) in enumerate(zip(centers, sizes))]
    return spark.createDataFrame(rows, "cluster int, center array<double>, n bigint")


def validate_points(points: DataFrame, k: int, features: str = "features") -> int:
    """Check the points before clustering; returns their number and dimension check.

    Rejects null, ragged or non-finite vectors and fewer points than K, with a
    clear error, in one aggregation.
    """
    f = F.col(features)
    finite = F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    row = points.agg(
        F.count("*").alias("n"),
        F.count_if(f.isNull()).alias("nulls"),
        F.min(F.size(f)).alias("lo"),
        F.max(F.size(f)).alias("hi"),
        F.count_if(f.isNotNull() & ~finite).alias("bad"),
    ).first()
    if row["nulls"]:
        raise ValueError(f"{row['nulls']} points have no vector")
    if row["n"] and row["lo"] != row["hi"]:
        raise ValueError(f"ragged vectors: sizes from {row['lo']} to {row['hi']}")
    if row["bad"]:
        raise ValueError(f"{row['bad']} vectors hold null, NaN or infinite values")
    if row["n"] < k:
        raise ValueError(f"{row['n']} points are fewer than k = {k}")
    return row["n"]


def seed_first(points: DataFrame, k: int = 100, order_by: Sequence[str] = ("file_name", "line_no"), features: str = "features") -> Centers:
    """The first k points in an explicit order become centers 0..k-1; duplicates are kept."""
    rows = points.orderBy(*order_by).limit(k).select(features).collect()
    if len(rows) < k:
        raise ValueError(f"{len(rows)} points are fewer than k = {k}")
    return [list(r[0]) for r in rows]


def seed_sample(points: DataFrame, k: int = 10, seed: int = 42, id_cols: Sequence[str] = ("file_name", "line_no"), features: str = "features") -> Centers:
    """k points drawn uniformly without replacement (seeded) become centers 0..k-1."""
    picked = sample_exact(points, k, seed, list(id_cols))
    rows = picked.orderBy(seeded_uniform(seed, id_cols), *id_cols).select(features).collect()
    if len(rows) < k:
        raise ValueError(f"{len(rows)} points are fewer than k = {k}")
    return [list(r[0]) for r in rows]


def assign_clusters(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest center, lowest number on ties) and ``dist2``."""
    best = nearest_center(F.col(features), centers)
    return points.withColumn("_best", best).select("*", "_best.cluster", "_best.dist2").drop("_best")


def vector_mean(df: DataFrame, key: str, features: str = "features", dims: int | None = None, *extra) -> DataFrame:
    """``(key, n, center, extra...)``: the element-wise mean of the vectors of each key.

    One aggregation with one average per dimension (plus any ``extra``
    aggregate columns), combined inside each task before the shuffle.
    ``dims`` defaults to the size of the first vector.
    """
    if dims is None:
        first = df.select(F.size(features).alias("d")).first()
        dims = first["d"] if first else 0
    f = F.col(features)
    return df.groupBy(key).agg(F.count("*").alias("n"), F.array(*[F.avg(f[i]) for i in range(dims)]).alias("center"), *extra)


@dataclass
class LloydStep:
    """Result of one update: new centers, points per cluster and the cost of the assignment."""

    centers: Centers
    sizes: list[int]
    cost: float


def cluster_partials(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """``(cluster, n, cost, s0..)`` per non-empty cluster: point counts, summed
    squared distances and per-dimension sums, merged from at most K rows per
    partition."""
    dims = len(centers[0])
    partials = points.select(features).mapInArrow(partial_sums_function(centers), partial_sums_schema(dims))
    return partials.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dims)]
    )


def update_centers(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> LloydStep:
    """One Lloyd step: each center moves to the mean of its points; an empty one stays.

    Each partition assigns its points and sums them per cluster in one pass
    (``mapInArrow``), so at most K rows per partition are shuffled; the K
    merged rows reach the driver, which divides sums by counts.
    """
    dims = len(centers[0])
    totals = cluster_partials(points, centers, features)
    new = [list(map(float, c)) for c in centers]
    sizes = [0] * len(centers)
    cost = 0.0
    for r in totals.collect():
        new[r["cluster"]] = [r[f"s{j}"] / r["n"] for j in range(dims)]
        sizes[r["cluster"]] = r["n"]
        cost += r["cost"]
    return LloydStep(new, sizes, cost)


def center_shift(old: Sequence[Sequence[float]], new: Sequence[Sequence[float]]) -> float:
    """Sum over clusters of the squared move, divided by K (unmoved centers count)."""
    total = 0.0
    for a, b in zip(old, new):
        total += sum((x - y) * (x - y) for x, y in zip(a, b))
    return total / len(old)


@dataclass
class KMeansRun:
    """Outcome of ``lloyd_kmeans``: final centers, sizes of the last round and history."""

    centers: Centers
    sizes: list[int]
    history: list[tuple[int, float, float]] = field(default_factory=list)
    converged: bool = False

    @property
    def rounds(self) -> int:
        return len(self.history)


def prepare_points(points: DataFrame) -> DataFrame:
    """Persist points that several passes will read (seeding, validation, rounds).

    When the input has fewer splits than the cluster has task slots, the points
    are spread over that many partitions once, since every later pass reads
    them.  Release the result with ``unpersist()``.
    """
    if points.storageLevel != StorageLevel.NONE:
        return points
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    # Counting the partitions runs the input's shuffles, so it counts those of the persisted points.
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    if points.rdd.getNumPartitions() >= parallelism:
        return points
    spread = points.repartition(parallelism).persist(StorageLevel.MEMORY_AND_DISK)
    spread.count()
    points.unpersist()
    return spread


def lloyd_kmeans(points: DataFrame, centers: Sequence[Sequence[float]], tol: float = 1e-6, max_iter: int | None = None, features: str = "features") -> KMeansRun:
    """Lloyd rounds, at least one, until the center shift is at most ``tol`` or
    ``max_iter`` rounds have run (by default there is no such limit).  History rows are ``(round, shift, cost)``
    where cost is measured at the centers the round started from.

    Points not already persisted are persisted for the rounds and released
    afterwards.
    """
    owned = points.storageLevel == StorageLevel.NONE
    cached = prepare_points(points.select(features)) if owned else points
    try:
        validate_points(cached, len(centers), features)
        current = [list(map(float, c)) for c in centers]
        run = KMeansRun(current, [0] * len(current))
        for round_no in count(1) if max_iter is None else range(1, max_iter + 1):
            step = update_centers(cached, current, features)
            shift = center_shift(current, step.centers)
            run.history.append((round_no, shift, step.cost))
            current = step.centers
            run.centers, run.sizes = current, step.sizes
            if shift <= tol:
                run.converged = True
                break
        return run
    finally:
        if owned:
            cached.unpersist()


def cluster_sizes(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """``(cluster, n)`` for every cluster 0..K-1, empty ones included."""
    spark = points.sparkSession
    counts = cluster_partials(points, centers, features).select("cluster", "n")
    all_clusters = spark.range(len(centers)).select(F.col("id").cast("int").alias("cluster"))
    return F.broadcast(all_clusters).join(counts, "cluster", "left").select("cluster", F.coalesce("n", F.lit(0)).alias("n"))


def cluster_examples(assigned: DataFrame, n: int = 10, order_by: Sequence[str] = ("file_name", "line_no"), key: str = "key") -> DataFrame:
    """``(cluster, position, key, order columns...)``: the first n members of each
    cluster in point order, not the nearest ones.

    ``row_number() <= n`` per cluster is planned with a per-task group limit
    before the shuffle, so a very large cluster sends at most n rows per task.
    """
    w = Window.partitionBy("cluster").orderBy(*order_by)
    ranked = assigned.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return ranked.select("cluster", F.col("position").cast("int"), key, *order_by)


def clustering_cost(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """One row ``(wssse)``: sum of squared distances to the nearest center."""
    totals = cluster_partials(points, centers, features)
    return totals.agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("wssse"))


def fit_kmeans(points: DataFrame, k: int = 100, max_iter: int = 200, seed: int = 42, features: str = "features"):
    """Fit ``pyspark.ml`` k-means (k-means|| initialization) and return the model.

    Null, ragged or non-finite vectors and fewer than k points are rejected
    before fitting.  With fewer than k distinct points the library returns
    fewer centers; that is reported as an error after the fit instead of
    counting distinct vectors with a shuffle of every point.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = prepare_points(points.select(array_to_vector(F.col(features)).alias("_vector"), F.col(features)))
    try:
        validate_points(vectors, k, features)
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_vector", predictionCol="cluster").fit(vectors)
    finally:
        vectors.unpersist()
    found = len(model.clusterCenters())
    if found < k:
        raise ValueError(f"only {found} distinct points for k = {k}")
    return model


def model_centers(model) -> Centers:
    """Centers of a fitted library model, as lists in cluster order."""
    return [[float(v) for v in c] for c in model.clusterCenters()]


def score_with_model(model, points: DataFrame, features: str = "features") -> DataFrame:
    """Add ``cluster`` predicted by a library model."""
    from pyspark.ml.functions import array_to_vector

    vectors = points.withColumn("_vector", array_to_vector(F.col(features)))
    model = model.copy().setFeaturesCol("_vector").setPredictionCol("cluster")
    return model.transform(vectors).drop("_vector").withColumn("cluster", F.col("cluster").cast("int"))


def save_centers(spark: SparkSession, centers: Sequence[Sequence[float]], path: str, replace: bool = False) -> None:
    """Store centers as a Parquet table ``(cluster, center)`` (an existing
    ``path`` is replaced only with ``replace``)."""
    centers_frame(spark, centers).write.mode(write_mode(replace)).parquet(path)


def load_centers(spark: SparkSession, path: str) -> Centers:
    """Centers stored by ``save_centers``, in cluster order (K rows reach the driver)."""
    return [list(r["center"]) for r in spark.read.parquet(path).orderBy("cluster").collect()]


def save_model(model, path: str, replace: bool = False) -> None:
    """Store a fitted library model (an existing ``path`` is replaced only with ``replace``)."""
    writer = model.write()
    if replace:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str):
    """Restore a library model stored by ``save_model``."""
    from pyspark.ml.clustering import KMeansModel

    return KMeansModel.load(path)
