"""Connected components of a graph that stays in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for the edges ``a``, ``b``.

    Every round takes the smallest root among a node's neighbours and then the
    root's own root, so rounds grow with the logarithm of the longest path.
    Each round's roots are written to the shared scratch folder.
    """
    spark = edges.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    edges = edges.where("a <> b").select("a", "b")
    links = kept(edges.union(edges.select("b", "a")).distinct())
    roots = kept(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        near = links.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a"), "left").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = lower.select(F.col("node").alias("root"), F.col("root").alias("above"))
        found = kept(lower.join(above, "root", "left").select("node", "old", F.least("root", "above").alias("root")))
        roots = found.select("node", "root")
        if not found.where("old <> root").take(1):
            return roots
