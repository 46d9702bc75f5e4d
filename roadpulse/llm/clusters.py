"""Cluster embedding vectors around integer centroids, with Spark's own expressions.

Components are counted in whole steps, so distances and centroids are exact
integers and do not depend on the order in which rows are summed.  The
centroids, k times the number of components, are all that the driver holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.session import new_work_dir

# Steps beyond this count as this many, so that no squared distance overflows.
MOST_STEPS = 1 << 27


def whole_steps(vectors: DataFrame, dimensions: int = 64, steps: int = 64) -> DataFrame:
    """``vec_id``, the components of ``embedding`` in whole ``1 / steps`` (rounded down) and their squared ``norm``.

    Vectors that are NULL, have another number of components, or hold a NULL,
    NaN or infinite one are left out.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    whole = F.transform(x, lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, F.lit(float(MOST_STEPS))), F.lit(float(-MOST_STEPS)))))
    kept = vectors.where((F.size(x) == dimensions) & usable).select("vec_id", whole.alias("v"))
    return kept.select("*", F.aggregate("v", F.lit(0).cast("long"), lambda t, a: t + a * a).alias("norm"))


def _nearest(centroids: list[list[int]]) -> Column:
    """The number of the nearest centroid and the squared distance to it without the vector's own norm."""

    def distance(c: list[int]) -> Column:
        products = F.zip_with("v", F.array(*[F.lit(-2 * a).cast("long") for a in c]), lambda a, b: a * b)
        return F.aggregate(products, F.lit(sum(a * a for a in c)).cast("long"), lambda t, p: t + p)

    return F.array_min(F.array(*[F.struct(distance(c).alias("rest"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, steps: int = 64, seed: str = "1") -> tuple[DataFrame, DataFrame]:
    """Assign every usable vector to one of ``k`` centroids after ``rounds`` rounds of moving them to their vectors' mean.

    Returns ``vec_id, cluster, distance`` (squared, in steps) for each vector
    that :func:`whole_steps` keeps, and ``cluster, centroid, inertia`` for
    each centroid (its vectors' distances summed).  The first centroids are
    the vectors whose id hashes lowest with ``seed``; ids that are NULL never
    start one.  Equal distances go to the smaller number.  A centroid without
    vectors stays where it is.  Repeated rows count as often as they occur;
    fewer vectors than ``k`` give fewer centroids, and none give two empty tables.
    """
    spark = vectors.sparkSession
    path = new_work_dir(spark, "vectors")
    whole_steps(vectors, dimensions, steps).write.parquet(f"{path}/steps")
    whole = spark.read.parquet(f"{path}/steps")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.where("vec_id is not null").select("v", order.alias("h")).orderBy("h", "v").limit(k)
    centroids = [list(row.v) for row in first.collect()]
    if not centroids:
        empty = "cluster int, centroid array<bigint>, inertia bigint"
        return whole.select("vec_id", F.lit(0).alias("cluster"), "norm").limit(0).withColumnRenamed("norm", "distance"), spark.createDataFrame([], empty)
    for _ in range(rounds):
        near = whole.select("v", _nearest(centroids).alias("near"))
        sums = [F.sum(F.col("v")[j]).alias(f"s{j}") for j in range(dimensions)]
        for cluster, n, *total in near.groupBy("near.cluster").agg(F.count(F.lit(1)), *sums).collect():
            centroids[cluster] = [s // n for s in total]
    near = whole.select("vec_id", "norm", _nearest(centroids).alias("near"))
    near.select("vec_id", "near.cluster", (F.col("norm") + F.col("near.rest")).alias("distance")).write.parquet(f"{path}/clusters")
    assigned = spark.read.parquet(f"{path}/clusters")
    places = spark.createDataFrame(list(enumerate(centroids)), "cluster int, centroid array<bigint>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    return assigned, places.join(inertia, "cluster", "left").select("cluster", "centroid", F.coalesce("inertia", F.lit(0)).alias("inertia"))
