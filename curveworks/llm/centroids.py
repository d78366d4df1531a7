"""k-means clusters of vectors, with Orchard's search for the nearest centroid.

Every centroid keeps a list of the others, nearest first. The search walks the
list of the best centroid so far; a closer one is jumped to at once, and its
list is walked next. What was measured is marked and never measured again. An
entry farther from the best centroid than twice the vector's distance to it
can't be closer, nor can those after it, so the search ends there.

Components are whole numbers, so sums and distances are exact, and clusters
don't depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import read_table, staged
from curveworks.session import ship_package

#: Components beyond this size count as this size, so that distances fit 64 bits.
LARGEST = 1 << 27


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the vectors of ``a`` and of ``b``, row by row."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid the others from near to far, and their squared distances."""
    apart = np.stack([squared(centroids, c[None]) for c in centroids])
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(apart, order, 1)


def nearest(vectors: np.ndarray, centroids: np.ndarray,
            lists: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the smaller number) and its squared
    distance. All vectors take a step of their own search at once."""
    others, gaps = lists or neighbour_lists(centroids)
    count = len(vectors)
    best = np.zeros(count, np.int64)
    distance = squared(vectors, centroids[:1])
    visited = np.zeros((count, len(centroids)), bool)
    visited[:, 0] = True
    place = np.zeros(count, np.int64)  # in the list of the best centroid
    going = np.arange(count)
    while len(going := going[place[going] < len(centroids) - 1]):
        own, at = best[going], place[going]
        # A gap of more than twice the distance, all squared, without leaving 64 bits.
        ahead = (gaps[own, at] - 1) // 4 < distance[going]
        going, own, at = going[ahead], own[ahead], at[ahead]
        other = others[own, at]
        place[going] += 1
        new = ~visited[going, other]
        rows, other = going[new], other[new]
        visited[rows, other] = True
        found = squared(vectors[rows], centroids[other])
        closer = (found < distance[rows]) | (found == distance[rows]) & (other < best[rows])
        rows = rows[closer]
        best[rows], distance[rows], place[rows] = other[closer], found[closer], 0
    return best, distance


def whole_vectors(vectors: DataFrame, size: int, scale: int = 1024, key: str = "vec_id",
                  vector: str = "embedding") -> DataFrame:
    """Rows (key, vector) of the vectors with ``size`` components that are all
    finite numbers, each turned into floor(scale * x). Components beyond
    ``LARGEST`` are cut to it. Other rows, null ones included, are left out."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    whole = F.transform(values, lambda x: F.floor(F.greatest(F.lit(float(-LARGEST)), F.least(
        F.lit(float(LARGEST)), x * float(scale)))).cast("int"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector) == size) & finite).select(F.col(key).alias("key"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the smallest hashes with the seed; fewer if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    return np.array([r["vector"] for r in vectors.orderBy(order, "vector").limit(count).collect()], np.int64)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches that have rows, with their vectors, one in each row."""
    for batch in batches:
        if batch.num_rows:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield batch, flat.reshape(batch.num_rows, -1).astype(np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each took the floored mean of its vectors; one without any stays."""
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, neighbour_lists(centroids)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, lists = shared.value
        for _, found in unpacked(batches):
            own, _ = nearest(found, centroids, lists)
            sums = np.zeros(centroids.shape, np.int64)
            np.add.at(sums, own, found)
            many = np.bincount(own, minlength=len(centroids))
            rows = np.flatnonzero(many)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(many[rows]), pa.array(list(sums[rows]), pa.list_(pa.int64()))],
                                             ["cluster", "many", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster bigint, many bigint, sums array<bigint>")
    # A row for each centroid and component, whatever the number of vectors.
    means = parts.select("cluster", "many", F.posexplode("sums")).groupBy("cluster", "pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("total"), F.sum("many").alias("many")).collect()
    centroids = centroids.copy()
    for row in means:
        centroids[row["cluster"], row["pos"]] = int(row["total"]) // row["many"]
    return centroids


def clustered(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Each row of ``vectors`` (key, vector) with its ``cluster`` and squared
    ``distance`` after so many rounds, and the final centroids. Rounds that
    would change nothing any more are left out."""
    for _ in range(rounds if len(centroids) else 0):
        centroids, before = moved(vectors, centroids), centroids
        if np.array_equal(centroids, before):
            break
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = neighbour_lists(shared.value) if len(shared.value) else None
        for batch, found in unpacked(batches):
            own, distance = nearest(found, shared.value, lists)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(own.astype(np.int32)), pa.array(distance)],
                                             ["key", "cluster", "distance"])

    return vectors.mapInArrow(assign, "key bigint, cluster int, distance bigint"), centroids


def vector_clusters(spark: SparkSession, folder: str, size: int = 64, count: int = 8, rounds: int = 10,
                    seed: int = 3) -> DataFrame:
    """The cluster of every embedding, with the squared distances summed over
    the cluster and over all, and a digest of the cluster's centroid."""
    ship_package(spark)
    vectors = staged(whole_vectors(read_table(spark, folder, "embeddings"), size), "whole-vectors")
    rows, centroids = clustered(vectors, first_centroids(vectors, count, seed), rounds)
    rows = staged(rows, "vector-clusters")
    inertia = {r["cluster"]: int(r["inertia"]) for r in rows.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}  # a row for each centroid
    about = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
