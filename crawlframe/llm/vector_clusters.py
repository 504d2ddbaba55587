"""Clusters of integer vectors around centroids, by tables of squared differences.

Components are scaled and rounded down to integers, so that sums and distances are exact and do
not depend on the order of rows. For each dimension, the squared difference of every value that
occurs to every centroid is tabulated once; a vector's distances are then entries of these tables,
gathered and added up. Tables hold the values of one batch of rows at a time. Between rounds only
one sum per centroid and dimension reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

SCALE = 256
#: Components are held within these bounds, so that the distance of any two vectors fits 64 bits.
LARGEST = 1 << 27


def scaled_vectors(vectors: DataFrame, dimensions: int, vec_id: str, column: str) -> DataFrame:
    """Whole vectors as integers: (vec_id, parts). Others, of another length or not finite, are left out."""
    whole = (F.size(column) == dimensions) & F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(column, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    return vectors.where(whole).select(F.col(vec_id).alias("vec_id"), scaled.alias("parts"))


def squared_distances(parts: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of every row of ``parts`` to every centroid."""
    total = np.zeros((len(parts), len(centroids)), np.int64)
    for dimension in range(parts.shape[1]):
        values, place = np.unique(parts[:, dimension], return_inverse=True)
        table = (values[:, None].astype(np.int64) - centroids[:, dimension]) ** 2
        total += table[place]
    return total


def _rows(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _moved(scaled: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of the vectors nearest to it, or in place if there are none."""
    dimensions = centroids.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            parts = _rows(batch.column(0), dimensions)
            nearest = squared_distances(parts, centroids).argmin(axis=1)
            counts += np.bincount(nearest, minlength=len(centroids))
            np.add.at(sums, nearest, parts)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    found = (scaled.select("parts").mapInArrow(summed, "cluster long, n long, sums array<long>").groupBy("cluster")
             .agg(F.sum("n"), F.array(*[F.sum(F.col("sums")[d]) for d in range(dimensions)])).collect())
    moved = centroids.copy()
    for cluster, n, sums in found:
        moved[cluster] = np.array(sums, np.int64) // n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, seed: int = 0,
                    vec_id: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every whole vector, as (vec_id, cluster, distance), and the centroids.

    The first centroids are the vectors whose ids, hashed with ``seed``, come first. On equal
    distances the smaller number wins. Vectors that are null, of another length, or hold a null or
    a number that isn't finite get no row. Repeated rows count and get a row each; if there are
    fewer vectors than ``clusters``, there are as many centroids, and none for an empty table.
    """
    work_dir(vectors.sparkSession)
    scaled = scaled_vectors(vectors, dimensions, vec_id, column).checkpoint()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = scaled.orderBy(drawn, "parts").limit(clusters).select("parts").collect()
    centroids = np.array([r.parts for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(scaled, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(_rows(batch.column(1), dimensions), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(distances.argmin(axis=1).astype(np.int32)), pa.array(distances.min(axis=1))],
                names=["vec_id", "cluster", "distance"])

    kind = scaled.schema["vec_id"].dataType.simpleString()
    return scaled.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds each cluster's and the whole table's summed distance, and a digest of the centroid."""
    spark = assigned.sparkSession
    assigned = assigned.checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(k, inertia[k], sum(inertia.values()), digests[k]) for k in sorted(inertia)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
