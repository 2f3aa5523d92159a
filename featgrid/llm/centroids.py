"""Cluster vectors around centroids, comparing each vector with few of them.

Arithmetic is on whole numbers, so results do not depend on the order of rows. The
squared distances from a vector to the first centroids, the pivots, are taken once and
kept as the apex of a simplex: its place in the space that the pivots span, and its
height above it. Two apexes bound the distance of their vectors from below, as if both
heights pointed the same way, and from above, as if they pointed apart. Centroids whose
lower bound exceeds another's upper bound cannot be the nearest; the others are compared
exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.llm.files import stored
from featgrid.llm.text import read_table

#: Components as whole numbers stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Vectors that are compared at once.
SLICE = 2048
#: Share of the squared lengths by which rounding may move a bound.
ROUNDING = 1e-6
DESCRIBED = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
CLUSTERED = f"vec_id long, {DESCRIBED.replace(', ', ', distance long, ', 1)}"


class Simplex:
    """The space spanned by pivots, in which vectors are known by their distances to the pivots alone."""

    def __init__(self, points: np.ndarray):
        self.pivots, self.root = points[:1], np.zeros((0, 0))
        while len(self.pivots) < len(points):
            apexes = self.apexes(points)
            if apexes[:, -1].max() ** 2 <= ROUNDING * (apexes**2).sum(axis=1).max():
                break  # every other point lies in the span already
            self.pivots = np.vstack([self.pivots, points[apexes[:, -1].argmax()]])
            between = squared_distances(self.pivots, self.pivots)
            self.root = np.linalg.cholesky((between[1:, :1] + between[:1, 1:] - between[1:, 1:]) / 2)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates in the span of the pivots, then the height above it."""
        to_pivots = squared_distances(vectors, self.pivots)
        from_first = squared_distances(self.pivots[1:], self.pivots[:1])
        flat = np.linalg.solve(self.root, (to_pivots[:, 0] + from_first - to_pivots[:, 1:].T) / 2).T
        height = np.sqrt(np.maximum(to_pivots[:, 0] - (flat**2).sum(axis=1), 0))
        return np.column_stack([flat, height])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([((left - one) ** 2).sum(axis=1) for one in right]).T.reshape(len(left), len(right)).astype("float64")


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equals, and its squared distance; ``centres`` are their apexes."""
    sizes = (apexes**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    lower = sizes - 2 * apexes @ centres.T
    upper = lower + 4 * apexes[:, -1:] * centres[:, -1]
    row, column = np.nonzero(lower - ROUNDING * sizes <= (upper + ROUNDING * sizes).min(axis=1, keepdims=True))
    exact = np.full(lower.shape, np.iinfo("int64").max)
    exact[row, column] = ((vectors[row] - centroids[column]) ** 2).sum(axis=1)
    return exact.argmin(axis=1), exact.min(axis=1)


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    """A column of lists of one length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Vectors of ``size`` finite components, each multiplied by ``scale`` and rounded down."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where((F.size("embedding") == size) & sound).select(F.col("vec_id").cast("long"), components.alias("components"))


def with_nearest(cached: DataFrame, simplex: Simplex, centroids: np.ndarray, schema: str, summed: bool) -> DataFrame:
    """The nearest centroid of each vector, or with ``summed`` the totals of each task over the vectors of a centroid."""
    centres = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centroids), np.zeros(len(centroids), "int64")
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                vectors = matrix(part["components"], "int64")
                cluster, distance = nearest(vectors, matrix(part["apex"], "float64"), centroids, centres)
                if not summed:
                    yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])
                for one in np.unique(cluster) if summed else ():
                    totals[one] += vectors[cluster == one].sum(axis=0)
                    members[one] += (cluster == one).sum()
        if summed:
            cluster, place = np.indices(totals.shape, "int32").reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": totals.ravel(), "members": members[cluster]})

    return cached.mapInArrow(assign, schema)


def moved(cached: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""
    parts = with_nearest(cached, simplex, centroids, "cluster int, place int, total long, members long", summed=True)
    sums = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("total", "members")]
    found = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(*sums).where("members > 0").collect():
        found[row["cluster"], row["place"]] = int(row["total"]) // int(row["members"])
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> DataFrame:
    """The cluster of each vector in the column ``embedding``, after so many moves of the centroids.

    Centroids start as the vectors whose identifiers have the smallest SHA-256. Vectors of another
    size, with a null, infinite or missing component, or with one of 2^27 or more after scaling are
    left out; those without a vec_id take part, and rows that repeat count as often as they occur.
    With fewer vectors than clusters, each is a centroid. An empty table gives an empty one. Sums
    of distances that exceed 64 bits are null.
    """
    spark, whole = vectors.sparkSession, whole_vectors(vectors, size, scale)
    digest = F.sha2(F.concat_ws("", F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(digest, "components").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], CLUSTERED)
    centroids = np.array([row["components"] for row in first], "int64")
    simplex = Simplex(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = pa.array(list(simplex.apexes(matrix(batch["components"], "int64"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["components"], apexes], ["vec_id", "components", "apex"])

    cached = stored(whole.mapInArrow(measure, "vec_id long, components array<int>, apex array<double>"), "centroid-distances")
    for _ in range(rounds):
        centroids = moved(cached, simplex, centroids)
    found = stored(with_nearest(cached, simplex, centroids, "vec_id long, cluster int, distance long", summed=False), "centroid-clusters")

    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("within"))
    within = {row["cluster"]: int(row["within"]) for row in sums.collect()}
    total = long_or_none(sum(within.values()))
    names = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    described = [(one, long_or_none(inertia), total, names[one]) for one, inertia in within.items()]
    # One row for each centroid.
    return found.join(F.broadcast(spark.createDataFrame(described, DESCRIBED)), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def long_or_none(number: int) -> int | None:
    return number if number < 1 << 63 else None


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``embeddings`` in 16 clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
