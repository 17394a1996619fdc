"""Cluster vectors around centroids, in exact integer arithmetic.

Every vector's distances to a few fixed pivots are measured once. Pivots and
vector span a simplex, and its apex coordinates are kept beside the vector. The
distance of two apexes bounds the true distance from both sides, so that most
centroids are ruled out before any vector is compared with them in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.llm import blocks

CENTROIDS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
SEED = 3
PIVOTS = 64  # vectors without any grouping need about as many as they have components
LARGEST = 1 << 27  # squared distances of up to 128 such components fit 64 bits
SLICE_ROWS = 4096
CACHED = "vec_id long, vector array<int>, apex array<double>"


class Simplex:
    """The base that pivots span, in which every vector is an apex.

    An apex has one coordinate for each dimension of the base and its height above it. Pivots that lie
    (nearly) in the base of those before them are left out, as they would blur the coordinates.
    """

    def __init__(self, pivots: np.ndarray) -> None:
        edges = (pivots - pivots[:1]).astype(float)
        held, rows = [0], np.empty((0, 0))
        for k in range(1, len(pivots)):
            products = edges[held[1:]] @ edges[k]
            inside = np.linalg.solve(rows, products) if len(rows) else products
            height = edges[k] @ edges[k] - inside @ inside
            if height > 1e-3 * (edges[k] @ edges[k]):
                rows = np.pad(rows, ((0, 1), (0, 1)))
                rows[-1] = [*inside, np.sqrt(height)]
                held.append(k)
        self._first, self._edges = pivots[0], edges[held]
        self._lengths = (self._edges**2).sum(1)
        self._to_coordinates = np.linalg.inv(rows) if len(rows) else rows

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance of every vector to every pivot."""
        moved = (vectors - self._first).astype(float)
        return (moved**2).sum(1)[:, None] - 2 * moved @ self._edges.T + self._lengths

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        products = (distances[:, :1] + self._lengths[1:] - distances[:, 1:]) / 2
        inside = products @ self._to_coordinates.T
        height = np.sqrt(np.maximum(distances[:, 0] - (inside**2).sum(1), 0))
        return np.column_stack((inside, height))


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centres may be nearest to each vector, going by the bounds that their apexes set."""
    norms, others = (apexes**2).sum(1)[:, None], (centres**2).sum(1)
    least = norms - 2 * apexes @ centres.T + others
    most = least + 4 * apexes[:, -1:] * centres[:, -1]
    slack = 1e-5 * (norms + others)  # far above what rounding can add up to
    return least - slack <= (most + slack).min(1, keepdims=True)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centres: np.ndarray, centre_apexes: np.ndarray) -> np.ndarray:
    """Number of the centre nearest to each vector; of equally near ones the first."""
    open_ = possible(apexes, centre_apexes)
    found = open_.argmax(1)
    unsure = np.flatnonzero(open_.sum(1) > 1)
    best = np.full(len(unsure), np.iinfo(np.int64).max)
    for j, centre in enumerate(centres):
        at = np.flatnonzero(open_[unsure, j])
        distance = ((vectors[unsure[at]] - centre) ** 2).sum(1)
        nearer = distance < best[at]
        best[at[nearer]], found[unsure[at[nearer]]] = distance[nearer], j
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    scaled = np.floor(_matrix(column).astype(float) * scale)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise OverflowError(f"a component times {scale} exceeds {LARGEST}: distances would not fit 64 bits")
    return scaled.astype(np.int64)


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    scale: int = SCALE, seed: int = SEED, pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """Deal the rows of ``vectors`` (vec_id long, embedding) to ``k`` clusters.

    Returns vec_id, cluster and distance (squared) of every row, and the centroids. Components count as
    floor(``scale`` * x). The first centroids are the vectors whose ``seed``:vec_id has the smallest SHA-256;
    in each round they move to the floored mean of their vectors, and an empty one stays. Ties go to the
    lower number. Rows take no part if the vector is null, has another number of components, or holds a null
    or non-finite one. Repeated rows count each. With fewer than ``k`` vectors there are as many clusters as
    vectors; without any, no rows and no centroids. A null vec_id is chosen last. Components beyond
    ``LARGEST`` stop the job.

    A round sends one sum for each cluster and batch through the shuffle and ``k`` of them to the driver.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    kept = vectors.select("vec_id", x).where(
        (F.size(x) == components) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "embedding").limit(max(k, pivots)).select("embedding").toArrow()
    start = _whole_numbers(first.column(0).combine_chunks(), scale)
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), start
    simplex, centres = Simplex(start[:pivots]), start[:k]

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            whole = _whole_numbers(part.column("embedding"), scale)
            yield pa.record_batch({"vec_id": part.column("vec_id"), "vector": _lists(whole.astype(np.int32)),
                                   "apex": _lists(simplex.apexes(simplex.distances(whole)))})

    with blocks.Scratch(spark) as scratch:
        cached = scratch.table(kept.mapInArrow(prepare, CACHED), "vectors")
        for _ in range(rounds):
            centres = _moved(cached, centres, simplex)
        apexes = simplex.apexes(simplex.distances(centres))

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _parts(batches):
                whole = _matrix(part.column("vector")).astype(np.int64)
                found = nearest(whole, _matrix(part.column("apex")), centres, apexes)
                yield pa.record_batch({"vec_id": part.column("vec_id"), "cluster": found.astype(np.int32),
                                       "distance": ((whole - centres[found]) ** 2).sum(1)})

        return blocks.materialise(cached.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centres


def _moved(cached: DataFrame, centres: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The floored mean of every centre's vectors."""
    apexes = simplex.apexes(simplex.distances(centres))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for part in _parts(batches):
            whole = _matrix(part.column("vector")).astype(np.int64)
            found = nearest(whole, _matrix(part.column("apex")), centres, apexes)
            counts += np.bincount(found, minlength=len(centres))
            for j in np.unique(found):
                sums[j] += whole[found == j].sum(0)
        yield pa.record_batch({"cluster": np.arange(len(centres), dtype=np.int32), "n": counts, "sums": _lists(sums)})

    added = cached.mapInArrow(add_up, "cluster int, n long, sums array<long>").where("n > 0").select(
        "cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    moved = centres.copy()
    for row in added.collect():  # one for each component of a centre
        moved[row["cluster"], row["pos"]] = row["total"] // row["n"]
    return moved


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, how far it lies from the centroid, and how tight the clusters are."""
    assigned, centres = cluster_vectors(blocks.table(spark, root, "embeddings"))
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    if not inertia:
        return assigned.selectExpr("*", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    facts = blocks.small_table(
        spark, [(j, held, sum(inertia.values()), ",".join(map(str, centres[j]))) for j, held in inertia.items()],
        ["cluster", "cluster_inertia", "inertia", "centroid"]).withColumn("cluster", F.col("cluster").cast("int"))
    return assigned.join(F.broadcast(facts), "cluster").select(  # one row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
