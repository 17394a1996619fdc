"""Nearest neighbours through an inverted multi-index.

Vectors are cut in halves and each half is matched to its nearest centroid; a
pair of centroids names a cell. A query visits cells by the summed distance of
their two centroids until it has met a set share of all vectors, and ranks what
it met by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from vatio.llm import blocks

NEAREST = 10
CENTROIDS = 32
VISITED_SHARE = 0.6
TRAINING_VECTORS = 20_000
BLOCK_ROWS = 4096
QUERY_STEP = 100


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vec_id with the vector as doubles.

    Left out are nulls, zero vectors, those with a null or non-finite component and those not as long as most.
    A vec_id with several vectors keeps the smallest, component by component.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    good = vectors.select("vec_id", x.alias("embedding")).where("vec_id is not null").where(
        finite & F.exists(x, lambda v: v != 0))
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("embedding") == (sizes["size"] if sizes else 0)).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"))


def _square_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(1).permutation(len(centres))[:k]]
    for _ in range(rounds):
        nearest = _square_distances(points, centres).argmin(1)
        for j in np.unique(nearest):
            centres[j] = points[nearest == j].mean(0)
    return centres


def cells_by_distance(one: np.ndarray, two: np.ndarray) -> Iterator[tuple[int, int]]:
    """Centroid pairs by the sum of their distances, given the distances in each half."""
    first, second = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
    heap = [(one[first[0]] + two[second[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(first[i]), int(second[j])
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (one[first[i + 1]] + two[second[0]], i + 1, 0))
        if j + 1 < len(second):
            heapq.heappush(heap, (one[first[i]] + two[second[j + 1]], i, j + 1))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False)).reshape(len(column), -1)


def _rank_block(queries: pa.Table, found: pa.Table, nearest: int) -> pa.Table:
    """Each query's nearest vectors in one block of a cell, by exact distance and then vec_id."""
    out: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(found):
        points = _matrix(found.column("embedding").combine_chunks())
        ids, asked = found.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
        for query, vector in zip(asked, _matrix(queries.column("embedding").combine_chunks())):
            score = np.sqrt(((points - vector) ** 2).sum(axis=1))
            score[ids == query] = np.inf
            limit = np.partition(score, nearest - 1)[nearest - 1] if len(score) > nearest else np.inf
            close = np.flatnonzero((score <= limit) & (ids != query))
            close = close[np.lexsort((ids[close], score[close]))[:nearest]]
            out.append((np.full(len(close), query), ids[close], score[close]))
    query, vec, score = (np.concatenate(x) for x in zip(*out)) if out else ([], [], [])
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                     "score": pa.array(score, pa.float64())})


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST,
                    share: float = VISITED_SHARE) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) that ``is_query`` picks, its ``nearest`` others.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance; ties go to the smaller vec_id.
    A query visits cells until they hold ``share`` of all vectors and at least ``nearest`` + 1; centroids are
    fitted on at most ``TRAINING_VECTORS`` vectors. Cells and their visits are dealt in blocks of
    ``BLOCK_ROWS``, so a cell that holds most vectors is many small tasks.
    """
    spark = vectors.sparkSession
    good = blocks.materialise(usable_vectors(vectors), "vectors")
    total = good.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = good.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * 0.9 * TRAINING_VECTORS / total)
    rows = (sample if total > TRAINING_VECTORS else good).select("embedding").limit(TRAINING_VECTORS).toArrow()
    points = _matrix(rows.column("embedding").combine_chunks())
    half = points.shape[1] // 2
    halves = [centroids(points[:, :half], CENTROIDS), centroids(points[:, half:], CENTROIDS)]
    across = len(halves[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding"))
            one, two = (_square_distances(p, c).argmin(1) for p, c in zip((x[:, :half], x[:, half:]), halves))
            yield batch.append_column("cell", pa.array(one * across + two, pa.int32()))

    index = blocks.materialise(good.mapInArrow(assign, "vec_id long, embedding array<double>, cell int"), "cells")
    held = {r["cell"]: r["count"] for r in index.groupBy("cell").count().collect()}  # at most CENTROIDS squared
    enough = max(nearest + 1, share * total)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding"))
            ones, twos = (_square_distances(p, c) for p, c in zip((x[:, :half], x[:, half:]), halves))
            query, cells = [], []
            for k in range(len(x)):
                met = 0
                for i, j in cells_by_distance(ones[k], twos[k]):
                    n = held.get(i * across + j, 0)
                    if n:
                        query.append(k), cells.append(i * across + j)
                        met += n
                        if met >= enough:
                            break
            rows = batch.take(pa.array(query, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells, pa.int32())], ["query_id", "embedding", "cell"])

    visits = blocks.materialise(good.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").mapInArrow(
        visit, "query_id long, embedding array<double>, cell int"), "visits")
    asked = {r["cell"]: r["count"] for r in visits.groupBy("cell").count().collect()}
    parts = spark.createDataFrame(
        [(c, -(-n // BLOCK_ROWS), -(-asked[c] // BLOCK_ROWS)) for c, n in held.items() if c in asked],
        "cell int, parts int, query_parts int")

    def dealt(rows: DataFrame, key: str, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        """Each row goes to one block of its own side and meets every block of the other."""
        return rows.join(F.broadcast(parts), "cell").withColumns({
            names[0]: F.pmod(F.xxhash64(key), F.col(own)).cast("int"),
            names[1]: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}).drop("parts", "query_parts")

    queries = dealt(visits, "query_id", "query_parts", "parts", ("query_part", "part"))
    found = dealt(index, "vec_id", "parts", "query_parts", ("part", "query_part"))
    keys = ["cell", "part", "query_part"]
    ranked = queries.groupBy(*keys).cogroup(found.groupBy(*keys)).applyInArrow(
        lambda a, b: _rank_block(a, b, nearest), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return nearest_vectors(blocks.table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
