"""Documents whose sets of word n-grams are nearly the same.

MinHash signatures are cut into bands; documents that agree on a band are
candidates, and every pair of candidates is verified on the full n-gram sets.
Pairs never become rows: a task compares a block of documents with another and
returns, for each document, its number of links and one document it reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.llm import blocks
from vatio.llm.components import components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128
SLICE_BYTES = 1 << 18
BLOCK_ROWS = 1024
BLOCK_GRAMS = 4 << 20


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice that finds a pair of that similarity with that chance."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, most_hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    return best


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 32-bit hashes of each row's distinct word n-grams, row after row, and where each row begins.

    A row with fewer than ``n`` words has one n-gram, all its words; a row without a word has none.
    """
    tokens, _, first = blocks.words(*blocks.flat(pc.utf8_lower(texts)))
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(tokens))
    hashed = blocks.grams(tokens, n)
    short = np.flatnonzero((counts > 0) & (counts < n))
    for r in short:
        whole = np.full(1, counts[r], np.uint64)
        for k in range(first[r], first[r + 1]):
            whole = blocks.mixed(whole * blocks.MIX + tokens[k])
        hashed[first[r]] = whole[0]
    full = (at + n <= first[row + 1]) | ((at == first[row]) & (counts[row] < n))
    keys = np.sort(row[full].astype(np.uint64) << np.uint64(32) | hashed[full] >> np.uint64(32))
    keep = np.ones(len(keys), bool)
    keep[1:] = keys[1:] != keys[:-1]
    keys = keys[keep]
    return keys.astype(np.uint32), np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(32))


def _sketches(texts: pa.Array, n: int, bands: int, rows: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """A 128-bit key of each row's n-gram set, its band hashes and the set itself; null without a word."""
    grams, first = gram_sets(texts, n)
    some = np.flatnonzero(np.diff(first))
    starts = first[some]
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)
    spread = blocks.mixed(grams.astype(np.uint64) + np.uint64(1))
    base = (spread >> np.uint64(32)).astype(np.uint32)
    band_hash = np.zeros((len(some), bands), np.uint64)
    if len(some):
        for k in range(bands * rows):
            value = base * factors[k]
            value ^= value >> np.uint32(15)
            least = np.minimum.reduceat(value * (shifts[k] | np.uint32(1)), starts)
            band_hash[:, k // rows] = blocks.mixed(band_hash[:, k // rows] * blocks.MIX + least + np.uint64(k + 1))
        key = np.stack([np.add.reduceat(spread, starts), np.add.reduceat(blocks.mixed(spread), starts)], axis=1)
    valid = np.zeros(len(texts), bool)
    valid[some] = True
    take = pa.array(np.cumsum(valid) - 1, pa.int64(), mask=~valid)
    if not len(some):
        return (pa.nulls(len(texts), pa.binary()), pa.nulls(len(texts), pa.list_(pa.int64())),
                pa.nulls(len(texts), pa.binary()))
    keys = pa.array([x.tobytes() for x in key], pa.binary())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * bands, pa.int32()), band_hash.view(np.int64).ravel())
    sets = pa.array([grams[first[r] : first[r + 1]].tobytes() for r in some], pa.binary())
    return keys.take(take), lists.take(take), sets.take(take)


def _compare(grams: list[np.ndarray], side: np.ndarray, across: bool, similarity: float) -> np.ndarray:
    """Which pairs reach the similarity; ``across``, only pairs from different sides."""
    sizes = np.array([len(g) for g in grams], np.float32)
    row = np.repeat(np.arange(len(grams)), sizes.astype(np.int64))
    seen, code, often = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = often[code] > 1
    row, code = row[shared], (np.cumsum(often > 1) - 1)[code[shared]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.zeros((len(grams), len(grams)), np.float32)
    width = max(64, (8 << 20) // len(grams) // 4)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        low, high = np.searchsorted(code, (start, start + width))
        part = np.zeros((len(grams), min(width, int(code[-1]) + 1 - start)), np.float32)
        part[row[low:high], code[low:high] - start] = 1
        common += part @ part.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    return linked & (side[:, None] != side[None, :]) if across else linked


def _verify(table: pa.Table, similarity: float) -> pa.Table:
    """Links of each node in one pair of blocks, weighted by copies, and the smallest node it reaches here."""
    node = table.column("node").to_numpy()
    grams = [np.frombuffer(x, np.uint32) for x in table.column("grams").to_pylist()]
    across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
    side = table.column("block").to_numpy() == table.column("high").to_numpy()
    linked = _compare(grams, side, across, similarity)
    links = linked.astype(np.float64) @ table.column("copies").to_numpy()
    reach = node.copy()
    while True:
        nearest = np.minimum(reach, np.where(linked, reach[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (nearest == reach).all():
            break
        reach = nearest
    return pa.table({"node": node, "links": links.astype(np.int64), "reach": reach})


def similar_classes(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key, class_id, class_text_key and n_links.

    ``n_links`` counts the other rows whose n-gram sets reach the similarity; rows joined by a chain of
    links share ``class_id``, the smallest doc_id among them. Case and punctuation don't count. A null text
    or one without a word has no links and is a class of its own. Repeated rows are copies of each other.
    The text keys are MD5 sums, the second that of the class's first document; they tell rows of one doc_id apart.
    """
    with blocks.Scratch(docs.sparkSession) as scratch:
        return blocks.materialise(_classes(docs, words, similarity, recall, scratch), "classes")


def _classes(docs: DataFrame, words: int, similarity: float, recall: float, scratch: blocks.Scratch) -> DataFrame:
    bands, rows = choose_bands(similarity, recall)
    source = docs.select("doc_id", F.md5("text").alias("text_key"), "text")
    schema = blocks.nullable(source.drop("text").schema, "set_key binary, bands array<bigint>, grams binary")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks.text_slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *_sketches(part.column("text"), words, bands, rows)],
                    names=schema.names)

    sketches = scratch.table(source.mapInArrow(sketch, schema), "sketches")
    sets = scratch.table(
        sketches.where("set_key is not null").groupBy("set_key")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("first_row"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "sets")
    banded = sets.select("node", F.posexplode("bands").alias("band", "hash")).select(
        "node", F.xxhash64("band", "hash").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last")
    near = components(banded.join(shared, "bucket").select(F.col("node").alias("a"), "b"), scratch)

    members = near.join(sets.select("node", "set_key", "copies"), "node")
    full = members.join(sketches.select("set_key", "grams"), "set_key").groupBy("node").agg(
        F.first("component").alias("component"), F.first("copies").alias("copies"), F.first("grams").alias("grams"))
    full = scratch.table(full, "candidates")
    parts = scratch.table(full.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.length("grams")) / (4 * BLOCK_GRAMS))).cast("int").alias("parts"))
        .where("parts > 1"), "parts")
    paired = (full.join(parts, "component", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "node", "copies", "grams"))
    # dealt by all three keys: a join on the component alone would leave a large component's blocks in one task
    verified = scratch.table(
        paired.repartition("component", "low", "high").groupBy("component", "low", "high").applyInArrow(
            lambda table: _verify(table, similarity), "node long, links long, reach long"), "links")
    linked = verified.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(verified.select(F.col("node").alias("a"), F.col("reach").alias("b")), scratch)
    classes = (sets.select("set_key", "node", "copies", "first_row").join(linked, "node", "left")
               .join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = classes.groupBy("component").agg(F.min("first_row").alias("class"))
    by_set = classes.join(named, "component").select(
        "set_key", "class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    own = F.coalesce("class", F.struct("doc_id", "text_key"))
    return sketches.select("doc_id", "text_key", "set_key").join(by_set, "set_key", "left").select(
        "doc_id", "text_key", own["doc_id"].alias("class_id"), own["text_key"].alias("class_text_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return similar_classes(blocks.table(spark, root, "documents")).select("doc_id", "class_id", "n_links")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies."""
    docs, own = blocks.set_aside(docs, "text_key")
    first = similar_classes(docs).select(F.col("class_id").alias("doc_id"), F.col("class_text_key").alias("text_key")).distinct()
    keyed = docs.withColumn("text_key", F.md5("text"))
    same = keyed["doc_id"].eqNullSafe(first["doc_id"]) & keyed["text_key"].eqNullSafe(first["text_key"])
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select(*own)
