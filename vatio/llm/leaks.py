"""Find benchmark passages in documents, copied exactly or with some edits.

A passage within an edit budget shares a known number of character q-grams
with the text, all on neighbouring diagonals (q-gram lemma). Regions that reach
that number are aligned within their band of diagonals; the rest cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.llm import blocks

Q = 8
EDIT_SHARE = 0.1
SHORTEST = Q
SLICE_BYTES = 1 << 20
PASSAGE_BYTES = 8 << 20
LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int64())]))


@dataclass
class PassageIndex:
    """Passages as bytes one after another, and where each of their q-grams stands."""

    ids: list[int]
    data: np.ndarray
    first: np.ndarray
    budget: np.ndarray
    needed: np.ndarray
    filter: np.ndarray
    grams: np.ndarray
    postings: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters, digits and non-ASCII bytes alone; where each row begins; each byte's place in its row."""
    data, rows = blocks.flat(pc.utf8_lower(texts))
    at = np.flatnonzero(blocks.WORD_BYTE[data])
    first = np.searchsorted(at, rows)
    return data[at], first, at - np.repeat(rows[:-1], np.diff(first))


def _q_grams(data: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from each place on as one number."""
    padded = np.concatenate((data, np.zeros(Q, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded, (len(data), Q), (1, 1)).copy().view("<u8").ravel()


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * blocks.MIX) >> np.uint64(64 - 22)


def index_passages(ids: list[int], texts: list[str | None], edit_share: float = EDIT_SHARE) -> PassageIndex:
    data, first, _ = _plain(pa.array(texts, pa.string()))
    size = np.diff(first)
    budget = np.minimum((edit_share * size).astype(np.int64), np.maximum(size - Q, 0) // Q)
    grams = _q_grams(data)
    item = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(data)) - first[item]
    use = np.flatnonzero((place + Q <= size[item]) & (size[item] >= SHORTEST))
    use = use[np.argsort(grams[use], kind="stable")]
    values, start = np.unique(grams[use], return_index=True)
    bits = np.zeros(1 << 22, bool)
    bits[_slot(values)] = True
    return PassageIndex(ids, data, first, budget, size - Q + 1 - Q * budget, bits, values,
                        np.append(start, len(use)), item[use], place[use])


def _regions(data: np.ndarray, first: np.ndarray, index: PassageIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, passage and lowest diagonal of every band with enough shared q-grams."""
    grams = _q_grams(data)
    at = np.flatnonzero(index.filter[_slot(grams)])
    found = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    real = index.grams[found] == grams[at]
    at, found = at[real], found[real]
    # a match needs this many hits within the longest passage's reach, whichever passage it is
    usable = np.diff(index.first) >= SHORTEST
    least = int(index.needed[usable].min(initial=1))
    reach = int((np.diff(index.first) + index.budget)[usable].max(initial=0))
    if least > 1 and len(at):
        dense = np.zeros(len(at) + 1, np.int64)
        start = np.arange(len(at) - least + 1)
        start = start[at[start + least - 1] - at[start] <= reach] if len(start) else start
        np.add.at(dense, start, 1)
        np.add.at(dense, start + least, -1)
        keep = np.cumsum(dense)[:-1] > 0
        at, found = at[keep], found[keep]
    times = index.postings[found + 1] - index.postings[found]
    hit = np.repeat(index.postings[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
    at, item = np.repeat(at, times), index.item[hit]
    row = np.searchsorted(first, at, side="right") - 1
    inside = at + Q <= first[row + 1]
    at, item, hit, row = at[inside], item[inside], hit[inside], row[inside]
    width = np.maximum(index.budget, 1)[item]
    diagonal = at - first[row] - index.place[hit] + np.diff(index.first)[item]  # never below 0
    band = diagonal // width
    longest = int(np.diff(first).max(initial=0)) + int(np.diff(index.first).max(initial=0)) + 2
    both = np.concatenate((band, np.maximum(band - 1, 0)))  # each band covers two steps, so bands overlap by half
    key = (np.tile(row, 2) * len(index.ids) + np.tile(item, 2)) * longest + both
    key = np.concatenate((key[: len(band)], key[len(band):][band > 0]))
    key, n = np.unique(key, return_counts=True)
    pair, band = key // longest, key % longest
    enough = n >= index.needed[pair % len(index.ids)]
    pair, band = pair[enough], band[enough]
    item = pair % len(index.ids)
    return pair // len(index.ids), item, band * np.maximum(index.budget, 1)[item] - np.diff(index.first)[item]


def _align(data: np.ndarray, first: np.ndarray, row: np.ndarray, item: np.ndarray, diagonal: np.ndarray,
           index: PassageIndex) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn the whole passage into a stretch of the row near the diagonal, and where it ends."""
    size, budget = np.diff(index.first)[item], index.budget[item]
    band = np.arange(int(4 * max(1, budget.max())) + 2)
    start = diagonal - budget
    cost = np.zeros((len(row), len(band)), np.int32)
    edits, end = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
    for step in range(int(size.max())):
        place = start[:, None] + step + band
        inside = (place >= 0) & (place < np.diff(first)[row][:, None])
        text = data[np.where(inside, first[row][:, None] + place, 0)]
        letter = index.data[np.minimum(index.first[item] + step, len(index.data) - 1)]
        now = cost + ((text != letter[:, None]) | ~inside)
        now[:, :-1] = np.minimum(now[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(now - band, axis=1) + band
        done = size == step + 1
        edits[done] = cost[done].min(axis=1)
        end[done] = start[done] + step + 1 + cost[done].argmin(axis=1)
    return edits, end


def _find(texts: pa.Array, index: PassageIndex) -> pa.Array:
    data, first, source = _plain(texts)
    rows = len(texts)
    none = pa.array([[]] * rows, LEAKS)
    if not len(data) or not len(index.grams):
        return none
    row, item, diagonal = _regions(data, first, index)
    if not len(row):
        return none
    edits, end = np.empty(len(row), np.int64), np.empty(len(row), np.int64)
    for k in range(0, len(row), 512):
        part = slice(k, k + 512)
        edits[part], end[part] = _align(data, first, row[part], item[part], diagonal[part], index)
    good = edits <= index.budget[item]
    row, item, edits, end = row[good], item[good], edits[good], end[good]
    order = np.lexsort((end, edits, item, row))
    best = order[np.unique((row * len(index.ids) + item)[order], return_index=True)[1]]
    row, item, edits, end = row[best], item[best], edits[best], end[best]
    start = np.clip(end - np.diff(index.first)[item], 0, np.diff(first)[row] - 1)
    found = pa.StructArray.from_arrays(
        [pa.array(index.ids, pa.int64()).take(pa.array(item)), pa.array(edits, pa.int32()),
         pa.array(source[first[row] + start], pa.int64())], fields=list(LEAKS.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), found, type=LEAKS)


def find_leaks(docs: DataFrame, passages: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Add ``leaks`` to every row of ``docs``: the passages (item_id, text) that its text holds.

    A passage counts if at most ``edit_share`` of its bytes were changed, case, space and punctuation aside
    (but no more than one for every ``Q`` letters after the first ``Q``, which matters below 32 letters);
    each is listed once, with its fewest edits and about where it starts, in bytes. Null and empty texts hold
    none; passages that are null or shorter than ``SHORTEST`` letters say nothing and match nothing. Passages
    are read in blocks of ``PASSAGE_BYTES``; each block is sent to all tasks and takes one pass.
    A column named ``leaks`` is replaced.
    """
    docs = docs.drop("leaks").withColumn("leaks", F.expr("cast(array() as array<struct<item_id: bigint, edits: int, start: bigint>>)"))
    for k, (ids, texts) in enumerate(_passage_blocks(passages)):
        docs = _one_pass(blocks.materialise(docs, "leaks") if k else docs, index_passages(ids, texts, edit_share))
    return docs


def _passage_blocks(passages: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, held = [], [], 0
    for row in passages.where("text is not null and item_id is not null").select("item_id", "text").toLocalIterator():
        if ids and held + len(row["text"]) > PASSAGE_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(row["item_id"]), texts.append(row["text"])
        held += len(row["text"])
    if ids:
        yield ids, texts


def _one_pass(docs: DataFrame, index: PassageIndex) -> DataFrame:
    """Add the leaks of one block of passages to those found before."""
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks.text_slices(batch, "text", SLICE_BYTES):
                before, now = part.column("leaks").to_pylist(), _find(part.column("text"), sent.value).to_pylist()
                leaks = pa.array([a + b for a, b in zip(before, now)], LEAKS)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], leaks], names=part.schema.names)

    return docs.mapInArrow(run, blocks.nullable(docs.schema))


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in a document, with its number of edits."""
    docs = blocks.table(spark, root, "documents").select("doc_id", "text")
    found = find_leaks(docs, blocks.table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    docs, own = blocks.set_aside(docs, "leaks")
    return find_leaks(docs, blocks.table(spark, root, "benchmark")).where(F.size("leaks") == 0).select(*own)
