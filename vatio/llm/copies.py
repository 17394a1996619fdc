"""An index of live texts that finds exact copies, and lets texts come and go.

A text is known by the digest of what it says without white space. The index
deals digests to shares. A share stores its digests in order behind a cuckoo
filter of them: what the filter does not hold is new, and only what it may hold
is looked up among the stored digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.llm import blocks

SHARE_TEXTS = 1 << 17
STEP_ROWS = 1 << 14
SLOTS = 4
MOST_MOVES = 200
HOT_GROUPS = 1000
WHITE = b" \t\n\v\f\r"
NO_ID = np.iinfo(np.int64).max

DIGESTS = "doc_id long, row long, digest binary, points long, copies long"
INDEX = "share int, shares int, filter binary, texts binary"
TEXT = np.dtype([("digest", "S32"), ("copies", "<i8"), ("points", "<i8"), ("doc_id", "<i8"), ("row", "<i8")])


class CuckooFilter:
    """A 16-bit mark for every key, in one of two buckets of ``SLOTS``.

    It never misses a key it holds, and takes a few others for known.
    """

    def __init__(self, buckets: int = 1 << 10) -> None:
        self.slots = np.zeros((buckets, SLOTS), np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum((keys >> np.uint64(48)).astype(np.uint16), 1)  # 0 is an empty slot
        return marks, (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (blocks.mixed(marks.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        marks, bucket = self._places(keys)
        held = np.concatenate((self.slots[bucket], self.slots[self._other(marks, bucket)]), axis=1)
        return (held == marks[:, None]).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Take in new keys; false when one finds no place, after which the filter has to be built anew."""
        marks, bucket = self._places(keys)
        for move in range(MOST_MOVES):
            for _ in range(2):  # a free slot in either bucket; one key at a time enters each
                free = np.flatnonzero((self.slots[bucket] == 0).any(1))
                free = free[np.unique(bucket[free], return_index=True)[1]]
                self.slots[bucket[free], (self.slots[bucket[free]] == 0).argmax(1)] = marks[free]
                marks, bucket = np.delete(marks, free), np.delete(bucket, free)
                if not len(marks):
                    return True
                full = ~(self.slots[bucket] == 0).any(1)
                bucket = np.where(full, self._other(marks, bucket), bucket)
            full = np.flatnonzero(~(self.slots[bucket] == 0).any(1))
            full = full[np.unique(bucket[full], return_index=True)[1]]
            slot = (marks[full] + move) % SLOTS  # whose mark moves on to its other bucket
            moved = self.slots[bucket[full], slot]
            self.slots[bucket[full], slot] = marks[full]
            marks[full], bucket[full] = moved, self._other(moved, bucket[full])
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that the filter holds."""
        marks, bucket = self._places(keys)
        for mark, one, two in zip(marks, bucket, self._other(marks, bucket)):
            held = one if (self.slots[one] == mark).any() else two
            self.slots[held, (self.slots[held] == mark).argmax()] = 0


def _keys(digests: np.ndarray) -> np.ndarray:
    return np.frombuffer(digests.tobytes(), "<u8")[::4]


class Share:
    """Live texts in the order of their digests, behind a filter of them."""

    def __init__(self, texts: bytes = b"", slots: bytes = b"") -> None:
        self.texts = np.frombuffer(texts, TEXT).copy()
        self.filter = CuckooFilter()
        if slots:
            self.filter.slots = np.frombuffer(slots, np.uint16).reshape(-1, SLOTS).copy()

    def _live(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which digests are live, and the places of their texts."""
        live = np.flatnonzero(self.filter.may_hold(_keys(digests)))
        place = np.searchsorted(self.texts["digest"], digests[live])
        inside = place < len(self.texts)
        live, place = live[inside], place[inside]
        same = self.texts["digest"][place] == digests[live]
        return live[same], place[same]

    def add(self, texts: np.ndarray) -> None:
        """Take in combined texts: copies of live ones are counted there, all others become live."""
        live, place = self._live(texts["digest"])
        self.texts[place] = _better(self.texts[place], texts[live])
        new = np.delete(texts, live)
        self.texts = np.insert(self.texts, np.searchsorted(self.texts["digest"], new["digest"]), new)
        if len(new) and not self.filter.add(_keys(new["digest"])):
            size = len(self.filter.slots)
            while True:
                size *= 2
                self.filter = CuckooFilter(size)
                if self.filter.add(_keys(self.texts["digest"])):
                    break

    def remove(self, digests: np.ndarray) -> None:
        """Forget texts with all their copies; unknown ones are no matter."""
        live, place = self._live(np.unique(digests))
        self.filter.remove(_keys(self.texts["digest"][place]))
        self.texts = np.delete(self.texts, place)


def _better(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Of two rows for the same text the one that stays, with the copies of both."""
    wins = two["points"] > one["points"]
    for column in ("doc_id", "row"):
        tied = (two["points"] == one["points"]) & (two["doc_id"] == one["doc_id"] if column == "row" else True)
        wins |= tied & (two[column] < one[column])
    out = np.where(wins, two, one)
    out["copies"] = one["copies"] + two["copies"]
    return out


def _texts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """One text for each digest among ``rows``, in order."""
    out = np.empty(len(rows), TEXT)
    for name in ("copies", "points", "doc_id", "row"):
        out[name] = pc.fill_null(rows.column(name), int(NO_ID)).to_numpy()
    out["digest"] = np.frombuffer(b"".join(rows.column("digest").to_pylist()), "S32")
    order = np.lexsort((out["row"], out["doc_id"], -out["points"], out["digest"]))
    out = out[order]
    first = np.flatnonzero(np.concatenate((np.ones(len(out[:1]), bool), out["digest"][1:] != out["digest"][:-1])))
    copies = np.add.reduceat(out["copies"], first) if len(first) else []
    out = out[first]
    out["copies"] = copies
    return out


def _rows(texts: np.ndarray) -> dict[str, pa.Array]:
    digests = pa.Array.from_buffers(pa.binary(32), len(texts), [None, pa.py_buffer(texts["digest"].tobytes())])
    return {"doc_id": pa.array(texts["doc_id"], mask=texts["doc_id"] == NO_ID), "row": pa.array(texts["row"]),
            "digest": digests.cast(pa.binary()), "points": pa.array(texts["points"]), "copies": pa.array(texts["copies"])}


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        digests = [hashlib.sha256(t.as_buffer().to_pybytes().translate(None, WHITE)).digest() for t in texts]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "row": batch.column("row"), "digest": pa.array(digests, pa.binary()),
                               "points": pc.utf8_length(texts).cast(pa.int64()), "copies": np.ones(len(batch), np.int64)})


def digests(docs: DataFrame) -> DataFrame:
    """SHA-256 of every text of ``docs`` (doc_id long, text) without white space, and its length in code points."""
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(_digest, DIGESTS)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(_rows(_texts(batch)))


def _change(index: DataFrame, digested: DataFrame, remove: bool, shares: int) -> DataFrame:

    def change(key: tuple, held: pa.Table, rows: pa.Table) -> pa.Table:
        share = Share(held.column("texts")[0].as_py(), held.column("filter")[0].as_py()) if len(held) else Share()
        for at in range(0, len(rows), STEP_ROWS):
            texts = _texts(rows.slice(at, STEP_ROWS))
            share.remove(texts["digest"]) if remove else share.add(texts)
        return pa.table({"share": pa.array([key[0].as_py()], pa.int32()), "shares": pa.array([shares], pa.int32()),
                         "filter": [share.filter.slots.tobytes()], "texts": [share.texts.tobytes()]})

    # copies within a batch are added up first, so a text that fills a third of the corpus stays a few rows
    sent = digested.mapInArrow(_combine, DIGESTS).withColumn("share", F.pmod(F.xxhash64("digest"), F.lit(shares)).cast("int"))
    return index.groupBy("share").cogroup(sent.groupBy("share")).applyInArrow(change, INDEX)


def build_index(digested: DataFrame) -> DataFrame:
    """An index of ``digests``: a row for each share, with about ``SHARE_TEXTS`` texts or less."""
    shares = -(-digested.count() // SHARE_TEXTS) or 1
    return _change(digested.sparkSession.createDataFrame([], INDEX), digested, False, shares)


def add_texts(index: DataFrame, digested: DataFrame) -> DataFrame:
    """``index`` with the texts of ``digested`` added; filters without room for them are built anew, larger.

    The number of shares stays; build an index anew once it has grown many times over.
    """
    first = index.first()
    return _change(index, digested, False, first["shares"]) if first else build_index(digested)


def remove_texts(index: DataFrame, digested: DataFrame) -> DataFrame:
    """``index`` without the texts of ``digested``, all their copies included."""
    first = index.first()
    return _change(index, digested, True, first["shares"]) if first else index


def live_texts(index: DataFrame) -> DataFrame:
    """The texts of ``index``: digest, copies, and the doc_id, row and points of the copy that stays."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch.column("texts"):
                yield pa.record_batch(_rows(np.frombuffer(texts.as_buffer(), TEXT)))

    return index.select("texts").mapInArrow(read, DIGESTS)


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id long, text): doc_id, digest, keep_id, copies and kept.

    Texts are copies if they are equal without ASCII white space. Of each group the text with the most code
    points stays, then that with the smallest doc_id; a null doc_id comes last, and of repeated rows one stays.
    Null texts count as empty, and are copies of each other and of blank ones.
    """
    spark = docs.sparkSession
    with blocks.Scratch(spark) as scratch:
        digested = scratch.table(digests(docs), "digests")
        index = scratch.table(build_index(digested), "index")
        groups = live_texts(index).where("copies > 1").select(
            "digest", F.col("copies").alias("of"), F.col("doc_id").alias("keep"), F.col("row").alias("keep_row"))
        groups = scratch.table(groups, "groups")
        # fewer than HOT_GROUPS groups can each hold more than that part of all rows; they are joined without a shuffle
        is_hot = F.col("of") * HOT_GROUPS > digested.count()
        hot = groups.where(is_hot)
        in_hot = digested.join(F.broadcast(hot), "digest")
        others = digested.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(
            groups.where(~is_hot), "digest", "left")
        alone = F.col("of").isNull()
        return blocks.materialise(in_hot.unionByName(others).select(
            "doc_id", "digest", F.when(alone, F.col("doc_id")).otherwise(F.col("keep")).alias("keep_id"),
            F.coalesce("of", F.lit(1)).cast("long").alias("copies"), (alone | (F.col("row") == F.col("keep_row"))).alias("kept")), "copies")


def documents_with_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents say exactly the same, and which one of each group stays."""
    return exact_copies(blocks.table(spark, root, "documents")).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), "kept", F.lower(F.hex("digest")).alias("text_sha256"))
