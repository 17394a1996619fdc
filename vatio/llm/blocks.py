"""Helpers shared by the text operators: text as flat byte arrays, and tables cut from their lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from vatio.session import run_dir
from vatio.sinks.files import remove_own

MIX = np.uint64(0x9E3779B97F4A7C15)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def small_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """Rows as a local relation, whose size the planner knows."""
    return spark.createDataFrame(pa.table([pa.array(column) for column in zip(*rows)], names=names))


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    Later steps start from the files, so a lost executor never sets off the work before them again.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that an operator writes on the way to its result; leaving the ``with`` block removes them.

    The result must be written by then, as nothing can read these tables afterwards.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self._paths:
            remove_own(self._spark, path)

    def table(self, df: DataFrame, purpose: str, options: dict[str, int] | None = None) -> DataFrame:
        """Like ``materialise``, for as long as the block lasts; ``options`` go to the Parquet writer."""
        path = run_dir(self._spark, purpose)
        self._paths.append(path)
        df.write.options(**(options or {})).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns called like ``names`` renamed, and the columns that give them their names back."""
    taken = {name.lower() for name in names}
    own = {c: f"_own_{c}" if c.lower() in taken else c for c in docs.columns}
    return docs.toDF(*own.values()), [F.col(f"`{now}`").alias(c) for c, now in own.items()]


def nullable(schema: StructType, more: str = "") -> StructType:
    """The columns of ``schema``, then those that ``more`` declares; any of them may hold nulls."""
    added = StructType.fromDDL(more) if more else []
    return StructType([StructField(f.name, f.dataType) for f in [*schema, *added]])


def slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to at most ``limit``; a larger row stands alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows one after another, and where each row starts (one entry more than rows)."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges that hold about ``limit`` bytes of text each, which bounds working memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    for start, stop in slices(sizes.astype(np.int64), limit):
        yield batch.slice(start, stop - start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
WORD_BYTE[128:] = True


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its start, and for each row the index of its first word (one entry more than rows).

    A word is a run of ASCII letters, digits and non-ASCII characters; a row's end also ends a word.
    """
    inside = WORD_BYTE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = rows[:-1][rows[:-1] < rows[1:]]
    starts[first] = inside[first]
    begin = np.flatnonzero(starts)
    if not len(begin):
        return np.empty(0, np.uint64), begin, np.zeros(len(rows), np.int64)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    end = np.flatnonzero(ends) + 1
    sums, back = prefix_sums(data)
    return mixed((sums[end] - sums[begin]) * back[begin]), begin, np.searchsorted(begin, rows)


_POWERS: dict[str, np.ndarray] = {}


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of byte * M^place for an odd M, and M^-place.

    The hash of any stretch is ``(sums[end] - sums[start]) * back[start]`` modulo 2^64, wherever it stands.
    """
    if len(_POWERS.get("up", ())) <= len(data):
        size = max(1 << 19, len(data) * 5 // 4 + 1)
        inverse = np.uint64(pow(int(MIX), -1, 1 << 64))
        for name, base in (("up", MIX), ("back", inverse)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _POWERS[name] = np.cumprod(powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _POWERS["up"][: len(data)], out=sums[1:])
    return sums, _POWERS["back"]


def grams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` tokens from each place on; the last ``n - 1`` places wrap and are for the caller to leave out."""
    out = tokens.copy()
    for k in range(1, n):
        out = mixed(out * MIX + np.roll(tokens, -k))
    return out
