"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; nothing else is. The packing is
planned on the number of pieces of each length, not on the pieces themselves:
the plan places lengths best-fit, longest first, and pieces then take the
planned places by their rank among pieces of the same length.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vatio.llm import blocks

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 4 << 20
KNOWN_PARTS = 400_000  # some 80 MB a task
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯЀ-ҁ"  # ranges that hold nothing but letters
# A text of these characters alone is split here as GPT-2's pattern splits it; other words are left to the tokenizer.
PLAIN = re.compile(rf"[\t-\r !-;=?-{{}}~{LETTERS}]*")
PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+")
WORD = re.compile(r"(?= \S)")  # the pattern begins a new part here, whatever stands around it


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=2)
def text_encoder(definition: str):
    """The tokenizer that a JSON definition describes."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def splits_at_spaces(definition: str) -> bool:
    """Whether texts may be encoded part by part: split by GPT-2's pattern, changed in no other way, and without special
    tokens that hold white space or could stand in a plain text."""
    parts = json.loads(definition)
    before = parts.get("pre_tokenizer") or {}
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space", True)
            and not any(parts.get(key) for key in ("normalizer", "post_processor", "truncation", "padding"))
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) or PLAIN.fullmatch(t["content"])
                        for t in parts["added_tokens"]))


def byte_letters() -> dict[int, int]:
    """How a byte-level vocabulary spells each byte: visible ones as themselves, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: 0x100 + k for k, byte in enumerate(b for b in range(256) if b not in visible)}


class PartEncoder:
    """Token ids of whole texts, as bytes; each distinct part is encoded once for as long as it is remembered."""

    def __init__(self, definition: str, id_bytes: int) -> None:
        self._tokenizer, self._number = text_encoder(definition), {2: "H", 4: "I"}[id_bytes]
        self._in_parts, self._model, self._letters = splits_at_spaces(definition), self._tokenizer.model, byte_letters()
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if not self._in_parts:
            return self._whole(text)
        if len(self._known) > KNOWN_PARTS:
            self._known = {}
        if PLAIN.fullmatch(text):
            return self._plain(text)
        words = WORD.split(text)
        for word in set(words).difference(self._known):
            self._known[word] = self._plain(word) if PLAIN.fullmatch(word) else self._whole(word)
        return b"".join(map(self._known.__getitem__, words))

    def _plain(self, text: str) -> bytes:
        parts = PARTS.findall(text)
        for part in set(parts).difference(self._known):
            spelt = part.encode().decode("latin-1").translate(self._letters)
            self._known[part] = self._packed([token.id for token in self._model.tokenize(spelt)])
        return b"".join(map(self._known.__getitem__, parts))

    def _whole(self, text: str) -> bytes:
        encoded, = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)  # without offsets
        return self._packed(encoded.ids)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._number}", *ids)


@lru_cache(maxsize=2)
def part_encoder(definition: str, id_bytes: int) -> PartEncoder:
    """One encoder for all tasks of a Python worker, so later tasks find most parts known."""
    return PartEncoder(definition, id_bytes)


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                 end: int = END_OF_DOCUMENT, id_bytes: int = 4) -> DataFrame:
    """Cut every document's token ids, ``end`` last, into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and ids (unsigned
    little-endian numbers of ``id_bytes`` bytes each). Only the first piece of a long document is shorter than ``capacity``. A null or
    empty text is the end mark alone; repeated rows are documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = part_encoder(definition, id_bytes)
        for batch in batches:
            for part in blocks.text_slices(batch, "text", SLICE_BYTES):
                doc, piece, start, length, ids = [], [], [], [], []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    tokens = encoder.encode(text or "") + end.to_bytes(id_bytes, "little")
                    size = len(tokens) // id_bytes
                    cuts = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                    for k, (at, to) in enumerate(zip(cuts, cuts[1:])):
                        doc.append(doc_id), piece.append(k), start.append(at), length.append(to - at)
                        ids.append(tokens[at * id_bytes : to * id_bytes])
                yield pa.record_batch({
                    "doc_id": pa.array(doc, part.column("doc_id").type), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "ids": pa.array(ids, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit, longest first, over ``counts`` of each length.

    Returns places (length, first rank, pieces, first sequence, offset): the pieces of that length with
    ranks from ``first rank`` on go to consecutive sequences, all at the same offset. The number of
    places depends on ``capacity``, not on the number of pieces.
    """
    open_by_room: dict[int, list[tuple[int, int]]] = {}  # room left: ranges of sequences (first, how many)
    places, sequences = [], 0

    def put(length: int, rank: int, first: int, n: int, room: int) -> int:
        """Fill each of ``n`` sequences with as many pieces as fit, or with what is left."""
        fit = min(room // length, counts[length] - rank)
        for k in range(fit):
            places.append((length, rank + k * n, n, first, capacity - room + k * length))
        if room - fit * length:
            open_by_room.setdefault(room - fit * length, []).append((first, n))
        return rank + fit * n

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            room = min((r for r in open_by_room if r >= length), default=None)
            if room is None:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            else:
                first, n = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
            full = min(n, left // (room // length))
            if full:
                rank = put(length, rank, first, full, room)
            if full < n:
                if rank < counts[length]:
                    rank = put(length, rank, first + full, 1, room)
                    full += 1
                if full < n:
                    open_by_room.setdefault(room, []).append((first + full, n - full))
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; ``length`` must be from 1 to ``capacity``.

    ``pieces`` must give the same rows each time it is read (a written table). Ranks within a length are
    counted in groups by a hash of the row, so a length shared by most pieces is spread over many tasks.
    Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keys = [c for c in pieces.columns if c != "ids"]
    groups = 4096
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
    counts = keyed.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = (Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    totals = {r["length"]: r["n"] for r in keyed.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = pieces.sparkSession.createDataFrame(
        plan_places(totals, capacity), "_length long, _first long, _n long, _sequence long, _offset long")
    within = Window.partitionBy("length", "_group").orderBy(*keys)
    ranked = (keyed.withColumn("_rank", F.row_number().over(within) - 1)
              .join(offsets, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before")))
    # the plan's size is bounded by the capacity, whatever the number of pieces
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (
        F.col("_rank") < F.col("_first") + F.col("_n"))
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
        F.col("_offset").alias("offset"))


def read_definition(path: str | None = None) -> str:
    with open(path or tokenizer_path(), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its token ids."""
    pieces = token_pieces(blocks.table(spark, root, "documents"), read_definition())
    placed = pack(blocks.materialise(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token pieces, two bytes an id, with their places in the training sequences."""
    return pack(blocks.materialise(token_pieces(docs, read_definition(), id_bytes=2), "pieces"))
