"""Cut long passages that occur more than once in a collection of texts.

Every string of ``span`` bytes is filed under an anchor chosen from its own
content, so equal strings meet under equal anchors. Where texts under an anchor
differ, a run-length Burrows-Wheeler index of them finds the shared parts: with
suffixes in order, every repeat is the tail of one that starts where a run of
equal preceding characters ends, so only the samples at run ends are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.llm import blocks

SPAN = 400
PASSAGE_SPAN = 152  # fifty-one words of two letters
PASSAGE_WORDS = 50
PASSAGE_BYTES = 256
SLICE_BYTES = 1 << 18  # a task's working memory is some 200 times as much
INDEX_BYTES = 1 << 18
MOST_SNIPPETS = 4096
PLACE_BITS = np.uint64(26)
CUTS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def _anchors(data: np.ndarray, rows: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Stretches of string starts that share an anchor: row, first start, last start, anchor hash, content hash.

    The anchor of a string is its sub-string of least hash, the first of equals.
    """
    size = span * 2 // 5
    width, n = span - size + 1, len(data) - size + 1
    if len(data) < span:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    sums, back = blocks.prefix_sums(data)
    hashed = blocks.mixed((sums[size:] - sums[:-size]) * back[:n])
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[:n] = hashed & ~low | np.arange(n, dtype=np.uint64)
    grid = keys.reshape(-1, width)  # the least of any window is the least of one row's tail and the next one's head
    head = np.minimum.accumulate(grid, axis=1).ravel()
    tail = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(tail[: n - width + 1], head[width - 1 : n]) & low).astype(np.int64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[: len(anchor)]
    whole = np.arange(len(anchor)) + span <= rows[row + 1]
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    first, last = np.flatnonzero(change[:-1] & whole), np.flatnonzero(change[1:] & whole)
    content = blocks.mixed((sums[last + span] - sums[first]) * back[first])
    return row[first], first - rows[row[first]], last - rows[row[first]], hashed[anchor[first]].view(np.int64), content.view(np.int64)


def _stretches(part: pa.RecordBatch, span: int) -> Iterator[pa.RecordBatch]:
    data, rows = blocks.flat(part.column("text"))
    for at in range(0, max(1, len(data) - span + 1), SLICE_BYTES):  # one step, but for a single very long text
        piece = data[at : at + SLICE_BYTES + span - 1]
        row, first, last, anchor, content = _anchors(piece, rows if len(rows) > 2 else np.array([0, len(piece)]), span)
        yield pa.record_batch({"row_key": part.column("row_key").take(pa.array(row)), "first": first + at,
                               "last": last + at, "anchor": anchor, "content": content})


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length; settled suffixes drop out."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    keys = np.lib.stride_tricks.as_strided(padded, (n, 8), (1, 1)).copy().view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys)
    keys, places, compared = keys[order], np.arange(n), 8
    rank, moving = np.empty(n, np.int64), order
    while len(places):
        new = np.ones(len(places) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        heads = np.flatnonzero(new)
        rank[moving] = places[heads[:-1]].repeat(np.diff(heads))
        open_ = ~(new[:-1] & new[1:])
        places, moving = places[open_], moving[open_]
        after = moving + compared
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[moving].astype(np.uint64) * np.uint64(n + 1) + follow.astype(np.uint64)
        sort = np.argsort(keys)
        keys, moving = keys[sort], moving[sort]
        order[places] = moving
        compared *= 2
    return order


def repeated_starts(data: np.ndarray, span: int) -> np.ndarray:
    """Which places start a string of ``span`` bytes that also starts elsewhere, from the run-length index of ``data``."""
    order = suffix_order(data)
    before = data[order - 1]
    before_first = order == 0
    ends = np.flatnonzero((before[1:] != before[:-1]) | before_first[1:] | before_first[:-1])
    one, two = order[ends], order[ends + 1]  # the samples on both sides of each run's end
    sums, back = blocks.prefix_sums(data)

    def same(a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        fits = np.maximum(a, b) + length <= len(data)
        a, b = np.where(fits, a, 0), np.where(fits, b, 0)
        length = min(length, len(data))
        return fits & ((sums[a + length] - sums[a]) * back[a] == (sums[b + length] - sums[b]) * back[b])

    long = same(one, two, span) if len(data) >= span else np.zeros(len(one), bool)
    one, two = one[long], two[long]
    more = np.zeros(len(one), np.int64)
    for power in range(int(len(data)).bit_length(), -1, -1):  # how far the match goes on
        more += same(one + span + more, two + span + more, 1 << power) * (1 << power)
    change = np.zeros(len(data) + 1, np.int64)
    for start in (one, two):
        np.add.at(change, start, 1)
        np.add.at(change, start + more + 1, -1)
    return np.cumsum(change)[:-1] > 0


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every run of true values."""
    edge = np.diff(np.concatenate(([0], marked.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _shared_parts(rows: pa.Table, span: int) -> pa.RecordBatch:
    """For snippets of whole anchors: the ranges of starts, within each snippet, whose strings are repeated."""
    texts = rows.column("snippet").to_pylist()
    data = np.frombuffer(b"\xff".join(texts) + b"\xff" * 9, np.uint8)  # no UTF-8 text holds this byte
    size = np.array([len(t) for t in texts])
    base = np.concatenate(([0], np.cumsum(size + 1)[:-1]))
    ends = np.zeros(len(data), bool)
    for back in range(span - 1):  # a string must end within its snippet
        ends[base + size - 1 - back] = True
    ends[base + size] = True
    ends[int(base[-1] + size[-1]):] = True
    first, last = _runs(repeated_starts(data, span) & ~ends)
    snippet = np.searchsorted(base, first, side="right") - 1
    return pa.record_batch({"anchor": rows.column("anchor").combine_chunks().take(pa.array(snippet)),
                            "content": rows.column("content").combine_chunks().take(pa.array(snippet)),
                            "low": first - base[snippet], "high": last - base[snippet]})


def _by_anchor(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Index anchors in groups of about ``INDEX_BYTES``; rows come sorted by anchor and content."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        start = 0
        anchor = batch.column("anchor").to_numpy()
        size = np.cumsum(batch.column("size").to_numpy())
        before = sum(x.column("size").to_numpy().sum() for x in held)
        for cut in np.flatnonzero(anchor[1:] != anchor[:-1]) + 1 if len(anchor) else ():
            if before + size[cut - 1] - (size[start - 1] if start else 0) >= INDEX_BYTES:
                yield _shared_parts(pa.Table.from_batches([*held, batch.slice(start, cut - start)]), span)
                held, before, start = [], 0, int(cut)
        held.append(batch.slice(start))
    if held and sum(len(x) for x in held):
        yield _shared_parts(pa.Table.from_batches(held), span)


def _snippets(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every wanted stretch; for crowded anchors a hash of each string in it instead."""
    for batch in batches:
        for part in blocks.text_slices(batch, "text", SLICE_BYTES):
            anchor, content, snippet, hashes = [], [], [], []
            for text, wanted in zip(part.column("text"), part.column("wanted").to_pylist()):
                data = text.as_buffer().to_pybytes()
                for w in wanted:
                    piece = data[w["first"] : w["last"] + span]
                    anchor.append(w["anchor"]), content.append(w["content"])
                    snippet.append(None if w["crowded"] else piece)
                    hashes.append(_string_hashes(piece, span) if w["crowded"] else None)
            yield pa.record_batch({"anchor": pa.array(anchor, pa.int64()), "content": pa.array(content, pa.int64()),
                                   "snippet": pa.array(snippet, pa.binary()),
                                   "hashes": pa.array(hashes, pa.list_(pa.int64()))})


def _string_hashes(piece: bytes, span: int) -> np.ndarray:
    sums, back = blocks.prefix_sums(np.frombuffer(piece, np.uint8))
    return blocks.mixed((sums[span:] - sums[:-span]) * back[: len(piece) - span + 1]).view(np.int64)


def _cut(part: pa.RecordBatch, span: int, words: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """What is left of each text, as bytes and as whole characters, and what was cut out."""
    kept, whole, cuts = [], [], []
    for text, starts in zip(part.column("text"), part.column("_starts").to_pylist()):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        if not starts:
            kept.append(data), whole.append(data), cuts.append([])
            continue
        left, at, gone = [], 0, []
        for s in sorted(starts, key=lambda s: s["first"]):
            if gone and s["first"] <= gone[-1][1]:
                gone[-1][1] = max(gone[-1][1], s["last"] + span)
            else:
                gone.append([s["first"], s["last"] + span])
        if words:
            gone = [g for g in gone if g[1] - g[0] >= PASSAGE_BYTES or len(data[g[0] : g[1]].split()) > words]
        for first, end in gone:
            left.append(data[at:first])
            at = end
        left.append(data[at:])
        kept.append(b"".join(left))
        whole.append("".join(x.decode(errors="ignore") for x in left).encode())  # a cut may end inside a character
        cuts.append([{"start": a, "length": b - a} for a, b in gone])
    return pa.array(kept, pa.binary()), pa.array(whole, pa.binary()).cast(pa.string()), pa.array(cuts, CUTS)


def cut_repeats(docs: DataFrame, span: int = SPAN, words: int = 0) -> DataFrame:
    """Add ``kept``, ``rest`` and ``cuts`` to every row: the UTF-8 bytes left of ``text``, its whole characters
    among them, and start and length of each cut.

    Every byte goes that lies in a string of ``span`` bytes which also starts elsewhere, in the same text or
    another; all copies are cut. Matches never run from one row into the next. Null and short texts lose
    nothing. Repeated rows are copies of each other. With ``words``, cuts under
    ``PASSAGE_BYTES`` are only made if they hold more words than that. Columns named ``kept``, ``rest`` or ``cuts`` are replaced.
    """
    docs = docs.drop("kept", "rest", "cuts")
    row_key = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "text")))
    texts = docs.select(row_key.alias("row_key"), "text").where(F.octet_length("text") >= span)
    with blocks.Scratch(docs.sparkSession) as scratch:
        by_row = blocks.materialise(_repeated_by_row(texts, span, scratch), "repeats")
    schema = blocks.nullable(docs.schema, "kept binary, rest string, cuts array<struct<start: bigint, length: bigint>>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks.text_slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *_cut(part, span, words)], names=schema.names)

    return (docs.withColumn("row_key", row_key).join(by_row, "row_key", "left").select(*docs.columns, "_starts")
            .mapInArrow(cut, schema))


def _repeated_by_row(texts: DataFrame, span: int, scratch: blocks.Scratch) -> DataFrame:
    """``_starts`` of every row_key with repeated strings: first and last start of each stretch of them."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks.text_slices(batch, "text", SLICE_BYTES):
                yield from _stretches(part, span)

    found = scratch.table(texts.mapInArrow(
        stretches, "row_key binary, first long, last long, anchor long, content long"), "stretches")
    # written, so that the join may split an anchor that very many texts share
    met = scratch.table(found.groupBy("anchor").agg(
        (F.min("content") != F.max("content")).alias("mixed"), F.count("*").alias("n")).where("n > 1").drop("n"), "anchors")
    shared = scratch.table(found.join(met, "anchor").select(*found.columns, "mixed"), "shared")
    same, mixed = shared.where("not mixed"), shared.where("mixed")
    contents = mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "first", "last")).alias("at"))
    crowded = contents.groupBy("anchor").agg((F.count("*") > MOST_SNIPPETS).alias("crowded"))
    contents = scratch.table(contents.join(crowded, "anchor").select("anchor", "content", "copies", "crowded", "at.*"), "contents")
    wanted = contents.groupBy("row_key").agg(
        F.collect_list(F.struct("anchor", "content", "first", "last", "crowded")).alias("wanted"))
    snippets = scratch.table(
        texts.join(wanted, "row_key").select("text", "wanted").mapInArrow(
            lambda batches: _snippets(batches, span), "anchor long, content long, snippet binary, hashes array<bigint>")
        , "snippets")
    lone = snippets.where("snippet is not null").select("anchor", "content", "snippet", F.length("snippet").alias("size"))
    ranges = (lone.dropDuplicates(["anchor", "content"]).repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(lambda batches: _by_anchor(batches, span), "anchor long, content long, low long, high long"))
    strings = snippets.where("hashes is not null").select("anchor", "content", F.posexplode("hashes").alias("low", "hash"))
    often = strings.groupBy("hash").agg(F.countDistinct("content").alias("in"), F.count("*").alias("n")).where("n > 1")
    ranges = ranges.union(strings.join(often, "hash").select("anchor", "content", "low", F.col("low").alias("high")))
    copied = contents.where("copies > 1").select("anchor", "content", F.lit(0).alias("low"), (F.col("last") - F.col("first")).alias("high"))
    ranges = ranges.union(copied)
    starts = same.select("row_key", "first", "last").union(
        mixed.join(ranges, ["anchor", "content"]).select(
            "row_key", F.col("first") + F.col("low"), F.col("first") + F.col("high")))
    return starts.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("_starts"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and the rest."""
    docs = blocks.table(spark, root, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"),
        F.size("cuts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.col("rest").alias("text"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of more than fifty words that documents share; leave out documents with nothing else."""
    docs, own = blocks.set_aside(docs, "kept", "rest", "cuts", "row_key", "_starts")
    uncut = F.size("cuts") == 0
    cut = cut_repeats(docs, PASSAGE_SPAN, PASSAGE_WORDS).withColumn("text", F.when(uncut, F.col("text")).otherwise(F.col("rest")))
    return cut.where(uncut | (F.trim("text") != "")).withColumn("n_chars", F.length("text").cast("long")).select(*own)
