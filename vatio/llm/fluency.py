"""Score documents with a stupid-backoff language model counted on all of them.

Documents are dealt into shares of text. A share's n-grams go, sorted and
counted, to the table that their hash names, which tells every share how often
they occur in all. Words and pairs are counted first, as a longer n-gram can
only be repeated if its pairs are. A share then looks up its own words and sums
the scores of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.llm import blocks, tallies

ORDER = 3
BACKOFF = 0.4
SHARE_BYTES = 4 << 20
SLICE_BYTES = 1 << 20


def _n_grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each n, the hash of the n-gram that ends at every word (0 where the text is too short for it); rows' first words."""
    tokens, first = [], [np.zeros(1, np.int64)]
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for start, stop in blocks.slices(sizes.astype(np.int64), SLICE_BYTES):
        found, _, begin = blocks.words(*blocks.flat(pc.utf8_lower(texts.slice(start, stop - start))))
        tokens.append(found), first.append(begin[1:] + first[-1][-1])
    word, first = np.concatenate([*tokens, np.empty(0, np.uint64)]), np.concatenate(first)
    place = np.arange(len(word)) - np.repeat(first[:-1], np.diff(first))
    out, gram = [], np.zeros(len(word), np.uint64)
    for n in range(1, order + 1):
        shifted = np.roll(word, n - 1)
        gram = blocks.mixed(gram * blocks.MIX + shifted + np.uint64(1))
        out.append(np.where(place >= n - 1, tallies.hashed(gram), np.uint64(0)))
    return out, first, place


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress every text, as all of them are shuffled."""
    for batch in batches:
        packed = pa.array([pa.compress(t.as_buffer(), "zstd", asbytes=True) for t in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], packed, pc.binary_length(batch.column("text")).cast(pa.int64())], names=["doc_id", "share", "packed", "size"])


def _texts(share: pa.Table) -> pa.Array:
    packed, sizes = share.column("packed"), share.column("size").to_pylist()
    return pa.array([pa.decompress(x.as_buffer(), n, "zstd", asbytes=True) for x, n in zip(packed, sizes)], pa.binary()).cast(pa.string())


def _send_short(share: pa.Table, order: int, tables: int) -> pa.Table:
    """The share's words and word pairs."""
    grams, _, _ = _n_grams(_texts(share), min(order, 2))
    return _sent(share, np.concatenate(grams), tables)


def _send_long(share: pa.Table, told: pa.Table, order: int, tables: int) -> pa.Table:
    """Its longer n-grams, as far as all pairs in them are repeated somewhere; no others can be."""
    grams, _, _ = _n_grams(_texts(share), order)
    return _sent(share, np.concatenate(_repeatable(grams, tallies.look_up(_held(grams[:2]), told))), tables)


def _sent(share: pa.Table, grams: np.ndarray, tables: int) -> pa.Table:
    return pa.Table.from_batches([tallies.send(share.column("share")[0].as_py(), grams[grams > 0], tables)])


def _held(grams: list[np.ndarray]) -> np.ndarray:
    every = np.concatenate(grams)
    return every[every > 0]


def _spread(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts of the n-grams that exist, with 0 in the places of the others."""
    out = np.zeros(len(grams), np.int64)
    out[grams > 0] = counts
    return out


def _repeatable(grams: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """The n-grams of three words or more, 0 where a pair within occurs only once in the corpus."""
    again = _spread(grams[1], counts[np.count_nonzero(grams[0]) :]) > 0
    pairs, out = again.copy(), [np.empty(0, np.uint64)]
    for n, gram in enumerate(grams[2:], 1):
        pairs &= np.roll(again, n)
        out.append(np.where(pairs, gram, np.uint64(0)))
    return out


def _score_share(share: pa.Table, told: pa.Table, order: int, backoff: float) -> pa.Table:
    """Words, summed log scores without the corpus size, and words scored by their own count, by document."""
    grams, first, place = _n_grams(_texts(share), order)
    short, long = (told.filter(pc.equal(told.column("long"), x)) for x in (False, True))
    counts = tallies.look_up(_held(grams[:2]), short)
    if order > 2:
        grams[2:] = _repeatable(grams, counts)[1:]
        counts = np.concatenate((counts, tallies.look_up(_held(grams[2:]), long)))
    ends = np.cumsum([np.count_nonzero(g) for g in grams])
    found = [np.maximum(_spread(g, c), 1) for g, c in zip(grams, np.split(counts, ends[:-1]))]
    score = np.log(found[0]) + np.log(backoff) * np.minimum(place, order - 1)
    alone = np.ones(len(place), bool)
    for n in range(2, order + 1):
        seen = (found[n - 1] > 1) & (place >= n - 1)
        before = np.roll(found[n - 2], 1)  # the n-gram without its last word ended one word earlier
        longest = np.minimum(place, order - 1) + 1
        better = np.log(found[n - 1]) - np.log(before) + np.log(backoff) * (longest - n)
        score, alone = np.where(seen, better, score), alone & ~seen
    sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[first])
    return pa.table({"doc_id": share.column("doc_id"), "n_words": pa.array(np.diff(first), pa.int64()),
                     "score": pa.array(sums(score), pa.float64()), "alone": pa.array(sums(alone), pa.int64())})


def backoff_scores(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, log_score and log_score_per_word.

    A word scores the share of its longest n-gram among those with the same beginning, if that n-gram
    occurs more than once in all documents; each shorter one tried costs a factor ``backoff``, and a single
    word scores its share of all words. A text's score is the sum of natural logarithms. Case and
    punctuation don't count. Null texts and those without words score 0, and null per word.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares, tables = -(-size // SHARE_BYTES) or 1, tallies.tables(size)
    kind = docs.schema["doc_id"].dataType.simpleString()
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shares)).alias("share")
    dealt = texts.select("doc_id", share, "text").mapInArrow(_squeeze, f"doc_id {kind}, share long, packed binary, size long")
    by_share = dealt.groupBy("share")
    short = by_share.applyInArrow(lambda share: _send_short(share, order, tables), tallies.SENT)
    told = tallies.totals(short, 2).withColumn("long", F.lit(False))
    if order > 2:
        long = by_share.cogroup(told.groupBy("share")).applyInArrow(
            lambda share, found: _send_long(share, found, order, tables), tallies.SENT)
        told = told.union(tallies.totals(long, 2).withColumn("long", F.lit(True)))
    scored = blocks.materialise(by_share.cogroup(told.groupBy("share")).applyInArrow(
        lambda share, found: _score_share(share, found, order, backoff),
        f"doc_id {kind}, n_words long, score double, alone long"), "scores")
    words = scored.agg(F.sum("n_words")).first()[0] or 1
    score = F.col("score") - F.col("alone") * F.log(F.lit(float(words)))
    return scored.select("doc_id", "n_words", score.alias("log_score"),
                         F.try_divide(score, "n_words").alias("log_score_per_word"))


def document_fluency(spark: SparkSession, root: str) -> DataFrame:
    """How likely the corpus makes the wording of every document."""
    return backoff_scores(blocks.table(spark, root, "documents"))
