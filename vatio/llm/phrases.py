"""Words that belong together: phrases far more frequent than their parts suggest.

Counts are kept as stripes. Each prefix of up to three words holds a counter of
the words that follow it. Adding up stripes entry by entry yields the frequency
of every phrase, those of its parts, and the most frequent phrase around it.

Most phrases are rare, so they are first counted by hash: words and pairs, then
longer phrases as far as all their pairs are frequent. Stripes hold only what
turned out frequent, spelt out, which makes their sums exact. The more text, the more phrases are
frequent, so stripes stay packed as text and columns, without objects for each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vatio.llm import blocks, tallies

LEAST = 30
LONGEST = 4
CONTAINED_PERCENT = 80
BEST = 2000
SHARE_BYTES = 4 << 20
SPLIT_BYTES = 1 << 20
MERGE_BYTES = 16 << 20
STRIPE_PARTS = 4  # for each hash table, as stripes hold text where tables hold numbers

END = b"\xff"  # no UTF-8 text holds this byte
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)
SHARES = "share long, lang string, words array<string>, codes binary"
STRIPES = "lang string, part long, stripes string"
# Shares are rows of megabytes, so files of them are cut after a few rows, not after the usual hundred at the least.
SHORT_ROW_GROUPS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def _tokens(texts: list[bytes]) -> pa.Array:
    """All words in order; ``END`` stands between the pieces of a text and between texts."""
    data = END.join(texts).translate(PLAIN).replace(END, b" " + END + b" ")
    found, at = [], 0
    while at < len(data):
        stop = data.find(b" ", at + SPLIT_BYTES)
        stop = len(data) if stop < 0 else stop
        found.append(pa.array([w for w in data[at:stop].split(b" ") if w], pa.binary()))
        at = stop
    return pa.concat_arrays(found) if found else pa.array([], pa.binary())


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares of text in one language, as a list of words and a number for each occurrence (-1 where a piece ends)."""
    share = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            for part in blocks.text_slices(own, "text", SHARE_BYTES):
                coded = _tokens([t.as_buffer().to_pybytes() for t in part.column("text")]).dictionary_encode()
                words, codes = coded.dictionary, coded.indices.to_numpy()
                end = pc.index(words, END).as_py()
                if end >= 0:
                    codes = np.where(codes == end, -1, codes - (codes > end))
                    words = pa.concat_arrays([words[:end], words[end + 1 :]])
                yield pa.record_batch({
                    "share": pa.array([share]), "lang": pa.array([lang.as_py()]), "codes": [tallies.pack(codes.astype(np.int32))],
                    "words": pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string()))}).select(
                        ["share", "lang", "words", "codes"])
                share += 1


class _Phrases(NamedTuple):
    """The different phrases of one length in a share."""

    spelt: list[np.ndarray]  # for each position, the word that every phrase has there
    prefix: np.ndarray  # which phrase of one word less each begins with
    places: np.ndarray  # where phrases occur
    which: np.ndarray  # and which one does


class _Share:
    """The words of one share of text and where they occur."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, row: int = 0) -> None:
        self.number, self.lang = rows.column("share")[row].as_py(), rows.column("lang")[row].as_py()
        self.words = rows.column("words")[row].values
        self._hashes = pd.util.hash_array(np.array([self.lang, *self.words.to_pylist()], object), categorize=False)
        self._codes = np.append(tallies.unpack(rows.column("codes")[row].as_py(), np.int32).astype(np.int64), -1)

    def short(self) -> list[_Phrases]:
        """All words and pairs."""
        every, places = np.arange(len(self.words)), np.flatnonzero(self._codes >= 0)
        words = _Phrases([every], every, places, self._codes[places])
        return [words, self._longer(words, np.append((self._codes[:-1] >= 0) & (self._codes[1:] >= 0), False))]

    def long(self, pairs: _Phrases, frequent: np.ndarray, longest: int) -> list[_Phrases]:
        """All phrases of three words or more whose pairs are frequent."""
        follows, found = np.zeros(len(self._codes), bool), [pairs]
        follows[pairs.places] = frequent[pairs.which]
        for _ in range(2, longest):
            found.append(self._longer(found[-1], follows))
        return found[1:]

    def _longer(self, phrases: _Phrases, follows: np.ndarray) -> _Phrases:
        """``phrases`` with one more word, where a pair that ``follows`` marks stands at either end."""
        size = len(phrases.spelt)
        on = follows[phrases.places] & follows[phrases.places + size - 1]
        places = phrases.places[on]
        key, which = np.unique(phrases.which[on] * len(self.words) + self._codes[places + size], return_inverse=True)
        prefix, last = np.divmod(key, max(len(self.words), 1))
        return _Phrases([*(word[prefix] for word in phrases.spelt), last], prefix, places, which)

    def hashes(self, phrases: _Phrases) -> np.ndarray:
        found = np.full(len(phrases.prefix), self._hashes[0])
        for word in phrases.spelt:
            found = blocks.mixed(found * blocks.MIX + self._hashes[1:][word])
        return tallies.hashed(found)

    def send(self, phrases: list[_Phrases], tables: int) -> pa.RecordBatch:
        every = [self.hashes(p)[p.which] for p in phrases]
        return tallies.send(self.number, np.concatenate([np.empty(0, np.uint64), *every]), tables)

    def frequent(self, phrases: list[_Phrases], told: pa.Table) -> list[np.ndarray]:
        """Which of the phrases that were sent are frequent in the corpus."""
        if not phrases:
            return []
        total = tallies.look_up(np.concatenate([self.hashes(p) for p in phrases]), told)
        return np.split(total > 0, np.cumsum([len(p.prefix) for p in phrases])[:-1])


def _send_short(batches: Iterator[pa.RecordBatch], tables: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            share = _Share(batch, row)
            yield share.send(share.short(), tables)


def _send_long(rows: pa.Table, told: pa.Table, longest: int, tables: int) -> pa.Table:
    share = _Share(rows)
    short = share.short()
    long = share.long(short[1], share.frequent(short, told)[1], longest)
    return pa.Table.from_batches([share.send(long, tables)])


def _lines(words: pa.Array, spelt: list[np.ndarray], counts: np.ndarray) -> str:
    """Stripes as text: a line for each prefix, then each next word and its count, as in ``new york<tab>city:3``.

    Phrases of one prefix must stand together. No word holds a colon.
    """
    *prefix, following = (words.take(pa.array(word)) for word in spelt)
    new = np.ones(len(counts), bool)
    new[1:] = np.any([word[1:] != word[:-1] for word in spelt[:-1]], axis=0) if prefix else False
    start = pc.binary_join_element_wise("\n", pc.binary_join_element_wise(*prefix, " ") if prefix else "", "")
    entries = pc.binary_join_element_wise(
        pc.if_else(pa.array(new), start, ""), "\t", following, ":", pa.array(counts).cast(pa.string()), "")
    return pc.binary_join(pa.ListArray.from_arrays([0, len(entries)], entries), "")[0].as_py()[1:]


def _stripes(rows: pa.Table, told: pa.Table, longest: int, tables: int) -> pa.Table:
    """One share's stripes of frequent phrases.

    The entries of a stripe are dealt to ``tables`` parts, so a prefix with any number of next words burdens no task.
    """
    share = _Share(rows)
    short, long = (told.filter(pc.equal(told.column("long"), x)) for x in (False, True))
    found = share.short()
    frequent = share.frequent(found, short)
    more = share.long(found[1], frequent[1], longest)
    found, frequent = found + more, frequent + share.frequent(more, long)
    # no word at all is the prefix of single words; the empty word there counts rare ones too
    lines = defaultdict(list, {0: [f"\t:{len(found[0].places)}"]})
    for phrases, kept in zip(found, frequent):
        part = tallies.table_of(share.hashes(phrases)[kept], tables).astype(np.int64)
        spelt, counts = [word[kept] for word in phrases.spelt], np.bincount(phrases.which, minlength=len(kept))[kept]
        order = np.argsort(part, kind="stable")  # phrases of one prefix stay together
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(own):
                lines[int(part[own[0]])].append(_lines(share.words, [word[own] for word in spelt], counts[own]))
    return pa.table({"lang": [share.lang] * len(lines), "part": list(lines), "stripes": ["\n".join(x) for x in lines.values()]})


def _entries(stripes: pa.Array) -> pa.Table:
    """What ``_lines`` wrote, as a row for each entry: prefix, next and n."""
    lines = pc.split_pattern(pc.list_flatten(pc.split_pattern(stripes, "\n")), "\t")
    words, starts = pc.list_flatten(lines), lines.offsets.to_numpy()[:-1]
    entry = np.ones(len(words), bool)
    entry[starts] = False
    both = pc.list_flatten(pc.split_pattern(words.filter(pa.array(entry)), ":"))
    prefix = words.take(pa.array(np.repeat(starts, pc.list_value_length(lines).to_numpy() - 1)))
    return pa.table({"prefix": prefix, "next": both[::2], "n": both[1::2].cast(pa.int64())})


def _merge(lang: str, sent: pa.Table) -> pa.Table:
    """Add up stripes entry by entry, some at a time, so that memory is bound by the different entries of a part."""
    merged = pa.table({"prefix": pa.array([], pa.string()), "next": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    stripes = pa.record_batch({"stripes": sent.column("stripes").combine_chunks()})
    for some in blocks.text_slices(stripes, "stripes", MERGE_BYTES):
        every = pa.concat_tables([merged, _entries(some.column("stripes"))])
        merged = every.group_by(["prefix", "next"]).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
    return merged.select(["prefix", "next", "n"]).add_column(0, "lang", pa.array([lang] * len(merged), pa.string()))


def phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, contained_percent: int = CONTAINED_PERCENT,
            best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language of ``docs`` (text, lang): lang, rank, phrase, a, l, r, n and score.

    Case of A-Z doesn't count; punctuation and line ends part phrases, blanks and tabs part words. A phrase
    has 2 to ``longest`` words and occurs ``least`` times or more: ``a``. It is cut in two where that makes it
    least surprising, with ``l`` and ``r`` the frequencies of the halves and ``score`` = floor(2000000 a / (l + r)).
    A phrase is left out if a longer one around it is nearly as frequent (``contained_percent`` of ``a``).
    ``n`` counts the words of the language. Ranks go by score, then ``a``, then the phrase itself. A null
    language counts as 'und', and null texts as empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    with blocks.Scratch(spark) as scratch:
        shares = scratch.table(texts.mapInArrow(_encode, SHARES), "words", SHORT_ROW_GROUPS)
        tables = tallies.tables(shares.agg(F.sum(F.length("codes"))).first()[0] or 0)
        short = shares.mapInArrow(lambda batches: _send_short(batches, tables), tallies.SENT)
        told = scratch.table(tallies.totals(short, least), "counts").withColumn("long", F.lit(False))
        by_share = shares.groupBy("share")
        long = by_share.cogroup(told.groupBy("share")).applyInArrow(
            lambda rows, found: _send_long(rows, found, longest, tables), tallies.SENT)
        told = told.union(tallies.totals(long, least).withColumn("long", F.lit(True)))
        stripes = by_share.cogroup(told.groupBy("share")).applyInArrow(
            lambda rows, found: _stripes(rows, found, longest, STRIPE_PARTS * tables), STRIPES)
        merged = scratch.table(stripes.groupBy("lang", "part").applyInArrow(
            lambda key, sent: _merge(key[0].as_py(), sent), "lang string, prefix string, next string, n long"), "stripes")
        return blocks.materialise(_ranked(merged, least, contained_percent, best), "phrases")


def _ranked(stripes: DataFrame, least: int, contained_percent: int, best: int) -> DataFrame:
    words = stripes.where("next = ''").select("lang", "n")
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    known = stripes.where((F.col("next") != "") & (F.col("n") >= least)).select("lang", phrase.alias("phrase"), F.col("n").alias("a"))
    found = known.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    part = lambda first, count: F.array_join(F.slice("words", first, count), " ")
    size = F.size("words")
    # a phrase inside one that is longer by several words is also inside one that is longer by one, at least as frequent
    around = found.where(size > 2).select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), "a")
    most = around.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    free = found.join(most, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < contained_percent * F.col("a")))
    cut = F.col("k")
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), cut).alias("left"), part(cut + 1, size - cut).alias("right"))
    halves = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    score = F.expr("cast(2000000 as decimal(20, 0)) * a div (l + r)")
    lowest = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    top = lowest.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best)
    return top.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that make up each language of the documents."""
    return phrases(blocks.table(spark, root, "documents"))
