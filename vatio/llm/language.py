"""Language labels for whole texts, mixed ones included.

Every word gets a score for each language from byte n-grams, languages that do
not write the word's script are ruled out, and the best path through the words
(Viterbi, with a price for each change of language) labels spans. A text's
language is the one that labels most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.llm import blocks

UNKNOWN = "und"
GRAM_BUCKETS = 1 << 17
SAMPLE_PER_LANGUAGE = 2000
SWITCH_PENALTY = 12.0
RULED_OUT = -100.0
SLICE_BYTES = 1 << 20
SPANS = pa.list_(pa.struct([("first_word", pa.int64()), ("lang", pa.string())]))
STRETCH_WORDS = 512
MOST_ENTRIES = 16

# First code point of each script's range; the range ends where the next one begins.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "latin"), (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"),
    (0xD7B0, "other"),
]
SCRIPTS = list(dict.fromkeys(name for _, name in SCRIPT_RANGES))

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True


def _utf8_pair(code: int) -> int:
    """The first two bytes of a character as one number; characters compare by it as by code point."""
    data = chr(code).encode()
    return data[0] << 8 | (data[1] if len(data) > 1 else 0)


_SCRIPT_EDGES = np.array([_utf8_pair(code) for code, _ in SCRIPT_RANGES])
_SCRIPT_IDS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], np.int8)


@dataclass
class LanguageModel:
    """``grams``: log share of each n-gram bucket, by language; ``scripts``: which language writes which script."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram bucket of every byte in a word; each word's first bucket and script; each row's first word and ASCII letters."""
    data, rows = blocks.flat(pc.utf8_lower(texts))
    letter = LETTER[data]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    first = rows[:-1][rows[:-1] < rows[1:]]
    starts[first] = letter[first]
    at = np.flatnonzero(letter)
    begin = np.flatnonzero(starts)
    padded = np.zeros(len(data) + 3, np.uint32)
    padded[2:-1] = data * letter
    gram = padded[at] << np.uint32(24) | padded[at + 1] << np.uint32(16) | padded[at + 2] << np.uint32(8) | padded[at + 3]
    gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)
    script = np.zeros(len(begin), np.int8)
    foreign = np.flatnonzero(data >= 0xCD)
    if len(foreign):
        after = data[np.minimum(foreign + 1, len(data) - 1)]
        found = _SCRIPT_IDS[np.searchsorted(_SCRIPT_EDGES, data[foreign].astype(np.int64) << 8 | after, side="right") - 1]
        np.maximum.at(script, np.searchsorted(begin, foreign, side="right") - 1, found)
    ascii_letters = np.append(0, np.cumsum(letter & (data < 128)))[rows]
    return gram, np.searchsorted(at, begin), script, np.searchsorted(begin, rows), np.diff(ascii_letters)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-gram buckets (keys from 0) and of words by script (keys below 0), by language."""
    for batch in batches:
        for name in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), name)).column("text")
            gram, _, script, _, _ = _words(texts)
            buckets, n = np.unique(gram, return_counts=True)
            scripts, of_script = np.unique(script, return_counts=True)
            yield pa.record_batch({
                "lang": pa.array([name] * (len(buckets) + len(scripts)), pa.string()),
                "key": np.concatenate((buckets.astype(np.int64), -1 - scripts.astype(np.int64))),
                "n": np.concatenate((n, of_script)),
            })


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows lacking either are left out.

    At most ``per_language`` texts of each language are used, chosen by a hash of the text, so the
    counts that reach the driver have a fixed bound: buckets times languages.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    spread = usable.withColumn("order", F.xxhash64("text"))
    totals = {r["lang"]: r["n"] for r in spread.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return LanguageModel([], np.zeros((GRAM_BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    below = F.lit(False)
    for name, n in totals.items():  # a hash is even, so a share of its range is a share of the texts
        share = min(1.0, per_language / n)
        below |= (F.col("lang") == name) & (F.col("order") <= min(2**63 - 1, int(-(2**63) + share * 2**64)))
    counts = (spread.where(below).select("text", "lang").mapInArrow(_gram_counts, "lang string, key long, n long")
              .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(totals)
    column = counts["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    key, n = counts["key"].to_numpy(), counts["n"].to_numpy()
    grams = np.full((GRAM_BUCKETS, len(languages)), 0.1)
    np.add.at(grams, (key[key >= 0], column[key >= 0]), n[key >= 0])
    written = np.zeros((len(SCRIPTS), len(languages)))
    np.add.at(written, (-1 - key[key < 0], column[key < 0]), n[key < 0])
    scripts = written >= 0.01 * np.maximum(1, written.sum(axis=0))
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Label of every word on each row's best path.

    ``scores`` has a row for each word; row r's words are ``first[r]`` up to ``first[r + 1]``. Long rows
    are solved in stretches for every possible label before them, all stretches step by step together.
    With more than ``MOST_ENTRIES`` labels that would take too much memory, and long rows stay whole.
    """
    n, k = scores.shape
    sizes = np.diff(first)
    stretch = STRETCH_WORDS if k <= MOST_ENTRIES else max(STRETCH_WORDS, int(sizes.max(initial=0)))
    pieces = -(-sizes // stretch)
    row = np.repeat(np.arange(len(sizes)), pieces)
    within = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = first[row] + within * stretch
    length = np.minimum(stretch, first[row + 1] - begin)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    active = np.searchsorted(-length, -np.arange(1, stretch + 1), side="right")
    single = pieces.max(initial=0) <= 1
    entries = 1 if single else k  # which label came before the stretch; unneeded when no row has two
    total = np.zeros((len(begin), entries, k), np.float32)
    if not single:
        total -= penalty * (1 - np.eye(k, dtype=np.float32))
    came = np.zeros((n, entries, k), np.int16)
    for step in range(int(length.max(initial=0))):
        live = active[step]
        now, word = total[:live], begin[:live] + step
        if step:
            best = now.argmax(axis=2)
            top = now.max(axis=2, keepdims=True) - np.float32(penalty)
            stay = now >= top
            came[word] = np.where(stay, np.arange(k, dtype=np.int16), best[..., None])
            np.maximum(now, top, out=now)
        now += scores[word][:, None, :]
    at = np.argsort(order)
    last = np.zeros(len(begin), np.int64)
    entry = np.zeros(len(begin), np.int64)
    if single:
        last = total[:, 0].argmax(axis=1)
    else:
        _join_stretches(total, at, pieces, last, entry)
    labels = np.zeros(n, np.int16)
    for step in range(int(length.max(initial=0)) - 1, -1, -1):
        live = active[step]
        word = begin[:live] + step
        labels[word] = last[:live]
        if step:
            last[:live] = came[word, entry[:live], last[:live]]
    return labels


def _join_stretches(total: np.ndarray, at: np.ndarray, pieces: np.ndarray, last: np.ndarray, entry: np.ndarray) -> None:
    """Choose each stretch's last label and the label before it, from each row's totals over its stretches."""
    k, start = total.shape[2], 0
    for count in pieces:
        mine = at[start : start + count]
        start += count
        if not count:
            continue
        reach, came = total[mine[0]].max(axis=0), []
        origin = total[mine[0]].argmax(axis=0)
        for piece in mine[1:]:
            through = reach[:, None] + total[piece]
            came.append(through.argmax(axis=0))
            reach = through.max(axis=0)
        label = int(reach.argmax())
        for j in range(count - 1, 0, -1):
            last[mine[j]], entry[mine[j]] = label, came[j - 1][label]
            label = int(came[j - 1][label])
        last[mine[0]], entry[mine[0]] = label, origin[label]


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> list[pa.Array]:
    """The three added columns for some rows."""
    gram, at, script, first, ascii_letters = _words(texts)
    rows, k = len(texts), len(model.languages)
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    labels, share = np.zeros(len(at), np.int16), np.zeros((rows, max(k, 1)))
    row = np.repeat(np.arange(rows), np.diff(first))
    if len(at) and k:
        scores = np.stack([np.add.reduceat(model.grams[:, j].take(gram), at) for j in range(k)], axis=1)
        allowed = model.scripts[script]
        scores[~allowed & allowed.any(axis=1, keepdims=True)] += RULED_OUT * 10
        labels = best_path(scores, first, penalty)
        np.add.at(share, (row, labels), np.diff(np.append(at, len(gram))))
    for r in np.flatnonzero((ascii_letters == 0) & (np.diff(first) > 0)):  # characters beyond ASCII may all be signs
        if not any(c.isalpha() for c in texts[r].as_py()):
            share[r] = 0
    total = share.sum(axis=1)
    best = np.where(total > 0, share.argmax(axis=1), k)
    change = total[row] > 0
    change[1:] &= (labels[1:] != labels[:-1]) | (row[1:] != row[:-1])
    heads = np.flatnonzero(change)
    spans = pa.StructArray.from_arrays(
        [pa.array(heads - first[row[heads]], pa.int64()), names.take(pa.array(labels[heads]))],
        fields=list(SPANS.value_type))
    ends = pa.array(np.searchsorted(row[heads], np.arange(rows + 1)), pa.int32())
    return [names.take(pa.array(best)), pa.array(share.max(axis=1) / np.maximum(1, total)),
            pa.ListArray.from_arrays(ends, spans, type=SPANS)]


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every row, from ``text`` alone.

    ``score`` is the share of letters labelled with ``lang_pred``. ``spans`` lists where a language begins,
    by word number. A null text, or one without a letter, gives ``und``, 0 and no spans. Columns of these
    names that the input already has are replaced; other columns, repeated rows included, pass through.
    """
    docs = docs.drop("lang_pred", "score", "spans")
    schema = blocks.nullable(
        docs.schema, "lang_pred string, score double, spans array<struct<first_word: bigint, lang: string>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks.text_slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns, *_label(part.column("text"), model, penalty)],
                                                 names=schema.names)

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents are held out of training by a checksum of their id, so accuracy can be measured on them.
    """
    docs = blocks.table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return (label_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "spans"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents without a language: those with no text or no letter.

    A text with a letter stays even if no document is labelled, when the model knows no language to name.
    """
    docs, own = blocks.set_aside(docs, "lang_pred", "score", "spans")
    model = fit_language_model(docs)
    written = (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")
    return label_languages(docs, model).where(written).select(*own)
