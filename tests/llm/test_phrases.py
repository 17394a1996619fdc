"""Frequent phrases against counting every phrase in plain Python."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vatio.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, runs of one word, odd characters, nulls and a long text."""
    rng = random.Random(3)
    word = lambda: rng.choice(["de", "la", "ÉL", "él", "x\x1cy", "New", "york", "city", " ", "no"] + [f"w{rng.randrange(90)}"])
    text = lambda n: "".join(word() + rng.choice([" ", " ", " ", "\t", ". ", "\n", "  ", " new york city ", " so so so so so "]) for _ in range(n))
    out = [(text(rng.randrange(60)), rng.choice(["es", "en", None, "und"]), "own") for _ in range(60)]
    return out + [(None, "es", None), ("", "fr", None), ("...", "fr", None), (text(4000), "en", "own"), out[0], out[0]]


def expected(rows, least, longest, percent, best):
    counts, words, out = defaultdict(Counter), Counter(), []
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(found[k:] for k in range(n))))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * b >= percent * f[q[i:j]]}
        scored = []
        for p in often.keys() - inside:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, longest, percent, best, share", [(5, 4, 80, 2000, 4 << 20), (2, 3, 50, 7, 200), (2, 2, 80, 50, 2000)])
def test_phrases_match_plain_counting(spark, rows, monkeypatch, least, longest, percent, best, share):
    monkeypatch.setattr(phrases, "SHARE_BYTES", share)
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string")
    found = sorted(map(tuple, phrases.phrases(docs, least, longest, percent, best).collect()))
    assert found == expected(rows, least, longest, percent, best) and found


def test_no_documents_have_no_phrases(spark):
    assert phrases.phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.phrases(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_stripes_name_a_prefix_once():
    words = pa.array(["new", "york", "city", "times"])
    spelt = [np.array(x) for x in ([0, 0, 1], [1, 1, 2], [2, 3, 3])]
    assert phrases._lines(words, spelt, np.array([3, 4, 5])) == "new york\tcity:3\ttimes:4\nyork city\ttimes:5"
    assert phrases._lines(words, spelt[2:], np.array([3, 4, 5])) == "\tcity:3\ttimes:4\ttimes:5"


@pytest.mark.parametrize("at_once", [1, 1 << 20])
def test_stripes_are_added_up_entry_by_entry(monkeypatch, at_once):
    monkeypatch.setattr(phrases, "MERGE_BYTES", at_once)
    merged = phrases._merge("en", pa.table({"stripes": ["\t:7\ta:2\na\tb:1\tc:2", "\t:1\na\tc:5"]}))
    assert sorted(map(tuple, (row.values() for row in merged.to_pylist()))) == [
        ("en", "", "", 8), ("en", "", "a", 2), ("en", "a", "b", 1), ("en", "a", "c", 7)]


def test_adding_up_stripes_takes_little_memory():
    """Every phrase is frequent in a large corpus; an object for each took some 500 bytes."""
    text = "\n".join(f"w{k} x{k}\ty:1\tz:2" for k in range(200_000))
    tracemalloc.start()
    merged = phrases._merge("en", pa.table({"stripes": [text, text]}))
    python, arrow = tracemalloc.get_traced_memory()[1], merged.nbytes
    tracemalloc.stop()
    assert len(merged) == 400_000 and python + arrow < 100 * len(merged)
