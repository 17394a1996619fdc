"""The index of exact copies against grouping in plain Python."""

import re
from collections import defaultdict

import numpy as np
import pytest

from vatio.llm import copies

# made-up texts: copies but for white space, ties, repeated rows, null, blank and long ones
ROWS = [(1, "a b c"), (2, "abc"), (3, "a  b\tc"), (4, " a b c"), (5, "A b c"), (6, None), (7, ""), (8, " \n"), (9, "x y"), (10, "xy"),
        (11, "ñandú " * 9000), (12, "ñandú" * 9000), (13, "alone"), (13, "alone"), (None, "xy"), (14, "ab\x1cc")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own", 1) for i, t in ROWS], "doc_id long, text string, digest string, row int")


def expected():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    return sorted(((m[2], min(g)[2], len(g)) for g in groups.values() for m in g), key=str)


def test_copies_match_plain_grouping(docs):
    found = copies.exact_copies(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.copies) for r in found), key=str) == expected()
    assert sum(r.kept for r in found) == len({r.digest for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert copies.exact_copies(docs.where("false")).count() == 0


def test_groups_with_few_rows_join_like_large_ones(docs, monkeypatch):
    monkeypatch.setattr(copies, "HOT_GROUPS", 1)  # no group is large
    assert sorted(((r.doc_id, r.keep_id, r.copies) for r in copies.exact_copies(docs).collect()), key=str) == expected()


def test_texts_come_and_go(spark, docs, monkeypatch):
    monkeypatch.setattr(copies, "SHARE_TEXTS", 4)
    texts = lambda index: {bytes(r.digest): r.copies for r in copies.live_texts(index).collect()}
    first, second = (copies.digests(docs.where(w)).cache() for w in ("doc_id < 6", "doc_id >= 6 or doc_id is null"))
    index = copies.build_index(first)
    both = copies.add_texts(index, second)
    every = texts(copies.build_index(copies.digests(docs)))
    assert texts(both) == every
    assert texts(copies.add_texts(index, first)) == {k: 2 * v for k, v in texts(index).items()}
    assert texts(copies.remove_texts(both, second)) == texts(index)
    assert texts(copies.remove_texts(index, second)) == texts(index)


def test_filter_grows_from_stored_digests_and_forgets():
    rng = np.random.default_rng(5)
    texts = np.zeros(9000, copies.TEXT)
    texts["digest"] = np.sort(np.frombuffer(rng.bytes(32 * 9000), "S32"))
    share = copies.Share()
    for part in np.split(texts, 9):
        share.add(part)
    keys = copies._keys(texts["digest"])
    assert len(share.filter.slots) > 1 << 10 and share.filter.may_hold(keys).all() and len(share.texts) == 9000
    share.remove(texts["digest"][:8000])
    assert share.filter.may_hold(keys[8000:]).all() and share.filter.may_hold(keys[:8000]).mean() < 0.01
    assert np.count_nonzero(share.filter.slots) == len(share.texts) == 1000
