"""Every text operator against a brute-force version or an exact round trip, odd rows included."""

import hashlib
import math
import os
import random
import re
import textwrap
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vatio.llm import blocks, chat, components, fluency, language, leaks, licences, neighbours, packing, repeats, similar, urls

WORD = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def words_of(text):
    return WORD.findall((text or "").lower())


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, repeated rows, repeated ids, null, empty and long texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(150), prose(90)
    rows = [(k, prose(rng.randint(1, 200))) for k in range(40)]
    for k in range(40, 70):
        parts = base.split()
        for _ in range(k % 12):
            parts[rng.randrange(len(parts))] = word()
        rows.append((k, " ".join(parts)))
    rows += [(k, prose(30) + " " + passage + " " + prose(20)) for k in range(70, 80)]
    rows += [(80, base), (81, base), (81, base), (82, None), (83, ""), (84, "?!"), (85, "two words"), (86, "Two, words!"),
             (87, "ab " * 3000), (5, "same id, other text"), (88, prose(9000)), (None, passage)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with columns whose names the operators use for their own results."""
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumns({"score": F.lit("x"), "kept": F.lit(1), "leaks": F.lit(2), "lang": F.lit(None).cast("string")})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def expected_classes(rows):
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(rows))), Counter()

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    classes = defaultdict(list)
    for i in range(len(rows)):
        classes[find(i)].append(i)
    least = {i: min((rows[j][0] for j in c if rows[j][0] is not None), default=None) for c in classes.values() for i in c}
    return sorted(((rows[i][0], least[i], links[i]) for i in range(len(rows))), key=str)


@pytest.mark.parametrize("block_rows", [similar.BLOCK_ROWS, 4])
def test_similar_classes_match_all_pairs(docs, texts, monkeypatch, block_rows):
    monkeypatch.setattr(similar, "BLOCK_ROWS", block_rows)
    assert rows_of(similar.similar_classes(docs).select("doc_id", "class_id", "n_links")) == expected_classes(texts)


def test_links_within_a_block_count_once():
    same = np.arange(9, dtype=np.uint32).tobytes()
    for high, links in ((0, [1, 1]), (1, [0, 0])):  # with itself, and with an empty block
        pair = pa.table({"low": [0, 0], "high": [high] * 2, "block": [0, 0], "node": [3, 4], "copies": [1, 1], "grams": [same] * 2})
        assert similar._verify(pair, 0.8).column("links").to_pylist() == links


def test_one_document_of_each_class_stays(spark, docs, texts):
    kept = similar.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    # the two texts with doc_id 5 are not alike, so both stay
    left = Counter(r.doc_id for r in kept.collect())
    assert left == Counter({c: 2 if c == 5 else 1 for _, c, _ in expected_classes(texts)})


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7)]
    with blocks.Scratch(spark) as scratch:
        found = rows_of(components.components(spark.createDataFrame(edges, "a long, b long"), scratch))
    assert found == sorted([(k, 0) for k in range(61)] + [(100, 100), (101, 100)], key=str)


def expected_cuts(rows, span):
    seen = Counter()
    for _, text in rows:
        data = (text or "").encode()
        seen.update(data[k : k + span] for k in range(len(data) - span + 1))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - span + 1):
            if seen[data[k : k + span]] > 1:
                gone[k : k + span] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        out.append((doc_id, hashlib.sha256(kept).hexdigest(), int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())))
    return sorted(out, key=str)


@pytest.mark.parametrize("most_snippets", [repeats.MOST_SNIPPETS, 1])
def test_cut_repeats_matches_all_strings(docs, texts, monkeypatch, most_snippets):
    monkeypatch.setattr(repeats, "MOST_SNIPPETS", most_snippets)
    found = repeats.cut_repeats(docs, 100).select("doc_id", F.sha2("kept", 256), F.size("cuts"))
    assert rows_of(found) == expected_cuts(texts, 100)


def test_cut_repeats_where_slices_of_a_long_text_meet(spark):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))  # made-up texts
    shared, before = noise(900), noise(repeats.SLICE_BYTES - 450)
    long, short = (before + "0", "1" + noise(300_000)), (noise(5000) + "2", "3" + noise(50))
    docs = spark.createDataFrame([(1, shared.join(long)), (2, shared.join(short))], "doc_id long, text string")
    found = repeats.cut_repeats(docs).select("doc_id", "rest", F.size("cuts"))
    assert rows_of(found) == [(1, "".join(long), 1), (2, "".join(short), 1)]


def test_anchors_of_a_long_text_take_bounded_memory():
    text = random.Random(6).randbytes(2 << 20).hex()  # made up
    part = pa.record_batch({"row_key": pa.array([b"a"]), "text": pa.array([text])})
    tracemalloc.start()
    try:
        assert sum(len(found) for found in repeats._stretches(part, repeats.SPAN)) > 10_000
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_suffix_order():
    rng = random.Random(2)
    for _ in range(50):
        data = bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 60))) + b"\xff" * 9
        assert list(repeats.suffix_order(np.frombuffer(data, np.uint8))) == sorted(range(len(data)), key=lambda k: data[k:])


def test_leaks_match_edit_distance(spark):
    rng = random.Random(3)
    passages = [(k, " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(30)))
                for k in range(8)]

    def edited(text, n):
        text = list(text)
        for _ in range(n):
            at = rng.randrange(len(text))
            text[at : at + rng.randint(0, 1)] = rng.choice(["x", "", "yz"])
        return "".join(text)

    rows = [(k, edited("unrelated words " * 8, 9) + edited(passages[k % 8][1], k % 24) + " tail" * 20) for k in range(60)]
    plain = lambda text: re.sub("[^0-9a-z]", "", text)

    def distance(passage, text):
        before = [0] * (len(text) + 1)
        for a in passage:
            now = [before[0] + 1]
            for j, b in enumerate(text):
                now.append(min(before[j] + (a != b), before[j + 1] + 1, now[j] + 1))
            before = now
        return min(before)

    expected = set()
    for k, text in rows:
        passage = plain(passages[k % 8][1])
        edits = distance(passage, plain(text))
        if edits <= int(leaks.EDIT_SHARE * len(passage)):
            expected.add((k, k % 8, edits))
    found = leaks.find_leaks(spark.createDataFrame([*rows, (99, None), (98, "")], "doc_id long, text string"),
                             spark.createDataFrame([*passages, (50, None), (51, ""), (None, "x")], "item_id long, text string"))
    assert found.count() == len(rows) + 2
    found = found.select("doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.item_id", "l.edits")
    assert {tuple(r) for r in found.collect()} == expected and expected


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([8, 16, 50])
        counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(1, 12))}
        ranks, held = defaultdict(list), defaultdict(list)
        for length, first, n, sequence, offset in packing.plan_places(counts, capacity):
            ranks[length] += range(first, first + n)
            for k in range(n):
                held[sequence + k].append((offset, length))
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
        for places in held.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity


def test_packed_tokens_are_the_documents_tokens(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    pieces = blocks.materialise(packing.token_pieces(docs, packing.read_definition()), "pieces")
    packed = packing.pack(pieces).collect()
    whole = Counter()
    by_doc = defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
    for doc_id, text in texts:
        whole[doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT)] += 1
    lone = {d for d, n in Counter(d for d, _ in texts).items() if n == 1}
    for doc_id in lone:
        parts = sorted(by_doc[doc_id], key=lambda r: r.piece)
        ids = tuple(np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist())
        assert (doc_id, ids) in whole and [r.length for r in parts[1:]] == [1024] * (len(parts) - 1)
        assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
    used = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 1024


def test_scores_match_counting_every_n_gram(docs, texts):
    for order in (2, 3):
        said, counts = [words_of(t) for _, t in texts], Counter()
        for w in said:
            counts.update(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
        total, expected = sum(map(len, said)), []
        for (doc_id, _), w in zip(texts, said):
            score = 0.0
            for i in range(len(w)):
                for n in range(min(order, i + 1), 0, -1):
                    gram = tuple(w[i - n + 1 : i + 1])
                    if n == 1 or counts[gram] > 1:
                        score += math.log(counts[gram] / (counts[gram[:-1]] if n > 1 else total))
                        break
                    score += math.log(fluency.BACKOFF)
            expected.append((str(doc_id), len(w), round(score, 4)))
        found = [(str(r.doc_id), r.n_words, round(r.log_score, 4)) for r in fluency.backoff_scores(docs, order).collect()]
        assert [f[:2] for f in sorted(found)] == [e[:2] for e in sorted(expected)]
        assert all(abs(a[2] - b[2]) < 1e-3 for a, b in zip(sorted(found), sorted(expected)))


def test_very_long_white_space_is_tokenised(spark):
    from tokenizers import Tokenizer

    texts = ["a" + " " * 1_200_000 + "b", "a" + "\n" * 1_600_000 + "b"]
    pieces = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.read_definition())
    found = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    assert found == {k: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for k, t in enumerate(texts)}


def test_parts_have_the_tokenizers_own_ids(monkeypatch):
    definition, rng = packing.read_definition(), random.Random(3)
    bits = ["a", "b ", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "'re", " 'll", "7", "12", ".", "$%", "_", "|", "é", "ß", "ж", "中", "²", "ª", "×", "\xa0",
            "\x85", "\x1c", "\u180e", "\u2028", "\u0301", "\x00", "\x7f", "😀", "<|endoftext|>", "Word", " word"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 9))) for _ in range(20_000)]
    expected = packing.text_encoder(definition).encode_batch_fast(texts, add_special_tokens=False)
    encoder = packing.PartEncoder(definition, 4)
    assert [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts] == [e.ids for e in expected]
    monkeypatch.setattr(encoder, "_packed", lambda _: pytest.fail("encoded a part again"))
    assert encoder.encode("Word word\n7 word") == encoder.encode("Word") + encoder.encode(" word\n7 word")


def test_wording_odd_only_over_three_words_scores_lower(spark):
    said = ["we eat fish", "they eat meat"]
    rows = [(k, said[k % 2]) for k in range(20)] + [(20, "we eat meat")]
    found = {r.doc_id: r.log_score for r in fluency.backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[20] < found[1] - 0.5


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    points[200:500] = points[100]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (0, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        nearest = [int(k) for k in np.lexsort((np.arange(1500), distance)) if k != query][:10]
        hits += len({k for k, _ in found[query]} & set(nearest))
        assert all(abs(score - distance[k]) < 1e-12 for k, score in found[query]) and len(found[query]) == 10
    assert hits >= 0.9 * 300
    assert [k for k, _ in found[100]] == list(range(200, 210))


def test_urls_match_their_rules(spark):
    odd = ["http://www.example.com", "HTTP://A.Example.COM/en/x/", "x://a.com/", "://com/", "a://b://c.com/", None, "",
           "http://example.com/en", "http://example.com/en/?q", "h://notexample.com/en/a", "h://x.net/es/", "h://a\nb.net/fr/z#",
           "h://net/fr/", "https://www.example.com/en/a?b", "HTTP://EXAMPLE.COM/EN/"]
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(odd)), "page_id int, url string"),
                            blocks.small_table(spark, urls.RULES, ["rule", "verdict"]))
    for r in found.collect():
        after = r.url.split("://", 1)[1] if r.url and "://" in r.url else ""
        host = re.match("[^/?#]*", after)[0]
        path = re.match("[^?#]*", after[len(host):])[0]
        host = host.lower()
        fits = [(len(rule), rule, verdict) for rule, verdict in urls.RULES
                if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        _, rule, verdict = max(fits, default=(0, None, urls.ALLOW))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_licences_in_other_spellings(spark):
    wrapped = "Copyright (c) 2020 Nobody\n\n" + licences.MIT_TEXT.upper().replace("SUBLICENSE", "sublicence").replace(". ", ".\n")
    rows = [(1, wrapped), (2, "x\nreleased under   the MIT licence\ny"), (3, "licensed under the apache licence v2.0"), (4, None), (5, "")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string"),
                                   blocks.small_table(spark, licences.LICENCES, ["licence", "text"]))
    assert rows_of(found) == [(1, "MIT", True, 0), (2, "MIT", False, 1), (3, "Apache-2.0", True, 1)]


def stated_by(spark, texts):
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
                                   blocks.small_table(spark, licences.LICENCES, ["licence", "text"]))
    stated = {r.doc_id: r.licence for r in found.where("whole_text").collect()}
    return [stated.get(k) for k in range(len(texts))]


def test_full_licence_texts_are_known(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    names = sorted(name.removesuffix(".txt") for name in os.listdir(folder))
    assert {"Apache-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0"} <= set(names)
    texts = [open(os.path.join(folder, f"{name}.txt"), encoding="utf-8").read() for name in names]
    bsd = texts[names.index("BSD-3-Clause")].replace("the copyright holder nor", "Nobody Inc. nor")
    assert stated_by(spark, [*texts, "The MIT License (MIT)\n\nCopyright (c) 2020 Nobody\n\n" + licences.MIT_TEXT,
                             "BSD 3-Clause License\n\nCopyright Nobody Inc.\nAll rights reserved.\n\n" + bsd]) == [
        *names, "MIT", "BSD-3-Clause"]


def test_licences_at_any_wrap_width(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    apache = open(os.path.join(folder, "Apache-2.0.txt"), encoding="utf-8").read()
    wrap = lambda text, width: "\n\n".join(textwrap.fill(part, width) for part in re.split(r"\n\s*\n", text))
    heads = ["Copyright 2020 Nobody", "(c) 2020 Nobody", "© Nobody", "Copyright Nobody and others", "(c) Nobody Inc.", "copyright nobody"]
    mit = [f"{heads[k % 6]}\n\n" + wrap(licences.MIT_TEXT, k) for k in range(30, 130)]
    assert stated_by(spark, mit + [wrap(apache, k) for k in range(50, 130)]) == ["MIT"] * 100 + ["Apache-2.0"] * 80


def test_chat_round_trip_and_mask():
    definition = packing.read_definition()
    tokenizer, rng = chat.offset_tokenizer(definition), random.Random(5)
    bits = ["\\", "###", "</turn>", "\n", " ", "&", "a", "é", "日", "\t", "<|endoftext|>", "1", ".", "\x1c", "\u3000", "<"]
    for _ in range(500):  # made-up turns full of control strings
        turns = [(rng.choice(["user", "assistant", "", "a\n### b", "c\\"]), "".join(rng.choices(bits, k=rng.randint(0, 6))))
                 for _ in range(rng.randint(1, 4))]
        text, spans = chat.render(turns)
        assert [(chat.unescape(a), chat.unescape(b)) for a, b in chat.TURN.findall(text)] == turns
        encoded = tokenizer.encode(text, add_special_tokens=False)
        learned = [i for i, m in zip(encoded.ids, chat.loss_mask(encoded.offsets, spans)) if m]
        said = "".join(b for a, b in turns if a == "assistant")
        assert chat.unescape(tokenizer.decode(learned, skip_special_tokens=False)) == said


def test_chat_digests(spark):
    # made-up turns
    rows = [(1, k, "assistant" if k % 2 else "user", f"say {k} ") for k in range(150)] + [
        (2, 0, None, None), (2, None, "assistant", "x"), (2, 0, None, None), (None, 1, "user", "")]
    definition = packing.read_definition()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(frame, definition), definition).collect()}
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in rows[:150])
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (found[2].n_turns, found[2].loss_chars, found[None].n_turns) == (3, 1, 1)


def test_languages_on_held_out_documents(spark, mid_root):
    truth = blocks.table(spark, mid_root, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, mid_root).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 0


def test_best_path_matches_one_step_at_a_time():
    rng = np.random.default_rng(3)
    sizes = [0, 3, 700, 1, 1300]
    first = np.concatenate(([0], np.cumsum(sizes)))
    scores = rng.normal(size=(first[-1], 3)).astype(np.float32) * 4
    labels = language.best_path(scores, first, 5.0)
    for a, b in zip(first, first[1:]):
        best = np.zeros(3)
        for row in scores[a:b].astype(float):
            best = np.maximum(best, best.max() - 5.0) + row
        path = labels[a:b]
        total = scores[np.arange(a, b), path].astype(float).sum() - 5.0 * (path[1:] != path[:-1]).sum()
        assert total == pytest.approx(best.max() if b > a else 0, abs=0.05)


def test_texts_without_letters_have_no_language(docs, spark, mid_root):
    model = language.fit_language_model(blocks.table(spark, mid_root, "documents"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — … 34"), (4, "the of and"), (5, "日本")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.label_languages(odd, model).collect()}
    assert [found[k] for k in (1, 2, 3)] == ["und"] * 3 and found[4] == "en" and found[5] != "und"


def test_more_than_128_languages(spark):
    rng = random.Random(6)
    rows = []
    for k in range(150):  # made-up languages, each with words of its own
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)]
        rows.append((k, " ".join(rng.choices(words, k=700 if k == 140 else 60)), f"x{k:03}"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.label_languages(frame, language.fit_language_model(frame)).collect()
    assert [(r.lang_pred, [s.lang for s in r.spans]) for r in found] == [(r.lang, [r.lang]) for r in found]


def test_unlabelled_documents_with_a_letter_stay(spark):
    rows = [(1, "the of and", None), (2, "日本", None), (3, "12 — … 34", None), (4, "", None), (5, None, None)]
    kept = language.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert rows_of(kept) == rows[:2]


def test_empty_tables(spark, empty):
    assert similar.similar_classes(empty).count() == 0
    assert repeats.cut_repeats(empty).count() == 0
    assert fluency.backoff_scores(empty).count() == 0
    assert packing.pack(blocks.materialise(packing.token_pieces(empty, packing.read_definition()), "none")).count() == 0
    assert language.label_languages(empty, language.fit_language_model(empty)).count() == 0
    assert leaks.find_leaks(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert neighbours.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
