"""Corpus operators against plain Python versions, on small rows invented for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cairn.llm import arrays, decontaminate, embeddings, jaccard, language, licenses, lm, quality, repeats, subwords, warc
from cairn.llm.frames import components, saved

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def invented(n, size=130, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choice("stone river cloud seven amber plain north candle").lower() + str(rng.randrange(40)) for _ in range(size))
            for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    a, b, c, d = invented(4)
    near = a.replace(a.split()[60], "changed", 1)
    rows = [(5, a), (2, a), (9, near), (1, b), (1, b), (7, b + " " + c), (3, None), (4, ""), (6, "one two"), (8, "One TWO"), (None, d)]
    return [(i, t) for i, t in rows]


def test_repeats_match_brute_force(spark, odd_docs):
    docs = spark.createDataFrame(odd_docs, "doc_id long, text string")
    first = {}
    words = [(float("inf") if i is None else i, WORDS.findall(t or "")) for i, t in odd_docs]
    for i, w in words:
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(i, first.get(tuple(w[k:k + 50]), i))
    want = []
    for (i, w), (doc_id, _) in zip(words, odd_docs):
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        want.append((doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join(r.kept_text.split())) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_jaccard_groups(spark, odd_docs):
    got = {(r.doc_id, r.component_id) for r in jaccard.near_duplicate_groups(spark.createDataFrame(odd_docs, "doc_id long, text string")).collect()}
    assert got == {(5, 2), (2, 2), (9, 2), (1, 1), (7, 7), (3, 3), (4, 4), (6, 6), (8, 6), (None, None)}


def edited_copies():
    """Texts with copies that differ in more and more words, around the threshold, beside a passage that all share."""
    rng, rows = random.Random(5), []
    shared = invented(1, 60, seed=7)[0]
    for text in invented(12, 150, seed=6):
        rows.append(text + " " + shared)
        for edits in (0, 1, 3, 5, 7, 9, 12):
            words = rows[-1].split()
            for at in rng.sample(range(len(words)), edits):
                words[at] = f"new{rng.randrange(10**6)}"
            rows.append(" ".join(words))
    return [*rows, *rows[:3], "", None, "two words", "Two  Words", "a b c d e", "a b c d e f", *["same five words all over"] * 40]


def test_jaccard_candidates_ignore_common_passages(spark, tmp_path):
    """Families of near copies that all quote one passage stay apart before any sets are compared."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]  # made up for the test
    quoted, rows = words(60), []
    for family in range(30):
        own = words(200)
        for copy in range(3):
            rows.append((family * 3 + copy, " ".join([*own, *quoted, f"end{copy}"])))
    spark.createDataFrame(rows, "_key long, text string").write.parquet(f"{tmp_path}/texts")
    edges = jaccard.candidates(spark.read.parquet(f"{tmp_path}/texts"), 5, 80)
    groups = {}
    for r in components(edges).collect():
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [[3 * f, 3 * f + 1, 3 * f + 2] for f in range(30)]


@pytest.mark.parametrize("width,percent", [(5, 80), (3, 90), (2, 50)])
def test_jaccard_groups_equal_all_pairs(spark, width, percent):
    texts = edited_copies()
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(docs, width=width, percent=percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_encoding_equals_the_library():
    from sentencepiece import SentencePieceProcessor

    path = subwords.model_path()
    texts = ["", " ", "a  b\n\tc", "▁x ▁", "日本 \x00 é😀", "=" * 70, " " * 50 + "end", *invented(20)]
    model, library = subwords.load_model(path), SentencePieceProcessor(model_file=path)
    _, buf, bounds = next(arrays.text_slices(pa.array(texts)))
    ids, at = subwords.Encoder(model).encode(buf, bounds)
    want = library.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == want
    data, at = subwords.decode_ids(model, ids, at)
    assert [data[a:b].tobytes().decode() for a, b in zip(at[:-1], at[1:])] == library.decode(want)


def test_leaks_found_after_edits(spark):
    items = invented(5, 40, seed=3)
    words = items[2].split()
    words[7], words[20] = "other", "words"
    docs = [(1, "before " + items[0].upper() + " after"), (2, " ".join(words)), (3, invented(1, 90, seed=9)[0]), (4, None), (5, "")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string"))
    assert {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in found.collect()} == {1: [(0, 0)], 2: [(2, 2)], 3: [], 4: [], 5: []}


def leaks_of(items, texts):
    """Leaks of each text, all read as one batch."""
    index, out = decontaminate.build_index([*enumerate(items)], 0.8, 0.95), []
    for _, buf, bounds in arrays.text_slices(pa.array(texts, pa.string())):
        start, end, ptr = arrays.word_spans(buf, bounds, decontaminate.WORD)
        found = decontaminate.leaks_in(index, arrays.span_hashes(buf, start, end), ptr)
        out += [found.get(i, {}) for i in range(len(bounds) - 1)]
    return out


def test_leak_at_the_start_of_a_batch_that_lacks_the_first_words():
    item = invented(1, 40, seed=3)[0]
    for missing in (1, 2, 5):
        cut = " ".join([*item.split()[missing:], "and more"])
        assert [{n: e for n, (e, _, _) in found.items()} for found in leaks_of([item], [cut, cut])] == [{0: missing}] * 2


@pytest.mark.parametrize("size", [5, 10, 15, 16, 17, 18, 20, 23, 25, 40])
def test_recall_of_leaks_with_all_allowed_edits(size):
    rng = random.Random(size)
    word = lambda: f"w{rng.randrange(100_000)}"
    items = [[word() for _ in range(size)] for _ in range(200)]
    for edit in ("change", "drop"):
        texts = []
        for item in items:
            at = set(rng.sample(range(size), size // 5))
            copy = [word() if i in at else w for i, w in enumerate(item) if edit == "change" or i not in at]
            texts.append(" ".join([word() for _ in range(rng.randrange(3, 20))] + copy + [word() for _ in range(9)]))
        found = leaks_of([" ".join(item) for item in items], texts)
        assert sum(i in f for i, f in enumerate(found)) >= 0.95 * len(items)


def test_archives_round_trip(spark):
    from cairn.session import new_run_dir

    long = "é" * 40_000
    pages = [(1, "http://a.test/", long), (2, None, long), (3, "x", "short"), (4, "x", "short"), (5, "y", None), (6, "z", "WARC/1.1\r\n\r\n" * 200)]
    path = new_run_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {int(r.record_id.split("page/")[1].split("/")[0]): r for r in warc.read_archives(spark, path).collect()}
    assert rows[1].record_type == "revisit" and rows[1].refers_to == rows[2].record_id and rows[1].payload_bytes == 80_000
    for i, _, html in pages[1:]:
        assert bytes(rows[i].payload).decode() == (html or "")


def test_license_phrases(spark):
    docs = [(1, "All rights reserved. CC-BY; all rights, reserved"), (2, "released under mit license"), (3, None), (4, "rights reserved all")]
    rows = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    full = {i: sorted((s.label, s.first_word) for s in r.spans if s.exact and s.share == 1) for i, r in rows.items()}
    assert full == {1: [("cc-by", 3), ("reserved", 0), ("reserved", 5)], 2: [], 3: [], 4: []}
    assert rows[3].n_words == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((20, 16))
    x = np.repeat(base, 5, 0) + 0.15 * rng.standard_normal((100, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, x[0].tolist()), (201, [0.0] * 16), (202, None), (203, [float("nan")] * 16)]
    unit = embeddings.unit(np.array([r[1] for r in rows[:101]]))
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {r[0]: int(n) for r, n in zip(rows, [*links, 0, 0, 0])}


def test_models_on_empty_and_held_out_rows(spark):
    good, bad = invented(40, 60), [t.upper().replace(" ", "!! ") for t in invented(40, 60, seed=2)]
    docs = spark.createDataFrame([*enumerate(good + bad), (100, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int")
    model = quality.fit(docs, labels.where("doc_id % 2 = 0"))
    rows = quality.score(docs, model).where("doc_id % 2 = 1").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id < 40) for r in rows]) > 0.9
    assert quality.fit(docs, labels.where("false")) is None
    assert {r.lang_pred for r in language.label(docs, None).collect()} == {"und"}
    scored = lm.score_documents(docs, docs["doc_id"] < 80).collect()
    assert len(scored) == 81 and {r.n_tokens for r in scored if r.doc_id == 100} == {1}


def test_scores_learn_from_texts_that_few_documents_have(spark):
    common = invented(50, 6, seed=2)
    docs = [(i, common[i % 50]) for i in range(8000)] + [(8000 + i, "red fish under blue water " * 60) for i in range(4)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    rare = lm.score_documents(docs, docs["doc_id"] >= 0).where("doc_id >= 8000").collect()
    assert len(rare) == 4 and all((r.score - r.base_score) / r.n_tokens > 0.3 for r in rare)


def test_scores_read_and_predict_every_subword(spark):
    # Invented words: xqzka and xqzvo begin with the same subword, and each has its own follower.
    pairs, swapped = ("xqzka red", "xqzvo blue"), ("xqzka blue", "xqzvo red")
    rng = np.random.default_rng(3)
    texts = [" ".join(pairs[i] for i in rng.integers(0, 2, 40)) for _ in range(200)]
    texts += [" ".join(p[i] for i in [0, 1, 1, 0] * 10) for p in (pairs, swapped)] + ["xqzka red xqzka", "xqzka red xqzqj"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in lm.score_documents(docs, docs["doc_id"] < 200).where("doc_id >= 200").collect()}
    assert abs(got[200].base_score - got[201].base_score) < 1e-6 and got[200].score > got[201].score + 10
    assert got[202].score > got[203].score + 1


def test_large_saved_rows_are_read_a_few_at_a_time(spark):
    data = np.random.default_rng(8)
    rows = [(i, bytearray(data.bytes(1 << 20))) for i in range(24)]
    made = saved(spark.createDataFrame(rows, "block long, data binary").coalesce(1), "large-rows", large_rows=True)
    groups = [parquet.row_group(i) for f in made.inputFiles() for parquet in [pq.read_metadata(f.removeprefix("file://"))] for i in range(parquet.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 24 and max(g.total_byte_size for g in groups) < 8 << 20
    assert {r.block: r.data for r in made.collect()} == dict(rows)


def test_training_weighs_each_subword_by_how_often_it_was_read():
    rng, n = np.random.default_rng(6), 40
    start = {"e": rng.standard_normal((n + 2, lm.WIDTH)), "w": rng.standard_normal((lm.WIDTH, lm.C.stop)), "near": np.zeros(2 * lm.STEP),
             "out": rng.standard_normal((lm.WIDTH + 1, lm.CLASSES))}
    shared = type("Shared", (), {"value": {k: v.astype(np.float32) for k, v in start.items()}})
    row, values = lm._learn(shared, np.arange(n + 2), n, 0)([(np.array([3, 5, 5, 3, 5, 7], np.int32), np.array([0, 3, 6]))])
    tokens = dict(zip(row[row < n + 2].tolist(), values[:, 0]))
    assert {i: t / tokens[3] for i, t in tokens.items()} == {3: 1, 5: 1.5, 7: 0.5, n: 1}  # each text's start is read, its end is not


def test_next_subwords_have_probabilities_that_add_up(spark):
    rng, n, label = np.random.default_rng(5), 40, np.arange(42) % lm.CLASSES
    known = np.where(np.arange(42) == n, 0, rng.random(42) + 0.5)  # the start is never predicted
    of_class = np.bincount(label, known, lm.CLASSES)
    table = rng.standard_normal((42, lm.C.stop)).astype(np.float32)
    table[:, lm.V.stop] = 1
    out = rng.standard_normal((lm.WIDTH + 1, lm.CLASSES)).astype(np.float32)
    out[:, of_class == 0] = 0
    out[-1, of_class == 0] = -60
    model = {"table": table, "reach": lm._reach(np.zeros(2 * lm.STEP, np.float32)), "out": out, "label": label, "n": n,
             "within": known / np.maximum(of_class[label], 1e-9), "share": of_class / of_class.sum(), "begins": np.ones(lm.CLASSES)}
    before = rng.integers(0, n, 20)
    each = [lm.probabilities(model, np.append(before, i).astype(np.int32), np.array([0, 21]))[0][20] for i in range(n)]
    end = lm.probabilities(model, before.astype(np.int32), np.array([0, 20]))[0][20]
    assert abs(sum(each) + end - 1) < 1e-5


def test_results_replace_columns_of_their_names(spark, odd_docs):
    names = "score", "lang_pred", "leaks", "kept_text", "n_words", "n_removed", "IDS", "decoded"
    docs = spark.createDataFrame([(*r, *names) for r in odd_docs], ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    items = spark.createDataFrame([(1, "never seen words here")], "item_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 9)], "doc_id long, quality int")
    langs = language.fit(docs.withColumn("lang", docs["text"].substr(1, 1)))
    for made, own in [
        (quality.score(docs, quality.fit(docs, labels)), ["score"]),
        (language.label(docs, langs), ["lang_pred", "score"]),
        (decontaminate.find_leaks(docs, items), ["leaks"]),
        (repeats.remove_repeats(docs), ["kept_text", "n_words", "n_removed"]),
        (subwords.encode(docs), ["ids"]),
        (subwords.round_trip(docs), ["ids", "decoded"]),
    ]:
        low = [c.lower() for c in made.columns]
        assert sorted(low) == sorted(c.lower() for c in docs.columns)
        rows = made.select("doc_id", *names).collect()
        assert len(rows) == len(odd_docs)
        for n in names:
            assert all((r[n] == n) != (n.lower() in own) for r in rows)


def test_round_trip_equals_encoding_then_decoding(spark, odd_docs):
    docs = spark.createDataFrame([*odd_docs, (10, "é \x00 日本  x")], "doc_id long, text string")
    want = subwords.decode(subwords.encode(docs)).select("doc_id", "text", "ids", "decoded").collect()
    got = subwords.round_trip(docs).select("doc_id", "text", "ids", "decoded").collect()
    assert sorted(got, key=str) == sorted(want, key=str)
