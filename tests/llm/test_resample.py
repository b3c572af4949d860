"""Importance resampling and the radix sort against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from cairn.llm import resample as R

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, max_run=1):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % R.BUCKETS for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent=10, min_words=20, max_run=1):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text, max_run)[1])
    for text in target:
        t.update(features(text, max_run)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    out, fit = {}, []
    for doc_id, text in docs:
        words, found = features(text, max_run)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = (doc_id, len(found), weight, score)
        if len(words) >= min_words:
            fit.append((-score, doc_id))
    rank = {doc_id: n for n, (_, doc_id) in enumerate(sorted(fit)[:len(fit) * percent // 100], 1)}
    return sorted((*row, rank.get(i)) for i, row in out.items())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{path}/benchmark.parquet").select("text").collect()]
    assert sorted(map(tuple, R.resampled_documents(spark, path).collect())) == plain_resample(docs, target)


def test_odd_texts_and_runs(spark):
    # Made-up texts: no words, null, one very long word, words of other scripts, repeated rows.
    docs = [(1, None), (2, ""), (3, "!? A-b\tC"), (4, "x" * 70_000 + " y"), (5, "Ünï 北京 é_É a1 B2"), (6, "a b a b"), (-9, "a  b, a b")]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, rank string")
    target = spark.createDataFrame([("a b",), (None,)], "text string")
    for max_run in (1, 3):
        got = R.resample(frame, target, percent=50, min_words=2, max_run=max_run)
        assert sorted(map(tuple, got.collect())) == plain_resample(docs, ["a b", None], 50, 2, max_run)
    twice = R.resample(frame.union(frame).union(spark.createDataFrame([(None, "a b", 0, "x")], frame.schema)), target, percent=100, min_words=0)
    ranks = sorted(r["rank"] for r in twice.collect())
    assert ranks == list(range(1, 16))
    assert R.resample(frame.limit(0), target.limit(0)).count() == 0


def test_radix_sort(spark, monkeypatch):
    monkeypatch.setattr(R, "SMALL_PART", 50)
    import random
    rng = random.Random(5)
    rows = [(rng.choice([0, -3, 5, 10**6, -2**63]), rng.randrange(-40, 2**40)) for _ in range(700)] + [(5, 7)] * 30 + [(2**63 - 1, 0)]
    got = R.radix_ranked(spark.createDataFrame(rows, "a long, b long").repartition(7), ["a", "b"])
    assert [tuple(r)[:2] for r in got.orderBy("rank").collect()] == sorted(rows)
    assert [r[0] for r in got.select("rank").orderBy("rank").collect()] == list(range(1, len(rows) + 1))
