"""Choose documents that look like a target collection: importance weights and a distributed radix sort.

Words are counted in hashed buckets over the corpus and the target.  A
document's weight is the sum of its features' log ratios; with Gumbel noise
added, the highest scores are a sample drawn by weight.  Scores are ranked by
a least-significant-digit radix sort: every pass counts digits per partition,
turns the counts into global offsets and sends each row to its place.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import arrays as A
from cairn.llm.frames import bound_batches, saved

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
DRAW_PERCENT = 10
DIGIT_BITS = 11
ROWS_PER_PART = 1 << 22  # partitions x 2**DIGIT_BITS counts reach the driver each pass: 80 MB for 10**10 documents
SMALL_PART = 20_000
LONG_WORD = 64

WORDS = np.zeros(256, bool)
WORDS[np.r_[0x30:0x3A, 0x41:0x5B, 0x61:0x7B, 0x80:0x100]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC = _crc_table()


def span_crc32(buf: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """crc32 of each byte span: one step per byte position for all spans that reach it."""
    order = np.argsort(start - end, kind="stable")
    at, size = start[order], (end - start)[order]
    crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for k in range(min(int(size[0]), LONG_WORD) if len(size) else 0):
        live = int(np.searchsorted(-size, -k, "left"))
        c = crc[:live]
        crc[:live] = CRC[(c ^ buf[at[:live] + k]) & 0xFF] ^ (c >> 8)
    crc ^= np.uint32(0xFFFFFFFF)
    for i in range(int(np.searchsorted(-size, -LONG_WORD, "left"))):
        crc[i] = zlib.crc32(buf[at[i]:at[i] + size[i]].tobytes())
    out = np.empty_like(crc)
    out[order] = crc
    return out


def _spaced(buf, start, end):
    """The words with one space between neighbours, and their new spans."""
    size = end - start
    stop = np.cumsum(size + 1)
    out = np.full(int(stop[-1]) if len(stop) else 0, 0x20, np.uint8)
    step = np.repeat(start - (stop - size - 1), size)
    where = np.flatnonzero(np.repeat(np.tile([True, False], len(size)), np.stack([size, np.ones_like(size)], 1).ravel())) if len(size) else np.zeros(0, int)
    out[where] = buf[where + step]
    return out, stop - size - 1, stop - 1


def text_features(texts, max_run: int = 1):
    """Yield (first row, bucket of every feature, each text's bounds in it, words per text) for runs of texts.

    Features are all runs of 1 to ``max_run`` consecutive words.
    """
    for row, buf, bounds in A.text_slices(texts):
        buf = LOWER[buf]
        start, end, ptr = A.word_spans(buf, bounds, WORDS)
        words = np.diff(ptr)
        if max_run > 1:
            buf, start, end = _spaced(buf, start, end)
        owner = np.repeat(np.arange(len(words)), words)
        crcs, owners = [], []
        for run in range(1, max_run + 1):
            n = max(len(start) - run + 1, 0)
            same = owner[:n] == owner[run - 1:]
            crcs.append(span_crc32(buf, start[:n][same], end[run - 1:][same]))
            owners.append(owner[:n][same])
        crc, owner = np.concatenate(crcs), np.concatenate(owners)
        if max_run > 1:
            order = np.argsort(owner, kind="stable")
            crc, owner = crc[order], owner[order]
        yield row, (crc % np.uint32(BUCKETS)).astype(np.int64), np.searchsorted(owner, np.arange(len(words) + 1)), words


def bucket_counts(texts: DataFrame, text_col: str, max_run: int = 1) -> np.ndarray:
    """Features of all rows per bucket; each task sends one row per bucket at most."""
    def run(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _, _ in text_features(batch[0], max_run):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    parts = bound_batches(texts.select(F.col(text_col).cast("string"))).mapInArrow(run, "bucket int, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of target to corpus frequency per bucket, in thousandths, with one added to every count."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float((int(t) + 1) * s_all) / float((int(s) + 1) * t_all)))
                     for s, t in zip(corpus, target)], np.int64)


def gumbel_noise(doc_id, seed: int) -> int:
    """A document's fixed noise in thousandths, from a hash of its id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance_scores(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, seed: int = SEED, max_run: int = 1) -> DataFrame:
    """Per row: doc_id, n_words, n_features, weight and score."""
    def run(batches):
        for batch in batches:
            parts = []
            for _, buckets, bounds, words in text_features(batch[1], max_run):
                total = np.concatenate([[0], np.cumsum(gains[buckets])])
                parts.append((words, np.diff(bounds), total[bounds[1:]] - total[bounds[:-1]]))
            if not parts:
                continue
            words, features, weight = (np.concatenate(c).astype(np.int64) for c in zip(*parts))
            noise = np.array([gumbel_noise(i, seed) for i in batch[0].to_pylist()], np.int64)
            yield pa.record_batch([batch[0], *map(pa.array, (words, features, weight, weight + noise))],
                                  names=["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return bound_batches(rows).mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def _placed(offsets):
    """Move rows to their places: the offset of (digit, partition) and the number of equal digits before them."""
    def run(batches):
        part, free = None, None
        for batch in batches:
            digits, parts = (batch[c].to_numpy() for c in ("_digit", "_part"))
            places = np.empty(len(digits), np.int64)
            cuts = A.runs(parts)
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if parts[lo] != part:
                    part = parts[lo]
                    free = offsets.value[:, part].copy()
                digit = digits[lo:hi]
                order = np.argsort(digit, kind="stable")
                firsts = A.runs(digit[order])
                before = np.arange(hi - lo) - np.repeat(firsts[:-1], np.diff(firsts))
                places[lo + order] = free[digit[order]] + before
                free += np.bincount(digit, minlength=len(free))
            keep = [c for c in batch.schema.names if c not in ("_digit", "_part", "_pos")]
            yield pa.record_batch([*(batch[c] for c in keep), pa.array(places)], names=[*keep, "_pos"])
    return run


def radix_ranked(rows: DataFrame, keys: list[str], out: str = "rank") -> DataFrame:
    """``rows`` with ``out`` = 1-based rank by the long columns ``keys``, most significant first.

    Ties over all keys keep any order.  Each pass sorts by DIGIT_BITS bits,
    from the last bits of the last key to the first of the first; a key takes
    as many passes as the spread of its values needs.
    """
    spark = rows.sparkSession
    rows = saved(rows.withColumn("_pos", F.monotonically_increasing_id()), "radix")
    count, *ends = rows.agg(F.count("*"), *[f(k) for k in keys for f in (F.min, F.max)]).first()
    if not count:
        return rows.select(*[c for c in rows.columns if c != "_pos"], F.col("_pos").alias(out))
    parts = max(min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // SMALL_PART)), -(-count // ROWS_PER_PART))
    digits = []
    for key, low, high in reversed(list(zip(keys, ends[::2], ends[1::2]))):
        wide = high - low >= 1 << 63
        value = F.col(key).bitwiseXOR(F.lit(-1 << 63)) if wide else F.col(key) - F.lit(low)
        digits += [F.shiftrightunsigned(value, s).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
                   for s in range(0, 64 if wide else (high - low).bit_length(), DIGIT_BITS)]
    part = F.pmod(F.col("_pos"), F.lit(parts)).cast("int")
    for digit in digits or [F.lit(0)]:
        placed = rows.withColumn("_digit", digit).withColumn("_part", part)
        counts = np.zeros((1 << DIGIT_BITS, parts), np.int64)
        found = placed.groupBy("_digit", "_part").count().toArrow()
        counts[found["_digit"].to_numpy(), found["_part"].to_numpy()] = found["count"].to_numpy()
        offsets = spark.sparkContext.broadcast((np.cumsum(counts.ravel()) - counts.ravel()).reshape(counts.shape))
        moved = placed.repartitionById(parts, F.col("_part")).sortWithinPartitions("_part", "_pos").mapInArrow(_placed(offsets), rows.schema)
        rows = saved(moved, "radix")
        part = F.floor(F.col("_pos") / F.lit(-(-count // parts))).cast("int")
    return rows.select(*[c for c in rows.columns if c != "_pos"], (F.col("_pos") + 1).alias(out))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = DRAW_PERCENT,
             min_words: int = MIN_WORDS, seed: int = SEED, max_run: int = 1) -> DataFrame:
    """Weigh every document by likeness to ``target`` and rank the drawn share.

    Returns doc_id, n_features, weight, score and rank (null: not drawn) for
    every row of ``docs``.  Of the documents with ``min_words`` or more,
    ``percent`` per cent are drawn by score, ties to the smaller id.  A null
    text has no features; a null id is hashed as empty text and loses ties.
    Rows equal in id are drawn each.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, max_run), bucket_counts(target, "text", max_run))
    scored = saved(importance_scores(docs, gains, id_col, text_col, seed, max_run), "scores")
    fit = (F.col("n_words") >= min_words)
    ranked = radix_ranked(scored.where(fit).select("*", F.bitwise_not("score").alias("_high"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("_low")),
                          ["_high", "_low"])
    drawn = scored.where(fit).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionByName(scored.where(~fit).select(*columns, F.lit(None).cast("long").alias("rank"))))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark texts."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
