"""Remove passages that a text shares word for word with an earlier document."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import arrays as A
from cairn.llm.frames import PACKED, bound_batches, bucket_count, dealt, keyed, replaced, saved, schema_with
from cairn.llm.packed import bucket_of, bucket_rows, packed_batch, read_columns

FLUSH_WORDS = 4 << 20
LOW = np.uint64(0xFFFFFFFF)


def _anchors(block: int, buckets: int):
    """Rolling window hashes (kind 0) and aligned reference blocks (kind 1) of every text, packed by bucket."""

    def flush(probes, blocks):
        if probes:
            h = np.sort(np.concatenate(probes))
            # Two copies of a repeated hash say as much as a thousand.
            h = h[np.concatenate([np.ones(min(2, len(h)), bool), h[2:] != h[:-2]])]
            rows = [*bucket_rows(bucket_of(h, buckets), 0, (h & LOW).astype(np.uint32))]
            h, key, at = map(np.concatenate, zip(*blocks))
            order = np.argsort(bucket_of(h, buckets), kind="stable")
            h, key, at = h[order], key[order], at[order]
            rows += bucket_rows(bucket_of(h, buckets), 1, (h & LOW).astype(np.uint32), key, at)
            yield packed_batch(rows)

    def run(batches):
        probes, blocks, held = [], [], 0
        for batch in batches:
            keys = batch["_key"].to_numpy(zero_copy_only=False)
            for row, buf, bounds in A.text_slices(batch["text"]):
                start, end, ptr = A.word_spans(buf, bounds)
                h = A.window_hashes(A.span_hashes(buf, start, end), block)
                whole = A.window_starts(ptr, block)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(ptr))[:len(h)]
                at = np.arange(len(h)) - ptr[:-1][text]
                aligned = np.flatnonzero(whole & (at % block == 0))
                blocks.append((h[aligned], keys[row + text[aligned]], (at[aligned] // block).astype(np.uint32)))
                probes.append(h[whole])
                held += len(h)
                if held > FLUSH_WORDS:
                    yield from flush(probes, blocks)
                    probes, blocks, held = [], [], 0
        yield from flush(probes, blocks)

    return run


def _to_rows(found, buckets: int):
    """Places packed by the bucket of their row key, to be gathered there."""
    key, at = map(np.concatenate, zip(*found))
    h = A.mix(key.view(np.uint64))
    order = np.lexsort((key, bucket_of(h, buckets)))
    return packed_batch([*bucket_rows(bucket_of(h, buckets)[order], 0, key[order].view(np.uint64), at[order])])


def _gathered(batches):
    """One row (row key, places) for each text with any."""

    def flush(held):
        key, at = map(np.concatenate, zip(*held))
        order = np.argsort(key, kind="stable")
        key, at = key[order], at[order]
        cuts = A.runs(key)
        return pa.record_batch([pa.array(key[cuts[:-1]].view(np.int64)), A.binary_rows(at.tobytes(), 4 * cuts)], names=["_key", "at"])

    now, held = None, []
    for batch in batches:
        for bucket, data in zip(batch["bucket"].to_pylist(), batch["data"].to_pylist()):
            if bucket != now and held:
                yield flush(held)
                held = []
            now = bucket
            held.append(read_columns(data, np.uint64, np.uint32))
    if held:
        yield flush(held)


def _shared_blocks(buckets: int, batches):
    """Blocks whose words start at more than one place: row keys and block numbers."""
    now, seen, shared = None, [], None
    for batch in batches:
        found = []
        for bucket, kind, data in zip(*(batch[c].to_pylist() for c in ("bucket", "kind", "data"))):
            if bucket != now:
                now, seen, shared = bucket, [], None
            if kind == 0:
                seen.append(read_columns(data, np.uint32)[0])
                continue
            if shared is None:
                every = np.sort(np.concatenate(seen)) if seen else np.zeros(0, np.uint32)
                shared, seen = np.unique(every[1:][every[1:] == every[:-1]]), []
            low, key, at = read_columns(data, np.uint32, np.int64, np.uint32)
            if len(shared):
                hit = shared[np.minimum(np.searchsorted(shared, low), len(shared) - 1)] == low
                found.append((key[hit], at[hit]))
        if found:
            yield _to_rows(found, buckets)


def _positions(row) -> np.ndarray:
    return np.frombuffer(row or b"", np.uint32).astype(np.int64)


def _windows(width: int, block: int, buckets: int):
    """Every whole window around a shared block: least document per hash (kind 0), places (kind 1)."""

    def flush(held):
        if held:
            h, rank, key, at = map(np.concatenate, zip(*held))
            order = np.lexsort((rank, h))
            h, rank, key, at = h[order], rank[order], key[order], at[order]
            bucket, first = bucket_of(h, buckets), A.runs(h)[:-1]
            yield packed_batch([*bucket_rows(bucket[first], 0, h[first], rank[first]),
                           *bucket_rows(bucket, 1, h, rank, key, at)])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            keys, ranks = (batch[c].to_numpy(zero_copy_only=False) for c in ("_key", "_rank"))
            found = batch["at"].to_pylist()
            for row, buf, bounds in A.text_slices(batch["text"]):
                start, end, ptr = A.word_spans(buf, bounds)
                h = A.window_hashes(A.span_hashes(buf, start, end), width)
                if not len(h):
                    continue
                # shared[b]: is block b of its text shared?  Texts get their own run of block numbers.
                n_blocks = np.diff(ptr) // block + 2
                first = np.concatenate([[0], np.cumsum(n_blocks)])
                shared = np.zeros(first[-1], bool)
                for i in range(len(bounds) - 1):
                    shared[first[i] + _positions(found[row + i])] = True
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(ptr))[:len(h)]
                at = np.arange(len(h)) - ptr[:-1][text]
                keep = A.window_starts(ptr, width) & shared[first[text] + -(-at // block)]
                i = np.flatnonzero(keep)
                held.append((h[i], ranks[row + text[i]], keys[row + text[i]], at[i].astype(np.uint32)))
                size += len(i)
                if size > FLUSH_WORDS // 4:
                    yield from flush(held)
                    held, size = [], 0
        yield from flush(held)

    return run


def _later_windows(buckets: int, batches):
    """Windows whose words also start in a smaller document: row keys and first words."""
    now, least, table = None, [], None
    for batch in batches:
        found = []
        for bucket, kind, data in zip(*(batch[c].to_pylist() for c in ("bucket", "kind", "data"))):
            if bucket != now:
                now, least, table = bucket, [], None
            if kind == 0:
                least.append(read_columns(data, np.uint64, np.int64))
                continue
            if table is None:
                h, rank = map(np.concatenate, zip(*least))
                order = np.lexsort((rank, h))
                first = A.runs(h[order])[:-1]
                table, least = (h[order][first], rank[order][first]), []
            h, rank, key, at = read_columns(data, np.uint64, np.int64, np.int64, np.uint32)
            later = table[1][np.searchsorted(table[0], h)] < rank
            found.append((key[later], at[later]))
        if found:
            yield _to_rows(found, buckets)


def _cut(width: int, names: list[str]):
    """Texts without the words that repeated windows cover."""

    def run(batches):
        for batch in batches:
            found = batch["at"].to_pylist()
            whole, words, removed = [], [], []
            for row, buf, bounds in A.text_slices(batch["text"]):
                start, end, ptr = A.word_spans(buf, bounds)
                change = np.zeros(len(start) + 1, np.int64)
                for i in range(len(bounds) - 1):
                    if found[row + i]:
                        at = ptr[i] + np.unique(_positions(found[row + i]))
                        np.add.at(change, at, 1)
                        np.add.at(change, np.minimum(at + width, len(start)), -1)
                gone = np.cumsum(change[:-1]) > 0
                count = np.concatenate([[0], np.cumsum(gone)])[ptr]
                words.append(np.diff(ptr))
                removed.append(np.diff(count))
                # A removed word goes with the space after it.
                edge = np.zeros(len(buf) + 1, np.int64)
                stop = np.minimum(np.append(start[1:], len(buf)), bounds[1:][np.repeat(np.arange(len(bounds) - 1), np.diff(ptr))]) \
                    if len(start) else start
                np.add.at(edge, start[gone], 1)
                np.add.at(edge, stop[gone], -1)
                keep = np.cumsum(edge[:-1]) == 0
                size = np.concatenate([[0], np.cumsum(keep)])[bounds]
                whole.append(A.text_rows(buf[keep], size))
            if whole:
                columns = [batch[n] for n in names]
                yield pa.record_batch([*columns, pa.concat_arrays(whole), pa.array(np.concatenate(words)),
                                       pa.array(np.concatenate(removed))], names=[*names, "kept_text", "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed`` to every row.

    A word goes if a window of ``width`` consecutive words that covers it also
    starts in a document with a smaller id.  Windows are judged on the input.

    Half-window blocks at fixed places of every text are the anchors: any
    shared window holds one whole.  Every rolling window of that length probes
    them; only texts around blocks found elsewhere are extended to full
    windows, whose least document decides.  Hashes travel packed by bucket
    and are reduced before the exchange, so a passage in a third of all
    documents costs one entry per task there.

    Null text counts as empty.  A null id comes after all others.  Rows with
    one id never remove from each other; exact repeats of a row each stay.
    Columns already named like the three results are replaced, others pass
    through.
    """
    block = (width + 1) // 2
    docs = replaced(bound_batches(docs), "kept_text", "n_words", "n_removed")
    rows = keyed(docs, id_col, text_col)
    texts = rows.select("_key", "_rank", F.col(text_col).alias("text"))
    buckets = bucket_count(docs, F.length(text_col), 256 << 20)
    gathered = lambda found: saved(dealt(found, buckets).mapInArrow(_gathered, "_key long, at binary"), "repeats")
    shared = (dealt(texts.select("_key", "text").mapInArrow(_anchors(block, buckets), PACKED), buckets)
              .mapInArrow(partial(_shared_blocks, buckets), PACKED))
    near = texts.join(gathered(shared), "_key")
    later = (dealt(near.mapInArrow(_windows(width, block, buckets), PACKED), buckets)
             .mapInArrow(partial(_later_windows, buckets), PACKED))
    names = docs.columns
    flat = rows.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)], "_key", F.col(text_col).alias("text"))
    kept = [f"c{i}" for i in range(len(names))]
    schema = schema_with(flat.select(*kept), "kept_text string, n_words long, n_removed long")
    out = flat.join(gathered(later), "_key", "left").mapInArrow(_cut(width, kept), schema)
    return out.toDF(*names, "kept_text", "n_words", "n_removed")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document keeps once passages of 50 words seen in earlier documents are gone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
