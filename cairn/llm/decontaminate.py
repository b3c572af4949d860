"""Find benchmark items that leaked into documents, edited or not."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import arrays as A
from cairn.llm.frames import bound_batches, replaced, schema_with

# Letters, digits and everything outside ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
ITEM_BYTES = 4 << 20   # of benchmark text that one pass over the documents looks for
# (words a walk reads, distance between windows in documents); an item takes the first that leaves room to slide
# beside twice the allowed edits, so that windows with few edits exist in every copy.
WALKS = [(12, 4), (8, 2), (4, 1), (2, 1), (1, 1)]
FILTER_BITS = 20
SAMPLED = 6            # symbols of a walk that make its key
LEAK = "array<struct<item_id: long, first_word: long, n_words: long, edits: long>>"
LEAK_TYPE = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "first_word", "n_words", "edits")]))


def repetitions(similarity: float, recall: float, sampled: int) -> int:
    """Independent walks needed to find an item at the least similarity with the wanted probability.

    A walk finds it if none of the sampled symbols is edited and no edit on the
    way throws the walk off, which happens at every second edit.
    """
    hit = similarity ** sampled * ((1 + similarity) / 2) ** sampled
    return int(np.ceil(np.log(1 - recall) / np.log(1 - min(hit, 1 - 1e-9))))


def walk_keys(words: np.ndarray, starts: np.ndarray, reach: int, turn: int) -> np.ndarray:
    """Hash of sampled symbols of the CGK embedding of the window at each start.

    The embedding reads a symbol, writes it, and moves on or stays by a random
    bit of symbol and step; after an edit, walks over both texts soon meet
    again, so edit distance becomes Hamming distance.  ``words`` must be padded
    by twice ``reach`` symbols.
    """
    steps = max(1, reach * 3 // 2)
    n = min(reach, SAMPLED)
    # One step from each stretch of the walk, so that the symbols differ.
    sampled = set(((np.arange(n) + np.random.default_rng([reach, turn]).random(n)) * steps / n).astype(int).tolist())
    at, key = starts.copy(), np.zeros(len(starts), np.uint64)
    for step in range(max(sampled) + 1):
        symbol = words[at]
        if step in sampled:
            key ^= symbol
            key *= np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        symbol >>= np.uint64((turn * 23 + step) % 64)
        symbol &= np.uint64(1)
        at += symbol.view(np.int64)
    return A.mix(key)


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least edits between the item and any stretch of the text, and that stretch's bounds."""
    edits, begin = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    step = np.arange(len(text) + 1)
    for i, word in enumerate(item):
        swap = edits[:-1] + (text != word)
        drop = edits[1:] + 1
        new = np.concatenate([[i + 1], np.minimum(swap, drop)])
        start = np.concatenate([[0], np.where(swap <= drop, begin[:-1], begin[1:])])
        # Words that only the text has: carry the best value to the right at one edit each.
        carried = np.minimum.accumulate((new - step) * (len(text) + 2) + step)
        source = carried % (len(text) + 2)
        edits, begin = new[source] + step - source, start[source]
    end = int(edits.argmin())
    return int(edits[end]), int(begin[end]), end


def build_index(items: list[tuple[int, str]], similarity: float, recall: float) -> dict:
    """Word hashes of every item, and for each kind of walk the sorted keys of all windows of its items."""
    texts = pc.utf8_lower(pa.array([t for _, t in items], pa.string()))
    words, ids, kinds = [], [], {}
    for row, buf, bounds in A.text_slices(texts):
        start, end, ptr = A.word_spans(buf, bounds, WORD)
        h = A.span_hashes(buf, start, end)
        for i in range(len(bounds) - 1):
            if ptr[i + 1] > ptr[i]:
                words.append(h[ptr[i]:ptr[i + 1]])
                ids.append(items[row + i][0])
    allowed = [int(len(w) * (1 - similarity) + 1e-9) for w in words]
    for n, item in enumerate(words):
        reach, stride = next((w for w in WALKS if len(item) - 2 * allowed[n] >= w[0] + w[1] - 1), WALKS[-1])
        kinds.setdefault((reach, stride), []).append(n)
    walks = []
    for (reach, stride), own in kinds.items():
        for turn in range(repetitions(similarity, recall, min(reach, SAMPLED))):
            keys, item_of, offset = [], [], []
            for n in own:
                starts = np.arange(len(words[n]) - reach + 1)
                keys.append(walk_keys(np.append(words[n], np.zeros(2 * reach, np.uint64)), starts, reach, turn))
                item_of.append(np.full(len(starts), n))
                offset.append(starts)
            keys, item_of, offset = map(np.concatenate, (keys, item_of, offset))
            order = np.argsort(keys, kind="stable")
            present = np.zeros(1 << FILTER_BITS, bool)
            present[(keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
            walks.append((reach, stride, turn, keys[order], item_of[order], offset[order], present))
    return {"words": words, "ids": ids, "walks": walks, "sets": [set(w.tolist()) for w in words],
            "allowed": allowed}


def leaks_in(index: dict, words: np.ndarray, ptr: np.ndarray) -> dict[int, dict[int, tuple[int, int, int]]]:
    """text -> item -> (edits, first word, end) of verified leaks."""
    padded = np.append(words, np.zeros(2 * WALKS[0][0], np.uint64))
    places, starts_by = set(), {}
    for reach, stride, turn, keys, item_of, offset, present in index["walks"]:
        if (reach, stride) not in starts_by:
            at = np.arange(len(words))
            text = np.repeat(np.arange(len(ptr) - 1), np.diff(ptr))
            local = at - ptr[:-1][text]
            starts_by[reach, stride] = at[(local % stride == 0) & (at + reach <= ptr[1:][text])]
        starts = starts_by[reach, stride]
        found = walk_keys(padded, starts, reach, turn)
        maybe = np.flatnonzero(present[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        lo, hi = np.searchsorted(keys, found[maybe]), np.searchsorted(keys, found[maybe], "right")
        for w, a, b in zip(starts[maybe[hi > lo]].tolist(), lo[hi > lo].tolist(), hi[hi > lo].tolist()):
            places.update(zip(item_of[a:b].tolist(), (w - offset[a:b]).tolist()))
    out: dict = {}
    seen: dict = {}
    for item, begin in sorted(places):
        size, allowed = len(index["words"][item]), index["allowed"][item]
        text = int(np.searchsorted(ptr, max(0, begin + size // 2), "right")) - 1
        text = min(max(text, 0), len(ptr) - 2)
        lo, hi = max(int(ptr[text]), begin - 2 * allowed), min(int(ptr[text + 1]), begin + size + 2 * allowed)
        # A place a few words on lies in the region just searched.
        if hi <= lo or seen.get((text, item), -np.inf) >= begin:
            continue
        seen[text, item] = begin + allowed
        # Every edit explains at most one of the item's words that the region lacks.
        if len(index["sets"][item].difference(words[lo:hi].tolist())) > allowed:
            continue
        edits, first, end = best_match(index["words"][item], words[lo:hi])
        if edits <= allowed:
            found = (edits, lo + first - int(ptr[text]), lo + end - int(ptr[text]))
            known = out.setdefault(text, {})
            known[item] = min(known.get(item, found), found)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """Add ``leaks``: the benchmark items that occur in the text, each with its best place and number of edits.

    An item counts if some stretch of the text differs from it by at most
    1 - ``similarity`` of its words, added, dropped or changed.  Case and
    punctuation don't matter.  Random walks turn edit distance into Hamming
    distance; keys sampled from the walks over windows propose places, and
    enough independent walks run to find an item at the least similarity with
    probability ``recall``.  Every proposal is verified by exact edit distance.

    The benchmark is read in blocks of bounded size, with one pass over the
    documents for each.  Null texts and items without words leak nothing.
    Repeated rows each stay.  A column that is already named ``leaks`` is
    replaced, others pass through.
    """
    spark = bound_batches(docs).sparkSession
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES))
    docs = replaced(docs, "leaks")
    names = docs.columns
    at_text = names.index(text_col)
    flat = docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumn("leaks", F.lit(None).cast(LEAK))

    def search(index):
        def run(batches):
            for batch in batches:
                before, out = batch["leaks"].to_pylist(), []
                for row, buf, bounds in A.text_slices(pc.utf8_lower(batch.column(at_text))):
                    start, end, ptr = A.word_spans(buf, bounds, WORD)
                    found = leaks_in(index.value, A.span_hashes(buf, start, end), ptr)
                    for i in range(len(bounds) - 1):
                        new = [{"item_id": index.value["ids"][n], "first_word": a, "n_words": b - a, "edits": e}
                               for n, (e, a, b) in sorted(found.get(i, {}).items())]
                        out.append((before[row + i] or []) + new)
                yield pa.record_batch([*batch.columns[:-1], pa.array(out, LEAK_TYPE)], names=batch.schema.names)

        return run

    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        index = spark.sparkContext.broadcast(build_index([tuple(r) for r in own], similarity, recall))
        flat = flat.mapInArrow(search(index), schema_with(flat.drop("leaks"), f"leaks {LEAK}"))
    return flat.toDF(*names, "leaks")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item found in it, with place and edits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
