"""Group documents whose word shingles are nearly the same set (exact Jaccard join)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import arrays as A
from cairn.llm.embeddings import roots
from cairn.llm.frames import PACKED, bound_batches, bucket_count, components, dealt, keyed, saved, shared_tables
from cairn.llm.packed import bucket_of, bucket_rows, packed_batch, read_columns

BITS = 44           # of a shingle hash; the bits above hold the text's number within a slice
FLUSH = 1 << 20
BLOCK_DOCS = 2048   # documents of a group that one task compares with as many others, or
BLOCK_CHARS = 8 << 20  # as many as have so much text
PARTS = 4           # fragments of the n-gram order in which overlaps are counted
CHUNK = 1 << 19     # shingles that a task sorts before it sends them on
CHUNK_DOCS = (1 << 16) - 1


def shingle_sets(texts, width: int):
    """Yield (first row, sorted distinct shingle hashes, bounds per text) of a column of texts."""
    for row, buf, bounds in A.text_slices(texts):
        start, end, ptr = A.word_spans(buf, bounds)
        words = A.span_hashes(buf, start, end, A.LOWER_KEYS)
        n = np.diff(ptr)
        whole = A.window_starts(ptr, width)
        text = np.repeat(np.arange(len(n)), n)
        h, text_of = A.window_hashes(words, width)[whole], text[:len(whole)][whole]
        for i in np.flatnonzero((n > 0) & (n < width)):  # a short text is one shingle
            h = np.append(h, A.window_hashes(words[ptr[i]:ptr[i + 1]], int(n[i])) + np.uint64(n[i]))
            text_of = np.append(text_of, i)
        both = np.sort((text_of.astype(np.uint64) << np.uint64(BITS)) | (h >> np.uint64(64 - BITS)))
        if len(both):
            both = both[np.concatenate([[True], both[1:] != both[:-1]])]
        cuts = np.searchsorted(both, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(BITS))
        yield row, both & np.uint64((1 << BITS) - 1), cuts


def _sent_shingles(width: int, buckets: int):
    """Shingles by fragment of the n-gram order, each with its text's number in the chunk.

    A shingle that several texts of the chunk have is sent once, as number 0,
    and counted for its texts here.  Each chunk also sends its texts' keys.
    """

    def flush(chunk, keys, sets, owners):
        keys, value, owner = map(np.concatenate, (keys, sets, owners))
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        at = A.runs(value)
        alone = np.diff(at) == 1
        shared = owner[np.repeat(~alone, np.diff(at))]
        size, known = (np.bincount(x, minlength=len(keys)) for x in (owner, shared))
        least = np.zeros(len(keys), np.int64)
        least[owner[::-1]] = value[::-1]
        value, owner = value[at[:-1]], np.where(alone, owner[at[:-1]] + 1, 0).astype(np.uint16)
        rows = [*bucket_rows(bucket_of(value << np.uint64(64 - BITS), buckets), 1, value, owner)]
        rows.append((chunk % buckets, 0, np.stack([keys, size, known, least]).tobytes()))
        bucket, kind, data = zip(*rows)
        return pa.record_batch([pa.array(bucket, pa.int32()), pa.array([chunk] * len(rows), pa.int64()),
                                pa.array(kind, pa.int32()), pa.array(data, pa.binary())],
                               names=["bucket", "chunk", "kind", "data"])

    def run(batches):
        chunk = TaskContext.get().partitionId() << 32
        keys, sets, owners, docs, size = [], [], [], 0, 0
        for batch in batches:
            every = batch["_key"].to_numpy(zero_copy_only=False)
            for row, values, cuts in shingle_sets(batch["text"], width):
                for lo in range(0, len(cuts) - 1, CHUNK_DOCS):
                    part = cuts[lo:lo + CHUNK_DOCS + 1]
                    if docs and (docs + len(part) - 1 > CHUNK_DOCS or size > CHUNK):
                        yield flush(chunk, keys, sets, owners)
                        chunk, keys, sets, owners, docs, size = chunk + 1, [], [], [], 0, 0
                    keys.append(every[row + lo:row + lo + len(part) - 1])
                    sets.append(values[part[0]:part[-1]])
                    owners.append(docs + np.repeat(np.arange(len(part) - 1), np.diff(part)))
                    docs, size = docs + len(part) - 1, size + int(part[-1] - part[0])
        if docs:
            yield flush(chunk, keys, sets, owners)

    return run


def _partial_counts(batches):
    """For each chunk, how many shingles of this fragment each text shares with any other text."""

    def counted(held):
        lists = [(chunk, *read_columns(data, np.uint64, np.uint16)) for chunk, data in held]
        values = np.sort(np.concatenate([x[1] for x in lists]))
        shared = np.concatenate([values[1:][values[1:] == values[:-1]], *(v[o == 0] for _, v, o in lists)])
        shared = np.append(np.unique(shared), np.uint64(1 << BITS))
        out = []
        for chunk, value, owner in lists:
            both = (owner > 0) & (shared[np.searchsorted(shared, value)] == value)
            text, n = np.unique(owner[both], return_counts=True)
            if len(text):
                out.append((chunk, 1, len(text).to_bytes(8, "little") + A.pack(text - np.uint16(1)) + A.pack(n.astype(np.uint32))))
        return out

    def sent(rows):
        chunk, kind, data = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array(chunk, pa.int64()), pa.array(kind, pa.int32()), pa.array(data, pa.binary())],
                               names=["chunk", "kind", "data"])

    now, held = None, []
    for batch in batches:
        for bucket, chunk, kind, data in zip(*(batch[c].to_pylist() for c in ("bucket", "chunk", "kind", "data"))):
            if bucket != now and held:
                yield sent(counted(held))
                held = []
            now = bucket
            if kind:
                held.append((chunk, data))
            else:
                yield sent([(chunk, 0, data)])
    if held:
        yield sent(counted(held))


def _summed_counts(percent: int):
    """Keys and least shingles of the texts whose counts, summed over the fragments, reach the threshold."""

    def reached(known):
        keys, size, shared, least = known
        kept = (size > 0) & (100 * shared >= percent * size)
        return pa.record_batch([pa.array(keys[kept]), pa.array(least[kept])], names=["_key", "least"])

    def run(batches):
        now, known = None, None
        for batch in batches:
            for chunk, kind, data in zip(*(batch[c].to_pylist() for c in ("chunk", "kind", "data"))):
                if chunk != now:
                    if known is not None:
                        yield reached(known)
                    now, known = chunk, np.frombuffer(data, np.int64).reshape(4, -1).copy()
                else:
                    n = int.from_bytes(data[:8], "little")
                    known[2, A.unpack(data[8:8 + 2 * n], np.uint16)] += A.unpack(data[8 + 2 * n:], np.uint32)
        if known is not None:
            yield reached(known)

    return run


def likely(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose key is in ``keys``, and a few others: most others need not travel to a join."""
    bits = 1 << min(27, max(15, (16 * keys.count()).bit_length()))
    place = F.expr(f"(_key & {bits - 1}L) + 1")
    rows = keys.select(place.alias("place")).selectExpr("bitmap_bucket_number(place) part", "bitmap_bit_position(place) bit")
    known = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, data in rows.groupBy("part").agg(F.expr("bitmap_construct_agg(bit)")).collect():  # 16 MB at most
        known[part - 1] = np.frombuffer(data, np.uint8)
    known = shared_tables(texts.sparkSession, {"bits": known.ravel()})

    def run(batches):
        for batch in batches:
            place = batch["_key"].to_numpy(zero_copy_only=False) & (bits - 1)
            yield batch.filter(pa.array((known.value["bits"][place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))

    return texts.mapInArrow(run, texts.schema)


def linkable(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows (_key, text) of ``texts`` that can link at all, stored, with the size of each text.

    A linked text has ``percent`` of its shingles in common with one other, so
    at least as many occur in other texts.  The global n-gram order is cut
    into fragments; each counts the shared shingles of every text on its own,
    and the counts are summed per text.  ``texts`` has to be a stored table: a
    repeated task must see its rows in the same order.

    The result is stored by each text's least shingle, which near copies mostly
    share, so that later tasks meet them together; where one such group is
    large, it is spread over several files.
    """
    buckets = bucket_count(texts, F.length("text"), 64 << 20)
    counts = (texts.mapInArrow(_sent_shingles(width, buckets), "bucket int, chunk long, kind int, data binary")
              .repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")
              .mapInArrow(_partial_counts, "chunk long, kind int, data binary"))
    keys = saved(counts.repartition("chunk").sortWithinPartitions("chunk", "kind")
                 .mapInArrow(_summed_counts(percent), "_key long, least long")
                 .groupBy("_key").agg(F.min("least").alias("least")), "jaccard")
    kept = likely(texts, keys).join(keys.hint("merge"), "_key").withColumn("size", F.length("text"))
    return saved(kept.hint("rebalance", F.col("least")).sortWithinPartitions("least").select("_key", "text", "size"), "jaccard")


def _groups(signature, key):
    """Sorted distinct signatures with the least key of their group, and an edge to that key from each other member.

    Keys that share a signature, directly or through others, are one group.
    """
    keys, node = np.unique(key, return_inverse=True)
    order = np.argsort(signature, kind="stable")
    signature, node = signature[order], node[order]
    cuts = A.runs(signature)
    one = node[cuts[:-1]]
    root = roots(len(keys), node, np.repeat(one, np.diff(cuts)))
    other = np.flatnonzero(root != np.arange(len(keys)))
    return signature[cuts[:-1]], keys[root[one]], np.stack([keys[other], keys[root[other]]])


def _sent_sets(width: int, buckets: int):
    """Each chunk's distinct shingles by fragment with the number of its texts that have them, and its texts' sets."""

    def flush(chunk, keys, sets, sizes):
        keys, sizes = np.concatenate(keys), np.concatenate(sizes)
        value, which, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows = [(bucket, bucket, data) for bucket, _, data in
                bucket_rows(bucket_of(value << np.uint64(64 - BITS), buckets), 0, value, n.astype(np.uint32))]
        texts = [*bucket_rows(np.zeros(len(keys), int), 0, keys.view(np.uint64), sizes.astype(np.uint32))][0][2]
        rows += [(chunk % buckets, -2, texts), (chunk % buckets, -1, [*bucket_rows(np.zeros(len(which), int), 0, which.astype(np.uint32))][0][2])]
        bucket, part, data = zip(*rows)
        return pa.record_batch([pa.array(bucket, pa.int32()), pa.array([chunk] * len(rows), pa.int64()),
                                pa.array(part, pa.int32()), pa.array(data, pa.binary())], names=["bucket", "chunk", "part", "data"])

    def run(batches):
        chunk, keys, sets, sizes, held = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            every = batch["_key"].to_numpy(zero_copy_only=False)
            for row, values, cuts in shingle_sets(batch["text"], width):
                if not len(values):
                    continue
                keys.append(every[row:row + len(cuts) - 1])
                sets.append(values)
                sizes.append(np.diff(cuts))
                held += len(values)
                if held > FLUSH:
                    yield flush(chunk, keys, sets, sizes)
                    chunk, keys, sets, sizes, held = chunk + 1, [], [], [], 0
        if held:
            yield flush(chunk, keys, sets, sizes)

    return run


def _rarity(batches):
    """Answer every chunk with the whole corpus's count of each of its shingles, as a power of two."""

    def answers(held):
        lists = [read_columns(data, np.uint64, np.uint32) for _, _, data in held]
        values, which = np.unique(np.concatenate([v for v, _ in lists]), return_inverse=True)
        total = np.bincount(which, np.concatenate([n for _, n in lists]), len(values))
        level, at, rows = np.log2(total).astype(np.uint8), 0, []
        for (chunk, part, _), (value, _) in zip(held, lists):
            rows += [(chunk, part, data) for _, _, data in bucket_rows(np.zeros(len(value), int), 0, value, level[which[at:at + len(value)]])]
            at += len(value)
        return sent(rows)

    def sent(rows):
        chunk, part, data = zip(*rows)
        return pa.record_batch([pa.array(chunk, pa.int64()), pa.array(part, pa.int32()), pa.array(data, pa.binary())],
                               names=["chunk", "part", "data"])

    now, held = None, []
    for batch in batches:
        for bucket, *row in zip(*(batch[c].to_pylist() for c in ("bucket", "chunk", "part", "data"))):
            if bucket != now and held:
                yield answers(held)
                held = []
            now = bucket
            if row[1] < 0:
                yield sent([row])
            else:
                held.append(row)
    if held:
        yield answers(held)


def rarest(level: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Places of the shingles of which any two linked sets have one in common.

    ``level`` holds the rarity of each shingle, set after set, shingles of a
    set in order.  With all shingles ordered by rarity, the first one that two
    linked sets share has only shingles before it that the other set lacks.
    """
    owner = np.repeat(np.arange(len(size)), size)
    order = np.argsort(owner * 64 + level, kind="stable")
    rank = np.arange(len(level)) - np.repeat(np.cumsum(size) - size, size)
    lead = order[rank < (size - -(-size * percent // 100) + 1)[owner]]
    return lead[level[lead] > 0]  # the others are in one set only


def _signatures(percent: int, buckets: int):
    """Each chunk's distinct signatures by bucket (kind 0) and the edges it already knows (kind 1)."""

    def flush(texts, which, parts):
        keys, size = read_columns(texts, np.uint64, np.uint32)
        which, = read_columns(which, np.uint32)
        value, level = map(np.concatenate, zip(*(read_columns(p, np.uint64, np.uint8) for p in parts)))
        size = size.astype(np.int64)
        lead = rarest(level[which], size, percent)
        owner = np.repeat(np.arange(len(size)), size)[lead]
        if len(lead):
            signature, key, edges = _groups(A.mix(value[which[lead]]), keys.view(np.int64)[owner])
            rows = [*bucket_rows(bucket_of(signature, buckets), 0, signature, key)]
            if edges.size:
                rows.append((int(edges[0, 0] % buckets), 1, edges.tobytes()))
            yield packed_batch(rows)

    def run(batches):
        now, held = None, []
        for batch in batches:
            for chunk, data in zip(batch["chunk"].to_pylist(), batch["data"].to_pylist()):
                if chunk != now and held:
                    yield from flush(held[0], held[1], held[2:])
                    held = []
                now = chunk
                held.append(data)
        if held:
            yield from flush(held[0], held[1], held[2:])

    return run


def _edge_batch(edges):
    return pa.record_batch([pa.array(edges[0]), pa.array(edges[1])], names=["a", "b"])


def _candidates(batches):
    """Edges that join documents with a common signature in this bucket, at most one for each document."""
    now, held = None, []
    for batch in batches:
        for bucket, kind, data in zip(*(batch[c].to_pylist() for c in ("bucket", "kind", "data"))):
            if bucket != now:
                if held:
                    yield _edge_batch(_groups(*map(np.concatenate, zip(*held)))[2])
                now, held = bucket, []
            if kind == 0:
                held.append(read_columns(data, np.uint64, np.int64))
            else:
                yield _edge_batch(np.frombuffer(data, np.int64).reshape(2, -1))
    if held:
        yield _edge_batch(_groups(*map(np.concatenate, zip(*held)))[2])


def candidates(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect any two linked rows of the stored table ``texts``, and few others."""
    buckets = bucket_count(texts, F.length("text"), 64 << 20)
    counted = (texts.mapInArrow(_sent_sets(width, buckets), "bucket int, chunk long, part int, data binary")
               .repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")
               .mapInArrow(_rarity, "chunk long, part int, data binary"))
    return (dealt(counted.repartition("chunk").sortWithinPartitions("chunk", "part")
                  .mapInArrow(_signatures(percent, buckets), PACKED), buckets)
            .mapInArrow(_candidates, "a long, b long"))


def _packed_sets(width: int):
    def run(batches):
        for batch in batches:
            out = []
            for _, sets, cuts in shingle_sets(batch["text"], width):
                out += [A.pack(sets[lo:hi]) for lo, hi in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([batch[c] for c in ("_key", "grp", "blocks")] + [pa.array(out, pa.binary())],
                                  names=["_key", "grp", "blocks", "shingles"])

    return run


def _set_sizes(width: int):
    def run(batches):
        for batch in batches:
            sizes = [np.diff(cuts) for _, _, cuts in shingle_sets(batch["text"], width)]
            if sizes:
                yield pa.record_batch([batch["_key"], batch["id"], pa.array(np.concatenate(sizes))],
                                      names=["_key", "id", "n_shingles"])

    return run


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among ``sets`` that reach every linked set once (a spanning forest).

    Overlaps of one set with all still unreached ones are counted fragment by
    fragment and summed; a set that can no longer reach the threshold drops
    out after any fragment.
    """
    size = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    common = np.sort(flat)
    common = np.append(np.unique(common[1:][common[1:] == common[:-1]]), np.uint64(1 << BITS))
    place = np.searchsorted(common, flat).astype(np.int32)
    both = common[place] == flat  # the others are in one set only and add to no overlap
    flat, owner = place[both], np.repeat(np.arange(len(sets), dtype=np.int32), size)[both]
    shared = np.bincount(owner, minlength=len(sets))
    part = flat // -(-len(common) // PARTS)
    pieces = []
    for p in range(PARTS):  # the n-gram order, cut into fragments
        own = part == p
        pieces.append((flat[own], np.concatenate([[0], np.cumsum(np.bincount(owner[own], minlength=len(sets)))])))
    mark, left, edges = np.zeros(len(common), bool), np.arange(len(sets)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            need = -(-percent * (size[one] + size[left]) // (100 + percent))
            near = left[np.minimum(shared[one], shared[left]) >= need]
            need = -(-percent * (size[one] + size[near]) // (100 + percent))
            total, rest = np.zeros(len(near), np.int64), shared[near]
            for values, cuts in pieces:
                mark[values[cuts[one]:cuts[one + 1]]] = True
                n = cuts[near + 1] - cuts[near]
                begin = np.cumsum(n) - n
                at = np.arange(n.sum()) + np.repeat(cuts[near] - begin, n)
                total += np.diff(np.concatenate([[0], np.cumsum(mark[values[at]])])[np.append(begin, n.sum())])
                mark[values[cuts[one]:cuts[one + 1]]] = False
                rest -= n
                alive = total + rest >= need
                near, total, rest, need = near[alive], total[alive], rest[alive], need[alive]
            edges += [(one, x) for x in near]
            queue += list(near)
            left = np.setdiff1d(left, near, assume_unique=True)
    return edges


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        keys = table["_key"].to_numpy()
        sets = [A.unpack(x, np.uint64) for x in table["shingles"].to_pylist()]
        found = np.array(linked(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[found[:, 0]], "b": keys[found[:, 1]]})

    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                          percent: int = 90) -> DataFrame:
    """One row (id, n_shingles, component_id) per row of ``docs``.

    Two documents link when their sets of ``width``-word shingles (A-Z read as
    a-z) have a Jaccard similarity of at least ``percent`` / 100; the join
    loses no link.  ``component_id`` is the smallest id reachable by links.

    Documents with too many shingles of their own are set aside first (see
    ``linkable``, also for what it asks of ``docs``).  The shingles of the rest
    are counted, fragment by fragment of the n-gram order.  Linked sets share
    one of their rarest shingles (see ``rarest``), so passages that many
    documents quote do not bring these together.  Each task forwards
    one document per group that it knows: a group of copies never meets in one
    place there.  Documents with such a shingle in common form candidate groups;
    their sets are then compared, overlaps counted per fragment and summed,
    only until every document is reached.  Large groups are dealt out in
    pairs of blocks.

    A text shorter than ``width`` is one shingle; one without words, or null,
    has none and links with nothing.  A null id is a component's name only
    where it stands alone.  Repeated rows each stay.
    """
    bound_batches(docs)
    rows = keyed(docs.select(id_col, text_col), id_col, text_col)
    texts = linkable(rows.select("_key", F.col(text_col).alias("text")), width, percent)
    groups = components(candidates(texts, width, percent), "jaccard")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_CHARS)).cast("int")
    blocks = (groups.join(texts.select(F.col("_key").alias("node"), "size"), "node")
              .groupBy("component").agg(needed.alias("blocks")))
    groups = saved(groups.join(blocks, "component")
                   .select(F.col("node").alias("_key"), F.col("component").alias("grp"), "blocks"), "jaccard")
    own = F.pmod(F.xxhash64("_key"), "blocks").cast("int")
    # Grouped documents grow with the input, so they are never broadcast.
    cells = (texts.join(groups.hint("merge"), "_key")
             .mapInArrow(_packed_sets(width), "_key long, grp long, blocks int, shingles binary")
             .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "_key", "shingles"))
    links = components(cells.groupBy("grp", "i", "j").applyInArrow(_compare(percent), "a long, b long"), "jaccard")
    ranks = links.join(rows.select(F.col("_key").alias("node"), "_rank"), "node")
    least = ranks.groupBy("component").agg(F.min("_rank").alias("component_id"))
    named = links.join(least, "component").select(F.col("node").alias("_key"), "component_id")
    sizes = (rows.select("_key", F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .mapInArrow(_set_sizes(width), "_key long, id long, n_shingles long"))
    return (sizes.join(named, "_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, similarity 0.9."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
