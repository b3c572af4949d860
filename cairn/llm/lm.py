"""Score documents with a causal self-attention model over all their subwords, beside exact corpus word counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import arrays as A
from cairn.llm.embeddings import fit_cells, unit
from cairn.llm.frames import bound_batches, bucket_count, saved, shared_tables
from cairn.llm.packed import bucket_of, bucket_rows, read_columns
from cairn.llm.subwords import Encoder, gather, model_path, shared_model
from cairn.llm.training import Adam, held_out

STEP = 16        # positions that a window scores; it reads as many before them
WIDTH = 12       # of embeddings and states
TOP = 48         # outputs for the most frequent ids, one each
GROUPS = 16      # outputs that the other ids share, grouped by the ids they follow
CLASSES = TOP + GROUPS
WINDOWS = 128    # computed together, few enough for the processor's cache
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BATCH = 192      # windows of a training step
TURNS = 3        # times that partitions exchange what they learned
LEAST_STEPS = 150  # of each partition in a turn
EMBEDDING_RATE = 0.1
WEIGHT_UNIT = 1 << 20  # weights are added up as whole multiples of 1 / WEIGHT_UNIT
SHARED = ("w", "near", "out")
FLOOR = 0.05     # weight of the corpus counts alone in the model's mixture
BLOCK_BYTES = 1 << 20  # of text whose words share one list
ROWS = 4096      # of sums that a partition hands over at once
RUN = 8          # neighbouring windows that a training step takes together
LARGEST = 6      # output weight, so that no exponential overflows
Q, K, V = (slice(i * WIDTH, (i + 1) * WIDTH) for i in range(3))  # columns of "w"
ONES, C = slice(V.start, V.stop + 1), slice(V.stop + 1, V.stop + 1 + WIDTH)


def windows(ids: np.ndarray, cuts: np.ndarray, start: int, end: int):
    """Inputs and targets of windows that hold each id, and each text's end, once as a target.

    Also tells which targets are real, as each text fills whole windows, and which windows begin a text.
    """
    size = np.diff(cuts) + 1
    at = STEP * np.concatenate([[0], np.cumsum(-(-size // STEP))])
    seen, target, real = np.full(at[-1], start, np.int32), np.full(at[-1], end, np.int32), np.zeros(at[-1], bool)
    place = np.arange(len(ids)) + np.repeat(at[:-1] - cuts[:-1], size - 1)
    target[place] = seen[place + 1] = ids  # the input is the target one step earlier
    real[place] = real[at[:-1] + size - 1] = True
    first = np.zeros(at[-1] // STEP, bool)
    first[at[:-1] // STEP] = True
    return seen.reshape(-1, STEP), target.reshape(-1, STEP), real.reshape(-1, STEP), first


def _behind(a, axis: int):
    """Each window along ``axis`` of runs together with the one before it, as a view; windows come second."""
    shape, strides = list(a.shape), list(a.strides)
    shape[axis] = 2 * STEP
    shape.insert(1, a.shape[axis] // STEP - 1)
    strides.insert(1, STEP * a.strides[axis])
    return np.lib.stride_tricks.as_strided(a, shape, strides)


def _attend(p, t, first):
    """Attention of each window's positions over all before them in it and in the window before.

    ``t`` holds runs of windows, each behind one more that is only read; its columns are
    queries, keys, values, ones, which add up the weights, and what a position adds itself.
    """
    runs, count = first.shape
    q = t[:, STEP:, Q].reshape(runs, count, STEP, WIDTH)
    k = _behind(np.ascontiguousarray(t[..., K].transpose(0, 2, 1)), 2)
    v = _behind(t[..., ONES], 1)
    s = q @ k
    np.exp(np.clip(s, -40, 40, out=s), out=s)
    s *= p["reach"]
    s[first, :, :STEP] = 0
    u = s @ v
    weight = u[..., -1:].copy()
    u /= weight
    h = np.ones((runs * count * STEP, WIDTH + 1), np.float32)
    np.tanh(u[..., :-1].reshape(-1, WIDTH) + t[:, STEP:, C].reshape(-1, WIDTH), out=h[:, :-1])
    z = h @ p["out"]
    np.exp(z, out=z)
    return s, weight, u, h, z, z @ np.ones(CLASSES, np.float32)


BACK = np.arange(STEP)[:, None] + STEP - np.arange(2 * STEP)


def _reach(near):
    """Learned weight of each distance between positions; none for later ones."""
    return np.where(BACK >= 0, np.exp(near)[np.maximum(BACK, 0)], 0).astype(np.float32)


def _blocks(batches):
    """Subword ids of the training texts in each block, and each text's bounds among them."""
    for batch in batches:
        for train, size, word, ids, sizes in zip(*(batch[c] for c in ("train", "size", "word", "ids", "sizes"))):
            size = A.unpack(size.as_py(), np.int32)
            train = train.values.to_numpy(zero_copy_only=False)
            word = A.unpack(word.as_py(), np.uint32)[np.repeat(train, size)]
            yield _subwords(word, size[train], A.unpack(ids.as_py(), np.int32), A.unpack(sizes.as_py(), np.int32))


def _subwords(word, size, ids, sizes):
    """Subword ids of texts whose words are numbers in a list, and each text's bounds among them."""
    flat, each = gather(ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), word)
    return flat, np.concatenate([[0], np.cumsum(each, dtype=np.int64)])[np.concatenate([[0], np.cumsum(size, dtype=np.int64)])]


def _added(texts: DataFrame, work, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that ``work`` makes of each partition's texts, (row numbers, whole numbers), added up by row number.

    Sums of whole numbers do not depend on the order in which partitions arrive.
    """
    names = [f"v{i}" for i in range(width)]

    def run(batches):
        row, values = work(_blocks(batches))
        for lo in range(0, len(row), ROWS):
            part = values[lo:lo + ROWS].astype(np.int64)
            yield pa.record_batch([pa.array(row[lo:lo + ROWS].astype(np.int32)), *(pa.array(v) for v in part.T)], names=["row", *names])

    rows = texts.mapInArrow(run, ", ".join(["row int", *(f"{c} long" for c in names)]))
    total = rows.groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    return total["row"].to_numpy(), np.stack([total[c].to_numpy() for c in names], 1)


def classes(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Output class of every id, its own if frequent in the corpus, else that of ids which follow similar ones; and every id's count."""

    def count(blocks):
        total = np.zeros(n + 2, np.int64)
        for ids, cuts in blocks:
            total += np.bincount(ids, minlength=n + 2)
            total[n + 1] += len(cuts) - 1
        some = np.flatnonzero(total)
        return some, total[some, None]

    row, total = _added(texts, count, 1)
    top = row[np.lexsort([row, -total[:, 0]])][:TOP]
    label = np.full(n + 2, -1)
    label[top] = np.arange(len(top))

    def meet(blocks):
        company = np.zeros((n + 2) * TOP, np.int64)
        for ids, cuts in blocks:
            x, y, real, _ = windows(ids, cuts, n, n + 1)
            x, y = x[real], y[real]
            before = label[x]
            own = (before >= 0) & (label[y] < 0)
            company += np.bincount(y[own] * TOP + before[own], minlength=len(company))
        company = company.reshape(-1, TOP)
        some = np.flatnonzero(company.any(1))
        return some, company[some]

    rest, company = _added(texts, meet, TOP)
    label[label < 0] = CLASSES - 1
    if len(rest):
        order = np.argsort(rest)
        v = unit(np.sqrt(company[order]))
        label[rest[order]] = TOP + (v @ fit_cells(v, GROUPS).T).argmax(1)
    counts = np.zeros(n + 2, np.int64)
    counts[row] = total[:, 0]
    return label, counts


def _step(p, adam, squares, x, label, real, first) -> None:
    """One training step on runs of windows, each behind one more window, in place; embeddings move by their own past gradients."""
    flat = lambda a: a.reshape(-1, a.shape[-1])
    runs, count = first.shape
    emb = p["e"].take(x.ravel(), 0)
    t = (emb @ p["w"]).reshape(runs, -1, C.stop)
    t[..., V.stop] = 1
    s, weight, u, h, z, total = _attend({"reach": _reach(p["near"]), "out": p["out"]}, t, first)
    z *= (real.ravel() / total)[:, None]  # from here on the gradient of the outputs, times the number of targets
    z.ravel()[np.arange(0, z.size, CLASSES) + label.ravel()] -= real.ravel()
    each = np.float32(1 / max(1, real.sum()))
    dout = (h.T @ z) * each
    dh = z @ p["out"].T
    dh *= (1 - h * h) * each
    du = dh.reshape(u.shape) / weight
    du[..., -1] = -np.einsum("rwpi,rwpi->rwp", du, u)
    ds = du @ _behind(np.ascontiguousarray(t[..., ONES].transpose(0, 2, 1)), 2)
    ds *= s
    dt = np.zeros_like(t)
    by_window = dt.reshape(runs, count + 1, STEP, -1)
    np.matmul(ds, _behind(t[..., K], 1), out=by_window[:, 1:, :, Q])
    by_window[:, 1:, :, C] = dh.reshape(u.shape)[..., :-1]
    read = slice(K.start, V.stop + 1)  # keys, values and ones have gradients from two windows
    d = np.empty((runs, count, 2 * STEP, read.stop - read.start), np.float32)
    np.matmul(ds.swapaxes(2, 3), t[:, STEP:, Q].reshape(runs, count, STEP, WIDTH), out=d[..., :WIDTH])
    np.matmul(s.swapaxes(2, 3), du, out=d[..., WIDTH:])
    by_window[:, :-1, :, read] = d[:, :, :STEP]
    by_window[:, 1:, :, read] += d[:, :, STEP:]
    de = flat(dt) @ p["w"].T
    met = np.zeros(len(p["e"]), bool)
    met[x.ravel()] = True
    used = np.flatnonzero(met)  # only embeddings that occur move
    number = np.empty(len(met), np.int64)
    number[used] = np.arange(len(used))
    seen = number[x.ravel()]
    ge = np.stack([np.bincount(seen, d, len(used)) for d in de.T], 1).astype(np.float32)
    squares[used] += ge * ge
    p["e"][used] -= np.float32(EMBEDDING_RATE) * ge / (np.sqrt(squares[used]) + np.float32(1e-8))
    gw = emb.T @ flat(dt)
    gw[:, V.stop] = 0
    adam.step({"w": gw, "near": np.bincount(np.maximum(BACK, 0).ravel(), ds.sum((0, 1)).ravel(), 2 * STEP), "out": dout})
    np.clip(p["out"], -LARGEST, LARGEST, out=p["out"])


def _learn(start, label, n: int, turn: int):
    """Train from common weights on this turn's share of a partition's windows; each weight row comes times its tokens."""

    def run(blocks):
        p = {k: v.copy() for k, v in start.value.items()}
        adam = Adam({k: v for k, v in p.items() if k != "e"}, 0.01 / (1 + turn))
        squares, rng = np.zeros_like(p["e"]), np.random.default_rng(turn)
        met, steps, kept = np.zeros(n + 2, np.int64), 0, []

        def fit(x, y, real, first):
            runs = len(y) // RUN
            mine = np.arange(turn, runs, TURNS) if runs * RUN > TURNS * BATCH else np.arange(runs)
            parts = np.array_split(rng.permutation(mine), -(-len(mine) * RUN // BATCH))
            for i in parts:
                own = i[:, None] * RUN + np.arange(RUN)
                _step(p, adam, squares, x[i[:, None] * RUN + np.arange(RUN + 1)], label[y[own]], real[own], first[own])
            own = mine[:, None] * RUN + np.arange(RUN)
            met[:] += np.bincount(x[own + 1][real[own]], minlength=n + 2)
            return len(parts)

        for ids, cuts in blocks:
            if len(cuts) < 2:
                continue
            x, y, real, first = windows(ids, cuts, n, n + 1)
            more = -len(x) % RUN
            made = (np.pad(x, ((1, more), (0, 0)), constant_values=n), np.pad(y, ((0, more), (0, 0))),
                    np.pad(real, ((0, more), (0, 0))), np.pad(first, (0, more), constant_values=True))
            steps += fit(*made)
            if steps < LEAST_STEPS:
                kept.append(made)
        while kept and steps < LEAST_STEPS:  # little text is read again
            steps += sum(fit(*k) for k in kept)
        if not steps:
            return np.zeros(0, int), np.zeros((0, WIDTH + 1))
        some = np.flatnonzero(met)
        shared = _packed_weights(p)
        tokens = np.concatenate([met[some], np.full(len(shared), met.sum())])
        values = np.concatenate([p["e"][some], shared]).astype(np.float64)
        return (np.concatenate([some, n + 2 + np.arange(len(shared))]),
                np.column_stack([tokens, np.rint(values * tokens[:, None] * WEIGHT_UNIT)]))

    return run


def _packed_weights(p) -> np.ndarray:
    """All weights but the embeddings, as rows of the same width."""
    flat = np.concatenate([p[k].ravel() for k in SHARED])
    return np.append(flat, np.zeros(-len(flat) % WIDTH, np.float32)).reshape(-1, WIDTH)


def train(texts: DataFrame, begins: np.ndarray, seed: int = 11) -> dict:
    """Fit the attention model on all subwords of the training texts; ``begins`` tells which ids begin a word or end a text.

    In each turn every partition trains from common weights on its share of
    windows, so that every window is learned from.  The results are averaged by
    tokens: an embedding by those of its own id, so that ids which few
    partitions have keep what was learned there.
    """
    rng, n = np.random.default_rng(seed), len(begins) - 2
    label, counts = classes(texts, n)
    init = lambda *s: (rng.standard_normal(s) * 0.3).astype(np.float32)
    p = {"e": init(n + 2, WIDTH), "w": init(WIDTH, C.stop), "near": np.zeros(2 * STEP, np.float32), "out": init(WIDTH + 1, CLASSES)}
    p["w"][:, Q] /= WIDTH ** 0.5
    p["out"][-1] = p["w"][:, V.stop] = 0
    met = np.zeros(n + 2, bool)
    for turn in range(TURNS):
        row, total = _added(texts, _learn(shared_tables(texts.sparkSession, p), label, n, turn), WIDTH + 1)
        weights = np.concatenate([p["e"], _packed_weights(p)])
        weights[row] = total[:, 1:] / total[:, :1] / WEIGHT_UNIT
        met[row[row < n + 2]] = True
        flat, at, p = weights[n + 2:].ravel(), 0, {"e": weights[:n + 2]} | {k: p[k] for k in SHARED}
        for k in SHARED:
            p[k], at = flat[at:at + p[k].size].reshape(p[k].shape), at + p[k].size
    p["e"][~met] = 0
    table = p["e"] @ p["w"]
    table[:, V.stop] = 1
    known = counts + 0.5
    known[n] = 0  # a text's start is never predicted
    of_class = np.bincount(label, known, CLASSES)
    begins = np.bincount(label, known * begins, CLASSES) / np.maximum(of_class, 0.5)
    return {"table": table, "reach": _reach(p["near"]), "out": p["out"], "label": label, "n": n, "known": known,
            "within": known / of_class[label], "share": of_class / of_class.sum(), "begins": begins}


def probabilities(model: dict, ids: np.ndarray, cuts: np.ndarray):
    """Probability of every subword and of every text's end given all before it, in order, and that of any word's begin or the end there.

    Attention gives the probability of a subword's class, corpus counts that of
    the subword within it.  Over all subwords and the end it adds up to 1.
    """
    x, y, real, first = windows(ids, cuts, model["n"], model["n"] + 1)
    out, begin = np.empty(y.shape), np.empty(y.shape)
    for lo in range(0, len(x), WINDOWS):
        now = slice(lo, lo + WINDOWS)
        t = model["table"].take(np.concatenate([x[lo - 1], x[now].ravel()]), 0)
        z, total = _attend(model, t[None], first[None, now])[-2:]
        label = model["label"][y[now]].ravel()
        p = FLOOR * model["share"][label] + (1 - FLOOR) * (z[np.arange(len(z)), label] / total)
        out[now] = (p * model["within"][y[now]].ravel()).reshape(-1, STEP)
        begin[now] = (FLOOR * (model["share"] @ model["begins"]) + (1 - FLOOR) * (z @ model["begins"].astype(np.float32) / total)).reshape(-1, STEP)
    return out[real], begin[real]


def text_scores(model: dict, size, word, ids, sizes, count, spelled: float) -> np.ndarray:
    """Log10 probability of each text, given as numbers of listed words.

    Attention gives each word's first subword.  The others come from a mixture:
    with weight ``spelled`` attention gives them one by one, and that the word
    ends there; else the word is drawn from those of the corpus that begin so.
    """
    flat, cuts = _subwords(word, size, ids, sizes)
    p, begin = probabilities(model, flat, cuts)
    ends = np.cumsum(size)
    at = np.cumsum(np.insert(sizes[word], ends, 1))  # tokens: words and ends
    at = np.concatenate([[0], at[:-1]])
    log = np.log10(p)
    score = log[at] - np.log10(begin[at])
    is_word = np.ones(len(at), bool)
    is_word[ends + np.arange(len(size))] = False
    i = np.flatnonzero(is_word)
    rest = np.add.reduceat(log, at)[i] - log[at[i]]
    drawn = count / model["known"][ids[np.cumsum(sizes) - sizes]]
    score[i] += np.log10((1 - spelled) * drawn[word] + spelled * 10 ** rest * begin[at[i + 1]])
    return np.add.reduceat(score, ends - size + np.arange(len(size)))


def subword_ids(encoder: Encoder, buf, start, end):
    """Subword ids of each word, A-Z read as a-z, and their number; words are in order and do not overlap."""
    step = np.zeros(len(buf) + 1, np.int8)
    step[start] += 1
    step[end] -= 1
    ids, cuts = encoder.encode(LOWER[buf[np.cumsum(step[:-1], dtype=np.int8) > 0]], np.concatenate([[0], np.cumsum(end - start)]))
    return ids, np.diff(cuts)


def word_begins(pieces: dict) -> np.ndarray:
    """Which ids begin a word; of the two after all pieces, the second, which ends a text, counts as well."""
    data, at = pieces["bytes"], pieces["bytes_at"]
    size = np.diff(at)
    begins = np.zeros(len(size) + 2, bool)
    begins[:-2][size > 0] = data[at[:-1][size > 0]] == 0x20
    begins[-1] = True
    return begins


def _listed(pieces):
    """Blocks of whole texts: their distinct words, each with its subwords and training count, and the texts as numbers of these words."""

    def block(encoder, number, rows, buf):
        parts, at = [], 0
        for _, part, bounds in A.text_slices(rows["text"]):
            start, end, ptr = A.word_spans(part, bounds)
            parts.append((A.span_hashes(part, start, end, A.LOWER_KEYS), start + at, end + at, np.diff(ptr)))
            at += len(part)
        h, start, end, size = map(np.concatenate, zip(*parts))
        order = np.argsort(h)
        runs = A.runs(h[order])
        word = np.empty(len(h), np.uint32)
        word[order] = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
        one = order[runs[:-1]]  # an occurrence of each word
        count = np.bincount(word, np.repeat(rows["train"].to_numpy(zero_copy_only=False), size), len(one)).astype(np.uint32)
        by_place = np.argsort(one)
        ids, sizes = subword_ids(encoder, buf, start[one[by_place]], end[one[by_place]])
        back = np.argsort(by_place)
        ids, sizes = gather(ids, np.concatenate([[0], np.cumsum(sizes)]), back)
        whole = lambda c: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c)
        packed = (size.astype(np.int32), word, np.diff(h[one], prepend=np.uint64(0)), count, ids.astype(np.int32), sizes.astype(np.int32))
        return pa.record_batch([pa.array([number], pa.int64()), whole(rows["id"]), whole(rows["train"]), *(pa.array([A.pack(c)], pa.binary()) for c in packed)],
                               names=["block", "id", "train", "size", "word", "hash", "count", "ids", "sizes"])

    def run(batches):
        encoder, number, held = Encoder(pieces.value), TaskContext.get().partitionId() << 32, []

        def blocks():
            nonlocal number
            for batch in held if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches():
                for row, buf, bounds in A.text_slices(batch["text"], BLOCK_BYTES):
                    yield block(encoder, number, batch.slice(row, len(bounds) - 1), buf)
                    number += 1

        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= BLOCK_BYTES:
                yield from blocks()
                held = []
        if held:
            yield from blocks()

    return run


def _word_counts(buckets: int):
    """Each block's distinct words with their training counts, packed by word."""

    def run(batches):
        for batch in batches:
            for block, h, n in zip(batch["block"].to_pylist(), batch["hash"], batch["count"]):
                h = np.cumsum(A.unpack(h.as_py(), np.uint64), dtype=np.uint64)
                rows = [*bucket_rows(bucket_of(h, buckets), block, h, A.unpack(n.as_py(), np.uint32))]
                if rows:
                    yield _rows(rows)

    return run


def _rows(rows, tokens=0, types=0):
    bucket, block, data = zip(*rows)
    once = lambda n: pa.array([n] + [0] * (len(rows) - 1), pa.int64())
    return pa.record_batch([pa.array(bucket, pa.int32()), pa.array(block, pa.int64()), pa.array(data, pa.binary()), once(tokens), once(types)],
                           names=["bucket", "block", "data", "tokens", "types"])


def _corpus_counts(batches):
    """Add up each word's count over all blocks and answer every block that has the word, in the order of its words."""

    def answer(held):
        parts = [read_columns(d, np.uint64, np.uint32) for _, _, d in held]
        words, which = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True)
        total = np.bincount(which, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)
        at = np.cumsum([0, *(len(h) for h, _ in parts)])
        return _rows([(bucket, block, A.pack(total[which[lo:hi]])) for (bucket, block, _), lo, hi in zip(held, at[:-1], at[1:])],
                     int(total.sum()), int((total > 0).sum()))

    held = []
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("bucket", "block", "data"))):
            if held and row[0] != held[0][0]:
                yield answer(held)
                held = []
            held.append(row)
    if held:
        yield answer(held)


def _scored(model, tokens: int, types: int, ends: int):
    unseen = tokens + 0.5 * (types + 1)

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                size, word, ids, sizes = (A.unpack(batch[c][i].as_py(), t) for c, t in (("size", np.int32), ("word", np.uint32), ("ids", np.int32), ("sizes", np.int32)))
                c = np.concatenate([np.zeros(0, np.int64), *(A.unpack(a["data"], np.int64) for a in batch["totals"][i].as_py() or ())])
                text = np.repeat(np.arange(len(size)), size)
                add = lambda x: np.bincount(text, x[word], len(size))
                base = add(np.log10((c + 0.5) / unseen)) + np.log10((ends + 0.5) / unseen)
                score = text_scores(model.value, size, word, ids, sizes, c, types / (types + tokens))
                yield pa.record_batch([batch["id"][i].values, batch["train"][i].values, pa.array(size.astype(np.int64) + 1),
                                       pa.array(add(c > 0).astype(np.int64) + (ends > 0)), pa.array(base), pa.array(score)],
                                      names=["id", "train", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_documents(docs: DataFrame, train_on, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """One row (id, train, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    ``base_score`` is the log10 probability of the text's words and end under
    smoothed word counts of all rows where ``train_on`` holds, A-Z read as a-z;
    ``n_known`` of its ``n_tokens`` occur there.  ``score`` is that of the model:
    causal self-attention reads every subword of the text and gives the
    probability of each next one, and of the end.  It learns from all of the
    rows where ``train_on`` holds.

    Texts are dealt into blocks of bounded size.  Each block encodes its distinct
    words once, sends them once and receives their corpus counts, so frequent
    words cost one entry per block.  A null text is empty: only its end is scored.
    """
    spark = bound_batches(docs).sparkSession
    pieces = shared_model(spark, model_path(model))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(train_on, F.lit(False)).alias("train"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    blocks = saved(rows.mapInArrow(_listed(pieces), f"block long, id array<{id_type}>, train array<boolean>, size binary, word binary, "
                                                    "hash binary, count binary, ids binary, sizes binary"), "blocks", large_rows=True)
    fitted = shared_tables(spark, train(blocks.select("train", "size", "word", "ids", "sizes"), word_begins(pieces.value)))
    buckets = bucket_count(docs, F.length(text_col), 64 << 20)
    words = "bucket int, block long, data binary, tokens long, types long"
    counts = saved(blocks.select("block", "hash", "count").mapInArrow(_word_counts(buckets), words)
                   .repartitionById(buckets, F.col("bucket")).mapInArrow(_corpus_counts, words), "words", large_rows=True)
    known = counts.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    ends = rows.where("train").count()
    tokens, types = (known["tokens"] or 0) + ends, (known["types"] or 0) + (ends > 0)
    totals = counts.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "data"))).alias("totals"))
    scored = (blocks.select("block", "id", "train", "size", "word", "ids", "sizes").join(totals, "block", "left")
              .mapInArrow(_scored(fitted, tokens, types, ends),
                          f"id {id_type}, train boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("id").alias(id_col), "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = score_documents(docs, ~held_out("doc_id", 5))
    return found.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
