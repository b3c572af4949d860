"""Language of documents by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm import arrays as A
from cairn.llm.frames import bound_batches, replaced, schema_with
from cairn.llm.training import Adam, held_out, sigmoid

SPAN = 24              # bytes read in one go; longer words continue in a fresh span
HIDDEN = 12
CHUNK = 4096           # spans computed together
KNOWN_LIMIT = 1 << 20  # distinct spans that a task remembers
UNKNOWN = "und"


def spans(buf: np.ndarray, bounds: np.ndarray):
    """Start, size and text of each span: a word, or up to ``SPAN`` bytes of a longer one."""
    start, end, ptr = A.word_spans(buf, bounds)
    count = -(-(end - start) // SPAN)
    first = np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(start, count) + SPAN * (np.arange(len(first)) - first)
    text = np.repeat(np.repeat(np.arange(len(bounds) - 1), np.diff(ptr)), count)
    return at, np.minimum(SPAN, np.repeat(end, count) - at), text


def _run(p, way, x, active):
    """States after each step of one direction; rows are sorted by falling length."""
    states, h = [], np.zeros((x.shape[0], HIDDEN), np.float32)
    for t in range(x.shape[1]):
        n = active[t]
        old = h[:n]
        gates = sigmoid(p[way + "x"][x[:n, t], :2 * HIDDEN] + old @ p[way + "h"][:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(p[way + "x"][x[:n, t], 2 * HIDDEN:] + (r * old) @ p[way + "h"][:, 2 * HIDDEN:])
        states.append((old, z, r, new))
        h = old + z * (new - old)
    return states


def _back(p, way, x, active, states, outer, grads):
    """Backpropagation through time of one direction; ``outer`` holds each state's own gradient."""
    dh = np.zeros((0, HIDDEN), np.float32)
    for t in range(x.shape[1] - 1, -1, -1):
        n = active[t]
        old, z, r, new = states[t]
        dh = np.concatenate([dh, np.zeros((n - len(dh), HIDDEN), np.float32)]) + outer[t]
        dn = dh * z * (1 - new ** 2)
        dro = dn @ p[way + "h"][:, 2 * HIDDEN:].T
        dz, dr = dh * (new - old) * z * (1 - z), dro * old * r * (1 - r)
        d = np.concatenate([dz, dr], 1)
        np.add.at(grads[way + "x"], x[:n, t], np.concatenate([d, dn], 1))
        grads[way + "h"][:, :2 * HIDDEN] += old.T @ d
        grads[way + "h"][:, 2 * HIDDEN:] += (r * old).T @ dn
        dh = dh * (1 - z) + dro * r + d @ p[way + "h"][:, :2 * HIDDEN].T


def _padded(buf, at, size):
    """Bytes of spans from the left and from the right, longest span first."""
    order = np.argsort(-size, kind="stable")
    at, size = at[order], size[order]
    step = np.arange(int(size[0]))
    inside = step < size[:, None]
    ahead = np.where(inside, buf[np.minimum(at[:, None] + step, len(buf) - 1)], 0)
    behind = np.where(inside, buf[np.maximum(at[:, None] + size[:, None] - 1 - step, 0)], 0)
    return order, ahead, behind, inside.sum(0), size


def positions(p: dict, ahead, behind, active, size):
    """Label probabilities at every byte: for step t, of spans that have byte t."""
    f, b = _run(p, "f", ahead, active), _run(p, "b", behind, active)
    after = lambda s: s[0] + s[1] * (s[3] - s[0])
    right = np.zeros((len(b), len(size), HIDDEN), np.float32)
    for t, s in enumerate(b):
        right[size[:active[t]] - 1 - t, np.arange(active[t])] = after(s)
    out = []
    for t, s in enumerate(f):
        both = np.concatenate([after(s), right[t, :active[t]]], 1)
        e = both @ p["out"] + p["out_b"]
        e = np.exp(e - e.max(1, keepdims=True))
        out.append((both, e / e.sum(1, keepdims=True)))
    return f, b, out


def train(words: list[bytes], labels: np.ndarray, n_labels: int, steps: int = 400, rate: float = 0.01, seed: int = 3) -> dict:
    """Fit both directions and the output by backpropagation through time; every byte carries its document's label."""
    rng = np.random.default_rng(seed)
    init = lambda *s: (rng.standard_normal(s) * 0.3).astype(np.float32)
    p = {"fx": init(256, 3 * HIDDEN), "bx": init(256, 3 * HIDDEN), "fh": init(HIDDEN, 3 * HIDDEN), "bh": init(HIDDEN, 3 * HIDDEN),
         "out": init(2 * HIDDEN, n_labels), "out_b": np.zeros(n_labels, np.float32)}
    adam = Adam(p, rate)
    buf = np.frombuffer(b"".join(words), np.uint8)
    size = np.array([len(w) for w in words])
    at = np.cumsum(size) - size
    by_label = [np.flatnonzero(labels == k) for k in range(n_labels)]
    for _ in range(steps):
        pick = np.concatenate([rng.choice(i, 256 // n_labels + 1) for i in by_label])
        order, ahead, behind, active, length = _padded(buf, at[pick], size[pick])
        y = labels[pick][order]
        f, b, out = positions(p, ahead, behind, active, length)
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        left, right = [], [np.zeros((n, HIDDEN), np.float32) for n in active]
        for t, (both, prob) in enumerate(out):
            d = prob.copy()
            d[np.arange(len(d)), y[:len(d)]] -= 1
            d /= active.sum()
            grads["out"] += both.T @ d
            grads["out_b"] += d.sum(0)
            d = d @ p["out"].T
            left.append(d[:, :HIDDEN])
            step = length[:len(d)] - 1 - t
            for s in np.unique(step):
                own = np.flatnonzero(step == s)
                right[s][own] = d[own, HIDDEN:]
        _back(p, "f", ahead, active, f, left, grads)
        _back(p, "b", behind, active, b, right, grads)
        adam.step(grads)
    return p


def pooled(p: dict, buf, at, size) -> np.ndarray:
    """Sum of each span's position probabilities."""
    total = np.zeros((len(at), len(p["out_b"])))
    for lo in range(0, len(at), CHUNK):
        order, ahead, behind, active, length = _padded(buf, at[lo:lo + CHUNK], size[lo:lo + CHUNK])
        for _, prob in positions(p, ahead, behind, active, length)[2]:
            total[lo + order[:len(prob)]] += prob
    return total


def _sampled_words(per_doc: int):
    def run(batches):
        for batch in batches:
            out, label = [], []
            langs = batch["lang"].to_pylist()
            for row, buf, bounds in A.text_slices(batch["text"]):
                at, size, text = spans(buf, bounds)
                h = A.span_hashes(buf, at, at + size)
                order = np.lexsort((h, text))
                begin = np.searchsorted(text[order], text[order])
                for i in order[np.arange(len(order)) - begin < per_doc]:
                    out.append(buf[at[i]:at[i] + size[i]].tobytes())
                    label.append(langs[row + text[i]])
            yield pa.record_batch([pa.array(label, pa.string()), pa.array(out, pa.binary())], names=["lang", "word"])

    return run


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_lang: int = 400,
        per_doc: int = 40) -> tuple[dict, list[str]] | None:
    """Train on ``per_doc`` words of each of ``per_lang`` documents a language, both drawn by hash; None without labels."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    drawn = known.select("id", "lang", place.alias("n")).where(F.col("n") <= per_lang).select("id", "lang")
    texts = bound_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(drawn, "id").select("lang", "text").mapInArrow(_sampled_words(per_doc), "lang string, word binary")
            .orderBy("lang", "word").collect())
    if not rows:
        return None
    langs = sorted({r.lang for r in rows})
    return train([bytes(r.word) for r in rows], np.array([langs.index(r.lang) for r in rows]), len(langs)), langs


def label(docs: DataFrame, model: tuple[dict, list[str]] | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over all bytes of words.

    The network starts afresh at every word, so each distinct word is read
    once per task.  A text that is null or has no letter is ``und`` with score
    0, as is every text without a model.  Repeated rows each stay.  Columns
    already named ``lang_pred`` or ``score`` are replaced, others pass through.
    """
    docs = replaced(docs, "lang_pred", "score")
    names = docs.columns
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    params, langs = model
    at_text = names.index(text_col)

    def run(batches):
        known, value = np.zeros(0, np.uint64), np.zeros((0, len(langs)), np.float32)
        for batch in batches:
            out = []
            for _, buf, bounds in A.text_slices(batch.column(at_text)):
                at, size, text = spans(buf, bounds)
                h, first, which = np.unique(A.span_hashes(buf, at, at + size), return_index=True, return_inverse=True)
                fresh = ~np.isin(h, known, assume_unique=True)
                if len(known) + fresh.sum() > KNOWN_LIMIT:
                    known, value, fresh = known[:0], value[:0], np.ones(len(h), bool)
                if fresh.any():
                    new = pooled(params, buf, at[first[fresh]], size[first[fresh]])
                    known, value = np.concatenate([known, h[fresh]]), np.concatenate([value, new.astype(np.float32)])
                    order = np.argsort(known)
                    known, value = known[order], value[order]
                each = value[np.searchsorted(known, h)][which]
                total = np.stack([np.bincount(text, each[:, k], len(bounds) - 1) for k in range(len(langs))], 1)
                out.append(total / np.maximum(1e-9, total.sum(1, keepdims=True)))
            if out:
                prob = np.concatenate(out)
                yield pa.record_batch([*batch.columns, pa.array([langs[i] for i in prob.argmax(1)], pa.string()),
                                       pa.array(prob.max(1))], names=[*batch.schema.names, "lang_pred", "score"])

    flat = bound_batches(docs).toDF(*[f"c{i}" for i in range(len(names))])
    found = flat.mapInArrow(run, schema_with(flat, "lang_pred string, score double")).toDF(*names, "lang_pred", "score")
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(lettered, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = held_out("doc_id", 3)
    model = fit(docs.where(~out))
    return label(docs.select("doc_id", "text"), model).select("doc_id", out.alias("held_out"), "lang_pred", "score")
