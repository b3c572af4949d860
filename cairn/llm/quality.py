"""Document quality by attention over passages, learned from document labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import arrays as A
from cairn.llm.frames import bound_batches, replaced, schema_with
from cairn.llm.training import Adam, held_out, sigmoid

PASSAGE = 256  # bytes
# Byte classes whose shares describe a passage; anything else is other punctuation.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,", "!?", "|"]
N_FEATURES = 14
_class = np.full(256, 8)
for _i, _chars in enumerate(CLASSES):
    _class[[ord(c) for c in _chars]] = _i
_class[128:] = 9
# Ten 16-bit counters per byte, four to a word.
_counter = np.zeros((3, 256), np.uint64)
for _b in range(256):
    _counter[_class[_b] // 4, _b] = np.uint64(1) << np.uint64(16 * (_class[_b] % 4))


def passages(buf: np.ndarray, bounds: np.ndarray):
    """Features of every passage of every text, and each text's bounds among the passages.

    An empty text has one passage without content.
    """
    size = np.diff(bounds)
    count = np.maximum(1, -(-size // PASSAGE))
    cuts = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(size)), count)
    begin = bounds[:-1][text] + PASSAGE * (np.arange(cuts[-1]) - cuts[:-1][text])
    length = np.minimum(PASSAGE, bounds[1:][text] - begin)
    x = np.zeros((cuts[-1], N_FEATURES), np.float32)
    full = np.flatnonzero(length > 0)
    if len(full):
        for k in range(3):
            total = np.add.reduceat(_counter[k][buf], begin[full])
            for j in range(4 if k < 2 else 2):
                x[full, 4 * k + j] = (total >> np.uint64(16 * j)) & np.uint64(0xFFFF)
        x[full, :10] /= length[full, None]
        start, end, ptr = A.word_spans(buf, bounds)
        h = A.span_hashes(buf, start, end, A.LOWER_KEYS)
        at = np.searchsorted(begin[full], start, "right") - 1
        words = np.bincount(at, minlength=len(full))
        again = np.zeros(len(h))
        again[1:] = h[1:] == h[:-1]
        x[full, 10] = np.bincount(at, again, len(full)) / np.maximum(1, words)
        x[full, 11] = words / length[full] * 4
        x[full, 12] = np.bincount(at, end - start <= 2, len(full)) / np.maximum(1, words)
    x[:, 13] = length / PASSAGE
    return x, cuts


def forward(p: dict, x: np.ndarray, cuts: np.ndarray):
    """Document scores from gated attention over encoded passages."""
    h = np.tanh(x @ p["enc"] + p["enc_b"])
    tanh, gate = np.tanh(h @ p["att"]), sigmoid(h @ p["gate"])
    a = (tanh * gate) @ p["w"]
    a = np.exp(a - np.repeat(np.maximum.reduceat(a, cuts[:-1]), np.diff(cuts)))
    a /= np.repeat(np.add.reduceat(a, cuts[:-1]), np.diff(cuts))
    z = np.add.reduceat(a[:, None] * h, cuts[:-1])
    return sigmoid(z @ p["out"] + p["out_b"]), (h, tanh, gate, a, z)


def train(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, epochs: int = 12, seed: int = 7) -> dict:
    """Fit encoder, gated attention and output together from document labels."""
    rng = np.random.default_rng(seed)
    x = np.concatenate(bags)
    scale = {"mean": x.mean(0), "std": x.std(0) + 1e-3}
    init = lambda *s: (rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32)
    p = {"enc": init(N_FEATURES, hidden), "enc_b": np.zeros(hidden, np.float32), "att": init(hidden, hidden),
         "gate": init(hidden, hidden), "w": init(hidden), "out": init(hidden), "out_b": np.zeros(1, np.float32)}
    adam = Adam(p)
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for lo in range(0, len(order), 64):
            pick = order[lo:lo + 64]
            cuts = np.concatenate([[0], np.cumsum([len(bags[i]) for i in pick])])
            x = (np.concatenate([bags[i] for i in pick]) - scale["mean"]) / scale["std"]
            y, (h, tanh, gate, a, z) = forward(p, x, cuts)
            size = np.diff(cuts)
            dy = (y - labels[pick]) / len(pick)
            dz = np.repeat(dy[:, None] * p["out"], size, 0)
            da = (dz * h).sum(1)
            ds = a * (da - np.repeat(np.add.reduceat(a * da, cuts[:-1]), size))
            dt, dg = ds[:, None] * p["w"] * gate * (1 - tanh ** 2), ds[:, None] * p["w"] * tanh * gate * (1 - gate)
            dh = (a[:, None] * dz + dt @ p["att"].T + dg @ p["gate"].T) * (1 - h ** 2)
            adam.step({"enc": x.T @ dh, "enc_b": dh.sum(0), "att": h.T @ dt, "gate": h.T @ dg,
                       "w": (tanh * gate).T @ ds, "out": z.T @ dy, "out_b": dy.sum(keepdims=True)})
    # Scaling folds into the encoder.
    return p | {"enc": (p["enc"] / scale["std"][:, None]).astype(np.float32),
                "enc_b": (p["enc_b"] - (scale["mean"] / scale["std"]) @ p["enc"]).astype(np.float32)}


def _features(batches):
    for batch in batches:
        out = []
        for _, buf, bounds in A.text_slices(batch["text"]):
            x, cuts = passages(buf, bounds)
            out += [x[lo:hi].tobytes() for lo, hi in zip(cuts[:-1], cuts[1:])]
        yield pa.record_batch([batch["label"], pa.array(out, pa.binary())], names=["label", "x"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_docs: int = 3000) -> dict | None:
    """Train on at most ``max_docs`` labelled documents, drawn by a hash of the id; None without both labels."""
    drawn = (labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("float").alias("label"))
             .orderBy(F.xxhash64(id_col), id_col, "label").limit(max_docs))
    rows = (bound_batches(docs).select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col)
            .select("label", "text").mapInArrow(_features, "label float, x binary").orderBy("x", "label").collect())
    y = np.array([r.label for r in rows], np.float32)
    if len(set(y)) < 2:
        return None
    return train([np.frombuffer(r.x, np.float32).reshape(-1, N_FEATURES) for r in rows], y)


def score(docs: DataFrame, model: dict | None, text_col: str = "text") -> DataFrame:
    """Add ``score`` in 0 to 1, higher where label 1 is likelier; 0.5 everywhere without a model.

    Every passage of the whole text counts; null and empty texts are scored as
    one passage without content.  Repeated rows each stay.  A column that is
    already named ``score`` is replaced, others pass through.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    docs = replaced(docs, "score")
    names = docs.columns
    at = names.index(text_col)

    def run(batches):
        for batch in batches:
            out = []
            for _, buf, bounds in A.text_slices(batch.column(at)):
                out.append(forward(model, *passages(buf, bounds))[0])
            if out:
                yield pa.record_batch([*batch.columns, pa.array(np.concatenate(out).astype(np.float64))],
                                      names=[*batch.schema.names, "score"])

    flat = bound_batches(docs).toDF(*[f"c{i}" for i in range(len(names))])
    return flat.mapInArrow(run, schema_with(flat, "score double")).toDF(*names, "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = held_out("doc_id", 3)
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~out))
    return (score(docs, model).select("doc_id", out.alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
