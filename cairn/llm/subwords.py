"""SentencePiece encoding and decoding of whole texts with array operations."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import arrays as A
from cairn.llm.frames import bound_batches, replaced, schema_with, shared_tables, unused_name

NONE = np.int32(2**31 - 1)
SPACE = "▁"
RARE = 1 << 20         # symbols from here on are code points outside every piece
SLOTS = 1 << 20        # of the merge table
KNOWN_LIMIT = 1 << 20  # distinct segments that a task remembers


def load_model(path: str) -> dict:
    """Lookup tables of a byte-fallback BPE model without text normalisation.

    Symbols are piece ids, or further numbers for characters that occur only
    inside pieces.  ``merges`` is an open-addressing table from a pair of
    symbols to the rank and symbol of their merge.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("only BPE models with byte fallback are supported")
    pieces = {model.id_to_piece(i): i for i in range(n)
              if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))}
    symbols = dict(pieces)
    for piece in pieces:
        for char in piece:
            symbols.setdefault(char, len(symbols) + n)
    scores = np.array([model.get_score(i) for i in range(n)])
    _, rank, ties = np.unique(-scores, return_inverse=True, return_counts=True)
    keys, ranks, made = [], [], []
    joined = set()
    for piece, i in pieces.items():
        joined.update(zip(piece, piece[1:]))
        for cut in range(1, len(piece)):
            left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
            if left is not None and right is not None:
                keys.append((left << 32) | right)
                ranks.append(rank[i])
                made.append(i)
    keys = np.array(keys, np.uint64)
    table = np.full(SLOTS, 2**64 - 1, np.uint64)
    value = np.zeros((SLOTS, 2), np.int32)
    left, slot = np.arange(len(keys)), (A.mix(keys) % np.uint64(SLOTS)).astype(np.int64)
    while len(left):
        free = table[slot] == np.uint64(2**64 - 1)
        at, one = np.unique(slot[free], return_index=True)
        won = left[free][one]
        table[at] = keys[won]
        value[at] = np.stack([np.array(ranks)[won], np.array(made)[won]], 1)
        rest = ~np.isin(left, won)
        left, slot = left[rest], (slot[rest] + 1) % SLOTS
    # Characters that stand next to another inside some piece.
    inner = sorted({c for pair in joined for c in pair})
    number = {c: i + 1 for i, c in enumerate(inner)}
    follows = np.zeros((len(inner) + 1,) * 2, bool)
    for a, b in joined:
        follows[number[a], number[b]] = True
    of_char, symbol = np.zeros(0x110000, np.int16), np.arange(0x110000, dtype=np.int32) + RARE
    for c, i in number.items():
        of_char[ord(c)] = i
    for s, i in symbols.items():
        if len(s) == 1:
            symbol[ord(s)] = i
    raw = [b""] * n
    for piece, i in pieces.items():
        raw[i] = piece.replace(SPACE, " ").encode()
    for i in range(n):
        if model.is_byte(i):
            raw[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
    code_of = np.zeros(len(symbols) + n + 1, np.int32)
    for s, i in symbols.items():
        code_of[i] = ord(s) if len(s) == 1 else 0
    return {"n": n, "keys": table, "value": value, "tied": ties > 1, "of_char": of_char, "follows": follows,
            "symbol": symbol, "code_of": code_of, "first_byte": model.piece_to_id("<0x00>"),
            "bytes": np.frombuffer(b"".join(raw), np.uint8), "bytes_at": np.cumsum([0, *map(len, raw)])}


def _pair(model, left, right):
    """Rank and merged symbol of neighbouring symbols; rank NONE where they never merge."""
    key = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
    slot = (A.mix(key) % np.uint64(SLOTS)).astype(np.int64)
    rank, made = np.full(len(key), NONE, np.int32), np.zeros(len(key), np.int32)
    left = np.arange(len(key))
    while len(left):
        found = model["keys"][slot]
        hit = found == key[left]
        rank[left[hit]], made[left[hit]] = model["value"][slot[hit]].T
        more = ~hit & (found != np.uint64(2**64 - 1))
        left, slot = left[more], (slot[more] + 1) % SLOTS
    return rank, made


def merge_segments(model: dict, symbol: np.ndarray, cuts: np.ndarray):
    """Merge every segment's symbols to the end; returns symbols and new bounds.

    Each round finds the least rank in every segment, merges all its pairs of
    that rank from the left, and drops segments without a pair left.
    """
    segment = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    done = []

    def ranked(symbol, segment):
        rank, made = np.full(len(symbol), NONE, np.int32), np.zeros(len(symbol), np.int32)
        i = np.flatnonzero(segment[1:] == segment[:-1])
        rank[i], made[i] = _pair(model, symbol[i], symbol[i + 1])
        return rank, made

    rank, made = ranked(symbol, segment)
    while len(symbol):
        at = A.runs(segment)
        least = np.minimum.reduceat(rank, at[:-1])
        size = np.diff(at)
        live = np.repeat(least != NONE, size)
        if not live.all():
            done.append((segment[~live], symbol[~live]))
            segment, symbol, rank, made = segment[live], symbol[live], rank[live], made[live]
            size, least = size[least != NONE], least[least != NONE]
            if not len(symbol):
                break
        take = np.flatnonzero(rank == np.repeat(least, size))
        # Of pairs that overlap, every second one from the left; where several pieces share a rank, only the first.
        fresh = np.concatenate([[True], take[1:] != take[:-1] + 1])
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(take)), 0))
        pick = (np.arange(len(take)) - start) % 2 == 0
        tied = model["tied"][rank[take]]
        if tied.any():
            pick &= ~tied | np.concatenate([[True], segment[take[1:]] != segment[take[:-1]]])
        take = take[pick]
        symbol[take] = made[take]
        keep = np.ones(len(symbol), bool)
        keep[take + 1] = False
        place = np.cumsum(keep) - 1
        symbol, segment, rank, made = symbol[keep], segment[keep], rank[keep], made[keep]
        changed = np.zeros(len(symbol) + 1, bool)
        changed[place[take]] = changed[place[take] - 1] = True
        new = np.flatnonzero(changed[:-1])
        rank[new] = NONE
        new = new[new < len(symbol) - 1]
        new = new[segment[new] == segment[new + 1]]
        rank[new], made[new] = _pair(model, symbol[new], symbol[new + 1])
    if not done:
        return symbol, cuts
    segment, symbol = map(np.concatenate, zip(*done))
    order = np.argsort(segment, kind="stable")
    return symbol[order], np.searchsorted(segment[order], np.arange(len(cuts)))


def _to_ids(model: dict, symbol: np.ndarray, cuts: np.ndarray):
    """Piece ids of symbols: characters without a piece become their UTF-8 bytes."""
    odd = np.flatnonzero(symbol >= model["n"])
    if not len(odd):
        return symbol, cuts
    value = symbol[odd]
    code = np.where(value >= RARE, value - RARE, model["code_of"][np.minimum(value, len(model["code_of"]) - 1)])
    chars, which = np.unique(code, return_inverse=True)
    raw = [chr(c).encode("utf-8", "surrogatepass") for c in chars]
    size = np.ones(len(symbol), np.int64)
    size[odd] = np.array([len(r) for r in raw])[which]
    at = np.concatenate([[0], np.cumsum(size)])
    ids = np.repeat(symbol, size)
    wide = np.array([list(r.ljust(4, b"\0")) for r in raw])[which]
    for k in range(4):
        own = size[odd] > k
        ids[at[odd[own]] + k] = wide[own, k] + model["first_byte"]
    return ids, at[cuts]


def gather(flat, cuts, which):
    """Concatenate rows ``which`` of a ragged array; returns values and sizes."""
    size = np.diff(cuts)[which]
    begin = np.cumsum(size) - size
    return flat[np.arange(size.sum()) + np.repeat(cuts[which] - begin, size)], size


class Encoder:
    """Encodes texts; remembers distinct segments, which repeat a lot, between slices."""

    def __init__(self, model: dict):
        self.model = model
        self.known, self.ids, self.cuts = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, buf: np.ndarray, bounds: np.ndarray):
        """Piece ids of all texts, and each text's bounds among them."""
        full = np.flatnonzero(np.diff(bounds))  # an empty text has no ids, others get a leading space
        buf = np.insert(buf, bounds[full], 0x20)
        bounds = bounds + np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
        code = np.frombuffer(buf.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.int64)
        begins = np.cumsum((buf & 0xC0) != 0x80)
        text_at = np.concatenate([[0], begins])[bounds]
        code[code == 0x20] = ord(SPACE)
        kind = self.model["of_char"][code]
        cut = np.ones(len(code) + 1, bool)
        cut[1:-1] = ~self.model["follows"][kind[:-1], kind[1:]]
        cut[text_at] = True
        cuts = np.flatnonzero(cut) if len(code) else np.zeros(1, np.int64)
        total = np.zeros(len(code) + 1, np.uint64)
        np.cumsum(A.mix(code.astype(np.uint64) + np.uint64(1)) * A._power(A._BASE, len(code)), out=total[1:])
        h = A.mix((total[cuts[1:]] - total[cuts[:-1]]) * A._power(A._BASE_INV, len(code) + 1)[cuts[:-1]]
                  + np.diff(cuts).astype(np.uint64))
        distinct, first, which = np.unique(h, return_index=True, return_inverse=True)
        self._learn(code, cuts, distinct, first)
        flat, size = gather(self.ids, self.cuts, np.searchsorted(self.known, distinct)[which])
        return flat, np.concatenate([[0], np.cumsum(size)])[np.searchsorted(cuts, text_at)]

    def _learn(self, code, cuts, distinct, first):
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
            fresh = self.known[at] != distinct
            if len(self.known) + fresh.sum() > KNOWN_LIMIT:
                self.__init__(self.model)
                fresh[:] = True
        else:
            fresh = np.ones(len(distinct), bool)
        if not fresh.any():
            return
        chars, size = gather(code, cuts, first[fresh])
        symbol, bounds = merge_segments(self.model, self.model["symbol"][chars], np.concatenate([[0], np.cumsum(size)]))
        ids, bounds = _to_ids(self.model, symbol, bounds)
        known = np.concatenate([self.known, distinct[fresh]])
        order = np.argsort(known)
        cuts = np.concatenate([self.cuts, bounds[1:] + self.cuts[-1]])
        self.ids, size = gather(np.concatenate([self.ids, ids]), cuts, order)
        self.known, self.cuts = known[order], np.concatenate([[0], np.cumsum(size)])


def decode_ids(model: dict, ids: np.ndarray, bounds: np.ndarray):
    """UTF-8 bytes of all texts and each text's bounds; the leading space that encoding adds goes."""
    data, size = gather(model["bytes"], model["bytes_at"], ids)
    at = np.concatenate([[0], np.cumsum(size)])[bounds]
    start = at[:-1][np.diff(at) > 0]
    keep = np.ones(len(data), bool)
    keep[start] = data[start] != 0x20
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[at]


@lru_cache(maxsize=4)
def shared_model(spark: SparkSession, path: str):
    return shared_tables(spark, load_model(path))  # a few MB, fixed by the vocabulary


def model_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _map_column(df: DataFrame, source: str, target: str, kind: str, convert) -> DataFrame:
    """Add ``target``, computed from each Arrow column ``source``; other columns pass through."""
    names = [c for c in df.columns if c.lower() != target.lower()]
    flat = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    at = names.index(source)

    def run(batches):
        work = convert()
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([*batch.columns, work(batch.column(at))], names=[*batch.schema.names, "made"])

    return bound_batches(flat).mapInArrow(run, schema_with(flat, f"made {kind}")).toDF(*names, target)


def _encoding(tables):
    """A function from a column of texts to their ids."""
    encoder = Encoder(tables.value)

    def work(texts):
        out = []
        for _, buf, bounds in A.text_slices(texts):
            ids, at = encoder.encode(buf, bounds)
            out.append(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)))
        return pa.concat_arrays(out)

    return work


def _decoding(tables):
    """A function from a column of ids to the texts they stand for."""

    def work(lists):
        at = np.asarray(lists.offsets, np.int64) if not lists.null_count else \
            np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))])
        ids = np.asarray(lists.flatten())
        out, row = [], 0
        at = at - at[0]
        while row < len(lists):
            stop = max(row + 1, int(np.searchsorted(at, at[row] + A.SLICE_BYTES, "right")) - 1)
            data, bounds = decode_ids(tables.value, ids[at[row]:at[stop]], at[row:stop + 1] - at[row])
            part = A.text_rows(data, bounds)
            try:
                part.validate(full=True)
            except pa.ArrowInvalid:
                raw = data.tobytes()
                part = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
            out.append(part)
            row = stop
        return pa.concat_arrays(out)

    return work


def encode(df: DataFrame, text_col: str = "text", ids_col: str = "ids", model: str | None = None) -> DataFrame:
    """Add ``ids``: the text's piece ids, exactly as the sentencepiece library gives them.

    Texts are cut wherever no piece of the vocabulary joins two characters;
    distinct segments are then merged together in rounds.  A null or empty
    text has no ids.  Texts of any length are read whole; repeated rows each
    stay.  A column that is already named ``ids_col`` is replaced, others pass
    through.  ``model`` is a BPE model file with byte fallback.
    """
    tables = shared_model(df.sparkSession, model_path(model))
    return _map_column(df, text_col, ids_col, "array<int>", lambda: _encoding(tables))


def decode(df: DataFrame, ids_col: str = "ids", text_col: str = "decoded", model: str | None = None) -> DataFrame:
    """Add the text that piece ids stand for; null ids give an empty text, broken UTF-8 the replacement mark.

    Repeated rows each stay.  A column that is already named ``text_col`` is
    replaced, others pass through.
    """
    tables = shared_model(df.sparkSession, model_path(model))
    return _map_column(df, ids_col, text_col, "string", lambda: _decoding(tables))


def round_trip(df: DataFrame, text_col: str = "text", ids_col: str = "ids", decoded_col: str = "decoded",
               model: str | None = None) -> DataFrame:
    """``encode`` and then ``decode``, both in one pass of the rows through Python."""
    tables = shared_model(df.sparkSession, model_path(model))

    def convert():
        encoding, decoding = _encoding(tables), _decoding(tables)

        def work(texts):
            ids = encoding(texts)
            return pa.StructArray.from_arrays([ids, decoding(ids)], names=["ids", "decoded"])

        return work

    both = unused_name(df, "both")
    made = _map_column(df, text_col, both, "struct<ids: array<int>, decoded: string>", convert)
    return replaced(made, ids_col, decoded_col).select(
        "*", F.col(f"{both}.ids").alias(ids_col), F.col(f"{both}.decoded").alias(decoded_col)).drop(both)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text they decode to, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = encode(docs).drop("text")
    return decode(ids).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                              F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                              F.sha2("decoded", 256).alias("decoded_sha256"))
