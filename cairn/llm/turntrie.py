"""Prefix trie over rebuilt conversations, found from fingerprints of their turns.

A rebuilt conversation is the head of another one and its own later turns.
The fingerprint of a turn sequence is the product (exclusive or) of one hash
per depth and turn, an associative product with inverses: that of a rebuilt
prefix is the product of the shared head and of the own turns after it, so
no rebuilt text is ever put together.  Prefixes equal in fingerprint are one
node, once their last turns and their parents are found equal too.  Long
conversations are cut into blocks of turns, whose products combine likewise.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.frames import saved
from cairn.operators.sequence import numbered_within

BLOCK = 4096  # turns of one conversation that one task handles together
GROUP = 100   # conversations that share a head
HEADS = 6     # a head has 0 to HEADS - 1 turns
NODE = ["depth", "a", "b"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _hashed(rows: DataFrame, depth: Column) -> DataFrame:
    """Add the turn's two 64-bit hashes at its depth."""
    return rows.withColumn("depth", depth.cast("long")).select("*", F.xxhash64("depth", "turn").alias("ha"), F.xxhash64("turn", "depth").alias("hb"))


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, at, turn, chars): each conversation's turns numbered from 1, the text replaced by its SHA-256."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("when"), text("role"), text("text"))
    ordered = numbered_within(rows, "conv_id", [F.col("when").asc_nulls_first(), F.col("role"), F.col("text")], "at")
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    return saved(ordered.select("conv_id", "at", F.unhex(digest).alias("turn"), F.length("text").cast("long").alias("chars")), "turns")


def _plans(turns: DataFrame, group: int, heads: int) -> DataFrame:
    """One row per conversation: the head it takes over, as the prefixes of that, and its sizes."""
    drop = F.crc32(F.col("conv_id").cast("string").cast("binary")) % heads
    sizes = turns.groupBy("conv_id").agg(F.max("at").alias("turns"), F.sum(F.when(F.col("at") > drop, F.col("chars"))).alias("own_chars"))
    so_far = Window.partitionBy("conv_id").orderBy("at")
    product = lambda h: F.bit_xor(h).over(so_far)
    first = _hashed(turns.where((F.col("at") < heads) & (F.col("conv_id") % group == 0)), F.col("at")).select(
        F.col("conv_id").alias("base"), F.struct(
            "depth", product("ha").alias("a"), product("hb").alias("b"), "ha", "hb", F.xxhash64("turn").alias("last"), "chars",
            F.sum("chars").over(so_far).alias("upto")).alias("prefix"))
    first = first.groupBy("base").agg(F.sort_array(F.collect_list("prefix")).alias("head"))
    head = F.slice(F.coalesce("head", F.array().cast(first.schema["head"].dataType)), F.lit(1), F.col("drop").cast("int"))
    plans = (sizes.select("*", (F.col("conv_id") - F.col("conv_id") % group).alias("base"), drop.alias("drop")).join(first, "base", "left")
             .withColumn("head", head).withColumn("top", F.get("head", F.size("head") - 1)))
    kept, nothing = F.size("head").cast("long"), F.lit(0).cast("long")
    return saved(plans.select(
        "conv_id", "turns", "drop", "head", kept.alias("kept"), (kept + F.greatest(F.col("turns") - F.col("drop"), nothing)).alias("length"),
        *[F.coalesce(F.col(f"top.{c}"), nothing).alias(f"head_{c}") for c in ("a", "b", "upto")],
        (F.coalesce("top.upto", nothing) + F.coalesce("own_chars", nothing)).alias("total")), "plans")


PREFIX = ["conv_id", "depth", "a", "b", "ha", "hb", "last", "chars", "upto", "length", "total"]


def _prefixes(turns: DataFrame, plans: DataFrame, block: int) -> DataFrame:
    """One row per conversation and depth of its rebuilt turns, the root's included."""
    zero = lambda c: F.lit(0).cast("long").alias(c)
    root = plans.select("conv_id", *map(zero, PREFIX[1:-2]), "length", "total")
    heads = plans.select("conv_id", F.explode("head").alias("p"), "length", "total").select("conv_id", "p.*", "length", "total")

    part = lambda c: F.floor(F.col(c) / block)
    spread = plans.where("turns > drop").select("conv_id", "drop", "kept", "length", "total", "head_a", "head_b", "head_upto",
                                                F.explode(F.sequence(F.lit(0).cast("long"), part("turns"))).alias("block"))
    own = _hashed(turns.withColumn("block", part("at")).join(spread, ["conv_id", "block"]).where("at > drop"), F.col("at") - F.col("drop") + F.col("kept"))
    if not plans.where(F.col("turns") >= block).isEmpty():
        before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = own.groupBy("conv_id", "block").agg(F.bit_xor("ha").alias("ha"), F.bit_xor("hb").alias("hb"), F.sum("chars").alias("chars"))
        blocks = blocks.select("conv_id", "block", F.bit_xor("ha").over(before).alias("from_a"), F.bit_xor("hb").over(before).alias("from_b"),
                               F.sum("chars").over(before).alias("from_upto"))
        start = lambda c, add: add(F.col(f"head_{c}"), F.coalesce(f"from_{c}", F.lit(0).cast("long")))
        own = (own.join(blocks, ["conv_id", "block"]).withColumn("head_a", start("a", Column.bitwiseXOR))
               .withColumn("head_b", start("b", Column.bitwiseXOR)).withColumn("head_upto", start("upto", Column.__add__)))
    so_far = Window.partitionBy("conv_id", "block").orderBy("at")
    product = lambda h, head: F.bit_xor(h).over(so_far).bitwiseXOR(F.col(head))
    own = own.select("conv_id", "depth", product("ha", "head_a").alias("a"), product("hb", "head_b").alias("b"), "ha", "hb",
                     F.xxhash64("turn").alias("last"), "chars", (F.sum("chars").over(so_far) + F.col("head_upto")).alias("upto"), "length", "total")
    return saved(root.select(*PREFIX).union(heads.select(*PREFIX)).union(own.select(*PREFIX)), "prefixes")


def _nodes(prefixes: DataFrame, block: int) -> DataFrame:
    """The trie's nodes with all sums over their subtrees.

    A node is owned by its smallest member; a conversation owns the end of its
    path from some depth (``top``) on.  Subtree sums then need no walk: every
    member adds what it owns below a node to that node.
    """
    ends = F.count_if(F.col("depth") == F.col("length"))
    owned = (prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), (ends == F.count("*")).alias("leaf"), F.min("chars").alias("chars"))
             .groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.max("leaf").cast("long").alias("leaf"),
                                     F.sum("chars").alias("owned_chars")))
    part = lambda c: F.floor(F.col(c) / block)
    owned = owned.select("conv_id", "top", "leaf", "owned_chars", F.explode(F.sequence(F.lit(0).cast("long"), part("bottom"))).alias("block"))
    rows = prefixes.withColumn("block", part("depth")).join(owned, ["conv_id", "block"], "left")
    below = F.col("total") - F.col("upto") + F.col("chars") - F.coalesce("owned_chars", F.lit(0))
    parent = {c: F.col(c).bitwiseXOR(F.col(f"h{c}")) for c in ("a", "b")}
    same = [F.min(c) == F.max(c) for c in (F.col("last"), *parent.values())]
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min_by("top", "conv_id").alias("top"), F.count("*").alias("n_convs"),
        F.count_if((F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("top"))).alias("n_children"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.when(F.col("depth") >= F.col("top"), 0).otherwise(below)).alias("saved_tokens"),
        *[F.min(e).alias(f"parent_{c}") for c, e in parent.items()], (same[0] & same[1] & same[2]).alias("same"))
    checked = F.when(F.col("same"), F.col("n_convs")).otherwise(F.raise_error(F.lit("two turn sequences share a fingerprint")).cast("long"))
    return saved(nodes.withColumn("n_convs", checked).drop("same"), "nodes")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Parents with very many children, fewer than there are partitions, are joined by broadcast."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = max(nodes.count() // parts, 1)
    key = ["depth", "parent_a", "parent_b"]
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                                                   F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    first = nodes.where("depth = top and depth > 0")
    rest = nodes.where("depth > top or depth = 0").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    cold = first.join(hot, key, "left_anti").join(parents.where(F.col("n_children") <= many).drop("n_children"), key)
    return rest.unionByName(first.join(hot, key)).unionByName(cold)


def _id_digests(batches):
    """SHA-256 per node over its chunks of joined ids, which arrive in order, however many there are."""
    node, digest = None, None
    pack = lambda rows: pa.record_batch([pa.array(c) for c in zip(*rows)], names=[*NODE, "ends_sha256"])
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pack(done)
    if node is not None:
        yield pack([(*node, digest.hexdigest())])


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in order."""
    chunk = F.shiftright("conv_id", 16).alias("chunk")  # at most 65,536 ids, and chunks are in the order of ids
    chunks = (prefixes.where("depth = length").groupBy(*NODE, chunk)
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))
    return (chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
            .mapInArrow(_id_digests, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, group: int = GROUP, heads: int = HEADS, block: int = BLOCK) -> DataFrame:
    """The trie of rebuilt conversations: one row per distinct prefix.

    ``conversations`` holds conv_id, turn, role and text.  Turns are ordered
    by turn (nulls first), then role and text; a null role or text is empty.
    Conversation c begins with the first h turns of conversation
    c - c % group, h = crc32(c) % heads, in place of its own first h.

    Returns conv_id (the smallest member), depth, parent_conv_id (null at the
    root), n_convs, n_children, n_leaves, saved_tokens (code points that
    storing each prefix once saves in the subtree) and ends_sha256 (over the
    ids of the conversations that end here).  Rows with a null conv_id are
    ignored, repeated rows are turns of their own, an empty table has no
    nodes.  Other columns are not read.
    """
    turns = _ordered_turns(conversations)
    prefixes = _prefixes(turns, _plans(turns, group, heads), block)
    nodes = _with_parents(_nodes(prefixes, block)).join(_ends(prefixes), NODE, "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix trie of all conversations, each rebuilt on the head of its group."""
    return prefix_trie(spark.read.parquet(f"{data_dir}/conversations.parquet"))
