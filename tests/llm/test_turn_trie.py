"""The prefix trie against one built from whole rebuilt conversations."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from cairn.llm import turntrie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, group, heads):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(own.items()):
        h = zlib.crc32(str(c).encode()) % heads
        path = tuple(own.get(c - c % group, [])[:h] + turns[h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(n[:-1] == node for n in members if n),
                    sum(n not in inner for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("block", [4, 4096])
def test_small_groups(spark, block):
    # Made-up turns: few texts, so that conversations share prefixes; copies, missing bases, nulls, ties and one long conversation.
    rows = [(c, t, "user" if t % 2 else None, f"t{(c * 7 + t) % 3}é" if c % 4 else "same", "x")
            for c in range(60) if c % 10 or c % 20 for t in range((c * 5) % 9 + 1)]
    rows += [(7, None, "user", None, "x"), (7, 1, "user", "tie", "x"), (None, 1, "user", "lost", "x"), rows[0], rows[0]]
    rows += [(31, t, "user", f"long {t}", "x") for t in range(100, 140)] + [(33, t, "user", f"long {t}", "x") for t in range(100, 140)]
    got = turntrie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), group=10, block=block)
    assert rows_of(got) == plain_trie(rows, 10, 6)


def test_empty(spark):
    assert turntrie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert rows_of(turntrie.conversation_trie(spark, f"{data_root}/{folder}")) == plain_trie([tuple(r) for r in rows], 100, 6)
