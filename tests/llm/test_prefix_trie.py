"""The prefix trie against a plain version, over made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from revtrail.llm import jobs, prefix_trie


def plain(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {c: tuple(own.get(c - c % 20, [])[:(h := zlib.crc32(str(c).encode()) % 4)] + turns[h:]) for c, turns in own.items()}
    members = defaultdict(list)
    for c, turns in sorted(built.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        value = (len(convs) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0)
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += value
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(built[c]) == len(node)).encode()).hexdigest()
    return sorted((c[0], len(n), members[n[:-1]][0] if n else None, len(c), children.get(n, 0), leaves[n], saved[n], ends(n)) for n, c in members.items())


def made_up(rng, convs, longest):
    lines = ["hello there", "Hello  there", "what now", "", None, "a b c d", "fine\tthanks"]
    rows = []
    for conv in convs:
        for turn in range(rng.randint(1, longest)):
            rows.append((conv, turn, rng.choice(["user", "user", "assistant", None]) if turn % 2 else "user", rng.choice(lines[:2 if turn < 2 else 7])))
    return rows


@pytest.mark.parametrize("most", [50_000, 6])
def test_equals_plain_version(spark, monkeypatch, most):
    monkeypatch.setattr(prefix_trie, "SLICE_TURNS", 7)
    rng = random.Random(most)
    rows = made_up(rng, range(1, 130), 6) + made_up(rng, [140, 141, 2**60 + 1], 40)
    rows += [(c, t, "user", "the same") for c in range(200, 230) for t in range(3)] + [(300, None, "user", "first"), (300, 0, "user", "second")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("x"))
    got = jobs.trie_of_conversations(table.repartition(5), most)
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.trie_of_conversations(table).count() == 0
