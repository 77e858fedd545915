"""Importance resampling against a plain version, over made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from revtrail.llm.importance_resample import resample

WORDS = ["alpha", "Beta", "gamma1", "délta", "语言", "a", "x" * 40, "epsilon", "ZETA", "eta"]


def plain(docs, target, percent, least_words, longest, buckets):
    def features(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    own = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for text in target for b in features(text)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets))))
    rows = []
    for i, words, found in own:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[:percent * len(able) // 100], 1)}
    return sorted((i, n, w, score, rank.get(i)) for i, _, n, w, score in rows)


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_equals_plain_version(spark, longest, buckets):
    rng = random.Random(1)
    prose = lambda n, words: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "\x00"]) for _ in range(n))
    docs = [(k, prose(rng.randint(1, 60), WORDS)) for k in range(300)]
    docs += [(300, None), (301, ""), (302, "... !"), (303, prose(60_000, WORDS)), (304, docs[0][1]), (305, "é" * 9000), (-6, docs[1][1])]
    target = [prose(30, WORDS[:4]) for _ in range(9)] + [None, ""]
    got = resample(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, weight string").repartition(5),
                   spark.createDataFrame([(t,) for t in target], "text string"), 25, 20, longest, buckets)
    assert got.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert sorted(map(tuple, got.collect())) == plain(docs, target, 25, 20, longest, buckets)


def test_empty_tables(spark):
    docs, target = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "text string")
    assert resample(docs, target).count() == 0
    some = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    assert sorted(r.n_features for r in resample(some, target, 100, 1).collect()) == [1, 2, 2]
