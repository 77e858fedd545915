"""Exact top-k search against scores that plain Python computes, over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revtrail.llm.voronoi_join import top_scores

VECTORS = "vec_id long, embedding array<double>, score string"


def brute_force(rows, every, k):
    sound = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sound:
        if q % every == 0:
            scores = sorted((-max(-(2**63) + 1, min(2**63 - 1, sum(a * b for a, b in zip(sound[q], v)))), i)
                            for i, v in sound.items() if i != q and len(v) == len(sound[q]))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample_rows, cell_rows", [(2048, 16_384), (64, 40)])
def test_equals_brute_force(spark, sample_rows, cell_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8)) * 3
    rows = [(k, (centres[k % 6] + rng.normal(size=8) * 0.1).tolist(), "x") for k in range(400)]
    rows += [(k, [0.5] * 8, None) for k in range(400, 600)]  # one vector very many times
    rows += [(600, None, ""), (610, [1.0, None] * 4, ""), (620, [float("nan")] * 8, ""), (630, [float("inf")] * 8, ""),
             (640, [0.0] * 8, ""), (650, [1.0, 2.0], ""), (651, [3.0, -2.0], ""), (660, [], ""), (661, [], ""), (None, [1.0] * 8, "")]
    got = top_scores(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, 5, sample_rows, cell_rows)
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 5)


def test_very_large_components(spark):
    rng = np.random.default_rng(2)
    rows = [(k, (rng.normal(size=4) * 10.0 ** (k % 12)).tolist(), "") for k in range(60)] + [(60, [1e200, -1e200, 0.0, 1.0], ""), (61, [1e300] * 4, "")]
    got = top_scores(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 5)


def test_few_rows_and_repeated_ids(spark):
    make = lambda rows: spark.createDataFrame(rows, VECTORS)
    every = F.lit(True)
    assert top_scores(make([]), every).count() == 0
    assert top_scores(make([(1, [1.0], "")]), every).count() == 0
    got = top_scores(make([(1, [1.0], ""), (1, [2.0], ""), (2, [1.0], ""), (1, [1.0], "")]), every).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 65536), (2, 1, 1, 65536)]
