"""Exact nearest neighbours by inner product, through int8 block products.

Queries and candidates are cut into blocks, and every pair of blocks is one product of
int8 matrices. Rounding errors bound how far such a product can be from the true one, so
only candidates that could still be among a query's nearest are computed again in double
precision. Each pair of blocks returns a sorted short list per query, and a heap merges
the lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.llm.storage import stored

BLOCK_ROWS = 8192
TILE_ROWS = 512


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values (as float32, whose products are exact here), scale of each row, and
    the lengths of the rounded vector and of what rounding took off."""
    scale = np.abs(vectors).max(1) / 127
    whole = np.rint(vectors / scale[:, None])
    rounded = whole * scale[:, None]
    return whole.astype(np.float32), scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def nearest_in_block(key, queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one block for each query of another."""
    out = []
    if len(queries) and len(rows):
        rows = rows.sort_values("vec_id", ignore_index=True)
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
        whole, scale, size, lost = quantise(vectors)
        for low in range(0, len(queries), TILE_ROWS):
            tile = queries.iloc[low:low + TILE_ROWS]
            names, wanted = tile["vec_id"].to_numpy(), np.stack(tile["embedding"]).astype(float)
            q_whole, q_scale, q_size, q_lost = quantise(wanted)
            about = np.zeros((len(tile), len(rows)))
            for d in range(0, whole.shape[1], 1024):  # so many products of int8 sum up exactly
                about += q_whole[:, d:d + 1024] @ whole[:, d:d + 1024].T
            about *= q_scale[:, None] * scale
            error = q_lost[:, None] * (size + lost) + q_size[:, None] * lost
            error += 1e-12 * (q_size + q_lost)[:, None] * (size + lost)
            about[names[:, None] == ids] = -np.inf
            least = about - error
            floor = np.partition(least, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(tile), -np.inf)
            # a bound that is too large for a number leaves nothing out
            for name, vector, left in zip(names, wanted, ~(about + error < floor[:, None]) & (names[:, None] != ids)):
                left = np.flatnonzero(left)
                score = (vectors[left] * vector).sum(1)
                best = np.lexsort((ids[left], -score))[:k]
                out.append(pd.DataFrame({"query_id": name, "vec_id": ids[left[best]], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})


def merge_lists(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows (query_id, block, score, vec_id) sorted by these, score descending -> ranks."""
    names, kinds = ["query_id", "rank", "vec_id", "score"], [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
    pack = lambda found: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names)
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found = []
    for query, own in groupby(rows, key=lambda r: r[0]):
        lists = [[(-score, vec) for _, _, score, vec in part] for _, part in groupby(own, key=lambda r: r[1])]
        found += [(query, rank, vec, -minus) for rank, (minus, vec) in enumerate(islice(heapq.merge(*lists), k), 1)]
        if len(found) > 50_000:
            yield pack(found)
            found = []
    if found:
        yield pack(found)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` holds for.

    ``vectors`` has vec_id and embedding (array of numbers). Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id, and a query is not its own
    neighbour. Vectors that are null, all zero, or hold a null or non-finite component
    take no part, nor do rows without vec_id. Of rows that share a vec_id, the one with
    the smallest vector counts. Only vectors of one length are compared.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long"), values.alias("embedding"), is_query.alias("asks"))
                  .groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.first("asks").alias("asks"))
                  .withColumn("width", F.size("embedding")), "vectors")
    count = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = [max(1, -(-n // BLOCK_ROWS)) for n in count]
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("width", place(blocks[1]).alias("q"), every(blocks[0]).alias("c"), "vec_id", "embedding")
    given = rows.toDF(*rows.columns).select("width", every(blocks[1]).alias("q"), place(blocks[0]).alias("c"), "vec_id", "embedding")
    near = asked.groupBy("width", "q", "c").cogroup(given.groupBy("width", "q", "c")).applyInPandas(
        lambda key, queries, rows: nearest_in_block(key, queries, rows, k).assign(block=key[2]), "query_id long, vec_id long, score double, block int")
    return (near.select("query_id", "block", "score", "vec_id").repartition("query_id")
            .sortWithinPartitions("query_id", "block", F.desc("score"), "vec_id")
            .mapInArrow(partial(merge_lists, k=k), "query_id long, rank int, vec_id long, score double"))
