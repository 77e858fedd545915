"""Exact top-k search by integer inner product, through Voronoi cells.

Rows picked by a hash of their id serve as pivots, and every vector belongs to the cell of
its nearest pivot. A cell's summary is its radius. For a query, its scores with a sample of
rows give a score that its k-th best row reaches at least, and pivot and radius give the
highest score that a cell can hold. A query is sent only to the cells that can reach its
least score, and each cell is searched where its rows lie. Queries travel, not rows, since
they are far fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.llm.storage import stored

STEPS = 256
# About so many rows, picked by hash, are pivots or serve to find least scores.
SAMPLE_ROWS = 2048
# Cells hold about so many rows; larger ones are searched in blocks.
CELL_ROWS = 16_384
TILE_SCORES = 4_000_000
MOST = 2**63 - 1
ROUNDING = 1e-9


def by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(width, row numbers, vectors) for each length of the batch's embeddings."""
    lists = batch.column("embedding")
    flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for width in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == width)
        yield width, rows, flat[starts[rows][:, None] + np.arange(width)]


def whole_numbers(batches: Iterator[pa.RecordBatch], pivots: dict) -> Iterator[pa.RecordBatch]:
    """Components as whole steps, with the cell and the distance to its pivot."""
    for batch in batches:
        for width, rows, vectors in by_width(batch):
            vectors = np.floor(STEPS * vectors)
            cell, away = np.full(len(rows), -1), np.zeros(len(rows))
            if width in pivots:
                cells, points = pivots[width]
                far = np.einsum("ij,ij->i", points, points) - 2 * vectors @ points.T
                cell = far.argmin(1)
                away = np.linalg.norm(vectors - points[cell], axis=1)
                cell = cells[cell]
            own = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [own.column("vec_id"), own.column("asks"), pa.array(np.full(len(rows), width, np.int32)), pa.array(cell.astype(np.int32)), pa.array(away),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.array(vectors.ravel()))],
                ["vec_id", "asks", "width", "cell", "away", "embedding"])


def cells_to_search(batches: Iterator[pa.RecordBatch], sample: dict, pivots: dict, radius: dict, k: int) -> Iterator[pa.RecordBatch]:
    """For each query the score that its k-th best row reaches, and the cells that can reach it."""
    for batch in batches:
        for width, rows, vectors in by_width(batch):
            own = batch.take(pa.array(rows))
            size, least = np.linalg.norm(vectors, axis=1), np.full(len(rows), -np.inf)
            cells = [[-1]] * len(rows)
            if width in sample:
                ids, points = sample[width]
                scores = vectors @ points.T
                scores[own.column("vec_id").to_numpy()[:, None] == ids] = -np.inf
                if len(ids) >= k:
                    least = np.partition(scores, -k, axis=1)[:, -k] - ROUNDING * size * np.linalg.norm(points, axis=1).max()
            if width in pivots:
                names, points = pivots[width]
                wide = np.array([radius.get(int(c), 0.0) for c in names])
                reach = np.linalg.norm(points, axis=1) + wide
                highest = vectors @ points.T + size[:, None] * (wide + ROUNDING * reach)
                cells = [names[may].tolist() for may in ~(highest < least[:, None])]  # true where either is not a number
            yield pa.RecordBatch.from_arrays([own.column("vec_id"), own.column("width"), own.column("embedding"), pa.array(least), pa.array(cells, pa.list_(pa.int32()))],
                                             ["vec_id", "width", "embedding", "least", "cells"])


def best_of_block(names: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best rows of a block for each query; ``ids`` ascend."""
    scores = queries @ rows.T
    bound = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(rows, axis=1).max()
    exact = bound < 2**53
    query, row = np.nonzero(~(scores < (least if exact else least - ROUNDING * bound)[:, None]) & (names[:, None] != ids))
    if exact:
        score = scores[query, row].astype(np.int64)
    else:
        products = (sum(int(a) * int(b) for a, b in zip(queries[q], rows[r])) for q, r in zip(query, row))
        score = np.array([max(-MOST, min(MOST, p)) for p in products], np.int64)
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.RecordBatch.from_arrays([pa.array(names[query[first]]), pa.array(ids[row[first]]), pa.array(score[first])], ["query_id", "vec_id", "score"])


def search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block, in each block first its vectors and then the queries sent to it.

    One block's vectors are held at a time, and queries pass by in tiles.
    """
    block, parts, ids, rows = None, [], None, None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("width", "cell", "block", "asks")], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(keys)]):
            *key, asks = keys[low].tolist()
            run = batch.slice(low, high - low)
            names, vectors = run.column("vec_id").to_numpy(), run.column("embedding").flatten().to_numpy().reshape(high - low, key[0])
            if key != block:
                block, parts, rows = key, [], None
            if not asks:
                parts.append((names, vectors))
            elif parts:
                if rows is None:
                    ids, rows = (np.concatenate(x) for x in zip(*parts))
                step, least = max(1, TILE_SCORES // len(ids)), run.column("least").to_numpy()
                for at in range(0, len(names), step):
                    tile = slice(at, at + step)
                    yield best_of_block(names[tile], vectors[tile], least[tile], ids, rows, k)


def grouped(rows: list, numbers: bool = False) -> dict:
    """width -> (ids or row numbers, vectors as whole steps)."""
    found: dict = {}
    for number, row in enumerate(rows):
        found.setdefault(len(row.embedding), []).append((number if numbers else row.vec_id, row.embedding))
    return {width: (np.array([n for n, _ in own]), np.floor(STEPS * np.array([v for _, v in own], float).reshape(len(own), width))) for width, own in found.items()}


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, sample_rows: int = SAMPLE_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` rows with the highest integer score for every row that ``is_query`` holds for.

    ``vectors`` has vec_id and embedding (array of numbers). Each component x counts as
    floor(256 * x), and a score is the exact inner product, cut to the range of a long.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a
    query is not its own result. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without vec_id. Of rows that share a vec_id, the one
    with the smallest vector counts. Only vectors of one length are compared.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.col("vec_id").isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(sound).select(F.col("vec_id").cast("long"), values.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, most = rows.groupBy("vec_id").count().agg(F.count("*"), F.max("count")).first()
    if n and most > 1:
        rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.first("asks").alias("asks"))
    picked = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(n // sample_rows + 1)) == 0).select("vec_id", "embedding")
    picked = sorted(picked.collect(), key=lambda r: r.vec_id * 0x9E3779B97F4A7C15 % 2**64)
    sample, pivots = grouped(picked), grouped(picked[:-(-n // cell_rows)], numbers=True)

    placed = stored(rows.mapInArrow(partial(whole_numbers, pivots=pivots), "vec_id long, asks boolean, width int, cell int, away double, embedding array<double>"), "cells")
    cells = placed.where("cell >= 0").groupBy("cell").agg(F.max("away"), F.count("*")).collect()
    # vectors of a length that no pivot has; more than ten times the expected gap is very unlikely
    blocks = {-1: -(-10 * (n // sample_rows + 1) // cell_rows)} | {cell: -(-count // cell_rows) for cell, _, count in cells}
    blocks = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))
    given = placed.select("width", "cell", F.pmod(F.xxhash64("vec_id"), blocks[F.col("cell")]).cast("int").alias("block"),
                          F.lit(0).alias("asks"), "vec_id", F.lit(0.0).alias("least"), "embedding")
    asked = placed.where("asks").select("vec_id", "width", "embedding").mapInArrow(
        partial(cells_to_search, sample=sample, pivots=pivots, radius={cell: away for cell, away, _ in cells}, k=k),
        "vec_id long, width int, embedding array<double>, least double, cells array<int>")
    asked = (asked.withColumn("cell", F.explode("cells")).withColumn("block", F.explode(F.sequence(F.lit(0), F.coalesce(blocks[F.col("cell")], F.lit(1)) - 1)))
             .select("width", "cell", "block", F.lit(1).alias("asks"), "vec_id", "least", "embedding"))
    found = (given.union(asked).repartition("width", "cell", "block").sortWithinPartitions("width", "cell", "block", "asks", "vec_id")
             .mapInArrow(partial(search_blocks, k=k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
