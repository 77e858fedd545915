"""Groups of documents whose word shingles overlap, by a token-group matrix.

1. Each text becomes its set of distinct word shingles. Texts with equal sets count once
   from here on, however many copies there are.
2. Similar sets are brought into one group: minima of the shingles under random orders
   (min-hashes) are combined into band keys, and sets that share a key are linked where
   short sketches of the minima agree. Only one link to a leading set is kept for each.
3. In each group a matrix holds the sets against the tokens of the group's union. A set
   is opened only if the union of the others covers enough of it; one matrix product
   then gives exact overlaps, and the sets that pass the threshold are linked. Large
   groups are cut into blocks that meet pairwise, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.llm.components import connected_components
from revtrail.llm.storage import stored
from revtrail.llm.text_arrays import SpanHasher, mix, shingle_sets, text_slices
from revtrail.session import join_small

# A pair at similarity 0.8 shares none of 24 keys of 3 minima with probability 4e-8.
BANDS, ROWS = 24, 3
# Of the 72 minima, how many must agree for two sets to share a group (a pair at 0.8 has
# 58 on average), and how many for a set to be represented by its group's leading set.
LINK_AGREEMENT, SAME_AGREEMENT = 25, 47
# A group is cut into blocks of about this many shingles.
BLOCK_SHINGLES = 200_000
# Sets in a block at most, on average: two blocks are compared in a matrix of sets by sets.
BLOCK_SETS = 1_500
MATRIX_COLUMNS = 4096
BROADCAST_MEMBERS = 500_000


def set_digest(row: np.ndarray, token: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit identity of each row's set."""
    size = np.bincount(row, minlength=rows)
    total = np.zeros(rows, np.uint64)
    filled = np.flatnonzero(size)
    if len(filled):
        first = np.concatenate([[0], np.cumsum(size)])[filled]
        total[filled] = np.add.reduceat(mix(token), first)
    return size, mix(total + size.astype(np.uint64)).view(np.int64)


def describe_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, text_hash) -> these but text, n_shingles, set_id, band keys and sketch."""
    hasher = SpanHasher()
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for at, data, offsets in text_slices(batch.column(1)):
            rows = len(offsets) - 1
            row, token = shingle_sets(data, offsets, width, hasher)
            size, identity = set_digest(row, token, rows)
            filled = np.flatnonzero(size)
            minima = np.zeros((BANDS * ROWS, rows), np.uint64)
            if len(filled):
                first = np.concatenate([[0], np.cumsum(size)])[filled]
                spread = mix(token)
                for k, factor in enumerate(factors):
                    minima[k, filled] = np.minimum.reduceat(spread * factor, first)
            parts = minima.reshape(BANDS, ROWS, rows)
            keys = np.arange(BANDS, dtype=np.uint64)[:, None] * factors[0] + sum(parts[:, k] * factors[k + 1] for k in range(ROWS))
            keys = mix(keys).view(np.int64).T.ravel()
            sketch = np.ascontiguousarray((mix(minima) & np.uint64(255)).astype(np.uint8).T)
            ends = np.arange(rows + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(at, rows), batch.column(2).slice(at, rows), pa.array(size.astype(np.int64)), pa.array(identity),
                pa.ListArray.from_arrays(pa.array(ends * BANDS), pa.array(keys)),
                pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends * (BANDS * ROWS)), pa.py_buffer(sketch)]),
            ], ["doc_id", "text_hash", "n_shingles", "set_id", "bands", "sketch"])


def link_to_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, set_id, sketch) sorted by key -> links between sets of one key.

    Sets are compared with the key's leading sets only; a set that is not close to any
    becomes a leader itself. Only leaders are remembered from batch to batch. A link
    between sets that earlier links of the key connect is left out, so there are fewer
    links than rows.
    """
    open_key, leaders, root = None, [], []
    for batch in batches:
        key, identity = (np.asarray(batch.column(k)) for k in (0, 1))
        if not len(key):
            continue
        sketch = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(key), -1)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1])
        ends = np.append(starts[1:], len(key))
        found_a, found_b = [], []
        pairs = starts[(ends - starts == 2) & (starts > 0) & (ends < len(key))]
        close = pairs[(sketch[pairs] == sketch[pairs + 1]).sum(1) >= LINK_AGREEMENT]
        found_a.append(identity[close])
        found_b.append(identity[close + 1])
        for start, end in zip(starts, ends):
            edge = start == 0 or end == len(key)
            if end - start < 3 and not edge:
                continue
            if key[start] != open_key:
                open_key, leaders, root = key[start], [], []
            rest, k = np.arange(start, end), 0
            tied = np.full(len(rest), -1)  # a leader that the set is linked with
            while len(rest):
                if k == len(leaders):
                    leaders.append((identity[rest[0]], sketch[rest[0]].copy()))
                    root.append(k if tied[0] < 0 else root[tied[0]])
                    rest, tied = rest[1:], tied[1:]
                name, leader = leaders[k]
                agree = (sketch[rest] == leader).sum(1)
                near = agree >= LINK_AGREEMENT
                new = near & (tied < 0)
                found_a.append(identity[rest[new]])
                found_b.append(np.full(int(new.sum()), name))
                for other in {root[x] for x in np.unique(tied[near & ~new]).tolist()} - {root[k]}:
                    found_a.append(np.array([leaders[other][0]]))
                    found_b.append(np.array([name]))
                    root = [root[k] if x == other else x for x in root]
                tied[new] = k
                far = agree < SAME_AGREEMENT
                rest, tied = rest[far], tied[far]
                k += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (found_a, found_b)], ["a", "b"])


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest row that it reaches."""
    label = np.arange(len(linked))
    while True:
        low = np.minimum(label, np.where(linked, label[None, :], len(label)).min(1, initial=len(label)))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def open_group(group: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    """Exact links between the sets of one group's block, or of two of its blocks."""
    texts = pa.array(group["text"], pa.large_string())
    hasher, row, token, at = SpanHasher(), [], [], 0
    size, identity = [], []
    for at, data, offsets in text_slices(texts):
        r, t = shingle_sets(data, offsets, width, hasher)
        n, i = set_digest(r, t, len(offsets) - 1)
        row.append(r + at)
        token.append(t)
        size.append(n)
        identity.append(i)
    row, token, size, identity = map(np.concatenate, (row, token, size, identity))
    # a repeated doc_id can bring in texts that are not the set that was asked for
    right = (identity == group["set_id"].to_numpy()) & ~pd.Series(identity).duplicated().to_numpy()
    keep = right[row]
    row, token = row[keep], token[keep]
    _, column, shared_by = np.unique(token, return_inverse=True, return_counts=True)
    shared = shared_by[column] > 1
    row, column = row[shared], column[shared]
    covered = np.bincount(row, minlength=len(size))
    opened = np.flatnonzero(right & (100 * covered >= percent * size) & (size > 0))
    place = np.full(len(size), -1)
    place[opened] = np.arange(len(opened))
    inside = place[row] >= 0
    row, column = place[row[inside]], np.unique(column[inside], return_inverse=True)[1]
    overlap = np.zeros((len(opened), len(opened)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [low, low + MATRIX_COLUMNS])
        matrix = np.zeros((len(opened), int(column[b - 1]) - low + 1), np.float32)
        matrix[row[a:b], column[a:b] - low] = 1
        overlap += matrix @ matrix.T
    n = size[opened]
    linked = 100 * overlap.astype(np.float64) >= percent * (n[:, None] + n[None, :] - overlap.astype(np.float64))
    block = group["block"].to_numpy()[opened]
    if len(set(block.tolist())) > 1:
        linked &= block[:, None] != block[None, :]
    label = spanning_links(linked)
    own = identity[opened]
    moved = label != np.arange(len(label))
    return pd.DataFrame({"a": own[moved], "b": own[label[moved]]})


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs``: doc_id, text_hash (xxhash64), n_shingles (distinct shingles of
    ``width`` words), component_id (the smallest doc_id that links lead to, its own
    included). Documents without words are linked with nothing; equal sets are linked;
    a row without doc_id keeps a null component_id and links nothing. Rows that repeat a
    doc_id count as documents with that same id. Only doc_id and text are read.
    """
    schema = "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>, sketch binary"
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    described = stored(source.mapInArrow(partial(describe_sets, width=width), schema), "shingle-sets")
    sets = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "distinct-sets")

    keyed = sets.select(F.explode("bands").alias("key"), "set_id", "sketch")
    near = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link_to_leaders, "a long, b long")
    groups = connected_components(near).toDF("set_id", "grp")

    members = groups.join(sets.select("set_id", "doc_id", "n_shingles"), "set_id")
    sizes = groups.join(sets.select("set_id", "n_shingles"), "set_id").groupBy("grp").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    placed = members.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "grp", "set_id", "doc_id", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    exact = join_small(source, stored(meets, "group-members"), "doc_id", limit=BROADCAST_MEMBERS).groupBy("grp", "i", "j").applyInPandas(
        partial(open_group, width=width, percent=percent), "a long, b long")
    linked = connected_components(exact).toDF("set_id", "root")

    named = linked.join(sets.select("set_id", "doc_id"), "set_id")
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = sets.select("set_id", "doc_id").join(linked, "set_id", "left").join(lowest, "root", "left").select(
        "set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return described.join(labels, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .otherwise(F.col("doc_id")).alias("component_id"))
