"""Draw the documents that look most like a target text, by importance resampling.

Features (runs of words) fall into buckets by their CRC-32. How much more often a bucket
occurs in the target texts than in the documents is its gain, and a document's weight is
the sum of its features' gains. Random (Gumbel) noise on the weights and a top share of the
sums make a draw without replacement in proportion to the documents' importance.

CRCs are taken of many features at once: the distinct ones of a batch are grouped by length
into byte matrices, and one column after the other updates the CRCs of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.llm.ordering import in_order
from revtrail.llm.storage import stored
from revtrail.llm.text_arrays import find_words, text_slices

BUCKETS = 10_000
# Words are runs of digits, letters and all characters beyond ASCII; A-Z are lower-cased.
WORD_BYTES = np.full(256, 32, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTES[_low:_high + 1] = np.arange(_low, _high + 1)
WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


def crc_steps() -> np.ndarray:
    """What each value of a byte does to a CRC-32 (reflected polynomial EDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


def crc_buckets(features: pa.Array, buckets: int) -> np.ndarray:
    """The bucket of every value of a binary array: its CRC-32 modulo ``buckets``."""
    steps = crc_steps()
    offsets = np.frombuffer(features.buffers()[1], np.int64)[features.offset:features.offset + len(features) + 1]
    data = np.frombuffer(features.buffers()[2] or b"", np.uint8)
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    found = np.zeros(len(features), np.int32)
    for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if len(rows):
            matrix = data[offsets[rows] + np.arange(sizes[rows[0]])[:, None]]  # one row for each byte position
            crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
            for column in matrix:
                crc = steps[(crc ^ column) & 0xFF] ^ crc >> 8
            found[rows] = (crc ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets)
    return found


def run_buckets(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to ``longest`` words, sorted by row, and words per row."""
    data = WORD_BYTES[data]
    starts, ends, row = find_words(data, offsets)
    words = np.bincount(row, minlength=len(offsets) - 1)
    # the words again, each after one space
    sizes = ends - starts + 1
    ends = np.cumsum(sizes)
    text = data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - 1 - (ends - sizes), sizes)] if len(starts) else data[:0]
    text[ends - sizes] = 32
    rows, found = [], []
    for length in range(1, longest + 1):
        first = np.flatnonzero(row[:len(row) - length + 1] == row[length - 1:]) if len(row) >= length else np.zeros(0, int)
        low, size = (ends - sizes)[first] + 1, ends[first + length - 1] - (ends - sizes)[first] - 1
        stops = np.cumsum(size)
        runs = text[np.arange(stops[-1]) + np.repeat(low - (stops - size), size)] if len(first) else text[:0]
        runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(np.concatenate([[0], stops]).astype(np.int64)), pa.py_buffer(runs)])
        distinct = runs.dictionary_encode()
        found.append(crc_buckets(distinct.dictionary, buckets)[distinct.indices.to_numpy()])
        rows.append(row[first])
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.argsort(rows, kind="stable") if longest > 1 else slice(None)
    return rows[order], found[order], words


def bucket_lists(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """doc_id, words and the buckets of all features, four bytes each."""
    for batch in batches:
        for low, data, offsets in text_slices(batch.column("text")):
            rows, found, words = run_buckets(data, offsets, longest, buckets)
            ends = 4 * np.cumsum(np.bincount(rows, minlength=len(words)))
            lists = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(words), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(found.astype("<i4"))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, len(words)), pa.array(words), lists.cast(pa.binary())], ["doc_id", "words", "buckets"])


def bucket_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for value in batch.column("buckets"):
            total += np.bincount(np.frombuffer(value.as_buffer(), "<i4"), minlength=buckets)
    there = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(total[there])], ["bucket", "n"])


def sums_of_gains(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [np.frombuffer(value.as_buffer(), "<i4") for value in batch.column("buckets")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("words"), pa.array([len(x) for x in lists], pa.int64()), pa.array([int(gains[x].sum()) for x in lists], pa.int64())],
            ["doc_id", "words", "n_features", "weight"])


def noise(seed: int, doc_id: Column) -> Column:
    """Gumbel noise in thousandths, fixed for a seed and a doc_id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (all long).

    ``docs`` has doc_id and text, ``target`` has text. Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred with the highest scores are drawn and
    ranked from 1; ties go to the smaller doc_id, and rows that share a doc_id are drawn
    each for itself. Others have no rank. A null or empty text has no features and weight 0.
    Without target texts all buckets count as equally frequent there.
    """
    schema = "doc_id long, words long, buckets binary"
    lists = partial(bucket_lists, longest=longest, buckets=buckets)
    features = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lists, schema), "features")
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), "text").mapInArrow(lists, schema)

    def counts(rows: DataFrame) -> list[int]:
        found = rows.select("buckets").mapInArrow(partial(bucket_counts, buckets=buckets), "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
        found = dict(map(tuple, found.collect()))  # one row for each bucket
        return [found.get(b, 0) for b in range(buckets)]

    here, there = counts(features), counts(wanted)
    all_here, all_there = sum(here) + buckets, sum(there) + buckets
    gains = np.array([math.floor(1000 * math.log((t + 1) * all_here / ((s + 1) * all_there))) for s, t in zip(here, there)], np.int64)

    scored = (features.mapInArrow(partial(sums_of_gains, gains=gains), "doc_id long, words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise(seed, F.col("doc_id"))))
    long_enough = F.col("words") >= least_words
    placed = in_order(scored, "place", (~long_enough).cast("int"), F.desc("score"), F.asc("doc_id"), "weight", "n_features")
    drawn = percent * features.where(long_enough).count() // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
