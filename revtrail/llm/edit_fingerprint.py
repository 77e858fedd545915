"""Fingerprints of texts whose agreement follows their edit distance.

A text is walked through character by character: at each step its current character is
written down, and a random bit that all texts share for that step and character decides
whether to move on. Two texts that differ by a few edits fall into step again soon after
each one, so edit distance becomes Hamming distance between the written characters
(Chakraborty, Goldenberg and Koucky, 2016). The fingerprint keeps a fixed sample of the
steps: the same number from each doubling of the walk, so texts of any length compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from revtrail.llm.components import connected_components
from revtrail.llm.ordering import range_bounds
from revtrail.llm.storage import stored

SAMPLES = 64  # steps kept of each doubling
PERIOD = 8191  # the shared random bits repeat after so many steps
CHANCE = 0.13  # agreement of characters of unrelated texts
CHUNK_CHARS = 4_000_000
BANDS, BAND_SLOTS = 16, 8  # samples of a fingerprint by which texts meet, and their size
WALKS = 3  # after an edit, one walk in ten does not fall into step again; others then do
NO_ID = -(1 << 63)  # stands for a missing doc_id while sorting


def _bits(number: int = 0) -> np.ndarray:
    """The random bits of a walk; other numbers give independent walks."""
    bits = np.random.default_rng(20160 + number).integers(0, 2, (PERIOD, 256)).astype(np.int64)
    bits[:, 0] = 0  # the end mark holds the walk
    return bits


def sampled_steps(octaves: int) -> np.ndarray:
    """The steps of the fingerprint: the first 64, then 64 of each doubling."""
    rng = np.random.default_rng(64)
    return np.concatenate([np.arange(SAMPLES)] + [
        np.sort(rng.choice(SAMPLES << k, SAMPLES, replace=False)) + (SAMPLES << k) for k in range(octaves - 1)])


def octaves_of(chars: int) -> int:
    """Doublings that a walk through so many characters takes part in; most end earlier."""
    return max(0, (-(-3 * chars // SAMPLES) - 1).bit_length()) + 1 if chars else 1


def walk(texts: list[str], bits: np.ndarray) -> np.ndarray:
    """One row of sampled characters (1 to 15, 0 after the end) for each text.

    How far a text is walked depends on its own length alone, not on the texts beside it.
    """
    own = np.array([octaves_of(len(x)) for x in texts], int)
    steps = sampled_steps(int(own.max(initial=1)))
    found = np.zeros((len(texts), len(steps)), np.uint8)
    code = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    symbol = np.where(code > 0, (code * np.uint32(2654435761) >> np.uint32(20)) % 255 + 1, 0).astype(np.uint8)
    ends = np.cumsum([len(x) + 1 for x in texts]) - 1
    symbol[np.flatnonzero(code == 0)] = 1  # a NUL within a text is a character
    symbol[ends] = 0
    at = ends - [len(x) for x in texts]
    lane = np.arange(len(texts))
    slots = dict(zip(steps.tolist(), range(len(steps))))
    for step in range(int(steps[-1]) + 1):
        char = symbol.take(at)
        if step in slots:
            found[lane, slots[step]] = np.where(char, char % 15 + 1, 0)
        at += bits[step % PERIOD].take(char)
        if step % 256 == 255:
            going = char > 0
            if not going.all():
                at, lane = at[going], lane[going]
                if not len(lane):
                    break
    found[np.arange(len(steps)) >= SAMPLES * own[:, None]] = 0
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """0 (unrelated) to 1 (equal) for rows of sampled characters; two empty texts are equal."""
    width = np.repeat([1.0] + [2.0 ** k for k in range(a.shape[1] // SAMPLES - 1)], SAMPLES)
    either = ((a > 0) | (b > 0)) @ width
    same = ((a == b) & (a > 0)) @ width
    share = np.where(either > 0, same / np.maximum(either, 1), 1.0)
    return np.clip((share - CHANCE) / (1 - CHANCE), 0, 1)


def as_text(row: np.ndarray) -> str:
    """Hexadecimal digits of the sampled characters, without the part after the end."""
    return row.tobytes().hex()[1::2].rstrip("0")


def band_keys(row: np.ndarray, octaves: int) -> list[int]:
    """Hashes of small samples of a fingerprint's characters.

    Samples come from the last doublings, which hold most of the text. A text whose near
    copy may have one doubling more or less has keys for both.
    """
    keys = []
    for level in {octaves, max(1, octaves - 1)}:
        slots = np.arange(max(0, level - 3) * SAMPLES, max(1, level - 1) * SAMPLES)
        rng = np.random.default_rng(level)
        for band in range(BANDS):
            picked = row[rng.choice(slots, BAND_SLOTS, replace=False)]
            if picked.any():
                digest = hashlib.blake2b(bytes([level, band]) + picked.tobytes(), digest_size=8)
                keys.append(int.from_bytes(digest.digest(), "little", signed=True))
    return keys


def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """item and text in; item, walk, fingerprint and band keys out, for each walk."""
    walks = [_bits(number) for number in range(WALKS)]
    for batch in batches:
        texts, low = batch.column("text").to_pylist(), 0
        while low < len(texts):
            high, size = low, 0
            while high < len(texts) and (high == low or size + len(texts[high]) <= CHUNK_CHARS):
                size += len(texts[high])
                high += 1
            for number, bits in enumerate(walks):
                found = walk(texts[low:high], bits)
                yield pa.RecordBatch.from_pydict({
                    "item": batch.column("item").slice(low, high - low), "walk": pa.array([number] * (high - low), pa.int32()),
                    "fingerprint": pa.array(map(as_text, found), pa.string()),
                    "keys": pa.array([band_keys(row, octaves_of(len(x))) for row, x in zip(found, texts[low:high])], pa.list_(pa.int64()))})
            low = high


def read_marks(fingerprints: pd.Series) -> np.ndarray:
    """Fingerprints back as rows of sampled characters."""
    width = -(-max(map(len, fingerprints), default=1) // SAMPLES) * SAMPLES or SAMPLES
    return np.array([[int(c, 16) for c in x.ljust(width, "0")] for x in fingerprints], np.uint8).reshape(len(fingerprints), width)


def similar_texts(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Classes of texts that differ by few edits: doc_id and class_id, the smallest doc_id of
    its class, for every row with a doc_id.

    Every text takes three independent walks. Texts meet if a small sample of their
    fingerprints agrees, and are linked if the whole fingerprints of a walk are alike by
    ``least`` or more, which stands for edits in up to about a twentieth of the characters.
    Each is held against the first text of its sample only; others of a class are reached
    through it. Equal texts are one text from the start. Empty and null texts form a class.
    Rows that share a doc_id may be in different classes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("item"), text.alias("text"))
    marked = stored(rows.select("item", "text").dropDuplicates(["item"]).mapInArrow(banded, "item long, walk int, fingerprint string, keys array<long>"), "banded")
    keyed = marked.select("item", "walk", F.explode("keys").alias("key"))
    firsts = keyed.groupBy("walk", "key").agg(F.min("item").alias("low"), F.count("*").alias("n")).where("n > 1")
    pairs = keyed.join(firsts, ["walk", "key"]).where("item != low").select("item", "low", "walk").distinct()

    @F.pandas_udf(DoubleType())
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        marks = read_marks(pd.concat([a, b]))
        return pd.Series(likeness(marks[:len(a)], marks[len(a):]))

    marks = marked.select("item", "walk", "fingerprint")
    both = pairs.join(marks, ["item", "walk"]).join(marks.toDF("low", "walk", "other"), ["low", "walk"])
    links = both.where(alike("fingerprint", "other") >= least).select(F.col("item").alias("a"), F.col("low").alias("b"))
    classes = connected_components(links).toDF("item", "class")
    placed = stored(rows.select("doc_id", "item").join(classes, "item", "left").select("doc_id", F.coalesce("class", "item").alias("class")), "placed-texts")
    return placed.join(placed.groupBy("class").agg(F.min("doc_id").alias("class_id")), "class").select("doc_id", "class_id")


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, copied, doc_id, text) sorted by these -> the result for every row that
    is no copy. The row after each is the next document."""
    bits, rows, size = _bits(), [], 0

    def results(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[3] for r in rows]
        own = [k for k in range(len(rows) - 1) if rows[k][0] == rows[k + 1][0] and not rows[k][1]]
        edited = []
        for k in own:
            half = len(texts[k]) // 2
            edited.append(texts[k][:len(texts[k]) - half] + texts[k + 1][:half])
        found = walk(texts + edited, bits)
        plain, changed = found[own], found[len(texts):]
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([rows[k][2] for k in own], pa.int64()), "n_chars": pa.array([len(texts[k]) for k in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            "fingerprint": pa.array(map(as_text, plain), pa.string()), "edited_fingerprint": pa.array(map(as_text, changed), pa.string()),
            "near_edited": likeness(plain, changed), "near_next": likeness(plain, found[[k + 1 for k in own]])})

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append((row[0], row[1], row[2], row[3] or ""))
            size += len(rows[-1][3])
            if size >= CHUNK_CHARS and len(rows) > 1:
                yield results(rows)
                rows, size = rows[-1:], len(rows[-1][3])
    if len(rows) > 1:
        yield results(rows)


def receiving_parts(ids: Iterator[pd.Series], bounds: list[int], heads: dict[int, tuple[int, int]]) -> Iterator[pd.Series]:
    """The ranges that a row is sent to: its own, and as a copy the one before if it
    begins its own. ``heads`` has the first id of each range and the range before."""
    for series in ids:
        parts = np.searchsorted(bounds, series.to_numpy(np.int64), "right").tolist()
        yield pd.Series([[p, heads[p][1]] if heads[p][0] == i else [p] for i, p in zip(series.tolist(), parts)])


def fingerprints(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every text, and compare it with an edited text and the next document.

    The edited text is the document with its second half replaced by as many characters
    from the start of the next document, by ascending doc_id (the last is followed by the
    first). Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (0 to 1). A null text counts as empty; two empty texts are
    equal. Rows that share a doc_id are ordered by text; those without one come first.
    Texts go to tasks in ranges of doc_id, and only the first of each range goes to two.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = range_bounds(rows, "doc_id", parts)

    @F.pandas_udf("long")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), "right"))

    first = [tuple(r) for r in rows.select("doc_id").groupBy(part_of("doc_id").alias("part")).agg(F.min("doc_id")).orderBy("part").collect()]
    heads = {part: (head, first[k - 1][0]) for k, (part, head) in enumerate(first)}

    @F.pandas_udf("array<long>")
    def receivers(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from receiving_parts(ids, bounds, heads)

    sent = rows.withColumn("parts", receivers("doc_id")).select(F.posexplode("parts").alias("copied", "part"), "doc_id", "text")
    sent = sent.select("part", "copied", "doc_id", "text").repartition(max(1, len(heads)), "part").sortWithinPartitions("part", "copied", "doc_id", "text")
    found = sent.mapInArrow(compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
