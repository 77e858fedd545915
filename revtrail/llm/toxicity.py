"""Score texts for toxicity by their nearest labelled examples.

Words are reduced to their first letters, and the beginnings that tell toxic examples
from others are kept as terms. Examples are TF-IDF vectors over these terms in an
inverted index, cut into blocks with the largest weight of each term in each block. For a
text, blocks are opened in order of the largest cosine they could hold, until none can
beat the nearest examples found; so the neighbours are exact. They vote, the closer the
more, and they are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from revtrail.llm.storage import stored
from revtrail.llm.text_arrays import LOWER, SPACE, SpanHasher, find_words, text_slices

RESULT = ("toxicity", "toxicity_evidence")
EXAMPLES = 20_000  # labelled documents that the model is fitted on, at most
TERMS = 2_000
NEIGHBOURS = 15
BLOCK = 64
OPENED = 16  # blocks that are opened at a time
PREFIXES = (4, 5, 6)
# A term must be this unlikely (G-test statistic) to be spread over both labels alike.
LEAST_EVIDENCE = 20.0
# Votes weigh as much as this many examples at cosine 1 that vote by the overall rate.
PRIOR_WEIGHT = 0.05
TOXIC_FROM = 0.7  # scores from here on count as toxic

# ASCII letters and all bytes of other letters make up words; the rest parts them.
BLANKED = LOWER.copy()
BLANKED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def terms_of(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the beginnings of all words, repeats included."""
    plain = BLANKED[data]
    starts, ends, row = find_words(plain, offsets)
    hasher.load(plain)
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for size in PREFIXES:
        long = ends - starts >= (size if size > PREFIXES[0] else 1)
        rows.append(row[long])
        hashes.append(hasher.hashes(starts[long], np.minimum(starts[long] + size, ends[long])))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, toxic, text) -> doc_id, toxic, term, count."""
    hasher = SpanHasher()
    for batch in batches:
        for at, data, offsets in text_slices(batch.column(2)):
            row, term = terms_of(data, offsets, hasher)
            order = np.lexsort((term, row))
            row, term = row[order], term[order]
            first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])])) if len(row) else row
            where = pa.array(row[first] + at)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(where), batch.column(1).take(where), pa.array(term[first]),
                                              pa.array(np.diff(np.append(first, len(row))).astype(np.int32))], ["doc_id", "toxic", "term", "n"])


def count_terms(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many of these texts each of the sorted ``terms`` occurs."""
    hasher, total = SpanHasher(), np.zeros(len(terms), np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            row, at, _ = chosen(terms, *terms_of(data, offsets, hasher))
            total += np.bincount(at, minlength=len(terms))
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total)], ["term", "n"])


def chosen(terms: np.ndarray, row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number of the term and count, for those of ``terms`` that occur."""
    at = np.searchsorted(terms, term)
    at[at == len(terms)] = 0
    known = terms[at] == term
    pairs, count = np.unique(row[known] * len(terms) + at[known], return_counts=True)
    return pairs // len(terms), pairs % len(terms), count


def unit_weights(row: np.ndarray, at: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF, scaled so that each row's vector has length 1."""
    weight = (1 + np.log(count)) * idf[at]
    length = np.sqrt(np.bincount(row, weight ** 2, minlength=1))
    return weight / length[row]


class ExampleIndex:
    """Inverted lists by block of examples and term, with each block's largest weights.

    Examples with the same heaviest term lie side by side, so that few blocks hold large
    weights of any one term.
    """

    def __init__(self, row: np.ndarray, at: np.ndarray, weight: np.ndarray, toxic: np.ndarray, ids: np.ndarray, terms: int) -> None:
        heaviest = np.zeros(len(ids), np.int64)
        order = np.argsort(weight, kind="stable")
        heaviest[row[order]] = at[order]
        side_by_side = np.lexsort((ids, heaviest))
        number = np.argsort(side_by_side)
        row, self.toxic, self.ids, self.terms = number[row], toxic[side_by_side], ids[side_by_side], terms
        self.blocks = max(1, -(-len(ids) // BLOCK))
        order = np.lexsort((row, at, row // BLOCK))
        row, at, self.weight = row[order], at[order], weight[order]
        self.place = row % BLOCK
        cell = row // BLOCK * terms + at
        self.starts = np.searchsorted(cell, np.arange(self.blocks * terms + 1))
        self.largest = np.zeros((terms, self.blocks))
        np.maximum.at(self.largest, (at, row // BLOCK), self.weight)

    def cosines(self, blocks: np.ndarray, at: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the examples in ``blocks`` that share a term."""
        cells = blocks[:, None] * self.terms + at
        first = self.starts[cells].ravel()
        length = self.starts[cells + 1].ravel() - first
        entry = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        slot = np.repeat(np.repeat(np.arange(len(blocks)) * BLOCK, len(at)), length) + self.place[entry]
        found = np.bincount(slot, np.repeat(np.tile(weight, len(blocks)), length) * self.weight[entry])
        there = np.flatnonzero(found > 0)
        return blocks[there // BLOCK] * BLOCK + there % BLOCK, found[there]

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k nearest examples that share a term."""
        bound = weight @ self.largest[at] * (1 + 1e-9)  # so that rounding closes no block
        waiting = np.argsort(-bound, kind="stable")[:np.count_nonzero(bound > 0)]
        best, score = np.zeros(0, np.int64), np.zeros(0)
        while len(waiting):
            opened, waiting = waiting[:OPENED], waiting[OPENED:]
            more, cosine = self.cosines(opened, at, weight)
            best, score = np.concatenate([best, more]), np.concatenate([score, cosine])
            order = np.lexsort((self.ids[best], -score))[:k]
            best, score = best[order], score[order]
            if len(best) == k:
                waiting = waiting[bound[waiting] >= score[-1]]
        return best, score


def score_texts(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """(text, other columns) -> the other columns, score, and the ids of the nearest examples."""
    parts = model.value
    index = ExampleIndex(*parts["index"], len(parts["terms"])) if len(parts["terms"]) else None
    hasher = SpanHasher()
    for batch in batches:
        for begin, data, offsets in text_slices(batch.column(0)):
            rows = len(offsets) - 1
            score, evidence = np.full(rows, parts["plain_rate"]), [[] for _ in range(rows)]
            if index:
                row, at, count = chosen(parts["terms"], *terms_of(data, offsets, hasher))
                weight = unit_weights(row, at, count, parts["idf"]) if len(row) else count
                cuts = np.flatnonzero(np.diff(row)) + 1
                for r, a, w in zip(row[np.concatenate([[0], cuts])] if len(row) else [], np.split(at, cuts), np.split(weight, cuts)):
                    near, cosine = index.nearest(a, w, NEIGHBOURS)
                    vote = cosine ** 2
                    score[r] = (vote @ index.toxic[near] + PRIOR_WEIGHT * parts["rate"]) / (vote.sum() + PRIOR_WEIGHT)
                    evidence[r] = index.ids[near].tolist()
            yield pa.RecordBatch.from_arrays([*(c.slice(begin, rows) for c in batch.columns[1:]), pa.array(score), pa.array(evidence, pa.list_(pa.int64()))],
                                             [*batch.schema.names[1:], *RESULT])


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> dict:
    """Terms, their document frequencies over all of ``docs``, and the example index.

    The examples are up to EXAMPLES rows of ``labels`` for which ``usable`` holds, chosen by
    hash; everything fitted has a size that EXAMPLES and TERMS bound.
    """
    known = labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    some = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES), "toxicity-labels")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(some), "doc_id").select("doc_id", "toxic", "text")
    # rows that repeat an example are one example
    rows = texts.mapInArrow(example_terms, "doc_id long, toxic int, term long, n int")
    held = stored(rows.groupBy("doc_id", "toxic", "term").agg(F.max("n").alias("n")), "toxicity-terms")
    sizes = {r[0]: r[1] for r in some.groupBy("toxic").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    rate = n1 / max(1, n0 + n1)
    found = held.groupBy("term").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    a, n = F.col("a"), F.col("n")
    evidence = 2 * (part(a, n * rate) + part(n - a, n * (1 - rate)))
    top = (found.where((n >= 3) & (a > n * rate)).withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
           .orderBy(F.desc("evidence"), "term").limit(TERMS).select("term"))
    terms = np.sort(np.array([r[0] for r in top.collect()], np.int64))
    rows = held.join(F.broadcast(docs.sparkSession.createDataFrame([(int(t),) for t in terms], "term long")), "term").toPandas() if len(terms) else None
    model = {"terms": terms, "rate": rate, "plain_rate": rate}
    if rows is not None:
        counts = (docs.select(F.col("text").cast("string")).mapInArrow(partial(count_terms, terms=terms), "term long, n long")
                  .groupBy("term").agg(F.sum("n").alias("n")).toPandas().set_index("term")["n"].reindex(terms).to_numpy())
        model["idf"] = np.log((docs.count() + 1) / (counts + 1)) + 1
        ids, row = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
        toxic = np.zeros(len(ids))
        toxic[row] = rows["toxic"]
        at = np.searchsorted(terms, rows["term"].to_numpy())
        model["index"] = (row, at, unit_weights(row, at, rows["n"].to_numpy(), model["idf"]), toxic, ids)
        model["plain_rate"] = (n1 - toxic.sum()) / max(1, n0 + n1 - len(ids))
    return model


def score(docs: DataFrame, labels: DataFrame, usable: Column | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, toxicity (0 to 1) and toxicity_evidence (ids of
    the nearest examples).

    The examples are labels for which ``usable`` holds, or all. Only the text decides a
    score. A text without any telling term - a null or empty one
    too - gets the rate of toxic examples among those without such terms, and no evidence.
    Without usable labels every score is 0. Conflicting labels of one document count as
    toxic, null labels not at all.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, F.lit(True) if usable is None else usable))
    rows = docs.select(F.col("text").cast("string").alias("_text"), *keep)
    schema = StructType([*rows.schema.fields[1:], StructField(RESULT[0], DoubleType()), StructField(RESULT[1], ArrayType(LongType()))])
    return rows.mapInArrow(partial(score_texts, model=model), schema)
