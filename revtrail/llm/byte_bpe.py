"""Byte-level BPE encoding and decoding with a rank queue over whole batches.

All pieces that the split pattern yields from a batch are encoded together. Their bytes
lie in one linked list; every adjacent pair that can merge waits in the bucket of its
merge rank. A bitmap of three levels tells the lowest filled bucket by find-first-set.
Taking the lowest rank of all pieces first keeps each piece's own merge order, and one
bucket is merged at once. Entries whose pair has changed meanwhile are skipped. The work
grows with the bytes, however long a single piece is.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = 1 << 30
BATCH_CHARS = 4_000_000


class RankQueue:
    """Buckets of list positions by rank, with the lowest filled rank at hand."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.top, self.middle, self.low = 0, {}, {}

    def put(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for rank, part in zip(ranks[np.concatenate([[0], cuts])].tolist() if len(ranks) else [], np.split(positions, cuts)):
            if rank in self.buckets:
                self.buckets[rank].append(part)
                continue
            self.buckets[rank] = [part]
            self.low[rank >> 6] = self.low.get(rank >> 6, 0) | 1 << (rank & 63)
            self.middle[rank >> 12] = self.middle.get(rank >> 12, 0) | 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)

    def take(self) -> tuple[int, np.ndarray]:
        first = lambda bits: (bits & -bits).bit_length() - 1
        a = first(self.top)
        b = a << 6 | first(self.middle[a])
        rank = b << 6 | first(self.low[b])
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        parts = self.buckets.pop(rank)
        return rank, parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


class Vocabulary:
    """Ranks of byte strings, and for each pair of tokens the rank of the two in one."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = []
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, rank))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs, self.pair_ranks = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
        self.pairs = np.append(self.pairs, np.int64(1 << 62))
        self.pair_ranks = np.append(self.pair_ranks, NO_RANK)

    @classmethod
    def restored(cls, parts: dict) -> Vocabulary:
        """From the attributes of another one, which is how workers receive it."""
        made = cls.__new__(cls)
        made.__dict__ = parts
        return made

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NO_RANK)


def merge_all(vocabulary: Vocabulary, pieces: list[bytes], one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and where each piece's ids begin (and the end).

    With ``one_by_one`` only the first waiting pair of each piece is merged at a time.
    Otherwise all pairs of one rank are; a piece in which such a merge makes a pair of a
    lower rank, which would have come between them, is encoded again one by one.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    piece = np.repeat(np.arange(len(pieces)), sizes)
    token = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    n = len(token)
    after = np.arange(1, n + 2)
    before = np.arange(-1, n)
    waits = np.full(n + 1, NO_RANK)  # the rank under which a position waits
    alive = np.ones(n, bool)
    queue = RankQueue()
    again = np.zeros(len(pieces), bool)

    def enter(at: np.ndarray, above: int) -> None:
        """Queue the pairs that begin at the positions ``at``."""
        to = after[at]
        inside = to < n
        inside[inside] = piece[to[inside]] == piece[at[inside]]
        rank = np.full(len(at), NO_RANK)
        rank[inside] = vocabulary.rank_of(token[at[inside]], token[to[inside]])
        waits[at] = rank
        fits = rank < NO_RANK
        if not one_by_one:
            again[piece[at[rank < above]]] = True
        queue.put(rank[fits], at[fits])

    enter(np.arange(n), -1)
    while queue.top:
        rank, at = queue.take()
        at = at[(waits[at] == rank) & alive[at]]
        if one_by_one and len(at):
            first = np.concatenate([[True], piece[at[1:]] != piece[at[:-1]]])
            rest = at[~first]
            queue.put(np.full(len(rest), rank), rest)
            at = at[first]
        elif len(at) > 1:
            # in a run of overlapping pairs, every other one merges, from the left
            chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        token[at] = rank
        alive[gone] = False
        after[at] = after[gone]
        before[after[at]] = at
        left = before[at]
        left = left[left >= 0]
        enter(np.unique(np.concatenate([at, left[piece[left] == piece[after[left]]] if len(left) else left])), rank)
    ids, kept = token[alive], piece[alive]
    begins = np.searchsorted(kept, np.arange(len(pieces) + 1))
    if again.any():
        redo = np.flatnonzero(again)
        other, marks = merge_all(vocabulary, [pieces[k] for k in redo], one_by_one=True)
        parts = np.split(ids, begins[1:-1])
        for k, x in zip(redo, np.split(other, marks[1:-1])):
            parts[k] = x
        begins = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        ids = np.concatenate(parts)
    return ids, begins


def encode_texts(vocabulary: Vocabulary, pattern, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids begin (and the end)."""
    number: dict[str, int] = {}
    found, counts = [], []
    for text in texts:
        pieces = pattern.findall(text)
        counts.append(len(pieces))
        found.append(np.fromiter((number.setdefault(x, len(number)) for x in pieces), np.int64, len(pieces)))
    if not number:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    ids, begins = merge_all(vocabulary, [x.encode() for x in number])
    piece = np.concatenate(found)
    sizes = (begins[1:] - begins[:-1])[piece]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    taken = np.arange(ends[-1]) + np.repeat(begins[:-1][piece] - ends[:-1], sizes)
    return ids[taken], ends[np.concatenate([[0], np.cumsum(counts)])]


def _text_groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_batches(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """(text, doc_id, source, lang) -> the last three and the number of ids."""
    import regex

    vocabulary, pattern = Vocabulary.restored(vocabulary.value), regex.compile(SPLIT_PATTERN)
    for batch in batches:
        counts = [np.diff(encode_texts(vocabulary, pattern, texts)[1]) for texts in _text_groups([x or "" for x in batch.column(0).to_pylist()])]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]))], ["doc_id", "source", "lang", "n_tokens"])


def encode_batches(batches: Iterator[pa.RecordBatch], vocabulary, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> doc_id, number of ids, and either the ids or digests of the ids
    and of the text decoded from them."""
    import regex

    vocabulary, pattern = Vocabulary.restored(vocabulary.value), regex.compile(SPLIT_PATTERN)
    for batch in batches:
        at = 0
        for texts in _text_groups([x or "" for x in batch.column(1).to_pylist()]):
            ids, marks = encode_texts(vocabulary, pattern, texts)
            columns = [batch.column(0).slice(at, len(texts)), pa.array(np.diff(marks))]
            at += len(texts)
            if keep_ids:
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(marks.astype(np.int32)), pa.array(ids.astype(np.int32)))], ["doc_id", "n_tokens", "ids"])
                continue
            packed = ids.astype("<u4")
            spans = list(zip(marks[:-1].tolist(), marks[1:].tolist()))
            coded = [hashlib.sha256(packed[a:b]).hexdigest() for a, b in spans]
            decoded = [hashlib.sha256(decode(vocabulary, packed[a:b])).hexdigest() for a, b in spans]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(coded), pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(vocabulary.tokens.__getitem__, ids.tolist()))


def decode_batches(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary.restored(vocabulary.value)
    for batch in batches:
        texts = [decode(vocabulary, np.array(ids or [], np.int64)).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])


def _shared(df: DataFrame, path: str):
    """The vocabulary on every worker; its size is that of the rank file, a few MB."""
    return df.sparkSession.sparkContext.broadcast(vars(Vocabulary(path)))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens and ids (array<int>) of every row's whole text.

    ``ranks_path`` names a file of base64 tokens with their ranks. A null or empty text
    has no ids; repeated rows are encoded alike; only doc_id and text are read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(encode_batches, vocabulary=_shared(docs, ranks_path), keep_ids=True), "doc_id long, n_tokens long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and text from doc_id and ids; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(decode_batches, vocabulary=_shared(encoded, ranks_path)), "doc_id long, text string")


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit numbers)
    and decoded_sha256 (of the bytes decoded from them), without keeping the ids."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(encode_batches, vocabulary=_shared(docs, ranks_path), keep_ids=False),
                           "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_counts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, source, lang and n_tokens of every row's whole text."""
    rows = docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"))
    return rows.mapInArrow(partial(count_batches, vocabulary=_shared(docs, ranks_path)), "doc_id long, source string, lang string, n_tokens long")
