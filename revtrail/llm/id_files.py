"""Files of token ids, packed by an adaptive range coder.

Documents lie in ascending doc_id order in blocks, and each block can be read on its own.
A file is a Parquet table with one row per block: part and block (its place in the
order), n_ids, and data. The data of a block:

    4 bytes   b"IDS1"
    5 x u32   documents, ids, lanes, bytes of the deflated head, crc32 of all that follows
    head      doc_id (i64) and number of ids (u32) of each document, deflated
    rest      32-bit word counts of the lanes, then their 16-bit words

The ids of a block are cut into lanes of equal length that are coded side by side, so one
numpy step codes an id of every lane; all lanes share what they learn. Two guesses are
made for each id: what last followed the two ids before it (order 2), and what last
followed the one before (order 1). How often guesses of such standing were right, taken
together, gives the probabilities of either and of neither; an id that is neither is
coded by the order-0 counts of its high bits and of its low bits given these. All of it
starts anew with each block, and uses whole numbers only, so any machine can read it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.llm.ordering import range_bounds
from revtrail.llm.storage import new_folder
from revtrail.session import join_small

MAGIC = b"IDS1"
BLOCK_IDS = 1 << 20
MOST_LANES = 4096
CONTEXT_BITS = 20
MOST_WORDS = 500_000  # known words are forgotten beyond this
SCALE = 16  # probabilities are whole multiples of 2 ** -16
TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
WORD = np.uint64(16)


def shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes, per row, of ranges that split 2 ** SCALE by ``counts``, none empty."""
    width = counts.shape[-1]
    total = np.cumsum(counts + 1, axis=-1)
    ends = total * ((1 << SCALE) - width) // total[..., -1:] + np.arange(1, width + 1)
    starts = np.concatenate([np.zeros_like(ends[..., :1]), ends[..., :-1]], axis=-1)
    return starts, ends - starts


class RangeCoder:
    """A carry-free range coder for each lane; ``words`` is given when decoding."""

    def __init__(self, lanes: int, words: np.ndarray | None = None, at: np.ndarray | None = None) -> None:
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, np.iinfo(np.uint64).max, np.uint64)
        self.out: list[tuple[np.ndarray, np.ndarray]] = []
        self.words, self.at, self.code = words, at, np.zeros(lanes, np.uint64)
        if words is not None:
            for _ in range(4):
                self._shift_in(np.arange(lanes))

    def _shift_in(self, lanes: np.ndarray) -> None:
        self.code[lanes] = self.code[lanes] << WORD | self.words[self.at[lanes]]
        self.at[lanes] += 1

    def target(self, lanes) -> np.ndarray:
        """Where in 0 .. 2 ** SCALE - 1 the next symbol's range lies."""
        found = (self.code[lanes] - self.low[lanes]) // (self.range[lanes] >> np.uint64(SCALE))
        return np.minimum(found, np.uint64((1 << SCALE) - 1)).astype(np.int64)

    def step(self, lanes, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow the ranges of ``lanes`` (a slice or numbers) to the symbols coded."""
        unit = self.range[lanes] >> np.uint64(SCALE)
        low = self.low[lanes] + unit * start.astype(np.uint64)
        span = unit * size.astype(np.uint64)
        self.low[lanes], self.range[lanes] = low, span
        ready = np.flatnonzero((low ^ (low + span) < TOP) | (span < BOTTOM))
        if not len(ready):
            return
        who = ready if isinstance(lanes, slice) else lanes[ready]
        low, span = low[ready], span[ready]
        while len(who):
            same = low ^ (low + span) < TOP
            span = np.where(same, span, (~low + np.uint64(1)) & (BOTTOM - np.uint64(1)))
            if self.words is None:
                self.out.append((who, (low >> np.uint64(48)).astype("<u2")))
            else:
                self._shift_in(who)
            low, span = low << WORD, span << WORD
            self.low[who], self.range[who] = low, span
            more = (low ^ (low + span) < TOP) | (span < BOTTOM)
            who, low, span = who[more], low[more], span[more]

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of words of each lane, and all words, lane by lane."""
        lanes = np.arange(len(self.low))
        for k in (48, 32, 16, 0):
            self.out.append((lanes, (self.low >> np.uint64(k) & np.uint64(0xFFFF)).astype("<u2")))
        who, words = (np.concatenate(x) for x in zip(*self.out))
        return np.bincount(who, minlength=len(lanes)), words[np.argsort(who, kind="stable")]


class Guesses:
    """The shared model: guesses with their standing, outcomes, and order-0 counts."""

    def __init__(self, lanes: int, most: int) -> None:
        self.high = (most >> 8) + 1
        self.second, self.standing2 = np.zeros(1 << CONTEXT_BITS, np.int64), np.zeros(1 << CONTEXT_BITS, np.int64)
        self.first, self.standing1 = np.zeros(most + 1, np.int64), np.zeros(most + 1, np.int64)
        self.outcomes = np.zeros((512, 3), np.int64)
        self.counts = np.zeros(self.high << 8, np.int64)
        self.before, self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.seen, self.steps = [], 0
        self.refresh()

    def refresh(self) -> None:
        if self.seen:
            state, ids = (np.concatenate(x) for x in zip(*self.seen))
            self.outcomes += np.bincount(state, minlength=1536).reshape(512, 3)
            self.counts += np.bincount(ids[state % 3 == 2], minlength=len(self.counts))
            self.seen = []
        self.start, self.size = (x.ravel() for x in shares(self.outcomes))
        by_high = self.counts.reshape(self.high, 256)
        self.high_start, self.high_size = shares(by_high.sum(1))
        self.low_start, self.low_size = (x.ravel() for x in shares(by_high * 16))
        self.low_order = self.low_start + (np.arange(len(self.low_start)) >> 8 << SCALE)

    def guess(self, lanes: int) -> None:
        before, last = self.before[:lanes], self.last[:lanes]
        self.place = (before * 0x9E3779B1 + last * 0x85EBCA77 & 0xFFFFFFFF) >> 32 - CONTEXT_BITS
        self.a, self.b = self.second[self.place], self.first[last]
        self.s2, self.s1 = self.standing2[self.place], self.standing1[last]
        self.state = ((self.s2 << 4 | self.s1) << 1 | (self.a == self.b)) * 3

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        lanes = len(ids)
        last = self.last[:lanes].copy()
        for table, standing, at, guess, s in ((self.second, self.standing2, self.place, self.a, self.s2), (self.first, self.standing1, last, self.b, self.s1)):
            right = guess == ids
            table[at] = np.where(right | (s < 2), ids, guess)
            standing[at] = np.where(right, np.minimum(s + 1, 15), s >> 1)
        self.before[:lanes], self.last[:lanes] = last, ids
        self.seen.append((self.state + outcome, ids))
        self.steps += 1
        if self.steps % 16 == 0 or self.steps & self.steps - 1 == 0:
            self.refresh()


def pack(ids: np.ndarray) -> tuple[int, bytes]:
    """Number of lanes, and their coded words, for the ids of a block."""
    lanes = int(min(MOST_LANES, max(1, len(ids) >> 8)))
    steps = -(-len(ids) // lanes)
    coder, model = RangeCoder(lanes), Guesses(lanes, 0xFFFF if not len(ids) or ids.max() < 1 << 16 else int(ids.max()))
    for step in range(steps):
        own = ids[step * lanes:(step + 1) * lanes]  # neighbours in a lane are ``lanes`` ids apart in ``ids``
        model.guess(len(own))
        outcome = np.where(own == model.a, 0, np.where(own == model.b, 1, 2))
        state = model.state + outcome
        coder.step(slice(0, len(own)), model.start[state], model.size[state])
        plain = np.flatnonzero(outcome == 2)
        if len(plain):
            value = own[plain]
            coder.step(plain, model.high_start[value >> 8], model.high_size[value >> 8])
            coder.step(plain, model.low_start[value], model.low_size[value])
        model.learn(own, outcome)
    counts, words = coder.finish()
    return lanes, counts.astype("<u4").tobytes() + words.tobytes()


def unpack(data: bytes, lanes: int, n: int, most: int) -> np.ndarray:
    """The ids that ``pack`` has coded."""
    counts = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(data, "<u2", offset=4 * lanes).astype(np.uint64), np.zeros(8, np.uint64)])
    coder, model = RangeCoder(lanes, words, np.cumsum(counts) - counts), Guesses(lanes, most)
    ids = np.zeros(n, np.int64)
    for low in range(0, n, lanes):
        here = min(lanes, n - low)
        model.guess(here)
        every = slice(0, here)
        target = coder.target(every)
        outcome = (target >= model.start[model.state + 1]).astype(np.int64) + (target >= model.start[model.state + 2])
        state = model.state + outcome
        coder.step(every, model.start[state], model.size[state])
        own = np.where(outcome == 0, model.a, model.b)
        plain = np.flatnonzero(outcome == 2)
        if len(plain):
            high = np.searchsorted(model.high_start, coder.target(plain), "right") - 1
            coder.step(plain, model.high_start[high], model.high_size[high])
            value = np.searchsorted(model.low_order, coder.target(plain) + (high << SCALE), "right") - 1
            coder.step(plain, model.low_start[value], model.low_size[value])
            own[plain] = value
        ids[low:low + here] = own
        model.learn(own, outcome)
    return ids


def lanes_order(n: int, lanes: int) -> np.ndarray:
    """Where each id of a text run goes, so that a lane holds ids that follow each other."""
    steps = -(-n // lanes)
    full = n - (steps - 1) * lanes  # lanes with an id in the last step
    length = np.where(np.arange(lanes) < full, steps, steps - 1)
    begin = np.cumsum(length) - length
    return (np.arange(n) - np.repeat(begin, length)) * lanes + np.repeat(np.arange(lanes), length)


def write_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    head = zlib.compress(doc_ids.astype("<i8").tobytes() + counts.astype("<u4").tobytes(), 1)
    lanes = int(min(MOST_LANES, max(1, len(ids) >> 8)))
    dealt = np.zeros(len(ids), np.int64)
    dealt[lanes_order(len(ids), lanes)] = ids
    lanes, packed = pack(dealt)
    rest = struct.pack("<I", int(max(0xFFFF, ids.max(initial=0)))) + head + packed
    return MAGIC + struct.pack("<5I", len(doc_ids), len(ids), lanes, len(head), zlib.crc32(rest)) + rest


def read_block(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers of ids, and ids; raises ValueError on damaged data."""
    docs, n, lanes, head, check = struct.unpack_from("<5I", data, 4)
    rest = data[24:]
    if data[:4] != MAGIC or zlib.crc32(rest) != check:
        raise ValueError("damaged block of token ids")
    known = zlib.decompress(rest[4:4 + head])
    ids = unpack(rest[4 + head:], lanes, n, struct.unpack_from("<I", rest)[0])[lanes_order(n, lanes)]
    return np.frombuffer(known, "<i8", docs), np.frombuffer(known, "<u4", docs, 8 * docs).astype(np.int64), ids


class WordIds:
    """Token ids of whole texts, put together from those of their words.

    White space parts tokens, so each distinct stretch between blanks is encoded once and
    its ids are copied from then on.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        # letters that no normalisation changes, as the model spells them
        letters = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
        self.spelling = {ord(x): tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in letters}
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str], plain: np.ndarray) -> None:
        """Encode new words; ``plain`` marks those that consist of the letters above, which
        go straight to the model."""
        model, spelling = self.tokenizer.model, self.spelling
        found = [[t.id for t in model.tokenize(w.translate(spelling))] if easy else None for w, easy in zip(words, plain.tolist())]
        others = np.flatnonzero(~plain).tolist()
        for low in range(0, len(others), 10_000):
            some = others[low:low + 10_000]
            for k, x in zip(some, self.tokenizer.encode_batch_fast([words[k] for k in some], add_special_tokens=False)):
                found[k] = x.ids
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int64)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        # the tokenizer ignores case and parts a word from the point or comma after it
        plain = pc.ascii_lower(pc.replace_substring(texts.fill_null(""), "\n", " "))
        pieces = pc.split_pattern(pc.replace_substring_regex(plain, r"([a-z0-9])([.,])( |$)", r"\1 \2 "), " ")
        words = pieces.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.number) > MOST_WORDS:
            self.forget()
        new = np.fromiter((w not in self.number for w in distinct), bool, len(distinct))
        plain = pc.match_substring_regex(words.dictionary, "^[a-zà-öø-ÿ]+$").to_numpy(zero_copy_only=False)
        self.learn(list(compress(distinct, new)), plain[new])
        which = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        begin, size = self.ends[which], self.ends[which + 1] - self.ends[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        borders = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())])
        return np.split(ids, ends[borders[1:-1]])


def write_blocks(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Rows (part, doc_id, text) sorted by these -> part, block, n_ids, data."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    words = WordIds(Tokenizer.from_str(tokenizer_json))
    end = np.array([end_id], np.int64)
    part, block, size, held = None, 0, 0, []

    def done() -> pa.RecordBatch:
        counts = np.array([len(x) for _, x in held])
        data = write_block(np.array([d for d, _ in held], np.int64), counts, np.concatenate([x for _, x in held]))
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([int(counts.sum())]), pa.array([data], pa.binary())],
                                          ["part", "block", "n_ids", "data"])

    for batch in batches:
        for low in range(0, len(batch), 500):
            parts, names, texts = batch.slice(low, 500).columns
            for p, name, own in zip(parts.to_pylist(), names.to_pylist(), words.encode(texts)):
                if held and (p != part or size >= BLOCK_IDS):
                    yield done()
                    block, size, held = (block + 1 if p == part else 0), 0, []
                part = p
                held.append((name, np.concatenate([own, end])))
                size += len(held[-1][1])
    if held:
        yield done()


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(data, start) -> doc_id, start, n_tokens, ids_crc32."""
    for batch in batches:
        for data, start in zip(*(c.to_pylist() for c in batch.columns)):
            names, counts, ids = read_block(data)
            ends = np.cumsum(counts)
            packed = ids.astype("<u4")
            checks = [zlib.crc32(packed[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(ends - counts + start), pa.array(counts), pa.array(checks, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])


def write_ids(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to the new ``folder``.

    Documents are in ascending doc_id order, those that share one ordered by text; rows
    without doc_id are left out. A null text counts as empty and has the end id only.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bounds = range_bounds(rows, "doc_id", int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), "right"))

    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    dealt = rows.select(part_of("doc_id").alias("part"), "doc_id", "text").repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("part", "doc_id", "text")
    dealt.mapInArrow(partial(write_blocks, tokenizer_json=tokenizer, end_id=end_id), "part int, block int, n_ids long, data binary").write.parquet(folder)


def read_ids(spark, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, read back
    from the files that ``write_ids`` has written."""
    blocks = spark.read.schema("part int, block int, n_ids long, data binary").parquet(folder)
    sizes = blocks.select("part", "block", "n_ids")
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier().orderBy("part")), F.lit(0)).alias("base"))
    starts = sizes.join(parts, "part").select(
        "part", "block", (F.col("base") + F.coalesce(F.sum("n_ids").over(earlier("part").orderBy("block")), F.lit(0))).alias("start"))
    return join_small(blocks, starts, ["part", "block"], limit=1_000_000).select("data", "start").mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long")


def id_file_summary(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the ids of ``docs`` to a new shared folder and return what the files say."""
    folder = new_folder(docs, "token-ids")
    write_ids(docs, folder, tokenizer_path, end_id)
    return read_ids(docs.sparkSession, folder)
