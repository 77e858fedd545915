"""Reading one snapshot document: is it one JSON object, and what are its rows' cells.

Runs inside Arrow-batched tasks (``parse_snapshot_batches``). A document comes in pieces, is
decoded piece by piece and its rows leave in small batches, so that a task holds a few MB of
it, however large the file is; what is larger waits on disk. Cells are returned as text:
strings as they are, numbers and booleans exactly as written (``4.50`` stays ``4.50``), and
null, nested objects or nested arrays as null. An element of ``rows`` that is not an array
gives a null cell list. Half a surrogate pair is replaced by U+FFFD.
"""

from __future__ import annotations

import codecs
import io
import json
import re
import sys
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle

# Bytes that are decoded at a time, and characters of cells that are sent on at a time.
PIECE = 1 << 22
# A document up to this size is kept in memory, a larger one in a temporary file.
HELD = 1 << 24


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


# Half of a surrogate pair, written as an escape without its partner: not text in UTF-8.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _cell_text(value):
    if isinstance(value, str):
        return _LONE_SURROGATE.sub("\ufffd", value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return None


class _Reader:
    """The JSON values of a document in UTF-8, of which only the part at hand is decoded."""

    def __init__(self, data: IO[bytes], piece: int = PIECE):
        data.seek(0)
        self.data, self.piece = data, piece
        self.ended, self.text, self.at = False, "", 0
        self.decode = codecs.getincrementaldecoder("utf-8")().decode
        self.scan = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_reject_constant).scan_once

    def more(self) -> bool:
        """Decode the next piece; one that doubles what is left, since a value may be large."""
        if self.ended:
            return False
        left = self.text[self.at:]
        piece = self.data.read(max(self.piece, len(left)))
        self.ended = not piece
        self.text, self.at = left + self.decode(piece, self.ended), 0
        return True

    def next_char(self) -> str:
        """The next character that is not white space; empty at the end."""
        while True:
            while self.at < len(self.text):
                if self.text[self.at] not in " \t\n\r":
                    return self.text[self.at]
                self.at += 1
            if not self.more():
                return ""

    def skip(self, chars: str) -> str:
        """Step over the next character, which has to be one of ``chars``."""
        char = self.next_char()
        if not char or char not in chars:
            raise ValueError(f"not JSON: {char!r} in place of one of {chars!r}")
        self.at += 1
        return char

    def value(self):
        self.next_char()
        while True:
            try:
                value, end = self.scan(self.text, self.at)
                # a number may go on in the next piece, even behind "1e+"
                if end + 3 <= len(self.text) or not self.more():
                    self.at = end
                    return value
            except (ValueError, StopIteration):
                if not self.more():
                    raise ValueError("not JSON") from None

    def items(self, close: str) -> Iterator[None]:
        """Stop at every item of an object or array whose opening bracket was read."""
        if self.next_char() == close:
            self.at += 1
            return
        yield
        while self.skip("," + close) == ",":
            yield


def _elements(data: IO[bytes], piece: int) -> Iterator[tuple[int | None, object]]:
    """(position, element) of what the document's object has under ``rows``, after a start
    (None, None). The name may be repeated: its last value counts, and each has a start. A
    ValueError says that the document is not one JSON object."""
    doc = _Reader(data, piece)
    doc.skip("{")
    for _ in doc.items("}"):
        if doc.next_char() != '"':
            raise ValueError("not JSON: a name is missing")
        name = doc.value()
        doc.skip(":")
        if name == "rows":
            yield None, None
        if name == "rows" and doc.next_char() == "[":
            doc.skip("[")
            for position, _ in enumerate(doc.items("]")):
                yield position, doc.value()
        else:
            doc.value()
    if doc.next_char():
        raise ValueError("not JSON: text after the end")


def _is_blank(data: IO[bytes], piece: int) -> bool:
    doc = _Reader(data, piece)
    while doc.more():
        if doc.text.strip():
            return False
        doc.at = len(doc.text)
    return True


def _judge(data: IO[bytes], piece: int = PIECE) -> tuple[bool, bool, int | None, int]:
    """(parse_ok, blank, row_count) of a document, and which of its values named ``rows`` counts."""
    which = count = 0
    try:
        for position, _ in _elements(data, piece):
            which, count = (which + 1, 0) if position is None else (which, position + 1)
    except (ValueError, RecursionError):  # the latter for nesting without end
        return False, _is_blank(data, piece), None, 0
    return True, False, count, which


def _cells(data: IO[bytes], which: int, piece: int = PIECE) -> Iterator[list | None]:
    """Cells of each element in the value of ``rows`` that counts."""
    for position, element in _elements(data, piece):
        which -= position is None
        if which == 0 and position is not None:
            yield [_cell_text(c) for c in element] if isinstance(element, list) else None


def parse_snapshot(text: str | None, piece: int = PIECE) -> tuple[bool, bool, int | None, list | None]:
    """(parse_ok, blank, row_count, rows) of one document's text."""
    data = io.BytesIO((text or "").encode())
    ok, blank, count, which = _judge(data, piece)
    return ok, blank, count, list(_cells(data, which, piece)) if ok else None


ROWS_TYPE = pa.list_(pa.string())


def _documents(batches: Iterator[pa.RecordBatch], content_col: str, more_col: str) -> Iterator[tuple[pa.RecordBatch, IO[bytes]]]:
    """Each document's other columns, as a batch of one row, and its bytes."""
    held = None
    for batch in batches:
        content = batch.column(content_col)
        more = batch.column(more_col) if more_col in batch.schema.names else None
        given = batch.select([n for n in batch.schema.names if n not in (content_col, more_col)])
        for i in range(batch.num_rows):
            held = held or SpooledTemporaryFile(HELD)
            held.write(content[i].as_buffer() or b"")
            if more is None or not more[i].as_py():
                yield given.take(pa.array([i])), held  # a copy, which does not keep the batch
                held.close()
                held = None


def parse_snapshot_batches(batches: Iterator[pa.RecordBatch], content_col: str = "content", with_rows: bool = False,
                           more_col: str = "more") -> Iterator[pa.RecordBatch]:
    """Arrow batches of files in, the same columns minus the content plus ``parse_ok, blank,
    row_count, position, cells`` out: a row without position for each file and, if asked for,
    one for each element of its rows. A file may come in several rows, one after the other;
    ``more_col`` is then true in all but its last."""
    for given, data in _documents(batches, content_col, more_col):
        ok, blank, count, which = _judge(data)

        def rows(verdict: tuple, positions: list, cells: list) -> pa.RecordBatch:
            same = pa.array([0] * len(positions), pa.int64())
            types = (pa.bool_(), pa.bool_(), pa.int64())
            arrays = [g.take(same) for g in given.columns] + [pa.array([v] * len(positions), t) for v, t in zip(verdict, types)]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(positions, pa.int64()), pa.array(cells, ROWS_TYPE)],
                                              names=[*given.schema.names, "parse_ok", "blank", "row_count", "position", "cells"])

        yield rows((ok, blank, count), [None], [None])
        if not (ok and with_rows):
            continue
        start, held, chars = 0, [], 0
        for cells in _cells(data, which):
            held.append(cells)
            chars += sum(len(c) for c in cells or () if c)
            if chars >= PIECE:
                yield rows((ok, blank, None), list(range(start, start + len(held))), held)
                start, held, chars = start + len(held), [], 0
        yield rows((ok, blank, None), list(range(start, start + len(held))), held)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
