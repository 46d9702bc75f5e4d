"""Pack tokenised documents into training windows of equal length.

Each document goes to the fill level at which the squared numbers of partly
filled windows, summed over all levels, become smallest.  That keeps windows
of many different levels open, so most documents find one that they fill.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadpulse.llm import texts as tx
from roadpulse.llm.tokens import shared_encoder

Piece = tuple  # row of the document, ids before the piece in its document, the ids


def take(pieces: list[Piece], n: int) -> list[Piece]:
    """Remove up to ``n`` ids from the last pieces of a list, cutting one where needed."""
    taken = []
    while n and pieces:
        row, at, ids = pieces.pop()
        if len(ids) > n:
            pieces.append((row, at + n, ids[n:]))
            ids = ids[:n]
        taken.append((row, at, ids))
        n -= len(ids)
    return taken


class Packer:
    """Fills windows of ``size`` ids with pieces of documents; holds at most ``most_open`` partly filled windows."""

    def __init__(self, size: int, most_open: int = 1024):
        self.size, self.most_open = size, most_open
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def level_for(self, n: int) -> int:
        """The level (0: a new window) at which ``n`` ids raise the sum of squared counts least; the fullest of equals."""
        levels = np.flatnonzero(self.counts[1 : self.size - n + 1]) + 1
        if not len(levels):
            return 0
        after = levels + n
        change = np.where(after == self.size, 1 - 2 * self.counts[levels], 2 * (self.counts[after] - self.counts[levels] + 1))
        best = len(levels) - 1 - int(np.argmin(change[::-1]))
        return int(levels[best]) if change[best] <= 2 * self.counts[n] + 1 else 0

    def add(self, row, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place one document; yields the windows that it fills."""
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            yield [(row, at, ids[at : at + self.size])]
        rest = len(ids) - whole
        if not rest:
            return
        level = self.level_for(rest)
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append((row, whole, ids[whole:]))
        if level + rest == self.size:
            yield window
            return
        self.windows[level + rest].append(window)
        self.counts[level + rest] += 1
        if self.counts.sum() > self.most_open:
            yield from self.close(last=False)

    def close(self, last: bool = True) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with the contents of the emptiest, cutting documents where needed.

        One partly filled window remains.  It stays open, or is cut into
        windows whose lengths are powers of two if it is the ``last``.
        """
        ordered = deque(w for level in sorted(self.windows) for w in self.windows[level])
        self.windows.clear()
        self.counts[:] = 0
        while ordered:
            window = ordered.pop()
            filled = sum(len(ids) for _, _, ids in window)
            while filled < self.size and ordered:
                moved = take(ordered[0], self.size - filled)
                window += moved
                filled += sum(len(ids) for _, _, ids in moved)
                if not ordered[0]:
                    ordered.popleft()
            if filled == self.size:
                yield window
            elif last:
                while filled:
                    part = 1 << (filled.bit_length() - 1)
                    yield take(window, part)
                    filled -= part
            else:
                self.windows[filled].append(window)
                self.counts[filled] = 1


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenise every whole text, close it with ``end_id``, and pack all ids into windows of ``size``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns a row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``doc_tokens`` (ids of the whole document), ``sequence_id``,
    ``offset`` (place in that window) and ``ids`` (little-endian, four bytes
    each).  Only documents that fit no window are cut, and the last few of
    each task; the task's last window becomes several whose lengths are
    powers of two, so nothing needs padding.

    A NULL or empty text is the end id alone.  Repeated rows are packed as
    often as they occur.  An empty table gives no rows.  Each task packs
    its own part of the input, so no row moves and a lost task is repeated alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        encoder, packer = shared_encoder(model.value), Packer(size)
        sequence = TaskContext.get().partitionId() << 33

        def table(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in windows:
                offset = 0
                for (doc_id, n), at, ids in window:
                    rows.append((doc_id, at, n, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
            types = [pa.int64()] * 5 + [pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for part in tx.slices(batch, "text", 2 << 20):
                ids, sizes = encoder.encode(part["text"])
                closed = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                ends, full = np.cumsum(sizes + 1).tolist(), []
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), [0, *ends], ends):
                    # A copy, as a slice would keep the ids of the whole batch in memory.
                    full.extend(packer.add((doc_id, b - a), closed[a:b].copy()))
                yield table(full)
        yield table(list(packer.close()))

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(pack, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary")
