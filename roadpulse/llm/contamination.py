"""Benchmark decontamination: find benchmark items inside documents, small edits allowed.

Two texts within ``k`` edits share many q-grams on nearly the same diagonal
(the offset between their positions): an item of ``m`` bytes has at least
``m + 1 - (k + 1) * q`` of them in common with a copy.  Shared q-grams are
counted in overlapping bands of diagonals, bands that reach that number are
kept, and a banded alignment then settles whether the passage is a copy.
Q-grams that fill the benchmark, as source code has them, are not looked up
where an item has enough others; each one left out lowers the number required.

Texts are compared as UTF-8 bytes, with A-Z as a-z and each run of white space
as one blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import texts as tx

Q = 10
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[0x09:0x0E] = 0x20


def folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts as they are compared, the offsets of the texts there, and where each byte came from."""
    text = _FOLD[data]
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != 0x20) | (text[:-1] != 0x20)
    keep[offsets[:-1][offsets[:-1] < len(text)]] = True
    at = np.flatnonzero(keep)
    return text[at], np.searchsorted(at, offsets), at


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    head = np.ndarray((n,), "<u8", data.tobytes(), 0, (1,))
    tail = np.ndarray((n,), "<u8", data.tobytes(), Q - 8, (1,))
    return tx.mix(head * np.uint64(0x9E3779B97F4A7C15) + (tail >> np.uint64(32)))


@dataclass(frozen=True)
class Index:
    """Folded items, the q-grams that are looked up with the places they come from, and how many a copy must share."""

    ids: list
    items: list[bytes]
    budgets: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray
    need: np.ndarray


def build_index(rows: list[tuple], max_edit_share: float, common: int = 16) -> Index:
    """An index of ``(id, text)`` rows.

    Q-grams with more than ``common`` places are left out, but for the least
    common of an item, of which at least half of the number required stay.
    """
    items = []
    for _, text in rows:
        data = np.frombuffer(text.encode(), np.uint8)
        items.append(folded(data, np.array([0, len(data)]))[0])
    sizes = np.array([len(i) for i in items])
    budgets = np.minimum((sizes * max_edit_share).astype(int), (sizes + 1) // Q - 2).clip(0)
    need = sizes + 1 - (budgets + 1) * Q
    grams = [_grams(i) for i in items]
    flat = np.concatenate(grams)
    item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams])
    _, which, times = np.unique(flat, return_inverse=True, return_counts=True)
    times = times[which]
    # The most common q-grams of each item come first; ``rank`` counts them.
    order = np.lexsort((-times, item))
    rank = np.empty(len(flat), np.int64)
    rank[order] = np.arange(len(flat)) - np.repeat(np.cumsum([0, *map(len, grams)])[:-1], [len(g) for g in grams])
    dropped = (times > common) & (rank < need[item] // 2)
    need = need - np.bincount(item[dropped], minlength=len(items))
    flat, item, place = flat[~dropped], item[~dropped], place[~dropped]
    order = np.argsort(flat)
    seen = np.zeros(1 << 22, bool)
    seen[flat >> np.uint64(42)] = True
    return Index([i for i, _ in rows], [i.tobytes() for i in items], budgets, flat[order], item[order], place[order], seen, need)


def best_alignment(item: bytes, region: bytes, width: int, budget: int) -> tuple[int, int] | None:
    """Fewest edits between ``item`` and a part of ``region``, and where that part ends; None if over ``budget``.

    Only alignments on the first ``width`` diagonals are tried: byte ``i`` of
    the item meets bytes ``i`` to ``i + width`` of the region.
    """
    at = region.find(item)
    if at >= 0:
        return 0, at + len(item)
    a, b = np.frombuffer(item, np.uint8), np.full(len(item) + width, 0xFF, np.uint8)  # 0xFF is in no text
    b[: min(len(b), len(region))] = np.frombuffer(region, np.uint8)[: len(b)]
    ramp = np.arange(width)
    row = np.zeros(width + 1, np.int64)
    row[-1] = budget + 1  # beyond the band
    for i, letter in enumerate(a):
        step = np.minimum(row[:-1] + (b[i : i + width] != letter), row[1:] + 1)
        row[:-1] = np.minimum.accumulate(step - ramp) + ramp  # a gap in the item costs one for each byte passed over
        if row[:-1].min() > budget:
            return None
    end = int(row[:-1].argmin())
    return int(row[end]), min(len(item) + end, len(region))


def _bands(text: np.ndarray, offsets: np.ndarray, index: Index, at_once: int = 1 << 22) -> Iterator[tuple[int, int, int]]:
    """``(row, item number, first diagonal)`` of every band with as many shared q-grams as a copy must have.

    Bands are twice as wide as a copy's diagonals may lie apart, each half
    covered by the next, so one holds them all.  Shared q-grams are counted
    about ``at_once`` at a time, which bounds memory.
    """
    grams = _grams(text)
    at = np.flatnonzero(index.filter[grams >> np.uint64(42)])
    low = np.searchsorted(index.grams, grams[at])
    times = np.searchsorted(index.grams, grams[at], side="right") - low
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = (times > 0) & (at + Q <= offsets[row + 1])
    at, low, times, row = at[inside], low[inside], times[inside], row[inside]
    if not len(at):
        return
    width = 2 * index.budgets + 1
    longest = max(map(len, index.items))  # keeps diagonals positive
    bands = len(text) + longest + 2 * int(width.max()) + 1
    cuts = np.flatnonzero(np.diff(np.cumsum(times) // at_once, prepend=-1))
    for offset in (0, 1):
        found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for a, b in zip(cuts, [*cuts[1:], len(at)], strict=True):
            n = times[a:b]
            hit = np.repeat(low[a:b] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            item = index.item[hit]
            diagonal = np.repeat(at[a:b], n) - index.place[hit] + longest
            band = (diagonal + offset * width[item]) // (2 * width[item])
            keys, times_here = np.unique((item * (len(offsets) - 1) + np.repeat(row[a:b], n)) * bands + band, return_counts=True)
            found, place = np.unique(np.concatenate([found, keys]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times_here]), len(found)).astype(np.int64)
        item = found // bands // (len(offsets) - 1)
        enough = counts >= index.need[item]
        found, item = found[enough], item[enough]
        start = found % bands * 2 * width[item] - offset * width[item] - longest
        yield from zip((found // bands % (len(offsets) - 1)).tolist(), item.tolist(), start.tolist(), strict=True)


def find_items(data: np.ndarray, offsets: np.ndarray, index: Index) -> list[tuple[int, int, int, int]]:
    """``(row, item number, edits, end byte)`` of the best copy of each item in each row."""
    text, starts, origin = folded(data, offsets)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for r, i, start in _bands(text, starts, index):
        item, budget = index.items[i], int(index.budgets[i])
        begin = max(int(starts[r]), start - budget)
        last = start + 2 * (2 * budget + 1) + budget  # the band's last diagonal and the budget
        end = min(int(starts[r + 1]), last + len(item) + budget)
        match = best_alignment(item, text[begin:end].tobytes(), max(1, last - begin + 1), budget)
        if match and match < found.get((r, i), (1 << 30, 0)):
            found[r, i] = match[0], int(origin[begin + match[1] - 1]) + 1 - int(offsets[r])
    return [(r, i, *match) for (r, i), match in sorted(found.items())]


def _indexes(benchmark: DataFrame, max_edit_share: float, min_item_bytes: int, block_bytes: int) -> Iterator[Broadcast[Index]]:
    """The benchmark as indexes of about ``block_bytes`` of text each."""
    usable = benchmark.where(F.octet_length("text") >= max(min_item_bytes, Q)).select("item_id", "text")
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for b in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == b).collect()
        if rows:
            yield benchmark.sparkSession.sparkContext.broadcast(build_index([tuple(r) for r in rows], max_edit_share))


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.08, min_item_bytes: int = 40, block_bytes: int = 8 << 20) -> DataFrame:
    """Which benchmark items appear in which documents: ``doc_id``, ``item_id``, ``edits``, ``end_byte``.

    One row per document row and item, for the closest copy.  ``docs`` needs
    ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.  Items below
    ``min_item_bytes`` and NULL texts cannot identify a copy and match nothing.
    Items with the same text are each reported.  An empty table of documents or items gives no rows.  A large benchmark is compared in blocks
    of about ``block_bytes``, each sent to all tasks, so no task holds all of it.
    """
    schema = "doc_id long, item_id long, edits int, end_byte long"
    leaks = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, max_edit_share, min_item_bytes, block_bytes):

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in tx.slices(batch, "text"):
                    found = find_items(*tx.flat(part["text"]), index.value)
                    columns = list(zip(*found, strict=True)) or [[]] * 4
                    yield pa.RecordBatch.from_arrays(
                        [
                            part["doc_id"].take(pa.array(columns[0], pa.int64())),
                            pa.array([index.value.ids[i] for i in columns[1]], pa.int64()),
                            pa.array(columns[2], pa.int32()),
                            pa.array(columns[3], pa.int64()),
                        ],
                        ["doc_id", "item_id", "edits", "end_byte"],
                    )

        leaks = leaks.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return leaks


def without_leaks(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.08, min_item_bytes: int = 40, block_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item appears, all columns kept; see :func:`find_leaks`."""
    for index in _indexes(benchmark, max_edit_share, min_item_bytes, block_bytes):

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in tx.slices(batch, "text"):
                    leaking = [row for row, *_ in find_items(*tx.flat(part["text"]), index.value)]
                    keep = np.ones(part.num_rows, bool)
                    keep[leaking] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
