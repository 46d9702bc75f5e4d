"""Removal of long passages that appeared before, byte for byte.

A byte goes if it lies in any string of ``length`` bytes that also starts at an earlier place of the corpus.

Every such string has an anchor: the short run of bytes in it with the smallest hash.  Equal strings have equal
anchors, so strings can be compared anchor by anchor on many machines.  The strings that share one anchor in a
document form its surroundings.  Where the same surroundings appeared before, all of them are repeats.  The rest, the
ends of repeated passages, need a closer look: their surroundings are put in a suffix array, and common prefixes are
found by extending intervals of the Burrows-Wheeler transform backwards, all intervals of one length before those of
the next, up to ``length``.  An anchor with more surroundings than one task should hold has each of its strings hashed
instead, and the earliest place of each hash is found on all machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm import texts as tx
from roadpulse.session import new_work_dir

ANCHOR = 32


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The anchors of a batch of texts.

    Per anchor: its ``row``, the ``first`` and ``last`` string that has it (as byte positions in the batch), its
    ``key`` and a hash of its surroundings, ``around``.
    """
    n = len(data) - length + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("row", "first", "last", "key", "around")}
    h, base, done = data.astype(tx.U64) + tx.U64(1), 0x9E3779B97F4A7C15, 1
    while done < ANCHOR:
        h = h[:-done] * tx.U64(base) + h[done:]
        base, done = base * base % (1 << 64), 2 * done
    h = tx.mix(h)
    # The hash in the upper half and the place in the lower: of equal hashes the first wins.
    low, width, done = (h & tx.U64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=tx.U64), length - ANCHOR + 1, 1
    while 2 * done <= width:
        low = np.minimum(low[:-done], low[done:])
        done *= 2
    if done < width:
        low = np.minimum(low[: done - width], low[width - done :])
    owner = (low & tx.U64(0xFFFFFFFF)).astype(np.int64)
    usable = np.ones(n, bool)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        usable[max(a, b - length + 1) : b] = False
    at = np.flatnonzero(usable)
    if not len(at):
        return anchors(data[:0], offsets[:1], length)
    owner, row = owner[at], np.searchsorted(offsets, at, side="right") - 1
    new = np.append(True, (owner[1:] != owner[:-1]) | (row[1:] != row[:-1]))
    first, last = at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]
    owner, row = owner[new], row[new]
    around = tx.mix(tx.span_hashes(data, first, last + length) + (owner - first).astype(tx.U64))
    return {"row": row, "first": first, "last": last, "key": h[owner].view(np.int64), "around": around.view(np.int64)}


def common_intervals(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``codes`` in order, and for each the number of its interval: equal for equal first ``length`` codes."""
    n = len(codes)
    rank, step = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    while True:
        pair = rank * (n + 1)
        pair[: n - step] += rank[step:] + 1
        order = np.argsort(pair)
        new = np.append(False, pair[order[1:]] != pair[order[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        step *= 2
        if step > length or new.sum() == n - 1:
            break
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = codes[order - 1]  # the Burrows-Wheeler transform
    # Putting its code before suffix i gives suffix extended[i]; source is the way back.
    extended = place[order - 1]
    source = np.empty(n, np.int32)
    source[extended] = np.arange(n)
    head = before[source]
    cut = np.append(True, head[1:] != head[:-1])  # where an interval of length 1 begins
    together = np.flatnonzero(~cut)
    here, above = source[together], source[together - 1]
    for _ in range(1, length):
        if not len(together):
            break
        interval = np.cumsum(cut, dtype=np.int32)
        # Neighbours stay together if their rests are in one interval of the length before.
        same = interval[here] == interval[above]
        if not same.all():
            cut[together[~same]] = True
            together, here, above = together[same], here[same], above[same]
    return order, np.cumsum(cut)


def later_repeats(doc: np.ndarray, first: np.ndarray, bodies: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings in ``bodies`` that appear in another body with an earlier place: number of the body, start, end."""
    sizes = np.array([len(b) for b in bodies])
    ends = np.cumsum(sizes + 1)
    codes = np.frombuffer(b"\0".join([*bodies, b""]), np.uint8).astype(np.int64)
    codes[ends - 1] = 256 + np.arange(len(bodies))  # every end is unlike any other
    order, interval = common_intervals(codes, length)
    body = np.repeat(np.arange(len(bodies)), sizes + 1)[order]
    inside = order - (ends - sizes - 1)[body]
    real = inside <= sizes[body] - length
    body, inside, interval = body[real], inside[real], interval[real]
    start = first[body] + inside
    by_place = np.lexsort((start, doc[body], interval))
    later = by_place[1:][interval[by_place[1:]] == interval[by_place[:-1]]]
    later = later[np.lexsort((inside[later], body[later]))]
    body, start = body[later], start[later]
    new = np.append(True, (body[1:] != body[:-1]) | (start[1:] != start[:-1] + 1))[: len(body)]
    last = np.append(np.flatnonzero(new)[1:] - 1, len(body) - 1)[: new.sum()]
    return body[new], start[new], start[last] + length


def later_strings(surroundings: DataFrame, length: int) -> DataFrame:
    """Strings of ``length`` bytes in ``surroundings`` with an earlier copy: ``doc_id``, ``start``, ``end``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = tx.pc.binary_length(batch["body"]).to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(batch["body"].to_pylist()), np.uint8)
            n = sizes - length + 1
            body = np.repeat(np.arange(len(n)), n)
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = (np.cumsum(sizes) - sizes)[body] + inside
            string = tx.span_hashes(data, at, at + length).view(np.int64)
            start = (batch["first"].to_numpy()[body] + inside).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(body)), pa.array(string), batch["doc_id"].take(pa.array(body)), pa.array(start)], ["key", "string", "doc_id", "start"])

    strings = surroundings.mapInArrow(hashed, "key long, string long, doc_id long, start int")
    # Copies are combined before they are exchanged, so a string in every document is no burden to one task.
    earliest = strings.groupBy("key", "string").agg(F.min(F.struct("doc_id", "start")).alias("origin"))
    return strings.join(earliest, ["key", "string"]).where(F.struct("doc_id", "start") > F.col("origin")).select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_ranges(docs: DataFrame, length: int = 100, batch_bytes: int = 1 << 19, crowded_bytes: int = 1 << 22) -> DataFrame:
    """Byte ranges to remove: ``doc_id``, ``start``, ``end``; they may overlap.

    Anchors with more than ``crowded_bytes`` of different surroundings are not compared in one task.
    """
    spark = docs.sparkSession

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                data, offsets = tx.flat(part["text"])
                found = anchors(data, offsets, length)
                begin = offsets[found["row"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(found["row"])), pa.array((found["first"] - begin).astype(np.int32)), pa.array((found["last"] - begin).astype(np.int32)), pa.array(found["key"]), pa.array(found["around"])],
                    ["doc_id", "first", "last", "key", "around"],
                )

    rows = docs.select("doc_id", "text").mapInArrow(anchor_rows, "doc_id long, first int, last int, key long, around long")
    same = Window.partitionBy("key", "around")
    key = Window.partitionBy("key")
    origin = F.min(F.struct("doc_id", "first")).over(same)
    marked = rows.withColumn("repeat", F.struct("doc_id", "first") > origin).withColumn("mixed", F.min("around").over(key) != F.max("around").over(key))
    path = new_work_dir(spark, "anchors")
    marked.where("repeat OR mixed").select("doc_id", "first", "last", "key", "repeat").write.parquet(path)
    found = spark.read.parquet(path)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            doc, first = table["doc_id"].to_numpy(), table["first"].to_numpy().astype(np.int64)
            body, start, end = later_repeats(doc, first, table["body"].to_pylist(), length)
            return pa.RecordBatch.from_arrays([pa.array(doc[body]), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["doc_id", "start", "end"])

        size = 0
        for batch in batches:
            keys = batch["key"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            sizes = np.append(0, np.cumsum(tx.pc.binary_length(batch["body"]).to_numpy()))
            begin = 0
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                last_key = keys[a - 1] if a else waiting[-1]["key"][-1].as_py() if waiting else None
                # Strings with one anchor are compared together; several anchors fill a batch.
                if b > a and size + sizes[a] - sizes[begin] >= batch_bytes and last_key != keys[a]:
                    if a > begin:
                        waiting.append(batch.slice(begin, a - begin))
                    yield flush()
                    waiting, size, begin = [], 0, a
            if len(keys) > begin:
                waiting.append(batch.slice(begin))
                size += sizes[-1] - sizes[begin]
        if waiting:
            yield flush()

    ends = found.where("NOT repeat").select("doc_id", "first", "last", "key").distinct()
    body = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first") + length)
    surroundings = lambda ends: docs.select("doc_id", "text").join(ends, "doc_id").select("key", "doc_id", "first", body.alias("body"))
    whole = found.where("repeat").select("doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    path = new_work_dir(spark, "crowded")
    ends.groupBy("key").agg(F.sum(F.col("last") - F.col("first") + length).alias("size")).where(F.col("size") > crowded_bytes).select("key").write.parquet(path)
    crowded = spark.read.schema("key long").parquet(path)
    if not crowded.isEmpty():
        # At most one key for each crowded_bytes of the corpus.
        path = new_work_dir(spark, "surroundings")
        surroundings(ends.join(F.broadcast(crowded), "key", "left_semi")).write.parquet(path)
        whole = whole.union(later_strings(spark.read.parquet(path), length))
        ends = ends.join(F.broadcast(crowded), "key", "left_anti")
    closer = surroundings(ends).repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc_id long, start int, end int")
    return whole.union(closer)


def without_repeats(docs: DataFrame, length: int = 100, crowded_bytes: int = 1 << 22) -> DataFrame:
    """Per row: ``doc_id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are taken as UTF-8, so a cut may fall inside a character.  NULL and empty texts, and texts shorter than
    ``length``, lose nothing.  The corpus is ordered by ``doc_id``; rows that repeat an id are one document and lose the same
    bytes.  Rows without an id keep their text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(batch["text"].to_pylist(), batch["starts"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                body = (text or "").encode()
                depth = np.zeros(len(body) + 1, np.int32)
                np.add.at(depth, np.array(starts or [], np.int64), 1)
                np.add.at(depth, np.array(ends or [], np.int64), -1)
                gone = np.cumsum(depth)[:-1] > 0
                out.append((np.frombuffer(body, np.uint8)[~gone].tobytes(), len(body), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
            kept, sizes, removed, spans = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in (sizes, removed, spans)]], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    ranges = repeated_ranges(docs.where("doc_id IS NOT NULL"), length, crowded_bytes=crowded_bytes).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
