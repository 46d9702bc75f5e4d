"""Near-duplicate documents: components of texts that share most of their word shingles.

A text's signature is a row of 16-bit MinHash values, of which the first are cut into chunks of four.  Two texts that
differ in fewer than two values for each chunk agree, by the pigeonhole principle, in some chunk but for one value at
most.  So each chunk is looked up four times, each time with another value left out, and any two such texts meet under
a common key.

Pairs are never listed group by group.  First each text is compared with the smallest text under each of its keys;
that joins large groups of copies at a cost in proportion to their size.  Only where texts under one key are still in
different components are their signatures compared with each other.  Keys with many such texts are cut into parts, and
each two parts are compared in a group of their own, so that no task grows with the key.  Every link is confirmed on the
full sets of shingles: texts with close signatures meet in blocks of bounded size, which yield links and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import texts as tx
from roadpulse.operators.components import connected_components
from roadpulse.session import new_work_dir

ROW = 4  # values in a chunk


@dataclass(frozen=True)
class Settings:
    """``similarity`` in percent; ``max_distance`` of the ``values`` of two signatures may differ.

    A pair at the least similarity differs in a quarter of the values, 32 of 128 give or take 5.
    """

    width: int = 5
    similarity: int = 75
    chunks: int = 10
    values: int = 128
    max_distance: int = 53
    split_above: int = 2000
    block_rows: int = 256
    block_shingles: int = 1 << 20


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and the offsets of each text's.

    Words are compared with A-Z as a-z. Texts of fewer than ``width`` words have their whole sequence as one.
    """
    data, offsets = tx.flat(texts)
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    starts, ends, at = tx.words(data, offsets)
    hashes = tx.span_hashes(data, starts, ends)
    first, found = tx.windows(hashes, at, width)
    row = np.searchsorted(at, first, side="right") - 1
    sizes = np.diff(at)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    whole = sizes[short].astype(tx.U64)
    for j in range(width - 1):
        has = sizes[short] > j
        whole[has] = tx.mix(whole[has] * tx.U64(0x9FB21C651E98DF25) + hashes[at[short[has]] + j])
    row, found = np.concatenate([row, short]), np.concatenate([found, whole])
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(sizes) + 1))


def signatures(found: np.ndarray, offsets: np.ndarray, values: int) -> np.ndarray:
    """One row of 16-bit MinHash values for each text; texts without shingles get zeros."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, values), np.uint16)
    rng = np.random.default_rng(11)
    for j, (a, b) in enumerate(rng.integers(0, 1 << 63, (values, 2), np.uint64)):
        if len(full):
            h = (found ^ b) * (a | tx.U64(1))
            out[full, j] = (tx.mix(np.minimum.reduceat(h, offsets[full])) & tx.U64(0xFFFF)).astype(np.uint16)
    return out


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For each signature the keys of all chunks, each chunk with one of its values left out."""
    n = len(signature)
    parts = signature.reshape(n, -1, ROW).astype(tx.U64)
    keys = np.empty((n, parts.shape[1], ROW), tx.U64)
    for left_out in range(ROW):
        rest = np.delete(parts, left_out, axis=2)
        tag = (np.arange(parts.shape[1]) * ROW + left_out).astype(tx.U64)
        keys[:, :, left_out] = tx.mix(rest[:, :, 0] << tx.U64(48) | rest[:, :, 1] << tx.U64(32) | rest[:, :, 2] << tx.U64(16) | tag)
    return keys.reshape(n, -1)


def _signature_matrix(column: pa.Array) -> np.ndarray:
    values = column.type.byte_width if pa.types.is_fixed_size_binary(column.type) else len(column[0].as_py())
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), values // 2)


def measured_texts(docs: DataFrame, settings: Settings) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, two fingerprints of its set of shingles, and its ``signature``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                found, offsets = shingles(part["text"], settings.width)
                sums = [np.append(tx.U64(0), np.cumsum(tx.mix(found + tx.U64(k)))) for k in (1, 2)]
                prints = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                signature = signatures(found, offsets, settings.values)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(offsets)), *map(pa.array, prints), pa.array([s.tobytes() for s in signature], pa.binary())],
                    ["doc_id", "n_shingles", "print1", "print2", "signature"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, print1 long, print2 long, signature binary")


def keyed(classes: DataFrame, settings: Settings) -> DataFrame:
    """One row for each class, chunk and key: ``rep``, ``chunk``, ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = chunk_keys(_signature_matrix(batch["signature"])[:, : settings.chunks * ROW])
                chunk = np.tile(np.repeat(np.arange(keys.shape[1] // ROW, dtype=np.int32), ROW), len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["rep"].to_numpy(), keys.shape[1])), pa.array(chunk), pa.array(keys.ravel().view(np.int64))], ["rep", "chunk", "key"])

    return classes.select("rep", "signature").mapInArrow(run, "rep long, chunk int, key long")


def close_texts(members: DataFrame, settings: Settings) -> DataFrame:
    """Which texts to compare in full: ``block``, ``rep``, ``component`` and ``partners`` within the block.

    ``members`` has ``key``, ``low`` and ``high`` (the two parts of the key that are compared), ``part`` (where the text
    is), ``rep``, ``component``, ``n_shingles`` and ``signature``.  Texts are partners if they are in different
    components, their sizes allow the similarity and their signatures are within the threshold; each such pair is found
    under the first key that the two share.  A block has at most two times ``block_rows`` texts, and fewer long ones.
    """
    schema = pa.schema([("block", pa.int64()), ("rep", pa.int64()), ("component", pa.int64()), ("partners", pa.list_(pa.int64()))])

    def compare(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(group).combine_chunks()
        rep, component, size = (table[c].to_numpy() for c in ("rep", "component", "n_shingles"))
        signature = _signature_matrix(table["signature"].combine_chunks())
        keys = chunk_keys(signature[:, : settings.chunks * ROW]).view(np.int64)
        here = int(np.argmax(keys[0] == table["key"][0].as_py()))
        low_part, high_part = table["low"][0].as_py(), table["high"][0].as_py()
        part = table["part"].to_numpy()
        block_of = np.cumsum(np.maximum(1 / settings.block_rows, size / settings.block_shingles)).astype(int).tolist()
        blocks: dict[tuple[int, int], dict[int, list[int]]] = {}
        for i in range(len(rep) - 1):
            low, high = np.minimum(size[i + 1 :], size[i]), np.maximum(size[i + 1 :], size[i])
            apart = (component[i + 1 :] != component[i]) & ((part[i + 1 :] != part[i]) | (low_part == high_part))
            others = np.flatnonzero(apart & (100 * low >= settings.similarity * high)) + i + 1
            near = others[(signature[others] != signature[i]).sum(axis=1) <= settings.max_distance]
            shared = keys[near] == keys[i]
            for j in near[shared.argmax(axis=1) == here]:
                block = blocks.setdefault((block_of[i], block_of[j]), {})
                block.setdefault(i, []).append(int(rep[j]))
                block.setdefault(int(j), [])
        rows = [
            {"block": hash((int(keys[0, here]), low_part, high_part, *at)), "rep": int(rep[i]), "component": int(component[i]), "partners": partners}
            for at, block in blocks.items()
            for i, partners in block.items()
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch["task"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a:
                    if group and group[0]["task"][0].as_py() != keys[a]:
                        yield compare(group)
                        group = []
                    group.append(batch.slice(a, b - a))
        if group:
            yield compare(group)

    parted = members.select(F.xxhash64("key", "low", "high").alias("task"), "key", "low", "high", "part", "rep", "component", "n_shingles", "signature")
    return parted.repartition("task").sortWithinPartitions("task", "rep").mapInArrow(run, "block long, rep long, component long, partners array<long>")


def shingle_sets(docs: DataFrame, named: DataFrame, settings: Settings) -> DataFrame:
    """``id`` and full set of shingles (``words``) of the documents whose ``doc_id`` is in ``named``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                found, offsets = shingles(part["text"], settings.width)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(offsets.astype(np.int32), found.view(np.int64))], ["id", "words"])

    wanted = docs.select("doc_id", "text").join(named.distinct(), "doc_id", "left_semi")
    return _saved(wanted.mapInArrow(run, "id long, words array<long>").dropDuplicates(["id"]), "shingles")


def links_between(close: DataFrame, docs: DataFrame, settings: Settings) -> DataFrame:
    """Links (``a``, ``b``) among the partners of ``close_texts``, confirmed on the full sets of shingles.

    A block yields the links that join its components, and none between texts that others join already.
    """

    def confirm(block: pa.Table) -> pa.Table:
        rep, component = block["rep"].to_numpy(), block["component"].to_numpy().copy()
        words = block["words"].combine_chunks()
        sets = [words[i].values.to_numpy().view(np.uint64) for i in range(len(words))]
        place = {r: i for i, r in enumerate(rep.tolist())}
        left, right = [], []
        for i, partners in enumerate(block["partners"].to_pylist()):
            others = np.array([place[p] for p in partners], np.int64)
            others = others[component[others] != component[i]]
            if not len(others):
                continue
            sizes = np.array([len(sets[j]) for j in others])
            every = np.concatenate([sets[j] for j in others])
            at = np.minimum(np.searchsorted(sets[i], every), len(sets[i]) - 1)
            both = np.add.reduceat((sets[i][at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
            for j in others[100 * both >= settings.similarity * (sizes + len(sets[i]) - both)]:
                if component[j] != component[i]:
                    left.append(rep[i])
                    right.append(rep[j])
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    sets = shingle_sets(docs, close.select(F.col("rep").alias("doc_id")), settings)
    return close.join(sets, close.rep == sets.id).select("block", "rep", "component", "partners", "words").groupBy("block").applyInArrow(confirm, "a long, b long")


def sifted(pairs: DataFrame, classes: DataFrame, settings: Settings) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sizes allow the similarity and whose signatures are within the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = (_signature_matrix(batch["sa"]) != _signature_matrix(batch["sb"])).sum(axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(apart <= settings.max_distance))

    left, right = (classes.select(F.col("rep").alias(x), F.col("n_shingles").alias(f"n{x}"), F.col("signature").alias(f"s{x}")) for x in "ab")
    similar = 100 * F.least("na", "nb") >= settings.similarity * F.greatest("na", "nb")
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, settings: Settings) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets of shingles are similar enough."""
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), settings)
    left, right = sets.select(F.col("id").alias("a"), F.col("words").alias("wa")), sets.select(F.col("id").alias("b"), F.col("words").alias("wb"))
    both = F.size(F.array_intersect("wa", "wb"))
    enough = 100 * both >= settings.similarity * (F.size("wa") + F.size("wb") - both)
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to, the row's own included; the row with that id is kept.
    Texts without words have no shingles and no links.  Equal texts form one class that is compared once.  ``doc_id``
    should name one text; rows that repeat an id are one document.  Rows without an id are kept
    unless a row with an id has the same shingles.
    """
    measured = _saved(measured_texts(docs, settings), "signatures")
    same = ["print1", "print2"]
    classes = _saved(measured.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "classes")
    keys = keyed(classes.where("rep IS NOT NULL"), settings)

    smallest = keys.groupBy("key").agg(F.min("rep").alias("b"), F.max("rep").alias("last")).where("b < last")
    shared = _saved(keys.join(smallest.select("key", "b"), "key"), "shared")
    stars = shared.where("rep <> b").select(F.col("rep").alias("a"), "b").distinct()
    links = _saved(confirmed(_saved(sifted(stars, classes, settings), "stars"), docs, settings), "links")
    joined = _saved(connected_components(links), "components")

    placed = shared.join(joined, shared.rep == joined.node, "left").select("key", "chunk", "rep", F.coalesce("component", "rep").alias("component"))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high")
    members = _saved(placed.join(open_keys.select("key", "n"), "key"), "members")
    parts = F.ceil(F.col("n") / settings.split_above).cast("int")
    part = F.pmod(F.xxhash64("rep"), parts).cast("int").alias("part")
    facing = members.select("key", "rep", "component", part, F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    compared = facing.select("key", "rep", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    close = _saved(close_texts(compared.join(classes.select("rep", "n_shingles", "signature"), "rep"), settings), "close")
    more = links_between(close, docs, settings)
    final = connected_components(links.union(more))

    of_class = classes.drop("n_shingles").join(final, classes.rep == final.node, "left").select(*same, F.coalesce("component", "rep").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        measured.join(of_class, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("component_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )
