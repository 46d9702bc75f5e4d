"""Token ids in ORC: a store of tokenised documents, ordered by document id.

Integer run-length encoding keeps the ids small, and row indexes and Bloom
filters on ``doc_id`` let a reader of a few documents skip the other stripes.
Every file is one run of the order of ids, so files and stripes can be read in
parallel.  ``part`` and ``part_start`` say where a document starts: after all
ids of earlier parts, and ``part_start`` ids of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import zlib
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm import texts as tx

END_ID = 0
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xE1] = True  # Latin letters up to scripts before U+1000; white space beyond ASCII lies elsewhere

# How word-end models cut a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP[list(b".,;:!?#$%&*")] = True


def splits_at_spaces(model: str) -> bool:
    """Whether a space before anything but white space always begins a new piece of text,
    and so does a punctuation mark after a letter.

    That holds for byte-level models as they are usually saved, and for those
    that take words by ``WORD_PATTERN`` and drop white space: the ids of a
    text are then those of its pieces in a row.
    """
    spec = json.loads(model)
    if any(" " in t["content"] or t.get("lstrip") or t.get("rstrip") for t in spec.get("added_tokens", [])):
        return False
    step, change = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if step.get("type") == "ByteLevel":
        return not change and not step.get("add_prefix_space") and step.get("use_regex", True)
    cuts, changes = step.get("pretokenizers", []), (change or {}).get("normalizers", [])
    return (
        [c["type"] for c in cuts] == ["Split", "ByteLevel"]
        and cuts[0]["pattern"].get("Regex") == WORD_PATTERN
        and not cuts[1].get("add_prefix_space")
        and all(c["type"] in ("NFC", "Lowercase") or c.get("pattern") == {"Regex": r"\s+"} for c in changes)
    )


class Encoder:
    """Encodes batches of whole texts, each distinct piece (a word or mark, mostly) only once.

    Pieces are looked up by a 64-bit hash in a table of ``2 ** bits`` places,
    where a newer piece takes the place of an older one, so memory is bounded.
    """

    def __init__(self, model: str, bits: int = 20):
        self.tokenizer = Tokenizer.from_str(model)
        self.by_piece = splits_at_spaces(model)
        marks = [t for t in json.loads(model).get("added_tokens", []) if t.get("special")]
        self.mark, self.mark_id = (marks[0]["content"], marks[0]["id"]) if marks else (None, None)
        self.bits = bits
        self._forget()

    def _forget(self) -> None:
        self.keys, self.entries = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int64)
        self.starts, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

    def _encode_pieces(self, pieces: list[str], at_once: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode``, with a special token between pieces, as many short texts cost more than few long ones."""
        if self.mark is None or any(self.mark in p for p in pieces):
            return self._encode(pieces)
        joined = [self.mark.join([*pieces[i : i + at_once], ""]) for i in range(0, len(pieces), at_once)]
        ids, _ = self._encode(joined)
        ends = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if not self.by_piece:
            return self._encode([t or "" for t in texts.to_pylist()])
        data, offsets = tx.flat(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        # Only before letters, digits and signs of ASCII, and characters that cannot be white space.
        begins = np.zeros(len(data), bool)
        begins[:-1] = (data[:-1] == 0x20) & _SOLID[data[1:]]
        begins[1:] |= _LETTER[data[:-1]] & _STOP[data[1:]]
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        if len(self.starts) > 2 << self.bits:
            self._forget()
        keys = tx.span_hashes(data, starts, ends)
        place = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        entry = self.entries[place]
        unseen = np.flatnonzero(self.keys[place] != keys)
        new, first, which = np.unique(keys[unseen], return_index=True, return_inverse=True)
        if len(new):
            body, at = data.tobytes(), unseen[first]
            ids, sizes = self._encode_pieces([body[a:b].decode() for a, b in zip(starts[at], ends[at], strict=True)])
            entry[unseen] = len(self.starts) + which
            self.keys[place[at]], self.entries[place[at]] = new, len(self.starts) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.pool = np.concatenate([self.pool, ids])
        sizes = self.sizes[entry]
        ends_out = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.starts[entry] - (ends_out - sizes), sizes) + np.arange(int(ends_out[-1]))]
        of_piece = np.searchsorted(starts, offsets)
        return ids, np.diff(np.append(0, ends_out)[of_piece])


def shared_encoder(model: str) -> Encoder:
    """The encoder of this process for ``model``, so that tasks in one Python worker share the pieces they met.

    It is kept apart from this module, of which every task gets a new copy.
    """
    kept = sys.modules.setdefault("_roadpulse_encoders", ModuleType("_roadpulse_encoders")).__dict__
    key = hashlib.sha256(model.encode()).hexdigest()
    if key not in kept:
        kept[key] = Encoder(model)
    return kept[key]


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, stripe_bytes: int = 64 << 20) -> None:
    """Tokenise every whole text and write the ids, each document closed by ``end_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not stored.  A
    NULL or empty text becomes the end id alone.  Rows with equal or NULL ids
    (NULL comes first) are all kept, ordered by their text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        encoder, part, done = shared_encoder(model.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in tx.slices(batch, "text", 2 << 20):
                ids, sizes = encoder.encode(piece["text"])
                ends = np.cumsum(sizes + 1)
                closed = np.insert(ids, np.cumsum(sizes), end_id)
                starts, done = ends - sizes - 1 + done, done + int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(np.full(len(ends), part, np.int32)), pa.array(starts), pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), closed)],
                    ["doc_id", "part", "part_start", "ids"],
                )

    # The hash lets rows that share one id spread over several parts.
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("h")).repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h", "text")
    (
        ordered.drop("h")
        .mapInArrow(encode, "doc_id long, part int, part_start long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.stripe.size", stripe_bytes)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    stored = spark.read.schema("doc_id long, part int, part_start long, ids array<int>").orc(path)
    # One row for each part: its length is where its last document starts plus that document's ids.
    lengths = stored.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("n")).collect()
    starts, total = {}, 0
    for row in sorted(lengths):
        starts[row.part] = total
        total += row.n
    if not starts:
        return stored.select("doc_id", F.col("part_start").alias("start"), "ids")
    offsets = spark.createDataFrame(list(starts.items()), "part int, offset long")
    return stored.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "ids")


def id_checksums(stored: DataFrame) -> DataFrame:
    """Per stored document: its place, number of ids and their CRC-32 as little-endian 32-bit integers."""

    def checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            offsets = ids.offsets.to_numpy()
            body = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            sums = [zlib.crc32(body[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(checks, "doc_id long, start long, n_tokens long, ids_crc32 long")
