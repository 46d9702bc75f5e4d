"""Quality rules: does a text look like running prose of some language in the corpus?

Each language gets two reference histograms, counted over every document that
carries its tag: character classes, and its most common words.  A document is
rejected if one of its own histograms lies too far from that of its language by
Jensen-Shannon distance (square root of the divergence to base 2, between 0
and 1).  The distance of the words is divided by that of a text
without any common word of the language, as common words are only a part of all
words.  Short texts have noisy histograms, so each comparison has a least
length below which it passes.  Two plain rules come first: a least number of
words, and a largest share of words in repeated five-word windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm import texts as tx
from roadpulse.session import new_work_dir

CLASSES = ("lower", "upper", "digit", "blank", "line end", "punctuation", "symbol", "other letter")
_CLASS_OF = np.full(256, 6)
_CLASS_OF[ord("a") : ord("z") + 1] = 0
_CLASS_OF[ord("A") : ord("Z") + 1] = 1
_CLASS_OF[ord("0") : ord("9") + 1] = 2
_CLASS_OF[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 3
_CLASS_OF[0x0A] = 4
_CLASS_OF[list(b".,;:!?'\"()-")] = 5
_CLASS_OF[0xC0:] = 7
_CLASS_OF[0x80:0xC0] = -1  # inner bytes of a character

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, class_distance double, word_distance double"


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules.

    ``max_word_distance`` is relative: 1 is the distance of a text without any common word.  Languages whose common
    words make up less than ``min_common_share`` of all words, such as those written without blanks, are told by their
    characters only.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 50
    min_class_chars: int = 200
    max_class_distance: float = 0.3
    min_common_words: int = 50
    min_common_share: float = 0.1
    max_word_distance: float = 0.97


@dataclass(frozen=True)
class Reference:
    """Of one language: shares of the character classes, hashes of its common words in order, their shares."""

    kinds: np.ndarray
    common: np.ndarray
    share: np.ndarray


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    kind = _CLASS_OF[data]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    seen = kind >= 0
    n = len(CLASSES)
    return np.bincount(row[seen] * n + kind[seen], minlength=(len(offsets) - 1) * n).reshape(-1, n)


def _folded_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    upper = (data >= 65) & (data <= 90)
    return tx.span_hashes(data + (upper * np.uint8(32)), starts, ends)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and language: how often each character class and each word occurs, and all words."""
    for batch in batches:
        for part in tx.slices(batch, "text"):
            tags = part["lang"].dictionary_encode()
            code = tags.indices.to_numpy(zero_copy_only=False)
            data, offsets = tx.flat(part["text"])
            starts, ends, at = tx.words(data, offsets)
            hashes = _folded_hashes(data, starts, ends).view(np.int64)
            classes = _class_counts(data, offsets)
            of_word = np.repeat(code, np.diff(at))
            for k, tag in enumerate(tags.dictionary.to_pylist()):
                found, times = np.unique(hashes[of_word == k], return_counts=True)
                kinds = [*classes[code == k].sum(axis=0), times.sum()]
                keys = np.concatenate([np.arange(len(kinds)), found])
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([tag] * len(keys), pa.string()),
                        "is_word": np.arange(len(keys)) >= len(kinds),
                        "key": keys,
                        "n": np.concatenate([kinds, times]),
                    }
                )


def language_references(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The reference of every language tag: ``lang``, ``kinds``, ``common`` and ``share``, as in :class:`Reference`.

    Counts cover every document with a tag.  A language has one row, of ``common_words`` words at most.
    """
    counts = (
        docs.where("lang IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(_count_batches, "lang string, is_word boolean, key long, n long")
        .groupBy("lang", "is_word", "key")
        .agg(F.sum("n").alias("n"))
    )
    # Spark applies the limit on places before the shuffle too, so no task gathers a whole vocabulary.
    places = Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "key")
    top = counts.withColumn("place", F.row_number().over(places)).where(F.col("place") <= max(rules.common_words, len(CLASSES) + 1))
    of_classes = F.sort_array(F.collect_list(F.when(~F.col("is_word"), F.struct("key", "n"))))
    of_words = F.sort_array(F.collect_list(F.when(F.col("is_word") & (F.col("place") <= rules.common_words), F.struct("key", "n"))))
    rows = top.groupBy("lang").agg(of_classes.alias("classes"), of_words.alias("words")).where(F.size("words") > 0)
    # The last entry after the classes counts all words.
    of_kind = F.slice("classes.n", 1, len(CLASSES))
    total = F.aggregate(of_kind, F.lit(0).cast("long"), lambda a, n: a + n)
    return rows.select(
        "lang",
        F.transform(of_kind, lambda n: n / total).alias("kinds"),
        F.col("words.key").alias("common"),
        F.transform("words.n", lambda n: n / F.element_at("classes.n", -1)).alias("share"),
    )


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``p`` from ``q``."""
    mid = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / mid), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / mid), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def word_distances(row_of_word: np.ndarray, folded: np.ndarray, n_words: np.ndarray, reference: Reference) -> np.ndarray:
    """How far the words of each text lie from a language; 1 is a text without any common word."""
    place = np.minimum(np.searchsorted(reference.common, folded), len(reference.common) - 1)
    place = np.where(reference.common[place] == folded, place, len(reference.common))
    n = len(reference.common) + 1
    counts = np.bincount(row_of_word * n + place, minlength=len(n_words) * n).reshape(-1, n)
    share = np.append(reference.share, max(0.0, 1 - reference.share.sum()))
    return js_distance(counts / np.maximum(n_words, 1)[:, None], share) / js_distance(np.eye(n)[-1:], share)


def text_stats(texts: pa.Array, tags: pa.Array, references: dict[str, Reference], rules: Rules = Rules()) -> dict[str, np.ndarray]:
    """The measures of :data:`STATS` for each text; a distance that its language cannot tell is 0."""
    data, offsets = tx.flat(texts)
    starts, ends, at = tx.words(data, offsets)
    n_words = np.diff(at)
    solid = tx.in_word(data)
    hashes = tx.span_hashes(data, starts, ends)
    rows = np.arange(len(n_words))

    first, window = tx.windows(hashes, at, 5)
    of_window = np.searchsorted(at, first, side="right") - 1
    window = window ^ tx.mix(of_window.astype(tx.U64))
    order = np.argsort(window)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = window[order[1:]] == window[order[:-1]]
    again = first[order[same[1:] | same[:-1]]]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + 5, -1)
    repeats = tx.row_sums(np.cumsum(covered)[:-1] > 0, at)

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    row_of_line = np.repeat(rows, tx.row_sums(data == 10, offsets) + 1)
    # A line that begins where the next row begins still belongs to the row it ends.
    line_end = np.concatenate([line_start[1:], offsets[-1:]])
    is_last = np.append(row_of_line[1:] != row_of_line[:-1], True)[: len(line_start)]
    line_end = np.where(is_last, offsets[1:][row_of_line], line_end - 1)
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    row_of_line = row_of_line[has_word]
    lines = tx.span_hashes(data, line_start[has_word], line_end[has_word]) ^ tx.mix(row_of_line.astype(tx.U64))
    _, kept = np.unique(lines, return_index=True)
    dup_lines = np.bincount(row_of_line, minlength=len(rows)) - np.bincount(row_of_line[kept], minlength=len(rows))

    classes = _class_counts(data, offsets)
    class_share = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)
    folded = _folded_hashes(data, starts, ends).view(np.int64)
    row_of_word = np.repeat(rows, n_words)
    word_chars = tx.row_sums(solid & ((data & 0xC0) != 0x80), offsets)
    class_distance, word_distance = np.zeros(len(rows)), np.zeros(len(rows))
    coded = tags.dictionary_encode()
    code = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    by_language, words_by_language = np.argsort(code, kind="stable"), np.argsort(code[row_of_word], kind="stable")
    for k, tag in enumerate(coded.dictionary.to_pylist()):
        if (reference := references.get(tag)) is None:
            continue
        mine = by_language[slice(*np.searchsorted(code, [k, k + 1], sorter=by_language))]
        class_distance[mine] = js_distance(class_share[mine], reference.kinds)
        if reference.share.sum() >= rules.min_common_share:
            spoken = words_by_language[slice(*np.searchsorted(code[row_of_word], [k, k + 1], sorter=words_by_language))]
            word_distance[mine] = word_distances(np.searchsorted(mine, row_of_word[spoken]), folded[spoken], n_words[mine], reference)
    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": tx.row_sums(symbols, offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeats,
        "class_distance": class_distance,
        "word_distance": word_distance,
    }


def judge_quality(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Every row of ``docs`` with the measures of its text, ``base_failed`` and ``kept``.

    ``docs`` needs ``text`` and ``lang``; other columns pass through, and one
    named like a result column is replaced.  NULL, empty and blank texts have
    no words and fail.  Rows are judged one by one, so repeated rows agree.
    An empty table gives an empty result.  Rows without a language tag have no
    reference, so only the plain rules apply to them.
    """
    path = new_work_dir(docs.sparkSession, "languages")
    language_references(docs, rules).write.parquet(path)
    names = [part.split()[0] for part in STATS.split(", ")]
    added = {*names, "base_failed", "kept"}
    carried = [c for c in docs.columns if c not in added]
    schema = docs.select(*[f"`{c}`" for c in carried]).schema
    own = "reference"
    while own in carried:
        own += "_"
    # Spark sends the references to every task only if their table is small.
    references = docs.sparkSession.read.parquet(path).select("lang", F.struct("kinds", "common", "share").alias(own))
    referred = docs.select(*[f"`{c}`" for c in carried]).join(references, "lang", "left").select(*[f"`{c}`" for c in carried], own)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                first = dict(zip(reversed(part["lang"].to_pylist()), range(part.num_rows - 1, -1, -1), strict=True))
                found = {tag: part[own][i].as_py() for tag, i in first.items()}
                known = {tag: Reference(*[np.array(r[c]) for c in ("kinds", "common", "share")]) for tag, r in found.items() if r}
                stats = text_stats(part["text"], part["lang"], known, rules)
                yield pa.RecordBatch.from_arrays([*[part[c] for c in carried], *[pa.array(stats[n]) for n in names]], [*carried, *names])

    out = referred.mapInArrow(measure, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema] + [STATS]))
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    odd_characters = (F.col("word_chars") >= rules.min_class_chars) & (F.col("class_distance") > rules.max_class_distance)
    odd_words = (F.col("n_words") >= rules.min_common_words) & (F.col("word_distance") > rules.max_word_distance)
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & ~odd_characters & ~odd_words)
