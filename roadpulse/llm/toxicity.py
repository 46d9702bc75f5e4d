"""Toxicity by a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts, and
digits or signs that stand for letters.  An Aho-Corasick automaton then finds
the lexicon's words and its exception phrases, inside which a word does not
count.  The score is a logistic function of the summed weights, as such and by length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import texts as tx
from roadpulse.session import new_work_dir

# Cyrillic and Greek letters that look like Latin ones, and full-width forms.
LOOKALIKES = {"а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

_FOLD = str.maketrans({**LOOKALIKES, **{chr(0xFF41 + i): chr(97 + i) for i in range(26)}})
_IN_WORD = re.compile(r"(?<![013457@$!])[013457@$!]++(?=[a-z])")
# What may be a word with substitutes at its end, such as bo55; an exclamation mark there is punctuation.
_AT_END = re.compile(r"(?<![a-z])[a-z]++[013457@$]++(?![\w@$])")
_WORD = re.compile(r"[^\W\d_]+")
_AS_LETTERS = str.maketrans(SUBSTITUTES)


def fold(text: str) -> str:
    """``text`` in lower case with look-alikes and substitutes as the letters they stand for.

    At the end of a word, digits and signs may stand for themselves too, so both readings are given, a NUL between them.
    """
    text = text.lower()
    if not text.isascii():
        text = text.translate(_FOLD)
    text = _IN_WORD.sub(lambda m: m[0].translate(_AS_LETTERS), text)
    return _AT_END.sub(lambda m: f"{m[0]}\0{m[0].translate(_AS_LETTERS)}", text)


@dataclass(frozen=True)
class Lexicon:
    """Weights of words, phrases that excuse a word inside them, and the logistic function of a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -2.0
    total_factor: float = 1.0
    density_factor: float = 0.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """The automaton of all words and phrases; None for an empty lexicon."""
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(word, (len(word), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if not len(found):
            return None
        found.make_automaton()
        return found


def matches(text: str, automaton: ahocorasick.Automaton | None) -> list[tuple[int, int, float]]:
    """Start, end and weight of the lexicon's words in a folded text, whole words outside exceptions only."""
    if automaton is None:
        return []
    hits, excused = [], []
    for last, (size, weight) in automaton.iter(text):
        start, end = last + 1 - size, last + 1
        if (start and text[start - 1].isalpha()) or (end < len(text) and text[end].isalpha()):
            continue
        (excused if weight is None else hits).append((start, end, weight))
    if not excused:
        return hits
    # A word is excused if an exception that begins no later ends no earlier.
    begins, ends = zip(*sorted((a, b) for a, b, _ in excused), strict=True)
    furthest = [0, *accumulate(ends, max)]
    return [h for h in hits if furthest[bisect_right(begins, h[0])] < h[1]]


def _features(text: str, automaton: ahocorasick.Automaton | None) -> tuple[float, float]:
    """The sum of weights found, and that sum for each 100 words; both dampened."""
    total = sum(w for _, _, w in matches(text, automaton))
    return np.log1p(total), np.log1p(100 * total / (text.count(" ") + 1))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` of about ``rows`` labelled documents at most, written as a table.

    The labels are sampled by a hash of ``doc_id``, so they are few enough to go to every task and no text is shuffled.
    """
    usable = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    path = new_work_dir(docs.sparkSession, "labelled")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def learn_lexicon(labelled: DataFrame, sample: int = 20_000, max_words: int = 2000, min_documents: int = 5, min_weight: float = 2.0) -> Lexicon:
    """Fit a lexicon to documents with ``text`` and ``toxic`` (0 or 1; rows with NULL are left out).

    Learns from about ``sample`` rows at most, picked by a hash of their text.  A word's weight is the logarithm of how
    much more often toxic documents hold it.  An exception is a word with a neighbour that at least ``min_documents``
    documents hold, none of them toxic.  With only one class present, nothing is learned and all scores are low.
    """
    known = labelled.where("toxic IS NOT NULL AND text IS NOT NULL").select("text", "toxic")
    classes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not classes.get(0) or not classes.get(1):
        return Lexicon({})
    share = min(1.0, sample / sum(classes.values()))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def tally(keys_of) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for batch in batches:
                for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                    counts[int(toxic)].update(keys_of(fold(text)))
            keys = sorted({*counts[0], *counts[1]})
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array([counts[0][k] for k in keys], pa.int64()), pa.array([counts[1][k] for k in keys], pa.int64())], ["key", "clean", "toxic"])

        return chosen.mapInArrow(run, "key string, clean long, toxic long").groupBy("key").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))

    n_clean, n_toxic = classes[0] * share, classes[1] * share
    weight = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1)))
    # A word must also be in a fair share of toxic documents, or rare words would enter by chance.
    enough = F.greatest(F.lit(min_documents), F.lit(0.02 * n_toxic))
    words = tally(lambda text: set(_WORD.findall(text))).withColumn("weight", weight)
    found = words.where((F.col("toxic") >= enough) & (F.col("weight") >= min_weight)).orderBy(F.desc("weight"), "key").limit(max_words).collect()
    weights = {r.key: float(r.weight) for r in found}
    plain = Lexicon(weights).automaton()

    def phrases(text: str) -> set[str]:
        out = set()
        for start, end, _ in matches(text, plain):
            left, right = text[max(0, start - 40) : start].split(" ")[-2:], text[end : end + 40].split(" ")[:2]
            out.update(p for p in (" ".join([*left, text[start:end]]), " ".join([text[start:end], *right[1:]])) if " " in p.strip() and p.strip() == p)
        return out

    harmless = tally(phrases).where((F.col("toxic") == 0) & (F.col("clean") >= min_documents)).orderBy(F.desc("clean"), "key").limit(max_words).collect()
    lexicon = Lexicon(weights, tuple(r.key for r in harmless))
    automaton = lexicon.automaton()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([_features(fold(t), automaton) for t in batch["text"].to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0].round(2)), pa.array(x[:, 1].round(2)), batch["toxic"].cast(pa.int32())], ["total", "density", "toxic"])

    measured = chosen.mapInArrow(measure, "total double, density double, toxic int").groupBy("total", "density", "toxic").count().collect()
    x, y, n = np.array([[1, r.total, r.density] for r in measured]), np.array([r.toxic for r in measured]), np.array([r["count"] for r in measured])
    return Lexicon(weights, lexicon.exceptions, *fit_logistic(x, y, n))


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, penalty: float = 1.0) -> list[float]:
    """Coefficients of a ridge logistic regression on rows ``x`` with classes ``y`` that occur ``n`` times."""
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-6, *[penalty] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (n * (y - p)) - ridge @ beta)
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return [float(b) for b in beta]


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``, from its whole text.

    NULL and empty texts score like a text without any word of the lexicon.  Rows are scored one by one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for part in tx.slices(batch, "text"):
                x = np.array([_features(fold(t or ""), automaton) for t in part["text"].to_pylist()]).reshape(-1, 2)
                logit = lexicon.bias + lexicon.total_factor * x[:, 0] + lexicon.density_factor * x[:, 1]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
