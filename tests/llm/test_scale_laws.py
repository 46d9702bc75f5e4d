"""Laws that hold for any layout, any group size and any kind of text."""

import re
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roadpulse.llm import contamination, mixing, neardup, quality, texts, toxicity, warc


def test_the_mix_does_not_depend_on_files_and_tasks(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    layouts = (docs, docs.repartition(7, "text"), docs.orderBy(F.desc("n_chars")))
    taken = [{r.doc_id: r.taken for r in mixing.mix_sources(d, mixing.word_count(F.col("text"))).collect()} for d in layouts]
    assert taken[0] == taken[1] == taken[2] and len(set(taken[0].values())) > 10


def test_texts_with_one_common_chunk_meet_in_any_group(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 16, 128).astype(np.uint16)
    signatures = []
    for _ in range(9):
        one = base.copy()
        one[4:40] = rng.integers(0, 1 << 16, 36)  # the other chunks that are looked up all differ
        signatures.append(one)
    key = int(neardup.chunk_keys(base[None, :40]).view(np.int64)[0, 0])
    for split_above in (100, 4, 2):
        parts = -(-9 // split_above)
        rows = [
            (key, min(i % parts, other), max(i % parts, other), i % parts, i, i, 500, bytearray(s.tobytes()))
            for i, s in enumerate(signatures)
            for other in range(parts)
        ]
        members = spark.createDataFrame(rows, "key long, low int, high int, part int, rep long, component long, n_shingles long, signature binary")
        found = sorted(tuple(sorted((r.rep, p))) for r in neardup.close_texts(members, neardup.Settings(block_rows=2)).collect() for p in r.partners)
        assert found == [(a, b) for a in range(9) for b in range(a + 1, 9)]


def _fewest_edits(item, text):
    """Edits between ``item`` and the closest part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        before, row[0] = row[0], i + 1
        for j, b in enumerate(text):
            before, row[j + 1] = row[j + 1], min(before + (a != b), row[j + 1] + 1, row[j] + 1)
    return min(row)


def test_leaks_equal_an_edit_search():
    rng = np.random.default_rng(6)
    letters = np.array(list("abcdefgh  \n"))
    items = ["".join(rng.choice(letters, n)).strip() + "x" for n in rng.integers(45, 120, 12)]
    docs = []
    for k in range(40):
        copy = list(items[k % 12])
        for _ in range(k // 6):
            copy[rng.integers(len(copy))] = ["", "z", "zz"][rng.integers(3)]
        docs.append("".join(rng.choice(letters, 50)) + "".join(copy).replace(" ", "   " if k % 2 else " ") + "".join(rng.choice(letters, 30)))
    index = contamination.build_index(list(enumerate(items)), 0.08, common=1)
    found = {(r, i): edits for r, i, edits, _ in contamination.find_items(*texts.flat(pa.array(docs)), index)}
    fold = lambda t: re.sub(r"\s+", " ", t.lower())
    edits = {(r, i): _fewest_edits(fold(item), fold(doc)) for r, doc in enumerate(docs) for i, item in enumerate(items)}
    assert found == {(r, i): n for (r, i), n in edits.items() if n <= index.budgets[i]} and len(found) > 20


def test_indented_source_code_is_searched_in_bounded_time():
    # Made-up source code: every line begins with blanks, and some words are in most lines.
    rng = np.random.default_rng(8)
    names = ["".join(map(chr, rng.integers(97, 123, n))) for n in rng.integers(3, 12, 3000)]
    forms = ["return self.{}({})", "if {} is None: {} = self", "for {} in {}:", "{} = {}.get()"]
    line = lambda: " " * 4 * int(rng.integers(1, 8)) + forms[rng.integers(4)].format(*(names[i] for i in rng.integers(0, 3000, 2)))
    items = ["\n".join(line() for _ in range(12)) for _ in range(200)]
    code = "\n".join(line() for _ in range(20_000))
    index = contamination.build_index(list(enumerate(items)), 0.08)
    start = time.monotonic()
    found = contamination.find_items(*texts.flat(pa.array([code, f"x\n{items[5]}\n", items[7].replace("    ", "\t")])), index)
    assert [(r, i, edits) for r, i, edits, _ in found] == [(1, 5, 0), (2, 7, 0)]
    assert time.monotonic() - start < 30


def test_each_of_many_languages_has_its_own_reference(spark):
    # Made-up languages: each has ten common words of its own and rare ones; one text each is in another language.
    draw = np.random.default_rng(11)

    def text(lang: int) -> str:
        return " ".join(f"c{chr(97 + w)}{'x' * (lang % 7)}{lang}" if w < 10 else f"r{draw.integers(10**9)}" for w in draw.integers(0, 25, 120))

    rows = [(10 * lang + i, text(lang + 1 if i == 9 else lang), f"l{lang}") for lang in range(300) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = {r.doc_id: (r.kept, r.class_distance, r.word_distance) for r in quality.judge_quality(docs).collect()}
    few = {r.doc_id: (r.kept, r.class_distance, r.word_distance) for r in quality.judge_quality(docs.where("doc_id < 40")).collect()}
    assert few == {i: judged[i] for i in few}
    assert {i for i, (kept, *_) in judged.items() if not kept} == {i for i in judged if i % 10 == 9}


def test_distances_equal_those_of_whole_histograms(spark):
    lines = ["the cat and the dog, the end of it all. " * 2, "The 42 dogs & a cat\n", "zz yy the"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(lines)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.word_distance for r in quality.judge_quality(docs, quality.Rules(common_words=1)).collect()}
    words = [t.lower().split() for t in lines]
    the = sum(w.count("the") for w in words) / sum(map(len, words))

    def distance(p: float, q: float) -> float:
        kl = lambda a, b: sum(x * np.log2(x / y) for x, y in zip(a, b, strict=True) if x)
        p, q = (p, 1 - p), (q, 1 - q)
        mid = [(x + y) / 2 for x, y in zip(p, q, strict=True)]
        return np.sqrt((kl(p, mid) + kl(q, mid)) / 2)

    for i, w in enumerate(words):
        assert abs(got[i] - distance(w.count("the") / len(w), the) / distance(0, the)) < 1e-9


def test_web_addresses_come_back_as_they_are(spark, scratch):
    # Made-up addresses: escapes, blanks, line breaks, other scripts.
    urls = ["http://a.org/x%20y?q=%2Fb", "http://a.org/x y", "http://a.org/a\r\nb%0D", "http://a.org/é: ü", "", None]
    pages = [(i, u, f"page {i}") for i, u in enumerate(urls)]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch}")
    archived = warc.read_pages(spark, f"file://{scratch}", ["page_id", "url", "payload_bytes"])
    assert {r.page_id: (r.url, r.payload_bytes) for r in archived.collect()} == {i: (u, 6) for i, u in enumerate(urls)}
    assert [r.page_id for r in archived.where(archived.url == urls[0]).collect()] == [0]


def test_archives_without_pages(spark, scratch):
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{scratch}")
    assert warc.read_pages(spark, f"file://{scratch}").count() == 0


def test_substitutes_at_the_end_of_a_word():
    # Harmless stand-ins for a lexicon: "boss", "pea".
    automaton = toxicity.Lexicon({"boss": 1.0, "pea": 1.0}, ("big boss",)).automaton()
    found = lambda text: len(toxicity.matches(toxicity.fold(text), automaton))
    assert [found(t) for t in ("bo55", "BO$$.", "b0$$!", "pe4", "pe@ soup", "boss!", "boss7", "bo55x", "big boss", "bo 55")] == [1, 1, 1, 1, 1, 1, 1, 0, 0, 0]
    started = time.monotonic()
    assert found("big boss " * 50_000 + "boss") == 1
    assert found("b" * 1_000_000 + "5" * 1_000_000) == 0
    assert time.monotonic() - started < 20


def test_toxicity_of_odd_tables(spark):
    rows = spark.createDataFrame([("fine", 0), (None, 1), (None, None)], "text string, toxic int")
    lexicon = toxicity.learn_lexicon(rows)
    assert lexicon.weights == {}
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "fine")], "doc_id long, text string")
    scores = {r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert len(scores) == 1 and max(scores) < 0.5
    assert toxicity.score_toxicity(docs.limit(0), lexicon).count() == 0
