"""Text operators against brute force, round trips and held-out labels, on made-up rows and the small tables."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm import contamination, licences, mixing, neardup, quality, queries, sharding, substrings, texts, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, slot string"


def _words(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: NULLs, empty and blank texts, repeats, a very long text, a clashing column."""
    base = _words(200, 1)
    rows = [(1, base), (2, base), (3, base + " more"), (4, None), (5, ""), (6, " \n\t"), (7, "short one"), (8, "Short ONE"), (9, _words(30_000, 2)), (9, _words(30_000, 2)), (None, _words(50, 3)), (10, "é" * 500)]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", None if i == 7 else "s1", "x") for i, t in rows], SCHEMA)


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 100_000), (None, "u", "lone")]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch and f"file://{scratch}")
    got = {r.page_id: r for r in warc.read_pages(spark, f"file://{scratch}").collect()}
    digest = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, _, h in pages}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in got.items()} == {i: (len((h or "").encode()), digest[i]) for i, _, h in pages}
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}
    assert bytes(got[2].payload).decode() == "<p>é</p>" and got[1].payload is None and got[1].url == "http://a/ b"
    kinds = warc.read_pages(spark, f"file://{scratch}", ["page_id", "record_type"]).where("record_type = 'revisit'")
    assert {r.page_id for r in kinds.collect()} == {1, 3}


def test_shards_are_even_and_whole(spark, odd):
    rows = sharding.shuffle_into_shards(odd, 5, bin_rows=2).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == odd.count() and sorted(map(len, slots.values())) == [2, 2, 2, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(odd.limit(0), 5).count() == 0


def test_partition_counts_add_up():
    sizes, bins = np.array([5, 0, 9, 2]), np.array([4, 4, 8])
    matrix = np.array([sharding.partition_counts(sizes, bins, p, 3) for p in range(4)])
    assert (matrix.sum(axis=1) == sizes).all() and (matrix.sum(axis=0) == bins).all()
    draws = [sharding._draw(np.random.default_rng(i), 10**9, 3 * 10**9, 10**6) for i in range(200)]
    assert abs(np.mean(draws) - 250_000) < 150


def test_token_ids_equal_those_of_whole_texts(spark, small_dir):
    got = {r.doc_id: r for r in queries.document_token_ids(spark, small_dir).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    start = 0
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        r = got[row.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("crowded_bytes", [1 << 22, 300, 0])
def test_repeated_strings_go_as_by_brute_force(spark, crowded_bytes):
    shared = _words(40, 5)
    texts = [None, "", "short", shared + "A", "b" + shared, _words(30, 6) + shared[10:150] + "é", "z" * 350, _words(30, 6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in substrings.without_repeats(docs, crowded_bytes=crowded_bytes).collect()}
    seen = set()
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = set()
        for at in range(len(body) - 99):
            if body[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(body[at : at + 100])
        assert got[i] == bytes(b for at, b in enumerate(body) if at not in gone)


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = queries.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.93


def test_toxic_words_in_disguise_and_exceptions():
    # Made-up lexicon; the spellings imitate attempts to get past a filter.
    automaton = toxicity.Lexicon({"idiot": 2.0}, ("idiot board",)).automaton()
    found = lambda text: len(toxicity.matches(toxicity.fold(text), automaton))
    assert [found(t) for t in ("1d10t", "іdіоt!", "idiotic", "an idiot board", "Idiot idiot", "")] == [1, 1, 0, 0, 2, 0]


def test_mix_meets_targets(spark, odd, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    mix = mixing.mix_sources(docs, mixing.word_count(F.col("text"))).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.col("taken") - 3 * F.col("size")).alias("over"))
    assert all(abs(r.taken - r.target) <= 130 and r.over <= 0 for r in mix.collect())
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 90)], "source string, source_size long")
    assert {r.source: round(r.target, 3) for r in mixing.source_targets(sizes).collect()} == {"a": 30.0, "b": 800.0, None: 270.0}
    assert mixing.mix_sources(odd, mixing.word_count(F.col("text"))).count() == odd.count()
    assert mixing.mixed_documents(odd.limit(0)).count() == 0


def test_near_duplicates_do_not_depend_on_how_groups_are_split(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = [
        {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, settings).collect()}
        for settings in (neardup.Settings(), neardup.Settings(split_above=2, block_rows=2))
    ]
    assert found[0] == found[1]


def test_near_duplicates_equal_brute_force(spark, small_dir, odd):
    sets = {}
    for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        words = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.split(r"[\x20\x09-\x0D]+", r.text or "") if w]
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b]) if a < b else 0
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_groups(spark, small_dir).collect()}
    assert got == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    few = {r.doc_id: r.component_id for r in neardup.near_duplicates(odd).collect()}
    assert few == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, None: None, 10: 10}


def test_licence_notices(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # Made-up lines beside real notices: the words alone do not make a notice.
    extra = spark.createDataFrame([(-1, "x\nReleased under the MIT license"), (-2, "Her driver's license was released to the public."), (-3, None), (-4, "")], "doc_id long, text string")
    found = licences.find_licences(docs.select("doc_id", "text").union(extra), licences.train(docs, variants=20)).collect()
    expected = {r.doc_id for r in docs.where("text rlike 'Licensed under|licensed under the|Released under the'").collect()}
    assert {r.doc_id for r in found} == expected | {-1}


def test_leaks_with_edits(spark, odd):
    item = _words(20, 9)
    edited = item[:50] + "XY" + item[51:]
    docs = spark.createDataFrame([(1, f"a {item} b"), (2, f"{_words(60, 8)} {edited.upper()}"), (3, _words(100, 7)), (4, None), (5, item[:60])], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in contamination.find_leaks(docs, bench).collect()) == [(1, 7, 0), (2, 7, 2)]
    assert {r.doc_id for r in contamination.without_leaks(docs, bench).collect()} == {3, 4, 5}
    assert contamination.find_leaks(docs, bench.limit(0)).count() == 0 and contamination.without_leaks(odd, bench).count() == odd.count()


def test_leaks_do_not_depend_on_the_text_before():
    item = _words(20, 9)
    index = contamination.build_index([(7, item)], 0.08)
    for size in range(200, 250):
        data, offsets = texts.flat(pa.array([_words(40, 8)[:size] + item[:10], item + " end"]))
        assert contamination.find_items(data, offsets, index) == [(1, 0, 0, len(item))]


def test_quality_measures(spark, odd):
    text = "a b c d e\nx a b c d e\n\n#1\nx a b c d e\n é"
    docs = spark.createDataFrame([(1, text, "en"), (2, None, "en"), (3, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in quality.judge_quality(docs).collect()}
    assert got == {1: (19, 20, 1, 1, 17, True), 2: (0, 0, 0, 0, 0, True), 3: (0, 0, 0, 0, 0, True)}
    assert quality.judge_quality(odd).count() == odd.count() and quality.judge_quality(odd.limit(0)).count() == 0


def test_quality_rejects_text_without_common_words(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up texts: random letters, and a language without blanks whose sentences hardly repeat.
    signs = np.random.default_rng(4).integers(0x4E00, 0x9000, (40, 60, 8))
    unspaced = [(-10 - i, " ".join("".join(map(chr, s)) for s in text), "zh") for i, text in enumerate(signs)]
    judged = quality.judge_quality(docs.union(spark.createDataFrame([(-1, _words(300, 4), "en"), *unspaced], docs.schema)))
    kept = {r.doc_id: r.kept for r in judged.where("NOT base_failed AND n_words >= 50").collect()}
    assert not kept[-1] and all(kept[i] for i, _, _ in unspaced)
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r.doc_id in kept}
    assert not [i for i, q in good.items() if q == 0 and kept[i]]
    assert np.mean([kept[i] for i, q in good.items() if q == 1]) > 0.99


def test_licence_notices_over_several_lines(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    # Real headers as source files wrap them; the other lines are made up.
    mit = "The MIT License (MIT)\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights"
    gpl = "# A tool of the town\n#\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    bsd = "BSD 3-Clause License\n\n * Redistribution and use in source and binary\n * forms, with or without modification, are\n * permitted provided that the following\n * conditions are met:"
    plain = "The town is under the hill.\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0.\nAll of the rest is of the town."
    extra = spark.createDataFrame([(-1, mit), (-2, gpl), (-3, bsd), (-4, plain), (-5, "MIT License")], "doc_id long, text string")
    found = licences.find_licences(extra, licences.train(docs, variants=20)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(-5, 0, "MIT"), (-4, 1, "MIT"), (-4, 2, "Apache-2.0"), (-3, 0, "BSD"), (-3, 2, "BSD"), (-2, 2, "GPL"), (-1, 0, "MIT"), (-1, 2, "MIT")]
