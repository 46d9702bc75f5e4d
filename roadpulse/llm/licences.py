"""Licence notices in documents: a trained classifier of paragraphs, confirmed by templates.

A paragraph is a line of text, or a run of lines over which a notice is wrapped.
A sparse logistic regression on hashed word
n-grams (one to three words) tells the licence families apart from each other
and from ordinary text.  It is trained on variants of public notices and on
every line of the corpus that it may have to judge; these also set how sure it
must be.  A prediction counts only if the paragraph also holds most of the word
pairs of some notice of that family.  All work on the corpus stays in the JVM.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Public notices by licence family, as their licences or their usual short forms word them.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    "AGPL": ("Licensed under the GNU Affero General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."),
    "LGPL": ("Licensed under the GNU Lesser General Public License, version 2.1.", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."),
    "BSD": ("Released under the 3-Clause BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    "ISC": ("Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    "MPL": ("Licensed under the Mozilla Public License, version 2.0.", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "CC BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC BY-ND": ("Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "CC BY-NC-SA": ("Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "CC BY-NC-ND": ("Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
}
# Titles of licences; they count only where they make up a paragraph, not inside other sentences.
TITLES = {
    "MIT": ("MIT License", "The MIT License (MIT)"),
    "Apache-2.0": ("Apache License", "Apache License Version 2.0, January 2004"),
    "GPL": ("GNU General Public License", "GNU General Public License Version 3, 29 June 2007"),
    "AGPL": ("GNU Affero General Public License", "GNU Affero General Public License Version 3, 19 November 2007"),
    "LGPL": ("GNU Lesser General Public License", "GNU Lesser General Public License Version 3, 29 June 2007"),
    "BSD": ("BSD 3-Clause License", "BSD 2-Clause License", "The 3-Clause BSD License"),
    "ISC": ("ISC License",),
    "MPL": ("Mozilla Public License Version 2.0",),
    "CC BY": ("Creative Commons Attribution 4.0 International",),
    "CC BY-SA": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC BY-NC": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC BY-ND": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC BY-NC-SA": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",),
    "CC BY-NC-ND": ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",),
}
FAMILIES = ("unknown", *NOTICES)
# Words too common to tell a notice from other text.
COMMON_WORDS = frozenset("a and any are be by can for in is it may not of or that the this to under with you".split())
MIN_TEMPLATE_SHARE = 0.6


@dataclass(frozen=True)
class LicenceModel:
    """A trained classifier, the least probability that counts as a prediction, and how word runs become features.

    Runs are hashed to ``features`` places, of which the classifier sees those in ``chosen``.
    """

    classifier: LogisticRegressionModel
    threshold: float
    features: int
    chosen: list[int]


def words_of(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def word_runs(words: Column, longest: int) -> Column:
    """All runs of one to ``longest`` words, or only of ``longest`` == 2 if asked for pairs."""
    runs = [words]
    for n in range(2, longest + 1):
        shifted = [F.slice(words, i + 1, F.greatest(F.size(words) - n + 1, F.lit(0))) for i in range(n)]
        joined = shifted[0]
        for other in shifted[1:]:
            joined = F.zip_with(joined, other, lambda a, b: F.concat_ws(" ", a, b))
        runs.append(joined)
    return F.concat(*runs)


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line")).withColumn("words", words_of(F.col("line"))).where(F.size("words") > 0)


def _hashed(rows: DataFrame, features: int) -> DataFrame:
    return HashingTF(numFeatures=features, binary=True, inputCol="runs", outputCol="hashed").transform(rows.withColumn("runs", word_runs(F.col("words"), 3)))


def _featured(rows: DataFrame, features: int, chosen: list[int]) -> DataFrame:
    return VectorSlicer(inputCol="hashed", outputCol="features", indices=chosen).transform(_hashed(rows, features))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(FAMILIES.index(f), n, group is TITLES) for group in (NOTICES, TITLES) for f, notices in group.items() for n in notices]
    pairs = F.array_distinct(F.filter(word_runs(words_of(F.col("notice")), 2), lambda r: r.contains(" ")))
    return spark.createDataFrame(rows, "label int, notice string, is_title boolean").withColumn("pairs", pairs)


def _wrapped(docs: DataFrame, has_word: Callable[[Column], Column], min_template_share: float) -> DataFrame:
    """Notices that no single line holds: ``doc_id``, ``paragraph`` (their first line) and their ``words``.

    A line begins a notice if it adds to what the lines after it hold of the notice, and the line before adds nothing.
    """
    # Each line has a word at least, so this many lines hold a notice with as many other words between its own.
    reach = 2 * max(len(re.findall("[A-Za-z0-9]+", n)) for notices in NOTICES.values() for n in notices)
    templates = F.broadcast(_templates(docs.sparkSession).where("NOT is_title").agg(F.collect_list("pairs").alias("notices")))
    share = lambda words: lambda pairs: template_share(words, pairs)
    known = lambda words: F.array(F.array_intersect(F.flatten("notices"), word_runs(words, 2)))
    holds = lambda words: F.exists(known(words), lambda found: F.exists("notices", lambda pairs: F.size(F.array_intersect(pairs, found)) >= min_template_share * F.size(pairs)))
    # A line that holds a notice by itself is found as such and adds nothing to its neighbours.
    alone = lambda line: has_word(line) & holds(words_of(line))
    line = lambda text, i: F.struct(i.alias("paragraph"), F.when(alone(text), F.array(F.lit(""))).otherwise(words_of(text)).alias("words"))
    # Few documents hold enough of a notice anywhere, and fewer outside such lines; only these are searched line by line.
    lines = docs.crossJoin(templates).where(holds(words_of(F.col("text")))).select("doc_id", "notices", F.filter(F.transform(F.split("text", "\n"), line), lambda x: F.size(x["words"]) > 0).alias("lines"))
    lines = lines.where(holds(F.flatten(F.transform("lines", lambda x: x["words"]))))
    words_from = lambda start, n: F.flatten(F.transform(F.slice("lines", start, n), lambda x: x["words"]))
    start = lambda x, k: F.struct(x["paragraph"].alias("paragraph"), words_from(F.greatest(k, F.lit(1)), F.when(k > 0, 1).otherwise(0)).alias("before"), x["words"].alias("line"), F.slice(words_from(k + 2, F.lit(reach)), 1, reach).alias("after"))
    rows = lines.select("doc_id", "notices", F.inline(F.transform("lines", start))).withColumn("all", F.concat("line", "after"))
    rows = rows.where(has_word(F.array_join("all", " "))).withColumn("runs", word_runs(F.col("all"), 2))
    held = F.filter("notices", lambda pairs: F.size(F.array_intersect(pairs, F.col("runs"))) >= min_template_share * F.size(pairs))
    likely = rows.withColumn("held", held).where(F.size("held") > 0)
    begun = F.filter("held", lambda pairs: (share(F.col("all"))(pairs) > share(F.col("after"))(pairs)) & (share(F.col("all"))(pairs) >= share(F.concat("before", "all"))(pairs)))
    ranked = F.sort_array(F.transform(begun, lambda pairs: F.struct(share(F.col("all"))(pairs).alias("share"), pairs.alias("pairs"))), asc=False)
    # The notice itself reaches from the first to the last of its word pairs.
    found = likely.select("*", F.explode(F.slice(ranked, 1, 1)).alias("best"))
    found = found.withColumn("at", F.filter(F.transform("all", lambda w, i: F.when(F.array_contains("best.pairs", F.concat_ws(" ", w, F.get("all", i + 1))), i)), lambda i: i.isNotNull()))
    return found.select("doc_id", "paragraph", F.slice("all", F.array_min("at") + 1, F.array_max("at") - F.array_min("at") + 2).alias("words"))


def template_share(words: Column, pairs: Column) -> Column:
    """How much of a notice's word pairs a paragraph holds."""
    return F.size(F.array_intersect(pairs, word_runs(words, 2))) / F.size(pairs)


def _has_telling_word(min_template_share: float) -> Callable[[Column], Column]:
    """Whether a text has any of the words without which no notice can be confirmed."""
    needed = telling_words(min_template_share)
    return lambda text: F.exists(F.array(F.lower(text)), lambda low: reduce(or_, [F.contains(low, F.lit(w)) for w in needed]))


def train(docs: DataFrame, variants: int = 60, features: int = 1 << 14, false_share: float = 0.0005) -> LicenceModel:
    """Fit the classifier on ``variants`` of each notice with words missing, and on the ordinary lines of all documents.

    Lines without any telling word are never reported, so the classifier need not learn them.  The threshold is what
    only ``false_share`` of all lines exceed, one half at least.
    """
    templates = _templates(docs.sparkSession)
    # Only word runs of notices are features, so that the training rows stay small beside the corpus.
    notices = _hashed(templates.select(words_of(F.col("notice")).alias("words")), features)
    chosen = sorted({int(i) for row in notices.select("hashed").collect() for i in row.hashed.indices})
    copies = templates.withColumn("variant", F.explode(F.sequence(F.lit(1), F.lit(variants)))).withColumn("all", words_of(F.col("notice")))
    # Later variants miss more words; the first is the notice itself.
    kept = F.filter("all", lambda w, i: F.pmod(F.xxhash64(w, i, "variant"), F.lit(4 * variants)) >= F.col("variant") - 1)
    # Titles are too short to miss words.
    positive = copies.select(F.col("label").cast("double").alias("label"), F.when(F.col("is_title"), F.col("all")).otherwise(kept).alias("words"))

    has_word = _has_telling_word(MIN_TEMPLATE_SHARE)
    lines = _paragraphs(docs.where(has_word(F.col("text")))).where(has_word(F.col("line"))).select("words")
    # Lines that are notices themselves would teach the wrong class.
    looks_licensed = F.exists(F.col("words"), lambda w: w.startswith("licen") | w.isin("redistribute", "redistribution", "hereby"))
    ordinary = lines.where(~looks_licensed).select(F.lit(0.0).alias("label"), "words")
    # Rows with equal features are one row with their number.
    training = _featured(positive.union(ordinary), features, chosen).groupBy("label", "features").agg(F.count(F.lit(1)).alias("n")).persist()
    sizes = {r.is_notice: r.n for r in training.groupBy((F.col("label") > 0).alias("is_notice")).agg(F.sum("n").alias("n")).collect()}
    # However large the corpus is, its lines weigh as much as the notices.
    weight = F.col("n") * F.when(F.col("label") > 0, 1.0).otherwise(sizes[True] / sizes.get(False, 1))
    model = LogisticRegression(maxIter=30, regParam=1e-4, standardization=False, family="multinomial", weightCol="weight").fit(training.withColumn("weight", weight))

    has_text = lambda line: F.lower(line).rlike("[a-z0-9]")
    allowed = false_share * (docs.agg(F.sum(F.size(F.filter(F.split("text", "\n"), has_text)))).first()[0] or 0)
    surest = F.array_max(F.slice(vector_to_array("probability"), 2, len(FAMILIES)))
    found = model.transform(training.where("label = 0")).select((F.ceil(surest * 1000) / 1000).alias("p"), "n").where("p > 0.5")
    threshold = 0.5
    for p, n in found.groupBy("p").agg(F.sum("n")).orderBy(F.desc("p")).collect():
        allowed -= n
        if allowed < 0:
            threshold = p
            break
    training.unpersist()
    return LicenceModel(model, threshold, features, chosen)


def telling_words(min_template_share: float) -> list[str]:
    """Words of which a paragraph must hold one at least to be confirmed by any notice.

    For each notice they are in so many of its word pairs that the others are too few to confirm it.
    """
    notices = [re.findall("[a-z0-9]+", n.lower()) for group in (*NOTICES.values(), *TITLES.values()) for n in group]
    spread = Counter(w for group in NOTICES.values() for n in group for w in set(re.findall("[a-z0-9]+", n.lower())))
    chosen: set[str] = set()
    for words in notices:
        pairs = set(zip(words[:-1], words[1:], strict=True))
        for word in sorted(set(words), key=lambda w: (w in COMMON_WORDS, w.isdigit(), -spread[w], -len(w), w)):
            if sum(not chosen.intersection(p) for p in pairs) < min_template_share * len(pairs):
                break
            chosen.add(word)
    return sorted(w for w in chosen if not any(other in w and other != w for other in chosen))


def find_licences(docs: DataFrame, model: LicenceModel, min_template_share: float = MIN_TEMPLATE_SHARE) -> DataFrame:
    """Licence notices: ``doc_id``, ``paragraph`` (number of its first line, from 0), ``family``, ``probability``, ``template_share``.

    One row for each notice; documents without one have no row. NULL and empty texts have none. Repeated rows repeat
    their notices.
    """
    # Text without any of these words cannot be confirmed below, so it need not be classified.
    has_word = _has_telling_word(min_template_share)
    told = docs.where(has_word(F.col("text"))).select("doc_id", "text")
    lines = _paragraphs(told).where(has_word(F.col("line"))).select("doc_id", "paragraph", "words")
    candidates = lines.union(_wrapped(told, has_word, min_template_share))
    scored = model.classifier.transform(_featured(candidates, model.features, model.chosen)).withColumn("chances", vector_to_array("probability"))
    likely = scored.where((F.col("prediction") > 0) & (F.array_max("chances") >= model.threshold)).select("doc_id", "paragraph", "words", F.col("prediction").cast("int").alias("label"), F.array_max("chances").alias("probability"))
    families = F.array(*[F.lit(f) for f in FAMILIES])
    # The templates are a fixed handful of rows.
    shares = F.broadcast(_templates(docs.sparkSession).groupBy("label").agg(F.collect_list(F.struct("pairs", "is_title")).alias("notices")))
    # Beside a title's own words, one for each pair and one more, a paragraph may hold two.
    fits = lambda notice: ~notice["is_title"] | (F.size("words") <= F.size(notice["pairs"]) + 3)
    best = F.array_max(F.transform("notices", lambda notice: F.when(fits(notice), template_share(F.col("words"), notice["pairs"])).otherwise(0.0)))
    return likely.join(shares, "label").select("doc_id", "paragraph", families[F.col("label")].alias("family"), "probability", best.alias("template_share")).where(F.col("template_share") >= min_template_share)
