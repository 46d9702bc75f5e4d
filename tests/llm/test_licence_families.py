"""Licences with nearly the same words are told apart."""

from roadpulse.llm import licences

HEADERS = {
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License.",
    "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use.',
    "CC BY": "This work is licensed under the Creative Commons Attribution 4.0 International License.",
    "CC BY-SA": "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC BY-NC": "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC BY-ND": "This work is licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC BY-NC-SA": "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC BY-NC-ND": "This work is licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
}
OTHERS = ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0.", "All rights reserved. No part of this text may be copied."]


def test_each_header_gets_its_own_family(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    names = [*HEADERS, *[None] * len(OTHERS)]
    texts = spark.createDataFrame(list(enumerate([*HEADERS.values(), *OTHERS])), "doc_id long, text string")
    found = licences.find_licences(texts, licences.train(docs))
    assert {names[r.doc_id]: r.family for r in found.collect()} == {name: name for name in HEADERS}
    assert licences.find_licences(texts.limit(0), licences.train(docs, variants=2)).count() == 0


def test_one_line_among_many_documents_counts_in_training(spark):
    # Made up: a rule for jam jars in the words of a notice, the only such line of the corpus.
    rule = "Use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: wash the jars."
    jars = spark.createDataFrame([(-1, rule)], "doc_id long, text string")
    docs = jars.union(spark.range(12_000).selectExpr("id", "concat('We use jar ', id, ' for plums.')"))
    assert licences.find_licences(jars, licences.train(jars.limit(0), variants=5)).count() == 1
    assert licences.find_licences(jars, licences.train(docs, variants=5, false_share=0.0)).count() == 0
