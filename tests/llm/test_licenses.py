import random
import re

from carelake.llm.licenses import NOTICES, find_licenses


def runs(text):
    words = ["version" if word == "v" else word for word in re.findall(r"[^\W_]+", (text or "").lower())]
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def test_equals_comparing_every_notice(spark):
    rng = random.Random(5)
    texts = [None, "", "All rights", "ALL RIGHTS\n * reserved", "rights reserved all rights", "x " * 30_000]
    for _, notice, *_ in NOTICES:
        for edits in (0, 1, 3):
            words = notice.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "other"
            texts.append(f"some text before\n# {chr(10).join(words)} and after " * rng.choice([1, 2]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licenses_runs int")
    rows = find_licenses(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = runs(texts[row.doc_id])
        expected = {name for name, notice, *phrases in NOTICES if len(runs(notice) & own) >= 0.75 * len(runs(notice)) and all(runs(p) <= own for p in phrases)}
        assert row.licenses == sorted(expected), texts[row.doc_id]
    assert find_licenses(docs.limit(0)).count() == 0


def test_similar_licenses_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    cases = [("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"), ("This work is licensed under the GNU General Public License v3.0", "GPL-3.0"),
             ("This work is licensed under the GNU General Public License (GPL), version 3", "GPL-3.0"), ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
             (gnu.format("General"), "GPL"), (gnu.format("Lesser General"), "LGPL"), (gnu.format("Library General"), "LGPL"), (gnu.format("Affero General"), "AGPL"),
             (creative.format(""), "CC-BY-4.0"), (creative.format("-ShareAlike"), "CC-BY-SA-4.0"), (creative.format("-NonCommercial-NoDerivatives"), "CC-BY-NC-ND-4.0"),
             ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"), ("Licensed under the Apache License, Version 2.1.", None),
             ("subject to the terms of the Mozilla Public License, version 2.0. This Source Code Form is subject to the", "MPL-2.0")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = [r.licenses for r in find_licenses(docs).orderBy("doc_id").collect()]
    assert found == [[name] if name else [] for _, name in cases]
