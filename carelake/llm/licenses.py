"""License notices in texts, found by their words however lines are wrapped or commented."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 3
GNU = [("GPL", "General", ["2", "3"]), ("LGPL", "Lesser General", ["2.1", "3"]), ("AGPL", "Affero General", ["3"])]
CREATIVE_COMMONS = {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
# Notices by which texts name their license: (license, notice, phrases that tell it from similar licenses).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction", "to deal in the Software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    *((f"{code}-{version if '.' in version else version + '.0'}", f"This work is licensed under the GNU {name} Public License{also}, version {version}.", f"GNU {name} Public License{also}, version {version}")
      for code, name, versions in GNU for version in versions for also in ("", f" ({code})")),
    *((code, f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation", f"GNU {name} Public License")
      for code, name in [*((code, name) for code, name, _ in GNU), ("LGPL", "Library General")]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License, v. 2.0"),
    *((f"CC-BY{code}-4.0", f"Licensed under CC BY{code} 4.0.", f"CC BY{code} 4.0") for code in CREATIVE_COMMONS),
    *((f"CC-BY{code}-4.0", f"This work is licensed under a Creative Commons Attribution{name} 4.0 International License", f"Creative Commons Attribution{name} 4.0")
      for code, name in CREATIVE_COMMONS.items()),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all rights reserved", "All rights reserved."),
]


def hashed_words(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits; "v3" and "v. 3" are read as "version 3"."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+|(?<=(?<![\p{L}\p{N}])v)(?=[0-9])")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(F.when(word == "v", "version").otherwise(word)))


def shingles(words: Column) -> Column:
    """A hash of every ``SHINGLE`` words in a row."""
    runs = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, SHINGLE))))
    return F.slice(runs, F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(0)))


def band(runs: Column, least: bool) -> Column:
    """One MinHash band: for each window of two neighbouring shingles the least (or greatest) hash."""
    pick = F.least if least else F.greatest
    return F.transform(runs, lambda run, i: pick(run, F.coalesce(F.get(runs, i + 1), run)))


def find_licenses(docs: DataFrame, notices: list[tuple[str, ...]] = NOTICES, text: str = "text", containment: float = 0.75, into: str = "licenses") -> DataFrame:
    """Add the licenses that each text names, sorted.

    Texts and notices are cut into windows of two shingles, each one word further. Every window has two
    bands of one MinHash value, by hash order and by its reverse. Each shingle of a window comes first in one of the
    two orders, so a shared window always collides, and one of which a notice has only a half does in
    one order at least. Notices retrieved by a collision count if the text has at least ``containment`` of their
    shingles, and all shingles of the phrases given with it. Null and empty texts have an empty array. Rows and other columns stay as they are.

    The notices are part of the plan, so they should number hundreds at most.
    """
    if short := [part for _, *parts in notices for part in parts if len(re.findall(r"[^\W_]+", part)) < SHINGLE]:
        raise ValueError(f"notices or phrases of fewer than {SHINGLE} words: {short}")
    spark, columns = docs.sparkSession, docs.columns
    known = spark.createDataFrame([(name, notice, phrases) for name, notice, *phrases in notices], "license string, notice string, phrases array<string>").withColumn("words", hashed_words(F.col("notice"))).withColumn(
        "runs", shingles(F.col("words"))).select("license", F.array_distinct("runs").alias("runs"), F.array_distinct(F.flatten(F.transform("phrases", lambda phrase: shingles(hashed_words(phrase))))).alias("telling"),
        band(F.col("runs"), True).alias("low"), band(F.col("runs"), False).alias("high")).collect()
    longs = lambda values: F.lit(list(values)).cast("array<long>")

    new = [f"{into}_{name}" for name in ("words", "runs", "low", "high")]
    words, runs, low, high = map(F.col, new)
    found = docs.withColumn(new[0], hashed_words(F.coalesce(F.col(text), F.lit("")))).withColumn(new[1], shingles(words)).withColumns({
        new[2]: F.array_intersect(band(runs, True), longs({v for n in known for v in n.low})),
        new[3]: F.array_intersect(band(runs, False), longs({v for n in known for v in n.high}))})
    named = [F.when((F.arrays_overlap(low, longs(n.low)) | F.arrays_overlap(high, longs(n.high)))
                    & (F.size(F.array_intersect(runs, longs(n.runs))) >= containment * len(n.runs))
                    & (F.size(F.array_intersect(runs, longs(n.telling))) == len(n.telling)), F.lit(n.license)) for n in known]
    none = F.array().cast("array<string>")
    return found.select(*columns, F.when((F.size(low) > 0) | (F.size(high) > 0), F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))).otherwise(none).alias(into))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", "licenses", F.size("licenses").cast("long").alias("n_licenses"))
