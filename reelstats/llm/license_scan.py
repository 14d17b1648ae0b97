"""Finding licence notices in documents with MinHash bands over text windows.

Texts and licence templates are cut into five-word shingles. Windows of
shingles that overlap by three quarters are compared with the templates:
each band is one MinHash value, and a window retrieves a template when any of
BANDS values agree. For the smallest overlap that can pass the final check
(Jaccard about 0.2) 32 bands meet with probability above 0.999. Retrieved pairs are
then verified exactly: the share of the template's shingles inside the window
must reach ``min_containment``. Notices of different licences or versions may
share most of their words; a template counts only where the window also holds a
shingle that sets it apart from each such rival.

A band can only agree where the window holds the very shingle that gives the
template its minimum, so windows are formed around those shingles alone; this
skips no collision. Everything is DataFrame expressions.

Defined cases: null and empty texts hold no licence. Texts shorter than five
words are one shingle. Rows that share a doc_id report together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import cut_lineage
from reelstats.sources.tables import table_path

SHINGLE = 5
BANDS = 32

# What one-line notices call the licences.
NAMES = (
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("MIT", "MIT License"),
    ("BSD", "BSD License"), ("BSD", "BSD 2-Clause License"), ("BSD", "BSD 3-Clause License"), ("ISC", "ISC License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("GPL-2.0", "GNU GPL v2"), ("GPL-3.0", "GNU GPL v3"), ("LGPL-3.0", "GNU LGPL v3"), ("AGPL-3.0", "GNU AGPL v3"))
GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))

# Customary licence notices, as their publishers word them.
TEMPLATES = (
    *[(name, f"{verb} under the {title}") for name, title in NAMES for verb in ("Licensed", "Released")],
    *[(name, f"{verb} under the GNU {kind} Public License, version {version}")
      for name, kind, version in GNU for verb in ("Licensed", "Released")],
    *[(name, "you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind} Public License {published}")
      for name, kind, version in GNU
      for published in (f"as published by the Free Software Foundation, either version {version} of the License",
                        f"version {version} as published by the Free Software Foundation")],
    *[(f"CC-{code}-{version}", text) for code, title in CREATIVE_COMMONS
      for version, port in (("4.0", "International"), ("3.0", "Unported"))
      for text in (f"licensed under a Creative Commons {title} {version} {port} License", f"Licensed under CC {code} {version}")],
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
)


def _shingles(docs: DataFrame, *keep: str) -> DataFrame:
    """Adds ``shingles``: a hash for every run of five words, in text order."""
    words = docs.select(*keep, F.filter(
        F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "").alias("words"))
    hashed = words.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    runs = F.transform("h", lambda h, i: F.xxhash64(h, *[F.get("h", i + k) for k in range(1, SHINGLE)]))
    return hashed.select(*keep, F.when(F.size("h") == 0, runs).otherwise(
        F.slice(runs, F.lit(1), F.greatest(F.size("h") - (SHINGLE - 1), F.lit(1)))).alias("shingles"))


def _band_minimum(shingles: str, band: Column) -> Column:
    """The shingle with the smallest hash of this band, as struct(value, shingle)."""
    return F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, band).alias("value"), s.alias("shingle"))))


def template_bands(spark: SparkSession, templates: tuple = TEMPLATES) -> DataFrame:
    """One row per template and band: its MinHash value, its shingles and the window size that suits it.

    A window holds twice the template's length, rounded up to a power of two.
    ``apart`` has, for each rival, the shingles that the rival does not have.
    """
    table = spark.createDataFrame(list(enumerate(templates)), "template int, t struct<license:string,text:string>")
    cut = _shingles(table.select("template", "t.license", "t.text"), "template", "license")
    sized = cut.filter(F.size("shingles") > 0).withColumn("shingles", F.array_distinct("shingles")).withColumn(
        "window", F.greatest(F.lit(4), 2 * F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))).cast("int"))
    rivals = sized.select(F.col("license").alias("other"), F.col("shingles").alias("theirs"))
    apart = (sized.join(rivals, (F.col("license") != F.col("other")) & F.arrays_overlap("shingles", "theirs"))
             .select("template", F.array_except("shingles", "theirs").alias("own")).filter(F.size("own") > 0)
             .groupBy("template").agg(F.collect_set("own").alias("apart")))
    sized = sized.join(apart, "template", "left").withColumn(
        "apart", F.coalesce("apart", F.array().cast("array<array<bigint>>")))
    bands = sized.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))))
    return bands.withColumn("minimum", _band_minimum("shingles", F.col("band"))).select(
        "template", "license", "window", "band", "minimum.value", "minimum.shingle", "apart",
        F.col("shingles").alias("template_shingles"))


def scan_licenses(docs: DataFrame, templates: tuple = TEMPLATES, min_containment: float = 0.8) -> DataFrame:
    """One row per document and licence found: the best containment and the first window's word position."""
    bands = cut_lineage(template_bands(docs.sparkSession, templates))
    anchors = bands.select("shingle", "window").distinct().collect()
    windows = sorted({a["window"] for a in anchors})
    wanted = [a["shingle"] for a in anchors]
    near = _shingles(docs, "doc_id").withColumn("hits", F.filter(
        F.transform("shingles", lambda s, i: F.when(s.isin(wanted), i)), lambda i: i.isNotNull()))

    def window_starts(size: int) -> Column:
        """The windows of one size that hold a hit: four for each hit."""
        step = size // 4
        return F.flatten(F.transform("hits", lambda p: F.array(*[
            F.struct(F.lit(size).alias("window"),
                     (F.greatest(F.floor(p / step) - k, F.lit(0)) * step).cast("int").alias("start"))
            for k in range(4)])))

    # Outer, because Spark would move the emptiness test of a plain explode
    # below the shingling and repeat that work inside it.
    placed = near.withColumn("at", F.explode_outer(F.array_distinct(F.concat(*[window_starts(w) for w in windows]))))
    cut = placed.filter(F.col("at").isNotNull()).select(
        "doc_id", "at.window", "at.start", F.slice("shingles", F.col("at.start") + 1, F.col("at.window")).alias("part"))
    signed = cut.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))).withColumn(
        "value", _band_minimum("part", F.col("band"))["value"])
    # The templates came from the caller's tuple, so they fit every task.
    retrieved = signed.join(F.broadcast(bands.select(
        "template", "license", "window", "band", "value", "template_shingles", "apart")), ["window", "band", "value"])
    inside = (F.size(F.array_intersect("part", "template_shingles")) / F.size("template_shingles"))
    return (retrieved.withColumn("containment", inside).filter(F.col("containment") >= min_containment)
            .filter(F.forall("apart", lambda own: F.arrays_overlap("part", own)))
            .groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("start").cast("long").alias("first_word")))


def run_scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
