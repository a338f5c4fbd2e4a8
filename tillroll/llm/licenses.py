"""Finding license notices in documents, by MinHash over overlapping text windows.

Templates and documents are cut into overlapping windows of 16 words. Under each of
128 permutations a window keeps its least five-word shingle; a band is one such
minimum. Two windows with a similarity s share no band with probability
(1 - s)^128: below 0.002 percent at s = 1/12, the least a one-shingle notice has
with a window around it. Retrieved templates are confirmed by the share of their shingles that the document contains.

A template of fewer than five words is one shingle of its own length, looked up in
every document as it stands.

Only DataFrame functions are used. A document that shares no shingle with any
template can't contain one, so windows are made for the others only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import shingles, word_codes
from tillroll.llm.documents import read_documents, stored

SHINGLE_WORDS, WINDOW_WORDS, STEP_WORDS, BANDS = 5, 16, 4, 128
CONTAINMENT = 0.8

# Wordings by which texts state their license.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("All rights reserved", "All rights reserved."),
)


def band_keys(codes: Column) -> Column:
    """All band keys of the windows over a sequence of shingle hashes."""
    width = WINDOW_WORDS - SHINGLE_WORDS + 1
    last = F.greatest(F.size(codes) - width + STEP_WORDS - 1, F.lit(0))

    def of_window(start: Column) -> Column:
        window = F.slice(codes, start + 1, width)
        return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
            band, F.array_min(F.transform(window, lambda c: F.xxhash64(c, band)))))
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), last, F.lit(STEP_WORDS)), of_window)))


def contains_run(codes: Column, run: Column) -> Column:
    """Whether the word codes ``run`` stand in ``codes``, in this order and without a gap."""
    last = F.greatest(F.size(codes) - F.size(run), F.lit(0))
    return F.forall(run, lambda c: F.array_contains(codes, c)) & F.exists(
        F.sequence(F.lit(0), last), lambda i: F.slice(codes, i + 1, F.size(run)) == run)


def license_matches(docs: DataFrame, templates: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, license and the containment of its best template, for each license a document states.

    ``templates`` has the columns ``license`` and ``text``, and is small enough to
    broadcast. Templates of fewer than five words must occur word for word. Templates
    and documents without a word are ignored, as are rows with a NULL doc_id. Repeated
    rows give one result; other columns don't matter.
    """
    coded = templates.select("license", F.xxhash64("license", "text").alias("template"), word_codes("text").alias("codes"))
    short = (coded.filter(F.size("codes").between(1, SHINGLE_WORDS - 1))
             .agg(F.collect_set(F.struct("license", "codes")).alias("notices")))
    known = (coded.filter(F.size("codes") >= SHINGLE_WORDS)
             .select("license", "template", F.array_distinct(shingles("codes", SHINGLE_WORDS)).alias("wanted")))
    known = stored(known, "templates")
    listed = known.agg(F.array_distinct(F.flatten(F.collect_list("wanted"))).alias("any"))
    texts = (docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), word_codes("text").alias("codes"))
             .select("doc_id", "codes", shingles("codes", SHINGLE_WORDS).alias("shingles")))
    stated = F.filter("notices", lambda n: contains_run(F.col("codes"), n["codes"]))
    found = stored(texts.join(F.broadcast(listed.crossJoin(short)), F.arrays_overlap("shingles", "any") | (F.size(stated) > 0))
                   .select("doc_id", "shingles", F.arrays_overlap("shingles", "any").alias("near"),
                           F.transform(stated, lambda n: n["license"]).alias("stated")), "touched")
    touched = found.filter("near").select("doc_id", "shingles")

    keys = F.broadcast(known.select("template", F.explode(band_keys(F.col("wanted"))).alias("band")))
    retrieved = (touched.select("doc_id", F.explode(band_keys(F.col("shingles"))).alias("band")).join(keys, "band")
                 .select("doc_id", "template").distinct())
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    return (retrieved.join(F.broadcast(known), "template").join(touched, "doc_id").withColumn("containment", share)
            .filter(F.col("containment") >= containment).select("doc_id", "license", "containment")
            .union(found.select("doc_id", F.explode("stated"), F.lit(1.0))).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Find the licenses that the documents of the corpus state."""
    return license_matches(read_documents(spark, root), spark.createDataFrame(TEMPLATES, "license string, text string"))
