"""Licence statements in documents, found by a trained paragraph classifier.

A paragraph is one or more lines: it ends at a blank line, and at a line that
ends a sentence, so wrapped statements stay whole.  Every paragraph is scored by
a sparse logistic regression over words and word pairs.  It learns from known
statements and names of licences, alone and among other text, from ordinary
paragraphs of the corpus, and from the words of statements in disorder, which
say nothing about a licence.

Two limits are set on examples that are kept aside: how likely a licence must be
at all, and how likely a family must be, so that licences without a known name
are not given one.  A family also needs one of its names or most of one of its
statements in the paragraph.  Other licences are ``unknown``.

Null and blank texts have no paragraphs.  A document has one row for each
paragraph found, repeated ones too, and none if there is none.
"""

from __future__ import annotations

import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.quality_rules import bound
from civicflow.llm.text import documents, stored

UNKNOWN, NONE = "unknown", "none"
CONFIRMED = 0.6  # share of a statement's word pairs
PLAIN_DOCS = 400  # documents whose paragraphs the model learns as no licence, about
ASIDE = 5  # every so many examples one is kept aside for the limits

# What licences say of themselves.
STATEMENTS = {
    "apache": ("You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
               "you may not use this file except in compliance with the License"),
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    "gpl": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that",),
    "creative_commons": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "mozilla": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "proprietary": ("All rights reserved.", "No part may be reproduced without permission of the copyright holder."),
}
# Names that stand in phrases and tags.
NAMES = {
    "apache": ("Apache-2.0", "Apache License, Version 2.0", "Apache 2.0 license", "Apache License"),
    "mit": ("MIT", "MIT License", "MIT license terms"),
    "gpl": ("GPL", "GPLv2", "GPLv3", "GPL-2.0-only", "GPL-3.0-or-later", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0",
            "GNU General Public License, version 3", "GNU Lesser General Public License"),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause", "BSD 3-Clause License", "BSD license"),
    "creative_commons": ("CC-BY-4.0", "CC BY 4.0", "CC BY-NC 4.0", "CC BY-SA 4.0", "CC0-1.0", "Creative Commons Attribution License"),
    "mozilla": ("MPL-2.0", "MPL 2.0", "Mozilla Public License"),
    UNKNOWN: ("Foo license", "Acme-1.0", "terms of the house", "Zeta Public Terms", "custom license", "accompanying license file",
              "vendor agreement", "Quux-2", "separate license agreement", "license of the publisher"),
}
PHRASES = ("SPDX-License-Identifier: {}", "License: {}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.",
           "This work is licensed under the {}.", "Distributed under the terms of the {}, see the copy.", "The code is available under {}.")


BEFORE = ("", "Copyright 2020. ", "(c) The authors. ", "Published by the institute. ")
# Other uses of the word.
HARMLESS = ("She had a license to drive and a copy of the map.", "His driving licence was lost on the way.", "The license plate of the car was blue.",
            "A fishing license is sold at the store.", "They lost their license to sell wine.", "The poet took some license with the dates.",
            "No license is needed to ride a bike.", "The pilot renewed her licence in May.", "The town granted a licence to open the shop.",
            "He paid the license fee for the radio.")


def tokens(text: Column) -> Column:
    """Lower-case words without punctuation at their ends."""
    bare = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.\-]+|[.\-]+(?=[^\p{L}\p{N}]|$)", " ")
    return F.array_remove(F.split(bare, " +"), "")


def _pairs(words: Column) -> Column:
    return bound(words, lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))


def n_grams(words: Column) -> Column:
    return bound(words, lambda w: F.concat(w, _pairs(w)))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` and the number of its first ``line``."""
    # Each line starts with its number between two control characters, which go again afterwards.
    lines = F.split(F.translate(F.coalesce("text", F.lit("")), "\x01\x02", "  "), "\n")
    numbered = F.array_join(F.transform(lines, lambda x, k: F.concat(F.lit("\x01"), k.cast("string"), F.lit("\x02"), x)), "\n")
    pieces = F.split(numbered, r"(?<=[.!?;])[ \t\r]*\n|\n(?=\x01[0-9]+\x02[ \t\r]*(?:\n|$))")
    each = docs.select("doc_id", F.explode(pieces).alias("piece"))
    line = F.regexp_extract("piece", r"\x01([0-9]+)\x02[ \t\r]*[^\s\x01]", 1).try_cast("int")
    return each.select("doc_id", line.alias("line"), F.trim(F.regexp_replace("piece", r"\x01[0-9]+\x02", "")).alias("paragraph")).filter("line is not null")


def _examples() -> list[tuple[str, str]]:
    """Family and text of known statements, and of their words in disorder."""
    mix = random.Random(3)
    rows = [(family, phrase.format(name)) for family, names in NAMES.items() for name in names for phrase in PHRASES]
    # Names that no one has used teach what any licence looks like.
    invented = ["".join(mix.choice("abcdeghilmnoprstu") for _ in range(7)) for _ in range(20)]
    rows += [(UNKNOWN, phrase.format(f"{name} {('license', 'terms of use')[k % 2]}")) for k, name in enumerate(invented) for phrase in PHRASES]
    for family, texts in STATEMENTS.items():
        rows += [(family, before + text) for text in texts for before in BEFORE]
        for words in map(str.split, texts):
            rows += [(family, " ".join(words[a:b])) for a in range(min(4, len(words) - 2)) for b in range(max(a + 3, len(words) - 3), len(words) + 1)]
    # Of short statements every word tells, so these are left out here.
    long = [t.split() for texts in (*STATEMENTS.values(), PHRASES) for t in texts if len(t.split()) > 3]
    said = [w for words in long for w in words if not any(x in w for x in ("{", "SPDX", "apache"))]
    common = "the of in was and a for on it with that had were by".split()
    rows += [(NONE, text) for text in HARMLESS for _ in range(3)]
    return rows + [(NONE, " ".join(mix.choice(said if mix.random() < 0.6 else common) for _ in range(mix.randint(4, 14)))) for _ in range(200)]


def _held(words: Column, text: str) -> Column:
    """Share of the word pairs of ``text``, or its only word, in a paragraph."""
    known = tokens(F.lit(text))
    grams = F.array_distinct(F.when(F.size(known) > 1, F.filter(_pairs(known), lambda g: g.contains(" "))).otherwise(known))
    return F.size(F.array_intersect(n_grams(words), grams)) / F.greatest(F.size(grams), F.lit(1))


def _confirms(words: Column, family: str) -> Column:
    """Whether a paragraph has a name of the family, or most of a statement."""
    return F.greatest(F.lit(0.0), *(_held(words, t) for t in STATEMENTS.get(family, ()))) >= CONFIRMED if family not in NAMES else (
        (F.greatest(F.lit(0.0), *(_held(words, t) for t in STATEMENTS.get(family, ()))) >= CONFIRMED)
        | (F.greatest(F.lit(0.0), *(_held(words, t) for t in NAMES[family])) >= 1))


def _scored(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` with ``words`` and the probability of each family."""
    labels, steps = model.stages[0].labels, model.stages[1:]
    rows = rows.withColumn("words", tokens(F.col("paragraph"))).withColumn("grams", n_grams(F.col("words")))
    for step in steps:
        rows = step.transform(rows)
    p = vector_to_array("probability")
    return rows.drop("grams", "features", "rawPrediction", "prediction").withColumn("probability", F.map_from_arrays(F.array(*map(F.lit, labels)), p))


def _named(probability: Column) -> Column:
    """The most likely family with a name, and its probability."""
    named = F.filter(F.map_entries(probability), lambda e: ~e["key"].isin(UNKNOWN, NONE))
    return F.array_max(F.transform(named, lambda e: F.struct(e["value"].alias("p"), e["key"].alias("family"))))


def train(docs: DataFrame) -> tuple[PipelineModel, float, float]:
    """The classifier, and the least probabilities of a licence and a family."""
    spark = docs.sparkSession
    known = spark.createDataFrame([(k, *row) for k, row in enumerate(_examples())], "k int, family string, paragraph string")
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    plain = paragraphs(docs.filter(part < PLAIN_DOCS / max(docs.count(), 1)))
    licensed = F.lower("paragraph").rlike("licen[cs]")  # of which some may be licences without a known name
    for family in (*STATEMENTS, *NAMES):
        if family != UNKNOWN:
            licensed |= _confirms(F.col("words"), family)
    plain = stored(plain.withColumn("words", tokens(F.col("paragraph"))).filter(~licensed).select("paragraph").repartition(1), "plain-paragraphs")
    # A bounded sample, so one task can number it.
    plain = plain.withColumn("k", F.row_number().over(Window.orderBy(F.xxhash64("paragraph"), "paragraph")) - 1)
    # Every third example also stands among ordinary text.
    around = known.filter("k % 3 = 0").join(plain.withColumnRenamed("paragraph", "other"), "k").select(
        "k", "family", F.concat_ws(" ", "other", "paragraph").alias("paragraph"))
    ordinary = plain.select("k", F.lit(NONE).alias("family"), "paragraph", F.lit(True).alias("ordinary"))
    seen = known.unionByName(around).withColumn("ordinary", F.lit(False)).unionByName(ordinary)
    seen = stored(seen.withColumn("grams", n_grams(tokens(F.col("paragraph")))).repartition(1), "licence-examples")
    model = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2, vocabSize=1 << 14),
        LogisticRegression(regParam=0.0005, elasticNetParam=0.2, maxIter=60, family="multinomial")]).fit(seen.filter(F.col("k") % ASIDE > 0))
    aside = _scored(seen.filter(F.col("k") % ASIDE == 0).select("family", "paragraph", "ordinary"), model)
    limits = aside.agg(F.percentile(F.when(F.col("ordinary"), 1 - F.col("probability")[NONE]), 0.999),
                       F.percentile(F.when(F.col("family") == UNKNOWN, _named(F.col("probability"))["p"]), 0.95)).first()
    return model, *(min(max(x or 0.0, 0.5), 0.9) for x in limits)


def licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, ``paragraph``, ``family`` and ``probability`` of
    every licence statement in ``docs``."""
    model, licence, family = train(docs)
    found = _scored(paragraphs(docs), model).filter(1 - F.col("probability")[NONE] >= licence).withColumn("best", _named(F.col("probability")))
    sure = F.lit(False)
    for name in sorted({*STATEMENTS, *NAMES} - {UNKNOWN}):
        sure |= (F.col("best.family") == name) & _confirms(F.col("words"), name)
    sure &= F.col("best.p") >= family
    return found.select("doc_id", "line", "paragraph", F.when(sure, F.col("best.family")).otherwise(UNKNOWN).alias("family"),
                        (1 - F.col("probability")[NONE]).alias("probability"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of all documents."""
    return licences(documents(spark, root))
