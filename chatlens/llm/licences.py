"""Licence scan: find paragraphs that put a document under a licence.

A logistic regression over hashed word n-grams names the licence family of
every paragraph.  It is trained on the wording of common notices and on
ordinary paragraphs of the corpus, which form the unknown class.  How sure it
must be is calibrated on notices it was not trained on.  A family counts only
if the paragraph also repeats enough of one of the family's notices.

Everything runs on DataFrame operations and Spark's own learner.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import corpus
from chatlens.sources.store import cut_lineage

# Notices by which works are put under a licence, by family; # stands for a number.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version #.",
        "You may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-#.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD License.",
    ],
    "cc": [
        "Licensed under CC BY #.",
        "Licensed under CC BY-NC #.",
        "Licensed under CC BY-SA #.",
        "This work is licensed under a Creative Commons Attribution # International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version #.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GNU Lesser General Public License, version #.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. #.",
        "Licensed under the Mozilla Public License, version #.",
    ],
}
UNKNOWN = "unknown"
# Wordings that speak of rights and terms but grant no licence of a family.
OTHER_NOTICES = [
    "All rights reserved.",
    "This product is licensed under the terms of your customer agreement.",
    "The public may use this work with permission of the author.",
    "See the general terms and conditions of this version.",
]
# Ordinary paragraphs taken to train the unknown class: those with the
# smallest hashes in the whole corpus.
ORDINARY = 2_000
FEATURES = 1 << 13
# Share of a notice's word pairs that the paragraph must repeat.
REPEATED = 0.6


def terms(paragraph: Column) -> Column:
    """Lower-cased words of letters, with every number as ``#``."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(paragraph, F.lit(""))), r"\d+(\.\d+)*", "#"), r"[^\p{L}#]+", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def ngrams(words: Column) -> Column:
    """Words and pairs of neighbouring words."""
    def both(w: Column) -> Column:
        later = F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1)))
        pairs = F.zip_with(w, later, lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(w, F.filter(pairs, lambda p: p.isNotNull()))

    # Bound to a lambda's variable, the words are computed once however often they are used.
    return F.transform(F.array(words), both)[0]


def paragraphs(docs: DataFrame) -> DataFrame:
    """The lines of every document that hold a letter, numbered from 0."""
    lines = docs.select("doc_id", F.posexplode_outer(F.split("text", r"\n")).alias("paragraph", "line"))
    return lines.where(F.col("line").rlike(r"\p{L}"))


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and how sure it must be to name a family.

    Each notice is shown alone and next to each other notice of its family.
    The last notice of every family is left out of a first fit; the least
    probability at which that fit names no ordinary paragraph a licence is the
    calibrated level, but never under one half.
    """
    spark = docs.sparkSession
    shown = [(family, text, i == len(texts) - 1) for family, texts in NOTICES.items() for i, text in enumerate(texts)]
    shown += [(family, f"{a} {b}", texts[-1] in (a, b)) for family, texts in NOTICES.items()
              for a in texts for b in texts if a != b]
    shown += [(UNKNOWN, text, False) for text in OTHER_NOTICES]
    notices = (spark.createDataFrame(shown, "family string, line string, late boolean")
               .withColumn("terms", ngrams(terms(F.col("line")))).withColumn("weight", F.lit(20.0)))
    ordinary = (paragraphs(docs).select("line").orderBy(F.xxhash64("line"), "line").limit(ORDINARY)
                .withColumn("terms", ngrams(terms(F.col("line"))))
                .where(~F.array_contains("terms", "license") & ~F.array_contains("terms", "licensed")))
    rows = notices.unionByName(ordinary.select(
        F.lit(UNKNOWN).alias("family"), "line", (F.pmod(F.xxhash64("line"), F.lit(4)) == 0).alias("late"), "terms",
        F.lit(1.0).alias("weight")))
    families = [UNKNOWN, *sorted(NOTICES)]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    rows = cut_lineage(hashing.transform(rows).withColumn("label", label.cast("double")))
    learner = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=40, family="multinomial")
    first = learner.fit(rows.where("not late"))
    chance = vector_to_array("probability")
    wrong = (first.transform(rows.where("late and label = 0"))
             .select(F.max(1 - chance[0])).first()[0] or 0.0)
    return PipelineModel([hashing, learner.fit(rows)]), max(0.5, min(wrong, 0.9))


def licence_paragraphs(docs: DataFrame) -> DataFrame:
    """The paragraphs of ``docs`` that hold a licence notice.

    Returns ``doc_id``, ``paragraph`` (its line number from 0), ``family``,
    ``probability`` and ``repeated`` (share of the closest notice's word pairs
    found in the paragraph).  Null and blank texts have no paragraphs.
    Repeated rows each give their own results.  An empty table gives an empty
    result.
    """
    model, least = train(docs)
    families = [UNKNOWN, *sorted(NOTICES)]
    found = model.transform(paragraphs(docs).withColumn("terms", ngrams(terms(F.col("line"))))).where("prediction > 0")
    found = found.select("doc_id", "paragraph", "terms", F.array_max(vector_to_array("probability")).alias("probability"),
                         F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1).alias("family"))
    templates = docs.sparkSession.createDataFrame(
        [(family, text) for family, texts in NOTICES.items() for text in texts], "family string, notice string")
    templates = templates.select("family", F.filter(ngrams(terms(F.col("notice"))), lambda t: t.contains(" ")).alias("pairs"))
    share = F.size(F.array_intersect("pairs", "terms")) / F.size(F.array_distinct("pairs"))
    return (found.where(F.col("probability") >= least).join(F.broadcast(templates), "family")
            .groupBy("doc_id", "paragraph", "family", "probability", F.xxhash64("terms").alias("line"))
            .agg(F.max(share).alias("repeated")).where(F.col("repeated") >= REPEATED).drop("line"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of ``documents`` that holds a licence notice."""
    return licence_paragraphs(corpus.read(spark, folder, "documents").select("doc_id", "text"))
