"""Find licence notices and name their family.

A logistic regression over word pairs learns the families from the wording of their
notices, and ordinary paragraphs as a class of their own. It is sparse, so most pairs of
a paragraph carry no weight and scoring is a join with a small table. A prediction is
confirmed by the share of a notice of that family that the paragraph repeats; without
that, the licence counts as unknown. A paragraph is a line, or a run of lines that repeats
a notice wrapped over them. Only built-in Spark functions and Spark's own
trainer are used.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.llm.storage import stored

# Usual wording of licence notices, by family.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License. See the LICENSE file for details."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license."),
    ("BSD", "Released under the BSD 3-Clause License."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0", "To the extent possible under law, the author has dedicated all copyright to the public domain under CC0 1.0."),
    ("Proprietary", "All rights reserved."),
    ("Proprietary", "All rights reserved. Unauthorized copying of this file, via any medium, is strictly prohibited."),
]
ORDINARY = "none"
SAMPLE = 20_000  # ordinary paragraphs that the model is fitted on, at most
CONFIRMED = 0.6  # share of a notice's word pairs that confirms its family
LEAST_PROBABILITY = 0.5
MOST_LINES = 8  # the longest notice has 150 characters, so this covers lines of 20 and more


def word_pairs(text: Column) -> Column:
    """Lower-cased neighbouring words, joined by a blank."""
    words = F.filter(F.split(F.translate(F.lower(text), ".,;:()\"'/-\t\r", "            "), " "), lambda w: w != "")
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.concat_ws(" ", a, b))


def paragraph_pairs(docs: DataFrame) -> DataFrame:
    """One row for each pair of neighbouring words of each line: doc_key, pos, pair."""
    lines = docs.select("doc_key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.select("doc_key", "pos", F.explode(word_pairs("line")).alias("pair"))


def notices(spark) -> DataFrame:
    """family, notice, and its distinct word pairs."""
    return spark.createDataFrame([(f, n, t) for n, (f, t) in enumerate(NOTICES)], "family string, notice int, text string").select(
        "family", "notice", F.array_distinct(word_pairs("text")).alias("pairs"))


def fit_weights(docs: DataFrame) -> DataFrame:
    """pair, family, weight: the model's non-zero weights; pair null holds the base values.

    It is fitted on the notices, whole and cut short, and on up to SAMPLE ordinary lines,
    chosen by hash, that hold no three word pairs of one notice.
    """
    known = notices(docs.sparkSession)
    cut = known.select("family", F.explode(F.transform(F.sequence(F.least(F.lit(3), F.size("pairs")), F.size("pairs")), lambda n: F.slice("pairs", 1, n))).alias("pairs"))
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("length(line) between 20 and 2000")
    some = lines.orderBy(F.xxhash64("line"), "line").limit(SAMPLE).select(F.lit(ORDINARY).alias("family"), word_pairs("line").alias("pairs"))
    telling = known.select(F.collect_list("pairs").alias("notices"))
    some = some.crossJoin(F.broadcast(telling)).where(~F.exists("notices", lambda n: F.size(F.array_intersect(n, "pairs")) >= 3)).drop("notices")
    rows = stored(cut.unionByName(some), "licence-lines")
    families = sorted({f for f, _ in NOTICES}) + [ORDINARY]
    known_pairs = CountVectorizer(inputCol="pairs", outputCol="features", binary=True, minDF=1.0).fit(known)
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    counts = {r["family"]: r["count"] for r in rows.groupBy("family").count().collect()}
    weight = F.element_at(F.create_map(*[x for f, n in counts.items() for x in (F.lit(f), F.lit(1000.0 / n))]), F.col("family"))
    model = LogisticRegression(maxIter=60, regParam=0.002, elasticNetParam=0.5, weightCol="weight", family="multinomial").fit(
        known_pairs.transform(rows).withColumn("label", number).withColumn("weight", weight))
    values = model.coefficientMatrix.toArray()
    found = [(None, f, float(model.interceptVector[k])) for k, f in enumerate(families)]
    found += [(known_pairs.vocabulary[j], families[k], float(values[k, j])) for k, j in zip(*values.nonzero())]
    return docs.sparkSession.createDataFrame(found, "pair string, family string, weight double")


def wrapped_pairs(hits: DataFrame, wording: DataFrame) -> DataFrame:
    """``hits`` (doc_key, pos, pair, weights) of every run of 2 to MOST_LINES lines, with its
    first line as pos and its length as lines. Only texts that hold enough of a notice's
    word pairs anywhere can have such a run, so the others are left out."""
    known = wording.select(F.collect_list("pairs").alias("notices"))
    held = hits.groupBy("doc_key").agg(F.collect_set("pair").alias("held")).crossJoin(F.broadcast(known)).where(
        F.exists("notices", lambda n: F.size(F.array_intersect(n, "held")) >= CONFIRMED * F.size(n))).select("doc_key")
    runs = hits.join(held, "doc_key", "left_semi").withColumn("lines", F.explode(F.sequence(F.lit(2), F.lit(MOST_LINES))))
    starts = F.sequence(F.greatest(F.col("pos") - F.col("lines") + 1, F.lit(0)), F.col("pos"))
    return runs.select("doc_key", F.explode(starts).alias("pos"), "lines", "pair", "weights").groupBy(
        "doc_key", "pos", "lines", "pair").agg(F.first("weights").alias("weights"))


def without_overlaps(found: DataFrame) -> DataFrame:
    """Of paragraphs that share lines, the one that repeats most of a notice; then the shortest."""
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("confirmed_by")).alias("rank"), "lines", "pos", "family", "probability", "confirmed_by")))
    apart = lambda a, b: (a["pos"] + a["lines"] <= b["pos"]) | (b["pos"] + b["lines"] <= a["pos"])
    kept = F.aggregate("ranked", F.filter("ranked", lambda x: F.lit(False)), lambda kept, x: F.when(
        F.forall(kept, lambda k: apart(k, x)), F.concat(kept, F.array(x))).otherwise(kept))
    return found.groupBy("doc_key").agg(ranked.alias("ranked")).select("doc_key", F.inline(kept)).drop("rank")


def scan(docs: DataFrame) -> DataFrame:
    """Every line that reads like a licence notice: doc_id, pos, family, probability,
    confirmed_by (share of the closest notice of the family that it repeats) and line.

    A notice that is wrapped over up to eight lines is one row, with the number of its
    first line as pos and all its lines as line. The family is ``unknown`` where that share is under 0.6. Null and empty texts have no
    lines to report. Repeated rows are reported once for each row. Whole texts are read.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), F.col("text").cast("string").alias("text"))
    weights = stored(fit_weights(keyed), "licence-weights")
    bases = weights.where("pair is null").select("family", F.col("weight").alias("base"))
    # all pairs of the notices count for the comparison, also those without a weight
    wording = notices(docs.sparkSession)
    telling = (wording.select(F.explode("pairs").alias("pair")).distinct().join(weights, "pair", "left").groupBy("pair")
               .agg(F.map_from_entries(F.collect_list(F.when(F.col("family").isNotNull(), F.struct("family", "weight")))).alias("weights")))
    # the weight table has at most as many rows as the notices have word pairs
    hits = stored(paragraph_pairs(keyed).join(F.broadcast(telling), "pair").groupBy("doc_key", "pos", "pair").agg(F.first("weights").alias("weights")), "licence-hits")
    paragraphs = hits.withColumn("lines", F.lit(1)).unionByName(wrapped_pairs(hits, wording))
    enough = paragraphs.groupBy("doc_key", "pos", "lines").agg(F.collect_set("pair").alias("pairs"), F.collect_list("weights").alias("weights"))
    scores = (enough.crossJoin(F.broadcast(bases)).withColumn("score", F.col("base") + F.aggregate(
        "weights", F.lit(0.0), lambda total, w: total + F.coalesce(F.element_at(w, F.col("family")), F.lit(0.0)))))
    best = scores.groupBy("doc_key", "pos", "lines").agg(
        F.max_by("family", "score").alias("family"), F.max("score").alias("top"), F.collect_list("score").alias("all"), F.first("pairs").alias("pairs"))
    sure = best.withColumn("probability", 1 / F.aggregate("all", F.lit(0.0), lambda t, s: t + F.exp(s - F.col("top")))).where(
        (F.col("family") != ORDINARY) & (F.col("probability") >= LEAST_PROBABILITY))
    wording = wording.groupBy("family").agg(F.collect_list("pairs").alias("notices"))
    share = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, "pairs")) / F.size(n)))
    named = sure.join(F.broadcast(wording), "family").withColumn("confirmed_by", share)
    named = without_overlaps(named.where((F.col("lines") == 1) | (F.col("confirmed_by") >= CONFIRMED)))
    return keyed.join(named, "doc_key").select(
        "doc_id", "pos", F.when(F.col("confirmed_by") >= CONFIRMED, F.col("family")).otherwise("unknown").alias("family"),
        "probability", "confirmed_by", F.array_join(F.slice(F.split("text", "\n"), F.col("pos") + 1, F.col("lines")), "\n").alias("line"))
