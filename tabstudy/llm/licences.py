"""Licence notices, found by a trained paragraph classifier.

Logistic regression over hashed words and word pairs names the licence family of a paragraph.
It is trained on notices with words left out at random, and on paragraphs of the corpus as
the class of everything else.  A paragraph only counts when its family is likelier than nearly
all other paragraphs of a second sample, and when it shares enough word pairs with one of
that family's notices.  Notices may wrap, so each line is also read with the lines after it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 14
#: Word pairs that name a licence or are particular to its notices.  A notice holds at least one of them.
NAMES = ["apache 2", "apache license", "binary forms", "bsd 3", "bsd license", "bsd style", "by 4", "by nc", "by sa",
         "creative commons", "free software", "general public", "gpl 3", "hereby granted", "identifier mit", "mit license",
         "mozilla public", "mpl 2", "rights reserved"]
OTHER = "unknown"

#: Usual short notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License.", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Released under the BSD License.", "Use of this source code is governed by a BSD-style license.",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.",
                 "Licensed under CC BY-NC 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.",
                 "Licensed under CC BY-SA 4.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License.", "SPDX-License-Identifier: GPL-3.0-only"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
            "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without "
                 "permission."],
}


def _with_terms(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """``rows`` with ``terms``: lower-case words and pairs of neighbouring words, both distinct."""
    words = RegexTokenizer(inputCol=text_col, outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False)
    pairs = NGram(inputCol="words", outputCol="pairs", n=2)
    return (pairs.transform(words.transform(rows))
            .withColumn("terms", F.array_distinct(F.concat("words", "pairs"))).drop("words", "pairs"))


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, paragraph, text``: each line of each text that holds a letter, numbered from 0."""
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n"))
                        .alias("paragraph", "text"))
    return lines.where(F.col("text").rlike(r"\p{L}"))


#: Matches text that holds one of ``NAMES``, also over a line's end.
NAMED = (r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(n.replace(" ", r"[^\p{L}\p{N}]+") for n in NAMES)
         + r")(?![\p{L}\p{N}])")
#: Words of the longest notice.
LONGEST = max(len(re.findall(r"[^\W_]+", notice)) for texts in NOTICES.values() for notice in texts)


def _runs(lines: Column) -> Column:
    """Runs of neighbouring ``lines`` that hold a licence's name, each at least two lines long.

    From each line, runs grow line by line until the lines after the first hold more words
    than the longest notice.  A line longer than that gives only its near end to a run.
    """
    piece = "array<struct<paragraph:int,n_lines:int,text:string>>"
    words = lambda x: F.split(x["text"], r"\s+")
    end = lambda x, start: F.when(F.size(words(x)) > LONGEST, F.array_join(
        F.slice(words(x), start, LONGEST), " ")).otherwise(x["text"])

    def grow(first: Column, run: Column, x: Column) -> Column:
        text = F.concat(run["text"], F.lit("\n"), end(x, 1))
        longer = F.struct(first["paragraph"].alias("paragraph"),
                          (x["paragraph"] - first["paragraph"] + 1).alias("n_lines"), text.alias("text"))
        return F.when(run["size"] > LONGEST, run).otherwise(F.struct(
            text.alias("text"), (run["size"] + F.size(words(x))).alias("size"),
            F.concat(run["runs"], F.array(longer)).alias("runs")))

    def from_line(first: Column, i: Column) -> Column:
        start = F.struct(end(first, -LONGEST).alias("text"), F.lit(0).alias("size"), F.array().cast(piece).alias("runs"))
        runs = F.aggregate(F.slice(lines, i + 2, LONGEST + 1), start, lambda run, x: grow(first, run, x), lambda run: run["runs"])
        return F.filter(runs, lambda r: r["text"].rlike(NAMED))

    return F.flatten(F.transform(lines, from_line))


def passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, doc_id, paragraph, n_lines, text``: each line, and runs of lines that may hold a wrapped notice.

    Lines without a letter are left out, and so are runs without any of ``NAMES``.  ``row``
    tells rows with equal ids apart.
    """
    text = F.col(text_col).cast("string")
    line = lambda x, i: F.struct(i.alias("paragraph"), F.lit(1).alias("n_lines"), x.alias("text"))
    lines = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.rlike(NAMED).alias("named"),
        F.filter(F.transform(F.split(text, "\n"), line), lambda x: x["text"].rlike(r"\p{L}")).alias("lines"))
    pieces = F.when(F.col("named") & (F.size("lines") > 1), F.concat("lines", _runs(F.col("lines")))).otherwise(F.col("lines"))
    return lines.select("row", "doc_id", F.explode(pieces).alias("p")).select("row", "doc_id", "p.*")


def _apart(hits: DataFrame) -> DataFrame:
    """``hits`` without those that overlap a better one of the same document.

    The better one holds more terms of a notice that it confirms, then has fewer lines.
    """
    columns = ["paragraph", "text", "family", "probability", "shared", "confirmed"]
    ranked = F.array_sort(F.collect_list(F.struct(
        (-F.col("matched")).alias("order"), (-F.col("shared")).alias("then"), "n_lines", *columns)))
    overlap = lambda a, b: ((a["paragraph"] < b["paragraph"] + b["n_lines"])
                            & (b["paragraph"] < a["paragraph"] + a["n_lines"]))
    grouped = hits.groupBy("row").agg(F.first("doc_id").alias("doc_id"), ranked.alias("hits"))
    kept = F.aggregate("hits", F.slice("hits", 1, 0), lambda held, h: F.when(
        F.exists(held, lambda k: overlap(k, h)), held).otherwise(F.concat(held, F.array(h))))
    return grouped.select("doc_id", F.explode(kept).alias("h")).select(
        "doc_id", *[F.col("h")[c].alias(c) for c in columns])


def _hashed(rows: DataFrame) -> DataFrame:
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)


def notices(spark: SparkSession) -> DataFrame:
    """``family, notice`` of all known notices."""
    return spark.createDataFrame([(f, n) for f, texts in NOTICES.items() for n in texts], "family string, notice string")


@dataclass(frozen=True)
class LicenceModel:
    """A fitted classifier; ``families[k]`` is class k, and ``cut`` the least probability that counts."""

    regression: LogisticRegressionModel
    families: list[str]
    cut: float

    def _likeliest(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the likeliest licence ``family`` and its ``probability``."""
        chance = vector_to_array("probability")
        scored = self.regression.transform(_hashed(_with_terms(rows))).withColumn(
            "chance", F.slice(chance, 2, len(self.families)))
        best = F.array_max("chance")
        family = F.element_at(F.array(*map(F.lit, self.families)), F.array_position("chance", best).cast("int"))
        return scored.select(*rows.columns, "terms", family.alias("family"), best.alias("probability"))

    def scan(self, docs: DataFrame, min_shared: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Every licence notice: ``doc_id, paragraph, text, family, probability, shared, confirmed``.

        ``shared`` is the largest share of a notice's words and word pairs, over the family's
        notices, that the paragraph holds; ``confirmed`` tells whether it reaches
        ``min_shared`` and the paragraph holds one of ``NAMES``.  A notice that wraps is one row: ``paragraph`` is its first line, and
        ``text`` holds all its lines.  Null and empty texts have no paragraphs.
        """
        # A filter on a row number stays above the classifier; pushed below, it would classify lines again.
        likely = (self._likeliest(passages(docs, id_col, text_col)).withColumn("line", F.monotonically_increasing_id())
                  .where((F.col("probability") >= self.cut) & (F.col("line") >= 0)).drop("line"))
        known = _with_terms(notices(docs.sparkSession), "notice")
        templates = known.groupBy("family").agg(F.collect_list("terms").alias("templates"))
        held = lambda t: F.size(F.array_intersect(t, F.col("terms")))
        share = F.array_max(F.transform("templates", lambda t: held(t) / F.size(t)))
        matched = F.array_max(F.transform("templates", lambda t: F.when(held(t) / F.size(t) >= min_shared, held(t))))
        hits = (likely.join(F.broadcast(templates), "family")  # one row per family
                .select(*likely.drop("terms").columns, share.alias("shared"),
                        F.coalesce(matched, F.lit(0)).alias("matched"))
                .withColumn("confirmed", (F.col("shared") >= min_shared) & F.col("text").rlike(NAMED)))
        return _apart(hits.where(F.col("confirmed") | (F.col("n_lines") == 1)))


def fit_licences(docs: DataFrame, max_documents: int = 1000, copies: int = 60, false_alarms: float = 1e-3,
                 id_col: str = "doc_id", text_col: str = "text") -> LicenceModel:
    """Train on the known notices and on the paragraphs of at most ``max_documents`` documents.

    Each notice is repeated ``copies`` times with about one word in eight left out.  Sampled
    paragraphs that share half of a notice's terms are left out of the other class.  The cut
    is set on a second sample of the same size, so that at most the share ``false_alarms`` of
    its other paragraphs pass, and is never below one half.
    """
    spark = docs.sparkSession
    families = sorted(NOTICES)
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double")
    kept = F.filter(F.split("notice", " "), lambda w, i: (F.pmod(F.xxhash64("notice", "copy", i), F.lit(8)) > 0)
                    | (F.col("copy") == 0))
    positive = (notices(spark).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                .select(F.concat_ws(" ", kept).alias("text"), number.alias("label")))
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    # Only hashes are sorted.  The chosen ones are few, so they go to the texts.
    chosen = F.broadcast(texts.select("key").distinct().orderBy("key").limit(2 * max_documents))
    sample = texts.join(chosen, "key").groupBy("key").agg(F.first("text").alias("text"))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).alias("half")
    # Kept with their terms, so that each of the comparisons below doesn't work them out again.
    lines = _with_terms(paragraphs(sample, "key").select("text", half)).persist()
    known = [r.terms for r in _with_terms(notices(spark), "notice").collect()]
    shared = [F.size(F.array_intersect("terms", F.lit(t))) >= 0.5 * len(t) for t in known]
    others = lines.where(~F.greatest(*shared)).persist()
    training = _with_terms(positive).select("terms", "label").unionByName(
        others.where("half = 0").select("terms", F.lit(0.0).alias("label")))
    model = LogisticRegression(regParam=1e-4, maxIter=60, standardization=False, family="multinomial").fit(
        _hashed(training).select("features", "label").repartition(4))
    draft = LicenceModel(model, families, 0.0)
    cut = draft._likeliest(others.where("half = 1").select("text")).agg(
        F.percentile_approx("probability", 1 - false_alarms, 100_000)).first()[0]
    others.unpersist()
    lines.unpersist()
    return LicenceModel(model, families, max(0.5, cut or 0.0))
