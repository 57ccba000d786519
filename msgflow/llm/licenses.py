"""Find licence statements in documents and name their family.

Paragraphs are classified by a logistic regression over words and word pairs.  It is trained
on the names of each family in usual sentences and on passages of its texts, varied by leaving
words out, and on a bounded sample of ordinary paragraphs as the unknown class.  Held-out
paragraphs of the unknown class set the probability that a family must exceed.  The classifier
decides on the family; a paragraph must also hold most of one of its names or passages, which
confirms it.

Training and prediction are DataFrame operations; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of the licence families, as texts and identifiers state them.
NAMES = {
    "apache": ["apache license version 2.0", "apache license", "apache-2.0 license"],
    "mit": ["mit license"],
    "isc": ["isc license"],
    "gpl": ["gnu general public license version 3", "gnu general public license", "gpl license", "gpl-2.0-only license", "gpl-3.0-or-later license"],
    "lgpl": ["gnu lesser general public license", "lgpl license", "lgpl-2.1-only license", "lgpl-3.0-or-later license"],
    "agpl": ["gnu affero general public license", "agpl license", "agpl-3.0-only license", "agpl-3.0-or-later license"],
    "bsd": ["bsd 3-clause license", "bsd 2-clause license", "bsd license", "bsd-3-clause license", "bsd-2-clause license"],
    "mpl": ["mozilla public license", "mpl-2.0 license"],
    "epl": ["eclipse public license", "epl-2.0 license"],
    "bsl": ["boost software license", "bsl-1.0 license"],
    "cc": ["creative commons attribution license", "cc by-nc 4.0", "cc by-sa 4.0", "cc by-nd 4.0", "cc-by-4.0 license", "cc-by-sa-4.0 license"],
}
#: How texts refer to a licence by its name.
SENTENCES = [
    "{}",
    "license {}",
    "released under the {}",
    "licensed under {}",
    "distributed under the terms of the {}",
    "this work is licensed under a {}",
    "this project is available under the {} see the file for details",
]
#: Passages of the licences' own texts and notices.
PASSAGES = {
    "apache": [
        "you may not use this file except in compliance with the license distributed on an as is basis without warranties",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    ],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "gpl": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
        "this program is distributed in the hope that it will be useful but without any warranty",
    ],
    "lgpl": ["you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"],
    "agpl": ["you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v. 2.0"],
    "epl": ["this program and the accompanying materials are made available under the terms of the eclipse public license 2.0"],
    "bsl": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"],
    "reserved": [
        "all rights reserved",
        "no part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher",
    ],
}
#: What confirms a family.
TEMPLATES = {family: [*NAMES.get(family, []), *PASSAGES.get(family, [])] for family in [*NAMES, "reserved"]}
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *TEMPLATES]

_SPLIT = r"[^\p{L}\p{N}.\-]+"
#: Share of a template's words that confirms a family.
_CONFIRMED = 0.7
_VARIANTS = 40
#: Licence language: lines with one of these are reported even if no template resembles them.
_CUE = r"licen[cs]|permission|redistribut|warrant|rights\s+reserved"


def _words(text: Column) -> Column:
    """Words in lower case.  Forms and spellings of license are one word, as is the label
    before a licence identifier."""
    plain = F.regexp_replace(F.lower(text), r"(?:spdx-)?\blicen[cs]\p{L}*(?:-identifier)?", "license")
    bare = F.regexp_replace(plain, r"[.\-]+(?=[^\p{L}\p{N}]|$)", "")
    return F.array_remove(F.split(bare, _SPLIT), "")


def _terms(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.array_compact(pairs))


def _statements(spark: SparkSession) -> DataFrame:
    """What the classifier learns the families from: names in all sentences, and passages."""
    named = [(f, sentence.format(name)) for f, names in NAMES.items() for name in names for sentence in SENTENCES]
    return spark.createDataFrame(named + [(f, t) for f, texts in PASSAGES.items() for t in texts], "family string, statement string")


def _telling_words() -> list[str]:
    """Words of which every line has one that holds enough of a template to be confirmed.

    A line that may lack m of a template's words has at least one of any m + 1 of them.  The
    longest are taken, as they are the rarest in other texts, and only those of letters and
    hyphens, as these stand in the lower-case line just as they do among its words."""
    telling = set()
    for template in (t for texts in TEMPLATES.values() for t in texts):
        words = list(dict.fromkeys(template.split()))
        lacking = max(m for m in range(len(words)) if (len(words) - m) / len(words) >= _CONFIRMED)
        telling.update(sorted((w for w in words if w.replace("-", "").isalpha()), key=len, reverse=True)[: lacking + 1])
    return sorted(telling)


def paragraphs(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Lines of every text that are in licence language or hold most of a template's words:
    id, line (their number), paragraph and words."""
    lines = documents.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("line", "paragraph"))
    lines = lines.where(F.regexp_like(F.lower("paragraph"), F.lit("|".join([_CUE, *_telling_words()]))))
    lines = _compared(lines.withColumn("words", _words(F.col("paragraph"))))
    cue = F.regexp_like(F.lower("paragraph"), F.lit(_CUE))
    return lines.where(cue | (F.col("agreement") >= _CONFIRMED)).drop("agreement")


def train(documents: DataFrame, text_column: str = "text", ordinary_paragraphs: int = 4000, seed: int = 7) -> tuple[PipelineModel, dict[str, float]]:
    """A fitted classifier and the probability that each family must exceed.

    ``ordinary_paragraphs`` bounds the sample of lines for the unknown class.  They come from
    about twice as many documents, chosen by a hash of their text, and from anywhere in them;
    lines that agree with a template are left out.  A quarter of them is held out to calibrate
    the probabilities."""
    spark = documents.sparkSession
    variant = F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1))).alias("variant")
    known = _statements(spark).select("family", variant, _words(F.col("statement")).alias("all"))
    dropped = lambda word: (F.pmod(F.xxhash64("variant", word), F.lit(100)) < F.least(F.col("variant") * 2, F.lit(15)))
    known = known.select("family", F.filter("all", lambda w: ~dropped(w)).alias("words"), F.lit(False).alias("held_out"))
    texts = documents.select(F.col(text_column).alias("text")).where("text IS NOT NULL")
    share = 2 * ordinary_paragraphs / max(1, texts.count())
    sample = texts.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) < share * (1 << 30))
    lines = sample.select(F.explode(F.split("text", "\n")).alias("line")).where(F.length("line") > 0).distinct()
    lines = lines.orderBy(F.xxhash64(F.lit(seed), "line")).limit(ordinary_paragraphs)
    ordinary = _compared(lines.withColumn("words", _words(F.col("line")))).where(F.col("agreement") < 0.5)
    held_out = F.pmod(F.xxhash64("line"), F.lit(4)) == 0
    rows = known.unionByName(ordinary.select(F.lit(UNKNOWN).alias("family"), "words", held_out.alias("held_out")))
    rows = rows.select(_number(F.col("family")).alias("label"), _terms(F.col("words")).alias("terms"), "held_out")
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 13, binary=True),
        LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial", standardization=False),
    ]
    rows = rows.repartition(4).cache()
    try:
        model = Pipeline(stages=stages).fit(rows.where(~F.col("held_out")))
        scored = model.transform(rows.where("held_out")).select(vector_to_array("probability").alias("p"))
        highest = scored.agg(*(F.max(F.get("p", F.lit(i))).alias(name) for i, name in enumerate(FAMILIES))).first()
    finally:
        rows.unpersist()
    return model, {family: max(0.5, highest[family] or 0.0) for family in TEMPLATES}


def _number(family: Column) -> Column:
    return (F.array_position(F.array(*map(F.lit, FAMILIES)), family) - 1).cast("double")


def _compared(lines: DataFrame, family: str | None = None) -> DataFrame:
    """``lines`` with agreement: the largest share of a template's words that they hold, of
    any template or only those of the family in column ``family``."""
    table = F.array(*(
        F.struct(F.lit(f).alias("family"), F.array(*map(F.lit, dict.fromkeys(t.split()))).alias("words")) for f, ts in TEMPLATES.items() for t in ts
    ))
    # A line's words are reduced to those of any template once, as lines may be long and templates are many.
    vocabulary = F.array(*map(F.lit, dict.fromkeys(w for ts in TEMPLATES.values() for t in ts for w in t.split())))
    share = lambda t, held: F.size(F.array_intersect(t["words"], held)) / F.size(t["words"])
    one = lambda t, held: F.when(t["family"] == F.col(family), share(t, held)).otherwise(0.0) if family else share(t, held)
    highest = F.transform(F.array(F.array_intersect(vocabulary, "words")), lambda held: F.array_max(F.transform(table, lambda t: one(t, held))))
    return lines.withColumn("agreement", F.get(highest, F.lit(0)))


def licence_statements(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per licence statement: ``id_column``, line (from 0), paragraph, family and
    probability.  Statements in licence language that no family explains are ``unknown``.

    Null and empty texts and empty tables have no statements; texts are read whole, and
    repeated rows and lines have a statement each.  Other columns are ignored."""
    model, least = train(documents, text_column)
    lines = paragraphs(documents, id_column, text_column).withColumn("terms", _terms(F.col("words")))
    scored = model.transform(lines).withColumn("p", vector_to_array("probability"))
    named = scored.withColumn("guess", F.element_at(F.array(*map(F.lit, FAMILIES)), (F.col("prediction") + 1).cast("int")))
    named = _compared(named.withColumn("probability", F.array_max("p")), "guess")
    needed = F.coalesce(*(F.when(F.col("guess") == f, F.lit(p)) for f, p in least.items()), F.lit(0.0))
    sure = (F.col("guess") != UNKNOWN) & (F.col("probability") > needed) & (F.col("agreement") >= _CONFIRMED)
    family = F.when(sure, F.col("guess")).otherwise(UNKNOWN).alias("family")
    return named.select("id", "line", "paragraph", family, "probability").toDF(id_column, "line", "paragraph", "family", "probability")
