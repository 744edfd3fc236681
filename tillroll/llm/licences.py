"""Find licence statements in whole texts and tell the licence.

Texts are cut at line ends, and long paragraphs into overlapping pieces.  A logistic
regression on hashed words and word pairs, trained on licence wordings among
ordinary paragraphs of the corpus, gives each licence family, and none, a probability.
How sure it must be is calibrated on ordinary paragraphs it has not seen.  The licence
found is the likeliest family that a comparison with its wordings confirms.  Neighbouring
licences share most of theirs, so a wording that names its licence and version counts only
if the text, or the lines around it where a notice is broken into lines, names the same.
What reads like a licence but matches no wording is ``unknown``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.sampling import bounded_sample
from tillroll.session import stored

NONE, UNKNOWN = "none", "unknown"

#: Usual wordings of notices, by licence.
WORDINGS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 2 of the License, or any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
}


#: A line of this form states a licence by its short name alone.
_TAG = "SPDX-License-Identifier: "


def _numbered(name: str, number: str) -> str:
    """Pattern of a licence's name with its version, behind it or before it ("version 2 of the ...")."""
    return rf"\bv?{number}( 0)? of the {name}\b|(?<!\d of the )\b{name}( [^\d ]+){{0,9}}? v?{number}\b"


def _commons(kinds: str, number: str = "4") -> str:
    return rf"\b(cc|creative commons) (by|attribution){kinds}( (international|public|licen[sc]e|version))* v?{number}\b"


_NC, _SA, _ND = " (nc|non ?commercial)", " (sa|share ?alike)", " (nd|no ?deriv(ative)?s)"
_GNU = "general public licen[sc]e"
#: What sets a licence apart from its neighbours, as patterns of lower-case words with single blanks.
NAMES = {
    "Apache-2.0": _numbered("apache licen[sc]e", "2"),
    "MIT": r"\bmit\b(?! 0\b| no )",
    "GPL-3.0": _numbered(f"gnu {_GNU}", "3"),
    "GPL-2.0": _numbered(f"gnu {_GNU}", "2"),
    "LGPL-3.0": _numbered(f"gnu lesser {_GNU}", "3"),
    "AGPL-3.0": _numbered(f"gnu affero {_GNU}", "3"),
    "BSD-2-Clause": r"\bbsd 2\b|\b2 clause bsd\b",
    "BSD-3-Clause": r"\bbsd 3\b|\b3 clause bsd\b",
    "ISC": r"\bisc\b|\bgranted provided that the above\b",
    "Unlicense": r"\bunlicense\b",
    "MPL-2.0": _numbered("mozilla public licen[sc]e", "2"),
    "CC-BY-4.0": _commons(""),
    "CC-BY-NC-4.0": _commons(_NC),
    "CC-BY-SA-4.0": _commons(_SA),
    "CC-BY-ND-4.0": _commons(_ND),
    "CC-BY-NC-SA-4.0": _commons(_NC + _SA),
    "CC-BY-NC-ND-4.0": _commons(_NC + _ND),
}
#: Any version of any of them: a text that states one needs no neighbouring lines to tell which.
_STATED = "|".join([_numbered("(apache|mozilla public|gnu ([a-z]+ )?general public) licen[sc]e", r"\d+"),
                    _commons(f"({_NC}|{_SA}|{_ND})*", r"\d+")])


class LicenceModel(NamedTuple):
    """The fitted stages, the families in the order of the probabilities, and how sure a finding must be."""

    stages: PipelineModel
    families: list[str]
    least: float


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    return F.when(F.size(words) > 1, F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b))).otherwise(F.array().cast("array<string>"))


def paragraphs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 28, step: int = 14) -> DataFrame:
    """(id, whole, paragraph, words, pairs, before, after): paragraphs from 0, those over ``longest`` words as overlapping pieces.

    ``whole`` is a hash of the text, and ``before`` and ``after`` are the ends of the two lines on either side.

    Pieces overlap by half, so that one of them holds enough of a notice wherever it stands in a paragraph.
    """
    lines = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("whole"), F.split(F.col(text_col), "\n").alias("lines"))
    ends = F.transform("lines", lambda t: F.struct(t.alias("line"), F.substring(t, 1, 100).alias("head"), F.substring(t, -100, 100).alias("tail")))
    lines = lines.select("id", "whole", ends.alias("lines")).select("id", "whole", F.posexplode(F.transform("lines", lambda t, i: F.struct(
        t["line"].alias("line"),
        F.concat_ws(" ", F.get("lines", i - 2)["tail"], F.get("lines", i - 1)["tail"]).alias("before"),
        F.concat_ws(" ", F.get("lines", i + 1)["head"], F.get("lines", i + 2)["head"]).alias("after")))).alias("paragraph", "at"))
    words = lines.select("id", "whole", "paragraph", _words(F.col("at.line")).alias("words"), "at.before", "at.after").where("size(words) > 0")
    words = words.withColumn("pairs", _pairs(F.col("words")))  # once for all pieces
    begins = F.sequence(F.lit(1), F.greatest(F.size("words") - (longest - step), F.lit(1)), F.lit(step))
    pieces = F.transform(begins, lambda i: F.struct(
        F.slice("words", i, longest).alias("words"), F.slice("pairs", i, longest - 1).alias("pairs")))
    return words.select("id", "whole", "paragraph", "before", "after", F.inline(pieces))


def train_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_documents: int = 400,
                   most: int = 4000, false_share: float = 0.0005) -> LicenceModel:
    """Fit on ``WORDINGS``, alone and between ordinary words, against ``most`` ordinary paragraphs at most.

    Paragraphs of ``most_documents`` documents serve; those that speak of licences are left out.  Half of them
    are kept from training and set the probability that only ``false_share`` of them reach.
    """
    spark = documents.sparkSession
    some = bounded_sample(documents.select(id_col, text_col), id_col, most_documents)
    ordinary = paragraphs(some, id_col, text_col).select("words", "pairs").distinct().where(
        ~F.concat_ws(" ", "words").rlike("licen[sc]e|copyright|permission|redistribut")).orderBy(F.xxhash64("words")).limit(most)
    ordinary = ordinary.select("words", "pairs", (F.pmod(F.xxhash64("words"), F.lit(2)) == 0).alias("learn")).transform(stored)
    # Each wording stands alone, and before and behind few or many words of ordinary paragraphs.
    long = ordinary.where("learn").orderBy(F.desc(F.size("words")), "words").limit(40).collect()
    around = [" ".join(r["words"][: 10 if n % 2 else 24]) for n, r in enumerate(long)]
    notices = spark.createDataFrame([(family, " ".join(text)) for family, texts in WORDINGS.items() for own in texts
                                     for other in ["", *around] for text in ((own, other), (other, own))]
                                    + [(family, _TAG + family) for family in WORDINGS], "family string, text string")
    notices = notices.select("family", _words(F.col("text")).alias("words")).withColumn("pairs", _pairs(F.col("words")))
    rows = _featured(notices.unionAll(ordinary.where("learn").select(F.lit(NONE), "words", "pairs")))
    stages = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(family="multinomial", regParam=0.001, maxIter=60)]).fit(rows)
    families = list(stages.stages[0].labels)
    model = LicenceModel(stages, families, 0.5)
    unseen = _judged(_featured(ordinary.where("not learn").select(F.lit(NONE).alias("family"), "words", "pairs")), model)
    least = unseen.agg(F.percentile("chance", 1 - false_share)).first()[0]
    return model._replace(least=min(0.95, max(0.5, least or 0.0)))


def _featured(rows: DataFrame) -> DataFrame:
    return rows.withColumn("grams", F.concat("words", "pairs"))


def _judged(rows: DataFrame, model: LicenceModel) -> DataFrame:
    """Adds the ``chances`` of all families, in the model's order, and the ``chance`` that the words are a licence at all."""
    _, hashing, regression = model.stages.stages
    judged = regression.transform(hashing.transform(rows)).withColumn("chances", vector_to_array("probability"))
    none = F.get("chances", F.lit(model.families.index(NONE))) if NONE in model.families else F.lit(0.0)
    return judged.withColumn("chance", 1 - none)


def _name_needed(family: str, wording: str) -> str:
    """The pattern of the licence's name if the wording holds it; one that fits any text if not."""
    if wording.startswith(_TAG):
        return r"\bidentifier " + " ".join(re.findall(r"[^\W_]+", family.lower())) + r"\b(?! \d)"
    words = " ".join(re.findall(r"[^\W_]+", wording.lower()))
    return NAMES[family] if re.search(NAMES[family], words) else ""


def find_licences(documents: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text",
                  agreement: float = 0.75, notice_lines: int = 15) -> DataFrame:
    """(id, paragraph, licence, chance, agreement) for each paragraph that states a licence.

    ``chance`` is the model's that it is a licence at all.  ``agreement`` is the largest share of word pairs that
    a wording and the paragraph, whichever is shorter, have in common; below the given one, or if the text names
    another licence or version, the licence is ``unknown``.  The BSD licences begin alike: the longer one is told
    by its third condition, in the same paragraph or up to ``notice_lines`` lines on.  Null and empty texts state
    none.  Repeated rows give their findings once, different texts with one id each their own; other columns are
    ignored.
    """
    found = _judged(_featured(paragraphs(documents, id_col, text_col).withColumn("family", F.lit(NONE))), model).where(
        F.col("chance") > model.least)
    own = F.concat_ws(" ", "words")
    around = F.concat_ws(" ", _words(F.col("before")), "words", _words(F.col("after")))
    found = found.select("id", "whole", "paragraph", "chances", "chance", F.col("pairs").alias("held"), own.alias("own"),
                         F.when(own.rlike(_STATED), own).otherwise(around).alias("around"))
    wordings = documents.sparkSession.createDataFrame(
        [(family, model.families.index(family), text, _name_needed(family, text))
         for family, texts in WORDINGS.items() for text in [*texts, _TAG + family]],
        "family string, place int, wording string, name string")
    wordings = wordings.select("family", "place", "name", F.array_distinct(_pairs(_words(F.col("wording")))).alias("pairs"))
    share = F.size(F.array_intersect("pairs", "held")) / F.least(F.size("pairs"), F.greatest(F.size("held"), F.lit(4)))
    compared = found.crossJoin(F.broadcast(wordings)).withColumn("agreement", share)
    named = compared.withColumn("confirmed", (F.col("agreement") >= agreement) & F.regexp_like("around", F.col("name")))
    # Of confirmed families, one that the text itself names goes before one named around it, then the model's choice.
    best = F.max_by(F.struct(F.when(F.col("confirmed"), F.col("family")).otherwise(UNKNOWN).alias("licence"), "chance", "agreement"), F.struct(
        "confirmed", F.regexp_like("own", F.col("name")) & F.col("confirmed"), F.get("chances", F.col("place")), "agreement"))
    third = F.max(F.col("confirmed") & (F.col("family") == "BSD-3-Clause"))
    # Overlapping pieces of one paragraph tell one finding.
    told = named.groupBy("id", "whole", "paragraph").agg(best.alias("best"), third.alias("third"))
    notice = Window.partitionBy("id", "whole").orderBy("paragraph").rangeBetween(0, notice_lines)
    licence = F.when((F.col("best.licence") == "BSD-2-Clause") & F.max("third").over(notice), "BSD-3-Clause").otherwise(F.col("best.licence"))
    return told.select(F.col("id").alias(id_col), "paragraph", licence.alias("licence"), "best.chance", "best.agreement")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in the documents of the corpus."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return find_licences(documents, train_licences(documents))
