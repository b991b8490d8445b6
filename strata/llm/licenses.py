"""Licence statements in texts: a trained paragraph classifier checked against templates.

Paragraphs (lines) that name a licence matter are scored by a logistic regression over
their word 1- and 2-grams.  A predicted family counts only if the paragraph's n-grams
also agree with one of the family's templates; other licence-like paragraphs are unknown.
The classifier is fitted on variations of the templates; scoring uses DataFrame functions only.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of each licence family, as short statements write them.
NAMES = {
    "apache": ["Apache License", "Apache License, Version 2.0", "Apache 2", "Apache-2.0"],
    "mit": ["MIT", "MIT License", "MIT terms"],
    "gpl": ["GPL", "GPL v3", "GPL-3.0", "GPL version 2 or later", "GPLv2", "GPLv3", "LGPL", "AGPL",
            "GNU General Public License", "GNU General Public License, version 3"],
    "bsd": ["BSD", "BSD License", "BSD 3-Clause License", "BSD 2-Clause terms"],
    "mpl": ["MPL", "MPL 2.0", "MPL-2.0", "Mozilla Public License", "Mozilla Public License, v. 2.0"],
    "cc-by-nc": ["CC BY-NC", "CC-BY-NC 4.0", "Creative Commons Attribution-NonCommercial",
                 "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["CC BY-SA", "CC-BY-SA 4.0", "Creative Commons Attribution-ShareAlike",
                 "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by": ["CC BY", "CC-BY", "CC BY 4.0", "Creative Commons Attribution",
              "Creative Commons Attribution 4.0 International License"],
    "public-domain": ["public domain", "CC0", "CC0 1.0", "Creative Commons Zero", "Unlicense"],
    "reserved": [],
    "unknown": ["ISC License", "Boost Software License", "Boost Software License, Version 1.0", "Eclipse Public License",
                "Eclipse Public License 2.0", "EPL-2.0", "European Union Public Licence", "EUPL", "Artistic License 2.0",
                "zlib License", "Common Development and Distribution License", "Open Font License", "Microsoft Public License"],
}
#: How short statements lead up to a name.
LEADS = ["Released under", "Released under the", "Distributed under", "Distributed under the terms of the",
         "Licensed under", "Licensed under the", "This work is licensed under a", "Available under the",
         "This software is published under the", "Dedicated to the", "Lizenziert unter der", "Veröffentlicht unter der",
         "Sous licence", "Publié sous la licence", "Bajo la licencia", "Publicado bajo la licencia", "You may use this software under the",
         "This work is released into the"]
#: Full notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
        "in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License."],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the Software), to deal in the Software without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software."],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation, either version 3 of "
        "the License, or (at your option) any later version. This program is distributed in the hope "
        "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for "
        "more details."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: Redistributions of source code must retain "
        "the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution."],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
        "of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "public-domain": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software."],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved.", "Alle Rechte vorbehalten.",
                 "Tous droits réservés.", "Todos los derechos reservados."],
    "unknown": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and "
        "transmit the Software, and to prepare derivative works of the Software.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "which accompanies this distribution.",
        "This software is provided as-is, without any express or implied warranty. Permission is granted to anyone to "
        "use this software for any purpose, including commercial applications, and to alter it and redistribute it freely.",
        "You may install and use one copy of the software. You may not copy, rent, lease or reverse engineer it."],
}
#: Sentences that use the same words without granting or reserving anything.
ORDINARY = [
    "Her driving license was renewed in the spring.",
    "The shop lost its license to sell fireworks.",
    "We asked for permission to use the hall and the software.",
    "The lecture on copyright was free and open to the public.",
    "The new version of the file is under general review.",
    "All of the work was released to the public.",
    "The Apache people lived on these plains.",
    "The old server runs Apache on BSD.",
    "Debates in the public domain are open to everyone.",
    "The shoes came with a warranty of two years.",
]
#: ``unknown`` is a class of its own, trained on licences outside the families.
NONE, UNKNOWN = "none", "unknown"
#: Least share of the paragraph's n-grams that must stand in one template of the family.
SIMILARITY = 0.5

_SEPARATORS = r"[^\p{L}\p{N}]+"


def _cues() -> list[str]:
    """Strings of which every licence paragraph holds one: words of notices, and all names.

    MIT is also a German word and MPL a part of others, so they count only after "under"."""
    cues = ["licen", "lizenz", "rights reserved", "rechte vorbehalten", "droits réservés", "derechos reservados",
            "public-domain", "reverse engineer", "permission", "copyright", "redistribut", "warrant",
            "creative commons", "under mit", "under the mit", "under mpl", "under the mpl", "mpl 2", "mpl-2"]
    for name in sorted((n.lower() for names in NAMES.values() for n in names), key=len):
        if not name.startswith(("mit", "mpl")) and not any(cue in name for cue in cues):
            cues.append(name)
    return cues


#: A paragraph is looked at only if it holds one of these.
CUES = _cues()


def _grams(words: list[str]) -> set[str]:
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def _words(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower().replace("licence", "license")) if w]


def _templates() -> list[tuple[str, set[str]]]:
    """Families with the n-grams of each notice, and of all short statements together."""
    short = [(family, set().union(*(_grams(_words(f"{lead} {name}")) for lead in LEADS for name in names)))
             for family, names in NAMES.items() if names and family != UNKNOWN]
    return short + [(family, _grams(_words(t))) for family, texts in NOTICES.items() for t in texts]


def fit(variations: int = 40, steps: int = 400, seed: int = 1) -> tuple[list[str], dict[str, list[float]]]:
    """Classes, and each n-gram's weights per class; the empty n-gram holds the biases.

    Training paragraphs are short statements, notices, lines of notices and ordinary sentences,
    with words left out, and loose words of notices, which stand for ordinary text.  Every fifth paragraph
    is held back to fit the temperature that calibrates the probabilities."""
    rng, classes = np.random.default_rng(seed), [NONE, *NAMES]
    examples: list[tuple[set[str], int]] = []
    pool = sorted({w for texts in NOTICES.values() for t in texts for w in _words(t)})
    for label, texts in enumerate([ORDINARY, *(NOTICES.get(name, []) for name in NAMES)]):
        for text in texts:
            words = _words(text)
            for k in range(variations):
                start = rng.integers(0, len(words) - 10) if k % 2 and len(words) > 20 else 0
                part = words[start : start + 14] if k % 2 else words
                examples.append((_grams([w for w in part if k == 0 or rng.random() > 0.1]), label))
    examples += [(_grams(_words(f"{lead} {name}")), label) for label, names in enumerate(NAMES.values(), 1)
                 for name in names for lead in ["", *LEADS]]
    rng.shuffle(examples)
    examples += [(set(rng.choice(pool, rng.integers(0, 4))), 0) for _ in range(10 * variations)]
    names = sorted(set().union(*(grams for grams, _ in examples)))
    column = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(examples), len(names) + 1))
    x[:, -1] = 1
    for row, (grams, _) in enumerate(examples):
        x[row, [column[g] for g in grams]] = 1
    y = np.eye(len(classes))[[label for _, label in examples]]
    held = np.arange(len(y)) % 5 == 0

    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    weights = np.zeros((x.shape[1], len(classes)))
    for _ in range(steps):
        error = softmax(x[~held] @ weights) - y[~held]
        weights -= 0.5 * (x[~held].T @ error / (~held).sum() + 1e-4 * weights)
    scales = np.geomspace(0.25, 4, 17)
    loss = [-np.log((softmax(s * x[held] @ weights) * y[held]).sum(axis=1) + 1e-12).mean()
            for s in scales]
    weights *= scales[int(np.argmin(loss))]
    return classes, dict(zip([*names, ""], weights.tolist()))


def _has_cue(text: Column) -> Column:
    lowered = F.lower(text)
    return F.greatest(*(F.contains(lowered, F.lit(cue)) for cue in CUES))


def scan(docs: DataFrame) -> DataFrame:
    """Licence paragraphs of ``docs`` (doc_id, text): one row each.

    Returns ``doc_id``, ``paragraph`` (line number from 0), ``family`` (or ``unknown``),
    ``probability`` that it is a licence statement of its likeliest family, ``similarity`` to
    that family's closest template, and ``statement``, the paragraph itself."""
    classes, weights = fit()
    templates = _templates()
    spark = docs.sparkSession
    model = spark.createDataFrame(
        [(gram, w, [float(gram in grams) for _, grams in templates])
         for gram, w in weights.items() if gram], "gram string, w array<double>, t array<double>")
    lines = (docs.where(_has_cue(F.col("text")))
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "statement"))
             .where(_has_cue(F.col("statement"))))
    plain = F.trim(F.regexp_replace(F.replace(F.lower("statement"), F.lit("licence"), F.lit("license")),
                                    _SEPARATORS, " "))
    words = lines.withColumn("words", F.split(plain, " "))
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")),
                       lambda a, b: F.concat_ws(" ", a, b))
    grams = words.withColumn("grams", F.array_distinct(F.concat("words", pairs)))
    hits = (grams.select("doc_id", "paragraph", "statement", F.size("grams").alias("size"),
                         F.explode("grams").alias("gram"))
            .join(F.broadcast(model), "gram")
            .groupBy("doc_id", "paragraph")
            .agg(F.first("statement").alias("statement"), F.first("size").alias("size"),
                 F.array(*(F.sum(F.col("w")[k]) + weights[""][k] for k in range(len(classes)))).alias("z"),
                 F.array(*(F.sum(F.col("t")[k]) for k in range(len(templates)))).alias("common")))
    top = F.array_max("z")
    odds = F.aggregate("z", F.lit(0.0), lambda total, z: total + F.exp(z - top))
    best = F.element_at(F.array(*map(F.lit, classes)), F.array_position("z", top).cast("int"))
    close = F.greatest(*(F.when(F.col("best") == family, F.col("common")[k] / F.col("size")).otherwise(0.0)
                         for k, (family, _) in enumerate(templates)))
    return (hits.select("*", best.alias("best"), (1 / odds).alias("probability"))
            .where(F.col("best") != NONE).withColumn("similarity", close)
            .select("doc_id", "paragraph",
                    F.when((F.col("similarity") >= SIMILARITY) & (F.col("probability") >= 0.5),
                           F.col("best")).otherwise(UNKNOWN).alias("family"),
                    "probability", "similarity", "statement"))


def run_license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence paragraphs of all documents."""
    return scan(spark.read.parquet(f"{source_dir}/documents.parquet"))
