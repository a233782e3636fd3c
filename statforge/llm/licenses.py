"""Find the licence that each file of a code or text collection is under.

A notice is recognised by the cosine between its TF-IDF vector and those of
licence templates.  Inverse document frequencies come from the whole collection.
Notices are looked for in the lines and paragraphs of every file, and licence
files (LICENSE, COPYING, ...) are compared as a whole too.  A file without a
notice takes the licence of the nearest directory above it with a licence file.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.llm.fingerprints import words
from statforge.llm.tables import let, small

# Notices by which authors put files under common licences, in their usual wording.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    *[
        (name, text)
        for name, work, title, version, date in [
            ("GPL-2.0", "program", "GNU General Public License", "2", "June 1991"),
            ("GPL-3.0", "program", "GNU General Public License", "3", "29 June 2007"),
            ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1", "February 1999"),
            ("LGPL-3.0", "library", "GNU Lesser General Public License", "3", "29 June 2007"),
            ("AGPL-3.0", "program", "GNU Affero General Public License", "3", "19 November 2007"),
        ]
        for text in [
            f"Licensed under the {title}, version {version}",
            f"{title} Version {version}, {date}",
            f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version",
        ]
    ],
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
]
# The BSD licences begin alike.  The one of two clauses has the clause on binary forms, but none on the use of names.
BINARY_CLAUSE, NAMES_CLAUSE = r"(?i)redistributions\W+in\W+binary\W+form", r"(?i)endorse\W+or\W+promote"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
THRESHOLD = 0.75


def _terms(text: str) -> set[str]:
    return {w for w in re.split(r"[^\w]+|_", text.lower()) if w}


def _anchors(vectors: list[dict[str, float]], threshold: float) -> list[str]:
    """Terms of which a text must hold one to come near any template.

    What is left of a template's unit vector without them is shorter than the
    threshold, so by Cauchy and Schwarz no text made of the rest can reach it.
    """
    found = set()
    for vector in vectors:
        rest = 1.0
        for term, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if rest < threshold**2:
                break
            found.add(term)
            rest -= weight**2
    return sorted(found)


def find_licenses(
    files: DataFrame, path: str = "path", text: str = "text", notices: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD, into: str = "license"
) -> DataFrame:
    """Add the struct ``into`` (name, score, origin) to every file.

    ``origin`` is ``notice`` for a licence that the file itself states, ``directory``
    for an inherited one, else null like ``name``.  Each term counts once in a text;
    terms that no template holds weigh 1.  Of equal scores the first name wins.  A null
    text states nothing, a file with a null path inherits nothing, repeated rows get
    equal results, and an empty table gives an empty table.  A column that is called as
    ``into`` is replaced.
    """
    terms = sorted(set().union(*(_terms(t) for _, t in notices)))
    held = F.explode(F.array_intersect(words(F.col(text)), F.array(*map(F.lit, terms))))
    frequency = {r["term"]: r["n"] for r in files.select(held.alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = files.where(F.col(text).isNotNull()).count()
    weight = {t: 1 + math.log((1 + total) / (1 + frequency.get(t, 0))) for t in terms}
    vectors = []
    for _, notice in notices:
        own = _terms(notice)
        norm = math.sqrt(sum(weight[t] ** 2 for t in own))
        vectors.append({t: weight[t] / norm for t in own})

    def lookup(values: dict[str, float]) -> Column:
        return F.create_map(*[F.lit(x) for pair in sorted(values.items()) for x in pair])

    def product(found: Column, values: dict[str, float]) -> Column:
        return F.aggregate(found, F.lit(0.0), lambda total, w: total + F.coalesce(F.element_at(lookup(values), w), F.lit(0.0)))

    def score(unit: Column) -> Column:
        """The best template for one text: a struct of score and name."""
        def best(found: Column) -> Column:
            worth = F.transform(found, lambda w: F.coalesce(F.element_at(lookup(weight), w), F.lit(1.0)))
            norm = F.sqrt(F.aggregate(worth, F.lit(0.0), lambda total, x: total + x * x))
            products = [product(found, {t: x * weight[t] for t, x in v.items()}) for v in vectors]
            return let(norm, lambda n: F.array_max(F.array(*[
                F.struct(F.round(F.coalesce(F.try_divide(p, n), F.lit(0.0)), 9).alias("score"), F.lit(-i).alias("place"), F.lit(name).alias("name"))
                for i, (p, (name, _)) in enumerate(zip(products, notices))
            ])))

        return let(F.array_distinct(words(unit)), best)

    anchor = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(_anchors(vectors, threshold)) + r")(?![\p{L}\p{N}])"
    source, name = F.col(text), F.substring_index(F.col(path), "/", -1)
    whole = F.when(F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)), F.array(source)).otherwise(F.array().cast("array<string>"))
    stretches = F.concat(F.split(source, r"\n"), F.split(source, r"\n[^\p{L}\p{N}\n]*\n"), whole)
    near = F.array_max(F.transform(F.filter(stretches, lambda u: u.rlike(anchor)), score))
    two_clauses = (F.col("__own.name") == "BSD-3-Clause") & source.rlike(BINARY_CLAUSE) & ~source.rlike(NAMES_CLAUSE)
    own = F.when(source.rlike(anchor), near)
    stated = files.withColumn("__own", own).withColumn("__own", F.when(F.col("__own.score") >= threshold, F.col("__own")))
    stated = stated.withColumn("__own", F.when(two_clauses, F.col("__own").withField("name", F.lit("BSD-2-Clause"))).otherwise(F.col("__own")))
    directory = F.when(F.col(path).contains("/"), F.regexp_replace(path, r"/[^/]*$", "")).otherwise(F.when(F.col(path).isNotNull(), F.lit("")))
    stated = stated.withColumn("__directory", directory)

    sources = stated.where(name.rlike(LICENSE_FILE) & F.col("__own").isNotNull()).groupBy(F.col("__directory").alias("above")).agg(F.max("__own").alias("found"))
    above = F.transform(F.sequence(F.lit(0), F.size(F.split("__directory", "/"))), lambda i: F.array_join(F.slice(F.split("__directory", "/"), F.lit(1), i), "/"))
    places = files.select(directory.alias("__directory")).where("__directory is not null").distinct().select("__directory", F.explode(F.array_distinct(above)).alias("above"))
    inherited = places.join(small(sources), "above").groupBy("__directory").agg(F.max_by("found", F.length("above")).alias("__inherited"))
    done = stated.join(small(inherited), "__directory", "left")
    result = (
        F.when(F.col("__own").isNotNull(), F.struct(F.col("__own.name").alias("name"), F.col("__own.score").alias("score"), F.lit("notice").alias("origin")))
        .when(F.col("__inherited").isNotNull(), F.struct(F.col("__inherited.name").alias("name"), F.col("__inherited.score").alias("score"), F.lit("directory").alias("origin")))
        .otherwise(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("score"), F.lit(None).cast("string").alias("origin")))
    )
    return done.select(*[files[c] for c in files.columns if c != into], result.alias(into))
