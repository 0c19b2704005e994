"""Licence scans: TF-IDF cosine of licence statements to templates, then inheritance by directory.

Statements that mention licensing are taken from every file and compared with the
templates as sparse word vectors. Paragraphs, the comment at the top and the whole file
are compared with standard headers and full licence texts in the same way. An SPDX line
names its licence exactly. A file without a licence of its own takes that of the
licence file in its nearest parent directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.scratch import saved

# Short public statements by which files declare their licence, with the licence's SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the License, Apache License Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "Redistribute it and/or modify it under the terms of the GNU General Public License, version 3 or later"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
# Standard headers, and the title lines of licences whose texts differ in little else.
_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
HEADERS = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-2.0", _GNU.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU.format("program", "General Public License", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("program", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public License", "3")),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    *[
        (f"CC-{short}-4.0", f"Creative Commons {title} 4.0 International Public License")
        for short, title in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
    ],
]
SURE = 0.9  # a longer text this close to a template says more than any single sentence in it
_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?\)*"
SPDX = rf"(?i:SPDX-License-Identifier):[\x20\t]*({_ID}(?:\x20+(?:AND|OR|WITH)\x20+{_ID})*)"
COMMENT = r"^(?:\s*+/\*[\s\S]*?\*/|\s*+<!--[\s\S]*?-->|\s*+(?:#|//|--|;|%)[^\n]*+)++"
MENTIONS = r"(?i)licen[sc]|permission|redistribut|public domain|CC0"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"
TOKEN = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def licence_texts() -> list[tuple[str, str]]:
    """Full licence texts with their SPDX identifiers."""
    folder = package_files("vantage.llm") / "licence_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def _template_rows(named: list[tuple[str, str]], least: float) -> tuple[list[tuple[int, str, str, float, float]], float]:
    """Rows (template, licence, word, weight, idf) of unit vectors, and the idf of a word in no template.

    ``least`` is added to every idf. Sentences need it, as all their words count; in long
    texts it would let the words of any prose decide.
    """
    bags = [Counter(re.findall(TOKEN, text.lower())) for _, text in named]
    held = Counter(word for bag in bags for word in bag)
    idf = lambda n: math.log((1 + len(bags)) / (1 + n)) + least
    rows = []
    for i, bag in enumerate(bags):
        weights = {word: n * idf(held[word]) for word, n in bag.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        rows += [(i, named[i][0], word, w / norm, idf(held[word])) for word, w in weights.items()]
    return rows, idf(0)


def _similar(files: DataFrame, pieces: Column, named: list[tuple[str, str]], least: float, min_cosine: float) -> DataFrame:
    """``key, cosine, template, licence`` of all pieces of text that reach ``min_cosine``."""
    rows, unseen = _template_rows(named, least)
    templates = files.sparkSession.createDataFrame(rows, "template int, licence string, word string, weight double, idf double")
    words = (
        files.where(F.col("text").rlike(MENTIONS))
        .select("key", F.posexplode(F.array_distinct(pieces)).alias("place", "piece"))
        .select("key", "place", F.explode(_tokens(F.col("piece"))).alias("word"))
        .groupBy("key", "place", "word")
        .agg(F.count("*").alias("n"))
    )
    idf = templates.select("word", "idf").distinct()
    words = words.join(F.broadcast(idf), "word", "left").withColumn("tf_idf", F.col("n") * F.coalesce("idf", F.lit(unseen)))
    words = saved(words.select("key", "place", "word", "tf_idf"), "licence-words")
    norms = words.groupBy("key", "place").agg(F.sqrt(F.sum(F.col("tf_idf") * F.col("tf_idf"))).alias("norm"))
    return (
        words.join(F.broadcast(templates), "word")  # the templates are the fixed lists above
        .groupBy("key", "place", "template", "licence")
        .agg(F.sum(F.col("tf_idf") * F.col("weight")).alias("dot"))
        .join(norms, ["key", "place"])
        .withColumn("cosine", F.col("dot") / F.col("norm"))
        .where(F.col("cosine") >= min_cosine)
        .select("key", "cosine", "template", "licence")
    )


def licence_statements(files: DataFrame, min_cosine: float) -> DataFrame:
    """``key, licence, cosine``: the best template of each file that states a licence.

    The first SPDX line of a file goes before all else, with a cosine of 1; then come longer
    texts from ``SURE`` on, then whatever is most similar.
    """
    mention = lambda pieces: F.filter(pieces, lambda s: s.rlike(MENTIONS))
    statements = mention(F.split("text", r"\n|(?<=[.!?])\x20+", -1))
    paragraphs = mention(F.split("text", r"\n(?:[^\p{L}\p{N}\n]*+\n)++", -1))
    longer = F.concat(mention(F.split("text", r"\n", -1)), paragraphs, F.array(F.regexp_extract("text", COMMENT, 0), "text"))
    sentences = _similar(files, statements, TEMPLATES, 1.0, min_cosine).withColumn("rank", F.lit(0))
    texts = _similar(files, longer, HEADERS + licence_texts(), 0.05, min_cosine).withColumn("rank", (F.col("cosine") >= SURE).cast("int"))
    named = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(GPL-[0-9.]+)(?:-only|-or-later|\+)", "$1")
    named = files.select("key", F.lit(1.0).alias("cosine"), F.lit(0).alias("template"), named.alias("licence"), F.lit(2).alias("rank"))
    return (
        sentences.unionByName(texts)
        .unionByName(named.where("licence != ''"))
        .groupBy("key")
        .agg(F.max(F.struct("rank", "cosine", -F.col("template"), "licence")).alias("best"))
        .select("key", "best.licence", "best.cosine")
    )


def parent_directories(path: Column) -> Column:
    """All directories above a path, the nearest first; the root is the empty text."""
    parts = F.split(path, "/", -1)
    depth = F.size(parts) - 1
    return F.transform(F.sequence(depth, F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licences(files: DataFrame, path: str = "path", min_cosine: float = 0.7, speaks: Column | None = None) -> DataFrame:
    """Add each file's ``licence`` to ``files`` (columns ``path`` and ``text``, and any others).

    ``licence_cosine`` is the similarity of its statement to the template; it is null for
    files that inherit. ``licence_from`` is the directory whose licence file applies, or null
    if the file has a statement of its own. Several statements: an SPDX line counts first, then a
    header or licence text, then the most similar, on a tie the earlier template. Without a statement or a licence file above, all three are null,
    as they are for null texts and null paths that state nothing. Files with equal path and
    text get equal results; two licence files in one directory: the most similar counts,
    on a tie the last name in the alphabet.

    ``speaks`` is for collections whose files have no telling names: a condition on the files whose
    statements hold for their directory, instead of licence files. Of their licences the one that
    most files state is inherited; ties are settled as above.
    """
    files = files.drop("licence", "licence_cosine", "licence_from")
    key = F.struct(F.xxhash64(path, "text"), F.hash(path, "text"))
    found = saved(licence_statements(files.select(key.alias("key"), "text").distinct(), min_cosine), "licences")
    folder = F.regexp_replace(F.col(path), "/?[^/]*$", "")
    named = speaks is None
    licence_files = files.where(F.col(path).rlike(LICENCE_FILE) if named else speaks & F.col(path).isNotNull())
    stated = licence_files.select(folder.alias("above"), key.alias("key")).join(found, "key").distinct()
    votes = stated.groupBy("above", "licence").agg(F.max("cosine").alias("cosine"), (F.lit(1) if named else F.count("*")).alias("files"))
    by_folder = votes.groupBy("above").agg(F.max_by("licence", F.struct("files", "cosine", "licence")).alias("inherited"))
    folders = files.where(F.col(path).isNotNull()).select(folder.alias("folder"), parent_directories(F.col(path)).alias("up")).distinct()
    nearest = (
        folders.select("folder", F.posexplode("up").alias("distance", "above"))
        .join(by_folder, "above")
        .groupBy("folder")
        .agg(F.min_by(F.struct("above", "inherited"), "distance").alias("parent"))
    )
    return (
        files.withColumn("_key", key)
        .withColumn("_folder", folder)
        .join(found.select(F.col("key").alias("_key"), F.col("licence").alias("_own"), F.col("cosine").alias("_cosine")), "_key", "left")
        .join(nearest.select(F.col("folder").alias("_folder"), F.col("parent").alias("_parent")), "_folder", "left")
        .select(
            *files.columns,
            F.coalesce("_own", "_parent.inherited").alias("licence"),
            F.col("_cosine").alias("licence_cosine"),
            F.when(F.col("_own").isNull(), F.col("_parent.above")).alias("licence_from"),
        )
    )
