"""Finding the licence of every file, with built-in column functions alone.

The lines of each file are compared with short notices, and its whole text, comments and paragraphs
with full licence texts and their standard headers, by the cosine of their TF-IDF vectors. Files
without a licence of their own take the licence files of the nearest directory above them.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import split_words
from tripmart.llm.storage import stored
from tripmart.operators.joins import sized_broadcast

#: Usual notices of common licences, by SPDX id.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("ISC", "Licensed under the ISC License"),
]
_GNU = "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation; "
_GNU_END = (
    " This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS"
    " FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of the GNU {name} along with this {what}."
)
_GNU_LICENCES = [
    ("GPL-2.0", "program", "General Public License", "2"),
    ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.0", "library", "Library General Public License", "2"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
]
_GNU_VERSIONS = [("only", "version {n} of the License."), ("or-later", "either version {n} of the License, or (at your option) any later version.")]
#: Standard headers of source files, by SPDX id; those of the GNU licences with and without the paragraphs on warranty.
HEADERS = [
    *[
        (f"{licence}-{kind}", (_GNU + version + end).format(what=what, name=name, n=n))
        for licence, what, name, n in _GNU_LICENCES
        for kind, version in _GNU_VERSIONS
        for end in ("", _GNU_END)
    ],
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of'
        " the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of'
        " the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific'
        " language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can"
        " obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]
#: The Affero licence is the GPL 3 under its own name, with this section.
_AFFERO = (
    " Remote Network Interaction. Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer"
    " all users interacting with it remotely through a computer network an opportunity to receive the Corresponding Source of your version by providing access"
    " to the Corresponding Source from a network server at no charge."
)
_GAP = r"[^\p{L}\p{N}]+"
#: Directories that may be broadcast.
BROADCAST_DIRS = 500_000


def _tokens(text: Column) -> Column:
    return split_words(F.lower(text), _GAP)


def licence_texts() -> list[tuple[str, str]]:
    """The full texts of common licences, by SPDX id."""
    folder = resources.files("tripmart.llm") / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    gpl = re.sub(r"(?i)GNU\s+General\s+Public", "GNU Affero General Public", texts["GPL-3.0-only"])
    return sorted((texts | {"AGPL-3.0-only": gpl + _AFFERO}).items())


def _passages(text: Column) -> Column:
    """The whole text, its comments and its paragraphs, each once."""
    mark = r"[ \t]*(?:#|//|/\*|\*|--|;|%|>)"
    # A form feed wherever lines with a comment mark begin or end.
    runs = F.regexp_replace(text, rf"(?m)^((?!{mark}).*)\n(?={mark})", "$1\f")
    runs = F.regexp_replace(runs, rf"(?m)^({mark}.*)\n(?!{mark})", "$1\f")
    closed = F.regexp_extract_all(text, F.lit(r"(?s)/\*.*?\*/|<!--.*?-->"), F.lit(0))
    return F.array_distinct(F.concat(F.array(text), closed, F.split(runs, "\f", -1), F.split(text, r"\n[^\p{L}\p{N}\n]*(?=\n)", -1)))


def found_licences(files: DataFrame, notices: list[tuple[str, str]], percent: int) -> DataFrame:
    """Lines and passages that match a licence, as (path, licence, similarity, n_words, text).

    Only the best licence of each is returned.
    """
    spark = files.sparkSession
    templates = [*notices, *HEADERS, *licence_texts()]
    vocabulary = sorted({w for _, text in templates for w in re.split(r"[\W_]+", text.lower()) if w})
    # How many files hold each word of the templates, over all files.
    known = F.broadcast(spark.createDataFrame([(w,) for w in vocabulary], "word string"))
    held = files.select(F.explode(F.array_distinct(_tokens(F.col("text")))).alias("word")).join(known, "word", "left_semi")
    counted = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    rarity = spark.createDataFrame([(w, counted.get(w, 0)) for w in vocabulary], "word string, files long")
    total = files.count()
    lines = _similar(files, F.split("text", "\n", -1), notices, rarity, total, percent)
    return lines.union(_similar(files, _passages(F.col("text")), templates, rarity, total, percent))


def _similar(files: DataFrame, parts: Column, templates: list[tuple[str, str]], rarity: DataFrame, total: int, percent: int) -> DataFrame:
    """The ``parts`` of each text that match a template, with the best licence of each."""
    spark = files.sparkSession
    idf = F.log(F.lit(1.0 + total) / (1 + F.coalesce("files", F.lit(0)))) + 1
    words = spark.createDataFrame([(k, *n) for k, n in enumerate(templates)], "notice int, licence string, text string")
    words = words.select("notice", "licence", F.explode(_tokens(F.col("text"))).alias("word")).groupBy("notice", "licence", "word").agg(F.count("*").alias("n"))
    weights = words.join(F.broadcast(rarity), "word").select("notice", "licence", "word", "files", (F.col("n") * idf).alias("weight"))
    norms = weights.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("notice_norm"))
    weights = stored(weights.join(norms, "notice"), "notices")
    # A similar part must hold one of the words that carry the weight of a template.
    telling = r"(?<![\p{L}\p{N}])(?:" + "|".join(map(re.escape, _telling(weights, percent))) + r")(?![\p{L}\p{N}])"
    cut = files.where(F.lower("text").rlike(telling)).select("path", F.posexplode(parts).alias("part", "text"))
    cut = stored(cut.where(F.lower("text").rlike(telling)), "parts")
    terms = cut.withColumn("word", F.explode(_tokens(F.col("text")))).groupBy("path", "part", "word").agg(F.count("*").alias("n")).join(F.broadcast(rarity), "word", "left")
    terms = stored(terms.select("path", "part", "word", "n", (F.col("n") * idf).alias("own")), "terms")
    own_norm = terms.groupBy("path", "part").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("own_norm"), F.sum("n").alias("n_words"))
    weights = F.broadcast(weights.drop("files"))
    dots = terms.join(weights, "word").groupBy("path", "part", "notice", "licence", "notice_norm").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
    scored = dots.join(own_norm, ["path", "part"]).withColumn("similarity", F.col("dot") / (F.col("own_norm") * F.col("notice_norm")))
    best = F.max(F.struct("similarity", "licence", "n_words")).alias("best")
    matched = scored.where(F.col("similarity") * 100 >= percent).groupBy("path", "part").agg(best)
    return matched.join(cut, ["path", "part"]).select("path", "best.licence", "best.similarity", "best.n_words", "text")


def _telling(weights: DataFrame, percent: int) -> list[str]:
    """Words such that a text without any of them cannot reach the similarity to any template.

    By Cauchy-Schwarz the cosine is at most the norm of the template's shared part over its whole
    norm, so words together below that share can be left out: those that are light for the number
    of files that hold them.
    """
    notices: dict[int, list[tuple[float, float, str]]] = {}
    for row in weights.select("notice", "word", "files", (F.col("weight") / F.col("notice_norm")).alias("part")).collect():
        notices.setdefault(row["notice"], []).append((row["part"] ** 2 / (1 + row["files"]), row["part"], row["word"]))
    telling: set[str] = set()
    for parts in notices.values():
        left = 0.0
        for _, part, word in sorted(parts):
            left += part**2
            if left >= (percent / 100) ** 2 * 0.999:
                telling.add(word)
    return sorted(telling)


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, percent: int = 80) -> DataFrame:
    """The licence of every file, as (path, licence, origin, similarity).

    ``files`` needs a unique ``path`` with "/" between directories, and a ``text``; other columns
    are ignored. ``origin`` is ``notice`` for a file whose own text matches a licence, the
    directory for one that takes it from the licence files there (LICENSE, LICENCE or COPYING,
    with any ending), or null without any. Several licences are joined by " OR ", in
    alphabetical order. A null text or path matches nothing. Each distinct directory is resolved
    once, whatever number of files it holds. An empty table gives an empty result.
    """
    files = files.select("path", "text")
    found = stored(found_licences(files, notices, percent), "found")
    # A full text quotes its own header and shares paragraphs with other versions, which say nothing beside the whole.
    found = found.withColumn("family", F.regexp_replace("licence", r"-\d.*$", ""))
    whole = found.select(*[F.col(c).alias(f"whole_{c}") for c in ("path", "family", "n_words", "text")])
    inside = (F.col("n_words") < F.col("whole_n_words")) & F.col("whole_text").contains(F.col("text"))
    found = found.join(whole, (F.col("path") == F.col("whole_path")) & (F.col("family") == F.col("whole_family")) & inside, "left_anti")
    own = found.groupBy("path").agg(F.array_join(F.array_sort(F.collect_set("licence")), " OR ").alias("own"), F.max("similarity").alias("similarity"))
    own = stored(own, "own-licences")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    named = own.where(F.col("path").rlike(r"(?i)(^|/)(LICEN[SC]E|COPYING)[^/]*$")).select(folder.alias("above"), F.explode(F.split("own", " OR ")).alias("licence"))
    granted = named.groupBy("above").agg(F.array_join(F.array_sort(F.collect_set("licence")), " OR ").alias("granted"))
    folders = files.select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(F.array_join(F.slice(steps, 1, n), "/").alias("above"), n.alias("depth"))))
    nearest = F.max(F.struct("depth", "above", "granted")).alias("nearest")
    resolved = folders.select("folder", above.alias("a")).select("folder", "a.*").join(granted, "above").groupBy("folder").agg(nearest)
    resolved = sized_broadcast(stored(resolved.select("folder", "nearest.above", "nearest.granted"), "folders"), BROADCAST_DIRS)
    found = files.select("path", folder.alias("folder")).join(own, "path", "left").join(resolved, "folder", "left")
    return found.select(
        "path",
        F.coalesce("own", "granted").alias("licence"),
        F.when(F.col("own").isNotNull(), F.lit("notice")).otherwise(F.col("above")).alias("origin"),
        "similarity",
    )
