"""License texts and notices in documents, in DataFrame operations only.

Documents are cut into overlapping windows of words.  A MinHash band of a
window that equals one of a license template retrieves the template, and the
exact share of the template's shingles inside the window decides.  Window
sizes follow the templates' lengths, so that each notice lies whole in some
window; the number of bands follows from the least similarity that such a
window can have and the wanted probability to retrieve the template.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.decontamination import words_of

# Short notices as projects write them into their files, by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
# The header that the GNU licenses ask for; it names the license and its least version.
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
GNU_LICENSES = {
    "GPL-2.0-or-later": ("General Public License", "2"), "GPL-3.0-or-later": ("General Public License", "3"),
    "LGPL-2.1-or-later": ("Lesser General Public License", "2.1"), "LGPL-3.0-or-later": ("Lesser General Public License", "3"),
    "AGPL-3.0-or-later": ("Affero General Public License", "3"),
}
SHINGLE = 3  # words; a template has to hold as many
MISS = 1e-4  # chance that a whole notice is not retrieved


def known_licenses() -> list[tuple[str, str]]:
    """Rows (SPDX identifier, text) of the templates: short notices, file headers and whole license texts."""
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
             for file in resources.files("viewpulse.llm").joinpath("license_texts").iterdir() if file.name.endswith(".txt")]
    return sorted([*NOTICES.items(), *((name, GNU_HEADER.format(*of)) for name, of in GNU_LICENSES.items()), *texts])


def band_count(containment: float, miss: float = MISS) -> int:
    """Bands of one MinHash each that retrieve a template from a window around its notice.

    A template has more than half as many shingles as its size class, and the
    window at most one and a half times as many.
    """
    least = containment / (3 + 1 - containment)
    return math.ceil(math.log(miss) / math.log(1 - least))


def _shingles(words: str) -> str:
    return (f"if(size({words}) >= {SHINGLE}, transform(sequence(1, size({words}) - {SHINGLE - 1}), "
            f"i -> xxhash64(slice({words}, i, {SHINGLE}))), array())")


def _windows(span: int, least: int) -> str:
    """Windows of a size class that hold at least ``least`` shingles of templates.

    They begin every half span and are one and a half spans long.  ``_found``
    has the sorted places of such shingles; a window is built only where
    enough of them lie close together.
    """
    half, reach = span // 2, span + span // 2
    last = f"element_at(_found, i + {least})"
    return (f"array_distinct(flatten(transform(filter(if(size(_found) >= {least}, sequence(0, size(_found) - {least}), array()), "
            f"i -> {last} - element_at(_found, i + 1) < {reach}), "
            f"i -> transform(filter(sequence(greatest(0, element_at(_found, i + 1) div {half} - 2), element_at(_found, i + 1) div {half}), "
            f"k -> k * {half} + {reach} > {last}), k -> struct({span} as span, k * {half} as start)))))")


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, containment: float = 0.95,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and the sorted names of the licenses whose text or notice it holds (none: empty).

    ``templates``: rows (name, text), several per name if need be (default
    ``known_licenses``), each with at least three words.  A template that lies
    within another one found in the same document, as a file header does in
    its license, is not reported besides it.  Null and empty texts hold none.
    """
    spark, bands = docs.sparkSession, band_count(containment)
    texts = [(i, *row) for i, row in enumerate(templates or known_licenses())]
    known = (spark.createDataFrame(texts, "template int, license string, notice string")
             .withColumn("_w", words_of(F.col("notice"))).withColumn("parts", F.array_distinct(F.expr(_shingles("_w"))))
             .withColumn("span", F.expr("cast(greatest(2, pow(2, ceil(log2(size(parts))))) as int)")))
    rows = sorted(known.select("template", "license", "parts", "span").collect())
    if any(not r["parts"] for r in rows):
        raise ValueError(f"a template needs at least {SHINGLE} words")
    sets = [set(r["parts"]) for r in rows]
    least = {r["span"]: min(math.ceil(containment * len(x["parts"])) for x in rows if x["span"] == r["span"]) for r in rows}
    wanted = ",".join(sorted({f"{h}L" for r in rows for h in r["parts"]}))
    lows = ", ".join(f"array_min(transform(_inside, h -> xxhash64(h, {band})))" for band in range(bands))
    keys = f"transform(array({lows}), (low, band) -> struct(band, low))"
    windows = f"concat({', '.join(_windows(span, n) for span, n in sorted(least.items()))})"

    texts = (docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col), words_of(F.col(text_col)).alias("_words"))
             .withColumn("_parts", F.expr(_shingles("_words")))
             .withColumn("_found", F.expr(f"filter(transform(_parts, (h, p) -> if(h in ({wanted}), p, -1)), p -> p >= 0)"))
             .select("_row", id_col, F.expr(f"transform({windows}, w -> struct(w.span as span, "
                                            f"slice(_parts, w.start + 1, w.span + w.span div 2) as inside))").alias("_windows")))
    retrieved = (texts.select("_row", id_col, F.explode_outer("_windows").alias("_window"))
                 .select("_row", id_col, F.col("_window.span").alias("span"), F.col("_window.inside").alias("_inside"))
                 .select("_row", id_col, "span", "_inside", F.explode_outer(F.expr(f"if(_inside is null, null, {keys})")).alias("_key")))
    lookup = known.withColumn("_inside", F.col("parts")).select("template", "parts", "span", F.explode(F.expr(keys)).alias("_key")).distinct()
    held = F.size(F.array_intersect("parts", "_inside")) >= containment * F.size("parts")
    found = (retrieved.join(F.broadcast(lookup), ["span", "_key"], "left")  # bands of the templates given
             .groupBy("_row", id_col).agg(F.collect_set(F.when(held, F.col("template"))).alias("_held")))
    within = F.array(*[F.array(*[F.lit(j) for j, b in enumerate(sets) if len(b) < len(a) and len(a & b) >= containment * len(b)]).cast("array<int>")
                       for a in sets])
    names = F.array(*[F.lit(r["license"]) for r in rows])
    outer = F.array_except("_held", F.flatten(F.transform("_held", lambda i: F.get(within, i))))
    return found.select(id_col, F.sort_array(F.array_distinct(F.transform(outer, lambda i: F.get(names, i)))).alias("licenses"))
