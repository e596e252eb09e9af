"""Licence notices in texts, by the Dice coefficient of word pairs against templates."""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.sources.tables import table_path

def _gnu(licence: str, version: str, date: str) -> tuple[str, ...]:
    """Notices of a GNU licence, and the head of its text."""
    terms = (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} "
             "Public License ")
    return (f"This work is licensed under the GNU {licence} Public License, version {version}.",
            f"{terms}as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.",
            f"{terms}version {version} as published by the Free Software Foundation.",
            f"GNU {licence} Public License Version {version}, {date}")


def _creative_commons() -> dict[str, tuple[str, ...]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    scopes = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    return {f"CC-{kind}-{version}": (
        f"Licensed under CC {kind} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {scope} License.")
        for kind, name in kinds.items() for version, scope in scopes.items()}


_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
              "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
              "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
              "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
              "materials provided with the distribution. ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission. ")
#: It follows the last condition, so it tells how many there are.
_BSD_END = "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties"

#: Notices as their licences recommend them, the short forms in common use, and telling parts of the licences' texts.
TEMPLATES = _creative_commons() | {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_START + _BSD_END),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.", _BSD_START + "3. " + _BSD_NAMES + _BSD_END,
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "BSD-4-Clause": (
        _BSD_START + "3. All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by the organization. 4. " + _BSD_NAMES + _BSD_END,),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work.",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",),
    "GPL-2.0": _gnu("General", "2", "June 1991"),
    "GPL-3.0": _gnu("General", "3", "29 June 2007"),
    "ISC": (
        "Released under the ISC License.", "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "LGPL-2.0": _gnu("Library General", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007"),
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License 2.0.", "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions",),
}
LEAST_DICE = 0.8

_WORD = re.compile(r"[^\W_]+")


def normalised_words(text: str) -> list[str]:
    """Lower-cased runs of letters and digits; punctuation and line breaks don't count."""
    return _WORD.findall(text.lower())


def word_pairs(words: list[str]) -> Counter:
    return Counter(zip(words, words[1:]))


class LicenceMatcher:
    """Finds the stretches of a text that match a template."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], least: float):
        self.least = least
        self.templates = [(name, word_pairs(normalised_words(text)), len(normalised_words(text)) - 1)
                          for name, texts in templates.items() for text in texts]
        self.holding = defaultdict(list)
        for k, (_, pairs, _) in enumerate(self.templates):
            for pair in pairs:
                self.holding[pair].append(k)

    def find(self, text: str | None) -> list[tuple[int, int, str, float]]:
        """(first character, end, licence, Dice coefficient) of the best stretches, in order.

        A stretch of n word pairs can only reach the least coefficient d with a
        template of m pairs if n lies between m d / (2 - d) and m (2 - d) / d.
        Stretches start and end with a pair that the template holds.  Of overlapping ones the best is returned,
        and of equally good ones the longest.
        """
        words = list(_WORD.finditer((text or "").lower()))
        if len(words) != len(_WORD.findall(text or "")):    # lower-casing changed the number of characters
            words = list(_WORD.finditer(text or ""))
        names = [w[0].lower() for w in words]
        places = defaultdict(list)
        for at, pair in enumerate(zip(names, names[1:])):
            for k in self.holding.get(pair, ()):
                places[k].append(at)
        found = []
        for k, at in places.items():
            name, pairs, size = self.templates[k]
            shortest, longest = size * self.least / (2 - self.least), size * (2 - self.least) / self.least
            if len(at) < shortest:
                continue
            least = math.ceil(shortest)    # so many pairs of the template lie in any stretch that reaches the coefficient
            for i, start in enumerate(at[:len(at) - least + 1]):
                if at[i + least - 1] - start >= longest:
                    continue
                left, both = pairs.copy(), 0
                for end in at[i:]:
                    n = end - start + 1
                    if n > longest:
                        break
                    pair = (names[end], names[end + 1])
                    if left[pair] > 0:
                        left[pair] -= 1
                        both += 1
                    dice = 2 * both / (n + size)
                    if n >= shortest and dice >= self.least:
                        found.append((-dice, -n, start, end + 1, name))
        chosen = []    # in order, so only the neighbours of a stretch can overlap it
        for dice, _, start, end, name in sorted(found):
            at = bisect(chosen, (start,))
            if (not at or chosen[at - 1][1] < start) and (at == len(chosen) or chosen[at][0] > end):
                chosen.insert(at, (start, end, name, -dice))
        return [(words[s].start(), words[e].end(), name, dice) for s, e, name, dice in chosen]


def licence_notices(templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = LEAST_DICE):
    """Function of a text column: licence, coefficient and place of every notice (null and empty: none)."""
    @F.arrow_udf("array<struct<licence: string, dice: double, start: long, end: long>>")
    def notices(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LicenceMatcher(templates, least)
        notice = pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in texts:
            yield pa.array([[{"licence": n, "dice": d, "start": s, "end": e} for s, e, n, d in matcher.find(text)]
                            for text in batch.to_pylist()], pa.list_(notice))
    return notices


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document: the sorted names of the licences, and each notice's place."""
    runtime.ship_package(spark)
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    found = docs.select("doc_id", licence_notices()("text").alias("notices"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("notices.licence")), ",").alias("licences"), "notices")
