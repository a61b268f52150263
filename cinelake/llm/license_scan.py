"""Find licence notices in documents by comparing them with known texts.

The templates' word triples are winnowed: of every few neighbouring triples the one with the
smallest hash goes into an inverted index. A document's triples are looked up there; hits on nearby
diagonals make a candidate, and aligning the template with that stretch, within a band around the
diagonal, says how much of the template the document holds and where. Licences often differ in one
word, so the words that tell them apart must all be there, and none of another licence between them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from cinelake.llm.common import read_table, text_bytes
from cinelake.llm.decontaminate import words_of

GRAM_WORDS = 3
WINNOW_WINDOW = 3
#: All triples of templates up to this many words are indexed: winnowing could leave just the one that a text changes.
SHORT_WORDS = 16
MIN_COVERAGE = 0.8

# Words that mean the same in a notice.
SAME = {b"licence": b"license", b"licenced": b"licensed", b"noderivs": b"noderivatives"} | {
    word: b"licensed" for word in (b"released", b"distributed", b"published", b"available", b"provided", b"offered")} | {
    b"v%d" % n: b"%d" % n for n in range(1, 10)}
# Words that tell licences apart; numbers after them or after VERSION_WORDS do too, and "by" after "cc".
TELLING = set(b"""0bsd affero agpl agplv3 alike apache artistic attribution boost bsd bsl cc cc0 cddl commercial derivatives
    eclipse epl eupl european general gpl gplv2 gplv3 isc lesser lgpl lgplv2 lgplv3 library mit mozilla mpl nc nd
    noderivatives noncommercial sa sharealike unlicense wtfpl zero zlib""".split())
VERSION_WORDS = {b"version", b"license", b"universal"}

# Licence ids and the notices by which texts declare them.
TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    *((f"{code}-{version}.0" if len(version) == 1 else f"{code}-{version}",
       f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
       f"as published by the Free Software Foundation, either version {version} of the License")
      for code, name, versions in [("GPL", "General Public License", "1 2"), ("LGPL", "Lesser General Public License", "2.1 3"),
                                   ("LGPL", "Library General Public License", "2"),
                                   ("AGPL", "Affero General Public License", "3")] for version in versions.split()),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. The software is provided \"as is\""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license"),
]
# Licence ids without version, their names, and their versions; a notice without version gives the bare id.
NAMES = [
    ("MIT", ["MIT License", "MIT"], ""), ("MIT-0", ["MIT-0", "MIT No Attribution License"], ""),
    ("Apache", ["Apache License", "Apache Software License", "Apache"], "1.0 1.1 2.0"),
    ("BSD", ["BSD License", "BSD"], ""), ("0BSD", ["0BSD", "BSD Zero Clause License"], ""),
    *((f"BSD-{n}-Clause", [f"BSD {n}-Clause License", f"{n}-Clause BSD License", f"{word} Clause BSD License"], "")
      for n, word in ((2, "Two"), (3, "Three"), (4, "Four"))),
    ("GPL", ["GNU General Public License", "GNU GPL", "GPL"], "1.0 2.0 3.0"),
    ("GPL-2.0", ["GPLv2"], ""), ("GPL-3.0", ["GPLv3"], ""),
    ("LGPL", ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], "2.0 2.1 3.0"),
    ("LGPL-2.0", ["LGPLv2"], ""), ("LGPL-3.0", ["LGPLv3"], ""),
    ("AGPL", ["GNU Affero General Public License", "GNU AGPL", "AGPL"], "1.0 3.0"), ("AGPL-3.0", ["AGPLv3"], ""),
    ("MPL", ["Mozilla Public License", "MPL"], "1.0 1.1 2.0"), ("EPL", ["Eclipse Public License", "EPL"], "1.0 2.0"),
    ("EUPL", ["European Union Public License", "EUPL"], "1.0 1.1 1.2"), ("ISC", ["ISC License", "ISC"], ""),
    ("CDDL", ["Common Development and Distribution License CDDL", "CDDL"], "1.0 1.1"),
    ("Artistic", ["Artistic License"], "1.0 2.0"), ("BSL-1.0", ["Boost Software License", "BSL-1.0"], ""),
    ("Zlib", ["zlib License", "zlib"], ""), ("Unlicense", ["Unlicense"], ""), ("WTFPL", ["WTFPL"], ""),
    ("CC0-1.0", ["CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"], ""),
    *((f"CC-{code}", [f"CC {code}", f"Creative Commons {code}", *(f"Creative Commons {name}" for name in names)], "1.0 2.0 2.5 3.0 4.0")
      for code, names in [
          ("BY", ["Attribution"]), ("BY-SA", ["Attribution-ShareAlike", "Attribution-Share Alike"]),
          ("BY-ND", ["Attribution-NoDerivatives", "Attribution-No Derivatives"]),
          ("BY-NC", ["Attribution-NonCommercial", "Attribution-Non-Commercial"]),
          ("BY-NC-SA", ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"]),
          ("BY-NC-ND", ["Attribution-NonCommercial-NoDerivatives", "Attribution-Non-Commercial-No Derivatives"])]),
]


def named_notices() -> list[tuple[str, str]]:
    """Short notices of every licence and version in ``NAMES``."""
    notices = []
    for code, names, versions in NAMES:
        forms = [(code, name) for name in names]
        for version in versions.split():
            numbers = {version, version.removesuffix(".0")}
            forms += [(f"{code}-{version}", f"{name}{link}{number}") for name in names for link in (" ", " version ")
                      for number in sorted(numbers)]
        notices += [(own, f"{start} {name}") for own, name in forms
                    for start in ("Licensed under the", "Licensed under", "SPDX-License-Identifier:")]
    return notices


TEMPLATES = TEXTS + named_notices()

Gram = tuple[bytes, ...]


def telling(words: list[bytes]) -> list[bytes]:
    """The words that tell licences apart, in order."""
    found: list[bytes] = []
    before, counts = b"", False
    for word in words:
        counts = word in TELLING or (word.isdigit() and (counts or before in VERSION_WORDS)) or (word == b"by" and before == b"cc")
        if counts:
            found.append(word)
        before = word
    return found


def winnow(words: list[bytes]) -> list[tuple[int, Gram]]:
    """Position and words of the triples picked: the smallest hash of every window of neighbours."""
    grams = list(zip(*(words[i:] for i in range(GRAM_WORDS))))
    hashes = [xxhash.xxh64_intdigest(b" ".join(gram)) for gram in grams]
    window = 1 if len(words) <= SHORT_WORDS else min(WINNOW_WINDOW, len(grams))
    picked = {min(range(at, at + window), key=lambda i: (hashes[i], -i)) for at in range(len(grams) - window + 1)}
    return [(at, grams[at]) for at in sorted(picked)]


def align(template: list[bytes], text: list[bytes], shift: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence of the template and ``text``, matching template word ``i`` with text
    words ``i + shift - band`` to ``i + shift + band``: its length and the text range it spans."""
    none = (0, 0, 0)
    before: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            best = max(before.get(j, none), row.get(j - 1, none), key=lambda found: found[0])
            if text[j] == word:
                length, start, _ = before.get(j - 1, none)
                if length + 1 > best[0]:
                    best = (length + 1, start if length else j, j + 1)
            row[j] = best
        before = row or before
    return max(before.values(), key=lambda found: found[0], default=none)


class LicenseIndex:
    """Templates and the inverted index of their winnowed triples."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.templates = [(name, [SAME.get(word, word) for word in words_of(text.encode())]) for name, text in templates]
        self.needed = [telling(words) for _, words in self.templates]
        self.own: dict[str, set[bytes]] = defaultdict(set)  # telling words that any notice of the licence has
        for (name, _), needed in zip(self.templates, self.needed):
            self.own[name].update(needed)
        self.places: dict[Gram, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words) in enumerate(self.templates):
            for at, gram in winnow(words):
                self.places[gram].append((number, at))

    def names(self, number: int, words: list[bytes]) -> bool:
        """Whether the words have all that tell the template's licence from others, and none of another licence."""
        told = telling(words)
        rest = iter(told)
        return all(word in rest for word in self.needed[number]) and self.own[self.templates[number][0]].issuperset(told)

    def find(self, words: list[bytes]) -> list[tuple[str, float, int, int]]:
        """License, coverage and word range of each notice; of overlapping ones the longest match."""
        places = self.places
        words = [SAME.get(word, word) for word in words]
        hits = [(number, at - offset) for at, gram in enumerate(zip(words, words[1:], words[2:])) if gram in places
                for number, offset in places[gram]]
        if not hits:
            return []
        found = []
        last: dict[int, int] = {}
        present = set(words)
        for number, shift in sorted(hits):
            if not present.issuperset(self.needed[number]):
                continue
            name, template = self.templates[number]
            band = 2 + len(template) // 10
            if number in last and shift - last[number] <= band:
                continue  # the alignment of the diagonal before covers this one
            last[number] = shift
            low = max(0, shift - band)
            matched, start, end = align(template, words[low:shift + len(template) + 2 * band], shift - low, 2 * band)
            if matched >= MIN_COVERAGE * len(template) and self.names(number, words[low + start:low + end]):
                found.append((matched, matched / len(template), name, low + start, low + end))
        best: list[tuple[str, float, int, int]] = []
        for _, coverage, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if all(end <= other[2] or start >= other[3] for other in best):
                best.append((name, coverage, start, end))
        return sorted(best, key=lambda match: match[2])


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """doc_id, n_words, license and matches of every document.

    ``matches`` lists each notice found with its license id, the share of the template's words matched in
    order (``MIN_COVERAGE`` at least), and its range of words; ``license`` is the ids found, sorted and
    comma-joined, null for none. The words that tell licences apart (names, versions, terms such as NC
    or Lesser) must all match, with none of another licence among them. Words are runs of ASCII letters and digits and characters beyond
    ASCII, A-Z lower-cased. Null text has no words; templates need three words. Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates)
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()),
                                   ("end", pa.int64())]))
        for batch in batches:
            sizes, matches = [], []
            for text in text_bytes(batch["text"]):
                words = words_of(text)
                sizes.append(len(words))
                matches.append(index.find(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array([",".join(sorted({m[0] for m in own})) or None for own in matches], pa.string()),
                 pa.array([[dict(zip(("license", "coverage", "start", "end"), m)) for m in own] for own in matches], kind)],
                ["doc_id", "n_words", "license", "matches"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, n_words long, license string, "
              "matches array<struct<license: string, coverage: double, start: long, end: long>>")


def scan_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents of the tables folder."""
    return scan_licenses(read_table(spark, folder, "documents"))
