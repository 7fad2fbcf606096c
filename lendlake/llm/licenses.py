"""License notices in texts, by conditional compression against known wordings.

Paragraphs around words that notices use are compressed alone and with each template as the
dictionary. The template that shrinks a block the most is its likeliest source; comparing the
two word by word then confirms it and tells how they differ. What lies before and after a
confirmed notice is searched again, until nothing more is found.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table



def gnu(name: str, version: str, *kinds: str) -> list[str]:
    """The notices of a GNU license: one line, and the usual header of a source file."""
    return [f"This work is licensed under the GNU {name} Public License, version {version}.", *(
        f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
        for kind in kinds)]


# Public notices and the key clauses of license texts, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "GPL-2.0": gnu("General", "2", "program"),
    "GPL-3.0": gnu("General", "3", "program"),
    "LGPL-2.1": gnu("Lesser General", "2.1", "program", "library"),
    "LGPL-3.0": gnu("Lesser General", "3", "program", "library"),
    "AGPL-3.0": gnu("Affero General", "3", "program"),
    # The longer form adds a clause to the shorter one, so its full text gives both.
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
TRIGGER = re.compile(r"licen[cs]ed?\b|permission|redistribut|public\W{1,20}domain|free\W{1,20}software", re.IGNORECASE)
WORD = re.compile(r"\w+(?:\.\w+)*")
# A line without any word ends a paragraph; a single line break, with the marks of a comment, does not.
PARAGRAPH = re.compile(r"\n[^\w\n]*(?=\n)")
LINE = re.compile(r"\s*\n[\s#*/;%>|-]*")
# "Under the A License or the B License": what the second name shares with the first.
ALSO = re.compile(r"[\s,;]*\b(?:and/or|and|or)\b\s*", re.IGNORECASE)
SHARED = "This work is licensed under the "
# Words that tell licenses apart: names, their variants, and versions. Where one of them is missing
# or added, the text names another license.
DECIDING = re.compile(r"\d+(\.\d+)*|mit|apache|gnu|[al]?gpl|general|public|lesser|library|affero|mozilla|eclipse|bsd|isc|boost|artistic|academic|zlib"
                      r"|cc|by|sa|nc|nd|attribution|sharealike|noncommercial|noderiv\w*")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")
MATCH = "license string, start long, end long, gain double, coverage double, missing array<string>, extra array<string>"


def compared(word: str) -> str:
    """A word in lower case, and a version without its trailing zeros: 3.0 and v3 are 3."""
    return m[1] if (m := VERSION.fullmatch(word.lower())) else word.lower()


class Matcher:
    """Compares blocks with every template wording."""

    def __init__(self, templates: dict[str, list[str]]):
        plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.size = lambda data: len(plain.compress(data))
        self.known = []
        # A notice around a trigger ends within this distance, also when wrapped into a comment.
        self.reach = 2 * max((len(w) for wordings in templates.values() for w in wordings), default=0)
        for license, wordings in templates.items():
            for wording in wordings:
                raw = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                pack = zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False, write_dict_id=False)
                self.known.append((license, [compared(w) for w in WORD.findall(wording)], pack))

    def compare(self, wording: list[str], words: list[str], coverage: float) -> dict | None:
        """The first place where enough of the wording stands close together, and nothing names
        another license: its words and differences."""
        own, width = set(wording), len(wording) + max(2, len(wording) // 4)
        met = [0, *accumulate(w in own for w in words)]
        for at in range(len(words)):
            if words[at] not in own or met[min(at + width, len(words))] - met[at] < coverage * len(wording):
                continue
            found = None
            for _ in range(2):  # the second time from the first word met, so that no end is cut off
                parts = [p for p in SequenceMatcher(None, wording, words[at: at + width], autojunk=False).get_matching_blocks() if p.size]
                share = sum(p.size for p in parts) / len(wording)
                if share < coverage or found and share <= found["coverage"]:
                    break
                first, last = at + parts[0].b, at + parts[-1].b + parts[-1].size
                known = {i for p in parts for i in range(p.a, p.a + p.size)}
                used = {at + i for p in parts for i in range(p.b, p.b + p.size)}
                found = {"first": first, "last": last, "coverage": share, "missing": [w for i, w in enumerate(wording) if i not in known],
                         "extra": [words[i] for i in range(first, last) if i not in used]}
                at = first
            if found and not any(DECIDING.fullmatch(w) for w in found["missing"] + found["extra"]):
                return found
        return None

    def best(self, block: str, coverage: float) -> dict | None:
        """The confirmed template whose dictionary saves the most bytes (ties: most words met)."""
        data = LINE.sub(" ", block).lower().encode()
        alone = self.size(data)
        ranked = sorted(((alone - len(pack.compress(data)), license, words) for license, words, pack in self.known), key=lambda r: -r[0])
        found, words = None, list(WORD.finditer(block))
        lowered = [compared(w[0]) for w in words]
        for gain, license, wording in ranked:
            if gain <= 0 or found and gain < found["gain"] * alone:
                break
            match = self.compare(wording, lowered, coverage)
            if match and (not found or match["coverage"] > found["coverage"]):
                start, end = words[match.pop("first")].start(), words[match.pop("last") - 1].end()
                found = {"license": license, "start": start, "end": end, "gain": gain / alone, **match}
        return found

    def also(self, text: str, start: int, end: int, coverage: float) -> dict | None:
        """A further license named right after a notice, joined to it by "or" or "and"."""
        link = ALSO.match(text, start, end)
        m = self.best(SHARED + text[link.end(): min(end, link.end() + self.reach)], coverage) if link else None
        if m and m["start"] < len(SHARED) < m["end"]:
            return m | {"start": link.end(), "end": link.end() + m["end"] - len(SHARED)}
        return None

    def notices(self, text: str, coverage: float) -> list[dict]:
        """All notices of a text, by place."""
        found, done = [], 0
        for start, end in blocks(text, self.reach):
            rest = [(max(start, done), end)]
            while rest:
                start, end = rest.pop()
                if TRIGGER.search(text, start, end) and (m := self.best(text[start:end], coverage)):
                    m |= {"start": m["start"] + start, "end": m["end"] + start}
                    rest.append((start, m["start"]))
                    while m:
                        found.append(m)
                        last = m["end"]
                        m = self.also(text, last, end, coverage)
                    rest.append((last, end))
                    done = max(done, last)
        return sorted(found, key=lambda m: m["start"])


def blocks(text: str, reach: int) -> Iterator[tuple[int, int]]:
    """Places of the paragraphs that hold a trigger word; of a very long one, overlapping parts
    that hold at least ``reach`` characters on both sides of every trigger."""
    done, breaks = 0, []
    for hit in TRIGGER.finditer(text):
        if hit.start() < done:
            continue
        breaks = breaks or [0, *(m.end() for m in PARAGRAPH.finditer(text)), len(text)]
        after = min(bisect_right(breaks, hit.start()), len(breaks) - 1)
        done = min(breaks[after], hit.end() + reach)
        yield max(breaks[after - 1], hit.start() - reach), min(breaks[after], done + reach)


def find(docs: DataFrame, id_col: str, text: str, *, templates: dict[str, list[str]] = TEMPLATES, coverage: float = 0.85) -> DataFrame:
    """One row per license notice: ``id_col``, the license, its span in code points, the share
    of bytes saved, the share of the template's words met, and the words that differ.

    Texts without notices, NULL and empty ones give no row. Ids may be NULL or repeated; other
    columns are dropped.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    kind = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("gain", pa.float64()), ("coverage", pa.float64()),
                      ("missing", pa.list_(pa.string())), ("extra", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates)
        for batch in batches:
            rows, found = [], []
            for i, t in enumerate(batch.column(1)):
                for m in matcher.notices(t.as_py() or "", coverage):
                    rows.append(i)
                    found.append(m)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *pa.array(found, kind).flatten()],
                                             names=["id", *(f.name for f in kind)])

    return docs.select(F.col(id_col), F.col(text)).mapInArrow(scan, f"id {id_type}, {MATCH}").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice found in the documents, for keeping or dropping text by license."""
    return find(read_table(spark, root, "documents"), "doc_id", "text")
