"""License notices in documents, found by how well a template compresses them.

Paragraphs that mention licensing are the candidates. Each is compressed alone
and again with every license template as a raw Zstandard dictionary; a notice
shrinks most with its own template. The best templates are then confirmed word
by word: the template's marks (its name and version) must all be there, and
few of its other words may be missing. The exact differences are returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# License id: its usual notice, and the words that tell it from related ones.
TEMPLATES: dict[str, tuple[str, str]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    "Apache-1.1": ("Licensed under the Apache Software License, Version 1.1.", "apache 1.1"),
    "MIT": ("Released under the MIT License.", "mit"),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", "bsd 2-clause"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "bsd 3-clause"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.", "gnu general public 2"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "gnu general public 3"),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.", "gnu lesser public 3"),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.", "gnu affero public 3"),
    "MPL-2.0": ("This work is subject to the terms of the Mozilla Public License, version 2.0.", "mozilla public 2.0"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.", "cc0 1.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "by 4.0"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "by-sa 4.0"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "by-nc 4.0"),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0.", "by-nd 4.0"),
    "all-rights-reserved": ("All rights reserved.", "all rights reserved"),
}
MENTION = r"(?i)licen[sc]|copyright|rights reserved|permission is hereby|public domain|warrant"
# A longer paragraph is looked at in windows of this many characters around each mention.
LONGEST_BLOCK = 1000
LEAST_REDUCTION = 0.15
LEAST_KEPT = 0.7
CONFIRMED = 3


def _words(text: str) -> list[str]:
    return re.findall(r"\w+(?:[.-]\w+)*", text.lower())


class LicenseMatcher:
    """Ranks license templates for a block of text."""

    def __init__(self, templates: dict[str, tuple[str, str]]):
        plain = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.alone = zstandard.ZstdCompressor(**plain)
        self.templates = []
        for name, (text, marks) in templates.items():
            data = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compressor = zstandard.ZstdCompressor(dict_data=data, **plain)
            self.templates.append((name, _words(text), set(_words(marks)), compressor))

    def match(self, block: str) -> tuple[str, float, str, str] | None:
        """(license, reduction, missing words, added words) of the confirmed template, if any.

        Added words are those between the first and last word that agree.
        """
        raw, own = block.encode("utf-8", "replace"), _words(block)
        size = len(self.alone.compress(raw))
        ranked = sorted(
            ((1 - len(c.compress(raw)) / size, name, words, marks) for name, words, marks, c in self.templates),
            key=lambda x: (-x[0], x[1]),
        )
        found = None
        for reduction, name, words, marks in ranked[:CONFIRMED]:
            if reduction < LEAST_REDUCTION and len(own) < 3 * len(words) or not marks <= set(own):
                continue
            same = [m for m in SequenceMatcher(None, words, own, autojunk=False).get_matching_blocks() if m.size]
            kept = {i for m in same for i in range(m.a, m.a + m.size)}
            held = {j for m in same for j in range(m.b, m.b + m.size)}
            if len(kept) < LEAST_KEPT * len(words) or not marks <= {words[i] for i in kept}:
                continue
            added = [own[j] for j in range(min(held), max(held) + 1) if j not in held]
            missing = [word for i, word in enumerate(words) if i not in kept]
            if found is None or len(added) + len(missing) < found[0]:
                found = len(added) + len(missing), (name, reduction, " ".join(missing), " ".join(added))
        return found and found[1]


def blocks_of(paragraph: str) -> Iterator[tuple[int, str]]:
    """(start, text) of the candidate blocks of a paragraph."""
    if len(paragraph) <= LONGEST_BLOCK:
        yield 0, paragraph
        return
    end = -1
    for mention in re.finditer(MENTION, paragraph):
        if mention.start() >= end:
            start = max(0, mention.start() - LONGEST_BLOCK // 4)
            end = start + LONGEST_BLOCK
            yield start, paragraph[start:end]


def find_licenses(
    docs: DataFrame,
    templates: dict[str, tuple[str, str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per license notice.

    Columns: the document's id, ``line`` (from 0), ``start`` of the block in
    that line, ``license``, ``reduction`` (share of the compressed size saved by
    the template), and the template's ``missing`` and the block's ``added``
    words. Documents without a notice, null and empty texts have no row.
    """
    lines = docs.where(F.col(text_col).rlike(MENTION)).select(
        F.col(id_col).cast("long").alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line", "paragraph")
    )
    used = dict(templates or TEMPLATES)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher, known = LicenseMatcher(used), {}
        for batch in batches:
            rows = []
            for doc, line, paragraph in batch.itertuples(index=False, name=None):
                for start, block in blocks_of(paragraph):
                    if block not in known:
                        if len(known) > 10_000:
                            known.clear()
                        known[block] = matcher.match(block)
                    if known[block]:
                        rows.append((doc, line, start, *known[block]))
            yield pd.DataFrame(rows, columns=["id", "line", "start", "license", "reduction", "missing", "added"])

    found = lines.where(F.col("paragraph").rlike(MENTION)).mapInPandas(
        scan, "id long, line int, start int, license string, reduction double, missing string, added string"
    )
    return found.withColumnRenamed("id", id_col)
