"""Finds licence notices in documents by comparing overlapping word windows with notice templates.

Templates are grouped by length.  For each group the documents are read in windows twice as long as
the longest template, each starting half a window after the last, so every notice lies whole within
some window.  Windows and templates are reduced to minimum hashes of their three-word runs; the
number of hashes is set so that a window holding a notice shares one with its template except with
probability ``MISS``.  A window that does is compared exactly: the notice counts when the window
holds at least ``CONTAINED`` of the template's runs.  Templates that differ in a few words only, such
as a licence's versions, all match there; those that match less well than one of the others are left out.

Case and punctuation do not count.  Null and empty texts match nothing; repeated rows are each
reported; templates without words are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import LETTERS_AND_DIGITS, mix, shingle_hashes, slices, word_hashes

RUN_WORDS = 3
MISS = 1e-6
CONTAINED = 0.8

_CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_HEADER = ("free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "as published by the Free Software Foundation, either version {} of the License")

#: Notices by which texts and source files name their licence or reserve their rights.  A licence's
#: own text is known by its title or by a sentence that every copy of it holds.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "All-rights-reserved": "All rights reserved",
    "All-rights-reserved-de": "Alle Rechte vorbehalten",
    "All-rights-reserved-es": "los derechos reservados",
    "GPL-2.0-header": _GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0-header": _GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.0-header": _GNU_HEADER.format("Library General Public License", "2"),
    "LGPL-2.1-header": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0-header": _GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL-3.0-header": _GNU_HEADER.format("Affero General Public License", "3"),
    "GPL-2.0-text": "GNU General Public License Version 2, June 1991",
    "GPL-3.0-text": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0-text": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0-text": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0-text": "Apache License Version 2.0, January 2004",
    "MPL-2.0-text": "Mozilla Public License Version 2.0",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "CC0-1.0": "CC0 1.0",
    **{f"CC-{kind}-4.0": f"Licensed under CC {kind} 4.0" for kind in _CC_KINDS},
    **{f"CC-{kind}-4.0-name": f"Creative Commons {name} 4.0 International" for kind, name in _CC_KINDS.items()},
    **{f"CC-{kind}-3.0-name": f"Creative Commons {name.replace('Derivatives', 'Derivs')} 3.0 Unported" for kind, name in _CC_KINDS.items()},
}


class TemplateGroup:
    """Templates of similar length, with their minimum hashes."""

    def __init__(self, stride: int, templates: dict[str, np.ndarray]):
        self.stride, self.names, self.runs = stride, list(templates), list(templates.values())
        least = min(map(len, self.runs)) / (2 * stride)  # resemblance of a window to the shortest template inside it
        self.bands = int(np.ceil(np.log(MISS) / np.log1p(-least * CONTAINED)))
        self.factors = (mix(np.arange(1, self.bands + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32) | np.uint32(1)
        self.lowest = np.array([[(self._short(runs) * factor).min() for runs in self.runs] for factor in self.factors])

    @staticmethod
    def _short(runs: np.ndarray) -> np.ndarray:
        return (runs >> np.uint64(32)).astype(np.uint32)

    def windows(self, runs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and text of every window that shares a minimum hash with a template."""
        if self.stride == 1:  # templates of one run are looked up as they are
            at = np.flatnonzero(np.isin(runs, np.concatenate(self.runs)))
            return at, np.searchsorted(first, at, "right") - 1
        halves = -(-np.diff(first) // self.stride)
        text = np.repeat(np.arange(len(halves)), halves)
        starts = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves)) * self.stride
        if not len(starts):
            return starts, text
        short, hit = self._short(runs), np.zeros(len(starts), bool)
        beside = text[:-1] == text[1:]
        for factor, lowest in zip(self.factors, self.lowest):
            least = np.minimum.reduceat(short * factor, starts)
            least[:-1] = np.where(beside, np.minimum(least[:-1], least[1:]), least[:-1])
            for value in set(lowest.tolist()):
                hit |= least == value
        return starts[hit], text[hit]


def compile_templates(templates: dict[str, str]) -> list[TemplateGroup]:
    """Groups by the next power of two of the number of runs."""
    hashes, first = word_hashes(pa.array(list(templates.values()), pa.string()), LETTERS_AND_DIGITS)
    runs, first = shingle_hashes(hashes, first, RUN_WORDS)
    groups: dict[int, dict[str, np.ndarray]] = {}
    for name, a, b in zip(templates, first, first[1:]):
        if b > a:
            own = np.unique(runs[a:b])
            groups.setdefault(1 << int(b - a - 1).bit_length(), {})[name] = own
    return [TemplateGroup(stride, own) for stride, own in sorted(groups.items())]


def _alike(groups: list[TemplateGroup]) -> dict[str, list[str]]:
    """For each template those that hold enough of it to be taken for it."""
    runs = {name: own for group in groups for name, own in zip(group.names, group.runs)}
    return {name: [other for other, held in runs.items() if other != name and np.isin(own, held).mean() >= CONTAINED]
            for name, own in runs.items()}


def scan(docs: DataFrame, templates: dict[str, str] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, license, contained, word``: each notice found in a document, once, where it matches best.

    ``contained`` is the share of the template's runs and ``word`` the number of the window's first word.
    """
    templates = NOTICES if templates is None else templates
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = compile_templates(templates)
        alike = _alike(groups)
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                hashes, words = word_hashes(part.column("text"), LETTERS_AND_DIGITS)
                runs, first = shingle_hashes(hashes, words, RUN_WORDS)
                best: dict[tuple[int, str], tuple[float, int, int]] = {}  # share, start and end

                def outdone(row: int, name: str) -> bool:
                    held, start, end = best[row, name]
                    others = (best[row, other] for other in alike[name] if (row, other) in best)
                    return any(h > held and a < end and start < b for h, a, b in others)

                for group in groups:
                    for start, row in zip(*(x.tolist() for x in group.windows(runs, first))):
                        end = min(start + 2 * group.stride, int(first[row + 1]))
                        window = runs[start:end]
                        for name, own in zip(group.names, group.runs):
                            held = float(np.isin(own, window).mean())
                            if held >= CONTAINED and held > best.get((row, name), (0.0, 0, 0))[0]:
                                best[row, name] = held, start, end
                rows = sorted(key for key in best if not outdone(*key))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([row for row, _ in rows], pa.int64())),
                     pa.array([name for _, name in rows], pa.string()),
                     pa.array([best[key][0] for key in rows], pa.float64()), pa.array([best[key][1] - int(first[key[0]]) for key in rows], pa.int64())],
                    names=["doc_id", "license", "contained", "word"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, license string, contained double, word long")
