"""Finds benchmark items inside training documents with a BM25 index of the items.

Every document is read as overlapping passages and each passage is a query.  Item scores are scaled
so that a passage holding the whole item scores 1.  A question of ``QUESTION_WORDS`` or more is also
indexed by itself, so that it is found without its answer, however long that is.  Items are indexed in blocks; for each term a
block keeps the highest weight that the term has in any of its items.  A passage whose terms sum to
less than the threshold over those maxima skips the block (block-max WAND); the others are scored
exactly.  Items retrieved for a document are then verified by the share of the question's and of the
answer's word runs that the document holds.

The index is held by every task, so items are taken in blocks of ``INDEX_BYTES`` of text and the
documents are scanned once for each.  Case and punctuation do not count.  Items without words match
nothing, and so do null and empty texts.  Repeated items and repeated documents are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import LETTERS_AND_DIGITS, shingle_hashes, slices, word_hashes

INDEX_BYTES = 16 << 20
#: A passage is two neighbouring stretches of this many words; longer items are indexed in parts of this length.
STRETCH = 64
RETRIEVE_FROM = 0.5
#: Shorter questions may be everyday phrases; they are retrieved together with their answers only.
QUESTION_WORDS = 8
RUN_WORDS = 5
#: A leak holds this share of the question's word runs, or the lower share together with as much of the answer.
QUESTION_ALONE = 0.8
WITH_ANSWER = 0.5
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


class ItemIndex:
    """The inverted index of one block of items."""

    def __init__(self, items: list[tuple[object, str, str]]):
        self.ids = [item for item, _, _ in items]
        words = [word_hashes(pa.array([item[k] or "" for item in items], pa.string()), LETTERS_AND_DIGITS) for k in (1, 2)]
        self.questions, self.answers = ([h[a:b] for a, b in zip(first, first[1:])] for h, first in words)
        parts = [(k, part) for k, pair in enumerate(zip(self.questions, self.answers))
                 for whole in [np.concatenate(pair)] for at in range(0, len(whole), STRETCH)
                 for part in [whole[at : at + STRETCH]] if at == 0 or len(part) >= STRETCH // 2]
        whole = len(parts)
        # A question of a stretch or more fills its item's first part already.
        parts += [(k, question) for k, (question, answer) in enumerate(zip(self.questions, self.answers))
                  if QUESTION_WORDS <= len(question) < STRETCH and len(answer)]
        self.part_item = np.array([k for k, _ in parts], np.int64)
        part = np.repeat(np.arange(len(parts)), [len(p) for _, p in parts])
        self.terms, term = np.unique(np.concatenate([p for _, p in parts] or [np.zeros(0, np.uint64)]), return_inverse=True)
        posting, times = np.unique(term * max(len(parts), 1) + part, return_counts=True)
        term, part = np.divmod(posting, max(len(parts), 1))
        # Rarity and mean length are those of the items' own parts: questions do not count twice.
        holders = np.bincount(term[part < whole], minlength=len(self.terms))
        rarity = np.log(1 + (whole - holders + 0.5) / (holders + 0.5))
        length = np.bincount(part, times, minlength=len(parts))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / max(length[:whole].mean() if whole else 0, 1))
        weight = rarity[term] * times * (SATURATION + 1) / (times + norm[part])
        weight /= np.bincount(part, weight, minlength=len(parts))[part]
        self.postings = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.posting_part, self.weight = part, weight
        blocks = min(len(parts), 128)
        self.highest = np.zeros((len(self.terms), blocks), np.float32)
        if blocks:
            np.maximum.at(self.highest, (term, part * blocks // len(parts)), weight.astype(np.float32))
            self.block = np.arange(len(parts)) * blocks // len(parts)
        self.present = np.zeros(1 << 20, bool)
        self.present[self.terms >> np.uint64(44)] = True

    def retrieve(self, hashes: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], float]:
        """``(text, item): score`` of all items that some passage of a text retrieves."""
        found: dict[tuple[int, int], float] = {}
        at = np.flatnonzero(self.present[hashes >> np.uint64(44)])
        term = np.searchsorted(self.terms, hashes[at])
        known = self.terms[np.minimum(term, len(self.terms) - 1)] == hashes[at] if len(self.terms) else np.zeros(0, bool)
        at, term = at[known], term[known]
        if not len(at):
            return found
        text = np.searchsorted(first, at, "right") - 1
        # Stretches are numbered with a gap after each text, so that no passage spans two texts.
        numbers = np.concatenate([[0], np.cumsum(np.diff(first) // STRETCH + 2)])
        stretch = numbers[text] + (at - first[text]) // STRETCH
        stretch, term = np.divmod(np.unique(stretch * len(self.terms) + term), len(self.terms))
        starts = np.flatnonzero(np.diff(stretch, prepend=-1))
        bounds = np.add.reduceat(self.highest[term], starts, axis=0)
        ends, stretch = np.append(starts[1:], len(term)), stretch[starts]
        beside = np.flatnonzero(np.diff(stretch) == 1)
        bounds[beside] += bounds[beside + 1]  # read before written: each row takes the next one's own terms
        for k in np.flatnonzero(bounds.max(1) >= RETRIEVE_FROM):
            last = k + 1 if k + 1 < len(stretch) and stretch[k + 1] == stretch[k] + 1 else k
            terms = np.unique(term[starts[k] : ends[last]])
            begins, sizes = self.postings[terms], self.postings[terms + 1] - self.postings[terms]
            places = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
            part = self.posting_part[places]
            open_ = bounds[k][self.block[part]] >= RETRIEVE_FROM
            scores = np.bincount(part[open_], self.weight[places[open_]])
            for p in np.flatnonzero(scores >= RETRIEVE_FROM):
                key = int(np.searchsorted(numbers, stretch[k], "right") - 1), int(self.part_item[p])
                found[key] = max(found.get(key, 0.0), float(scores[p]))
        return found


def _held(part: np.ndarray, text: np.ndarray) -> float:
    """The share of a part's word runs that the text holds; a short part is one run."""
    if not len(part):
        return 0.0
    size = min(RUN_WORDS, len(part))
    runs, inside = (np.unique(shingle_hashes(h, np.array([0, len(h)]), size)[0]) for h in (part, text))
    return float(np.isin(runs, inside).mean())


def _scan(docs: DataFrame, items: list[tuple[object, str, str]], item_kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                hashes, first = word_hashes(part.column("text"), LETTERS_AND_DIGITS)
                rows = []
                for (text, item), score in index.retrieve(hashes, first).items():
                    words = hashes[first[text] : first[text + 1]]
                    question, answer = index.questions[item], index.answers[item]
                    # An item with only one of the two is judged by that one.
                    rows.append((text, index.ids[item], score, _held(question if len(question) else answer, words),
                                 _held(answer if len(answer) else question, words)))
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(columns[0], pa.int64())),
                     pa.array(columns[1], pa.string() if item_kind == "string" else pa.int64()),
                     *(pa.array(column, pa.float64()) for column in columns[2:])],
                    names=["doc_id", "item_id", "score", "question_held", "answer_held"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, item_id {item_kind}, score double, question_held double, answer_held double")


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, score, question_held, answer_held`` of every verified pair.

    ``items`` has ``item_id`` (an integer or a string), ``question`` and ``answer``.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    item_kind = "string" if items.schema["item_id"].dataType.simpleString() == "string" else "bigint"
    items = items.select(F.col("item_id").cast(item_kind), "question", "answer")
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    blocks = size // INDEX_BYTES + 1
    block = F.pmod(F.xxhash64("question", "answer"), F.lit(blocks))
    scans = [_scan(docs, [tuple(r) for r in items.filter(block == b).collect()], item_kind) for b in range(blocks)]
    return reduce(DataFrame.unionByName, scans).filter(
        (F.col("question_held") >= QUESTION_ALONE)
        | ((F.col("question_held") >= WITH_ANSWER) & (F.col("answer_held") >= WITH_ANSWER)))


def question_and_answer(items: DataFrame, text: str = "text") -> DataFrame:
    """Items held as one text, with the last sentence taken as the answer."""
    whole = F.rtrim(F.coalesce(F.col(text), F.lit("")))
    answer = F.regexp_extract(whole, "[^.!?\\n]*[.!?]*$", 0)
    return items.select("item_id", F.left(whole, F.char_length(whole) - F.char_length(answer)).alias("question"),
                        answer.alias("answer"))
