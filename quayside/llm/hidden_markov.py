"""A hidden Markov language model of words, trained by Baum-Welch over the whole corpus.

Hidden states take up what neighbouring words have in common, such as their language.  States emit
symbols: each of the most frequent words is one, and all other words share a symbol with those that
end alike.  Within such a class words have their share of the class's training count.  Words never seen
get the share that words seen once had, divided by the number of words that the class still lacks, as
estimated from those seen once and twice.

States start at random.  The training documents are dealt into portions, and the model is estimated anew
after each, from its counts and those before it, which fade; passes over all documents follow.  So every
document takes part in finding the states, wherever it is stored.  Partitions sum their expected counts,
and only the model's own tables, of fixed size, come to the driver.  Word counts stay a distributed table:
tasks hold the ``TABLE_WORDS`` most frequent, and the other words of the texts are joined with it.

Documents are sequences of lower-cased words and one end.  Null and empty texts are an end alone, and
long ones count whole.  Repeated rows are learned from and scored each.  Without training rows all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import KeyTable, mix, slices, word_endings, word_hashes
from quayside.session import ensure_checkpoint_dir, work_folder
from quayside.sources.tables import table_stage

STATES = 8
CLASSES = 1024
#: Words that are symbols of their own; with the classes they fit 16 bits.
SYMBOL_WORDS = 32_768
TABLE_WORDS = 1 << 19
#: Portions of the first pass, passes over all documents after it, and what a portion leaves of earlier counts.
PORTIONS, PASSES, KEPT = 16, 3, 0.7
#: Long texts are trained on in stretches of so many tokens.  A stretch begins ``CONTEXT`` tokens early and ends
#: as many late; these count for its neighbours.  That far away, a state no longer depends on what lies beyond.
STRETCH, CONTEXT = 128, 16
SMOOTHING = 0.1
END = np.uint64(0)


class Vocabulary(NamedTuple):
    keys: np.ndarray  # of the most frequent words, sorted
    counts: np.ndarray
    symbols: np.ndarray  # of each key: its own, or that of its class
    class_counts: np.ndarray
    class_once: np.ndarray
    class_new: np.ndarray  # words that each class is expected to have beyond those seen
    tokens: int
    words: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.words + 1)))

    def unseen(self) -> np.ndarray:
        """The share of each class that goes to words never seen."""
        return (self.class_once + 0.5) / (self.class_counts + 1)


class Model(NamedTuple):
    start: np.ndarray  # states
    moves: np.ndarray  # states x states
    emits: np.ndarray  # symbols x states


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key per token, with the class in its low bits, and where each text begins; every text closes with an end."""
    hashes, first = word_hashes(texts)
    keys = hashes & ~np.uint64(CLASSES - 1) | mix(word_endings(texts, first)) & np.uint64(CLASSES - 1)
    return np.insert(keys, first[1:], END), first + np.arange(len(first))


def count_words(docs: DataFrame) -> DataFrame:
    """``key, times`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=8 << 20):
                keys, times = np.unique(word_keys(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "times"])

    return docs.select("text").mapInArrow(run, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))


def _class_of(key: Column) -> Column:
    return key.bitwiseAND(F.lit(CLASSES - 1).cast("long"))


def _more_than(counts: DataFrame, most: int) -> int:
    """The least count that fewer than ``most`` words exceed."""
    above = 0
    for times, words in sorted(((r["times"], r["words"]) for r in counts.groupBy("times").agg(F.count("*").alias("words")).collect()), reverse=True):
        above += words
        if above > most:
            return times
    return 0


def vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.sum("times"), F.count("*")).first()
    table = counts.filter(F.col("times") > _more_than(counts, TABLE_WORDS)).toArrow()
    keys, times = (table.column(c).to_numpy() for c in ("key", "times"))
    order = np.argsort(keys.view(np.uint64))
    keys, times = keys.view(np.uint64)[order], times[order]
    own = np.argsort(-times, kind="stable")[:SYMBOL_WORDS]
    own = np.union1d(own, np.flatnonzero(keys == END))
    symbols = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
    symbols[own] = CLASSES + np.arange(len(own))
    class_counts, once, twice = np.zeros(CLASSES), np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy(_class_of(F.col("key")).alias("class")).agg(
            F.sum("times").alias("times"), *[F.count_if(F.col("times") == n).alias(name) for n, name in ((1, "once"), (2, "twice"))]).collect():
        class_counts[row["class"]], once[row["class"]], twice[row["class"]] = row["times"], row["once"], row["twice"]
    np.subtract.at(class_counts, (keys[own] & np.uint64(CLASSES - 1)).astype(np.int64), times[own])
    new = np.maximum(once * (once - 1) / (2 * (twice + 1)), 1)
    return Vocabulary(keys, times, symbols, class_counts, np.minimum(once, class_counts), new, total[0] or 0, total[1])


def to_sequences(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """Each row's 16-bit symbols, the sums over its words in the table, and the keys of its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = KeyTable(words.keys)
        classed = words.symbols < CLASSES
        base = np.append(words.base(words.counts), 0.0)
        within = np.zeros(len(words.keys) + 1)
        own = words.symbols[classed]
        within[:-1][classed] = np.log10((1 - words.unseen()[own]) * words.counts[classed] / words.class_counts[own])
        for batch in batches:
            for part in slices(batch):
                keys, first = word_keys(part.column("text"))
                at = table.find(keys)
                symbols = np.where(at >= 0, words.symbols[at] if len(words.keys) else 0, (keys & np.uint64(CLASSES - 1)).astype(np.int64))
                other = at < 0
                packed = symbols.astype("<u2").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("learn"), pa.array(np.diff(first)),
                     pa.array([packed[2 * a : 2 * b] for a, b in zip(first.tolist(), first[1:].tolist())], pa.binary()),
                     *(pa.array(np.add.reduceat(x, first[:-1]) if len(part) else np.zeros(0)) for x in (base[at], within[at])),
                     pa.array(np.add.reduceat(~other, first[:-1], dtype=np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.add.reduceat(other, first[:-1], dtype=np.int64))]).astype(np.int32)),
                                              pa.array(keys[other].view(np.int64)))],
                    names=["doc_id", "learn", "n_tokens", "symbols", "base", "within", "n_known", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, learn boolean, n_tokens long, symbols binary, base double, within double, "
                                "n_known long, others array<long>")


def _stretches(sequences: list[np.ndarray]) -> list[tuple[np.ndarray, int, int]]:
    """Stretches of the sequences, longest first, each with the part of it that counts."""
    out = []
    for s in sequences:
        for k in range(0, len(s), STRETCH):
            begin = max(0, k - CONTEXT)
            out.append((s[begin : k + STRETCH + CONTEXT], k - begin, min(k + STRETCH, len(s)) - begin))
    return sorted(out, key=lambda stretch: -len(stretch[0]))


def expected_counts(sequences: list[np.ndarray], model: Model) -> Model:
    """Expected starts, moves and emissions of the sequences under the model."""
    states = len(model.start)
    starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emits, dtype=np.float64)
    stretches = _stretches(sequences)
    for at in range(0, len(stretches), 2048):
        group, from_, to = zip(*stretches[at : at + 2048])
        place = np.arange(len(group[0]))[:, None]
        counted = (place >= from_) & (place < to)
        whole = np.array(from_) == 0  # these begin where their texts do
        begin = np.where(whole[:, None], model.start, 1 / states).astype(np.float32)
        sizes = np.array([len(s) for s in group])
        open_ = [int(np.count_nonzero(sizes > t)) for t in range(sizes[0])]  # stretches that have a token t
        tokens = np.zeros((sizes[0], len(group)), np.int64)
        for k, s in enumerate(group):
            tokens[: len(s), k] = s
        forward = np.zeros((sizes[0], len(group), states), np.float32)
        scale = np.ones((sizes[0], len(group), 1), np.float32)
        emitted = model.emits[tokens]
        for t, n in enumerate(open_):
            now = (forward[t - 1, :n] @ model.moves if t else begin) * emitted[t, :n]
            scale[t, :n] = np.maximum(now.sum(1, keepdims=True), 1e-30)
            forward[t, :n] = now / scale[t, :n]
        backward = np.ones((len(group), states), np.float32)
        for t in range(sizes[0] - 1, -1, -1):
            n = open_[t]
            seen = emitted[t, :n] * backward[:n] / scale[t, :n]
            if t:
                moves += forward[t - 1, :n].T @ (seen * counted[t, :n, None])
            forward[t, :n] *= backward[:n]
            backward[:n] = seen @ model.moves.T
        starts += forward[0, whole].sum(0)
        for state in range(states):
            emits[:, state] += np.bincount(tokens[counted], forward[counted, state], minlength=len(emits))
    return Model(starts, moves * model.moves, emits)


def estimate(counts: Model) -> Model:
    """The model that makes the expected counts likeliest, lightly smoothed."""
    share = counts.emits.sum(1, keepdims=True) / max(counts.emits.sum(), 1)
    emits = counts.emits + 5 * share + 1e-4
    moves = counts.moves + 1e-2
    return Model(*(x.astype(np.float32) for x in (
        (counts.start + 1e-2) / (counts.start + 1e-2).sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))))


def _unpack(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in column.to_pylist()]


def random_model(symbols: int) -> Model:
    """States that differ at random and seldom change."""
    random = np.random.default_rng(7)
    moves = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * 0.9
    return estimate(Model(np.ones(STATES), moves * 1e3, random.gamma(1.0, size=(symbols, STATES))))


def gather_counts(sequences: DataFrame, model: Model) -> Model:
    """The expected counts of all sequences; each partition sums its own."""
    states, symbols = len(model.start), len(model.emits)
    sums = [f"s{k}" for k in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((symbols + states + 1, states))  # emissions, then moves, then starts
        for batch in batches:
            for at in range(0, len(batch), 1000):
                counts = expected_counts(_unpack(batch.column("symbols").slice(at, 1000)), model)
                total += np.vstack([counts.emits, counts.moves, counts.start])
        rows = np.flatnonzero(total.sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, k]) for k in range(states))], names=["row", *sums])

    counted = sequences.select("symbols").mapInArrow(run, "row long, " + ", ".join(f"{s} double" for s in sums))
    table = counted.groupBy("row").agg(*[F.sum(s).alias(s) for s in sums]).toArrow()
    total = np.zeros((symbols + states + 1, states))
    total[table.column("row").to_numpy()] = np.stack([table.column(s).to_numpy() for s in sums], axis=1)
    return Model(total[-1], total[symbols:-1], total[:symbols])


def train(sequences: DataFrame, symbols: int) -> Model:
    """A model of all sequences (``symbols`` and ``portion``)."""
    model, counts = random_model(symbols), None
    for portion in range(PORTIONS):
        new = gather_counts(sequences.filter(F.col("portion") == portion), model)
        counts = new if counts is None else Model(*(KEPT * old + x for old, x in zip(counts, new)))
        model = estimate(counts)
    for _ in range(PASSES):
        model = estimate(gather_counts(sequences, model))
    return model


def log_likelihood(sequences: list[np.ndarray], model: Model) -> np.ndarray:
    """The exact log10 probability of each symbol sequence, by the scaled forward recursion."""
    sizes = np.array([len(s) for s in sequences], np.int64)
    order = np.argsort(-sizes, kind="stable")
    out = np.zeros(len(sequences))
    if not len(order) or not sizes.max():
        return out
    tokens = np.concatenate([sequences[k] for k in order]).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes[order])[:-1]])
    open_ = np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")
    total, now = np.zeros(len(order)), None
    for t, n in enumerate(open_.tolist()):
        emitted = model.emits[tokens[starts[:n] + t]]
        now = emitted * (model.start if now is None else now[:n] @ model.moves)
        scale = now.sum(1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out[order] = total
    return out


def score_sequences(sequences: DataFrame, model: Model) -> DataFrame:
    """``sequences`` with ``path``, the log10 probability of the symbols, in place of the symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.drop_columns(["symbols"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(log_likelihood(_unpack(batch.column("symbols")), model))],
                                             names=[*rest.schema.names, "path"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in sequences.schema.fields if f.name != "symbols"]
    return sequences.mapInArrow(run, ", ".join([*fields, "path double"]))


def train_and_score(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row, learning from rows where ``learn`` holds.

    ``score`` is the model's log10 probability of the text and ``base_score`` that of independent words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stage = table_stage(work_folder(docs.sparkSession, "hidden-markov"))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = count_words(docs.filter("learn")).checkpoint()
    words = vocabulary(counts)
    sequences = to_sequences(docs, words).withColumn("row", F.monotonically_increasing_id())
    # Sorted by portion, so that a portion's scan passes over the others' pages.
    sequences = stage("sequences", sequences.withColumn("portion", F.pmod(F.xxhash64("row"), F.lit(PORTIONS)).cast("int"))
                      .sortWithinPartitions("portion"))
    model = train(sequences.filter("learn"), CLASSES + int(max(words.symbols.max(initial=0) - CLASSES + 1, 1)))
    classes = docs.sparkSession.createDataFrame(
        [(k, float(u), float(n), float(m)) for k, (u, n, m) in enumerate(zip(words.unseen(), words.class_counts, words.class_new))],
        "class long, unseen double, class_times double, new_words double")
    others = sequences.select("row", F.explode("others").alias("key"))
    rare = others.join(counts, "key", "left").withColumn("class", _class_of(F.col("key"))).join(F.broadcast(classes), "class")
    times = F.coalesce("times", F.lit(0))
    rare = rare.groupBy("row").agg(
        F.sum(F.log10((times + SMOOTHING) / (words.tokens + SMOOTHING * (words.words + 1)))).alias("rare_base"),
        F.sum(F.when(F.col("times").isNull(), F.log10(F.col("unseen") / F.col("new_words")))
              .otherwise(F.log10((1 - F.col("unseen")) * times / F.col("class_times")))).alias("rare_within"),
        F.count("times").alias("rare_known"))
    zero = F.lit(0)
    return score_sequences(sequences.drop("others", "learn", "portion"), model).join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("path") + F.col("within") + F.coalesce("rare_within", zero)).alias("score"))
