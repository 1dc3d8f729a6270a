"""SentencePiece encoding that keeps, for every piece, the bytes of the source text it came from.

A text is normalised here, by the longest match in the model's compiled character map, while an
array records which source byte each normalised byte came from.  The model's own merges then cut
the normalised text into pieces, and the array projects each piece back onto the source.

Ids equal those of the ``sentencepiece`` library with begin and end ids.  A null text counts as
empty: it encodes to the begin and end ids alone and decodes to an empty text.  Each row is
encoded by itself; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import slices

SPACE = "▁"  # stands for a space within pieces
#: Distinct words whose pieces are remembered per worker process.
REMEMBERED_WORDS = 250_000


class CharacterMap:
    """The model's compiled map from byte prefixes to replacements (a double-array trie and a string pool)."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, np.uint32, size // 4, 4).tolist() if size else []
        self.pool = blob[4 + size :]
        self.known: dict[str, bool] = {}

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Bytes matched from ``at`` and what replaces them, or None."""
        units, found = self.units, None
        node = self._child(0)
        for k in range(at, len(data)):
            node ^= data[k]
            unit = units[node] if node < len(units) else 0
            if unit & 0x800000FF != data[k]:
                break
            node = self._child(node)
            if unit >> 8 & 1:
                found = k + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.pool[found[1] : self.pool.index(b"\0", found[1])]

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10 << ((unit & 1 << 9) >> 6))

    def starts_with(self, character: str) -> bool:
        """Does any entry of the map begin with this character?"""
        if character not in self.known:
            node, open_ = self._child(0), True
            for byte in character.encode():
                node ^= byte
                unit = self.units[node] if node < len(self.units) else 0
                open_ = unit & 0x800000FF == byte
                if not open_:
                    break
                node = self._child(node)
            self.known[character] = open_
        return self.known[character]

    def apply(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The normalised bytes and, for each, the source byte at which its match began."""
        data = text.encode()
        raw = np.frombuffer(data, np.uint8)
        starting = [c for c in set(text) if self.starts_with(c)] if self.units else []
        if not starting:
            return raw, np.arange(len(raw))
        out, came_from, done = [], [], 0
        for hit in re.finditer(b"|".join(re.escape(c.encode()) for c in starting), data):
            if hit.start() < done or (match := self.longest(data, hit.start())) is None:
                continue
            at, (length, replacement) = hit.start(), match
            out += [raw[done:at], np.frombuffer(replacement, np.uint8)]
            came_from += [np.arange(done, at), np.full(len(replacement), at)]
            done = at + length
        return np.concatenate([*out, raw[done:]]), np.concatenate([*came_from, np.arange(done, len(raw))])


class SpanEncoder:
    """Encodes texts with one model; each worker process builds its own from the model's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as messages

        spec = messages.ModelProto.FromString(model)
        self.character_map = CharacterMap(spec.normalizer_spec.precompiled_charsmap)
        self.rules = spec.normalizer_spec
        self.suffix = spec.trainer_spec.treat_whitespace_as_suffix
        plain = messages.ModelProto.FromString(model)
        plain.normalizer_spec.Clear()
        for rule in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(plain.normalizer_spec, rule, False)
        self.merges = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())
        self.begin, self.end = self.merges.bos_id(), self.merges.eos_id()
        kinds = messages.ModelProto.SentencePiece
        self.sizes = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.UNKNOWN else len(p.piece.encode())
                               for p in spec.pieces], np.uint32)
        # Where no piece runs from other text into a space, the words are independent and repeated
        # words need merging only once.
        self.by_word = self.rules.escape_whitespaces and self.rules.add_dummy_prefix and not self.suffix and not any(
            SPACE in p.piece.lstrip(SPACE) for p in spec.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED))
        self.remembered: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is cut into pieces, and the source byte of each of its bytes, with the end added."""
        data, source = self.character_map.apply(text)
        end = len(text.encode())
        if self.rules.remove_extra_whitespaces:
            space = data == 32
            kept = ~space
            kept[1:] |= ~space[:-1]
            filled = np.flatnonzero(~space)
            kept[filled[-1] + 1 if len(filled) else 0 :] = False
            data, source = data[kept], source[kept]
        if not len(data):
            return "", np.array([end])
        if self.rules.escape_whitespaces:
            width = np.where(data == 32, 3, 1)
            source = np.repeat(source, width)
        out = data.tobytes().decode("utf-8", "replace")
        mark = SPACE if self.rules.escape_whitespaces else " "
        if self.rules.escape_whitespaces:
            out = out.replace(" ", SPACE)
        if self.rules.add_dummy_prefix:
            extra = len(mark.encode())
            out = out + mark if self.suffix else mark + out
            source = np.concatenate([source, np.full(extra, end)] if self.suffix else [np.full(extra, source[0]), source])
        return out, np.append(source, end)

    def _merge(self, parts: list[str]) -> list[bytes]:
        """Packed ids of each part."""
        found = self.merges.encode(parts, num_threads=1)
        packed = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = np.cumsum([4 * len(ids) for ids in found]).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._merge(texts)
        if len(self.remembered) > REMEMBERED_WORDS:
            self.remembered = {}
        known = self.remembered
        cut = [text.split(SPACE)[1:] for text in texts]
        whole = [k for k, words in enumerate(cut) if "" in words]  # runs of spaces may share a piece
        for k in whole:
            cut[k] = []
        missing = list(set().union(*cut).difference(known))
        known.update(zip(missing, self._merge([SPACE + word for word in missing]), strict=True))
        out = [b"".join(map(known.__getitem__, words)) for words in cut]
        for k, ids in zip(whole, self._merge([texts[k] for k in whole]), strict=True):
            out[k] = ids
        return out

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its packed ids and the packed source offsets at which pieces start and the last one ends."""
        ready = [self.normalise(text) for text in texts]
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        for (text, source), ids in zip(ready, self._ids([text for text, _ in ready]), strict=True):
            sizes = self.sizes[np.frombuffer(ids, "<u4")]
            if not sizes.all():  # characters that the model does not know
                sizes = [len(p.surface.encode()) for p in self.merges.encode(text, return_type="proto").pieces]
            starts = source[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
            # The begin and end ids cover nothing.
            yield begin + ids + end, np.concatenate([starts[:1], starts, starts[-1:]]).astype("<u4").tobytes()


@lru_cache(maxsize=1)
def _worker_encoder(model: bytes) -> SpanEncoder:
    return SpanEncoder(model)


def encode(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, starts``: packed little-endian unsigned 32-bit integers.

    Piece ``i`` came from the UTF-8 bytes ``starts[i]`` to ``starts[i + 1]`` of the text.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(model)
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                found = list(encoder.encode([t or "" for t in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array([f[k] for f in found], pa.binary()) for k in (0, 1))],
                    names=["doc_id", "ids", "starts"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids binary, starts binary")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The columns of ``encoded`` with ``decoded``, the text that the library makes of the packed ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                ids = [np.frombuffer(packed or b"", "<u4").tolist() for packed in part.column("ids").to_pylist()]
                texts = processor.decode(ids, num_threads=1) if ids else []
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields]
    return encoded.mapInArrow(run, ", ".join([*fields, "decoded string"]))


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of its packed ids and of its decoded text."""
    return decode(encode(docs, model), model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("starts", 256).alias("starts_sha256"))
