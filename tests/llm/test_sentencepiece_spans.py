"""Ids and decoded texts equal the library's; spans tile the source text."""

import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as messages

from quayside.llm import sentencepiece_spans as sp

TEXTS = ["", " ", "  two  spaces ", "Hello world", "a\nb\n\n c\t d", "▁mark ▁▁x", "déjà vu 中文 \U0001f600!", "x" * 5000,
         "ＡＢ ﬁn ① café  　end ", "the the the", "12345 67", "<s> </s> <unk>", "\x00\x01 \x7f"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def with_character_map(model):
    """The same pieces behind the library's own compiled NFKC map and white space rules."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    out = messages.ModelProto.FromString(model)
    out.normalizer_spec.precompiled_charsmap = messages.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    out.normalizer_spec.remove_extra_whitespaces = True
    return out.SerializeToString()


@pytest.mark.parametrize("mapped", [False, True])
def test_ids_equal_library(model, mapped):
    model = with_character_map(model) if mapped else model
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, (ids, starts) in zip(TEXTS, sp.SpanEncoder(model).encode(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text
        starts = np.frombuffer(starts, "<u4").astype(int)
        assert len(starts) == len(ids) // 4 + 1
        assert (np.diff(starts) >= 0).all() and starts[-1] == len(text.encode())


def test_spans_hold_the_pieces(model):
    text = "Hello wörld, 中\n x"
    [(ids, starts)] = sp.SpanEncoder(model).encode([text])
    ids, starts, data = np.frombuffer(ids, "<u4").tolist(), np.frombuffer(starts, "<u4"), text.encode()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i, a, b in zip(ids[1:-1], starts[1:], starts[2:]):
        if not pieces.is_byte(i):
            assert pieces.id_to_piece(i).replace(sp.SPACE, " ").strip() == data[a:b].decode().strip()


def test_table_with_nulls_repeats_and_clashing_names(spark, model):
    docs = spark.createDataFrame([(1, None, b"x"), (2, "a b", b"y"), (2, "a b", b"y"), (3, "", None)],
                                 "doc_id long, text string, ids binary")
    rows = sp.round_trip_digests(docs, model).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(1, 2), (2, 4), (2, 4), (3, 2)]
    assert sp.round_trip_digests(docs.limit(0), model).count() == 0
    assert [r.decoded for r in sp.decode(sp.encode(docs, model), model).filter("doc_id = 2").collect()] == ["a b"] * 2
