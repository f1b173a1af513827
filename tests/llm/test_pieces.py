import os
import random

import numpy as np
import pytest
import sentencepiece

from tessera.llm.pieces import PieceCodec, decoded, encoded
from tessera.llm.tokens import TokenizerFile


@pytest.fixture(scope="module")
def model():
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.data)


def made_up_texts():
    """Texts invented for the test: odd spaces, characters without a piece, very long words."""
    rng = random.Random(5)
    texts = ["", " ", "  a  b ", "\x00", "▁a▁▁b", "a\r\n\tb", "😀 é ﬁ", "\U0010ffff", "<s> </s> <unk> <0x41>", " " * 5000, "a" * 3000, "the" * 900, "中文字" * 700]
    texts += ["".join(rng.choice("  aethinos\n▁é中") for _ in range(rng.randrange(80))) for _ in range(2000)]
    return texts + [" " * k + "x" for k in range(40)] + ["".join(rng.choice("aethinos") for _ in range(1500)) for _ in range(5)]


def test_ids_and_texts_equal_those_of_the_library(model, library):
    texts, codec = made_up_texts(), PieceCodec(model.data)
    ids, bounds = codec.encode(texts)
    got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    want = library.encode(texts, add_bos=True, add_eos=True)
    assert got == want
    assert codec.decode(ids, bounds) == [library.decode(w) for w in want]


def test_any_ids_decode_as_in_the_library(model, library):
    rng = random.Random(6)
    rows = [[rng.randrange(300 if rng.random() < 0.5 else library.get_piece_size()) for _ in range(rng.randrange(12))] for _ in range(2000)]
    bounds = np.cumsum([0] + [len(r) for r in rows])
    assert PieceCodec(model.data).decode(np.array([i for r in rows for i in r]), bounds) == [library.decode(r) for r in rows]


def test_round_trip_over_rows(frame, model, library):
    rows = [(1, "to be or not"), (1, "to be or not"), (2, None), (None, " x "), (3, "ab " * 30000)]
    found = encoded(frame(rows), model, round_trip=True)
    assert sorted((r.doc_id or 0, r.decoded) for r in found.collect()) == sorted((i or 0, t or "") for i, t in rows)
    assert all(r.n_tokens * 4 == len(r.ids) for r in found.collect())
    texts = {r.doc_id: r.text for r in decoded(found, model).collect()}
    assert texts == {1: "to be or not", 2: "", None: " x ", 3: "ab " * 30000}
    assert encoded(frame([]), model).count() == 0


def test_other_kinds_of_models_are_refused(model):
    from sentencepiece import sentencepiece_model_pb2
    proto = sentencepiece_model_pb2.ModelProto.FromString(model.data)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    with pytest.raises(ValueError):
        PieceCodec(proto.SerializeToString())
