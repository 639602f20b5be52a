"""Subword encoding against the sentencepiece library, and spans against the texts they come from."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from pitchlake.llm import subwords

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LETTERS = "aeE st  .,\n\t▁é́̈ﬁ①Å가각가ｱﾞ中\U0001f600 　‍\0<>0x"


def made_up_texts(n: int = 400) -> list[str]:
    rng = random.Random(7)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(1, 30))) for _ in range(n)]
    return [*texts, "", " ", "   ", "▁", " a ", "<s>", "</s> <unk>", "<0x0A>", "word " * 5000, "x" * 20_000]


def model_with(folder: str, **settings) -> str:
    """The stored model with another way to normalise texts."""
    with open(MODEL, "rb") as f:
        model = ModelProto.FromString(f.read())
    rule_name = settings.pop("rule_name")
    spec = NormalizerSpec.FromString(SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec())
    model.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    for name, value in settings.items():
        setattr(model.normalizer_spec, name, value)
    path = os.path.join(folder, f"{rule_name}.model")
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    return path


def check(model_file: str) -> None:
    library, own = SentencePieceProcessor(model_file=model_file), subwords.Codec(model_file)
    for text in made_up_texts():
        ids, starts, ends = own.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)
        assert (starts <= ends).all() and (starts[1:] >= starts[:-1]).all()
        assert 0 <= starts[0] and ends[-1] <= len(text.encode())


def test_ids_and_spans_match_the_text():
    check(MODEL)
    own = subwords.codec(MODEL)
    for text in made_up_texts():
        ids, starts, ends = own.encode(text)
        # Nothing is rewritten but spaces, so the spans put together are the text.
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(starts, ends, strict=True)) == data
        pieces = [own.decoder.id_to_piece(int(k)) for k in ids]
        for piece, a, b in zip(pieces, starts, ends, strict=True):
            if not piece.startswith("<") and a > 0:
                assert data[a:b].decode().replace(" ", "▁") == piece


@pytest.mark.parametrize("rule_name", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("prefix", [True, False])
@pytest.mark.parametrize("remove", [True, False])
def test_texts_are_rewritten_by_the_longest_rules(tmp_path, rule_name, prefix, remove):
    check(model_with(str(tmp_path), rule_name=rule_name, add_dummy_prefix=prefix, remove_extra_whitespaces=remove))


def test_rewritten_letters_lead_back_to_the_text(tmp_path):
    own = subwords.Codec(model_with(str(tmp_path), rule_name="nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True))
    text, source = own.rewritten("  ﬁx  é ".encode())
    assert text.decode() == "▁fix▁é"
    assert source.tolist() == [2, 2, 2, 2, 2, 5, 6, 6, 6, 8, 8, 11]


def test_odd_rows_are_encoded(spark):
    texts = [None, "", "a b", "a b", *made_up_texts(20)]
    rows = [(k if k else None, text, "clash") for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_file=MODEL)
    found = subwords.encoded_texts(table, MODEL).select(
        "*",
        subwords.decoded_text(F.col("ids"), MODEL).alias("text"),
        subwords.id_bytes(F.col("ids")).alias("bytes"),
    )
    found = {r.doc_id: r for r in found.collect()}
    for key, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (found[key].ids, found[key].text) == (ids, library.decode(ids))
        assert np.frombuffer(found[key].bytes, "<u4").tolist() == ids
    assert subwords.encoded_texts(table.limit(0), MODEL).count() == 0
