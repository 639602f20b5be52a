"""Encodes texts by a SentencePiece model, with the bytes of the text that each piece stands for.

A text is first rewritten by the model's compiled character map: at every
place the longest rule that fits is applied, and each byte written remembers
the byte of the text that it comes from.  The model's merges then cut the
rewritten text into pieces, whose ends lead back to the text.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁".encode()
FRAME_ROWS = 1000
DECODED_TOGETHER = 50


class CharacterMap:
    """The rewriting rules that a model holds as a trie in two arrays.

    The map is the trie's size in bytes, its 32-bit units, and the texts that
    rules write, each ended by a zero byte.  A unit holds the byte that leads
    to it, the way to its children, and whether a rule ends there; that
    rule's value, the place of its text, is the child for byte zero.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """How many bytes from ``start`` the longest rule takes, and what it writes."""
        if not self.units:
            return None
        found, unit, node = None, self.units[0], 0
        for at in range(start, len(text)):
            node ^= (unit >> 10) << ((unit & 0x200) >> 6) ^ text[at]
            unit = self.units[node]
            if unit & 0x800000FF != text[at]:
                break
            if unit & 0x100:
                found = at + 1 - start, self.units[node ^ (unit >> 10) << ((unit & 0x200) >> 6)] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])])


class Codec:
    """A model's normalisation, merges and decoding.

    The model must encode unknown characters by their bytes and have no
    symbols of the user's own, which would be exempt from normalisation.
    """

    def __init__(self, model_file: str):
        with open(model_file, "rb") as f:
            model = ModelProto.FromString(f.read())
        kinds = ModelProto.SentencePiece
        if not model.trainer_spec.byte_fallback or any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError(f"{model_file} needs byte fallback and no user-defined symbols")
        self.decoder = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.spec = type(model.normalizer_spec).FromString(model.normalizer_spec.SerializeToString())
        self.rules = CharacterMap(self.spec.precompiled_charsmap)
        #: Bytes of rewritten text in each piece.
        self.widths = np.array(
            [{kinds.NORMAL: len(p.piece.encode()), kinds.BYTE: 1}.get(p.type, 0) for p in model.pieces], dtype=np.int64
        )
        # The merges get text that is already rewritten.
        model.normalizer_spec.Clear()
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.merges = SentencePieceProcessor(model_proto=model.SerializeToString())

    def rewritten(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text that the merges see, and for each of its bytes, and its end, the place in ``text``."""
        if not self.rules.units and not self.spec.remove_extra_whitespaces:
            # Only spaces change, each into the three bytes of the space sign.
            out = text.replace(b" ", SPACE)
            source = np.arange(len(text) + 1, dtype=np.int32)
            source = np.repeat(source, np.append(np.where(np.frombuffer(text, np.uint8) == 0x20, len(SPACE), 1), 1))
        else:
            parts, places, at, after_space = [], [], 0, self.spec.remove_extra_whitespaces
            while at < len(text):
                width, part = self.rules.longest(text, at) or (0, b"")
                if not width:
                    width = 1
                    while at + width < len(text) and text[at + width] & 0xC0 == 0x80:
                        width += 1
                    part = text[at : at + width]
                if after_space:
                    part = part.lstrip(b" ")
                if part and self.spec.remove_extra_whitespaces:
                    after_space = part.endswith(b" ")
                part = part.replace(b" ", SPACE)
                parts.append(part)
                places += [at] * len(part)
                at += width
            out, end = b"".join(parts), len(text)
            while self.spec.remove_extra_whitespaces and out.endswith(SPACE):
                out = out[: -len(SPACE)]
                end = places[len(out)]
            source = np.array([*places[: len(out)], end], dtype=np.int32)
        if self.spec.add_dummy_prefix and out:
            return SPACE + out, np.concatenate((np.full(len(SPACE), source[0], dtype=np.int32), source))
        return out, source

    def encode(self, text: str, ends: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of ``text`` and where each piece starts and ends in its UTF-8 bytes.

        ``ends`` adds the begin and end ids, which stand for no bytes.
        """
        out, source = self.rewritten(text.encode())
        ids = np.array(self.merges.encode(out.decode(), add_bos=ends, add_eos=ends), dtype=np.int32)
        widths = self.widths[ids]
        stops = np.cumsum(widths)
        return ids, source[stops - widths], source[stops]


@functools.lru_cache(maxsize=1)
def codec(model_file: str) -> Codec:
    """The model that this worker keeps from task to task."""
    return Codec(model_file)


def encoded_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, starts, ends)`` for each row of ``docs(doc_id, text)``.

    Piece k of a text stands for its UTF-8 bytes from ``starts[k]`` up to
    ``ends[k]``.  A null text is encoded as an empty one: begin and end ids.
    Repeated rows are encoded each.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = codec(model_file).encode
        for frame in frames:
            for at in range(0, len(frame), FRAME_ROWS):
                part = frame.iloc[at : at + FRAME_ROWS]
                ids, starts, ends = zip(*(encode(text or "") for text in part["text"]), strict=True)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "starts": starts, "ends": ends})

    # Ids pass as text: pandas has no integers with nulls.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.mapInPandas(batches, "doc_id string, ids array<int>, starts array<int>, ends array<int>")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def decoded_text(ids: Column, model_file: str) -> Column:
    """The text that ``ids`` stand for; null for null."""

    def texts(lists: pd.Series) -> pd.Series:
        decode, found = codec(model_file).decoder.decode, []
        for part in itertools.batched(lists, DECODED_TOGETHER):
            decoded = iter(decode([one.tolist() for one in part if one is not None], num_threads=1))
            found += [None if one is None else next(decoded) for one in part]
        return pd.Series(found, dtype=object)

    return F.pandas_udf(texts, "string")(ids)


def id_bytes(ids: Column) -> Column:
    """``ids`` as little-endian 32-bit integers, as training files hold them."""

    def values(lists: pd.Series) -> pd.Series:
        return pd.Series([None if one is None else one.astype("<u4").tobytes() for one in lists], dtype=object)

    return F.pandas_udf(values, "binary")(ids)
