"""Byte-level BPE through sentencepiece, without a sentencepiece model file.

A byte-level vocabulary ranks its tokens: of all neighbouring pairs in a word,
the pair that makes the lowest-ranked token is merged first.  Sentencepiece
merges the pair that makes the highest-scored piece.  So a BPE model whose
pieces are the tokens, with their bytes written as letters and their negative
ranks as scores, gives the same tokens.  That model is serialised here straight from the
vocabulary, with a normaliser that changes nothing.

Texts are cut by the vocabulary's split pattern, and each part is encoded by itself.
Parts recur, so every Python worker remembers the ids of a bounded number of them.
Ids are packed as little-endian unsigned 32-bit integers.

Defined cases: a null text is encoded like an empty one, to no ids; special
tokens are ordinary text; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table

#: How the vocabulary splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker forgets its remembered parts when they are this many.
REMEMBERED = 1 << 19


def ranked_tokens(vocabulary: bytes) -> list[bytes]:
    """Tokens by rank, from the content of a file of lines with a token in base 64 and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message: a varint, a 32-bit float or bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _as_letters(token: bytes) -> str:
    """Bytes as the letters of the same code points, but for zero, which would end a string."""
    return token.decode("latin-1").replace("\0", "\u0100")


def bpe_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model of a ranked vocabulary; piece i + 1 is token i.

    Field numbers are those of sentencepiece's ModelProto: pieces 1 (piece 1,
    score 2, type 3, where 2 is the unknown piece), trainer 2 (model type 3, where 2 is BPE)
    and normaliser 3 (name 1; dummy prefix 3, removal of extra spaces 4 and
    escaping of spaces 5, all off).
    """
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)
    pieces = [unknown, *(_field(1, _as_letters(t).encode()) + _field(2, float(-i)) for i, t in enumerate(tokens))]
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, _field(3, 2)) + _field(3, normaliser)


class PartEncoder:
    """Packs the ids of texts part by part, and remembers those of the parts.

    ``encode_parts`` may put the list it gets into another order, that of its answer.
    """

    def __init__(self, encode_parts: Callable[[list[str]], list[bytes]]):
        self.encode_parts = encode_parts
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        parts = self.split(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set(parts).difference(self.known)):
            packed = self.encode_parts(new)
            self.known.update(zip(new, packed))
        return b"".join(map(self.known.__getitem__, parts))


def sentencepiece_encoder(tokens: list[bytes]) -> PartEncoder:
    """An encoder by a sentencepiece model of a ranked vocabulary; parts that are tokens stay whole."""
    model = sentencepiece.SentencePieceProcessor(model_proto=bpe_model(tokens))
    whole = {_as_letters(token): [i + 1] for i, token in enumerate(tokens)}

    def encode_parts(parts: list[str]) -> list[bytes]:
        letters = [_as_letters(part.encode()) for part in parts]
        ids = [whole.get(word) or found for word, found in zip(letters, model.encode(letters, num_threads=1))]
        ends = np.cumsum([4 * len(i) for i in ids]).tolist()
        packed = (np.array([i for part in ids for i in part], "<u4") - 1).astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    return PartEncoder(encode_parts)


@cache
def _encoder(vocabulary: bytes) -> PartEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return sentencepiece_encoder(_tokens(vocabulary))


@cache
def _tokens(vocabulary: bytes) -> list[bytes]:
    return ranked_tokens(vocabulary)


def encode_and_decode(text: Column, vocabulary: bytes) -> Column:
    """A struct of the packed token ids of a text column, and the bytes that these decode to.

    ``vocabulary`` is the content of a rank file.
    """
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.binary())])

    @F.arrow_udf("ids binary, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        packed = [encoder.encode(t.as_py() or "") for t in texts]
        decoded = [decode(ids, _tokens(vocabulary)) for ids in packed]
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], fields=list(kind))

    return both(text)


def decode(packed: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a rank file; by default the byte-level vocabulary in the folder TOKENIZER_DIR.

    The driver reads it and sends it along, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def run_byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of the ids of every document, and the digest of what they decode to."""
    vocabulary = read_vocabulary()
    docs = corpus_table(spark, root, "documents")
    encoded = docs.select("doc_id", encode_and_decode(F.col("text"), vocabulary).alias("t"))
    return encoded.select(
        "doc_id",
        (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )
