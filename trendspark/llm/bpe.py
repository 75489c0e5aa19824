"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file.

The vocabulary's byte strings become pieces of one character per byte, scored by their
negative rank, with no normalisation.  Merging the best-scored pair first is then the same
as merging the lowest rank first, and piece ids are the ranks.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from trendspark.llm.pretokens import PieceCache, pre_tokens
from trendspark.llm.text import documents

#: Byte b is written as the character U+0100 + b: none of them is white space or special.
_BYTE_TO_CHAR = {b: chr(0x100 + b) for b in range(256)}


#: Texts are encoded together until they have so many pre-tokens.
GROUP_PIECES = 100_000


def as_piece(data: bytes) -> str:
    """One character for each byte."""
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def read_ranks(rank_file: bytes) -> list[bytes]:
    """The byte strings of a rank file, in order of rank; ranks must run from 0 without gaps."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[rank] for rank in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_piece(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=2)
def piece_ids(rank_file: bytes) -> PieceCache:
    """The ids of each pre-token, as the bytes of 32-bit numbers; an entry of the vocabulary stays whole."""
    tokens = read_ranks(rank_file)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        data = [piece.encode() for piece in pieces]
        merged = model.encode([as_piece(d) for d in data], num_threads=1)
        return [
            array("i", (ranks[d],) if d in ranks else ids).tobytes() for d, ids in zip(data, merged, strict=True)
        ]

    return PieceCache(encode_pieces)


@lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> list[bytes]:
    return read_ranks(rank_file)


def piece_groups(texts: pa.Array) -> Iterator[tuple[list[str], list[int]]]:
    """The pre-tokens of some texts at a time, and how many of them come up to the end of each text.

    New pieces of many texts are then encoded together, which takes a fraction of the time.
    """
    pieces, bounds = [], []
    for text in texts:
        pieces += pre_tokens(text.as_py() or "")
        bounds.append(len(pieces))
        if len(pieces) >= GROUP_PIECES:
            yield pieces, bounds
            pieces, bounds = [], []
    yield pieces, bounds


def encode(text: Column, rank_file: bytes) -> Column:
    """The ids of a text as an array; a null or empty text has none."""

    def ids_of(texts: pa.Array) -> pa.Array:
        ids, parts, ends = piece_ids(rank_file), [], [np.zeros(1, np.int64)]
        for pieces, bounds in piece_groups(texts):
            found = list(ids.values_of(pieces))
            lengths = np.cumsum([0, *map(len, found)]) // 4
            ends.append(ends[-1][-1] + lengths[bounds])
            parts.append(b"".join(found))
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.frombuffer(b"".join(parts), np.int32))
        )

    return F.arrow_udf(ids_of, "array<int>")(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that an array of ids stands for (null for a null array)."""

    def bytes_of(arrays: pa.Array) -> pa.Array:
        token = token_bytes(rank_file).__getitem__
        values, ends = arrays.values.to_numpy(), arrays.offsets.to_numpy()
        # One row of ids at a time becomes Python numbers, however many rows a batch has.
        rows = (b"".join(map(token, values[a:b].tolist())) for a, b in zip(ends, ends[1:]))
        return pa.array([row if known else None for row, known in zip(rows, arrays.is_valid().to_pylist())], pa.binary())

    return F.arrow_udf(bytes_of, "binary")(ids)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the ids of its whole text, and their bytes.

    ``rank_file`` holds the vocabulary as lines of base64 token and rank.  A null text counts
    as empty: no ids, no bytes.  Repeated rows and null ids are encoded like any other row.
    """
    encoded = documents(docs).select("doc_id", encode(F.col("text"), rank_file).alias("ids"))
    return encoded.select("doc_id", "ids", decode(F.col("ids"), rank_file).alias("decoded"))
