"""Byte-level BPE, implemented with a SentencePiece model built directly from a table of token ranks.

SentencePiece merges the adjacent pair whose concatenation has the highest score, leftmost first. With one
character per byte, negated ranks as scores and no normalisation, this is equivalent to byte-level BPE.
"""

import base64
import struct
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wardhouse.llm.arrays import pack_lists, unpack_lists
from wardhouse.llm.execution import with_computed_columns
from wardhouse.llm.vocabularies import PieceCache

# The published pre-tokenisation pattern of the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16.0. The regex module recognises them but
# tiktoken does not, so they are split as symbols to match tiktoken.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _NEWER_CODE_POINTS) + "]"

# Map bytes to the characters starting at U+0100, none of which is special to SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values of SentencePiece's ModelProto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


@dataclass(frozen=True)
class ByteBpe:
    """A tokeniser made of a serialised SentencePiece model, whose ids are the ranks, and a pre-tokenisation pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: Path | str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a tokeniser from a file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            serialise_model(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            ),
            pattern,
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.model, self.pattern)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(
            lambda pieces: self._processor.encode(
                [_bytes_to_chars(p.encode()) for p in pieces], num_threads=1
            )
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes. The last id is the unknown piece, which maps to null."""
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        return pa.array(
            [
                None if p.isascii() else p.translate(_CHAR_TO_BYTE).encode("latin-1")
                for p in pieces
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokenise = regex.compile(self.pattern).findall
        masked = pc.replace_substring_regex(
            texts, _NEWER_CHARACTER, "\N{REPLACEMENT CHARACTER}"
        )
        pre_tokens = [pre_tokenise(text or "") for text in masked.to_pylist()]
        for row in pc.indices_nonzero(pc.not_equal(texts, masked)).to_pylist():
            text, matches = texts[row].as_py(), regex.finditer(
                self.pattern, masked[row].as_py()
            )
            pre_tokens[row] = [text[match.start() : match.end()] for match in matches]
        return self._cache.encode(
            *unpack_lists(pa.array(pre_tokens, pa.list_(pa.string())))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        values, offsets = unpack_lists(id_lists)
        ids = values.fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        tokens = self._token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        return pc.binary_join(pack_lists(tokens, offsets), b"")


def encode_texts(
    docs: DataFrame, bpe: ByteBpe, *, round_trip: bool = False
) -> DataFrame:
    """Add or replace ``ids``, the token ids of the full ``text``, without a shuffle.

    Null or empty text yields no ids, and no string is treated as a special token. Rows are encoded
    independently, so other columns may hold anything. ``round_trip`` also adds ``decoded``, as
    ``decode_ids`` would, but avoids a second Python worker per task.
    """
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = broadcast_bpe.value.encode(texts)
        return (
            {"ids": ids, "decoded": broadcast_bpe.value.decode(ids)}
            if round_trip
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_computed_columns(
        docs, encode_batch, ["text"], schema, slice_bytes=2 << 20
    )


def decode_ids(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``ids``, which may end mid-character.

    A null list is treated as empty. A list containing a null or an out-of-vocabulary id decodes to null.
    """
    broadcast_bpe = df.sparkSession.sparkContext.broadcast(bpe)
    return with_computed_columns(
        df,
        lambda ids: {"decoded": broadcast_bpe.value.decode(ids)},
        ["ids"],
        "decoded binary",
    )


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a vocabulary containing all 256 bytes as a SentencePiece model. Unused ranks become control pieces."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold every single byte")
    tokens_by_rank = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            {
                _PIECE: _bytes_to_chars(tokens_by_rank[rank]),
                _SCORE: float(-rank),
                _TYPE: _NORMAL,
            }
            if rank in tokens_by_rank
            else {_PIECE: f"<unused {rank}>", _TYPE: _CONTROL}
        )
        for rank in range(max(tokens_by_rank) + 1)
    ]
    pieces.append({_PIECE: "<unk>", _TYPE: _UNKNOWN})
    normalizer_spec = {
        _NAME: "identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_WHITESPACES: 0,
        _ESCAPE_WHITESPACES: 0,
    }
    settings = _encode_message(
        {_TRAINER_SPEC: {_MODEL_TYPE: _BPE}, _NORMALIZER_SPEC: normalizer_spec}
    )
    return b"".join(_encode_message({_PIECES: piece}) for piece in pieces) + settings


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_message(fields: Mapping[int, int | float | str | Mapping]) -> bytes:
    """Encode fields, keyed by field number, in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            payload = (
                value.encode() if isinstance(value, str) else _encode_message(value)
            )
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
