"""Tokenisation with a ``tokenizers`` file, storing token ids as compactly as the vocabulary allows."""

import os
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardhouse.llm.arrays import counts_to_offsets, pack_bytes, unpack_lists
from wardhouse.llm.execution import with_computed_columns
from wardhouse.llm.vocabularies import PieceCache
from wardhouse.llm.words import WordSpans

# Latin, Greek and Cyrillic letters. Unicode normalisation never composes two of them into one.
_ALPHABETIC_CHARS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer built from a JSON definition that appends an end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace and normalises each character independently
    before splitting letters from other characters. Each distinct word is then encoded once, usually
    by calling the tokenizer's model directly, which produces the same ids many times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: Path | str, end_id: int, *, by_word: bool = False) -> Self:
        tokenizer = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        if by_word and tokenizer._pre_tokens("one two\n\tthree ") != [
            "one",
            "two",
            "three",
        ]:
            raise ValueError(
                f"{path} keeps white space, so it cannot encode word by word"
            )
        return tokenizer

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id, self.by_word)

    @cached_property
    def id_count(self) -> int:
        """The size of the id space: the largest token id, including ``end_id``, plus one."""
        return max(*self._tokenizer.get_vocab().values(), self.end_id) + 1

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by ``end_id``, packed as binary ``id_type`` values."""
        if self.by_word:
            id_lists = self._cache.encode(*self._pieces(WordSpans(texts)))
        else:
            id_lists = pa.array(
                self._encode_fully(texts.fill_null("").to_pylist()),
                pa.list_(pa.int32()),
            )
        ids, offsets = unpack_lists(id_lists)
        terminated_ids = np.insert(
            ids.to_numpy().astype(self.id_type), offsets[1:], self.end_id
        )
        return pack_bytes(terminated_ids, offsets + np.arange(len(offsets)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pieces)

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _prepared_letters(self) -> dict[int, str]:
        """A translation table to the normalised form of each letter that the pre-tokenizer does not split on."""
        if any(token.isalpha() for token in self._added_tokens):
            return {}
        probes = {
            ord(letter): self._pre_tokens(f"a{letter}a") for letter in _ALPHABETIC_CHARS
        }
        return {
            code_point: pre_tokens[0][1:-1]
            for code_point, pre_tokens in probes.items()
            if len(pre_tokens) == 1
        }

    @cached_property
    def _ends_letters(self) -> np.ndarray:
        """A mask over byte values marking punctuation that the tokenizer splits from preceding letters."""
        punctuation = set(string.punctuation).difference(*self._added_tokens)
        return np.isin(
            range(256),
            [
                ord(char)
                for char in punctuation
                if self._pre_tokens(f"a{char}") == ["a", char]
            ],
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normaliser.normalize_str(text) if normaliser else text
        return (
            [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _pieces(self, words: WordSpans) -> tuple[pa.Array, np.ndarray]:
        """Return word pieces and per-text offsets, splitting punctuation off ASCII letters to reduce cardinality."""
        data = words.data[~words.is_blank]
        word_bounds = counts_to_offsets(words.ends - words.starts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        letter_run_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        is_boundary[letter_run_ends] = self._ends_letters[data[letter_run_ends]]
        is_boundary[word_bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        return pack_bytes(data, piece_bounds).view(pa.large_string()), np.searchsorted(
            piece_bounds, word_bounds[words.offsets]
        )

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._prepared_letters
        is_translatable = set(map(chr, translation_table)).issuperset
        fallback_pieces = [piece for piece in pieces if not is_translatable(piece)]
        encoded = dict(
            zip(fallback_pieces, self._encode_fully(fallback_pieces), strict=True)
        )
        return [
            (
                encoded[piece]
                if piece in encoded
                else [
                    token.id for token in tokenize(piece.translate(translation_table))
                ]
            )
            for piece in pieces
        ]

    def _encode_fully(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def with_token_ids(docs: DataFrame, tokenizer: DocumentTokenizer) -> DataFrame:
    """Add or replace ``ids`` with the untruncated token ids of ``text``. Null or empty text yields only ``end_id``."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return {"ids": broadcast_tokenizer.value.encode(texts)}

    return with_computed_columns(
        docs, encode, ["text"], "ids binary", slice_bytes=4 << 20
    )
