"""Tokenizer file lookup, and a cache that avoids re-encoding repeated pieces of text."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm.arrays import pack_lists, unpack_lists

# Limit the batch size: encoding a piece takes far more memory than storing its ids.
_PIECES_PER_CALL = 1024


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """A per-worker cache of token ids by text piece, limited to roughly ``capacity`` bytes.

    Most words in a corpus are repeats, and a cache lookup is far cheaper than encoding them again.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], capacity: int = 64 << 20
    ):
        self._encode, self._capacity = encode, capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, pieces: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where consecutive ``offsets`` delimit a text's pieces."""
        dict_array = pieces.cast(pa.string()).dictionary_encode()
        dict_idx = (
            pc.index_in(self._pieces, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(dict_array.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)

        cache_misses = dict_array.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(cache_misses))
        batches = np.array_split(
            cache_misses.to_numpy(zero_copy_only=False),
            len(cache_misses) // _PIECES_PER_CALL + 1,
        )
        new_ids = [
            pa.array(self._encode(batch.tolist()), self._ids.type) for batch in batches
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, cache_misses]
        ), pa.concat_arrays([self._ids, *new_ids])

        distinct_ids = self._ids.take(cache_idx)
        if self._pieces.nbytes + self._ids.nbytes > self._capacity:
            # Frequent pieces tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        ids, piece_offsets = unpack_lists(distinct_ids.take(dict_array.indices))
        return pack_lists(ids, piece_offsets[offsets])
