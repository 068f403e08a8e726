"""Word splitting on ASCII whitespace, consistent between Spark expressions and Python workers."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    GOLDEN,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    pack_bytes,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def words_of(text: Column | str) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


class WordSpans:
    """Word boundaries for a batch of texts, computed without creating a Python object per word.

    ``data`` holds the UTF-8 bytes of the texts, each terminated by a line feed, at ``text_offsets``. Word
    ``i`` is ``data[starts[i]:ends[i]]``, and the words of text ``t`` start at index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, *, lower: bool = False):
        # Copy to reset the array offset to 0: Arrow's ascii_lower corrupts a slice that has been cast.
        texts = pa.concat_arrays([texts]).cast(pa.large_string()).fill_null("")
        empty, line_feed = pa.array(["", "\n"], pa.large_string())
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, empty, line_feed
        )
        self.text_offsets = np.frombuffer(
            terminated.buffers()[1], np.int64, len(texts) + 1
        )
        self.data = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.text_offsets[-1]
        )
        self.is_blank = (self.data == 0x20) | (
            self.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.is_blank, prepend=True)).reshape(-1, 2).T.copy()
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        return pack_bytes(
            self.data[~self.is_blank], counts_to_offsets(self.ends - self.starts)
        ).view(pa.large_string())

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span in ``data``, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = (
            mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN
        )

        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        remaining = np.repeat(lengths[long_idx], n_tail_chunks) - offsets
        chunks = (
            u64_view[np.repeat(starts[long_idx], n_tail_chunks) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(chunks + offsets.view(np.uint64) * GOLDEN),
            counts_to_offsets(n_tail_chunks)[:-1],
        )
        return hashes

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the window of ``size`` words starting at each word. Only valid where ``starts_window`` is true."""
        hashes = self.hashes.copy()
        for offset in range(1, size):
            hashes *= GOLDEN
            hashes[:-offset] += self.hashes[offset:]
        return mix64(hashes)

    def starts_window(self, size: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``size`` words within their text."""
        is_window_start = np.ones(len(self.starts), bool)
        tail_lengths = np.minimum(self.counts, size - 1)
        is_window_start[
            concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)
        ] = False
        return is_window_start
