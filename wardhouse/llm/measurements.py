"""Text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np

from wardhouse.llm.arrays import mix64, sum_segments
from wardhouse.llm.words import WordSpans

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_punctuation": "ASCII punctuation, the symbols included",
    "n_digits": "ASCII digits",
    "n_capitals": "letters from A to Z",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_dup_line_words": "words in those lines",
    "n_repeat_words": "words in 3-word windows that the text holds twice or more, the first included",
}

PHRASE_WORDS = 3

_BYTE_CLASSES = {
    # Every code point has exactly one byte that is not a UTF-8 continuation byte.
    "word_chars": [
        byte
        for byte in range(256)
        if not 0x80 <= byte < 0xC0 and chr(byte) not in string.whitespace
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_punctuation": list(string.punctuation.encode()),
    "n_digits": list(string.digits.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
}


def byte_histograms(words: WordSpans) -> np.ndarray:
    """Return a 256-bin byte histogram for each text, including one extra newline for its terminator."""
    return np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(words.data, words.text_offsets[1:-1])
        ]
    )


def compute_measurements(
    words: WordSpans, histograms: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute all ``MEASUREMENTS`` for each text. Lines and word n-grams are compared by 64-bit hash."""
    salts = mix64(np.arange(1, len(words.counts) + 1, dtype=np.uint64))
    return {
        "n_words": words.counts,
        **{
            name: histograms[:, byte_values].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        **_measure_lines(words, salts),
        "n_repeat_words": sum_segments(
            _in_repeated_phrase(words, salts), words.offsets
        ),
    }


def _measure_lines(words: WordSpans, salts: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    word_counts = np.diff(np.searchsorted(words.starts, ends), prepend=0)
    starts = starts[word_counts > 0]
    ends = ends[word_counts > 0]
    word_counts = word_counts[word_counts > 0]
    offsets = np.searchsorted(starts, words.text_offsets)

    keys = words.hash_spans(starts, ends) + np.repeat(salts, np.diff(offsets))
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": sum_segments(is_duplicate, offsets),
        "n_dup_line_words": sum_segments(word_counts * is_duplicate, offsets),
    }


def _in_repeated_phrase(words: WordSpans, salts: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.starts_window(PHRASE_WORDS))
    keys = (words.window_hashes(PHRASE_WORDS) + np.repeat(salts, words.counts))[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]

    is_repeated = np.zeros(len(words.starts), bool)
    for i in range(PHRASE_WORDS):
        is_repeated[repeated_starts + i] = True
    return is_repeated
