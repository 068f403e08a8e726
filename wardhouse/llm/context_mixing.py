"""NumPy implementation of a context-mixing model that predicts text one bit at a time.

See Mahoney, "Data Compression Explained", section 4.3. Each context order has a predictor based on
counts of zeros and ones in a hash table. Their log-odds are mixed using a gate-selected weight set,
refined by an adaptive probability map (APM), and rescaled by gains that adapt to each document.

An event is a byte and its preceding context, packed into one integer. The trained model depends only
on events, so a task evaluates each distinct event once, regardless of its frequency.
"""

from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm.arrays import mix64, pack_lists, concat_ranges
from wardhouse.llm.words import WordSpans

ORDERS = (1, 2, 3, 4)
_MAX_ORDER = max(ORDERS)

# Additive smoothing for both counts of a predictor, so probabilities are never 0 or 1.
_PRIOR_COUNT = np.float32(0.2)

# The gate combines the bit position within the byte and an evidence level: the number of
# previously seen contexts plus log2 of the longest context's count.
_EVIDENCE_LEVELS = 20
_NUM_GATES = 8 * _EVIDENCE_LEVELS

# For each partial byte, the APM has a knot at every integer log-odds value up to this magnitude.
_MAP_MAX_LOG_ODDS = 12
_NUM_KNOTS = 2 * _MAP_MAX_LOG_ODDS + 2

# Clip updates to this size so that one outlier block cannot destabilize the model.
_MAX_STEP = 0.2

# Block size and learning rate for per-document gains, which are updated after each block.
BLOCK_BYTES, GAIN_RATE = 128, 0.0005
_DOCUMENT_BATCH_SIZE = 32
_EVENT_BATCH_SIZE = 2048


def extract_events(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return events and per-text offsets, normalizing each text to space-separated words plus a newline."""
    empty, space, suffix, prefix = pa.array(
        ["", " ", "\n", "\n" * _MAX_ORDER], pa.large_string()
    )
    texts = pc.binary_join(pack_lists(words.strings(), words.offsets), space)
    _, offsets, data = pc.binary_join_element_wise(
        prefix, texts, suffix, empty
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    padded = np.concatenate(
        [np.frombuffer(data, np.uint8, offsets[-1]), np.zeros(8, np.uint8)]
    )
    cross_text_indices = concat_ranges(
        offsets[1:] - _MAX_ORDER, np.full(len(texts), _MAX_ORDER)
    )
    events = np.delete(
        np.ndarray(offsets[-1], "<i8", padded, strides=(1,)), cross_text_indices
    )
    events &= (1 << 8 * (_MAX_ORDER + 1)) - 1
    return events, offsets - _MAX_ORDER * np.arange(len(offsets))


def get_counter_indices(events: np.ndarray, table_size: int) -> np.ndarray:
    """Return the counter index (``2 * slot + bit``) to increment for each order, event and bit."""
    bits, partial_bytes = _bits(events)
    history = events.view(np.uint64) & ((1 << 8 * _MAX_ORDER) - 1)
    context_hashes = np.stack(
        [mix64((history >> 8 * (_MAX_ORDER - order) << 8) + order) for order in ORDERS]
    )
    return (
        2
        * (
            (context_hashes % (table_size - 256)).view(np.int64)[:, :, None]
            + partial_bytes
        )
        + bits
    )


@dataclass
class Mixer:
    """Gated mixing weights and APM corrections, each with its accumulated loss curvature.

    The curvature scales each online Newton step and weights the mixer when several are merged.
    """

    weights: np.ndarray = field(
        default_factory=lambda: np.full((_NUM_GATES, len(ORDERS)), 1 / len(ORDERS))
    )
    curvature: np.ndarray = field(
        default_factory=lambda: np.tile(np.eye(len(ORDERS)), (_NUM_GATES, 1, 1))
    )
    corrections: np.ndarray = field(default_factory=lambda: np.zeros(256 * _NUM_KNOTS))
    correction_curvature: np.ndarray = field(
        default_factory=lambda: np.full(256 * _NUM_KNOTS, 20.0)
    )

    def learn(
        self, counts: np.ndarray, events: np.ndarray, repeats: np.ndarray
    ) -> None:
        """Take one Newton step using leave-one-out predictions for the training events."""
        log_odds, gates = _predict_by_order(counts, events, leave_out=1)
        mixed = (self.weights.T[:, gates] * log_odds).sum(axis=0)
        knots, knot_weights = _get_interpolation_knots(mixed, events)
        refined = mixed + (self.corrections[knots] * knot_weights).sum(axis=0)

        error, variance = _compute_loss_derivatives(mixed, repeats)
        gradient = np.stack(
            [_sum_by(gates, error * odds, _NUM_GATES) for odds in log_odds], axis=1
        )
        self.curvature += np.array(
            [
                [_sum_by(gates, variance * a * b, _NUM_GATES) for a in log_odds]
                for b in log_odds
            ]
        ).T
        step = np.linalg.solve(self.curvature, gradient[:, :, None])[:, :, 0]
        self.weights += step / np.maximum(
            np.abs(step).max(axis=1, keepdims=True) / _MAX_STEP, 1
        )

        error, variance = _compute_loss_derivatives(refined, repeats)
        self.correction_curvature += _sum_by(
            knots, variance * np.abs(knot_weights), len(self.corrections)
        )
        step = (
            _sum_by(knots, error * knot_weights, len(self.corrections))
            / self.correction_curvature
        )
        self.corrections += step.clip(-_MAX_STEP, _MAX_STEP)

    def evidence(self) -> np.ndarray:
        """Return a flat array of statistics that can be summed across mixers trained on different events."""
        weighted = (
            self.curvature @ self.weights[:, :, None],
            self.correction_curvature * self.corrections,
        )
        return np.concatenate(
            [weighted[0], self.curvature, weighted[1], self.correction_curvature],
            axis=None,
        )

    @classmethod
    def from_evidence(cls, evidence: np.ndarray) -> Self:
        """Build the curvature-weighted average of several mixers from their summed statistics."""
        n_orders = len(ORDERS)
        split_indices = np.cumsum(
            [_NUM_GATES * n_orders, _NUM_GATES * n_orders * n_orders, 256 * _NUM_KNOTS]
        )
        weighted, curvature, corrections, correction_curvature = np.split(
            evidence, split_indices
        )
        curvature = curvature.reshape(_NUM_GATES, n_orders, n_orders)
        weights = np.linalg.solve(curvature, weighted.reshape(_NUM_GATES, n_orders, 1))[
            :, :, 0
        ]
        return cls(
            weights, curvature, corrections / correction_curvature, correction_curvature
        )

    def terms(self, counts: np.ndarray, events: np.ndarray) -> np.ndarray:
        """Return the per-order and APM contributions to the log-odds of each event's observed bits."""
        log_odds, gates = _predict_by_order(counts, events)
        weighted = self.weights.T.astype(np.float32).take(gates, axis=1) * log_odds
        knots, knot_weights = _get_interpolation_knots(weighted.sum(axis=0), events)
        return np.stack(
            [*weighted, (self.corrections[knots] * knot_weights).sum(axis=0)],
            axis=-1,
            dtype=np.float32,
        )


def compute_code_lengths(
    counts: np.ndarray, mixer: Mixer, events: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's code length in bits. Gains start at 1 and are updated only after a block is scored."""
    encoded = pa.array(events).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    # The extra event pads each text's last block. Its terms are zero, so it costs 8 bits and adds no gradient.
    terms = np.zeros((len(distinct) + 1, 8, len(ORDERS) + 1), np.float32)
    for start in range(0, len(distinct), _EVENT_BATCH_SIZE):
        terms[:-1][start : start + _EVENT_BATCH_SIZE] = mixer.terms(
            counts, distinct[start : start + _EVENT_BATCH_SIZE]
        )

    sizes = np.diff(offsets)
    code_lengths = -8.0 * (-sizes % BLOCK_BYTES)
    for text_ids in np.array_split(
        np.argsort(-sizes), len(sizes) // _DOCUMENT_BATCH_SIZE + 1
    ):
        gains = np.ones((len(text_ids), len(ORDERS) + 1, 1), np.float32)
        for start in range(0, sizes[text_ids[0]], BLOCK_BYTES):
            text_ids = text_ids[sizes[text_ids] > start]
            gains = gains[: len(text_ids)]
            indices = offsets[text_ids, None] + np.arange(start, start + BLOCK_BYTES)
            block = np.where(
                indices < offsets[text_ids + 1, None],
                codes.take(indices, mode="clip"),
                len(distinct),
            )
            inputs = terms.take(block, axis=0).reshape(
                len(text_ids), 8 * BLOCK_BYTES, -1
            )
            inverse_probabilities = 1 + np.exp((inputs @ -gains).clip(-30, 30))
            code_lengths[text_ids] += np.log2(inverse_probabilities).sum(axis=(1, 2))
            gradient = inputs.transpose(0, 2, 1) @ (1 - 1 / inverse_probabilities)
            gains += (GAIN_RATE * gradient).clip(-_MAX_STEP, _MAX_STEP)
    return code_lengths


def _bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits of each event's byte (MSB first) and the prefix before each bit, with a leading 1."""
    prefixes = ((events >> 8 * _MAX_ORDER) + 256).astype(np.int16)[
        :, None
    ] >> np.arange(7, -1, -1, dtype=np.int16)
    return prefixes & 1, prefixes >> 1


def _predict_by_order(
    counts: np.ndarray, events: np.ndarray, leave_out: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-order log-odds of the observed bit, and the gate, which is independent of that bit's value."""
    indices = get_counter_indices(events, len(counts) // 2)
    observed_counts = counts.take(indices) - leave_out
    opposite_counts = counts.take(indices ^ 1)
    totals = observed_counts + opposite_counts
    evidence = np.count_nonzero(totals, axis=0) + np.log2(
        np.maximum(totals[-1], 1)
    ).astype(np.int64)
    gates = 8 * np.minimum(evidence, _EVIDENCE_LEVELS - 1) + np.arange(8)
    return (
        np.log((observed_counts + _PRIOR_COUNT) / (opposite_counts + _PRIOR_COUNT)),
        gates,
    )


def _get_interpolation_knots(
    log_odds: np.ndarray, events: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two APM knots bracketing the log-odds of a 1, and their weights, negated where the bit is 0."""
    bits, partial_bytes = _bits(events)
    signs = 2 * bits - 1
    position = (signs * log_odds).clip(
        -_MAP_MAX_LOG_ODDS, _MAP_MAX_LOG_ODDS
    ) + _MAP_MAX_LOG_ODDS
    lower_position = np.floor(position)
    lower_knot = _NUM_KNOTS * partial_bytes + lower_position.astype(np.int64)
    fraction = position - lower_position
    return np.stack([lower_knot, lower_knot + 1]), signs * np.stack(
        [1 - fraction, fraction]
    )


def _compute_loss_derivatives(
    log_odds: np.ndarray, repeats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and second derivative of the logistic loss, weighted by ``repeats``."""
    error_prob = 0.5 - 0.5 * np.tanh(log_odds / 2)
    return repeats[:, None] * error_prob, repeats[:, None] * error_prob * (
        1 - error_prob
    )


def _sum_by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(keys.ravel(), values.ravel(), size)
