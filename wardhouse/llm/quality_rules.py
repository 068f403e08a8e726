"""Heuristic quality rules, with failures recorded in a per-document bitmask.

Text is read once: the rule results hold its measurements and one bit per failed rule.
A policy is a mask over those bits, so changing the policy or running a rule ablation does not reread
the text. Most thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.execution import with_computed_columns
from wardhouse.llm.measurements import (
    MEASUREMENTS,
    byte_histograms,
    compute_measurements,
)
from wardhouse.llm.words import WordSpans

# Failure condition for each rule. A rule's position determines its bit, so new or changed rules
# must be appended at the end to keep stored results valid.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * (n_punctuation + n_digits) > 30 * word_chars",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "duplicate_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines AND 100 * n_dup_line_words > 20 * n_words",
    "too_many_words": "n_words > 100000",
}

RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        """Return the bitmask of failed policy rules. The query fails if any policy rule was not evaluated."""
        all_evaluated = F.col("evaluated_rules").bitwiseAND(self.mask) == self.mask
        missing_rule_error = F.raise_error(
            F.lit(f"the ledger lacks a rule of policy {self.version}; build it again")
        )
        return F.when(
            all_evaluated, F.col("failed_rules").bitwiseAND(self.mask)
        ).otherwise(missing_rule_error)

    def keeps(self) -> Column:
        """Return a predicate that is true for rows that pass every rule in the policy."""
        return self.failures() == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
STRICT_POLICY = Policy(2, tuple(RULES))
# No maximum word count, so that long documents such as books are kept.
CURRENT_POLICY = Policy(3, tuple(name for name in RULES if name != "too_many_words"))
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, STRICT_POLICY, CURRENT_POLICY)
}


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the ``text`` measurements, ``failed_rules`` and ``evaluated_rules`` to every row, without a shuffle.

    Null text is treated as empty (all zeros) and fails ``too_few_words``. Rows are evaluated independently
    on their full text, so ids may be null or duplicated. Existing columns with these names are replaced.
    """
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    failed_mask = sum(
        F.when(F.expr(RULES[name]), bit).otherwise(0).cast("long")
        for name, bit in RULE_BITS.items()
    )
    evaluated_mask = F.lit(sum(RULE_BITS.values())).cast("long")
    measurements_df = with_computed_columns(docs, _measure_texts, ["text"], schema)
    return measurements_df.withColumns(
        {"failed_rules": failed_mask, "evaluated_rules": evaluated_mask}
    )


def filter_by_rules(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rows with null or empty text are dropped."""
    rule_results = evaluate_rules(docs.select("text", F.struct("*").alias("document")))
    return rule_results.filter(policy.keeps()).select("document.*")


def rule_ablations(
    rule_results: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Report the impact of toggling each rule. Returns one row per rule, or no rows for empty input.

    ``failing_docs`` counts documents that fail the rule. ``decided_docs`` and ``decided_words`` cover those
    that fail no other policy rule: disabling the rule would keep them or, if it is not ``in_policy``,
    enabling it would drop them. The input is pre-aggregated to one row per combination of failures.
    """
    failure_counts = rule_results.groupBy("failed_rules", "evaluated_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        [
            F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        ]
    )
    bit = F.col("bit")
    fails_rule = F.col("failed_rules").bitwiseAND(bit) != 0
    is_only_failure = fails_rule & (
        policy.failures().bitwiseAND(F.bitwise_not(bit)) == 0
    )
    return (
        failure_counts.select("*", F.inline(rules))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(F.col("docs") * fails_rule.cast("int")).alias("failing_docs"),
            F.sum(F.col("docs") * is_only_failure.cast("int")).alias("decided_docs"),
            F.sum(F.col("words") * is_only_failure.cast("int")).alias("decided_words"),
        )
    )


def _measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordSpans(texts)
    return compute_measurements(words, byte_histograms(words))
