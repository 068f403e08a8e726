"""All texts are synthetic, and most deliberately violate a quality rule."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_final_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from wardhouse.llm import quality_rules as rules

FAILING_ONE_RULE = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "short_words": " ".join(chr(0x4E00 + i) for i in range(60)),
    "long_words": generate_text(3, 60).replace(" ", "longlonglonglong "),
    "symbols": generate_text(4, 60).replace(" ", "# ", 7),
    "few_letters": " ".join(map(str, range(100, 160))),
    "capitals": generate_text(5, 60).upper(),
    "duplicate_lines": "\n".join(
        f"{generate_text(line, 4)} w{line}\nread more\nv{line} on" for line in range(12)
    )
    + "\nread more\nv0 end",
    "too_many_words": generate_text(6, 100_001),
}


def reference_measurements(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [*FAILING_ONE_RULE.values(), generate_text(7, 50), "SHORT AND LOUD"]
    return (
        rules.evaluate_rules(create_documents_df(spark, enumerate(texts)))
        .drop("text")
        .checkpoint()
    )


def test_measurements_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_ONE_RULE.values(),
        "a b\r\na b\n a b\n\n \n \na b",
        "a b c",
        "a b c",
        "a a a a",
    ]
    rows = [(None if i == 3 else i // 2, text) for i, text in enumerate(texts)]
    result_df = rules.evaluate_rules(
        create_documents_df(spark, rows, "n_words", "failed_rules")
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert to_multiset(result_df.select(columns)) == to_multiset(
        (doc_id, *reference_measurements(text)) for doc_id, text in rows
    )
    assert "Exchange" not in get_final_plan(result_df)


def test_each_rule_sets_its_own_bit(ledger):
    combined_mask = rules.RULE_BITS["too_few_words"] | rules.RULE_BITS["capitals"]
    assert sorted(collect_tuples(ledger.select("doc_id", "failed_rules"))) == list(
        enumerate([*rules.RULE_BITS.values(), 0, combined_mask])
    )


def test_policies_apply_to_rule_results_without_text_column(ledger):
    pass_counts = {
        version: ledger.filter(policy.keeps()).count()
        for version, policy in rules.POLICIES.items()
    }
    assert pass_counts == {1: 8, 2: 1, 3: 2}


def test_policy_raises_only_when_required_rule_was_not_evaluated(ledger):
    stale_df = ledger.withColumn(
        "evaluated_rules", F.col("evaluated_rules").bitwiseAND(rules.BASE_POLICY.mask)
    )
    assert stale_df.filter(rules.BASE_POLICY.keeps()).count() == 8
    with pytest.raises(PySparkException, match="lacks a rule of policy 3"):
        stale_df.filter(rules.CURRENT_POLICY.keeps()).count()


def test_ablations_report_marginal_impact_of_each_rule(ledger):
    stats_by_rule = {
        rule: stats for rule, *stats in collect_tuples(rules.rule_ablations(ledger))
    }
    assert stats_by_rule["too_few_words"] == [True, 2, 1, 49]
    assert stats_by_rule["capitals"] == [True, 2, 1, 60]
    assert stats_by_rule["too_many_words"] == [False, 1, 1, 100_001]
    assert rules.rule_ablations(ledger.limit(0)).isEmpty()


def test_filter_returns_valid_rows_unchanged(spark):
    valid_row = (None, generate_text(8, 80))
    filtered_df = rules.filter_by_rules(
        create_documents_df(
            spark, [valid_row, valid_row, (1, None)], "n_words", "document"
        )
    )
    assert collect_tuples(filtered_df) == [(*valid_row, "extra", "extra")] * 2
