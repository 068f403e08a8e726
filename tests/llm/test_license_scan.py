"""All license notices are synthetic test data and grant no rights."""

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

from tests.helpers import to_multiset, get_final_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from wardhouse.llm.license_scan import find_licenses, license_report
from wardhouse.llm.license_templates import TEMPLATES, Template


def extract_bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def test_size_pruning_preserves_all_brute_force_matches(spark):
    rng = random.Random(0)
    templates = [
        (template.license, extract_bigrams(template.text)) for template in TEMPLATES
    ]
    lines = [
        apply_random_edits(" ".join(template.text.split()), n % 3, rng)
        for template in TEMPLATES[1:]
        for n in range(3)
    ]
    lines += [
        f"{template.text} {generate_text(n, n)}"
        for template in TEMPLATES[20:40]
        for n in range(8)
    ]

    expected = []
    for doc_id, line in enumerate(lines):
        sentences = re.split(r"[.!?] +(?=\S)", line)
        sentence_passages = [
            ("sentence", i, sentence)
            for i, sentence in enumerate(sentences, start=1)
            if len(sentences) > 1
        ]
        for scope, position, passage in [("line", 1, line), *sentence_passages]:
            bigrams = extract_bigrams(passage)
            neg_dice, name = min(
                (
                    -2
                    * len(bigrams & template_bigrams)
                    / (len(bigrams) + len(template_bigrams)),
                    name,
                )
                for name, template_bigrams in templates
            )
            expected += (
                [(doc_id, scope, position, name, -neg_dice)] if -neg_dice >= 0.8 else []
            )
    matches_df = find_licenses(
        create_documents_df(
            spark,
            enumerate(
                f"{generate_text(0, 40)}\n{line}\n{generate_text(1, 200)}"
                for line in lines
            ),
        )
    )
    assert to_multiset(
        matches_df.select("doc_id", "scope", "position", "license", "dice")
    ) == to_multiset(expected)
    scope_counts = Counter(scope for _, scope, *_ in expected)
    assert (
        100 < scope_counts["line"] < len(lines) - 100 and scope_counts["sentence"] > 100
    )


def test_detects_notice_in_multi_sentence_line(spark):
    rows = [
        (
            1,
            f"{generate_text(1, 30)}.\r\nCopyright 2031 Nobody and Partners Ltd. All rights reserved. \r\n",
        ),
        (
            2,
            f"{generate_text(2, 5000)}! Licensed under the Apache License, Version 2.0.\t{generate_text(3, 5000)}",
        ),
        (3, "Released under the MIT License. "),
    ]
    assert to_multiset(
        find_licenses(create_documents_df(spark, rows)).select(
            "doc_id", "scope", "position", "license"
        )
    ) == to_multiset(
        [
            (1, "sentence", 2, "LicenseRef-All-Rights-Reserved"),
            (2, "sentence", 1, "Apache-2.0"),
            (3, "line", 0, "MIT"),
        ]
    )


def test_detects_line_wrapped_license_standalone_and_embedded(spark):
    license_text = next(
        template.text
        for template in TEMPLATES
        if template.license == "MIT" and "\n" in template.text
    )
    wrapped = "\r\n\r\n".join(
        textwrap.fill(paragraph, 60) for paragraph in license_text.split("\n\n")
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, f"Copyright 2031 Nobody\n\n{wrapped}\n"),
            (2, f"{wrapped}\n\n{generate_text(1, 20_000)}"),
        ],
    )
    assert to_multiset(
        find_licenses(docs_df).select("doc_id", "scope", "position", "license")
    ) == to_multiset(
        [(1, "text", 0, "MIT"), (1, "paragraph", 1, "MIT"), (2, "paragraph", 0, "MIT")]
    )


def test_reports_each_row_independently_without_python_udfs(spark):
    dual_license_text = (
        "// RELEASED under the MIT licence\nalso licensed under CC BY-NC 4.0"
    )
    rows = [
        (None, dual_license_text),
        (None, dual_license_text),
        (1, "All rights reserved."),
        *((1, text) for text in EDGE_CASE_TEXTS),
    ]
    report_df = license_report(
        create_documents_df(spark, rows, "license", "key", "size")
    )

    assert sorted(collect_tuples(report_df), key=lambda row: -row[-1]) == [
        *[(None, "MIT", 1.0, ["CC-BY-NC-4.0", "MIT"], 2)] * 2,
        (
            1,
            "LicenseRef-All-Rights-Reserved",
            1.0,
            ["LicenseRef-All-Rights-Reserved"],
            1,
        ),
        *[(1, None, None, [], 0)] * len(EDGE_CASE_TEXTS),
    ]
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_final_plan(report_df)
    )


def test_template_ties_are_broken_by_license_name(spark):
    templates = [
        Template("B", "share this freely"),
        Template("A", "Share this, freely!"),
        Template("C", ""),
    ]
    report_df = license_report(
        create_documents_df(spark, [(1, "share this freely")]), templates
    )
    assert collect_tuples(report_df) == [(1, "A", 1.0, ["A"], 1)]
