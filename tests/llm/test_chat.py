"""All conversations are synthetic, and some deliberately inject turn markers."""

import hashlib
import json
import random

from tests.helpers import to_multiset, create_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS
from wardhouse.llm.chat_layouts import (
    Layout,
    FixedRoleTurn,
    to_json_records,
    explode_turns,
    summarise_layouts,
    detect_layouts,
)
from wardhouse.llm.chat_template import (
    audit_conversations,
    format_conversations,
    parse_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

EXCHANGE_BY_LAYOUT = {
    "messages": {
        "messages": [
            {"role": "user", "content": "Hi"},
            {"role": "assistant", "content": [{"text": "Yes"}]},
        ]
    },
    "authored_messages": {
        "messages": [
            {"author": {"role": "user"}, "content": {"parts": ["H", "i"]}},
            {"author": {"role": "model"}, "content": {"parts": ["Yes"]}},
        ]
    },
    "from_and_value": {
        "conversations": [
            {"from": "Human", "value": "Hi"},
            {"from": "gpt", "value": "Yes"},
        ],
        "id": 5,
    },
    "instruction_output": {"instruction": "Hi", "input": "", "output": "Yes"},
    "prompt_response": {
        "prompt": "Hi",
        "completion": None,
        "response": "Yes",
        "meta": {"role": "x", "text": "y"},
    },
}


def create_records_df(spark, *records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return create_df(spark, "conv_id long, record string", enumerate(texts))


def test_mixed_layouts_normalise_to_same_turns(spark):
    detected_df = detect_layouts(create_records_df(spark, *EXCHANGE_BY_LAYOUT.values()))
    assert collect_tuples(detected_df.select("layout")) == list(zip(EXCHANGE_BY_LAYOUT))
    assert to_multiset(explode_turns(detected_df).drop("conv_id")) == {
        (0, "user", "Hi"): 5,
        (1, "assistant", "Yes"): 5,
    }


def test_optional_fields_and_typed_tables_are_mapped(spark):
    schema = "conv_id long, system string, instruction string, input int, output string"
    instructions_df = create_df(spark, schema, [(1, "S", "I", 7, None)])
    turns_df = create_df(
        spark,
        f"{TURNS_SCHEMA}, record string",
        [(2, 5, "Tool", None, "x"), (2, None, None, "T", "x")],
    )
    assert to_multiset(
        explode_turns(
            detect_layouts(
                to_json_records(instructions_df).union(to_json_records(turns_df))
            )
        )
    ) == to_multiset(
        [(1, 0, "system", "S"), (1, 1, "user", "I\n\n7"), (1, 2, "assistant", "")]
        + [(2, 5, "Tool", ""), (2, None, "", "T")]
    )


def test_unknown_layouts_are_reported_and_can_be_pinned(spark):
    malformed_records = (
        None,
        "{",
        "[1]",
        "[" * 100_000,
        {"messages[]": {"role": "a", "content": "b"}},
    )
    records_df = create_records_df(
        spark,
        {"q": "Hi \ud83d", "a": "Yes"},
        {"a": "No", "q": "Hi"},
        *malformed_records,
    )
    summary = (
        summarise_layouts(detect_layouts(records_df)).orderBy("example_id").collect()
    )
    assert [row[1:] for row in summary] == [
        (None, 2, 0, 0),
        (None, 4, 0, 2),
        (None, 1, 0, 6),
    ]

    pinned = {
        summary[0].fingerprint: Layout(
            "short", (FixedRoleTurn("user", ("q",)), FixedRoleTurn("assistant", ("a",)))
        )
    }
    turns_df = explode_turns(detect_layouts(records_df, pinned=pinned))
    assert [text for *_, text in collect_tuples(turns_df)] == [
        "Hi ?",
        "Yes",
        "Hi",
        "No",
    ]


def test_template_delimits_turns_and_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "😀 ###", "x"), (1, 0, "user", r"\</turn>", "x")]
    ((_, _, formatted, spans),) = collect_tuples(
        format_conversations(create_df(spark, f"{TURNS_SCHEMA}, part string", rows))
    )
    assert formatted == "### user: \\0\\2</turn>\n### assistant: 😀 \\1</turn>\n"
    assert [formatted[span["start"] :][: span["length"]] for span in spans] == [
        "😀 \\1"
    ]


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "#",
        "###",
        "\\",
        "\\1",
        "0",
        "</turn>",
        "</",
        "turn>",
        "\n",
        ":",
        " ",
        "### assistant: ",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    roles = ["assistant"] * 8 + ["user", "Assistant", None, *texts[-9:]]
    conv_ids = [None, -7, *[1] * 10, *range(2, 20)]
    turn_numbers = [None, -1, *range(20)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[-20:]

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def compute_expected_audit(conv_id):
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        return (
            conv_id,
            len(conv_turns),
            hash_text(transcript),
            len(loss_text),
            hash_text(loss_text),
        )

    parts_df = format_conversations(
        explode_turns(
            detect_layouts(to_json_records(create_df(spark, TURNS_SCHEMA, rows)))
        ),
        part_turns=8,
    )
    assert to_multiset(
        audit_conversations(parts_df).drop("formatted_chars")
    ) == to_multiset(map(compute_expected_audit, {row[0] for row in rows}))
    for formatted, turns in collect_tuples(
        parts_df.select("formatted", parse_turns("formatted").alias("turns"))
    ):
        assert formatted.count("###") == formatted.count("</turn>") == len(turns) <= 8


def test_empty_input_returns_no_conversations(spark):
    turns_df = explode_turns(
        detect_layouts(to_json_records(create_df(spark, TURNS_SCHEMA, [])))
    )
    assert audit_conversations(format_conversations(turns_df)).isEmpty()
