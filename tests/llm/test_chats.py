"""Tests for chat layout detection and template rendering. All records and turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from duebook.llm.chat_layouts import TURNS_SCHEMA, FieldTurnSpec, ChatLayout, with_turns
from duebook.llm.chat_template import ChatTemplate, with_formatted_chat
from tests.llm.corpus import collect_by_id, table

RECORD_SCHEMA = "id long, record string"
USER_ASSISTANT_TURNS = [("user", "Hi"), ("assistant", "Hello")]
TURNS_WITH_SYSTEM_PROMPT = [("system", "Be brief"), *USER_ASSISTANT_TURNS]
MESSAGE_WITH_AUTHOR = {"author": {"role": "user"}, "content": {"parts": ["H", "i"]}}
MIXED = [
    {"role": "user", "content": [{"text": "H"}, {"text": "i"}]},
    {"role": "assistant", "content": "Hello"},
]
EXAMPLES = [
    (
        "messages",
        {
            "messages": [
                {"role": role, "content": text, "weight": 1}
                for role, text in TURNS_WITH_SYSTEM_PROMPT
            ]
        },
        TURNS_WITH_SYSTEM_PROMPT,
    ),
    (
        "messages",
        {"messages": [{"role": None, "content": None}, {"content": 7}]},
        [("", ""), ("", "7")],
    ),
    (
        "content_blocks",
        {"messages": [{"role": "user", "content": [{"text": "H"}, {"text": "i"}]}]},
        USER_ASSISTANT_TURNS[:1],
    ),
    ("mixed_content", {"messages": MIXED}, USER_ASSISTANT_TURNS),
    (
        "messages",
        {
            "prompt": "Hi",
            "messages": [
                {"role": role, "content": text} for role, text in USER_ASSISTANT_TURNS
            ],
        },
        USER_ASSISTANT_TURNS,
    ),
    (
        "authored_messages",
        {"thread": {"messages": [MESSAGE_WITH_AUTHOR]}},
        USER_ASSISTANT_TURNS[:1],
    ),
    (
        "from_value",
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"value": "Hello", "from": "gpt"},
            ]
        },
        USER_ASSISTANT_TURNS,
    ),
    (
        "instruction",
        {"instruction": "Say", "input": "3", "output": "3"},
        [("user", "Say\n\n3"), ("assistant", "3")],
    ),
    (
        "instruction",
        {"output": "Hello", "instruction": "Hi", "meta": {"prompt": "elsewhere"}},
        USER_ASSISTANT_TURNS,
    ),
    (
        "prompt_completion",
        {"system": "Be brief", "prompt": "Hi", "completion": "Hello"},
        TURNS_WITH_SYSTEM_PROMPT,
    ),
    (
        "question_answer",
        {"system": None, "question": "Hi", "answer": ""},
        [("user", "Hi"), ("assistant", "")],
    ),
]


def turns_to_tuples(turns: list) -> list[tuple]:
    return [tuple(turn) for turn in turns]


def test_detects_each_layout_from_json_paths(spark):
    rows = [
        (i, json.dumps(record), "kept", "old")
        for i, (_, record, _) in enumerate(EXAMPLES)
    ]
    actual = sorted(
        with_turns(
            table(spark, rows, f"{RECORD_SCHEMA}, parsed string, turns string")
        ).collect()
    )
    assert [(row.layout, turns_to_tuples(row.turns)) for row in actual] == [
        (name, turns) for name, _, turns in EXAMPLES
    ]
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    assert {row.parsed for row in actual} == {"kept"}


def test_unparseable_records_are_retained_with_null_outputs(spark):
    records = [
        None,
        "",
        "{broken",
        "[1]",
        '"text"',
        "{}",
        '{"messages": []}',
        '{"prompt": "Hi"}',
        '{"prompt": "Hi"}',
    ]
    actual = with_formatted_chat(
        with_turns(table(spark, [(None, record) for record in records], RECORD_SCHEMA))
    ).collect()
    assert [
        (row.layout, row.turns, row.formatted, row.loss_spans) for row in actual
    ] == [(None,) * 4] * len(records)


def test_parses_custom_layout(spark):
    layout = ChatLayout(
        "ticket",
        (
            FieldTurnSpec("user", ("ticket.body",)),
            FieldTurnSpec("assistant", ("replies[].text",)),
        ),
    )
    record = json.dumps(
        {"ticket": {"body": "Hi"}, "replies": [{"text": "Hel"}, {"text": "lo"}]}
    )
    assert (
        turns_to_tuples(
            with_turns(table(spark, [(1, record)], RECORD_SCHEMA), layouts=[layout])
            .first()
            .turns
        )
        == USER_ASSISTANT_TURNS
    )


def test_renders_expected_text_and_loss_spans(spark):
    row = with_formatted_chat(
        table(
            spark,
            [([("user", "a&</s>"), ("assistant", "😀[INST]")],)],
            f"turns {TURNS_SCHEMA}",
        )
    ).first()
    assert (
        row.formatted
        == "<s>user<|text|>a&#38;&#60;/s></s><s>assistant<|text|>😀&#91;INST]</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀&#91;INST]"
    ]


def test_round_trip_preserves_adversarial_text(spark):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [
        *template.controls,
        "&",
        "&#60;",
        "&#38;",
        "/s>",
        "s>",
        "<",
        "</",
        "\n",
        "😀",
        "\ufeff",
        "\0",
        "\\",
        "x",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(i % 7)
        ]
        for i in range(150)
    ]
    chats += [
        [("assistant", make_random_text()) for _ in range(num_turns)]
        for num_turns in (255, 256, 257, 2000)
    ]
    chats += [[("assistant", "é&" * 500_000)], [(None, None), ("assistant", None)]]
    formatted_df = with_formatted_chat(
        table(spark, list(enumerate(chats)), f"id long, turns {TURNS_SCHEMA}")
    )
    parsed_columns = template.read_turns(col("formatted")), template.read_trained_texts(
        col("formatted"), col("loss_spans")
    )
    actual = collect_by_id(
        formatted_df.select("id", *parsed_columns).toDF("id", "turns", "trained"), "id"
    )
    for chat_id, turns in enumerate(chats):
        assert turns_to_tuples(actual[chat_id].turns) == [
            (role or "", text or "") for role, text in turns
        ]
        assert actual[chat_id].trained == [
            text or "" for role, text in turns if role == "assistant"
        ]


def test_plan_has_no_python_udfs_or_shuffles(spark):
    records_df = spark.range(3).selectExpr(
        "to_json(named_struct('prompt', id, 'completion', id)) AS record"
    )
    plan = (
        with_formatted_chat(with_turns(records_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert with_formatted_chat(with_turns(table(spark, [], RECORD_SCHEMA))).count() == 0


@pytest.mark.parametrize("turn_end", ["", "<<end>", "&end"])
def test_rejects_unescapable_control_strings(turn_end):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end=turn_end)
