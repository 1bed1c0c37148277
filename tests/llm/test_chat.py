"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from tests.compare import records, collect_tuples
from tests.llm.corpus import documents, physical_plan, with_conflicting_columns
from tickstrata.llm.chat_layouts import (
    LAYOUTS,
    FieldTurn,
    Layout,
    normalize_turns,
    field_paths,
    collect_turns,
)
from tickstrata.llm.chat_template import ChatTemplate

TURNS_SCHEMA = "turns array<struct<role:string,text:string>>"
SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]


def turns_to_tuples(turns: list[dict] | None) -> list[tuple] | None:
    return turns and [tuple(turn.values()) for turn in turns]


def create_records_df(spark, values: list):
    rows = [
        [value if value is None or isinstance(value, str) else json.dumps(value)]
        for value in values
    ]
    return documents(spark, rows, "record string").coalesce(1)


def test_field_paths_traverses_nested_objects_and_arrays(spark):
    df = create_records_df(
        spark, [{"a": {"b": 1, "c": [{"d": {"e": 1}}, {"f": None}, 2]}, "g": "x"}]
    )
    ((paths,),) = collect_tuples(df.select(field_paths(parse_json("record"), 3)))
    assert sorted(paths) == ["a.b", "a.c[]", "a.c[].d", "a.c[].f", "g"]


def test_selects_layout_by_schema_fingerprint(spark):
    parts = [
        {"type": "text", "text": "a"},
        {"type": "image"},
        {"type": "text", "text": "b"},
    ]
    messages = [
        {"from": "human", "value": "q"},
        {"from": "gpt", "value": "a"},
        {"from": "tool", "value": None},
    ]
    cases = [
        ({"prompt": "q", "completion": "a"}, "prompt", SAMPLE_TURNS),
        (
            {"completion": "a", "meta": {"prompt": 1}, "prompt": "q"},
            "prompt",
            SAMPLE_TURNS,
        ),
        (
            {"system": "s", "prompt": "", "completion": None},
            "prompt",
            [("system", "s"), ("user", "")],
        ),
        ({"instruction": "q", "input": "", "output": "a"}, "instruction", SAMPLE_TURNS),
        (
            {"instruction": "q", "input": "r", "output": 4},
            "instruction",
            [("user", "q\n\nr"), ("assistant", "4")],
        ),
        (
            {"question": {"text": "q"}, "answer": {"text": "a", "votes": 3}},
            "question",
            SAMPLE_TURNS,
        ),
        (
            {"messages": [{"role": "user", "content": "q"}, {"content": parts}]},
            "messages",
            [("user", "q"), ("", "ab")],
        ),
        ({"conversations": messages}, "conversations", [*SAMPLE_TURNS, ("tool", "")]),
        (
            {"prompt": "q", "completion": "a", "instruction": "i", "output": "o"},
            None,
            None,
        ),
        *(
            (record, None, None)
            for record in (
                {"prompt": "q"},
                {"messages": []},
                [1],
                '{"prompt": "q", "co',
                "",
                None,
            )
        ),
    ]
    normalized_df = normalize_turns(
        with_conflicting_columns(
            create_records_df(spark, [case[0] for case in cases]), "turns", "row"
        )
    )
    actual = records(normalized_df)
    assert normalized_df.columns == [
        "record",
        "row",
        "a.b",
        "schema_fingerprint",
        "layout",
        "turns",
    ]
    assert [(row["layout"], turns_to_tuples(row["turns"])) for row in actual] == [
        case[1:] for case in cases
    ]
    assert (
        actual[0]["schema_fingerprint"]
        == actual[1]["schema_fingerprint"]
        != actual[2]["schema_fingerprint"]
    )
    assert "Exchange" not in physical_plan(
        normalized_df
    ) and "Python" not in physical_plan(normalized_df)
    assert (
        ChatTemplate().format(normalize_turns(create_records_df(spark, []))).isEmpty()
    )


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    sources = (FieldTurn("user", ("log.in.q",)), FieldTurn("assistant", ("log.out",)))
    custom_layout = Layout("log", ("log.in.q", "log.out"), (), sources)
    record = {"log": {"in": {"q": "q"}, "out": "a"}}
    assert (
        turns_to_tuples(
            records(
                normalize_turns(
                    create_records_df(spark, [record]),
                    layouts=[*LAYOUTS, custom_layout],
                )
            )[0]["turns"]
        )
        == SAMPLE_TURNS
    )
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(
            create_records_df(spark, []), layouts=[custom_layout, custom_layout]
        )


def test_collect_turns_orders_deterministically(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 10, "b", "x"),
        (1, 10, "a", None),
        (1, 2, None, "y"),
        (1, 2, None, "y"),
    ]
    df = documents(
        spark,
        [*rows, (None, 0, "user", "lost")],
        "conv_id long, turn long, role string, text string",
    )
    ((conv_id, turns),) = collect_tuples(
        collect_turns(with_conflicting_columns(df, "turns", "said"))
    )
    assert (conv_id, turns_to_tuples(turns)) == (
        1,
        [("", "y"), ("", "y"), ("a", ""), ("b", "x"), ("user", "z")],
    )


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    chats = [
        [
            [
                {"role": "user", "text": "😀 <b> \\"},
                {"role": "assistant", "text": "</turn>"},
            ]
        ],
        [[]],
        [None],
    ]
    assert collect_tuples(
        ChatTemplate().format(documents(spark, chats, TURNS_SCHEMA)),
        "formatted",
        "loss_spans",
    ) == [
        (
            "<turn>user<text>😀 <b> \\</turn>\n<turn>assistant<text><\\/turn></turn>\n",
            [{"start": 52, "length": 8}],
        ),
        ("", []),
        (None, None),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "<",
        "\\",
        "\\",
        "\n",
        "$1",
        "😀",
        "assistant",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            {
                "role": rng.choice(["assistant", generate_adversarial_text()]),
                "text": generate_adversarial_text(),
            }
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    chats.append(
        [
            {
                "role": "assistant",
                "text": f"<{'\\' * 20_000}{template.closing[1:]} {'long ' * 200_000}",
            }
        ]
    )
    formatted_df = template.format(
        with_conflicting_columns(
            documents(spark, zip(chats), TURNS_SCHEMA), "formatted", "pieces", "row"
        )
    )
    text = col("formatted")
    spans = col("loss_spans")
    actual = collect_tuples(
        formatted_df.select(
            text, template.parse(text), template.loss_texts(text, spans)
        )
    )
    for turns, (rendered, parsed, loss_texts) in zip(chats, actual, strict=True):
        assert parsed == turns and all(
            rendered.count(marker) == len(turns) for marker in markers
        )
        assert loss_texts == [
            turn["text"] for turn in turns if turn["role"] == "assistant"
        ]


@pytest.mark.parametrize(
    "markers",
    [("### ", "#:", "#."), ("<a", "<ab", "<c"), ("<a>", "[b]", "<c>"), ("", "", "")],
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(*markers)
