"""Test chat layouts and the chat template with hand-computed results and exact round trips. All turns are synthetic."""

import hashlib
import json
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct

from tests.llm.samples import collect_sorted
from vecgroups.llm.chat_layouts import (
    LAYOUTS,
    with_canonical_turns,
    make_single_turn_layout,
)
from vecgroups.llm.chat_template import (
    ESCAPE,
    format_chats,
    parse_turns,
    digest_conversations,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
QA_TURNS = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    ({"role": "human", "text": None}, "turn", [("human", "")]),
    ({"content": "Q", "role": "human", "at": 3}, "message", QA_TURNS[:1]),
    (
        {"completion": "A", "prompt": "Q", "meta": {"tags": [1]}},
        "prompt_completion",
        QA_TURNS,
    ),
    (
        {"system": "S", "prompt": "Q", "response": "A"},
        "prompt_response",
        [("system", "S"), *QA_TURNS],
    ),
    (
        {"question": "Q", "answer": 42, "system": None},
        "question_answer",
        [QA_TURNS[0], ("assistant", "42")],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction_output", QA_TURNS),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        "instruction_response",
        [("user", "Q\n\nC"), QA_TURNS[1]],
    ),
    (
        {
            "messages": [
                {"role": role, "content": text, "n": 1} for role, text in QA_TURNS
            ]
        },
        "messages",
        QA_TURNS,
    ),
    (
        {"messages": [{"author": {"role": "user"}, "content": {"text": "Q"}}]},
        "authored_messages",
        QA_TURNS[:1],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "conversations",
        QA_TURNS,
    ),
    ({"prompt": "Q"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def formatted(spark, rows, **options):
    return format_chats(
        spark.createDataFrame(rows, SCHEMA), struct("role", "text"), **options
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_layout_per_record_in_mixed_table(as_docs):
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), "{broken", "", None]
    rows = collect_sorted(
        with_canonical_turns(as_docs(texts).withColumn("layout", lit(0)), col("text"))
    )
    assert [(row.layout, row.turns) for row in rows] == [
        record[1:] for record in RECORDS
    ] + [(None, None)] * 3


def test_accepts_custom_layout_and_rejects_duplicate_layout(spark):
    df = spark.sql(
        "SELECT named_struct('in', named_struct('body', 'Q'), 'out', named_struct('body', 'A')) AS record"
    )
    layouts = [*LAYOUTS, make_single_turn_layout("log", ["in.body"], "out.body")]
    assert with_canonical_turns(df, col("record"), layouts).first().turns == QA_TURNS
    with pytest.raises(ValueError):
        with_canonical_turns(
            df,
            col("record"),
            [*LAYOUTS, make_single_turn_layout("again", ["prompt"], "completion")],
        )


def test_renders_template_and_loss_mask(as_docs):
    record = json.dumps({"prompt": "é😀<|im_end|>", "completion": "ok"})
    row = format_chats(as_docs([record]), col("text"), "doc_id", None).first()
    assert (
        row.formatted
        == f"<|im_start|>user\né😀<{ESCAPE}|im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_mask] == ["ok"]


def test_arbitrary_roles_and_texts_round_trip_across_parts(spark):
    rng = random.Random(9)
    fragments = [
        "<",
        "|",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "\n",
        "\r",
        ESCAPE,
        "0",
        "n",
        "\\",
        "$1",
        "😀",
        "\0",
    ]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", random_string()]), random_string())
            for _ in range(rng.randint(1, 12))
        ]
        for _ in range(300)
    ]
    chats += [
        [("assistant", "long " * 300_000)],
        [("assistant", str(i)) for i in range(3000)],
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    formatted_df = formatted(spark, rows, records_per_part=5)
    assert (
        formatted_df.select(F.max(size(parse_turns(col("formatted"))))).first()[0] == 5
    )
    for row, chat in zip(
        collect_sorted(digest_conversations(formatted_df), "conv_id"),
        chats,
        strict=True,
    ):
        loss_text = "".join(text for role, text in chat if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        assert (row.n_turns, row.turns_sha256) == (len(chat), sha256(transcript))
        assert (row.loss_chars, row.loss_sha256) == (len(loss_text), sha256(loss_text))


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, "z", "last"),
        (1, "b", "x"),
        (1, "a", "y"),
        (1, "a", "y"),
        (-1, None, None),
    ]
    (row,) = digest_conversations(
        formatted(spark, [(None, *turn) for turn in turns])
    ).collect()
    assert tuple(row) == (
        None,
        5,
        sha256("\n\na\ny\na\ny\nb\nx\nz\nlast\n"),
        0,
        sha256(""),
        5 * 24 + 11,
    )


def test_ignores_extra_columns_and_uses_no_python_udfs(spark, capsys):
    df = spark.sql(
        "SELECT 1 conv_id, 0 turn, 'user' role, 'hi' text, 2 id, 3 part, 4 record, 5 turns, 6 formatted"
    )
    formatted_df = format_chats(df, struct("role", "text"))
    assert formatted_df.collect() == [
        (1, 0, True, "<|im_start|>user\nhi<|im_end|>\n", [])
    ]
    digest_conversations(formatted_df).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert digest_conversations(formatted(spark, [])).collect() == []
