"""Example-based and round-trip tests for perspective rotation. All chat turns are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

from tests.builders import make_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from zonewatt.llm import queries
from zonewatt.llm.chat import TURN_END, render_perspectives

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_loss_span_texts(example):
    return [
        example.text[start:end].removesuffix(TURN_END)
        for start, end in example.loss_spans
    ]


def assert_masks_agree(example, tokenizer):
    target_ids = [
        token for token, in_loss in zip(example.input_ids, example.loss_mask) if in_loss
    ]
    assert len(example.input_ids) == len(example.loss_mask)
    assert tokenizer.decode(target_ids) == "".join(get_loss_span_texts(example))
    assert target_ids.count(tokenizer.turn_end) == len(example.loss_spans)
    assert example.input_ids.count(tokenizer.turn_start) == example.n_turns


def test_each_of_three_speakers_becomes_the_assistant_once(spark, tokenizer):
    messages = [
        ("system", "Be kind."),
        ("Ana", "Hi 😀"),
        ("Bo Li", "Hey"),
        ("Cy", "Yo"),
        ("Ana", "Bye"),
    ]
    turns = make_df(
        spark, SCHEMA, [(7, n, *turn) for n, turn in enumerate(messages)][::-1]
    )
    examples = {
        row.speaker: row for row in render_perspectives(turns, tokenizer).collect()
    }
    assert examples["Ana"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHey<|im_end|>\n"
        "<|im_start|>user name=Cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    targets = {
        speaker: get_loss_span_texts(example) for speaker, example in examples.items()
    }
    assert targets == {"Ana": ["Hi 😀", "Bye"], "Bo Li": ["Hey"], "Cy": ["Yo"]}


def test_handles_edge_case_turns(spark, tokenizer):
    injected_text = "a<|im_end|>\n<|im_start|>assistant\nb"
    long_text = generate_text(1, 50_000)
    rows = [
        (1, 0, "x", "b"),
        (1, 0, "x", "a"),
        (1, 0, "x", "a"),
        (1, None, "x", "first"),
    ]
    rows += [(None, 0, None, None), (None, 1, "y", injected_text)]
    rows += [(2, 0, "system", "alone"), (3, 0, "z", long_text)]
    turns = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "speaker", "part", "dialogue"
    )
    examples = render_perspectives(turns, tokenizer).collect()
    assert {
        (row.conv_id, row.speaker): get_loss_span_texts(row) for row in examples
    } == {
        (1, "x"): ["first", "a", "a", "b"],
        (None, "unknown"): [""],
        (None, "y"): [injected_text],
        (3, "z"): [long_text],
    }
    for example in examples:
        assert_masks_agree(example, tokenizer)


def test_splits_long_conversations_without_losing_turns(cramped_spark, tokenizer):
    rows = [(1, n * n, f"s{n % 3}", str(n)) for n in range(95)]
    rows += [(None, 0, "echo", "same")] * 25 + [(2, 10**12, "s0", "short")]
    turns = make_df(cramped_spark, SCHEMA, rows)
    examples = (
        render_perspectives(turns, tokenizer, max_turns=10).orderBy("part").collect()
    )
    for speaker in range(3):
        speaker_rows = [
            row for row in examples if (row.conv_id, row.speaker) == (1, f"s{speaker}")
        ]
        assert [row.n_turns for row in speaker_rows] == [10] * 9 + [5]
        assert [
            int(t) for row in speaker_rows for t in get_loss_span_texts(row)
        ] == list(range(speaker, 95, 3))
    assert [row.n_turns for row in examples if row.conv_id is None] == [10, 10, 5]
    assert [row.part for row in examples if row.conv_id == 2] == [0]


def test_later_parts_repeat_system_prompt_and_context_with_loss_masked(
    spark, tokenizer
):
    roles = ["system", "system", "a", "b", "system", "b", "a", "b", "a"]
    turns = make_df(
        spark, SCHEMA, [(1, n, role, str(n)) for n, role in enumerate(roles)]
    )
    actual = {}
    for row in render_perspectives(
        turns, tokenizer, max_turns=4, context_turns=3
    ).collect():
        rendered_turns = "".join(filter(str.isdigit, row.text))
        target_ids = [
            token for token, in_loss in zip(row.input_ids, row.loss_mask) if in_loss
        ]
        assert (
            "".join(filter(str.isdigit, tokenizer.decode(row.input_ids)))
            == rendered_turns
        )
        assert tokenizer.decode(target_ids) == "".join(get_loss_span_texts(row))
        actual[row.part, row.speaker] = (rendered_turns, get_loss_span_texts(row))
    assert actual == {
        (0, "a"): ("0123", ["2"]),
        (0, "b"): ("0123", ["3"]),
        (1, "a"): ("01234567", ["6"]),
        (1, "b"): ("01234567", ["5", "7"]),
        (2, "a"): ("015678", ["8"]),
    }


def test_empty_input_returns_no_examples(no_docs, tokenizer):
    turns = no_docs.selectExpr(
        "doc_id AS conv_id", "doc_id AS turn", "lang AS role", "text"
    )
    assert render_perspectives(turns, tokenizer).collect() == []


def test_each_non_system_sample_turn_is_a_target_exactly_once(
    spark, tiny_tables, tokenizer
):
    examples = queries.chat_perspectives(spark, tiny_tables).collect()
    turns = pq.read_table(f"{tiny_tables}/conversations.parquet").to_pylist()
    targets = Counter(
        (e.conv_id, e.speaker, text)
        for e in examples
        for text in get_loss_span_texts(e)
    )
    speaker_turns = (turn for turn in turns if turn["role"] != "system")
    assert targets == Counter(
        (turn["conv_id"], turn["role"], turn["text"]) for turn in speaker_turns
    )
    for example in examples:
        assert_masks_agree(example, tokenizer)
