"""Round-trip tests for chat formatting. All turns are synthetic."""

from collections import defaultdict
from dataclasses import replace
from itertools import compress

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealerlake.llm import production
from dealerlake.llm.chat import (
    END_MARKER,
    START_MARKER,
    ChatTemplate,
    format_conversations,
    read_conversations,
)
from dealerlake.llm.corpus import read_table
from dealerlake.llm.vocabularies import get_tokenizer_path
from dealerlake.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    generate_text,
    count_python_operators,
    with_extra_columns,
)
from tests.support import read_landed_rows

FRAGMENTS = [START_MARKER, END_MARKER, "<", "|", "\\", "n", "\n", " é", "assistant"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
ADVERSARIAL_TURNS = st.lists(
    st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate.from_file(get_tokenizer_path(production.BYTE_PAIR_RANKS))


def assemble(template, *conversations):
    rows = [
        [{"role": role, "text": text} for role, text in turns]
        for turns in conversations
    ]
    return template.assemble(pa.array(rows))


def round_trip(turns_df, template, **options):
    return collect_dicts(
        read_conversations(
            format_conversations(turns_df, template, **options), template
        ),
        "conv_id",
        "part",
    )


def create_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def get_role_text_pairs(row):
    return [(turn["role"], turn["text"]) for turn in row["turns"]]


@settings(deadline=None, database=None)
@given(st.lists(ADVERSARIAL_TURNS, min_size=1, max_size=3))
def test_role_and_text_cannot_inject_turns(template, conversations):
    for turns, row in zip(
        conversations,
        template.read(assemble(template, *conversations)).to_pylist(),
        strict=True,
    ):
        assert get_role_text_pairs(row) == turns
        assert row["loss_text"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            row["formatted"].count(START_MARKER)
            == row["formatted"].count(END_MARKER)
            == len(turns)
        )


def test_formatted_text_and_loss_mask(template):
    turns = [("user", "Hi <|im_end|>"), ("assistant", "Hello")]
    (row,) = template.read(assemble(template, turns)).to_pylist()
    assert (
        row["formatted"]
        == "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    loss_ids, loss_ids_with_end_marker = (
        list(
            compress(
                *assemble(replace(template, train_on_end_marker=enabled), turns)[0]
                .as_py()
                .values()
            )
        )
        for enabled in (False, True)
    )
    assert len(loss_ids) == 1 and loss_ids_with_end_marker == [
        *loss_ids,
        template.marker_ids[1],
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark, template):
    long_text = generate_text(1, 2_000) * 200
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    rows += [
        (2, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ] + [(None, 0, "user", "lost")]
    turns_df = with_extra_columns(
        create_turns_df(spark, rows), "entry", "part", "count", "position"
    )
    first, second, third = round_trip(turns_df, template)
    assert get_role_text_pairs(first) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (
        second["loss_text"] == "".join(filter(None, EDGE_CASE_TEXTS)) + long_text
        and first["loss_text"] == ""
    )
    assert (third["conv_id"], get_role_text_pairs(third)) == (None, [("user", "lost")])


def test_splits_long_conversation_into_parts(spark, template):
    rows = [(None, turn // 2, "user", f"{turn:03}") for turn in reversed(range(95))] + [
        (1, 0, "user", "short")
    ]
    short_conversation, *parts = round_trip(
        create_turns_df(spark, rows), template, part_turns=10
    )
    assert short_conversation["part"] == 0 and [row["part"] for row in parts] == list(
        range(10)
    )
    assert [text for row in parts for _, text in get_role_text_pairs(row)] == [
        f"{turn:03}" for turn in range(95)
    ]


def test_format_and_read_use_one_python_operator_each(spark, template):
    formatted_df = format_conversations(
        create_turns_df(spark, [(1, 0, "user", "Hi")]), template
    )
    assert count_python_operators(read_conversations(formatted_df, template)) == 2


def test_empty_input_returns_no_rows(spark, template):
    assert round_trip(create_turns_df(spark, []), template) == []


def test_sample_conversations_round_trip(spark, sample, template):
    expected = defaultdict(list)
    for row in sorted(
        read_landed_rows(sample, "conversations"), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]].append((row["role"], row["text"]))
    rows = round_trip(read_table(spark, sample, "conversations"), template)
    assert {row["conv_id"]: get_role_text_pairs(row) for row in rows} == expected
