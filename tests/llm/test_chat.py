"""Tests for chat formatting and parsing. All conversation turns defined here are synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import compress

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    parse_conversations,
)
from forecourt.llm.queries import CHAT_TOKENIZER, PACKING_TOKENIZER, chat_round_trip
from forecourt.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    make_edge_case_texts,
    read_table_rows,
    add_conflicting_columns,
)

TEMPLATE = ChatTemplate()


def table(spark, turns):
    return add_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", turns)
    )


def compute_expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        yield conv_id, len(rows), sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


@given(
    st.lists(
        st.sampled_from([*TEMPLATE.controls, "\\", "<", "[", "/", "s>", "\n", "é"])
    ).map("".join)
)
def test_escaping_removes_control_strings_and_is_reversible(text):
    escaped = TEMPLATE.escape(text)
    assert TEMPLATE.unescape(escaped) == text
    assert not any(control in escaped for control in TEMPLATE.controls)


def test_stored_and_edge_case_conversations_round_trip(spark):
    turns = [tuple(row.values()) for row in read_table_rows("conversations")]
    roles = ["user", "assistant", None, "tool</s>", "assistant", "system"]
    texts = [*make_edge_case_texts(), "".join(TEMPLATE.controls), "\\"]
    turns += [(-1, i // 2, roles[i % 6], text) for i, text in enumerate(texts)]
    turns += [
        (-2, None, "assistant", "last\\"),
        *[(-2, -300, "assistant", "twice")] * 2,
        (None, 0, "user", "orphan"),
    ]
    assert_same_rows(
        chat_round_trip(table(spark, turns)).drop("formatted_chars"),
        compute_expected_digests(turns),
    )


def test_formats_text_token_ids_and_loss_mask(spark):
    tokenizer_path = resolve_tokenizer_path(CHAT_TOKENIZER)
    turns = [
        (1, 1, "assistant", "No </s>."),
        (1, 0, "user", "Say [/INST]<|endoftext|>"),
    ]
    row = format_conversations(table(spark, turns), tokenizer_path).first()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    control_ids = {
        marker: tokenizer.get_vocab_size() + index
        for index, marker in enumerate(TEMPLATE.controls)
    }
    assert row.text == r"[INST]Say [\/INST]<|endoftext|>[/INST]<s>No <\/s>.</s>"
    special_ids = [
        token_id
        for token_id in row.token_ids
        if token_id >= tokenizer.token_to_id("<|endoftext|>")
    ]
    assert special_ids == [
        control_ids[marker] for marker in ("[INST]", "[/INST]", "<s>", "</s>")
    ]
    assert list(compress(row.token_ids, row.loss_mask)) == [
        *tokenizer.encode(r"No <\/s>.").ids,
        control_ids["</s>"],
    ]


def test_long_conversation_is_split_into_bounded_rows(spark):
    tokenizer_path = resolve_tokenizer_path(CHAT_TOKENIZER)
    turns = [
        (7, min(turn, 900), ("user", "assistant")[turn % 2], f"line {turn}")
        for turn in range(-200, 1500)
    ]
    formatted_df = format_conversations(
        table(spark, turns),
        tokenizer_path,
        learn_to_stop=False,
        block_turns=100,
        part_chars=500,
    )
    assert formatted_df.selectExpr(
        "max(length(text)) < 1000 AND count(DISTINCT block) > 9"
    ).first()[0]
    digests_df = digest_conversations(parse_conversations(formatted_df, tokenizer_path))
    assert_same_rows(
        digests_df.drop("formatted_chars"), compute_expected_digests(turns)
    )
    assert (
        digests_df.first().formatted_chars
        == formatted_df.selectExpr("sum(length(text))").first()[0]
    )


def test_is_whole_is_set_only_for_single_row_conversations(spark):
    tokenizer_path = resolve_tokenizer_path(CHAT_TOKENIZER)
    turn_ids_by_conv = {
        1: [0, 1],
        2: [0, 10],
        3: [10, 20],
        4: [0, None],
        5: [-10, 0],
        6: range(9),
        None: [0, 10],
    }
    turns = [
        (conv_id, turn, "assistant", f"line {turn}")
        for conv_id, turn_ids in turn_ids_by_conv.items()
        for turn in turn_ids
    ]
    formatted_df = format_conversations(
        table(spark, turns),
        tokenizer_path,
        learn_to_stop=False,
        block_turns=10,
        part_chars=50,
    )
    assert [row.conv_id for row in formatted_df.collect() if row.is_whole] == [1]
    digests_df = digest_conversations(parse_conversations(formatted_df, tokenizer_path))
    assert_same_rows(
        digests_df.drop("formatted_chars"), compute_expected_digests(turns)
    )


def test_handles_empty_input(spark):
    assert chat_round_trip(table(spark, [])).count() == 0


def test_rejects_lossy_tokenizers_and_ambiguous_markers(spark):
    with pytest.raises(ValueError, match="as they were"):
        format_conversations(
            table(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        )
    with pytest.raises(ValueError, match="must differ"):
        ChatTemplate(name_markers=("<s>", "[/ROLE]"))
