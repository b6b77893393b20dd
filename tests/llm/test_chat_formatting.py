"""Test chat windowing with hand-written cases and template round trips. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm.chat_formatting import format_windows, compute_conversation_digests
from ledgermill.llm.chat_template import (
    SPECIAL_TOKENS,
    make_bpe_token_counter,
    escape,
    parse_turns,
    render_turn,
)
from ledgermill.llm.tables import SCHEMAS
from tests.llm.corpus import TextGenerator, frame
from tests.support import in_order, collect_sorted_rows

TURNS_SCHEMA = SCHEMAS["conversations"]
FRAGMENTS = st.sampled_from(
    [*SPECIAL_TOKENS, "\\", "[", "<", "/s>", "INST]", "\n", "é", "user"]
)
ADVERSARIAL_TEXTS = st.lists(FRAGMENTS, max_size=6).map("".join)


@pytest.fixture(scope="module")
def count_tokens():
    return make_bpe_token_counter()


def compute_expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        normalized = [
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        ]
        transcript = "".join(
            f"{role}\n{text}\n" for _, _, role, text in sorted(normalized)
        )
        loss_text = "".join(
            text for _, _, role, text in sorted(normalized) if role == "assistant"
        )
        transcript_sha, loss_sha = (
            hashlib.sha256(s.encode()).hexdigest() for s in (transcript, loss_text)
        )
        yield conv_id, len(normalized), transcript_sha, len(loss_text), loss_sha


def assert_round_trips(windows, rows):
    assert [
        row[:5] for row in collect_sorted_rows(compute_conversation_digests(windows))
    ] == in_order(compute_expected_digests(rows))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    assert (
        list(parse_turns("".join("".join(render_turn(*turn)) for turn in turns)))
        == turns
    )
    assert not any(
        token in escape(text) for _, text in turns for token in SPECIAL_TOKENS
    )


def test_later_windows_repeat_system_turn_and_masked_history(spark, count_tokens):
    roles = ["system", *["user", "assistant"] * 3]
    rows = [
        (1, turn, role, text) for turn, (role, text) in enumerate(zip(roles, "sabcdef"))
    ]
    windows = format_windows(
        frame(spark, rows, TURNS_SCHEMA), count_tokens, budget=19, history_tokens=3
    )
    first, second = windows.orderBy("first_turn").collect()
    assert (
        first.text == "<s>[SYS]s[/SYS][INST]a[/INST][OUT]b</s>[INST]c[/INST][OUT]d</s>"
    )
    assert second.text == "<s>[SYS]s[/SYS][OUT]d</s>[INST]e[/INST][OUT]f</s>"
    assert (second.first_turn, second.n_repeated, second.n_new, second.n_tokens) == (
        5,
        2,
        2,
        13,
    )
    assert [[w.text[a:b] for a, b in w.loss_spans] for w in (first, second)] == [
        ["b", "d"],
        ["f"],
    ]


def test_windows_are_unchanged_when_conversation_spans_partitions(
    spark, count_tokens, monkeypatch
):
    monkeypatch.setattr("ledgermill.llm.chat_formatting.SECTION_TURNS", 16)
    generator = TextGenerator(1)
    roles = [
        ("user", "assistant")[turn % 2] if turn % 99 else "system"
        for turn in range(400)
    ]
    rows = [
        (conv_id, 3 * turn, roles[turn], generator.prose(1))
        for conv_id, num_turns in enumerate([400, 16, 17, 1, 5])
        for turn in range(num_turns)
    ]
    options = {"count_tokens": count_tokens, "budget": 400, "history_tokens": 150}
    baseline = collect_sorted_rows(
        format_windows(frame(spark, rows, TURNS_SCHEMA), **options)
    )
    monkeypatch.setattr("ledgermill.operators.partitioning.ALWAYS_SMALL_ROWS", 0)
    windows = format_windows(frame(spark, rows, TURNS_SCHEMA), **options)
    assert collect_sorted_rows(windows) == baseline
    assert_round_trips(windows, rows)
    for conv_id, first_turn, _, _, n_tokens, over_budget, text, _ in baseline:
        assert n_tokens == count_tokens(text) <= 400 and not over_budget
        assert conv_id or next(parse_turns(text)) == rows[first_turn // 99 * 99][2:]


def test_handles_edge_case_rows_and_column_name_collisions(spark, count_tokens):
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, None, "assistant", "\\</s>😀"),
        ],
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            *[(2, 1, "assistant", "twice")] * 2,
        ],
        *[(None, 0, None, "no role"), (None, 1, "tool", "[/ROLE]")],
        *[
            (3, 0, "user", "hi"),
            (3, 1, "assistant", "a" * 300_000),
            (3, 2, "user", " " * 300_000),
        ],
    ]
    turns = frame(
        spark, [(*row, 0, 0) for row in rows], f"{TURNS_SCHEMA}, number int, system int"
    )
    windows = format_windows(turns, count_tokens)
    assert_round_trips(windows, rows)
    assert collect_sorted_rows(
        windows.where("over_budget"), "conv_id", "first_turn"
    ) == [(3, 1), (3, 2)]


def test_learn_end_includes_eos_token_in_loss_span(spark, count_tokens):
    turns = frame(spark, [(1, 0, "assistant", "ok")], TURNS_SCHEMA)
    window = format_windows(turns, count_tokens, learn_end=True).first()
    assert [window.text[start:stop] for start, stop in window.loss_spans] == ["ok</s>"]


def test_empty_input_returns_no_rows(spark, count_tokens):
    assert (
        collect_sorted_rows(
            compute_conversation_digests(
                format_windows(frame(spark, [], TURNS_SCHEMA), count_tokens)
            )
        )
        == []
    )
