import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm import queries
from haulwatch.llm.chat import format_conversations, locate_turns
from haulwatch.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    escape,
    parse,
    render,
    unescape,
)
from haulwatch.session import create_local_frame
from tests.llm.builders import collect_sorted_rows, with_clashing_columns

# All turns in this module are synthetic test data.
CONVERSATION = [
    Turn("user", "a"),
    Turn("assistant", "<think>hm</think>user: a"),
    Turn("user", ""),
    Turn("assistant", "<think>so</think>b"),
]
adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\ \n[]<>/ab🙂", "INST", "s"])
).map("".join)
adversarial_turns = st.builds(
    Turn,
    st.sampled_from(["system", "user", "assistant"]) | adversarial_texts,
    adversarial_texts,
)


def make_turns_df(spark, rows):
    return with_clashing_columns(
        create_local_frame(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    expected = []
    for conv_id, turn_rows in conversations.items():
        turns = [Turn(*row[1:]) for row in sorted(turn_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(loss_text),
                loss_digest,
                len(render(turns)),
            )
        )
    return sorted(expected, key=repr)


@settings(deadline=None, max_examples=300)
@given(st.lists(adversarial_turns, min_size=1, max_size=5))
def test_adversarial_text_cannot_inject_turns_or_shift_spans(turns):
    formatted, spans, rewrites_history = locate_turns(render, turns)
    assert parse(formatted) == turns and not rewrites_history
    for turn, span in zip(turns, spans):
        assert not any(control in escape(turn.text) for control in CONTROL_STRINGS)
        assert unescape(formatted[span.text_start : span.text_end]) == turn.text
        assert parse(formatted[span.start : span.end]) == [turn]


def test_detects_history_rewrite_and_locates_spans_when_template_strips_reasoning():
    def render_without_prior_reasoning(turns):
        texts = [turn.text.split("</think>")[-1] for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(f"{turn.role}: {text}\n" for turn, text in zip(turns, texts))

    formatted, spans, rewrites_history = locate_turns(
        render_without_prior_reasoning, CONVERSATION
    )
    assert rewrites_history
    assert [formatted[span.text_start : span.text_end] for span in spans] == [
        "a",
        "user: a",
        "",
        "<think>so</think>b",
    ]
    assert "".join(formatted[span.start : span.end] for span in spans) == formatted


def test_turns_dropped_by_template_have_empty_spans():
    rendering = locate_turns(lambda turns: f"last: {turns[-1].text}.", CONVERSATION)
    assert rendering.rewrites_history and [
        span.text_end - span.text_start for span in rendering.spans
    ] == [0, 0, 0, 18]


@pytest.mark.parametrize("numbered", [False, True])
def test_splits_long_conversation_and_marks_continuations_only_if_template_allows(
    spark, numbered
):
    def template(turns):
        return "BEGIN" + "".join(
            f"|{i if numbered else ''}{turn.role}:{turn.text}"
            for i, turn in enumerate(turns)
        )

    turns = [Turn(("user", "assistant")[i % 2], f"t{i}") for i in range(20)]
    turns_df = make_turns_df(
        spark, [(1, i * 10, *turn) for i, turn in enumerate(turns)]
    )
    parts = (
        format_conversations(turns_df, template, part_turns=8).orderBy("part").collect()
    )
    assert [(part.part, part.parts, part.continues) for part in parts] == [
        (0, 3, False),
        (1, 3, not numbered),
        (2, 3, not numbered),
    ]
    expected_text = (
        "".join(template(turns[start : start + 8]) for start in (0, 8, 16))
        if numbered
        else template(turns)
    )
    assert "".join(part.formatted for part in parts) == expected_text
    loss_texts = [
        part.formatted[span.text_start : span.text_end]
        for part in parts
        for span in part.spans
        if span.in_loss
    ]
    assert loss_texts == [turn.text for turn in turns[1::2]]


def test_round_trips_edge_case_rows_and_skewed_conversation_with_tied_turns(
    spark, without_broadcasts
):
    rows = [
        *((7, i % 3, ("user", "assistant")[i % 2], f"t{i % 50}") for i in range(900)),
        *((None, i, "assistant", "</s>") for i in range(70)),
        (1, None, None, None),
        (1, 0, "assistant", None),
        (1, 0, "tool", "[/ROLE] \\"),
        (2, 5, "assistant", "é " * 500_000),
        *[(3, 1, "assistant", "again")] * 2,
    ]
    assert collect_sorted_rows(
        queries.conversation_digests(make_turns_df(spark, rows))
    ) == compute_expected_digests(rows)
    assert queries.conversation_digests(make_turns_df(spark, [])).isEmpty()


def test_round_trips_sample_conversations(corpus):
    turns_df = corpus.table("conversations")
    assert collect_sorted_rows(
        queries.conversation_digests(turns_df)
    ) == compute_expected_digests(turns_df.collect())
