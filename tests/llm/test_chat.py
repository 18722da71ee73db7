"""Tests for chat event replay and conversation rendering. All turns are synthetic."""

import hashlib
import random

from tests.llm.corpus import EDGE_CASE_TEXTS, sample_dir, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm.chat import (
    ChatTemplate,
    turns_to_events,
    replay_events,
    render_conversations,
)
from tillroll.llm.chat_audit import audit_conversations
from tillroll.llm.queries import formatted_conversations
from tillroll.runtime import create_small_dataframe

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)


def make_messages_df(spark, turns):
    turns_df = create_small_dataframe(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    return replay_events(turns_to_events(with_conflicting_columns(turns_df)))


def test_replay_handles_out_of_order_deltas_edits_regenerations_and_duplicates(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "Pardon?"),
        (1, 2, 4, "message", "user", "never mind"),
        (1, 0, 5, "edit", None, "Hello"),
        (1, 2, 6, "delete", None, None),
        (1, 1, 7, "regenerate", None, None),
        (1, 1, 8, "delta", None, "Hi "),
        (1, 1, 8, "delta", None, "Hi "),
        (1, 1, 9, "typing", None, "..."),
        (1, 1, 10, "delta", None, "there"),
        (None, None, 1, "delta", None, "orphan"),
        (None, None, None, "delta", "tool", "ed"),
    ]
    random.Random(0).shuffle(events)

    messages = replay_events(
        with_conflicting_columns(create_small_dataframe(spark, events, EVENTS_SCHEMA))
    ).select("conv_id", "turn", "role", "text")

    expected = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi there"),
        (None, None, "tool", "orphaned"),
    ]
    assert_same_rows(messages, expected)


def test_renders_custom_template_with_loss_mask(spark):
    messages = make_messages_df(
        spark, [(1, 0, "user", "é🙂[INST]"), (1, 1, "assistant", "a\\b</s>")]
    )
    template = ChatTemplate("<s>", "::", "</s>", ("[INST]",))

    ((_, _, text, (span,)),) = collect_rows(
        render_conversations(messages, template, learn_end=True)
    )

    assert text == r"<s>user::é🙂[\INST]</s><s>assistant::a\\b<\/s></s>"
    assert text[span["start"] : span["end"]] == r"a\\b<\/s></s>"


def test_long_conversation_with_adversarial_and_edge_case_turns_round_trips(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [*template.controls, "\\", "<", "|", "<|im_", "end|>", "\n", "$0", "a"]
    texts = [
        *("".join(rng.choices(fragments, k=6)) for _ in range(700)),
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
    ]
    roles = rng.choices(["user", "assistant", None, "<|im_sep|>"], k=len(texts))
    turns = [
        (7, turn, role, text)
        for turn, (role, text) in enumerate(zip(roles, texts), -300)
    ]
    turns += [
        (7, None, "assistant", "tie a"),
        (7, None, "assistant", "tie b"),
        (7, None, "assistant", "tie b"),
    ]

    sections = render_conversations(make_messages_df(spark, turns[::-1]))

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
    assistant_text = "".join(
        text or "" for _, _, role, text in turns if role == "assistant"
    )
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    formatted = [row[2] for row in collect_rows(sections)]
    assert len(formatted) > 2
    assert not any(token in text for token in template.reserved for text in formatted)
    expected = (
        7,
        len(turns),
        transcript_digest,
        len(assistant_text),
        assistant_digest,
        sum(map(len, formatted)),
    )
    assert_same_rows(audit_conversations(sections), [expected])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            audit_conversations(render_conversations(make_messages_df(spark, [])))
        )
        == []
    )


def test_replay_and_rendering_use_one_shuffle_and_no_python_udfs(spark, capsys):
    formatted_conversations(spark, sample_dir()).explain()

    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
