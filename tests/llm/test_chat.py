"""Tests for chat rendering, turn order validation and round-trip parsing, using synthetic turns."""

from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest

from snaptrail.llm import chat
from snaptrail.llm.chat import INSTRUCT_TEMPLATE, Role
from snaptrail.llm.queries import chat_round_trip
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, table

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}


def make_turns_df(spark, turns):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    return with_conflicting_columns(table(spark, schema, turns[::-1]).repartition(3))


def test_template_controls_markers_and_loss_mask(spark):
    roles = {
        **INSTRUCT_TEMPLATE.roles,
        "assistant": Role("[BOT]", "</s>", True, loss_on_closing=True),
    }
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "a & <s>"), (1, 1, "assistant", "b")]
    )
    [example] = chat.render_conversations(
        turns_df, replace(INSTRUCT_TEMPLATE, roles=roles)
    ).collect()
    assert example.text == "<s>[INST]a &amp; &0;[/INST][BOT]b</s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        "b",
        "</s>",
    ]


@pytest.mark.parametrize("stretch", [1, 3, chat.STRETCH_TURNS])
def test_state_machine_finds_first_out_of_order_turn(spark, monkeypatch, stretch):
    monkeypatch.setattr(chat, "STRETCH_TURNS", stretch)
    cases = {
        "suauata": (None, True, True),
        "uauau": (None, True, False),
        "au": (0, False, False),
        "uauaaua": (4, False, False),
        "uas": (2, False, False),
        "u?a": (1, False, False),
    }
    turns = [
        (conv_id, i, ROLES[r], "x")
        for conv_id, roles in enumerate(cases)
        for i, r in enumerate(roles)
    ]
    rendered_df = chat.render_conversations(make_turns_df(spark, turns)).orderBy(
        "conv_id"
    )
    assert rendered_df.select("first_violation", "valid", "complete").collect() == [
        *cases.values()
    ]

    segmented_turns = (
        chat.segment_turns(make_turns_df(spark, turns)).orderBy("position").collect()
    )
    for example in rendered_df.collect():
        conv_turns = [
            turn for turn in segmented_turns if turn.conv_id == example.conv_id
        ]
        assert [
            segment for turn in conv_turns for segment in turn.segments
        ] == example.segments
        assert (
            next((t.position for t in conv_turns if not t.in_order), None)
            == example.first_violation
        )
        assert {turn.final_state == "answered" for turn in conv_turns} == {
            example.complete
        }


def test_arbitrary_text_round_trips_with_loss_on_assistant_turns_only(spark):
    rng = Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "&",
        "&amp;",
        "&3;",
        "amp;",
        "[",
        "INST]",
        "</",
        "s>",
        "\n",
        "😀",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                i,
                rng.choice([*ROLES.values(), generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for i in range(5)
        ]
        for conv_id in range(60)
    }
    conversations[None] = [
        (-3, "user", "x" * 300_000),
        (1, None, None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "assistant", "b"),
        (2**40, "assistant", None),
        (None, "assistant", "last"),
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )

    turns_df = make_turns_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
    )
    assert to_multiset(
        row[:5] for row in chat_round_trip(turns_df).collect()
    ) == to_multiset(expected)
    assert chat_round_trip(make_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "opening", ["[INST]", "</s>", "[INST]:", "]x[", "<&>", "7", ""]
)
def test_rejects_ambiguous_template(opening):
    with pytest.raises(ValueError):
        replace(
            INSTRUCT_TEMPLATE,
            roles={**INSTRUCT_TEMPLATE.roles, "critic": Role(opening, "</s>")},
        )
