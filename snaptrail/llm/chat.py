"""Render conversations as training text from a declarative template, using only SQL expressions.

A finite-state machine over the roles validates the turn order, and each turn is emitted as
segments with a loss flag. `render_conversations` returns one row per conversation. `segment_turns`
returns one row per turn and suits conversations too long for a single row: it splits them into
chunks (the `stretch` column), computes each chunk's state transition for every possible entry
state, and composes those transitions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    floor,
    get,
    isnull,
    lit,
    map_from_arrays,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from snaptrail.llm.columns import let

STRETCH_TURNS = 1_024
START_STATE = "start"
# Absorbing state entered on an invalid transition.
REJECTED_STATE = "rejected"


@dataclass(frozen=True)
class Role:
    """The markers around a role's text, and which of its segments count toward the training loss."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how conversations are rendered and which role sequences are valid.

    `transitions` maps a state and a role to the next state, starting from `START_STATE`. A
    conversation is complete if it ends in one of the `final_states`. A role that is not in `roles`
    is excluded from the loss, and rendered with its name between the first two `other_markers` and
    its text before the third.

    In text, `&` is escaped as `&amp;` and the n-th marker as `&n;` to prevent turn injection.
    """

    prefix: str
    roles: Mapping[str, Role]
    other_markers: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str]

    def __post_init__(self):
        if len(self.markers) != 1 + len(self.openings) + len(set(self._closings())):
            raise ValueError(
                "The prefix and each opening marker must be used for nothing else"
            )
        if any(
            re.search("[&;]", marker) or marker.isalnum() for marker in self.markers
        ):
            raise ValueError("Markers must not be alphanumeric, nor contain & or ;")
        has_nested_markers = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        if has_nested_markers or any(
            second.startswith(first[offset:])
            for first, second in product(self.markers, repeat=2)
            for offset in range(1, len(first))
        ):
            raise ValueError(
                "Markers must not be empty, nor contain or overlap each other"
            )

    @property
    def openings(self) -> list[str]:
        return [*(role.opening for role in self.roles.values()), self.other_markers[0]]

    @property
    def markers(self) -> list[str]:
        return list(dict.fromkeys([self.prefix, *self.openings, *self._closings()]))

    @property
    def states(self) -> list[str]:
        target_states = [
            state
            for role_to_state in self.transitions.values()
            for state in role_to_state.values()
        ]
        return list(
            dict.fromkeys(
                [START_STATE, REJECTED_STATE, *self.transitions, *target_states]
            )
        )

    def escape(self, text: Column) -> Column:
        return _replace_all(text, self._escapes())

    def unescape(self, text: Column) -> Column:
        return _replace_all(
            text, [(escaped, raw) for raw, escaped in reversed(self._escapes())]
        )

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state, given the current `state` and the turn's `role`."""
        cases = [
            when((state == from_state) & (role == name), to_state)
            for from_state, role_to_state in self.transitions.items()
            for name, to_state in role_to_state.items()
        ]
        return coalesce(*cases, lit(REJECTED_STATE))

    def _closings(self) -> list[str]:
        return [
            *(role.closing for role in self.roles.values()),
            *self.other_markers[1:],
        ]

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&amp;"),
            *((marker, f"&{n};") for n, marker in enumerate(self.markers)),
        ]


INSTRUCT_TEMPLATE = ChatTemplate(
    prefix="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", loss_on_text=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    other_markers=("[ROLE]", "[SAYS]", "[/ROLE]"),
    transitions={
        START_STATE: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=frozenset({"answered"}),
)


def segment_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Render each row of `conv_id`, `turn`, `role` and `text` as `segments` of `text` and `loss`.

    The result also has `conv_id`, the turn's zero-based `position`, an `in_order` flag from the
    state machine, and the conversation's `final_state`. Out-of-order turns are flagged, not dropped.

    Rows are ordered by `turn`, nulls last, with ties broken by role and text; duplicate rows are
    separate turns. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    turn = _turn_struct()
    chunk_index = floor(col("turn") / STRETCH_TURNS).alias("number")
    turns_by_chunk = turns.groupBy(
        struct("conv_id").alias("conv"),
        struct(isnull("turn").alias("last"), chunk_index).alias("stretch"),
    )
    roles = sort_array(collect_list(turn.dropFields("text")))["role"]
    entry_states_df = _compute_entry_states(
        turns_by_chunk.agg(roles.alias("roles")), template
    )
    accepted_count = _run_state_machine(col("turns.role"), col("state"), template)[
        "turns"
    ]
    return (
        turns_by_chunk.agg(sort_array(collect_list(turn)).alias("turns"))
        .join(entry_states_df, ["conv", "stretch"])
        .withColumn("accepted", accepted_count)
        .selectExpr("*", "posexplode(turns) AS (index, turn)")
        .withColumn("position", col("before") + col("index"))
        .select(
            "conv.conv_id",
            "position",
            expr("index < accepted").alias("in_order"),
            "final_state",
            _build_segments(col("turn"), col("position") == 0, template).alias(
                "segments"
            ),
        )
    )


def render_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Render turns as in `segment_turns`, aggregated into one training example per `conv_id`.

    Each row has its `segments`, their concatenation as `text`, the position of the first
    out-of-order turn as `first_violation` (null if none), and `valid` and `complete` flags.
    """
    segments = transform(
        "turns", lambda turn, index: _build_segments(turn, index == 0, template)
    )
    return (
        turns.groupBy("conv_id")
        .agg(sort_array(collect_list(_turn_struct())).alias("turns"))
        .withColumn(
            "run", _run_state_machine(col("turns.role"), lit(START_STATE), template)
        )
        .withColumn("segments", flatten(segments))
        .select(
            "conv_id",
            "segments",
            array_join("segments.text", "").alias("text"),
            when(col("run.state") == REJECTED_STATE, col("run.turns")).alias(
                "first_violation"
            ),
            (col("run.state") != REJECTED_STATE).alias("valid"),
            col("run.state").isin(*template.final_states).alias("complete"),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse a rendered conversation into the `role` and `text` of each turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        role_cases = [
            when(rendered_turn.startswith(r.opening), name)
            for name, r in template.roles.items()
        ]
        return let(
            split(rendered_turn, _build_marker_pattern(template.markers)),
            lambda parts: struct(
                coalesce(*role_cases, template.unescape(get(parts, 1))).alias("role"),
                template.unescape(get(parts, size(parts) - 2)).alias("text"),
            ),
        )

    rendered_turns = split(text, f"(?={_build_marker_pattern(template.openings)})")
    return transform(F.filter(rendered_turns, lambda _, index: index > 0), parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Return the concatenated, unescaped text of the segments that count toward the loss."""
    return template.unescape(
        array_join(F.filter(segments, lambda s: s["loss"])["text"], "")
    )


def _turn_struct() -> Column:
    """Return the row as a struct that sorts in conversation order."""
    string_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return struct(isnull("turn").alias("last"), "turn", *string_cols)


def _run_state_machine(roles: Column, state: Column, template: ChatTemplate) -> Column:
    """Return the `state` after consuming `roles`, and the number of accepted `turns`."""

    def advance(acc: Column, role: Column) -> Column:
        return let(
            template.step(acc["state"], role),
            lambda next_state: _state_struct(
                next_state, acc["turns"] + (next_state != REJECTED_STATE).cast("bigint")
            ),
        )

    return aggregate(roles, _state_struct(state, lit(0)), advance)


def _compute_entry_states(chunks_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each chunk's entry `state`, the number of turns `before` it and the `final_state`."""
    states = lit(template.states)
    exit_states = transform(
        states, lambda state: aggregate("roles", state, template.step)
    )
    transition = struct(
        "stretch", size("roles").alias("turns"), exit_states.alias("exits")
    )

    def apply_transition(acc: Column, transition: Column) -> Column:
        previous = element_at(acc, -1)
        state = map_from_arrays(states, transition["exits"])[previous["state"]]
        return array_append(
            acc, _state_struct(state, previous["turns"] + transition["turns"])
        )

    return (
        chunks_df.groupBy("conv")
        .agg(sort_array(collect_list(transition)).alias("effects"))
        .withColumn(
            "runs",
            aggregate(
                "effects",
                array(_state_struct(lit(START_STATE), lit(0))),
                apply_transition,
            ),
        )
        .withColumn("final_state", element_at("runs", -1)["state"])
        .selectExpr(
            "conv",
            "final_state",
            "inline(transform(effects, (e, n) -> (e.stretch, runs[n].state, runs[n].turns)))"
            " AS (stretch, state, before)",
        )
    )


def _state_struct(state: Column, turn_count: Column) -> Column:
    return struct(state, turn_count).cast("STRUCT<state: STRING, turns: BIGINT>")


def _build_segments(turn: Column, is_first: Column, template: ChatTemplate) -> Column:
    def render_turn(opening: Column, role: Role) -> Column:
        opening = concat(when(is_first, template.prefix).otherwise(""), opening)
        texts = [opening, template.escape(turn["text"]), lit(role.closing)]
        loss_mask = [False, role.loss_on_text, role.loss_on_closing]
        return array(
            [
                struct(t.alias("text"), lit(loss).alias("loss"))
                for t, loss in zip(texts, loss_mask)
            ]
        )

    opening, separator, closing = template.other_markers
    fallback_opening = concat(
        lit(opening), template.escape(turn["role"]), lit(separator)
    )
    role_cases = [
        when(turn["role"] == name, render_turn(lit(role.opening), role))
        for name, role in template.roles.items()
    ]
    return coalesce(*role_cases, render_turn(fallback_opening, Role(opening, closing)))


def _build_marker_pattern(markers: list[str]) -> str:
    return "|".join(map(re.escape, markers))


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)
