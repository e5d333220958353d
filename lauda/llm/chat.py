"""Format conversations for fine-tuning using only DataFrame operations.

A template defines the turn delimiters, the roles included in the training loss, and a finite-state
machine of allowed role sequences. Long conversations are split into parts. Each part computes its
end state for every possible start state, so validation collects only these small transition tables
in a single task, never the text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import integer_divide
from lauda.llm.columns import ColumnOrName, column, null_to_empty, select_as

START, REJECTED = "start", "rejected"

# An optional system turn, followed by alternating user and assistant turns.
ALTERNATING_TRANSITIONS = {
    START: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``divider``, text, ``closing`` and a line feed.

    In roles and texts, the ``escape`` character, the three markers and the ``reserved`` strings
    are each replaced by ``escape`` plus a digit. This prevents text from injecting a turn and
    keeps the encoding reversible. ``transitions`` maps a state and a role to the next state.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    escape: str = "\\"
    reserved: tuple[str, ...] = ()
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        markers = (self.opening, self.divider, self.closing)
        controls = self._controls[1:]
        if len(self.escape) != 1 or self.escape.isdigit() or len(controls) > 9:
            raise ValueError(
                "A template needs one escape character and at most 9 control strings."
            )
        forbidden_chars = set(f"0123456789\n{self.escape}")
        if any(not control or forbidden_chars & set(control) for control in controls):
            raise ValueError(
                "A control string must be text without digit, line feed or escape."
            )
        has_nested = any(inner in outer for inner, outer in permutations(controls, 2))
        if has_nested or any(
            _can_overlap(left, right) for left, right in product(markers, markers)
        ):
            raise ValueError("Control strings must not contain or overlap each other.")

    def escaped(self, text: Column) -> Column:
        for index, control in enumerate(self._controls):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{index}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for index, control in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{self.escape}{index}"), F.lit(control))
        return text

    def segments(self, turn: Column) -> Column:
        """Render a turn as an array of segments, each with its ``text`` and ``loss`` mask flag."""
        is_trained = turn.role.isin(*self.trained_roles)
        segment_specs = [
            (
                F.concat(
                    F.lit(self.opening), self.escaped(turn.role), F.lit(self.divider)
                ),
                False,
            ),
            (self.escaped(turn.text), is_trained),
            (self.closing, is_trained & self.train_on_closing),
            ("\n", False),
        ]
        return F.array(
            *(
                F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))
                for text, loss in segment_specs
            )
        )

    def parse(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into turns, each with its original ``role`` and ``text``."""

        def parse_turn(chunk: Column) -> Column:
            body = F.substring_index(chunk, self.opening, -1)
            role, text = (
                F.substring_index(body, self.divider, side) for side in (1, -1)
            )
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        chunks = F.split(formatted, re.escape(self.closing))
        return F.transform(
            F.filter(chunks, lambda chunk: chunk.contains(self.opening)), parse_turn
        )

    def trained_text(self, segments: ColumnOrName) -> Column:
        """Concatenate and unescape the text of all segments included in the loss."""
        trained_segments = F.filter(segments, lambda segment: segment.loss)
        return self.unescaped(F.array_join(trained_segments.text, ""))

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.escape, self.opening, self.divider, self.closing, *self.reserved)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    *,
    part_turns: int = 1024,
    conv_id: ColumnOrName = "conv_id",
    turn: ColumnOrName = "turn",
    role: ColumnOrName = "role",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Format and validate conversations given as one row per turn.

    Returns one row per ``conv_id`` and ``part`` (the turn number divided by ``part_turns``), so a
    typical conversation is a single row. Each row has the ``segments`` with their loss flags and
    their concatenated ``text``. It also has conversation-level columns: the number of ``parts``,
    the final ``state``, whether the role sequence is ``valid``, and whether it is also
    ``complete``. Invalid conversations are still formatted, so the caller can keep or drop them.

    A null text or role is treated as empty, and an empty or unknown role matches no transition.
    Null turn numbers sort last, in a null part. Ties are broken by role and text, and duplicate
    rows are separate turns. Rows with a null id form one conversation. Texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    template = template or ChatTemplate()
    turn_number = column(turn).cast("long")
    part_key = F.struct(
        column(conv_id).alias("conv_id"),
        integer_divide(turn_number, part_turns).alias("part"),
    )
    keyed_df = select_as(
        turns,
        key=part_key,
        turn=turn_number,
        role=null_to_empty(role),
        text=null_to_empty(text),
    )

    parts_df = _collect_sorted_turns(keyed_df, "turn", "role", "text").join(
        _compute_final_states(keyed_df, template), "key"
    )
    return parts_df.withColumn(
        "segments", F.flatten(F.transform("turns", template.segments))
    ).select(
        "key.*",
        "parts",
        "segments",
        F.array_join("segments.text", "").alias("text"),
        "state",
        (F.col("state") != REJECTED).alias("valid"),
        F.col("state").isin(*template.final_states).alias("complete"),
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Reconstruct conversations from their formatted parts alone, to audit the training data.

    Returns one row per ``conv_id`` with ``turns``, ``trained_text``, ``formatted_chars`` and
    ``valid``. Unlike formatting, this requires each conversation to fit in one row.
    """
    template = template or ChatTemplate()
    parsed_part = F.struct(
        F.isnull("part").alias("unnumbered"),
        "part",
        template.parse("text").alias("turns"),
        template.trained_text("segments").alias("trained_text"),
    )
    text_length = F.length("text").cast("long")
    # Handle single-part conversations separately so that only the rare multi-part ones shuffle.
    single_part_df = formatted_df.filter(F.col("parts") == 1).select(
        "conv_id",
        F.array(parsed_part).alias("parts"),
        text_length.alias("formatted_chars"),
        "valid",
    )
    multi_part_df = (
        formatted_df.filter(F.col("parts") > 1)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(parsed_part)),
            F.sum(text_length),
            F.bool_and("valid"),
        )
    )
    return single_part_df.union(multi_part_df).select(
        "conv_id",
        F.flatten("parts.turns").alias("turns"),
        F.array_join("parts.trained_text", "").alias("trained_text"),
        "formatted_chars",
        "valid",
    )


def _collect_sorted_turns(df: DataFrame, *fields: str) -> DataFrame:
    return df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
    )


def _compute_final_states(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's ``key`` with the final ``state`` of its whole conversation."""

    def apply_turn(state: Column, turn: Column) -> Column:
        next_state = F.lit(REJECTED)
        for source_state, role_transitions in template.transitions.items():
            for role, target_state in role_transitions.items():
                is_match = (state == source_state) & (turn.role == role)
                next_state = F.when(is_match, target_state).otherwise(next_state)
        return next_state

    def apply_part(state: Column, part: Column) -> Column:
        transition_map = F.map_from_arrays(start_states, part.ends)
        return F.coalesce(F.try_element_at(transition_map, state), F.lit(REJECTED))

    start_states = F.lit(list(template.transitions))
    end_states = F.transform(
        start_states, lambda start_state: F.aggregate("turns", start_state, apply_turn)
    )
    part_summary = F.struct(F.isnull("key.part").alias("unnumbered"), "key", "ends")
    return (
        _collect_sorted_turns(df, "turn", "role")
        .select("key", end_states.alias("ends"))
        .groupBy("key.conv_id")
        .agg(F.sort_array(F.collect_list(part_summary)).alias("parts"))
        .withColumn("state", F.aggregate("parts", F.lit(START), apply_part))
        .select(
            F.explode("parts.key").alias("key"), F.size("parts").alias("parts"), "state"
        )
    )


def _can_overlap(left: str, right: str) -> bool:
    """Return whether a proper suffix of ``left`` is a prefix of ``right``."""
    return any(right.startswith(left[start:]) for start in range(1, len(left)))
