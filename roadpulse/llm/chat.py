"""Format conversations as training text with a loss mask, entirely in the JVM.

A template defines each role's markers and a finite-state machine over roles. Conversations are
split into *parts* of consecutive turns. Each part maps every entry state to an exit state, and only
these small transition tables are combined, so a very long conversation can span many tasks.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    lag,
    lead,
    length,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from roadpulse.llm.plumbing import literal_map

START, INVALID = "start", "invalid"
_MAX_TURN = 2**63 - 1
# Parts whose numbers differ only in this many low bits form a section.
_SECTION_BITS = 8


@dataclass(frozen=True)
class Role:
    """A role's opening and closing markers, with loss flags for its text and closing marker."""

    opens: str
    closes: str
    loss: bool = False
    loss_on_close: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role markers and the state machine that validates turn order.

    ``transitions[state][role]`` is the next state; undefined transitions lead to the terminal
    ``invalid`` state. An undeclared role's name is written between the first two ``other`` markers.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]
    begins: str = "<s>"
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self):
        if len({self.other[0], *(role.opens for role in self.roles.values())}) <= len(
            self.roles
        ):
            raise ValueError("every role needs an opening marker of its own")
        for a, b in product(self.markers, repeat=2):
            if not a or re.search(r"^[#\d]|[&;]", a):
                raise ValueError(f"the marker {a!r} could be mistaken for an escape")
            if a != b and a in b or any(b.startswith(a[i:]) for i in range(1, len(a))):
                raise ValueError(f"the markers {a!r} and {b!r} overlap")

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opens, role.closes)
        )
        return sorted({self.begins, *self.other, *role_markers})


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[REPLY]", "</s>", loss=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    accepting=("answered",),
)


def format_parts(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, turns_per_part: int = 1024
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with its ``segments`` and exit ``state``.

    Each segment holds a ``text`` and a ``loss`` flag. Invalid conversations are still formatted;
    ``bad_turn`` gives the number of the first invalid turn, in the part that contains it.
    ``is_whole`` is true when the conversation has only one part.

    Rows are ordered by ``turn``, nulls last, then by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as an empty string, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn_order = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    # Wrap the join key in a struct for a null-safe join that reuses the parts' partitioning.
    normalized_turns = turns.select(
        struct("conv_id").alias("conversation"),
        floor(turn_order / turns_per_part).alias("part"),
        turn_order.alias("place"),
        *(coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")),
    )

    def group_by_part(*fields: str) -> DataFrame:
        sorted_turns = sort_array(collect_list(struct("place", *fields)))
        return normalized_turns.groupBy("conversation", "part").agg(
            sorted_turns.alias("turns")
        )

    entry_states = _compute_entry_states(template, group_by_part("role"))
    turn_segments = flatten(
        transform("turns", lambda turn: _build_turn_segments(template, turn))
    )
    bos_prefix = F.slice(
        array(_build_segment(template.begins)), 1, col("is_first").cast("int")
    )
    parts = group_by_part("role", "text").join(entry_states, ["conversation", "part"])
    return parts.withColumn("run", _run_state_machine(template, col("entry"))).select(
        "conversation.conv_id",
        "part",
        "is_whole",
        concat(bos_prefix, turn_segments).alias("segments"),
        "run.*",
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, turns_per_part: int = 1024
) -> DataFrame:
    """Merge the output of ``format_parts`` into one row per conversation; each must fit in a row.

    Returns ``conv_id``, the ``formatted`` text, its ``segments``, whether the turn order is
    ``valid``, the first ``bad_turn`` if not, and ``complete`` (ends in an accepting state).
    """
    parts = format_parts(turns, template, turns_per_part)
    sorted_parts = sort_array(collect_list(struct("part", "segments")))
    merged_parts = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            flatten(sorted_parts["segments"]).alias("segments"),
            max_by("state", "part").alias("state"),
            F.min("bad_turn").alias("bad_turn"),
        )
    )
    state = col("state")
    return merged_parts.union(
        parts.filter("is_whole").select(*merged_parts.columns)
    ).select(
        "conv_id",
        array_join("segments.text", "").alias("formatted"),
        "segments",
        (state != INVALID).alias("valid"),
        "bad_turn",
        state.isin(*template.accepting).alias("complete"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text back into the ``role`` and original ``text`` of each turn."""
    open_marker, separator, close_marker = template.other
    marker_pairs = [(role.opens, role.closes) for role in template.roles.values()] + [
        (open_marker, close_marker)
    ]
    pattern = "(?s)" + "|".join(
        f"{re.escape(a)}.*?{re.escape(b)}" for a, b in marker_pairs
    )

    def parse_turn(raw_turn: Column) -> Column:
        def strip_markers(prefix: str, suffix: str) -> Column:
            return substring(
                raw_turn, len(prefix) + 1, length(raw_turn) - len(prefix) - len(suffix)
            )

        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), unescape(text, template).alias("text"))

        name, text = (
            substring_index(strip_markers(open_marker, close_marker), separator, side)
            for side in (1, -1)
        )
        parsed = build_turn(unescape(name, template), text)
        for name, role in template.roles.items():
            role_turn = build_turn(lit(name), strip_markers(role.opens, role.closes))
            parsed = when(raw_turn.startswith(role.opens), role_turn).otherwise(parsed)
        return parsed

    return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)


def escape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Escape ``&`` and the first character of each marker in ``text`` as ``&#<code>;``."""
    for reserved in ("&", *template.markers):
        text = replace(text, lit(reserved), lit(f"&#{ord(reserved[0])};{reserved[1:]}"))
    return text


def unescape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Restore the original text from the output of ``escape``."""
    for char in (*sorted({marker[0] for marker in template.markers}), "&"):
        text = replace(text, lit(f"&#{ord(char)};"), lit(char))
    return text


def _compute_entry_states(template: ChatTemplate, parts: DataFrame) -> DataFrame:
    """Compute each part's entry state and whether it is its conversation's first or only part.

    Transition tables are composed within each section first, so the task that scans a
    conversation only has to apply one table per section.
    """
    states = lit(sorted({START, *template.transitions}))

    def build_transitions(get_exit_state: Callable[[Column], Column]) -> Column:
        return map_from_arrays(states, transform(states, get_exit_state))

    def apply_transitions(tables: Column | str, state: Column) -> Column:
        return aggregate(
            tables, state, lambda acc, table: _lookup_or_invalid(table, acc)
        )

    step = struct(
        "part",
        build_transitions(
            lambda state: _run_state_machine(template, state)["state"]
        ).alias("moves"),
    )
    steps = array_sort(
        collect_list(step), lambda a, b: (a["part"] - b["part"]).cast("int")
    )
    section_window = Window.partitionBy("conversation").orderBy("section")
    preceding_window = section_window.rowsBetween(Window.unboundedPreceding, -1)
    sections = (
        parts.groupBy(
            "conversation", shiftright("part", _SECTION_BITS).alias("section")
        )
        .agg(steps.alias("steps"))
        .withColumn(
            "moves",
            build_transitions(lambda state: apply_transitions("steps.moves", state)),
        )
        .select(
            "conversation",
            "steps",
            apply_transitions(
                collect_list("moves").over(preceding_window), lit(START)
            ).alias("entry"),
            lag("section").over(section_window).isNull().alias("opens"),
            lead("section").over(section_window).isNull().alias("closes"),
        )
    )
    is_first = col("opens") & (col("n_before") == 0)
    return sections.select(
        "*", posexplode("steps.part").alias("n_before", "part")
    ).select(
        "conversation",
        "part",
        is_first.alias("is_first"),
        (is_first & col("closes") & (size("steps") == 1)).alias("is_whole"),
        apply_transitions(
            F.slice("steps.moves", 1, col("n_before")), col("entry")
        ).alias("entry"),
    )


def _run_state_machine(template: ChatTemplate, entry_state: Column) -> Column:
    """Run the state machine over the ``turns`` column, starting from ``entry_state``."""
    transitions = template.transitions.items()
    table = literal_map(
        {
            f"{src}\n{role}": dst
            for src, edges in transitions
            for role, dst in edges.items()
        }
    )

    def apply_turn(acc: Column, turn: Column) -> Column:
        next_state = _lookup_or_invalid(
            table, concat_ws("\n", acc["state"], turn["role"])
        )
        bad_turn = when(
            (next_state == INVALID) & (turn["place"] < _MAX_TURN), turn["place"]
        )
        updated = struct(next_state.alias("state"), bad_turn.alias("bad_turn"))
        return when(acc["state"] == INVALID, acc).otherwise(updated)

    initial = struct(
        entry_state.alias("state"), lit(None).cast("long").alias("bad_turn")
    )
    return aggregate("turns", initial, apply_turn)


def _lookup_or_invalid(table: Column, key: Column) -> Column:
    return coalesce(try_element_at(table, key), lit(INVALID))


def _build_turn_segments(template: ChatTemplate, turn: Column) -> Column:
    """Build the segments for a turn's opening marker, text and closing marker."""
    open_marker, separator, close_marker = map(lit, template.other)

    def get_role_field(field: str, default: Column) -> Column:
        by_role = literal_map(
            {name: getattr(role, field) for name, role in template.roles.items()}
        )
        return coalesce(try_element_at(by_role, turn["role"]), default)

    return array(
        _build_segment(
            get_role_field(
                "opens", concat(open_marker, escape(turn["role"], template), separator)
            )
        ),
        _build_segment(
            escape(turn["text"], template), get_role_field("loss", lit(False))
        ),
        _build_segment(
            get_role_field("closes", close_marker),
            get_role_field("loss_on_close", lit(False)),
        ),
    )


def _build_segment(text: Column | str, loss: Column | bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))
