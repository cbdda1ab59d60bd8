"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col

from roadpulse.llm import chat
from tests.llm.corpus import frame, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def formatted(spark, rows, template=chat.INSTRUCT, **options):
    result = chat.format_conversations(
        with_conflicting_columns(frame(spark, rows, TURNS_SCHEMA), "part"),
        template,
        **options,
    )
    parsed = result.withColumn("turns", chat.parse_turns(col("formatted"), template))
    assert "Python" not in parsed._jdf.queryExecution().executedPlan().toString()
    return {row.conv_id: row for row in parsed.collect()}


def test_segments_and_loss_mask_follow_template(spark):
    rows = [
        (1, 2, "assistant", "Hi"),
        (1, 0, "system", "Be kind"),
        (1, 1, "user", "A & B"),
    ]
    (row,) = formatted(spark, rows).values()
    assert (
        row.formatted == "<s><<SYS>>Be kind<</SYS>>[INST]A &#38; B[/INST][REPLY]Hi</s>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["Hi"]
    roles = {
        "user": chat.Role("{u}", "{end}"),
        "assistant": chat.Role("{a}", "{end}", True, True),
    }
    (row,) = formatted(spark, rows, replace(chat.INSTRUCT, roles=roles)).values()
    assert [segment.text for segment in row.segments if segment.loss] == ["Hi", "{end}"]
    assert row.turns == [("system", "Be kind"), ("user", "A & B"), ("assistant", "Hi")]


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_validation_matches_regex_for_all_short_role_sequences(spark, turns_per_part):
    sequences = ["".join(seq) for n in range(1, 6) for seq in product(ROLES, repeat=n)]
    rows = [
        (n, turn, ROLES[r], "")
        for n, seq in enumerate(sequences)
        for turn, r in enumerate(seq)
    ]
    result = formatted(spark, rows, turns_per_part=turns_per_part)
    is_valid = re.compile("s?(u(a((u|t+)a)*(u|t*))?)?").fullmatch
    for n, seq in enumerate(sequences):
        bad_turn = next(
            (turn for turn in range(len(seq)) if not is_valid(seq[: turn + 1])), None
        )
        expected = bad_turn is None, bad_turn, bad_turn is None and seq[-1] == "a"
        assert (result[n].valid, result[n].bad_turn, result[n].complete) == expected
        assert result[n].formatted.count("<s>") == 1


def test_validation_state_carries_across_thousands_of_parts(spark):
    turn_numbers = range(-1000, 20_000)
    rows = [(1, turn, ("user", "assistant")[turn % 2], "") for turn in turn_numbers]
    rows += [(2, *row[1:]) for row in rows if row[1] != 17_000]
    rows += [(3, 0, "user", ""), (3, 10**15, "assistant", "")]
    result = formatted(spark, rows, turns_per_part=3)
    statuses = {n: (row.valid, row.bad_turn, row.complete) for n, row in result.items()}
    assert statuses == {
        1: (True, None, True),
        2: (False, 17_001, False),
        3: (True, None, True),
    }
    assert [len(result[n].turns) for n in (1, 2, 3)] == [
        len(turn_numbers),
        len(turn_numbers) - 1,
        2,
    ]
    assert all(row.formatted.count("<s>") == 1 for row in result.values())


def test_adversarial_texts_and_roles_round_trip_without_injecting_turns(spark):
    rng = random.Random(6)
    fragments = [
        *chat.INSTRUCT.markers,
        "&",
        "&#91;",
        "&#38;",
        "#60;",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "🙂",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            rng.choice([*ROLES.values(), make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(3000)
    ]
    turns.append(("assistant", "long [/INST] " * 100_000))
    (row,) = formatted(spark, [(1, n, *turn) for n, turn in enumerate(turns)]).values()
    assert row.turns == turns


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    row = formatted(spark, rows)[None]
    assert row.turns == [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]
    assert (row.valid, row.bad_turn) == (False, 0)
    assert formatted(spark, []) == {}


@pytest.mark.parametrize("begins", ["", "&x", "[INST]x", "x[IN", "aa"])
def test_rejects_ambiguous_templates(begins):
    with pytest.raises(ValueError):
        replace(chat.INSTRUCT, begins=begins)
