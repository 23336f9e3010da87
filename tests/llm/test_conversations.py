"""Test parallel conversation repair against a sequential reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm import dialogues
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.conversations import (
    DEFAULT_COSTS,
    propagate_chunk_outcomes,
    repair_conversations,
    summarize_repairs,
)
from tillhouse.llm.staging import staged
from tillhouse.llm.turn_grammar import EditCosts, Trellis


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def expected_reports(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_conv[conv_id].append(turn)
    return {
        conv_id: dialogues.reference_report(turns)
        for conv_id, turns in turns_by_conv.items()
    }


def collect_reports(repairs_df):
    turns_by_conv = defaultdict(tuple)
    for chunk in sorted(repairs_df.collect(), key=lambda row: row.chunk):
        turns_by_conv[chunk.conv_id] += tuple(
            (turn.role, turn.text) for turn in chunk.repaired
        )
    return {
        conv_id: (*summary, turns_by_conv[conv_id])
        for conv_id, *summary in summarize_repairs(repairs_df).collect()
    }


def test_repairs_match_hand_computed_examples(spark):
    cases = {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")],
        2: [("user", "One?"), ("user", "Two.")],
        3: [("assistant", "Unasked.")],
        4: [("system", "Alone.")],
        5: [("user", "Cut o")],
        6: [
            ("user", "Same."),
            ("user", "Same."),
            ("assistant", " \n"),
            ("assistant", "Done. \t"),
        ],
    }
    rows = [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in cases.items()
        for n, turn in enumerate(turns)
    ]
    assert collect_reports(repair_conversations(table(spark, rows))) == {
        1: (2, 0, 0, 0, 0, 0, "KKK", tuple(cases[1])),
        2: (1, 0, 0, 0, 1, 3, "KR", (("user", "One?"), ("assistant", "Two."))),
        3: (0, 0, 0, 0, 0, 3, "IK", (("user", ""), ("assistant", "Unasked."))),
        4: (0, 0, 0, 0, 0, 4, "D", ()),
        5: (0, 0, 0, 1, 0, 4, "D", ()),
        6: (3, 1, 1, 0, 2, 8, "KDDK", (("user", "Same."), ("assistant", "Done. \t"))),
    }


@pytest.mark.parametrize("chunk_turns", [1, 3, 256])
def test_random_conversations_match_reference_for_any_chunk_size(spark, chunk_turns):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 3 + ["system", "tool"]
    texts = [""] * 4 + [
        f"w{i}{punctuation}" for i in range(8) for punctuation in ("", *".!?")
    ]
    rows = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in range(300)
        for turn in rng.choices(range(40), k=rng.randrange(1, 25))
    ]
    assert collect_reports(
        repair_conversations(table(spark, rows), chunk_turns=chunk_turns)
    ) == expected_reports(rows)


def test_long_non_converging_runs_match_reference(spark):
    rows = [(1, turn, "user", f"Line {turn}.") for turn in range(1_001)]
    rows += [
        (2, 0, "system", "Rules."),
        *[(2, 1, "assistant", "Echo")] * 1_500,
        (2, 2, "assistant", "End."),
    ]
    assert collect_reports(
        repair_conversations(table(spark, rows), chunk_turns=16)
    ) == expected_reports(rows)


def test_speculation_converges_for_alternating_roles_but_not_for_single_role():
    trellis = Trellis(DEFAULT_COSTS)
    user = b"\1"
    assistant = b"\2"
    assert len(set(trellis.speculate((user + assistant) * 4))) == 1
    assert len(set(trellis.speculate(user * 100))) > 1
    with pytest.raises(ValueError, match="cost something"):
        Trellis(EditCosts(insert=0))


def test_outcome_propagation_takes_logarithmic_passes(spark):
    outcomes_df = spark.range(64).selectExpr(
        "id AS position", "IF(id = 63, array(0, 0), array(1, 0)) AS outcomes"
    )
    passes = []
    propagated_df = propagate_chunk_outcomes(
        outcomes_df, 1, lambda df: passes.append(df) or staged(df)
    )
    assert dict(propagated_df.collect()) == {
        position: position % 2 for position in range(-1, 63)
    }
    assert len(passes) == 1 + 6


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "user", "First."), (1, None, "assistant", "Also first.")]
    rows += [(1, 5, None, "No role."), (1, 9, "", None)]
    rows += [
        (None, 0, "user", "No id."),
        (None, 1, "agent", "Counts by its initial."),
        (2, None, None, None),
    ]
    rows += [
        (3, -7, "user", "long " * 500_000 + "."),
        (3, 10**15, "assistant", " " * 500_000 + "x"),
    ]
    assert collect_reports(
        repair_conversations(with_conflicting_columns(table(spark, rows)))
    ) == expected_reports(rows)
    assert collect_reports(repair_conversations(table(spark, []))) == {}


def test_repaired_turns_match_reference_on_generated_conversations(spark, sample):
    turns_by_conv = defaultdict(tuple)
    for row in (
        queries.get_repaired_conversations(spark, sample)
        .sort("chunk", "place")
        .collect()
    ):
        turns_by_conv[row.conv_id] += ((row.role, row.text),)
    expected = expected_reports(
        queries.read_table(spark, sample, "conversations").collect()
    )
    assert turns_by_conv == {
        conv_id: report[-1] for conv_id, report in expected.items() if report[-1]
    }
