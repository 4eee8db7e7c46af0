"""Tests for preference pair formatting, checked against turn-by-turn rendering. All turns are synthetic."""

import random
from itertools import takewhile

from meterhouse.llm.preference_format import ChatTemplate, format_preferences
from meterhouse.sources.literals import create_literal_table
from tests.support import assert_same_rows, get_physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate("<", ">", "/")


def run_format_preferences(spark, chosen, rejected, **options):
    dfs = (
        create_literal_table(spark, rows, TURN_SCHEMA) for rows in (chosen, rejected)
    )
    dfs_with_extra_cols = (
        df.selectExpr("*", "0 AS side", "0 AS part", "0 AS chosen") for df in dfs
    )
    return format_preferences(*dfs_with_extra_cols, TEMPLATE, **options)


def test_common_prefix_becomes_prompt(spark):
    prefix = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes"), (1, 2, "user", "2+2")]
    chosen = [
        *prefix,
        (1, 3, "assistant", "4😀"),
        (1, 4, "user", "Ok"),
        (1, 5, "assistant", "Bye"),
    ]
    pairs_df = run_format_preferences(
        spark, chosen, [*prefix, (1, 3, "assistant", "5"), (1, 4, "user", "Ok")]
    )
    prompt = "<user>Hi/<assistant>Yes/<user>2+2/"
    completions = "<assistant>4😀/<user>Ok/<assistant>Bye/", "<assistant>5/<user>Ok/"
    masks = [(11, 14), (34, 38)], [(11, 13)]
    assert pairs_df.collect() == [(1, 0, 3, prompt, *completions, *masks, True)]
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas")
        if operator in get_physical_plan(pairs_df)
    ]


def test_handles_null_duplicate_and_unpaired_turns(spark):
    shared_turns = [(1, None, None, None), (1, 5, "user", "b"), (1, 5, "user", "a")]
    shared_turns += [(1, -3, "user", "x" * 10**6)]
    pairs_df = run_format_preferences(
        spark,
        [*shared_turns * 3, (None, 0, "assistant", "")],
        [*shared_turns, (2, 0, "user", "c")],
    )
    assert_same_rows(
        pairs_df.select("conv_id", "prompt", "chosen", "rejected", "trainable"),
        [
            (1, f"<user>{'x' * 10**6}/<user>a/<user>b/<unknown>/", "", "", False),
            (None, "", "<assistant>/", "", False),
            (2, "", "", "<user>c/", False),
        ],
    )
    assert run_format_preferences(spark, [], []).collect() == []


def test_split_conversations_concatenate_to_full_text(spark, as_if_large):
    rng = random.Random(0)

    def random_turns():
        roles = rng.choices(["user", "assistant"], k=rng.randint(1, 9))
        return [(role, rng.choice("ab")) for role in roles]

    def render(turns):
        return "".join(f"<{role}>{text}/" for role, text in turns)

    pairs = [
        (prefix + random_turns(), prefix + random_turns()[1:])
        for prefix in (random_turns() for _ in range(60))
    ]
    rows_per_side = (
        [
            (conv_id, i, *turn)
            for conv_id, turns in enumerate(conversations)
            for i, turn in enumerate(turns)
        ]
        for conversations in zip(*pairs)
    )
    rows = sorted(
        run_format_preferences(spark, *rows_per_side, turns_per_row=4).collect()
    )
    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_len = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert "".join(part.prompt for part in parts) == render(pair[0][:prefix_len])
        for side, turns in zip(("chosen", "rejected"), pair):
            assert "".join(part[side] for part in parts) == render(turns[prefix_len:])
            masked_texts = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert masked_texts == [
                f"{text}/" for role, text in turns[prefix_len:] if role == "assistant"
            ]
