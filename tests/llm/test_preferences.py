import hashlib
import random
from itertools import groupby, takewhile

from stayscope.llm.preferences import ChatTemplate, format_preferences
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, runs_python, table

# All chat turns in this file are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversation(turns: list[tuple], conv_id: int) -> list[tuple]:
    conv_turns = (row[1:] for row in turns if row[0] == conv_id)
    normalized = {
        (-1 if n is None else n, role or "unknown", text or "")
        for n, role, text in conv_turns
    }
    return sorted(
        normalized, key=lambda turn: (*turn[:2], hashlib.md5(turn[2].encode()).digest())
    )


def expected_pair_summary(chosen: list[tuple], rejected: list[tuple]) -> tuple:
    """Return the prompt turn count, rendered texts, training targets per side and trainable flag."""
    prefix_len = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
    )
    parts = chosen[:prefix_len], chosen[prefix_len:], rejected[prefix_len:]
    texts = (
        "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for _, r, t in part)
        for part in parts
    )
    targets = [
        [f"{t}<|im_end|>\n" for _, r, t in part if r == "assistant"]
        for part in parts[1:]
    ]
    return prefix_len, *texts, *targets, {all(targets)}


def summarize_parts(parts: list) -> tuple:
    texts = (
        "".join(part[name] for part in parts)
        for name in ("prompt", "chosen", "rejected")
    )
    targets = (
        [part[side][start:end] for part in parts for start, end in part[f"{side}_mask"]]
        for side in ("chosen", "rejected")
    )
    prompt_turns = sum(part.prompt_turns for part in parts)
    return prompt_turns, *texts, *targets, {part.is_trainable for part in parts}


def test_shared_prefix_is_rendered_once_and_loss_mask_covers_only_responses(spark):
    prefix = [(1, 0, "user", "Hi"), (1, 1, "bot", "Hello"), (1, 2, "user", "2+2?")]
    chosen = table(
        spark, [*prefix, (1, 3, "bot", "4"), (1, 4, "user", "Ta")], TURNS_SCHEMA
    )
    rejected = table(
        spark, [*prefix, (1, 3, "bot", "5"), (1, 4, "user", "Ta")], TURNS_SCHEMA
    )

    pairs = format_preferences(chosen, rejected, ChatTemplate("'", ": ", ";", ("bot",)))

    prompt = "'user: Hi;'bot: Hello;'user: 2+2?;"
    mask = [(6, 8)]
    assert collect_sorted(pairs) == [
        (
            1,
            0,
            3,
            prompt,
            "'bot: 4;'user: Ta;",
            "'bot: 5;'user: Ta;",
            mask,
            mask,
            True,
            None,
        )
    ]
    assert not runs_python(pairs)


def test_malformed_and_multipart_pairs_match_reference_rendering(spark, as_if_huge):
    rng, chosen, rejected = random.Random(0), [], []
    for conv_id, num_turns in enumerate(
        [300, *(rng.randrange(1, 7) for _ in range(120))]
    ):
        for turn_number in range(num_turns):
            role = rng.choice(["user", "assistant", "assistant", None])
            turn = (
                conv_id,
                rng.choice([turn_number] * 8 + [0, None]),
                role,
                rng.choice(EDGE_CASE_TEXTS),
            )
            chosen += [turn] * rng.choice([1, 1, 2])
            differs = rng.random() < (0.25 if conv_id else 0.01)
            rejected += rng.choice([[], [(*turn[:3], "other")]]) if differs else [turn]
    chosen += [
        (None, 0, "user", "no conversation"),
        (500, 0, "assistant", generate_text(rng, 200_000)),
    ]
    rejected += [(501, 0, "assistant", "no partner")]

    input_dfs = (table(spark, rows, TURNS_SCHEMA) for rows in (chosen, rejected))
    actual = (
        format_preferences(*input_dfs, turns_per_part=50)
        .orderBy("conv_id", "part")
        .collect()
    )

    pairs = {
        conv_id: list(parts)
        for conv_id, parts in groupby(actual, lambda row: row.conv_id)
    }
    assert (
        list(pairs) == [*range(121), 500, 501]
        and len(pairs[0]) == len(actual) - 122 == 6
    )
    for conv_id, parts in pairs.items():
        assert summarize_parts(parts) == expected_pair_summary(
            make_conversation(chosen, conv_id), make_conversation(rejected, conv_id)
        )


def test_skewed_turn_numbers_are_split_into_small_sections(spark):
    roles = {None: "system", 0: "user", 1: "assistant"}
    chosen = [
        (1, turn, role, f"text {n}") for turn, role in roles.items() for n in range(400)
    ]
    rejected = [*chosen[:-1], (1, 1, "assistant", "other")]

    input_dfs = (table(spark, rows, TURNS_SCHEMA) for rows in (chosen, rejected))
    actual = (
        format_preferences(*input_dfs, turns_per_part=10)
        .orderBy("part", "section")
        .collect()
    )

    assert summarize_parts(actual) == expected_pair_summary(
        make_conversation(chosen, 1), make_conversation(rejected, 1)
    )
    assert max((row.prompt + row.chosen).count("<|im_start|>") for row in actual) <= 40


def test_empty_input_produces_no_pairs(spark):
    assert (
        format_preferences(
            table(spark, [], TURNS_SCHEMA), table(spark, [], TURNS_SCHEMA)
        ).count()
        == 0
    )
