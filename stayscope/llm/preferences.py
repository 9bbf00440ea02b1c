"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once as the prompt. The remaining turns on each side are
rendered as its completion, with a loss mask marking the characters to train on. The divergence
point is found from checksums, so text is shuffled only for the turns that are rendered.

Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscope.functions.expressions import is_in, literal, named_columns
from stayscope.llm.frames import join_materialized

TURNS_PER_PART = 1024

# A part is oversized if it has more than this many distinct turns per turn number in its range.
MAX_TURNS_PER_NUMBER = 4

# A turn's hash bucket, with the checksum space divided into ``slices`` equal ranges.
_SLICE = (
    "shiftright(bigint(conv(hex(substr(turn.checksum, 1, 4)), 16, 10)) * slices, 32)"
)
_SECTION = f"IF(slices > 1, struct(turn.number, turn.role, {_SLICE} AS slice), NULL)"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as start, role, separator, text, end. Defaults to ChatML."""

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by ``conv_id``.

    Each pair has a ``prompt`` of ``prompt_turns`` turns, the ``chosen`` and ``rejected``
    completions, and a loss mask for each. A mask lists zero-based, end-exclusive character spans
    covering the text and end marker of every turn with a trained role. ``is_trainable`` is true if
    both masks are non-empty.

    Each row covers one ``part`` of ``turns_per_part`` turn numbers, so no conversation has to fit
    in a single task. Concatenate the parts in order to rebuild a longer pair; mask offsets are
    relative to their row. Pairs in which many texts share turn numbers are split further, into rows
    ordered by ``section``. All other pairs produce one row, with part 0 and a null section.

    Turns match on number, role and text. Rows are deduplicated, distinct rows with the same number
    are ordered by role and the MD5 of the text, and null turn numbers sort first. Null text is
    treated as empty, and a null role defaults to the template's ``missing_role``. Rows with a null
    ``conv_id`` are dropped. Identical conversations produce only a prompt, and an unmatched
    conversation produces only a completion.
    """
    turns = (
        _prepare_turns(chosen, True, template)
        .union(_prepare_turns(rejected, False, template))
        .selectExpr("*", f"greatest(turn.number, 0) DIV {turns_per_part} AS part")
    )
    divergence_points = _find_divergence_points(
        turns, MAX_TURNS_PER_NUMBER * turns_per_part
    )
    header = (
        f"concat({literal(template.start)}, turn.role, {literal(template.separator)})"
    )
    rendered_turn = f"""struct(
        turn, is_chosen, is_trained, in_prompt, length({header}) AS header_chars,
        concat({header}, text, {literal(template.end)}) AS rendering)"""
    sorted_turns = f"sort_array(collect_set({rendered_turn}))"
    return (
        join_materialized(
            turns, divergence_points, ["conv_id"], "inner", spread_by="conv_id, turn"
        )
        .selectExpr("*", "coalesce(turn < fork, true) AS in_prompt")
        .where("is_chosen OR NOT in_prompt")
        .groupBy("conv_id", "part", *named_columns(section=_SECTION))
        .agg(*named_columns(is_trainable="bool_or(is_trainable)", turns=sorted_turns))
        .selectExpr(
            "*",
            "filter(turns, t -> t.in_prompt) AS prompt",
            "filter(turns, t -> NOT t.in_prompt AND t.is_chosen) AS chosen",
            "filter(turns, t -> NOT t.is_chosen) AS rejected",
        )
        .selectExpr(
            "conv_id",
            "part",
            "size(prompt) AS prompt_turns",
            "array_join(prompt.rendering, '') AS prompt",
            "array_join(chosen.rendering, '') AS chosen",
            "array_join(rejected.rendering, '') AS rejected",
            f"{_mask('chosen')} AS chosen_mask",
            f"{_mask('rejected')} AS rejected_mask",
            "is_trainable",
            "section",
        )
    )


def _prepare_turns(
    conversations: DataFrame, is_chosen: bool, template: ChatTemplate
) -> DataFrame:
    """Normalize the rows and convert ``turn`` to a struct that sorts in conversation order."""
    role = f"coalesce(role, {literal(template.missing_role)})"
    text = "coalesce(text, '')"
    return conversations.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"struct(turn AS number, {role} AS role, unhex(md5({text})) AS checksum) AS turn",
        f"{text} AS text",
        f"{is_chosen} AS is_chosen",
        f"{is_in(role, template.trained_roles)} AS is_trained",
    )


def _find_divergence_points(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Find each pair's first unshared turn and whether both completions contain a trained turn.

    ``slices`` is the number of buckets needed to split the pair's largest part into at most
    ``turns_per_row`` turns each.
    """
    part_aggs = named_columns(
        first_unshared="min(turn) FILTER (WHERE NOT (in_chosen AND in_rejected))",
        last_chosen="max(turn) FILTER (WHERE in_chosen AND is_trained)",
        last_rejected="max(turn) FILTER (WHERE in_rejected AND is_trained)",
        n_turns="count(*)",
    )
    divergence = "min(first_unshared)"
    is_trainable = (
        f"max(last_chosen) >= {divergence} AND max(last_rejected) >= {divergence}"
    )
    n_slices = f"ceil(max(n_turns) / {turns_per_row})"
    return (
        turns.groupBy("conv_id", "part", "turn", "is_trained")
        .agg(
            *named_columns(
                in_chosen="bool_or(is_chosen)", in_rejected="bool_or(NOT is_chosen)"
            )
        )
        .groupBy("conv_id", "part")
        .agg(*part_aggs)
        .groupBy("conv_id")
        .agg(
            *named_columns(
                fork=divergence,
                is_trainable=f"coalesce({is_trainable}, false)",
                slices=n_slices,
            )
        )
    )


def _mask(turns_col: str) -> str:
    end = "so_far.chars + length(t.rendering)"
    span = f"struct(so_far.chars + t.header_chars AS start, {end} AS end)"
    return f"""aggregate(
        {turns_col},
        struct(0 AS chars, CAST(array() AS array<struct<start: int, end: int>>) AS spans),
        (so_far, t) -> struct(
            {end} AS chars,
            IF(t.is_trained, array_append(so_far.spans, {span}), so_far.spans) AS spans),
        so_far -> so_far.spans)"""
