import random
import re

import pytest

from stayscope.llm import decontamination
from stayscope.llm.decontamination import (
    Winnowing,
    contamination_report,
    drop_contaminated,
)
from stayscope.sources import scratch
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    runs_python,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))


def brute_force(doc_id: int | None, text: str | None, items: list[tuple]) -> tuple:
    tokens = split(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        size = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[pos : pos + size])
            for pos in range(len(item_tokens) - size + 1)
        }
        for pos in range(len(tokens)):
            if tuple(tokens[pos : pos + size]) in ngrams:
                matched_positions.update(range(pos, pos + size))
                item_ids.add(item_id)
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    ends = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        tokens
    )
    sorted_item_ids = sorted(item_ids - {None})
    return (
        doc_id,
        len(tokens),
        len(matched_positions),
        list(zip(starts, ends)),
        sorted_item_ids,
        is_contaminated,
    )


def assert_matches_brute_force(spark, seed: int, item_sizes: list[int]) -> None:
    rng = random.Random(seed)
    items = [
        (i, generate_text(rng, size, 3 if size > 8 else 40))
        for i, size in enumerate(item_sizes)
    ]
    items += [
        items[-1],
        (100, items[0][1]),
        (None, generate_text(rng, 14)),
        (101, None),
        (102, "?!"),
    ]
    items += [(103, EDGE_CASE_TEXTS[-1]), (104, " ".join(["École"] * 13))]
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE " * 13,
        "école " * 13,
        generate_text(rng, 3000, 3),
    ]
    for _, item in items * 4:
        passage = (item or "").split()[rng.randrange(3) :][
            : rng.choice([12, 13, 14, 50])
        ]
        padding = generate_text(rng, rng.randrange(300), 40), generate_text(
            rng, rng.randrange(3), 40
        )
        texts.append(
            f"{padding[0]}\n{rng.choice([' ', ',_', '--']).join(passage).upper()}.{padding[1]}"
        )
    input_rows = [
        *enumerate(texts),
        (12, texts[12]),
        (12, items[0][1]),
        (None, items[1][1]),
    ]

    docs = table(spark, input_rows, "doc_id long, text string")
    actual = collect_sorted(
        contamination_report(docs, table(spark, items, ITEMS_SCHEMA))
    )

    assert actual == sort_rows(brute_force(*row, items) for row in input_rows)


def test_finds_all_ngram_matches_for_any_item_length(spark):
    assert_matches_brute_force(spark, 0, [40, 30, 13, 14, *range(1, 13)])


def test_finds_matches_across_segment_boundaries_with_shuffle_joins(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", (100, 17, 3))
    assert_matches_brute_force(spark, 1, [40, 30, 13, 14, 11])


def test_drops_only_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(2)
    item = generate_text(rng, 13)
    large_item = generate_text(rng, 11_000)
    contaminated_rows = [
        (1, f"{generate_text(rng, 247)} {item}"),
        (None, item),
        (2, f"{generate_text(rng, 200_000)} {large_item}"),
    ]
    clean_rows = [
        (1, f"{item} {generate_text(rng, 248)}"),
        (None, "fine"),
        (3, None),
        (3, None),
    ]
    docs = table(spark, contaminated_rows + clean_rows, "doc_id long, text string")

    clean_df = drop_contaminated(
        docs, table(spark, [(1, item), (2, large_item)], ITEMS_SCHEMA)
    )

    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted(clean_df.select("doc_id", "text")) == sort_rows(clean_rows)


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "item")]), (["a text"], [])])
def test_handles_empty_inputs_and_runs_no_python_on_executors(
    spark, monkeypatch, texts, items
):
    written_dfs = []
    original_write = scratch.write_parquet
    monkeypatch.setattr(
        scratch,
        "write_parquet",
        lambda df, *args, **kwargs: written_dfs.append(df)
        or original_write(df, *args, **kwargs),
    )

    report = contamination_report(
        documents(spark, texts), table(spark, items, ITEMS_SCHEMA)
    )

    assert collect_sorted(report) == [(0, 2, 0, [], [], False)] * len(texts)
    assert written_dfs and not any(map(runs_python, [*written_dfs, report]))


def test_scans_documents_once_for_all_item_lengths(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    written_dfs = []
    original_write = scratch.write_parquet
    items = [(size, generate_text(rng, size)) for size in (1, 3, 5, 9, 20)]
    documents(spark, [text for _, text in items]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    monkeypatch.setattr(
        scratch,
        "write_parquet",
        lambda df, path: written_dfs.append(df) or original_write(df, path),
    )

    assert drop_contaminated(docs, table(spark, items, ITEMS_SCHEMA)).count() == 0

    plans = "\n".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in written_dfs
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#", plans)) == 1


def test_winnowing_selects_a_quarter_of_positions_and_covers_every_window(spark):
    rng, winnowing = random.Random(3), Winnowing(13)
    words_df = table(
        spark,
        [(generate_text(rng, 28).split(),) for _ in range(300)],
        "words array<string>",
    )

    fingerprints = decontamination.compute_fingerprints(
        words_df.select("words"), [winnowing], 16
    )

    position_sets = [
        set(positions)
        for _, positions in fingerprints.groupBy("words")
        .agg({"at": "collect_set"})
        .collect()
    ]
    assert 0.23 < sum(map(len, position_sets)) / 300 / 16 < 0.27
    assert all(
        positions & set(range(start, start + winnowing.w))
        for positions in position_sets
        for start in range(16)
    )
