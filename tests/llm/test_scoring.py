import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from stayscope.llm import scoring
from stayscope.llm.context_tree import log10_probabilities
from stayscope.llm.lookups import split_by_frequency
from stayscope.llm.scoring import score_documents
from stayscope.sources.scratch import materialized
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table, words


class ReferenceContextTree:
    """Recursive reference implementation of context-tree weighting, updating estimates per bit."""

    def __init__(self, texts: list, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_estimate = defaultdict(float)
        self.children = defaultdict(set)
        self.log_weighted, self.probability = cache(self.log_weighted), cache(
            self.probability
        )
        for prefix, context, bit in (
            decision for text in texts for decision in self.decisions(text)
        ):
            for level in range(depth + 1):
                node = (prefix, context[:level])
                self.log_estimate[node] += math.log(self.estimate(node, bit))
                self.counts[node][bit] += 1
                self.children[node].add((prefix, context[: level + 1]))

    def decisions(self, text: str | None):
        data = ("\n" * self.depth + " ".join(words(text)) + "\n").encode()
        for offset in range(self.depth, len(data)):
            bits, context = (
                f"{data[offset]:08b}",
                data[offset - self.depth : offset][::-1],
            )
            yield from (
                (bits[:bit_index], context, int(bits[bit_index]))
                for bit_index in range(8)
            )

    def estimate(self, node: tuple, bit: int) -> float:
        return (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)

    def log_weighted(self, node: tuple) -> float:
        log_node = self.log_estimate[node]
        if len(node[1]) == self.depth:
            return log_node
        log_children = sum(map(self.log_weighted, self.children[node]))
        return (
            max(log_node, log_children)
            + math.log1p(math.exp(-abs(log_node - log_children)))
            - math.log(2)
        )

    def probability(
        self, prefix: str, context: bytes, bit: int, level: int = 0
    ) -> float:
        node = (prefix, context[:level])
        if level == self.depth:
            return self.estimate(node, bit)
        weight = math.exp(self.log_estimate[node] - self.log_weighted(node)) / 2
        child_prob = self.probability(prefix, context, bit, level + 1)
        return weight * self.estimate(node, bit) + (1 - weight) * child_prob

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(*decision)) for decision in self.decisions(text)
        )


@pytest.mark.parametrize(
    ("depth", "max_broadcast_entries"), [(2, 10**6), (3, 150), (4, 0), (6, 10**6)]
)
def test_scores_match_reference_implementation(spark, depth, max_broadcast_entries):
    rng = random.Random(depth)
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(80), 40) for _ in range(30)),
    ]
    input_rows = [
        *enumerate(texts),
        (25, texts[25]),
        (None, "no id"),
        (60, "unheard ☃"),
    ]
    docs = table(spark, input_rows, "doc_id long, text string")

    actual = score_documents(
        docs, F.expr("doc_id % 3 = 0"), depth, max_broadcast_entries
    ).collect()

    train_texts = [text for doc_id, text in input_rows if doc_id is None or doc_id % 3]
    tree = ReferenceContextTree(train_texts, depth)
    train_counts = Counter(
        token for text in train_texts for token in [*words(text), None]
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    for row in actual:
        text = dict(input_rows)[row.doc_id]
        counts = [train_counts[token] for token in [*words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in counts
        )
        assert row.held_out == (row.doc_id is not None and row.doc_id % 3 == 0)
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert row.train_tokens == train_counts.total()
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, tree.score(text)), rel=1e-8
        )


def test_text_is_not_shuffled_when_model_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    intermediate_dfs = []
    monkeypatch.setattr(
        scoring,
        "materialized",
        lambda df: intermediate_dfs.append(df) or materialized(df),
    )

    scored = score_documents(docs, F.lit(False), max_broadcast_entries=0)

    assert len(scored.collect()) == len(EDGE_CASE_TEXTS)
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*intermediate_dfs, scored)
    ]
    text_plans = [plan[plan.index("text#") :] for plan in plans if "text#" in plan]
    assert len(text_plans) == 2
    assert not any("Exchange" in plan for plan in text_plans)


@pytest.mark.parametrize("limit", [0, 1, 10, 99, 100])
def test_split_by_frequency_limits_common_entries_and_keeps_rare_entries(spark, limit):
    entries = [(key, key / 2, 1 + 1000 // (key + 1) ** 2) for key in range(100)]

    common, rare = split_by_frequency(
        table(spark, entries, "key long, value double, uses long"), limit
    )

    num_common = len(common.keys)
    assert min(limit, 9) <= num_common <= limit
    assert common.keys.tolist() == list(range(num_common))
    assert sorted(collect_sorted(rare)) == [entry[:2] for entry in entries[num_common:]]


def test_byte_probabilities_sum_to_one_per_context(spark):
    rng = random.Random(0)
    contexts = [0x616263, 0x616264, 0x617A7A, 0x000000]
    counts = [
        (byte << 24 | context, rng.choice([0, 0, 1, 10**9]) if context else 0)
        for context in contexts
        for byte in range(256)
    ]

    log_probs = log10_probabilities(
        table(spark, counts, "gram long, count long"), depth=3
    )

    sums = log_probs.groupBy(F.col("gram") % 2**24).agg(F.sum(F.pow(10, "log10_p")))
    assert [total for _, total in sums.collect()] == pytest.approx([1] * 4)


def test_long_text_is_not_truncated_and_held_out_prose_scores_better_than_noise(spark):
    rng = random.Random(1)
    prose = generate_text(rng, 300, 40)
    texts = [
        generate_text(rng, 1_200_000, 40),
        prose,
        "".join(rng.sample(prose, len(prose))),
    ]

    scored = score_documents(documents(spark, texts), F.col("doc_id") > 0)

    long_row, prose_row, noise_row = scored.orderBy("doc_id").collect()
    assert long_row.n_tokens == long_row.n_known == long_row.train_tokens == 1_200_001
    assert prose_row.bits_per_byte < 1.6 < 4 < noise_row.bits_per_byte


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored = score_documents(documents(spark, ["two words"]), F.lit(True))

    actual = collect_sorted(
        scored.select(
            "n_tokens", "n_known", "train_tokens", "base_score", "bits_per_byte"
        )
    )

    assert actual == [(3, 0, 0, 0, pytest.approx(8))]
    assert score_documents(documents(spark, []), F.lit(False)).count() == 0
