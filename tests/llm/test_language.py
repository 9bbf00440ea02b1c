import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscope.llm import language
from stayscope.llm.language import (
    identify_language,
    filter_by_language,
    train_language_models,
)
from stayscope.llm.ragged import Ragged
from stayscope.llm.suffix_automaton import LANE_BYTES, Lanes, SuffixAutomaton
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Two synthetic languages that share an alphabet, so only letter order distinguishes them.
SYLLABLES = {"aa": ["ka", "to", "mi", "su"], "bb": ["ak", "ot", "mu", "is"]}


def generate_text(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        lane_end = min((start // LANE_BYTES + 1) * LANE_BYTES, len(text))
        while end < lane_end and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rng = random.Random(0)
    labelled_rows = [
        (doc_id, generate_text(rng, lang, 40), lang)
        for doc_id, lang in enumerate(["aa", "bb", "aa"] * 20)
    ]
    return [
        *labelled_rows,
        (None, None, "cc"),
        (1, "123", "dd"),
        (2, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def languages(spark, training_rows):
    return train_language_models(table(spark, training_rows, LABELLED_SCHEMA), 15, 3000)


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=40)),
    st.integers(1, 30),
)
def test_automaton_matches_greedy_longest_substring_parse(reference, texts, repeats):
    texts = [text * repeats for text in texts]
    lanes = Lanes.of(Ragged.of_bytes(pa.array(texts, pa.string())))

    phrase_counts = SuffixAutomaton.of(reference.encode()).count_phrases(lanes)

    assert phrase_counts.tolist() == [
        count_greedy_phrases(text.encode(), reference.encode()) for text in texts
    ]


def test_identifies_language_of_unseen_documents_from_full_text(spark, languages):
    rng = random.Random(1)
    texts = [generate_text(rng, lang, 4) for lang in ["aa", "bb"] * 20]
    texts.append(
        generate_text(rng, "aa", 50_000)
        + " "
        + generate_text(rng, "bb", 150_000).upper()
    )

    predictions = collect_sorted(
        identify_language(documents(spark, texts), languages).select(
            "doc_id", "lang_pred"
        )
    )

    assert [lang for _, lang in predictions] == ["aa", "bb"] * 20 + ["bb"]


def test_only_texts_without_letters_are_undetermined(spark, languages):
    predictions = identify_language(documents(spark, EDGE_CASE_TEXTS), languages)

    for text, lang, score in predictions.select("text", "lang_pred", "score").collect():
        if any(character.isalpha() for character in text or ""):
            assert lang in SYLLABLES and 0.5 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_model_is_size_bounded_and_ignores_duplicates_ids_and_row_order(
    spark, training_rows, languages
):
    modified_rows = [
        (0, text, lang)
        for _, text, lang in training_rows[::-1] + training_rows[:1] * 50
    ]

    retrained_models = train_language_models(
        table(spark, modified_rows, LABELLED_SCHEMA, partitions=5), 15, 3000
    )

    assert [model.name for model in retrained_models] == ["aa", "bb"]
    for original, retrained in zip(languages, retrained_models):
        assert np.array_equal(original.automaton.edges, retrained.automaton.edges)
        assert len(original.automaton.edges) <= 3 * 3000


def test_filter_keeps_matching_rows_unchanged(spark, languages):
    input_rows = [
        (1, "katomi"),
        (1, "katomi"),
        (None, "sukato"),
        (2, "akotmu"),
        (3, "42"),
        (4, None),
    ]
    docs = table(spark, input_rows, "doc_id long, text string")

    assert collect_sorted(filter_by_language(docs, languages)) == collect_sorted(
        docs.where("length(text) = 6")
    )
    assert collect_sorted(
        filter_by_language(docs, languages, wanted=["bb"])
    ) == collect_sorted(docs.where("doc_id = 2"))


def test_entropy_threshold_filters_out_unknown_language(spark, languages):
    known_text = generate_text(random.Random(2), "aa", 30)
    docs = documents(
        spark, [known_text, "neither of the two ever heard a sentence like this", None]
    )

    assert filter_by_language(docs, languages).count() == 2
    assert collect_sorted(
        filter_by_language(docs, languages, max_bits_per_byte=8).select("text")
    ) == [(known_text,)]


def test_empty_training_set_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    empty_models = train_language_models(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, ["some text", "42"])

    assert (
        collect_sorted(
            identify_language(docs, empty_models).select("lang_pred", "score")
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted(filter_by_language(docs, empty_models).select("text")) == [
        ("some text",)
    ]
    assert identify_language(documents(spark, []), empty_models).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, training_rows):
    with pytest.raises(ValueError, match="2 languages"):
        train_language_models(
            table(spark, training_rows, LABELLED_SCHEMA), 15, language.MAX_MODEL_BYTES
        )
