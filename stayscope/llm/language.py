"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases found in a language's reference text. Encoding
a phrase costs log2(reference length) bits, so the total cost per byte estimates the text's
cross-entropy under that language. The language with the lowest estimate is predicted.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.expressions import named_columns
from stayscope.llm.frames import ensure_parallelism, temp_column_name
from stayscope.llm.ragged import Ragged
from stayscope.llm.suffix_automaton import Lanes, SuffixAutomaton
from stayscope.llm.tasks import Columns, map_chunks, with_computed_columns
from stayscope.sources.scratch import materialized

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

# Training sample limits per language.
SAMPLE_DOCUMENTS = 500
REFERENCE_BYTES = 2**16

# Limit on total reference size. The automata broadcast to every executor are 36 times as large.
MAX_MODEL_BYTES = 2**24

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    name: str
    automaton: SuffixAutomaton
    phrase_bits: float


def train_language_models(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    reference_bytes: int = REFERENCE_BYTES,
) -> list[LanguageModel]:
    """Build a suffix automaton for each ``lang`` from a sample of its ``text``.

    Each reference holds up to ``reference_bytes`` of distinct lines from up to ``sample_documents``
    texts. Texts and lines are sampled by content hash, so duplicates, ids and row order don't
    affect the result. Rows with no label or no letters are ignored; if none remain, the result is
    an empty list.
    """
    texts = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).selectExpr("lang", "text", "xxhash64(text) AS lot")
    # Hash the texts into sample_documents buckets and select the minimum hash from each.
    bucket_sql = f"pmod(lot, {sample_documents})"
    sampled_keys = materialized(
        texts.groupBy("lang", *named_columns(lottery=bucket_sql))
        .agg(*named_columns(lot="min(lot)"))
        .drop("lottery")
    )
    num_languages = sampled_keys.select("lang").distinct().count()
    if num_languages * reference_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"{num_languages} languages allow {MAX_MODEL_BYTES // num_languages} reference bytes each"
        )
    lines = (
        texts.join(F.broadcast(sampled_keys), ["lang", "lot"])
        .selectExpr("lang", r"explode(split(text, '\n')) AS line")
        .where(F.col("line").rlike(_LETTER))
        .distinct()
        .selectExpr("*", "xxhash64(line) AS lot", "octet_length(line) AS size")
    )
    # Take twice the required bytes, because normalization later removes digits and punctuation.
    references = (
        lines.selectExpr(
            "*", "sum(size) OVER (PARTITION BY lang ORDER BY lot) - size AS before"
        )
        .where(f"before < {2 * reference_bytes}")
        .groupBy("lang")
        .agg(
            *named_columns(
                text="array_join(sort_array(collect_list(struct(lot, line))).line, ' ')"
            )
        )
        .repartition(max(num_languages, 1))
    )

    def build_automata(batch: pa.RecordBatch) -> Columns:
        truncated = [
            text[:reference_bytes].tobytes() for text in _normalize_texts(batch["text"])
        ]
        edges = [
            SuffixAutomaton.of(reference).edges.tobytes() for reference in truncated
        ]
        return {"lang": batch["lang"], "edges": edges, "size": map(len, truncated)}

    model_rows = map_chunks(
        references, build_automata, "lang string, edges binary, size long"
    ).collect()
    return [
        LanguageModel(
            name,
            SuffixAutomaton(np.frombuffer(edges, np.int32).reshape(-1, 3)),
            _phrase_bits(size),
        )
        for name, edges, size in sorted(model_rows)
    ]


def identify_language(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on each row's full ``text``.

    ``score`` is the predicted language's posterior probability, treating code lengths as negative
    log-likelihoods; ties resolve to the first model. If the text is null or has no letters, or
    ``models`` is empty, the row gets 'und', score 0 and null ``bits_per_byte``. Existing columns
    with these names are overwritten.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    return with_computed_columns(
        ensure_parallelism(docs),
        F.col("text"),
        lambda texts: _predict(texts, broadcast_models.value),
        PREDICTION_SCHEMA,
    )


def filter_by_language(
    docs: DataFrame,
    models: list[LanguageModel],
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
    max_bits_per_byte: float = np.inf,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language with a score of at least ``min_score``.

    Rows are returned unchanged. ``wanted`` defaults to all trained languages. Texts with no letters
    are always dropped; if ``models`` is empty, the others can't be scored and are all kept.

    The score is only relative to the trained languages. To also reject other languages and noise,
    set ``max_bits_per_byte``; a value of 8 means no compression. Texts of one or two words may
    exceed this threshold.
    """
    if not models:
        return docs.where(F.col("text").rlike(_LETTER))
    allowed_languages = (
        [model.name for model in models] if wanted is None else list(wanted)
    )
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    mask_col = temp_column_name()

    def compute_mask(texts: pa.Array) -> Columns:
        predictions = _predict(texts, broadcast_models.value)
        is_confident = (predictions["score"] >= min_score) & (predictions["score"] > 0)
        is_low_entropy = (
            predictions["bits_per_byte"].fill_null(0).to_numpy() <= max_bits_per_byte
        )
        return {
            mask_col: is_confident
            & is_low_entropy
            & np.isin(predictions["lang_pred"], allowed_languages)
        }

    with_mask = with_computed_columns(
        ensure_parallelism(docs), F.col("text"), compute_mask, f"{mask_col} boolean"
    )
    return with_mask.where(mask_col).drop(mask_col)


def _phrase_bits(reference_size: int) -> float:
    """Return the bits needed to encode a reference offset or one of the 256 literal bytes."""
    return float(np.log2(reference_size + 256))


def _normalize_texts(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters and collapse each run of other ASCII bytes to a single space."""
    raw = Ragged.of_bytes(texts)
    mapped = raw.with_values(
        np.frombuffer(raw.values.tobytes().translate(_LETTERS_ONLY), np.uint8)
    )
    return mapped.where(~(mapped.repeats() & (mapped.values == _SPACE)))


def _predict(texts: pa.Array, models: list[LanguageModel]) -> Columns:
    normalized = _normalize_texts(texts)
    lanes = Lanes.of(normalized)
    code_lengths = [
        model.automaton.count_phrases(lanes) * model.phrase_bits for model in models
    ]
    bits = np.array(code_lengths or [np.zeros(len(texts))])
    min_bits = bits.min(axis=0)
    has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
    has_prediction = has_letter.to_numpy(zero_copy_only=False) & bool(models)
    labels = np.array([*(model.name for model in models), UNDETERMINED], object)
    return {
        "lang_pred": labels[np.where(has_prediction, bits.argmin(axis=0), -1)],
        "score": has_prediction / np.exp2(min_bits - bits).sum(axis=0),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(normalized.lengths, 1), mask=~has_prediction
        ),
    }
