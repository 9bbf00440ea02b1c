"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Winnowing selects the minimum of every ``w`` consecutive word ``k``-gram hashes as a fingerprint.
Texts that share ``w + k - 1`` consecutive words also share a fingerprint, so joining on
fingerprints has no false negatives while looking up only a quarter of the positions. Each match is
expanded to the benchmark windows containing its fingerprint, then verified by exact comparison.

Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from stayscope.functions.expressions import literal, named_columns
from stayscope.llm.frames import join_materialized, ensure_parallelism, temp_column_name
from stayscope.operators.joins import lookup_join
from stayscope.sources.scratch import materialized

WINDOW_WORDS = 13
MAX_WINDOW_WORDS = 200
CONTAMINATED_PERCENT = 5

# Documents are split into progressively shorter overlapping segments so that no step duplicates a
# long text. The shortest segments use one column per hash, because Spark generates code for column
# expressions but interprets higher-order array functions.
SEGMENT_WORDS = (16384, 512, 16)

# A word is a run of digits, ASCII letters and non-ASCII characters.
_WORD = literal(r"[\p{Alnum}\P{ASCII}]++")
_LOWER_CASE = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = f"regexp_extract_all({_LOWER_CASE}, {_WORD}, 0)"

# Composite key that distinguishes rows even when their ids are null or duplicated.
_ROW_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"

# The low bits of each hash store its position, so ties resolve to the leftmost hash.
_POSITION_BITS = 8


@dataclass(frozen=True)
class Winnowing:
    """A scheme that guarantees a common fingerprint for texts sharing a run of ``span`` words."""

    span: int

    @property
    def k(self) -> int:
        return max(1, 2 * self.span // 5)

    @property
    def w(self) -> int:
        return self.span - self.k + 1

    def gram_hashes(self, num_spans: int) -> list[str]:
        """Return one SQL column expression per k-gram hash in the first ``num_spans`` spans."""
        return [
            f"shiftleft(xxhash64({_numbered_columns('word', i, self.k)}), {_POSITION_BITS}) | {i} "
            f"AS gram{self.k}_{i}"
            for i in range(num_spans + self.w - 1)
        ]

    def smallest(self, start: int) -> str:
        """Return SQL for the minimum hash in the span at ``start`` (null for a partial span)."""
        gram_cols = _numbered_columns(f"gram{self.k}_", start, self.w)
        min_hash_sql = f"least({gram_cols})" if self.w > 1 else gram_cols
        return f"IF(size(words) >= {start + self.span}, {min_hash_sql}, NULL)"


def compute_fingerprints(
    texts: DataFrame, schemes: Sequence[Winnowing], num_spans: int
) -> DataFrame:
    """Fingerprint the first ``num_spans`` spans of ``words``.

    Returns one row per ``fingerprint``, with its word offset in ``at``. All ``schemes`` are applied
    in a single pass, and hashes they have in common are computed once.
    """
    n_words = num_spans + max(scheme.span for scheme in schemes) - 1
    word_hashes = (f"xxhash64(get(words, {i})) AS word{i}" for i in range(n_words))
    gram_hashes = dict.fromkeys(
        sql for scheme in schemes for sql in scheme.gram_hashes(num_spans)
    )
    min_hashes = ", ".join(
        scheme.smallest(i) for scheme in schemes for i in range(num_spans)
    )
    # Use explode_outer: with explode, Spark copies these expressions into an array size filter.
    return (
        texts.selectExpr("*", *word_hashes)
        .selectExpr(*texts.columns, *gram_hashes)
        .selectExpr(*texts.columns, f"array_distinct(array({min_hashes})) AS kept")
        .selectExpr(*texts.columns, "explode_outer(kept) AS marked")
        .where("marked IS NOT NULL")
        .selectExpr(
            *texts.columns,
            f"shiftright(marked, {_POSITION_BITS}) AS fingerprint",
            f"CAST(marked & {2**_POSITION_BITS - 1} AS int) AS at",
        )
    )


def _numbered_columns(name: str, first: int, length: int) -> str:
    return ", ".join(f"{name}{i}" for i in range(first, first + length))


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Report how much each row's ``text`` overlaps a benchmark of ``item_id`` and ``text``.

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    For each input row, returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a
    matching window), the matched ``spans`` as word offsets, the sorted ``item_ids``, and
    ``contaminated`` (true if at least ``threshold_percent`` percent of the words match).

    Null text has no words. Duplicate rows and rows with null or duplicate ids are each evaluated on
    their own text. Items with a null id still match but are omitted from ``item_ids``; duplicate
    items count once.
    """
    word_counts = ensure_parallelism(docs.select("doc_id", "text")).selectExpr(
        f"{_ROW_KEY} AS row",
        f"CAST(regexp_count(coalesce(text, ''), {_WORD}) AS long) AS n_words",
    )
    hits = materialized(
        _hits_per_row(docs, benchmark, window_size, threshold_percent).drop("n_words")
    )
    return lookup_join(
        word_counts, hits, ["row"], "left", spread_by="row.doc_id"
    ).selectExpr(
        "row.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(contaminated, false) AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop rows that ``contamination_report`` flags as contaminated, leaving the rest unchanged."""
    key_col = temp_column_name()
    hits = _hits_per_row(docs, benchmark, window_size, threshold_percent)
    contaminated_keys = hits.where("contaminated").selectExpr(f"row AS {key_col}")
    keyed_docs = docs.selectExpr("*", f"{_ROW_KEY} AS {key_col}")
    return join_materialized(
        keyed_docs, contaminated_keys, [key_col], "left_anti"
    ).drop(key_col)


def _hits_per_row(
    docs: DataFrame, benchmark: DataFrame, window_size: int, threshold_percent: int
) -> DataFrame:
    """Aggregate match statistics for rows containing at least one benchmark window."""
    if not 0 < window_size <= MAX_WINDOW_WORDS:
        raise ValueError(f"a window has from 1 to {MAX_WINDOW_WORDS} words")
    windows = materialized(_benchmark_windows(benchmark, window_size))
    spans = [row.span for row in windows.select("span").distinct().collect()] or [
        window_size
    ]
    schemes = [Winnowing(span) for span in sorted(spans)]
    candidates = _candidate_passages(
        _split_into_segments(docs, window_size), windows, schemes
    )
    passages = windows.selectExpr("concat_ws(' ', words) AS passage", "item_ids")
    matches = join_materialized(
        candidates, passages, ["passage"], "inner", "row.doc_id"
    )
    match_ranges = "collect_set(struct(start, end))"
    matched_offsets = (
        f"flatten(transform({match_ranges}, s -> sequence(s.start, s.end - 1)))"
    )
    run_starts = "filter(hit, (at, i) -> NOT get(hit, i - 1) <=> at - 1)"
    run_ends = "filter(hit, (at, i) -> NOT get(hit, i + 1) <=> at + 1)"
    return (
        matches.groupBy("row", "n_words")
        .agg(
            *named_columns(
                hit=f"sort_array(array_distinct({matched_offsets}))",
                item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
            )
        )
        .selectExpr(
            "row",
            "n_words",
            "CAST(size(hit) AS long) AS n_hit",
            f"zip_with({run_starts}, {run_ends}, (a, z) -> struct(a AS start, z + 1 AS end)) AS spans",
            "item_ids",
            f"100L * size(hit) >= {threshold_percent} * n_words AS contaminated",
        )
    )


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct window's ``words``, ``item_ids`` and a ``span`` guaranteed to detect it.

    Spans of short items are rounded down to a power of two to limit the number of schemes.
    """
    window_starts = f"sequence(1, greatest(size(words) - {window_size} + 1, 1))"
    rounded_span = "shiftleft(1, length(bin(size(words))) - 1)"
    return (
        benchmark.selectExpr("item_id", f"{_WORDS} AS words")
        .selectExpr(
            "*", f"explode(IF(size(words) > 0, {window_starts}, NULL)) AS start"
        )
        .groupBy(*named_columns(words=f"slice(words, start, {window_size})"))
        .agg(*named_columns(item_ids="collect_set(item_id)"))
        .selectExpr(
            "*",
            f"IF(size(words) = {window_size}, {window_size}, {rounded_span}) AS span",
        )
    )


def _split_into_segments(docs: DataFrame, window_size: int) -> DataFrame:
    """Split documents into overlapping segments so that every window fits within at least one."""
    segments = (
        ensure_parallelism(docs.select("doc_id", "text"))
        .selectExpr(f"{_ROW_KEY} AS row", f"{_WORDS} AS words")
        .selectExpr("*", "CAST(size(words) AS long) AS n_words", "0 AS base")
    )
    for size in SEGMENT_WORDS:
        with_offsets = segments.selectExpr(
            "*", f"explode(sequence(0, size(words), {size})) AS cut"
        )
        words_sql = f"slice(words, cut + 1, {size + window_size - 1}) AS words"
        segments = with_offsets.selectExpr(
            "row", "n_words", "base + cut AS base", words_sql
        )
    return segments


def _anchor_fingerprints(windows: DataFrame, scheme: Winnowing) -> DataFrame:
    """Return a ``fingerprint`` and its offset ``lead`` for each window with the scheme's span."""
    prefixes = windows.where(f"span = {scheme.span}").selectExpr(
        "size(words) AS length", "slice(words, 1, span) AS words"
    )
    return compute_fingerprints(prefixes, [scheme], 1).selectExpr(
        "fingerprint", "at AS lead", "length"
    )


def _candidate_passages(
    segments: DataFrame, windows: DataFrame, schemes: Sequence[Winnowing]
) -> DataFrame:
    """Extract each ``passage`` that aligns with a benchmark window on a shared fingerprint."""
    anchors = reduce(
        DataFrame.union, (_anchor_fingerprints(windows, scheme) for scheme in schemes)
    )
    fingerprints = compute_fingerprints(segments, schemes, SEGMENT_WORDS[-1])
    return (
        join_materialized(
            fingerprints, anchors.distinct(), ["fingerprint"], "inner", "row.doc_id"
        )
        .where("lead <= at AND at - lead + length <= size(words)")
        .selectExpr(
            "row",
            "n_words",
            "base + at - lead AS start",
            "base + at - lead + length AS end",
            "concat_ws(' ', slice(words, at - lead + 1, length)) AS passage",
        )
    )
