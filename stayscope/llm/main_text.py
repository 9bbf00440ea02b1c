"""Extract the main text of a page by labelling its text blocks with a minimum cut.

Each block's log odds of being content, derived from its features and the surrounding markup, set
its source or sink capacity. Consecutive blocks and DOM siblings are connected by smoothness edges
that penalise giving them different labels. As a result, a short line inside an article is kept,
while a long one surrounded by menus is dropped.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.frames import ensure_parallelism
from stayscope.llm.html_blocks import (
    HEADINGS,
    Block,
    Region,
    split_blocks,
    tree_distance,
)
from stayscope.llm.min_cut import find_source_side
from stayscope.llm.tasks import Columns, map_chunks, with_computed_columns

SAMPLE_PAGES = 1000

# Each feature's contribution to a block's log odds of being content, before training.
PRIOR_WEIGHTS = {
    "any": -0.5,
    "under 30 characters": -0.5,
    "80 characters": 1.0,
    "200 characters": 1.0,
    "ends a sentence": 1.0,
    "mostly links": -3.0,
    "paragraph": 1.0,
    "heading": 1.0,
    "list item": -0.25,
}

# Strength of the L2 regularisation towards the prior weights, per labelled block.
PRIOR_STRENGTH = 0.05

# The remaining costs are also expressed as log odds.
MAX_SHAPE_ODDS = 3.0
REGION_ODDS = {
    Region.FURNITURE: -9.0,
    Region.FORM: -9.0,
    Region.UNMARKED: 0.0,
    Region.CONTENT_CLASS: 2.0,
    Region.MAIN: 4.0,
    Region.ARTICLE: 8.0,
}
NEIGHBOUR_COST_BY_DISTANCE = (1.5, 1.5, 1.5, 1.0, 0.5, 0.25, 0.1)
SIBLING_COST = 0.5

# Headings that start a comment section or a list of related articles.
_APPENDIX_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?:?|leave a (comment|reply)"
    r"|related (articles|posts|stories)",
    re.IGNORECASE,
)

# Capacities are scaled to integers so that the max-flow computation is exact.
_CAPACITY_SCALE = 100


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression model that predicts whether a block is content; one weight per feature."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls, pages: DataFrame, sample_pages: int = SAMPLE_PAGES
    ) -> "BlockClassifier":
        """Train on ``sample_pages`` distinct pages, sampled by a hash of their ``html``.

        Labels come from pages with article markup. If there are none, the prior weights are used.
        """
        hashed_pages = pages.selectExpr("html", "xxhash64(html) AS lot")
        sampled_hashes = (
            hashed_pages.select("lot").distinct().orderBy("lot").limit(sample_pages)
        )
        max_hash = sampled_hashes.agg(F.max("lot")).scalar()
        sample = hashed_pages.where(F.col("lot") <= max_hash).select("html").distinct()
        partial_counts = map_chunks(
            sample, _count_labelled, "shape int, is_content int, blocks long"
        )
        counts = partial_counts.groupBy("shape", "is_content").sum("blocks").collect()
        return (
            cls(_fit_logistic_regression(*np.array(sorted(counts)).T))
            if counts
            else cls()
        )

    @cached_property
    def odds_by_shape(self) -> list[float]:
        log_odds = _unpack_features(np.arange(2 ** len(self.weights))) @ self.weights
        return log_odds.clip(-MAX_SHAPE_ODDS, MAX_SHAPE_ODDS).tolist()


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add the main ``text`` of each row's ``html`` and its length in code points, ``n_chars``.

    Blocks are joined with a single space. Null, empty and boilerplate-only pages yield empty text.
    Each row is processed independently, including duplicates. Existing ``text`` and ``n_chars``
    columns are overwritten.
    """

    def extract(htmls: pa.Array) -> Columns:
        texts = [main_text(html, classifier) for html in _decode_html(htmls)]
        return {"text": texts, "n_chars": map(len, texts)}

    return with_computed_columns(
        ensure_parallelism(pages), F.col("html"), extract, "text string, n_chars long"
    )


def main_text(html: str, classifier: BlockClassifier = BlockClassifier()) -> str:
    blocks = split_blocks(html)
    terminal_capacities = [
        round(
            _CAPACITY_SCALE
            * (classifier.odds_by_shape[_feature_mask(block)] + log_odds)
        )
        for block, log_odds in zip(blocks, _region_odds(blocks))
    ]
    is_content = find_source_side(terminal_capacities, _smoothness_edges(blocks))
    return " ".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _region_odds(blocks: Sequence[Block]) -> list[float]:
    """Return the log odds that each block gets from its region.

    The page's highest-ranked region keeps its own log odds. Lower-ranked content and unmarked
    regions are penalised by their difference from it.
    """
    regions = list(_regions(blocks))
    best_region = max([Region.UNMARKED, *regions])
    log_odds = {
        region: (
            base - REGION_ODDS[best_region]
            if Region.UNMARKED <= region < best_region
            else base
        )
        for region, base in REGION_ODDS.items()
    }
    return [log_odds[region] for region in regions]


def _regions(blocks: Sequence[Block]) -> Iterator[Region]:
    """Yield each block's region. Sections such as 'Comments' outside an article are boilerplate."""
    heading = None
    for i, (text, _, element) in enumerate(blocks):
        is_heading = element.tag in HEADINGS
        if heading:
            is_peer = (
                is_heading
                and element.parent is heading.parent
                and element.tag <= heading.tag
            )
            heading = (
                None if is_peer or i >= (heading.parent.end or len(blocks)) else heading
            )
        is_candidate = (
            is_heading and element.tag != "h1" and element.region != Region.ARTICLE
        )
        if is_candidate and not heading and _APPENDIX_HEADING.fullmatch(text):
            heading = element
        yield Region.FURNITURE if heading else element.region


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    max_distance = len(NEIGHBOUR_COST_BY_DISTANCE) - 1
    last_index_by_key = {}
    for i, (_, _, element) in enumerate(blocks):
        if i:
            distance = tree_distance(blocks[i - 1].element, element, max_distance)
            yield i - 1, i, round(
                _CAPACITY_SCALE * NEIGHBOUR_COST_BY_DISTANCE[distance]
            )
        sibling_key = (element.parent, element.tag)
        if last_index_by_key.get(sibling_key, i) < i - 1:
            yield last_index_by_key[sibling_key], i, round(
                _CAPACITY_SCALE * SIBLING_COST
            )
        last_index_by_key[sibling_key] = i


def _feature_mask(block: Block) -> int:
    """Encode the block's features as a bitmask, in the order of ``PRIOR_WEIGHTS``."""
    n_chars, tag = len(block.text), block.element.tag
    return (
        1
        | (n_chars < 30) << 1
        | (n_chars >= 80) << 2
        | (n_chars >= 200) << 3
        | (block.text[-1] in '.!?…。”"') << 4
        | (2 * block.link_chars > n_chars) << 5
        | (tag in ("p", "blockquote", "pre")) << 6
        | (tag in HEADINGS) << 7
        | (tag == "li") << 8
    )


def _unpack_features(masks: np.ndarray) -> np.ndarray:
    return masks[:, None] >> np.arange(len(PRIOR_WEIGHTS)) & 1


def _decode_html(htmls: pa.Array) -> Iterator[str]:
    return (
        (raw or b"").decode(errors="replace")
        for raw in htmls.cast(pa.large_binary()).to_pylist()
    )


def _count_labelled(pages: pa.RecordBatch) -> Columns:
    counts = Counter()
    for blocks in map(split_blocks, _decode_html(pages["html"])):
        labels = [int(block.element.region == Region.ARTICLE) for block in blocks]
        if any(labels):
            counts.update(zip(map(_feature_mask, blocks), labels))
    return {
        "shape": [mask for mask, _ in counts],
        "is_content": [label for _, label in counts],
        "blocks": list(counts.values()),
    }


def _fit_logistic_regression(
    masks: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    """Minimise logistic loss with an L2 penalty towards the prior. Each step lowers the objective."""
    features = _unpack_features(masks)
    sample_weights = counts / counts.sum()
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    hessian_bound = (
        features.T * sample_weights @ features / 4 + PRIOR_STRENGTH * np.eye(len(prior))
    )
    while True:
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + PRIOR_STRENGTH * (
            weights - prior
        )
        if np.abs(gradient).max() < 1e-8:
            return tuple(weights.tolist())
        weights = weights - np.linalg.solve(hessian_bound, gradient)
