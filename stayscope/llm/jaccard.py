"""Exact Jaccard similarity join on word shingles.

Shingle sets are deduplicated, then assigned to size-banded tiles (see ``tiles``). Within a tile,
the Hamming distance between two bitmap signatures gives an upper bound on the pair's overlap. Only
pairs that pass this filter are verified by intersecting their sorted arrays.

Connected components don't require every edge. Each tile's members are first compared only with its
pivot, and a second pass compares the pairs that are not yet connected. A large group of
near-duplicates therefore costs about one comparison per document, with no loss of connectivity.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from stayscope.functions.expressions import named_columns
from stayscope.llm.components import connected_components
from stayscope.llm.frames import join_materialized, ensure_parallelism
from stayscope.llm.shingles import SimilarityConfig, overlap
from stayscope.llm.tasks import Columns, map_chunks
from stayscope.llm.tiles import TILE, build_shingle_sets, assign_tiles
from stayscope.operators.joins import lookup_join
from stayscope.sources.scratch import materialized

# Large tiles are split into cells of roughly CELL_SIDE probes by CELL_SIDE members.
CELL_SIDE = 256


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Grouping is transitive. Null or blank text has no shingles and is never matched, nor are rows
    with a null id. Duplicate rows are preserved; different texts with the same id share matches.
    """
    return JaccardJoin.of(docs, similarity).groups()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each group, unchanged, and deduplicate repeated rows.

    Rows with a null id belong to no group and are always kept.
    """
    duplicate_ids = materialized(
        near_duplicate_groups(docs, similarity)
        .groupBy("doc_id")
        .agg(*named_columns(rows="count(*)", stays="bool_or(doc_id = component_id)"))
        .where("rows > 1 OR NOT stays")
    )
    keyed_docs = docs.selectExpr("doc_id", "struct(*) AS row")
    result = join_materialized(
        keyed_docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicate_ids.where("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = join_materialized(
            keyed_docs, repeated_ids, ["doc_id"], "left_semi"
        )
        deduplicated = repeated_docs.groupBy("doc_id", "row.text").agg(
            *named_columns(row="first(row)")
        )
        result = result.union(deduplicated.drop("text"))
    return result.select("row.*")


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized intermediate tables of the join, shared by ``groups`` and ``links``."""

    similarity: SimilarityConfig
    texts: DataFrame
    sets: DataFrame
    distinct_sets: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> "JaccardJoin":
        """Build shingle sets from the ``doc_id`` and ``text`` columns and assign them to tiles."""
        texts = ensure_parallelism(
            docs.selectExpr("CAST(doc_id AS long) AS id", "text")
        )
        sets = materialized(build_shingle_sets(texts, similarity))
        distinct_sets = materialized(
            sets.where("id IS NOT NULL AND size > 0")
            .groupBy(
                "digest",
                "size",
                "home_band",
                "band_end",
                "home_signature",
                "guest_signature",
            )
            .agg(*named_columns(id="min(id)"))
        )
        members = materialized(assign_tiles(sets, distinct_sets, similarity))
        return cls(similarity, texts, sets, distinct_sets, members)

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and its shingle set's ``representative``."""
        return self._per_row(
            self.distinct_sets.selectExpr("digest", "id AS label"), "representative"
        )

    def links(self) -> DataFrame:
        """Return all similar representative pairs (``low`` < ``high``) with their ``jaccard``."""
        all_probes = self.members.selectExpr(
            "*", "id AS label", "true AS is_probe", "n_members AS n_probes"
        )
        return self._compare(all_probes).selectExpr(
            "probe AS low", "member AS high", "shared / (sizes - shared) AS jaccard"
        )

    def groups(self) -> DataFrame:
        """See ``near_duplicate_groups``."""
        with_pivots = self.members.selectExpr(
            "*", "id AS label", "id = pivot AS is_probe", "1 AS n_probes"
        )
        components = connected_components(
            self._compare(with_pivots).select("probe", "member")
        )
        unresolved = _mark_probes(
            _with_component_labels(self.members.where("n_members > 2"), components)
        )
        new_edges = materialized(
            self._compare(materialized(unresolved)).select("probe", "member")
        )
        if not new_edges.isEmpty():
            components = connected_components(components.union(new_edges))
        labels = _with_component_labels(self.distinct_sets, components).select(
            "digest", "label"
        )
        return self._per_row(labels, "component_id")

    def _per_row(self, labels: DataFrame, name: str) -> DataFrame:
        doc_digests = self.sets.select("id", "size", "digest")
        return lookup_join(
            doc_digests, labels, ["digest"], "left", spread_by="id"
        ).selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            f"IF(id IS NULL, NULL, coalesce(label, id)) AS {name}",
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        """Return similar (``probe``, ``member``) pairs that share a tile but not a ``label``."""
        pairs = materialized(self._candidates(members))
        candidate_ids = pairs.selectExpr(
            "explode(array(probe, member)) AS id"
        ).distinct()
        texts = materialized(
            join_materialized(self.texts, candidate_ids, ["id"], "left_semi").distinct()
        )
        with_member_text = lookup_join(
            pairs, texts.toDF("member", "first"), ["member"], spread_by="probe"
        )
        text_pairs = lookup_join(
            with_member_text,
            texts.toDF("probe", "second"),
            ["probe"],
            spread_by="member",
            sampled=pairs,
        )
        similarity = self.similarity

        def compute_overlaps(rows: pa.RecordBatch) -> Columns:
            member_sets = similarity.sets(rows["first"])
            probe_sets = similarity.sets(rows["second"])
            return {
                "probe": rows["probe"],
                "member": rows["member"],
                "shared": map(overlap, member_sets, probe_sets),
                "sizes": member_sets.lengths + probe_sets.lengths,
            }

        overlaps = map_chunks(
            text_pairs,
            compute_overlaps,
            "probe long, member long, shared long, sizes long",
        )
        return overlaps.where(self._suffices("shared", "sizes"))

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs that pass the size, positional and bitmap signature filters."""

        def hash_bucket_sql(count_col: str) -> str:
            return f"pmod(hash(set.id), ceil({count_col} / {CELL_SIDE}))"

        def explode_buckets_sql(count_col: str) -> str:
            return f"explode(sequence(0, ceil({count_col} / {CELL_SIDE}) - 1))"

        with_struct = members.selectExpr(
            "*", "struct(id, size, reach, label, is_probe, signature) AS set"
        )
        probe_side = with_struct.where("set.is_probe").selectExpr(
            *TILE,
            f"{hash_bucket_sql('n_probes')} AS x",
            f"{explode_buckets_sql('n_members')} AS y",
            "set AS a",
        )
        member_side = with_struct.selectExpr(
            *TILE,
            f"{explode_buckets_sql('n_probes')} AS x",
            f"{hash_bucket_sql('n_members')} AS y",
            "set AS b",
        )
        prefilter = (
            "a.label != b.label AND (a.id < b.id OR NOT b.is_probe)"
            " AND a.size <= b.reach AND b.size <= a.reach"
        )
        xor_popcounts = "zip_with(a.signature, b.signature, (p, q) -> bit_count(p ^ q))"
        max_overlap = f"(a.size + b.size - aggregate({xor_popcounts}, 0L, (sum, n) -> sum + n)) DIV 2"
        return (
            probe_side.join(member_side, [*TILE, "x", "y"])
            .where(
                f"IF({prefilter}, {self._suffices(max_overlap, 'a.size + b.size')}, false)"
            )
            .selectExpr("a.id AS probe", "b.id AS member")
            .distinct()
        )

    def _suffices(self, shared: str, sizes: str) -> str:
        min_ratio = self.similarity.overlap_share
        return (
            f"({shared}) * {min_ratio.denominator} >= ({sizes}) * {min_ratio.numerator}"
        )


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "id", "left")
    return joined.selectExpr(*rows.columns, "coalesce(component, id) AS label")


def _mark_probes(members: DataFrame) -> DataFrame:
    """Keep tiles with multiple components, marking members outside the largest as probes."""
    multi_component_tiles = (
        members.groupBy(*TILE, "label")
        .count()
        .groupBy(*TILE)
        .agg(
            *named_columns(
                largest="max(struct(count, label)).label",
                n_probes="sum(count) - max(count)",
            )
        )
        .where("n_probes > 0")
    )
    joined = join_materialized(
        members, multi_component_tiles, TILE, "inner", spread_by="id"
    )
    return joined.selectExpr("*", "label != largest AS is_probe")
