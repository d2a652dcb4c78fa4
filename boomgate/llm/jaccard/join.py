"""Find similar document pairs, cluster near duplicates, and deduplicate a corpus.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of distinct
shingles. A text shorter than the shingle width is a single shingle, and a null or blank text has an empty set, which
matches nothing. Every input row is a separate document, even if its id is null or duplicated. Ids are integers.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.llm.jaccard.fragments import (
    TileEdges,
    join_segments,
    compute_fragment_boundaries,
    segments,
)
from boomgate.llm.jaccard.sets import ShingleSets, row_key, shingle_sets
from boomgate.llm.jaccard.tiles import rank_shingles, seats, find_unresolved_sets
from boomgate.llm.removal import drop_rows_by_key
from boomgate.operators.components import connected_components
from boomgate.operators.skew import salted_join, with_group_aggregates
from boomgate.storage.scratch import Scratch, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Documents match when intersection / union >= ``threshold``.

    ``fragments`` and ``block_sets`` only tune performance and do not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    fragments: int = 8
    block_sets: int = 512

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.fragments, self.block_sets) < 1
        ):
            raise ValueError(
                f"The threshold must be in (0, 1] and the other settings positive: {self}"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _build_ranked_sets(
    docs: DataFrame,
    doc_id: str,
    text: str,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> tuple[ShingleSets, DataFrame]:
    """Return the corpus's shingle sets and the ranked candidate sets, materializing the latter in ``scratch``."""
    threshold = similarity.exact_threshold
    sets = shingle_sets(
        docs,
        doc_id,
        text,
        similarity.shingle_words,
        threshold,
        Scratch(docs.sparkSession),
    )
    with Scratch(docs.sparkSession) as temp_scratch:
        return sets, scratch.materialize(
            rank_shingles(temp_scratch.materialize(sets.contenders), threshold)
        )


def _similarity_join(
    ranked_sets: DataFrame,
    similarity: SimilarityConfig,
    output_fn: Callable[[TileEdges], Iterable[dict]],
    columns: list[str],
    *,
    first_blocks_only: bool = False,
) -> tuple[DataFrame, bool]:
    """Self-join the ranked sets and apply ``output_fn`` to each tile's edges.

    Return a DataFrame of the resulting integer ``columns``, and whether it is guaranteed to cover all edges.
    """
    threshold = similarity.exact_threshold
    with Scratch(ranked_sets.sparkSession) as scratch:
        assignments = seats(
            ranked_sets,
            threshold,
            similarity.block_sets,
            scratch,
            first_blocks_only=first_blocks_only,
        )
        set_segments = segments(
            assignments.join(ranked_sets, "node"),
            compute_fragment_boundaries(ranked_sets, similarity.fragments),
        )
        tile_results = join_segments(
            set_segments,
            threshold,
            output_fn,
            ", ".join(f"{name} array<long>" for name in columns),
        )
        is_complete = (
            not first_blocks_only or assignments.filter("piece <> 0").isEmpty()
        )
        return (
            materialize(tile_results.select(F.inline(F.arrays_zip(*columns)))),
            is_complete,
        )


def _edges_to_pairs(links: TileEdges) -> Iterator[dict]:
    yield {
        "left_node": links.nodes[links.left],
        "right_node": links.nodes[links.right],
        "n_common": links.overlaps.astype(np.int64),
        "n_either": links.sizes[links.left] + links.sizes[links.right] - links.overlaps,
    }


def _edges_to_forest(links: TileEdges) -> Iterator[dict]:
    """Reduce a tile's edges to each node's component root and number of matching documents.

    The output has one entry per non-isolated node, regardless of the tile's edge density.
    """
    roots = np.arange(len(links.nodes))
    while not np.array_equal(left := roots[links.left], right := roots[links.right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    n_links = np.zeros(len(roots), np.int64)
    np.add.at(n_links, links.left, links.copies[links.right])
    np.add.at(n_links, links.right, links.copies[links.left])
    has_edges = n_links > 0
    yield {
        "node": links.nodes[has_edges],
        "root": links.nodes[roots[has_edges]],
        "n_links": n_links[has_edges],
    }


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all pairs of distinct shingle sets that meet the similarity threshold.

    The output columns are ``left_id``, ``right_id``, ``n_common``, ``n_either`` and ``jaccard``. Documents with
    identical sets are represented by their smallest id, the ``representative_id`` in ``duplicate_groups``.
    """
    with Scratch(docs.sparkSession) as scratch:
        sets, ranked_sets = _build_ranked_sets(docs, doc_id, text, similarity, scratch)
        pairs, _ = _similarity_join(
            ranked_sets,
            similarity,
            _edges_to_pairs,
            ["left_node", "right_node", "n_common", "n_either"],
        )
    for side, other_side in (("left", "right"), ("right", "left")):
        id_lookup = sets.nodes.selectExpr(
            f"node AS {side}_node", f"first.doc_id AS {side}_id"
        )
        pairs = salted_join(
            pairs, id_lookup, [f"{side}_node"], "inner", spread_by=f"{other_side}_node"
        )
    return pairs.selectExpr(
        "IF(left_id > right_id, right_id, left_id) AS left_id",
        "IF(left_id > right_id, left_id, right_id) AS right_id",
        "n_common",
        "n_either",
        "n_common / n_either AS jaccard",
    )


def _cluster_documents(
    docs: DataFrame,
    doc_id: str,
    text: str,
    similarity: SimilarityConfig,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Cluster documents into the connected components of the similarity graph.

    Return the documents, and one row per fingerprint with its ``first`` document, its component's canonical
    document (``leader``) and its ``n_links``.
    """
    columns = ["node", "root", "n_links"]
    with Scratch(docs.sparkSession) as scratch:
        sets, ranked_sets = _build_ranked_sets(docs, doc_id, text, similarity, scratch)
        forest, is_complete = _similarity_join(
            ranked_sets,
            similarity,
            _edges_to_forest,
            columns,
            first_blocks_only=not count_links,
        )
        components = connected_components(forest.select("node", "root"))
        if not is_complete:
            unresolved = find_unresolved_sets(
                ranked_sets,
                components,
                similarity.exact_threshold,
                similarity.block_sets,
                scratch,
            )
            remaining_forest, _ = _similarity_join(
                scratch.materialize(unresolved), similarity, _edges_to_forest, columns
            )
            components = connected_components(
                components.union(remaining_forest.select("node", "root"))
            )

    members = components.join(sets.nodes.select("node", "first"), "node")
    with_leaders = with_group_aggregates(
        members, ["component"], {"leader": F.min("first")}, spread_by="node"
    )
    nodes = sets.nodes.join(with_leaders.select("node", "leader"), "node", "left")
    n_links_sql = "bigint(NULL)"
    if count_links:
        nodes = nodes.join(
            forest.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        n_links_sql = "coalesce(n_links, 0) + copies - 1"
    leader_sql = "coalesce(leader, first) AS leader"
    return sets.documents, nodes.selectExpr(
        "fingerprint", "first", leader_sql, f"{n_links_sql} AS n_links"
    )


def duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign documents to near-duplicate groups.

    Return one row per document, with only these columns:

    - ``doc_id`` and ``n_shingles``, the size of its shingle set;
    - ``component_id``: the smallest id in its connected component, including its own; null only if all are null;
    - ``n_links``: the number of other documents it matches directly;
    - ``representative_id``: the smallest id among documents with an identical shingle set.

    With ``count_links=False`` the groups are the same, ``n_links`` is null, and large near-duplicate groups are
    much cheaper to process.
    """
    documents, nodes = _cluster_documents(docs, doc_id, text, similarity, count_links)
    return salted_join(
        documents, nodes, ["fingerprint"], "left", spread_by="row"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links" if count_links else "n_links",
        "coalesce(first.doc_id, doc_id) AS representative_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each near-duplicate group, preserving all columns.

    Texts without words match nothing, so they are only deduplicated when both id and text are identical.
    """
    documents, nodes = _cluster_documents(
        docs, doc_id, text, similarity, count_links=False
    )
    leaders = nodes.filter("first = leader").select("leader.doc_id", "leader.row_key")
    retained_keys = leaders.union(
        documents.filter("fingerprint IS NULL").select("doc_id", "row_key")
    )
    key = F.struct(
        F.col(doc_id).cast("long").alias("doc_id"),
        row_key(doc_id, text).alias("row_key"),
    )
    all_keys, retained_keys = (
        df.select(F.struct("doc_id", "row_key").alias("key"))
        for df in (documents, retained_keys)
    )
    return drop_rows_by_key(
        docs,
        key,
        all_keys,
        all_keys.distinct().join(retained_keys, "key", "anti"),
        one_per_key=True,
    )
