"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

1. PartEnum signatures assign documents to neighbourhoods (candidate blocks) such that every similar pair shares one.
2. Identical shingle sets are deduplicated by digest, and each duplicate gets an edge to its representative.
3. A neighbourhood that fits in one task is a single *tile*, whose intersection sizes come from one matrix product.
4. Members of larger neighbourhoods are re-blocked by individual shingles, which separates texts that only share
   boilerplate. A neighbourhood that is still large is usually dominated by one cluster of near-duplicates. It is
   split into chunks, and a tree of tiles connects that cluster. Members left outside the cluster are then compared
   with all other members, tile by tile.

Every edge that could change a cluster is checked, and a tile emits at most one edge per member instead of all pairs.
``find_similar_pairs`` returns every edge instead, which is only practical when near-duplicate clusters are small.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgercast.llm.arrays import CHUNK_BYTES, Ragged, run_offsets
from ledgercast.llm.components import connected_components
from ledgercast.llm.frames import (
    broadcast_if_small,
    lookup_join,
    materialize,
    exclude_keys,
)
from ledgercast.llm.neighbourhoods import with_leaders
from ledgercast.llm.partenum import Similarity

DEFAULT_SIMILARITY = Similarity()
# Approximate upper bound on members per chunk, regardless of how short their texts are.
_MAX_CHUNK_MEMBERS = 800
_MAX_MATRIX_CELLS = 1 << 22


class SimilarPairs(NamedTuple):
    """The result of the similarity join.

    ``pairs`` has one row per pair of similar shingle sets: ``doc_id``, the smaller id ``other``, and their
    ``jaccard`` index. Identical sets appear only under their smallest id, and ``copies`` maps each remaining
    ``doc_id`` to that ``original``.
    """

    pairs: DataFrame
    copies: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    task_bytes: int = CHUNK_BYTES,
) -> SimilarPairs:
    """Return all pairs of similar documents. Rows with a null id or no words never match."""
    _, unique_sets, duplicates = _deduplicate_candidates(docs, similarity, task_bytes)
    chunk = F.pmod(F.xxhash64("digest"), "n_chunks")
    all_chunks = F.sequence(F.lit(0), F.col("n_chunks") - 1)
    tile_groups = _group_by_tile(
        _build_neighbourhood_members(unique_sets, task_bytes),
        F.transform(all_chunks, lambda other: _tile_key(chunk, other)),
    )
    pairs = tile_groups.applyInArrow(
        lambda tile: _compute_tile_pairs(tile, similarity),
        "doc_id long, other long, jaccard double",
    )
    return SimilarPairs(pairs.distinct(), duplicates.distinct())


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    task_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Rows with no words or a null id have no edges, and a null id gives a null ``component_id``. Rows that share an id
    are treated as one document with the union of their edges. Each task holds about ``task_bytes`` of text at a time.
    """
    docs_with_leaders, roots = _find_candidates_and_components(
        docs, similarity, task_bytes
    )
    clustered = docs_with_leaders.join(
        broadcast_if_small(roots), F.col("doc_id") == F.col("node"), "left"
    )
    return clustered.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    task_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Keep the rows with the smallest id in each ``cluster_near_duplicates`` cluster, and all rows with a null id."""
    _, roots = _find_candidates_and_components(docs, similarity, task_bytes)
    return exclude_keys(docs, F.col("doc_id"), roots.select("node"))


def _deduplicate_candidates(
    docs: DataFrame, similarity: Similarity, task_bytes: int
) -> tuple[DataFrame, ...]:
    """Return all rows with their leaders, the distinct sets with a leader, and edges from duplicates to those sets."""
    docs_with_leaders = materialize(
        with_leaders(docs, similarity, similarity.partition_signatures, task_bytes),
        "signed",
    )
    candidates = docs_with_leaders.filter(F.size("leaders") > 0)
    aggregations = (
        F.min("doc_id").alias("doc_id"),
        F.first("leaders").alias("leaders"),
        F.first("text").alias("text"),
    )
    unique_sets = materialize(
        candidates.groupBy("digest").agg(*aggregations), "candidate-sets"
    )
    originals = materialize(
        unique_sets.select("digest", F.col("doc_id").alias("original")), "originals"
    )
    doc_to_original = lookup_join(
        candidates.select("digest", "doc_id"), originals, ["digest"], "doc_id"
    )
    return (
        docs_with_leaders,
        unique_sets,
        doc_to_original.filter("doc_id <> original").select("doc_id", "original"),
    )


def _find_candidates_and_components(
    docs: DataFrame, similarity: Similarity, task_bytes: int
) -> tuple[DataFrame, DataFrame]:
    docs_with_leaders, unique_sets, duplicates = _deduplicate_candidates(
        docs, similarity, task_bytes
    )
    members = _build_neighbourhood_members(unique_sets, task_bytes)
    single_tile = F.array(_tile_key(F.lit(0), F.lit(0)))
    edges = duplicates.union(
        _find_edges_in_tiles(members.filter("n_chunks <= 2"), single_tile, similarity)
    )
    overflow_digests = members.filter("n_chunks > 2").select("digest")
    if not overflow_digests.isEmpty():
        overflow_docs = materialize(
            unique_sets.join(overflow_digests, "digest", "left_semi").select(
                "doc_id", "text"
            ),
            "crowd",
        )
        reblocked = materialize(
            with_leaders(
                overflow_docs, similarity, similarity.shingle_signatures, task_bytes
            ),
            "signed",
        )
        edges = edges.union(
            _find_edges_chunked(
                _build_neighbourhood_members(reblocked, task_bytes), similarity
            )
        )
    return docs_with_leaders, connected_components(edges)


def _build_neighbourhood_members(shingle_sets: DataFrame, task_bytes: int) -> DataFrame:
    """Return one row per set and neighbourhood, skipping neighbourhoods with a single member.

    ``share`` is the fraction of a chunk that the set occupies, and ``n_chunks`` is the neighbourhood's chunk count.
    """
    chunk_fraction = F.greatest(
        F.octet_length("text") * 2.0 / task_bytes, F.lit(1 / _MAX_CHUNK_MEMBERS)
    )
    members = shingle_sets.withColumn(
        "share", F.least(chunk_fraction, F.lit(1.0))
    ).withColumn("leader", F.explode("leaders"))
    sizes = members.groupBy("leader").agg(
        F.count("*").alias("n"), F.ceil(F.sum("share")).alias("n_chunks")
    )
    sizes = materialize(sizes.filter("n > 1").drop("n"), "neighbourhoods")
    return lookup_join(members.drop("leaders"), sizes, ["leader"], "digest")


def _find_edges_chunked(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Find edges in neighbourhoods of any size, in O(members * members outside the largest cluster)."""
    chunk, last_chunk = F.pmod(F.xxhash64("digest"), "n_chunks"), F.col("n_chunks") - 1
    tree_edges = F.filter(
        F.array(chunk, 2 * chunk + 1, 2 * chunk + 2),
        lambda child: child.between(F.sign(last_chunk), last_chunk),
    )
    tree_tiles = F.transform(
        tree_edges, lambda child: _tile_key(F.floor((child - 1) / 2), child)
    )
    edges = _find_edges_in_tiles(members, tree_tiles, similarity)
    overflow_members = members.filter("n_chunks > 2")
    if overflow_members.isEmpty():
        return edges

    roots = broadcast_if_small(connected_components(edges))
    overflow_members = overflow_members.join(
        roots, F.col("doc_id") == F.col("node"), "left"
    ).withColumn("root", F.coalesce("root", "doc_id"))
    cluster_stats = (
        overflow_members.groupBy("leader", "root")
        .agg(F.sum("share").alias("size"))
        .groupBy("leader")
        .agg(
            F.count("*").alias("n_groups"),
            F.max_by("root", "size").alias("main_root"),
            F.ceil(F.max("size")).alias("n_inside"),
            F.ceil(F.sum("size") - F.max("size")).alias("n_outside"),
        )
        .filter("n_groups > 1")
    )
    members_with_stats = lookup_join(
        overflow_members,
        materialize(cluster_stats, "main-groups"),
        ["leader"],
        "digest",
    )
    # Chunks outside the largest cluster are numbered first and paired with every chunk; the rest pair only with those.
    is_outside = F.col("root") != F.col("main_root")
    digest_hash = F.xxhash64("digest")
    n_outside = F.col("n_outside")
    chunk = F.when(is_outside, F.pmod(digest_hash, n_outside)).otherwise(
        n_outside + F.pmod(digest_hash, "n_inside")
    )
    paired_chunks = F.sequence(
        F.lit(0), n_outside + F.when(is_outside, F.col("n_inside")).otherwise(0) - 1
    )
    return edges.union(
        _find_edges_in_tiles(
            members_with_stats,
            F.transform(paired_chunks, lambda other: _tile_key(chunk, other)),
            similarity,
        )
    )


def _tile_key(chunk: Column, other_chunk: Column) -> Column:
    return F.struct(
        F.least(chunk, other_chunk).alias("low_chunk"),
        F.greatest(chunk, other_chunk).alias("high_chunk"),
    )


def _group_by_tile(members: DataFrame, tiles: Column) -> GroupedData:
    return members.select("leader", F.inline(tiles), "doc_id", "text").groupBy(
        "leader", "low_chunk", "high_chunk"
    )


def _find_edges_in_tiles(
    members: DataFrame, tiles: Column, similarity: Similarity
) -> DataFrame:
    """Replicate each member to its ``tiles`` and emit an edge to the smallest id in its component within each tile."""
    edges = _group_by_tile(members, tiles).applyInArrow(
        lambda tile: _compute_tile_edges(tile, similarity), "doc_id long, other long"
    )
    return materialize(edges, "links")


def _compute_tile_pairs(tile: pa.Table, similarity: Similarity) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    shingle_sets = similarity.shingle_sets(tile["text"])
    overlaps = _intersection_sizes(shingle_sets)
    size_sums = np.add.outer(shingle_sets.lengths, shingle_sets.lengths)
    pairs = (
        similarity.reached(overlaps, size_sums) & np.greater.outer(ids, ids)
    ).nonzero()
    jaccard = overlaps[pairs] / (size_sums - overlaps)[pairs]
    return pa.table(
        {"doc_id": ids[pairs[0]], "other": ids[pairs[1]], "jaccard": jaccard}
    )


def _compute_tile_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    shingle_sets = similarity.shingle_sets(tile["text"])
    adjacency = similarity.reached(
        _intersection_sizes(shingle_sets),
        np.add.outer(shingle_sets.lengths, shingle_sets.lengths),
    )
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for source in ids.argsort():
        frontier = [source] if unvisited[source] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[source], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"doc_id": ids[roots != ids], "other": roots[roots != ids]})


def _intersection_sizes(shingle_sets: Ragged) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, multiplying their incidence matrix in blocks."""
    n_sets = len(shingle_sets.lengths)
    order = shingle_sets.values.argsort()
    doc_freqs = np.diff(run_offsets(shingle_sets.values[order]))
    set_indices = shingle_sets.owners[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    postings = Ragged.of_lengths(set_indices, doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    block_size = max(_MAX_MATRIX_CELLS // n_sets, 1)
    for start in range(0, len(postings.lengths), block_size):
        offsets = postings.offsets[start : start + block_size + 1]
        block = np.zeros((len(offsets) - 1, n_sets), np.float32)
        block[
            Ragged(set_indices, offsets).owners, set_indices[offsets[0] : offsets[-1]]
        ] = 1
        overlaps += (block.T @ block).astype(np.int64)
    return overlaps
