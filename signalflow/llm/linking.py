"""Cluster similar documents by signature, without enumerating the pairs within a cluster.

1. Documents with the same `Similarity` digest and size are treated as exact duplicates and
   represented by the one with the smallest id.
2. The smallest id among the documents that share a signature is their pivot. Each pivot is then
   mapped to its own smallest pivot, which forms candidate groups (the `hood` column). Any two
   documents that share a signature have a candidate group in common.
3. Candidate groups are verified in tiles of bounded size. Each tile returns a spanning forest of
   its matches, with one row per document.
4. A few anchor documents are replicated to every tile of a large group. Documents connected to
   the same anchor are already in one component, so only the rest are compared across tiles. A huge
   group of near-duplicates therefore takes linear work, and no edge between components is lost.
   Documents that the `Similarity` proves to have no match, such as those that only share a
   passage, are also excluded from cross-tile comparison.

To get the matching pairs themselves, use `find_similar_pairs`, which searches the same groups.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.llm.arrays import document_chunks
from signalflow.llm.columns import text_or_empty
from signalflow.llm.packed import BLOCK_SCHEMA, pack, choose_shard_count, unpack
from signalflow.operators.graph import connected_components
from signalflow.plans.lineage import materialize, materialize_with_metrics
from signalflow.plans.lookups import Lookup

TILE_BYTES = 4 * 2**20
ANCHORS = 8

# Per-document overhead added to the text size, which limits the number of short texts per tile.
DOCUMENT_BYTES = 2048

Matcher = Callable[[int, np.ndarray], np.ndarray]


class Similarity(Protocol):
    """A text similarity criterion and the signatures used to generate candidate matches."""

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a size and a 64-bit digest for each text. Texts of size 0 never match."""

    def signature_count(self, texts: int, size: int) -> float:
        """Estimate the signature count from the number of `texts` and their total `size`."""

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of text indices and 64-bit signatures."""

    def matcher(self, texts: pa.Array) -> Matcher:
        """Return an exact verifier that maps a text index and candidate indices to the matches."""

    def loners(self, docs: DataFrame, size: int) -> DataFrame:
        """Return ids of documents guaranteed to have no match in `docs` (`size` bytes in total)."""


class Links(NamedTuple):
    """The matching `pairs` of representatives, and the `members` mapped to each representative."""

    pairs: DataFrame
    members: DataFrame


def cluster_by_similarity(
    docs: DataFrame, similarity: Similarity, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Assign each row with a non-null id to a connected component of similar documents.

    Returns `doc_id`, `size` and `component_id`, the smallest id in the component.
    """
    docs = _select_texts(docs)
    digests, representatives, members = _build_candidate_groups(
        docs, similarity, tile_bytes
    )
    verify = partial(_verify_candidates, docs, similarity)
    links = materialize(verify(_assign_primary_tiles(members)))
    if (split_members := _multi_block_members(docs, similarity, members)) is not None:
        links = links.unionByName(
            verify(_assign_cross_tiles(split_members, links, tile_bytes))
        )
    edges = links.select(F.col("doc_id").alias("src"), F.col("root").alias("dst"))
    components = connected_components(edges.where(F.col("src") != F.col("dst")))
    component = F.coalesce("component", "doc_id")
    clusters = (
        representatives.join(components, F.col("doc_id") == F.col("node"), "left")
        .where((F.col("copies") > 1) | F.isnotnull("component"))
        .select("digest", "size", component.alias("component"))
    )
    clustered_docs = Lookup.stored(clusters).join_onto(digests, ["digest", "size"])
    return clustered_docs.select("doc_id", "size", component.alias("component_id"))


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity, tile_bytes: int = TILE_BYTES
) -> Links:
    """Find all similar pairs (`doc_id`, `other_id`), smaller id first, excluding exact duplicates.

    `members` lists each row with a non-null id: `doc_id`, `size`, `representative` and `n_links`,
    the number of other rows it matches, including exact duplicates.
    """
    docs = _select_texts(docs)
    digests, representatives, members = _build_candidate_groups(
        docs, similarity, tile_bytes // 2
    )
    candidates = members.where(F.col("blocks") == 1)
    if (split_members := _multi_block_members(docs, similarity, members)) is not None:
        candidates = candidates.unionByName(split_members)
    pairs = materialize(
        _group_texts_by_tile(docs, _assign_block_pair_tiles(candidates))
        .applyInArrow(
            lambda tile: _list_links(similarity, tile), "doc_id long, other_id long"
        )
        .where(F.col("doc_id") < F.col("other_id"))
        .distinct()
    )
    docs_with_counts = Lookup.stored(_count_links(pairs, representatives)).join_onto(
        digests, ["digest", "size"]
    )
    representative = F.coalesce("representative", "doc_id").alias("representative")
    n_links = F.zeroifnull("n_links").alias("n_links")
    return Links(
        pairs, docs_with_counts.select("doc_id", "size", representative, n_links)
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()


def _build_candidate_groups(
    docs: DataFrame, similarity: Similarity, tile_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row digests, one representative per (digest, size), and their candidate groups."""
    digests, metrics = materialize_with_metrics(
        _compute_digests(docs, similarity), texts=F.count("*"), size=total("size")
    )
    representatives = materialize(
        digests.where(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("bytes", "doc_id").alias("bytes"),
            F.count("*").alias("copies"),
        )
    )
    num_shards = choose_shard_count(
        docs.sparkSession, similarity.signature_count(**metrics)
    )
    pivots = materialize(_find_pivots(docs, similarity, num_shards))
    return (
        digests,
        representatives,
        _build_neighbourhoods(pivots, representatives, tile_bytes),
    )


def _multi_block_members(
    docs: DataFrame, similarity: Similarity, members: DataFrame
) -> DataFrame | None:
    """Return members of multi-block groups that may have a match; None if no such group exists."""
    split_members = members.where(F.col("blocks") > 1)
    if not (total_bytes := split_members.agg(total("bytes")).first()[0]):
        return None
    candidate_docs = Lookup.measured(split_members.select("doc_id")).join_onto(
        docs, ["doc_id"], "left_semi"
    )
    return split_members.join(
        similarity.loners(candidate_docs, total_bytes), "doc_id", "left_anti"
    )


def _count_links(pairs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return `representative` and `n_links` for each (digest, size) with at least one match."""
    copies = F.col("copies")
    duplicate_counts = Lookup.measured(
        representatives.where(copies > 1).select("doc_id", "copies")
    )
    symmetric_pairs = pairs.union(pairs.select("other_id", "doc_id"))
    match_counts = (
        duplicate_counts.renamed("other_id", "copies")
        .join_onto(symmetric_pairs, ["other_id"])
        .groupBy("doc_id")
        .agg(F.sum(F.coalesce(copies, F.lit(1))).alias("partners"))
    )
    return (
        representatives.join(match_counts, "doc_id", "left")
        .withColumn("n_links", copies - 1 + F.zeroifnull("partners"))
        .where(F.col("n_links") > 0)
        .select("digest", "size", F.col("doc_id").alias("representative"), "n_links")
    )


def _compute_digests(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def digest_batches(batches):
        for doc_ids, texts in document_chunks(batches):
            sizes, digests = similarity.describe(texts)
            digests = digests.view(np.int64)
            byte_sizes = (
                pc.binary_length(texts).to_numpy().astype(np.int64) + DOCUMENT_BYTES
            )
            yield pa.record_batch(
                dict(doc_id=doc_ids, size=sizes, digest=digests, bytes=byte_sizes)
            )

    return docs.mapInArrow(
        digest_batches, "doc_id long, size long, digest long, bytes long"
    )


def _min_id_per_signature(
    signatures: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per record, the minimum id for its signature and whether the signature is shared."""
    groups, unique_signatures = pd.factorize(signatures)
    min_ids = np.full(len(unique_signatures), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, doc_ids.view(np.int64))
    return min_ids[groups].view(np.uint64), np.bincount(groups)[groups] > 1


def _find_pivots(docs: DataFrame, similarity: Similarity, num_shards: int) -> DataFrame:
    """Return (`doc_id`, `pivot`) for every signature that a document shares with another.

    To avoid skew from hot signatures, each chunk sends only its smallest id per signature to that
    signature's shard. The other records are partitioned by this local pivot, and receive the
    global pivot in a second shuffle.
    """

    def emit_signatures(batches):
        for doc_ids, texts in document_chunks(batches):
            positions, signatures = similarity.signatures(texts)
            doc_ids = doc_ids[positions].view(np.uint64)
            local_pivots, shared_in_chunk = _min_id_per_signature(signatures, doc_ids)
            records = np.stack([signatures, doc_ids, local_pivots, shared_in_chunk])
            partition_keys = np.where(doc_ids == local_pivots, signatures, local_pivots)
            yield from pack(records, partition_keys, num_shards).to_batches()

    def merge_local_pivots(blocks):
        signatures, doc_ids, local_pivots, shared_in_chunk = unpack(blocks, 4)
        pivots, shared_in_shard = _min_id_per_signature(signatures, local_pivots)
        is_shared = shared_in_shard | (shared_in_chunk > 0)
        return pack(
            np.stack([signatures[is_shared], doc_ids[is_shared], pivots[is_shared]]),
            local_pivots[is_shared],
            num_shards,
        )

    def propagate_pivots(blocks):
        signatures, doc_ids, pivots = unpack(blocks, 3)
        pivots, _ = _min_id_per_signature(signatures, pivots)
        pairs = pa.table(
            {"doc_id": doc_ids.view(np.int64), "pivot": pivots.view(np.int64)}
        )
        return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])

    merged_pivots = (
        docs.mapInArrow(emit_signatures, BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_local_pivots, BLOCK_SCHEMA)
    )
    return merged_pivots.groupBy("shard").applyInArrow(
        propagate_pivots, "doc_id long, pivot long"
    )


def _build_neighbourhoods(
    pivots: DataFrame, representatives: DataFrame, tile_bytes: int
) -> DataFrame:
    """Return each representative's candidate groups (`hood`) with `blocks` count and `anchors`."""
    pivot_groups = Lookup.stored(
        pivots.groupBy("doc_id").agg(F.min("pivot")).toDF("pivot", "hood")
    )
    members = materialize(
        pivot_groups.join_onto(pivots, ["pivot"])
        .select("hood", "doc_id")
        .distinct()
        .join(representatives.select("doc_id", "bytes"), "doc_id")
    )
    anchors = [
        F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed))) for seed in range(ANCHORS)
    ]
    group_stats = members.groupBy("hood").agg(
        F.count("*").alias("members"),
        _blocks_needed(tile_bytes),
        F.array(*anchors).alias("anchors"),
    )
    return Lookup.stored(group_stats.where(F.col("members") > 1)).join_onto(
        members, ["hood"], "inner"
    )


def _blocks_needed(block_bytes: float) -> Column:
    """Return an aggregate expression for the number of blocks a group needs.

    Texts are never split, so a block can hold a few of them regardless of their length.
    """
    return F.ceil(F.least(F.sum("bytes") / block_bytes, F.count("*") / ANCHORS)).alias(
        "blocks"
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _assign_primary_tiles(members: DataFrame) -> DataFrame:
    num_blocks = F.col("blocks")
    is_anchor = (num_blocks > 1) & F.array_contains("anchors", F.col("doc_id"))
    tiles = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_block_id(num_blocks))
    )
    anchor = F.when(is_anchor, F.col("doc_id")).alias("anchor")
    return members.select("doc_id", "hood", anchor, tiles.alias("tiles"))


def _assign_cross_tiles(
    split_members: DataFrame, primary_links: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign a tile to each block pair of a multi-block group, except pairs sharing an anchor."""
    doc_anchors = primary_links.groupBy("hood", "doc_id").agg(
        F.min("anchor").alias("anchor")
    )
    split_members = materialize(split_members.join(doc_anchors, ["hood", "doc_id"]))
    anchor_groups = (
        split_members.groupBy("hood", "anchor")
        .agg(_blocks_needed(tile_bytes / 2))
        .groupBy("hood")
        .agg(F.collect_list(F.struct("anchor", "blocks")).alias("sides"))
    )
    anchor = F.col("anchor")
    own_group = F.filter("sides", lambda group: group.anchor.eqNullSafe(anchor))[0]
    own_block_key = F.xxhash64(anchor.isNull(), anchor, _block_id(own_group.blocks))

    def build_tile_ids(group: Column) -> Column:
        def build_tile_id(block: Column) -> Column:
            other_block_key = F.xxhash64(group.anchor.isNull(), group.anchor, block)
            return F.xxhash64(
                F.least(own_block_key, other_block_key),
                F.greatest(own_block_key, other_block_key),
            )

        return F.transform(F.sequence(F.lit(0), group.blocks - 1), build_tile_id)

    groups_to_compare = F.filter(
        "sides", lambda group: F.coalesce(group.anchor != anchor, F.lit(True))
    )
    tiles = F.flatten(F.transform(groups_to_compare, build_tile_ids))
    members_with_groups = Lookup.stored(anchor_groups).join_onto(
        split_members, ["hood"]
    )
    return members_with_groups.select("doc_id", "hood", "anchor", tiles.alias("tiles"))


def _assign_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile to each `block` of a candidate group and one to each pair of blocks."""
    num_blocks = F.col("blocks")
    own_block = F.col("block")
    tiles = F.transform(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda other_block: F.least(own_block, other_block) * num_blocks
        + F.greatest(own_block, other_block),
    )
    members_with_block = members.withColumn("block", _block_id(num_blocks))
    return members_with_block.select("doc_id", "hood", "block", tiles.alias("tiles"))


def _group_texts_by_tile(docs: DataFrame, visits: DataFrame) -> GroupedData:
    """Join texts to their tile assignments (`visits`) and group them by `hood` and `tile`."""
    texts = Lookup.stored(visits).join_onto(docs, ["doc_id"], "inner")
    return (
        texts.withColumn("tile", F.explode("tiles"))
        .drop("tiles")
        .groupBy("hood", "tile")
    )


def _verify_candidates(
    docs: DataFrame, similarity: Similarity, visits: DataFrame
) -> DataFrame:
    """Return the `root` and `anchor` of each document's component in each of its tiles."""
    schema = "hood long, doc_id long, root long, anchor long"
    return _group_texts_by_tile(docs, visits).applyInArrow(
        lambda tile: _build_spanning_forest(similarity, tile), schema
    )


def _list_links(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return the matching pairs across a tile's two blocks, or within its single block."""
    tile = tile.sort_by("block")
    doc_ids = tile["doc_id"].to_numpy()
    block_ids = tile["block"].to_numpy()
    last_block_start = np.searchsorted(block_ids, block_ids[-1])
    find_matches = similarity.matcher(tile["text"].combine_chunks())
    left_indices = np.arange(last_block_start or len(doc_ids) - 1)
    matches = [
        find_matches(i, np.arange(max(i + 1, last_block_start), len(doc_ids)))
        for i in left_indices
    ]
    left_ids = np.repeat(doc_ids[left_indices], [len(indices) for indices in matches])
    right_ids = doc_ids[np.concatenate([left_indices[:0], *matches])]
    return pa.table(
        {
            "doc_id": np.minimum(left_ids, right_ids),
            "other_id": np.maximum(left_ids, right_ids),
        }
    )


def _build_spanning_forest(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Find a tile's components by comparing each text with later ones not yet connected to it."""
    tile = tile.sort_by("anchor", null_placement="at_start")
    doc_ids = tile["doc_id"].to_pylist()
    anchors = tile["anchor"].to_pylist()
    anchor_labels = {}
    labels = np.array(
        [
            i if anchor is None else anchor_labels.setdefault(anchor, i)
            for i, anchor in enumerate(anchors)
        ]
    )
    find_matches = similarity.matcher(tile["text"].combine_chunks())
    for index in range(len(tile) - 1):
        candidates = index + np.flatnonzero(labels[index:] != labels[index])
        if len(candidates) and len(matches := find_matches(index, candidates)):
            labels[np.isin(labels, labels[matches])] = labels[index]

    def min_per_component(values: list[int | None]) -> pa.Array:
        non_null_pairs = (
            pair for pair in zip(labels.tolist(), values) if pair[1] is not None
        )
        return pa.array(
            map(dict(sorted(non_null_pairs, reverse=True)).get, labels.tolist()),
            pa.int64(),
        )

    component_columns = {
        "root": min_per_component(doc_ids),
        "anchor": min_per_component(anchors),
    }
    return pa.table(
        {"hood": tile["hood"], "doc_id": tile["doc_id"], **component_columns}
    )
