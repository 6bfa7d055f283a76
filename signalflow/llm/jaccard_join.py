"""Exact Jaccard self-join on word shingles using PartEnum (Arasu, Ganti and Kaushik, 2006).

Similar sets in the same size band differ in at most k elements. The shingle domain is partitioned
into enough parts that at least one contains no more than `tolerance` of those differences, and
each part is split into `cells`. A set emits a signature for every subset of a part's cells that
omits `tolerance` of them, so two similar sets are guaranteed to share a signature.

Using slightly more parts than required guarantees that similar sets share several signatures. If
n are guaranteed, each set can prune n - 1 of its own. It prunes those with the fewest shingles,
which are the most likely to collide between unrelated documents.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalflow.llm.arrays import (
    document_chunks,
    splitmix64,
    owners,
    places,
    shingle_sets,
    split_words,
    sum_by,
)
from signalflow.llm.linking import (
    TILE_BYTES,
    Links,
    Matcher,
    cluster_by_similarity,
    find_similar_pairs,
)
from signalflow.llm.packed import BLOCK_SCHEMA, pack, choose_shard_count, unpack
from signalflow.plans.lookups import Lookup

EXTRA_PARTS_RATIO = 0.1


@dataclass(frozen=True)
class PartEnum:
    """Matches texts whose `width`-word shingle sets have Jaccard similarity >= `threshold`."""

    width: int = 5
    threshold: float = 0.8
    cells: int = 3
    tolerance: int = 1

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 <= self.tolerance < self.cells
            and self.width > 0
        ):
            raise ValueError(f"impossible parameters: {self}")

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, sizes = shingle_sets(split_words(texts), self.width)
        return sizes, sum_by(owners(sizes), shingles, len(sizes))

    def signature_count(self, texts: int, size: int) -> float:
        n_parts = self._parts(size / self.threshold) + texts
        return 2 * n_parts * math.comb(self.cells, self.tolerance)

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Generate signatures for each set's own size band and the next one.

        Both are needed because a pair is matched in the band of its larger set.
        """
        shingles, sizes = shingle_sets(split_words(texts), self.width)
        positions = np.flatnonzero(sizes)
        sizes = sizes[positions]
        numerator, denominator = self._ratio
        max_match_sizes = sizes * denominator // numerator
        limits = self._band_limits(sizes.max(initial=0))
        bands = np.searchsorted(limits, sizes)
        band_signatures = [
            self._sign(shingles, sizes, limits[bands + offset], max_match_sizes)
            for offset in (0, 1)
        ]
        set_ids, signatures = map(np.concatenate, zip(*band_signatures))
        return positions[set_ids], signatures

    def matcher(self, texts: pa.Array) -> Matcher:
        """Build a matcher that counts intersections using bitsets of the shared shingles."""
        shingles, sizes = shingle_sets(split_words(texts), self.width)
        codes = pd.factorize(shingles)[0]
        is_shared = np.bincount(codes) > 1
        shared_mask = is_shared[codes]
        set_ids = owners(sizes)[shared_mask]
        bits = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        bit_sets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            bit_sets,
            (set_ids, bits // 64),
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        shared_counts = np.bincount(set_ids, minlength=len(sizes))
        numerator, denominator = self._ratio

        def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
            def meets_threshold(overlap: np.ndarray) -> np.ndarray:
                return denominator * overlap >= numerator * (
                    sizes[query] + sizes[candidates] - overlap
                )

            candidates = candidates[
                meets_threshold(
                    np.minimum(shared_counts[query], shared_counts[candidates])
                )
            ]
            overlap = np.bitwise_count(bit_sets[candidates] & bit_sets[query]).sum(
                axis=1, dtype=np.int64
            )
            return candidates[meets_threshold(overlap) & (overlap > 0)]

        return find_matches

    def loners(self, docs: DataFrame, size: int) -> DataFrame:
        """Find documents with too many unshared shingles to match any other document."""
        n_shards, (numerator, denominator) = (
            choose_shard_count(docs.sparkSession, size / 4),
            self._ratio,
        )

        def shard_by_shingle(batches):
            for ids, texts in document_chunks(batches):
                shingles, sizes = shingle_sets(split_words(texts), self.width)
                shingles, first_indices, counts = np.unique(
                    shingles, True, return_counts=True
                )
                doc_metadata = np.stack([ids, sizes])[
                    :, owners(sizes)[first_indices]
                ].view(np.uint64)
                records = np.vstack([shingles, counts > 1, doc_metadata])
                yield from pack(records, shingles, n_shards).to_batches()

        def drop_shared_shingles(blocks):
            records = unpack(blocks, 4)
            is_shared = pd.Index(records[0]).duplicated(keep=False) | (records[1] > 0)
            return pack(records[2:, ~is_shared], records[2, ~is_shared], n_shards)

        def find_singletons(blocks):
            ids, sizes = unpack(blocks, 2).view(np.int64)
            ids, first_indices, n_unshared = np.unique(
                ids, return_index=True, return_counts=True
            )
            return pa.table(
                {
                    "doc_id": ids[
                        denominator * n_unshared
                        > (denominator - numerator) * sizes[first_indices]
                    ]
                }
            )

        by_shingle = docs.mapInArrow(shard_by_shingle, BLOCK_SCHEMA).groupBy("shard")
        unshared = by_shingle.applyInArrow(drop_shared_shingles, BLOCK_SCHEMA)
        return unshared.groupBy("shard").applyInArrow(find_singletons, "doc_id long")

    def _differences(self, combined_size):
        """Return the maximum Hamming distance between similar sets of this combined size."""
        numerator, denominator = self._ratio
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def _parts(self, band_limit):
        difference_budget = (
            self._differences(2 * band_limit) * (1 + EXTRA_PARTS_RATIO) + 2
        )
        return np.ceil(difference_budget / (self.tolerance + 1)).astype(np.int64)

    def _band_limits(self, max_size: int) -> np.ndarray:
        """Return each size band's upper bound. Similar sets are at most one band apart."""
        numerator, denominator = self._ratio
        limits = [1]
        while len(limits) < 2 or limits[-2] < max_size:
            limits.append(
                max((limits[-1] + 1) * denominator // numerator, limits[-1] * 11 // 10)
            )
        return np.array(limits)

    def _sign(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        limits: np.ndarray,
        max_match_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        n_parts = self._parts(limits)
        n_cells = n_parts * self.cells
        cell_ids = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            n_cells, sizes
        ) >> 31
        cell_ids += np.repeat(np.cumsum(n_cells) - n_cells, sizes)
        hash_sums = sum_by(cell_ids, shingles, n_cells.sum()).reshape(-1, self.cells).T
        shingle_counts = (
            np.bincount(cell_ids, minlength=n_cells.sum()).reshape(-1, self.cells).T
        )

        subsets = list(combinations(range(self.cells), self.cells - self.tolerance))
        hash_sums, shingle_counts = (
            np.column_stack(
                [sum(per_cell[c] for c in subset) for subset in subsets]
            ).ravel()
            for per_cell in (hash_sums, shingle_counts)
        )
        n_signatures = n_parts * len(subsets)
        set_ids = owners(n_signatures)
        positions = places(n_signatures)
        signatures = hash_sums + splitmix64(
            np.repeat(limits, n_signatures) << 32 | positions
        )

        max_differences = self._differences(sizes + np.minimum(max_match_sizes, limits))
        min_shared = n_parts * (self.tolerance + 1) - max_differences
        prune_order = np.argsort(
            set_ids * 256 + np.minimum(shingle_counts, 255), kind="stable"
        )
        selected_indices = prune_order[
            positions >= np.repeat(min_shared - 1, n_signatures)
        ]
        return set_ids[selected_indices], signatures[selected_indices]


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster `docs` (`doc_id`, `text`), returning `doc_id`, `n_shingles`, `component_id` per row.

    Texts are split on ASCII whitespace with A to Z lowercased, and words are compared by 64-bit
    hash. A text with fewer than `width` words forms a single shingle. Documents match if their
    Jaccard similarity is at least `threshold` (inclusive), and `component_id` is the smallest id
    in the document's connected component.

    Null, empty and blank texts never match, and long texts are not truncated. Duplicate rows are
    preserved; different texts with the same id may be connected through that id. Rows with a null
    id are dropped. An empty input gives an empty result, and other columns are ignored.
    """
    clusters = cluster_by_similarity(docs, PartEnum(width, threshold), tile_bytes)
    return clusters.withColumnRenamed("size", "n_shingles")


def jaccard_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_bytes: int = TILE_BYTES,
) -> Links:
    """Find all similar pairs. See `cluster_by_jaccard` for matching rules and edge cases.

    Documents with identical shingle sets are represented by their smallest id. `pairs` has one row
    (`doc_id`, `other_id`) per matching pair of representatives. `members` has one per document:
    `doc_id`, `n_shingles`, `representative`, and `n_links`, the number of other rows it matches.

    The pair count is quadratic in the size of a group of distinct near duplicates. Pairs are
    computed in bounded tiles, but deduplication should use the clusters, which take linear work.
    """
    pairs, members = find_similar_pairs(docs, PartEnum(width, threshold), tile_bytes)
    return Links(pairs, members.withColumnRenamed("size", "n_shingles"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each `cluster_by_jaccard` cluster.

    If several rows share that id, one is kept per distinct text. All columns and all rows with a
    null id are preserved.
    """
    id_stats = (
        cluster_by_jaccard(docs, width, threshold)
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("component_id") == F.col("doc_id")).alias("stays"),
            F.count("*").alias("rows"),
        )
    )
    duplicate_ids = Lookup.stored(id_stats.where(~F.col("stays") | (F.col("rows") > 1)))
    keyed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    unique_docs = duplicate_ids.join_onto(keyed_docs, ["doc_id"], "left_anti").select(
        "row"
    )
    repeated_representatives = Lookup.measured(duplicate_ids.rows.where("stays"))
    if repeated_representatives.size:
        repeated_rows = repeated_representatives.join_onto(
            keyed_docs, ["doc_id"], "left_semi"
        )
        deduplicated = repeated_rows.groupBy("doc_id", F.xxhash64("row.text")).agg(
            F.first("row").alias("row")
        )
        unique_docs = unique_docs.union(deduplicated.select("row"))
    return unique_docs.select("row.*")
