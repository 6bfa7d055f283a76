"""A distributed Katz backoff language model.

    P(w | h) = d(count(h w)) * count(h w) / count(h)     if h w was seen,
             = backoff(h) * P(w | h without its first token)   otherwise.

d is the Good-Turing discount, and backoff(h) is the probability mass freed by discounting, divided
by the lower-order probability of the words never seen after h. Each history's distribution thus
sums to exactly 1 over the vocabulary plus an unknown token, which gets the leftover unigram mass.

There is one table per order, hash-partitioned by history, so these sums can be computed within a
partition. To avoid skew, hot histories are partitioned by the full n-gram instead; their sums are
aggregated by Spark and broadcast, as are the hot n-grams themselves. No counts are pruned.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.llm.arrays import document_chunks, places, run_starts, sum_by
from signalflow.llm.packed import BLOCK_SCHEMA, pack, choose_shard_count, unpack
from signalflow.llm.vocabulary import (
    FrequentTokens,
    Vocabulary,
    select_docs_with_id,
    tokenize,
)
from signalflow.plans.lineage import IterativeMaterializer
from signalflow.session import session_setting
from signalflow.sources.filesystem import Folder

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# An n-gram is hot if it fills this fraction of a partition, up to MAX_HOT_KEYS n-grams per order.
HOT_SHARE = 1 / 32
MAX_HOT_KEYS = 2**16

# Fixed-point unit for log probabilities, so that sums do not depend on the order of addition.
_LOG_UNIT = 2.0**-32

# Tag for blocks that hold per-document partial sums rather than n-gram lookup requests.
_PARTIAL_SUMS_TAG = 1

_METADATA_FILE = "model.json"

# Every training step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class NgramOrder:
    """Partitioning and hot-key metadata for n-grams of length `n`, available to every task.

    `hot` maps hot n-gram keys to probabilities, and `split` maps hot history keys to backoff
    weights.
    """

    n: int
    shards: int
    hot: pd.Series
    split: pd.Series

    def route(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's partition key: its history, or the full n-gram for a hot history."""
        history_keys = _ngram_key(ngrams[:-1])
        return np.where(
            self.split.index.get_indexer(history_keys) < 0,
            history_keys,
            _ngram_key(ngrams),
        )

    def look_up(
        self, ngrams: np.ndarray, table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of seen n-grams and each one's probability (backoff weight if unseen)."""
        records = unpack(table, self.n + 3)
        stored_ngrams, (probabilities, backoffs) = records[: self.n], records[-2:].view(
            float
        )
        keys = _ngram_key(ngrams)
        values = _lookup_values(
            self.hot,
            keys,
            _lookup_values(
                pd.Series(probabilities, _ngram_key(stored_ngrams)), keys, np.nan
            ),
        )
        is_unseen = np.isnan(values)
        stored_histories = _ngram_key(stored_ngrams[:-1])
        query_histories = _ngram_key(ngrams[:-1, is_unseen])
        has_backoff = backoffs > 0
        local_backoffs = _lookup_values(
            pd.Series(backoffs[has_backoff], stored_histories[has_backoff]),
            query_histories,
            1.0,
        )
        values[is_unseen] = _lookup_values(self.split, query_histories, local_backoffs)
        return ~is_unseen, values


@dataclass(frozen=True)
class KatzModel:
    """A vocabulary, plus an n-gram table and its broadcast metadata for each order from 0 up.

    Each record holds an n-gram's token ids, count and probability. The backoff weight is stored
    on one n-gram per history.
    """

    vocabulary: Vocabulary
    orders: list[NgramOrder]
    tables: list[DataFrame]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 2, vocabulary: Vocabulary | None = None
    ) -> Self:
        """Fit the model on all tokens of the rows (`doc_id`, `text`) with a non-null id.

        Duplicate rows are each counted. If given, `vocabulary` must be built from the same rows.
        """
        spark = docs.sparkSession
        with session_setting(spark, _SHUFFLE_CLEANUP_CONF, True):
            vocabulary = vocabulary or Vocabulary.count(docs)
            num_shards = choose_shard_count(spark, vocabulary.tokens)
            # Order 0 holds only the unknown token, so known tokens have probability 0 there.
            base_order = NgramOrder(
                0, num_shards, _keyed_series([0.0], [0]), _keyed_series([], [])
            )
            model = cls(
                vocabulary,
                [base_order],
                [spark.createDataFrame([], BLOCK_SCHEMA).limit(0)],
            )
            for _ in range(order):
                model._extend(select_docs_with_id(docs))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        vocabulary = Vocabulary.from_counts(
            spark.read.parquet(folder / "tokens"), metadata["head"]
        )
        orders = [
            NgramOrder(
                n,
                metadata["shards"],
                _keyed_series(*hot_ngrams),
                _keyed_series(*hot_backoffs),
            )
            for n, (hot_ngrams, hot_backoffs) in enumerate(metadata["orders"])
        ]
        tables = [
            spark.read.schema(BLOCK_SCHEMA).parquet(folder / f"{order.n}-grams")
            for order in orders
        ]
        return cls(vocabulary, orders, tables)

    def save(self, path: str) -> None:
        """Write the model to a new folder so that later applications can `load` it."""

        def serialize_series(series: pd.Series) -> list[list]:
            return [series.tolist(), series.index.to_numpy().view(np.int64).tolist()]

        folder = Folder(self.vocabulary.counts.sparkSession, path)
        self.vocabulary.counts.write.parquet(folder / "tokens")
        for n, table in enumerate(self.tables):
            table.write.parquet(folder / f"{n}-grams")
        metadata = {
            "head": len(self.vocabulary.head.value.tokens),
            "shards": self.orders[0].shards,
            "orders": [
                [serialize_series(order.hot), serialize_series(order.split)]
                for order in self.orders
            ],
        }
        folder.create_text(_METADATA_FILE, json.dumps(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of the full `text` as `score`, for each `doc_id`.

        Null text is treated as empty and gets the probability of the end-of-text token. Scores of
        rows that share an id, including duplicates, are summed like sentences of one document.
        Rows with a null id are dropped. A model fitted on no rows has an empty vocabulary and
        scores every text as 0. Empty input gives an empty result, and other columns are ignored.
        """
        frequent_tokens = self.vocabulary.head
        highest_order = self.orders[-1]

        def build_requests(batches):
            for doc_ids, texts in document_chunks(batches):
                ngrams, lengths = _extract_ngrams(
                    texts, frequent_tokens.value, highest_order.n
                )
                yield from _route_lookups(
                    highest_order, np.repeat(doc_ids, lengths).view(np.uint64), ngrams
                ).to_batches()

        return self._evaluate(
            select_docs_with_id(docs).mapInArrow(build_requests, BLOCK_SCHEMA),
            highest_order.n,
        )

    def _evaluate(self, requests: DataFrame, n: int) -> DataFrame:
        """Score the n-grams seen at order `n`, and back off recursively for the rest."""
        if n == 0:
            return requests.groupBy("shard").applyInArrow(
                _aggregate_scores, "doc_id long, score double"
            )
        resolve = partial(_resolve_lookups, self.orders[n - 1], self.orders[n])
        return self._evaluate(
            _cogroup_with_table(requests, self.tables[n], resolve), n - 1
        )

    def _extend(self, docs: DataFrame) -> None:
        lower = self.orders[-1]
        vocabulary = self.vocabulary
        n, frequent_tokens = lower.n + 1, vocabulary.head
        # The start-of-text history has key 0. It is hot even though it is not a stored n-gram.
        hot_backoffs = pd.Series(
            1.0, np.union1d(lower.hot.index, np.zeros(1, np.uint64))
        )
        order = NgramOrder(n, lower.shards, _keyed_series([], []), hot_backoffs)

        def count_ngrams(batches):
            for ngrams, counts in _partial_counts(batches, frequent_tokens.value, n):
                has_hot_suffix = (
                    lower.hot.index.get_indexer(_ngram_key(ngrams[1:])) >= 0
                )
                partition_keys = np.where(
                    has_hot_suffix, _ngram_key(ngrams), lower.route(ngrams[1:])
                )
                yield from pack(
                    np.vstack([ngrams, counts]), partition_keys, order.shards
                ).to_batches()

        partial_counts = (docs if n > 1 else vocabulary.counts).mapInArrow(
            count_ngrams, BLOCK_SCHEMA
        )
        merged_counts = _cogroup_with_table(
            partial_counts, self.tables[-1], partial(_merge_counts, lower, order)
        )
        materializer = IterativeMaterializer(docs.sparkSession)
        counts, _ = materializer.advance(merged_counts)
        discounts, hot_history_sums = _compute_discount_stats(counts, order)
        table, _ = materializer.advance(
            counts.groupBy("shard").applyInArrow(
                lambda blocks: _estimate_probabilities(
                    order, discounts, hot_history_sums, blocks
                ),
                BLOCK_SCHEMA,
            )
        )
        min_count = vocabulary.tokens * max(HOT_SHARE / order.shards, 1 / MAX_HOT_KEYS)
        hot_backoffs = pd.Series(
            _normalise(*hot_history_sums.to_numpy().T)[1], hot_history_sums.index
        )
        self.orders.append(
            replace(order, hot=_hot_ngrams(table, n, min_count), split=hot_backoffs)
        )
        self.tables.append(table)


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return the Good-Turing discount for each count from 0 to `MAX_DISCOUNTED_COUNT` + 1.

    `count_of_counts[c]` is the number of n-grams seen c times. If these values are too irregular
    to give discounts in (0, 1], the cutoff is lowered, possibly until no count is discounted.
    """
    discounts = np.ones(MAX_DISCOUNTED_COUNT + 2)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            cutoff_correction = (
                (cutoff + 1) * count_of_counts[cutoff + 1] / count_of_counts[1]
            )
            turing_ratios = (
                (counts + 1)
                * count_of_counts[counts + 1]
                / (counts * count_of_counts[counts])
            )
            katz_discounts = (turing_ratios - cutoff_correction) / (
                1 - cutoff_correction
            )
        if ((katz_discounts > 0) & (katz_discounts <= 1)).all():
            discounts[counts] = katz_discounts
            break
    return discounts


def _ngram_key(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram, preserving the id order of frequent tokens for better compression."""
    keys = np.zeros(ngrams.shape[1], np.uint64)
    for token_ids in ngrams:
        keys = keys * np.uint64(2**20 + 7) + token_ids
    return keys


def _keyed_series(values, keys) -> pd.Series:
    return pd.Series(np.array(values, float), np.array(keys, np.int64).view(np.uint64))


def _lookup_values(
    values: pd.Series, keys: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    indices = values.index.get_indexer(keys)
    return np.where(indices < 0, default, np.append(values.to_numpy(), 0.0)[indices])


def _cogroup_with_table(blocks: DataFrame, table: DataFrame, func) -> DataFrame:
    cogrouped = blocks.groupBy("shard").cogroup(table.groupBy("shard"))
    return cogrouped.applyInArrow(lambda left, right: func(left, right), BLOCK_SCHEMA)


def _iter_block_records(
    batches: Iterator[pa.RecordBatch], num_fields: int
) -> Iterator[np.ndarray]:
    """Yield the unpacked records of a scanned table in chunks of bounded size."""
    for batch in batches:
        starts = run_starts(
            np.cumsum(batch["records"].to_numpy(), dtype=np.int64) // 2**19
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield unpack(batch[start:end], num_fields)


def _extract_ngrams(
    texts: pa.Array, frequent_tokens: FrequentTokens, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per token, left-padding texts with id 0, and each text's token count."""
    tokens, lengths = tokenize(texts)
    token_ids = frequent_tokens.shorten(tokens)
    positions = places(lengths)
    return (
        np.stack(
            [np.roll(token_ids, lag) * (positions >= lag) for lag in reversed(range(n))]
        ),
        lengths,
    )


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = _ngram_key(ngrams)
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    return ngrams.take(sort_indices[starts], axis=1), np.add.reduceat(
        counts[sort_indices], starts
    )


def _partial_counts(
    batches: Iterator[pa.RecordBatch], frequent_tokens: FrequentTokens, n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct n-grams and counts per chunk, from the vocabulary (n = 1) or from texts."""
    if n == 1:
        for batch in batches:
            tokens, counts = (
                column.to_numpy().view(np.uint64) for column in batch.columns
            )
            yield frequent_tokens.shorten(tokens)[None], counts
        return
    for _, texts in document_chunks(batches):
        ngrams = _extract_ngrams(texts, frequent_tokens, n)[0]
        yield _sum_ngram_counts(ngrams, np.ones(ngrams.shape[1], np.uint64))


def _merge_counts(
    lower: NgramOrder, order: NgramOrder, blocks: pa.Table, lower_table: pa.Table
) -> pa.Table:
    """Sum each n-gram's partial counts in its suffix's shard and attach the suffix probability."""
    records = unpack(blocks, order.n + 1)
    ngrams, counts = _sum_ngram_counts(records[:-1], records[-1])
    suffix_probs = lower.look_up(ngrams[1:], lower_table)[1]
    records = np.vstack([ngrams, counts, suffix_probs.view(np.uint64)])
    return pack(records, order.route(ngrams), order.shards)


def _compute_discount_stats(
    counts: DataFrame, order: NgramOrder
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return the discounts and the sums needed to normalise each hot history.

    The sums are the total count, the count removed by discounting, and the lower-order
    probability mass of the words seen after the history.
    """
    num_buckets = MAX_DISCOUNTED_COUNT + 3
    num_hot_histories = len(order.split)

    def aggregate_blocks(batches):
        for records in _iter_block_records(batches, order.n + 2):
            ngram_counts, suffix_probs = records[-2].view(np.int64), records[-1].view(
                float
            )
            history_indices = (
                order.split.index.get_indexer(_ngram_key(records[: order.n - 1])) + 1
            )
            groups, cells = pd.factorize(
                history_indices * num_buckets
                + np.minimum(ngram_counts, num_buckets - 1)
            )
            sums = [
                np.bincount(groups, weights)
                for weights in (ngram_counts > 0, ngram_counts, suffix_probs)
            ]
            yield pa.record_batch([cells, *sums], ["cell", "grams", "total", "covered"])

    schema = "cell long, grams double, total double, covered double"
    partial_stats = counts.mapInArrow(aggregate_blocks, schema)
    stats = (
        partial_stats.groupBy("cell")
        .agg(*map(F.sum, partial_stats.columns[1:]))
        .toArrow()
    )
    sums = np.zeros((3, (num_hot_histories + 1) * num_buckets))
    sums[:, stats["cell"].to_numpy()] = [
        column.to_numpy() for column in stats.columns[1:]
    ]
    count_of_counts, totals, seen_mass = sums.reshape(
        3, num_hot_histories + 1, num_buckets
    )
    discounts = good_turing_discounts(count_of_counts.sum(axis=0))
    columns = [
        totals.sum(axis=1),
        totals[:, :-1] @ (1 - discounts),
        seen_mass.sum(axis=1),
    ]
    return discounts, pd.DataFrame(np.column_stack(columns)[1:], order.split.index)


def _normalise(
    total_count: np.ndarray, leftover_count: np.ndarray, seen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each history's count denominator and backoff weight.

    A history with no discounted counts gets a pseudocount of 1; otherwise unseen words would
    have zero probability after it.
    """
    pseudocount = leftover_count <= 0
    return total_count + pseudocount, (leftover_count + pseudocount) / (
        total_count + pseudocount
    ) / (1 - seen_mass)


def _estimate_probabilities(
    order: NgramOrder,
    discounts: np.ndarray,
    hot_history_sums: pd.DataFrame,
    blocks: pa.Table,
) -> pa.Table:
    """Convert one partition's counts into probabilities and backoff weights."""
    records = unpack(blocks, order.n + 2)
    records = records.take(np.argsort(_ngram_key(records[:-2])), axis=1)
    ngrams = records[:-2]
    counts = records[-2].view(np.int64)
    suffix_probs = records[-1].view(float)
    discounted_counts = counts * discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
    groups, history_keys = pd.factorize(_ngram_key(ngrams[:-1]))
    local_sums = (
        np.bincount(groups, values)
        for values in (counts, counts - discounted_counts, suffix_probs)
    )
    denominators, weights = _normalise(
        *(
            _lookup_values(hot_history_sums[i], history_keys, sums)
            for i, sums in enumerate(local_sums)
        )
    )
    backoffs = np.zeros(len(counts))
    backoffs[run_starts(np.maximum.accumulate(groups))] = weights
    estimates = np.stack([discounted_counts / denominators[groups], backoffs]).view(
        np.uint64
    )
    return pack(np.vstack([records[:-1], estimates]), order.route(ngrams), order.shards)


def _hot_ngrams(table: DataFrame, n: int, min_count: float) -> pd.Series:
    def filter_hot_ngrams(batches):
        for records in _iter_block_records(batches, n + 3):
            hot_records = records[:, records[n] >= min_count]
            yield pa.record_batch(
                {
                    "key": _ngram_key(hot_records[:n]).view(np.int64),
                    "p": hot_records[-2].view(float),
                }
            )

    hot_ngrams = table.mapInArrow(filter_hot_ngrams, "key long, p double").toArrow()
    return _keyed_series(hot_ngrams["p"], hot_ngrams["key"])


def _partial_sums(
    doc_ids: np.ndarray, log_probs: np.ndarray, num_shards: int
) -> pa.Table:
    groups, unique_ids = pd.factorize(doc_ids)
    return pack(
        np.stack([unique_ids, sum_by(groups, log_probs, len(unique_ids))]),
        unique_ids,
        num_shards,
        _PARTIAL_SUMS_TAG,
    )


def _to_fixed_point_log(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) / _LOG_UNIT).astype(np.int64).view(np.uint64)


def _route_lookups(
    order: NgramOrder, doc_ids: np.ndarray, ngrams: np.ndarray
) -> pa.Table:
    """Route each lookup to its n-gram's partition, resolving hot n-grams locally."""
    probabilities = _lookup_values(order.hot, _ngram_key(ngrams), np.nan)
    needs_lookup = np.isnan(probabilities)
    sums = _partial_sums(
        doc_ids[~needs_lookup],
        _to_fixed_point_log(probabilities[~needs_lookup]),
        order.shards,
    )
    requests = np.vstack([doc_ids, ngrams]).compress(needs_lookup, axis=1)
    return pa.concat_tables(
        [sums, pack(requests, order.route(requests[1:]), order.shards)]
    )


def _resolve_lookups(
    lower: NgramOrder, order: NgramOrder, blocks: pa.Table, table: pa.Table
) -> pa.Table:
    requests = unpack(blocks, order.n + 1)
    previous_sums = unpack(blocks, 2, _PARTIAL_SUMS_TAG)
    doc_ids, ngrams = requests[0], requests[1:]
    is_seen, values = order.look_up(ngrams, table)
    sums = _partial_sums(
        *np.hstack([previous_sums, [doc_ids, _to_fixed_point_log(values)]]),
        order.shards,
    )
    if lower.n == 0:
        return sums
    return pa.concat_tables(
        [sums, _route_lookups(lower, doc_ids[~is_seen], ngrams[1:, ~is_seen])]
    )


def _aggregate_scores(blocks: pa.Table) -> pa.Table:
    doc_ids, log_probs = unpack(blocks, 2, _PARTIAL_SUMS_TAG).view(np.int64)
    groups, unique_ids = pd.factorize(doc_ids)
    return pa.table(
        {
            "doc_id": unique_ids,
            "score": sum_by(groups, log_probs, len(unique_ids)) * _LOG_UNIT,
        }
    )
