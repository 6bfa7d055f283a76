"""Corpus token counts and the additively smoothed unigram model built from them.

A text is tokenized into its words, with ASCII letters lower-cased, followed by an end-of-text
token. Tokens are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.llm.arrays import document_chunks, owners, split_words
from signalflow.plans.lineage import materialize

END_TOKEN = 2**63 - 1

# Maximum number of frequent tokens to broadcast; the rest are looked up in the counts table.
HEAD_TOKENS = 2**18


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id."""
    return docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count per text."""
    words = split_words(texts)
    return (
        np.insert(words.hashes, np.cumsum(words.per_text), END_TOKEN),
        words.per_text + 1,
    )


@dataclass(frozen=True)
class FrequentTokens:
    """The most frequent tokens, in descending order of frequency."""

    tokens: np.ndarray
    counts: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's 0-based frequency rank, or -1 for rare tokens."""
        return self._index.get_indexer(tokens)

    def shorten(self, tokens: np.ndarray) -> np.ndarray:
        """Encode tokens as compressible ids: the 1-based rank if frequent, otherwise the hash."""
        ranks = self.ranks(tokens)
        return np.where(ranks < 0, tokens, (ranks + 1).view(np.uint64))


@dataclass(frozen=True)
class Vocabulary:
    """A (`token`, `count`) table with the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int
    head: Broadcast

    @classmethod
    def count(cls, docs: DataFrame, head_tokens: int = HEAD_TOKENS) -> Self:
        """Count the tokens in all rows (`doc_id`, `text`) with a non-null id."""

        def count_chunk_tokens(batches):
            for _, texts in document_chunks(batches):
                tokens, counts = np.unique(tokenize(texts)[0], return_counts=True)
                yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

        partial_counts = select_docs_with_id(docs).mapInArrow(
            count_chunk_tokens, "token long, count long"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        return cls.from_counts(counts, head_tokens)

    @classmethod
    def from_counts(cls, counts: DataFrame, head_tokens: int) -> Self:
        """Build a vocabulary from token counts and broadcast the most frequent tokens.

        The head holds all tokens above the lowest count threshold that leaves at most
        `head_tokens` of them.
        """
        # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct counts.
        histogram = counts.groupBy("count").agg(F.count("*").alias("tokens")).toArrow()
        histogram = histogram.sort_by([("count", "descending")])
        frequencies = histogram["count"].to_numpy()
        n_tokens = histogram["tokens"].to_numpy()
        threshold = int(frequencies[np.cumsum(n_tokens) > head_tokens].max(initial=0))
        top = counts.where(F.col("count") > threshold).toArrow()
        top = top.sort_by([("count", "descending"), ("token", "ascending")])
        head = FrequentTokens(
            top["token"].to_numpy().view(np.uint64), top["count"].to_numpy()
        )
        broadcast_head = counts.sparkSession.sparkContext.broadcast(head)
        return cls(
            counts, int(frequencies @ n_tokens), int(n_tokens.sum()), broadcast_head
        )

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return `n_tokens`, the in-vocabulary token count `n_known`, and `score` per `doc_id`.

        The score is the sum of log10((count + smoothing) / (tokens + smoothing * (distinct + 1))).
        """
        broadcast_head = self.head

        def score_frequent_tokens(batches):
            head = broadcast_head.value
            log_counts = np.log10(head.counts + smoothing)
            for ids, texts in document_chunks(batches):
                tokens, lengths = tokenize(texts)
                ranks = head.ranks(tokens)
                text_indices = owners(lengths)
                rare_mask = ranks < 0
                sums = np.bincount(
                    text_indices[~rare_mask], log_counts[ranks[~rare_mask]], len(ids)
                ).astype(float)
                offsets = np.searchsorted(
                    text_indices[rare_mask], np.arange(len(ids) + 1)
                )
                rare_tokens = pa.ListArray.from_arrays(
                    offsets, tokens[rare_mask].view(np.int64)
                )
                yield pa.record_batch(
                    {"doc_id": ids, "n": lengths, "sum": sums, "rare": rare_tokens}
                )

        schema = "doc_id long, n long, sum double, rare array<long>"
        is_first = F.zeroifnull("place") == 0
        is_rare = F.col("place").isNotNull()
        tokens_df = (
            select_docs_with_id(docs)
            .mapInArrow(score_frequent_tokens, schema)
            .select(
                "doc_id", "n", "sum", F.posexplode_outer("rare").alias("place", "token")
            )
            # Use `doc_id` as the join key for texts without rare tokens to avoid null-key skew.
            .select(
                "doc_id",
                F.coalesce("token", "doc_id").alias("token"),
                is_rare.alias("rare"),
                *(F.when(is_first, F.col(name)).alias(name) for name in ("n", "sum")),
            )
            .join(self.counts, "token", "left")
        )
        rare_log_sum = total(
            F.when(F.col("rare"), F.log10(F.zeroifnull("count") + smoothing))
        )
        log_normalizer = float(np.log10(self.tokens + smoothing * (self.distinct + 1)))
        return tokens_df.groupBy("doc_id").agg(
            F.sum("n").alias("n_tokens"),
            (F.sum("n") - F.count_if(F.col("rare") & F.col("count").isNull())).alias(
                "n_known"
            ),
            (F.sum("sum") + rare_log_sum - F.sum("n") * log_normalizer).alias("score"),
        )
