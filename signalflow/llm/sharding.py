"""Partition documents into size-balanced shards, one per leaf of a k-d tree over their metadata.

All nodes at the same depth are split together, each along its widest dimension at the exact
byte-weighted median. A node with an odd number of target leaves is split at the quantile that
keeps each side proportional to its leaf count. No task or table has to hold an entire node.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from signalflow.functions.numbers import total
from signalflow.llm.columns import uniform, text_or_empty
from signalflow.llm.running import with_exclusive_prefix_sums
from signalflow.plans.lineage import materialize, materialize_with_metrics
from signalflow.plans.lookups import Lookup

# Per-row overhead in bytes, added to the text size.
ROW_OVERHEAD = 8

# Duplicate texts are co-located unless their total size exceeds this fraction of a shard.
MAX_GROUP_SHARE = 0.02

_UNIT_KEY_COLUMNS = ["text_hash", "member"]


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str] = (),
    shards: int | None = None,
    target_bytes: int = 2**30,
) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `text`) a `shard` and a consecutive `slot` within it.

    The tree has `shards` leaves if specified, otherwise enough to reduce leaf size to `target_bytes`.
    `dimensions` defaults to `lang`, `source` and the logarithm of `n_chars`. Numeric dimensions are
    normalised by their global range; values of other types are hashed uniformly over that range.
    Slots are ordered by document ID.

    Returns one row per input row: `doc_id`, `row_hash`, `size`, `text_crc32`, `shard`, `slot`.

    Duplicate texts share a shard unless their total size exceeds both the largest document and
    `MAX_GROUP_SHARE` of a shard, in which case they are assigned individually to avoid skew.
    Null text is treated as empty, and null or infinite numbers as 0. Ties are broken by text hash,
    then by ID. Duplicate rows and rows with null IDs get their own slots. With fewer documents
    than shards, some shards stay empty. Empty input produces an empty result.
    """
    if shards is not None and shards < 1:
        raise ValueError("there must be at least one shard")
    dimensions = dimensions or ["lang", "source", F.log1p("n_chars")]
    df, metrics = materialize_with_metrics(
        _document_coordinates(docs, dimensions),
        bytes=total("size"),
        largest=F.zeroifnull(F.max("size")),
    )
    shards = shards or max(1, math.ceil(metrics["bytes"] / target_bytes))
    df = _with_heavy_text_member(
        df, max(metrics["largest"], MAX_GROUP_SHARE * metrics["bytes"] / shards)
    )
    units_df = (
        df.groupBy(*_UNIT_KEY_COLUMNS)
        .agg(F.sum("size").alias("size"), F.min("point").alias("point"))
        .withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    )
    ranges = df.agg(*_coordinate_ranges(len(dimensions))).first()
    for _ in range((shards - 1).bit_length()):
        units_df = _split_nodes(materialize(units_df), ranges)
    assigned_df = df.join(
        units_df.select(*_UNIT_KEY_COLUMNS, "shard"), _UNIT_KEY_COLUMNS
    )
    output_cols = ["doc_id", "row_hash", "size", "text_crc32", "shard"]
    plan_df = assigned_df.select(*output_cols, "serial")
    slots_df = with_exclusive_prefix_sums(
        plan_df, ["shard"], ["doc_id", "row_hash", "serial"], slot=F.lit(1)
    )
    return slots_df.drop("serial")


def shard_documents(docs: DataFrame, **plan_kwargs) -> DataFrame:
    """Add `shard` and `slot` from `plan_shards` to `docs`, replacing any columns with those names."""
    join_keys = ["id_hash", "row_hash"]
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    plan_df = plan_shards(docs, **plan_kwargs).select(
        id_hash, "row_hash", "shard", "slot"
    )
    passthrough_cols = [
        docs[f"`{name}`"] for name in docs.drop("shard", "slot").columns
    ]
    keyed_df = docs.select(
        id_hash, _row_hash(docs), F.struct(*passthrough_cols).alias("row")
    )
    return plan_df.join(keyed_df.dropDuplicates(join_keys), join_keys).select(
        "row.*", "shard", "slot"
    )


def _row_hash(docs: DataFrame) -> Column:
    non_text_cols = [docs[f"`{name}`"] for name in docs.drop("text").columns]
    return F.xxhash64("text", F.to_json(F.struct(*non_text_cols))).alias("row_hash")


def _document_coordinates(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    coordinates = []
    for dimension, field in zip(dimensions, docs.select(*dimensions).schema):
        if isinstance(field.dataType, NumericType):
            is_finite = F.abs(dimension) < math.inf
            coordinates.append(
                F.when(is_finite, F.positive(dimension).cast("double")).otherwise(0.0)
            )
        else:
            coordinates.append(uniform(dimension))
    return docs.select(
        "doc_id",
        _row_hash(docs),
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.array(*coordinates).alias("point"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _with_heavy_text_member(df: DataFrame, max_bytes: float) -> DataFrame:
    """Add a `member` salt: unique per row in text groups over `max_bytes`, constant otherwise."""
    skewed_df = (
        df.groupBy("text_hash")
        .agg((F.sum("size") > max_bytes).alias("heavy"))
        .filter("heavy")
    )
    salt_cols = [
        F.when(F.col("heavy"), F.col(c)).alias(c)
        for c in ("doc_id", "row_hash", "serial")
    ]
    return (
        Lookup.stored(skewed_df)
        .join_onto(df, ["text_hash"])
        .withColumn("member", F.struct(*salt_cols))
    )


def _coordinate_ranges(num_dimensions: int) -> list[Column]:
    coordinates = (F.col("point")[axis] for axis in range(num_dimensions))
    return [F.max(coordinate) - F.min(coordinate) for coordinate in coordinates]


def _split_nodes(units_df: DataFrame, ranges: Sequence[float | None]) -> DataFrame:
    """Assign each unit to a child node, identified by its first `shard` and leaf count (`leaves`)."""
    widths = [
        extent / (scale or 1.0)
        for extent, scale in zip(_coordinate_ranges(len(ranges)), ranges)
    ]
    split_axis = F.array_position(F.array(*widths), F.array_max(F.array(*widths))).cast(
        "int"
    )
    agg_exprs = F.sum("size").alias("bytes"), split_axis.alias("axis")
    node_lookup = Lookup.stored(units_df.groupBy("shard").agg(*agg_exprs))
    axis_df = node_lookup.join_onto(units_df, ["shard"]).withColumn(
        "at", F.element_at("point", F.col("axis"))
    )
    offsets_df = with_exclusive_prefix_sums(
        axis_df, ["shard"], ["at", *_UNIT_KEY_COLUMNS], before=F.col("size")
    )
    leaves = F.col("leaves")
    left_leaves = F.shiftright(leaves, 1)
    is_left = (F.col("before") + F.col("size") / 2) / F.col(
        "bytes"
    ) <= left_leaves / leaves
    return offsets_df.withColumns(
        {
            "shard": F.col("shard") + F.when(is_left, 0).otherwise(left_leaves),
            "leaves": F.when(is_left, left_leaves).otherwise(leaves - left_leaves),
        }
    ).select(*units_df.columns)
