"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document is first repeated once for every full copy of its source that fits in the source's
target. The remainder is filled by a fixed-size sample without replacement: documents are ranked
by random odds divided by their inclusion odds, and selected in rank order until the sample size
is reached. Size is measured in words by default; with a size of 1 for every document, this is
the classic sample of a fixed number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.llm.columns import uniform, text_or_empty, word_count
from signalflow.llm.running import with_exclusive_prefix_sums
from signalflow.plans.lineage import materialize, materialize_with_metrics
from signalflow.plans.lookups import Lookup


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), assigning weights round-robin in code point order, null last."""
    sources = docs.select("source").distinct()
    indexed_sources = with_exclusive_prefix_sums(
        sources, [], [F.asc_nulls_last("source")], place=F.lit(1)
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return indexed_sources.select(
        "source", weights[F.col("place") % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 2,
    size: Column | None = None,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (`doc_id`, `text`, `source`) go into the mix.

    `total_share` of the corpus size is allocated to sources by `weights` (`source`, `weight`).
    Each target is capped at `max_repeats` times the source's size, and the excess is redistributed
    by weight. Within a source, inclusion probabilities are proportional to size ** `length_bias`.
    A source's output size differs from its target by at most half of its largest document.

    Returns one row per input row: `doc_id`, `source`, `row_hash`, `size`, `source_size`,
    `target`, `inclusion` and `copies`. The result is deterministic given the rows and the seed.

    Null text has size 0 and gets only the guaranteed copies. Null sources and ids are treated as
    ordinary values. A source without a positive weight contributes nothing, and multiple weights
    for a source are summed. Duplicate rows are each counted and are adjacent in the ranking; ties
    go to the smaller id. Empty input gives an empty result, and other columns are ignored.
    """
    size = word_count() if size is None else F.zeroifnull(size)
    doc_sizes = materialize(
        docs.select(
            "doc_id", _null_safe_source(), _row_hash(), size.cast("long").alias("size")
        )
    )
    sampling_weight = F.when(
        F.col("size") > 0, F.pow("size", F.lit(length_bias))
    ).otherwise(0.0)
    size_buckets = materialize(
        doc_sizes.groupBy("stratum", "size")
        .agg(F.sum("size").alias("cap"))
        .withColumn("weight", F.col("cap") * sampling_weight)
    )
    targets = Lookup.measured(
        _compute_source_targets(size_buckets, weights, total_share, max_repeats)
    )
    levels = _water_filling_level(
        targets.join_onto(size_buckets, ["stratum"]), ["stratum"]
    )
    sampling_params = Lookup.stored(targets.rows.join(levels, "stratum", "left"))

    inclusion_prob = F.col("inclusion")
    random_draw = uniform(F.lit(seed), "row_hash")
    ranked_docs = with_exclusive_prefix_sums(
        sampling_params.join_onto(doc_sizes, ["stratum"])
        .withColumn(
            "inclusion", F.least(F.lit(1.0), F.zeroifnull("level") * sampling_weight)
        )
        .withColumn(
            "rank",
            F.try_divide(
                random_draw * (1 - inclusion_prob), (1 - random_draw) * inclusion_prob
            ),
        ),
        ["stratum"],
        [F.asc_nulls_last("rank"), "doc_id", "row_hash"],
        before=F.col("size"),
    )
    is_sampled = (inclusion_prob > 0) & (
        F.col("before") + F.col("size") / 2 <= F.col("budget")
    )
    copies = (F.col("certain") + is_sampled.cast("int")).cast("int")
    output_columns = [
        "doc_id",
        "stratum.source",
        "row_hash",
        "size",
        "source_size",
        "target",
        "inclusion",
    ]
    return ranked_docs.select(*output_columns, copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame, **plan_options) -> DataFrame:
    """Return each row of `docs`, with all its columns, as many times as `plan_mix` specifies.

    Rows with the same id, text and source are deduplicated to an arbitrary one, which is repeated
    for their combined copy count.
    """
    plan = plan_mix(docs, weights, **plan_options).filter(F.col("copies") > 0)
    join_keys = ["id_hash", "row_hash"]
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    copy_counts = plan.groupBy(id_hash, "row_hash").agg(F.sum("copies").alias("copies"))
    keyed_docs = docs.select(id_hash, _row_hash(), F.struct("*").alias("row"))
    selected_docs = keyed_docs.dropDuplicates(join_keys).join(copy_counts, join_keys)
    return selected_docs.select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def _null_safe_source() -> Column:
    """Wrap `source` in a struct to make a null-safe join key, as nulls in structs compare equal."""
    return F.struct("source").alias("stratum")


def _row_hash() -> Column:
    return F.xxhash64("doc_id", text_or_empty(), "source").alias("row_hash")


def _compute_source_targets(
    size_buckets: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's `target`, split into full copies (`certain`) and a sample `budget`."""
    weights_by_source = weights.filter(F.col("weight") > 0).groupBy(_null_safe_source())
    sources, totals = materialize_with_metrics(
        size_buckets.groupBy("stratum")
        .agg(F.sum("cap").alias("source_size"), F.sum("weight").alias("all_weight"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "stratum",
            "left",
        )
        .withColumn("cap", F.col("source_size") * max_repeats),
        size=total("source_size"),
        weight=total("weight"),
    )
    global_columns = {
        "budget": F.lit(total_share * totals["size"]),
        "all_weight": F.lit(totals["weight"]),
    }
    level = (
        _water_filling_level(sources.withColumns(global_columns), []).first()["level"]
        or 0.0
    )
    return (
        sources.withColumn("target", F.least("cap", F.zeroifnull("weight") * level))
        .withColumn(
            "certain", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn("budget", F.col("target") - F.col("certain") * F.col("source_size"))
        .drop("cap", "weight")
    )


def _water_filling_level(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return each group's `level` at which min(`cap`, level * `weight`) sums to the `budget`.

    Rows reach their caps in order of cap / weight. Treating any prefix of that order as capped
    gives a lower bound on the level, and the correct prefix gives the exact level, so the result
    is the maximum of these bounds.
    """
    prefix_sums = with_exclusive_prefix_sums(
        df.filter(F.col("weight") > 0),
        group_columns,
        [F.col("cap") / F.col("weight")],
        capped=F.col("cap"),
        capped_weight=F.col("weight"),
    )
    uncapped_weight = F.greatest(F.col("all_weight") - F.col("capped_weight"), "weight")
    lower_bound = (F.col("budget") - F.col("capped")) / uncapped_weight
    return prefix_sums.groupBy(*group_columns).agg(F.max(lower_bound).alias("level"))
