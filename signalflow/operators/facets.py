"""Faceted aggregations over multiple fields for dashboards.

Each operator computes all of its panels in one pass: the fields are unpivoted into (`facet`,
`term`) rows and partially aggregated before the shuffle, which limits skew from hot terms.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.operators.ranking import top_n_per_group
from signalflow.plans.lineage import materialize


class Breakdown(NamedTuple):
    """A two-level panel: parent and child fields, their top-N limits, and the column to sum."""

    parent: str
    parents: int
    child: str
    children: int
    amount: str


def aggregate(grouped: GroupedData, measures: Mapping[str, Column]) -> DataFrame:
    """Aggregate the groups, aliasing each measure to its name."""
    return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))


def stack_facets(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot each row into one row per field, with its name in `facet` and value in `term`."""
    terms = [F.col(name).cast("string").alias(name) for name in fields]
    return df.unpivot(df.columns, terms, "facet", "term")


def count_by(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows as `n_rows` for each value of each field, including null."""
    return (
        stack_facets(df, fields)
        .groupBy("facet", "term")
        .agg(F.count("*").alias("n_rows"))
    )


def cardinality(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the exact distinct count and non-null row count for each field."""
    facet_names = df.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))).alias("facet")
    )
    non_null_counts = count_by(df, fields).filter(F.col("term").isNotNull())
    return (
        non_null_counts.unionByName(facet_names, allowMissingColumns=True)
        .groupBy("facet")
        .agg(F.count("term").alias("n_distinct"), total("n_rows").alias("n_present"))
    )


def top_terms(
    df: DataFrame, limits: Mapping[str, int], **measures: Column
) -> DataFrame:
    """Return the top non-null values of each field in `limits`, ranked by the first measure.

    `term_rank` starts at 1. Ties are broken by `term` in ascending order.
    """
    terms = stack_facets(df, list(limits)).filter(F.col("term").isNotNull())
    totals = aggregate(terms.groupBy("facet", "term"), measures)
    order = [F.desc(next(iter(measures))), "term"]
    ranked_df = top_n_per_group(
        totals, ["facet"], max(limits.values()), order, "term_rank"
    )
    top_df = ranked_df.filter(F.col("term_rank") <= _map_lookup("facet", limits))
    return top_df.select("facet", "term", "term_rank", *measures)


def with_totals_row(ranked_df: DataFrame) -> DataFrame:
    """Add a subtotal of the `top_terms` rows for each facet, with rank 0 and a null term."""
    group_cols = ["facet", "term_rank", "term"]
    sums = [
        F.sum(name).alias(name) for name in ranked_df.columns if name not in group_cols
    ]
    rollup_df = ranked_df.groupingSets([group_cols, ["facet"]], *group_cols).agg(*sums)
    return rollup_df.fillna({"term_rank": 0})


def rank_nested(
    pairs: DataFrame,
    panel: Breakdown,
    within: Sequence[str] = (),
    parent_totals: DataFrame | None = None,
) -> DataFrame:
    """Keep the top parents and the top children within each parent.

    `pairs` has one row per (parent, child) with its amount. Parent totals default to the sum over
    their pairs; pass `parent_totals` for non-additive measures such as distinct counts. Adds
    `parent_total`, `parent_rank` and `child_rank`. A null child counts towards its parent's total
    and is ranked last.
    """
    parent_keys = [*within, panel.parent]
    pairs = pairs.filter(F.col(panel.parent).isNotNull())
    if parent_totals is None:
        pairs = materialize(pairs)
        parent_totals = pairs.groupBy(*parent_keys).agg(
            F.sum(panel.amount).alias("parent_total")
        )
    parent_order = [F.desc("parent_total"), panel.parent]
    top_parents = top_n_per_group(
        parent_totals, within, panel.parents, parent_order, "parent_rank"
    )
    # Safe to broadcast: `within` identifies panels, each with at most `panel.parents` rows.
    top_parent_pairs = pairs.join(F.broadcast(top_parents), parent_keys)
    child_order = [F.col(panel.child).isNull(), F.desc(panel.amount), panel.child]
    return top_n_per_group(
        top_parent_pairs, parent_keys, panel.children, child_order, "child_rank"
    )


def nested_top_terms(df: DataFrame, panels: Mapping[str, Breakdown]) -> DataFrame:
    """Compute two-level breakdowns in one pass, returning one row per panel, parent and child."""
    panel_structs = [
        F.struct(
            F.lit(name).alias("panel"),
            F.col(panel.parent).cast("string").alias("parent_term"),
            F.col(panel.child).cast("string").alias("child_term"),
            F.col(panel.amount).cast("bigint").alias("amount"),
        )
        for name, panel in panels.items()
    ]
    group_cols = ["panel", "parent_term", "child_term"]
    exploded_df = df.select(F.inline(F.array(*panel_structs)))
    pairs = exploded_df.groupBy(*group_cols).agg(total("amount").alias("child_total"))
    parent_limits = {name: panel.parents for name, panel in panels.items()}
    child_limits = {name: panel.children for name, panel in panels.items()}
    combined_panel = Breakdown(
        "parent_term",
        max(parent_limits.values()),
        "child_term",
        max(child_limits.values()),
        "child_total",
    )
    return (
        rank_nested(pairs, combined_panel, within=["panel"])
        .filter(F.col("child_term").isNotNull())
        .filter(F.col("parent_rank") <= _map_lookup("panel", parent_limits))
        .filter(F.col("child_rank") <= _map_lookup("panel", child_limits))
        .select(*group_cols, "parent_rank", "child_rank", "parent_total", "child_total")
    )


def _map_lookup(key_col: str, mapping: Mapping[str, int]) -> Column:
    return F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))[
        F.col(key_col)
    ]
